"""Streaming source that follows logs through their rotations and emits each complete line once.

The log ``7.log`` consists of the file of that name and of older ones kept
beside it as ``7.log.1``, ``7.log.2`` and so on, the highest number being the
oldest.  A position counts the bytes of the log over all its files, oldest
first.  Rotation moves text from one file to another but changes no position,
so the saved offset, ``{log: position}``, stays right whether a log is renamed
and begun anew or copied and then emptied, and whether the stream runs or
rests meanwhile.

While a log is being copied, its text is there twice.  A newest old file that
is no older than the log itself and begins it is such a copy, and is not
counted yet.  Files may also be moved between looking them up and reading
them.  Whatever was read is therefore used only if the files are still the
same afterwards, and read again otherwise.

Old files must stay in the folder as long as the stream's checkpoint is used:
if text that was read before is gone, the stream stops with an error, since
positions would no longer fit.
"""

from __future__ import annotations

import re
import sys
import time

from pyspark.sql.datasource import DataSource

from streamlab.sources import tail
from streamlab.sources.tail import ByteRange, TailStreamReader, file_index_of, filesystem_of, last_newline_end, lines_between

SCHEMA = "file_index int, log_offset bigint, line string"
_OLD = re.compile(r"(.+)\.(\d+)")
_PROBED, _COMPARED, _ATTEMPTS = 8, 4096, 100


class Moved(Exception):
    """A file was rotated while it was read."""


def log_of(path: str) -> tuple[str, int]:
    """The log that a file belongs to and its number, 0 for the file being written."""
    old = _OLD.fullmatch(path)
    return (old.group(1), int(old.group(2))) if old else (path, 0)


class LogText:
    """The text of one log over its files, readable by position as if it were a single file."""

    def __init__(self, filesystem, files):
        self._filesystem = filesystem
        files = sorted(files, key=lambda f: log_of(f.path)[1], reverse=True)
        if len(files) > 1 and log_of(files[-1].path)[1] == 0 and self._is_copy(files[-2], files[-1]):
            del files[-2]
        self._files = files
        self.size = sum(f.size for f in files)

    def _part(self, file, start: int, length: int) -> bytes:
        try:
            with self._filesystem.open_input_file(file.path) as handle:
                part = handle.read_at(length, start)
        except FileNotFoundError as gone:
            raise Moved(file.path) from gone
        if len(part) < length:
            raise Moved(file.path)
        return part

    def _is_copy(self, old, current) -> bool:
        if not 0 < old.size <= current.size or old.mtime_ns < current.mtime_ns:
            return False
        length = min(old.size, _COMPARED)
        return all(self._part(old, at, length) == self._part(current, at, length) for at in (0, old.size - length))

    def read_at(self, length: int, start: int) -> bytes:
        parts, begin = [], 0
        for file in self._files:
            low, high = max(start, begin), min(start + length, begin + file.size)
            if low < high:
                parts.append(self._part(file, low - begin, high - low))
            begin += file.size
        return b"".join(parts)

    def became(self, later: LogText) -> bool:
        """Whether ``later`` has the same files, of which only the one being written may have grown."""
        now, then = ([(f.path, f.size) for f in text._files] for text in (later, self))
        if then and log_of(then[-1][0])[1] == 0:
            return now[:-1] == then[:-1] and now[-1:] and now[-1][0] == then[-1][0] and now[-1][1] >= then[-1][1]
        return now == then


class RotatedLogReader(TailStreamReader):
    def __init__(self, options: dict):
        super().__init__({"maxBytesPerPartition": 16 << 20, **options})

    def _text(self, filesystem, log: str) -> LogText:
        from pyarrow import fs

        files, first = [], 0
        while True:
            infos = filesystem.get_file_info([log if n == 0 else f"{log}.{n}" for n in range(first, first + _PROBED)])
            found = [i for i in infos if i.type == fs.FileType.File]
            files += found
            first += _PROBED
            if not found:
                return LogText(filesystem, files)

    def _steady(self, filesystem, log: str, use):
        """``use(text)`` of a log whose files stayed where they were."""
        for attempt in range(_ATTEMPTS):
            try:
                text = self._text(filesystem, log)
                result = use(text)
                if text.became(self._text(filesystem, log)):
                    return result
            except Moved:
                pass
            time.sleep(0.01 * min(attempt, 20))
        raise OSError(f"{log} was rotated each time it was read")

    def latestOffset(self) -> dict:
        filesystem, infos = self._files()
        sizes: dict[str, int] = {}
        for info in infos:
            log = log_of(info.path)[0]
            sizes[log] = sizes.get(log, 0) + info.size
        latest = dict(self._known)
        for log, size in sizes.items():
            floor = latest.get(log, 0)
            if size != floor:
                latest[log] = self._steady(filesystem, log, lambda text: last_newline_end(text, text.size, min(floor, text.size)))
        self._known = latest
        return latest

    def partitions(self, start: dict, end: dict) -> list[ByteRange]:
        for log, position in start.items():
            if end.get(log, 0) < position:
                raise ValueError(f"{log} has fewer than the {position} bytes read before: old files must stay in the folder")
        return super().partitions(start, end)

    def read(self, partition: ByteRange):
        """Lines that start in the range, as one Arrow batch: at most ``maxBytesPerPartition`` and the end of a line."""
        import pyarrow as pa

        filesystem, _ = filesystem_of(partition.uri)
        rows = self._steady(
            filesystem, partition.path, lambda text: list(lines_between(text, partition.start, partition.end, partition.limit))
        )
        yield pa.RecordBatch.from_arrays(
            [
                pa.array([file_index_of(partition.path)] * len(rows), pa.int32()),
                pa.array([at for at, _ in rows], pa.int64()),
                pa.array([line for _, line in rows], pa.string()),
            ],
            names=["file_index", "log_offset", "line"],
        )


class RotatedLogDataSource(DataSource):
    """``spark.readStream.format("rotated_logs").option("path", folder).load()``."""

    @classmethod
    def name(cls) -> str:
        return "rotated_logs"

    def schema(self) -> str:
        return SCHEMA

    def streamReader(self, schema):
        return RotatedLogReader(self.options)


def register(spark) -> None:
    """Make ``format("rotated_logs")`` available in this session, without this package on the executors."""
    from pyspark import cloudpickle

    for module in (tail, sys.modules[__name__]):
        cloudpickle.register_pickle_by_value(module)
    spark.dataSource.register(RotatedLogDataSource)
