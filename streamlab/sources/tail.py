"""Streaming source that follows growing text files and emits each complete line once.

Spark's file source reads a file once and ignores bytes appended later, so
appended logs need their own source.  This one is a Python data source:

* The offset of the stream is ``{file path: byte position}``, always right
  after a newline, so a half-written line is never emitted; it is stored in
  the query's checkpoint, and a restarted query resumes from it.
* Each micro-batch covers, for every file that grew, the bytes between the
  previous offset and the file's last newline.  Ranges are cut into input
  partitions of at most ``maxBytesPerPartition`` bytes and read by executors
  in parallel; a partition emits the lines that start inside its range.
* Rows are ``file_index`` (the number in the file name), ``byte_offset`` (the
  position of the line's first byte) and ``line`` (UTF-8 text without its
  newline and without a carriage return right before it).

Files must be append-only.  Paths are read through Arrow's file systems, so
the folder may be local (visible under the same path on every executor) or a
URI of a shared store such as ``hdfs://`` or ``s3://``.
"""

from __future__ import annotations

import os
import re
from dataclasses import dataclass

from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

SCHEMA = "file_index int, byte_offset bigint, line string"
_DIGITS = re.compile(r"(\d+)")
_BLOCK = 1 << 16


def filesystem_of(path: str):
    """The Arrow file system for ``path`` (a local path or a URI such as ``s3://`` or ``hdfs://``)."""
    from pyarrow import fs

    if "://" in path:
        return fs.FileSystem.from_uri(path)
    return fs.LocalFileSystem(), os.path.abspath(path)


def file_index_of(path: str) -> int:
    """The file's index: the first run of digits in its name (``3.txt`` is file 3)."""
    m = _DIGITS.search(os.path.basename(path))
    if not m:
        raise ValueError(f"file name without an index: {path}")
    return int(m.group(1))


def last_newline_end(handle, size: int, floor: int) -> int:
    """The position right after the last newline byte before ``size``, but not below ``floor``."""
    pos = size
    while pos > floor:
        start = max(floor, pos - _BLOCK)
        block = handle.read_at(pos - start, start)
        idx = block.rfind(b"\n")
        if idx >= 0:
            return start + idx + 1
        pos = start
    return floor


@dataclass
class ByteRange(InputPartition):
    uri: str
    path: str
    start: int
    end: int
    limit: int


class TailStreamReader(DataSourceStreamReader):
    def __init__(self, options: dict):
        self.directory = options["path"]
        self.max_bytes = int(options.get("maxBytesPerPartition", 64 << 20))
        self._known: dict[str, int] = {}

    def _files(self):
        from pyarrow import fs

        filesystem, base = filesystem_of(self.directory)
        infos = filesystem.get_file_info(fs.FileSelector(base, recursive=False))
        found = [i for i in infos if i.type == fs.FileType.File and not i.base_name.startswith((".", "_"))]
        return filesystem, sorted(found, key=lambda i: i.path)

    def initialOffset(self) -> dict:
        return {}

    def latestOffset(self) -> dict:
        latest = dict(self._known)
        filesystem, infos = self._files()
        for info in infos:
            floor = latest.get(info.path, 0)
            if info.size > floor:
                with filesystem.open_input_file(info.path) as handle:
                    latest[info.path] = last_newline_end(handle, info.size, floor)
            else:
                latest.setdefault(info.path, floor)
        self._known = latest
        return latest

    def partitions(self, start: dict, end: dict) -> list[ByteRange]:
        parts = []
        for path, stop in sorted(end.items()):
            pos = start.get(path, 0)
            while pos < stop:
                cut = min(stop, pos + self.max_bytes)
                parts.append(ByteRange(self.directory, path, pos, cut, stop))
                pos = cut
        return parts

    def read(self, partition: ByteRange):
        """Lines that start in ``[start, end)``; the last one may run on up to ``limit``."""
        filesystem, _ = filesystem_of(partition.uri)
        index = file_index_of(partition.path)
        with filesystem.open_input_file(partition.path) as handle:
            for at, line in lines_between(handle, partition.start, partition.end, partition.limit):
                yield (index, at, line)

    def commit(self, end: dict) -> None:
        # Progress lives in the query checkpoint; the files are left untouched.
        return None


def lines_between(handle, start: int, end: int, limit: int):
    """``position, line`` of the lines that start in ``[start, end)``; the last one may run on up to ``limit``."""
    pos = start
    if pos > 0 and handle.read_at(1, pos - 1) != b"\n":
        # The line running through the range start belongs to the previous range.
        pos = _next_line_start(handle, pos, limit)
    buffer, buffer_at = b"", pos
    while pos < end:
        nl = buffer.find(b"\n", pos - buffer_at)
        if nl < 0:
            more = handle.read_at(min(_BLOCK * 16, limit - (buffer_at + len(buffer))), buffer_at + len(buffer))
            if not more:
                break
            buffer = buffer[pos - buffer_at:] + more
            buffer_at = pos
            continue
        raw = buffer[pos - buffer_at: nl]
        if raw.endswith(b"\r"):
            raw = raw[:-1]
        yield pos, raw.decode("utf-8")
        pos = buffer_at + nl + 1


def _next_line_start(handle, pos: int, limit: int) -> int:
    while pos < limit:
        block = handle.read_at(min(_BLOCK, limit - pos), pos)
        idx = block.find(b"\n")
        if idx >= 0:
            return pos + idx + 1
        pos += len(block)
    return limit


class TailFilesDataSource(DataSource):
    """``spark.readStream.format("tail_files").option("path", folder).load()``."""

    @classmethod
    def name(cls) -> str:
        return "tail_files"

    def schema(self) -> str:
        return SCHEMA

    def streamReader(self, schema):
        return TailStreamReader(self.options)


def register(spark) -> None:
    """Make ``format("tail_files")`` available in this session.

    The reader's code is pickled by value, so executors need not have this
    package installed (shipping it with ``--py-files`` works as well).
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    spark.dataSource.register(TailFilesDataSource)
