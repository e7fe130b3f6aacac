"""Logs followed through rotations: no line is lost or repeated."""

from __future__ import annotations

import os
import shutil

import pytest

from streamlab.sources.rotated import RotatedLogReader
from streamlab.streaming.tailing import follow_rotated_logs


def _append(path, text: str) -> None:
    with open(path, "ab") as handle:
        handle.write(text.encode("utf-8"))


def _make_room(log) -> None:
    numbers = [n for n in range(1, 100) if os.path.exists(f"{log}.{n}")]
    for n in reversed(numbers):
        os.rename(f"{log}.{n}", f"{log}.{n + 1}")


def _rename(log) -> None:
    _make_room(log)
    os.rename(log, f"{log}.1")
    _append(log, "")


def _copy_and_empty(log) -> None:
    _make_room(log)
    shutil.copyfile(log, f"{log}.1")
    os.truncate(log, 0)


def _expected(texts: dict[int, str]) -> list[tuple[int, int, str]]:
    rows = []
    for index, text in texts.items():
        at = 0
        for line in text.encode("utf-8").split(b"\n")[:-1]:
            rows.append((index, at, line.removesuffix(b"\r").decode("utf-8")))
            at += len(line) + 1
    return sorted(rows)


@pytest.mark.parametrize("running", [False, True])
def test_every_line_once_through_rotations(spark, tmp_path, running):
    # Log text made up for the test; both logs are rotated in both ways, and some files begin alike.
    steps = [("a\n\nb", None), ("c\n", _rename), ("\n小明\r\nd\n", _copy_and_empty), ("a\n", _rename), ("a\n", _copy_and_empty), ("last\nhalf", None)]
    folder = tmp_path / "logs"
    folder.mkdir()
    texts = {0: "", 1: ""}
    job = (spark, str(folder), str(tmp_path / "table"), str(tmp_path / "checkpoint"))
    query = None
    for k, (text, rotate) in enumerate(steps):
        for index in texts:
            _append(folder / f"{index}.log", text)
            texts[index] += text
        if running:
            query = query or follow_rotated_logs(*job, trigger={"processingTime": "0 seconds"}, max_bytes_per_partition=3)
            if k % 2:
                query.processAllAvailable()
        elif k % 2 == 0:
            follow_rotated_logs(*job, max_bytes_per_partition=3).awaitTermination()
        if rotate:
            for index in texts:
                rotate(folder / f"{index}.log")
    if running:
        query.processAllAvailable()
        query.stop()
    follow_rotated_logs(*job).awaitTermination()
    rows = spark.read.parquet(job[2]).select("file_index", "log_offset", "line").collect()
    assert sorted(map(tuple, rows)) == _expected(texts)


def test_a_copy_in_progress_is_not_read_twice(tmp_path):
    log = tmp_path / "0.log"
    _append(log, "one\ntwo\n")
    reader = RotatedLogReader({"path": str(tmp_path)})
    assert reader.latestOffset() == {str(log): 8}
    _append(tmp_path / "0.log.1", "one\n")
    assert reader.latestOffset() == {str(log): 8}
    _append(tmp_path / "0.log.1", "two\n")
    assert reader.latestOffset() == {str(log): 8}
    os.truncate(log, 0)
    _append(log, "three\n")
    assert reader.latestOffset() == {str(log): 14}


def test_lost_text_is_an_error(tmp_path):
    _append(tmp_path / "0.log", "one\n")
    before = RotatedLogReader({"path": str(tmp_path)}).latestOffset()
    os.truncate(tmp_path / "0.log", 0)
    reader = RotatedLogReader({"path": str(tmp_path)})
    with pytest.raises(ValueError, match="old files must stay"):
        reader.partitions(before, reader.latestOffset())
