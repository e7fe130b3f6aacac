"""Growing files: the streaming tail source and the batch assembly from chunks."""

from __future__ import annotations

import pandas as pd
import pytest

from streamlab.operators.files import committed_offsets, complete_lines
from streamlab.plans import ingest
from streamlab.sources.tables import read_table


def _brute_force(chunks: pd.DataFrame):
    lines, offsets = [], []
    for idx, grp in chunks.sort_values("chunk_id").groupby("file_index"):
        data = "".join(grp.chunk).encode("utf-8")
        pos = 0
        while True:
            nl = data.find(b"\n", pos)
            if nl < 0:
                break
            text = data[pos:nl]
            if text.endswith(b"\r"):
                text = text[:-1]
            lines.append((idx, pos, text.decode("utf-8")))
            pos = nl + 1
        offsets.append((idx, pos, len(data) - pos))
    return sorted(lines), sorted(offsets)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_chunk_assembly_matches_brute_force(spark, data_root, folder):
    chunks = read_table(spark, f"{data_root}/{folder}", "tail_chunks")
    want_lines, want_offsets = _brute_force(chunks.toPandas())
    got_lines = sorted(map(tuple, complete_lines(chunks).collect()))
    got_offsets = sorted(map(tuple, committed_offsets(chunks).collect()))
    assert got_lines == want_lines
    assert got_offsets == want_offsets


def test_chunk_assembly_handles_split_carriage_returns(spark):
    # Chunks made up for the test: a CRLF split across chunks, an empty line, a multi-byte name.
    rows = [(1, 0, "ab\r"), (2, 0, "\n\n小"), (3, 0, "明\nta"), (4, 1, "x")]
    chunks = spark.createDataFrame(rows, "chunk_id long, file_index int, chunk string")
    assert sorted(map(tuple, complete_lines(chunks).collect())) == [(0, 0, "ab"), (0, 4, ""), (0, 5, "小明")]
    assert sorted(map(tuple, committed_offsets(chunks).collect())) == [(0, 12, 2), (1, 0, 1)]


def test_tail_stream_resumes_from_saved_offsets(spark, tmp_path):
    folder = tmp_path / "files"
    folder.mkdir()
    steps = [[(0, "a\n"), (1, "小明\n")], [(0, "b\nc")], [(0, "d\n")], []]
    expected = [
        [(0, 0, "a"), (1, 0, "小明")],
        [(0, 0, "a"), (0, 2, "b"), (1, 0, "小明")],
        [(0, 0, "a"), (0, 2, "b"), (0, 4, "cd"), (1, 0, "小明")],
        [(0, 0, "a"), (0, 2, "b"), (0, 4, "cd"), (1, 0, "小明")],
    ]
    for appends, want in zip(steps, expected):
        for idx, text in appends:
            with open(folder / f"{idx}.txt", "ab") as fh:
                fh.write(text.encode("utf-8"))
        df = ingest.file_tailing(spark, str(folder), str(tmp_path / "table"), str(tmp_path / "ck"), max_bytes_per_partition=2)
        assert sorted(map(tuple, df.collect())) == want


def test_saved_offsets_equal_tail_offsets(spark, sf0001, tmp_path):
    import json

    chunks = read_table(spark, sf0001, "tail_chunks")
    folder = tmp_path / "files"
    folder.mkdir()
    for row in chunks.orderBy("chunk_id").collect():
        with open(folder / f"{row.file_index}.txt", "ab") as fh:
            fh.write(row.chunk.encode("utf-8"))
    ck = tmp_path / "ck"
    ingest.file_tailing(spark, str(folder), str(tmp_path / "table"), str(ck))
    last = sorted((p for p in (ck / "offsets").iterdir() if p.name.isdigit()), key=lambda p: int(p.name))[-1]
    saved = json.loads(last.read_text().strip().splitlines()[-1])
    by_index = {int(p.rsplit("/", 1)[-1].split(".")[0]): pos for p, pos in saved.items()}
    want = {r.file_index: r.committed_offset for r in committed_offsets(chunks).collect()}
    assert by_index == want
