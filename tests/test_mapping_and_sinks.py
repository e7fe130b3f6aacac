"""Resource-scoped per-partition maps and tagged outputs."""

from __future__ import annotations

import json

import pyarrow as pa
import pytest
from pyspark.sql.types import StructType

from streamlab.operators.mapping import counted_map
from streamlab.sinks.counted import CountedWriter, read_counted, write_counted
from streamlab.sinks.tagged import with_tag, write_tagged


def test_counted_map_counts_rows_and_uses_one_resource_per_partition(spark, tmp_path):
    # Profile lines made up for the test.
    lines = spark.createDataFrame([("Ines,41,woman,165.5",), ("周舟,33,man,171.0",), ("x",)] * 5, "line string").repartition(3)

    def names(batch, prefix):
        return batch.assign(name=prefix + batch.line.str.split(",").str[0])[["name"]]

    result, rows = counted_map(lines, names, "name string", str(tmp_path / "names"), setup=lambda: "n:")
    got = sorted(r.name for r in result.collect())
    assert got == sorted(["n:Ines", "n:周舟", "n:x"] * 5)
    assert rows == 15


def test_a_repeated_task_counts_once(tmp_path):
    """Three attempts of two tasks: the first attempt of one was lost after it had written."""
    batch = pa.RecordBatch.from_pydict({"v": [1, 2, 3]})
    writer = CountedWriter(str(tmp_path), StructType().add("v", "long"))
    writer.write(iter([batch]))
    writer.commit([writer.write(iter([batch])), writer.write(iter([]))])
    content = json.loads((tmp_path / "_content.json").read_text())
    assert content["rows"] == 3 and len(content["files"]) == 1
    assert len(list(tmp_path.glob("part-*"))) == 2


def test_counted_table_of_nothing_and_twice(spark, tmp_path):
    none = spark.range(0)
    assert write_counted(none, str(tmp_path / "t")) == 0 and read_counted(spark, str(tmp_path / "t")).count() == 0
    with pytest.raises(FileExistsError):
        write_counted(none, str(tmp_path / "t"))


def test_tagged_write_partitions_by_tag(spark, tmp_path):
    df = with_tag(spark.createDataFrame([(1,), (2,)], "v int"), "main")
    write_tagged(df, str(tmp_path / "out"))
    back = spark.read.parquet(str(tmp_path / "out"))
    assert sorted((r.v, r.tag) for r in back.collect()) == [(1, "main"), (2, "main")]
