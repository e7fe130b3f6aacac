"""Tables that know how many rows were written, whatever tasks were retried on the way.

An accumulator counts the rows of a repeated task twice.  Here every task
reports its rows with the file it wrote, and Spark passes on one such report
for each partition.  The reports are stored beside the files as the table's
content, so what a lost or repeated attempt left behind is neither read nor
counted.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, WriterCommitMessage
from pyspark.sql.types import StructType

from streamlab.sources.tail import filesystem_of

CONTENT = "_content.json"


@dataclass
class Part(WriterCommitMessage):
    """What one task wrote: a file (none for an empty partition) and its rows."""

    file: str | None
    rows: int


class CountedWriter(DataSourceArrowWriter):
    def __init__(self, path: str, schema: StructType):
        self.path, self.schema = path, schema.json()

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Part:
        from pyarrow import parquet

        filesystem, base = filesystem_of(self.path)
        name, rows, writer = f"part-{uuid.uuid4().hex}.parquet", 0, None
        try:
            for batch in iterator:
                if writer is None:
                    writer = parquet.ParquetWriter(f"{base}/{name}", batch.schema, filesystem=filesystem)
                writer.write_batch(batch)
                rows += batch.num_rows
        finally:
            if writer is not None:
                writer.close()
        return Part(name if writer is not None else None, rows)

    def commit(self, messages: list[Part | None]) -> None:
        parts = [m for m in messages if m is not None]
        content = {"rows": sum(p.rows for p in parts), "files": [p.file for p in parts if p.file], "schema": self.schema}
        filesystem, base = filesystem_of(self.path)
        with filesystem.open_output_stream(f"{base}/{CONTENT}") as out:
            out.write(json.dumps(content).encode())

    def abort(self, messages: list[Part | None]) -> None:
        # Without a content file nothing of the table is ever read.
        return None


class CountedTable(DataSource):
    """``df.write.format("counted_table").mode("append").save(path)`` for a new table; use :func:`write_counted`."""

    @classmethod
    def name(cls) -> str:
        return "counted_table"

    def writer(self, schema: StructType, overwrite: bool) -> CountedWriter:
        return CountedWriter(self.options["path"], schema)


def _content(path: str) -> dict | None:
    from pyarrow import fs

    filesystem, base = filesystem_of(path)
    if filesystem.get_file_info(f"{base}/{CONTENT}").type == fs.FileType.NotFound:
        return None
    with filesystem.open_input_stream(f"{base}/{CONTENT}") as stored:
        return json.loads(stored.read())


def write_counted(df: DataFrame, path: str) -> int:
    """Write ``df`` as the new table ``path`` and return the number of its rows."""
    if _content(path) is not None:
        raise FileExistsError(f"there is a table in {path}")
    filesystem, base = filesystem_of(path)
    filesystem.create_dir(base, recursive=True)
    df.sparkSession.dataSource.register(CountedTable)
    df.write.format("counted_table").mode("append").save(path)
    return _content(path)["rows"]


def read_counted(spark: SparkSession, path: str) -> DataFrame:
    """The table that :func:`write_counted` wrote."""
    content = _content(path)
    schema = StructType.fromJson(json.loads(content["schema"]))
    if not content["files"]:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[f"{path}/{name}" for name in content["files"]])
