"""A table on shared storage that keeps the last arrival of every key, and stays small however many batches it takes."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from streamlab.sinks.upsert import latest_per_key
from streamlab.streaming.batches import numbered_folders, remove_folder, write_batch, write_folder


@dataclass
class KeyedTable:
    """``foreachBatch`` writer and reader of the table in ``path``.

    A batch adds one row for each key it has, with that row's arrival sequence;
    readers take the row with the largest sequence per key.  Batches may thus
    be repeated, or come late, in any order.  A batch id that was written
    before is skipped.

    After every ``merge_every`` batches they are merged with the last snapshot
    into a new one of ``files`` hash buckets.  Reading opens that snapshot and
    the batches since, never more.  What a snapshot replaced stays until the
    next one, for readers that began before it, and is then removed if this
    object wrote it; folders of earlier runs are left and no longer read.
    """

    path: str
    keys: list[str]
    value_cols: list[str]
    seq_col: str = "seq"
    merge_every: int = 20
    files: int = 16
    _own: list[str] = field(default_factory=list, repr=False)
    _replaced: list[str] = field(default_factory=list, repr=False)

    def _snapshot(self, spark: SparkSession) -> int:
        """The last batch in the newest snapshot; -1 without one."""
        return max(numbered_folders(spark, f"{self.path}/merged", "upto"), default=-1)

    def _recent(self, spark: SparkSession, snapshot: int) -> list[int]:
        return [n for n in numbered_folders(spark, f"{self.path}/batches") if n > snapshot]

    def has(self, spark: SparkSession, batch_id: int) -> bool:
        """Whether a batch was applied."""
        snapshot = self._snapshot(spark)
        return batch_id <= snapshot or batch_id in self._recent(spark, snapshot)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if self.has(spark, batch_id):
            return
        latest = latest_per_key(batch, self.keys, self.seq_col, [*self.value_cols, self.seq_col])
        write_batch(latest, f"{self.path}/batches", batch_id)
        self._own.append(f"{self.path}/batches/batch_id={batch_id}")
        snapshot = self._snapshot(spark)
        recent = self._recent(spark, snapshot)
        if len(recent) >= self.merge_every:
            self._merge(spark, snapshot, recent)

    def _merge(self, spark: SparkSession, snapshot: int, recent: list[int]) -> None:
        merged = f"{self.path}/merged/upto={recent[-1]}"
        write_folder(self._versions(spark).repartition(self.files, *self.keys), merged)
        for path in self._replaced:
            remove_folder(spark, path)
        self._replaced, self._own = self._own, [merged]

    def _versions(self, spark: SparkSession) -> DataFrame:
        """The current row of every key with its sequence."""
        snapshot = self._snapshot(spark)
        paths = [f"{self.path}/batches/batch_id={n}" for n in self._recent(spark, snapshot)]
        if snapshot >= 0:
            paths.append(f"{self.path}/merged/upto={snapshot}")
        return latest_per_key(spark.read.parquet(*paths), self.keys, self.seq_col, [*self.value_cols, self.seq_col])

    def rows(self, spark: SparkSession) -> DataFrame:
        """The current row of every key."""
        return self._versions(spark).select(*self.keys, *self.value_cols)
