"""Running totals on a stream: one output row per input row, however skewed the keys are.

Each micro-batch is scanned in two levels, as the batch jobs do it
(:mod:`streamlab.operators.scans`): its order is cut into ranges, each key is
summed inside every range, and ranges start from the totals before them.  A
key with most of the rows is thus spread over tasks.  The total a key had
before the micro-batch enters as one more range, ahead of the others.

Totals per key are the only state.  They lie in a
:class:`~streamlab.sinks.keyed_table.KeyedTable`, written after the rows, so a
micro-batch that failed half-way is repeated from the same totals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from streamlab.operators.scans import CHUNK, running_total, with_chunks
from streamlab.sinks.keyed_table import KeyedTable
from streamlab.streaming.batches import write_batch
from streamlab.streaming.runner import start

TOTAL, EARLIER = "_total", -1


def stream_running_totals(
    rows: DataFrame,
    out_dir: str,
    checkpoint: str,
    key: str,
    order_cols: list[str],
    value: Column | None,
    out_col: str,
    range_by: Column | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Write every row with its key's total so far (a count if ``value`` is None) to ``out_dir/rows``.

    Rows are summed by ``order_cols``; ``range_by`` is a number that never falls
    along them, by default the first of them.  Micro-batches must come in that
    order.  Read the result with :func:`running_rows`.
    """
    totals = KeyedTable(f"{out_dir}/totals", [key], [TOTAL], "_batch")

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if totals.has(spark, batch_id):
            return
        amount = F.lit(1).cast("long") if value is None else F.coalesce(value, F.lit(0))
        ranged = with_chunks(batch.withColumn("_range", F.col(order_cols[0]) if range_by is None else range_by), "_range").drop("_range")
        current = ranged.withColumn(TOTAL, amount).persist()
        try:
            entered = current
            if batch_id:
                before = totals.rows(spark).join(current.select(key).distinct(), key, "left_semi")
                entered = current.unionByName(before.withColumn(CHUNK, F.lit(EARLIER).cast("long")), allowMissingColumns=True)
            scanned = running_total(entered, [key], order_cols, F.col(TOTAL), out_col).where(F.col(CHUNK) != EARLIER)
            write_batch(scanned.select(*batch.columns, out_col), f"{out_dir}/rows", batch_id)
            sums = entered.groupBy(key).agg(F.sum(TOTAL).alias(TOTAL))
            totals(sums.withColumn("_batch", F.lit(batch_id).cast("long")), batch_id)
        finally:
            current.unpersist()

    return start(rows.writeStream.foreachBatch(process), checkpoint, trigger)


def running_rows(spark: SparkSession, out_dir: str) -> DataFrame:
    """All rows so far with their totals."""
    return spark.read.parquet(f"{out_dir}/rows").drop("batch_id")
