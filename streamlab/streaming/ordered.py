"""Per-row watermarks on a live stream, exactly as in the batch jobs.

Spark's own watermark moves once per micro-batch, so rows that arrive in the
batch that closes their window still count.  When the rule is per row - a
row is late when its window ended before the largest event time of all rows
that arrived before it, minus the delay - each micro-batch is processed with
the same parallel scan as the batch jobs, plus one carried number: the
largest event time of all earlier micro-batches.

A window is emitted once: in the first micro-batch after which every new row
would be late for it.  Until then only its partial aggregates are kept, in a
snapshot that the next micro-batch reads and replaces, so the state holds the
open windows and nothing else.

Layout under ``out_dir`` (every part has a folder for each micro-batch, written
once, so a replayed batch adds nothing):

* ``closed`` - the windows this batch closed, with their final values;
* ``open`` - partial aggregates of the windows still open after this batch;
* ``late`` - the rows dropped as late, with the watermark they missed;
* ``clock`` - the largest event time up to this batch.

Files must land in arrival order, so that every row of a micro-batch arrived
after the rows of earlier batches.  Spark's own event-time timers can't
serve here: they drop rows whose time is behind the watermark although their
window is still open.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlab.functions.time import behind, millis_to_ts
from streamlab.operators.windows import stamp_watermark, with_window
from streamlab.streaming.batches import last_batch, remove_folder, write_batch
from streamlab.streaming.runner import start


@dataclass(frozen=True)
class WindowAggregate:
    """An aggregate that is built up over micro-batches.

    ``partial`` makes columns from rows, ``combine`` merges such columns into
    columns of the same names.  The first one is the value.
    """

    name: str
    partial: Callable[[], list[Column]]
    combine: Callable[[], list[Column]]


def sum_of(col: str, name: str) -> WindowAggregate:
    return WindowAggregate(name, lambda: [F.sum(col).alias(name)], lambda: [F.sum(name).alias(name)])


def count_rows(name: str) -> WindowAggregate:
    return WindowAggregate(name, lambda: [F.count(F.lit(1)).alias(name)], lambda: [F.sum(name).alias(name)])


def last_by(col: str, order_col: str, name: str) -> WindowAggregate:
    """The value of ``col`` on the row with the largest ``order_col``."""
    order = f"_{name}_order"
    return WindowAggregate(
        name,
        lambda: [F.max_by(col, order_col).alias(name), F.max(order_col).alias(order)],
        lambda: [F.max_by(name, order).alias(name), F.max(order).alias(order)],
    )


def _part(path: str, batch_id: int) -> str:
    return f"{path}/batch_id={batch_id}"


def _clock_before(spark: SparkSession, clock_dir: str, batch_id: int) -> int | None:
    """Largest event time of all earlier batches: the one row that the last batch stored."""
    if batch_id == 0:
        return None
    return spark.read.schema("max_time long").parquet(_part(clock_dir, batch_id - 1)).first()["max_time"]


def _latest(batch: DataFrame, time_col: str, carried: int | None) -> int | None:
    """The largest event time up to and including this batch."""
    return max((t for t in (batch.agg(F.max(time_col)).first()[0], carried) if t is not None), default=None)


def _store_clock(spark: SparkSession, latest: int | None, clock_dir: str, batch_id: int) -> None:
    write_batch(spark.createDataFrame([(latest,)], "max_time long").coalesce(1), clock_dir, batch_id)


def _stamped(batch: DataFrame, time_col: str, delay_ms: int, order_col: str, carried: int | None) -> DataFrame:
    stamped = stamp_watermark(batch, time_col, delay_ms, order_col)
    if carried is None:
        return stamped
    return stamped.withColumn("watermark_ms", F.greatest(F.col("watermark_ms"), behind(F.lit(carried), delay_ms)))


def stream_ordered_windows(
    rows: DataFrame,
    out_dir: str,
    checkpoint: str,
    keys: list[str],
    window: str,
    delay_ms: int,
    aggregates: list[WindowAggregate],
    time_col: str = "time_ms",
    order_col: str = "seq",
    late_cols: list[str] | None = None,
    early_ms: int = 1,
    trigger: dict | None = None,
):
    """Emit every key's event-time windows once, when the per-row watermark passes them.

    A window is over when the watermark reaches its end less ``early_ms``: by
    default its last millisecond, with 0 its end itself.  Rows that arrive
    later are dropped; ``late_cols`` of them are kept apart.  Read all windows
    with :func:`windows_so_far`.
    """
    base = out_dir.rstrip("/")
    closed_dir, open_dir, late_dir, clock_dir = (f"{base}/{part}" for part in ("closed", "open", "late", "clock"))
    group, snapshots = [*keys, "window_start", "window_end"], []

    def process(batch: DataFrame, batch_id: int) -> None:
        carried = _clock_before(batch.sparkSession, clock_dir, batch_id)
        # Stamping goes over the rows several times; kept on disk meanwhile, they are read and parsed once.
        batch = batch.persist(StorageLevel.DISK_ONLY)
        try:
            stamped = _stamped(batch, time_col, delay_ms, order_col, carried).persist()
            # Rows without a window count too.  This fills the cache, so the parsed rows can go.
            latest = _latest(stamped, time_col, carried)
        finally:
            batch.unpersist()
        over = F.unix_millis("window.end") - early_ms
        windowed = with_window(stamped, millis_to_ts(F.col(time_col)), window)
        flagged = windowed.withColumn("late", F.coalesce(over <= F.col("watermark_ms"), F.lit(False)))
        named = flagged.where(~F.col("late")).withColumns({"window_start": F.col("window.start"), "window_end": F.col("window.end")})
        current = named.groupBy(*group).agg(*[c for a in aggregates for c in a.partial()])
        if batch_id:
            before = batch.sparkSession.read.schema(current.schema).parquet(_part(open_dir, batch_id - 1))
            current = before.unionByName(current).groupBy(*group).agg(*[c for a in aggregates for c in a.combine()])
        current = current.persist()
        try:
            if late_cols:
                write_batch(flagged.where("late").select(*late_cols, "watermark_ms"), late_dir, batch_id)
            is_over = F.lit(False) if latest is None else F.unix_millis("window_end") - early_ms <= behind(F.lit(latest), delay_ms)
            write_batch(current.where(is_over).select(*group, *[a.name for a in aggregates]), closed_dir, batch_id)
            if write_batch(current.where(~is_over), open_dir, batch_id):
                snapshots.append(batch_id)
            _store_clock(batch.sparkSession, latest, clock_dir, batch_id)
        finally:
            current.unpersist()
            stamped.unpersist()
        # A replay of this batch needs the snapshot before it; older ones are done with.
        while len(snapshots) > 2:
            remove_folder(batch.sparkSession, _part(open_dir, snapshots.pop(0)))

    return start(rows.writeStream.foreachBatch(process), checkpoint, trigger)


def stream_ordered_stamps(
    rows: DataFrame,
    out_dir: str,
    checkpoint: str,
    delay_ms: int,
    select: Callable[[DataFrame], DataFrame],
    time_col: str = "time_ms",
    order_col: str = "seq",
    trigger: dict | None = None,
):
    """Stamp every row with the per-row watermark it met, carried across micro-batches.

    ``select`` turns the stamped batch (the input columns plus
    ``watermark_ms``) into the output rows, written to ``out_dir/rows``.
    """
    base = out_dir.rstrip("/")
    rows_dir, clock_dir = f"{base}/rows", f"{base}/clock"

    def process(batch: DataFrame, batch_id: int) -> None:
        carried = _clock_before(batch.sparkSession, clock_dir, batch_id)
        write_batch(select(_stamped(batch, time_col, delay_ms, order_col, carried)), rows_dir, batch_id)
        _store_clock(batch.sparkSession, _latest(batch, time_col, carried), clock_dir, batch_id)

    return start(rows.writeStream.foreachBatch(process), checkpoint, trigger)


def emitted_windows(spark: SparkSession, out_dir: str) -> DataFrame:
    """The windows that closed so far, each emitted once."""
    return spark.read.parquet(f"{out_dir.rstrip('/')}/closed").drop("batch_id")


def windows_so_far(spark: SparkSession, out_dir: str) -> DataFrame:
    """The emitted windows and those still open after the last batch, as they are at the end of the input."""
    closed = emitted_windows(spark, out_dir)
    last = last_batch(spark, f"{out_dir.rstrip('/')}/clock")
    still_open = spark.read.parquet(_part(f"{out_dir.rstrip('/')}/open", last))
    return closed.unionByName(still_open.select(*closed.columns))


def late_rows(spark, out_dir: str, schema: str) -> DataFrame:
    """Every row dropped as late so far, with the watermark it missed."""
    return spark.read.schema(schema + ", batch_id long").parquet(f"{out_dir.rstrip('/')}/late").drop("batch_id")
