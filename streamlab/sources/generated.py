"""Seeded random vectors generated in parallel.

Row ``id`` holds ``dims`` doubles; element ``i`` (counted from 1) is
``i + N(0, 1)``.  The normal draws come from the Box-Muller transform of two
uniforms derived from ``md5(seed, id, i)``, so a value depends only on the
seed, the row and the position - never on the partition count or on which
executor computes it.  ``F.randn`` would change with the partitioning.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_SCALE = float(1 << 52)


def _uniform(seed: int, idx: Column, pos: int, salt: str) -> Column:
    """A uniform draw in (0, 1) from 52 bits of an md5 digest."""
    digest = F.md5(F.concat_ws(":", F.lit(str(seed)), idx.cast("string"), F.lit(str(pos)), F.lit(salt)))
    bits = F.conv(F.substring(digest, 1, 13), 16, 10).cast("double")
    return (bits + F.lit(0.5)) / F.lit(_SCALE)


def gaussian(seed: int, idx: Column, pos: int) -> Column:
    """A standard normal draw for row ``idx`` and position ``pos``."""
    u1, u2 = _uniform(seed, idx, pos, "a"), _uniform(seed, idx, pos, "b")
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2 * math.pi) * u2)


def gaussian_vectors(spark: SparkSession, rows: int, dims: int = 5, seed: int = 0, partitions: int | None = None) -> DataFrame:
    """``id, values``: ``rows`` vectors whose element ``i`` is ``i`` plus a standard normal draw."""
    ids = spark.range(0, rows, numPartitions=partitions)
    values = F.array(*[F.lit(float(i)) + gaussian(seed, F.col("id"), i) for i in range(1, dims + 1)])
    return ids.select("id", values.alias("values"))


def gaussian_stream(spark: SparkSession, rows_per_second: int, dims: int = 5, seed: int = 0) -> DataFrame:
    """The same vectors as an unbounded stream, paced by the ``rate`` source."""
    ticks = spark.readStream.format("rate").option("rowsPerSecond", rows_per_second).load()
    values = F.array(*[F.lit(float(i)) + gaussian(seed, F.col("value"), i) for i in range(1, dims + 1)])
    return ticks.select(F.col("value").alias("id"), values.alias("values"))
