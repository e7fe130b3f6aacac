"""Whiten embeddings: turn them onto the leading directions of their covariance and scale each to variance 1.

Entries are first put on a grid of whole numbers.  Sums and distances from the
mean are then exact, and copies of a vector are recognised; each distinct
vector counts once in every mean and covariance, so a page copied a million
times doesn't turn the axes towards itself.

Tasks add up small matrices of the vectors they hold, and these are added row
by row in further tasks.  Only the sum, one number for each pair of
dimensions, reaches the driver, where spectrum slicing finds its eigenvectors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlab.llm.common import checkpointed
from streamlab.llm.eigen import leading
from streamlab.sources.tables import read_table

GRID = 64
ORIGIN = 1_000_000
COMPONENTS = 16
# Entries beyond this are taken for not finite: their multiples would leave the 64-bit whole numbers.
LARGEST = float(1 << 30)
ROWS = "at long, numbers binary"


def usable(vector_col: str) -> Column:
    """Whether a vector is there and all its entries are."""
    def bad(x: Column) -> Column:
        return x.isNull() | F.isnan(x) | (F.abs(x) > LARGEST)

    return F.coalesce(F.size(vector_col) > 0, F.lit(False)) & ~F.exists(vector_col, lambda x: F.coalesce(bad(x), F.lit(True)))


def on_grid(vector_col: str) -> Column:
    return F.transform(vector_col, lambda x: F.floor(x.cast("double") * GRID).cast("long") + ORIGIN)


def _matrix(column: pa.ListArray) -> np.ndarray:
    """Equally long lists as the rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def added(vectors: DataFrame, part: Callable[[np.ndarray], np.ndarray], dtype: type = np.float64) -> np.ndarray:
    """The sum of the matrices (of ``dtype``) that ``part`` makes of blocks of ``vectors`` (one column, equally long arrays)."""
    def in_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                own = part(_matrix(batch.column(0)))
                total = own if total is None else total + own
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int64()), pa.array([r.tobytes() for r in total], pa.binary())], ["at", "numbers"])

    def by_row(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: dict[int, np.ndarray] = {}
        for batch in batches:
            for at, numbers in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                rows[at] = rows.get(at, 0) + np.frombuffer(numbers, dtype)
        yield pa.RecordBatch.from_arrays([pa.array(rows, pa.int64()), pa.array([r.tobytes() for r in rows.values()], pa.binary())], ["at", "numbers"])

    rows = vectors.mapInArrow(in_task, ROWS).repartition("at").mapInArrow(by_row, ROWS).orderBy("at").collect()
    return np.array([np.frombuffer(r["numbers"], dtype) for r in rows])


@dataclass
class Whitening:
    """What turns grid vectors into whitened ones; ``sums`` are those of the ``n`` distinct vectors it was fitted on."""

    n: int
    sums: np.ndarray
    values: np.ndarray
    axes: np.ndarray
    explained: np.ndarray
    identity_error: float = 0.0

    def from_mean(self, grid: np.ndarray) -> np.ndarray:
        """``n`` times the distance from the mean, in whole numbers."""
        return grid * self.n - self.sums

    def apply(self, grid: np.ndarray) -> np.ndarray:
        return self.from_mean(grid) / self.n @ self.axes / np.sqrt(self.values)


def fit(distinct: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Fit on distinct grid vectors, given as the only column; None if there are none."""
    sums = added(distinct, lambda x: np.vstack([x.sum(axis=0), np.full(x.shape[1], len(x))]), np.int64)
    if not len(sums):
        return None
    model = Whitening(int(sums[1, 0]), sums[0], np.empty(0), np.empty((sums.shape[1], 0)), np.empty(0))

    def products(grid: np.ndarray) -> np.ndarray:
        centred = model.from_mean(grid) / model.n
        return centred.T @ centred

    covariance = added(distinct, products) / model.n
    covariance = (covariance + covariance.T) / 2
    values, axes = leading(covariance, components)
    trace = np.trace(covariance)
    fitted = Whitening(model.n, model.sums, values, axes, values / trace if trace else values)
    if len(values):

        def white_products(grid: np.ndarray) -> np.ndarray:
            white = fitted.apply(grid)
            return white.T @ white

        fitted.identity_error = float(np.abs(added(distinct, white_products) / fitted.n - np.eye(len(values))).max())
    return fitted


def whitened(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """``id, component, n, deviation, whitened, explained, identity_error``: a row for each usable vector and component.

    Left out are vectors that are null, empty or hold an entry that is null or
    not finite, and those not as long as most distinct ones (of equally common
    lengths, the longest counts).  Components are numbered from 1 by falling
    variance; directions in which the vectors don't vary have none, so equal
    vectors alone give no rows.  ``deviation`` is the squared distance of ``n``
    times the vector from the sum of all, null where it exceeds 64 bits.
    Repeated rows each get their own result.
    """
    rows = vectors.where(usable(vector_col)).select(F.col(id_col).alias("id"), on_grid(vector_col).alias("grid"))
    distinct = checkpointed(rows.select("grid").distinct())
    lengths = distinct.groupBy(F.size("grid").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    length = lengths["length"] if lengths else 0
    model = fit(distinct.where(F.size("grid") == length), components)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if model is None or not len(model.values) or not batch.num_rows:
                continue
            grid, k = _matrix(batch.column(1)), len(model.values)
            away = model.from_mean(grid)
            fits = (away.astype(float) ** 2).sum(axis=1) < 2.0**62
            squares = np.where(fits[:, None], away, 0)
            deviation = pa.array((squares * squares).sum(axis=1), pa.int64(), mask=~fits)
            row, count = np.repeat(np.arange(len(grid)), k), len(grid)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(row)),
                    pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), count)),
                    pa.array(np.full(count * k, model.n, np.int64)),
                    deviation.take(pa.array(row)),
                    pa.array(model.apply(grid).ravel()),
                    pa.array(np.tile(model.explained, count)),
                    pa.array(np.full(count * k, model.identity_error)),
                ],
                ["id", "component", "n", "deviation", "whitened", "explained", "identity_error"],
            )

    id_type = rows.schema["id"].dataType.simpleString()
    schema = f"id {id_type}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    return rows.where(F.size("grid") == length).mapInArrow(run, schema)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """All usable embeddings on their 16 leading components."""
    return whitened(read_table(spark, data_dir, "embeddings")).withColumnRenamed("id", "vec_id")
