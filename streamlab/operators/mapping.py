"""Per-partition transforms that need a resource, with an exact count of processed rows.

Most transforms are column expressions.  When a step needs something opened
once per task (a model, a connection, a dictionary file), :func:`counted_map`
runs it with ``mapInPandas``: ``setup`` is called once per partition,
``transform`` on every Arrow batch, and ``teardown`` in a ``finally`` block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame

from streamlab.sinks.counted import read_counted, write_counted


def counted_map(
    df: DataFrame,
    transform: Callable[[pd.DataFrame, object], pd.DataFrame],
    schema: str,
    path: str,
    setup: Callable[[], object] | None = None,
    teardown: Callable[[object], None] | None = None,
) -> tuple[DataFrame, int]:
    """Write ``transform(batch, resource)`` of every batch to the new table ``path``; that table and its number of rows.

    ``transform`` returns a row for each one it gets, so this is also the number
    of rows processed.  Repeated tasks count once.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        resource = setup() if setup else None
        try:
            for batch in batches:
                yield transform(batch, resource)
        finally:
            if teardown:
                teardown(resource)

    rows = write_counted(df.mapInPandas(run, schema), path)
    return read_counted(df.sparkSession, path), rows
