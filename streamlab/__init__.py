"""streamlab: event-stream and log jobs on Spark DataFrames.

Jobs live in :mod:`streamlab.plans` and take ``(spark, data_dir)``; their
building blocks are in :mod:`streamlab.functions` (column expressions),
:mod:`streamlab.operators` (DataFrame operators), :mod:`streamlab.sources`,
:mod:`streamlab.sinks` and :mod:`streamlab.streaming` (live forms).
"""

__version__ = "0.1.0"
