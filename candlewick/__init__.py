"""candlewick: market-data analytics on Spark DataFrames.

Raw feeds (ticks, quotes, candle messages, history pages, broker bars,
account callbacks and statement documents) are turned into bars,
indicators, signals, positions, performance reports, screens, order-intent
tables and forecasts for every symbol at once.  Library functions are plain
``DataFrame -> DataFrame`` transforms; the ``plans`` package wires them into
named jobs that read a folder of Parquet tables.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming", "session"]

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Ship the package's task code with each task, so executors run the
# per-batch kernels without the package being installed on them.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
