"""Size thresholds at which the library switches execution strategy.

Each can be overridden in the Spark session config. None of them affects results.
"""

from typing import NamedTuple

from pyspark.sql import SparkSession


class Limit(NamedTuple):
    """A threshold defined by a Spark config key (``setting``) and its ``default`` value."""

    setting: str
    default: int

    def of(self, spark: SparkSession) -> int:
        """Return the value configured in the session, or the default if it is unset."""
        return int(spark.conf.get(self.setting, str(self.default)))


# Minimum row count for a key to be treated as skewed and split across tasks.
HOT_KEY_ROWS = Limit("spark.tidecast.hotKeyRows", 100_000)
# Groups with more values compute quantiles by distributed ranking instead of in memory.
MAX_GROUP_VALUES = Limit("spark.tidecast.maxGroupValues", 250_000)
# Forecasts with more sample paths compute quantiles by distributed ranking instead of in memory.
MAX_FORECAST_PATHS = Limit("spark.tidecast.maxForecastPaths", 2000)
# Larger lookup tables use a shuffle join instead of a broadcast join.
MAX_BROADCAST_BYTES = Limit("spark.tidecast.maxBroadcastBytes", 32 << 20)
# Larger text files are read in input splits instead of as whole files.
WHOLE_FILE_BYTES = Limit("spark.tidecast.wholeFileBytes", 16 << 20)
# Tree nodes with more rows are split using a distributed aggregation instead of within a single task.
MAX_SUBTREE_ROWS = Limit("spark.tidecast.maxSubtreeRows", 1_000_000)
# Longer histories are streamed to the model in chunks of this many rows instead of being packed into one row.
MAX_HISTORY_ROWS = Limit("spark.tidecast.maxHistoryRows", 50_000)
# Shard states whose total size over all training rounds exceeds this are merged on executors instead of collected.
MAX_COLLECTED_BYTES = Limit("spark.tidecast.maxCollectedBytes", 128 << 20)
# Time grids whose total row count may exceed this are distributed across more tasks.
GRID_ROWS_PER_TASK = Limit("spark.tidecast.gridRowsPerTask", 4_000_000)
# Maximum input size per core for one streaming micro-batch.
STREAM_BYTES_PER_CORE = Limit("spark.tidecast.streamBytesPerCore", 512 << 20)
