"""Size thresholds that select execution strategies. They do not affect results."""

import math
from typing import NamedTuple

from pyspark.sql import SparkSession


class Setting(NamedTuple):
    """An integer setting that can be overridden in the Spark configuration."""

    key: str
    default: int

    def get(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Maximum measured size of a table that is broadcast in full.
BROADCAST_BYTES = Setting("spark.reelmart.broadcastBytes", 64 * 1024 * 1024)

# Approximate row count at which a key is hot, so joins and running aggregates split it across tasks.
# If 0, use the number of typical-size rows that fit in Spark's advisory partition size.
HOT_KEY_ROWS = Setting("spark.reelmart.hotKeyRows", 0)
TYPICAL_ROW_BYTES = 256

# Skew handling covers only the top N hot keys, so any other key has less than 1/N of all rows.
MAX_HOT_KEYS = Setting("spark.reelmart.hotKeys", 10_000)

# A raw folder with more records than this is written as multiple files by multiple tasks.
RECORDS_PER_FILE = Setting("spark.reelmart.recordsPerFile", 20_000)

# Target number of records per task when landing raw files.
RECORDS_PER_TASK = Setting("spark.reelmart.recordsPerTask", 100_000)

# Out-degree above which a graph node's edges are split across tasks.
EDGES_PER_RELAY = Setting("spark.reelmart.edgesPerRelay", 1_000_000)

# Skip all-pairs expansion for wide (high-degree) visitors, who have watched more than this many videos.
WIDE_VISITOR_VIDEOS = Setting("spark.reelmart.wideVisitorVideos", 128)

# Target number of (visitor, video) candidates scored per recommender task.
CANDIDATES_PER_TASK = Setting("spark.reelmart.offersPerTask", 500_000)

# Maximum number of input files per streaming micro-batch.
FILES_PER_BATCH = Setting("spark.reelmart.filesPerBatch", 10_000)

# Number of tasks that call the live API concurrently. Tune it to the host's rate limit.
PARALLEL_REQUESTS = Setting("spark.reelmart.parallelRequests", 8)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def hot_key_rows(spark: SparkSession) -> int:
    advisory_size = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    partition_bytes = getattr(
        spark._jvm, "org.apache.spark.network.util.JavaUtils"
    ).byteStringAsBytes(advisory_size)
    return HOT_KEY_ROWS.get(spark) or max(partition_bytes // TYPICAL_ROW_BYTES, 1)


def task_count(spark: SparkSession) -> int:
    """Return the number of tasks needed to use all cores, allowing for a cluster to scale up."""
    sc = spark.sparkContext
    if sc.master.startswith("local"):
        return sc.defaultParallelism
    return max(sc.defaultParallelism, shuffle_partitions(spark))


def task_count_for_rows(
    spark: SparkSession, row_count: int, rows_per_task: Setting
) -> int:
    """Return a task count that uses all cores and limits each task to roughly `rows_per_task` rows."""
    return max(task_count(spark), math.ceil(row_count / rows_per_task.get(spark)))
