"""Tuning settings, read from the Spark session. They do not affect exact results."""

from dataclasses import dataclass

from pyspark.sql import SparkSession

_MIB = 1 << 20


@dataclass(frozen=True)
class Setting:
    """An integer session setting with a default value."""

    key: str
    default: int

    def get(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Input file bytes per cluster core in each micro-batch.
BATCH_BYTES_PER_CORE = Setting("spark.tillstream.batchBytesPerCore", 128 * _MIB)

# Maximum measured size at which a lookup table is broadcast rather than shuffled.
BROADCAST_BYTES = Setting("spark.tillstream.broadcastBytes", 32 * _MIB)

# Rows of a single key per window partition in ordered computations.
BLOCK_ROWS = Setting("spark.tillstream.blockRows", 8192)

# Maximum size at which a merged table is fully rewritten on every batch.
REWRITE_BYTES = Setting("spark.tillstream.rewriteBytes", 64 * _MIB)

# Compaction fan-in for append-only tables: batches (or compacted folders) merged into one folder.
ROLL_UP_BATCHES = Setting("spark.tillstream.rollUpBatches", 32)

# Cores per state partition of a running total. Each task emits one partial aggregate per group, so
# a partition receives the same small number of rows per batch regardless of cluster size.
CORES_PER_TOTALS_PARTITION = Setting("spark.tillstream.coresPerTotalsPartition", 4)


def get_batch_bytes(spark: SparkSession) -> int:
    """Return the micro-batch size in bytes for this cluster when processing a backlog."""
    return BATCH_BYTES_PER_CORE.get(spark) * spark.sparkContext.defaultParallelism


def get_totals_partitions(spark: SparkSession) -> int:
    """Return a running total's state partition count. Checkpoints retain their initial count."""
    return max(
        2,
        spark.sparkContext.defaultParallelism // CORES_PER_TOTALS_PARTITION.get(spark),
    )


def get_keyed_state_partitions(spark: SparkSession) -> int:
    """Return the partition count for unbounded state: the session setting, or one per core."""
    configured_partitions = spark.conf.get("spark.sql.shuffle.partitions", None)
    return int(configured_partitions or spark.sparkContext.defaultParallelism)


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
