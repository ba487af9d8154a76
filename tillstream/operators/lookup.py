"""Skew-tolerant joins against a lookup table with one row per key."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.settings import BLOCK_ROWS, BROADCAST_BYTES, get_shuffle_partitions
from tillstream.storage import materialize

# Use several salt buckets per task to smooth out uneven hash partitioning.
_SALT_BUCKETS_PER_TASK = 8


class LookupTable:
    """A lookup table that is materialized and measured once for repeated joins on ``keys``."""

    def __init__(self, table: DataFrame, keys: Sequence[str]):
        self.table = materialize(table)
        self._keys = list(keys)
        row_bytes = F.octet_length(F.to_json(F.struct(*table.columns)))
        self._bytes = self.table.agg(F.sum(row_bytes)).first()[0] or 0

    def attach(self, df: DataFrame) -> DataFrame:
        """Left join ``df`` to the lookup table; null or unmatched keys get null lookup columns.

        Broadcasts the table if its measured size allows, and uses :func:`salted_join` otherwise.
        Streams fall back to a sort-merge join because their keys cannot be counted in advance.
        """
        if self._bytes <= BROADCAST_BYTES.get(self.table.sparkSession):
            return df.join(F.broadcast(self.table), self._keys, "left")
        if df.isStreaming:
            return df.join(self.table.hint("merge"), self._keys, "left")
        return salted_join(df, self.table, self._keys)


def salted_join(df: DataFrame, table: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left join ``df`` to ``table``, salting hot and null keys to spread them across tasks.

    The join keys of ``df`` are scanned an extra time to count them; ``df`` is not materialized.
    """
    keys = list(keys)
    # A key outside the `max_buckets` most frequent holds less than 1/max_buckets of the rows.
    # This cap bounds both the broadcast size and the replication of lookup rows.
    max_buckets = _SALT_BUCKETS_PER_TASK * get_shuffle_partitions(df.sparkSession)
    block_count = F.ceil(F.count("*") / BLOCK_ROWS.get(df.sparkSession))
    frequent_keys_df = (
        df.groupBy(*keys).agg(block_count.alias("_blocks")).filter(F.col("_blocks") > 1)
    )
    hot_keys_df = F.broadcast(
        materialize(frequent_keys_df.orderBy(F.desc("_blocks")).limit(max_buckets))
    )

    bucket_count = F.least(F.coalesce("_blocks", F.lit(1)), F.lit(max_buckets)).cast(
        "int"
    )
    has_null_key = reduce(or_, (F.col(key).isNull() for key in keys))
    # Derive the salt from the partition ID so it is stable across task retries.
    salt = F.spark_partition_id() % F.when(has_null_key, max_buckets).otherwise(
        bucket_count
    )
    left_df = df.join(hot_keys_df, keys, "left").withColumn("_salt", salt)
    right_df = table.join(hot_keys_df, keys, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), bucket_count - 1))
    )
    joined_df = left_df.join(
        right_df.drop("_blocks").hint("merge"), [*keys, "_salt"], "left"
    )
    return joined_df.drop("_salt", "_blocks")
