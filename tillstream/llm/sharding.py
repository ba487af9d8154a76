"""Shard records by weighted rendezvous hashing, using only native Spark expressions.

Each shard scores a record as ``weight / -ln(u)``, where ``u`` is a uniform hash of the record's
key and the shard index, and the highest score wins (Schindelhauer and Schomaker, "Weighted
distributed hash tables", 2005). Shards receive records in proportion to their weights. Scores are
independent, so adding, draining or reweighting a shard only moves records into or out of it.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.llm.numbering import add_row_number

_UNIFORM_BITS = 52


def shard_for_key(key: Column, weights: Sequence[float]) -> Column:
    """Return the index of the shard that ``key`` is assigned to. A weight of 0 drains a shard.

    Keys are hashed as strings, so widening the key type does not change assignments. Null is
    treated as a regular key.
    """
    if not any(weights) or not all(0 <= weight < math.inf for weight in weights):
        raise ValueError(
            "weights must be finite and not negative, and one must be positive"
        )
    shard_weights = F.lit([float(weight) for weight in weights])

    def score_shard(key_hash: Column, shard: Column) -> Column:
        hash_bits = F.shiftrightunsigned(
            F.xxhash64(key_hash, shard), 64 - _UNIFORM_BITS
        )
        uniform = (hash_bits + 0.5) / 2.0**_UNIFORM_BITS
        return F.struct(
            (shard_weights[shard] / -F.ln(uniform)).alias("bid"), shard.alias("shard")
        )

    key_hashes = F.array_repeat(F.xxhash64(key.cast("string")), len(weights))
    return F.array_max(F.transform(key_hashes, score_shard))["shard"]


def assign_shards(
    records: DataFrame,
    weights: Sequence[float],
    key: str = "doc_id",
    id_col: str = "doc_id",
) -> DataFrame:
    """Assign each record a ``shard`` by ``key`` and a ``slot`` within it, contiguous from 0.

    Slots are ordered by a hash of ``id_col``, giving each shard a deterministic pseudorandom
    order. Records that share a ``key``, such as a host, go to the same shard regardless of skew.

    All rows are kept, including those with a null key. Duplicate rows get adjacent slots. No text
    is read, and empty input produces empty output. Other columns pass through; existing ``shard``
    and ``slot`` columns are overwritten.
    """
    sharded = records.withColumn("shard", shard_for_key(F.col(key), weights))
    return add_row_number(sharded, "shard", [id_col], "slot")


def find_moved_records(
    records: DataFrame,
    weights: Sequence[float],
    new_weights: Sequence[float],
    key: str = "doc_id",
) -> DataFrame:
    """Return ``key``, ``shard`` and ``new_shard`` for records reassigned by ``new_weights``."""
    return records.select(
        key,
        shard_for_key(F.col(key), weights).alias("shard"),
        shard_for_key(F.col(key), new_weights).alias("new_shard"),
    ).filter(F.col("shard") != F.col("new_shard"))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write a new ``shard=N`` partition per shard, sorted by slot across files in name order."""
    sorted_df = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)
