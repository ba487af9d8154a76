"""Distributed row numbering for a few very large groups, without sorting any group in one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstream.settings import get_shuffle_partitions


def add_row_number(
    df: DataFrame, group_col: str, key_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Add ``output_col``, a gapless 0-based row number per ``group_col``, in key hash order.

    The leading bits of the hash of ``key_cols`` split each group into more buckets than there are
    tasks. Each bucket is numbered independently, offset by the row count of the preceding buckets.
    ``df`` is scanned twice, the first time only for the group and key columns. Rows with equal
    keys get consecutive numbers in arbitrary order.
    """
    sort_hash = F.xxhash64(F.lit(output_col), *key_cols)
    bucket_bits = get_shuffle_partitions(df.sparkSession).bit_length() + 1
    bucketed_rows = df.drop(output_col).select(
        F.struct("*").alias("row"),
        F.col(group_col).alias("group"),
        F.shiftright(sort_hash, 64 - bucket_bits).alias("cell"),
        sort_hash.alias("order"),
        F.struct(*key_cols).alias("identity"),
    )
    running_count = F.sum("count").over(Window.partitionBy("group").orderBy("cell"))
    bucket_offsets = (
        bucketed_rows.groupBy("group", "cell")
        .count()
        .withColumn("before", running_count - F.col("count"))
    )
    local_row_number = F.row_number().over(
        Window.partitionBy("group", "cell").orderBy("order", "identity")
    )
    row_number = F.col("before") + local_row_number - 1
    return bucketed_rows.join(bucket_offsets, ["group", "cell"]).select(
        "row.*", row_number.alias(output_col)
    )
