"""Builders for small document tables. All texts are synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names that operators use internally, plus one that needs quoting.
CLASHING_COLUMNS = (
    "row count length size group cell order identity digest kept keep_id score node set tokens "
    "role version piece start ids excerpt words number shard prediction language a.b"
).split()


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a three-partition DataFrame of ``(doc_id, text)`` rows plus ``CLASHING_COLUMNS``."""
    rdd = spark.sparkContext.parallelize(rows, 3)
    return with_clashing_columns(spark.createDataFrame(rdd, "doc_id long, text string"))


def with_clashing_columns(df: DataFrame) -> DataFrame:
    extra_columns = [name for name in CLASHING_COLUMNS if name not in df.columns]
    return df.select(
        "*", *(F.lit("the caller's own").alias(name) for name in extra_columns)
    )


def words(seed: object, count: int) -> list[str]:
    """Generate random words, deterministically for a given ``seed``."""
    rng = random.Random(repr(seed))
    return [
        "".join(rng.choices("abcdefghijklmnopé", k=rng.randint(3, 9)))
        for _ in range(count)
    ]


def make_text(seed: object, word_count: int) -> str:
    return " ".join(words(seed, word_count))


def make_edge_case_rows(first_id: int = 10_000) -> list[tuple]:
    """Build rows covering nulls, empty, blank and very long texts, a duplicate, and extreme IDs."""
    texts = [
        None,
        "",
        " \t\r\n",
        "x",
        "\0",
        "😀 ñ 中文    text ",
        make_text("long", 40_000),
    ]
    duplicate_row = (first_id - 1, make_text("repeated", 60))
    return [
        *enumerate(texts, first_id),
        duplicate_row,
        duplicate_row,
        (None, make_text("nameless", 60)),
        (2**63 - 1, make_text("last", 9)),
        (-(2**63), make_text("first", 9)),
    ]


def normalise_rows(rows: list[tuple]) -> list[tuple]:
    """Drop rows with a null ID and replace null texts with empty strings, as the operators do."""
    return [(doc_id, text or "") for doc_id, text in rows if doc_id is not None]
