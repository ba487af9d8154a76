"""Helpers for reading, projecting and filtering document tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.storage import materialize_as_table


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a single file or a directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def sanitise_text(column_name: str) -> Column:
    """Cast a column to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column_name).cast("string"), F.lit("")))


def drop_null_ids(docs: DataFrame) -> DataFrame:
    """Drop rows with a null ``doc_id``, since results cannot reference them."""
    return docs.filter(F.col("doc_id").isNotNull())


def select_texts(docs: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select ``doc_id``, sanitised ``text`` and ``extra_columns`` from rows with a non-null id.

    This projection prevents the caller's other columns from colliding with an operator's own.
    """
    return drop_null_ids(docs).select(
        F.col("doc_id").cast("long").alias("doc_id"),
        sanitise_text("text").alias("text"),
        *extra_columns,
    )


def exclude_docs(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    """Drop rows whose ``doc_id`` is null or in ``excluded_docs``, leaving the rest unchanged."""
    # Materialising the ids gives Spark their size, so it can broadcast a small set and avoid shuffling text.
    excluded_ids = materialize_as_table(excluded_docs.select("doc_id"))
    return drop_null_ids(
        docs.join(excluded_ids, docs["doc_id"] == excluded_ids["doc_id"], "left_anti")
    )
