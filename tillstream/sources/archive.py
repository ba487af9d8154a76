"""The raw archive: enriched sales as flat JSON Lines records, with null fields omitted."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillstream.functions.json_objects import parse_object
from tillstream.schemas import ARCHIVE_LINE_SCHEMA, RAW_SCHEMA, record
from tillstream.sinks.tables import VersionedTable
from tillstream.sources.tables import file_stream_reader

# Columns whose JSON field name differs from the column name.
_COLUMN_TO_FIELD = {"pps": "PPS"}
_FIELD_TO_COLUMN = {field: column for column, field in _COLUMN_TO_FIELD.items()}

ALL_COLUMNS = tuple(RAW_SCHEMA.names)


def json_schema(columns: Sequence[str] = ALL_COLUMNS) -> StructType:
    return record(
        **{
            _COLUMN_TO_FIELD.get(name, name): RAW_SCHEMA[name].dataType
            for name in columns
        }
    )


def with_field_names(sales: DataFrame) -> DataFrame:
    return sales.withColumnsRenamed(_COLUMN_TO_FIELD)


def with_column_names(sales: DataFrame) -> DataFrame:
    return sales.withColumnsRenamed(_FIELD_TO_COLUMN)


def archive_copy_table(
    spark: SparkSession, path: str, columns: Sequence[str]
) -> VersionedTable:
    """Return a JSON table for a rewritten archive, with ``columns`` and the source ``line_id``."""
    schema = record(ARCHIVE_LINE_SCHEMA["line_id"], *json_schema(columns))
    return VersionedTable(spark, path, schema, "json")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read sales from a directory written by the archive stream."""
    return with_column_names(spark.read.schema(json_schema()).json(path))


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read an archive as raw lines, each with a ``line_id``, ``file_name`` and ``json_line``."""
    return spark.read.text(path).select(
        F.monotonically_increasing_id().alias("line_id"),
        "_metadata.file_name",
        F.col("value").alias("json_line"),
    )


def read_archive_stream(
    spark: SparkSession, path: str, columns: Sequence[str]
) -> DataFrame:
    """Stream ``columns`` from an archive directory, reading only committed files."""
    return with_column_names(file_stream_reader(spark, json_schema(columns)).json(path))


def parse_lines(lines: DataFrame, columns: Sequence[str] = ALL_COLUMNS) -> DataFrame:
    """Parse possibly malformed ``json_line`` values, adding ``readable`` and typed ``columns``."""
    parsed = lines.withColumn(
        "_sale", parse_object(F.col("json_line"), json_schema(columns))
    )
    is_valid = F.col("_sale").isNotNull().alias("readable")
    return with_column_names(parsed.select(*lines.columns, is_valid, "_sale.*"))


def parse_valid_records(
    lines: DataFrame, columns: Sequence[str] = ALL_COLUMNS
) -> DataFrame:
    """Return the lines that are a single valid JSON object, with typed ``columns`` added."""
    return parse_lines(lines, columns).filter("readable").drop("readable")


def unreadable_lines(lines: DataFrame) -> DataFrame:
    """Return the malformed lines that :func:`parse_valid_records` drops."""
    return (
        parse_lines(lines, columns=()).filter(~F.col("readable")).select(*lines.columns)
    )
