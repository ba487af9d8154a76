"""Erase inactive customers' personal data (PII) while preserving all sales metrics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.functions.dates import DAY, seconds_between
from tillstream.functions.text import customer_of
from tillstream.operators.customers import with_customer
from tillstream.operators.lookup import LookupTable
from tillstream.operators.messages import sales
from tillstream.schemas import DETAIL_WRITE_SCHEMA, RAW_SCHEMA
from tillstream.sinks.tables import replace_table
from tillstream.sources import archive

# Allowlist of columns to preserve, so any column added later is erased by default.
_NON_PII_COLUMNS = {
    "line_id",
    "nationality",
    "tran_card_type",
    "tran_date",
    "product_id",
    "tran_amount",
    "written_at",
}


class PiiEraser:
    """Erases PII unless the customer has a sale in ``messages`` or a recent row in ``details``.

    A row is recent if it was written at most ``max_idle_days`` before the latest one.
    """

    def __init__(
        self, messages: DataFrame, details: DataFrame, max_idle_days: int = 30
    ):
        age_seconds = seconds_between(
            "written_at", details.agg(F.max("written_at")).scalar()
        )
        recent_emails = details.filter(age_seconds <= max_idle_days * DAY).select(
            "email"
        )
        customers = with_customer(
            recent_emails.union(sales(messages, ["email"]).select("email"))
        )
        active_customers = customers.select(
            "customer", F.lit(True).alias("active")
        ).distinct()
        self._active = LookupTable(active_customers, ["customer"])

    def erased(self, df: DataFrame) -> DataFrame:
        """Set PII columns to null unless the row's ``email`` belongs to an active customer."""
        flagged = self._active.attach(
            df.withColumn("customer", customer_of(F.col("email")))
        )
        pii_columns = (name for name in df.columns if name not in _NON_PII_COLUMNS)
        redacted_columns = {
            name: F.when(F.col("active"), F.col(name)) for name in pii_columns
        }
        return flagged.withColumns(redacted_columns).select(df.columns)

    def rewrite(self, details: DataFrame, lines: DataFrame, path: str) -> DataFrame:
        """Write redacted copies of both stores under ``path``, and report the rows read back.

        Unknown fields and malformed lines could contain PII, so they are dropped.
        """
        new_details = replace_table(self.erased(details), f"{path}/detail")
        table = archive.archive_copy_table(
            lines.sparkSession, f"{path}/archive", RAW_SCHEMA.names
        )
        records = archive.parse_valid_records(lines).select(
            "line_id", *RAW_SCHEMA.names
        )
        table.replace(archive.with_field_names(self.erased(records)))
        new_records = archive.with_column_names(table.read())

        report = _with_audit_columns(
            new_details, "detail", DETAIL_WRITE_SCHEMA.names
        ).unionByName(
            _with_audit_columns(new_records, "archive", RAW_SCHEMA.names),
            allowMissingColumns=True,
        )
        return report.select(
            "store_name", "line_id", *DETAIL_WRITE_SCHEMA.names, "filled_fields"
        )


def _with_audit_columns(
    df: DataFrame, store_name: str, fields: Sequence[str]
) -> DataFrame:
    non_null_count = sum(F.col(name).isNotNull().cast("int") for name in fields)
    return df.withColumns(
        {"store_name": F.lit(store_name), "filled_fields": non_null_count}
    )
