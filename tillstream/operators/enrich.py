"""Enrich each sale with a user id, product variant, card type, amount and date."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.functions.dates import epoch_date, epoch_text, year_of_text
from tillstream.functions.draws import DEFAULT_SAMPLER, Sampler
from tillstream.operators.messages import SALE_FIELDS, sales
from tillstream.schemas import RAW_SCHEMA

# Maximum numeric suffixes appended to usernames and product ids.
MAX_USER_SUFFIX = 1000
MAX_PRODUCT_SUFFIX = 100

# Enriched columns derived from a payload field with a different name.
_SOURCE_FIELD_BY_COLUMN = {
    "first_name": "first",
    "last_name": "last",
    "user_id": "username",
    "tran_date": "registered",
    "tran_year": "registered",
}


def enrich_sales(
    messages: DataFrame,
    columns: Sequence[str] = tuple(RAW_SCHEMA.names),
    sampler: Sampler = DEFAULT_SAMPLER,
) -> DataFrame:
    """Return one row per sale with ``columns``, parsing only the payload fields they require.

    Supports the 30 raw columns, ``tran_year`` and the columns for a sale's position in the topic.
    """

    def add_random_suffix(field: str, tag: str, max_suffix: int) -> Column:
        return F.concat(field, sampler.whole_number(tag, max_suffix).cast("string"))

    builders = {
        "user_id": lambda: add_random_suffix("username", "user", MAX_USER_SUFFIX),
        "product_id": lambda: add_random_suffix(
            "product_id", "prod", MAX_PRODUCT_SUFFIX
        ),
        "tran_card_type": lambda: sampler.item("card", F.col("tran_card_type")),
        "tran_amount": lambda: sampler.share("amt", F.col("tran_amount")),
        "tran_date": lambda: epoch_text("registered"),
        "tran_year": lambda: F.year(epoch_date("registered")),
    }
    source_fields = {name: _SOURCE_FIELD_BY_COLUMN.get(name, name) for name in columns}
    required_fields = {*source_fields.values(), *sampler.payload_fields}
    return sales(
        messages, [field for field in SALE_FIELDS if field in required_fields]
    ).select(
        *(
            (
                builders[name]() if name in builders else F.col(source_fields[name])
            ).alias(name)
            for name in columns
        )
    )


def with_year(stored_sales: DataFrame) -> DataFrame:
    """Add ``tran_year`` to sales read from a store; it is null where ``tran_date`` is invalid."""
    return stored_sales.withColumn("tran_year", year_of_text(F.col("tran_date")))
