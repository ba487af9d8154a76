"""Detect and recover mistyped values ("misfits"), which decoding discards.

Both mistyped and missing fields decode to null. Reparsing the field as a string distinguishes
the two cases, and is done only for messages that contain such a null.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tillstream.functions.dates import epoch_seconds_of_text
from tillstream.functions.json_objects import parse_object
from tillstream.functions.text import decimal_number
from tillstream.operators.messages import (
    SALE_ID_COLUMNS,
    decode,
    explode_users,
    payload_text,
    count_payload_sales,
    count_users_with_field,
)
from tillstream.schemas import STRING, record

# The user and ``tran_detail`` fields that can have a type mismatch.
_USER_FIELDS = {"zip": "location.zip", "registered": "registered", "dob": "dob"}
_DETAIL_FIELDS = ("tran_card_type", "tran_amount")
_TYPED_FIELDS = (*_USER_FIELDS, *_DETAIL_FIELDS)

# The same fields as strings, which accept any JSON value.
_STRING_FIELDS_SCHEMA = record(
    results=ArrayType(
        record(user=record(location=record(zip=STRING), registered=STRING, dob=STRING))
    ),
    tran_detail=record(tran_card_type=STRING, tran_amount=STRING),
)

# Up to ten letters, digits, spaces and hyphens with at least one digit, such as "K1A 0B1".
_POSTAL_CODE_PATTERN = r"\A(?=.{0,9}\d)[0-9A-Za-z][0-9A-Za-z -]{0,9}\z"

# Any non-empty string except a JSON array, object or boolean.
_CARD_NAME_PATTERN = r"\A(?!(?:true|false)\z)[^\[{]"


def summarize_field_quality(messages_df: DataFrame) -> DataFrame:
    """Count sales with valid, mistyped and missing values per producer version and typed field."""

    def build_field_counts(field: str) -> Column:
        valid_count = _count_sales_with_field("payload", field)
        present_count = F.greatest(
            valid_count, _count_sales_with_field("as_text", field)
        )
        return F.struct(
            F.lit(field).alias("field_name"),
            F.sum(valid_count).alias("valid_count"),
            (F.sum(present_count) - F.sum(valid_count)).alias("misfit_count"),
            (F.sum(count_payload_sales()) - F.sum(present_count)).alias("absent_count"),
        )

    return (
        _decode_with_string_fallback(messages_df, ["version"])
        .groupBy("payload.version")
        .agg(F.array(*map(build_field_counts, _TYPED_FIELDS)).alias("tallies"))
        .select("version", F.inline("tallies"))
    )


def recover_mistyped_sales(messages_df: DataFrame) -> DataFrame:
    """Return sales with a recoverable mistyped value, with their five typed fields after recovery.

    Handles quoted and alphanumeric postal codes (so ``zip`` is a string here), dates as strings
    or in milliseconds, a single card type instead of an array, and quoted amounts. ``recovered``
    lists the recovered fields; the others keep their decoded values.
    """
    sales_df = explode_users(
        _decode_with_string_fallback(messages_df).filter(F.col("as_text").isNotNull())
    )
    sales_df = sales_df.withColumn("sent", F.get("as_text.results", "user_pos")["user"])

    postal_code = F.col("sent.location.zip")
    card_type = F.col("as_text.tran_detail.tran_card_type")
    amount = decimal_number(F.col("as_text.tran_detail.tran_amount"))
    decoded_values = F.struct(
        F.col("user.location.zip").cast(STRING).alias("zip"),
        "user.registered",
        "user.dob",
        "payload.tran_detail.*",
    )
    lenient_values = F.struct(
        F.when(postal_code.rlike(_POSTAL_CODE_PATTERN), postal_code).alias("zip"),
        epoch_seconds_of_text(F.col("sent.registered")).alias("registered"),
        epoch_seconds_of_text(F.col("sent.dob")).alias("dob"),
        F.when(card_type.rlike(_CARD_NAME_PATTERN), F.array(card_type)).alias(
            "tran_card_type"
        ),
        F.when(F.abs(amount) < math.inf, amount).alias("tran_amount"),
    )
    parsed_df = sales_df.select(
        *SALE_ID_COLUMNS,
        decoded_values.alias("decoded"),
        lenient_values.alias("lenient"),
    )

    coalesced_cols = (
        F.coalesce(f"decoded.{name}", f"lenient.{name}") for name in _TYPED_FIELDS
    )
    recovered_names = (
        F.when(F.isnull(f"decoded.{name}") & F.isnotnull(f"lenient.{name}"), name)
        for name in _TYPED_FIELDS
    )
    return (
        parsed_df.select(
            *SALE_ID_COLUMNS, *coalesced_cols, F.concat_ws(",", *recovered_names)
        )
        .toDF(*SALE_ID_COLUMNS, *_TYPED_FIELDS, "recovered")
        .filter(F.col("recovered") != "")
    )


def _decode_with_string_fallback(
    messages_df: DataFrame, extra_fields: Sequence[str] = ()
) -> DataFrame:
    """Decode messages with sales into ``payload``, plus ``as_text`` if a typed field is null."""
    min_valid_count = F.least(
        *(_count_sales_with_field("payload", field) for field in _TYPED_FIELDS)
    )
    text_to_reparse = F.when(min_valid_count < count_payload_sales(), payload_text())
    return (
        decode(messages_df, [*extra_fields, *_TYPED_FIELDS])
        .filter(count_payload_sales() > 0)
        .withColumn("as_text", parse_object(text_to_reparse, _STRING_FIELDS_SCHEMA))
    )


def _count_sales_with_field(struct_col: str, field: str) -> Column:
    """Count a message's sales that have a non-null ``field`` in ``struct_col``."""
    if field in _USER_FIELDS:
        return count_users_with_field(
            f"{struct_col}.results.user.{_USER_FIELDS[field]}"
        )
    return F.when(
        F.isnotnull(f"{struct_col}.tran_detail.{field}"), count_payload_sales()
    ).otherwise(0)
