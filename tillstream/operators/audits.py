"""Topic audits: schema drift, data loss, late messages and partition skew."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType

from tillstream.functions.dates import seconds_between, utc_date
from tillstream.functions.json_objects import parse_object
from tillstream.operators.messages import (
    decode,
    payload_bytes,
    payload_text,
    count_payload_sales,
    count_users_with_field,
)
from tillstream.operators.ordered import (
    preceding_max,
    previous_value,
    with_running_aggregates,
)
from tillstream.schemas import (
    PAYLOAD_SCHEMA,
    STRING,
    TRAN_DETAIL_SCHEMA,
    USER_SCHEMA,
    record,
)

# Parse the payload's nested objects as maps so that any field name is accepted.
_PAYLOAD_MAP_SCHEMA = record(
    results=ArrayType(record(user=MapType(STRING, STRING))),
    tran_detail=MapType(STRING, STRING),
)


def find_unknown_fields(messages: DataFrame) -> DataFrame:
    """Return payload fields not in the schema, with message counts and first/last seen times."""
    parsed = messages.withColumn(
        "objects", parse_object(payload_text(), _PAYLOAD_MAP_SCHEMA)
    )
    users = F.array_compact("objects.results.user")
    locations = {
        "top": (F.json_object_keys(payload_text()), PAYLOAD_SCHEMA),
        "tran_detail": (F.map_keys("objects.tran_detail"), TRAN_DETAIL_SCHEMA),
        "user": (
            F.flatten(F.transform(users, lambda user: F.map_keys(user))),
            USER_SCHEMA,
        ),
    }
    unknown_by_location = (
        F.struct(F.lit(location), F.array_except(observed_fields, F.lit(schema.names)))
        for location, (observed_fields, schema) in locations.items()
    )
    return (
        parsed.filter(F.col("objects").isNotNull())
        .select(
            "msg_timestamp",
            F.inline(F.array(*unknown_by_location)).alias("place", "names"),
        )
        .withColumn("field_name", F.explode("names"))
        .groupBy("place", "field_name")
        .agg(
            F.count("*").alias("message_count"),
            F.min("msg_timestamp").alias("first_seen"),
            F.max("msg_timestamp").alias("last_seen"),
        )
    )


def daily_funnel(messages: DataFrame) -> DataFrame:
    """Count the messages and sales reaching each stage of the dashboard pipeline, by send date."""
    sale_count = count_payload_sales()
    dated_sale_count = count_users_with_field("payload.results.user.registered")
    has_amount = F.col("payload.tran_detail.tran_amount").isNotNull()
    has_country = F.col("payload.nationality").isNotNull()
    return (
        decode(messages, ["registered", "nationality", "tran_amount"])
        .groupBy(utc_date("msg_timestamp").alias("sent_day"))
        .agg(
            F.count("*").alias("message_count"),
            F.count("payload").alias("readable_messages"),
            F.count_if(sale_count > 0).alias("messages_with_sales"),
            F.sum(sale_count).alias("sale_count"),
            F.sum(F.when(has_amount, dated_sale_count).otherwise(0)).alias(
                "in_year_view"
            ),
            F.sum(F.when(has_country, sale_count).otherwise(0)).alias(
                "in_country_view"
            ),
        )
    )


def find_offset_gaps(messages: DataFrame) -> DataFrame:
    """Return the offset ranges missing between consecutive messages in each partition."""
    lagged = with_running_aggregates(
        messages.select("msg_partition", "msg_offset", "msg_timestamp"),
        ["msg_partition"],
        "msg_offset",
        offset_before=previous_value(F.col("msg_offset")),
        time_before=previous_value(F.col("msg_timestamp")),
    )
    missing_count = F.col("msg_offset") - F.col("offset_before") - 1
    return lagged.filter(missing_count > 0).select(
        "msg_partition",
        (F.col("offset_before") + 1).alias("gap_start"),
        (F.col("msg_offset") - 1).alias("gap_end"),
        missing_count.alias("missing_count"),
        "time_before",
        F.col("msg_timestamp").alias("time_after"),
    )


def find_late_messages(messages: DataFrame, tolerance_seconds: float) -> DataFrame:
    """Return the messages that are more than ``tolerance_seconds`` late.

    Lateness is measured against the latest timestamp at any lower offset in the same partition.
    """
    with_max_timestamp = with_running_aggregates(
        messages.select("msg_partition", "msg_offset", "msg_timestamp"),
        ["msg_partition"],
        "msg_offset",
        newest_before=preceding_max(F.col("msg_timestamp")),
    )
    lateness = with_max_timestamp.withColumn(
        "late_seconds", seconds_between("msg_timestamp", "newest_before")
    )
    return lateness.filter(F.col("late_seconds") > tolerance_seconds)


def summarize_partition_load(messages: DataFrame) -> DataFrame:
    """Return each partition's message count, payload bytes and most frequent key.

    Ties go to the smallest key. ``top_key`` is null if no message in the partition has a key.
    """
    key_stats = messages.groupBy("msg_partition", "msg_key").agg(
        F.count("*").alias("messages"), F.sum(payload_bytes()).alias("bytes")
    )
    sort_key = F.struct((-F.col("messages")).alias("order"), "msg_key", "messages")
    top_key = F.min(F.when(F.col("msg_key").isNotNull(), sort_key))
    return key_stats.groupBy("msg_partition").agg(
        F.sum("messages").alias("message_count"),
        F.sum("bytes").alias("payload_bytes"),
        F.count("msg_key").alias("key_count"),
        top_key["msg_key"].alias("top_key"),
        (top_key["messages"] / F.sum("messages")).alias("top_key_share"),
    )
