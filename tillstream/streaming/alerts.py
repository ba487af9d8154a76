"""Streaming alerts for purchase bursts and anomalous sales.

Both streams key their state by account and a short time window, and re-evaluate the whole window
when a micro-batch updates it. A batch therefore reads no other history, however late its sales
arrive, and the alerts do not depend on micro-batch boundaries.
"""

from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillstream.functions.dates import (
    HOUR,
    MICROS_PER_SECOND,
    MINUTE,
    period_index,
    seconds_between,
)
from tillstream.models.habits import flag_anomalies, build_customer_profiles, place
from tillstream.operators.customers import with_customer
from tillstream.operators.lookup import LookupTable
from tillstream.operators.messages import SALE_ORDER_COLUMNS, account_sales, sales
from tillstream.schemas import BOOLEAN, DOUBLE, TIMESTAMP, INT, LONG, STRING, record
from tillstream.sinks.routing import with_staging, with_transform
from tillstream.sinks.tables import BatchTable, MergeTable
from tillstream.streaming.runner import LIVE_TRIGGER, Trigger
from tillstream.streaming.state import InitialState, start_keyed_stream

_FLAG_COLUMNS = ("unusual_amount", "unusual_place", "unusual_pace")
_FLAGGED_SALE_SCHEMA = record(
    msg_partition=LONG,
    msg_offset=LONG,
    user_pos=INT,
    customer=STRING,
    msg_timestamp=TIMESTAMP,
    tran_amount=DOUBLE,
    usual_amount=DOUBLE,
    **dict.fromkeys(_FLAG_COLUMNS, BOOLEAN),
    place=record(state=STRING, city=STRING),
)
_EVALUATED_SALE_SCHEMA = record(
    *(field for field in _FLAGGED_SALE_SCHEMA if field.name != "unusual_pace")
)
_HOURLY_COUNT_SCHEMA = record(
    customer=STRING, hour=LONG, sales_in_hour=LONG, top_share=DOUBLE
)
_BURST_SCHEMA = record(username=STRING, alert_at=TIMESTAMP, sale_count=LONG)

# Maximum number of Arrow batches a task aggregates at once, to bound its memory usage.
_BATCHES_PER_COUNT = 100


def burst_table(spark: SparkSession, path: str) -> MergeTable:
    """Return a table with one alert per account and timestamp.

    Late-arriving sales can only increase an alert's ``sale_count``.
    """

    def merge_alerts(alerts: DataFrame) -> DataFrame:
        return alerts.groupBy("username", "alert_at").agg(
            F.max("sale_count").alias("sale_count")
        )

    return MergeTable(spark, path, _BURST_SCHEMA, merge_alerts)


def start_bursts(
    messages: DataFrame,
    table: MergeTable,
    checkpoint: str,
    trigger: Trigger = LIVE_TRIGGER,
    min_sales: int = 5,
    seconds: int = MINUTE,
) -> StreamingQuery:
    """Start a stream that writes purchase burst alerts to a :func:`burst_table`.

    A sale raises an alert if its account has at least ``min_sales`` in the trailing ``seconds``.
    """
    # A sale can fall in windows ending in its own time bucket or the next, so assign it to both.
    bucket = period_index("msg_timestamp", seconds)
    candidate_buckets = (
        _preaggregate_sales_by_timestamp(messages)
        .withColumn("served", F.explode(F.array(bucket, bucket + 1)))
        .groupBy("username", "served")
        .agg(
            F.collect_list(F.struct("msg_timestamp", "sales")).alias("instants"),
            F.sum("sales").alias("sales"),
        )
        .filter(F.col("sales") >= min_sales)
    )

    def detect_bursts(batch: DataFrame) -> DataFrame:
        window = Window.partitionBy("username", "served").orderBy(
            F.unix_micros("msg_timestamp")
        )
        expired_window = window.rangeBetween(
            Window.unboundedPreceding, -seconds * MICROS_PER_SECOND - 1
        )
        sales_sum = F.sum("sales")
        # Spark recomputes a sliding frame for every row; two cumulative frames take linear time.
        rolling_count = sales_sum.over(window) - F.coalesce(
            sales_sum.over(expired_window), F.lit(0)
        )
        return (
            batch.select("username", "served", F.inline("instants"))
            .groupBy("username", "served", "msg_timestamp")
            .agg(sales_sum.alias("sales"))
            .withColumn("sale_count", rolling_count)
            .filter((F.col("served") == bucket) & (F.col("sale_count") >= min_sales))
            .withColumnRenamed("msg_timestamp", "alert_at")
        )

    return start_keyed_stream(
        candidate_buckets,
        with_transform(detect_bursts, table.write),
        checkpoint,
        trigger,
    )


class AnomalyFlagTable:
    """Sales that deviate from their customer's profile, computed by joining two stored tables.

    ``sales`` holds every sale with its amount and location flags. ``hours`` holds each customer's
    hourly counts that exceed their ``top_pace`` and, under a null ``customer``, the overall hourly
    counts. ``unusual_pace`` is computed on read because late sales can flip it either way: the
    customer's own can push the hour over its threshold, while other customers' raise the threshold.
    """

    def __init__(self, sales: BatchTable, hours: MergeTable):
        self.sales = sales
        self.hours = hours

    def read(self) -> DataFrame:
        hourly_counts = self.hours.read()
        join_keys = ["customer", "hour"]
        overall_counts = hourly_counts.filter(F.col("customer").isNull()).select(
            "hour", "sales_in_hour"
        )
        flagged_hours = (
            hourly_counts.dropna(subset="customer")
            .join(overall_counts.toDF("hour", "all_sales_in_hour"), "hour")
            .filter(
                F.col("sales_in_hour") > F.col("top_share") * F.col("all_sales_in_hour")
            )
            .select(*join_keys, F.lit(True).alias("unusual_pace"))
        )
        evaluated_sales = self.sales.read().withColumn(
            "hour", period_index("msg_timestamp", HOUR)
        )
        sales_with_flags = (
            LookupTable(flagged_hours, join_keys)
            .attach(evaluated_sales)
            .fillna(False, ["unusual_pace"])
        )
        return sales_with_flags.filter(F.greatest(*_FLAG_COLUMNS)).select(
            *_FLAGGED_SALE_SCHEMA.names
        )


def flag_table(spark: SparkSession, path: str) -> AnomalyFlagTable:
    """Return a table with one row per anomalous sale, based on all sales received so far."""

    def merge_hourly_counts(counts: DataFrame) -> DataFrame:
        max_exprs = (F.max(name).alias(name) for name in ("sales_in_hour", "top_share"))
        return counts.groupBy("customer", "hour").agg(*max_exprs)

    return AnomalyFlagTable(
        BatchTable(spark, f"{path}/sales", _EVALUATED_SALE_SCHEMA),
        MergeTable(spark, f"{path}/hours", _HOURLY_COUNT_SCHEMA, merge_hourly_counts),
    )


def filter_anomalous_sales(flagged_sales: DataFrame) -> DataFrame:
    """Return the sales in a :func:`flag_table` that remain flagged after location flags expire.

    A new location is flagged for one hour from the customer's first sale there, so that a customer
    who has moved is not reported indefinitely.
    """
    location_keys = ["customer", "place"]
    location_groups = flagged_sales.filter("unusual_place").groupBy(location_keys)
    first_seen = LookupTable(
        location_groups.agg(F.min("msg_timestamp").alias("arrival")), location_keys
    )
    is_new_location = F.col("unusual_place") & (
        seconds_between("arrival", "msg_timestamp") <= HOUR
    )
    updated_sales = first_seen.attach(flagged_sales).withColumn(
        "unusual_place", is_new_location
    )
    return (
        updated_sales.filter(F.greatest(*_FLAG_COLUMNS))
        .select(*_FLAGGED_SALE_SCHEMA.names)
        .drop("place")
    )


def start_unusual_sales(
    messages: DataFrame,
    details: DataFrame,
    table: AnomalyFlagTable,
    checkpoint: str,
    trigger: Trigger = LIVE_TRIGGER,
) -> StreamingQuery:
    """Start a stream that checks sales against customer profiles and updates a :func:`flag_table`.

    Profiles are built from ``details`` on the first start and loaded into the state store. The
    state also holds locations and counts per clock hour; sales bypass it and go to the table.
    Once an hour exceeds its threshold, all of its sales are flagged, including earlier ones.
    """
    initial_state = InitialState(
        messages.sparkSession, checkpoint, lambda: build_customer_profiles(details)
    )
    default_profile = (
        initial_state.rows.filter(F.col("customer").isNull()).first().habit
    )
    default_profile_col = F.struct(*map(F.lit, default_profile)).cast(
        initial_state.rows.schema["habit"].dataType
    )

    sales_stream = with_customer(
        sales(messages, ["email", "city", "state", "tran_amount"])
    )
    sales_stream = sales_stream.select(
        "customer", F.struct(*SALE_ORDER_COLUMNS, "tran_amount", place()).alias("sale")
    )
    # Both branches below reuse this shuffle on all columns, so each payload is read and parsed once.
    sales_stream = sales_stream.repartition(*sales_stream.columns)
    state_updates = (
        initial_state.before(_explode_state_keys(sales_stream))
        .groupBy("customer", "place", "hour")
        .agg(
            F.max("habit").alias("habit"),
            # Only initial state rows have a null weight.
            F.bool_and(F.col("weight").isNotNull()).alias("new_place"),
            F.sum("weight").alias("sales_in_hour"),
        )
        .dropna(subset="sales_in_hour")
    )

    def write_batch(batch: DataFrame, epoch_id: int) -> None:
        def with_profile(df: DataFrame) -> DataFrame:
            joined = df.join(
                batch.select("customer", "habit").dropna(), "customer", "left"
            )
            return joined.withColumn("habit", F.coalesce("habit", default_profile_col))

        new_locations = (
            batch.select("customer", "place", "new_place").dropna().filter("new_place")
        )
        batch_sales = with_profile(
            batch.dropna(subset="sale").select("customer", "sale.*")
        )
        table.sales.write(
            flag_anomalies(
                batch_sales.join(new_locations, ["customer", "place"], "left")
            ),
            epoch_id,
        )

        hourly_counts = with_profile(
            batch.dropna(subset="hour").select("customer", "hour", "sales_in_hour")
        )
        should_store = F.col("customer").isNull() | (
            F.col("sales_in_hour") > F.col("habit.top_pace")
        )
        table.hours.write(
            hourly_counts.filter(should_store).select("*", "habit.top_share"), epoch_id
        )

    updates = state_updates.unionByName(sales_stream, allowMissingColumns=True)
    return start_keyed_stream(updates, with_staging(write_batch), checkpoint, trigger)


def _preaggregate_sales_by_timestamp(messages: DataFrame) -> DataFrame:
    """Count ``sales`` per ``username`` and ``msg_timestamp`` within each task.

    A spike at one timestamp then reaches the shuffle and the state store as one row per task. The
    counting uses Arrow because Spark allows only one aggregation per stream in update mode.
    """
    keys = ["username", "micros"]

    def count_sales(batches):
        while chunk := list(islice(batches, _BATCHES_PER_COUNT)):
            groups = pa.Table.from_batches(chunk).group_by(keys, use_threads=False)
            counts = groups.aggregate([([], "count_all")]).select([*keys, "count_all"])
            yield from counts.rename_columns([*keys, "sales"]).to_batches()

    return (
        account_sales(messages)
        .select("username", F.unix_micros("msg_timestamp").alias("micros"))
        .mapInArrow(count_sales, record(username=STRING, micros=LONG, sales=LONG))
        .select(
            "username", F.timestamp_micros("micros").alias("msg_timestamp"), "sales"
        )
    )


def _explode_state_keys(sales_stream: DataFrame) -> DataFrame:
    """Explode each sale into four state keys: profile, location, customer hour and overall hour.

    Each key's ``weight`` is partially aggregated before the shuffle, so hot accounts stay cheap.
    """

    def build_key(**fields):
        fields = {
            "customer": F.col("customer"),
            "place": None,
            "hour": None,
            "weight": 0,
            **fields,
        }
        return F.struct(*(F.lit(value).alias(name) for name, value in fields.items()))

    hour = period_index("sale.msg_timestamp", HOUR)
    keys = F.array(
        build_key(),
        build_key(place=F.col("sale.place")),
        build_key(hour=hour, weight=1),
        build_key(customer=None, hour=hour, weight=1),
    )
    return sales_stream.select(F.inline(keys))
