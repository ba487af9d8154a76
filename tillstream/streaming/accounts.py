"""Account-level streaming jobs: profiles, sessions, heavy hitters, new and returning customers.

There can be billions of accounts, and the data is skewed: one shared account can generate a third
of all sales. These jobs pre-aggregate before the shuffle, so that no task receives all of an
account's sales.
"""

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillstream.functions.dates import MINUTE, period_index, seconds_between, utc_date
from tillstream.functions.text import customer_of
from tillstream.operators.customers import with_customer
from tillstream.operators.keyed import max_row_per_key, sum_per_key
from tillstream.operators.messages import SALE_ID_COLUMNS, account_sales, sales
from tillstream.schemas import DATE, DOUBLE, TIMESTAMP, INT, LONG, STRING, record
from tillstream.sinks.routing import with_transform
from tillstream.sinks.tables import MergeTable
from tillstream.streaming.runner import LIVE_TRIGGER, Trigger, start
from tillstream.streaming.state import InitialState, start_keyed_stream

_PROFILE_SCHEMA = record(
    username=STRING,
    first_name=STRING,
    last_name=STRING,
    email=STRING,
    city=STRING,
    state=STRING,
    zip=INT,
    nationality=STRING,
    first_seen=TIMESTAMP,
    last_seen=TIMESTAMP,
    sale_count=LONG,
    msg_partition=LONG,
    msg_offset=LONG,
    user_pos=INT,
)
_SESSION_SCHEMA = record(
    username=STRING,
    session_start=TIMESTAMP,
    last_sale_at=TIMESTAMP,
    sale_count=LONG,
    sent_total=DOUBLE,
)
_COUNTER_SCHEMA = record(username=STRING, sales=LONG)
_CUSTOMER_MIX_SCHEMA = record(
    sent_day=DATE,
    nationality=STRING,
    returning_sales=LONG,
    new_sales=LONG,
    anonymous_sales=LONG,
)


def profile_table(spark: SparkSession, path: str) -> MergeTable:
    """Return a table of each account's profile and topic position, taken from its latest sale."""

    def merge_profiles(df: DataFrame) -> DataFrame:
        return max_row_per_key(
            df,
            ["username"],
            ["last_seen", *SALE_ID_COLUMNS],
            first_seen=F.min("first_seen"),
            sale_count=F.sum("sale_count"),
        )

    return MergeTable(spark, path, _PROFILE_SCHEMA, merge_profiles)


def start_profiles(
    messages: DataFrame,
    table: MergeTable,
    checkpoint: str,
    trigger: Trigger = LIVE_TRIGGER,
) -> StreamingQuery:
    """Maintain a :func:`profile_table`. Passwords, salts and hashes are never decoded."""
    fields = ["first", "last", "email", "city", "state", "zip", "nationality"]
    column_renames = {
        "first": "first_name",
        "last": "last_name",
        "msg_timestamp": "last_seen",
    }
    profiles = (
        account_sales(messages, fields)
        .withColumnsRenamed(column_renames)
        .withColumns(
            {"first_seen": F.col("last_seen"), "sale_count": F.lit(1).cast(LONG)}
        )
    )
    return start(profiles, table.write, checkpoint, trigger)


def session_table(
    spark: SparkSession, path: str, gap_seconds: int = 30 * MINUTE
) -> MergeTable:
    """Return a table of account sessions, split wherever inactivity exceeds ``gap_seconds``."""
    session_aggs = (
        F.min("session_start").alias("session_start"),
        F.max("last_sale_at").alias("last_sale_at"),
        F.sum("sale_count").alias("sale_count"),
        F.sum("sent_total").alias("sent_total"),
    )

    def merge_sessions(partial_sessions: DataFrame) -> DataFrame:
        # Partial sessions that start in the same gap-sized time bucket belong to one session.
        # Pre-aggregating them gives the window one row per account and bucket, even for hot keys.
        time_bucket = period_index("session_start", gap_seconds).alias("slot")
        buckets = partial_sessions.groupBy("username", time_bucket).agg(*session_aggs)
        account_window = Window.partitionBy("username").orderBy("slot")
        preceding_window = account_window.rowsBetween(Window.unboundedPreceding, -1)
        idle_seconds = seconds_between(
            F.max("last_sale_at").over(preceding_window), "session_start"
        )
        return (
            buckets.withColumn("pause", idle_seconds)
            .withColumn(
                "session", F.count_if(F.col("pause") > gap_seconds).over(account_window)
            )
            .groupBy("username", "session")
            .agg(*session_aggs)
        )

    return MergeTable(spark, path, _SESSION_SCHEMA, merge_sessions)


def start_sessions(
    messages: DataFrame,
    table: MergeTable,
    checkpoint: str,
    trigger: Trigger = LIVE_TRIGGER,
) -> StreamingQuery:
    """Maintain a :func:`session_table`. Sessions are never final, as a late sale can merge two."""
    partial_sessions = account_sales(messages, ["tran_amount"]).select(
        "username",
        F.col("msg_timestamp").alias("session_start"),
        F.col("msg_timestamp").alias("last_sale_at"),
        F.lit(1).cast(LONG).alias("sale_count"),
        F.col("tran_amount").alias("sent_total"),
    )
    return start(partial_sessions, table.write, checkpoint, trigger)


def heavy_hitter_table(
    spark: SparkSession, path: str, max_error: float = 0.0002
) -> MergeTable:
    """Return a table of up to ``1 / max_error`` per-account sale counters, plus a grand total.

    This is the Misra-Gries summary, merged as in Agarwal et al., "Mergeable Summaries" (2012).
    A counter never overestimates, and underestimates by at most ``max_error`` of all sales.
    The grand total is stored with a null ``username``.
    """
    capacity = math.ceil(1 / max_error)
    is_account = F.col("username").isNotNull()

    def merge_counters(counters: DataFrame) -> DataFrame:
        sort_cols = [is_account, F.desc("sales"), "username"]
        top_counts = (
            sum_per_key(counters, ["username"]).orderBy(*sort_cols).limit(capacity + 2)
        )
        global_window = Window.orderBy(*sort_cols).rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        cutoff_count = F.nth_value("sales", capacity + 2).over(global_window)
        decrement = F.coalesce(F.when(is_account, cutoff_count), F.lit(0))
        return top_counts.withColumn("sales", F.col("sales") - decrement).filter(
            F.col("sales") > 0
        )

    return MergeTable(spark, path, _COUNTER_SCHEMA, merge_counters)


def start_heavy_hitters(
    messages: DataFrame,
    table: MergeTable,
    checkpoint: str,
    trigger: Trigger = LIVE_TRIGGER,
) -> StreamingQuery:
    """Maintain a :func:`heavy_hitter_table`."""
    counter_key = F.explode(F.array("username", F.lit(None))).alias("username")
    counts = account_sales(messages).select(
        counter_key, F.lit(1).cast(LONG).alias("sales")
    )
    return start(counts, table.write, checkpoint, trigger)


def get_heavy_hitters(counters: DataFrame, min_share: float = 0.0015) -> DataFrame:
    """Return accounts in a :func:`heavy_hitter_table` whose estimated share reaches ``min_share``.

    This includes every account whose true share of sales is at least ``min_share`` plus the
    table's error bound, and none whose true share is below ``min_share``.
    """
    all_sales = counters.filter(F.col("username").isNull()).agg(F.sum("sales")).scalar()
    accounts = counters.dropna(subset="username").select(
        "username",
        F.col("sales").alias("estimated_sales"),
        all_sales.alias("all_sales"),
    )
    return accounts.filter(F.col("estimated_sales") >= min_share * F.col("all_sales"))


def customer_mix_table(spark: SparkSession, path: str) -> MergeTable:
    """Return a table of returning, new and anonymous customer sales by send date and country."""
    return MergeTable(
        spark,
        path,
        _CUSTOMER_MIX_SCHEMA,
        lambda df: sum_per_key(df, ["sent_day", "nationality"]),
    )


def start_customer_mix(
    messages: DataFrame,
    details: DataFrame,
    table: MergeTable,
    checkpoint: str,
    trigger: Trigger = LIVE_TRIGGER,
) -> StreamingQuery:
    """Maintain a :func:`customer_mix_table`.

    Returning customers are those in ``details`` when the query first starts. They are loaded
    into the state store once, and each batch looks up only the customers it contains.
    """
    known_customers = with_customer(details).select(
        "customer", F.lit(True).alias("known")
    )
    initial_state = InitialState(
        messages.sparkSession, checkpoint, known_customers.distinct
    )

    # Include the batch timestamp in the grouping key so counts are per batch, not cumulative.
    visit_key = F.struct(
        utc_date("msg_timestamp").alias("sent_day"),
        "nationality",
        F.current_timestamp().alias("batch"),
    )
    keys = sales(messages, ["email", "nationality"]).select(
        customer_of(F.col("email")).alias("customer"),
        F.explode(F.array(visit_key, F.lit(None))).alias("visit"),
    )
    grouped = initial_state.before(keys).groupBy("customer", "visit")
    counts = grouped.agg(F.count("*").alias("sales"), F.max("known").alias("known"))

    def classify_sales(batch: DataFrame) -> DataFrame:
        is_returning = F.max("known").over(Window.partitionBy("customer")).isNotNull()
        segments = {
            "returning_sales": is_returning,
            "new_sales": ~is_returning & F.col("customer").isNotNull(),
            "anonymous_sales": F.col("customer").isNull(),
        }
        cols = (
            F.when(cond, F.col("sales")).otherwise(0).alias(n)
            for n, cond in segments.items()
        )
        return batch.select("visit.*", *cols).dropna(subset="batch")

    return start_keyed_stream(
        counts, with_transform(classify_sales, table.write), checkpoint, trigger
    )
