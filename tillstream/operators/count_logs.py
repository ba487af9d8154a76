"""Historical queries over the count logs.

A log has one row for every running total written. Each job run counts from zero, batches can
be written twice and stale totals can be inserted late, so a group's correct total comes from
its latest row by :data:`RECENCY_COLUMNS`, never from a sum of rows.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstream.functions.dates import (
    HOUR,
    period_index,
    period_start,
    seconds_between,
    utc_date,
)
from tillstream.operators.enrich import enrich_sales
from tillstream.operators.keyed import (
    max_row_per_key,
    aggregate_grouping_sets,
    min_row_per_key,
)
from tillstream.operators.ordered import (
    preceding_max,
    previous_value,
    running_sum,
    with_position,
    with_running_aggregates,
)
from tillstream.operators.totals import (
    COUNTRY_COUNT,
    YEAR_COUNT,
    TotalSpec,
    get_required_columns,
)
from tillstream.storage import materialize

RECENCY_COLUMNS = ("run_id", "epoch_id", "update_id")
LOGGED_TOTALS = (YEAR_COUNT, COUNTRY_COUNT)


def union_logs(year_log: DataFrame, country_log: DataFrame) -> DataFrame:
    """Union both logs, renaming the group key to ``label`` and the total to ``running_count``."""

    def normalize_log(log: DataFrame, spec: TotalSpec) -> DataFrame:
        (key,) = spec.keys
        return log.select(
            F.lit(spec.grouping).alias("log_name"),
            *(name for name in log.columns if name not in spec.schema.names),
            F.col(key).cast("string").alias("label"),
            F.col(spec.column).alias("running_count"),
        )

    return normalize_log(year_log, YEAR_COUNT).unionByName(
        normalize_log(country_log, COUNTRY_COUNT)
    )


def assign_update_ids(log: DataFrame, spec: TotalSpec, run_id: int = 1) -> DataFrame:
    """Add ``run_id`` and ``update_id`` to a log written by a single checkpointed stream."""
    numbered = with_position(log, ["epoch_id", *spec.keys], "update_id")
    return numbered.withColumn("run_id", F.lit(run_id).cast("long"))


def lifetime_counts(year_log: DataFrame, country_log: DataFrame) -> DataFrame:
    """Return each group's all-time count by summing its final total from every run."""
    logs = union_logs(year_log, country_log).drop("written_at")
    final_totals = max_row_per_key(
        logs, ["log_name", "label", "run_id"], ["epoch_id", "update_id"]
    )
    return final_totals.groupBy("log_name", "label").agg(
        F.sum("running_count").alias("lifetime_count"), F.count("*").alias("run_count")
    )


def hourly_increments(log: DataFrame, spec: TotalSpec) -> DataFrame:
    """Count new sales per non-null group and write hour from the deltas between running totals.

    A batch counts in the hour of its first write, and a run's first total is a delta from zero.
    """
    series_keys = ["run_id", *spec.keys]
    first_writes = min_row_per_key(
        log.dropna(subset=spec.keys), [*series_keys, "epoch_id"], ["update_id"]
    )
    lagged = with_running_aggregates(
        first_writes, series_keys, "epoch_id", before=previous_value(F.col(spec.column))
    )
    hour_start = period_start(period_index("written_at", HOUR), HOUR).alias(
        "hour_start"
    )
    return lagged.groupBy(*spec.keys, hour_start).agg(
        F.sum(F.col(spec.column) - F.coalesce("before", F.lit(0))).alias("new_sales"),
        F.count("*").alias("update_count"),
    )


def compact_by_day(log: DataFrame, spec: TotalSpec) -> DataFrame:
    """Keep only the latest total for each run, group and UTC write date."""
    keys = ["run_id", *spec.keys, utc_date("written_at").alias("written_on")]
    return max_row_per_key(log, keys, ["epoch_id", "update_id"])


def daily_snapshots(log: DataFrame, spec: TotalSpec) -> DataFrame:
    """Return each non-null group's end-of-day totals.

    Totals are forward-filled from the group's first day to the last day in the log.
    """
    dated = log.dropna(subset=spec.keys).withColumn("day", utc_date("written_at"))
    update = F.struct(*RECENCY_COLUMNS, spec.column)
    daily_latest = dated.groupBy(*spec.keys, "day").agg(F.max(update).alias("update"))

    window = Window.partitionBy(*spec.keys).orderBy("day")
    latest_date = log.agg(utc_date(F.max("written_at"))).scalar()
    intervals = daily_latest.select(
        *spec.keys,
        F.max("update").over(window).alias("update"),
        "day",
        F.date_sub(F.lead("day").over(window), 1).alias("until"),
    )
    days = F.sequence(F.unix_date("day"), F.unix_date(F.coalesce("until", latest_date)))
    return (
        intervals.withColumn("days", days)
        .withColumn("day", F.explode("days"))
        .select(
            *spec.keys,
            F.date_from_unix_date("day").alias("snapshot_day"),
            f"update.{spec.column}",
            "update.run_id",
        )
    )


def summarize_runs(year_log: DataFrame, country_log: DataFrame) -> DataFrame:
    """Return each run's time range, update and duplicate counts, and gap since the previous run."""
    write_stats = (
        union_logs(year_log, country_log)
        .groupBy("run_id", "log_name", "epoch_id", "label")
        .agg(
            F.count("*").alias("writes"),
            F.min("written_at").alias("first_write"),
            F.max("written_at").alias("last_write"),
        )
    )
    update_counts = (
        F.sum(F.when(F.col("log_name") == name, F.col("writes")).otherwise(0)).alias(
            column
        )
        for name, column in (("year", "year_updates"), ("country", "country_updates"))
    )
    runs = write_stats.groupBy("run_id").agg(
        F.min("first_write").alias("first_write"),
        F.max("last_write").alias("last_write"),
        *update_counts,
        F.sum(F.col("writes") - 1).alias("repeated_updates"),
    )
    previous_run_end = F.lag("last_write").over(Window.orderBy("run_id"))
    return runs.withColumn(
        "gap_seconds", seconds_between(previous_run_end, "first_write")
    )


def find_stale_updates(year_log: DataFrame, country_log: DataFrame) -> DataFrame:
    """Return duplicate and out-of-order updates, with the ``current_count`` at insertion time.

    ``finding`` is ``repeated`` for a duplicate write of the group's latest batch. It is ``stale``
    for an older batch, which rolls the total back for any reader that relies on insertion order.
    """
    latest_update = preceding_max(F.struct(*RECENCY_COLUMNS, "running_count"))
    logs = union_logs(year_log, country_log)
    # Update ids are increasing but may be sparse, so they cannot be used directly as positions.
    numbered = with_position(logs, ["log_name", "label", "update_id"], "position")
    updates = with_running_aggregates(
        numbered, ["log_name", "label"], "position", newest=latest_update
    )
    batch = F.struct("run_id", "epoch_id")
    latest_batch = F.struct("newest.run_id", "newest.epoch_id")
    return updates.filter(batch <= latest_batch).select(
        *logs.columns,
        F.col("newest.running_count").alias("current_count"),
        F.when(batch == latest_batch, "repeated").otherwise("stale").alias("finding"),
    )


def rebuild_logs(messages: DataFrame, batch_seconds: int) -> dict[TotalSpec, DataFrame]:
    """Rebuild both logs as a stream would have written them if batched by send time.

    ``epoch_id`` is a zero-based index over the intervals that contain a sale.
    """
    sales = enrich_sales(
        messages, ["msg_timestamp", *get_required_columns(LOGGED_TOTALS)]
    )
    batch_counts = materialize(
        aggregate_grouping_sets(
            sales.withColumn("slot", period_index("msg_timestamp", batch_seconds)),
            {spec.grouping: ("slot", *spec.keys) for spec in LOGGED_TOTALS},
            "log_name",
            *(spec.figure() for spec in LOGGED_TOTALS),
        )
    )
    slots = batch_counts.select("slot").distinct()
    epochs = materialize(
        with_running_aggregates(slots, [], "slot", number=running_sum(F.lit(1)))
    )

    def build_log(spec: TotalSpec) -> DataFrame:
        increments = batch_counts.filter(F.col("log_name") == spec.grouping)
        aggregates = {spec.column: running_sum(F.col(spec.column))}
        totals = with_running_aggregates(
            increments, spec.keys, "slot", **aggregates
        ).join(epochs, "slot")
        return totals.select(
            (F.col("number") - 1).alias("epoch_id"), *spec.schema.names
        )

    return {spec: build_log(spec) for spec in LOGGED_TOTALS}
