"""Build the dashboard's two views, the yearly series and the country table, from the count logs.

A log can be aggregated in two ways. The *current* view takes each group's latest running total
and is accurate. The *summed* view adds up the 100 latest updates: it counts a sale again in
every later total and omits groups with no recent updates. It is kept for existing dashboards.
"""

from collections.abc import Sequence
from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.functions.dates import (
    MICROS_PER_SECOND,
    epoch_date,
    floor_div,
    period_start,
)
from tillstream.operators.count_logs import LOGGED_TOTALS, RECENCY_COLUMNS, union_logs
from tillstream.operators.keyed import max_row_per_key, sum_per_key, top_n_per_key
from tillstream.operators.messages import decode, explode_users, payload_digest
from tillstream.operators.totals import COUNTRY_COUNT, YEAR_COUNT, TotalSpec

# Number of updates read by the summed views, and the dashboard's polling interval.
RECENT_UPDATES = 100
POLL_SECONDS = 10

# Poll replay uses 256 polls per block and 256 blocks per higher-level block (about a week).
_STEPS_PER_BLOCK = 256
_BLOCK_LEVELS = 2


class Dashboard(NamedTuple):
    """Both views as of one refresh. ``refreshed_at`` is UTC ``yyyy-MM-dd HH:mm:ss``."""

    year_series: DataFrame
    country_table: DataFrame
    refreshed_at: str

    def figures(self) -> DataFrame:
        """Union both views into ``log_name``, ``label``, ``sale_count`` and ``refreshed_at``."""
        combined = union_logs(self.year_series, self.country_table)
        timestamped = combined.withColumn("refreshed_at", F.lit(self.refreshed_at))
        return timestamped.withColumnRenamed("running_count", "sale_count")


def refresh_dashboard(
    year_log: DataFrame,
    country_log: DataFrame,
    recency: Sequence[str] = RECENCY_COLUMNS,
) -> Dashboard:
    """Build both views from each group's current total. Call once per refresh."""
    return build_dashboard(
        current_totals(year_log, YEAR_COUNT, recency),
        current_totals(country_log, COUNTRY_COUNT, recency),
    )


def build_dashboard(year_counts: DataFrame, country_counts: DataFrame) -> Dashboard:
    """Build a timestamped dashboard from per-group counts, sorted and excluding null groups."""
    return Dashboard(
        _format_for_display(year_counts, YEAR_COUNT),
        _format_for_display(country_counts, COUNTRY_COUNT),
        f"{datetime.now(UTC):%Y-%m-%d %H:%M:%S}",
    )


def current_totals(
    log: DataFrame, spec: TotalSpec, recency: Sequence[str] = RECENCY_COLUMNS
) -> DataFrame:
    """Return each group's latest total by the ``recency`` columns, including the null group."""
    latest = max_row_per_key(
        log.select(*spec.schema.names, *recency), spec.keys, recency
    )
    return latest.drop(*recency)


def sum_recent_updates(
    log: DataFrame,
    spec: TotalSpec,
    depth: int = RECENT_UPDATES,
    newest_by: str = "update_id",
) -> DataFrame:
    """Take the log's latest ``depth`` updates and sum their totals by group."""
    latest = (
        log.orderBy(F.desc(newest_by), *spec.keys)
        .limit(depth)
        .select(*spec.schema.names)
    )
    return _format_for_display(sum_per_key(latest, spec.keys), spec)


def compute_overcount(year_log: DataFrame, country_log: DataFrame) -> DataFrame:
    """Return each group's summed count (null if omitted), current total and their difference."""
    summed = union_logs(
        sum_recent_updates(year_log, YEAR_COUNT),
        sum_recent_updates(country_log, COUNTRY_COUNT),
    )
    joined = (
        refresh_dashboard(year_log, country_log)
        .figures()
        .join(summed, ["log_name", "label"], "left")
    )
    return joined.select(
        "log_name",
        "label",
        F.col("running_count").alias("shown_count"),
        F.col("sale_count").alias("current_count"),
        (F.coalesce("running_count", F.lit(0)) - F.col("sale_count")).alias("excess"),
    )


def compute_resend_overcount(messages: DataFrame) -> DataFrame:
    """Count total, distinct and resent sales for each group in both views.

    A resend has the same payload bytes as another message. Only a digest and three decoded fields
    of each distinct payload are shuffled. Groups with a count of 0 are omitted.
    """
    payloads = (
        decode(messages, ["registered", "nationality", "tran_amount"])
        .groupBy(payload_digest(), "payload")
        .agg(F.count("*").alias("copies"))
    )
    sales = explode_users(payloads.select("payload", "copies")).select(
        "copies",
        F.year(epoch_date("user.registered")).alias("tran_year"),
        "payload.nationality",
        "payload.tran_detail.tran_amount",
    )

    def build_group_key(spec: TotalSpec) -> Column:
        (key,) = spec.keys
        label = F.when(F.col(spec.counted).isNotNull(), F.col(key).cast("string"))
        return F.struct(F.lit(spec.grouping).alias("log_name"), label.alias("label"))

    return (
        sales.select("copies", F.inline(F.array(*map(build_group_key, LOGGED_TOTALS))))
        .dropna(subset="label")
        .groupBy("log_name", "label")
        .agg(
            F.sum("copies").alias("sale_count"),
            F.count("*").alias("distinct_sales"),
            F.sum(F.col("copies") - 1).alias("resent_sales"),
        )
    )


def reconstruct_poll_history(
    log: DataFrame,
    spec: TotalSpec,
    depth: int = RECENT_UPDATES,
    seconds: int = POLL_SECONDS,
) -> DataFrame:
    """Reconstruct the summed view as of every poll that found new updates."""
    first_poll = -floor_div(-F.unix_micros("written_at"), seconds * MICROS_PER_SECOND)
    updates = log.select(
        first_poll.alias("step"),
        F.struct("update_id", *spec.schema.names).alias("update"),
    )
    latest = _latest_updates_per_step(
        updates, depth, _BLOCK_LEVELS, own_step_counts=True
    )
    poll_updates = latest.select(
        period_start(F.col("step"), seconds).alias("polled_at"), "update.*"
    )
    return sum_per_key(
        poll_updates.drop("update_id").dropna(subset=spec.keys),
        ["polled_at", *spec.keys],
    )


def _format_for_display(totals: DataFrame, spec: TotalSpec) -> DataFrame:
    non_null_groups = totals.dropna(subset=spec.keys)
    return non_null_groups.select(*sorted(totals.columns)).orderBy(*spec.keys)


def _latest_updates_per_step(
    updates: DataFrame, depth: int, levels: int, own_step_counts: bool
) -> DataFrame:
    """Return the top ``depth`` updates by id as of each ``step``, one row per update.

    Ids need not increase with time, so any earlier update may still qualify. A block of steps
    needs only the top ``depth`` updates from each of its steps and the top ``depth`` from before
    the block. The latter are found recursively by treating blocks as steps, so group sizes stay
    bounded regardless of the number of updates.
    """
    top_updates = top_n_per_key(
        updates, ["step"], [F.desc("update")], depth, "_rank"
    ).drop("_rank")
    block = floor_div(F.col("step"), _STEPS_PER_BLOCK) if levels else F.lit(0)
    candidates = top_updates.withColumn("block", block)
    if levels:
        block_updates = candidates.select(F.col("block").alias("step"), "update")
        preceding = _latest_updates_per_step(
            block_updates, depth, levels - 1, own_step_counts=False
        )
        preceding = preceding.withColumnRenamed("step", "block")
        candidates = candidates.unionByName(preceding, allowMissingColumns=True)

    def get_latest_as_of(step: Column) -> Column:
        cutoff = step if own_step_counts else step - 1
        visible = F.filter(
            "rivals", lambda row: row["step"].isNull() | (row["step"] <= cutoff)
        )
        return F.struct(step.alias("step"), F.slice(visible, 1, depth).alias("newest"))

    blocks = candidates.groupBy("block").agg(
        F.collect_set("step").alias("steps"),
        F.sort_array(F.collect_list(F.struct("update", "step")), asc=False).alias(
            "rivals"
        ),
    )
    steps = blocks.select(F.inline(F.transform("steps", get_latest_as_of)))
    return steps.select("step", F.explode("newest.update").alias("update"))
