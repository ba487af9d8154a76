"""Jobs that build and audit the dashboard's views."""

from pyspark.sql import DataFrame, SparkSession

from tillstream.operators import dashboard
from tillstream.operators.totals import COUNTRY_COUNT, YEAR_COUNT
from tillstream.sources.tables import (
    COUNTRY_UPDATES,
    MESSAGES,
    YEAR_UPDATES,
    read_count_logs,
)


def dashboard_refresh_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build both dashboard views from each group's latest total, with one refresh timestamp.

    Running totals are never summed, so retries and late inserts have no effect, and inactive groups
    remain visible. Returns one row per log and non-null group.
    """
    return dashboard.refresh_dashboard(*read_count_logs(spark, data_dir)).figures()


def dashboard_year_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the summed yearly series from the latest 100 year updates, ordered by year.

    Summing running totals overcounts. This reproduces the output of a dashboard that does so; use
    :func:`dashboard_refresh_current` for the correct totals.
    """
    return dashboard.sum_recent_updates(YEAR_UPDATES.read(spark, data_dir), YEAR_COUNT)


def dashboard_country_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the summed country table from the latest 100 country updates, ordered by country.

    Overcounts like the summed yearly series, and omits countries with no recent sales.
    """
    return dashboard.sum_recent_updates(
        COUNTRY_UPDATES.read(spark, data_dir), COUNTRY_COUNT
    )


def dashboard_overcount_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the summed views with the current totals to find overcounts and omitted groups.

    Shows users of a summed dashboard what will change when it is corrected. Returns one row per
    log and non-null group; ``shown_count`` is null for omitted groups.
    """
    return dashboard.compute_overcount(*read_count_logs(spark, data_dir))


def dashboard_resend_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much of each year's and each country's count comes from resent messages.

    Use this to assess the impact of deduplication before taking on the cost of its state.
    """
    return dashboard.compute_resend_overcount(MESSAGES.read(spark, data_dir))


def dashboard_poll_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct what the summed yearly series showed at each past poll.

    Use this to trace a previously displayed value. The polling interval is ten seconds, and polls
    with no new updates are omitted.
    """
    return dashboard.reconstruct_poll_history(
        YEAR_UPDATES.read(spark, data_dir), YEAR_COUNT
    )
