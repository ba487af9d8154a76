"""Jobs that run the full application on a captured topic."""

from pyspark.sql import DataFrame, SparkSession

from tillstream.operators import dashboard
from tillstream.operators.count_logs import LOGGED_TOTALS
from tillstream.operators.totals import COUNTRY_COUNT
from tillstream.sources.tables import MESSAGES
from tillstream.storage import new_run_dir
from tillstream.streaming.app import FileStores, summarize_outputs
from tillstream.streaming.live import Deployment, Settings
from tillstream.streaming.recovery import run_recovery_drill, sales_by_country
from tillstream.streaming.runner import AVAILABLE_NOW_TRIGGER, LIVE_TRIGGER, Trigger


def sales_app_end_to_end(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> DataFrame:
    """Stream the topic into the archive, detail table, running totals and dashboard in one run.

    Returns the archive and detail row counts and the metrics from both dashboard views.
    """
    stores = FileStores(spark, output_dir or new_run_dir(spark))
    stores.app(MESSAGES.stream(spark, data_dir)).run(trigger)
    output_tables = {"raw": stores.archive(), "detail": stores.detail.read()}
    return summarize_outputs(output_tables, stores.dashboard())


def sales_app_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crash and restart the application mid-stream to demonstrate exactly-once processing.

    Returns each country's sales according to the archive, detail table and country log. The
    recovery drill always runs in a new directory.
    """
    run_dir = new_run_dir(spark)
    stores = FileStores(spark, f"{run_dir}/stores", totals=(COUNTRY_COUNT,))
    run_recovery_drill(MESSAGES.read(spark, data_dir), stores, f"{run_dir}/topic")
    return sales_by_country(stores)


def live_connector_delivery(
    spark: SparkSession,
    data_dir: str,
    settings: Settings | None = None,
    trigger: Trigger | None = None,
) -> DataFrame:
    """Write details and counts to the configured sinks, then read the metrics back from them.

    ``settings`` configures a :class:`Deployment`. With a Kafka broker, the job consumes from the
    latest offsets until stopped. Without one, it processes the captured topic and exits, which
    backfills new sinks. Sinks that are not configured default to file storage.
    """
    settings = settings or {"work_dir": new_run_dir(spark)}
    deployment = Deployment(spark, settings)
    if "kafka" in settings:
        deployment.app().run(trigger or LIVE_TRIGGER)
    else:
        deployment.app(MESSAGES.stream(spark, data_dir)).run(
            trigger or AVAILABLE_NOW_TRIGGER
        )
    views = dashboard.refresh_dashboard(
        *map(deployment.log, LOGGED_TOTALS), recency=["epoch_id"]
    )
    return summarize_outputs({"detail": deployment.details()}, views)
