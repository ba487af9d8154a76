"""Jobs that maintain sales totals. Each returns the totals as of the end of the run."""

from pyspark.sql import DataFrame, SparkSession

from tillstream.operators import totals
from tillstream.operators.enrich import enrich_sales
from tillstream.sinks import routing
from tillstream.sources.tables import DETAILS, MESSAGES
from tillstream.storage import new_run_dir
from tillstream.streaming.runner import AVAILABLE_NOW_TRIGGER, Trigger
from tillstream.streaming.totals import (
    TotalsLog,
    hourly_sales_table,
    start_hourly_sales,
    start_totals,
    start_trending,
    trending_table,
)


def _run_total_stream(
    spec: totals.TotalSpec,
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    trigger: Trigger,
    console: bool = False,
) -> DataFrame:
    run_dir = output_dir or new_run_dir(spark)
    log = TotalsLog(spark, f"{run_dir}/{spec.name}_log", spec)
    sink = routing.fan_out(log.write, routing.console) if console else log.write
    enriched = enrich_sales(
        MESSAGES.stream(spark, data_dir), totals.get_required_columns([spec])
    )
    start_totals(
        enriched, {spec: sink}, f"{run_dir}/checkpoint", trigger
    ).awaitTermination()
    return log.current()


def stream_year_count(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> DataFrame:
    """Log the running count of sales with a non-null amount, per year.

    The dashboard's bar series reads this log. Sales without a date are grouped under a null year.
    """
    return _run_total_stream(totals.YEAR_COUNT, spark, data_dir, output_dir, trigger)


def stream_country_count(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> DataFrame:
    """Log the running count of sales per country; the count for a null country is always 0.

    The dashboard's country table reads this log. Codes are not normalized for case or whitespace.
    """
    return _run_total_stream(totals.COUNTRY_COUNT, spark, data_dir, output_dir, trigger)


def stream_card_type_count(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> DataFrame:
    """Log the running count of sales per sampled card type; the count for a null type is always 0.

    A message only lists the available card types, so one is randomly sampled for each sale.
    """
    return _run_total_stream(totals.CARD_COUNT, spark, data_dir, output_dir, trigger)


def stream_card_type_total(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> DataFrame:
    """Log the running sum of sampled amounts per sampled card type.

    This is revenue by payment method. Each sale gets the same card type as in
    :func:`stream_card_type_count`.
    """
    return _run_total_stream(totals.CARD_TOTAL, spark, data_dir, output_dir, trigger)


def stream_year_country_total(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
    console: bool = False,
) -> DataFrame:
    """Log the running sum of sampled amounts per year and country.

    This is the revenue corresponding to the dashboard's counts. If ``console`` is true, each batch
    is also printed.
    """
    return _run_total_stream(
        totals.YEAR_COUNTRY_TOTAL, spark, data_dir, output_dir, trigger, console
    )


def stream_hourly_country_sales(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> DataFrame:
    """Maintain sales counts and raw amount totals per country and hour of send time.

    Unlike the yearly totals, this shows activity in near real time. A late-arriving sale updates
    the hour in which it was sent.
    """
    run_dir = output_dir or new_run_dir(spark)
    table = hourly_sales_table(spark, f"{run_dir}/hourly_sales")
    messages = MESSAGES.stream(spark, data_dir)
    start_hourly_sales(
        messages, table, f"{run_dir}/checkpoint", trigger
    ).awaitTermination()
    return table.read()


def stream_trending_products(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> DataFrame:
    """Maintain the top five products per 24-hour window, sliding every six hours.

    Shows the current best sellers. Products are ranked by sales count, with ties broken by id in
    ascending order. A late-arriving sale can still change the ranking of its windows.
    """
    run_dir = output_dir or new_run_dir(spark)
    table = trending_table(spark, f"{run_dir}/trending")
    messages = MESSAGES.stream(spark, data_dir)
    start_trending(messages, table, f"{run_dir}/checkpoint", trigger).awaitTermination()
    return table.read()


def card_total_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the sum of amounts per card type with the sum of the card type string column.

    The latter reproduces a total defined on the wrong column, which explains the nulls and
    unexpected values in such a report. Returns one row per stored card type.
    """
    return totals.compare_card_totals(DETAILS.read(spark, data_dir))
