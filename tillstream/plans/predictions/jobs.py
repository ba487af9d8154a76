"""Jobs that train models on historical sales. Most hold out the latest days for evaluation."""

from pyspark.sql import DataFrame, SparkSession

from tillstream.models.amounts import estimate_amounts
from tillstream.models.forecast import forecast_sales
from tillstream.models.nationality import infer_nationality
from tillstream.models.recommend import recommend
from tillstream.models.segments import segment_customers
from tillstream.sources.tables import DETAILS, MESSAGES
from tillstream.storage import new_run_dir
from tillstream.streaming.alerts import (
    flag_table,
    start_unusual_sales,
    filter_anomalous_sales,
)
from tillstream.streaming.runner import AVAILABLE_NOW_TRIGGER, Trigger


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five segments by recency, frequency and monetary value (RFM).

    Segments are used for campaign targeting. They come from k-means, so their ids are unordered.
    Returns one row per customer.
    """
    return segment_customers(DETAILS.read(spark, data_dir))


def infer_missing_nationality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the country, with a confidence score, for each name and location in the detail store.

    Join the result back on those four columns to impute a country for sales that the country table
    currently omits. The last 14 days are held out.
    """
    return infer_nationality(DETAILS.read(spark, data_dir))


def estimate_missing_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model on product, country and account, and predict the amount of every message.

    Predictions can be used to impute missing amounts. The last three days are marked ``held_out``
    for measuring prediction error.
    """
    return estimate_amounts(MESSAGES.read(spark, data_dir))


def forecast_hourly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast hourly sales per country for the last two days, alongside the actual sales.

    Hours far below their forecast suggest an outage, and the comparison shows how reliable the
    forecast is for planning.
    """
    return forecast_sales(MESSAGES.read(spark, data_dir))


def recommend_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the top ten products that each account has not yet purchased, in rank order.

    Recommendations are based on the product families the account buys from and on overall
    popularity. The last three days are held out.
    """
    return recommend(MESSAGES.read(spark, data_dir))


def flag_unusual_sales(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> DataFrame:
    """Flag streaming sales whose amount, location or velocity is anomalous for the customer.

    Flags are candidates for review, not confirmed fraud. Baselines are computed from the detail
    store on the first run. Returns one row per flagged sale, regardless of batch boundaries.
    """
    run_dir = output_dir or new_run_dir(spark)
    table = flag_table(spark, f"{run_dir}/flags")
    messages = MESSAGES.stream(spark, data_dir)
    details = DETAILS.read(spark, data_dir)
    start_unusual_sales(
        messages, details, table, f"{run_dir}/checkpoint", trigger
    ).awaitTermination()
    return filter_anomalous_sales(table.read())
