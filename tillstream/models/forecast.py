"""Forecast hourly sales per country.

The baseline is a country's mean daily sales times the hour's share of the day. It is adjusted
towards the country's mean for that weekday and hour according to how consistent the difference is
across weeks, so a recurring weekly peak is forecast in full and a one-off bulk order is not.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.functions.dates import DAY, HOUR, floor_div, period_index, period_start
from tillstream.models.common import crowd_weight
from tillstream.operators.messages import sales
from tillstream.storage import materialize

_HOURS_PER_DAY = 24
_DAYS_PER_WEEK = 7

# Deviations from the baseline within this many standard errors are ignored.
_Z_SCORE_THRESHOLD = 3


def forecast_sales(messages: DataFrame, held_out_days: int = 2) -> DataFrame:
    """Return forecast and actual sales per country for each hour of the last ``held_out_days``.

    The model trains on the preceding days, and only countries with a sale in them are forecast.
    """
    msg_day = period_index("msg_timestamp", DAY)
    day_bounds = messages.agg(F.min(msg_day), F.max(msg_day)).first()
    first_day, last_day = (day or 0 for day in day_bounds)
    training_days = range(first_day, last_day + 1 - held_out_days)

    msg_hour = period_index("msg_timestamp", HOUR)
    hourly_sales = materialize(
        sales(messages, ["nationality"])
        .groupBy(
            "nationality",
            floor_div(msg_hour, _HOURS_PER_DAY).alias("day"),
            F.pmod(msg_hour, _HOURS_PER_DAY).cast("int").alias("hour"),
        )
        .count()
    )
    train_df = hourly_sales.filter(F.col("day") < training_days.stop)

    forecast_days = F.sequence(F.lit(training_days.stop), F.lit(last_day))
    baseline = _fit_hourly_baseline(train_df, len(training_days)).withColumn(
        "day", F.explode(forecast_days)
    )
    weekly_lags = (
        train_df.withColumnsRenamed({"day": "earlier_day", "count": "earlier"})
        .withColumn("day", F.explode(forecast_days))
        .filter((F.col("day") - F.col("earlier_day")) % _DAYS_PER_WEEK == 0)
    )
    actuals = hourly_sales.filter(F.col("day") >= training_days.stop)
    forecasts = (
        baseline.unionByName(weekly_lags, allowMissingColumns=True)
        .unionByName(actuals, allowMissingColumns=True)
        .fillna(0, ["count", "earlier"])
        .groupBy("nationality", "day", "hour")
        .agg(
            F.sum("count").alias("actual_sales"),
            _apply_weekly_seasonality(
                floor_div(F.col("day") - first_day, _DAYS_PER_WEEK)
            ).alias("forecast"),
        )
    )
    return forecasts.dropna(subset="forecast").select(
        "nationality",
        period_start(F.col("day") * _HOURS_PER_DAY + F.col("hour"), HOUR).alias(
            "hour_start"
        ),
        "actual_sales",
        F.col("forecast").alias("forecast_sales"),
    )


def _apply_weekly_seasonality(num_weeks: Column) -> Column:
    """Adjust an hour's ``expected`` sales towards its mean ``earlier`` count over ``num_weeks``."""
    expected = F.sum("expected")
    mean = F.try_divide(F.sum("earlier"), num_weeks)
    variance = F.try_divide(
        F.sum(F.col("earlier") ** 2) - num_weeks * mean**2, num_weeks - 1
    )
    # Use the Poisson variance as a floor, since a few similar weeks can understate the noise.
    variance_of_mean = F.try_divide(F.greatest(variance, mean, expected), num_weeks)
    weight = 1 - F.try_divide(
        _Z_SCORE_THRESHOLD**2 * variance_of_mean, (mean - expected) ** 2
    )
    return expected + F.when(
        (num_weeks > 1) & (weight > 0), weight * (mean - expected)
    ).otherwise(0)


def _fit_hourly_baseline(train_df: DataFrame, num_days: int) -> DataFrame:
    """Fit ``expected`` sales per country and ``hour``, shrinking sparse data to the global profile."""
    counts = materialize(
        train_df.groupBy("nationality", "hour").agg(F.sum("count").alias("count"))
    )
    prior_weight = crowd_weight(counts, "nationality", "hour").first()[0]
    hourly_totals = dict(counts.groupBy("hour").sum("count").collect())
    global_profile = [
        hourly_totals.get(hour, 0) / (sum(hourly_totals.values()) or 1)
        for hour in range(_HOURS_PER_DAY)
    ]

    countries = counts.groupBy("nationality").agg(
        F.sum("count").alias("total"),
        F.map_from_entries(F.collect_list(F.struct("hour", "count"))).alias("by_hour"),
    )
    country_hours = countries.select(
        "*", F.posexplode(F.lit(global_profile)).alias("hour", "crowd_share")
    )
    observed_count = F.coalesce(F.col("by_hour")[F.col("hour")], F.lit(0))
    share = (observed_count + prior_weight * F.col("crowd_share")) / (
        F.col("total") + prior_weight
    )
    daily_mean = F.col("total") / max(num_days, 1)
    return country_hours.select(
        "nationality", "hour", (daily_mean * share).alias("expected")
    )
