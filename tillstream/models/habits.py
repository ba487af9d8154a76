"""Customer profiles for anomaly detection: sale amounts, locations and transaction velocity."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.functions.dates import HOUR, period_index
from tillstream.operators.customers import with_customer
from tillstream.storage import materialize

# A stored amount is a uniform random fraction u of the original; ln(u) has mean -1 and variance 1.
_LOG_SHARE_MEAN = -1.0
_LOG_SHARE_VARIANCE = 1.0

# Floor on the within-customer and between-customer variance of ln(amount).
_MIN_VARIANCE = 0.05


class _PopulationPrior(NamedTuple):
    """Statistics over all customers. The prior mean ``log_amount`` has pseudo-count ``worth``."""

    sales: int
    peak_hour: int
    log_amount: float | None
    worth: float
    stored_variance: float


def build_customer_profiles(
    details: DataFrame,
    max_z_score: float = 3.0,
    max_new_location_prob: float = 0.2,
    min_velocity_limit: int = 5,
) -> DataFrame:
    """Build profiles from the detail store, as rows of ``customer``, ``place`` and ``habit``.

    Each customer has one row per known ``place``, and one with the ``habit`` struct used by
    :func:`flag_anomalies`. The row with a null ``customer`` is the default for unknown customers.

    * An amount is anomalous if it is more than ``max_z_score`` standard deviations from the
      customer's mean, on a log scale. With few stored sales, that mean is shrunk towards the
      population mean.
    * A location is anomalous if it is new to a customer whose historical probability of a new
      location is at most ``max_new_location_prob``.
    * An hourly sale count is anomalous if it exceeds all of: ``min_velocity_limit``, the 99th
      percentile of customers' peak hourly counts, twice the customer's own peak, and twice the
      customer's historical share of that hour's total sales. The last condition avoids flagging
      regular customers during a shop-wide spike. It is capped halfway between the historical
      share and 100%, so any account can exceed it.
    """
    history = with_customer(details)
    locations = history.select("customer", place()).dropna().distinct()
    customer_stats = materialize(_aggregate_by_customer(history, locations))
    prior = _fit_population_prior(customer_stats)

    effective_count = F.col("amounts") + prior.worth
    prior_log_sum = prior.worth * F.lit(prior.log_amount).cast("double")
    variance = (
        prior.stored_variance
        - _LOG_SHARE_VARIANCE
        + prior.stored_variance / effective_count
    )
    new_location_prob = F.try_divide("places", F.col("placed_sales") + F.col("places"))
    velocity_limit = F.greatest(
        F.lit(max(min_velocity_limit, prior.peak_hour)), 2 * F.col("peak_hour")
    )
    sale_count = F.col("stored_sales")
    # Adding 1 to the total keeps the limit below 100% even if there is only one customer.
    share_limit = F.least(
        2 * sale_count / prior.sales, (1 + sale_count / (prior.sales + 1)) / 2
    )
    profile = F.struct(
        ((F.col("log_sum") + prior_log_sum) / effective_count).alias("log_amount"),
        (max_z_score * F.sqrt(variance)).alias("log_leeway"),
        (new_location_prob <= max_new_location_prob).alias("settled"),
        velocity_limit.alias("top_pace"),
        share_limit.alias("top_share"),
    )
    unknown_customer = details.sparkSession.range(1).drop("id")
    all_customers = customer_stats.unionByName(
        unknown_customer, allowMissingColumns=True
    ).fillna(0)
    profiles = all_customers.select("customer", profile.alias("habit"))
    return profiles.unionByName(locations, allowMissingColumns=True)


def flag_anomalies(sales: DataFrame) -> DataFrame:
    """Add ``usual_amount`` and the flags ``unusual_amount`` and ``unusual_place``.

    ``sales`` must have ``habit``, ``new_place`` and the original ``tran_amount`` from the message.
    Refunds and missing values are not flagged.
    """
    profile = F.col("habit")
    flags = {
        "unusual_amount": F.abs(F.log("tran_amount") - profile.log_amount)
        > profile.log_leeway,
        "unusual_place": F.col("new_place") & profile.settled,
    }
    flagged = sales.withColumns({"usual_amount": F.exp(profile.log_amount), **flags})
    return flagged.fillna(False, list(flags))


def place() -> Column:
    """Return a struct of ``state`` and ``city``, or null if either is null."""
    is_complete = F.col("state").isNotNull() & F.col("city").isNotNull()
    return F.when(is_complete, F.struct("state", "city")).alias("place")


def _aggregate_by_customer(history: DataFrame, locations: DataFrame) -> DataFrame:
    finite_amount = F.when(F.col("tran_amount") < float("inf"), F.col("tran_amount"))
    debiased_log_amount = F.log(finite_amount) - _LOG_SHARE_MEAN
    aggregates = {
        "placed_sales": F.count(place()),
        "amounts": F.count(debiased_log_amount),
        "log_sum": F.sum(debiased_log_amount),
        "log_square_sum": F.sum(debiased_log_amount * debiased_log_amount),
    }
    hourly_stats = history.groupBy("customer", period_index("written_at", HOUR)).agg(
        F.count("*").alias("sales"),
        *(expr.alias(name) for name, expr in aggregates.items()),
    )
    return (
        hourly_stats.select("customer", "sales", *aggregates)
        .unionByName(locations, allowMissingColumns=True)
        .groupBy("customer")
        .agg(
            F.max("sales").alias("peak_hour"),
            F.sum("sales").alias("stored_sales"),
            F.count("place").alias("places"),
            *(F.sum(name).alias(name) for name in aggregates),
        )
    )


def _fit_population_prior(customer_stats: DataFrame) -> _PopulationPrior:
    amount_count = F.nullif("amounts", F.lit(0))
    mean = F.col("log_sum") / amount_count
    sum_squared_deviations = F.col("log_square_sum") - amount_count * mean * mean
    stats = customer_stats.agg(
        F.sum("stored_sales").alias("sales"),
        F.percentile_approx("peak_hour", 0.99).alias("peak_hour"),
        F.avg(mean).alias("log_amount"),
        F.var_pop(mean).alias("variance_of_means"),
        F.avg(1 / amount_count).alias("thinness"),
        F.try_divide(F.sum(sum_squared_deviations), F.sum(amount_count - 1)).alias(
            "variance_within"
        ),
    ).first()
    within_variance = max(
        stats.variance_within or 0, _LOG_SHARE_VARIANCE + _MIN_VARIANCE
    )
    between_variance = (stats.variance_of_means or 0) - within_variance * (
        stats.thinness or 0
    )
    prior_weight = within_variance / max(between_variance, _MIN_VARIANCE)
    return _PopulationPrior(
        stats.sales or 1,
        stats.peak_hour or 0,
        stats.log_amount,
        prior_weight,
        within_variance,
    )
