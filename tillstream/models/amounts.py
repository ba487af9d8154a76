"""Estimate a message's amount as the global median times product, country and account factors."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.models.common import in_last_days
from tillstream.operators.lookup import LookupTable
from tillstream.operators.messages import decode, count_payload_sales
from tillstream.storage import materialize

# Features are fitted in this order. An effect estimated from this many messages is shrunk by half.
_SHRINKAGE_STRENGTH = {"product_id": 0.1, "nationality": 20.0, "username": 1.0}

# Log amounts are clipped to this bound so that exp() stays finite and positive.
_MAX_LOG_AMOUNT = 700.0

_MEDIAN_ACCURACY = 1000


def estimate_amounts(messages: DataFrame, held_out_days: int = 3) -> DataFrame:
    """Return the actual amount, if any, and an ``estimated_amount`` for each message with a sale.

    The model trains on messages with a positive amount, excluding those sent in the last
    ``held_out_days``, which are flagged ``held_out``. An unknown product, country or account
    contributes no factor.
    """
    decoded = decode(messages, [*_SHRINKAGE_STRENGTH, "tran_amount"])
    df = materialize(
        decoded.filter(count_payload_sales() > 0).select(
            "msg_partition",
            "msg_offset",
            "payload.nationality",
            "payload.tran_detail.*",
            F.get("payload.results.user.username", 0).alias("username"),
            in_last_days(messages, "msg_timestamp", held_out_days).alias("held_out"),
        )
    )
    is_training = ~F.col("held_out") & (F.col("tran_amount") > 0)
    log_amount = _clip(F.log("tran_amount"), _MAX_LOG_AMOUNT)
    median_log_amount = df.filter(is_training).agg(_median(log_amount)).first()[0]
    df = df.withColumn("fitted", F.lit(median_log_amount).cast("double"))

    residual = log_amount - F.col("fitted")
    for feature, shrinkage in _SHRINKAGE_STRENGTH.items():
        effect = _median(residual) * F.count("*") / (F.count("*") + shrinkage)
        train_df = df.filter(is_training).dropna(subset=feature)
        effects = LookupTable(
            train_df.groupBy(feature).agg(effect.alias("effect")), [feature]
        )
        fitted = F.col("fitted") + F.coalesce("effect", F.lit(0.0))
        df = effects.attach(df).withColumn("fitted", fitted).drop("effect")

    estimate = F.exp(_clip(F.col("fitted"), _MAX_LOG_AMOUNT)).alias("estimated_amount")
    return df.select("msg_partition", "msg_offset", "tran_amount", "held_out", estimate)


def _median(value: Column) -> Column:
    """Approximate the median, averaging the two middle values to avoid bias in small groups."""
    middle = F.percentile_approx(value, [0.4999, 0.5001], _MEDIAN_ACCURACY)
    return (middle[0] + middle[1]) / 2


def _clip(value: Column, bound: float) -> Column:
    return F.when(value > bound, bound).when(value < -bound, -bound).otherwise(value)
