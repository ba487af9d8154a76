"""Shared model helpers: time-based holdout splits and prior strength estimation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.functions.dates import DAY, period_index

# Bounds on the group effect (intraclass correlation), which keep the prior weights finite.
_MIN_GROUP_EFFECT = 1e-6
_MAX_GROUP_EFFECT = 0.9


def in_last_days(df: DataFrame, timestamp_col: str, days: int) -> Column:
    """Return whether ``timestamp_col`` is in the last ``days`` UTC dates, up to its max in ``df``."""
    last_day = df.agg(period_index(F.max(timestamp_col), DAY)).first()[0]
    return period_index(timestamp_col, DAY) > F.lit(last_day).cast("long") - days


def crowd_weight(
    counts: DataFrame, group_col: str, category_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Estimate the weight of the population prior as a pseudo-count, named ``crowd_weight``.

    This is the method-of-moments estimate of a Dirichlet prior's concentration. ``counts`` has a
    ``count`` per ``group_col`` and ``category_col``. If two observations in one group share a
    category no more often than by chance, groups are uninformative and the weight is very large.
    If they nearly always do, it is small. The result has one row, or one per value of ``by``.
    """
    count = F.col("count").cast("double")
    total = F.sum(count)
    group_agreement = counts.groupBy(*by, group_col).agg(
        F.try_divide(F.sum(count * (count - 1)), total * (total - 1)).alias("agreement")
    )
    category_totals = counts.groupBy(*by, category_col).agg(total.alias("count"))

    chance_agreement = F.try_divide(F.sum(count * count), total * total)
    effect = F.try_divide(F.avg("agreement") - chance_agreement, 1 - chance_agreement)
    effect = F.least(
        F.greatest(effect, F.lit(_MIN_GROUP_EFFECT)), F.lit(_MAX_GROUP_EFFECT)
    )
    combined = group_agreement.unionByName(category_totals, allowMissingColumns=True)
    return combined.groupBy(*by).agg((1 / effect - 1).alias("crowd_weight"))
