"""Per-key aggregations. Map-side reduction before the shuffle keeps skewed keys cheap."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

Keys = Sequence[Column | str]


def max_row_per_key(
    rows: DataFrame, keys: Keys, order: Sequence[str], /, **aggregates: Column
) -> DataFrame:
    """Return the row with the highest ``order`` values for each key.

    The remaining columns break ties, and nulls sort lowest. ``aggregates`` are computed over all
    rows of the key and add or replace the columns they name.
    """
    return _select_row_per_key(F.max, rows, keys, order, aggregates)


def min_row_per_key(
    rows: DataFrame, keys: Keys, order: Sequence[str], /, **aggregates: Column
) -> DataFrame:
    """Return the row with the lowest ``order`` values for each key; see :func:`max_row_per_key`."""
    return _select_row_per_key(F.min, rows, keys, order, aggregates)


def sum_per_key(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Group by ``keys`` and sum every other column."""
    sums = [F.sum(name).alias(name) for name in rows.columns if name not in keys]
    return rows.groupBy(*keys).agg(*sums)


def aggregate_grouping_sets(
    rows: DataFrame,
    levels: Mapping[str, Sequence[str]],
    level_col: str,
    *aggregates: Column,
) -> DataFrame:
    """Aggregate several grouping sets in one pass, with each set's name in ``level_col``."""
    keys = list(dict.fromkeys(key for level in levels.values() for key in level))

    def grouping_id(level: Sequence[str]) -> int:
        return sum(
            1 << bit for bit, key in enumerate(reversed(keys)) if key not in level
        )

    labels = (
        F.when(F.grouping_id() == grouping_id(level), name)
        for name, level in levels.items()
    )
    grouped = rows.groupingSets([list(level) for level in levels.values()], *keys)
    return grouped.agg(F.coalesce(*labels).alias(level_col), *aggregates)


def top_n_per_key(
    rows: DataFrame, keys: Keys, order: Keys, n: int, rank_col: str
) -> DataFrame:
    """Return the first ``n`` rows per key by ``order``, with a 1-based rank in ``rank_col``.

    Spark applies the limit within each task before the shuffle when ``n`` is at most
    ``spark.sql.optimizer.windowGroupLimitThreshold`` (1000 by default).
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)


def _select_row_per_key(
    agg_func: Callable[[Column], Column],
    rows: DataFrame,
    keys: Keys,
    order: Sequence[str],
    aggregates: dict[str, Column],
) -> DataFrame:
    used_cols = {*(key for key in keys if isinstance(key, str)), *order, *aggregates}
    struct_cols = [*order, *(name for name in rows.columns if name not in used_cols)]
    aggregated_df = rows.groupBy(*keys).agg(
        agg_func(F.struct(*struct_cols)).alias("_row"),
        *(column.alias(name) for name, column in aggregates.items()),
    )
    return aggregated_df.select("*", "_row.*").select(
        *dict.fromkeys([*rows.columns, *aggregates])
    )
