"""The five sales totals, computed the same way for batch and streaming DataFrames."""

from collections.abc import Collection, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillstream.functions.money import exact_total
from tillstream.functions.text import decimal_number
from tillstream.operators.keyed import aggregate_grouping_sets, sum_per_key
from tillstream.schemas import DOUBLE, INT, LONG, STRING, record

_KEY_TYPES = {"tran_year": INT, "nationality": STRING, "tran_card_type": STRING}


@dataclass(frozen=True)
class TotalSpec:
    """An aggregate named ``column``, grouped by ``keys``. Null keys form their own group.

    Counts the non-null values of ``counted`` if it is set, and sums the amounts otherwise.
    """

    grouping: str
    keys: tuple[str, ...]
    column: str
    counted: str | None = None

    @property
    def name(self) -> str:
        return f"{self.grouping}_{'count' if self.counted else 'total'}"

    @property
    def schema(self) -> StructType:
        key_types = {key: _KEY_TYPES[key] for key in self.keys}
        return record(**key_types, **{self.column: LONG if self.counted else DOUBLE})

    def figure(self) -> Column:
        agg_expr = (
            F.count(self.counted) if self.counted else exact_total(F.col("tran_amount"))
        )
        return agg_expr.alias(self.column)

    def pick(self, combined_df: DataFrame) -> DataFrame:
        """Select this total's rows and columns from the output of :func:`compute_totals`."""
        grouping_df = combined_df.filter(F.col("grouping_name") == self.grouping)
        return grouping_df.select(*self.keys, self.column)


YEAR_COUNT = TotalSpec("year", ("tran_year",), "tran_year_count", counted="tran_amount")
COUNTRY_COUNT = TotalSpec(
    "country", ("nationality",), "tran_country_count", counted="nationality"
)
CARD_COUNT = TotalSpec(
    "card", ("tran_card_type",), "tran_card_type_count", counted="tran_card_type"
)
CARD_TOTAL = TotalSpec("card", ("tran_card_type",), "tran_card_type_total_sales")
YEAR_COUNTRY_TOTAL = TotalSpec(
    "year_country", ("tran_year", "nationality"), "tran_year_country_total_sales"
)
ALL_TOTALS = (YEAR_COUNT, COUNTRY_COUNT, CARD_COUNT, CARD_TOTAL, YEAR_COUNTRY_TOTAL)


def get_required_columns(totals: Collection[TotalSpec]) -> list[str]:
    """Return the sale columns needed to compute ``totals``."""
    cols_per_total = ((*total.keys, total.counted or "tran_amount") for total in totals)
    return sorted({name for names in cols_per_total for name in names})


def compute_totals(sales_df: DataFrame, totals: Collection[TotalSpec]) -> DataFrame:
    """Compute ``totals`` in one pass and one shuffle; extract each with :meth:`TotalSpec.pick`."""
    # Sort so that streaming state stays compatible regardless of the caller's ordering.
    sorted_totals = sorted(totals, key=lambda total: total.name)
    levels = {total.grouping: total.keys for total in sorted_totals}
    return aggregate_grouping_sets(
        sales_df, levels, "grouping_name", *(total.figure() for total in sorted_totals)
    )


def combine_totals(tables: Mapping[TotalSpec, DataFrame]) -> DataFrame:
    """Merge the totals tables into one row per group, with ``sale_count`` and ``total_sales``."""

    def align_schema(total: TotalSpec, df: DataFrame) -> DataFrame:
        source_cols = {key: key for key in total.keys}
        source_cols["sale_count" if total.counted else "total_sales"] = total.column
        columns = (
            (
                F.col(source_cols[name])
                if name in source_cols
                else F.lit(None).cast(data_type)
            ).alias(name)
            for name, data_type in {
                **_KEY_TYPES,
                "sale_count": LONG,
                "total_sales": DOUBLE,
            }.items()
        )
        return df.select(F.lit(total.grouping).alias("grouping_name"), *columns)

    combined_df = reduce(
        DataFrame.union, (align_schema(total, df) for total, df in tables.items())
    )
    return sum_per_key(combined_df, ["grouping_name", *_KEY_TYPES])


def compare_card_totals(sales_df: DataFrame) -> DataFrame:
    """Compare the sum of amounts with the sum of the card type column itself, per card type.

    The latter, ``total_as_written``, shows the result of summing the wrong column: null for card
    names and a meaningless number for numeric card codes.
    """
    totals_df = sales_df.groupBy("tran_card_type").agg(
        CARD_COUNT.figure(), CARD_TOTAL.figure()
    )
    card_type_sum = decimal_number(F.col("tran_card_type")) * F.col(CARD_COUNT.column)
    return totals_df.select(
        "tran_card_type",
        CARD_COUNT.column,
        card_type_sum.alias("total_as_written"),
        CARD_TOTAL.column,
    )
