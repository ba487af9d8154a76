"""Monetary sums that are exact to the cent, regardless of aggregation order.

A money value is a struct. ``cents`` holds the amount as a decimal. An amount that overflows the
decimal is stored in the double ``rest`` instead, so it neither fails the job nor gets dropped.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def make_money(cents: Column, overflow: Column) -> Column:
    return F.struct(cents.alias("cents"), overflow.alias("rest"))


def to_money(amount: Column) -> Column:
    """Convert a double to a money struct, rounded to the nearest cent."""
    cents = amount.try_cast("decimal(28,2)")
    return make_money(cents, F.when(cents.isNull(), amount))


def sum_money(money: Column) -> Column:
    """Sum money structs into a money struct that can be aggregated again."""
    return make_money(F.sum(money["cents"]), F.sum(money["rest"]))


def to_amount(money: Column) -> Column:
    """Convert a money struct to a double, or null if both fields are null."""
    cents = money["cents"].cast("double")
    overflow = money["rest"]
    return F.coalesce(overflow + cents, cents, overflow)


def exact_total(amount: Column) -> Column:
    """Sum doubles exactly to the cent and return a double, or null if all inputs are null."""
    return to_amount(sum_money(to_money(amount)))
