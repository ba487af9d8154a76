"""Dashboard drill-down reports. Rows are not deduplicated, and totals are exact to the cent."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstream.functions.dates import age_in_years, epoch_date
from tillstream.functions.money import exact_total, sum_money, to_amount, to_money
from tillstream.functions.text import customer_of
from tillstream.operators.enrich import with_year
from tillstream.operators.keyed import aggregate_grouping_sets, top_n_per_key

# A sketch of 2^14 registers takes 8 KiB at most and has a standard error of 0.8%.
_SKETCH_BITS = 14

# The quantile rank error is at most 1/2000 of a group's row count.
_QUANTILE_ACCURACY = 2000
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def _total_sales_expr() -> Column:
    return exact_total(F.col("tran_amount")).alias("total_sales")


def _subtotal_expr() -> Column:
    return sum_money(to_money(F.col("tran_amount"))).alias("subtotal")


def _sum_subtotals_expr() -> Column:
    return to_amount(sum_money(F.col("subtotal"))).alias("total_sales")


def cube(details_df: DataFrame) -> DataFrame:
    """Compute counts and totals for every subset of year, country and card type.

    ``rolled_up`` is a bitmask of the rolled-up dimensions: year = 4, country = 2, card type = 1.
    """
    keys = ["tran_year", "nationality", "tran_card_type"]
    # Pre-aggregate at the finest grain so the cube does not expand every sale into eight rows.
    preaggregated_df = (
        with_year(details_df)
        .groupBy(*keys)
        .agg(
            F.count("*").alias("rows"),
            F.count("tran_amount").alias("sales"),
            _subtotal_expr(),
        )
    )
    cube_df = preaggregated_df.cube(*keys).agg(
        F.grouping_id().cast("int").alias("rolled_up"),
        F.sum("rows").alias("row_count"),
        F.sum("sales").alias("sale_count"),
        _sum_subtotals_expr(),
    )
    return cube_df.select("rolled_up", *keys, "row_count", "sale_count", "total_sales")


def year_over_year(details_df: DataFrame) -> DataFrame:
    """Compute each country's yearly total, previous calendar year's total and growth rate."""
    yearly_totals_df = (
        with_year(details_df)
        .groupBy("nationality", "tran_year")
        .agg(_total_sales_expr())
    )
    previous_year_window = (
        Window.partitionBy("nationality").orderBy("tran_year").rangeBetween(-1, -1)
    )
    change = F.col("total_sales") - F.col("previous_total")
    return (
        yearly_totals_df.dropna(subset="tran_year")
        .withColumn("previous_total", F.first("total_sales").over(previous_year_window))
        .withColumn("growth", F.try_divide(change, F.abs("previous_total")))
    )


def card_mix(details_df: DataFrame) -> DataFrame:
    """Break down each country's sales by card type."""
    card_stats_df = details_df.groupBy("nationality", "tran_card_type").agg(
        F.count("*").alias("row_count"),
        _total_sales_expr(),
        F.avg("tran_amount").alias("mean_amount"),
    )
    country_row_count = F.sum("row_count").over(Window.partitionBy("nationality"))
    row_share = (F.col("row_count") / country_row_count).alias("row_share")
    return card_stats_df.select(
        "nationality",
        "tran_card_type",
        "row_count",
        row_share,
        "total_sales",
        "mean_amount",
    )


def top_products(details_df: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` products by total sales for each country and year."""
    keys = ["nationality", "tran_year"]
    valid_df = details_df.filter(
        F.col("product_id").isNotNull() & F.col("tran_amount").isNotNull()
    )
    product_totals_df = (
        with_year(valid_df)
        .groupBy(*keys, "product_id")
        .agg(_total_sales_expr(), F.count("*").alias("sale_count"))
    )
    ranked_df = top_n_per_key(
        product_totals_df, keys, [F.desc("total_sales"), "product_id"], n, "sales_rank"
    )
    return ranked_df.select(
        *keys, "sales_rank", "product_id", "total_sales", "sale_count"
    )


def aggregate_by_location(details_df: DataFrame) -> DataFrame:
    """Compute row counts, totals and exact distinct customers per country, state and city."""
    location_cols = ["nationality", "state", "city"]
    levels = {
        name: [*location_cols[:depth], "customer"]
        for depth, name in enumerate(["country", "state", "city"], start=1)
    }
    sales_df = details_df.select(
        *location_cols,
        customer_of(F.col("email")).alias("customer"),
        to_money(F.col("tran_amount")).alias("money"),
    )
    customer_totals_df = aggregate_grouping_sets(
        sales_df,
        levels,
        "level_name",
        F.count("*").alias("rows"),
        sum_money(F.col("money")).alias("subtotal"),
    )
    return customer_totals_df.groupBy("level_name", *location_cols).agg(
        F.sum("rows").alias("row_count"),
        _sum_subtotals_expr(),
        F.count("customer").alias("customer_count"),
    )


def aggregate_by_age_and_gender(archive_df: DataFrame) -> DataFrame:
    """Aggregate archived sales by gender and the customer's ten-year age band on the sale date."""
    with_age_df = archive_df.withColumn(
        "age", age_in_years(epoch_date("dob"), epoch_date("registered"))
    )
    age_band = (F.col("age") - F.col("age") % 10).alias("age_band")
    return with_age_df.groupBy("gender", age_band).agg(
        F.count("*").alias("row_count"), _total_sales_expr()
    )


def customer_sketches(details_df: DataFrame) -> DataFrame:
    """Compute the row count and a HyperLogLog sketch of customers per year and country."""
    sketch = F.hll_sketch_agg(customer_of(F.col("email")), _SKETCH_BITS)
    return (
        with_year(details_df)
        .groupBy("tran_year", "nationality")
        .agg(F.count("*").alias("row_count"), sketch.alias("customers"))
    )


def estimate_distinct_customers(sketches_df: DataFrame) -> DataFrame:
    """Estimate distinct customers at each grouping level. Sketches may come from separate loads."""
    levels = {
        "year_country": ["tran_year", "nationality"],
        "year": ["tran_year"],
        "country": ["nationality"],
        "all": [],
    }
    estimates_df = aggregate_grouping_sets(
        sketches_df,
        levels,
        "level_name",
        F.sum("row_count").alias("row_count"),
        F.hll_sketch_estimate(F.hll_union_agg("customers")).alias("customer_estimate"),
    )
    return estimates_df.select(
        "level_name", *levels["year_country"], "row_count", "customer_estimate"
    )


def amount_quantiles(details_df: DataFrame) -> DataFrame:
    """Compute the exact min/max amount and approximate quantiles per country and card type."""
    quantiles = F.percentile_approx(
        "tran_amount", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        details_df.filter(F.col("tran_amount").isNotNull())
        .groupBy("nationality", "tran_card_type")
        .agg(
            F.count("*").alias("sale_count"),
            F.min("tran_amount").alias("min_amount"),
            F.max("tran_amount").alias("max_amount"),
            *(quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)),
        )
    )
