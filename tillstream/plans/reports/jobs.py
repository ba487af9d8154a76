"""Jobs that report on stored sales."""

from pyspark.sql import DataFrame, SparkSession

from tillstream.models.baskets import mine_association_rules
from tillstream.operators import reports
from tillstream.sinks.tables import replace_table
from tillstream.sources.archive import parse_valid_records
from tillstream.sources.tables import ARCHIVE_LINES, DETAILS, MESSAGES
from tillstream.storage import new_run_dir


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of sales counts and totals over year, country and card type.

    Dashboards can drill down in this table without rescanning the sales. ``rolled_up``
    distinguishes an aggregated dimension from a null value in the source data.
    """
    return reports.cube(DETAILS.read(spark, data_dir))


def year_over_year_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue and year-over-year growth per country and calendar year.

    Growth is null after a year without sales. Sales without a valid date are excluded.
    """
    return reports.year_over_year(DETAILS.read(spark, data_dir))


def card_mix_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each card type's share of a country's sales, with its revenue and mean amount.

    Shows payment method usage by country. Sales without a card type form a separate group.
    """
    return reports.card_mix(DETAILS.read(spark, data_dir))


def top_products_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by revenue for each country and year.

    Products are keyed by the stored id, including its sampled variant. Ties are broken by id in
    ascending order.
    """
    return reports.top_products(DETAILS.read(spark, data_dir))


def sales_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue and exact distinct customer counts at country, state and city level.

    Distinct counts are computed separately at each level, since a customer who moved appears in
    several cities. ``level_name`` identifies each row's aggregation level.
    """
    return reports.aggregate_by_location(DETAILS.read(spark, data_dir))


def sales_by_age_and_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate archived sales by gender and ten-year age band at the time of sale.

    Only the archive has dates of birth. The band is null if a date is missing or the date of birth
    is after the sale.
    """
    columns = ["gender", "dob", "registered", "tran_amount"]
    return reports.aggregate_by_age_and_gender(
        parse_valid_records(ARCHIVE_LINES.read(spark, data_dir), columns)
    )


def approx_distinct_customers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store a distinct-customer sketch per year and country, and estimate all subtotals from them.

    Exact distinct counts are not additive, but sketches can be merged, even across loads. The
    estimates are typically within 1%.
    """
    sketches = reports.customer_sketches(DETAILS.read(spark, data_dir))
    path = f"{output_dir or new_run_dir(spark)}/customer_sketches"
    return reports.estimate_distinct_customers(replace_table(sketches, path))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile amounts per country and card type.

    Outliers make the mean unreliable. The percentiles come from bounded-size sketches with a rank
    error of at most 0.05% of a group's rows; count, minimum and maximum are exact.
    """
    return reports.amount_quantiles(DETAILS.read(spark, data_dir))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine frequent itemsets and association rules from the products each account purchased.

    Useful for bundling and cross-selling. Minimum support is three buyers and one in 500 accounts.
    Returns one row per itemset and consequent product, with the rule's confidence and lift.
    """
    return mine_association_rules(MESSAGES.read(spark, data_dir))
