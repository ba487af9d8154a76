"""Full-history customer and account analytics. Sales may be heavily skewed towards one key."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstream.functions.money import make_money, sum_money, to_amount, to_money
from tillstream.functions.text import customer_of, phone_digits
from tillstream.operators.components import connected_components
from tillstream.operators.enrich import with_year
from tillstream.operators.lookup import LookupTable
from tillstream.operators.messages import SALE_ORDER_COLUMNS, account_sales
from tillstream.operators.ordered import (
    previous_value,
    running_sum,
    with_position,
    with_running_aggregates,
)
from tillstream.storage import materialize

_ADDRESS_COLUMNS = ("street", "city", "state", "zip")


def with_customer(sales: DataFrame) -> DataFrame:
    """Add the normalized email as ``customer``, dropping sales with a null or blank email."""
    return sales.withColumn("customer", customer_of(F.col("email"))).filter(
        F.trim("email") != ""
    )


def aggregate_customer_spend(details: DataFrame) -> DataFrame:
    """Return ``row_count``, ``spent``, ``total_sales`` and ``last_write`` for each customer.

    ``spent`` is a money struct, and ``total_sales`` is the same value as a numeric amount.
    """
    total_spend = sum_money(to_money(F.coalesce("tran_amount", F.lit(0.0))))
    return (
        with_customer(details)
        .groupBy("customer")
        .agg(
            F.count("*").alias("row_count"),
            total_spend.alias("spent"),
            to_amount(total_spend).alias("total_sales"),
            F.max("written_at").alias("last_write"),
        )
    )


def rank_customers_by_spend(details: DataFrame) -> DataFrame:
    """Rank all customers by descending spend, with the cumulative share of total sales."""
    sort_order = [F.desc("total_sales"), "customer"]
    customers = with_position(
        aggregate_customer_spend(details).drop("last_write"), sort_order, "position"
    )
    grand_total = customers.agg(to_amount(sum_money(F.col("spent")))).scalar()
    ranked = with_running_aggregates(
        customers,
        [],
        "position",
        value_rank=running_sum(F.lit(1)),
        cents=running_sum(F.col("spent.cents")),
        rest=running_sum(F.col("spent.rest")),
    )
    running_share = F.try_divide(
        to_amount(make_money(F.col("cents"), F.col("rest"))), grand_total
    )
    return ranked.select(
        "customer",
        "row_count",
        "total_sales",
        "value_rank",
        running_share.alias("running_share"),
    )


def cohort_retention(details: DataFrame) -> DataFrame:
    """Return active customer counts and total sales per cohort (first purchase year) and year.

    ``retention`` is the active share of the cohort. Sales without a valid date are excluded.
    """
    yearly_spend = (
        with_year(with_customer(details))
        .dropna(subset="tran_year")
        .groupBy("customer", "tran_year")
        .agg(sum_money(to_money(F.col("tran_amount"))).alias("spent"))
    )
    cohorts = (
        yearly_spend.withColumn(
            "cohort_year", F.min("tran_year").over(Window.partitionBy("customer"))
        )
        .groupBy("cohort_year", "tran_year")
        .agg(
            F.count("*").alias("customer_count"),
            to_amount(sum_money(F.col("spent"))).alias("total_sales"),
        )
    )
    cohort_size = F.max("customer_count").over(Window.partitionBy("cohort_year"))
    return cohorts.withColumn("retention", F.col("customer_count") / cohort_size)


def address_history(messages: DataFrame) -> DataFrame:
    """Build an SCD Type 2 address history for each account.

    Each row covers a period of consecutive sales with the same address.
    """
    address_sales = account_sales(messages, _ADDRESS_COLUMNS).dropna(
        how="all", subset=_ADDRESS_COLUMNS
    )
    address_sales = address_sales.select(
        "username", *SALE_ORDER_COLUMNS, F.struct(*_ADDRESS_COLUMNS).alias("address")
    )
    # Materialize first: the sort samples its input, which would otherwise parse the topic twice.
    ordered = with_position(
        materialize(address_sales), ["username", *SALE_ORDER_COLUMNS], "position"
    )
    sales = ordered.select("username", "position", "msg_timestamp", "address")

    numbered = with_running_aggregates(
        sales,
        ["username"],
        "position",
        sale_no=running_sum(F.lit(1)),
        address_before=previous_value(F.col("address")),
    )
    changes = numbered.filter(~F.col("address").eqNullSafe(F.col("address_before")))
    end_markers = sales.groupBy("username").agg(
        (F.max("position") + 1).alias("position"), (F.count("*") + 1).alias("sale_no")
    )

    # After an account's first address, each change or end marker closes the previous period.
    boundaries = with_running_aggregates(
        materialize(
            changes.drop("address_before").unionByName(
                end_markers, allowMissingColumns=True
            )
        ),
        ["username"],
        "position",
        border_no=running_sum(F.lit(1)),
        start=previous_value(F.struct("address", "msg_timestamp", "sale_no")),
    )
    return boundaries.filter(F.col("border_no") > 1).select(
        "username",
        (F.col("border_no") - 1).alias("stretch_no"),
        "start.address.*",
        F.col("start.msg_timestamp").alias("valid_from"),
        F.col("msg_timestamp").alias("valid_to"),
        (F.col("sale_no") - F.col("start.sale_no")).alias("sale_count"),
    )


def resolve_identities(messages: DataFrame) -> DataFrame:
    """Group accounts linked by a shared email or cell number, directly or transitively.

    Each group is named after the username that sorts first.
    """
    contact_keys = F.array(
        F.concat(F.lit("email:"), customer_of(F.col("email"))),
        F.concat(F.lit("cell:"), phone_digits(F.col("cell"))),
    )
    sales = account_sales(messages, ["email", "cell"])
    contacts = materialize(
        sales.select("username", F.explode(contact_keys).alias("contact")).distinct()
    )

    # Link a contact's accounts to one representative rather than pairwise, so the edge count
    # stays linear for widely shared placeholder values.
    non_null_contacts = contacts.dropna(subset="contact")
    shared_contacts = (
        non_null_contacts.groupBy("contact")
        .agg(F.min("username").alias("other"), F.count("*").alias("accounts"))
        .filter(F.col("accounts") > 1)
        .drop("accounts")
    )
    edges = (
        LookupTable(shared_contacts, ["contact"])
        .attach(non_null_contacts)
        .withColumnRenamed("username", "node")
    )

    members = materialize(connected_components(edges))
    groups = members.groupBy("component").agg(
        F.min("node").alias("group_name"), F.count("*").alias("group_size")
    )
    linked = (
        LookupTable(groups, ["component"])
        .attach(members)
        .withColumnRenamed("node", "username")
    )
    accounts = contacts.select("username").unionByName(linked, allowMissingColumns=True)
    return accounts.groupBy("username").agg(
        F.coalesce(F.min("group_name"), "username").alias("group_name"),
        F.coalesce(F.min("group_size"), F.lit(1)).alias("group_size"),
    )
