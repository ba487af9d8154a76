"""Customer and account jobs. Customers are keyed by email, accounts by username."""

from pyspark.sql import DataFrame, SparkSession

from tillstream.operators import customers
from tillstream.operators.erasure import PiiEraser
from tillstream.operators.messages import SALE_ID_COLUMNS
from tillstream.sinks.tables import replace_table
from tillstream.sources.tables import ARCHIVE_LINES, DETAILS, MESSAGES
from tillstream.storage import new_run_dir
from tillstream.streaming import accounts, alerts, refunds
from tillstream.streaming.runner import AVAILABLE_NOW_TRIGGER, Trigger


def customer_value_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all customers by total spend, with the cumulative revenue share at each rank.

    Shows how concentrated revenue is among the top customers. Spend is net of refunds, and ties
    are broken by email in ascending order.
    """
    return customers.rank_customers_by_spend(DETAILS.read(spark, data_dir))


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute customer retention and revenue for each yearly acquisition cohort.

    Returns one row per cohort (year of first purchase) and year in which that cohort had sales.
    """
    return customers.cohort_retention(DETAILS.read(spark, data_dir))


def customer_address_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return each account's address history with validity periods (SCD Type 2).

    Supports point-in-time address lookups. Each row covers consecutive sales with the same
    address; ``valid_to`` is null for the current row.
    """
    history = customers.address_history(MESSAGES.read(spark, data_dir))
    return replace_table(history, f"{output_dir or new_run_dir(spark)}/address_history")


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve identities by grouping accounts transitively linked by email or cell number.

    Returns one row per account with its group's name and size. Placeholder contact details also
    link accounts, which produces very large groups.
    """
    return customers.resolve_identities(MESSAGES.read(spark, data_dir))


def stream_customer_profiles(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> DataFrame:
    """Maintain the current profile of each account, excluding credentials.

    Name and location come from the account's latest sale by send time. An older, late-arriving
    sale is counted but does not overwrite them.
    """
    run_dir = output_dir or new_run_dir(spark)
    table = accounts.profile_table(spark, f"{run_dir}/profiles")
    messages = MESSAGES.stream(spark, data_dir)
    accounts.start_profiles(
        messages, table, f"{run_dir}/checkpoint", trigger
    ).awaitTermination()
    return table.read().drop(*SALE_ID_COLUMNS)


def stream_customer_sessions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> DataFrame:
    """Sessionize each account's sales, starting a new session after a gap of over 30 minutes.

    Returns one row per session, including open ones. Sessions are never final, since a
    late-arriving sale can merge two of them.
    """
    run_dir = output_dir or new_run_dir(spark)
    table = accounts.session_table(spark, f"{run_dir}/sessions")
    messages = MESSAGES.stream(spark, data_dir)
    accounts.start_sessions(
        messages, table, f"{run_dir}/checkpoint", trigger
    ).awaitTermination()
    return table.read()


def stream_purchase_bursts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> DataFrame:
    """Alert on each timestamp at which an account has five or more sales in the trailing minute.

    This rate suggests a bot or a stolen card. A late-arriving sale can trigger alerts for later
    timestamps.
    """
    run_dir = output_dir or new_run_dir(spark)
    table = alerts.burst_table(spark, f"{run_dir}/bursts")
    messages = MESSAGES.stream(spark, data_dir)
    alerts.start_bursts(
        messages, table, f"{run_dir}/checkpoint", trigger
    ).awaitTermination()
    return table.read()


def stream_heavy_customers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> DataFrame:
    """Track heavy-hitter accounts in a fixed-size sketch.

    These are the shared and automated accounts that skew per-customer metrics. Every account with
    at least 0.2% of sales is reported, and counts are underestimated by at most 0.02% of all sales.
    """
    run_dir = output_dir or new_run_dir(spark)
    table = accounts.heavy_hitter_table(spark, f"{run_dir}/account_counters")
    messages = MESSAGES.stream(spark, data_dir)
    accounts.start_heavy_hitters(
        messages, table, f"{run_dir}/checkpoint", trigger
    ).awaitTermination()
    return accounts.get_heavy_hitters(table.read())


def stream_new_and_returning(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> DataFrame:
    """Count the sales of returning, new and anonymous customers per day and country.

    Separates growth from repeat business. A customer is returning if their email was in the
    detail store when the stream was first started.
    """
    run_dir = output_dir or new_run_dir(spark)
    table = accounts.customer_mix_table(spark, f"{run_dir}/customer_mix")
    messages = MESSAGES.stream(spark, data_dir)
    details = DETAILS.read(spark, data_dir)
    accounts.start_customer_mix(
        messages, details, table, f"{run_dir}/checkpoint", trigger
    ).awaitTermination()
    return table.read()


def stream_match_refunds(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> DataFrame:
    """Match each refund to the account's latest prior purchase of the same product.

    Unmatched refunds are candidates for fraud review. The lookback is unbounded, and a purchase
    that arrives after its refund is still matched. Returns one row per refund.
    """
    run_dir = output_dir or new_run_dir(spark)
    ledger = refunds.refund_ledger(spark, f"{run_dir}/ledger")
    messages = MESSAGES.stream(spark, data_dir)
    refunds.start_refund_matching(
        messages, ledger, f"{run_dir}/checkpoint", trigger
    ).awaitTermination()
    return refunds.get_refunds(ledger.read())


def erase_lapsed_customers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write copies of the detail store and archive with the PII of lapsed customers erased.

    A customer is lapsed if they have no sale in the topic or in the store's last 30 days. All sales
    are retained, so metrics are unchanged. The data owner must delete the originals and any earlier
    copies. Returns the rows of both copies, each with its count of remaining values.
    """
    details = DETAILS.read(spark, data_dir)
    eraser = PiiEraser(MESSAGES.read(spark, data_dir), details)
    lines = ARCHIVE_LINES.read(spark, data_dir)
    return eraser.rewrite(details, lines, output_dir or new_run_dir(spark))
