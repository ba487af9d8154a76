"""Match refunds to the purchases they reverse, regardless of arrival order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillstream.operators.messages import SALE_ID_COLUMNS, sales
from tillstream.operators.ordered import preceding_max, with_running_aggregates
from tillstream.schemas import DOUBLE, TIMESTAMP, INT, LONG, STRING, record
from tillstream.sinks.routing import with_staging
from tillstream.sinks.tables import MergeTable
from tillstream.streaming.runner import LIVE_TRIGGER, Trigger, start

_REFUND_MATCH_KEYS = ("username", "product_id")
_PURCHASE_SCHEMA = record(
    purchased_at=TIMESTAMP,
    purchase_partition=LONG,
    purchase_offset=LONG,
    purchase_amount=DOUBLE,
)
_LEDGER_ENTRY_SCHEMA = record(
    msg_partition=LONG,
    msg_offset=LONG,
    user_pos=INT,
    username=STRING,
    product_id=STRING,
    tran_amount=DOUBLE,
    msg_timestamp=TIMESTAMP,
    reverses=_PURCHASE_SCHEMA,
)


def refund_ledger(spark: SparkSession, path: str) -> MergeTable:
    """Return a ledger of purchases and refunds.

    A refund's ``reverses`` column holds the latest prior purchase for the same account and product.
    Purchases can never be evicted, since a matching refund may still arrive late.
    """

    def match_refunds(entries: DataFrame) -> DataFrame:
        is_purchase = F.col("tran_amount") > 0
        purchase = F.struct(
            "msg_timestamp", "msg_partition", "msg_offset", "tran_amount"
        )
        # Refunds sort first on timestamp ties, so they match only strictly earlier purchases.
        sort_key = 2 * F.unix_micros("msg_timestamp") + is_purchase.cast("long")
        last_purchase = preceding_max(
            F.when(is_purchase, purchase.cast(_PURCHASE_SCHEMA))
        )
        with_sort_key = entries.withColumn("position", sort_key)
        with_last_purchase = with_running_aggregates(
            with_sort_key, _REFUND_MATCH_KEYS, "position", last=last_purchase
        )
        return with_last_purchase.withColumn(
            "reverses", F.when(~is_purchase, F.col("last"))
        )

    return MergeTable(spark, path, _LEDGER_ENTRY_SCHEMA, match_refunds)


def start_refund_matching(
    messages: DataFrame,
    ledger: MergeTable,
    checkpoint: str,
    trigger: Trigger = LIVE_TRIGGER,
) -> StreamingQuery:
    """Maintain a :func:`refund_ledger` of all refunds and the purchases eligible for matching."""
    amount = F.col("tran_amount")
    is_matchable = (
        (amount > 0) & (F.col("username") != "") & F.col("product_id").isNotNull()
    )
    entries = sales(messages, [*_REFUND_MATCH_KEYS, "tran_amount"]).filter(
        (amount < 0) | is_matchable
    )
    unmatched = entries.withColumn("reverses", F.lit(None).cast(_PURCHASE_SCHEMA))
    return start(unmatched, with_staging(ledger.write), checkpoint, trigger)


def get_refunds(ledger: DataFrame) -> DataFrame:
    """Return each refund with the purchase it reverses, or with nulls if it is unmatched."""
    refunds = ledger.filter(F.col("tran_amount") < 0)
    return refunds.select(
        *SALE_ID_COLUMNS, *_REFUND_MATCH_KEYS, "tran_amount", "reverses.*"
    )
