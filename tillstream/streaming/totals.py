"""Running totals, kept in Spark's state store. Each batch emits only the groups it updated."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillstream.operators.count_logs import RECENCY_COLUMNS
from tillstream.operators.keyed import max_row_per_key, top_n_per_key
from tillstream.operators.messages import sales
from tillstream.operators.totals import TotalSpec, compute_totals
from tillstream.schemas import DOUBLE, TIMESTAMP, INT, LONG, STRING, record
from tillstream.settings import get_keyed_state_partitions, get_totals_partitions
from tillstream.sinks import Sink, Store
from tillstream.sinks.routing import fan_out, with_transform
from tillstream.sinks.tables import BatchTable, MergeTable, UpsertTable
from tillstream.streaming.runner import LIVE_TRIGGER, Trigger, start

_HOURLY_SALES_SCHEMA = record(
    window_start=TIMESTAMP, nationality=STRING, sale_count=LONG, sent_total=DOUBLE
)
_TRENDING_SCHEMA = record(
    window_start=TIMESTAMP, sales_rank=INT, product_id=STRING, sale_count=LONG
)


class TotalsLog:
    """Append-only log of one total, with one row per batch and updated group.

    Entries are written to ``store``, or to files under ``path``. Each group's latest entry is also
    upserted under ``path``, so the cost of :meth:`current` does not grow with the log.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        spec: TotalSpec,
        store: Store | None = None,
    ):
        self._entries = store or BatchTable(spark, f"{path}/entries", spec.schema)
        self._latest = UpsertTable(spark, f"{path}/latest", spec.schema, spec.keys)

    def write(self, batch: DataFrame, epoch_id: int) -> None:
        fan_out(self._entries.write, self._latest.write)(batch, epoch_id)

    def read(self) -> DataFrame:
        """Return every logged total with its ``epoch_id`` and ``written_at``."""
        return self._entries.history()

    def current(self) -> DataFrame:
        """Return the latest logged total for each group."""
        return self._latest.read()


def start_totals(
    enriched_sales: DataFrame,
    sinks: Mapping[TotalSpec, Sink],
    checkpoint: str,
    trigger: Trigger = LIVE_TRIGGER,
) -> StreamingQuery:
    """Compute the totals in ``sinks`` in one stream and write each total's updates to its sink.

    A checkpoint is tied to one set of totals; adding a total requires a new checkpoint.
    """
    sink = fan_out(*(with_transform(spec.pick, sink) for spec, sink in sinks.items()))
    return _start_low_cardinality_stream(
        compute_totals(enriched_sales, sinks), sink, checkpoint, trigger
    )


def current_totals_table(spark: SparkSession, path: str, spec: TotalSpec) -> MergeTable:
    """Return a table of each group's latest count log update, regardless of arrival order."""
    schema = record(*spec.schema, **dict.fromkeys(RECENCY_COLUMNS, LONG))
    return MergeTable(
        spark, path, schema, lambda df: max_row_per_key(df, spec.keys, RECENCY_COLUMNS)
    )


def hourly_sales_table(spark: SparkSession, path: str) -> UpsertTable:
    """Return a table of sale counts and raw amount totals per event-time hour and country."""
    return UpsertTable(
        spark, path, _HOURLY_SALES_SCHEMA, ["window_start", "nationality"]
    )


def start_hourly_sales(
    messages: DataFrame,
    table: UpsertTable,
    checkpoint: str,
    trigger: Trigger = LIVE_TRIGGER,
    watermark_delay: str | None = None,
) -> StreamingQuery:
    """Maintain an :func:`hourly_sales_table`. Late sales update their event-time window.

    A ``watermark_delay`` such as ``"30 days"`` evicts older hours' state and drops their sales.
    """
    hourly_sales = (
        _with_optional_watermark(
            sales(messages, ["nationality", "tran_amount"]), watermark_delay
        )
        .groupBy(F.window("msg_timestamp", "1 hour"), "nationality")
        .agg(F.count("*").alias("sale_count"), F.sum("tran_amount").alias("sent_total"))
        .withColumn("window_start", F.col("window.start"))
    )
    return _start_low_cardinality_stream(hourly_sales, table.write, checkpoint, trigger)


def trending_table(spark: SparkSession, path: str, top_n: int = 5) -> MergeTable:
    """Return a table of the ``top_n`` best-selling products in each window.

    Counts only increase, so a product can enter the top N only in a batch that updates its count.
    The table therefore needs to store only the current top N.
    """

    def get_top_products(df: DataFrame) -> DataFrame:
        counts = df.groupBy("window_start", "product_id").agg(
            F.max("sale_count").alias("sale_count")
        )
        order_by = [F.desc("sale_count"), "product_id"]
        return top_n_per_key(counts, ["window_start"], order_by, top_n, "sales_rank")

    return MergeTable(spark, path, _TRENDING_SCHEMA, get_top_products)


def start_trending(
    messages: DataFrame,
    table: MergeTable,
    checkpoint: str,
    trigger: Trigger = LIVE_TRIGGER,
    watermark_delay: str | None = None,
) -> StreamingQuery:
    """Maintain a :func:`trending_table` over 24-hour windows that slide every six hours."""
    counts = (
        _with_optional_watermark(
            sales(messages, ["product_id"]).dropna(subset="product_id"), watermark_delay
        )
        .groupBy(F.window("msg_timestamp", "24 hours", "6 hours"), "product_id")
        .agg(F.count("*").alias("sale_count"))
        .withColumns(
            {"window_start": F.col("window.start"), "sales_rank": F.lit(None).cast(INT)}
        )
    )
    # Unlike years and countries, products can have high cardinality.
    conf = {
        "spark.sql.shuffle.partitions": get_keyed_state_partitions(
            messages.sparkSession
        )
    }
    return start(counts, table.write, checkpoint, trigger, conf)


def _with_optional_watermark(df: DataFrame, watermark_delay: str | None) -> DataFrame:
    return df.withWatermark("msg_timestamp", watermark_delay) if watermark_delay else df


def _start_low_cardinality_stream(
    aggregates: DataFrame, sink: Sink, checkpoint: str, trigger: Trigger
) -> StreamingQuery:
    conf = {
        "spark.sql.shuffle.partitions": get_totals_partitions(aggregates.sparkSession)
    }
    return start(aggregates, sink, checkpoint, trigger, conf)
