"""The end-to-end application: three streams from the topic to the dashboard metrics.

    topic --> raw archive --+--> detail store
                            +--> running totals --> one log per total

The topic is read, decoded and enriched once. The two downstream queries read the archive, so all
outputs see the same sampled values and a slow store does not block ingestion. A store failure
ends the run; the next run resumes every stream from its checkpoint.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillstream.functions.draws import DEFAULT_SAMPLER, Sampler
from tillstream.operators import dashboard
from tillstream.operators.count_logs import LOGGED_TOTALS
from tillstream.operators.enrich import with_year
from tillstream.operators.totals import ALL_TOTALS, TotalSpec
from tillstream.schemas import DETAIL_SCHEMA, DETAIL_COLUMNS, STRING
from tillstream.sinks import Sink
from tillstream.sinks.tables import BatchTable
from tillstream.sources.archive import read_archive_stream, read_archive
from tillstream.streaming.ingest import start_archive, start_detail
from tillstream.streaming.runner import (
    AVAILABLE_NOW_TRIGGER,
    LIVE_TRIGGER,
    Trigger,
    await_all,
)
from tillstream.streaming.totals import TotalsLog, start_totals


@dataclass(frozen=True)
class SalesApp:
    """The application, configured with a stream of ``messages`` and the caller's stores."""

    messages: DataFrame
    archive_dir: str
    detail: Sink
    totals: Mapping[TotalSpec, Sink]
    checkpoint_dir: str
    draws: Sampler = DEFAULT_SAMPLER
    drop_secrets: bool = False

    def run(self, trigger: Trigger = LIVE_TRIGGER) -> None:
        """Run until stopped, a stream fails or, with ``AVAILABLE_NOW_TRIGGER``, the input ends."""
        await_all(self.start(trigger))

    def start(self, trigger: Trigger = LIVE_TRIGGER) -> list[StreamingQuery]:
        """Start each stream from its own checkpoint. If any fails to start, stop the others."""
        queries = [self.start_intake(trigger)]
        try:
            if trigger == AVAILABLE_NOW_TRIGGER:
                # An availableNow query sees only the files that exist when it starts.
                queries[0].awaitTermination()
            sales = read_archive_stream(
                self.messages.sparkSession, self.archive_dir, DETAIL_COLUMNS
            )
            queries.append(
                start_detail(sales, self.detail, self._checkpoint("detail"), trigger)
            )
            sales_with_year = with_year(sales)
            queries.append(
                start_totals(
                    sales_with_year, self.totals, self._checkpoint("totals"), trigger
                )
            )
        except BaseException:
            for query in queries:
                query.stop()
            raise
        return queries

    def start_intake(self, trigger: Trigger = LIVE_TRIGGER) -> StreamingQuery:
        """Start only ingestion from the topic to the archive, e.g. while a store is down."""
        checkpoint = self._checkpoint("archive")
        return start_archive(
            self.messages,
            self.archive_dir,
            checkpoint,
            trigger,
            self.draws,
            self.drop_secrets,
        )

    def _checkpoint(self, stream_name: str) -> str:
        return f"{self.checkpoint_dir}/{stream_name}"


class FileStores:
    """File-based storage for all application outputs and checkpoints under one directory."""

    def __init__(
        self, spark: SparkSession, path: str, totals: tuple[TotalSpec, ...] = ALL_TOTALS
    ):
        self._spark = spark
        self._path = path
        self.archive_dir = f"{path}/archive"
        self.detail = BatchTable(spark, f"{path}/detail", DETAIL_SCHEMA)
        self.logs = {
            spec: TotalsLog(spark, f"{path}/{spec.name}_log", spec) for spec in totals
        }

    def app(self, messages: DataFrame) -> SalesApp:
        """Build the application that populates these stores from ``messages``."""
        return SalesApp(
            messages,
            archive_dir=self.archive_dir,
            detail=self.detail.write,
            totals={spec: log.write for spec, log in self.logs.items()},
            checkpoint_dir=f"{self._path}/checkpoints",
        )

    def archive(self) -> DataFrame:
        return read_archive(self._spark, self.archive_dir)

    def dashboard(self) -> dashboard.Dashboard:
        return dashboard.build_dashboard(
            *(self.logs[spec].current() for spec in LOGGED_TOTALS)
        )


def summarize_outputs(
    stores: Mapping[str, DataFrame], views: dashboard.Dashboard
) -> DataFrame:
    """Return each store's row count and every dashboard metric."""
    summary = (
        views.figures().drop("refreshed_at").toDF("output_name", "label", "figure")
    )
    for name, df in stores.items():
        summary = summary.union(
            df.select(F.lit(name), F.lit(None).cast(STRING), F.count("*"))
        )
    return summary
