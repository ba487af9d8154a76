"""Deployment of the application and its dashboard against a live broker and external stores."""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillstream.functions.draws import RandomSampler, OffsetSampler, TokenSampler
from tillstream.operators.count_logs import LOGGED_TOTALS, assign_update_ids
from tillstream.operators.dashboard import (
    Dashboard,
    build_dashboard,
    sum_recent_updates,
)
from tillstream.operators.totals import (
    ALL_TOTALS,
    COUNTRY_COUNT,
    YEAR_COUNT,
    YEAR_COUNTRY_TOTAL,
    TotalSpec,
)
from tillstream.sinks import Sink, Store
from tillstream.sinks.connectors import Connector, cassandra_table, mongo_log, mongo_uri
from tillstream.sinks.routing import console, fan_out
from tillstream.sources import tables
from tillstream.sources.archive import read_lines
from tillstream.sources.kafka import subscribe
from tillstream.streaming.app import SalesApp
from tillstream.streaming.runner import LIVE_TRIGGER, Trigger, create_stream_writer
from tillstream.streaming.totals import TotalsLog

Settings = Mapping[str, Any]

_DETAIL_STORE_KEYS = {"cassandra", "detail_store"}
_LOG_STORE_KEYS = {"mongo", "log_store"}
_OTHER_SETTING_KEYS = {
    "work_dir",
    "kafka",
    "collections",
    "console",
    "draws",
    "drop_secrets",
}

_DRAW_STRATEGIES = {
    "position": OffsetSampler(),
    "token": TokenSampler(),
    "fresh": RandomSampler(),
}


class Deployment:
    """A deployment of the application, configured by the following ``settings``.

    ``work_dir``
        Shared directory for the archive, the checkpoints and every output without its own store.
    ``kafka``, ``cassandra``, ``mongo``
        The arguments of :func:`subscribe`, :func:`cassandra_table` and :func:`mongo_uri`.
    ``detail_store``, ``log_store``
        The ``source`` and ``options`` of any other Spark data source, in place of Cassandra or
        MongoDB. In the ``log_store`` options, ``{collection}`` is replaced with each log's name.
    ``collections``
        Mapping of total name to log name, such as ``{"year_count": "sales_per_year"}``. Defaults
        to the total's own name.
    ``console``
        Whether to also print updates to the totals per year and country.
    ``draws``
        The sampling key for enrichment: the sale's ``position`` in the topic (the default), the
        producer's ``token``, or none (``fresh``).
    ``drop_secrets``
        Whether to exclude passwords, salts and their hashes from the archive.
    """

    def __init__(self, spark: SparkSession, settings: Settings):
        _validate_settings(settings)
        self._spark = spark
        self._settings = settings
        self._work_dir = work_dir = settings["work_dir"]
        self._archive_dir = f"{work_dir}/archive"
        self._details = detail_store(spark, settings, work_dir)
        self._logs = {
            spec: TotalsLog(
                spark, f"{work_dir}/{spec.name}_log", spec, self._log_store(spec)
            )
            for spec in ALL_TOTALS
        }

    def app(self, messages: DataFrame | None = None) -> SalesApp:
        """Build the application without starting it. ``messages`` defaults to the Kafka topic."""
        return SalesApp(
            self._topic() if messages is None else messages,
            archive_dir=self._archive_dir,
            detail=self._details.write,
            totals={spec: self._sink_of(spec) for spec in self._logs},
            checkpoint_dir=f"{self._work_dir}/checkpoints",
            draws=_DRAW_STRATEGIES[self._settings.get("draws", "position")],
            drop_secrets=bool(self._settings.get("drop_secrets")),
        )

    def details(self) -> DataFrame:
        """Return the sales in the detail store with their ``epoch_id`` and ``written_at``."""
        return self._details.history()

    def log(self, spec: TotalSpec) -> DataFrame:
        """Return each logged value for ``spec`` with its ``epoch_id`` and ``written_at``."""
        return self._logs[spec].read()

    def dashboard(self, sum_updates: bool = False) -> Dashboard:
        """Build a dashboard snapshot. Can be called from any process that has the settings.

        The logs grow with every batch, so the application also keeps each group's current count
        in a table, making the refresh cost independent of log size. With ``sum_updates``, the
        views sum the most recent log updates instead.
        """

        def read_counts(spec: TotalSpec) -> DataFrame:
            if sum_updates:
                return sum_recent_updates(self.log(spec), spec, newest_by="epoch_id")
            return self._logs[spec].current()

        return build_dashboard(*map(read_counts, LOGGED_TOTALS))

    def capture(self, data_dir: str, trigger: Trigger = LIVE_TRIGGER) -> StreamingQuery:
        """Copy the topic's raw messages to the job input table in ``data_dir``."""
        writer = create_stream_writer(
            self._topic(), f"{data_dir}/capture_checkpoint", trigger
        ).format("parquet")
        return writer.start(tables.MESSAGES.path(data_dir))

    def export(self, data_dir: str) -> None:
        """Copy the archive, detail store and count logs to new job input tables in ``data_dir``.

        They are read sequentially, so the copies may be inconsistent if the application is running.
        """
        tables.ARCHIVE_LINES.create(
            read_lines(self._spark, self._archive_dir), data_dir
        )
        tables.DETAILS.create(self.details(), data_dir)
        log_tables = {
            YEAR_COUNT: tables.YEAR_UPDATES,
            COUNTRY_COUNT: tables.COUNTRY_UPDATES,
        }
        for spec, table in log_tables.items():
            table.create(assign_update_ids(self.log(spec), spec), data_dir)

    def _topic(self) -> DataFrame:
        if "kafka" not in self._settings:
            raise ValueError("the setting kafka is required for reading the live topic")
        return subscribe(self._spark, **self._settings["kafka"])

    def _sink_of(self, spec: TotalSpec) -> Sink:
        if spec == YEAR_COUNTRY_TOTAL and self._settings.get("console"):
            return fan_out(self._logs[spec].write, console)
        return self._logs[spec].write

    def _log_store(self, spec: TotalSpec) -> Store | None:
        collection = self._settings.get("collections", {}).get(spec.name, spec.name)
        if mongo_config := self._settings.get("mongo"):
            connector = mongo_log(
                mongo_uri(**mongo_config),
                mongo_config["database"],
                collection,
                spec.keys,
            )
        elif store_config := self._settings.get("log_store"):
            options = store_config["options"].items()
            resolved_options = {
                key: str(value).replace("{collection}", collection)
                for key, value in options
            }
            connector = Connector(store_config["source"], resolved_options)
        else:
            return None
        return connector.log_store(self._spark, spec.schema, spec.keys)


def detail_store(spark: SparkSession, settings: Settings, work_dir: str) -> Store:
    """Return the store set by ``cassandra`` or ``detail_store``, or Parquet in ``work_dir``."""
    _validate_settings({**settings, "work_dir": work_dir})
    if "cassandra" in settings:
        connector = cassandra_table(**settings["cassandra"])
    else:
        default_config = {
            "source": "parquet",
            "options": {"path": f"{work_dir}/detail"},
        }
        connector = Connector(**settings.get("detail_store", default_config))
    return connector.detail_store(spark, f"{work_dir}/without_user_id")


def _validate_settings(settings: Settings) -> None:
    if (
        unknown := settings.keys()
        - _DETAIL_STORE_KEYS
        - _LOG_STORE_KEYS
        - _OTHER_SETTING_KEYS
    ):
        raise ValueError(f"unknown settings: {', '.join(sorted(unknown))}")
    if "work_dir" not in settings:
        raise ValueError("the setting work_dir is required")
    if "draws" in settings and settings["draws"] not in _DRAW_STRATEGIES:
        raise ValueError(f"draws must be one of {', '.join(_DRAW_STRATEGIES)}")
    for exclusive_keys in (_DETAIL_STORE_KEYS, _LOG_STORE_KEYS):
        if exclusive_keys <= settings.keys():
            raise ValueError(f"set only one of {' and '.join(sorted(exclusive_keys))}")
    if "log_store" in settings and "{collection}" not in str(
        settings["log_store"]["options"]
    ):
        raise ValueError(
            "an option of log_store must hold {collection}, to keep the logs apart"
        )
