"""External data stores accessed through Spark connectors with caller-supplied options."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillstream.operators.keyed import min_row_per_key
from tillstream.schemas import DETAIL_SCHEMA, TIMESTAMP, LONG, STRING, record
from tillstream.sinks import Store
from tillstream.sinks.routing import cached
from tillstream.sinks.tables import BatchTable

_FILE_FORMATS = {"avro", "csv", "json", "orc", "parquet", "xml"}


@dataclass(frozen=True)
class Connector:
    """A Spark data source and its options. File formats require ``path`` in ``options``."""

    source: str
    options: Mapping[str, str] = field(repr=False)

    def log_store(
        self, spark: SparkSession, schema: StructType, keys: Sequence[str]
    ) -> Store:
        """Return a store for micro-batches that are each unique on ``keys``."""
        return self._files(spark, schema) or _KeyedStore(
            spark, self, schema, ["epoch_id", *keys]
        )

    def detail_store(self, spark: SparkSession, quarantine_dir: str) -> Store:
        """Return a sales store. Rows a keyed store would reject go to ``quarantine_dir``."""
        return self._files(spark, DETAIL_SCHEMA) or _KeyedDetailStore(
            spark, self, quarantine_dir
        )

    def _files(self, spark: SparkSession, schema: StructType) -> BatchTable | None:
        if self.source.lower() not in _FILE_FORMATS:
            return None
        options = dict(self.options)
        return BatchTable(spark, options.pop("path"), schema, self.source, options)


class _KeyedStore:
    """An external table in which a row keeps the same ``key`` across retried writes.

    Stores that upsert on that key overwrite the row. Append-only stores are deduplicated on
    read, keeping the earliest write.
    """

    def __init__(
        self,
        spark: SparkSession,
        target: Connector,
        schema: StructType,
        key: Sequence[str],
    ):
        self._spark = spark
        self._to = target
        self._schema = record(*schema, epoch_id=LONG, written_at=TIMESTAMP)
        self._key = key

    def write(self, batch: DataFrame, epoch_id: int) -> None:
        audit_cols = {
            "epoch_id": F.lit(epoch_id).cast(LONG),
            "written_at": F.current_timestamp(),
        }
        batch.withColumns(audit_cols).write.save(
            None, self._to.source, "append", **self._to.options
        )

    def history(self) -> DataFrame:
        df = self._spark.read.load(
            None, self._to.source, self._schema, **self._to.options
        )
        return min_row_per_key(df, self._key, ["written_at"])


class _KeyedDetailStore:
    """An external detail table whose primary key is ``user_id`` and a generated ``sale_id``.

    The table rejects sales without a user ID, which would fail the batch on every restart.
    These sales are quarantined in files and unioned back in on read.
    """

    def __init__(self, spark: SparkSession, target: Connector, quarantine_dir: str):
        self._table = _KeyedStore(
            spark, target, record(*DETAIL_SCHEMA, sale_id=STRING), ["sale_id"]
        )
        self._aside = BatchTable(spark, quarantine_dir, DETAIL_SCHEMA)

    def write(self, batch: DataFrame, epoch_id: int) -> None:
        has_key = F.coalesce("user_id", F.lit("")) != ""
        with cached(batch):
            self._table.write(_with_sale_id(batch.filter(has_key), epoch_id), epoch_id)
            self._aside.write(batch.filter(~has_key), epoch_id)

    def history(self) -> DataFrame:
        return self._table.history().drop("sale_id").unionByName(self._aside.history())


def _with_sale_id(batch: DataFrame, epoch_id: int) -> DataFrame:
    """Add an order-independent ``sale_id`` from the epoch ID, row hash and duplicate index."""
    row_counts = batch.groupBy(*batch.columns).count()
    numbered = row_counts.withColumn("copy", F.explode(F.sequence(F.lit(1), "count")))
    row_hash = F.md5(F.to_json(F.struct(*batch.columns)))
    sale_id = F.concat_ws("-", F.lit(epoch_id), row_hash, "copy").alias("sale_id")
    return numbered.select(*batch.columns, sale_id)


def cassandra_table(
    host: str,
    keyspace: str,
    table: str,
    port: int = 9042,
    options: Mapping[str, str] | None = None,
) -> Connector:
    """Return a connector for a Cassandra table with the primary key ``(user_id, sale_id)``.

    The table needs the 13 detail columns plus
    ``sale_id text, epoch_id bigint, written_at timestamp``.
    """
    base_options = {
        "spark.cassandra.connection.host": host,
        "spark.cassandra.connection.port": str(port),
        "keyspace": keyspace,
        "table": table,
    }
    return Connector(
        "org.apache.spark.sql.cassandra", {**base_options, **(options or {})}
    )


def mongo_uri(
    host: str, database: str, port: int = 27017, user: str = "", password: str = ""
) -> str:
    """Build a MongoDB connection string with URL-encoded credentials."""
    credentials = f"{quote(user, safe='')}:{quote(password, safe='')}@" if user else ""
    return f"mongodb://{credentials}{host}:{port}/{database}"


def mongo_log(
    uri: str, database: str, collection: str, keys: Sequence[str]
) -> Connector:
    """Return a MongoDB connector that idempotently upserts one document per batch and key."""
    options = {
        "connection.uri": uri,
        "database": database,
        "collection": collection,
        "operationType": "replace",
        "idFieldList": ",".join(["epoch_id", *keys]),
    }
    return Connector("mongodb", options)
