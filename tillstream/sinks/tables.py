"""File-backed tables with three write modes: overwrite, append and merge.

Each write is committed by a single rename, so a failed write leaves the table unchanged.
"""

import re
import time
from collections import deque
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillstream.operators.keyed import max_row_per_key
from tillstream.schemas import TIMESTAMP, LONG, record
from tillstream.settings import REWRITE_BYTES, ROLL_UP_BATCHES
from tillstream.storage import Folder, ManagedFolder

_GRACE_SECONDS = 3600


class VersionedTable:
    """A table stored as full snapshots in ``v1``, ``v2``, ..., of which the latest is current.

    Earlier versions are retained until their owner deletes them, so writes never affect
    concurrent readers and a table can be rebuilt from its own rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        file_format: str = "parquet",
    ):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._schema = schema
        self._format = file_format

    def exists(self) -> bool:
        return self._version() > 0

    def location(self) -> str:
        """Return the current version's directory, for readers that do not use this class."""
        return self._folder.child(f"v{self._version()}")

    def replace(self, df: DataFrame, partition_by: Sequence[str] = ()) -> None:
        writer = df.select(*self._schema.names).write.format(self._format)
        self._folder.publish(
            f"v{self._version() + 1}", writer.partitionBy(*partition_by)
        )

    def add_note(self, name: str, text: str) -> None:
        """Write a short report to the sidecar file ``_<name>.txt`` in the current version."""
        self._folder.write_text(f"v{self._version()}/_{name}.txt", text)

    def read(self) -> DataFrame:
        reader = self._spark.read.format(self._format).schema(self._schema)
        return reader.load(self.location()).select(*self._schema.names)

    def _version(self) -> int:
        versions = (name.removeprefix("v") for name in self._folder.names("v*"))
        return max(
            (int(version) for version in versions if version.isdigit()), default=0
        )


def replace_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the Parquet :class:`VersionedTable` at ``path`` with ``df`` and read it back."""
    table = VersionedTable(df.sparkSession, path, df.schema)
    table.replace(df, partition_by)
    return table.read()


class _BatchRange(NamedTuple):
    """A table part: a directory containing batches ``first`` through ``last``."""

    first: int
    last: int
    name: str


class _BatchRangeFolder(ManagedFolder):
    """A directory of parts, in which a wider batch range supersedes the ranges it covers.

    Superseded parts written by this instance are deleted after ``grace_seconds``, which gives
    in-flight reads time to finish.
    """

    def __init__(self, spark: SparkSession, path: str, grace_seconds: float):
        super().__init__(spark, path)
        self._grace_seconds = grace_seconds
        self._replaced: deque[tuple[float, _BatchRange]] = deque()

    def current_parts(self) -> list[_BatchRange]:
        """Return the parts that have not been superseded, oldest first."""
        parsed = ((re.findall(r"\d+", name), name) for name in self.names("epoch*"))
        all_parts = (
            _BatchRange(int(epochs[0]), int(epochs[-1]), name)
            for epochs, name in parsed
        )
        current: list[_BatchRange] = []
        for part in sorted(all_parts, key=lambda part: (-part.last, part.first)):
            if not current or part.last < current[-1].first:
                current.append(part)
        return current[::-1]

    def paths(self, parts: list[_BatchRange]) -> list[str]:
        return [self.child(part.name) for part in parts]

    def replace(
        self, parts: list[_BatchRange], last_epoch: int, writer: DataFrameWriter
    ) -> None:
        """Publish a part that supersedes ``parts`` and ends at batch ``last_epoch``."""
        self.publish(
            f"epochs-{parts[0].first if parts else last_epoch}-{last_epoch}", writer
        )
        now = time.monotonic()
        self._replaced.extend((now + self._grace_seconds, part) for part in parts)
        while self._replaced and self._replaced[0][0] <= now:
            self.withdraw(self._replaced.popleft()[1].name)


class BatchTable:
    """An append-only table in any file format that writes each micro-batch exactly once.

    Each batch is written to the directory ``epoch_id=N``. Every 32 batches are compacted into a
    few files in ``epochs-M-N``, as are every 32 of those, reducing a day's 17,280 directories
    to 17. Directories that this instance wrote and compacted are deleted after ``grace_seconds``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        file_format: str = "parquet",
        options: Mapping[str, str] | None = None,
        grace_seconds: float = _GRACE_SECONDS,
    ):
        self._spark = spark
        self._folder = _BatchRangeFolder(spark, path, grace_seconds)
        self._schema = schema
        self._format = file_format
        self._options = options or {}

    def write(self, batch: DataFrame, epoch_id: int) -> None:
        """Append a batch unless it has already been committed."""
        _bind_to_checkpoint(self._folder, batch)
        if any(
            part.first <= epoch_id <= part.last for part in self._folder.current_parts()
        ):
            _write_noop(batch)
        else:
            df = batch.select(*self._schema.names)
            self._folder.publish(f"epoch_id={epoch_id}", self._writer(df))
        interval = ROLL_UP_BATCHES.get(self._spark)
        if spans := [
            span for span in (interval, interval**2) if (epoch_id + 1) % span == 0
        ]:
            self.roll_up(since=epoch_id + 1 - spans[-1])

    def roll_up(self, since: int = 0) -> None:
        """Compact the parts from batch ``since`` onward into one, without affecting readers."""
        parts = [part for part in self._folder.current_parts() if part.first >= since]
        if len(parts) > 1:
            df = self._rows_of(parts).hint("rebalance")
            self._folder.replace(parts, parts[-1].last, self._writer(df))

    def read(self) -> DataFrame:
        return self.history().select(*self._schema.names)

    def history(self) -> DataFrame:
        """Return all rows with their ``epoch_id``, adding ``written_at`` if the schema lacks it."""
        df = self._rows_of(self._folder.current_parts())
        if "written_at" in self._schema.names:
            return df.drop("stored_at")
        return df.withColumnRenamed("stored_at", "written_at")

    def _rows_of(self, parts: list[_BatchRange]) -> DataFrame:
        def load(schema: StructType, compacted: bool, **options: str) -> DataFrame:
            matching_parts = [
                part for part in parts if (part.first < part.last) == compacted
            ]
            paths = self._folder.paths(matching_parts)
            return self._spark.read.load(
                paths, self._format, schema, **self._options, **options
            )

        batch_schema = record(*self._schema, epoch_id=LONG)
        batches = load(batch_schema, False, basePath=self._folder.path)
        timestamped = batches.withColumn(
            "stored_at", F.col("_metadata.file_modification_time")
        )
        return timestamped.unionByName(
            load(record(*batch_schema, stored_at=TIMESTAMP), True)
        )

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return df.write.format(self._format).options(**self._options)


class MergeTable:
    """A Parquet table that merges each micro-batch exactly once using ``merge_fn``.

    ``merge_fn`` must reduce any mix of existing and new rows to table rows with the same columns,
    and be safe to reapply to its own output. A small table is a single directory that each batch
    rewrites. A large table uses size-tiered compaction: a batch rewrites only the newest
    directories, as long as together they are at least as large as the next older one, and
    ``read`` merges the few that remain. Write cost thus scales roughly with batch size rather
    than table size.

    Superseded directories written by this instance are deleted after ``grace_seconds``, which
    gives in-flight reads time to finish.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        merge_fn: Callable[[DataFrame], DataFrame],
        grace_seconds: float = _GRACE_SECONDS,
    ):
        self._spark = spark
        self._folder = _BatchRangeFolder(spark, path, grace_seconds)
        self._schema = schema
        self._merge = merge_fn

    def write(self, batch: DataFrame, epoch_id: int) -> None:
        """Merge a batch into the table unless it has already been committed."""
        _bind_to_checkpoint(self._folder, batch)
        parts = self._folder.current_parts()
        if parts and epoch_id <= parts[-1].last:
            _write_noop(batch)
            return
        parts_to_rewrite = self._parts_to_rewrite(parts)
        df = batch.select(*self._schema.names)
        if parts_to_rewrite:
            df = df.unionByName(self._rows_of(parts_to_rewrite))
        self._folder.replace(
            parts_to_rewrite, epoch_id, self._merged(df).write.format("parquet")
        )

    def read(self) -> DataFrame:
        parts = self._folder.current_parts()
        df = self._rows_of(parts)
        return self._merged(df) if len(parts) > 1 else df

    def _merged(self, df: DataFrame) -> DataFrame:
        return self._merge(df).select(*self._schema.names)

    def _rows_of(self, parts: list[_BatchRange]) -> DataFrame:
        return self._spark.read.schema(self._schema).parquet(*self._folder.paths(parts))

    def _parts_to_rewrite(self, parts: list[_BatchRange]) -> list[_BatchRange]:
        threshold_bytes = REWRITE_BYTES.get(self._spark)
        sizes = [self._folder.size_of(part.name) for part in parts]
        for index, size in enumerate(sizes):
            if size <= max(threshold_bytes, sum(sizes[index + 1 :])):
                return parts[index:]
        return []


class UpsertTable(MergeTable):
    """A table that upserts on ``keys``, keeping each key's row from its most recent batch."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, keys: Sequence[str]
    ):
        super().__init__(
            spark,
            path,
            record(*schema, epoch_id=LONG),
            lambda df: max_row_per_key(df, keys, ["epoch_id"]),
        )

    def write(self, batch: DataFrame, epoch_id: int) -> None:
        super().write(
            batch.withColumn("epoch_id", F.lit(epoch_id).cast("long")), epoch_id
        )

    def read(self) -> DataFrame:
        return super().read().drop("epoch_id")


def _bind_to_checkpoint(folder: Folder, batch: DataFrame) -> None:
    """Bind a table to the checkpoint of the first streaming query that writes to it.

    A query with a new checkpoint restarts its epoch IDs at zero. Treating those batches as
    retries would silently drop their rows.
    """
    query_id = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
    if query_id is None or folder.holds(f"_writer-{query_id}"):
        return
    if folder.names("_writer-*"):
        raise ValueError(f"{folder.path} belongs to a stream with another checkpoint")
    folder.write_text(f"_writer-{query_id}", "")


def _write_noop(batch: DataFrame) -> None:
    """Evaluate an already committed batch, since a stateful query saves state only then."""
    batch.write.format("noop").mode("append").save()
