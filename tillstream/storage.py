"""Shared cluster storage and the file system operations used by the table writers."""

import re
import tempfile
import uuid
from typing import Self

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from tillstream.session import configured

_TABLE_WRITE_CONF = {
    # The table replaces its upstream shuffles, so their files can be cleaned up immediately.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``; only local mode may do without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillstream-"))
    return sc.getCheckpointDir()


def new_run_dir(spark: SparkSession) -> str:
    """Return a new, unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/tillstream/{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory so that it survives executor loss."""
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_shared_dir(spark))
    return df.checkpoint()


def materialize_as_table(df: DataFrame) -> DataFrame:
    """Like :func:`materialize`, but write a table. Use for large results and iterative joins.

    A checkpoint inherits the optimizer's size estimate, which joins multiply on every iteration
    until planning stalls. A written table is compressed and columnar, and resets the estimate
    to its actual size, so Spark broadcasts it exactly when it is small.
    """
    return ScratchSpace(df.sparkSession).table(df)


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size of a file or directory tree, or 0 if ``path`` does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return (
        fs.getContentSummary(hadoop_path).getLength() if fs.exists(hadoop_path) else 0
    )


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()


def _get_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


class Folder:
    """A directory on any Hadoop file system. It is created if it does not exist."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._jvm = spark._jvm
        self._files, self._root = _get_fs_and_path(spark, self.path)
        self._files.mkdirs(self._root)

    def child(self, name: str) -> str:
        return f"{self.path}/{name}"

    def uri(self) -> str:
        """Return the fully qualified URI, for readers unaware of Hadoop's default file system."""
        return self._files.makeQualified(self._root).toUri().toASCIIString()

    def names(self, pattern: str) -> list[str]:
        """List the names of the entries that match the glob ``pattern``."""
        matches = self._files.globStatus(self._entry(pattern))
        if not matches:
            return []
        # Concatenate the paths in the JVM to avoid several Py4J calls per entry.
        paths = self._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(matches)
        listing = self._jvm.scala.Predef.genericWrapArray(paths).mkString("\n")
        return [path.rpartition("/")[2] for path in listing.split("\n")]

    def holds(self, name: str) -> bool:
        return self._files.exists(self._entry(name))

    def size_of(self, name: str) -> int:
        return self._files.getContentSummary(self._entry(name)).getLength()

    def write_text(self, name: str, text: str) -> None:
        self.write_bytes(name, text.encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        """Create a small file, which must not exist yet."""
        stream = self._files.create(self._entry(name), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def rename(self, src: str, dst: str) -> None:
        if self.holds(dst) or not self._files.rename(
            self._entry(src), self._entry(dst)
        ):
            raise OSError(f"cannot rename {self.child(src)} to {self.child(dst)}")

    def publish(self, name: str, writer: DataFrameWriter) -> None:
        """Write to a staging directory, then rename it to ``name`` to commit atomically."""
        staging_dir = f"_staging/{uuid.uuid4().hex}"
        writer.save(self.child(staging_dir))
        self.rename(staging_dir, name)

    def _entry(self, name: str):
        return self._jvm.org.apache.hadoop.fs.Path(self._root, name)


class ManagedFolder(Folder):
    """A directory that can delete only the entries published by this instance."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self._published: set[str] = set()

    def publish(self, name: str, writer: DataFrameWriter) -> None:
        super().publish(name, writer)
        self._published.add(name)

    def withdraw(self, name: str) -> None:
        if name in self._published:
            self._published.remove(name)
            self._files.delete(self._entry(name), True)


class ScratchSpace:
    """Temporary tables in the shared directory, deleted on exit when used as a context manager."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = ManagedFolder(
            spark, f"{get_shared_dir(spark)}/tillstream/scratch"
        )
        self._names: dict[DataFrame, str] = {}

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        self.discard(*self._names)

    def table(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` as a Parquet table that survives executor loss."""
        name = uuid.uuid4().hex
        with configured(self._spark, _TABLE_WRITE_CONF):
            self._folder.publish(
                name, df.write.format("parquet").option("compression", "zstd")
            )
        table = self._spark.read.schema(df.schema).parquet(self._folder.child(name))
        self._names[table] = name
        return table

    def discard(self, *tables: DataFrame) -> None:
        """Delete tables returned by :meth:`table`. They must not be read afterwards."""
        for table in tables:
            self._folder.withdraw(self._names.pop(table))
