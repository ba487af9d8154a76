"""The five stored input tables, each readable in batch or streaming mode."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from tillstream import schemas
from tillstream.settings import get_batch_bytes
from tillstream.storage import is_file

# By default, a stream silently skips a moved-in file dated over a week before the newest file.
_MAX_FILE_AGE = "36500d"


def file_stream_reader(spark: SparkSession, schema: StructType) -> DataStreamReader:
    """Return a file stream reader that processes a backlog in batches sized to the cluster."""
    return spark.readStream.schema(schema).option(
        "maxBytesPerTrigger", get_batch_bytes(spark)
    )


@dataclass(frozen=True)
class InputTable:
    """A table at ``<data_dir>/<name>.parquet``, which may be a single file or a directory."""

    name: str
    schema: StructType

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        return spark.read.schema(self.schema).parquet(self.path(data_dir))

    def stream(self, spark: SparkSession, data_dir: str) -> DataFrame:
        path = self.path(data_dir)
        if is_file(spark, path):
            # A file stream accepts a single file only as a glob. Do not glob a directory, or the
            # stream would also read files that the writer has not yet committed.
            path = f"{data_dir}/{{{self.name}.parquet}}"
        return (
            file_stream_reader(spark, self.schema)
            .option("maxFileAge", _MAX_FILE_AGE)
            .parquet(path)
        )

    def create(self, df: DataFrame, data_dir: str) -> None:
        """Write the table, which must not exist yet."""
        df.select(*self.schema.names).write.parquet(self.path(data_dir))

    def path(self, data_dir: str) -> str:
        return f"{data_dir}/{self.name}.parquet"


MESSAGES = InputTable("tran_messages", schemas.ENVELOPE_SCHEMA)
ARCHIVE_LINES = InputTable("archive_lines", schemas.ARCHIVE_LINE_SCHEMA)
DETAILS = InputTable("tran_details", schemas.DETAIL_WRITE_SCHEMA)
YEAR_UPDATES = InputTable("year_count_updates", schemas.YEAR_UPDATE_SCHEMA)
COUNTRY_UPDATES = InputTable("country_count_updates", schemas.COUNTRY_UPDATE_SCHEMA)


def read_count_logs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the year and country count update logs."""
    return YEAR_UPDATES.read(spark, data_dir), COUNTRY_UPDATES.read(spark, data_dir)
