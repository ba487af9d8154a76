"""Explicit schemas for the sales topic, its payloads and the downstream stores."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
BOOLEAN = BooleanType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP = TimestampType()


def record(*base_fields: StructField, **fields: DataType) -> StructType:
    """Build a struct from ``base_fields`` followed by nullable ``fields``."""
    return StructType(
        [*base_fields, *(StructField(name, dtype) for name, dtype in fields.items())]
    )


# A topic message, uniquely identified by partition and offset.
ENVELOPE_SCHEMA = record(
    msg_offset=LONG,
    msg_partition=LONG,
    topic=STRING,
    msg_key=STRING,
    msg_value=BinaryType(),
    msg_timestamp=TIMESTAMP,
    timestamp_type=INT,
)

# The JSON payload that tills send in ``msg_value``. Field names and types match the wire format.
USER_SCHEMA = record(
    gender=STRING,
    name=record(title=STRING, first=STRING, last=STRING),
    location=record(street=STRING, city=STRING, state=STRING, zip=INT),
    email=STRING,
    username=STRING,
    password=STRING,
    salt=STRING,
    md5=STRING,
    sha1=STRING,
    sha256=STRING,
    registered=INT,
    dob=INT,
    phone=STRING,
    cell=STRING,
    PPS=STRING,
    picture=record(large=STRING, medium=STRING, thumbnail=STRING),
)
TRAN_DETAIL_SCHEMA = record(
    tran_card_type=ArrayType(STRING), product_id=STRING, tran_amount=DOUBLE
)
PAYLOAD_SCHEMA = record(
    results=ArrayType(record(user=USER_SCHEMA)),
    nationality=STRING,
    seed=STRING,
    version=STRING,
    tran_detail=TRAN_DETAIL_SCHEMA,
)

# The 30 columns of an enriched sale, as stored in the raw archive.
RAW_SCHEMA = record(
    gender=STRING,
    title=STRING,
    first_name=STRING,
    last_name=STRING,
    street=STRING,
    city=STRING,
    state=STRING,
    zip=INT,
    email=STRING,
    user_id=STRING,
    password=STRING,
    salt=STRING,
    md5=STRING,
    sha1=STRING,
    sha256=STRING,
    registered=INT,
    dob=INT,
    phone=STRING,
    cell=STRING,
    pps=STRING,
    large=STRING,
    medium=STRING,
    thumbnail=STRING,
    nationality=STRING,
    seed=STRING,
    version=STRING,
    tran_card_type=STRING,
    product_id=STRING,
    tran_amount=DOUBLE,
    tran_date=STRING,
)
SECRET_COLUMNS = ("password", "salt", "md5", "sha1", "sha256")
SCRUBBED_COLUMNS = tuple(
    name for name in RAW_SCHEMA.names if name not in SECRET_COLUMNS
)

# The 13 columns of a sale in the detail store.
DETAIL_COLUMNS = (
    "user_id",
    "first_name",
    "last_name",
    "gender",
    "city",
    "state",
    "zip",
    "email",
    "nationality",
    "tran_card_type",
    "tran_date",
    "product_id",
    "tran_amount",
)
DETAIL_SCHEMA = record(*(RAW_SCHEMA[name] for name in DETAIL_COLUMNS))
DETAIL_WRITE_SCHEMA = record(*DETAIL_SCHEMA, written_at=TIMESTAMP)

# Enrichment randomizes four columns. The other nine identify a sale across stores.
RANDOMIZED_COLUMNS = ("user_id", "tran_card_type", "product_id", "tran_amount")
DETERMINISTIC_COLUMNS = tuple(
    name for name in DETAIL_COLUMNS if name not in RANDOMIZED_COLUMNS
)

# One line of text in the raw archive.
ARCHIVE_LINE_SCHEMA = record(line_id=LONG, file_name=STRING, json_line=STRING)

# A running total update in a count log. ``run_id`` identifies the job run, ``epoch_id`` the batch.
_UPDATE_SCHEMA = record(
    update_id=LONG, written_at=TIMESTAMP, run_id=LONG, epoch_id=LONG
)
YEAR_UPDATE_SCHEMA = record(*_UPDATE_SCHEMA, tran_year=INT, tran_year_count=LONG)
COUNTRY_UPDATE_SCHEMA = record(
    *_UPDATE_SCHEMA, nationality=STRING, tran_country_count=LONG
)
