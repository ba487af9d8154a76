"""Parse topic messages into sales. All functions support both batch and streaming DataFrames.

Each element of a payload's ``results`` array is a sale, including null elements. A sale combines
that element's user fields with the message-level fields.
"""

from collections.abc import Collection, Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from tillstream.functions.json_objects import parse_object
from tillstream.schemas import PAYLOAD_SCHEMA, USER_SCHEMA, record

# The unique key of a sale, and the sort key for an account's sales.
SALE_ID_COLUMNS = ("msg_partition", "msg_offset", "user_pos")
SALE_ORDER_COLUMNS = ("msg_timestamp", *SALE_ID_COLUMNS)


def _iter_leaf_fields(
    schema: StructType, parent_path: str
) -> Iterator[tuple[str, str]]:
    for field in schema:
        path = f"{parent_path}.{field.name}"
        if isinstance(field.dataType, StructType):
            yield from _iter_leaf_fields(field.dataType, path)
        else:
            yield field.name.lower(), path


def _prune_schema(schema: StructType, fields: Collection[str]) -> StructType:
    pruned_schema = StructType()
    for field in schema:
        if isinstance(field.dataType, StructType):
            if nested_schema := _prune_schema(field.dataType, fields):
                pruned_schema.add(field.name, nested_schema)
        elif field.name.lower() in fields:
            pruned_schema.add(field)
    return pruned_schema


_MESSAGE_LEVEL_SCHEMA = record(
    *(field for field in PAYLOAD_SCHEMA if field.name != "results")
)
_FIELD_PATHS = dict(
    [
        *_iter_leaf_fields(USER_SCHEMA, "user"),
        *_iter_leaf_fields(_MESSAGE_LEVEL_SCHEMA, "payload"),
    ]
)

# The 29 leaf fields of a sale, each named after the last segment of its path.
SALE_FIELDS = tuple(_FIELD_PATHS)


def payload_text() -> Column:
    return F.col("msg_value").cast("string")


def payload_bytes() -> Column:
    return F.coalesce(F.octet_length("msg_value"), F.lit(0)).cast("long")


def payload_digest() -> Column:
    """Return the payload's 32-byte SHA-256 digest, used to detect resent messages."""
    return F.unhex(F.sha2("msg_value", 256))


def payload_schema(fields: Collection[str]) -> StructType:
    """Prune the payload schema to a subset of :data:`SALE_FIELDS`, always keeping ``results``."""
    results_schema = record(
        results=ArrayType(record(user=_prune_schema(USER_SCHEMA, fields)))
    )
    return record(*results_schema, *_prune_schema(_MESSAGE_LEVEL_SCHEMA, fields))


def decode(messages_df: DataFrame, fields: Collection[str] = SALE_FIELDS) -> DataFrame:
    """Parse ``msg_value`` into a ``payload`` struct, null unless it is one complete JSON object.

    Parsing dominates the cost of any job on the topic, and Spark does not prune nested JSON
    automatically. Pass only the ``fields`` you need so the parser skips the rest.
    """
    return messages_df.withColumn(
        "payload", parse_object(payload_text(), payload_schema(fields))
    )


def count_payload_sales() -> Column:
    """Count the sales in a decoded message."""
    return F.coalesce(F.array_size("payload.results"), F.lit(0)).cast("long")


def count_users_with_field(path: str) -> Column:
    """Count a decoded message's users with a non-null value at ``path``, a per-user array."""
    return F.coalesce(F.array_size(F.array_compact(path)), F.lit(0)).cast("long")


def explode_users(decoded_df: DataFrame) -> DataFrame:
    """Explode ``results`` to one row per sale, with ``user`` and its 0-based index ``user_pos``."""
    return decoded_df.select(
        "*", F.posexplode("payload.results.user").alias("user_pos", "user")
    )


def sales(messages_df: DataFrame, fields: Sequence[str] = SALE_FIELDS) -> DataFrame:
    """Return one flattened row per sale: :data:`SALE_ORDER_COLUMNS`, then the raw ``fields``."""
    leaf_cols = [F.col(_FIELD_PATHS[name]).alias(name) for name in fields]
    return explode_users(decode(messages_df, fields)).select(
        *SALE_ORDER_COLUMNS, *leaf_cols
    )


def account_sales(messages_df: DataFrame, fields: Sequence[str] = ()) -> DataFrame:
    """Return the :func:`sales` that belong to an account, i.e. have a non-empty ``username``."""
    return sales(messages_df, ["username", *fields]).filter(F.col("username") != "")


def with_rejection_reason(messages_df: DataFrame) -> DataFrame:
    """Add ``reason``: the first validation check the message fails, or null if it is valid.

    The checks cover defects that would drop or distort the message's sales.
    """
    users = F.col("payload.results.user")
    card_types = F.col("payload.tran_detail.tran_card_type")
    reason = (
        F.when(
            F.col("msg_value").isNull() | payload_text().rlike(r"\A[ \t\r\n]*\z"),
            "empty",
        )
        .when(F.col("payload").isNull(), "unreadable")
        .when(count_payload_sales() == 0, "no_sales")
        .when(F.exists(users, lambda user: user.isNull()), "no_user")
        .when(card_types.isNull() | (F.array_size(card_types) == 0), "no_cards")
        .when(F.col("payload.tran_detail.tran_amount").isNull(), "no_amount")
        .when(F.exists(users, lambda user: user["registered"].isNull()), "no_date")
    )
    decoded_df = decode(messages_df, ["registered", "tran_card_type", "tran_amount"])
    return decoded_df.withColumn("reason", reason).drop("payload")
