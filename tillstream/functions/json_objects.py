"""Strict parsing of JSON objects."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillstream.schemas import STRING, record

_CORRUPT_RECORD_COLUMN = "_suspect_text"
_OPTIONS = {
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}


def parse_object(json_text: Column, schema: StructType) -> Column:
    """Parse ``json_text`` into a struct, or null if it is not a single well-formed JSON object.

    A field with a type mismatch becomes null and the other fields are preserved. Spark flags both
    type mismatches and malformed JSON as corrupt records, so only flagged records are parsed a
    second time to tell the two apart.

    The result is a generator expression that yields exactly one row: use it directly in
    ``withColumn``. Generators block predicate pushdown, which prevents the optimizer from
    duplicating the parse in every downstream filter.
    """

    def nullify_malformed(parsed: Column) -> Column:
        corrupt_record = parsed[_CORRUPT_RECORD_COLUMN]
        is_object = (
            corrupt_record.rlike(r"\A\s*\{")
            & F.try_parse_json(corrupt_record).isNotNull()
        )
        fields = (parsed[name].alias(name) for name in schema.names)
        return F.when(
            parsed.isNotNull() & (corrupt_record.isNull() | is_object),
            F.struct(*fields),
        )

    parsed = F.from_json(
        json_text, record(*schema, **{_CORRUPT_RECORD_COLUMN: STRING}), _OPTIONS
    )
    return F.explode(F.transform(F.array(parsed), nullify_malformed))
