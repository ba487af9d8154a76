"""Normalisation of customer identifiers and strict parsing of numeric strings."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

_DECIMAL_NUMBER = r"\A *+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *+\z"


def customer_of(email: Column) -> Column:
    """Normalise an email to a customer key: trim spaces, lowercase A-Z, and map empty to null."""
    trimmed = F.trim(email)
    lowercased = F.translate(trimmed, ascii_uppercase, ascii_lowercase)
    return F.when(email.rlike("[A-Z]"), lowercased).when(trimmed != "", trimmed)


def phone_digits(number: Column) -> Column:
    """Extract the digits 0-9 from a phone number, or return null if there are none."""
    return F.nullif(F.regexp_replace(number, "[^0-9]+", ""), F.lit(""))


def decimal_number(text: Column) -> Column:
    """Parse a decimal string as a double. Unlike a cast, return null for ``NaN``, ``1f``, etc."""
    return F.when(text.rlike(_DECIMAL_NUMBER), text.try_cast("double"))
