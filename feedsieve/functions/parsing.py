"""Strict parsing of strings into numbers and timestamps.

Spark's casts are lenient (``'1d'`` is a double, ``'2024-1-1'`` a timestamp) and whether they throw
depends on the session config. Each parser here validates the format first and then uses
``try_cast``, so it behaves the same under every ANSI and time parser setting and never fails a job.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import translate, trim, when

_INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
_PLAIN_DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
_NUMBER_PATTERN = r"^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"
_LOCAL_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def has_text(text: Column | str) -> Column:
    """Return whether the text has any character other than a space (U+0020); null for null input."""
    return trim(text) != ""


def normalize_name(text: Column | str) -> Column:
    """Trim surrounding spaces and lowercase ASCII letters, leaving other letters unchanged."""
    return translate(trim(text), ascii_uppercase, ascii_lowercase)


def is_integer(text: Column) -> Column:
    """Return whether the text is ASCII digits of any length with an optional sign."""
    return text.rlike(_INTEGER_PATTERN)


def is_number(text: Column) -> Column:
    """Return whether the text is numeric, allowing a sign, decimal point, exponent and padding."""
    return text.rlike(_NUMBER_PATTERN)


def to_integer(text: Column) -> Column:
    """Parse the text as a bigint; null if it is not an integer or overflows 64 bits."""
    return when(is_integer(text), text.try_cast("bigint"))


def to_number(text: Column) -> Column:
    """Parse the text as a double; null if it is not a decimal number."""
    return when(is_number(text), text.try_cast("double"))


def to_plain_decimal(text: Column) -> Column:
    """Parse digits with an optional sign and fraction as a double; null for any other format."""
    return when(text.rlike(_PLAIN_DECIMAL_PATTERN), text.try_cast("double"))


def parse_local_timestamp(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd HH:mm:ss`` string as a ``timestamp_ntz``; null if it is invalid."""
    return when(text.rlike(_LOCAL_TIME_PATTERN), text.try_cast("timestamp_ntz"))


def quoted(name: str) -> str:
    """Quote a column name with backticks so it is not parsed as a nested field path."""
    return "`" + name.replace("`", "``") + "`"
