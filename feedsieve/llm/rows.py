"""Shared column expressions and helpers that isolate input columns from intermediate columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    isnull,
    lit,
    make_valid_utf8,
    regexp_count,
    struct,
    xxhash64,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def sanitize_text(column: str = "text") -> Column:
    """Replace null text with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def word_count(text: Column) -> Column:
    """Count the words in ``text``, returning 0 for null."""
    # Keep this non-nullable, or a join on it would evaluate the count again just to filter nulls.
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("bigint")


def document_key() -> Column:
    """Return a sortable document key that handles duplicate and null ids. Null ids sort last."""
    return struct(
        isnull("doc_id").alias("anonymous"),
        col("doc_id").alias("doc_id"),
        xxhash64(sanitize_text()).alias("text_hash"),
    )


def pack_rows(df: DataFrame, **extra_cols: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid collisions with intermediate columns."""
    return df.select(struct("*").alias("row"), *_alias_columns(extra_cols))


def unpack_rows(df: DataFrame, **result_cols: Column) -> DataFrame:
    """Undo :func:`pack_rows` and append ``result_cols``, replacing columns of the same name."""
    names = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in result_cols
    ]
    with_results = df.select("row", *_alias_columns(result_cols))
    return with_results.select(
        *(col("row")[name].alias(name) for name in names), *result_cols
    )


def row_hash() -> Column:
    """Hash the ``row`` struct from :func:`pack_rows` for use as a deterministic tie-breaker."""
    return xxhash64(col("row").cast("string"))


def integer_divide(dividend: Column, divisor: int) -> Column:
    """Perform integer division, which unlike ``/`` is exact for all 64-bit values."""
    return call_function("div", dividend, lit(divisor))


def _alias_columns(columns: dict[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]
