"""Count the top-level keys of JSON lines by value type."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    isnull,
    lit,
    map_keys,
    posexplode_outer,
    reverse,
    size,
    substr,
    when,
)

from feedsieve.functions.json_text import (
    parse_members_with_quotes,
    members,
    normalize_json_values,
    is_single_json_object,
)
from feedsieve.functions.parsing import has_text, is_integer, to_integer


def count_members(
    lines: DataFrame, text_column: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Count ``lines`` by ``group_cols``, ``json_key``, ``json_type`` and ``fits_bigint``.

    ``json_type`` is 'string', 'integer', 'decimal', 'boolean', 'array', 'object' or 'null'. Lines
    that are not a single JSON object are counted as 'malformed' under a null key; blank lines are
    skipped. If a line has duplicate keys, the last value is used.

    Each task first aggregates its lines by normalized form, so only distinct forms are parsed.
    """
    normalized = col("_shape")
    text = col("_text")
    keys = map_keys("_members")
    is_object = is_single_json_object(normalized) & members(normalized).isNotNull()
    is_last = col("_position") == size(keys) - array_position(
        reverse(keys), col("_key")
    )
    return (
        lines.filter(has_text(text_column))
        .groupBy(*group_cols, normalize_json_values(col(text_column)).alias("_shape"))
        .count()
        .withColumn("_members", when(is_object, parse_members_with_quotes(normalized)))
        .select("*", posexplode_outer("_members").alias("_position", "_key", "_text"))
        .filter(isnull("_members") | is_last)
        .groupBy(
            *group_cols,
            substr("_key", lit(2)).alias("json_key"),
            when(isnull("_key"), "malformed")
            .otherwise(_infer_json_type(text))
            .alias("json_type"),
            to_integer(text).isNotNull().alias("fits_bigint"),
        )
        .agg(F.sum("count").alias("lines"))
    )


def _infer_json_type(text: Column) -> Column:
    return (
        when(text.isNull(), "null")
        .when(text.startswith('"'), "string")
        .when(text.startswith("["), "array")
        .when(text.startswith("{"), "object")
        .when(text.isin("true", "false"), "boolean")
        .when(is_integer(text), "integer")
        .otherwise("decimal")
    )
