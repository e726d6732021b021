"""Schema inference and schema drift reports for the JSON feed."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, coalesce, col, concat_ws, lit, when

from feedsieve.operators.json_census import count_members
from feedsieve.operators.timeline import with_running_totals
from feedsieve.policies.landing import land_json_feed, read_lines
from feedsieve.policies.standard import FIELD_TYPES, FIELDS
from feedsieve.policies.tables import read_table, join_delivery_log
from feedsieve.sources.json_lines import CORRUPT_RECORD
from feedsieve.storage import materialize

_COMPATIBLE_JSON_TYPES = {
    "string": ("string",),
    "bigint": ("integer",),
    "double": ("integer", "decimal"),
}


def infer_json_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the JSON feed's schema, with each column's ordinal, type and non-null count.

    Columns with mixed types fall back to string. Malformed lines add a ``_corrupt_record`` column.
    """
    lines = spark.read.text(land_json_feed(spark, data_dir))
    json_type = col("json_type")

    def all_non_null_match(condition: Column) -> Column:
        return bool_and(when(json_type != "null", condition))

    column_type = (
        when(all_non_null_match(col("fits_bigint")), "bigint")
        .when(all_non_null_match(json_type.isin("integer", "decimal")), "double")
        .when(all_non_null_match(json_type == "boolean"), "boolean")
        .when(all_non_null_match(json_type == "array"), "array")
        .when(all_non_null_match(json_type == "object"), "struct")
        .otherwise("string")
    )
    columns = (
        count_members(lines, "value")
        .groupBy(coalesce("json_key", lit(CORRUPT_RECORD)).alias("column_name"))
        .agg(
            column_type.alias("column_type"),
            F.sum(when(json_type != "null", col("lines")).otherwise(0)).alias("filled"),
        )
    )
    numbered_columns = with_running_totals(
        materialize(columns, "columns"), ["column_name"], ordinal=lit(1)
    )
    return numbered_columns.select(
        "column_name", col("ordinal").cast("int"), "column_type", "filled"
    )


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unknown JSON keys and type mismatches per sender, with first and last landing times.

    Lines are aggregated to per-file counts before the join with the delivery log.
    """
    key = col("json_key")
    json_type = col("json_type")
    expected_key_types = [
        f"{field} {allowed_type}"
        for field, data_type in FIELD_TYPES.items()
        for allowed_type in _COMPATIBLE_JSON_TYPES[data_type]
    ]
    is_expected = (json_type == "null") | concat_ws(" ", key, json_type).isin(
        expected_key_types
    )
    lines = read_lines(spark, data_dir, "policy_json_lines")
    drift_counts = count_members(lines, "line_text", ["file_id"]).filter(
        key.isNotNull() & ~is_expected
    )
    deliveries = read_table(spark, data_dir, "deliveries")
    return (
        join_delivery_log(
            drift_counts, deliveries, "sender", "landed_at", row_id="json_key"
        )
        .groupBy("sender", "json_key", "json_type")
        .agg(
            when(key.isin(*FIELDS), "wrong_type")
            .otherwise("unknown_key")
            .alias("drift"),
            F.sum("lines").alias("line_count"),
            F.min("landed_at").alias("first_landed"),
            F.max("landed_at").alias("last_landed"),
        )
    )
