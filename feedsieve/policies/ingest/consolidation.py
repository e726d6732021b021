"""Consolidate all four feeds into one schema of eleven typed fields plus lineage columns."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, rint, substring_index, when

from feedsieve.functions.times import to_utc_timestamp_ntz
from feedsieve.operators.routing import write_validated
from feedsieve.operators.summary import union_all
from feedsieve.policies.landing import TYPED_CSV_OPTIONS, read_lines
from feedsieve.policies.standard import FIELDS, STANDARD_VALIDATOR, TYPED_SCHEMA
from feedsieve.policies.tables import policy_records, read_table, join_delivery_log
from feedsieve.sources.csv_lines import parse_csv_lines
from feedsieve.sources.json_lines import parse_json_lines
from feedsieve.storage import create_scratch_folder

log = logging.getLogger(__name__)


def consolidate_feeds(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Union the typed, JSON, CSV and nested feeds into one validated policy table.

    ``feed`` and ``source_id`` identify each row's source record, line or event, and ``sender``
    identifies who delivered it. Unparseable lines are rejected rather than dropped. Accepted and
    rejected rows are written in one pass, to the partitions ``outcome=ok`` and ``outcome=ko``.
    """
    json_lines, csv_lines = (
        read_lines(spark, data_dir, f"policy_{name}_lines") for name in ("json", "csv")
    )
    file_feeds = {
        "parquet": policy_records(spark, data_dir).withColumnRenamed(
            "record_id", "line_id"
        ),
        "json": parse_json_lines(json_lines, "line_text", TYPED_SCHEMA),
        "csv": parse_csv_lines(csv_lines, "line_text", TYPED_SCHEMA, TYPED_CSV_OPTIONS),
    }
    file_records = union_all(
        feed.select(*_lineage_columns(name, "line_id"), "file_id", *FIELDS)
        for name, feed in file_feeds.items()
    )
    deliveries = read_table(spark, data_dir, "deliveries")
    records = (
        join_delivery_log(file_records, deliveries, "sender", row_id="source_id")
        .select("feed", "source_id", "sender", *FIELDS)
        .unionByName(
            _flatten_events(read_table(spark, data_dir, "policy_events")), True
        )
    )
    output_df = write_validated(
        records,
        STANDARD_VALIDATOR,
        output_dir or create_scratch_folder(spark, "consolidated"),
    )
    for feed, outcome, count in sorted(
        output_df.groupBy("feed", "outcome").count().collect()
    ):
        log.info("Feed '%s' has %d records with the outcome '%s'", feed, count, outcome)
    return output_df.select(*records.columns, "outcome", "error_keys")


def _lineage_columns(feed: str, id_column: str) -> tuple[Column, Column]:
    return lit(feed).alias("feed"), col(id_column).alias("source_id")


def _flatten_events(events: DataFrame) -> DataFrame:
    """Flatten and deduplicate events. A deductible that is not a 64-bit integer becomes null."""
    deductible = col("cover.deductible")
    is_integer = (deductible == rint(deductible)) & (deductible < 2.0**63)

    def format_timestamp(timestamp: Column) -> Column:
        return substring_index(timestamp.cast("string"), ".", 1)

    return events.select(
        *_lineage_columns("events", "event_id"),
        "policy_number",
        "driver.driver_age",
        "vehicle.*",
        col("cover.price").cast("double").alias("price"),
        "cover.coverage_type",
        "cover.variant",
        when(is_integer, deductible.try_cast("bigint")).alias("deductible"),
        format_timestamp(to_utc_timestamp_ntz("policy_start_date")).alias(
            "policy_start_date"
        ),
        format_timestamp(col("policy_end_date").cast("timestamp_ntz")).alias(
            "policy_end_date"
        ),
    ).distinct()
