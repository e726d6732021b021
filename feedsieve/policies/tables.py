"""Ingestion tables, each a Parquet file or directory at ``<data_dir>/<table>.parquet``."""

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from feedsieve.operators.lookup import join_lookup
from feedsieve.policies.standard import STANDARD_VALIDATOR, TYPED_SCHEMA

_LINES_SCHEMA = "line_id bigint, file_id bigint, line_text string"

#: Table schemas, declared explicitly so that jobs skip schema inference.
SCHEMAS = {
    # The typed feed: one row per delivered record, with a unique ID.
    "policy_records": f"record_id bigint, file_id bigint, received_at timestamp, {TYPED_SCHEMA}",
    # The two text feeds: one row per line of a landed file.
    "policy_json_lines": _LINES_SCHEMA,
    "policy_csv_lines": _LINES_SCHEMA,
    # The nested feed, with at-least-once delivery.
    "policy_events": (
        "event_id bigint, emitted_at timestamp, policy_number string,"
        " driver struct<driver_age int>,"
        " vehicle struct<plate_number string, vehicle_make string, vehicle_year int>,"
        " cover struct<price decimal(12,2), coverage_type string, variant string,"
        " deductible double>,"
        " policy_start_date timestamp, policy_end_date date, other_driver_ages array<int>,"
        " seal binary, remarks string"
    ),
    # The delivery log: at most one row per landed file.
    "deliveries": (
        "file_id bigint, file_name string, file_format string, landed_at timestamp, sender string,"
        " declared_rows bigint, rule_set string, replaces_file_id bigint"
    ),
    # Field-level corrections from the back office, with at-least-once delivery.
    "policy_corrections": (
        "correction_id bigint, record_id bigint, field_name string, new_value string,"
        " corrected_at timestamp"
    ),
    # Manually maintained reference tables, which do not grow with data volume.
    "vehicle_makes": "make_name string",
    "field_rules": "rule_id bigint, rule_set string, field_name string, rule_name string",
    "dataflow_specs": "spec_id bigint, spec_text string",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table under ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table using its schema from ``SCHEMAS``."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def policy_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the typed feed: one row per delivered record, including redeliveries."""
    return read_table(spark, data_dir, "policy_records")


def read_accepted_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the typed feed records that pass the standard checks."""
    return STANDARD_VALIDATOR.accepted(policy_records(spark, data_dir))


def read_rejected_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the typed feed records that fail a standard check, with their rejection reasons."""
    return STANDARD_VALIDATOR.rejected(policy_records(spark, data_dir))


def split_into_loads(records: DataFrame, num_loads: int) -> list[DataFrame]:
    """Split the typed feed into equal ranges of ``record_id``, which reflects landing order."""
    id_range = records.agg(F.min("record_id"), F.max("record_id")).first()
    min_id, max_id = (bound or 0 for bound in id_range)
    boundaries = [
        min_id + (max_id - min_id + 1) * i // num_loads for i in range(num_loads + 1)
    ]
    return [
        records.filter(col("record_id").between(a, b - 1))
        for a, b in pairwise(boundaries)
    ]


def join_delivery_log(
    feed: DataFrame, deliveries: DataFrame, *columns: str, row_id: str = "record_id"
) -> DataFrame:
    """Left join delivery log columns onto a feed; they are null for files missing from the log."""
    return join_lookup(
        feed, deliveries.select("file_id", *columns), "file_id", spread_by=row_id
    )
