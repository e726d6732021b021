"""Run the standard validation on CSV, Parquet and versioned table sources."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from feedsieve.functions.times import make_utc_timestamp
from feedsieve.operators.summary import summarize_by_outcome, union_all
from feedsieve.operators.validation import ERRORS_COLUMN, ERRORS_DDL, union_outcomes
from feedsieve.plans import compose
from feedsieve.plans.runner import run_spec
from feedsieve.policies.flows import (
    csv_source,
    json_source,
    read_routed,
    build_routing_flow,
    table_source,
)
from feedsieve.policies.landing import CSV_DIALECT, land_csv_feed, land_json_feed
from feedsieve.policies.standard import FIELDS, STANDARD_VALIDATIONS, TEXT_SCHEMA
from feedsieve.policies.tables import policy_records
from feedsieve.registry import VERSIONED_PARQUET_REGISTRY
from feedsieve.sources.csv_lines import KEEP_WHITESPACE_OPTIONS
from feedsieve.sources.endpoints import Sink, Source
from feedsieve.storage import create_scratch_folder


def ingest_csv_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate the CSV feed as raw strings and return the accepted and rejected records.

    Accepted records are written as CSV with an ingestion timestamp. Rejected records are written
    as JSON, which supports the nested errors column.
    """
    output_dir = output_dir or create_scratch_folder(spark, "ingest")
    flow = build_routing_flow(
        "csv-ingestion",
        csv_source(land_csv_feed(spark, data_dir)),
        output_dir,
        stamp=True,
        accepted_format="CSV",
        accepted_options={**CSV_DIALECT, **KEEP_WHITESPACE_OPTIONS},
        discards_format="JSON",
    )
    run_spec(spark, compose.spec(flow))
    accepted = spark.read.options(header=True, **CSV_DIALECT).csv(
        f"{output_dir}/accepted", f"{TEXT_SCHEMA}, ingestion_dt string"
    )
    rejected = spark.read.json(f"{output_dir}/discards", f"{TEXT_SCHEMA}, {ERRORS_DDL}")
    return union_outcomes(accepted, rejected).select(
        "outcome", *FIELDS, "error_keys", "ingestion_dt"
    )


def ingest_parquet_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate the typed feed, write both outcomes as Parquet and return them with all columns."""
    output_dir = output_dir or create_scratch_folder(spark, "ingest")
    flow = build_routing_flow(
        "parquet-ingestion", table_source(data_dir), output_dir, stamp=True
    )
    run_spec(spark, compose.spec(flow))
    routed = read_routed(spark, output_dir)
    source_columns = routed.rejected.drop(ERRORS_COLUMN).columns
    return union_outcomes(*routed).select(
        *source_columns, "outcome", "error_keys", "ingestion_dt"
    )


def ingest_mixed_sources(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Route the JSON, CSV and typed feeds in one dataflow and summarize by source and outcome."""
    output_dir = output_dir or create_scratch_folder(spark, "ingest")
    sources = [
        json_source(land_json_feed(spark, data_dir), name="json"),
        csv_source(land_csv_feed(spark, data_dir), name="csv"),
        table_source(data_dir, name="parquet"),
    ]
    source_names = [source["name"] for source in sources]
    steps = [
        compose.validate(name, name, STANDARD_VALIDATIONS) for name in source_names
    ]
    sinks = [
        compose.sink(f"{name}_{outcome}", f"{output_dir}/{name}/{subdir}", "PARQUET")
        for name in source_names
        for outcome, subdir in (("ok", "accepted"), ("ko", "discards"))
    ]
    flow = compose.dataflow("all-feeds", sources, steps, sinks, parallel_sinks=True)
    run_spec(spark, compose.spec(flow))
    return union_all(
        summarize_by_outcome(
            read_routed(spark, f"{output_dir}/{name}", ERRORS_DDL)
        ).select(lit(name).alias("source_name"), "outcome", "records", "failures")
        for name in source_names
    )


def ingest_versioned_table(
    spark: SparkSession,
    data_dir: str,
    table_format: str | None = None,
    second_load_from: date = date(2025, 1, 1),
) -> DataFrame:
    """Run two ingestions between transactional tables and return the snapshot from each ``run``.

    Records received before ``second_load_from`` are appended to the source table for the first
    run, and the rest for the second. ``table_format`` is ``DELTA`` or ``VERSIONED_PARQUET`` and
    defaults to Delta if it is installed.
    """
    registry = VERSIONED_PARQUET_REGISTRY
    if table_format is None:
        has_delta = registry.formats["DELTA"].is_available(spark)
        table_format = "DELTA" if has_delta else "VERSIONED_PARQUET"
    connector = registry.formats[table_format]
    connector.require(spark)

    base_dir = create_scratch_folder(spark, "tables")
    staging_sink = Sink(
        "intake", "feed", (f"{base_dir}/source",), table_format, save_mode="append"
    )
    flow = build_routing_flow(
        "table-ingestion",
        compose.source("feed", staging_sink.paths[0], table_format),
        base_dir,
        accepted_format=table_format,
        discards_format=table_format,
    )
    records = policy_records(spark, data_dir)
    is_first_load = col("received_at") < make_utc_timestamp(second_load_from)
    for batch in (records.filter(is_first_load), records.filter(~is_first_load)):
        connector.write(batch, staging_sink, staging_sink.paths[0])
        run_spec(spark, compose.spec(flow), registry=registry)

    def read_snapshot(run: int, table: str) -> DataFrame:
        options = {"versionAsOf": run - 1}
        return connector.read(
            spark, Source(table, f"{base_dir}/{table}", table_format, options)
        )

    return union_all(
        union_outcomes(
            read_snapshot(run, "accepted"), read_snapshot(run, "discards")
        ).select(
            lit(run).alias("run"), "record_id", "outcome", "policy_number", "error_keys"
        )
        for run in (1, 2)
    )
