"""The main job: validate the JSON policy feed and write accepted and rejected JSON folders."""

from collections.abc import Iterator, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_except,
    array_join,
    col,
    count,
    count_distinct,
    isnull,
    lit,
    map_keys,
    sort_array,
)

from feedsieve.functions.json_text import members
from feedsieve.functions.parsing import to_number
from feedsieve.functions.times import make_utc_timestamp
from feedsieve.operators.summary import summarize_by_outcome, create_small_dataframe
from feedsieve.operators.validation import (
    ERRORS_COLUMN,
    ERRORS_DDL,
    ValidationSplit,
    union_outcomes,
)
from feedsieve.plans import compose
from feedsieve.plans.retry import StopOnce, run_with_retries
from feedsieve.plans.runner import run_spec
from feedsieve.plans.spec import load_spec
from feedsieve.policies.flows import (
    json_source,
    build_routing_flow,
    save_spec,
    typed_json_source,
)
from feedsieve.policies.landing import land_json_feed, land_json_lines, read_lines
from feedsieve.policies.standard import FIELD_TYPES, FIELDS, TEXT_SCHEMA
from feedsieve.policies.tables import read_table, join_delivery_log
from feedsieve.storage import create_scratch_folder
from feedsieve.streaming.dataflow import run_on_new_files

DATAFLOW_NAME = "policy-ingestion"
DAILY_RUN_HOUR = 6
RUN_DATES = (date(2025, 1, 1), date(2026, 1, 1))


def build_policy_ingestion_spec(
    landing_dir: str, output_dir: str, *, parallel_sinks: bool = True
) -> compose.SpecFragment:
    """Build the main job's spec for a folder of JSON Lines files."""
    flow = build_routing_flow(
        DATAFLOW_NAME,
        json_source(landing_dir),
        output_dir,
        stamp=True,
        accepted_format="JSON",
        discards_format="JSON",
        parallel_sinks=parallel_sinks,
    )
    return compose.spec(flow)


def read_ingested(spark: SparkSession, output_dir: str) -> ValidationSplit:
    """Read the main job's two outputs, with policy fields as strings regardless of inferred type."""
    accepted_df = spark.read.json(
        f"{output_dir}/accepted", f"{TEXT_SCHEMA}, ingestion_dt string"
    )
    rejected_df = spark.read.json(
        f"{output_dir}/discards", f"{TEXT_SCHEMA}, {ERRORS_DDL}"
    )
    return ValidationSplit(accepted_df, rejected_df)


def ingest_policies(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the main job over the whole JSON feed and return the union of its two outputs.

    There is one row per non-blank line. Accepted records have the run timestamp in ``ingestion_dt``
    and rejected records have ``error_keys``. Numeric fields are returned as doubles.
    """
    output_dir = output_dir or create_scratch_folder(spark, "ingest")
    spec = build_policy_ingestion_spec(land_json_feed(spark, data_dir), output_dir)
    run_spec(spark, save_spec(spark, spec))
    fields = (
        col(name) if data_type == "string" else to_number(col(name)).alias(name)
        for name, data_type in FIELD_TYPES.items()
    )
    combined_df = union_outcomes(*read_ingested(spark, output_dir))
    return combined_df.select("outcome", *fields, "error_keys", "ingestion_dt")


def ingest_by_plain_spec(lines: DataFrame, output_dir: str | None = None) -> DataFrame:
    """Run the main job on ``line_text`` rows, using a spec with no library-specific keys.

    Returns both outputs, with each record's ``extra_keys`` and the ``raw_line`` of malformed
    records. As with any plain spec, the run fails if a validated field is missing from every line.
    """
    spark = lines.sparkSession
    landing_dir = create_scratch_folder(spark, "landing")
    output_dir = output_dir or create_scratch_folder(spark, "ingest")
    land_json_lines(lines, landing_dir)
    flow = build_routing_flow(
        DATAFLOW_NAME,
        compose.source("feed", landing_dir, "JSON", options={"mode": "PERMISSIVE"}),
        output_dir,
        stamp=True,
        accepted_format="JSON",
        discards_format="JSON",
        parallel_sinks=False,
    )
    (report,) = run_spec(spark, save_spec(spark, {"dataflows": [flow]}))
    corrupt_record_column = report.malformed_text.get("feed")

    def read_output(subfolder: str, added_column: str) -> DataFrame:
        record = col("record")
        known_keys = lit([*FIELDS, added_column, *report.malformed_text.values()])
        extra_keys = sort_array(array_except(map_keys(record), known_keys))
        output_df = spark.read.text(f"{output_dir}/{subfolder}").select(
            members("value").alias("record")
        )
        return output_df.select(
            record["policy_number"].alias("policy_number"),
            to_number(record["price"]).alias("price"),
            members(record[ERRORS_COLUMN]).alias(ERRORS_COLUMN),
            array_join(extra_keys, ",").alias("extra_keys"),
            record[lit(corrupt_record_column).cast("string")].alias("raw_line"),
        )

    combined_df = union_outcomes(
        read_output("accepted", "ingestion_dt"), read_output("discards", ERRORS_COLUMN)
    )
    return combined_df.select(
        "outcome", "policy_number", "price", "error_keys", "extra_keys", "raw_line"
    )


def ingest_policies_daily(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_dates: Sequence[date] = RUN_DATES,
) -> DataFrame:
    """Replay the scheduled runs for ``run_dates`` and summarize both outputs after each run.

    Files are added to the input folder according to the delivery log; unlogged files are present
    from the start. Each run reloads all data landed before its run time and overwrites the output.
    """
    output_dir = output_dir or create_scratch_folder(spark, "ingest")
    landing_dir = create_scratch_folder(spark, "landing")
    spec_path = save_spec(spark, build_policy_ingestion_spec(landing_dir, output_dir))
    policy_count = count_distinct("policy_number").alias("policies")
    rows = []
    for run_date in _land_lines_before_runs(spark, data_dir, landing_dir, run_dates):
        run_spec(spark, spec_path, DATAFLOW_NAME)
        # Collect the two summary rows now, before the next run overwrites the output folders.
        for summary in summarize_by_outcome(
            read_ingested(spark, output_dir), policy_count
        ).collect():
            rows.append(
                (
                    run_date,
                    summary.outcome,
                    summary.records,
                    summary.policies,
                    summary.failures,
                )
            )
    schema = "run_date date, outcome string, records bigint, policies bigint, failures bigint"
    return create_small_dataframe(spark, rows, schema)


def ingest_arriving_files(
    spark: SparkSession, data_dir: str, run_dates: Sequence[date] = RUN_DATES
) -> DataFrame:
    """Replay the scheduled runs for ``run_dates`` incrementally, reading only new files each time.

    This is the main job for a feed too large to reload: the cost of a run scales with the new
    data instead of the full history. Returns how many records each run appended to each output.
    """
    base_dir = create_scratch_folder(spark, "arrivals")
    landing_dir = f"{base_dir}/landing"
    source = typed_json_source(landing_dir)
    flow = build_routing_flow(
        DATAFLOW_NAME, source, base_dir, stamp=True, save_mode="APPEND"
    )
    dataflows = load_spec(compose.spec(flow))
    rows = []
    for run_date in _land_lines_before_runs(spark, data_dir, landing_dir, run_dates):
        reports = run_on_new_files(spark, dataflows, f"{base_dir}/progress")
        steps = [step for report in reports for step in report.steps]
        rows.append(
            (run_date, sum(s.accepted for s in steps), sum(s.rejected for s in steps))
        )
    return create_small_dataframe(
        spark, rows, "run_date date, accepted bigint, rejected bigint"
    )


def _land_lines_before_runs(
    spark: SparkSession, data_dir: str, landing_dir: str, run_dates: Sequence[date]
) -> Iterator[date]:
    """Yield each date after writing the lines delivered before its run time to ``landing_dir``."""
    pending_lines = join_delivery_log(
        read_lines(spark, data_dir, "policy_json_lines"),
        read_table(spark, data_dir, "deliveries"),
        "landed_at",
        row_id="line_id",
    )
    for run_date in sorted(run_dates):
        run_time = make_utc_timestamp(run_date, DAILY_RUN_HOUR)
        has_landed = isnull("landed_at") | (col("landed_at") < run_time)
        land_json_lines(pending_lines.filter(has_landed), landing_dir)
        pending_lines = pending_lines.filter(~has_landed)
        yield run_date


def ingest_policies_retry(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    delay_seconds: float = 0.0,
) -> DataFrame:
    """Simulate a failure between the main job's two sink writes and recover by retrying.

    Returns the final record counts per ``error_keys``, which match those of an uninterrupted
    run, and the number of attempts made.
    """
    output_dir = output_dir or create_scratch_folder(spark, "ingest")
    spec = build_policy_ingestion_spec(
        land_json_feed(spark, data_dir), output_dir, parallel_sinks=False
    )
    fail_once = StopOnce()
    attempts = run_with_retries(
        lambda: run_spec(spark, spec, DATAFLOW_NAME, on_write=fail_once),
        delay_seconds=delay_seconds,
    )
    return (
        union_outcomes(*read_ingested(spark, output_dir))
        .groupBy("error_keys", "outcome")
        .agg(count("*").alias("records"))
        .withColumn("attempts", lit(attempts.made))
    )
