"""Incremental loads of new files and single-month backfills of the archive."""

import logging
from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from feedsieve.functions.times import make_utc_timestamp, to_utc_month
from feedsieve.operators.validation import Validator, union_outcomes
from feedsieve.plans.incremental import IncrementalLoad
from feedsieve.plans.retry import RunStopped, StopOnce
from feedsieve.policies.standard import STANDARD_VALIDATOR, standard_checks_without
from feedsieve.policies.tables import policy_records, read_table, join_delivery_log
from feedsieve.storage import create_scratch_folder, write_parquet

log = logging.getLogger(__name__)

MONTH = "received_month"


def append_new_deliveries(
    spark: SparkSession, data_dir: str, first_run: date = date(2025, 1, 1)
) -> DataFrame:
    """Simulate failure and recovery of an incremental load and return each record's ``load_run``.

    Run 1 loads the files that landed before ``first_run``. Run 2 receives all files, is interrupted
    between its two sink writes and is restarted. Run 3 finds no new files.
    """
    records = policy_records(spark, data_dir)
    initial_records = (
        join_delivery_log(
            records, read_table(spark, data_dir, "deliveries"), "landed_at"
        )
        .filter(col("landed_at") < make_utc_timestamp(first_run))
        .select(*records.columns)
    )
    output_dir = create_scratch_folder(spark, "incremental")
    load = IncrementalLoad(
        spark,
        output_dir,
        STANDARD_VALIDATOR,
        file_column="file_id",
        record_column="record_id",
    )
    load.run(initial_records)
    try:
        load.run(records, on_write=StopOnce())
    except RunStopped as exc:
        log.info("Starting again: %s", exc)
        load.run(records)
    load.run(records)
    return union_outcomes(*load.read()).select(
        "record_id", "file_id", "outcome", "load_run"
    )


def write_archive(records: DataFrame, validator: Validator, archive_dir: str) -> None:
    """Overwrite the archive with the accepted records, partitioned by month received."""
    added_columns = {"backfilled": lit(False), MONTH: to_utc_month("received_at")}
    archive_df = validator.accepted(records).withColumns(added_columns)
    write_parquet(archive_df.hint("rebalance", MONTH), archive_dir, MONTH)


def backfill_month(
    records: DataFrame, validator: Validator, archive_dir: str, month: str
) -> None:
    """Revalidate the records of one month (``yyyy-MM``) and overwrite only that partition.

    The month is selected by a range filter on ``received_at``, so the scan can skip other months.
    """
    first_day = date.fromisoformat(f"{month}-01")
    next_month = (first_day + timedelta(days=31)).replace(day=1)
    received_at = col("received_at")
    in_month = (received_at >= make_utc_timestamp(first_day)) & (
        received_at < make_utc_timestamp(next_month)
    )
    accepted_df = validator.accepted(records.filter(in_month)).withColumn(
        "backfilled", lit(True)
    )
    write_parquet(accepted_df.hint("rebalance"), f"{archive_dir}/{MONTH}={month}")


def backfill_archive_month(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    month: str = "2025-03",
    skipped_checks: Iterable[str] = ("vehicle_make.validMake",),
) -> DataFrame:
    """Build the archive, backfill one month without ``skipped_checks``, and return the archive."""
    output_dir = output_dir or create_scratch_folder(spark, "archive")
    records = policy_records(spark, data_dir)
    write_archive(records, STANDARD_VALIDATOR, output_dir)
    backfill_month(
        records, Validator(standard_checks_without(skipped_checks)), output_dir, month
    )
    read_schema = (
        f"record_id bigint, {MONTH} string, vehicle_make string, backfilled boolean"
    )
    archive_df = spark.read.schema(read_schema).parquet(output_dir)
    return archive_df.select("record_id", MONTH, "vehicle_make", "backfilled")
