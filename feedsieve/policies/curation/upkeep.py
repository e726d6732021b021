"""Maintain stored output: compact small files and enforce data retention."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, isnull, lit

from feedsieve.functions.parsing import has_text, parse_local_timestamp
from feedsieve.functions.times import (
    make_utc_timestamp,
    to_utc_month,
    to_utc_timestamp_ntz,
)
from feedsieve.operators.lookup import join_lookup
from feedsieve.operators.summary import create_small_dataframe, union_all
from feedsieve.operators.validation import union_outcomes
from feedsieve.plans.retry import RunStopped
from feedsieve.policies.standard import STANDARD_VALIDATOR
from feedsieve.policies.tables import split_into_loads, policy_records
from feedsieve.session import run_concurrently
from feedsieve.sources.partitioned import DeletionResult, PartitionedFolder
from feedsieve.storage import temporary_table

log = logging.getLogger(__name__)

MONTH_COLUMN = "received_month"


def compact_output_folder(
    spark: SparkSession,
    data_dir: str,
    num_loads: int = 6,
    records_per_file: int = 50_000,
) -> DataFrame:
    """Simulate failure and recovery while compacting the small files left by append loads.

    Compaction is interrupted after staging its new files and then restarted. Returns the
    folder's records, each with the file count of its month partition in ``month_files``.
    """
    accepted_loads = [
        _with_month(STANDARD_VALIDATOR.accepted(load))
        for load in split_into_loads(policy_records(spark, data_dir), num_loads)
    ]
    folder = PartitionedFolder(spark, accepted_loads[0].schema, MONTH_COLUMN)
    for load in accepted_loads:
        folder.append(load.hint("rebalance", MONTH_COLUMN))
    counts_before = folder.file_counts()

    def inject_failure() -> None:
        raise RunStopped("stopped for a drill before the old files are removed")

    try:
        folder.compact(records_per_file, on_staged=inject_failure)
    except RunStopped as exc:
        log.info("Starting again: %s", exc)
        folder.compact(records_per_file)
    counts_after = folder.file_counts()
    log.info(
        "Compacted %d files into %d",
        sum(counts_before.values()),
        sum(counts_after.values()),
    )
    counts_df = broadcast(
        create_small_dataframe(
            spark, counts_after.items(), f"{MONTH_COLUMN} string, month_files int"
        )
    )
    return (
        folder.read()
        .join(counts_df, MONTH_COLUMN)
        .select(*accepted_loads[0].columns, "month_files")
    )


def purge_expired(
    folders: list[PartitionedFolder], cutoff: date
) -> list[DeletionResult]:
    """Delete the records of policies that have no active record in any of the folders.

    A record is active if it was received on or after the cutoff, or its coverage ends after it.
    A record without a policy number is retained only if it is active itself.
    """
    cutoff_ts = make_utc_timestamp(cutoff)
    ends_after_cutoff = parse_local_timestamp(
        col("policy_end_date")
    ) > to_utc_timestamp_ntz(cutoff_ts)
    is_active = (col("received_at") >= cutoff_ts) | ends_after_cutoff.eqNullSafe(True)
    active_df = union_all(
        folder.read()
        .filter(is_active & has_text("policy_number"))
        .select("policy_number")
        for folder in folders
    )
    with temporary_table(
        active_df.distinct().withColumn("live", lit(True)), "live"
    ) as active_policies:

        def flag_expired(records: DataFrame) -> DataFrame:
            joined_df = join_lookup(
                records, active_policies.frame, "policy_number", spread_by="record_id"
            )
            return joined_df.withColumn("expired", ~is_active & isnull("live"))

        return run_concurrently(
            active_df.sparkSession, lambda folder: folder.delete(flag_expired), folders
        )


def purge_expired_policies(
    spark: SparkSession, data_dir: str, cutoff: date = date(2025, 1, 1)
) -> DataFrame:
    """Write the validated feed partitioned by month, purge expired records and return the rest."""

    def write_partitioned(df: DataFrame) -> PartitionedFolder:
        folder = PartitionedFolder(spark, df.schema, MONTH_COLUMN)
        folder.append(df.hint("rebalance", MONTH_COLUMN))
        return folder

    validation_split = STANDARD_VALIDATOR.split(policy_records(spark, data_dir))
    folders = run_concurrently(
        spark, write_partitioned, map(_with_month, validation_split)
    )
    for name, deletion in zip(("accepted", "discards"), purge_expired(folders, cutoff)):
        log.info("Folder '%s': deleted %d records and kept %d", name, *deletion)
    return union_outcomes(*(folder.read() for folder in folders)).select(
        "record_id",
        MONTH_COLUMN,
        "policy_number",
        "policy_end_date",
        "outcome",
        "error_keys",
    )


def _with_month(records: DataFrame) -> DataFrame:
    return records.withColumn(MONTH_COLUMN, to_utc_month("received_at"))
