"""Derive each policy's current version, history and changes from its records."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from feedsieve.functions.times import make_utc_timestamp
from feedsieve.operators.timeline import (
    MIN_SLICE_ROWS,
    NearestNonNull,
    Timeline,
    RunningSum,
)
from feedsieve.operators.validation import concat_matching_labels
from feedsieve.policies.standard import FIELDS, RECENCY_COLUMNS, STANDARD_VALIDATOR
from feedsieve.policies.tables import (
    read_accepted_records,
    split_into_loads,
    policy_records,
    read_table,
    table_path,
    join_delivery_log,
)
from feedsieve.sources.keyed_table import KeyedTable
from feedsieve.storage import StoragePath, materialize, create_scratch_folder

#: A change in any of these columns starts a new version of a policy.
VERSIONED_TERMS = ("plate_number", "coverage_type", "variant", "deductible", "price")

_NON_KEY_FIELDS = [field for field in FIELDS if field != "policy_number"]
_MIN_BUCKETS, _MAX_BUCKETS = 4, 16_384
_FEED_BYTES_PER_BUCKET = 16 * 1024**2


def drop_resent_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate the accepted records and write the result.

    Duplicates match on ``received_at`` and all policy fields. The lowest ``record_id`` is kept,
    with counts of its ``copies`` and source ``files``. Both steps are aggregations, so heavily
    duplicated records are combined map-side before the shuffle.
    """
    output_dir = output_dir or create_scratch_folder(spark, "distinct")
    dedup_columns = ["received_at", *FIELDS]
    (
        read_accepted_records(spark, data_dir)
        .groupBy(*dedup_columns, "file_id")
        .agg(F.min("record_id").alias("record_id"), count("*").alias("copies"))
        .groupBy(*dedup_columns)
        .agg(
            F.min("record_id").alias("record_id"),
            min_by("file_id", "record_id").alias("file_id"),
            F.sum("copies").alias("copies"),
            count("*").alias("files"),
        )
        .select("record_id", "file_id", *dedup_columns, "copies", "files")
        .write.parquet(output_dir, "overwrite")
    )
    deduplicated_df = spark.read.parquet(output_dir)
    return deduplicated_df.select(
        "record_id", "file_id", "policy_number", "copies", "files"
    )


def upsert_current_policies(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    num_loads: int = 3,
) -> DataFrame:
    """Upsert the feed, one load at a time, into a table of each policy's latest accepted record.

    Loads are ordered by ``record_id``. The first is replayed at the end to simulate a rerun, which
    is a no-op. The table's bucket count scales with the size of the feed.
    """
    records = policy_records(spark, data_dir)
    feed_bytes = StoragePath(spark, table_path(data_dir, "policy_records")).size()
    num_buckets = min(
        max(feed_bytes // _FEED_BYTES_PER_BUCKET, _MIN_BUCKETS), _MAX_BUCKETS
    )
    table_dir = output_dir or create_scratch_folder(spark, "current")
    table = KeyedTable(
        spark, table_dir, "policy_number", RECENCY_COLUMNS, buckets=num_buckets
    )

    ordered_loads = split_into_loads(records, num_loads)
    for load in (*ordered_loads, ordered_loads[0]):
        table.merge(
            STANDARD_VALIDATOR.accepted(load).select(
                *FIELDS, "record_id", "received_at"
            )
        )
    return table.read()


def policy_history(
    spark: SparkSession, data_dir: str, slice_rows: int = MIN_SLICE_ROWS
) -> DataFrame:
    """Return each policy's versions with their validity periods (SCD Type 2).

    ``record_id`` is the version's first record and ``records`` is its record count. ``valid_to`` is
    exclusive and null for the current version. A policy with more than ``slice_rows`` records is
    scanned in slices.
    """
    terms = col("terms")
    accepted = read_accepted_records(spark, data_dir).select(
        "policy_number", *RECENCY_COLUMNS, struct(*VERSIONED_TERMS).alias("terms")
    )
    accepted = materialize(accepted, "terms")
    timeline = Timeline(
        accepted, "policy_number", RECENCY_COLUMNS, min_slice_rows=slice_rows
    )
    version_starts = timeline.scan(
        accepted.frame,
        previous=NearestNonNull(terms),
        to_come=RunningSum(lit(1), later=True),
    ).filter(~terms.eqNullSafe(col("previous")))
    versions = timeline.scan(
        version_starts,
        earlier_versions=RunningSum(lit(1)),
        next=NearestNonNull(struct("received_at", "to_come"), later=True),
    )
    return versions.select(
        "policy_number",
        (col("earlier_versions") + 1).alias("version_no"),
        "record_id",
        col("received_at").alias("valid_from"),
        col("next.received_at").alias("valid_to"),
        (col("to_come") - coalesce("next.to_come", lit(-1))).alias("records"),
    )


def snapshot_changes(
    spark: SparkSession, data_dir: str, previous_run: date = date(2025, 1, 1)
) -> DataFrame:
    """Return the policies that were added or changed since the full run on ``previous_run``.

    The previous snapshot covers files that landed before that date. A single aggregation finds each
    policy's latest accepted record in both snapshots, which avoids joining them.
    """
    deliveries = read_table(spark, data_dir, "deliveries")

    def get_latest_record(condition: Column) -> Column:
        return max_by(
            struct("record_id", *_NON_KEY_FIELDS),
            when(condition, struct(*RECENCY_COLUMNS)),
        )

    policies = (
        join_delivery_log(
            read_accepted_records(spark, data_dir), deliveries, "landed_at"
        )
        .groupBy("policy_number")
        .agg(
            get_latest_record(
                col("landed_at") < make_utc_timestamp(previous_run)
            ).alias("old"),
            get_latest_record(lit(True)).alias("new"),
        )
    )
    old, new = col("old"), col("new")
    changed_fields = concat_matching_labels(
        {field: old[field] != new[field] for field in _NON_KEY_FIELDS}
    )
    return policies.select(
        "policy_number",
        when(old.isNull(), "added").otherwise("changed").alias("change_type"),
        old["record_id"].alias("old_record_id"),
        new["record_id"].alias("new_record_id"),
        changed_fields.alias("changed_fields"),
    ).filter(isnull("old_record_id") | (col("changed_fields") != ""))


def find_conflicting_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accepted records that share a policy and timestamp but have different field values.

    Timestamp ties are broken by the highest ``record_id``, so these conflicts need manual review.
    Returns that ``winning_record_id`` and the ``conflicting_fields`` for each conflict.
    """
    conflicting_fields = concat_matching_labels(
        {field: F.min(field) != F.max(field) for field in _NON_KEY_FIELDS}
    )
    return (
        read_accepted_records(spark, data_dir)
        .groupBy("policy_number", "received_at")
        .agg(
            count("*").alias("records"),
            F.max("record_id").alias("winning_record_id"),
            conflicting_fields.alias("conflicting_fields"),
        )
        .filter(col("conflicting_fields") != "")
    )
