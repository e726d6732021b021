"""Load a feed in which a resent file fully supersedes the earlier version."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, isnull, lit, max_by, struct, when

from feedsieve.operators.graph import find_roots
from feedsieve.operators.lookup import join_lookup
from feedsieve.operators.routing import write_routes
from feedsieve.operators.validation import ERRORS_COLUMN
from feedsieve.policies.standard import FIELDS, STANDARD_VALIDATOR
from feedsieve.policies.tables import policy_records, read_table
from feedsieve.storage import materialize, create_scratch_folder, temporary_table

STATUSES = ("published", "discarded", "resent", "withdrawn", "held")


def load_current_deliveries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish only the latest file in each resend group and report withdrawn records.

    The output is partitioned by ``status``. Records in a current file are 'published' or
    'discarded' by the standard validation. Records in a superseded file are 'resent' if the current
    file has an identical record, otherwise 'withdrawn'. Files with cyclic resend links are 'held'.
    """
    records = policy_records(spark, data_dir)
    file_lookup = current_files(read_table(spark, data_dir, "deliveries"))
    file_id = col("file_id")
    current_file_id = col("current_file_id")
    # A file that is neither listed nor referenced in the delivery log forms its own resend group.
    enriched = join_lookup(
        records, file_lookup, "file_id", spread_by="record_id"
    ).withColumn(
        "current_file_id",
        when(isnull("has_resends"), file_id).otherwise(current_file_id),
    )
    is_superseded = (file_id != current_file_id).eqNullSafe(True)
    validated = STANDARD_VALIDATOR.annotate(enriched.filter(~is_superseded)).withColumn(
        "status",
        when(current_file_id.isNull(), "held")
        .when(isnull(ERRORS_COLUMN), "published")
        .otherwise("discarded"),
    )
    with temporary_table(enriched.filter("has_resends"), "resends") as (resends, _, _):
        current = resends.filter(~is_superseded).select(
            _dedup_key(), lit("resent").alias("status")
        )
        superseded = resends.filter(is_superseded).select("*", _dedup_key())
        superseded = join_lookup(
            superseded, current.distinct(), "content", spread_by="record_id"
        )
        routed = validated.unionByName(superseded.fillna({"status": "withdrawn"}), True)
        routed = routed.select(
            *records.columns, "current_file_id", ERRORS_COLUMN, "status"
        )
        output_dir = output_dir or create_scratch_folder(spark, "current-deliveries")
        written = write_routes(routed, "status", STATUSES, output_dir)
    return written.select(
        "record_id", "file_id", "policy_number", "current_file_id", "status"
    )


def current_files(deliveries: DataFrame) -> DataFrame:
    """Return ``current_file_id`` and ``has_resends`` for each logged or referenced file.

    A file that appears only in ``replaces_file_id`` is the root of its resend group. A file whose
    links lead to a cycle has no group and therefore no current file.
    """
    logged = deliveries.select("file_id", "replaces_file_id", "landed_at")
    referenced = (
        deliveries.select(col("replaces_file_id").alias("file_id")).dropna().distinct()
    )
    files = logged.unionByName(referenced.join(logged, "file_id", "left_anti"), True)
    files = materialize(files, "files").frame
    roots = find_roots(
        files.select("file_id", "replaces_file_id").toDF("node", "parent")
    )
    roots = roots.withColumnRenamed("node", "file_id")
    resend_groups = (
        roots.dropna(subset="root")
        .join(files, "file_id")
        .groupBy("root")
        .agg(
            max_by("file_id", struct("landed_at", "file_id")).alias("current_file_id"),
            count("*").alias("files"),
        )
    )
    file_lookup = join_lookup(roots, resend_groups, "root", spread_by="file_id").select(
        "file_id",
        "current_file_id",
        (col("files") > 1).eqNullSafe(True).alias("has_resends"),
    )
    return materialize(file_lookup, "current-files").frame


def _dedup_key() -> Column:
    """Build the key that matches a resent record to its original. Struct equality is null-safe."""
    return struct("current_file_id", "received_at", *FIELDS).alias("content")
