"""Analyze coverage and policy links per vehicle, and check makes against the catalogue."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, struct, when

from feedsieve.functions.parsing import normalize_name, has_text
from feedsieve.operators.graph import connected_components
from feedsieve.operators.intervals import find_gaps, find_overlaps
from feedsieve.operators.lookup import join_lookup
from feedsieve.operators.nearest_name import find_fuzzy_matches
from feedsieve.operators.ranking import get_latest_per_key
from feedsieve.policies.standard import PLACEHOLDER_PLATE, RECENCY_COLUMNS
from feedsieve.policies.tables import read_accepted_records, policy_records, read_table
from feedsieve.policies.terms import cover_end, cover_start
from feedsieve.storage import materialize


def find_overlapping_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find vehicles that are insured under several policies at once.

    Coverage intervals come from the latest accepted record per plate and policy. Returns each
    interval that overlaps others, with the overlap count and the lowest of their policy numbers.
    A renewal that starts exactly when the previous coverage ends does not count as an overlap.
    """
    return find_overlaps(
        _get_cover_intervals(read_accepted_records(spark, data_dir))
    ).select(
        col("key").alias("plate_number"),
        col("label").alias("policy_number"),
        col("id").alias("record_id"),
        col("overlaps").alias("overlap_count"),
        col("least_other").alias("first_other_policy"),
    )


def find_cover_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the periods in which a vehicle was uninsured between two policies.

    A gap is either a real lapse or a sign that the renewal record was rejected. Returns each
    gap's start and end, and the policies before and after it.
    """
    return find_gaps(
        _get_cover_intervals(read_accepted_records(spark, data_dir))
    ).select(
        col("key").alias("plate_number"),
        col("start").cast("string").alias("gap_start"),
        col("end").cast("string").alias("gap_end"),
        col("before").alias("lapsed_policy"),
        col("after").alias("next_policy"),
    )


def _get_cover_intervals(accepted_df: DataFrame) -> DataFrame:
    """Return the latest record per plate and policy as a coverage interval keyed by plate."""
    key_columns = ["plate_number", "policy_number"]
    records = accepted_df.filter(col("plate_number") != PLACEHOLDER_PLATE).select(
        *key_columns,
        *RECENCY_COLUMNS,
        cover_start().alias("start"),
        cover_end().alias("end")
    )
    column_renames = {
        "plate_number": "key",
        "record_id": "id",
        "policy_number": "label",
    }
    return (
        get_latest_per_key(records, key_columns, RECENCY_COLUMNS)
        .withColumnsRenamed(column_renames)
        .drop("received_at")
    )


def group_linked_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group policies that are linked directly or transitively by shared vehicles.

    The feed has no customer key, so these connected components serve as a proxy. Returns each
    policy with its group's size and lowest policy number.
    """
    policy = col("policy_number")
    plate = col("plate_number")
    policy_plates = (
        read_accepted_records(spark, data_dir).select(policy, plate).distinct()
    )
    policy_plates = materialize(policy_plates, "policy-plates").frame
    # Link each policy to its vehicle's lowest policy number to avoid generating all pairwise edges.
    real_plate_pairs = policy_plates.filter(plate != PLACEHOLDER_PLATE)
    min_policy_per_plate = real_plate_pairs.groupBy(plate).agg(F.min(policy).alias("b"))
    edges = join_lookup(
        real_plate_pairs,
        min_policy_per_plate,
        "plate_number",
        spread_by="policy_number",
    )
    components = connected_components(edges.select(policy.alias("a"), "b"))

    members = (
        policy_plates.select(policy)
        .distinct()
        .join(
            components.withColumnRenamed("node", "policy_number"),
            "policy_number",
            "left",
        )
        .select(policy, coalesce("component", policy).alias("component"))
    )
    members = materialize(members, "policy-groups").frame
    groups = members.groupBy("component").agg(
        F.min(policy).alias("group_policy"), count("*").alias("group_size")
    )
    return join_lookup(members, groups, "component", spread_by="policy_number").drop(
        "component"
    )


def suggest_make_corrections(
    spark: SparkSession, data_dir: str, max_edits: int = 2
) -> DataFrame:
    """Return makes missing from the catalogue, each with its closest match within ``max_edits``.

    Matching ignores surrounding spaces and ASCII case. This catches typos that pass the pattern
    rule. Only distinct spellings are compared, not individual records.
    """
    spellings = (
        policy_records(spark, data_dir)
        .filter(has_text("vehicle_make"))
        .groupBy("vehicle_make")
        .agg(count("*").alias("records"))
        .withColumn("value", normalize_name("vehicle_make"))
    )
    catalogue = read_table(spark, data_dir, "vehicle_makes")
    match = when(
        isnotnull("edits"), struct("edits", col("make_name").alias("suggestion"))
    )
    return (
        find_fuzzy_matches(
            spellings,
            catalogue.withColumn("name", normalize_name("make_name")),
            max_edits,
        )
        .groupBy("vehicle_make", "records")
        .agg(F.min(match).alias("nearest"))
        .select("vehicle_make", "records", "nearest.suggestion", "nearest.edits")
        .filter(~col("edits").eqNullSafe(0))
    )
