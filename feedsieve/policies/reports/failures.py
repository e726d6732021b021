"""Analyze the validation failures of rejected records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    broadcast,
    col,
    concat_ws,
    count,
    count_distinct,
    desc,
    explode,
    isnotnull,
    isnull,
    lit,
    sha2,
    size,
    split,
    substring_index,
    try_divide,
    when,
)

from feedsieve.operators.ranking import get_top_n_per_group
from feedsieve.operators.timeline import with_running_totals
from feedsieve.operators.validation import concat_matching_labels
from feedsieve.policies.standard import FIELDS, RULES_BY_FIELD, STANDARD_VALIDATOR
from feedsieve.policies.tables import policy_records
from feedsieve.storage import materialize


def count_check_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per standard check, count records that fail it, fail it on a null, and fail only it."""
    records = policy_records(spark, data_dir)
    # There are few distinct failure patterns, so pre-aggregate and sum over those, not the records.
    pattern_counts = records.groupBy(
        STANDARD_VALIDATOR.on(records).error_keys.alias("failed_keys"),
        concat_matching_labels({field: isnull(field) for field in FIELDS}).alias(
            "null_fields"
        ),
    ).count()
    # A zero-count placeholder row makes every check appear even if the table is empty.
    placeholder_row = spark.range(1).select(lit(""), lit(""), lit(0))
    field = substring_index("check_key", ".", 1)
    fails_check = array_contains("failed_keys", col("check_key"))
    conditions = {
        "failed": fails_check,
        "failed_on_null": fails_check & array_contains("null_fields", field),
        "sole_cause": fails_check & (size("failed_keys") == 1),
    }
    sums = {
        name: F.sum(when(c, col("count")).otherwise(0))
        for name, c in conditions.items()
    }
    return (
        pattern_counts.union(placeholder_row)
        .withColumns(
            {name: split(name, ",") for name in ("failed_keys", "null_fields")}
        )
        .withColumn("check_key", explode(lit(STANDARD_VALIDATOR.keys)))
        .groupBy("check_key")
        .agg(
            *(total.alias(name) for name, total in sums.items()),
            try_divide(sums["failed"], F.sum("count")).alias("failed_share"),
        )
    )


def rank_error_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank distinct combinations of failed checks by rejected record count, for Pareto analysis."""
    combinations = (
        STANDARD_VALIDATOR.failing(policy_records(spark, data_dir))
        .groupBy("error_keys")
        .agg(
            count("*").alias("records"),
            count_distinct("policy_number").alias("policies"),
            F.min("record_id").alias("example_record_id"),
        )
        .withColumn("rarity", -col("records"))
    )
    materialized = materialize(combinations, "combinations", discards=F.sum("records"))
    order_by = ["rarity", "error_keys"]
    return with_running_totals(
        materialized, order_by, place=lit(1), so_far=col("records")
    ).select(
        "error_keys",
        size(split("error_keys", ",")).alias("checks_failed"),
        "records",
        "policies",
        "example_record_id",
        col("place").cast("int"),
        (col("so_far") / materialized.measures["discards"]).alias("cumulative_share"),
    )


def top_rejected_values(
    spark: SparkSession, data_dir: str, top_n: int = 10
) -> DataFrame:
    """Return each field's most frequent invalid non-null values, as feedback for senders.

    Prices are excluded because they rarely repeat. The date order check is excluded because it
    depends on more than one field.
    """
    records = policy_records(spark, data_dir)
    checks = STANDARD_VALIDATOR.on(records)
    check_keys_by_field = {
        field: [f"{field}.{rule}" for rule in rules if rule != "startBeforeEnd"]
        for field, rules in RULES_BY_FIELD.items()
        if field != "price"
    }
    invalid_values = (
        when(~checks.passes(*keys), col(field).cast("string")).alias(field)
        for field, keys in check_keys_by_field.items()
    )
    value_counts = (
        records.filter(~checks.accepted)
        .select(*invalid_values)
        .unpivot([], list(check_keys_by_field), "field_name", "field_value")
        .filter(isnotnull("field_value"))
        .groupBy("field_name", "field_value")
        .agg(count("*").alias("records"))
    )
    top_values = get_top_n_per_group(
        value_counts, "field_name", [desc("records"), "field_value"], top_n
    )
    return top_values.select("field_name", "place", "field_value", "records")


def sample_discards_for_review(
    spark: SparkSession, data_dir: str, samples_per_check: int = 20
) -> DataFrame:
    """Sample rejected records per failed check deterministically, so an auditor can reproduce it.

    The records with the lowest SHA-256 of ``<check_key>:<record_id>`` are selected, regardless of
    input order or partitioning. ``population`` is the number of records that fail the check.
    """
    rejected_records = STANDARD_VALIDATOR.failing(policy_records(spark, data_dir))
    check_key = explode(split("error_keys", ",")).alias("check_key")
    # Materialize this narrow projection so sampling and counting do not each validate the feed.
    failures = materialize(
        rejected_records.select("record_id", check_key), "failures"
    ).frame
    sample_hash = sha2(
        concat_ws(":", "check_key", col("record_id").cast("string")), 256
    )
    sample = get_top_n_per_group(
        failures, "check_key", [sample_hash], samples_per_check
    )
    population_counts = failures.groupBy("check_key").agg(
        count("*").alias("population")
    )
    return sample.join(broadcast(population_counts), "check_key").select(
        "check_key", "record_id", "place", "population"
    )
