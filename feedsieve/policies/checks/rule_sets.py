"""Compare and apply rule sets: named subsets of the standard checks, stored in ``field_rules``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    bool_and,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count_distinct,
    explode,
    lit,
    split,
    when,
)

from feedsieve.operators.lookup import join_lookup
from feedsieve.operators.validation import with_outcome
from feedsieve.policies.standard import STANDARD_VALIDATOR
from feedsieve.policies.tables import policy_records, read_table, join_delivery_log
from feedsieve.storage import materialize


def summarize_rule_sets(field_rules_df: DataFrame) -> DataFrame:
    """Return one row per ``rule_set`` with its distinct check count (``checks``), whether all its
    checks are standard (``usable``), and the keys of its standard checks (``keys``)."""
    check_key = concat_ws(".", "field_name", "rule_name")
    is_standard = check_key.isin(STANDARD_VALIDATOR.keys)
    return field_rules_df.groupBy("rule_set").agg(
        count_distinct("field_name", "rule_name").alias("checks"),
        bool_and(is_standard).alias("usable"),
        collect_set(when(is_standard, check_key)).alias("keys"),
    )


def compare_rule_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records each usable rule set would accept, and how many are currently rejected.

    Records are validated once, regardless of the number of rule sets, then grouped by their
    combination of failed checks. A rule set rejects a group if it includes any of those checks.
    """
    rule_sets_df = summarize_rule_sets(read_table(spark, data_dir, "field_rules"))
    df = policy_records(spark, data_dir)
    counts_df = df.groupBy(
        STANDARD_VALIDATOR.on(df).error_keys.alias("error_keys")
    ).count()
    combinations_df, _, totals = materialize(
        counts_df,
        "combinations",
        records=F.sum("count"),
        discards=F.sum(when(col("error_keys") != "", col("count"))),
    )
    rejected_counts_df = (
        combinations_df.withColumn("key", explode(split("error_keys", ",")))
        .join(rule_sets_df.select("rule_set", explode("keys").alias("key")), "key")
        .select("rule_set", "error_keys", "count")
        .distinct()
        .groupBy("rule_set")
        .agg(F.sum("count").alias("rejects"))
    )
    rejected_count = when(col("usable"), coalesce("rejects", lit(0)))
    return rule_sets_df.join(rejected_counts_df, "rule_set", "left").select(
        "rule_set",
        "checks",
        "usable",
        ((totals["records"] or 0) - rejected_count).alias("accepted"),
        rejected_count.alias("rejected"),
        ((totals["discards"] or 0) - rejected_count).alias("newly_accepted"),
    )


def validate_by_delivery_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each record against its file's rule set, reported in ``applied_set``.

    If the file is missing from the delivery log or its rule set is unknown or unusable, all
    standard checks apply and ``applied_set`` is null.
    """
    usable_df = summarize_rule_sets(read_table(spark, data_dir, "field_rules")).filter(
        "usable"
    )
    lookup_df = usable_df.select(
        "rule_set", col("rule_set").alias("applied_set"), "keys"
    )
    df = policy_records(spark, data_dir)
    failed_keys = STANDARD_VALIDATOR.on(df).failed_keys
    results_df = df.select("record_id", "file_id", failed_keys.alias("failed"))
    joined_df = join_delivery_log(
        results_df, read_table(spark, data_dir, "deliveries"), "rule_set"
    )
    enriched_df = join_lookup(joined_df, lookup_df, "rule_set", spread_by="record_id")
    errors = coalesce(array_intersect("failed", "keys"), "failed")
    return with_outcome(enriched_df, errors).select(
        "record_id", "applied_set", "outcome", "error_keys"
    )
