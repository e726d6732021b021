"""Profile field values using exact aggregations or fixed-size sketches."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    percentile_approx,
    pmod,
    struct,
    when,
    xxhash64,
)

from feedsieve.functions.times import to_utc_month
from feedsieve.policies.standard import FIELD_TYPES, STANDARD_VALIDATOR
from feedsieve.policies.tables import read_accepted_records, policy_records
from feedsieve.policies.terms import has_finite_price

# 2^14 registers give a standard error of 0.8%.
_SKETCH_BITS = 14
# The relative rank error of an estimated quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000
_HEAVY_HITTER_BUCKETS = 4_096


def profile_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile fields by validation outcome: nulls, exact cardinality, and length or value range."""

    # Use one struct field per type, because casting a bigint to double can lose precision.
    def to_value_struct(field: str) -> Column:
        typed_columns = (
            (
                col(field) if dtype == FIELD_TYPES[field] else lit(None).cast(dtype)
            ).alias(dtype)
            for dtype in ("string", "bigint", "double")
        )
        return struct(lit(field).alias("field_name"), *typed_columns)

    records = policy_records(spark, data_dir)
    value_counts = (
        records.withColumn("outcome", STANDARD_VALIDATOR.on(records).outcome)
        .select("outcome", inline(array(*map(to_value_struct, FIELD_TYPES))))
        .groupBy("outcome", "field_name", "string", "bigint", "double")
        .count()
    )
    numeric_value = coalesce(col("bigint").cast("double"), "double")
    finite_value = when(F.abs(numeric_value) < math.inf, numeric_value)
    is_null = isnull("string") & numeric_value.isNull()
    return value_counts.groupBy("outcome", "field_name").agg(
        F.sum("count").alias("records"),
        F.sum(when(is_null, col("count")).otherwise(0)).alias("null_values"),
        count_if(~is_null).alias("distinct_values"),
        F.min(length("string")).alias("min_length"),
        F.max(length("string")).alias("max_length"),
        F.min(finite_value).alias("min_number"),
        F.max(finite_value).alias("max_number"),
    )


def approx_field_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct policies and plates per validation outcome, by month and overall.

    The overall rows have a null month. They merge the monthly HyperLogLog sketches, so the records
    are read once and only sketches are shuffled.
    """
    fields_by_metric = {"policies": "policy_number", "plates": "plate_number"}
    records = policy_records(spark, data_dir)
    # Hash the values first so that empty strings are counted; the sketch would otherwise skip them.
    sketches = (
        hll_sketch_agg(when(isnotnull(field), xxhash64(field)), _SKETCH_BITS).alias(
            name
        )
        for name, field in fields_by_metric.items()
    )
    return (
        records.groupBy(
            STANDARD_VALIDATOR.on(records).outcome.alias("outcome"),
            to_utc_month("received_at").alias("received_month"),
        )
        .agg(count("*").alias("records"), *sketches)
        .groupingSets(
            [["outcome", "received_month"], ["outcome"]], "outcome", "received_month"
        )
        .agg(
            F.sum("records").alias("records"),
            *(
                hll_sketch_estimate(hll_union_agg(name)).alias(name)
                for name in fields_by_metric
            ),
        )
    )


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price quantiles per product, as a basis for an upper bound on prices."""
    quantiles = {"p01": 0.01, "p50": 0.5, "p99": 0.99}
    estimates = percentile_approx("price", list(quantiles.values()), _QUANTILE_ACCURACY)
    return (
        read_accepted_records(spark, data_dir)
        .filter(has_finite_price())
        .groupBy("coverage_type", "variant")
        .agg(
            count("*").alias("records"),
            *(estimates[index].alias(name) for index, name in enumerate(quantiles)),
        )
    )


def approx_heavy_hitters(
    spark: SparkSession,
    data_dir: str,
    fields: Sequence[str] = (
        "policy_number",
        "plate_number",
        "vehicle_make",
        "policy_end_date",
    ),
    min_share: float = 0.01,
) -> DataFrame:
    """Find the values that make up at least ``min_share`` of a string field's non-null values.

    The first pass counts rows in a fixed number of hash buckets. Only buckets that reach the
    threshold can contain a heavy hitter, so the second pass counts only their values. Neither pass
    shuffles all of a field's distinct values, and the resulting counts are exact.
    """
    bucket_keys = ["field_name", "bucket"]
    meets_min_share = col("count") / col("filled") >= min_share
    values = (
        policy_records(spark, data_dir)
        .unpivot([], list(fields), "field_name", "field_value")
        .filter(isnotnull("field_value"))
        .withColumn("bucket", pmod(xxhash64("field_value"), lit(_HEAVY_HITTER_BUCKETS)))
    )
    candidate_buckets = (
        values.groupBy(*bucket_keys)
        .count()
        .withColumn("filled", F.sum("count").over(Window.partitionBy("field_name")))
        .filter(meets_min_share)
        .drop("count")
    )
    return (
        values.join(broadcast(candidate_buckets), bucket_keys)
        .groupBy("field_name", "field_value", "filled")
        .count()
        .filter(meets_min_share)
        .select("field_name", "field_value", col("count").alias("estimated_records"))
    )
