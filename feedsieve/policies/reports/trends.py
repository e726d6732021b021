"""Track feed trends over time: reject rates, control totals and product distribution drift."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    ln,
    sequence,
    struct,
    when,
)

from feedsieve.functions.rules import COVERAGE_TYPES, DEDUCTIBLES, VARIANTS
from feedsieve.functions.times import to_utc_date, make_utc_timestamp, to_utc_month
from feedsieve.policies.standard import STANDARD_VALIDATOR
from feedsieve.policies.tables import read_accepted_records, policy_records
from feedsieve.policies.terms import has_finite_price

_CATEGORIES = {
    "coverage_type": COVERAGE_TYPES,
    "variant": VARIANTS,
    "deductible": DEDUCTIBLES,
}


def daily_reject_rate(
    spark: SparkSession, data_dir: str, baseline_days: int = 28, alert_factor: int = 2
) -> DataFrame:
    """Compute the reject rate per UTC day and flag spikes.

    ``alert`` is true if the rate exceeds ``alert_factor`` times the rate over the preceding
    ``baseline_days`` calendar days.
    """
    records = policy_records(spark, data_dir)
    daily_counts = records.groupBy(to_utc_date("received_at").alias("day")).agg(
        count("*").alias("records"),
        count_if(~STANDARD_VALIDATOR.on(records).accepted).alias("rejected"),
    )
    # Fan out each day's counts to that day and to every later day whose baseline includes it.
    is_same_day = col("days_later") == 0
    totals = (
        daily_counts.withColumn(
            "days_later", explode(sequence(lit(0), lit(baseline_days)))
        )
        .groupBy(date_add("day", "days_later").alias("received_day"))
        .agg(
            F.sum(when(is_same_day, col("records"))).alias("records"),
            F.sum(when(is_same_day, col("rejected"))).alias("rejected"),
            F.sum(when(~is_same_day, col("records"))).alias("earlier_records"),
            F.sum(when(~is_same_day, col("rejected"))).alias("earlier_rejected"),
        )
        .filter(isnotnull("records"))
    )

    def multiply_exact(left: str, right: str) -> Column:
        return col(left).cast("decimal(18,0)") * col(right).cast("decimal(18,0)")

    threshold = multiply_exact("earlier_rejected", "records") * alert_factor
    exceeds_threshold = multiply_exact("rejected", "earlier_records") > threshold
    return totals.select(
        "received_day",
        "records",
        "rejected",
        (col("rejected") / col("records")).alias("reject_rate"),
        (col("earlier_rejected") / col("earlier_records")).alias("baseline_rate"),
        coalesce(exceeds_threshold, lit(False)).alias("alert"),
    )


def rejected_premium_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute control totals of accepted and rejected records and premium, by month and coverage.

    A null ``coverage`` marks a monthly subtotal, and a null month marks the grand total. Non-finite
    and invalid prices are excluded from the premium.
    """
    records = policy_records(spark, data_dir)
    checks = STANDARD_VALIDATOR.on(records)
    is_valid_coverage = checks.passes("coverage_type.validCoverage")
    is_valid_price = has_finite_price() & checks.passes("price.validPrice")
    passed = col("passed")
    premium = col("premium")
    return (
        records.groupBy(
            to_utc_month("received_at").alias("received_month"),
            when(is_valid_coverage, col("coverage_type"))
            .otherwise("invalid")
            .alias("coverage"),
            checks.accepted.alias("passed"),
        )
        .agg(
            count("*").alias("records"),
            F.sum(when(is_valid_price, col("price")).otherwise(0.0)).alias("premium"),
        )
        .rollup("received_month", "coverage")
        .agg(
            F.sum(when(passed, col("records")).otherwise(0)).alias("accepted"),
            F.sum(when(~passed, col("records")).otherwise(0)).alias("rejected"),
            F.sum(when(passed, premium).otherwise(0.0)).alias("accepted_premium"),
            F.sum(when(~passed, premium).otherwise(0.0)).alias("rejected_premium"),
        )
    )


def category_drift(
    spark: SparkSession, data_dir: str, baseline_until: date = date(2025, 1, 1)
) -> DataFrame:
    """Compute each product field's monthly population stability index (PSI) against a baseline.

    This detects distribution shifts in accepted records that record-level rules cannot. Add-one
    smoothing keeps the index finite when an allowed value does not occur.
    """
    # Baseline records are grouped under a null month.
    month = when(
        col("received_at") >= make_utc_timestamp(baseline_until),
        to_utc_month("received_at"),
    )
    share_structs = (
        struct(
            lit(field).alias("field_name"),
            lit(str(value)).alias("value"),
            ((count_if(col(field) == value) + 1) / (count("*") + len(values))).alias(
                "share"
            ),
        )
        for field, values in _CATEGORIES.items()
        for value in values
    )
    shares = (
        read_accepted_records(spark, data_dir)
        .groupBy(month.alias("received_month"))
        .agg(count("*").alias("records"), array(*share_structs).alias("cells"))
        .select("received_month", "records", inline("cells"))
    )
    observed_baseline = F.max(when(isnull("received_month"), col("share")))
    uniform_share = 1 / count("*").over(
        Window.partitionBy("field_name", "received_month")
    )
    baseline = coalesce(
        observed_baseline.over(Window.partitionBy("field_name", "value")), uniform_share
    )
    actual = col("share")
    expected = col("baseline")
    return (
        shares.repartition("field_name")
        .withColumn("baseline", baseline)
        .filter(isnotnull("received_month"))
        .groupBy("received_month", "field_name", "records")
        .agg(
            F.sum((actual - expected) * ln(actual / expected)).alias("stability_index")
        )
    )
