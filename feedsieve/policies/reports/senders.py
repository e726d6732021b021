"""Per-sender reports on data quality, arrival lag and delivery gaps."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    count,
    count_if,
    datediff,
    explode,
    floor,
    isnotnull,
    lag,
    median,
    size,
    struct,
    when,
)

from feedsieve.functions.times import (
    MICROS_PER_HOUR,
    micros_between,
    to_utc_date,
    to_utc_month,
)
from feedsieve.policies.standard import STANDARD_VALIDATOR
from feedsieve.policies.tables import policy_records, read_table, join_delivery_log


def sender_scorecard(
    spark: SparkSession, data_dir: str, late_after_hours: int = 168
) -> DataFrame:
    """Report files, records, rejects, late records and the top failing check per sender and month.

    Months are based on landing time. Records from files missing from the delivery log are grouped
    into one row with a null sender and month.
    """
    records = policy_records(spark, data_dir)
    check_results = records.select(
        "record_id",
        "file_id",
        "received_at",
        STANDARD_VALIDATOR.on(records).failed_keys.alias("failed"),
    )
    is_late = (
        micros_between("received_at", "landed_at") > late_after_hours * MICROS_PER_HOUR
    )
    counts_per_file = (
        join_delivery_log(
            check_results,
            read_table(spark, data_dir, "deliveries"),
            "sender",
            "landed_at",
        )
        # Count each record once per failed check, and once under an empty key for the totals.
        .withColumn("check_key", explode(array_append("failed", "")))
        .groupBy("file_id", "sender", "landed_at", "check_key")
        .agg(
            count("*").alias("records"),
            count_if(size("failed") > 0).alias("rejected"),
            count_if(is_late).alias("late"),
        )
    )
    metrics = ("records", "rejected", "late")
    counts_per_check = counts_per_file.groupBy(
        "sender", to_utc_month("landed_at").alias("landed_month"), "check_key"
    ).agg(count("*").alias("files"), *(F.sum(name).alias(name) for name in metrics))
    is_total = col("check_key") == ""
    check_sort_key = when(~is_total, struct(-col("records"), "check_key"))
    return counts_per_check.groupBy("sender", "landed_month").agg(
        *(F.max(when(is_total, col(name))).alias(name) for name in ("files", *metrics)),
        F.min(check_sort_key)["check_key"].alias("top_check"),
    )


def measure_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each sender's arrival lag in whole hours, to size the lookback window for reloads.

    The percentiles are exact. They are computed from an hourly lag histogram, which avoids sorting
    a sender's records. Records from files missing from the delivery log are excluded.
    """
    deliveries = read_table(spark, data_dir, "deliveries")
    lag_hours = floor(micros_between("received_at", "landed_at") / MICROS_PER_HOUR)
    sender_window = Window.partitionBy("sender")

    def lag_percentile(percent: int) -> Column:
        reaches_percentile = col("landed") * 100 >= col("records") * percent
        return F.min(when(reaches_percentile, col("hours"))).alias(f"p{percent}_hours")

    return (
        join_delivery_log(
            policy_records(spark, data_dir), deliveries, "sender", "landed_at"
        )
        .filter(isnotnull("landed_at"))
        .groupBy("sender", lag_hours.alias("hours"))
        .count()
        .withColumn("landed", F.sum("count").over(sender_window.orderBy("hours")))
        .withColumn("records", F.sum("count").over(sender_window))
        .groupBy("sender", "records")
        .agg(*map(lag_percentile, (50, 95, 99)), F.max("hours").alias("max_hours"))
    )


def find_delivery_gaps(
    spark: SparkSession, data_dir: str, gap_factor: int = 3
) -> DataFrame:
    """Find gaps in each sender's deliveries, which record-level checks cannot detect.

    A gap is an interval between consecutive UTC delivery dates that exceeds ``gap_factor`` times
    the sender's median interval, ``usual_days``.
    """
    # Each window partition has at most one row per calendar day.
    sender_window = Window.partitionBy("sender")
    return (
        read_table(spark, data_dir, "deliveries")
        .filter(isnotnull("sender"))
        .select("sender", to_utc_date("landed_at").alias("resumed_on"))
        .distinct()
        .withColumn(
            "last_heard_on", lag("resumed_on").over(sender_window.orderBy("resumed_on"))
        )
        .withColumn("days", datediff("resumed_on", "last_heard_on"))
        .withColumn("usual_days", median("days").over(sender_window))
        .filter(col("days") > col("usual_days") * gap_factor)
        .select("sender", "last_heard_on", "resumed_on", "days", "usual_days")
    )
