"""Streaming validation monitors: reject rates, policy status, failure bursts and corrections.

The first three use partial aggregation before the shuffle, so the fleet policy (a hot key) does
not skew its state partition.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    floor,
    isnotnull,
    lag,
    struct,
    unix_seconds,
    when,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from feedsieve.functions.parsing import has_text
from feedsieve.functions.times import (
    MICROS_PER_HOUR,
    MICROS_PER_SECOND,
    micros_between,
    seconds_between,
)
from feedsieve.policies.standard import RECENCY_COLUMNS, STANDARD_VALIDATOR
from feedsieve.policies.tables import policy_records, read_table
from feedsieve.storage import create_scratch_folder
from feedsieve.streaming.output import BATCH_ID, StreamOutput
from feedsieve.streaming.pairing import join_streams
from feedsieve.streaming.replay import replay

BURST_GAP_MICROS = 72 * MICROS_PER_HOUR
FOLLOW_UP_MICROS = 336 * MICROS_PER_HOUR


def start_reject_rate(records: DataFrame, output: StreamOutput) -> StreamingQuery:
    """Upsert counts and reject rates into ``rates``, over 24-hour windows sliding every 6 hours."""
    rates = (
        records.select(
            "received_at", STANDARD_VALIDATOR.on(records).accepted.alias("passed")
        )
        .groupBy(window("received_at", "24 hours", "6 hours"))
        .agg(count("*").alias("records"), count_if(~col("passed")).alias("rejected"))
        .select(
            col("window.start").alias("window_start"),
            col("window.end").alias("window_end"),
            "records",
            "rejected",
            (col("rejected") / col("records")).alias("reject_rate"),
        )
    )
    return output.update("rates", rates, ["window_start"])


def stream_reject_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the typed feed and return the reject rate for each sliding window."""
    output = StreamOutput(spark, create_scratch_folder(spark, "stream"))
    replay(
        lambda stream: start_reject_rate(stream, output),
        policy_records(spark, data_dir),
    )
    return output.current("rates", ["window_start"])


def start_policy_status(records: DataFrame, output: StreamOutput) -> StreamingQuery:
    """Upsert one row per policy number into the ``status`` output.

    Each row has the policy's counts, its latest accepted record, and ``needs_attention`` if its
    latest record overall was rejected. Recency is based on ``received_at``, not processing order.
    """
    passed = col("passed")
    status = (
        records.filter(has_text("policy_number"))
        .withColumn("passed", STANDARD_VALIDATOR.on(records).accepted)
        .groupBy("policy_number")
        .agg(
            count_if(passed).alias("accepted"),
            count_if(~passed).alias("rejected"),
            F.max(when(passed, struct(*RECENCY_COLUMNS, "price"))).alias("current"),
            F.max(struct(*RECENCY_COLUMNS, "passed")).alias("newest"),
        )
        .select(
            "policy_number",
            "accepted",
            "rejected",
            col("current.record_id").alias("current_record_id"),
            col("current.price").alias("current_price"),
            (~col("newest.passed")).alias("needs_attention"),
        )
    )
    return output.update("status", status, ["policy_number"])


def stream_policy_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the typed feed and return each policy's final status."""
    output = StreamOutput(spark, create_scratch_folder(spark, "stream"))
    replay(
        lambda stream: start_policy_status(stream, output),
        policy_records(spark, data_dir),
    )
    return output.current("status", ["policy_number"])


def start_failure_bursts(records: DataFrame, output: StreamOutput) -> StreamingQuery:
    """Upsert reject counts per policy and period into ``periods``; see :func:`read_failure_bursts`.

    The period length equals the burst gap, so rejects in one period always belong to the same burst
    and a late record updates one row. Session windows would need a watermark and drop that record.
    """
    period = floor(
        unix_seconds("received_at") / (BURST_GAP_MICROS // MICROS_PER_SECOND)
    )
    periods = (
        records.filter(
            has_text("policy_number") & ~STANDARD_VALIDATOR.on(records).accepted
        )
        .groupBy("policy_number", period.alias("period"))
        .agg(
            F.min("received_at").alias("first_at"),
            F.max("received_at").alias("last_at"),
            count("*").alias("records"),
        )
    )
    return output.update("periods", periods, ["policy_number", "period"])


def read_failure_bursts(output: StreamOutput) -> DataFrame:
    """Return each policy's bursts so far: two or more rejects with gaps of at most 72 hours."""
    # Window partitions stay small: a policy has at most one row per three days, whatever its volume.
    policy_window = Window.partitionBy("policy_number").orderBy("period")
    gap_micros = micros_between(lag("last_at").over(policy_window), "first_at")
    return (
        output.current("periods", ["policy_number", "period"])
        .withColumn("opens_burst", gap_micros > BURST_GAP_MICROS)
        .withColumn("burst", count_if("opens_burst").over(policy_window))
        .groupBy("policy_number", "burst")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.sum("records").alias("records"),
        )
        .filter(col("records") > 1)
        .drop("burst")
    )


def stream_failure_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the typed feed and return each policy's failure bursts."""
    output = StreamOutput(spark, create_scratch_folder(spark, "stream"))
    replay(
        lambda stream: start_failure_bursts(stream, output),
        policy_records(spark, data_dir),
    )
    return read_failure_bursts(output)


def start_correction_matching(
    records: DataFrame, corrections: DataFrame, output: StreamOutput
) -> StreamingQuery:
    """Join rejected records to their corrections, regardless of arrival order.

    Read the result with :func:`read_correction_matches`.
    """
    rejected = records.filter(~STANDARD_VALIDATOR.on(records).accepted).select(
        "record_id", "received_at"
    )
    edits = corrections.select(
        "record_id", "correction_id", "field_name", "corrected_at"
    )
    matches = (
        join_streams(rejected, edits, key="record_id", child_id="correction_id")
        .filter(
            micros_between("received_at", "corrected_at").between(0, FOLLOW_UP_MICROS)
        )
        .withColumn("delay_seconds", seconds_between("received_at", "corrected_at"))
        .select("record_id", "correction_id", "field_name", "delay_seconds")
    )
    return output.append_to(
        "attention", matches.unionByName(rejected.select("record_id"), True)
    )


def read_correction_matches(output: StreamOutput) -> DataFrame:
    """Return each rejected record with its distinct corrections within two weeks, or with nulls."""
    # The output has one row with a null correction per rejected record, plus one row per match.
    df = output.read("attention").drop(BATCH_ID)
    is_match = isnotnull("correction_id")
    matched_ids = df.filter(is_match).select("record_id").distinct()
    unmatched = df.filter(~is_match).join(matched_ids, "record_id", "left_anti")
    return df.filter(is_match).distinct().unionByName(unmatched)


def stream_match_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream records and corrections, and return each rejected record with any matches."""
    output = StreamOutput(spark, create_scratch_folder(spark, "stream"))
    replay(
        lambda records, corrections: start_correction_matching(
            records, corrections, output
        ),
        policy_records(spark, data_dir),
        read_table(spark, data_dir, "policy_corrections"),
    )
    return read_correction_matches(output)
