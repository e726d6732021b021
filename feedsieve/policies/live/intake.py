"""Streaming ingestion: route records, publish dead letters and deduplicate events."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct, to_json, when
from pyspark.sql.streaming import StreamingQuery

from feedsieve.functions.parsing import has_text
from feedsieve.operators.validation import ERRORS_COLUMN, error_keys, union_outcomes
from feedsieve.policies.landing import read_lines
from feedsieve.policies.standard import FIELDS, STANDARD_VALIDATOR, TYPED_SCHEMA
from feedsieve.policies.tables import policy_records, read_table, join_delivery_log
from feedsieve.sources.json_lines import parse_json_lines
from feedsieve.storage import create_scratch_folder
from feedsieve.streaming.deduplication import deduplicate_stream
from feedsieve.streaming.output import BATCH_ID, StreamOutput
from feedsieve.streaming.replay import replay
from feedsieve.streaming.routing import start_validation


def start_policy_ingestion(lines: DataFrame, output: StreamOutput) -> StreamingQuery:
    """Parse a stream's ``line_text`` as policy records and route them, as the main job does."""
    records = parse_json_lines(lines, "line_text", TYPED_SCHEMA)
    audit_columns = [{"name": "ingestion_dt", "function": "current_timestamp"}]
    return start_validation(records, STANDARD_VALIDATOR, output, stamps=audit_columns)


def stream_ingest_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the JSON feed and return accepted and rejected records, one per non-blank line."""
    output = StreamOutput(spark, create_scratch_folder(spark, "stream"))
    lines = read_lines(spark, data_dir, "policy_json_lines")
    replay(lambda stream: start_policy_ingestion(stream, output), lines)
    routed = union_outcomes(output.read("accepted"), output.read("discards"))
    return routed.select("line_id", "outcome", *FIELDS, "error_keys", "ingestion_dt")


def build_dead_letters(records: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Build a message for each rejected record, keyed by policy number and addressed to its sender.

    The ``payload`` is a JSON object with the record's ID, non-null fields and validation errors.
    """
    payload = to_json(
        struct("record_id", *FIELDS, ERRORS_COLUMN), {"ignoreNullFields": "true"}
    )
    return join_delivery_log(
        STANDARD_VALIDATOR.rejected(records), deliveries, "sender"
    ).select(
        "record_id",
        when(has_text("policy_number"), col("policy_number")).alias("message_key"),
        "sender",
        error_keys().alias("error_keys"),
        payload.alias("payload"),
    )


def start_dead_letters(
    records: DataFrame, read_deliveries: Callable[[], DataFrame], output: StreamOutput
) -> StreamingQuery:
    """Append a dead letter for each rejected record to the ``messages`` output.

    The delivery log grows while the job runs, so each micro-batch reloads it and picks a join
    strategy based on its current size.
    """

    def publish_batch(batch: DataFrame, batch_id: int) -> None:
        output.write("messages", build_dead_letters(batch, read_deliveries()), batch_id)

    return output.start(records, publish_batch)


def stream_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the typed feed and return the dead letter published for each rejected record."""
    output = StreamOutput(spark, create_scratch_folder(spark, "stream"))
    deliveries = read_table(spark, data_dir, "deliveries")
    records = policy_records(spark, data_dir)
    replay(
        lambda stream: start_dead_letters(stream, lambda: deliveries, output), records
    )
    return output.read("messages").drop(BATCH_ID)


def start_event_flattening(events: DataFrame, output: StreamOutput) -> StreamingQuery:
    """Flatten and deduplicate the at-least-once feed, appending to the ``events`` output."""
    flattened = events.select(
        "event_id",
        "emitted_at",
        "policy_number",
        "driver.driver_age",
        "vehicle.plate_number",
        "cover.price",
    )
    return output.append_to("events", deduplicate_stream(flattened, "event_id"))


def stream_deduplicate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the nested feed and return one flattened row per ``event_id``."""
    output = StreamOutput(spark, create_scratch_folder(spark, "stream"))
    events = read_table(spark, data_dir, "policy_events")
    replay(lambda stream: start_event_flattening(stream, output), events)
    return output.read("events").drop(BATCH_ID)
