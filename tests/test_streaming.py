"""Tests for streaming queries, including exactly-once output across failures and restarts."""

import json
import math

import pytest
from pyspark.errors import AnalysisException, StreamingQueryException

from feedsieve import (
    Validator,
    load_spec,
    run_on_new_files,
    start_dataflow,
    validations_for,
)
from feedsieve.plans import compose
from feedsieve.policies.live.intake import stream_dead_letters
from feedsieve.session import clone_session
from feedsieve.streaming.output import StreamOutput
from feedsieve.streaming.pairing import join_streams
from feedsieve.streaming.replay import replay
from feedsieve.streaming.routing import start_validation
from tests.support import (
    counting_rows_read,
    policy,
    read_json_folder,
    record,
    write_lines,
    write_tables,
)

POSITIVE_VALIDATIONS = validations_for({"value": ["positive"]})


class FailingDiscards(StreamOutput):
    """Simulate a crash between writing a micro-batch's accepted and rejected records."""

    def write(self, name, batch_df, batch_id):
        if name == "discards":
            raise OSError("made-up failure")
        return super().write(name, batch_df, batch_id)


def make_csv_flow(root, validations=POSITIVE_VALIDATIONS):
    source = compose.source(
        "feed", "in", "CSV", schema="id int, value int", strict=True
    )
    sinks = [
        compose.sink(f"all_{outcome}", outcome, "JSON", saveMode="append")
        for outcome in ("ok", "ko")
    ]
    flow = compose.dataflow(
        "a/b", [source], [compose.validate("all", "feed", validations)], sinks
    )
    return load_spec(compose.spec(flow), root=str(root))


def test_crash_between_sink_writes_does_not_duplicate_records(spark, tmp_path):
    input_dir = write_lines(
        tmp_path / "in" / "1.json", [{"value": 1}, {"value": 1}, {"value": 0}]
    )
    stream_df = spark.readStream.schema("value int").json(input_dir)
    output_dir = str(tmp_path / "out")
    batch_counts = []

    def run_query(output):
        query = start_validation(
            stream_df,
            Validator(POSITIVE_VALIDATIONS),
            output,
            on_batch=batch_counts.append,
        )
        query.awaitTermination()

    with pytest.raises(StreamingQueryException):
        run_query(FailingDiscards(spark, output_dir))
    write_lines(tmp_path / "in" / "2.json", [{"value": 2}])
    output = StreamOutput(spark, output_dir)
    run_query(output)
    assert batch_counts == [(0, 2, 1), (1, 1, 0)]
    assert sorted(row.value for row in output.read("accepted").collect()) == [1, 1, 2]
    assert [row.value for row in output.read("discards").collect()] == [0]


def test_update_mode_output_is_read_from_latest_snapshot(spark, tmp_path):
    output = StreamOutput(spark, str(tmp_path))
    output.snapshot_interval = 2
    # Key 0 appears only in the first batch, which the reader skips, so it must be in the snapshot.
    input_df = spark.range(0, 20, 1, 1).selectExpr("least(id, 5) AS key")

    def start_query(stream_df):
        return output.update("counts", stream_df.groupBy("key").count(), ["key"])

    replay(start_query, input_df, batches=4)
    current_df = output.current("counts", ["key"])
    assert dict(current_df.collect()) == {0: 1, 1: 1, 2: 1, 3: 1, 4: 1, 5: 15}
    assert {file.split("/")[-2] for file in current_df.inputFiles()} == {
        "batch_id=2",
        "batch_id=3",
    }


def test_stream_join_reads_only_current_batch_despite_late_matches(spark, tmp_path):
    session = clone_session(spark, {"spark.sql.shuffle.partitions": "1"})
    num_batches = 20
    parents_df = session.range(0, 200, 1, 1).toDF("key")
    # Skew the join key: a third of the children share one parent; the rest span all batches.
    join_key_expr = "if(id % 3 = 0, 19, id * 7 % 200) AS key"
    children_df = session.range(0, 400, 1, 1).selectExpr("id", join_key_expr)
    output = StreamOutput(session, str(tmp_path))
    rows_read_per_batch = []

    def write_batch(batch_df, batch_id):
        with counting_rows_read(session) as rows_read:
            output.write("pairs", batch_df, batch_id)
        rows_read_per_batch.append(rows_read())

    def start_query(*streams):
        return output.start(
            join_streams(*streams, key="key", child_id="id"), write_batch
        )

    replay(start_query, parents_df, children_df, batches=num_batches)
    assert rows_read_per_batch == [10 + 2 * 20] * num_batches
    assert (
        sorted(output.read("pairs").select("id", "key").collect())
        == children_df.collect()
    )


def test_dataflow_processes_each_file_exactly_once_across_restarts(spark, tmp_path):
    flows = make_csv_flow(tmp_path)
    checkpoint_dir = str(tmp_path / "progress")
    write_lines(tmp_path / "in" / "1.csv", ["id,value", "1,5", "2,0", "3,five"])

    def simulate_crash(_report):
        raise OSError("made-up failure")

    with pytest.raises(StreamingQueryException):
        start_dataflow(
            spark, *flows, checkpoint_dir, on_batch=simulate_crash
        ).awaitTermination()
    write_lines(tmp_path / "in" / "2.csv", ["id,value", "4,7"])
    start_dataflow(spark, *flows, checkpoint_dir).awaitTermination()
    assert [row["id"] for row in read_json_folder(tmp_path / "ok")] == [1, 4]
    assert [row["id"] for row in read_json_folder(tmp_path / "ko")] == [2]


def test_run_without_new_files_is_noop(spark, tmp_path):
    write_lines(tmp_path / "in" / "1.csv", ["id,value", "1,5", "2,0"])
    first_run, second_run = (
        run_on_new_files(spark, make_csv_flow(tmp_path), str(tmp_path / "progress"))
        for _ in range(2)
    )
    assert ([report.steps for report in first_run], second_run) == (
        [[("all", 1, 1)]],
        [],
    )


def test_missing_column_raises_before_stream_starts(spark, tmp_path):
    write_lines(tmp_path / "in" / "1.csv", [])
    flows = make_csv_flow(tmp_path, validations_for({"height": ["positive"]}))
    with pytest.raises(AnalysisException, match="height"):
        start_dataflow(spark, *flows, str(tmp_path / "progress"))


def test_dead_letter_payload_contains_record_and_errors(spark, tmp_path):
    edge_values = {
        "vehicle_make": 'Ž "x"\n\\',
        "policy_number": " ",
        "driver_age": 2**63 - 1,
    }
    records = [record(1), record(2, variant=None, price=math.nan, **edge_values)]
    (dead_letter,) = stream_dead_letters(
        spark, write_tables(tmp_path, policy_records=records)
    ).collect()
    payload = json.loads(dead_letter.payload)
    assert (dead_letter.message_key, dead_letter.sender) == (None, None)
    assert ",".join(payload.pop("validation_errors")) == dead_letter.error_keys
    expected = policy(record_id=2, price="NaN", **edge_values)
    del expected["variant"]
    assert payload == expected
