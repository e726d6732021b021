"""Tests for running stored specs, with expected row counts computed without Spark."""

import json

from feedsieve import validations_for
from feedsieve.plans import compose
from feedsieve.policies.ingest.specs import run_all_dataflows
from feedsieve.policies.standard import STANDARD_VALIDATIONS
from tests.awkward_feeds import make_edge_case_tables
from tests.support import run_sql, write_tables

JSON_FEED = compose.source("feed", "in/json", "JSON")
CSV_FEED = compose.source(
    "feed", "in/csv", "CSV", options={"sep": ";", "header": False}
)
TYPED_FEED = compose.source("feed", "in/parquet", "PARQUET")


def copy(source, *paths, **sink_settings):
    sink = compose.sink("feed", paths, "PARQUET", **sink_settings)
    return compose.dataflow("copy", [source], sinks=[sink])


def discard(source, validations):
    step = compose.validate("checked", "feed", validations)
    return compose.dataflow(
        "check", [source], [step], [compose.sink("checked_ko", "bad", "JSON")]
    )


SPECS = {
    1: [discard(JSON_FEED, STANDARD_VALIDATIONS)],
    2: [
        copy(CSV_FEED, "added", "kept"),
        copy(compose.source("feed", "kept", "PARQUET"), "added", saveMode="append"),
        copy(TYPED_FEED, "kept", saveMode="ignore"),
    ],
    3: [
        copy(TYPED_FEED, "out"),
        copy(CSV_FEED, "out", saveMode="error"),
        copy(CSV_FEED, "never"),
    ],
    4: [discard(TYPED_FEED, validations_for({"colour": ["notNull"]}))],
    5: [copy(TYPED_FEED, "refused", saveMode="merge")],
    6: [copy(TYPED_FEED, "../1/bad")],
    7: [copy(TYPED_FEED, "in/parquet", saveMode="append"), copy(TYPED_FEED, "out")],
}


def test_each_valid_spec_runs_in_isolated_directory(spark, tmp_path):
    spec_rows = [
        {"spec_id": spec_id, "spec_text": json.dumps(compose.spec(*flows))}
        for spec_id, flows in SPECS.items()
    ]
    feeds = write_tables(tmp_path, dataflow_specs=spec_rows, **make_edge_case_tables())
    actual = sorted(map(tuple, run_all_dataflows(spark, feeds).collect()))

    rejected_count = run_sql(
        "FROM (${checked_json_lines}) WHERE outcome = 'ko'", feeds
    ).num_rows
    csv_count = run_sql("FROM (${csv_text_fields})", feeds).num_rows
    record_count = run_sql("FROM policy_records", feeds).num_rows
    assert actual == [
        (1, "bad", rejected_count, True),
        (2, "added", 2 * csv_count, True),
        (2, "kept", csv_count, True),
        (3, "never", None, False),
        (3, "out", record_count, False),
        (4, "bad", None, False),
        (6, "../1/bad", None, False),
        (7, "in/parquet", 2 * record_count, True),
        (7, "out", 2 * record_count, True),
    ]
