"""Test helpers for building small feed tables and comparing results."""

import json
import math
import uuid
from collections import Counter
from contextlib import contextmanager
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from feedsieve.crosscheck import expand_sql_fragments
from feedsieve.operators.summary import create_small_dataframe
from feedsieve.policies.standard import FIELD_TYPES, TYPED_SCHEMA

_ID = pa.int64()
_TEXT = pa.string()
_NUMBER = pa.float64()
_INSTANT = pa.timestamp("us", "UTC")
_ARROW_TYPES = {"string": _TEXT, "bigint": _ID, "double": _NUMBER}
_LINE_COLUMNS = {"line_id": _ID, "file_id": _ID, "line_text": _TEXT}

TABLE_COLUMNS = {
    "policy_records": {
        "record_id": _ID,
        "file_id": _ID,
        "received_at": _INSTANT,
        **{name: _ARROW_TYPES[data_type] for name, data_type in FIELD_TYPES.items()},
    },
    "policy_json_lines": _LINE_COLUMNS,
    "policy_csv_lines": _LINE_COLUMNS,
    "policy_events": {
        "event_id": _ID,
        "emitted_at": _INSTANT,
        "policy_number": _TEXT,
        "driver": pa.struct({"driver_age": pa.int32()}),
        "vehicle": pa.struct(
            {"plate_number": _TEXT, "vehicle_make": _TEXT, "vehicle_year": pa.int32()}
        ),
        "cover": pa.struct(
            {
                "price": pa.decimal128(12, 2),
                "coverage_type": _TEXT,
                "variant": _TEXT,
                "deductible": _NUMBER,
            }
        ),
        "policy_start_date": _INSTANT,
        "policy_end_date": pa.date32(),
        "other_driver_ages": pa.list_(pa.int32()),
        "seal": pa.binary(),
        "remarks": _TEXT,
    },
    "deliveries": {
        "file_id": _ID,
        "file_name": _TEXT,
        "file_format": _TEXT,
        "landed_at": _INSTANT,
        "sender": _TEXT,
        "declared_rows": _ID,
        "rule_set": _TEXT,
        "replaces_file_id": _ID,
    },
    "policy_corrections": {
        "correction_id": _ID,
        "record_id": _ID,
        "field_name": _TEXT,
        "new_value": _TEXT,
        "corrected_at": _INSTANT,
    },
    "vehicle_makes": {"make_name": _TEXT},
    "field_rules": {
        "rule_id": _ID,
        "rule_set": _TEXT,
        "field_name": _TEXT,
        "rule_name": _TEXT,
    },
    "dataflow_specs": {"spec_id": _ID, "spec_text": _TEXT},
    "lineitem": {
        "l_orderkey": _ID,
        "l_partkey": _ID,
        "l_linenumber": pa.int32(),
        "l_quantity": _NUMBER,
        "l_extendedprice": _NUMBER,
        "l_tax": _NUMBER,
        "l_returnflag": _TEXT,
        "l_shipdate": pa.timestamp("us"),
    },
}


def utc(text):
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def policy(**changes):
    """Return the fields of a valid synthetic policy, with ``changes`` applied as overrides."""
    return {
        "policy_number": "7000000001",
        "plate_number": "QRS-204",
        "driver_age": 41,
        "vehicle_make": "Tovrek",
        "vehicle_year": 2017,
        "price": 315.5,
        "coverage_type": "MTPL",
        "variant": "Basic",
        "deductible": 200,
        "policy_start_date": "2024-05-01 00:00:00",
        "policy_end_date": "2025-05-01 00:00:00",
        **changes,
    }


def record(record_id, received_at="2024-04-20", file_id=1, **changes):
    """Build a row for the typed ``policy_records`` feed."""
    metadata = {
        "record_id": record_id,
        "file_id": file_id,
        "received_at": utc(received_at),
    }
    return {**metadata, **policy(**changes)}


def make_policy_frame(spark, policies):
    """Create a DataFrame of policies with a sequential ``id`` column starting at 0."""
    rows = [(row_id, *fields.values()) for row_id, fields in enumerate(policies)]
    return create_small_dataframe(spark, rows, f"id bigint, {TYPED_SCHEMA}")


def write_lines(path, rows):
    """Write one row per line (strings verbatim, others as JSON) and return the parent directory."""
    path.parent.mkdir(parents=True, exist_ok=True)
    texts = (row if isinstance(row, str) else json.dumps(row) for row in rows)
    path.write_text("".join(f"{text}\n" for text in texts), encoding="utf-8")
    return str(path.parent)


def read_json_folder(folder):
    """Read Spark's JSON output without using Spark and return the records sorted by ``id``."""
    files = Path(folder).rglob("part-*.json")
    records = [
        json.loads(line) for file in files for line in file.read_bytes().splitlines()
    ]
    return sorted(records, key=lambda row: row.get("id", -1))


def collect_dicts(df):
    """Collect the rows of a DataFrame as dicts."""
    return df.toArrow().to_pylist()


def lines(texts, num_files=1):
    """Build rows for a raw line table, assigning file IDs round-robin."""
    return [
        {"line_id": line_id, "file_id": line_id % num_files + 1, "line_text": text}
        for line_id, text in enumerate(texts)
    ]


def write_tables(folder, **rows_by_table):
    """Write every feed table to ``folder`` as Parquet; unspecified tables are written empty."""
    for name, columns in TABLE_COLUMNS.items():
        table = pa.Table.from_pylist(rows_by_table.get(name, []), pa.schema(columns))
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def run_sql(sql, data_dir):
    """Run a DuckDB query against the feed tables and return the result as an Arrow table."""
    with duckdb.connect() as connection:
        for name in TABLE_COLUMNS:
            connection.read_parquet(
                str(Path(data_dir) / f"{name}.parquet")
            ).create_view(name)
        return connection.sql(expand_sql_fragments(sql)).to_arrow_table()


def to_multiset(result):
    """Convert a DataFrame or Arrow table to a multiset of rows, treating NaNs as equal."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    return Counter(
        zip(*(map(_normalize_value, column.to_pylist()) for column in table.columns))
    )


def assert_same_rows(actual, expected):
    actual = to_multiset(actual)
    expected = to_multiset(expected)
    unexpected = list(actual - expected)
    missing = list(expected - actual)
    assert not (
        unexpected or missing
    ), f"unexpected: {unexpected[:3]}\nmissing: {missing[:3]}"


def get_query_plan(df, mode="formatted"):
    """Return the ``explain`` output without capturing stdout, which is shared across threads."""
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), mode)


@contextmanager
def counting_rows_read(spark):
    """Yield a function that counts the rows read from files or caches inside the ``with`` block."""
    with watching_stages(spark) as get_stages:
        yield lambda: sum(stage.inputRecords() for stage in get_stages())


@contextmanager
def watching_stages(spark):
    """Yield a function that lists metrics for stages run in the ``with`` block, oldest first."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex

    def get_stages():
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        tracker = sc.statusTracker()
        store = sc._jsc.sc().statusStore()
        jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
        return list(
            map(store.lastStageAttempt, sorted(s for job in jobs for s in job.stageIds))
        )

    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield get_stages
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)


def _normalize_value(value):
    if isinstance(value, float):
        # Round because the last digits of a floating-point sum depend on the order of addition.
        return "NaN" if math.isnan(value) else float(f"{value:.10g}")
    if isinstance(value, datetime):
        return value.timestamp()
    if isinstance(value, (list, tuple)):
        return tuple(map(_normalize_value, value))
    if isinstance(value, dict):
        return _normalize_value(list(value.items()))
    return value
