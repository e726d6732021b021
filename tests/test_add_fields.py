"""Tests for computed fields and audit timestamps."""

from datetime import date, datetime
from zoneinfo import ZoneInfo

import pytest
from pyspark.sql.functions import col

from feedsieve import Clock, add_fields
from feedsieve.policies.checks.extensions import add_audit_fields
from tests.support import assert_same_rows, collect_dicts, run_sql, utc

AUDIT_FIELDS = [
    {"name": "at", "function": "current_timestamp"},
    {"name": "on", "function": "current_date"},
]


@pytest.mark.parametrize(
    ("zone", "shown"),
    [
        (None, "2024-03-09 20:30:00"),
        ("UTC", "2024-03-10 01:30:00"),
        # This local time does not exist in the session time zone (DST gap).
        ("Europe/Belgrade", "2024-03-10 02:30:00"),
    ],
)
def test_audit_timestamps_use_clock_time_zone(spark, zone, shown):
    audit_df = add_fields(
        spark.range(1), AUDIT_FIELDS, clock=Clock(utc("2024-03-10 01:30:00.9"), zone)
    )
    assert collect_dicts(audit_df) == [
        {"id": 0, "at": shown, "on": date.fromisoformat(shown[:10])}
    ]


def test_fields_can_reference_earlier_fields_and_replace_columns_in_place(spark):
    functions = {
        "next": lambda _clock: col("id") + 1,
        "twice": lambda _clock: col("next") * 2,
    }
    fields = [{"name": "next", "function": "next"}, {"name": "ID", "function": "twice"}]
    result_df = add_fields(spark.range(2, 3), fields, functions=functions)
    assert (result_df.columns, tuple(result_df.first())) == (["ID", "next"], (6, 3))


def test_empty_field_list_returns_input_unchanged(spark):
    df = spark.range(1)
    assert add_fields(df, []) is df


def test_unknown_function_error_lists_available_functions(spark):
    with pytest.raises(ValueError, match="'now'.*current_date, current_timestamp"):
        add_fields(spark.range(1), [{"name": "at", "function": "now"}])


def test_audit_fields_share_single_run_timestamp(spark, awkward_feeds):
    def now():
        return datetime.now(ZoneInfo("Europe/Belgrade")).strftime("%Y-%m-%d %H:%M:%S")

    before = now()
    audit_df = add_audit_fields(spark, awkward_feeds)
    after = now()
    (audit_row,) = audit_df.drop("record_id", "policy_number").distinct().collect()
    assert before <= audit_row.ingestion_dt <= after
    assert (
        audit_row.load_date
        == audit_row.received_at
        == date.fromisoformat(audit_row.ingestion_dt[:10])
    )
    assert audit_row.column_count == 16
    expected = run_sql(
        "SELECT record_id, policy_number FROM policy_records", awkward_feeds
    )
    assert_same_rows(audit_df.select("record_id", "policy_number"), expected)
