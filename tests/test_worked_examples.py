"""Boundary tests for jobs, using small synthetic datasets and hand-calculated expected results."""

import math
from datetime import date

import pytest

from feedsieve.policies.curation.discards import discard_resolution
from feedsieve.policies.curation.upkeep import purge_expired_policies
from feedsieve.policies.curation.versions import policy_history, snapshot_changes
from feedsieve.policies.ingest.resends import load_current_deliveries
from feedsieve.policies.live.monitors import (
    stream_failure_bursts,
    stream_match_corrections,
)
from feedsieve.policies.reports.senders import sender_scorecard
from feedsieve.policies.reports.trends import category_drift, daily_reject_rate
from tests.support import record, collect_dicts, utc, write_tables

PARAMETRIZE_SLICE_ROWS = pytest.mark.parametrize("slice_rows", [1000, 1])


@pytest.fixture
def result_of(spark, tmp_path):
    def run_job(job, records, *args, **other_tables):
        feeds = write_tables(tmp_path, policy_records=records, **other_tables)
        return sorted(
            tuple(row.values()) for row in collect_dicts(job(spark, feeds, *args))
        )

    return run_job


def bad(*identity, **changes):
    return record(*identity, price=0.0, **changes)


def make_landed_record(file_id, landed_at, **columns):
    return {"file_id": file_id, "landed_at": utc(landed_at), **columns}


@PARAMETRIZE_SLICE_ROWS
def test_history_creates_version_for_every_change_including_reverts(
    result_of, slice_rows
):
    first, second, third = days = "2024-01-01", "2024-02-01", "2024-03-01"
    records = [
        record(5, first, price=math.nan),
        record(6, first, price=math.nan, driver_age=50),
        record(1, second, price=100.0),
        record(2, second, price=math.nan),
        bad(3, second),
        record(4, third, price=math.nan),
    ]
    first, second, _ = map(utc, days)
    assert [row[1:] for row in result_of(policy_history, records, slice_rows)] == [
        (1, 5, first, second, 2),
        (2, 1, second, second, 1),
        (3, 2, second, None, 2),
    ]


@PARAMETRIZE_SLICE_ROWS
def test_discard_is_resolved_only_by_strictly_later_record(result_of, slice_rows):
    records = [
        bad(1, "2024-01-01 00:00:00"),
        record(2, "2024-01-01 00:00:00"),
        bad(3, "2024-01-01 00:00:30.5"),
        record(5, "2024-01-01 00:01:00"),
        record(4, "2024-01-01 00:01:00"),
        bad(6, "2024-01-01 00:01:00"),
        bad(7, "2023-01-01", policy_number="  "),
    ]
    assert result_of(discard_resolution, records, slice_rows) == [
        (1, "resolved", 4, 60),
        (3, "resolved", 4, 29),
        (6, "open", None, None),
        (7, "untraceable", None, None),
    ]


def test_snapshots_filter_by_landing_time_and_compare_latest_received_records(
    result_of,
):
    deliveries = [
        make_landed_record(1, "2024-12-31 23:59:59"),
        make_landed_record(2, "2025-01-01"),
    ]
    records = [
        record(1, "2024-05-01", 1, policy_number="changed"),
        record(
            2,
            "2024-06-01",
            2,
            policy_number="changed",
            variant="Premium",
            driver_age=42,
        ),
        record(3, "2024-05-01", 1, policy_number="same", price=math.nan),
        record(4, "2024-06-01", 2, policy_number="same", price=math.nan),
        record(5, "2024-06-01", 1, policy_number="late"),
        record(6, "2024-05-01", 2, policy_number="late", variant="Premium"),
        record(7, "2024-05-01", 9, policy_number="unlogged"),
    ]
    assert result_of(snapshot_changes, records, deliveries=deliveries) == [
        ("changed", "changed", 1, 2, "driver_age,variant"),
        ("unlogged", "added", None, 7, ""),
    ]


def test_reject_rate_of_exactly_twice_baseline_does_not_alert(result_of):
    outcomes_by_day = {
        "2024-01-01": "x..",
        "2024-01-29": "xx.",
        "2024-02-27": "x..",
        "2024-02-28": "xxx.",
    }
    events = [
        (day, outcome)
        for day, outcomes in outcomes_by_day.items()
        for outcome in outcomes
    ]
    records = [
        (bad if outcome == "x" else record)(n, day)
        for n, (day, outcome) in enumerate(events)
    ]
    assert result_of(daily_reject_rate, records) == [
        (date(2024, 1, 1), 3, 1, 1 / 3, None, False),
        (date(2024, 1, 29), 3, 2, 2 / 3, 1 / 3, False),
        (date(2024, 2, 27), 3, 1, 1 / 3, None, False),
        (date(2024, 2, 28), 4, 3, 3 / 4, 1 / 3, True),
    ]


def test_record_is_late_only_after_168_hours(result_of):
    # Daylight saving time starts during this week in the session time zone.
    deliveries = [
        make_landed_record(1, "2024-03-15", sender="north"),
        make_landed_record(2, "2024-03-01", sender="north"),
    ]
    records = [
        record(1, "2024-03-08 00:00:00", 1, variant="Gold"),
        bad(2, "2024-03-07 23:59:59", 1),
        record(3, "2024-03-01", 2),
    ]
    assert result_of(sender_scorecard, records, deliveries=deliveries) == [
        ("north", "2024-03", 2, 3, 2, 1, "price.validPrice")
    ]


def test_category_drift_applies_add_one_smoothing(result_of):
    records = [
        record(1, "2024-12-31 23:59:59"),
        record(2, "2025-01-01", coverage_type="Casco"),
    ]
    # MTPL's share falls from 2/4 to 1/4 and Casco's does the reverse; each contributes ln(2) / 4.
    assert result_of(category_drift, [*records, bad(3, "2025-02-01")]) == [
        ("2025-01", "coverage_type", 1, pytest.approx(math.log(2) / 2)),
        ("2025-01", "deductible", 1, 0),
        ("2025-01", "variant", 1, 0),
    ]


def test_gap_of_exactly_72_hours_extends_failure_burst(result_of):
    times = [
        "2024-01-01",
        "2024-01-07",
        "2024-01-04",
        *["2024-01-10 00:00:01"] * 2,
        "2024-02-01",
    ]
    records = [*(bad(n, time) for n, time in enumerate(times)), record(9, "2024-01-02")]
    assert [row[1:] for row in result_of(stream_failure_bursts, records)] == [
        (utc(times[0]), utc(times[1]), 3),
        (utc(times[3]), utc(times[3]), 2),
    ]


def test_corrections_match_within_336_hours(result_of):
    correction_events = [
        (1, "2024-03-01 00:00:00"),
        (1, "2024-03-15 00:00:00"),
        (2, "2024-03-15 00:00:00.000001"),
        (2, "2024-02-29 23:59:59"),
        (3, "2024-03-02"),
        (None, "2024-03-02"),
    ]
    corrections = [
        {
            "correction_id": n,
            "record_id": record_id,
            "field_name": "price",
            "corrected_at": utc(time),
        }
        for n, (record_id, time) in enumerate(correction_events)
    ]
    records = [record(3, "2024-03-01"), bad(2, "2024-03-01"), bad(1, "2024-03-01")]
    assert result_of(
        stream_match_corrections, records, policy_corrections=corrections * 2
    ) == [
        (1, 0, "price", 0),
        (1, 1, "price", 336 * 3600),
        (2, None, None, None),
    ]


def test_publishes_only_current_file_in_branching_replacement_chain(
    spark, result_of, tmp_path
):
    # Files 2 and 3 replace unlogged file 1, 4 and 5 form a cycle, and empty file 7 replaces 6.
    replacements = {2: (1, 9), 3: (1, 5), 4: (5, 1), 5: (4, 2), 6: (None, 1), 7: (6, 1)}
    deliveries = [
        make_landed_record(n, f"2024-01-0{day}", replaces_file_id=old_id)
        for n, (old_id, day) in replacements.items()
    ]
    file_ids = [1, 1, 2, 2, 3, 4, 6, 8]
    prices = [math.nan, 200.0, math.nan, None, None, 200.0, 200.0, 200.0]
    records = [
        record(n, file_id=file_id, price=prices[n])
        for n, file_id in enumerate(file_ids)
    ]
    actual = result_of(
        load_current_deliveries, records, str(tmp_path / "out"), deliveries=deliveries
    )
    assert [row[3:] for row in actual] == [
        (2, "resent"),
        (2, "withdrawn"),
        (2, "published"),
        (2, "discarded"),
        (2, "resent"),
        (None, "held"),
        (7, "withdrawn"),
        (8, "published"),
    ]
    published_df = spark.read.parquet(str(tmp_path / "out" / "status=published"))
    assert sorted(row.record_id for row in published_df.collect()) == [2, 7]


def test_purge_retains_policy_with_any_unexpired_accepted_or_rejected_record(result_of):
    def make_record(
        record_id,
        policy_number,
        end_date="2025-01-01 00:00:00",
        received_at="2024-12-31",
        **changes,
    ):
        return record(
            record_id,
            received_at,
            policy_number=policy_number,
            policy_end_date=end_date,
            **changes,
        )

    records = [
        make_record(1, "over"),
        make_record(2, "over", "2026-01-01"),
        make_record(3, "kept"),
        make_record(4, "kept", "2025-01-01 00:00:01", price=0.0),
        make_record(5, " "),
        make_record(6, " ", received_at="2025-01-01"),
    ]
    assert [row[0] for row in result_of(purge_expired_policies, records)] == [3, 4, 6]
