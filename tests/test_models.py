"""Trained models and inferred rules generalize to held-out records."""

import itertools
import json
import math
import random
import re
from statistics import mean, median

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from feedsieve import run_spec
from feedsieve.functions.rules import COVERAGE_TYPES, VARIANTS
from feedsieve.operators.regression import fit_additive
from feedsieve.policies.models.discovery import learn_unusual_records, suggest_rules
from feedsieve.policies.models.pricing import (
    learn_expected_price,
    learn_missing_coverage,
)
from tests.support import assert_same_rows, record, run_sql, write_tables

PRICED_RECORDS_SQL = "(${checked_records}) WHERE isfinite(price)"
TRAINING_FILTER = (
    "outcome = 'ok' AND received_at < TIMESTAMPTZ '2025-07-01 00:00:00+00'"
)
COVERAGE_FACTORS = dict(zip(COVERAGE_TYPES, (1, 2, 4)))


def aggregate_training_records(aggregate, data_dir):
    return run_sql(
        f"SELECT {aggregate} FROM {PRICED_RECORDS_SQL} AND {TRAINING_FILTER}", data_dir
    )[0][0].as_py()


def make_priced_records(count=900):
    """Generate synthetic records priced by a known formula; young drivers only get MTPL coverage."""
    rng = random.Random(5)

    def make_record(record_id):
        age = rng.choice([19, 35, 45])
        coverage = "MTPL" if age < 20 else rng.choice(COVERAGE_TYPES)
        price = (
            (150 if age < 20 else 100)
            * COVERAGE_FACTORS[coverage]
            * rng.uniform(0.95, 1.05)
        )
        in_cents = record_id % 50 == 0
        fields = {
            "driver_age": age,
            "coverage_type": coverage,
            "variant": rng.choice(VARIANTS),
        }
        return record(record_id, price=price * (100 if in_cents else 1), **fields)

    return [make_record(record_id) for record_id in range(count)]


def test_least_squares_recovers_known_effects(spark):
    df = spark.range(3000).selectExpr("string(id % 3) AS kind", "id % 7 AS size")
    target = 2 + col("kind").cast("int") * 1.5 - col("size") * 0.25
    model = fit_additive(df, target, {"kind": col("kind")}, {"size": col("size")})
    assert df.agg(F.max(F.abs(model.predict() - target))).first()[0] < 0.01


def test_price_model_halves_median_baseline_error(spark, medium_feeds):
    rows = learn_expected_price(spark, medium_feeds).collect()
    median_price = aggregate_training_records("median(price)", medium_feeds)
    error = median(abs(row.expected_price - row.price) / row.price for row in rows)
    assert (
        error <= median(abs(median_price - row.price) / row.price for row in rows) / 2
    )
    assert sorted(learn_expected_price(spark, medium_feeds).collect()) == sorted(rows)


def test_price_in_cents_is_flagged_without_affecting_its_prediction(spark, tmp_path):
    holdout_records = [
        record(record_id, "2025-07-01", coverage_type="Casco", price=price)
        for record_id, price in ((-1, 410.0), (-2, 41_000.0), (-3, 4.1))
    ]
    feeds = write_tables(
        tmp_path, policy_records=make_priced_records() + holdout_records
    )
    rows = learn_expected_price(spark, feeds).collect()
    assert {row.record_id: row.suspicious for row in rows} == {
        -1: False,
        -2: True,
        -3: True,
    }
    (predicted_price,) = {row.expected_price for row in rows}
    assert predicted_price == pytest.approx(400, rel=0.03)


def test_price_model_fits_each_make_at_high_cardinality(unbroadcast, tmp_path):
    names = (
        "".join(letters) * 30 for letters in itertools.product("abcdefg", repeat=3)
    )
    prices = {name: 100 * 1.01**index for index, name in zip(range(300), names)}
    days = ["2024-05-01"] * 3 + ["2025-08-01"] * 2
    records = [
        record(record_id, day, vehicle_make=make, price=prices[make])
        for record_id, (make, day) in enumerate(itertools.product(prices, days))
    ]
    feeds = write_tables(tmp_path, policy_records=records)
    rows = learn_expected_price(unbroadcast, feeds).collect()
    assert len(rows) == 600
    assert [row.expected_price for row in rows] == pytest.approx(
        [r.price for r in rows], rel=0.01
    )


def test_coverage_model_beats_majority_class_baseline(spark, medium_feeds):
    rows = (
        learn_missing_coverage(spark, medium_feeds)
        .filter("row_kind = 'holdout'")
        .collect()
    )
    majority_class = aggregate_training_records("mode(coverage_type)", medium_feeds)
    baseline_accuracy = mean(row.coverage_type == majority_class for row in rows)
    assert (
        mean(row.coverage_type == row.proposed for row in rows)
        >= baseline_accuracy + 0.2
    )


def test_coverage_prediction_ignores_existing_label(spark, tmp_path):
    labels = ["MTPL", "Casco", "Kasko", None]
    scoring_records = [
        record(-index, "2025-08-01", coverage_type=coverage, price=400.0)
        for index, coverage in enumerate(labels, 1)
    ]
    feeds = write_tables(
        tmp_path, policy_records=make_priced_records() + scoring_records
    )
    rows = learn_missing_coverage(spark, feeds).collect()
    expected_kinds = dict(zip(labels, ["holdout", "holdout", "discard", "discard"]))
    assert {row.coverage_type: row.row_kind for row in rows} == expected_kinds
    ((prediction, confidence),) = {(row.proposed, row.confidence) for row in rows}
    assert prediction == "Casco" and 0.9 < confidence <= 1


def test_all_eligible_edge_case_records_get_valid_predictions(spark, awkward_feeds):
    non_training_sql = (
        f"SELECT record_id FROM {PRICED_RECORDS_SQL} AND NOT ({TRAINING_FILTER})"
    )
    prices_df = learn_expected_price(spark, awkward_feeds)
    valid_df = prices_df.filter(
        (col("expected_price") > 0) & (col("expected_price") < math.inf)
    )
    accepted_ids = run_sql(f"{non_training_sql} AND outcome = 'ok'", awkward_feeds)
    assert_same_rows(valid_df.select("record_id"), accepted_ids)

    coverage_df = learn_missing_coverage(spark, awkward_feeds).filter(
        "confidence BETWEEN 0 AND 1"
    )
    only_coverage_errors = r"regexp_full_match(error_keys, '(coverage_type\.\w+,?)*')"
    eligible_ids = run_sql(
        f"{non_training_sql} AND {only_coverage_errors}", awkward_feeds
    )
    assert_same_rows(coverage_df.select("record_id"), eligible_ids)


@pytest.mark.parametrize(
    "job",
    [
        learn_expected_price,
        learn_missing_coverage,
        learn_unusual_records,
        suggest_rules,
    ],
)
def test_empty_input_returns_empty_result(spark, empty_feeds, job):
    assert job(spark, empty_feeds).isEmpty()


def test_rare_value_and_rare_combination_rank_as_top_anomalies(spark, tmp_path):
    anomalies = [
        record(-1, driver_age=19, coverage_type="Casco"),
        record(-2, vehicle_year=1901),
    ]
    feeds = write_tables(tmp_path, policy_records=make_priced_records() + anomalies)
    rows = sorted(
        learn_unusual_records(spark, feeds).collect(), key=lambda row: row.place
    )
    reasons = {row.record_id: row.reason for row in rows[:2]}
    assert re.fullmatch("coverage_type Casco with driver_age under 21", reasons[-1])
    assert reasons[-2].startswith("vehicle_age 80+")
    for row in rows:
        assert row.place == 1 + sum(other.surprise > row.surprise for other in rows)


def test_all_accepted_edge_case_records_are_ranked(spark, awkward_feeds):
    accepted_sql = "SELECT record_id FROM (${checked_records}) WHERE outcome = 'ok'"
    ranked_df = learn_unusual_records(spark, awkward_feeds).dropna()
    assert_same_rows(
        ranked_df.select("record_id"), run_sql(accepted_sql, awkward_feeds)
    )


def test_suggested_spec_runs_and_approximates_handwritten_rules(
    spark, medium_feeds, small_feeds, tmp_path
):
    rows = suggest_rules(spark, medium_feeds, str(tmp_path)).collect()
    suggested_rules = {
        (row.field_name, row.kind): json.loads(row.parameters) for row in rows
    }
    assert suggested_rules["variant", "allowed"] == {"values": sorted(VARIANTS)}
    assert suggested_rules["policy_start_date", "order"] == {
        "before": "policy_end_date"
    }
    make_regex = re.compile(
        suggested_rules["vehicle_make", "pattern"]["pattern"].removesuffix(r"\z")
    )
    assert make_regex.fullmatch("Un-Heard Of") and not make_regex.fullmatch("4x4")
    assert {("plate_number", "pattern"), ("driver_age", "bounds")} <= set(
        suggested_rules
    )
    assert {("policy_end_date", "time"), ("price", "required")} <= set(suggested_rules)

    # Evaluate the suggested spec on a different feed from the one it was inferred from.
    spec = json.loads((tmp_path / "spec.json").read_text())
    (flow,) = spec["dataflows"]
    flow["sources"][0]["path"] = f"{small_feeds}/policy_records.parquet"
    flow["sinks"] = [
        {"name": "kept", "input": "checked_ok", "paths": [str(tmp_path / "kept")]}
    ]
    run_spec(spark, spec)
    accepted_ids = {
        row.record_id for row in spark.read.json(str(tmp_path / "kept")).collect()
    }
    outcomes = run_sql(
        "SELECT record_id, outcome FROM (${checked_records})", small_feeds
    ).to_pylist()
    assert (
        mean(
            row["record_id"] in accepted_ids
            for row in outcomes
            if row["outcome"] == "ok"
        )
        > 0.9
    )
    assert (
        mean(
            row["record_id"] in accepted_ids
            for row in outcomes
            if row["outcome"] == "ko"
        )
        < 0.25
    )


def test_suggest_rules_handles_edge_case_values(spark, awkward_feeds):
    rows = suggest_rules(spark, awkward_feeds).collect()
    assert rows and all(row.pass_share > 0.8 for row in rows)
