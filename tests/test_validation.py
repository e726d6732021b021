"""Tests for splitting records into accepted and rejected outputs, and the resulting query plans."""

import math
import re

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col, lit

from feedsieve import BUILT_IN, Validator, validations_for
from feedsieve.operators.summary import create_small_dataframe
from feedsieve.operators.validation import (
    ERRORS_COLUMN,
    union_outcomes,
    split_annotated,
)
from feedsieve.policies.checks.validation import EVENT_VALIDATOR
from feedsieve.policies.standard import FIELDS, STANDARD_VALIDATOR
from feedsieve.policies.tables import read_accepted_records, policy_records, read_table
from feedsieve.session import clone_session
from tests.support import (
    assert_same_rows,
    get_query_plan,
    policy,
    make_policy_frame,
    record,
    collect_dicts,
    write_tables,
)

VALIDATION_CASES = [
    ({}, ""),
    ({"policy_number": ""}, "policy_number.notEmpty"),
    ({"policy_number": None}, "policy_number.notNull,policy_number.notEmpty"),
    ({"plate_number": ""}, "plate_number.notEmpty,plate_number.validPlate"),
    ({"driver_age": 16}, "driver_age.minAge18"),
    ({"driver_age": 0}, "driver_age.positive,driver_age.minAge18"),
    (
        {"driver_age": None},
        "driver_age.notNull,driver_age.positive,driver_age.minAge18,driver_age.maxAge100",
    ),
    ({"vehicle_make": "4x4", "price": 0.0}, "vehicle_make.validMake,price.validPrice"),
    ({"vehicle_year": 1700}, "vehicle_year.validYear"),
    ({"coverage_type": "All"}, "coverage_type.validCoverage"),
    ({"deductible": 250}, "deductible.validDeductible"),
    ({"policy_start_date": "2026-01-01 00:00:00"}, "policy_start_date.startBeforeEnd"),
    ({"policy_start_date": "01-05-2026 00:00:00"}, "policy_start_date.validDateFormat"),
]


def validator(strict=False, **rules_by_field):
    return Validator(validations_for(rules_by_field), strict=strict)


def test_reports_failed_checks_in_order(spark):
    df = make_policy_frame(
        spark, [policy(**overrides) for overrides, _ in VALIDATION_CASES]
    )
    actual = (
        union_outcomes(*STANDARD_VALIDATOR.split(df))
        .orderBy("id")
        .select("error_keys")
        .collect()
    )
    assert [row.error_keys for row in actual] == [keys for _, keys in VALIDATION_CASES]


def test_error_map_supports_special_characters_in_field_names(spark):
    name = "net, in €: (a)"
    df = spark.range(1).select(lit(-1).alias(name))
    (row,) = collect_dicts(validator(**{name: ["notNull", "positive"]}).rejected(df))
    assert row[ERRORS_COLUMN] == [
        (f"{name}.positive", f"Field '{name}' failed rule 'positive'")
    ]


@pytest.mark.parametrize(
    ("table", "checks"),
    [("policy_records", STANDARD_VALIDATOR), ("policy_events", EVENT_VALIDATOR)],
)
def test_union_of_accepted_and_rejected_equals_input(
    spark, awkward_feeds, table, checks
):
    input_df = read_table(spark, awkward_feeds, table)
    accepted_df, rejected_df = checks.split(input_df)
    assert accepted_df.schema == input_df.schema
    assert rejected_df.dtypes == [
        *input_df.dtypes,
        (ERRORS_COLUMN, "map<string,string>"),
    ]
    assert_same_rows(accepted_df.union(rejected_df.drop(ERRORS_COLUMN)), input_df)
    for expected_df, single_pass_df in zip(
        (accepted_df, rejected_df), split_annotated(checks.annotate(input_df))
    ):
        assert_same_rows(single_pass_df, expected_df)


def test_revalidation_replaces_or_drops_previous_errors(spark):
    df = create_small_dataframe(spark, [(-1,), (None,)], "age bigint")
    previously_rejected_df = validator(age=["positive"]).rejected(df)
    accepted_df, rejected_df = validator(age=["notNull"]).split(previously_rejected_df)
    assert collect_dicts(accepted_df) == [{"age": -1}]
    assert list(rejected_df.first()[ERRORS_COLUMN]) == ["age.notNull"]


@pytest.mark.parametrize(
    ("strict", "accepted"), [(False, ["20", "n/a"]), (True, ["20"])]
)
def test_checks_evaluating_to_null_fail_only_in_strict_mode(spark, strict, accepted):
    df = create_small_dataframe(
        spark, [("20",), ("n/a",), ("3",), (None,)], "age string"
    )
    custom_rules = BUILT_IN.with_rules(adult=lambda field: field.number >= 18).rules
    for rule in ("minAge18", "adult"):
        result = Validator(
            validations_for({"age": [rule]}), rules=custom_rules, strict=strict
        ).split(df)
        assert [row.age for row in result.accepted.collect()] == accepted
        assert result.rejected.count() == 4 - len(accepted)
    assert "adult" not in BUILT_IN.rules


def test_preserves_error_order_with_many_checks(spark):
    names = [f"field{i}" for i in range(70)]
    df = spark.range(1).select(*(col("id").alias(name) for name in names))
    (row,) = collect_dicts(validator(**dict.fromkeys(names, ["positive"])).rejected(df))
    assert [key for key, _ in row[ERRORS_COLUMN]] == [
        f"{name}.positive" for name in names
    ]


@pytest.mark.parametrize(
    ("checks", "message"),
    [
        ({"age": ["grownUp"]}, "Unknown validation rule 'grownUp'.*minAge18"),
        ({"age": ["notNull", "notNull"]}, "'age.notNull' is listed more than once"),
        ({"a\x1fb": ["notNull"]}, "control character"),
    ],
)
def test_invalid_checks_raise_on_validator_construction(checks, message):
    with pytest.raises(ValueError, match=message):
        validator(**checks)


@pytest.mark.parametrize("field", ["colour", "vehicle.colour"])
def test_missing_field_raises_analysis_exception(spark, awkward_feeds, field):
    with pytest.raises(AnalysisException, match="colour"):
        validator(**{field: ["notNull"]}).split(
            read_table(spark, awkward_feeds, "policy_events")
        )


def test_parquet_predicate_pushdown_keeps_valid_nan(spark, tmp_path):
    records = [record(1, price=math.nan), record(2, price=0.5)]
    accepted_df = read_accepted_records(
        spark, write_tables(tmp_path, policy_records=records)
    )
    assert [row.record_id for row in accepted_df.collect()] == [1]


def test_checks_are_pushed_down_and_need_no_shuffle(spark, small_feeds):
    accepted_df, rejected_df = STANDARD_VALIDATOR.split(
        policy_records(spark, small_feeds)
    )
    pruned_plan = get_query_plan(accepted_df.select("record_id"))
    assert "GreaterThanOrEqual(driver_age,18)" in pruned_plan
    assert "received_at" not in pruned_plan
    assert not re.search("Exchange|Python", pruned_plan + get_query_plan(rejected_df))


@pytest.mark.parametrize("as_text", [False, True])
def test_generated_methods_fit_jit_size_limit(spark, small_feeds, tmp_path, as_text):
    session = clone_session(spark, {"spark.sql.codegen.hugeMethodLimit": "65535"})
    records_df = policy_records(session, small_feeds)
    if as_text:
        parquet_dir = str(tmp_path / "text")
        records_df.select(*(col(name).cast("string") for name in FIELDS)).write.parquet(
            parquet_dir
        )
        records_df = session.read.parquet(parquet_dir)
    for df in (
        *STANDARD_VALIDATOR.split(records_df),
        STANDARD_VALIDATOR.annotate(records_df),
    ):
        (max_method_size,) = re.findall(
            r"maxMethodCodeSize:(\d+)", get_query_plan(df, "codegen")
        )
        assert int(max_method_size) <= 8000
