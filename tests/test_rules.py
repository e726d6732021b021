"""Test each rule's edge cases under different ANSI mode and time parser settings."""

import math
from datetime import date, datetime
from decimal import Decimal

import pytest

from feedsieve import Validator, validations_for
from feedsieve.functions.rules import BUILT_IN_RULES, merge_rule_definitions
from feedsieve.operators.summary import create_small_dataframe
from feedsieve.session import clone_session
from tests.support import utc

RULE_DEFINITIONS = [
    {"name": "share", "min": 0, "max": 1.5},
    {"name": "atMostTen", "max": 10},
    {"name": "digits", "pattern": r"^[0-9]+\z"},
    {"name": "doors", "values": [3, 5]},
]
RULES = merge_rule_definitions(BUILT_IN_RULES, RULE_DEFINITIONS)

# Each case is (rule, column type, passing values, failing values, undecided values).
EDGE_CASES = [
    ("notNull", "string", ["", " "], [], []),
    ("notEmpty", "string", ["a", "\t", "\n", "\u00a0"], ["", "   "], []),
    ("notEmpty", "double", [0.0, math.nan], [], []),
    ("positive", "double", [0.001, math.nan, math.inf], [0.0, -0.0, -5.0], []),
    (
        "positive",
        "string",
        ["0.5", " +2 ", "1e-3"],
        ["0", "-.5"],
        ["", "1d", "NaN", "0x1p3"],
    ),
    ("minAge18", "bigint", [18, 2**63 - 1], [17, -1], []),
    (
        "minAge18",
        "string",
        ["18", "18.", "2e1"],
        ["17.9"],
        ["forty", "40 yrs", "２０", "\t20"],
    ),
    ("maxAge100", "double", [100.0, -3.0], [100.5, math.nan], []),
    ("validYear", "int", [1886, 2024], [1885, 9999], []),
    ("validPrice", "double", [1.0, 5e9, math.nan], [0.99, -math.inf], []),
    ("validPrice", "decimal(12,2)", [Decimal("1.00")], [Decimal("0.99")], []),
    ("validPrice", "string", ["1"], ["0.99"], ["12,50", "NULL"]),
    (
        "validPlate",
        "string",
        ["AB-123", "ABC-000", "AB-123\n"],
        ["A-123", "ABCD-123", "ab-123", "AB-123 ", "AB-123\n\n", "AB–123", "AB-１２３"],
        [],
    ),
    (
        "validMake",
        "string",
        ["Tov Rek", "Tov-Rek", "-", "\t", "Tovrek\u0085", "a" * 50_000],
        ["", " ", "Žarnik", "Tovrek3", "\u2028", "Tovrek\u2028\n", "a" * 50_000 + "!"],
        [],
    ),
    (
        "validCoverage",
        "string",
        ["MTPL", "Limited Casco", "Casco"],
        ["casco", "Casco "],
        [],
    ),
    (
        "validVariant",
        "string",
        ["Compact", "Basic", "Comfort", "Premium"],
        ["BASIC", ""],
        [],
    ),
    ("validDeductible", "double", [100.0, 200.0, 500.0], [200.5, math.nan], []),
    ("validDeductible", "string", ["100"], ["100.0", " 100", "none"], []),
    (
        "validDateFormat",
        "string",
        ["2024-02-29 23:59:59", "2024-03-10 02:30:00", "1582-10-10 00:00:00"],
        [
            *(
                "2023-02-29 00:00:00",
                "2024-01-01 24:00:00",
                "2024-01-01 00:00:60",
                "2024-01-01",
            ),
            *("2024-1-1 0:0:0", "2024-01-01T00:00:00", "2024-01-01 00:00:00.1", ""),
            *(" 2024-01-01 00:00:00", "2024-01-01 00:00:00\n", "31-12-2024 00:00:00"),
        ],
        [],
    ),
    ("validDateFormat", "date", [date(9999, 12, 31)], [], []),
    ("validDateFormat", "timestamp_ntz", [datetime(2024, 3, 10, 2, 30, 0, 5)], [], []),
    ("share", "string", ["0", "1.5"], ["-0.1", "2"], ["half"]),
    ("atMostTen", "double", [10.0, -math.inf], [10.1, math.nan], []),
    ("digits", "bigint", [7], [-7], []),
    ("doors", "double", [3.0], [4.0], []),
]


@pytest.fixture(
    scope="module", params=[("true", "EXCEPTION"), ("false", "LEGACY")], ids="-".join
)
def session(spark, request):
    config_keys = ("spark.sql.ansi.enabled", "spark.sql.legacy.timeParserPolicy")
    return clone_session(spark, dict(zip(config_keys, request.param)))


def evaluate_rule(df, rule):
    checks = Validator(validations_for({"value": [rule]}), rules=RULES).on(df)
    return [row[0] for row in df.select(checks.result(f"value.{rule}")).collect()]


@pytest.mark.parametrize("edge", EDGE_CASES, ids=lambda case: f"{case[0]}-{case[1]}")
def test_rule_edge_cases(session, edge):
    rule, data_type, passing, failing, undecided = edge
    expected = {"pass": passing, "fail": [*failing, None], "undecided": undecided}
    cases = [(value, result) for result, values in expected.items() for value in values]
    df = create_small_dataframe(session, cases, f"value {data_type}, expected string")
    assert evaluate_rule(df, rule) == [result for _, result in cases]


def test_every_built_in_rule_has_edge_cases():
    assert {case[0] for case in EDGE_CASES} | {"startBeforeEnd"} >= set(BUILT_IN_RULES)


def test_start_before_end_compares_timestamp_strings(session):
    cases = [
        ("2024-01-01 00:00:00", "2024-01-01 00:00:01", "pass"),
        # The start time falls in a DST gap in the session time zone.
        ("2024-03-10 02:30:00", "2024-03-10 03:10:00", "pass"),
        ("2024-01-01 00:00:00", "2024-01-01 00:00:00", "fail"),
        ("soon", None, "fail"),
        (None, "2024-01-01 00:00:00", "fail"),
        ("2024-01-01", "2025-01-01 00:00:00", "undecided"),
        ("2025-01-01 00:00:00", "2024-02-30 00:00:00", "undecided"),
    ]
    df = create_small_dataframe(
        session, cases, "value string, policy_end_date string, expected string"
    )
    assert evaluate_rule(df, "startBeforeEnd") == [case[2] for case in cases]


def test_start_before_end_treats_date_as_midnight_utc(session):
    end_date = date(2025, 1, 1)
    rows = [
        (utc("2024-12-31 23:59:59.999999"), end_date),
        (utc("2025-01-01"), end_date),
    ]
    df = create_small_dataframe(session, rows, "value timestamp, policy_end_date date")
    assert evaluate_rule(df, "startBeforeEnd") == ["pass", "fail"]
