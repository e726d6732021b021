"""Tests for the JSON and CSV readers. All input, including malformed lines, is synthetic."""

import json
import random
from collections import Counter

import pytest
from pyspark.errors import AnalysisException, SparkRuntimeException

from feedsieve import Validator, open_dataflow, validations_for
from feedsieve.functions.json_text import normalize_json_values
from feedsieve.operators.json_census import count_members
from feedsieve.operators.summary import create_small_dataframe
from feedsieve.operators.validation import ERRORS_COLUMN
from feedsieve.plans import compose
from tests.support import (
    to_multiset,
    counting_rows_read,
    get_query_plan,
    collect_dicts,
    write_lines,
)

MALFORMED_JSON_LINES = [
    '{"a": 1',
    "[]",
    '[{"a": 1}, {"b": 2}]',
    '{"a": 1}{"b": 2}',
    "null",
    "{'a': 1}",
]


@pytest.fixture
def read(spark, tmp_path):
    def read_lines(file_format, lines, **settings):
        input_dir = write_lines(tmp_path / "in" / "file", lines)
        source = compose.source("feed", input_dir, file_format, **settings)
        return open_dataflow(spark, compose.dataflow("reading", [source])).frames[
            "feed"
        ]

    return read_lines


def test_schema_inference_sorts_columns_and_widens_mixed_types_to_string(read):
    df = read("JSON", [{"b": 1.5, "a": 1}, {"a": "one"}, "", "busy"])
    assert df.dtypes == [
        ("_corrupt_record", "string"),
        ("a", "string"),
        ("b", "double"),
    ]
    assert set(to_multiset(df)) == {
        (None, "1", 1.5),
        (None, "one", None),
        ("busy", None, None),
    }


@pytest.mark.parametrize(
    "settings",
    [
        {},
        {"options": {"mode": "PERMISSIVE"}},
        {"schema": "_corrupt_record string, a bigint"},
    ],
)
def test_returns_one_row_per_non_blank_line(read, settings):
    df = read("JSON", [{"a": 1}, "  ", *MALFORMED_JSON_LINES], **settings)
    assert df.columns == ["_corrupt_record", "a"]
    assert to_multiset(df) == Counter(
        [(None, 1), *((line, None) for line in MALFORMED_JSON_LINES)]
    )


def test_malformed_line_is_not_partially_parsed(read):
    malformed_line = '{"a": 2, "b": "\\q}"}'
    df = read("JSON", [{"a": 1, "b": "x"}, malformed_line])
    assert set(to_multiset(df)) == {(None, 1, "x"), (malformed_line, None, None)}


def test_duplicate_json_key_uses_last_value(read):
    df = read("JSON", ['{"a": 1, "a": 2, "b": {"c": "x", "c": "y"}}', {"a": 3}])
    assert collect_dicts(df.orderBy("a")) == [
        {"a": 2, "b": {"c": "y"}},
        {"a": 3, "b": None},
    ]


def test_preserves_empty_strings_and_objects(read):
    df = read("JSON", [{"age": "", "meta": {}, "note": '"" {}'}, {"age": 30}, {}])
    assert set(to_multiset(df)) == {
        ("", (), '"" {}'),
        ("30", None, None),
        (None, None, None),
    }


def test_json_keys_are_case_sensitive(read):
    validator = Validator(validations_for({"price": ["notNull"]}))
    df = read("JSON", [{"Price": 300}], expectedFields="price double")
    assert collect_dicts(validator.rejected(df).drop(ERRORS_COLUMN)) == [
        {"Price": 300, "price": None}
    ]
    with pytest.raises(AnalysisException, match="price"):
        validator.accepted(read("JSON", [{"Price": 300}]))


def test_corrupt_record_column_is_renamed_on_collision(read):
    df = read("JSON", [{"_corrupt_record": 1, "value": 2}, "busy"])
    assert df.columns == ["_corrupt_record", "_corrupt_record_", "value"]
    assert set(to_multiset(df)) == {(1, None, 2), (None, "busy", None)}


@pytest.mark.parametrize(
    "settings", [{}, {"schema": "a string, b double", "strict": True}]
)
def test_string_column_preserves_number_formatting(read, settings):
    numbers = [
        "12E3",
        "1.50",
        "1000000379.10",
        "-0",
        "0.0001",
        "1e999",
        "7.5",
        "[1.0,2.50]",
    ]
    df = read(
        "JSON",
        [{"a": "1.5"}, *(f'{{"b": 1.10, "a": {n}}}' for n in numbers)],
        **settings,
    )
    assert to_multiset(df.select("a", "b")) == Counter(
        [("1.5", None), *((n, 1.1) for n in numbers)]
    )


def test_reader_options_apply_to_valid_and_malformed_lines(read):
    lines = [{"a": 1}, "{'a': 2}", "[]"]
    options = {
        "mode": "DROPMALFORMED",
        "allowSingleQuotes": True,
        "primitivesAsString": True,
    }
    assert collect_dicts(read("JSON", lines, options=options).select("a")) == [
        {"a": "1"},
        {"a": "2"},
    ]
    with pytest.raises(SparkRuntimeException, match="Malformed JSON line"):
        read("JSON", lines, options={"mode": "FAILFAST"}).collect()


def test_json_supports_custom_encoding_and_partition_discovery(spark, tmp_path):
    (tmp_path / "day=7").mkdir()
    (tmp_path / "day=7" / "file").write_bytes('{"a": "Žarnik"}\n'.encode("cp1250"))
    source = compose.source(
        "feed", str(tmp_path), "JSON", options={"encoding": "windows-1250"}
    )
    df = open_dataflow(spark, compose.dataflow("reading", [source])).frames["feed"]
    assert collect_dicts(df) == [{"a": "Žarnik", "day": 7}]


def test_inferred_json_scans_twice_and_parses_once_for_all_filters(spark, read):
    with counting_rows_read(spark) as rows_read:
        df = read("JSON", [{"a": 1, "b": 2}, *MALFORMED_JSON_LINES]).filter(
            "a > 0 AND b > 0"
        )
        assert len(df.collect()) == 1
    assert rows_read() == 2 * (1 + len(MALFORMED_JSON_LINES))
    assert get_query_plan(df, "simple").count("from_json(StructField") == 1


def test_strict_schema_reports_parse_status_per_line(read):
    lines = [
        '{"a": 1, "b": [1], "A": "x"}',
        '{"a": "1", "b": "kept"}',
        *MALFORMED_JSON_LINES,
    ]
    df = read("JSON", lines, schema="a bigint, b string", strict=True)
    expected = [(1, "[1]", "clean", None), (None, "kept", "mistyped", lines[1])]
    expected += [(None, None, "malformed", line) for line in MALFORMED_JSON_LINES]
    assert to_multiset(df) == Counter(expected)


@pytest.mark.parametrize("texts", [[], [{"other": 1}], ["busy"]])
def test_missing_expected_fields_are_added_as_null_columns(read, texts):
    df = read("JSON", texts, expectedFields="age bigint")
    assert collect_dicts(df.select("age")) == [{"age": None}] * len(texts)


def test_csv_header_is_used_regardless_of_options(read):
    df = read("CSV", ["a|b", " 1 |"], options={"sep": "|", "HEADER": False})
    assert collect_dicts(df) == [{"a": " 1 ", "b": None}]


@pytest.mark.parametrize(
    ("separator", "kept"), [(";", ("\t", None)), ("\t", (None, None))]
)
def test_tab_only_csv_line_is_read_as_record(read, separator, kept):
    lines = [f"a{separator}b", "\t", "  ", "", f"1{separator}2"]
    assert to_multiset(read("CSV", lines, options={"sep": separator})) == Counter(
        [kept, ("1", "2")]
    )


def test_strict_csv_drops_malformed_rows_despite_column_pruning(read):
    lines = ["a,b", "good,+1", "empty,", "short", "long,1,2", "unit,5d", "padded, 1"]
    df = read("CSV", lines, schema="a string, b bigint", strict=True)
    assert collect_dicts(df.select("a")) == [{"a": "good"}, {"a": "empty"}]


def test_lines_differing_only_in_values_normalize_identically(spark):
    records = [
        {"a": "x" * n + '"é', "b": 7**n, "c": [{"d": n + 0.25}, None]} for n in range(9)
    ]
    df = create_small_dataframe(
        spark, [(json.dumps(record),) for record in records], "line string"
    )
    assert df.select(normalize_json_values(df.line)).distinct().count() == 1


def make_corrupt_lines():
    rng = random.Random(3)
    keys = ['"a"', '"A"', '"k1"', '": 12"', '"q\\"7"', '"\\u00e9"', '""']
    values = [
        *keys,
        "0",
        "-7",
        "007",
        "1.",
        "2.50",
        "1e3",
        "9" * 18,
        "9" * 19,
        "9" * 45,
        "true",
    ]
    values += [
        "null",
        '"null"',
        '"\\x"',
        '"\t"',
        '"}"',
        '[1, "x"]',
        '{"a": {"b": 2}}',
        '"a\\\\"',
    ]
    values += ['{"b": 1, "b": 2}']

    def make_line():
        members = (f"{rng.choice(keys)} : {rng.choice(values)}" for _ in range(3))
        line = "{" + ",".join(members) + "}"
        index = rng.randrange(len(line))
        return rng.choice([line, line, line[:index], line[:index] + line[index + 1 :]])

    return [make_line() for _ in range(4000)]


def test_reader_matches_stdlib_json_on_corrupt_lines(read):
    def normalize_record(record):
        non_null = {k: v for k, v in record.items() if v is not None}
        string_items = (
            (k, v if isinstance(v, str) else json.dumps(v)) for k, v in non_null.items()
        )
        return frozenset(
            (k, "nested" if v.startswith(("[", "{")) else v) for k, v in string_items
        )

    def parse_with_stdlib(line):
        try:
            return normalize_record(json.loads(line, parse_float=str, parse_int=str))
        except (ValueError, AttributeError):
            return line

    lines = make_corrupt_lines()
    actual = Counter(
        row["_corrupt_record"] or normalize_record(row)
        for row in collect_dicts(read("JSON", lines))
    )
    assert actual == Counter(parse_with_stdlib(line) for line in lines if line)


def test_count_members_matches_stdlib_json_on_corrupt_lines(spark):
    lines = make_corrupt_lines()
    counts_df = count_members(
        create_small_dataframe(spark, [(line,) for line in lines], "line string"),
        "line",
    )
    expected = Counter(
        entry for line in lines if line for entry in describe_json_members(line)
    )
    assert {tuple(row)[:3]: row.lines for row in counts_df.collect()} == expected


def describe_json_members(line):
    type_names = {str: "string", int: "integer", float: "decimal", bool: "boolean"}
    type_names |= {list: "array", dict: "object", type(None): "null"}
    try:
        members = json.loads(line).items()
    except (ValueError, AttributeError):
        return [(None, "malformed", False)]
    return [
        (key, type_names[type(v)], type(v) is int and abs(v) < 2**63)
        for key, v in members
    ]
