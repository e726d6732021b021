"""Tests for spec loading and error reporting for invalid specs."""

import json

import pytest

from feedsieve import SpecError, load_spec
from feedsieve.plans.spec import parse_spec, resolve_under_root
from feedsieve.policies.ingest.specs import validate_stored_specs
from tests.support import write_tables


def make_flow(source=None, step=None, params=None, sink=None, **overrides):
    """Build a valid dataflow and apply the given overrides to its components."""
    base_params = {
        "input": "feed",
        "validations": [{"field": "age", "validations": ["notNull"]}],
    }
    base_step = {
        "name": "checked",
        "type": "validate_fields",
        "params": base_params | (params or {}),
    }
    return {
        "name": "ages",
        "sources": [{"name": "feed", "path": "in"} | (source or {})],
        "transformations": [base_step | (step or {})],
        "sinks": [
            {"name": "good", "input": "checked_ok", "paths": ["out"]} | (sink or {})
        ],
        **overrides,
    }


def text(*flows):
    return json.dumps({"dataflows": flows})


def extended(*flows):
    return json.dumps({"feedsieveExtensions": True, "dataflows": flows})


def make_validation_params(*rules):
    return {"validations": [{"field": "age", "validations": [rule]} for rule in rules]}


def make_rule_definitions(**definition):
    return {"ruleDefinitions": [{"name": "young", **definition}]}


UNKNOWN_FUNCTION = {"addFields": [{"name": "at", "function": "now"}]}

# Each case is (spec JSON, expected error codes or "ok", expected error message pattern).
CASES = [
    (text(make_flow()), "ok", None),
    (
        text(
            make_flow(name="", owner="anyone", source={"format": None, "options": None})
        ),
        "ok",
        None,
    ),
    (
        text(make_flow(source={"format": "csv"}, sink={"saveMode": "errorIfExists"})),
        "ok",
        None,
    ),
    (
        extended(
            make_flow(
                params=make_rule_definitions(max=25) | make_validation_params("young")
            )
        ),
        "ok",
        None,
    ),
    (
        text(
            make_flow(
                params=make_rule_definitions(max=25) | make_validation_params("young")
            )
        ),
        "unknown_rule",
        "young",
    ),
    (
        text(make_flow(sink={"partitionBy": "month", "numFiles": 0}, parallelSinks=1)),
        "ok",
        None,
    ),
    (text(make_flow(source={"schema": {"age": "int"}, "cache": "yes"})), "ok", None),
    (
        text(
            make_flow(
                source={"format": "CSV", "strict": True}, params=make_rule_definitions()
            )
        ),
        "ok",
        None,
    ),
    (text({"name": "nothing to do"}), "ok", None),
    ('{"dataflows": [', "bad_json", "JSON"),
    ("[]", "bad_json", "JSON"),
    ('{"dataflows": NaN}', "bad_json", "JSON"),
    ("{}", "no_dataflows", "dataflows"),
    (text(), "no_dataflows", "dataflows"),
    ('{"dataflows": {}}', "bad_shape", "dataflows"),
    (text(make_flow(sink={"paths": "out"})), "bad_shape", "paths"),
    (extended(make_flow(sink={"numFiles": 0})), "bad_shape", "numFiles"),
    (text(make_flow(params={"validations": ["notNull"]})), "bad_shape", "validations"),
    (text(make_flow(source={"path": None})), "missing_key", "'path'"),
    (
        extended(make_flow(source={"format": "CSV", "strict": True})),
        "missing_key",
        "'schema'",
    ),
    (text(make_flow(source={"format": "JSON "})), "bad_format", "'JSON '"),
    (text(make_flow(step={"type": "Validate_Fields"})), "bad_type", "Validate_Fields"),
    (
        text(make_flow(sink={"format": "XLS"}), make_flow(name=None)),
        "bad_format,missing_key",
        "XLS",
    ),
    (
        text(make_flow(sink={"format": "XLS"}, params=make_validation_params("tall"))),
        "bad_format",
        "XLS",
    ),
    (text(make_flow(sink={"input": "checked"})), "unknown_input", "'checked'"),
    (text(make_flow(params={"input": "checked_ok"})), "unknown_input", "'checked_ok'"),
    (text(make_flow(step={"params": None})), "unknown_input", "No input"),
    (text(make_flow(), make_flow(sources=[])), "unknown_input", "'feed'"),
    (
        text(make_flow(params=make_validation_params("NotNull"))),
        "unknown_rule",
        "NotNull",
    ),
    (
        text(make_flow(params=make_validation_params("tall", "tall"))),
        "repeated_check,unknown_rule",
        "age.tall",
    ),
    (
        text(make_flow(step={"type": "add_fields"}, params=UNKNOWN_FUNCTION, sinks=[])),
        "unknown_function",
        "'now'",
    ),
    (text(make_flow(sink={"saveMode": "merge"})), "bad_save_mode", "merge"),
    (extended(make_flow(params=make_rule_definitions())), "bad_rule", "young"),
    (
        extended(make_flow(params=make_rule_definitions(min=0, pattern="x"))),
        "bad_rule",
        "young",
    ),
    (
        extended(make_flow(params=make_rule_definitions(values=[[]]))),
        "bad_rule",
        "young",
    ),
    (
        extended(make_flow(params=make_rule_definitions(name="notNull", min=0))),
        "bad_rule",
        "notNull",
    ),
]


@pytest.mark.parametrize(
    ("spec", "verdict", "named"), CASES, ids=[case[1] for case in CASES]
)
def test_parse_spec_reports_error_codes_and_messages(spec, verdict, named):
    if verdict == "ok":
        assert parse_spec(spec)
        return
    with pytest.raises(SpecError, match=named) as exc_info:
        parse_spec(spec)
    assert {error.code for error in exc_info.value.faults} == set(verdict.split(","))


def test_stored_spec_validation_matches_parse_spec(spark, tmp_path):
    spec_rows = [
        {"spec_id": spec_id, "spec_text": case[0]} for spec_id, case in enumerate(CASES)
    ]
    verdicts = validate_stored_specs(
        spark, write_tables(tmp_path, dataflow_specs=spec_rows)
    ).collect()
    assert dict(verdicts) == {spec_id: case[1] for spec_id, case in enumerate(CASES)}


def test_load_spec_applies_defaults(tmp_path):
    (tmp_path / "spec.json").write_text(text(make_flow()))
    (flow,) = load_spec(tmp_path / "spec.json")
    (source,), (sink,) = flow.sources, flow.sinks
    assert (source.format, source.options) == ("JSON", {})
    assert (sink.format, sink.save_mode, sink.options) == ("JSON", "overwrite", {})


def test_extensions_apply_only_when_enabled():
    spec = make_flow(
        source={"cache": True}, params={"strict": True}, sink={"numFiles": 1}
    )
    (enabled,), (disabled,) = parse_spec(extended(spec)), parse_spec(text(spec))
    assert (
        enabled.sources[0].cache,
        enabled.steps[0].strict,
        enabled.sinks[0].num_files,
    ) == (1, 1, 1)
    assert [disabled] == parse_spec(text(make_flow()))


def test_selects_dataflow_by_exact_name():
    spec = {"dataflows": [make_flow(), make_flow(name="Ages")]}
    assert [flow.name for flow in load_spec(spec, "Ages")] == ["Ages"]
    with pytest.raises(SpecError, match="No dataflow named 'age'"):
        load_spec(spec, "age")


def test_rejects_spec_when_unselected_dataflow_is_invalid():
    with pytest.raises(SpecError, match="XLS"):
        load_spec(
            {
                "dataflows": [
                    make_flow(),
                    make_flow(name="other", sink={"format": "XLS"}),
                ]
            },
            "ages",
        )


def test_resolves_paths_under_root():
    (flow,) = load_spec(
        {"dataflows": [make_flow(source={"path": "/in/"})]}, root="hdfs://lake/x/"
    )
    assert flow.sources[0].path == "hdfs://lake/x/in"
    assert flow.sinks[0].paths == ("hdfs://lake/x/out",)


@pytest.mark.parametrize("path", ["", ".", "/", "..", "out/../../other", "file:///out"])
def test_rejects_paths_equal_to_or_outside_root(path):
    with pytest.raises(SpecError, match="does not lie inside"):
        resolve_under_root("/lake", path)
