"""Validate a spec and report all issues, without reading any data.

Only the standard library is used here, so the same check runs before a job and inside Spark tasks.
"""

import json
from collections.abc import Collection, Iterator, Mapping
from typing import Any, NamedTuple

SAVE_MODES = ("overwrite", "append", "ignore", "error", "errorifexists", "default")
#: Set this top-level key to true to enable feedsieve extension keys in a spec.
EXTENSIONS_KEY = "feedsieveExtensions"

# The keys of each kind of spec object; * marks a required key and + an extension. A value is a
# JSON type, the name of another kind of object, or a list of either.
_SPEC_SCHEMA: Mapping[str, Mapping[str, Any]] = {
    "spec": {"dataflows": ["dataflow"]},
    "dataflow": {
        "name*": str,
        "sources": ["source"],
        "transformations": ["transformation"],
        "sinks": ["sink"],
        "parallelSinks+": bool,
    },
    "source": {
        "name*": str,
        "path*": str,
        "format": str,
        "options": dict,
        "schema+": str,
        "expectedFields+": str,
        "strict+": bool,
        "cache+": bool,
    },
    "transformation": {"name*": str, "type*": str, "params": dict},
    "validate_fields": {
        "input": str,
        "validations": ["validation"],
        "strict+": bool,
        "ruleDefinitions+": ["rule definition"],
    },
    "validation": {"field*": str, "validations": [str]},
    "rule definition": {
        "name*": str,
        "min": float,
        "max": float,
        "pattern": str,
        "values": list,
        "before": str,
    },
    "add_fields": {"input": str, "addFields": ["added field"]},
    "added field": {"name*": str, "function*": str},
    "sink": {
        "input*": str,
        "name*": str,
        "paths*": [str],
        "format": str,
        "saveMode": str,
        "options": dict,
        "partitionBy+": [str],
        "numFiles+": int,
    },
}
_TYPE_NAMES = {
    str: "text",
    int: "an integer",
    float: "a number",
    bool: "a boolean",
    list: "a list",
    dict: "an object",
}
_RULE_KINDS = (("min", "max"), ("pattern",), ("values",), ("before",))

# Suffixes appended to a step's name to form its output names, by transformation type.
_OUTPUT_SUFFIXES = {"validate_fields": ("_ok", "_ko"), "add_fields": ("",)}


class SpecIssue(NamedTuple):
    """A spec validation issue, with a machine-readable code and a human-readable message."""

    code: str
    message: str


class AllowedNames(NamedTuple):
    """The names that a spec may use. Formats are in upper case."""

    rules: Collection[str]
    field_functions: Collection[str]
    formats: Collection[str]


def parse_document(text: str) -> Any:
    """Parse the text as JSON, returning None if it is invalid.

    Unless the spec enables extensions, extension keys are treated as unknown and dropped.
    This preserves backward compatibility with specs that use those keys for other purposes.
    """

    def reject_constant(constant: str) -> None:
        raise ValueError(constant)

    try:
        document = json.loads(text, parse_constant=reject_constant)
    except (ValueError, RecursionError):
        return None
    if isinstance(document, dict) and document.get(EXTENSIONS_KEY) is not True:
        _drop_extensions(document, "spec")
    return document


def _drop_extensions(value: Any, schema: Any) -> None:
    if isinstance(schema, list) and isinstance(value, list):
        for item in value:
            _drop_extensions(item, schema[0])
    elif isinstance(schema, str) and isinstance(value, dict):
        for key, subschema in _SPEC_SCHEMA[schema].items():
            if key.endswith("+"):
                value.pop(key[:-1], None)
            else:
                _drop_extensions(
                    value.get(key), "validate_fields" if key == "params" else subschema
                )


def find_spec_issues(document: Any, allowed: AllowedNames) -> list[SpecIssue]:
    """Return all issues in a parsed spec. Nulls count as missing and unknown keys are ignored.

    Names are only resolved once schema validation passes: a source without a name would otherwise
    also be reported for every step that reads it.
    """
    if not isinstance(document, dict):
        return [SpecIssue("bad_json", "The spec is not a JSON object")]
    if document.get("dataflows") in (None, []):
        return [SpecIssue("no_dataflows", "The spec lists no dataflows")]
    return list(_find_schema_issues(document, "spec", "spec", allowed)) or [
        issue
        for flow in document["dataflows"]
        for issue in _find_naming_issues(flow, allowed)
    ]


def _find_schema_issues(
    value: Any, schema: Any, location: str, allowed: AllowedNames
) -> Iterator[SpecIssue]:
    expected_type = {str: dict, list: list}.get(type(schema), schema)
    if type(value) is not expected_type and (type(value), expected_type) != (
        int,
        float,
    ):
        yield SpecIssue("bad_shape", f"{location} must be {_TYPE_NAMES[expected_type]}")
    elif isinstance(schema, list):
        for index, item in enumerate(value):
            yield from _find_schema_issues(
                item, schema[0], f"{location}[{index}]", allowed
            )
    elif isinstance(schema, str):
        yield from _find_object_issues(value, schema, location, allowed)


def _find_object_issues(
    value: dict, kind: str, location: str, allowed: AllowedNames
) -> Iterator[SpecIssue]:
    for schema_key, schema in _SPEC_SCHEMA[kind].items():
        key = schema_key.rstrip("*+")
        if value.get(key) is not None:
            yield from _find_schema_issues(
                value[key], schema, f"{location}.{key}", allowed
            )
        elif schema_key.endswith("*"):
            yield SpecIssue(
                "missing_key", f"Missing required field '{key}' in {location}"
            )

    if kind in ("source", "sink") and isinstance(value.get("format"), str):
        if value["format"].upper() not in allowed.formats:
            message = f"Unsupported {kind} format '{value['format']}' in {location}"
            yield _invalid_choice_issue("bad_format", message, allowed.formats)
    elif kind == "transformation" and isinstance(value.get("type"), str):
        if value["type"] not in _OUTPUT_SUFFIXES:
            message = f"Unsupported transformation type '{value['type']}' in {location}"
            yield _invalid_choice_issue("bad_type", message, _OUTPUT_SUFFIXES)
        elif isinstance(value.get("params"), dict):
            params, step_type = value["params"], value["type"]
            yield from _find_object_issues(
                params, step_type, f"{location}.params", allowed
            )


def _find_naming_issues(flow: dict, allowed: AllowedNames) -> Iterator[SpecIssue]:
    available_inputs: set[str] = set()

    def find_input_issues(name: str | None, location: str) -> Iterator[SpecIssue]:
        if name not in available_inputs:
            message = "No input" if name is None else f"Unknown input '{name}'"
            yield _invalid_choice_issue(
                "unknown_input", f"{message} in {location}", available_inputs
            )

    for source in flow.get("sources") or ():
        available_inputs.add(source["name"])
        is_csv = (source.get("format") or "").upper() == "CSV"
        if is_csv and source.get("strict") and not source.get("schema"):
            yield SpecIssue(
                "missing_key", f"Strict CSV source '{source['name']}' needs a 'schema'"
            )

    for step in flow.get("transformations") or ():
        location = f"transformation '{step['name']}' of dataflow '{flow['name']}'"
        params = step.get("params") or {}
        yield from find_input_issues(params.get("input"), location)
        if step["type"] == "validate_fields":
            definitions = params.get("ruleDefinitions") or []
            rules = {
                *allowed.rules,
                *(definition["name"] for definition in definitions),
            }
            yield from _find_rule_definition_issues(
                definitions, location, allowed.rules
            )
            yield from _find_validation_issues(
                params.get("validations") or [], location, rules
            )
        else:
            yield from _find_field_function_issues(
                params.get("addFields") or [], location, allowed
            )
        available_inputs.update(
            step["name"] + suffix for suffix in _OUTPUT_SUFFIXES[step["type"]]
        )

    for sink in flow.get("sinks") or ():
        location = f"sink '{sink['name']}' of dataflow '{flow['name']}'"
        yield from find_input_issues(sink["input"], location)
        mode = sink.get("saveMode")
        if mode is not None and mode.lower() not in SAVE_MODES:
            yield _invalid_choice_issue(
                "bad_save_mode", f"Unknown save mode '{mode}' in {location}", SAVE_MODES
            )
        if sink.get("numFiles") is not None and sink["numFiles"] < 1:
            yield SpecIssue("bad_shape", f"numFiles must be at least 1 in {location}")


def _find_rule_definition_issues(
    entries: list[dict], location: str, rules: Collection[str]
) -> Iterator[SpecIssue]:
    used_names = set(rules)
    for entry in entries:
        prefix = f"Rule '{entry['name']}' in {location}"
        if entry["name"] in used_names:
            yield SpecIssue("bad_rule", f"{prefix} has the name of another rule")
        if (
            sum(any(entry.get(key) is not None for key in keys) for keys in _RULE_KINDS)
            != 1
        ):
            yield SpecIssue(
                "bad_rule",
                f"{prefix} needs just one of min/max, pattern, values and before",
            )
        if any(
            type(value) not in (str, int, float) for value in entry.get("values") or ()
        ):
            yield SpecIssue("bad_rule", f"{prefix} may only list text and numbers")
        used_names.add(entry["name"])


def _find_validation_issues(
    entries: list[dict], location: str, rules: Collection[str]
) -> Iterator[SpecIssue]:
    seen = set()
    for entry in entries:
        for rule in entry.get("validations") or ():
            if rule not in rules:
                message = f"Unknown validation rule '{rule}' in {location}"
                yield _invalid_choice_issue("unknown_rule", message, rules)
            if (entry["field"], rule) in seen:
                yield SpecIssue(
                    "repeated_check",
                    f"Check '{entry['field']}.{rule}' repeats in {location}",
                )
            seen.add((entry["field"], rule))


def _find_field_function_issues(
    fields: list[dict], location: str, allowed: AllowedNames
) -> Iterator[SpecIssue]:
    for field in fields:
        if field["function"] not in allowed.field_functions:
            message = f"Unknown field function '{field['function']}' in {location}"
            yield _invalid_choice_issue(
                "unknown_function", message, allowed.field_functions
            )


def _invalid_choice_issue(
    code: str, message: str, choices: Collection[str]
) -> SpecIssue:
    return SpecIssue(
        code, f"{message}; available: {', '.join(sorted(choices)) or 'none'}"
    )
