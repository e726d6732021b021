"""Parse a spec into dataflows, rejecting the entire spec if any part is invalid."""

from __future__ import annotations

import json
import os
import posixpath
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from pathlib import Path
from typing import Any

from pyspark.sql import SparkSession

from feedsieve.functions.rules import merge_rule_definitions
from feedsieve.operators.validation import Validations, Validator
from feedsieve.plans.faults import (
    SpecIssue,
    AllowedNames,
    find_spec_issues,
    parse_document,
)
from feedsieve.registry import BUILT_IN, Registry
from feedsieve.sources.endpoints import Sink, Source
from feedsieve.storage import StoragePath

Spec = Mapping[str, Any] | str | os.PathLike


class SpecError(ValueError):
    """Raised when a spec is invalid. ``faults`` lists every issue found."""

    def __init__(self, issues: Sequence[SpecIssue]):
        super().__init__("\n".join(issue.message for issue in issues))
        self.faults = tuple(issues)


@dataclass(frozen=True)
class ValidateFields:
    """Step that outputs accepted records as ``<name>_ok`` and rejected records as ``<name>_ko``."""

    name: str
    input: str
    validations: Validations
    strict: bool = False
    rule_definitions: Sequence[Mapping[str, Any]] = ()

    @property
    def outputs(self) -> tuple[str, ...]:
        return f"{self.name}_ok", f"{self.name}_ko"

    def validator(self, registry: Registry = BUILT_IN) -> Validator:
        """Build a validator from the registry's rules and this step's rule definitions."""
        rules = merge_rule_definitions(registry.rules, self.rule_definitions)
        return Validator(self.validations, rules=rules, strict=self.strict)


@dataclass(frozen=True)
class AddFields:
    """Step that adds computed columns to its input and outputs the result as ``<name>``."""

    name: str
    input: str
    fields: Sequence[Mapping[str, str]]

    @property
    def outputs(self) -> tuple[str, ...]:
        return (self.name,)


@dataclass(frozen=True)
class Dataflow:
    """Sources, steps and sinks that share a namespace and run in declaration order.

    With ``parallel_sinks``, writes to non-overlapping paths run concurrently to improve cluster
    utilization. In that mode, a failing sink does not prevent later sinks from writing.
    """

    name: str
    sources: tuple[Source, ...]
    steps: tuple[ValidateFields | AddFields, ...]
    sinks: tuple[Sink, ...]
    parallel_sinks: bool = False

    def relocated(self, resolve: Callable[[str], str]) -> Dataflow:
        """Return a copy with ``resolve`` applied to every source and sink path."""
        return replace(
            self,
            sources=tuple(
                replace(source, path=resolve(source.path)) for source in self.sources
            ),
            sinks=tuple(
                replace(sink, paths=tuple(map(resolve, sink.paths)))
                for sink in self.sinks
            ),
        )


def get_vocabulary(registry: Registry) -> AllowedNames:
    """Return the names of the registered rules, field functions and formats."""
    return AllowedNames(
        set(registry.rules), set(registry.field_functions), set(registry.formats)
    )


def load_spec(
    spec: Spec,
    dataflow: str | None = None,
    *,
    root: str | None = None,
    registry: Registry = BUILT_IN,
    spark: SparkSession | None = None,
) -> list[Dataflow]:
    """Validate the entire spec and return its dataflows, or only those named exactly ``dataflow``.

    ``spec`` is a dict or the path to a JSON file; remote files are read through ``spark``.
    If ``root`` is set, all paths in the spec are resolved under that directory.
    """
    text = (
        json.dumps(dict(spec))
        if isinstance(spec, Mapping)
        else _read_spec_text(os.fspath(spec), spark)
    )
    flows = parse_spec(text, registry)
    selected_flows = [flow for flow in flows if dataflow in (None, flow.name)]
    if not selected_flows:
        names = ", ".join(flow.name for flow in flows)
        message = f"No dataflow named '{dataflow}'; available: {names}"
        raise SpecError([SpecIssue("unknown_dataflow", message)])
    if root is None:
        return selected_flows
    return [
        flow.relocated(lambda path: resolve_under_root(root, path))
        for flow in selected_flows
    ]


def parse_spec(text: str, registry: Registry = BUILT_IN) -> list[Dataflow]:
    """Parse a JSON spec into dataflows, applying defaults. Raise :class:`SpecError` if invalid."""
    document = parse_document(text)
    issues = find_spec_issues(document, get_vocabulary(registry))
    if issues:
        raise SpecError(issues)
    return [
        Dataflow(
            name=flow["name"],
            sources=tuple(map(_parse_source, flow.get("sources") or ())),
            steps=tuple(map(parse_step, flow.get("transformations") or ())),
            sinks=tuple(map(_parse_sink, flow.get("sinks") or ())),
            parallel_sinks=bool(flow.get("parallelSinks")),
        )
        for flow in document["dataflows"]
    ]


def resolve_under_root(root: str, path: str) -> str:
    """Resolve a spec path under ``root``, rejecting paths that equal or escape the root."""
    relative_path = posixpath.normpath(path.lstrip("/"))
    if "://" in path or relative_path.split("/")[0] in (".", ".."):
        raise SpecError(
            [SpecIssue("bad_path", f"Path '{path}' does not lie inside {root}")]
        )
    return f"{root.rstrip('/')}/{relative_path}"


def _read_spec_text(path: str, spark: SparkSession | None) -> str:
    if spark is not None and not os.path.exists(path):
        location = StoragePath(spark, path)
        if location.exists():
            return location.read_text()
    return Path(path).read_text(encoding="utf-8")


def _parse_storage_settings(entry: Mapping[str, Any]) -> dict[str, Any]:
    options = entry.get("options") or {}
    return {
        "format": (entry.get("format") or "JSON").upper(),
        "options": {key: value for key, value in options.items() if value is not None},
    }


def _parse_source(entry: Mapping[str, Any]) -> Source:
    return Source(
        name=entry["name"],
        path=entry["path"],
        schema=entry.get("schema"),
        expected_fields=entry.get("expectedFields"),
        strict=bool(entry.get("strict")),
        cache=entry.get("cache"),
        **_parse_storage_settings(entry),
    )


def parse_step(entry: Mapping[str, Any]) -> ValidateFields | AddFields:
    """Parse a spec's transformation entry into a step. Assumes the entry is valid."""
    name, params = entry["name"], entry["params"]
    if entry["type"] == "add_fields":
        return AddFields(name, params["input"], params.get("addFields") or [])
    return ValidateFields(
        name,
        params["input"],
        validations=params.get("validations") or [],
        strict=bool(params.get("strict")),
        rule_definitions=params.get("ruleDefinitions") or (),
    )


def _parse_sink(entry: Mapping[str, Any]) -> Sink:
    return Sink(
        name=entry["name"],
        input=entry["input"],
        paths=tuple(entry["paths"]),
        save_mode=(entry.get("saveMode") or "overwrite").lower(),
        partition_by=tuple(entry.get("partitionBy") or ()),
        num_files=entry.get("numFiles"),
        **_parse_storage_settings(entry),
    )
