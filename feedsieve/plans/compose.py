"""Helpers for building specs in Python. Each returns a fragment of the JSON spec as a dict."""

from collections.abc import Mapping, Sequence
from typing import Any

from feedsieve.operators.validation import Validations
from feedsieve.plans.faults import EXTENSIONS_KEY

SpecFragment = dict[str, Any]


def spec(*dataflows: SpecFragment) -> SpecFragment:
    """Build a complete spec with feedsieve extensions enabled."""
    return {EXTENSIONS_KEY: True, "dataflows": list(dataflows)}


def dataflow(
    name: str,
    sources: Sequence[SpecFragment],
    steps: Sequence[SpecFragment] = (),
    sinks: Sequence[SpecFragment] = (),
    *,
    parallel_sinks: bool = False,
) -> SpecFragment:
    """Build a dataflow definition."""
    return {
        "name": name,
        "sources": list(sources),
        "transformations": list(steps),
        "sinks": list(sinks),
        **({"parallelSinks": True} if parallel_sinks else {}),
    }


def source(name: str, path: str, storage_format: str, **settings: Any) -> SpecFragment:
    """Build a source; ``settings`` holds extra keys such as ``options`` or ``schema``."""
    return {"name": name, "path": path, "format": storage_format, **settings}


def validate(
    name: str, reads: str, validations: Validations, **settings: Any
) -> SpecFragment:
    """Build a step that outputs ``<name>_ok`` and ``<name>_ko``; ``settings`` are extra params."""
    params = {"input": reads, "validations": list(validations), **settings}
    return {"name": name, "type": "validate_fields", "params": params}


def add_fields(name: str, reads: str, functions: Mapping[str, str]) -> SpecFragment:
    """Build a step that adds a column per ``{column: field function}`` entry."""
    fields = [
        {"name": column, "function": function} for column, function in functions.items()
    ]
    return {
        "name": name,
        "type": "add_fields",
        "params": {"input": reads, "addFields": fields},
    }


def sink(
    reads: str, paths: str | Sequence[str], storage_format: str, **settings: Any
) -> SpecFragment:
    """Build a sink named after its input; ``settings`` holds extra keys such as ``saveMode``."""
    paths = [paths] if isinstance(paths, str) else list(paths)
    return {
        "name": reads,
        "input": reads,
        "paths": paths,
        "format": storage_format,
        **settings,
    }
