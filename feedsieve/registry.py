"""Extensible registry of the rules, field functions and formats that a spec can reference."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace

from feedsieve.functions.fields import BUILT_IN_FIELD_FUNCTIONS, FieldFunction
from feedsieve.functions.rules import BUILT_IN_RULES, Rule
from feedsieve.sources.formats import BUILT_IN_FORMATS, Format, VersionedParquetFormat


@dataclass(frozen=True)
class Registry:
    """Rules, field functions and storage formats, keyed by name.

    Registration returns a new registry, so one job's additions never affect another job.
    """

    rules: Mapping[str, Rule]
    field_functions: Mapping[str, FieldFunction]
    formats: Mapping[str, Format]

    def with_rules(self, **rules: Rule) -> Registry:
        return replace(self, rules={**self.rules, **rules})

    def with_field_functions(self, **functions: FieldFunction) -> Registry:
        return replace(self, field_functions={**self.field_functions, **functions})

    def with_formats(self, **formats: Format) -> Registry:
        new_formats = {
            name.upper(): storage_format for name, storage_format in formats.items()
        }
        return replace(self, formats={**self.formats, **new_formats})


BUILT_IN = Registry(BUILT_IN_RULES, BUILT_IN_FIELD_FUNCTIONS, BUILT_IN_FORMATS)
#: Adds the ``VERSIONED_PARQUET`` format, for clusters without Delta.
VERSIONED_PARQUET_REGISTRY = BUILT_IN.with_formats(
    VERSIONED_PARQUET=VersionedParquetFormat()
)
