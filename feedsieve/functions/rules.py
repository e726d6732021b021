"""Validation rule factories and the built-in rules available to every spec.

A rule is a function from a :class:`Field` to a boolean column, so it runs inside Spark's generated
code like any other filter. Rules need no null handling: a null value fails every rule. If a rule
evaluates to null for a non-null value, the result is *undecided*. Column expressions are built
once and reused, so a rule should depend only on its input field.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from types import MappingProxyType
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_date, lit, nanvl
from pyspark.sql.types import (
    DateType,
    DoubleType,
    FloatType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from feedsieve.functions.parsing import (
    has_text,
    is_number,
    parse_local_timestamp,
    to_number,
)
from feedsieve.functions.times import to_utc_timestamp_ntz


class Field:
    """A column to validate, with accessors that convert from its source data type.

    Dotted names refer to nested struct fields. A missing column raises ``AnalysisException``.
    """

    def __init__(self, frame: DataFrame, name: str):
        self.name = name
        self.value = col(name)
        is_top_level = name.isidentifier() and name in frame.schema.names
        struct_field = (
            frame.schema[name] if is_top_level else frame.select(self.value).schema[0]
        )
        self.data_type = struct_field.dataType
        self._frame = frame

    def sibling(self, name: str) -> Field:
        """Return another field of the same record."""
        return Field(self._frame, name)

    @property
    def is_numeric(self) -> bool:
        return isinstance(self.data_type, NumericType)

    @property
    def is_text(self) -> bool:
        return isinstance(self.data_type, StringType)

    @property
    def text(self) -> Column:
        """The value as a string."""
        return self.value if self.is_text else self.value.cast("string")

    @property
    def number(self) -> Column:
        """The value as a number, with NaN mapped to infinity; null for non-numeric strings."""
        if isinstance(self.data_type, (FloatType, DoubleType)):
            # Parquet statistics exclude NaN, so a pushed-down comparison could skip NaN rows.
            return nanvl(self.value, lit(math.inf))
        return self.value if self.is_numeric else to_number(self.text)

    @property
    def time(self) -> Column:
        """The value as ``timestamp_ntz``: strings as written, instants in UTC, dates at midnight."""
        if isinstance(self.data_type, TimestampType):
            return to_utc_timestamp_ntz(self.value)
        if isinstance(self.data_type, (DateType, TimestampNTZType)):
            return self.value.cast("timestamp_ntz")
        return parse_local_timestamp(self.text)


@dataclass(frozen=True)
class Verdict:
    """A rule result with an explicit condition for the undecided case.

    A rule may return this instead of a plain column. If ``undecided`` is omitted, ``holds`` must
    never be null for a non-null value, which enables predicate pushdown. ``holds`` is ignored where
    ``undecided`` is true, so it can be a cheap predicate that short-circuits the more expensive one
    for most records.
    """

    holds: Column
    undecided: Column | None = None


Rule = Callable[[Field], Column | Verdict]


def not_null() -> Rule:
    """Accept any non-null value."""
    return lambda field: Verdict(lit(True))


def not_blank() -> Rule:
    """Require at least one non-space character. Numeric values always pass."""
    return lambda field: Verdict(
        lit(True) if field.is_numeric else has_text(field.text)
    )


def matches(pattern: str) -> Rule:
    """Require the text to contain a match for the Java regular expression."""
    return lambda field: Verdict(field.text.rlike(pattern))


def number_satisfies(predicate: Callable[[Column], Column]) -> Rule:
    """Require the number to satisfy the predicate. Non-numeric strings are undecided."""

    def rule(field: Field) -> Verdict:
        if field.is_numeric:
            return Verdict(predicate(field.number))
        return Verdict(
            predicate(field.text.try_cast("double")), undecided=~is_number(field.text)
        )

    return rule


def in_range(least: float = -math.inf, greatest: float = math.inf) -> Rule:
    """Require the number to be within the inclusive bounds."""
    return number_satisfies(
        lambda number: number.between(float(least), float(greatest))
    )


def one_of(*allowed: str | float) -> Rule:
    """Require an allowed value. Numbers are compared by value, anything else as exact strings."""
    all_numeric = not any(isinstance(value, str) for value in allowed)

    def rule(field: Field) -> Verdict:
        if all_numeric and field.is_numeric:
            return Verdict(field.value.isin(*allowed))
        return Verdict(field.text.isin(*map(str, allowed)))

    return rule


def valid_timestamp() -> Rule:
    """Require a date, a timestamp or a valid ``yyyy-MM-dd HH:mm:ss`` string."""
    return lambda field: Verdict(field.time.isNotNull())


def earlier_than(other_name: str) -> Rule:
    """Require the other field to be non-null and later; undecided if either cannot be parsed."""

    def rule(field: Field) -> Verdict:
        other = field.sibling(other_name)
        start, end = field.time, other.time
        # Valid timestamp strings are fixed-width, so they sort chronologically without parsing.
        is_earlier = (
            field.value < other.value
            if field.is_text and other.is_text
            else start < end
        )
        has_other = other.value.isNotNull()
        return Verdict(
            has_other & is_earlier,
            undecided=has_other & (start.isNull() | end.isNull()),
        )

    return rule


def merge_rule_definitions(
    rules: Mapping[str, Rule], definitions: Iterable[Mapping[str, Any]]
) -> dict[str, Rule]:
    """Merge the given rules with those defined in a spec.

    A definition has a ``name`` and either ``pattern``, ``values``, ``before``, or ``min``/``max``.
    """
    return {
        **rules,
        **{definition["name"]: _build_rule(definition) for definition in definitions},
    }


def _build_rule(definition: Mapping[str, Any]) -> Rule:
    options = {key: value for key, value in definition.items() if value is not None}
    if "pattern" in options:
        return matches(options["pattern"])
    if "values" in options:
        return one_of(*options["values"])
    if "before" in options:
        return earlier_than(options["before"])
    return in_range(options.get("min", -math.inf), options.get("max", math.inf))


# Accepted values for the vehicle insurance rules: product codes, patterns and minimum build year.
COVERAGE_TYPES = ("MTPL", "Limited Casco", "Casco")
VARIANTS = ("Compact", "Basic", "Comfort", "Premium")
DEDUCTIBLES = (100, 200, 500)
PLATE_PATTERN = r"^[A-Z]{2,3}-\d{3}$"
MAKE_PATTERN = r"^[A-Za-z\s\-]+$"
MIN_BUILD_YEAR = 1886

BUILT_IN_RULES: Mapping[str, Rule] = MappingProxyType(
    {
        "notNull": not_null(),
        "notEmpty": not_blank(),
        "positive": number_satisfies(lambda number: number > 0),
        "minAge18": number_satisfies(lambda age: age >= 18),
        "maxAge100": number_satisfies(lambda age: age <= 100),
        "validPlate": matches(PLATE_PATTERN),
        "validYear": number_satisfies(
            lambda year: year.between(MIN_BUILD_YEAR, F.year(current_date()))
        ),
        "validPrice": number_satisfies(lambda price: price >= 1),
        "validCoverage": one_of(*COVERAGE_TYPES),
        "validVariant": one_of(*VARIANTS),
        "validDeductible": one_of(*DEDUCTIBLES),
        "validMake": lambda make: Verdict(
            make.text.rlike(MAKE_PATTERN) & has_text(make.text)
        ),
        "validDateFormat": valid_timestamp(),
        "startBeforeEnd": earlier_than("policy_end_date"),
    }
)
