"""Infer validation rules from a feed in which most, but not all, values are valid."""

from __future__ import annotations

import itertools
import math
import re
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from string import ascii_lowercase, ascii_uppercase, digits
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat_ws,
    count,
    count_if,
    desc,
    inline,
    lit,
    percentile_approx,
    struct,
    translate,
    when,
)

from feedsieve.functions import rules
from feedsieve.functions.parsing import has_text
from feedsieve.operators.ranking import get_top_n_per_group
from feedsieve.operators.validation import Validator, validations_for

#: Minimum fraction of values that must pass a rule for it to be suggested.
MIN_SUPPORT = 0.9
#: Values or shapes below this relative frequency are treated as errors.
MIN_SHARE = 0.01
#: Fraction of numeric values in each tail that are treated as potential outliers.
TAIL_SHARE = 0.02
#: A field with more frequent values than this gets bounds or a pattern instead of an allowlist.
MAX_ALLOWED_VALUES = 12
#: A field with more frequent formats than this is free text; only its character set is checked.
MAX_PATTERN_ALTERNATIVES = 2

_CHARACTER_CLASSES = {"A": "A-Z", "a": "a-z", "9": "0-9"}
_BUILT_IN_NAMES = {"required": "notEmpty", "time": "validDateFormat"}


class RuleSuggestion(NamedTuple):
    """A rule for one field: 'required', 'time', 'order', 'allowed', 'bounds' or 'pattern'."""

    field: str
    kind: str
    parameters: Mapping[str, Any]

    @property
    def rule_name(self) -> str:
        """The name of the equivalent built-in rule, or ``<field>_<kind>`` if there is none."""
        return _BUILT_IN_NAMES.get(self.kind, f"{self.field}_{self.kind}")


class Draft(NamedTuple):
    """Suggested rules, convertible to spec parameters or a validator."""

    suggestions: Sequence[RuleSuggestion]

    @property
    def params(self) -> dict[str, list[dict[str, Any]]]:
        """The ``validations`` and ``ruleDefinitions`` of a ``validate_fields`` step."""
        by_field = itertools.groupby(
            self.suggestions, key=lambda suggestion: suggestion.field
        )
        rule_names = {field: [s.rule_name for s in group] for field, group in by_field}
        definitions = [
            {"name": s.rule_name, **s.parameters}
            for s in self.suggestions
            if s.parameters
        ]
        return {
            "validations": validations_for(rule_names),
            "ruleDefinitions": definitions,
        }

    def validator(self) -> Validator:
        """Build a validator that applies the suggested rules."""
        all_rules = rules.merge_rule_definitions(
            rules.BUILT_IN_RULES, self.params["ruleDefinitions"]
        )
        return Validator(self.params["validations"], rules=all_rules)


def infer_rules(df: DataFrame, field_names: Sequence[str]) -> Draft:
    """Infer whether each field is required, and the strictest rule type that fits its values.

    A timestamp field that usually precedes the next field gets an ordering rule.
    Runs two aggregations over all rows; their output size is bounded by the number of fields.
    """
    fields = [rules.Field(df, name) for name in field_names]
    profiles = df.agg(*map(_profile_field, fields, [*fields[1:], None])).first()
    frequent_items = _find_frequent_values_and_shapes(df, fields)
    return Draft(
        [
            RuleSuggestion(field.name, kind, parameters)
            for field, profile in zip(fields, profiles)
            for kind, parameters in _suggest_rules(field, profile, frequent_items)
        ]
    )


def _profile_field(field: rules.Field, following: rules.Field | None) -> Column:
    if field.is_numeric:
        number = field.value.cast("double")
        finite = when(F.abs(number) < math.inf, number)
        quantiles = percentile_approx(finite, [TAIL_SHARE, 1 - TAIL_SHARE], 1_000)
        non_empty_count = count(field.value)
        timestamp_count = lit(0)
    else:
        quantiles = lit(None)
        non_empty_count = count_if(has_text(field.text))
        timestamp_count = count(field.time)
    stats = {
        "rows": count("*"),
        "filled": non_empty_count,
        "times": timestamp_count,
        "usual_range": quantiles,
    }
    stats["precedes"] = lit(None)
    if following and not (field.is_numeric or following.is_numeric):
        usually_precedes = (
            count_if(field.time < following.time) >= timestamp_count * MIN_SUPPORT
        )
        stats["precedes"] = when(usually_precedes, following.name)
    return struct(*(stat.alias(name) for name, stat in stats.items()))


def _find_frequent_values_and_shapes(
    df: DataFrame, fields: Sequence[rules.Field]
) -> Mapping[str, list[Row]]:
    """Return the most frequent values and shapes, keyed by '<field> value' and '<field> shape'.

    A shape is a format mask with each ASCII letter or digit replaced by 'A', 'a' or '9'.
    """
    symbols = (
        "A" * len(ascii_uppercase) + "a" * len(ascii_lowercase) + "9" * len(digits)
    )
    shape = translate("value", ascii_uppercase + ascii_lowercase + digits, symbols)
    field_values = (
        struct(lit(f.name).alias("field"), f.text.alias("value")) for f in fields
    )
    frequencies = (
        df.select(inline(array(*field_values)))
        .filter(has_text("value"))
        .groupBy("field", "value")
        .count()
        .withColumn("shape", shape)
        .unpivot(["field", "count"], ["value", "shape"], "kind", "form")
        .groupBy(concat_ws(" ", "field", "kind").alias("list"), "form")
        .agg(F.sum("count").alias("rows"))
    )
    top_items = get_top_n_per_group(
        frequencies, "list", [desc("rows"), "form"], round(1 / MIN_SHARE)
    )
    frequent_items = defaultdict(list)
    for row in top_items.collect():
        frequent_items[row.list].append(row)
    return frequent_items


def _suggest_rules(
    field: rules.Field, profile: Row, frequent_items: Mapping[str, list[Row]]
) -> Iterator[tuple[str, dict[str, Any]]]:
    if not profile.filled:
        return
    if profile.filled >= MIN_SUPPORT * profile.rows:
        yield "required", {}

    def get_common_items(kind: str) -> list[str]:
        top_items = frequent_items[f"{field.name} {kind}"]
        common = [row for row in top_items if row.rows >= MIN_SHARE * profile.filled]
        has_min_support = (
            sum(row.rows for row in common) >= MIN_SUPPORT * profile.filled
        )
        return sorted(row.form for row in common) if has_min_support else []

    values = get_common_items("value")
    shapes = get_common_items("shape")
    if profile.times >= MIN_SUPPORT * profile.filled:
        yield "time", {}
        if profile.precedes:
            yield "order", {"before": profile.precedes}
    elif 0 < len(values) <= MAX_ALLOWED_VALUES:
        yield "allowed", {"values": values}
    elif profile.usual_range:
        yield "bounds", _infer_bounds(*profile.usual_range)
    elif shapes:
        yield "pattern", {"pattern": _infer_pattern(shapes)}


def _infer_bounds(low: float, high: float) -> dict[str, float]:
    """Pad each end of the range by half its width, without crossing zero, and round outwards."""
    margin = (high - low) / 2
    lower_bound = max(low - margin, low / 2) if low >= 0 else low - margin
    upper_bound = min(high + margin, high / 2) if high <= 0 else high + margin
    return {"min": math.floor(lower_bound), "max": math.ceil(upper_bound)}


def _infer_pattern(shapes: Sequence[str]) -> str:
    """Build a regex with one alternative per character class sequence, using observed lengths."""
    lengths_by_symbols = defaultdict(list)
    for shape in shapes:
        symbols, lengths = zip(
            *((symbol, len(list(run))) for symbol, run in itertools.groupby(shape))
        )
        lengths_by_symbols[symbols].append(lengths)
    if len(lengths_by_symbols) > MAX_PATTERN_ALTERNATIVES:
        allowed_chars = (
            _CHARACTER_CLASSES.get(symbol, re.escape(symbol))
            for symbol in sorted(set("".join(shapes)))
        )
        return rf"^[{''.join(allowed_chars)}]+\z"

    def build_run_pattern(symbol: str, lengths: Sequence[int]) -> str:
        quantifier = ",".join(map(str, sorted({min(lengths), max(lengths)})))
        atom = (
            f"[{_CHARACTER_CLASSES[symbol]}]"
            if symbol in _CHARACTER_CLASSES
            else re.escape(symbol)
        )
        return atom + ("" if quantifier == "1" else f"{{{quantifier}}}")

    alternatives = (
        "".join(map(build_run_pattern, symbols, zip(*run_lengths)))
        for symbols, run_lengths in lengths_by_symbols.items()
    )
    return rf"^(?:{'|'.join(alternatives)})\z"
