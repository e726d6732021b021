"""Split records into accepted and rejected DataFrames using named validation checks.

Validation is a filter and a projection: it needs no shuffle or Python workers, and supports both
batch and streaming DataFrames. The filter for accepted records is a plain conjunction that is
pushed down to the file scan; the error map is only built for records already known to be rejected.
"""

from __future__ import annotations

import operator
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from functools import cached_property, reduce
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    isnull,
    lit,
    map_keys,
    nullif,
    str_to_map,
    when,
)

from feedsieve.functions.rules import BUILT_IN_RULES, Field, Rule, Verdict

ERRORS_COLUMN = "validation_errors"
ERRORS_DDL = f"{ERRORS_COLUMN} map<string,string>"
ACCEPTED, REJECTED = "ok", "ko"
#: Column added by :func:`validate_in_stages` with the number of stages a record passed.
STAGE_COLUMN = "_feedsieve_stage"

_REASONS_COLUMN = "_feedsieve_reasons"
# Errors are concatenated using ASCII separator characters, then parsed into a map.
# Unlike filtering a map of all checks, this supports whole-stage codegen.
_BETWEEN_REASONS, _AFTER_KEY = "\x1e", "\x1f"
_MAX_CHECK_CACHE_SIZE = 64

Validations = Sequence[Mapping[str, Any]]


class Check(NamedTuple):
    """One rule applied to one field."""

    field: str
    rule: str

    @property
    def key(self) -> str:
        return f"{self.field}.{self.rule}"

    @property
    def message(self) -> str:
        return f"Field '{self.field}' failed rule '{self.rule}'"


class ValidationSplit(NamedTuple):
    """Accepted and rejected DataFrames. Every input row is in exactly one of them."""

    accepted: DataFrame
    rejected: DataFrame


def validations_for(
    rules_by_field: Mapping[str, Iterable[str]],
) -> list[dict[str, Any]]:
    """Convert ``{field: rule names}`` to the list format used by specs and validators."""
    return [
        {"field": name, "validations": list(rules)}
        for name, rules in rules_by_field.items()
    ]


class CheckColumns:
    """Column expressions for a validator's checks on a given schema. None evaluates to null."""

    def __init__(
        self,
        frame: DataFrame,
        checks: Sequence[Check],
        rules: Mapping[str, Rule],
        strict: bool,
    ):
        self._checks = checks
        self._passes: dict[str, Column] = {}
        self._undecided: dict[str, Column] = {}
        fields = {
            name: Field(frame, name) for name in dict.fromkeys(c.field for c in checks)
        }
        for check in checks:
            field = fields[check.field]
            verdict = rules[check.rule](field)
            if not isinstance(verdict, Verdict):
                verdict = Verdict(verdict, undecided=verdict.isNull())
            is_not_null = field.value.isNotNull()
            passed = verdict.holds
            if verdict.undecided is not None:
                passed = (
                    passed & ~verdict.undecided
                    if strict
                    else passed | verdict.undecided
                )
                self._undecided[check.key] = is_not_null & verdict.undecided
            self._passes[check.key] = is_not_null & passed

    def passes(self, *keys: str) -> Column:
        """Return whether the record passes all checks with the given ``field.rule`` keys."""
        return (
            reduce(operator.and_, (self._passes[key] for key in keys))
            if keys
            else lit(True)
        )

    def result(self, key: str) -> Column:
        """Return a check's result as ``'pass'``, ``'fail'`` or ``'undecided'``."""
        undecided = self._undecided.get(key, lit(False))
        return (
            when(undecided, "undecided")
            .when(self._passes[key], "pass")
            .otherwise("fail")
        )

    @cached_property
    def accepted(self) -> Column:
        """Whether the record passes every check."""
        return self.passes(*self._passes)

    @cached_property
    def outcome(self) -> Column:
        """``'ok'`` for an accepted record, else ``'ko'``."""
        return when(self.accepted, ACCEPTED).otherwise(REJECTED)

    @cached_property
    def failed_keys(self) -> Column:
        """The keys of the failed checks as an array, in check order."""
        return collect_matching_labels(
            {check.key: failed for check, failed in self._fails.items()}
        )

    @cached_property
    def error_keys(self) -> Column:
        """The keys of the failed checks, comma-separated; empty if there are none."""
        return concat_matching_labels(
            {check.key: failed for check, failed in self._fails.items()}
        )

    @cached_property
    def undecided_keys(self) -> Column:
        """The keys of the undecided checks, comma-separated; empty if there are none."""
        return concat_matching_labels(self._undecided)

    @cached_property
    def reasons(self) -> Column:
        """The keys and messages of failed checks as a delimited string; empty if there are none."""
        conditions = {
            c.key + _AFTER_KEY + c.message: failed for c, failed in self._fails.items()
        }
        return concat_matching_labels(conditions, _BETWEEN_REASONS)

    @cached_property
    def _fails(self) -> dict[Check, Column]:
        return {check: ~self._passes[check.key] for check in self._checks}


_check_columns_cache: dict[tuple, CheckColumns] = {}


class Validator:
    """An ordered list of checks that can be applied to any DataFrame with the checked fields.

    ``validations`` is a list of ``{"field": name, "validations": [rule names]}``. Unknown rules and
    duplicate checks raise ``ValueError`` on construction, before any data is read. A check that
    cannot parse its value, such as a range check on ``'n/a'``, passes unless ``strict`` is set.
    """

    def __init__(
        self,
        validations: Validations,
        *,
        rules: Mapping[str, Rule] = BUILT_IN_RULES,
        strict: bool = False,
    ):
        self.checks = tuple(
            Check(entry["field"], rule)
            for entry in validations
            for rule in entry.get("validations") or ()
        )
        for check, count in Counter(self.checks).items():
            if check.rule not in rules:
                choices = ", ".join(sorted(rules))
                raise ValueError(
                    f"Unknown validation rule '{check.rule}'; choose from {choices}"
                )
            if count > 1:
                raise ValueError(f"Check '{check.key}' is listed more than once")
            if _BETWEEN_REASONS in check.key or _AFTER_KEY in check.key:
                raise ValueError(
                    f"Check {check.key!r} has a control character in its name"
                )
        self._switched_off = not validations
        self._rules = {check.rule: rules[check.rule] for check in self.checks}
        self._strict = strict

    @property
    def keys(self) -> list[str]:
        """The ``field.rule`` keys, in check order."""
        return [check.key for check in self.checks]

    def on(self, frame: DataFrame) -> CheckColumns:
        """Return the check expressions for the DataFrame; raise if a checked field is missing.

        Building them takes thousands of JVM calls, so they are cached for later runs or
        micro-batches with the same checks and schema.
        """
        app_id = frame.sparkSession.conf.get("spark.app.id", "")
        cache_key = (
            app_id,
            frame.schema.json(),
            self.checks,
            *self._rules.values(),
            self._strict,
        )
        columns = _check_columns_cache.get(cache_key)
        if columns is None:
            if len(_check_columns_cache) >= _MAX_CHECK_CACHE_SIZE:
                _check_columns_cache.clear()
            columns = CheckColumns(frame, self.checks, self._rules, self._strict)
            _check_columns_cache[cache_key] = columns
        return columns

    def accepted(self, frame: DataFrame) -> DataFrame:
        """Return records that pass every check, dropping errors from any earlier validation."""
        if self._switched_off:
            return frame
        return frame.filter(self.on(frame).accepted).drop(ERRORS_COLUMN)

    def rejected(self, frame: DataFrame) -> DataFrame:
        """Return records that fail any check, with all their failures in ``validation_errors``.

        An empty list of validations disables the step, in which case no column is added.
        """
        if self._switched_off:
            return frame.filter(lit(False))
        rejected_df = _filter_non_empty(frame, _REASONS_COLUMN, self.on(frame).reasons)
        return rejected_df.withColumn(
            ERRORS_COLUMN, _build_error_map(col(_REASONS_COLUMN))
        ).drop(_REASONS_COLUMN)

    def failing(self, frame: DataFrame) -> DataFrame:
        """Return records that fail any check, adding only the ``error_keys`` column."""
        return _filter_non_empty(frame, "error_keys", self.on(frame).error_keys)

    def split(self, frame: DataFrame) -> ValidationSplit:
        """Lazily split the DataFrame into accepted and rejected records."""
        return ValidationSplit(self.accepted(frame), self.rejected(frame))

    def annotate(self, frame: DataFrame) -> DataFrame:
        """Add ``validation_errors`` to all records in one pass; it is null for accepted records.

        Use :func:`split_annotated` to split the result without revalidating.
        """
        reasons = nullif(self.on(frame).reasons, lit(""))
        return frame.withColumn(ERRORS_COLUMN, _build_error_map(reasons))


def _filter_non_empty(frame: DataFrame, column_name: str, expr: Column) -> DataFrame:
    # Exploding a single-element array blocks predicate pushdown. Otherwise Spark would inline the
    # checks into the filter, run them twice, and emit a method too large for the JVM to compile.
    return frame.withColumn(column_name, explode(array(expr))).filter(
        col(column_name) != ""
    )


def _build_error_map(reasons: Column) -> Column:
    return str_to_map(reasons, lit(_BETWEEN_REASONS), lit(_AFTER_KEY))


def split_annotated(df: DataFrame) -> ValidationSplit:
    """Split the output of :meth:`Validator.annotate` into accepted and rejected records."""
    is_accepted = isnull(ERRORS_COLUMN)
    return ValidationSplit(
        df.filter(is_accepted).drop(ERRORS_COLUMN), df.filter(~is_accepted)
    )


def validate_in_stages(
    frame: DataFrame, stages: Sequence[Validator]
) -> tuple[DataFrame, list[ValidationSplit]]:
    """Validate in a single pass, with each stage checking the records the previous one accepted.

    Returns an annotated DataFrame to cache, and per-stage splits that filter it without rechecking.
    """
    first_failure = coalesce(
        *(
            concat(lit(f"{stage_index} "), nullif(stage.on(frame).reasons, lit("")))
            for stage_index, stage in enumerate(stages)
        )
    )
    failure_parts = col(_REASONS_COLUMN)
    annotated_df = (
        frame.withColumn(_REASONS_COLUMN, F.split(first_failure, " ", 2))
        .withColumn(
            STAGE_COLUMN, coalesce(failure_parts[0].cast("int"), lit(len(stages)))
        )
        .withColumn(ERRORS_COLUMN, _build_error_map(failure_parts[1]))
        .drop(_REASONS_COLUMN)
    )
    return annotated_df, [
        ValidationSplit(
            annotated_df.filter(col(STAGE_COLUMN) > stage_index).drop(
                STAGE_COLUMN, ERRORS_COLUMN
            ),
            annotated_df.filter(col(STAGE_COLUMN) == stage_index).drop(STAGE_COLUMN),
        )
        for stage_index in range(len(stages))
    ]


def collect_matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the non-empty labels whose condition is true, in mapping order."""
    # Removing a sentinel value supports whole-stage codegen; filtering an array for nulls does not.
    labels = (when(cond, label).otherwise("") for label, cond in conditions.items())
    return array_remove(array(*labels, lit("")), "")


def concat_matching_labels(
    conditions: Mapping[str, Column], separator: str = ","
) -> Column:
    """Concatenate the labels whose condition is true, in mapping order."""
    return concat_ws(
        separator, *(when(cond, label) for label, cond in conditions.items())
    )


def error_keys() -> Column:
    """Return the keys of ``validation_errors``, comma-separated; empty if there are none."""
    return concat_ws(",", map_keys(ERRORS_COLUMN))


def with_outcome(frame: DataFrame, failed_keys: Column) -> DataFrame:
    """Add ``error_keys`` and ``outcome``, given the array of each record's failed checks."""
    return frame.withColumn("error_keys", concat_ws(",", failed_keys)).withColumn(
        "outcome", when(col("error_keys") == "", ACCEPTED).otherwise(REJECTED)
    )


def union_outcomes(accepted_df: DataFrame, rejected_df: DataFrame) -> DataFrame:
    """Union accepted and rejected records, adding ``outcome`` and ``error_keys`` columns."""
    ok_df = accepted_df.withColumns({"outcome": lit(ACCEPTED), "error_keys": lit("")})
    ko_df = rejected_df.withColumns(
        {"outcome": lit(REJECTED), "error_keys": error_keys()}
    )
    return ok_df.unionByName(ko_df, allowMissingColumns=True)
