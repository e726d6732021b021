"""Resolve a dataflow's steps into lazy DataFrames, and choose which to cache across writes."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from feedsieve.functions.fields import Clock
from feedsieve.operators.add_fields import add_fields
from feedsieve.operators.validation import (
    ValidationSplit,
    Validator,
    validate_in_stages,
)
from feedsieve.plans.spec import AddFields, Dataflow, ValidateFields
from feedsieve.registry import Registry

Step = ValidateFields | AddFields


class StepCounts(NamedTuple):
    """Accepted and rejected record counts for a validation step."""

    step: str
    accepted: int
    rejected: int


@dataclass
class _RecordSet:
    """A set of records from one source, shared by DataFrames that only add columns to it."""

    source: str
    frame: DataFrame
    known_count: int | None = None

    def count(self) -> int:
        if self.known_count is None:
            self.known_count = self.frame.count()
        return self.known_count


class DataflowFrames:
    """The DataFrames for a single dataflow run, built from its loaded sources.

    Attributes:
        named: DataFrames by source or output name; reusing a name replaces the earlier DataFrame.
        shared: for each source that should be cached, the most downstream DataFrame that all its
            writes depend on. Caching it means records are parsed and validated once, and avoids
            storing records that no sink needs.
    """

    def __init__(
        self,
        dataflow: Dataflow,
        sources: Mapping[str, DataFrame],
        registry: Registry,
        clock: Clock,
    ):
        self._registry = registry
        self._clock = clock
        self._records = {name: _RecordSet(name, df) for name, df in sources.items()}
        self._splits: list[tuple[str, _RecordSet, _RecordSet, _RecordSet]] = []
        self._judged_ahead: list[ValidationSplit] = []
        self._source_writes, step_write_counts = _count_dependent_writes(dataflow)
        self.named = dict(sources)
        self.shared: dict[str, DataFrame] = {}

        for source in dataflow.sources:
            auto_cache = (
                source.cache is None and registry.formats[source.format].worth_caching
            )
            if (source.cache or auto_cache) and self._source_writes[source.name] > 1:
                self.shared[source.name] = sources[source.name]
        for index, (step, write_counts) in enumerate(
            zip(dataflow.steps, step_write_counts)
        ):
            if isinstance(step, ValidateFields):
                self._validate(dataflow.steps[index:], write_counts)
            else:
                self._add_fields(step, *write_counts)

    def note_count(self, name: str, record_count: int) -> None:
        """Store the record count reported by a write of the named DataFrame."""
        self._records[name].known_count = record_count

    def step_counts(self) -> list[StepCounts]:
        """Return each validation step's record counts, reusing counts from writes where possible.

        Steps are visited in reverse, so an output that is split again sums the later step's counts.
        An output with no sink is derived by subtraction from the input, which is cheap to count.
        """
        counts = []
        for name, input_records, accepted, rejected in reversed(self._splits):
            if rejected.known_count is None:
                rejected.known_count = input_records.count() - accepted.count()
            elif accepted.known_count is None:
                accepted.known_count = input_records.count() - rejected.count()
            input_records.known_count = accepted.count() + rejected.count()
            counts.insert(0, StepCounts(name, accepted.count(), rejected.count()))
        return counts

    def _validate(self, steps: Sequence[Step], write_counts: tuple[int, ...]) -> None:
        """Register the first step's outputs. A shared DataFrame also holds its chain's results."""
        step = steps[0]
        df = self.named[step.input]
        input_records = self._records[step.input]
        _validate_patterns(df.sparkSession, step)
        if (
            not self._judged_ahead
            and all(write_counts)
            and self._should_share(input_records, sum(write_counts))
        ):
            if stages := list(self._chain(steps)):
                self.shared[input_records.source], self._judged_ahead = (
                    validate_in_stages(df, stages)
                )
        if self._judged_ahead:
            split = self._judged_ahead.pop(0)
        else:
            split = step.validator(self._registry).split(df)
        for name, output_df, write_count in zip(step.outputs, split, write_counts):
            self._publish(
                name,
                output_df,
                _RecordSet(input_records.source, output_df),
                write_count,
            )
        self._splits.append(
            (step.name, input_records, *(self._records[name] for name in step.outputs))
        )

    def _chain(self, steps: Sequence[Step]) -> Iterator[Validator]:
        """Yield the leading steps' validators while each reads the previous accepted output."""
        expected_input = steps[0].input
        for step in steps:
            if not isinstance(step, ValidateFields) or step.input != expected_input:
                return
            if not (validator := step.validator(self._registry)).checks:
                return
            yield validator
            expected_input = step.outputs[0]

    def _add_fields(self, step: AddFields, write_count: int) -> None:
        df = add_fields(
            self.named[step.input],
            step.fields,
            functions=self._registry.field_functions,
            clock=self._clock,
        )
        self._publish(step.name, df, self._records[step.input], write_count)

    def _publish(
        self, name: str, df: DataFrame, records: _RecordSet, write_count: int
    ) -> None:
        self.named[name] = df
        self._records[name] = records
        if self._should_share(records, write_count):
            self.shared[records.source] = df

    def _should_share(self, records: _RecordSet, write_count: int) -> bool:
        return (
            records.source in self.shared
            and write_count == self._source_writes[records.source]
        )


def _validate_patterns(spark: SparkSession, step: ValidateFields) -> None:
    """Fail fast on invalid regexes, which Spark would only compile after clearing the output."""
    patterns = [
        rule["pattern"] for rule in step.rule_definitions if rule.get("pattern")
    ]
    if patterns:
        spark.range(1).select(*map(lit("").rlike, patterns)).first()


def _count_dependent_writes(
    dataflow: Dataflow,
) -> tuple[Counter, list[tuple[int, ...]]]:
    """Count the writes that depend on each source and on each step output."""
    write_counts = Counter(sink.input for sink in dataflow.sinks for _ in sink.paths)
    step_write_counts = []
    for step in reversed(dataflow.steps):
        step_write_counts.insert(
            0, tuple(write_counts.pop(name, 0) for name in step.outputs)
        )
        write_counts[step.input] += sum(step_write_counts[0])
    return write_counts, step_write_counts
