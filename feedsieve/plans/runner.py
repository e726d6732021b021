"""Run dataflows: read the sources, apply the steps, write the sinks and report record counts."""

from __future__ import annotations

import itertools
import logging
from collections.abc import Callable, Mapping, Sequence
from contextlib import ExitStack
from typing import NamedTuple

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from feedsieve.functions.fields import Clock
from feedsieve.plans import compose
from feedsieve.plans.faults import SpecIssue
from feedsieve.plans.frames import DataflowFrames, StepCounts
from feedsieve.plans.spec import Dataflow, Spec, SpecError, load_spec
from feedsieve.registry import BUILT_IN, Registry
from feedsieve.session import run_concurrently
from feedsieve.sources.endpoints import Sink, Source
from feedsieve.sources.json_lines import find_malformed_text_column
from feedsieve.storage import StoragePath

log = logging.getLogger(__name__)


class WriteResult(NamedTuple):
    """Result of writing one sink path. ``records`` is None if the save mode skipped the write."""

    sink: str
    path: str
    save_mode: str
    records: int | None


class DataflowReport(NamedTuple):
    """Summary of a dataflow run.

    ``malformed_text`` maps each source with malformed lines to the column holding their raw text.
    """

    dataflow: str
    source_columns: dict[str, int]
    steps: list[StepCounts]
    writes: list[WriteResult]
    malformed_text: dict[str, str]


WriteListener = Callable[[WriteResult], None]


class DataflowError(RuntimeError):
    """A dataflow failed. ``completed`` dataflows and ``finished`` writes are not rolled back."""

    def __init__(
        self,
        dataflow: str,
        cause: Exception,
        completed: Sequence[DataflowReport],
        finished: Sequence[WriteResult] = (),
    ):
        super().__init__(f"Dataflow '{dataflow}' failed: {cause}")
        self.dataflow = dataflow
        self.completed = list(completed)
        self.finished = list(finished)


class DataflowRun:
    """A single run of a dataflow.

    The constructor opens the sources and resolves every step, so a missing directory, column or
    storage package is detected before anything is written. ``frames`` then maps every dataset name
    to a lazy DataFrame, and :meth:`write` writes the sinks.

    Args:
        inputs: DataFrames to use instead of reading the source paths, keyed by source name.
    """

    def __init__(
        self,
        spark: SparkSession,
        dataflow: Dataflow,
        *,
        registry: Registry = BUILT_IN,
        time_zone: str | None = None,
        inputs: Mapping[str, DataFrame] | None = None,
    ):
        self._spark = spark
        self._dataflow = dataflow
        self._formats = registry.formats
        for name in {
            endpoint.format for endpoint in (*dataflow.sources, *dataflow.sinks)
        }:
            self._formats[name].require(spark)
        self._changed_sources = self._find_changed_sources()

        sources = {
            source.name: self._open(source, inputs or {}) for source in dataflow.sources
        }
        self._source_columns = {name: len(df.columns) for name, df in sources.items()}
        malformed_cols = {
            name: find_malformed_text_column(df) for name, df in sources.items()
        }
        self._malformed_text = {
            name: column for name, column in malformed_cols.items() if column
        }
        self._resolved = DataflowFrames(
            dataflow, sources, registry, Clock.stopped(time_zone)
        )
        self.frames = self._resolved.named

    def write(self, on_write: WriteListener | None = None) -> DataflowReport:
        """Write every path of every sink, calling ``on_write`` after each write."""
        sinks = [sink for sink in self._dataflow.sinks if sink.paths]
        paths_disjoint = self._are_separate(
            [path for sink in sinks for path in sink.paths]
        )

        def run_all(func: Callable, items: Sequence) -> list:
            if self._dataflow.parallel_sinks and paths_disjoint:
                return run_concurrently(self._spark, func, items)
            return list(map(func, items))

        def write_path(
            sink: Sink, path: str, copy_from: str | None = None
        ) -> WriteResult:
            result = self._write(sink, path, copy_from)
            if on_write:
                on_write(result)
            return result

        def write_sink(sink: Sink) -> list[WriteResult]:
            first = write_path(sink, sink.paths[0])
            can_copy = paths_disjoint and first.records and sink.save_mode != "append"
            copy_from = first.path if can_copy else None
            return [
                first,
                *run_all(
                    lambda path: write_path(sink, path, copy_from), sink.paths[1:]
                ),
            ]

        with ExitStack() as stack:
            for source_name, df in self._resolved.shared.items():
                # Writing to a cached path makes Spark refresh the cache, changing the input.
                if source_name not in self._changed_sources:
                    stack.callback(df.persist(StorageLevel.DISK_ONLY).unpersist)
            writes = [
                write
                for sink_writes in run_all(write_sink, sinks)
                for write in sink_writes
            ]
            step_counts = self._resolved.step_counts()
        for counts in step_counts:
            log.info("Step '%s' accepted %d and rejected %d records", *counts)
        return DataflowReport(
            self._dataflow.name,
            self._source_columns,
            step_counts,
            writes,
            self._malformed_text,
        )

    def _open(self, source: Source, inputs: Mapping[str, DataFrame]) -> DataFrame:
        if source.name in inputs:
            return inputs[source.name]
        df = self._formats[source.format].read(self._spark, source)
        log.info(
            "Source '%s' at %s has %d columns",
            source.name,
            source.path,
            len(df.columns),
        )
        return df

    def _write(self, sink: Sink, path: str, copy_from: str | None) -> WriteResult:
        storage_format = self._formats[sink.format]
        df = self.frames[sink.input]
        if copy_from:
            record_count = storage_format.write_copy(df, sink, path, copy_from)
        else:
            record_count = storage_format.write(df, sink, path)
        if record_count is None:
            log.info("Sink '%s' left the existing output at %s alone", sink.name, path)
        else:
            self._resolved.note_count(sink.input, record_count)
            log.info("Sink '%s' wrote %d records to %s", sink.name, record_count, path)
        return WriteResult(sink.name, path, sink.save_mode, record_count)

    def _are_separate(self, paths: Sequence[str]) -> bool:
        locations = [StoragePath(self._spark, path) for path in paths]
        return not any(
            left.overlaps(right) for left, right in itertools.combinations(locations, 2)
        )

    def _find_changed_sources(self) -> set[str]:
        """Return the names of sources that overlap a sink path. Raise if one would be destroyed."""
        sources = [
            (s.name, StoragePath(self._spark, s.path)) for s in self._dataflow.sources
        ]
        changed_sources = set()
        for sink in self._dataflow.sinks:
            truncates = (
                sink.save_mode == "overwrite"
                and not self._formats[sink.format].transactional
            )
            for path in sink.paths:
                target = StoragePath(self._spark, path)
                overlapping = [
                    name for name, location in sources if target.overlaps(location)
                ]
                if overlapping and truncates:
                    message = f"Sink '{sink.name}' would overwrite source '{overlapping[0]}' at {path}"
                    raise SpecError([SpecIssue("overwrites_source", message)])
                changed_sources.update(overlapping)
        return changed_sources


def run_dataflows(
    spark: SparkSession,
    dataflows: Sequence[Dataflow],
    *,
    registry: Registry = BUILT_IN,
    time_zone: str | None = None,
    on_write: WriteListener | None = None,
) -> list[DataflowReport]:
    """Run dataflows sequentially, so each can read the output of earlier ones.

    The first failure raises :class:`DataflowError` and skips the remaining dataflows.
    """
    reports: list[DataflowReport] = []
    finished_writes: list[WriteResult] = []

    def track_write(result: WriteResult) -> None:
        finished_writes.append(result)
        if on_write:
            on_write(result)

    for dataflow in dataflows:
        log.info("Dataflow '%s' starts", dataflow.name)
        finished_writes.clear()
        try:
            run = DataflowRun(spark, dataflow, registry=registry, time_zone=time_zone)
            reports.append(run.write(track_write))
        except Exception as error:
            raise DataflowError(
                dataflow.name, error, reports, finished_writes
            ) from error
    return reports


def run_spec(
    spark: SparkSession,
    spec: Spec,
    dataflow: str | None = None,
    *,
    root: str | None = None,
    registry: Registry = BUILT_IN,
    time_zone: str | None = None,
    on_write: WriteListener | None = None,
) -> list[DataflowReport]:
    """Validate a spec and run all its dataflows, or the named one. This is the main entry point.

    Args:
        spec: a dict, or the path to a JSON file.
        root: base directory for all paths in the spec.
        registry: the rules, field functions and formats that the spec can reference.
        time_zone: time zone for load timestamps; defaults to the session time zone.
        on_write: callback invoked after each sink path is written.

    Raises:
        SpecError: the spec is invalid or has no such dataflow. No data was read or written.
        DataflowError: a dataflow failed while running.
    """
    dataflows = load_spec(spec, dataflow, root=root, registry=registry, spark=spark)
    return run_dataflows(
        spark, dataflows, registry=registry, time_zone=time_zone, on_write=on_write
    )


def open_dataflow(
    spark: SparkSession,
    dataflow: dict,
    *,
    registry: Registry = BUILT_IN,
    time_zone: str | None = None,
) -> DataflowRun:
    """Validate a single dataflow definition and resolve its DataFrames without writing output."""
    (validated_flow,) = load_spec(compose.spec(dataflow), registry=registry)
    return DataflowRun(spark, validated_flow, registry=registry, time_zone=time_zone)
