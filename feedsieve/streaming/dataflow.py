"""Run a spec's dataflow incrementally, on only the files that have arrived since its last run."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import replace
from typing import Any
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from feedsieve.plans.faults import SpecIssue
from feedsieve.plans.runner import DataflowError, DataflowReport, DataflowRun
from feedsieve.plans.spec import Dataflow, SpecError
from feedsieve.registry import BUILT_IN, Registry
from feedsieve.streaming.output import BATCH_ID, AVAILABLE_NOW_TRIGGER, StreamOutput


def start_dataflow(
    spark: SparkSession,
    dataflow: Dataflow,
    progress_dir: str,
    *,
    registry: Registry = BUILT_IN,
    time_zone: str | None = None,
    trigger: Mapping[str, Any] = AVAILABLE_NOW_TRIGGER,
    on_batch: Callable[[DataflowReport], None] | None = None,
) -> StreamingQuery:
    """Start or resume a dataflow as a streaming query that processes each file exactly once.

    Requires a single source with a declared schema, and append-mode sinks. Each micro-batch is
    written to ``batch_id=<n>`` under every sink path, and a retried batch overwrites its partial
    output. Batch IDs are checkpointed in ``progress_dir``, so retain it as long as the output.

    Args:
        trigger: see :class:`StreamOutput`; by default the query stops once it has caught up.
        on_batch: callback invoked with the report of each micro-batch.
    """
    _require_streamable([dataflow], registry)
    (source,) = dataflow.sources

    def build_run(source_df: DataFrame, batch_id: int) -> DataflowRun:
        sinks = tuple(
            replace(
                sink,
                paths=tuple(f"{path}/{BATCH_ID}={batch_id}" for path in sink.paths),
                save_mode="overwrite",
            )
            for sink in dataflow.sinks
        )
        return DataflowRun(
            source_df.sparkSession,
            replace(dataflow, sinks=sinks),
            registry=registry,
            time_zone=time_zone,
            inputs={source.name: source_df},
        )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        report = build_run(batch_df, batch_id).write()
        if on_batch:
            on_batch(report)

    stream_df = registry.formats[source.format].read_stream(spark, source)
    # Resolve the steps up front to fail on a missing column before any file is consumed.
    build_run(stream_df, 0)
    return StreamOutput(spark, progress_dir, trigger).start(stream_df, write_batch)


def run_on_new_files(
    spark: SparkSession,
    dataflows: Sequence[Dataflow],
    progress_dir: str,
    *,
    registry: Registry = BUILT_IN,
    time_zone: str | None = None,
) -> list[DataflowReport]:
    """Run the dataflows in order on their unprocessed files and return a report per micro-batch.

    The first failure raises :class:`DataflowError`. A rerun resumes from the checkpoint.
    """
    _require_streamable(dataflows, registry)
    reports: list[DataflowReport] = []
    for dataflow in dataflows:
        dataflow_dir = f"{progress_dir}/dataflow-{quote(dataflow.name, safe='')}"
        options = {
            "registry": registry,
            "time_zone": time_zone,
            "on_batch": reports.append,
        }
        try:
            start_dataflow(spark, dataflow, dataflow_dir, **options).awaitTermination()
        except Exception as error:
            raise DataflowError(dataflow.name, error, reports) from error
    return reports


def _require_streamable(dataflows: Sequence[Dataflow], registry: Registry) -> None:
    names = [dataflow.name for dataflow in dataflows]

    def find_unmet_requirements(flow: Dataflow) -> Iterator[str]:
        if names.count(flow.name) > 1:
            yield "a name of its own"
        if len(flow.sources) != 1 or not flow.sources[0].schema:
            yield "exactly one source, with a 'schema'"
        if any(sink.save_mode != "append" for sink in flow.sinks):
            yield "the saveMode APPEND in every sink"
        if any(
            registry.formats[endpoint.format].transactional
            for endpoint in (*flow.sources, *flow.sinks)
        ):
            yield "plain folders instead of transactional tables"

    issues = [
        SpecIssue(
            "not_streamable",
            f"To run on new files only, dataflow '{flow.name}' needs {requirement}",
        )
        for flow in dataflows
        for requirement in find_unmet_requirements(flow)
    ]
    if issues:
        raise SpecError(issues)
