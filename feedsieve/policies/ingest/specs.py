"""Validate and run specs stored in the ``dataflow_specs`` table or in a file."""

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from feedsieve.functions.parsing import has_text
from feedsieve.operators.summary import create_small_dataframe, union_all
from feedsieve.operators.validation import ACCEPTED, REJECTED, validations_for
from feedsieve.plans import compose
from feedsieve.plans.runner import DataflowError, WriteResult, run_dataflows, run_spec
from feedsieve.plans.spec import Dataflow, SpecError, parse_spec, resolve_under_root
from feedsieve.plans.verdicts import spec_verdict
from feedsieve.policies.flows import build_routing_flow, save_spec, table_source
from feedsieve.policies.landing import land_csv_feed, land_json_feed
from feedsieve.policies.tables import policy_records, read_table, table_path
from feedsieve.session import run_concurrently
from feedsieve.storage import StoragePath, create_scratch_folder, write_parquet

log = logging.getLogger(__name__)

_SPOT_CHECKS = {
    "plates": {"plate_number": ("notEmpty", "validPlate")},
    "Plates": {"plate_number": ("notNull",)},
    "ages": {"driver_age": ("minAge18", "maxAge100")},
}


def validate_stored_specs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each stored spec without running it; ``verdict`` is 'ok' or its error codes."""
    specs = read_table(spark, data_dir, "dataflow_specs")
    return specs.select("spec_id", spec_verdict(col("spec_text")).alias("verdict"))


def run_all_dataflows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every valid stored spec and return the record count for each of its sink paths.

    Specs can run concurrently because each has its own root directory, where ``in/json``,
    ``in/csv`` and ``in/parquet`` map to the three feeds. A spec stops at its first failing dataflow
    and reports ``completed`` as false. ``records`` is null for a path that was never written.
    """
    base_dir = create_scratch_folder(spark, "specs")
    feeds = {
        "in/json": land_json_feed(spark, data_dir),
        "in/csv": land_csv_feed(spark, data_dir),
        "in/parquet": table_path(data_dir, "policy_records"),
    }

    def run_stored_spec(spec_row: Row) -> list[tuple]:
        try:
            flows = parse_spec(spec_row.spec_text)
        except SpecError as error:
            log.info("Spec %d is refused: %s", spec_row.spec_id, error)
            return []
        workspace = _Workspace(spark, data_dir, f"{base_dir}/{spec_row.spec_id}", feeds)
        completed = workspace.run(flows)
        paths = {path for flow in flows for sink in flow.sinks for path in sink.paths}
        return [
            (spec_row.spec_id, path, workspace.records_in(path), completed)
            for path in paths
        ]

    # Safe to iterate on the driver: specs are hand-written job configs, so the table stays small.
    spec_rows = read_table(spark, data_dir, "dataflow_specs").toLocalIterator()
    rows = [
        row
        for report in run_concurrently(spark, run_stored_spec, spec_rows)
        for row in report
    ]
    schema = "spec_id bigint, sink_path string, records bigint, completed boolean"
    return create_small_dataframe(spark, rows, schema)


class _Workspace:
    """Runs a stored spec in its own root directory and tracks record counts per sink path."""

    def __init__(
        self, spark: SparkSession, data_dir: str, root: str, feeds: Mapping[str, str]
    ):
        self._spark = spark
        self._data_dir = data_dir
        self._root = root
        self._shared_feeds = {
            resolve_under_root(root, path): folder for path, folder in feeds.items()
        }
        self._records: dict[str, int] = {}

    def run(self, flows: Sequence[Dataflow]) -> bool:
        """Run the dataflows in order and return whether all succeeded."""
        try:
            flows = [
                flow.relocated(lambda path: resolve_under_root(self._root, path))
                for flow in flows
            ]
            run_dataflows(self._spark, self._provide_feeds(flows), on_write=self._count)
        except (SpecError, DataflowError) as error:
            log.warning("The spec in %s stopped: %s", self._root, error)
            return False
        return True

    def records_in(self, path: str) -> int | None:
        """Return the record count for a sink path, or None if it was never written."""
        return (
            self._records.get(resolve_under_root(self._root, path))
            if self._records
            else None
        )

    def _provide_feeds(self, flows: list[Dataflow]) -> list[Dataflow]:
        """Use the shared feeds if the spec only reads them; otherwise create private copies."""
        source_paths = {source.path for flow in flows for source in flow.sources}
        sink_paths = {
            path for flow in flows for sink in flow.sinks for path in sink.paths
        }
        input_dir = StoragePath(self._spark, f"{self._root}/in")
        other_paths = sink_paths | (source_paths - self._shared_feeds.keys())
        if not any(
            input_dir.overlaps(StoragePath(self._spark, path)) for path in other_paths
        ):
            return [
                flow.relocated(lambda p: self._shared_feeds.get(p, p)) for flow in flows
            ]
        self._copy_feeds()
        return flows

    def _copy_feeds(self) -> None:
        spark, data_dir = self._spark, self._data_dir
        for fmt, land_feed in (("json", land_json_feed), ("csv", land_csv_feed)):
            lines = read_table(spark, data_dir, f"policy_{fmt}_lines").filter(
                has_text("line_text")
            )
            self._records[land_feed(spark, data_dir, f"{self._root}/in/{fmt}")] = (
                lines.count()
            )
        parquet_dir = f"{self._root}/in/parquet"
        self._records[parquet_dir] = write_parquet(
            policy_records(spark, data_dir), parquet_dir
        )

    def _count(self, result: WriteResult) -> None:
        if result.save_mode == "overwrite":
            self._records = {
                path: count
                for path, count in self._records.items()
                if not f"{path}/".startswith(f"{result.path}/")
            }
        if result.records is not None:
            self._records[result.path] = (
                self._records.get(result.path, 0) + result.records
            )


def run_named_dataflow(
    spark: SparkSession, data_dir: str, names: Sequence[str] = ("plates", "plate")
) -> DataFrame:
    """Run spot checks by name from one spec file, as a scheduler would, and count their output.

    Names must match exactly. An unknown name is logged and writes nothing. Dataflows that were not
    run have null record counts.
    """
    base_dir = create_scratch_folder(spark, "spot-checks")
    # The index prefix keeps "plates" and "Plates" from colliding on case-insensitive file systems.
    output_dirs = {
        name: f"{base_dir}/{index}-{name}" for index, name in enumerate(_SPOT_CHECKS)
    }
    source = table_source(data_dir)
    flows = (
        build_routing_flow(
            name, source, output_dirs[name], validations=validations_for(rules)
        )
        for name, rules in _SPOT_CHECKS.items()
    )
    spec_path = save_spec(spark, compose.spec(*flows))
    for name in names:
        try:
            run_spec(spark, spec_path, name)
        except SpecError as error:
            log.warning("%s", error)

    def count_records(name: str, outcome: str, subdir: str) -> DataFrame:
        labels = lit(name).alias("dataflow"), lit(outcome).alias("outcome")
        path = f"{output_dirs[name]}/{subdir}"
        if not StoragePath(spark, path).exists():
            return spark.range(1).select(
                *labels, lit(None).cast("bigint").alias("records")
            )
        return spark.read.parquet(path).agg(*labels, F.count("*").alias("records"))

    return union_all(
        count_records(name, outcome, subdir)
        for name in _SPOT_CHECKS
        for outcome, subdir in ((ACCEPTED, "accepted"), (REJECTED, "discards"))
    )
