"""Validate and append each input file exactly once, across reruns and interruptions."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit

from feedsieve.operators.lookup import join_lookup
from feedsieve.operators.validation import ValidationSplit, Validator
from feedsieve.plans.runner import WriteResult, WriteListener
from feedsieve.sources.versioned import VersionedTable
from feedsieve.storage import MaterializedResult, materialize, write_parquet

log = logging.getLogger(__name__)


class IncrementalLoad:
    """Incrementally load files into ``accepted`` and ``discards``, tracking them in a ledger table.

    A run writes to the ``load_run=<n>`` partition of each output and only then records its files
    in the ledger, in one atomic commit. The run ID is derived from the ledger's next version, so an
    interrupted run is retried with the same ID and overwrites its own partial output.

    Args:
        file_column: identifies a record's source file; must not be null.
        record_column: uniquely identifies a record within its file.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        validator: Validator,
        *,
        file_column: str,
        record_column: str,
    ):
        self._spark = spark
        self._folder = output_dir
        self._validator = validator
        self._file = file_column
        self._record = record_column
        self._ledger = VersionedTable(spark, f"{output_dir}/loaded_files")

    def run(self, landing_df: DataFrame, on_write: WriteListener | None = None) -> int:
        """Load unprocessed files and return the number of files loaded.

        With no new files this is a no-op, except that the first run still creates the directories.
        """
        run_id = self._ledger.next_version() + 1
        files_df = landing_df.select(self._file).distinct()
        if run_id > 1:
            files_df = files_df.join(self._ledger.read(), self._file, "left_anti")
        id_range = {"first": F.min(self._file), "last": F.max(self._file)}
        new_files = materialize(
            files_df.withColumn("load_run", lit(run_id)), "files", **id_range
        )
        if run_id > 1 and not new_files.rows:
            return 0

        split = self._validator.split(self._records_of(new_files, landing_df))
        for name, df in (("accepted", split.accepted), ("discards", split.rejected)):
            path = f"{self._folder}/{name}/load_run={run_id}"
            record_count = write_parquet(df, path)
            log.info("Run %d added %d records to %s", run_id, record_count, name)
            if on_write:
                on_write(WriteResult(name, path, "overwrite", record_count))
        self._ledger.append(new_files.frame)
        return new_files.rows

    def read(self) -> ValidationSplit:
        """Read accepted and rejected records with ``load_run``, excluding uncommitted runs."""
        is_committed = col("load_run") <= self._ledger.next_version()
        accepted_df, rejected_df = (
            self._spark.read.parquet(f"{self._folder}/{name}").filter(is_committed)
            for name in ("accepted", "discards")
        )
        return ValidationSplit(accepted_df, rejected_df)

    def _records_of(
        self, files: MaterializedResult, landing_df: DataFrame
    ) -> DataFrame:
        # New files tend to have the highest IDs, so a range filter skips most old data in the scan.
        min_id, max_id = (lit(files.measures[bound]) for bound in ("first", "last"))
        in_range_df = landing_df.filter(col(self._file).between(min_id, max_id))
        joined_df = join_lookup(
            in_range_df, files.frame, self._file, spread_by=self._record
        )
        return joined_df.filter(isnotnull("load_run")).select(*landing_df.columns)
