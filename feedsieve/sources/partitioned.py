"""A partitioned Parquet dataset that supports in-place compaction and deletion."""

import json
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, floor
from pyspark.sql.types import StructType

from feedsieve.operators.lookup import join_lookup
from feedsieve.storage import ScratchFolder, materialize, write_parquet

_DATA, _STAGED = "data", "staged"
_REPLACEMENT_MANIFEST = f"{_STAGED}/_replaces.json"


class DeletionResult(NamedTuple):
    """Counts of deleted and retained records."""

    deleted: int
    kept: int


class PartitionedFolder:
    """A new scratch folder, partitioned by a low-cardinality column of simple values like months.

    Rewrites delete files, so the folder is always created by the library. New files are staged
    first, along with a manifest of the files they replace. A rewrite interrupted before the
    manifest is committed has no effect; one interrupted later is rolled forward on the next
    access. Unaffected partitions are not touched.
    """

    def __init__(self, spark: SparkSession, schema: StructType, partition_column: str):
        self._spark = spark
        self._schema = schema
        self._column = partition_column
        self._own = ScratchFolder(spark, "partitioned")
        self._own.at(_DATA).make_folder()
        self.path = str(self._own.at(_DATA))

    def append(self, records: DataFrame) -> None:
        """Append the records as new files."""
        self._complete_change()
        write_parquet(records, self.path, self._column, mode="append")

    def read(self) -> DataFrame:
        """Return all records."""
        self._complete_change()
        return self._spark.read.schema(self._schema).parquet(self.path)

    def file_counts(self) -> dict[str, int]:
        """Return the number of data files for each partition value."""
        values = (name.partition("=")[2] for name in self._own.at(_DATA).children())
        return {value: len(self._files(_DATA, value)) for value in values}

    def compact(
        self, max_records_per_file: int, on_staged: Callable[[], None] | None = None
    ) -> None:
        """Compact each partition into the fewest files that ``max_records_per_file`` allows.

        Records are numbered by their row index plus the cumulative row count of preceding files,
        so each task processes only the rows it writes rather than a whole partition.

        Args:
            on_staged: called after the new files are staged and before any old file is deleted.
        """
        partition_column = self._column
        row_count = col("count")
        indexed_df = self.read().withColumns(
            {"_file": col("_metadata.file_name"), "_at": col("_metadata.row_index")}
        )
        file_stats_df = materialize(
            indexed_df.groupBy(partition_column, "_file").count(), "files"
        ).frame
        file_counts = self.file_counts()
        totals_df = file_stats_df.groupBy(partition_column).agg(
            F.sum(row_count), F.max(row_count)
        )
        partitions_to_compact = [
            value
            for value, total_rows, largest_file_rows in totals_df.collect()
            if largest_file_rows > max_records_per_file
            or file_counts[value] > -(-total_rows // max_records_per_file)
        ]
        row_offset = (
            F.sum(row_count).over(Window.partitionBy(partition_column).orderBy("_file"))
            - row_count
        )
        offsets_df = file_stats_df.select(
            partition_column, "_file", row_offset.alias("_before")
        )
        output_file_index = floor((col("_before") + col("_at")) / max_records_per_file)
        affected_df = indexed_df.filter(
            col(partition_column).isin(partitions_to_compact)
        )
        with_offsets_df = join_lookup(
            affected_df, offsets_df, [partition_column, "_file"], spread_by="_at"
        )
        compacted_df = with_offsets_df.repartition(partition_column, output_file_index)
        self._replace(
            partitions_to_compact,
            compacted_df,
            on_staged,
            maxRecordsPerFile=str(max_records_per_file),
        )

    def delete(self, flag_expired: Callable[[DataFrame], DataFrame]) -> DeletionResult:
        """Delete records where the ``expired`` column added by ``flag_expired`` is true."""
        expired = col("expired")
        by_partition = flag_expired(self.read()).groupBy(self._column)
        counts = by_partition.agg(count_if(expired), count_if(~expired)).collect()
        affected_partitions = [
            value for value, expired_count, _ in counts if expired_count
        ]
        retained_df = flag_expired(
            self.read().filter(col(self._column).isin(affected_partitions))
        ).filter(~expired)
        self._replace(affected_partitions, retained_df.hint("rebalance", self._column))
        return DeletionResult(
            sum(row[1] for row in counts), sum(row[2] for row in counts)
        )

    def _replace(
        self,
        values: Sequence[str],
        records: DataFrame,
        on_staged: Callable[[], None] | None = None,
        **options: str,
    ) -> None:
        if not values:
            return
        staging_path = str(self._own.at(_STAGED))
        write_parquet(
            records.select(*self._schema.names), staging_path, self._column, **options
        )
        temp_manifest = self._own.at(f"{_REPLACEMENT_MANIFEST}.draft")
        temp_manifest.write_text(
            json.dumps({value: self._files(_DATA, value) for value in values})
        )
        temp_manifest.move_to(self._own.at(_REPLACEMENT_MANIFEST))
        if on_staged:
            on_staged()
        self._complete_change()

    def _complete_change(self) -> None:
        """Swap in the staged files if their manifest was committed. Every step is idempotent."""
        manifest = self._own.at(_REPLACEMENT_MANIFEST)
        for value, replaced_files in json.loads(
            manifest.read_text() if manifest.exists() else "{}"
        ).items():
            source, target = (
                self._subfolder(base_folder, value) for base_folder in (_STAGED, _DATA)
            )
            for name in self._files(_STAGED, value):
                self._own.at(f"{source}/{name}").move_to(
                    self._own.at(f"{target}/{name}")
                )
            for name in replaced_files:
                self._own.remove(f"{target}/{name}")
            if not self._files(_DATA, value):
                self._own.remove(target)
        self._own.remove(_STAGED)

    def _subfolder(self, base_folder: str, value: str) -> str:
        return f"{base_folder}/{self._column}={value}"

    def _files(self, base_folder: str, value: str) -> list[str]:
        return self._own.at(self._subfolder(base_folder, value)).children()
