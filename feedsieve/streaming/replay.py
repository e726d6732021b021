"""Replay stored tables through a streaming job to rebuild its output or test restart recovery."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id
from pyspark.sql.streaming import StreamingQuery

from feedsieve.operators.sizing import estimated_bytes
from feedsieve.session import default_settings
from feedsieve.storage import (
    SCRATCH_PARQUET_OPTIONS,
    StoragePath,
    temporary_folder,
    write_parquet,
)

DEFAULT_BATCHES = 3
_BYTES_PER_STATE_PARTITION = 1024**3


class _ReplaySource:
    """Stages a table in batches and moves them into a file stream's input directory on demand."""

    def __init__(self, df: DataFrame, batches: int, base_dir: str):
        self._spark = df.sparkSession
        self._schema = df.schema
        self._folder = base_dir
        batched_df = df.withColumn("_batch", monotonically_increasing_id() % batches)
        write_parquet(
            batched_df, f"{self._folder}/waiting", "_batch", **SCRATCH_PARQUET_OPTIONS
        )
        self._waiting = self._at("waiting").children()
        if not self._waiting:
            # Stage one file even for an empty table, so the job runs and creates its outputs.
            self._waiting = ["_batch=0"]
            df.write.parquet(f"{self._folder}/waiting/_batch=0")
        self._at("arrived").make_folder()

    def stream(self) -> DataFrame:
        max_files = max(
            self._at(f"waiting/{name}").file_count() for name in self._waiting
        )
        reader = self._spark.readStream.schema(self._schema)
        reader = reader.options(maxFilesPerTrigger=max_files, recursiveFileLookup=True)
        return reader.parquet(f"{self._folder}/arrived")

    def deliver(self, batches: int) -> None:
        batch_dirs, self._waiting = self._waiting[:batches], self._waiting[batches:]
        for name in batch_dirs:
            self._at(f"waiting/{name}").move_to(
                self._at(f"arrived/{name.partition('=')[2]}")
            )

    def _at(self, path: str) -> StoragePath:
        return StoragePath(self._spark, f"{self._folder}/{path}")


def replay(
    start_job: Callable[..., StreamingQuery],
    *tables: DataFrame,
    batches: int = DEFAULT_BATCHES,
) -> None:
    """Replay whole tables through a streaming job, restarting it once.

    ``start_job`` receives one stream per table, and its query must stop once it has caught up. Rows
    are assigned to batches round-robin, unmodified, so each batch spans the table's full time range:
    most rows arrive late, and duplicates are spread across batches. The job stops after the first
    batch and resumes for the rest.
    """
    spark = tables[0].sparkSession
    # Spark cannot adjust the number of state partitions, and the default of 200 rarely fits the data.
    partitions_by_size = sum(map(estimated_bytes, tables)) // _BYTES_PER_STATE_PARTITION
    num_partitions = max(partitions_by_size, spark.sparkContext.defaultParallelism)
    with temporary_folder(spark, "replay") as tmp_dir:
        sources = [
            _ReplaySource(df, batches, f"{tmp_dir}/{i}") for i, df in enumerate(tables)
        ]
        streams = [source.stream() for source in sources]
        for num_batches in (1, batches - 1):
            for source in sources:
                source.deliver(num_batches)
            with default_settings(
                spark, {"spark.sql.shuffle.partitions": str(num_partitions)}
            ):
                query = start_job(*streams)
            try:
                query.awaitTermination()
            finally:
                query.stop()
