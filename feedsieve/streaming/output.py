"""Checkpoint and output storage for streaming jobs."""

from collections.abc import Callable, Mapping, Sequence
from functools import partial
from types import MappingProxyType
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from feedsieve.operators.ranking import get_latest_per_key
from feedsieve.session import CODEGEN_SETTINGS, default_settings
from feedsieve.storage import StoragePath, write_parquet

BATCH_ID = "batch_id"
AVAILABLE_NOW_TRIGGER: Mapping[str, Any] = MappingProxyType({"availableNow": True})

BatchHandler = Callable[[DataFrame, int], Any]

# No job here drops late records, so state is never evicted and must be stored off the JVM heap.
# Values set on the session take precedence over these defaults.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the exact state row count costs an extra read for every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamOutput:
    """Manages the checkpoint and named Parquet outputs of one streaming job.

    Writes are idempotent: each micro-batch overwrites its own ``batch_id=<n>`` partition. On restart,
    Spark retries the unfinished batch with the same rows and ID, so nothing is lost or duplicated.

    Args:
        base_dir: the job's directory, on storage shared by all executors.
        trigger: arguments for ``DataStreamWriter.trigger``. By default a job stops once it has
            caught up; pass ``{"processingTime": "1 minute"}`` to keep it running.
    """

    #: Number of batches between full snapshots of an update-mode output.
    snapshot_interval = 100

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        trigger: Mapping[str, Any] = AVAILABLE_NOW_TRIGGER,
    ):
        self._spark = spark
        self._folder = base_dir
        self._trigger = trigger

    def start(
        self,
        stream_df: DataFrame,
        handler: BatchHandler,
        *,
        mode: str = "append",
        reuse_batch: bool = False,
    ) -> StreamingQuery:
        """Start or resume the job, passing each micro-batch and its ID to ``handler``.

        Set ``reuse_batch`` to cache each batch if the handler uses it more than once.
        """
        writer = (
            stream_df.writeStream.outputMode(mode)
            .foreachBatch(_with_cached_batch(handler) if reuse_batch else handler)
            .option("checkpointLocation", f"{self._folder}/_checkpoint")
            .trigger(**self._trigger)
        )
        # A query copies the session config when it starts.
        with default_settings(
            self._spark, {**_STATE_STORE_DEFAULTS, **CODEGEN_SETTINGS}
        ):
            return writer.start()

    def append_to(self, name: str, stream_df: DataFrame) -> StreamingQuery:
        """Start or resume appending a stream's rows to an output."""
        return self.start(stream_df, partial(self.write, name))

    def update(
        self, name: str, aggregated_df: DataFrame, keys: Sequence[str]
    ) -> StreamingQuery:
        """Start or resume writing a streaming aggregation in update mode; see :meth:`current`.

        Most batches contain only the changed rows. Periodic full snapshots bound the number of
        batches a reader has to merge, however long the job has run.
        """

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            if batch_id and batch_id % self.snapshot_interval == 0:
                previous_df = self._read_batches(
                    name, range(batch_id - self.snapshot_interval, batch_id)
                )
                combined_df = batch_df.withColumn(BATCH_ID, lit(batch_id)).unionByName(
                    previous_df
                )
                batch_df = _get_latest_records(combined_df, keys)
            self.write(name, batch_df, batch_id)

        return self.start(aggregated_df, write_batch, mode="update")

    def write(self, name: str, batch_df: DataFrame, batch_id: int) -> int:
        """Write one micro-batch to an output and return its row count."""
        return write_parquet(batch_df, f"{self._folder}/{name}/{BATCH_ID}={batch_id}")

    def read(self, name: str, schema: str | None = None) -> DataFrame:
        """Read all batches of an output, including ``batch_id``, with an optional DDL ``schema``."""
        return self._spark.read.load(f"{self._folder}/{name}", "parquet", schema)

    def current(self, name: str, keys: Sequence[str]) -> DataFrame:
        """Return the most recently written row for each key of an output."""
        batch_dirs = StoragePath(self._spark, f"{self._folder}/{name}").children()
        latest_id = max(
            (int(batch_dir.partition("=")[2]) for batch_dir in batch_dirs), default=0
        )
        # The latest batch may still be in progress, so it is never used as the snapshot.
        snapshot_id = (
            max(latest_id - 1, 0) // self.snapshot_interval * self.snapshot_interval
        )
        return _get_latest_records(
            self._read_batches(name, range(snapshot_id, latest_id + 1)), keys
        )

    def _read_batches(self, name: str, batch_ids: range) -> DataFrame:
        output_dir = f"{self._folder}/{name}"
        batch_dirs = (f"{output_dir}/{BATCH_ID}={batch_id}" for batch_id in batch_ids)
        return self._spark.read.option("basePath", output_dir).parquet(*batch_dirs)


def _get_latest_records(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return get_latest_per_key(df, keys, [BATCH_ID]).drop(BATCH_ID)


def _with_cached_batch(handler: BatchHandler) -> BatchHandler:
    def wrapper(batch_df: DataFrame, batch_id: int) -> None:
        try:
            handler(batch_df.persist(), batch_id)
        finally:
            batch_df.unpersist()

    return wrapper
