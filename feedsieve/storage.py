"""File utilities and shared scratch space for any file system that Spark supports."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from fnmatch import fnmatchcase
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from feedsieve.session import CODEGEN_SETTINGS, default_settings

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
#: Writer options for temporary Parquet files. Disabling dictionary encoding speeds up writes
#: and makes file size a better estimate of in-memory size.
SCRATCH_PARQUET_OPTIONS = {"parquet.enable.dictionary": "false"}

# Let each task write to a few partitions concurrently instead of sorting its rows first.
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "4"}
# Upstream shuffle files are no longer needed once a result is materialized.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_HIDDEN_NAME_PATTERN = re.compile(r"\.|_[^=]*$")
_BRACE_PATTERN = re.compile(r"\{([^{}]*)\}")


class StoragePath:
    """A path on local disk, HDFS or an object store, resolved the way Spark resolves it."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        self._fs = hadoop_path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )
        self._path = self._fs.makeQualified(hadoop_path)

    def __str__(self) -> str:
        return self._path.toString()

    def child(self, name: str) -> StoragePath:
        return StoragePath(self._spark, f"{self}/{name}")

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def overlaps(self, other: StoragePath) -> bool:
        """Return whether the paths are equal or one contains the other.

        Like a source path, ``other`` may contain glob patterns.
        """
        segments = str(self).rstrip("/").split("/")
        return any(
            all(
                name == pattern or fnmatchcase(name, pattern)
                for name, pattern in zip(segments, patterns)
            )
            for patterns in _expand_braces(str(other).rstrip("/"))
        )

    def size(self) -> int:
        """Return the total size in bytes of all files at or below this path."""
        return self._fs.getContentSummary(self._path).getLength()

    def file_count(self) -> int:
        """Return the number of files at or below this path."""
        return self._fs.getContentSummary(self._path).getFileCount()

    def children(self) -> list[str]:
        """Return the sorted names in this folder, excluding hidden entries that Spark skips."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )
        return sorted(name for name in names if not _HIDDEN_NAME_PATTERN.match(name))

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def write_text(self, text: str, *, replace: bool = False) -> None:
        """Write a UTF-8 text file. Fails if the file exists, unless ``replace`` is true."""
        stream = self._fs.create(self._path, replace)
        try:
            stream.write(text.encode("utf-8"))
        finally:
            stream.close()

    def move_to(self, target: StoragePath) -> None:
        """Rename this path to ``target``. Fails if the target exists."""
        if target.exists():
            raise FileExistsError(str(target))
        if not self._fs.rename(self._path, target._path):
            raise OSError(f"Could not move {self} to {target}")


def _expand_braces(pattern: str) -> Iterator[list[str]]:
    """Yield the path segments of the original pattern and of each ``{a,b}`` brace expansion."""
    yield pattern.split("/")
    if match := _BRACE_PATTERN.search(pattern):
        for choice in match[1].split(","):
            yield from _expand_braces(
                pattern[: match.start()] + choice + pattern[match.end() :]
            )


def scratch_root(spark: SparkSession) -> str | None:
    """Return the root for scratch folders, or None on a cluster with no shared folder configured."""
    sc = spark.sparkContext
    if (
        shared_root := spark.conf.get(SHARED_FOLDER_SETTING, None)
        or sc.getCheckpointDir()
    ):
        return shared_root
    return tempfile.gettempdir() if sc.master.partition("[")[0] == "local" else None


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a folder that is accessible to all executors and deleted when the application exits.

    The folder is created under ``spark.checkpoint.dir``. Only local sessions may leave that
    unset; on a cluster, a node-local temporary folder would be lost along with the node.
    """
    shared_root = scratch_root(spark)
    if not shared_root:
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    path = f"{shared_root.rstrip('/')}/feedsieve-{purpose}-{uuid.uuid4().hex}"
    folder = StoragePath(spark, path)
    folder.make_folder()
    folder._fs.deleteOnExit(folder._path)
    return path


class ScratchFolder:
    """A new folder from :func:`create_scratch_folder`.

    The library only ever deletes files inside these folders.
    """

    def __init__(self, spark: SparkSession, purpose: str):
        self._spark = spark
        self.path = create_scratch_folder(spark, purpose)

    def at(self, relative_path: str) -> StoragePath:
        """Resolve a relative path inside this folder."""
        if ".." in relative_path.split("/"):
            raise ValueError(f"'{relative_path}' does not lie inside {self.path}")
        return StoragePath(self._spark, f"{self.path}/{relative_path}")

    def remove(self, relative_path: str = "") -> None:
        """Recursively delete ``relative_path`` if it exists. Defaults to the whole folder."""
        target = self.at(relative_path)
        target._fs.delete(target._path, True)


@contextmanager
def temporary_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Like :func:`create_scratch_folder`, but delete the folder when the ``with`` block exits."""
    folder = ScratchFolder(spark, purpose)
    try:
        yield folder.path
    finally:
        folder.remove()


def write_with_metrics(
    frame: DataFrame, write: Callable[[DataFrame], None], **measures: Column
) -> dict[str, Any]:
    """Run a write and return its row count (``rows``) and ``measures``, without a second pass."""
    observation = Observation()
    metric_exprs = (
        expr.alias(name) for name, expr in {"rows": count("*"), **measures}.items()
    )
    with default_settings(frame.sparkSession, CODEGEN_SETTINGS):
        write(frame.observe(observation, *metric_exprs))
    return observation.get


def partitioned_write_context(
    spark: SparkSession, partition_by: Sequence[str]
) -> AbstractContextManager:
    """Return a context manager that enables concurrent file writers for a partitioned write.

    Wrap every partitioned write in it: Spark reads the setting during both planning and execution,
    and fails if a write on another thread changes it in between.
    """
    return default_settings(spark, _CONCURRENT_WRITER_SETTINGS if partition_by else {})


def write_parquet(
    frame: DataFrame,
    path: str,
    *partition_by: str,
    mode: str = "overwrite",
    **options: str,
) -> int:
    """Overwrite a whole Parquet folder or append to it, and return the number of rows written."""

    def write(df: DataFrame) -> None:
        writer = df.write.options(partitionOverwriteMode="static", **options)
        with partitioned_write_context(df.sparkSession, partition_by):
            writer.parquet(path, mode, list(partition_by))

    return write_with_metrics(frame, write)["rows"]


class MaterializedResult(NamedTuple):
    """A materialized DataFrame with its row count and observed metrics."""

    frame: DataFrame
    rows: int
    measures: dict[str, Any]


def materialize(
    frame: DataFrame, purpose: str, **measures: Column
) -> MaterializedResult:
    """Write a DataFrame to shared scratch space, computing bounded-size aggregates in the same pass.

    This truncates the lineage in a way that survives executor loss, and gives the optimizer
    accurate size statistics.
    """
    return _materialize_at(
        frame, create_scratch_folder(frame.sparkSession, purpose), measures
    )


@contextmanager
def temporary_table(
    frame: DataFrame, purpose: str, **measures: Column
) -> Iterator[MaterializedResult]:
    """Like :func:`materialize`, but delete the files when the ``with`` block exits."""
    with temporary_folder(frame.sparkSession, purpose) as path:
        yield _materialize_at(frame, path, measures)


def _materialize_at(
    frame: DataFrame, path: str, measures: dict[str, Column]
) -> MaterializedResult:
    spark = frame.sparkSession

    def write(df: DataFrame) -> None:
        with default_settings(spark, _SHUFFLE_CLEANUP_SETTINGS):
            df.write.options(**SCRATCH_PARQUET_OPTIONS).parquet(path, "append")

    metrics = write_with_metrics(frame, write, **measures)
    return MaterializedResult(
        spark.read.schema(frame.schema).parquet(path), metrics.pop("rows"), metrics
    )
