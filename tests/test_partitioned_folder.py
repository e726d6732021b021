"""Compaction and deletion rewrite only the affected partitions and recover from interruption."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from feedsieve.sources.partitioned import PartitionedFolder
from feedsieve.storage import ScratchFolder


@pytest.fixture
def folder(spark):
    """Create three partitions: IDs 0-24 in five files, 25-29 in one, and 30-49 in one."""
    partitions = {
        "scattered": (0, 25, 1, 5),
        "tidy": (25, 30, 1, 1),
        "large": (30, 50, 1, 1),
    }
    batches = [
        spark.range(*range_args).withColumn("part", lit(name))
        for name, range_args in partitions.items()
    ]
    partitioned_folder = PartitionedFolder(spark, batches[0].schema, "part")
    for batch_df in batches:
        partitioned_folder.append(batch_df)
    return partitioned_folder


def files(folder, partition="*"):
    paths = Path(folder.path.removeprefix("file:")).parent.rglob(
        f"part={partition}/*.parquet"
    )
    return {path: pq.read_metadata(path).num_rows for path in paths}


def ids(folder):
    return sorted(row.id for row in folder.read().collect())


def test_compaction_minimizes_file_count_and_is_idempotent(folder):
    tidy_files = files(folder, "tidy")
    folder.compact(10)
    compacted_files = files(folder)
    assert folder.file_counts() == {"scattered": 3, "tidy": 1, "large": 2}
    assert max(compacted_files.values()) == 10 and files(folder, "tidy") == tidy_files
    folder.compact(10)
    assert files(folder) == compacted_files and ids(folder) == list(range(50))


def test_compaction_recovers_from_interrupted_file_swap(folder, monkeypatch):
    original_remove = ScratchFolder.remove

    def remove_then_fail(self, inner=""):
        original_remove(self, inner)
        if inner.endswith(".parquet"):
            raise OSError("made-up failure")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up"):
        patch.setattr(ScratchFolder, "remove", remove_then_fail)
        folder.compact(10)
    assert ids(folder) == list(range(50))
    assert sorted(files(folder).values()) == [5, 5, 10, 10, 10, 10]


def test_delete_rewrites_only_affected_partitions(folder):
    scattered_files = files(folder, "scattered")
    is_expired = col("id").between(25, 39)
    assert folder.delete(lambda df: df.withColumn("expired", is_expired)) == (15, 35)
    assert (
        files(folder, "scattered") == scattered_files
        and sum(files(folder).values()) == 35
    )
    assert folder.file_counts() == {"scattered": 5, "large": 1}
