"""Tests for versioned and keyed tables, incremental loads, the archive and scratch storage."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col, lit

from feedsieve import Validator, validations_for
from feedsieve.operators.summary import create_small_dataframe
from feedsieve.operators.validation import union_outcomes
from feedsieve.plans.incremental import IncrementalLoad
from feedsieve.plans.retry import RunStopped, StopOnce
from feedsieve.policies.ingest.loads import backfill_month, write_archive
from feedsieve.policies.standard import STANDARD_VALIDATOR
from feedsieve.policies.tables import policy_records
from feedsieve.sources.keyed_table import KeyedTable
from feedsieve.sources.versioned import VersionedTable
from feedsieve.storage import SHARED_FOLDER_SETTING, create_scratch_folder
from tests.support import record, write_tables


def collect_sorted_tuples(df):
    return sorted(map(tuple, df.collect()))


def test_earlier_versions_stay_readable(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    table.append(spark.range(1))
    table.append(spark.range(1, 2))
    table.overwrite(spark.range(5, 6))
    assert [collect_sorted_tuples(table.read(version)) for version in range(3)] == [
        [(0,)],
        [(0,), (1,)],
        [(5,)],
    ]
    with pytest.raises(FileNotFoundError):
        table.read(3)


def test_failed_write_or_schema_mismatch_leaves_table_unchanged(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    table.overwrite(spark.range(1))
    with pytest.raises((PySparkException, Py4JJavaError)):
        table.overwrite(
            spark.range(0, 4, 1, 4).filter(assert_true(col("id") < 3).isNull())
        )
    with pytest.raises(ValueError, match="cannot take"):
        table.append(spark.range(1).toDF("other"))
    assert (table.next_version(), collect_sorted_tuples(table.read())) == (1, [(0,)])


def test_commit_fails_on_concurrent_write_conflict(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    stale_version = table.next_version()
    table.append(spark.range(1))
    with pytest.raises(FileExistsError):
        table.replace_parts(
            spark.range(5, 6).withColumn("part", lit(0)), "part", stale_version
        )
    assert collect_sorted_tuples(table.read()) == [(0,)]


def test_merge_keeps_latest_rows_and_rewrites_only_affected_buckets(spark, tmp_path):
    def open_table(num_buckets):
        return KeyedTable(spark, str(tmp_path), "key", ["time"], buckets=num_buckets)

    def make_df(*rows):
        return create_small_dataframe(spark, rows, "key bigint, time int, value string")

    assert open_table(4).merge(make_df(*((key, 5, "first") for key in range(40)))) == 40
    original_files = set(open_table(4).read().inputFiles())
    reopened = open_table(9)
    updates_df = make_df((1, 4, "late"), (2, 6, "newer"), (2, 7, "newest"))
    assert [reopened.merge(updates_df), reopened.merge(updates_df)] == [1, 0]
    assert len(original_files - set(reopened.read().inputFiles())) == 1
    assert reopened.read().count() == 40
    actual = [collect_sorted_tuples(reopened.get(key)) for key in (1, 2, 99)]
    assert actual == [[(1, 5, "first")], [(2, 7, "newest")], []]


def test_interrupted_load_is_not_visible_until_retry_completes(spark, tmp_path):
    validator = Validator(validations_for({"value": ["positive"]}))
    load = IncrementalLoad(
        spark, str(tmp_path), validator, file_column="file", record_column="id"
    )
    rows = [(1, 20, 1), (2, 20, 0), (3, 30, 1), (4, 10, 0)]
    landed_df = create_small_dataframe(spark, rows, "id int, file int, value int")

    def read_loaded_rows():
        return collect_sorted_tuples(
            union_outcomes(*load.read()).select("id", "outcome", "load_run")
        )

    assert load.run(landed_df.filter("file = 20")) == 1
    with pytest.raises(RunStopped):
        load.run(landed_df.filter("file >= 20"), on_write=StopOnce())
    assert read_loaded_rows() == [(1, "ok", 1), (2, "ko", 1)]
    assert [load.run(landed_df), load.run(landed_df)] == [2, 0]
    assert read_loaded_rows() == [
        (1, "ok", 1),
        (2, "ko", 1),
        (3, "ok", 2),
        (4, "ko", 2),
    ]


@pytest.mark.parametrize(
    ("rule", "kept"), [("notNull", [1, 2, 3]), ("validPlate", [1])]
)
def test_backfill_overwrites_only_target_month_partition(spark, tmp_path, rule, kept):
    rows = [record(1, "2025-02-28 23:59:59"), record(2, "2025-03-01")]
    rows.append(record(3, "2025-03-31 23:59:59", vehicle_make="4x4"))
    records_df = policy_records(spark, write_tables(tmp_path, policy_records=rows))
    archive = tmp_path / "archive"

    def get_february_mtimes():
        return {file: file.stat().st_mtime_ns for file in archive.glob("*2025-02/*")}

    write_archive(records_df, STANDARD_VALIDATOR, str(archive))
    mtimes_before = get_february_mtimes()
    new_validator = Validator(validations_for({"vehicle_make": [rule]}))
    for _ in range(2):
        backfill_month(records_df, new_validator, str(archive), "2025-03")
    assert mtimes_before and get_february_mtimes() == mtimes_before
    assert (
        sorted(row.record_id for row in spark.read.parquet(str(archive)).collect())
        == kept
    )


def test_scratch_folder_is_created_under_shared_folder(spark, tmp_path):
    conf = {SHARED_FOLDER_SETTING: str(tmp_path)}
    session = SimpleNamespace(sparkContext=spark.sparkContext, conf=conf)
    scratch_dir = Path(create_scratch_folder(session, "test"))
    assert scratch_dir.parent == tmp_path and scratch_dir.is_dir()


def test_cluster_requires_shared_folder_setting():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        create_scratch_folder(
            SimpleNamespace(sparkContext=cluster_context, conf={}), "test"
        )
