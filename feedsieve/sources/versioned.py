"""Versioned Parquet tables with atomic commits, for clusters without Delta Lake."""

from __future__ import annotations

import json
import uuid
from collections.abc import Collection, Mapping, Sequence
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from feedsieve.storage import StoragePath, partitioned_write_context


class Snapshot(NamedTuple):
    """The schema and data folders of a table at a given version."""

    version: int
    schema: StructType
    folders: Sequence[str]


class VersionedTable:
    """A table in which each version, numbered from 0, is a manifest listing its data folders.

    Each change is written to a new folder and committed by renaming its manifest into place.
    Readers never see partial writes, failed writes leave the table unchanged, and earlier versions
    stay readable. A write fails if another was committed after it started. Use a single writer on
    object stores, where renames do not provide mutual exclusion. Files are never deleted.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path.rstrip("/")

    def next_version(self) -> int:
        """Return the version number of the next commit, or 0 if the table does not exist."""
        manifest_names = StoragePath(self._spark, f"{self._path}/_versions").children()
        return (
            int(manifest_names[-1].removesuffix(".json")) + 1 if manifest_names else 0
        )

    def read(
        self, version: int | None = None, parts: Collection[int] | None = None
    ) -> DataFrame:
        """Read a version (the latest by default), optionally only the partitions in ``parts``."""
        snapshot = self._snapshot(version)
        folders = [
            f"{self._path}/{folder}"
            for folder in snapshot.folders
            if parts is None or _parse_part_number(folder) in parts
        ]
        if not folders:
            columns = (
                lit(None).cast(f.dataType).alias(f.name) for f in snapshot.schema
            )
            return self._spark.range(0).select(*columns)
        return self._spark.read.schema(snapshot.schema).parquet(*folders)

    def overwrite(
        self, df: DataFrame, options: Mapping[str, Any] | None = None
    ) -> None:
        """Commit a new version containing only the rows in ``df``."""
        version = self.next_version()
        self._commit(Snapshot(version, df.schema, [self._write(df, options)]))

    def append(self, df: DataFrame, options: Mapping[str, Any] | None = None) -> None:
        """Commit a new version that appends ``df`` to the existing rows."""
        version = self.next_version()
        existing_folders = self._folders_before(version, df)
        self._commit(
            Snapshot(version, df.schema, [*existing_folders, self._write(df, options)])
        )

    def replace_parts(self, df: DataFrame, partition_column: str, version: int) -> None:
        """Commit a new version that overwrites only the partitions present in ``df``.

        The partition number is used only in folder names and is not added to the schema. To avoid
        lost updates, pass the :meth:`next_version` obtained before reading the rows to replace.
        """
        data_df = df.drop(partition_column)
        existing_folders = self._folders_before(version, data_df)
        folder = self._write(df, None, partition_column)
        partition_names = StoragePath(self._spark, f"{self._path}/{folder}").children()
        replaced_partitions = {_parse_part_number(name) for name in partition_names}
        retained_folders = [
            path
            for path in existing_folders
            if _parse_part_number(path) not in replaced_partitions
        ]
        self._commit(
            Snapshot(
                version,
                data_df.schema,
                retained_folders + [f"{folder}/{name}" for name in partition_names],
            )
        )

    def _folders_before(self, version: int, df: DataFrame) -> Sequence[str]:
        if version == 0:
            return []
        snapshot = self._snapshot(version - 1)
        table_schema = snapshot.schema.simpleString()
        incoming_schema = df.schema.simpleString()
        if table_schema != incoming_schema:
            raise ValueError(
                f"Table {self._path} holds {table_schema} and cannot take {incoming_schema}"
            )
        return snapshot.folders

    def _write(
        self, df: DataFrame, options: Mapping[str, Any] | None, *partition_by: str
    ) -> str:
        folder = f"data/{uuid.uuid4().hex}"
        writer = df.write.options(**(options or {})).partitionBy(*partition_by)
        with partitioned_write_context(df.sparkSession, partition_by):
            writer.parquet(f"{self._path}/{folder}")
        return folder

    def _listing(self, version: int) -> StoragePath:
        return StoragePath(self._spark, f"{self._path}/_versions/{version:010d}.json")

    def _snapshot(self, version: int | None) -> Snapshot:
        if version is None:
            version = max(self.next_version() - 1, 0)
        manifest = self._listing(version)
        if not manifest.exists():
            raise FileNotFoundError(f"Table {self._path} has no version {version}")
        metadata = json.loads(manifest.read_text())
        return Snapshot(
            version, StructType.fromJson(metadata["schema"]), metadata["folders"]
        )

    def _commit(self, snapshot: Snapshot) -> None:
        metadata = {"schema": snapshot.schema.jsonValue(), "folders": snapshot.folders}
        temp_manifest = StoragePath(
            self._spark, f"{self._path}/_versions/_{uuid.uuid4().hex}.json"
        )
        temp_manifest.write_text(json.dumps(metadata))
        temp_manifest.move_to(self._listing(snapshot.version))


def _parse_part_number(folder: str) -> int | None:
    _, separator, number = folder.rpartition("=")
    return int(number) if separator else None
