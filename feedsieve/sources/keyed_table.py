"""A table that stores the latest row per key, maintained by upserts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, isnull, lit, pmod, struct, xxhash64

from feedsieve.operators.ranking import get_latest_per_key
from feedsieve.sources.versioned import VersionedTable
from feedsieve.storage import StoragePath, materialize


class KeyedTable:
    """A versioned table with one row per key, bucketed by a hash of the key.

    A merge rewrites only the affected buckets and commits them atomically. A point lookup reads
    a single bucket.

    Args:
        key: primary key column; must not be null.
        order_by: non-null ordering columns. A row with greater values replaces the stored row.
        buckets: bucket count for a new table. An existing table keeps its original count.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: str,
        order_by: Sequence[str],
        *,
        buckets: int,
    ):
        self._spark = spark
        self._table = VersionedTable(spark, path)
        self._key = key
        self._order = order_by
        self._layout = StoragePath(spark, f"{path}/_buckets")
        self._buckets = (
            int(self._layout.read_text()) if self._layout.exists() else buckets
        )

    def merge(self, updates_df: DataFrame) -> int:
        """Upsert the latest row per key and return the number of rows inserted or updated.

        Stale and duplicate rows are ignored, so batches can be replayed or arrive out of order.
        """
        if not self._layout.exists():
            self._layout.write_text(str(self._buckets))
        version = self._table.next_version()
        latest_df = get_latest_per_key(updates_df, [self._key], self._order)
        bucket = self._bucket_of(col(self._key))
        upserts_df = self._newer_than_stored(latest_df) if version else latest_df
        changes = materialize(upserts_df, "merge", buckets=collect_set(bucket))
        combined_df = changes.frame
        if version:
            if not changes.rows:
                return 0
            existing_df = self._table.read(parts=set(changes.measures["buckets"]))
            combined_df = combined_df.unionByName(existing_df)
        # Each key has at most two rows here, so one shuffle by bucket covers the merge and write.
        bucketed_df = combined_df.withColumn("_bucket", bucket).repartitionById(
            self._buckets, "_bucket"
        )
        merged_df = get_latest_per_key(bucketed_df, ["_bucket", self._key], self._order)
        self._table.replace_parts(merged_df, "_bucket", version)
        return changes.rows

    def read(self) -> DataFrame:
        """Return all rows."""
        return self._table.read()

    def get(self, key: str | int) -> DataFrame:
        """Return the row for ``key``, or an empty DataFrame if there is none."""
        lookup_key = lit(key).cast(
            self._table.read(parts=()).schema[self._key].dataType
        )
        bucket = self._spark.range(1).select(self._bucket_of(lookup_key)).first()[0]
        return self._table.read(parts={bucket}).filter(col(self._key) == lookup_key)

    def _bucket_of(self, key: Column) -> Column:
        return pmod(xxhash64(key), lit(self._buckets)).cast("int")

    def _newer_than_stored(self, updates_df: DataFrame) -> DataFrame:
        sort_key = struct(*self._order)
        existing_df = self.read().select(self._key, sort_key.alias("_stored"))
        return (
            updates_df.join(existing_df, self._key, "left")
            .filter(isnull("_stored") | (sort_key > col("_stored")))
            .select(*updates_df.columns)
        )
