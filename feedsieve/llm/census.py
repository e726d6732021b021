"""Compute the corpus-wide count of each fingerprint in every document.

A corpus has about as many fingerprints as words, too many to store one per row. Documents are
therefore hash-partitioned into shards of bounded size. Each shard pre-aggregates its fingerprints
and emits one packed row per hash range. These partial counts are summed per range and returned to
each shard in their original order. A fingerprint costs a few bytes of shuffle and is emitted once
per shard, regardless of its frequency.

Within a range, fingerprints are identified by 32 bits, so collisions inflate about one count in a
thousand. Counts are never underestimated, and equal fingerprints always get the same count.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, octet_length, pmod, xxhash64

from feedsieve.llm.batches import (
    ddl_to_arrow_schema,
    concat_text_bytes,
    find_run_starts,
    split_bytes,
)
from feedsieve.llm.memory import release_freed_buffers
from feedsieve.llm.rows import document_key, sanitize_text

SHARD_BYTES = 6 << 20
#: Counts saturate at this value.
MAX_COUNT = 2**16 - 1

_SHARDS_PER_RANGE = 2


class ShardCounts:
    """Lookup table of corpus-wide counts for one shard's fingerprints."""

    def __init__(self, fingerprints: np.ndarray, counts: np.ndarray):
        self._distinct = _distinct(fingerprints)[0]
        self._counts = counts

    def __getitem__(self, fingerprints: np.ndarray) -> np.ndarray:
        # Search in ascending order for CPU cache locality.
        order = np.argsort(fingerprints)
        counts = np.empty(len(fingerprints), np.uint16)
        counts[order] = self._counts[
            np.searchsorted(self._distinct, fingerprints[order])
        ]
        return counts


def with_corpus_counts(
    docs: DataFrame,
    fingerprint_fn: Callable[[pa.Array], np.ndarray],
    finalize_fn: Callable[[pa.Table, np.ndarray], pa.Table],
    output_ddl: str,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Count fingerprints across all documents, then apply ``finalize_fn`` to each shard.

    Args:
        fingerprint_fn: returns the well-mixed 64-bit hashes to count for a batch of texts.
        finalize_fn: builds a shard's output rows. Receives a table of ``key``, ``text`` and
            ``copies`` (the number of input rows with that id and text), and the counts needed to
            build a :class:`ShardCounts` for their fingerprints.
        output_ddl: DDL of the columns that ``finalize_fn`` returns after the leading ``key``.
    """
    (total_bytes,) = docs.agg(F.sum(octet_length(sanitize_text()) + 64)).first()
    num_shards = max(
        (total_bytes or 0) // shard_bytes + 1,
        docs.sparkSession.sparkContext.defaultParallelism,
    )
    num_ranges = num_shards // _SHARDS_PER_RANGE + 1
    # Both consumers of this DataFrame reuse its single shuffle.
    sharded = (
        docs.select(document_key().alias("key"), sanitize_text().alias("text"))
        .withColumn("shard", pmod(xxhash64("key"), lit(num_shards)))
        .repartition("shard")
        .groupBy("shard", "key", "text")
        .agg(count("*").alias("copies"))
    )
    schema = f"key {sharded.schema['key'].dataType.simpleString()}, {output_ddl}"
    arrow_schema = ddl_to_arrow_schema(schema)

    def count_shard(rows: pa.Table) -> pa.Table:
        partial_counts = _build_partial_counts(
            rows["shard"][0], fingerprint_fn(rows["text"]), num_ranges
        )
        release_freed_buffers()
        return partial_counts

    def finalize_shard(rows: pa.Table, shard_totals: pa.Table) -> pa.Table:
        counts, _ = _unpack(shard_totals.sort_by("hash_range")["counts"], np.uint16)
        result = finalize_fn(rows, counts).cast(arrow_schema)
        release_freed_buffers()
        return result

    totals = (
        sharded.groupBy("shard")
        .applyInArrow(
            count_shard,
            "sender bigint, hash_range bigint, hashes binary, counts binary",
        )
        .groupBy("hash_range")
        .applyInArrow(
            _merge_partial_counts, "sender bigint, hash_range bigint, counts binary"
        )
    )
    return (
        sharded.groupBy("shard")
        .cogroup(totals.groupBy("sender"))
        .applyInArrow(finalize_shard, schema)
    )


def _build_partial_counts(
    shard: pa.Scalar, fingerprints: np.ndarray, num_ranges: int
) -> pa.Table:
    distinct, counts = _distinct(fingerprints)
    hash_range = ((distinct >> 32) * num_ranges >> 32).astype(np.int64)
    bounds = np.append(find_run_starts(hash_range), len(distinct))
    return pa.table(
        {
            "sender": pa.repeat(shard, len(bounds) - 1),
            "hash_range": hash_range[bounds[:-1]],
            "hashes": _pack(distinct.astype(np.uint32), bounds),
            "counts": _pack(np.minimum(counts, MAX_COUNT).astype(np.uint16), bounds),
        }
    )


def _merge_partial_counts(messages: pa.Table) -> pa.Table:
    hashes, bounds = _unpack(messages["hashes"], np.uint32)
    _, inverse = np.unique(hashes, return_inverse=True)
    totals = np.bincount(inverse, _unpack(messages["counts"], np.uint16)[0])
    counts = np.minimum(totals, MAX_COUNT).astype(np.uint16)[inverse]
    return messages.select(["sender", "hash_range"]).append_column(
        "counts", _pack(counts, bounds)
    )


def _distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    sorted_values = np.sort(values)
    starts = find_run_starts(sorted_values)
    return sorted_values[starts], np.diff(starts, append=len(sorted_values))


def _pack(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return split_bytes(values, bounds * values.itemsize).cast(pa.binary())


def _unpack(column: pa.ChunkedArray, dtype: type) -> tuple[np.ndarray, np.ndarray]:
    data, bounds = concat_text_bytes(column, b"")
    return data.view(dtype), bounds // np.dtype(dtype).itemsize
