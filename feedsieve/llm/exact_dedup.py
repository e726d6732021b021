"""Skew-aware exact deduplication, using only Spark built-ins.

A Misra-Gries summary finds candidate hot digests. Their exact counts and the ids to keep are
broadcast, so their other rows are marked as duplicates without a shuffle. The remaining rows are
shuffled by digest, and no group holds more than ``1 / (num_counters + 1)`` of the input.

Texts are duplicates if they are identical after lowercasing A-Z; null equals the empty string. The
row with the largest ``doc_id`` in each group is kept, with null ids ranked last. If several rows
share that id, exactly one of them is kept.
"""

import string

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc_nulls_last,
    isnotnull,
    lit,
    sha2,
    translate,
    unhex,
)

from feedsieve.llm.heavy_hitters import misra_gries
from feedsieve.llm.rows import pack_rows, row_hash, unpack_rows, sanitize_text
from feedsieve.storage import MaterializedResult, materialize

#: Upper bound on the number of digests to broadcast.
DEFAULT_NUM_COUNTERS = 8192


def mark_exact_duplicates(
    docs: DataFrame, num_counters: int = DEFAULT_NUM_COUNTERS
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256`` per input row."""
    digests = _materialize_digests(docs)
    flagged = _flag_hot_duplicates(digests.frame, digests, num_counters)
    hot_duplicates = flagged.filter("beaten").select(
        "doc_id", "keep_id", "group_size", lit(False).alias("kept"), "digest"
    )
    group_window = _dedup_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = flagged.filter(~col("beaten")).select(
        "doc_id",
        F.max("doc_id").over(group_window).alias("keep_id"),
        coalesce("group_size", count("*").over(group_window)).alias("group_size"),
        (F.row_number().over(_dedup_window()) == 1).alias("kept"),
        "digest",
    )
    marked = hot_duplicates.unionByName(ranked)
    return marked.withColumn("text_sha256", _lower_ascii(F.hex("digest"))).drop(
        "digest"
    )


def drop_exact_duplicates(
    docs: DataFrame, num_counters: int = DEFAULT_NUM_COUNTERS
) -> DataFrame:
    """Deduplicate ``docs`` by text, leaving the retained rows unchanged."""
    packed = pack_rows(docs, doc_id=col("doc_id"), digest=_compute_digest())
    candidates = _flag_hot_duplicates(
        packed, _materialize_digests(docs), num_counters
    ).filter(~col("beaten"))
    row_number = F.row_number().over(_dedup_window(row_hash()))
    return unpack_rows(
        candidates.withColumn("place", row_number).filter(col("place") == 1)
    )


def find_hot_digests(digests: MaterializedResult, num_counters: int) -> DataFrame:
    """Return ``keep_id`` and ``group_size`` for each hot ``digest``.

    A digest is hot if it is duplicated and covers more than ``1 / (num_counters + 1)`` of the rows.
    """
    summary = misra_gries(digests.frame, col("digest"), digests.rows, num_counters)
    candidates = broadcast(summary.select(col("item").alias("digest")))
    return (
        digests.frame.join(candidates, "digest", "left_semi")
        .groupBy("digest")
        .agg(F.max("doc_id").alias("keep_id"), count("*").alias("group_size"))
        .filter(col("group_size") > max(1, digests.rows // (num_counters + 1)))
    )


def _flag_hot_duplicates(
    df: DataFrame, digests: MaterializedResult, num_counters: int
) -> DataFrame:
    """Set ``beaten`` on rows of a hot digest whose ``doc_id`` differs from its ``keep_id``.

    Uses a broadcast join to avoid shuffling ``df``.
    """
    hot_digests = materialize(find_hot_digests(digests, num_counters), "winners").frame
    is_duplicate = isnotnull("group_size") & ~col("doc_id").eqNullSafe(col("keep_id"))
    return df.join(broadcast(hot_digests), "digest", "left").withColumn(
        "beaten", is_duplicate
    )


def _materialize_digests(docs: DataFrame) -> MaterializedResult:
    return materialize(
        docs.select("doc_id", _compute_digest().alias("digest")), "digests"
    )


def _compute_digest() -> Column:
    return unhex(sha2(_lower_ascii(sanitize_text()), 256))


def _lower_ascii(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _dedup_window(*tie_breakers: Column) -> WindowSpec:
    return Window.partitionBy("digest").orderBy(
        desc_nulls_last("doc_id"), *tie_breakers
    )
