"""Find overlaps and gaps among each key's intervals without a pairwise self-join."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    explode,
    inline,
    isnotnull,
    length,
    lit,
    sequence,
    struct,
    when,
)

from feedsieve.operators.lookup import join_lookup
from feedsieve.operators.timeline import (
    MIN_SLICE_ROWS,
    RunningMax,
    Timeline,
    RunningSum,
)
from feedsieve.storage import materialize


def find_overlaps(
    intervals: DataFrame, *, min_slice_rows: int = MIN_SLICE_ROWS
) -> DataFrame:
    """Return the intervals that overlap at least one other interval with the same key.

    ``intervals`` has the non-null columns ``key``, ``id`` (unique), ``label``, ``start`` and
    ``end`` (exclusive), with ``start < end``. The result has ``key``, ``id``, ``label``,
    ``overlaps`` (the number of overlapping intervals) and ``least_other`` (their minimum label).
    A key with n intervals generates O(n log n) rows across the cluster, even if all overlap.
    """
    ranked = materialize(_rank_by_start(intervals, min_slice_rows), "overlaps").frame
    base_cols = ["key", "id", "label", "overlaps"]

    # Interval A overlaps a later-starting B if and only if B's rank is in (A.rank, A.reach].
    # Decompose that range into segment tree blocks of 1, 2, 4, ... ranks, exactly one of which
    # contains B's rank. Each block then only needs its minimum label per role (A or B).
    blocks = ranked.select(
        *base_cols, "rank", "reach", explode(_levels(col("reach"))).alias("level")
    )
    block_entries = blocks.select(
        *base_cols, "level", inline(_segment_tree_blocks())
    ).filter(isnotnull("block"))
    min_labels = block_entries.groupBy("key", "level", "block").agg(
        F.min(when(col("reaches"), col("label"))).alias("least_reaching"),
        F.min(when(~col("reaches"), col("label"))).alias("least_inside"),
    )
    other_label = when(col("reaches"), col("least_inside")).otherwise(
        col("least_reaching")
    )
    matched_blocks = materialize(min_labels.dropna(), "overlaps").frame
    return (
        join_lookup(
            block_entries, matched_blocks, ["key", "level", "block"], spread_by="id"
        )
        .filter(isnotnull("least_inside"))
        .groupBy(*base_cols)
        .agg(F.min(other_label).alias("least_other"))
    )


def find_gaps(
    intervals: DataFrame, *, min_slice_rows: int = MIN_SLICE_ROWS
) -> DataFrame:
    """Return the uncovered ranges between each key's intervals.

    See :func:`find_overlaps` for the input schema. The result has ``key``, the gap's ``start`` and
    ``end``, and the labels of the adjacent intervals as ``before`` and ``after``.
    """
    materialized = materialize(intervals, "gaps")
    timeline = Timeline(
        materialized, "key", ["start", "label", "id"], min_slice_rows=min_slice_rows
    )
    return (
        timeline.scan(materialized.frame, covered=RunningMax(struct("end", "label")))
        .filter(col("covered.end") < col("start"))
        .select("key", "covered.end", "start", "covered.label", "label")
        .toDF("key", "start", "end", "before", "after")
    )


def _rank_by_start(intervals: DataFrame, min_slice_rows: int) -> DataFrame:
    """Rank each key's intervals with a sweep line and keep those that have overlaps.

    ``rank`` is the 1-based position by start; ``reach`` is the rank of the last interval that
    starts before this one ends. ``overlaps`` counts the intervals up to ``reach``, excluding this
    one and any that had ended by its start.
    """
    endpoints = array(
        struct(col("end").alias("time"), lit(0).alias("opens")),
        struct(col("start").alias("time"), lit(1).alias("opens")),
    )
    events = intervals.select("key", "id", "label", inline(endpoints))
    events = materialize(events, "overlaps")
    is_start = col("opens")
    timeline = Timeline(
        events, "key", ["time", "opens", "id"], min_slice_rows=min_slice_rows
    )
    return (
        timeline.scan(
            events.frame, started=RunningSum(is_start), ended=RunningSum(1 - is_start)
        )
        .groupBy("key", "id", "label")
        .agg(
            (F.min("started") + 1).alias("rank"),
            F.max("started").alias("reach"),
            (F.max("started") - F.min("ended") - 1).alias("overlaps"),
        )
        .filter(col("overlaps") > 0)
    )


def _levels(max_rank: Column) -> Column:
    """Return the segment tree levels (log2 block sizes) needed for ranks up to ``max_rank``."""
    return sequence(lit(0), length(F.bin(max_rank)) - 1)


def _segment_tree_blocks() -> Column:
    """Return the block containing an interval's rank and the boundary blocks of (rank, reach].

    A boundary block is needed only if its sibling is outside the range; otherwise their parent
    block on the next level covers both.
    """

    def get_block_index(rank: Column) -> Column:
        return call_function("shiftright", rank, col("level"))

    def build_entry(block: Column, is_range_block: bool) -> Column:
        return struct(block.alias("block"), lit(is_range_block).alias("reaches"))

    rank_block = get_block_index(col("rank"))
    first = rank_block + 1
    last = get_block_index(col("reach") + 1) - 1
    return array(
        build_entry(rank_block, False),
        build_entry(when((first <= last) & (first % 2 == 1), first), True),
        build_entry(when((first <= last) & (last % 2 == 0), last), True),
    )
