"""Skew-tolerant window functions over each key's preceding or following rows.

A window partitioned by key would sort all of a hot key's rows in one task. Instead, hot keys are
range-partitioned into slices, each slice gets its own window, and one summary row per slice
propagates results across slice boundaries. The boundaries affect only load balance, not the result.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    expr,
    get,
    greatest,
    lit,
    max_by,
    min_by,
    row_number,
    shiftright,
    sort_array,
    struct,
    when,
    xxhash64,
)

from feedsieve.storage import MaterializedResult, materialize

MIN_SLICE_ROWS = 200_000
_MAX_SLICES = 16_384
_SAMPLES_PER_SLICE = 16
# Each search tree node has a fan-out of 2^5, so the tree has at most three levels.
_BITS_PER_NODE = 5
_SLICE = "_slice"
_IS_CUT = "_is_cut"
_KEY_HASH = "_key_hash"


@dataclass(frozen=True)
class RunningSum:
    """The sum of a value over preceding rows (following rows if ``later``); 0 if there are none."""

    value: Column
    later: bool = False

    def over(self, column: str, window: WindowSpec) -> Column:
        def sum_up_to(end: int) -> Column:
            window_frame = window.rowsBetween(Window.unboundedPreceding, end)
            return coalesce(F.sum(column).over(window_frame), lit(0))

        # Subtract, because Spark takes quadratic time for a frame from the current row to the end.
        return (
            sum_up_to(Window.unboundedFollowing) - sum_up_to(0)
            if self.later
            else sum_up_to(-1)
        )

    def summary(self, sort_key: Column) -> Column:
        return F.sum(self.value)

    def merge(self, within_slice: Column, cross_slice: Column) -> Column:
        return within_slice + coalesce(cross_slice, lit(0))


@dataclass(frozen=True)
class NearestNonNull:
    """The nearest non-null value in preceding rows (following rows if ``later``), or null."""

    value: Column
    later: bool = False

    def over(self, column: str, window: WindowSpec) -> Column:
        return expr(f"{'lead' if self.later else 'lag'}(`{column}`) IGNORE NULLS").over(
            window
        )

    def summary(self, sort_key: Column) -> Column:
        agg_func = min_by if self.later else max_by
        return agg_func(self.value, when(self.value.isNotNull(), sort_key))

    def merge(self, within_slice: Column, cross_slice: Column) -> Column:
        return coalesce(within_slice, cross_slice)


@dataclass(frozen=True)
class RunningMax:
    """The maximum non-null value over preceding rows; null if there is none."""

    value: Column

    def over(self, column: str, window: WindowSpec) -> Column:
        return F.max(column).over(window.rowsBetween(Window.unboundedPreceding, -1))

    def summary(self, sort_key: Column) -> Column:
        return F.max(self.value)

    def merge(self, within_slice: Column, cross_slice: Column) -> Column:
        return greatest(within_slice, cross_slice)


Measure = RunningSum | NearestNonNull | RunningMax


class Timeline:
    """A per-key row ordering, with hot keys range-partitioned into slices of similar size.

    Slice boundaries come from a bounded sample of the ``materialized`` rows. They can be reused
    for any DataFrame with the same key and sort columns.

    Args:
        key: the partition key column; must be non-null in every scanned DataFrame.
        order_by: non-null columns that together define a strict total order within each key.
        min_slice_rows: the approximate row count below which a key is not split.
    """

    def __init__(
        self,
        materialized: MaterializedResult,
        key: str,
        order_by: Sequence[str],
        *,
        min_slice_rows: int = MIN_SLICE_ROWS,
    ):
        self._key = key
        self._order = list(order_by)
        self._position = struct(*order_by)
        self._slice_bits = 0
        if materialized.rows > min_slice_rows:
            boundaries = self._choose_cuts(
                materialized.frame,
                max(min_slice_rows, materialized.rows // _MAX_SLICES),
            )
            # Materialize the boundaries so that every use sees the same sample.
            self._cuts, _, metrics = materialize(boundaries, "cuts", last=F.max(_SLICE))
            self._slice_bits = (metrics["last"] or 0).bit_length()

    def scan(self, rows: DataFrame, **measures: Measure) -> DataFrame:
        """Add a column per measure, computed over the key's rows strictly before or after each row.

        The result retains two helper columns, so scanning it again, even after a filter, needs no
        additional shuffle or sort.
        """
        if _SLICE not in rows.columns:
            rows = self._with_slice(rows)
        inputs = rows.withColumns(
            {name: measure.value for name, measure in measures.items()}
        )
        # Partitioning by _IS_CUT lets Spark push a later filter on it below the shuffle.
        slice_window = Window.partitionBy(self._key, _IS_CUT, _SLICE)
        scanned = _apply_measures(inputs, measures, slice_window, self._order)
        if not self._slice_bits:
            return scanned
        # Safe to broadcast: at most two rows per boundary, and the number of boundaries is capped.
        cross_slice = broadcast(self._carried(rows, measures))
        merged = {
            name: measure.merge(col(name), col("_beyond")[name])
            for name, measure in measures.items()
        }
        joined = scanned.join(cross_slice, [self._key, _SLICE], "left")
        return joined.withColumns(merged).drop("_beyond")

    def _carried(self, rows: DataFrame, measures: Mapping[str, Measure]) -> DataFrame:
        """For each slice of a hot key, compute the measures over preceding or following slices."""
        summaries = (
            rows.filter(_IS_CUT)
            .groupBy(self._key, _SLICE)
            .agg(
                *(m.summary(self._position).alias(name) for name, m in measures.items())
            )
        )
        cross_slice = _apply_measures(
            summaries, measures, Window.partitionBy(self._key), [_SLICE]
        )
        return cross_slice.select(self._key, _SLICE, struct(*measures).alias("_beyond"))

    def _choose_cuts(self, rows: DataFrame, rows_per_slice: int) -> DataFrame:
        """Use every nth sampled row of a key as a slice boundary; infrequent keys get none."""
        samples_per_slice = min(_SAMPLES_PER_SLICE, rows_per_slice)
        rank = col("rank")
        return (
            rows.select(
                xxhash64(self._key).alias(_KEY_HASH), self._position.alias("start")
            )
            .sample(samples_per_slice / rows_per_slice, seed=0)
            .withColumn(
                "rank",
                row_number().over(Window.partitionBy(_KEY_HASH).orderBy("start")),
            )
            .filter(rank % samples_per_slice == 0)
            .select(
                _KEY_HASH, (rank / samples_per_slice).cast("int").alias(_SLICE), "start"
            )
        )

    def _with_slice(self, rows: DataFrame) -> DataFrame:
        """Assign each row's slice by binary search over its key's boundaries, one bit at a time.

        One broadcast join per search tree level fetches the boundaries for the next few bits.
        """
        if not self._slice_bits:
            return rows.withColumns({_SLICE: lit(0), _IS_CUT: lit(False)})
        rows = rows.withColumns({_SLICE: lit(0), _KEY_HASH: xxhash64(self._key)})
        first_boundaries = self._cuts.filter(col(_SLICE) == 1)
        hot_keys = first_boundaries.select(_KEY_HASH, lit(True).alias(_IS_CUT))
        rows = rows.join(broadcast(hot_keys), _KEY_HASH, "left")
        for lowest_bit in reversed(range(0, self._slice_bits, _BITS_PER_NODE)):
            rows = rows.join(
                broadcast(self._nodes(lowest_bit)), [_KEY_HASH, _SLICE], "left"
            )
            for bit in reversed(
                range(lowest_bit, min(lowest_bit + _BITS_PER_NODE, self._slice_bits))
            ):
                candidate = col(_SLICE) + (1 << bit)
                start = get(
                    "_starts",
                    shiftright(candidate, lowest_bit) % (1 << _BITS_PER_NODE) - 1,
                )
                slice_id = when(start <= self._position, candidate).otherwise(
                    col(_SLICE)
                )
                rows = rows.withColumn(_SLICE, slice_id)
            rows = rows.drop("_starts")
        return rows.drop(_KEY_HASH)

    def _nodes(self, lowest_bit: int) -> DataFrame:
        """Build one search tree level, mapping each slice id prefix to its candidate boundaries."""
        stride = 1 << lowest_bit
        offset = col(_SLICE) % (stride << _BITS_PER_NODE)
        return (
            self._cuts.filter((offset > 0) & (offset % stride == 0))
            .groupBy(_KEY_HASH, (col(_SLICE) - offset).alias(_SLICE))
            .agg(sort_array(collect_list("start")).alias("_starts"))
        )


def with_running_totals(
    materialized: MaterializedResult, order_by: Sequence[str], **amounts: Column
) -> DataFrame:
    """Add each amount's global cumulative sum, including the current row.

    ``order_by`` must define a strict total order. Uses a single-key timeline to avoid sorting a
    large input in one task.
    """
    single_key = materialized._replace(
        frame=materialized.frame.withColumn("_all", lit(True))
    )
    preceding_sums = {name: RunningSum(amount) for name, amount in amounts.items()}
    scanned = Timeline(single_key, "_all", order_by).scan(
        single_key.frame, **preceding_sums
    )
    totals = ((col(name) + amount).alias(name) for name, amount in amounts.items())
    return scanned.select(*materialized.frame.columns, *totals)


def _apply_measures(
    rows: DataFrame,
    measures: Mapping[str, Measure],
    partition_spec: WindowSpec,
    order_by: Sequence[str],
) -> DataFrame:
    """Replace each measure's input column with its result over the ordered window."""
    window = partition_spec.orderBy(*order_by)
    return rows.withColumns(
        {name: m.over(name, window) for name, m in measures.items()}
    )
