"""Fuzzy match misspelt names to a catalogue by edit distance, without a cross join."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    length,
    levenshtein,
    lit,
    substr,
    when,
    xxhash64,
)


def find_fuzzy_matches(
    values: DataFrame, names: DataFrame, max_edits: int
) -> DataFrame:
    """Join each ``values.value`` to its ``names.name`` candidates and add the distance ``edits``.

    ``edits`` is null if the distance exceeds ``max_edits``. Every value produces at least one row,
    and pairs may be duplicated, so group the result by value.

    Each name is split into ``max_edits + 1`` segments, so any match contains at least one segment
    unchanged and only slightly shifted (Pass-Join; Li, Deng, Wang and Feng, 2011). This reduces
    the search to an equi-join on segments with no false negatives.
    """
    num_segments = max_edits + 1

    def with_segment_keys(
        df: DataFrame, text: Column, alignments: list[tuple[int, int, int]]
    ) -> DataFrame:
        """Emit a row with a join key per (segment index, start shift, total length difference)."""
        segment_index, shift, length_diff = (
            col("_placement")[index] for index in range(3)
        )
        name_length = length(text) - length_diff
        bounds = (
            name_length * bound / num_segments
            for bound in (segment_index, segment_index + 1)
        )
        start, end = (floor(bound).cast("int") for bound in bounds)
        segment_key = xxhash64(
            name_length, segment_index, substr(text, start + shift + 1, end - start)
        )
        exploded = df.withColumn(
            "_placement", explode(lit([list(a) for a in alignments]))
        )
        return exploded.withColumn("_piece", segment_key).drop("_placement")

    name_alignments = [(segment_index, 0, 0) for segment_index in range(num_segments)]
    # A match always has an unchanged segment with no more edits than segments on each side of it.
    value_alignments = [
        (segment_index, left_diff, left_diff + right_diff)
        for segment_index in range(num_segments)
        for left_diff in range(-segment_index, segment_index + 1)
        for right_diff in range(
            segment_index - max_edits, max_edits - segment_index + 1
        )
    ]
    name, value = col("name"), col("value")
    edit_distance = levenshtein(value, name)
    return (
        with_segment_keys(values, value, value_alignments)
        .join(with_segment_keys(names, name, name_alignments), "_piece", "left")
        .withColumn("edits", when(edit_distance <= max_edits, edit_distance))
        .drop("_piece")
    )
