"""Apply BPE merges to a word's bytes using Spark's higher-order functions.

Each step merges the adjacent pair with the lowest rank, choosing the leftmost on ties. Ranks are
looked up in a constant map. Spark's map lookup is a linear scan, so the map is split into an array
of small hash buckets.
"""

import heapq
import json
from collections.abc import Callable
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_insert,
    array_min,
    array_position,
    array_prepend,
    array_remove,
    coalesce,
    decode,
    from_json,
    get,
    lit,
    shiftleft,
    shiftright,
    split,
    transform,
    when,
)

# Each part of a word is packed into an integer with three bit fields: the rank of its merge with
# the next part, its byte offset and its token id. The minimum is therefore the next part to merge.
_FIELD_BITS = 21
_NO_ID = (1 << _FIELD_BITS) - 1
_NO_MERGE = _NO_ID << 2 * _FIELD_BITS
_RANK_BUCKETS = 65_521


def rank_map(spark: SparkSession, ranks: dict[bytes, int]) -> Column:
    """Build a literal that maps each mergeable pair of token ids to the merged token's rank.

    Do not reference this column directly inside a lambda. Select it under an alias and use that
    alias once, so the optimizer inlines it and each task receives it as one block of bytes.
    """
    if max(ranks.values()) >= _NO_ID:
        raise ValueError(f"Ranks must be below {_NO_ID}")
    buckets: list[list[tuple[int, int]]] = [[] for _ in range(_RANK_BUCKETS)]
    for piece, rank in ranks.items():
        for split_pos in range(1, len(piece)):
            if piece[:split_pos] in ranks and piece[split_pos:] in ranks:
                pair_key = (
                    ranks[piece[:split_pos]] << _FIELD_BITS | ranks[piece[split_pos:]]
                )
                buckets[pair_key % _RANK_BUCKETS].append(
                    (pair_key, rank << 2 * _FIELD_BITS)
                )
    bucket_array = pa.array([buckets], pa.list_(pa.map_(pa.int64(), pa.int64())))
    return spark.createDataFrame(pa.table({"rank_map": bucket_array})).scalar()


def literal_array(values: list, element_type: str) -> Column:
    """Build a large constant array from JSON, which the optimizer folds into a single literal."""
    return from_json(
        lit(json.dumps(values, separators=(",", ":"))), f"array<{element_type}>"
    )


def fold_merges(word: Column, ranks: dict[bytes, int], merge_ranks: Column) -> Column:
    """Encode the bytes of ``word`` as token ids by applying the merges from :func:`rank_map`."""
    byte_ids = literal_array([ranks[bytes([byte])] for byte in range(256)], "bigint")
    ids = transform(
        split(decode(word, "ISO-8859-1"), ""), lambda b: byte_ids[F.ascii(b)]
    )
    return _let(
        merge_ranks,
        lambda rank_table: _let(
            ids, lambda token_ids: _merge_all(token_ids, rank_table)
        ),
    )


def merge_with_heap(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Apply BPE merges in O(n log n), for words too long for the O(n^2) :func:`fold_merges`."""
    if word in ranks:
        return [ranks[word]]
    # Doubly linked list indexed by start offset: each part's end and the previous part's start.
    part_ends = list(range(1, len(word) + 2))
    prev_starts = list(range(-1, len(word)))
    heap: list[tuple[int, int, int]] = []

    def push_candidate(start: int, end: int) -> None:
        if start >= 0 and end <= len(word) and word[start:end] in ranks:
            heapq.heappush(heap, (ranks[word[start:end]], start, end))

    for start in range(len(word)):
        push_candidate(start, start + 2)
    while heap:
        _, start, end = heapq.heappop(heap)
        middle = part_ends[start]
        if middle and part_ends[middle] == end:
            part_ends[start], part_ends[middle], prev_starts[end] = end, 0, start
            push_candidate(prev_starts[start], end)
            push_candidate(start, part_ends[end])
    return [ranks[word[start:end]] for start, end in enumerate(part_ends[:-1]) if end]


def _merge_all(ids: Column, merge_ranks: Column) -> Column:
    def get_merge_rank(left_id: Column, right_id: Column) -> Column:
        pair_key = shiftleft(left_id, _FIELD_BITS).bitwiseOR(right_id)
        rank = _let(pair_key, lambda key: merge_ranks[key % _RANK_BUCKETS][key])
        return coalesce(rank, lit(_NO_MERGE))

    def get_token_id(part: Column) -> Column:
        return part.bitwiseAND(_NO_ID)

    def merge_at(parts: Column, left_part: Column, index: Column) -> Column:
        prev_part, right_part, next_part = (
            get(parts, i) for i in (index - 2, index, index + 1)
        )
        token_id = shiftright(left_part, 2 * _FIELD_BITS)
        offset_bits = left_part.bitwiseAND(_NO_ID << _FIELD_BITS)
        merged_part = (
            get_merge_rank(token_id, get_token_id(next_part))
            .bitwiseOR(offset_bits)
            .bitwiseOR(token_id)
        )
        updated_prev = get_merge_rank(get_token_id(prev_part), token_id).bitwiseOR(
            prev_part.bitwiseAND(~_NO_MERGE)
        )
        other_parts = reduce(array_remove, (prev_part, left_part, right_part), parts)
        return array_insert(
            array_insert(other_parts, index - 1, updated_prev), index, merged_part
        )

    def merge_lowest_rank(parts: Column, min_part: Column) -> Column:
        index = array_position(parts, min_part).cast("int")
        merged_parts = _let(index, lambda i: merge_at(parts, min_part, i))
        return when(min_part < _NO_MERGE, merged_parts).otherwise(parts)

    def pack_initial_part(token_id: Column, offset: Column) -> Column:
        return (
            get_merge_rank(token_id, get(ids, offset + 1))
            + shiftleft(offset, _FIELD_BITS)
            + token_id
        )

    # Prepend a sentinel that never merges, so every real part has a left neighbour.
    return aggregate(
        ids,
        array_prepend(transform(ids, pack_initial_part), _NO_MERGE | _NO_ID),
        lambda parts, _: _let(
            array_min(parts), lambda min_part: merge_lowest_rank(parts, min_part)
        ),
        lambda parts: transform(
            array_remove(parts, _NO_MERGE | _NO_ID),
            lambda part: get_token_id(part).cast("int"),
        ),
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Emulate a let binding by aggregating over an empty array, so ``value`` is evaluated once."""
    return aggregate(
        array(), value, lambda acc, _: acc, lambda bound_value: body(bound_value)
    )
