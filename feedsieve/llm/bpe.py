"""Byte-level BPE using Spark's higher-order functions, producing the same ids as tiktoken.

Merging is expensive, but most of a corpus consists of relatively few distinct words. These are
counted and encoded once, and their token ids are broadcast as a size-limited lookup table. Each
task splits its texts into words and looks them up. The remaining rare words are encoded within the
task, so neither texts nor ids are ever shuffled.
"""

import base64
import os
from collections.abc import Iterator, Sequence
from itertools import accumulate, repeat
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrow_udf,
    coalesce,
    col,
    flatten,
    floor,
    get,
    isnull,
    log2,
    octet_length,
    transform,
    when,
    xxhash64,
)

from feedsieve.llm.batches import iter_text_slices
from feedsieve.llm.bpe_merges import (
    fold_merges,
    literal_array,
    merge_with_heap,
    rank_map,
)
from feedsieve.llm.bpe_words import WordSplitter
from feedsieve.llm.memory import release_freed_buffers, release_unused_memory
from feedsieve.llm.rows import pack_rows, unpack_rows, sanitize_text
from feedsieve.operators.summary import create_small_dataframe
from feedsieve.storage import temporary_table

#: Maximum number of frequent words to pre-encode and broadcast. Affects performance only.
MAX_BROADCAST_WORDS = 1_000_000

_SHARED_WORD_BYTES, _FOLDED_WORD_BYTES = 32, 256
_SLICE_BYTES = 2 << 20
_MAX_UNMERGED_COUNTS = 500_000
_SPARK_HASH_SEED = 42


class Vocabulary:
    """A mapping of token bytes to ranks. A token's rank is both its merge priority and its id."""

    def __init__(self, ranks: dict[bytes, int]):
        if missing := [byte for byte in range(256) if bytes([byte]) not in ranks]:
            raise ValueError(
                f"A byte-level vocabulary needs every byte, but lacks {missing[0]}"
            )
        self.ranks = ranks
        self.pieces: list[bytes | None] = [None] * (max(ranks.values()) + 1)
        for piece, rank in ranks.items():
            self.pieces[rank] = piece


def load_vocabulary(file_name: str, directory: str | None = None) -> Vocabulary:
    """Read a ``.tiktoken`` file from a local directory, which defaults to ``$TOKENIZER_DIR``."""
    lines = (
        Path(directory or os.environ["TOKENIZER_DIR"], file_name)
        .read_bytes()
        .splitlines()
    )
    entries = (line.split() for line in lines if line)
    return Vocabulary({base64.b64decode(piece): int(rank) for piece, rank in entries})


def encode(
    docs: DataFrame, vocabulary: Vocabulary, shared_words: int = MAX_BROADCAST_WORDS
) -> DataFrame:
    """Tokenize each row's full ``text`` into an ``ids`` column, without special tokens.

    Null and empty texts produce no ids. Rows are encoded independently, so duplicate rows and nulls
    in other columns are allowed. Merges of equal rank are applied leftmost first.
    """
    ranks, splitter = vocabulary.ranks, WordSplitter()
    merge_ranks = rank_map(docs.sparkSession, ranks)
    with temporary_table(_count_repeated_words(docs, splitter), "word-counts") as (
        counts_df,
        _,
        _,
    ):
        broadcast_words = _broadcast_table(
            _build_word_table(
                _select_most_frequent(counts_df, shared_words), ranks, merge_ranks
            )
        )

    @arrow_udf("array<struct<ids array<int>, word binary>>")
    def split_into_segments(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        lookup = _WordLookup(broadcast_words.value, ranks)
        for batch in batches:
            for texts in iter_text_slices(batch, _SLICE_BYTES):
                yield lookup.stretches(*splitter.split(texts))

    def encode_segment(segment: Column) -> Column:
        return coalesce(
            segment["ids"], fold_merges(segment["word"], ranks, col("ranks"))
        )

    segmented_df = pack_rows(
        docs, stretches=split_into_segments(sanitize_text())
    ).withColumn("ranks", merge_ranks)
    return unpack_rows(
        segmented_df, ids=flatten(transform("stretches", encode_segment))
    )


def decode(ids: Column, vocabulary: Vocabulary) -> Column:
    """Decode an array of token ids to bytes; null for null input. Unknown ids become U+FFFD."""
    return _concat_pieces(ids, vocabulary.pieces)


def pack_ids(ids: Column, vocabulary: Vocabulary) -> Column:
    """Pack token ids as little-endian 32-bit integers, the format that training jobs read."""
    return _concat_pieces(
        ids, [rank.to_bytes(4, "little") for rank in range(len(vocabulary.pieces))]
    )


def _concat_pieces(ids: Column, pieces: Sequence[bytes | None]) -> Column:
    base64_pieces = [
        None if piece is None else base64.b64encode(piece).decode() for piece in pieces
    ]
    # Only strings can be concatenated in linear time. The casts preserve the underlying bytes.
    lookup_table = literal_array(base64_pieces, "binary").cast("array<string>")
    token_pieces = transform(ids, lambda token_id: get(lookup_table, token_id))
    return array_join(token_pieces, "", "\ufffd").cast("binary")


def _count_repeated_words(docs: DataFrame, splitter: WordSplitter) -> DataFrame:
    """Return each short ``word`` that occurs more than once in the corpus, with its ``count``."""

    def merge_counts(partial_counts: list[pa.Table]) -> pa.Table:
        totals = (
            pa.concat_tables(partial_counts)
            .group_by("values", False)
            .aggregate([("counts", "sum")])
        )
        return totals.rename_columns({"counts_sum": "counts"})

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_counts: list[pa.Table] = []
        for texts in (
            text_slice
            for batch in batches
            for text_slice in iter_text_slices(batch[0], _SLICE_BYTES)
        ):
            words = splitter.split(texts)[0].cast(pa.binary())
            partial_counts.append(pa.Table.from_struct_array(words.value_counts()))
            if sum(map(len, partial_counts)) > _MAX_UNMERGED_COUNTS:
                yield from merge_counts(partial_counts).to_batches()
                partial_counts.clear()
        yield from merge_counts(partial_counts).to_batches() if partial_counts else ()
        partial_counts.clear()
        release_freed_buffers()

    return (
        docs.select(sanitize_text().alias("text"))
        .mapInArrow(count_words, "values binary, counts bigint")
        .filter(octet_length("values") <= _SHARED_WORD_BYTES)
        .groupBy(col("values").alias("word"))
        .agg(F.sum("counts").alias("count"))
        .filter(col("count") > 1)
    )


def _select_most_frequent(counts_df: DataFrame, limit: int) -> DataFrame:
    """Select up to ``limit`` of the most frequent words, using a histogram to avoid a sort."""
    count_bucket = floor(8 * log2("count"))
    histogram = dict(
        sorted(counts_df.groupBy(count_bucket).count().collect(), reverse=True)
    )
    running_totals = zip(histogram, accumulate(histogram.values()))
    return counts_df.filter(
        count_bucket.isin(
            [bucket for bucket, total in running_totals if total <= limit]
        )
    ).select("word")


def _build_word_table(
    words_df: DataFrame, ranks: dict[bytes, int], merge_ranks: Column
) -> DataFrame:
    """Build a table of ``ids`` for the given words and all vocabulary pieces, sorted by ``hash``."""
    spark = words_df.sparkSession
    merged_ids = fold_merges(col("word"), ranks, col("ranks"))
    ids = when(isnull("id"), merged_ids).otherwise(array("id"))
    return (
        words_df.join(
            create_small_dataframe(spark, ranks.items(), "word binary, id int"),
            "word",
            "full",
        )
        .withColumn("hash", xxhash64("word"))
        .repartitionByRange(spark.sparkContext.defaultParallelism, "hash")
        .sortWithinPartitions("hash")
        .withColumn("ranks", merge_ranks)
        .select("hash", "word", ids.alias("ids"))
    )


def _broadcast_table(df: DataFrame) -> Broadcast:
    """Broadcast a size-limited DataFrame as a single-chunk Arrow table, keeping no Python copy."""
    spark = df.sparkSession
    release_unused_memory(spark)
    broadcast = spark.sparkContext.broadcast(df.toArrow().combine_chunks())
    release_unused_memory(spark)
    return broadcast


class _WordLookup:
    """Per-task lookup of token ids in the broadcast word table."""

    def __init__(self, table: pa.Table, ranks: dict[bytes, int]):
        (batch,) = table.to_batches()
        self._hashes = batch["hash"].to_numpy()
        self._words = batch["word"]
        self._ids = batch["ids"]
        self._ranks = ranks

    def stretches(self, words: pa.Array, text_offsets: np.ndarray) -> pa.Array:
        """Split each text into segments: either ``ids`` of known words or one ``word`` to encode."""
        encoded = words.dictionary_encode()
        ids = self._look_up(encoded.dictionary).take(encoded.indices)
        is_known = ids.is_valid().to_numpy(zero_copy_only=False)
        miss_indices = np.flatnonzero(~is_known)
        segment_offsets = np.unique(
            np.concatenate([text_offsets, miss_indices, miss_indices + 1])
        )
        segment_starts = segment_offsets[:-1]
        known_ids = pa.ListArray.from_arrays(
            ids.offsets.take(segment_offsets),
            ids.values,
            mask=pa.array(~is_known[segment_starts]),
        )
        words_to_encode = words.take(
            pa.array(segment_starts, mask=is_known[segment_starts])
        ).cast(pa.binary())
        segments = pa.StructArray.from_arrays(
            [known_ids, words_to_encode], ["ids", "word"]
        )
        return pa.ListArray.from_arrays(
            np.int32(np.searchsorted(segment_offsets, text_offsets)), segments
        )

    def _look_up(self, distinct_words: pa.Array) -> pa.Array:
        """Return each word's token ids, or null if it must be encoded by :func:`fold_merges`."""
        words = distinct_words.to_numpy(zero_copy_only=False)
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, words, repeat(_SPARK_HASH_SEED)), "u8"
        )
        row_indices = np.searchsorted(self._hashes[:-1], hashes.view(np.int64))
        is_miss = pc.not_equal(self._words.take(row_indices), distinct_words).to_numpy(
            zero_copy_only=False
        )
        cached_ids = self._ids.take(pa.array(row_indices, mask=is_miss))
        long_word_indices = np.flatnonzero(
            pc.binary_length(distinct_words).to_numpy() > _FOLDED_WORD_BYTES
        )
        merged_ids = [
            merge_with_heap(word, self._ranks) for word in words[long_word_indices]
        ]
        take_indices = np.arange(len(distinct_words))
        take_indices[long_word_indices] = len(distinct_words) + np.arange(
            len(long_word_indices)
        )
        return pa.concat_arrays(
            [cached_ids, pa.array(merged_ids, cached_ids.type)]
        ).take(take_indices)
