"""Deduplicate substrings across the corpus, using an FM-index per shard.

Searching every shard for every document would take quadratic time. Instead, the corpus is sharded
by content, so that all occurrences of a word window land in the same shard:

1. A window's anchor is the minimum hash of its word n-grams. Documents are split into overlapping
   pieces whose windows share an anchor, which is the piece's shard key. To avoid skew, windows with
   a very frequent anchor are routed individually by their own hash.
2. Anchors are counted across the corpus. A piece whose anchor occurs once cannot have a match and
   is not shuffled.
3. Each shard indexes its distinct pieces and queries the index with them. Windows whose matching
   statistic reaches their full length are duplicates, and all but the earliest are reported.
4. The reported spans are joined back to their documents, and the words in them are removed.

The index compares the actual words, so hashes only determine where a window is looked up.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    count,
    explode,
    lit,
    octet_length,
    pmod,
    struct,
    transform,
    when,
)

from feedsieve.llm.batches import (
    WordBatch,
    ddl_to_arrow_schema,
    covered,
    hash_ngrams,
    concat_ranges,
    find_run_starts,
    iter_text_slices,
    drop_masked_bytes,
    find_true_runs,
)
from feedsieve.llm.census import SHARD_BYTES, ShardCounts, with_corpus_counts
from feedsieve.llm.fm_index import SEPARATOR, FmIndex
from feedsieve.llm.rows import document_key, pack_rows, unpack_rows, sanitize_text
from feedsieve.operators.lookup import join_lookup
from feedsieve.storage import materialize, temporary_table

#: An anchor with this many occurrences is a hot key that could overload a shard.
FREQUENT_ANCHOR_THRESHOLD = 8192

_PIECE_WINDOWS = 32
_PIECES_DDL = "start int, route bigint, piece_key binary, piece string"
_MATCHES_DDL = "piece_key binary, first {place}, matches array<struct<start int, end int, earliest boolean>>"
_REMOVAL_RESULT_DDL = "struct<text string, words bigint, removed bigint, spans array<struct<start int, end int>>>"


def remove_duplicate_substrings(
    docs: DataFrame,
    window: int = 50,
    *,
    shard_bytes: int = SHARD_BYTES,
    frequent_anchor: int = FREQUENT_ANCHOR_THRESHOLD,
) -> DataFrame:
    """Remove from ``text`` every sequence of ``window`` words that also occurs earlier.

    An occurrence is earlier if it is in a document with a smaller id, or starts at a lower offset
    in the same document. Duplicates are detected on the original input, before any removal. Words
    are removed with their trailing whitespace, and the rest of the text is unchanged. Adds
    ``n_words`` (before removal), ``n_removed`` and ``removed_spans``, where each span has a
    ``start`` and an exclusive ``end`` word offset.

    Every row is returned, and null text stays null. Rows with a null id sort last. Different texts
    with the same id are ordered by hash. Rows with the same id and text are treated as one document
    and get the same result.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    pieces = with_corpus_counts(
        docs,
        lambda texts: _Windows(WordBatch(texts), window).fingerprints,
        partial(
            _extract_candidate_pieces, window=window, frequent_anchor=frequent_anchor
        ),
        _PIECES_DDL,
        shard_bytes,
    )
    with temporary_table(pieces, "pieces", size=F.sum(octet_length("piece"))) as stored:
        n_shards = (stored.measures["size"] or 0) // shard_bytes + 1
        n_shards = max(n_shards, docs.sparkSession.sparkContext.defaultParallelism)
        duplicates = materialize(
            _find_duplicate_spans(stored.frame, window, n_shards), "repeats"
        ).frame

    @arrow_udf(_REMOVAL_RESULT_DDL)
    def remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
        results = []
        for batch in iter_text_slices(texts, SHARD_BYTES):
            results.append(_remove_spans(batch, spans[: len(batch)]))
            spans = spans[len(batch) :]
        return pa.concat_arrays(results)

    text = col("row.text")
    docs_with_spans = pack_rows(docs, key=document_key()).join(
        duplicates, "key", "left"
    )
    return unpack_rows(
        docs_with_spans.withColumn(
            "cut", remove_spans(sanitize_text("row.text"), "spans")
        ),
        text=when(text.isNotNull(), col("cut.text")),
        n_words=col("cut.words"),
        n_removed=col("cut.removed"),
        removed_spans=col("cut.spans"),
    )


class _Windows:
    """The word windows in a batch of texts, identified by first word index, and their anchors."""

    def __init__(self, words: WordBatch, window: int):
        ngram_size = max(1, window * 2 // 5)
        n_ngrams = window - ngram_size + 1
        self.word_hashes = words.hashes()
        self.counts = np.maximum(words.counts - window + 1, 0)
        self.starts = concat_ranges(words.bounds[:-1], self.counts)
        hashes = hash_ngrams(self.word_hashes, ngram_size)
        self.anchors = _rolling_extreme(np.minimum, hashes, n_ngrams)[self.starts]
        # An n-gram is an anchor if its hash equals the maximum anchor of the windows containing it.
        padded_anchors = np.zeros(len(hashes) + n_ngrams - 1, np.uint64)
        padded_anchors[self.starts + n_ngrams - 1] = self.anchors
        self.fingerprints = hashes[
            hashes == _rolling_extreme(np.maximum, padded_anchors, n_ngrams)
        ]


def _rolling_extreme(reducer: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """Compute the rolling minimum or maximum over ``width`` consecutive values."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = reducer(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _extract_candidate_pieces(
    rows: pa.Table, counts: np.ndarray, window: int, frequent_anchor: int
) -> pa.Table:
    """Split a shard's documents into pieces, keeping those whose anchor occurs more than once."""
    words = WordBatch(rows["text"])
    windows = _Windows(words, window)
    window_docs = np.repeat(np.arange(len(rows)), windows.counts)
    run_starts = find_run_starts(windows.anchors, window_docs)
    run_ends = np.append(run_starts[1:], len(window_docs))[: len(run_starts)]
    occurrences = ShardCounts(windows.fingerprints, counts)[windows.anchors[run_starts]]
    stride = np.where(occurrences >= frequent_anchor, 1, _PIECE_WINDOWS)
    n_pieces = np.where(occurrences > 1, -((run_starts - run_ends) // stride), 0)
    run = np.repeat(np.arange(len(run_starts)), n_pieces)
    first = (
        run_starts[run]
        + concat_ranges(np.zeros_like(run_starts), n_pieces) * stride[run]
    )
    last = np.minimum(first + stride[run], run_ends[run]) - 1

    start = windows.starts[first]
    doc_index = window_docs[first]
    shard_keys = windows.anchors[first]
    if (is_hot_key := stride[run] == 1).any():
        shard_keys[is_hot_key] = hash_ngrams(windows.word_hashes, window)[
            start[is_hot_key]
        ]
    data = words.data.tobytes()
    offsets = (
        words.starts[start].tolist(),
        words.ends[windows.starts[last] + window - 1].tolist(),
    )
    pieces = [data[begin:end] for begin, end in zip(*offsets)]
    return pa.table(
        {
            "key": rows["key"].take(doc_index),
            "start": (start - words.bounds[doc_index]).astype(np.int32),
            "route": shard_keys.view(np.int64),
            "piece_key": pa.array(map(xxhash.xxh3_128_digest, pieces), pa.binary()),
            "piece": pa.array(pieces, pa.string()),
        }
    )


def _find_duplicate_spans(pieces: DataFrame, window: int, n_shards: int) -> DataFrame:
    """Return the word ``spans`` to remove for each document ``key``. Spans may overlap."""
    position = struct("key", "start")
    distinct = pieces.groupBy(
        "piece_key", pmod("route", lit(n_shards)).alias("shard")
    ).agg(
        F.first("piece").alias("piece"),
        F.min(position).alias("first"),
        count("*").alias("copies"),
    )
    schema = _MATCHES_DDL.format(place=distinct.schema["first"].dataType.simpleString())
    arrow_schema = ddl_to_arrow_schema(schema)
    matches = distinct.groupBy("shard").applyInArrow(
        lambda shard: _search_shard(shard, window).cast(arrow_schema), schema
    )

    def to_document_span(match: Column) -> Column:
        return struct(
            *((col("start") + match[name]).alias(name) for name in ("start", "end"))
        )

    duplicates = F.filter(
        "matches", lambda match: ~match["earliest"] | (position != col("first"))
    )
    return (
        join_lookup(
            pieces.select("key", "start", "piece_key"),
            matches,
            "piece_key",
            spread_by="key",
        )
        .select("key", explode(transform(duplicates, to_document_span)).alias("span"))
        .groupBy("key")
        .agg(collect_list("span").alias("spans"))
    )


def _search_shard(pieces: pa.Table, window: int) -> pa.Table:
    """Find each piece's ``matches``: word spans in which every window occurs more than once.

    A match is flagged ``earliest`` if its windows first occur in the first copy of the piece.
    """
    positions = pieces.select(["first"]).flatten().flatten()
    sort_keys = [(name, "ascending") for name in positions.column_names]
    pieces = pieces.take(pc.sort_indices(positions, sort_keys))
    words = WordBatch(pieces["piece"])
    symbols = np.insert(
        words.encoded().indices.to_numpy() + 1, words.bounds[1:], SEPARATOR
    )
    has_copies = np.repeat(pieces["copies"].to_numpy() > 1, words.counts + 1)
    lengths, rows = FmIndex(symbols, has_copies, window).matching_statistics(
        symbols, occurrences=2
    )

    hits = np.flatnonzero(lengths == window)
    unique, duplicate, earliest = range(3)
    kind = np.full(len(symbols), unique, np.int8)
    kind[hits] = duplicate
    kind[hits[np.unique(rows[hits], return_index=True)[1]]] = earliest
    run_starts = find_run_starts(kind)
    is_match = kind[run_starts[:-1]] != unique
    starts = run_starts[:-1][is_match]
    ends = run_starts[1:][is_match] + window - 1

    piece_bounds = words.bounds + np.arange(len(pieces) + 1)
    bounds = np.searchsorted(starts, piece_bounds)
    offsets = np.repeat(piece_bounds[:-1], np.diff(bounds))
    matches = pa.StructArray.from_arrays(
        [
            np.int32(starts - offsets),
            np.int32(ends - offsets),
            kind[starts] == earliest,
        ],
        ["start", "end", "earliest"],
    )
    matches_by_piece = pa.ListArray.from_arrays(np.int32(bounds), matches)
    result = pieces.select(["piece_key", "first"]).append_column(
        "matches", matches_by_piece
    )
    return result.filter(np.diff(bounds) > 0)


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    words = WordBatch(texts)
    offsets = np.repeat(
        words.bounds[:-1], spans.value_lengths().fill_null(0).to_numpy()
    )
    span_bounds = (offsets + field.to_numpy() for field in spans.flatten().flatten())
    is_removed = covered(len(words), *span_bounds)
    # Insert a False sentinel after each text so that runs in adjacent texts do not merge.
    starts, ends = find_true_runs(np.insert(is_removed, words.bounds[1:], False))
    bounds = np.searchsorted(starts, words.bounds + np.arange(len(texts) + 1))
    doc_index = np.repeat(np.arange(len(texts)), np.diff(bounds))
    starts, ends = starts - doc_index, ends - doc_index

    text_ends = words.text_bounds[1:]
    byte_ends = np.minimum(
        np.append(words.starts, len(words.data))[ends], text_ends[doc_index]
    )
    drop_mask = covered(len(words.data), words.starts[starts], byte_ends)
    drop_mask[text_ends - 1] = True
    merged_spans = pa.StructArray.from_arrays(
        [np.int32(bound - words.bounds[doc_index]) for bound in (starts, ends)],
        ["start", "end"],
    )
    return pa.StructArray.from_arrays(
        [
            drop_masked_bytes(words.data, words.text_bounds, drop_mask),
            words.counts,
            np.diff(np.searchsorted(np.flatnonzero(is_removed), words.bounds)),
            pa.ListArray.from_arrays(np.int32(bounds), merged_spans),
        ],
        ["text", "words", "removed", "spans"],
    )
