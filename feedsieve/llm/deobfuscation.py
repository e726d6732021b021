"""Undo leetspeak, letter spacing and repeated letters with a noisy-channel model.

The channel model gives each ambiguous character a set of candidates with costs: ``1`` may be an
``i`` or an ``l``, and the gaps in ``w o r d`` or a repeated letter may be deleted. The candidates
form a lattice, and the Viterbi algorithm finds its most likely path under a character 4-gram model
of the corpus.

All paths converge after three unambiguous letters or an unambiguous word boundary. A text's lattice
therefore splits into short spans that are decoded independently, with the results cached.
"""

import string
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from feedsieve.llm.batches import (
    concat_text_bytes,
    concat_ranges,
    iter_text_slices,
    drop_masked_bytes,
    find_true_runs,
)
from feedsieve.llm.rows import sanitize_text

#: Maps each digit or punctuation character to the letters it commonly replaces.
LOOKALIKES = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "g",
    "7": "t",
    "8": "b",
    "9": "g",
    "!": "i",
    "$": "s",
    "*": "aeiou",
    "+": "t",
    "@": "a",
    "|": "il",
}

# The model's alphabet: a word boundary, a-z, any digit, and four classes of non-ASCII bytes.
_BOUNDARY = 0
_DIGIT = 27
_NON_ASCII = 28
_SYMBOLS = 32
_ORDER = 4
_NUM_CONTEXTS = _SYMBOLS ** (_ORDER - 1)

# Flags for possible substitutions and insertions. A lattice position is a byte plus these flags.
_DISGUISED = 0x100
_LIKELY_SURPLUS = 0x200
_MAYBE_SURPLUS = 0x400
# Channel costs, as negative natural log probabilities.
_SUBSTITUTION_COST = 2.0
_DELETION_COSTS = {_LIKELY_SURPLUS: 0.2, _MAYBE_SURPLUS: 7.0}
_DROPPED = 0xFF

_MAX_GAP_LENGTH = 3
_TEXT_TERMINATOR = b" " * (_MAX_GAP_LENGTH + 1)
_SLICE_BYTES = 1 << 20
_REMEMBERED_LATTICES = 1 << 18
_REMEMBERED_BYTES = 128


def _byte_to_symbol(byte: int) -> int:
    if byte >= 0x80:
        return _NON_ASCII + (0 if byte >= 0xC0 else 1 + byte % 3)
    return _DIGIT if chr(byte).isdigit() else string.ascii_lowercase.find(chr(byte)) + 1


_SYMBOL_TABLE = bytes(map(_byte_to_symbol, range(256)))
_IS_LOOKALIKE = bytes(chr(byte) in LOOKALIKES for byte in range(256))
_DEFAULT_SUBSTITUTIONS = bytes(
    ord(LOOKALIKES.get(chr(byte), chr(byte))[0]) for byte in range(256)
)


def fit_character_model(docs: DataFrame) -> np.ndarray:
    """Fit a 4-gram model on the full texts and return the cost of each symbol in each context.

    Each task emits at most one count per 4-gram of the 32 symbols, so the model's size is fixed.
    An empty corpus yields a uniform distribution.
    """

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_SYMBOLS**_ORDER, np.int64)
        for batch in batches:
            for texts in iter_text_slices(batch["text"], _SLICE_BYTES):
                counts += np.bincount(
                    _encode_ngrams(_normalize_texts(texts)[0]), minlength=len(counts)
                )
        observed = np.flatnonzero(counts)
        yield pa.record_batch({"gram": observed, "count": counts[observed]})

    partial_counts = docs.select(sanitize_text().alias("text")).mapInArrow(
        count_ngrams, "gram long, count long"
    )
    totals = partial_counts.groupBy("gram").agg(F.sum("count").alias("count")).toArrow()
    counts = np.zeros(_SYMBOLS**_ORDER)
    counts[totals["gram"].to_numpy()] = totals["count"].to_numpy()
    return _compute_smoothed_costs(counts.reshape([_SYMBOLS] * _ORDER))


def deobfuscate_texts(docs: DataFrame, character_model: np.ndarray) -> DataFrame:
    """Add a ``restored`` column with the most likely plain form of each full text, lowercased.

    Text is NFKC-normalized, and non-ASCII characters other than letters and marks become periods.
    A null text yields an empty string. Rows are processed independently.
    """
    decoder = Decoder(character_model)

    @arrow_udf("string")
    def restore(texts: pa.Array) -> pa.Array:
        return decoder.restore(texts)

    return docs.withColumn("restored", restore(sanitize_text()))


class Decoder:
    """Deobfuscates texts with a character model, caching decoded lattices."""

    def __init__(self, character_model: np.ndarray):
        self._costs = character_model
        self._decoded: dict[bytes, bytes] = {}

    def restore(self, texts: pa.Array) -> pa.Array:
        restored = map(self._restore_portion, iter_text_slices(texts, _SLICE_BYTES))
        return pa.concat_arrays([pa.array([], pa.string()), *restored])

    def _restore_portion(self, texts: pa.Array) -> pa.Array:
        data, bounds = _normalize_texts(texts)
        in_word = (
            _translate(data, _SYMBOL_TABLE) | _translate(data, _IS_LOOKALIKE)
        ) > 0
        positions = _build_lattice(data, in_word)
        starts, ends = _find_ambiguous_spans(positions > 0xFF, in_word)
        raw = positions.tobytes()
        get_cached = self._decoded.get
        lattices = (
            raw[2 * start : 2 * end]
            for start, end in zip(starts.tolist(), ends.tolist())
        )
        decoded = b"".join(
            [get_cached(lattice) or self._decode(lattice) for lattice in lattices]
        )
        restored = data.copy()
        restored[concat_ranges(starts, ends - starts)] = np.frombuffer(
            decoded, np.uint8
        )
        restored[bounds[1:, None] - 1 - np.arange(len(_TEXT_TERMINATOR))] = _DROPPED
        return drop_masked_bytes(restored, bounds, restored == _DROPPED)

    def _decode(self, lattice: bytes) -> bytes:
        decoded = viterbi_decode(memoryview(lattice).cast("H"), memoryview(self._costs))
        if len(lattice) <= _REMEMBERED_BYTES:
            if len(self._decoded) == _REMEMBERED_LATTICES:
                self._decoded.clear()
            self._decoded[lattice] = decoded
        return decoded


def readings(position: int) -> list[tuple[int, float]]:
    """Return the candidate bytes for a lattice position, each with its channel cost."""
    byte = position & 0xFF
    candidates = [(byte, 0.0)]
    if position & _DISGUISED:
        candidates += [
            (ord(letter), _SUBSTITUTION_COST) for letter in LOOKALIKES[chr(byte)]
        ]
    return candidates + [
        (_DROPPED, cost) for flag, cost in _DELETION_COSTS.items() if position & flag
    ]


def advance_context(context: int, byte: int, costs: memoryview) -> tuple[int, float]:
    """Return the model context after consuming ``byte``, and the cost of that transition."""
    symbol = _SYMBOL_TABLE[byte]
    if byte == _DROPPED or symbol == context == _BOUNDARY:
        return context, 0.0
    ngram = context * _SYMBOLS + symbol
    return ngram % _NUM_CONTEXTS if symbol != _BOUNDARY else _BOUNDARY, costs[ngram]


def viterbi_decode(lattice: memoryview, costs: memoryview) -> bytes:
    """Return the lowest-cost path, one byte per position. Spans without letters are unchanged."""
    original = bytes(position & 0xFF for position in lattice)
    if not original.islower():
        return original
    # The lowest-cost path ending in each context, as a linked list starting from its last byte.
    paths: dict[int, tuple[float, tuple]] = {_BOUNDARY: (0.0, ())}
    for position in lattice:
        next_paths: dict[int, tuple[float, tuple]] = {}
        for byte, channel_cost in readings(position):
            for context, (cost, path) in paths.items():
                next_context, model_cost = advance_context(context, byte, costs)
                total_cost = cost + channel_cost + model_cost
                if (
                    next_context not in next_paths
                    or total_cost < next_paths[next_context][0]
                ):
                    next_paths[next_context] = total_cost, (byte, path)
        paths = next_paths
    _, path = min(paths.values(), key=lambda entry: entry[0])
    backtrace = bytearray()
    while path:
        byte, path = path
        backtrace.append(byte)
    return bytes(reversed(backtrace))


def _normalize_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    lowered = [
        unicodedata.normalize("NFKC", text).lower() for text in texts.to_pylist()
    ]
    normalized = pc.replace_substring_regex(
        pa.array(lowered), r"[^\x00-\x7f\p{L}\p{M}]", "."
    )
    return concat_text_bytes(normalized, _TEXT_TERMINATOR)


def _translate(data: np.ndarray, table: bytes) -> np.ndarray:
    return np.frombuffer(data.tobytes().translate(table), np.uint8)


def _encode_ngrams(data: np.ndarray) -> np.ndarray:
    symbols = np.append(np.zeros(_ORDER - 1, np.int32), _translate(data, _SYMBOL_TABLE))
    ngrams = np.zeros(len(data), np.int32)
    for offset in range(_ORDER):
        ngrams = ngrams * _SYMBOLS + symbols[offset : offset + len(data)]
    return ngrams


def _compute_smoothed_costs(counts: np.ndarray) -> np.ndarray:
    """Compute Witten-Bell smoothed costs, truncating each context at the start of its word."""
    counts[..., _BOUNDARY, _BOUNDARY] = 0
    probs = np.full(_SYMBOLS, 1 / _SYMBOLS)
    for order in range(1, _ORDER + 1):
        freqs = counts.sum(axis=tuple(range(_ORDER - order)))
        backoff = probs
        num_types = np.maximum((freqs > 0).sum(axis=-1, keepdims=True), 1)
        probs = (freqs + num_types * backoff) / (
            freqs.sum(axis=-1, keepdims=True) + num_types
        )
        for axis in range(1, order - 1):
            after_boundary = (slice(None),) * axis + (_BOUNDARY,)
            probs[after_boundary] = backoff[after_boundary[1:]]
    return np.float32(-np.log(probs)).ravel()


def _build_lattice(data: np.ndarray, in_word: np.ndarray) -> np.ndarray:
    """Tag each byte with flags marking it as a possible substitution or insertion."""
    positions = data.astype(np.uint16)
    lookalikes = np.flatnonzero(_translate(data, _IS_LOOKALIKE).view(bool))
    is_punctuation = _translate(data[lookalikes], _SYMBOL_TABLE) == _BOUNDARY
    positions[lookalikes] |= _DISGUISED
    positions[lookalikes[is_punctuation]] |= _LIKELY_SURPLUS

    letters = _translate(data, _DEFAULT_SUBSTITUTIONS)
    repeats = (
        (letters[1:] == letters[:-1])
        & (letters[1:] >= ord("a"))
        & (letters[1:] <= ord("z"))
    )
    starts, ends = find_true_runs(repeats)
    run_flags = np.where(ends - starts > 1, _LIKELY_SURPLUS, _MAYBE_SURPLUS).astype(
        np.uint16
    )
    positions[concat_ranges(starts + 1, ends - starts)] |= np.repeat(
        run_flags, ends - starts
    )

    starts, ends = find_true_runs(in_word)
    gaps = ends[:-1]
    widths = starts[1:] - ends[:-1]
    is_single_char = ends - starts == 1
    is_spaced = is_single_char[:-1] & is_single_char[1:] & (widths <= _MAX_GAP_LENGTH)
    positions[concat_ranges(gaps[is_spaced], widths[is_spaced])] |= _LIKELY_SURPLUS
    positions[
        gaps[~is_spaced & (widths == 1) & (data[gaps] > ord(" "))]
    ] |= _MAYBE_SURPLUS
    return positions


def _find_ambiguous_spans(
    is_ambiguous: np.ndarray, in_word: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and ends of ambiguous spans, including their in-word n-gram context."""
    carries_context = is_ambiguous | in_word
    left_context = is_ambiguous.copy()
    right_context = is_ambiguous.copy()
    for _ in range(_ORDER - 1):
        left_context[:-1] |= left_context[1:] & in_word[:-1]
        right_context[1:] |= right_context[:-1] & carries_context[:-1]
    in_span = left_context | right_context
    span_continues = in_span[:-1] & in_span[1:] & carries_context[:-1]
    starts = np.flatnonzero(in_span & ~np.append(False, span_continues))
    return starts, np.flatnonzero(in_span & ~np.append(span_continues, False)) + 1
