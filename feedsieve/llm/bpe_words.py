r"""Pre-tokenize texts into words for byte-level BPE.

The output matches the standard pre-tokenization pattern below, but is vectorized over a whole batch
by comparing the classes of adjacent characters::

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+
"""

import sys

import numpy as np
import pyarrow as pa
import regex

from feedsieve.llm.batches import concat_text_bytes, split_bytes

_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
_OTHER, _LETTER, _NUMBER, _SPACE = range(4)


class WordSplitter:
    """Pre-tokenizer backed by a lookup table from code point to character class."""

    def __init__(self) -> None:
        code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
        all_chars = code_points.tobytes().decode("utf-32-le", "surrogatepass")
        self._classes = np.full(len(code_points), _OTHER, np.uint8)
        for char_class, pattern in (
            (_LETTER, r"\p{L}+"),
            (_NUMBER, r"\p{N}+"),
            (_SPACE, r"\p{WSpace}+"),
        ):
            for match in regex.finditer(pattern, all_chars):
                self._classes[match.start() : match.end()] = char_class

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return a flat array of UTF-8 words and the offsets that delimit each text's words."""
        data, byte_bounds = concat_text_bytes(texts, b"")
        code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
        offsets = np.flatnonzero(np.append(data & 0xC0 != 0x80, True))
        is_text_start = np.zeros(len(offsets), bool)
        is_text_start[np.searchsorted(offsets, byte_bounds)] = True

        classes = self._classes.take(code_points)
        is_space = classes == _SPACE
        # The last whitespace character before a word is split off on its own, unless it is a
        # plain space, which becomes the word's prefix.
        is_last_space = is_space[:-1] & ~is_space[1:] & ~is_text_start[1:-1]
        is_word_start = is_text_start.copy()
        is_word_start[1:-1] |= (classes[1:] != classes[:-1]) & ~(
            is_last_space & (code_points[:-1] == ord(" "))
        )
        is_word_start[:-2] |= is_last_space

        apostrophes = np.flatnonzero(is_word_start[:-1] & (code_points == ord("'")))
        for suffix in _CONTRACTIONS:
            matches = apostrophes
            for distance, letter in enumerate(suffix, 1):
                matches = matches[~is_text_start[matches + distance]]
                matches = matches[code_points[matches + distance] == ord(letter)]
            is_word_start[matches + 1], is_word_start[matches + len(suffix) + 1] = (
                False,
                True,
            )
        starts = offsets[is_word_start]
        return split_bytes(data, starts), np.searchsorted(starts, byte_bounds)
