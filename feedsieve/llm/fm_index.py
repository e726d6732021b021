"""An FM-index over integer symbols with vectorized batch search (Ferragina and Manzini).

It stores neither the text nor the suffix array. The Burrows-Wheeler transform is held in a
bit-packed wavelet tree, and the longest common prefix (LCP) array lets a search that
fails fall back to a shorter match (Ohlebusch, Gog and Kügel, 2010).
"""

import numpy as np

#: Terminates each sequence in an index and must not occur anywhere else.
SEPARATOR = 0


class RankBitVector:
    """A packed bit vector with constant-time rank queries (set bits before a position)."""

    def __init__(self, bits: np.ndarray):
        padded = np.zeros((len(bits) // 64 + 1) * 64, bool)
        padded[: len(bits)] = bits
        self._words = np.packbits(padded, bitorder="little").view("<u8")
        popcounts = np.bitwise_count(self._words)
        self._ones_through = np.cumsum(popcounts, dtype=np.int32)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        word_idx = positions >> 6
        high_bits = self._words.take(word_idx) >> (positions & 63).view(np.uint64)
        return self._ones_through.take(word_idx) - np.bitwise_count(high_bits)


class WaveletTree:
    """A symbol sequence stored as one bit vector per level of a balanced tree over the alphabet.

    On each level all left children precede all right children (Claude and Navarro's wavelet matrix
    layout), so no pointers are needed. Levels start from the least significant bit, which puts the
    leaves in symbol order.
    """

    def __init__(self, symbols: np.ndarray):
        self._levels: list[tuple[RankBitVector, int]] = []
        for level in range(int(symbols.max()).bit_length()):
            is_right = (symbols >> level & 1).astype(bool)
            left = symbols.compress(~is_right)
            self._levels.append((RankBitVector(is_right), len(left)))
            symbols = np.append(left, symbols.compress(is_right))

    def sorted_place(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count entries less than each symbol, plus equal ones before its position (LF mapping)."""
        for level, (bits, left_size) in enumerate(self._levels):
            ones = bits.rank(positions)
            zeros = positions - ones
            positions = zeros + (symbols >> level & 1) * (left_size + ones - zeros)
        return positions * (symbols >> len(self._levels) == 0)


class FmIndex:
    """An FM-index over sequences, supporting matches of up to ``max_depth`` symbols.

    Args:
        symbols: the concatenated sequences, each terminated by ``SEPARATOR``.
        duplicate_mask: flags the positions of sequences that represent multiple copies.
    """

    def __init__(self, symbols: np.ndarray, duplicate_mask: np.ndarray, max_depth: int):
        suffixes = _build_suffix_array(symbols, max_depth)
        self._size, self._depth = len(symbols), max_depth
        self._transform = WaveletTree(symbols[suffixes - 1])
        self._doubled = RankBitVector(duplicate_mask[suffixes])
        self._common = _build_lcp_array(symbols, suffixes, max_depth)
        self._enclosing = _find_lcp_intervals(self._common, max_depth)

    def matching_statistics(
        self, symbols: np.ndarray, occurrences: int = 1
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a backward search for query sequences in the same layout as the indexed ones.

        Returns, for each position, the length of the longest match that starts there and occurs at
        least ``occurrences`` times (1 or 2), and the first row of its suffix array interval.
        Matches with the same length and row are identical.
        """
        lengths = np.zeros(len(symbols), np.int32)
        rows = np.zeros(len(symbols), np.int64)
        positions = np.flatnonzero(symbols == SEPARATOR) - 1
        interval = np.repeat([[0], [self._size]], len(positions), axis=1)
        match_len = np.zeros(len(positions), np.int64)
        while (active := symbols[positions] != SEPARATOR).any():
            positions = positions[active]
            interval = interval[:, active]
            match_len = match_len[active]
            self._shorten(
                interval,
                match_len,
                np.flatnonzero(match_len == self._depth),
                by_one=True,
            )
            pending = np.arange(len(positions))
            while pending.size:
                extended = self._transform.sorted_place(
                    symbols[positions[pending]].astype(np.int64),
                    interval.take(pending, axis=1),
                )
                weighted_bounds = extended + self._doubled.rank(extended)
                found = weighted_bounds[1] - weighted_bounds[0] >= occurrences
                interval[:, pending[found]] = extended[:, found]
                match_len[pending[found]] += 1
                pending = pending[~found & (match_len[pending] > 0)]
                self._shorten(interval, match_len, pending, by_one=False)
            lengths[positions], rows[positions] = match_len, interval[0]
            positions = positions - 1
        return lengths, rows

    def _shorten(
        self,
        interval: np.ndarray,
        match_len: np.ndarray,
        indices: np.ndarray,
        by_one: bool,
    ) -> None:
        """Truncate the selected matches in place, by one symbol or until their intervals widen."""
        low, high = interval[:, indices]
        boundary = np.where(self._common[low] >= self._common[high], low, high)
        match_len[indices] = (
            match_len[indices] - 1 if by_one else self._common[boundary]
        )
        widened = match_len[indices] == self._common[boundary]
        interval[:, indices[widened]] = self._enclosing[:, boundary[widened]]


def _build_suffix_array(symbols: np.ndarray, max_depth: int) -> np.ndarray:
    """Sort suffixes by their first ``max_depth`` symbols using prefix doubling."""
    rank, prefix_len = symbols.astype(np.int64), 1
    while True:
        step = min(prefix_len, max_depth - prefix_len)
        pairs = rank << 32
        pairs[: len(rank[step:])] += rank[step:] + 1
        prefix_len += step
        if prefix_len == max_depth:
            return np.argsort(pairs)
        rank = np.unique(pairs, return_inverse=True)[1]


def _build_lcp_array(
    symbols: np.ndarray, suffixes: np.ndarray, max_depth: int
) -> np.ndarray:
    """Return the common prefix length of each pair of adjacent suffixes, with 0 at both ends."""
    lcp = np.zeros(len(symbols) + 1, np.min_scalar_type(max_depth))
    boundaries = np.arange(1, len(symbols))
    previous = suffixes[:-1]
    current = suffixes[1:]
    for offset in range(max_depth):
        symbol = symbols[previous + offset]
        matches = (symbol == symbols[current + offset]) & (symbol != SEPARATOR)
        boundaries = boundaries[matches]
        previous = previous[matches]
        current = current[matches]
        lcp[boundaries] = offset + 1
    return lcp


def _find_lcp_intervals(lcp: np.ndarray, max_depth: int) -> np.ndarray:
    """For each pair of adjacent suffixes, find the interval of rows sharing their common prefix."""
    intervals = np.repeat(np.int32([[0], [len(lcp) - 1]]), len(lcp), axis=1)
    for length in range(1, max_depth + 1):
        boundaries = np.flatnonzero(lcp == length)
        smaller_lcp_idx = np.flatnonzero(lcp < length)
        next_smaller = np.searchsorted(smaller_lcp_idx, boundaries)
        intervals[:, boundaries] = (
            smaller_lcp_idx[next_smaller - 1],
            smaller_lcp_idx[next_smaller],
        )
    return intervals
