"""Task-local operations on blocks of the sparse document-shingle matrix."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from feedsieve.llm.batches import WordBatch, hash_ngrams, slice_by_size, concat_ranges

# Approximate per-cell speedup of dense multiplication over enumerating a column's row pairs.
_DENSE_SPEEDUP = 256
_MAX_CELLS_PER_BATCH = 1 << 21


class Incidence(NamedTuple):
    """Binary CSR matrix: row ``i`` has ones at ``columns[bounds[i] : bounds[i + 1]]``."""

    columns: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_lists(cls, lists: pa.ChunkedArray) -> "Incidence":
        sizes = pc.list_value_length(lists).to_numpy()
        return cls(pc.list_flatten(lists).to_numpy(), np.append(0, np.cumsum(sizes)))

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the row index of each nonzero entry."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.sizes)


def shingle_sets(texts: pa.Array, shingle_words: int) -> Incidence:
    """Return each text's distinct shingles as sorted hashes.

    A text shorter than ``shingle_words`` yields one shingle, or none if it has no words.
    """
    words = WordBatch(pc.ascii_lower(texts))
    # Zero-pad each text so that a short text's shingle does not extend into the next text.
    starts = words.bounds[:-1] + np.arange(len(texts)) * (shingle_words - 1)
    padded = np.zeros(len(words) + len(texts) * (shingle_words - 1), np.uint64)
    padded[concat_ranges(starts, words.counts)] = words.hashes()
    counts = np.maximum(words.counts - shingle_words + 1, np.minimum(words.counts, 1))
    hashes = hash_ngrams(padded, shingle_words)[concat_ranges(starts, counts)]
    bounds = np.append(0, np.cumsum(counts))
    for doc_hashes in np.split(hashes, bounds[1:-1]):
        doc_hashes.sort()
    is_new = np.ones(len(hashes) + 1, bool)
    is_new[1:-1] = hashes[1:] != hashes[:-1]
    is_new[bounds] = True
    return Incidence(
        hashes[is_new[:-1]], np.searchsorted(np.flatnonzero(is_new), bounds)
    )


def count_overlaps(left: Incidence, right: Incidence) -> np.ndarray:
    """Compute ``left @ right.T``, the number of columns shared by each pair of rows."""
    shape = len(left.sizes), len(right.sizes)
    unique_columns, inverse = np.unique(
        np.append(left.columns, right.columns), return_inverse=True
    )
    columns = np.split(inverse, [len(left.columns)])
    rows = (left.owners(), right.owners())
    col_counts = [
        np.bincount(indices, minlength=len(unique_columns)) for indices in columns
    ]
    is_dense = col_counts[0] * col_counts[1] * _DENSE_SPEEDUP >= shape[0] * shape[1]
    overlaps = np.zeros(shape, np.int64)

    dense_index = np.where(is_dense, np.cumsum(is_dense) - 1, -1)
    n_dense = int(is_dense.sum())
    batch_width = max(1, _MAX_CELLS_PER_BATCH // max(shape))
    for start in range(0, n_dense, batch_width):
        matrices = [
            np.zeros((size, min(batch_width, n_dense - start)), np.float32)
            for size in shape
        ]
        for matrix, row, column in zip(matrices, rows, columns):
            in_batch = (dense_index[column] >= start) & (
                dense_index[column] < start + batch_width
            )
            matrix[row[in_batch], dense_index[column[in_batch]] - start] = 1
        overlaps += (matrices[0] @ matrices[1].T).astype(np.int64)

    sparse_entries = np.flatnonzero(~is_dense[columns[0]])
    postings = rows[1][np.argsort(columns[1])]
    offsets = np.cumsum(col_counts[1]) - col_counts[1]
    for batch in slice_by_size(
        col_counts[1][columns[0][sparse_entries]], _MAX_CELLS_PER_BATCH
    ):
        row = rows[0][sparse_entries[batch]]
        column = columns[0][sparse_entries[batch]]
        n_matches = col_counts[1][column]
        cells = (
            np.repeat(row * shape[1], n_matches)
            + postings[concat_ranges(offsets[column], n_matches)]
        )
        overlaps += np.bincount(cells, minlength=overlaps.size).reshape(shape)
    return overlaps


def label_components(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each node with its component's minimum node id, given undirected (src, dst) edges."""
    root = np.arange(n_nodes)
    while (is_unmerged := root[src] != root[dst]).any():
        src = root[src[is_unmerged]]
        dst = root[dst[is_unmerged]]
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while (root != root[root]).any():
            root = root[root]
    return root
