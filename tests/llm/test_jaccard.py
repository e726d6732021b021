import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest

from feedsieve.llm import jaccard
from feedsieve.llm.jaccard import drop_near_duplicates, find_jaccard_components
from feedsieve.llm.overlaps import Incidence, count_overlaps
from tests.llm.corpora import (
    documents,
    make_empty_corpus,
    make_edge_case_documents,
    prose,
    words_of,
)
from tests.support import to_multiset


def brute_force(texts, shingle_size, threshold):
    shingle_sets = []
    for words in (words_of(text.encode().lower().decode()) for text in texts):
        starts = range(max(len(words) - shingle_size + 1, bool(words)))
        shingle_sets.append(
            {tuple(words[start : start + shingle_size]) for start in starts}
        )
    min_similarity = Fraction(str(threshold))
    neighbors = [
        [
            i
            for i, b in enumerate(shingle_sets)
            if a and len(a & b) >= min_similarity * len(a | b)
        ]
        for a in shingle_sets
    ]
    component = list(range(len(texts)))
    for _ in texts:
        component = [
            min([i, *(component[j] for j in ids)]) for i, ids in enumerate(neighbors)
        ]
    return Counter(
        (i, len(shingle_sets[i]), component[i], max(len(ids) - 1, 0))
        for i, ids in enumerate(neighbors)
    )


def make_near_duplicate_chains(seed):
    """Generate long chains of near-duplicates by applying small edits to earlier texts."""
    rng = random.Random(seed)
    texts = [prose(rng, size).split() for size in (1, 2, 4, 12, 30, 60, 60, 150)]
    for _ in range(220):
        words = list(rng.choice(texts))
        for _ in range(rng.randint(0, 2)):
            pos = rng.randrange(len(words) + 1)
            words[pos : pos + rng.randint(0, 1)] = prose(rng, rng.randint(0, 2)).split()
        texts.append(words)
    rng.shuffle(texts)
    return [
        rng.choice([str, str.upper])(rng.choice(" \n").join(words)) for words in texts
    ]


@pytest.mark.parametrize(("length", "threshold"), [(3, 0.9), (5, 0.8), (1, 0.5)])
def test_matches_brute_force_with_small_blocks_and_shards(
    unbroadcast, length, threshold
):
    texts = make_near_duplicate_chains(length)
    components_df = find_jaccard_components(
        documents(unbroadcast, texts), length, threshold, block_rows=7, shard_bytes=4000
    )
    assert to_multiset(components_df) == brute_force(texts, length, threshold)


def test_connects_large_component_without_comparing_all_block_pairs(spark, monkeypatch):
    rng = random.Random(4)
    original = prose(rng, 120).split()

    def make_variant(num_edits):
        replacements = {i: str(rng.random()) for i in rng.sample(range(120), num_edits)}
        return " ".join(replacements.get(i, word) for i, word in enumerate(original))

    texts = [
        make_variant(rng.choice([1] * 30 + [4, 5])) for _ in range(400)
    ] + make_near_duplicate_chains(0)
    tiles, original_tiles = [], jaccard._tiles
    monkeypatch.setattr(
        jaccard, "_tiles", lambda b: tiles.append(original_tiles(b)) or tiles[-1]
    )
    components_df = find_jaccard_components(
        documents(spark, texts), 3, 0.8, count_links=False, block_rows=8
    )
    assert to_multiset(components_df) == Counter(
        row[:3] for row in brute_force(texts, 3, 0.8)
    )
    # The large component alone has 50 blocks, so a full comparison would need 1,275 block pairs.
    assert tiles[0].count() < 400


def test_threshold_is_inclusive_and_components_are_transitive(spark):
    def make_text(start, end):
        return " ".join(f"w{i}" for i in range(start, end))

    texts = [
        make_text(0, 10),
        make_text(0, 9),
        make_text(1, 10),
        make_text(0, 8),
        "É",
        "é",
    ]
    expected = [
        (0, 10, 0, 2),
        (1, 9, 0, 1),
        (2, 9, 0, 1),
        (3, 8, 3, 0),
        (4, 1, 4, 0),
        (5, 1, 5, 0),
    ]
    assert to_multiset(
        find_jaccard_components(documents(spark, texts), 1, 0.9)
    ) == Counter(expected)


def test_overlaps_match_matrix_product_for_sparse_and_dense_columns():
    rng = np.random.default_rng(0)
    left, right = (
        rng.random((num_rows, 900)) < np.geomspace(0.002, 0.9, 900)
        for num_rows in (70, 90)
    )
    sparse = (
        Incidence(m.nonzero()[1], np.append(0, m.sum(1).cumsum()))
        for m in (left, right)
    )
    assert (count_overlaps(*sparse) == left.astype(int) @ right.T).all()


def test_handles_edge_case_rows(spark):
    components_df = find_jaccard_components(make_edge_case_documents(spark)).drop(
        "n_shingles"
    )
    singletons = [(doc_id, doc_id, 0) for doc_id in (1, 2, 3, 4, 6, 6, 8, None)]
    assert to_multiset(components_df) == Counter(
        [*singletons, (5, 5, 1), (5, 5, 1), (7, 7, 1), (None, 7, 1)]
    )


def test_deduplication_keeps_one_unchanged_row_per_component(spark):
    docs = make_edge_case_documents(spark)
    expected = docs.distinct().filter("doc_id IS NOT NULL OR text IS NULL")
    assert to_multiset(drop_near_duplicates(docs)) == to_multiset(expected)


def test_handles_empty_corpus(spark):
    assert find_jaccard_components(make_empty_corpus(spark)).isEmpty()
