import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from feedsieve.llm.fm_index import FmIndex
from feedsieve.llm.substring_dedup import remove_duplicate_substrings
from tests.llm.corpora import (
    documents,
    make_empty_corpus,
    make_edge_case_documents,
    make_edge_case_rows,
    prose,
    words_of,
)
from tests.support import to_multiset, collect_dicts

SEQUENCES = st.lists(st.lists(st.integers(1, 4), max_size=12), min_size=1, max_size=6)


def reference_dedup_words(texts, window):
    seen, deduplicated = set(), []
    for words in map(words_of, texts):
        removed = set()
        for start in range(len(words) - window + 1):
            ngram = tuple(words[start : start + window])
            if ngram in seen:
                removed.update(range(start, start + window))
            seen.add(ngram)
        deduplicated.append([word for i, word in enumerate(words) if i not in removed])
    return deduplicated


def make_overlapping_texts(seed):
    """Generate texts that quote themselves and each other, with mixed whitespace and repeats."""
    rng = random.Random(seed)
    corpus_words, texts = prose(rng, 80).split(), []
    for _ in range(120):
        words = []
        for _ in range(rng.randint(0, 4)):
            start = rng.randrange(len(corpus_words))
            excerpt = corpus_words[start : start + rng.randint(1, 70)]
            repeated_phrase = prose(rng, rng.randint(1, 3)).split() * rng.randint(5, 60)
            words += rng.choice(
                [excerpt, excerpt, repeated_phrase, prose(rng, 25).split()]
            )
        corpus_words += words
        texts.append(
            "".join(rng.choice([" "] * 30 + ["\n", " \t"]) + word for word in words)
        )
    return texts


@settings(max_examples=150, deadline=None)
@given(SEQUENCES, SEQUENCES, st.integers(1, 6), st.integers(1, 2))
def test_matching_statistics_equal_naive_search(
    indexed_seqs, query_seqs, depth, min_occurrences
):
    text, query = (
        [s for seq in seqs for s in (*seq, 0)] for seqs in (indexed_seqs, query_seqs)
    )
    counts_twice = np.arange(len(text)) <= len(indexed_seqs[0])

    def get_longest_match_length(pos):
        for length in range(depth, 0, -1):
            phrase = query[pos : pos + length]
            matches = [
                start
                for start in range(len(text))
                if text[start : start + length] == phrase
            ]
            if (
                0 not in phrase
                and len(matches) + counts_twice[matches].sum() >= min_occurrences
            ):
                return length
        return 0

    index = FmIndex(np.array(text), counts_twice, depth)
    lengths, _ = index.matching_statistics(np.array(query), min_occurrences)
    assert lengths.tolist() == [
        get_longest_match_length(pos) for pos in range(len(query))
    ]


@pytest.mark.parametrize(
    ("window", "frequent"), [(20, 8192), (20, 4), (3, 10), (50, 8192)]
)
def test_matches_brute_force_with_small_shards(unbroadcast, window, frequent):
    texts = make_overlapping_texts(window)
    deduplicated_df = remove_duplicate_substrings(
        documents(unbroadcast, texts),
        window,
        shard_bytes=8000,
        frequent_anchor=frequent,
    )
    rows = sorted(deduplicated_df.collect(), key=lambda row: row.doc_id)
    assert [words_of(row.text) for row in rows] == reference_dedup_words(texts, window)
    for row, words in zip(rows, map(words_of, texts), strict=True):
        removed = {i for start, end in row.removed_spans for i in range(start, end)}
        assert (row.n_words, row.n_removed) == (len(words), len(removed))
        assert words_of(row.text) == [
            word for i, word in enumerate(words) if i not in removed
        ]


def test_preserves_whitespace_outside_removed_spans(spark):
    deduplicated_df = remove_duplicate_substrings(
        documents(spark, ["a b c", " x\ta  b\nc y\n\nz ", "A b c"]), 3
    )
    assert collect_dicts(
        deduplicated_df.orderBy("doc_id").select("text", "removed_spans")
    ) == [
        {"text": "a b c", "removed_spans": []},
        {"text": " x\ty\n\nz ", "removed_spans": [{"start": 1, "end": 4}]},
        {"text": "A b c", "removed_spans": []},
    ]


def test_handles_edge_case_rows(spark):
    deduplicated_df = remove_duplicate_substrings(make_edge_case_documents(spark), 20)
    expected = [
        (doc_id, text and "" if doc_id is None else text, len(words_of(text)), "mine")
        for doc_id, text, _ in make_edge_case_rows()
    ]
    assert sorted(
        to_multiset(
            deduplicated_df.select("doc_id", "text", "n_words", "key")
        ).elements(),
        key=str,
    ) == (sorted(expected, key=str))


@pytest.mark.parametrize("texts", [[None], ["", "too short"]])
def test_removes_nothing_from_null_or_short_texts(spark, texts):
    assert to_multiset(
        remove_duplicate_substrings(documents(spark, texts)).select("n_removed")
    ) == {(0,): len(texts)}


def test_handles_empty_corpus(spark):
    assert remove_duplicate_substrings(make_empty_corpus(spark)).isEmpty()
