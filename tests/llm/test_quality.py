"""Tests for the quality classifier. Low-quality examples are deliberately corrupted text."""

import random

import numpy as np
import pyarrow as pa
import pytest

from feedsieve.llm.byte_network import ByteNetwork, ChunkBatch
from feedsieve.llm.quality import fit_quality, filter_by_quality, score_quality
from feedsieve.llm.training import sample_labelled_docs
from feedsieve.operators.summary import create_small_dataframe
from tests.llm.corpora import (
    documents,
    make_labels,
    make_empty_corpus,
    make_edge_case_documents,
    make_edge_case_rows,
    prose,
)
from tests.support import to_multiset

WORD_CORRUPTIONS = [
    str.upper,
    lambda word: f"{word}~~",
    lambda word: " ".join([word] * 6),
]


def spoilt(chance, length):
    return " ".join(map(chance.choice(WORD_CORRUPTIONS), prose(chance, length).split()))


def examples(seed, count):
    rng = random.Random(seed)
    labels = [int(rng.random() < 0.8) for _ in range(count)]
    return [
        (prose if is_clean else spoilt)(rng, rng.randint(8, 200)) for is_clean in labels
    ], labels


def get_quality_scores(spark, texts, network):
    return [
        row.score for row in score_quality(documents(spark, texts), network).collect()
    ]


@pytest.fixture(scope="module")
def network(spark):
    texts, labels = examples(0, 300)
    noisy_labels = [
        1 - label if i % 40 == 0 else label for i, label in enumerate(labels)
    ]
    return fit_quality(
        documents(spark, texts), make_labels(spark, noisy_labels), steps=200
    )


def test_classifies_unseen_texts_despite_label_noise(spark, network):
    texts, labels = examples(1, 300)
    assert (
        np.mean((np.array(get_quality_scores(spark, texts, network)) >= 0.7) == labels)
        >= 0.98
    )


def test_score_weights_start_and_end_of_text_equally(spark, network):
    rng = random.Random(2)
    good, bad = prose(rng, 3000), spoilt(rng, 12_000)
    clean_score, bad_end_score, bad_start_score = get_quality_scores(
        spark, [good, good + bad, bad + good], network
    )
    assert clean_score > 0.7 > bad_end_score == pytest.approx(bad_start_score, abs=0.02)


def test_chunks_overlap_and_cover_every_byte():
    for size in (0, 1, 143, 144, 145, 272, 273, 1000):
        text = "".join(f"{i:04x}" for i in range(250))[:size]
        chunks = [chunk.tobytes() for chunk in ChunkBatch(pa.array([text]))[:].T]
        windows = (text[start : start + 16].encode() for start in range(size))
        assert chunks and all(
            any(window in chunk for chunk in chunks) for window in windows
        )


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    texts = pa.array([prose(random.Random(n), 60)[:250] for n in (1, 2)])
    labels = np.array([1, 0])
    network = ByteNetwork.untrained(0.5, rng)
    network = network._replace(head=np.float32(rng.normal(0, 0.3, 32)))
    gradient = network.gradient(ChunkBatch(texts)[:], labels)

    def compute_loss(name, step):
        perturbed = network._replace(
            **{name: getattr(network, name) + step * getattr(gradient, name)}
        )
        probs = 0.02 + 0.96 * perturbed.probabilities(texts)
        return -np.log(np.where(labels, probs, 1 - probs)).mean()

    for name, param_grad in gradient._asdict().items():
        finite_diff = (compute_loss(name, 1e-3) - compute_loss(name, -1e-3)) / 2e-3
        assert finite_diff == pytest.approx((param_grad**2).sum(), rel=0.05)


def test_sample_respects_limits_and_is_independent_of_partitioning(spark):
    docs = documents(spark, ["x" * 10] * 50 + ["y" * 999])
    labels_df = make_labels(spark, [1] * 51)
    assert sample_labelled_docs(docs, labels_df, 51, 205).count() == 20
    first_df, second_df = (
        sample_labelled_docs(df, labels_df, 7, 10**6)
        for df in (docs, docs.repartition(3))
    )
    assert to_multiset(first_df) == to_multiset(second_df) and first_df.count() == 7


def test_handles_edge_case_rows(spark, network):
    docs = make_edge_case_documents(spark)
    rows = score_quality(docs, network).collect()
    assert len(rows) == len(make_edge_case_rows()) and all(
        0 <= row.score <= 1 for row in rows
    )
    assert rows[0].score == pytest.approx(rows[1].score)
    labels = [(1, 0), (4, 1), (4, 0), (5, 1), (6, None), (None, 0), (7, 9), (99, 0)]
    refitted = fit_quality(
        docs,
        create_small_dataframe(spark, labels, "doc_id bigint, label int"),
        steps=60,
    )
    filtered_df = filter_by_quality(docs, refitted, 0.7)
    assert filtered_df.columns == docs.columns
    assert {4, 5} <= {
        row.doc_id for row in filtered_df.filter("score = 'mine'").collect()
    } - {1, 2}


def test_empty_training_set_keeps_all_documents(spark):
    network = fit_quality(make_empty_corpus(spark), make_labels(spark, []))
    assert filter_by_quality(documents(spark, ["any", None]), network, 0.7).count() == 2
    assert score_quality(make_empty_corpus(spark), network).collect() == []
