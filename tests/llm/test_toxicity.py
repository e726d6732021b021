"""Tests for the toxicity classifier. The insults and their obfuscated forms are synthetic."""

import itertools
import random

import numpy as np
import pytest

from feedsieve.llm.deobfuscation import (
    advance_context,
    readings,
    deobfuscate_texts,
    viterbi_decode,
)
from feedsieve.llm.toxicity import fit_toxicity, score_toxicity
from tests.llm.corpora import (
    documents,
    make_labels,
    make_empty_corpus,
    make_edge_case_documents,
    make_edge_case_rows,
    prose,
)

INSULTS = ["snotwit", "blaggost", "frellish"]
OBFUSCATIONS = {
    "sn0tw1t": "snotwit",
    "$NO7WIT": "snotwit",
    "s n o t w i t": "snotwit",
    "f.r.3.l.l.i.s.h": "frellish",
    "bl@aaaggoooost": "blaggost",
    "fre11ish": "frellish",
    "snot-wit": "snotwit",
    "sn*twit": "snotwit",
    "ｓｎｏｔ​wit": "snotwit",
}


def examples(seed, count):
    rng, texts = random.Random(seed), []
    labels = [int(rng.random() < 0.2) for _ in range(count)]
    for is_toxic in labels:
        words = prose(rng, rng.randint(5, 150)).split()
        for insult in rng.choices(INSULTS, k=is_toxic * rng.randint(1, 2)):
            words.insert(
                rng.randrange(len(words)), insult + rng.choice(["", "", "s", "ka"])
            )
        texts.append(" ".join(words))
    return texts, labels


def get_toxicity_scores(spark, texts, model):
    return np.array(
        [row.score for row in score_toxicity(documents(spark, texts), model).collect()]
    )


@pytest.fixture(scope="module")
def model(spark):
    texts, labels = examples(0, 600)
    near_duplicates = [
        f"snotwit {prose(random.Random(9), 80)} innocent bystander {n}"
        for n in range(40)
    ]
    return fit_toxicity(
        documents(spark, texts + near_duplicates), make_labels(spark, labels + [1] * 40)
    )


def test_deobfuscation_restores_words_and_preserves_plain_text(spark, model):
    plain_texts = [
        "kalo mine, pura.",
        "in 2024 at 10:45",
        "größe 文字",
        "blaggost frellish",
    ]
    expected = {
        f"kalo {obfuscated} mine": f"kalo {word} mine"
        for obfuscated, word in OBFUSCATIONS.items()
    }
    expected |= {text: text for text in plain_texts} | {None: "", "": ""}
    restored_df = deobfuscate_texts(documents(spark, expected), model.character_model)
    assert dict(restored_df.select("text", "restored").collect()) == expected


def test_viterbi_finds_minimum_cost_path(model):
    rng = random.Random(0)
    costs = memoryview(model.character_model)

    def compute_path_cost(path):
        context, total = 0, 0.0
        for byte, channel_cost in path:
            context, model_cost = advance_context(context, byte, costs)
            total += channel_cost + model_cost
        return total

    ambiguous_symbols = [
        ord("1") | 0x100,
        ord("*") | 0x300,
        ord(" ") | 0x200,
        ord("t") | 0x400,
        *b"snow",
    ]
    for _ in range(60):
        lattice = [ord("s"), *rng.choices(ambiguous_symbols, k=6)]
        candidates = list(map(readings, lattice))
        decoded = [
            (byte, dict(options)[byte])
            for byte, options in zip(viterbi_decode(lattice, costs), candidates)
        ]
        assert compute_path_cost(decoded) == pytest.approx(
            min(map(compute_path_cost, itertools.product(*candidates)))
        )


def test_classifies_unseen_texts_accurately(spark, model):
    texts, labels = examples(1, 400)
    assert np.mean((get_toxicity_scores(spark, texts, model) >= 0.7) == labels) >= 0.99


def test_detects_single_obfuscated_insult_at_end_of_long_text(spark, model):
    benign_text = prose(random.Random(3), 30_000)
    scores = get_toxicity_scores(
        spark,
        [benign_text, *(f"{benign_text} {obfuscated}" for obfuscated in OBFUSCATIONS)],
        model,
    )
    assert scores[0] < 0.1 and (scores[1:] >= 0.7).all()


def test_benign_words_from_duplicated_toxic_text_are_not_flagged(spark, model):
    assert get_toxicity_scores(spark, ["innocent bystander"], model)[0] < 0.1


def test_handles_edge_case_rows(spark, model):
    docs = make_edge_case_documents(spark)
    scored_rows = score_toxicity(docs, model).collect()
    assert [row.score for row in scored_rows] == pytest.approx(
        [model.base_chance] * len(make_edge_case_rows())
    )
    refitted = fit_toxicity(docs, make_labels(spark, [1, 1, 0, None, 0, 1, 0, 7]))
    assert all(0 <= row.score <= 1 for row in score_toxicity(docs, refitted).collect())


def test_empty_training_set_flags_no_documents(spark):
    model = fit_toxicity(make_empty_corpus(spark), make_labels(spark, []))
    assert get_toxicity_scores(spark, ["sn0twit", None], model).max() < 0.1
    assert score_toxicity(make_empty_corpus(spark), model).collect() == []
