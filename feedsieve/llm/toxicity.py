"""Score documents for toxicity after deobfuscating their text.

Texts are first decoded by :mod:`feedsieve.llm.deobfuscation`. The classifier uses a list of word
stems learned entirely from the labels. Each distinct word matching a stem has an independent
probability of making the text toxic (noisy-OR), so surrounding non-toxic text does not dilute the
score. Scoring a corpus is a projection and requires no shuffle.
"""

import string
from collections.abc import Sequence
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    arrow_udf,
    coalesce,
    col,
    concat,
    explode,
    lit,
    log,
    min_by,
    substring,
)

from feedsieve.llm.deobfuscation import Decoder, fit_character_model
from feedsieve.llm.overlaps import shingle_sets
from feedsieve.llm.rows import sanitize_text
from feedsieve.llm.training import sample_labelled_docs
from feedsieve.storage import temporary_table

# A stem is a prefix of a word plus its trailing space, so it can also match a whole word exactly.
_STEM_LENGTHS = range(4, 11)
_MAX_CANDIDATE_STEMS = 4096
_MIN_PRECISION, _MIN_WITNESSES = 0.8, 3
# Minimum log-likelihood ratio (natural log). About 1 in 20,000 stems reaches it by chance.
_MIN_EVIDENCE = 10.0
# Toxic and non-toxic pseudo-counts that smooth each stem's probability.
_PRIOR_TOXIC, _PRIOR_HARMLESS = 0.85, 0.15
_EM_ITERATIONS = 50
_LETTERS_ONLY_TABLE = bytes(
    byte if byte >= 0x80 or chr(byte) in string.ascii_lowercase else ord(" ")
    for byte in range(256)
)


class ToxicityModel(NamedTuple):
    """A character model, stems with their probabilities, and the base probability if none match."""

    character_model: np.ndarray
    stems: list[str]
    chances: np.ndarray
    base_chance: float


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 12_000,
    max_bytes: int = 64 << 20,
) -> ToxicityModel:
    """Fit a toxicity model from rows of ``doc_id`` and ``label`` (1 for toxic, 0 otherwise).

    The character model is fitted on all texts, without labels. Stems are learned from a sample of
    at most ``max_examples`` whole documents and ``max_bytes``, drawn by
    :func:`~feedsieve.llm.training.sample_labelled_docs`. If there are no toxic examples, as with
    an empty table, every text scores near 0.
    """
    character_model = fit_character_model(docs)
    sample = sample_labelled_docs(docs, labels, max_examples, max_bytes)
    word_count = F.size("words")
    with temporary_table(
        _prepare_examples(sample, Decoder(character_model)),
        "examples",
        words=F.sum(word_count),
        toxic_words=F.sum(word_count * col("label")),
    ) as (examples, _, totals):
        candidates = _select_candidate_stems(
            examples, (totals["toxic_words"] or 0) / (totals["words"] or 1)
        )
        features = examples.withColumns(
            {"size": word_count, "stems": _find_stem_ids(candidates)}
        )
        features = (
            features.select("lot", "label", "size", "stems").toArrow().sort_by("lot")
        )
    is_toxic = features["label"].to_numpy() == 1
    example_ids = np.repeat(
        np.arange(len(features)), pc.list_value_length(features["stems"]).to_numpy()
    )
    stem_ids = pc.list_flatten(features["stems"]).to_numpy().astype(np.intp)
    selected = _select_stems(
        candidates, example_ids, stem_ids, is_toxic, features["size"].to_numpy()
    )
    mask = np.isin(stem_ids, selected)
    probs, base_prob = _fit_noisy_or(
        example_ids[mask], stem_ids[mask], is_toxic, len(candidates)
    )
    return ToxicityModel(
        character_model, [candidates[i] for i in selected], probs[selected], base_prob
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``: the probability, from 0 to 1, that the text as a whole is toxic.

    Null and empty texts get the model's base probability. Each row is scored independently, so
    duplicate rows and nulls in other columns are allowed.
    """
    decoder = Decoder(model.character_model)
    stems = model.stems
    nontoxic_probs = 1 - model.chances
    base_prob = model.base_chance

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        finder = _StemFinder(stems)
        matches = (
            finder.find(_replace_non_letters(text))
            for text in decoder.restore(texts).to_pylist()
        )
        return pa.array(
            [1 - (1 - base_prob) * nontoxic_probs[ids].prod() for ids in matches],
            pa.float64(),
        )

    return docs.withColumn("score", score(sanitize_text()))


class _StemFinder:
    def __init__(self, stems: Sequence[str]):
        self._automaton = ahocorasick.Automaton()
        for stem_id, stem in enumerate(stems):
            self._automaton.add_word(f" {stem}", (stem_id, len(stem)))
        self._automaton.make_automaton()

    def find(self, text: str) -> list[int]:
        """Return stem ids, repeated once per distinct space-separated word matching the stem."""
        padded = f" {text} "
        matches = self._automaton.iter(padded) if len(self._automaton) else ()
        distinct_matches = {
            (stem_id, padded[end - length : padded.index(" ", end)])
            for end, (stem_id, length) in matches
        }
        return sorted(stem_id for stem_id, _ in distinct_matches)


def _replace_non_letters(text: str) -> str:
    return text.encode().translate(_LETTERS_ONLY_TABLE).decode()


def _prepare_examples(sample: DataFrame, decoder: Decoder) -> DataFrame:
    """Extract the distinct deobfuscated ``words`` of each example.

    Near-duplicates share their minimum shingle hash and are counted once. Otherwise every rare word
    in a frequently copied toxic text would appear predictive.
    """

    @arrow_udf("struct<words array<string>, least_shingle bigint>")
    def extract_features(texts: pa.Array) -> pa.Array:
        decoded_texts = decoder.restore(texts).to_pylist()
        distinct_words = [
            list(set(_replace_non_letters(text).split())) for text in decoded_texts
        ]
        words = pa.array(distinct_words, pa.list_(pa.string()))
        shingles = shingle_sets(texts, 8)
        min_hashes = np.append(shingles.columns.view(np.int64), 0)[shingles.bounds[:-1]]
        return pa.StructArray.from_arrays(
            [words, min_hashes * (shingles.sizes > 0)], ["words", "least_shingle"]
        )

    n_partitions = sample.sparkSession.sparkContext.defaultParallelism
    return (
        sample.repartition(n_partitions, "lot")
        .select("lot", "label", extract_features("text").alias("text"))
        .groupBy("text.least_shingle", "label")
        .agg(F.min("lot").alias("lot"), min_by("text.words", "lot").alias("words"))
    )


def _select_candidate_stems(examples: DataFrame, toxic_rate: float) -> list[str]:
    """Return the stems most associated with toxic examples, ranked by log-likelihood ratio."""
    if not 0 < toxic_rate < 1:
        return []
    n_toxic, n_total = col("toxic"), col("uses")
    word_counts = (
        examples.select(explode("words").alias("word"), "label")
        .groupBy(concat("word", lit(" ")).alias("word"))
        .agg(F.sum("label").alias("toxic"), F.count("*").alias("uses"))
    )
    stems = array_distinct(
        array(*(substring("word", 1, size) for size in _STEM_LENGTHS))
    )
    llr = sum(
        coalesce(count * log(count / n_total / rate), lit(0.0))
        for count, rate in ((n_toxic, toxic_rate), (n_total - n_toxic, 1 - toxic_rate))
    )
    candidates = (
        word_counts.select(explode(stems).alias("stem"), n_toxic, n_total)
        .groupBy("stem")
        .agg(F.sum(n_toxic).alias("toxic"), F.sum(n_total).alias("uses"))
        .filter((n_toxic > 1) & (n_toxic >= n_total * max(_MIN_PRECISION, toxic_rate)))
    )
    top_rows = candidates.orderBy(llr.desc(), F.length("stem").desc(), "stem").take(
        _MAX_CANDIDATE_STEMS
    )
    return [row.stem for row in top_rows]


def _find_stem_ids(stems: Sequence[str]) -> Column:
    @arrow_udf("array<int>")
    def match_stems(texts: pa.Array) -> pa.Array:
        finder = _StemFinder(stems)
        return pa.array(map(finder.find, texts.to_pylist()), pa.list_(pa.int32()))

    return match_stems(array_join("words", " "))


def _select_stems(
    stems: Sequence[str],
    example_ids: np.ndarray,
    stem_ids: np.ndarray,
    is_toxic: np.ndarray,
    word_counts: np.ndarray,
) -> list[int]:
    """Greedily select stems by log-likelihood ratio, over all examples or those not yet covered.

    ``example_ids`` and ``stem_ids`` are parallel arrays with one entry per word-stem match.
    """
    pairs = np.unique(np.stack([example_ids, stem_ids]), axis=1)
    n_toxic_docs = np.bincount(pairs[1], is_toxic[pairs[0]], len(stems))

    def score_stems(subset: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        n_toxic, n_nontoxic = (
            np.bincount(stem_ids, (subset & mask)[example_ids], len(stems))
            for mask in (is_toxic, ~is_toxic)
        )
        toxic_rate = (word_counts[subset & is_toxic].sum() + 0.5) / (
            word_counts[subset].sum() + 1
        )
        n_total = np.maximum(n_toxic + n_nontoxic, 1)
        llr = sum(
            count * np.log(np.maximum(count, 1) / n_total / rate)
            for count, rate in ((n_toxic, toxic_rate), (n_nontoxic, 1 - toxic_rate))
        )
        eligible = (n_toxic_docs >= _MIN_WITNESSES) & (
            n_toxic >= n_total * max(_MIN_PRECISION, toxic_rate)
        )
        return llr * eligible, n_toxic, n_nontoxic

    uncovered = np.ones(len(is_toxic), bool)
    available = np.ones(len(stems), bool)
    selected = []
    overall_llr, support, _ = score_stems(uncovered)
    while available.any():
        residual_llr, n_toxic, n_nontoxic = score_stems(uncovered)
        scores = np.maximum(overall_llr, residual_llr) * (
            available & (n_nontoxic <= n_toxic + 1)
        )
        if scores[best := int(scores.argmax())] < _MIN_EVIDENCE:
            break
        selected.append(best)
        # Exclude prefixes and extensions that match mostly the same words to avoid double counting.
        nested = [
            other.startswith(stems[best]) or stems[best].startswith(other)
            for other in stems
        ]
        available &= ~(
            nested & (support < 2 * support[best]) & (2 * support > support[best])
        )
        uncovered[example_ids[stem_ids == best]] = False
    return selected


def _fit_noisy_or(
    example_ids: np.ndarray, stem_ids: np.ndarray, is_toxic: np.ndarray, stems: int
) -> tuple[np.ndarray, float]:
    """Estimate the per-stem and base probabilities by expectation maximization."""
    smoothed_counts = (
        np.bincount(stem_ids, minlength=stems) + _PRIOR_TOXIC + _PRIOR_HARMLESS
    )
    probs, base_prob = np.full(stems, 0.5), 0.01
    for _ in range(_EM_ITERATIONS):
        p_no_toxic_word = np.exp(
            np.bincount(example_ids, np.log1p(-probs[stem_ids]), len(is_toxic))
        )
        weights = is_toxic / (1 - (1 - base_prob) * p_no_toxic_word)
        probs = (
            probs * np.bincount(stem_ids, weights[example_ids], stems) + _PRIOR_TOXIC
        ) / smoothed_counts
        base_prob = (base_prob * weights.sum() + 0.01) / (len(is_toxic) + 1)
    return probs, float(base_prob)
