"""Corpus preprocessing pipeline: quality filtering, deduplication, source mixing and tokenization.

Each stage takes a Spark session, the previous stage's output and the table directory. All but the
last return rows of their input with every column unchanged, regardless of column names or nulls.
Texts are never truncated, and a null text is treated as empty. An empty input produces an empty
result.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from feedsieve.llm import bpe, jobs
from feedsieve.llm.exact_dedup import drop_exact_duplicates
from feedsieve.llm.jaccard import drop_near_duplicates
from feedsieve.llm.mixing import assign_round_robin_weights, mix_sources
from feedsieve.llm.quality import filter_by_quality
from feedsieve.operators.sizing import repartition_if_small
from feedsieve.storage import materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labelled documents in ``sf_dir``.

    Each row is scored on its text alone, even if empty. Scores equal to the threshold pass.
    """
    model = jobs.train_quality_model(spark, sf_dir)
    return filter_by_quality(
        repartition_if_small(docs, "doc_id"), model, jobs.MIN_SCORE
    )


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case, and keep one row with the largest id per group.

    Empty texts are duplicates of each other, as are identical rows. Null ids rank last.
    """
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (Jaccard >= 0.8 on 5-word shingles), keeping each cluster's lowest id.

    Identical rows count as duplicates, but texts with no words are all kept. Null ids rank last.
    """
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Sample each document zero to three times so that sources match their target weights.

    A null source is treated as a separate source. Duplicate rows are sampled independently. Empty
    texts are sampled at their source's rate, unless that source contains no words.
    """
    return mix_sources(
        docs,
        assign_round_robin_weights(docs, jobs.SOURCE_WEIGHTS),
        share=1.0,
        max_epochs=3.0,
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return token ``ids`` and round-trip verification digests for each row, including duplicates.

    An empty text produces no ids. ``doc_id`` is the only input column returned.
    """
    vocabulary = bpe.load_vocabulary(jobs.VOCABULARY_FILE)
    encoded_df = bpe.encode(
        repartition_if_small(docs, "doc_id").select("doc_id", "text"), vocabulary
    )
    return encoded_df.select(
        "doc_id", *jobs.compute_token_digests(col("ids"), vocabulary), "ids"
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("exact_dedup", remove_exact_copies),
    ("ngram_jaccard_join", remove_near_copies),
    ("source_mixing", mix_to_target_weights),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result to shared storage."""
    docs = jobs.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name).frame
    return docs
