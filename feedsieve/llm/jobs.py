"""Predefined jobs that run on a directory of Parquet tables with production settings.

The tables are ``documents`` (doc_id, text, source), ``labels`` (doc_id, quality, toxic),
``embeddings`` (vec_id, embedding) and ``conversations`` (conv_id, turn, role, text). Each job
applies one operator to an entire table. Text outputs are returned as digests, so two runs can be
compared without storing the corpus twice.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat_ws,
    format_string,
    length,
    regexp_replace,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    trim,
)

from feedsieve.llm import bpe, chat
from feedsieve.llm.byte_network import ByteNetwork
from feedsieve.llm.exact_dedup import mark_exact_duplicates
from feedsieve.llm.jaccard import find_jaccard_components
from feedsieve.llm.mixing import assign_round_robin_weights, plan_mix
from feedsieve.llm.quality import fit_quality, score_quality
from feedsieve.llm.rows import sanitize_text
from feedsieve.llm.secret_scan import SECRET_PATTERNS, scan_secrets
from feedsieve.llm.substring_dedup import remove_duplicate_substrings
from feedsieve.llm.top_k import top_k_search
from feedsieve.llm.toxicity import fit_toxicity, score_toxicity
from feedsieve.llm.training import in_fold
from feedsieve.operators.sizing import repartition_if_small

#: Classification threshold: scores at or above it are predicted as label 1.
MIN_SCORE = 0.7
#: Weights assigned to the sources in round-robin order.
SOURCE_WEIGHTS = (1, 2, 3)
VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"

# Maps each label to (number of folds, held-out fold).
_HOLDOUT_FOLDS = {"quality": (4, 2), "toxic": (3, 1)}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def plan_source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan a source mix the same size as the corpus, capping each source at three epochs."""
    docs = read_table(spark, data_dir, "documents")
    return plan_mix(
        docs,
        assign_round_robin_weights(docs, SOURCE_WEIGHTS),
        share=1.0,
        max_epochs=3.0,
    )


def train_quality_model(spark: SparkSession, data_dir: str) -> ByteNetwork:
    """Train the quality classifier, holding out a quarter of the labels."""
    docs = read_table(spark, data_dir, "documents")
    return fit_quality(docs, _read_training_labels(spark, data_dir, "quality"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality and flag those held out of training."""
    scored = score_quality(
        _read_texts(spark, data_dir), train_quality_model(spark, data_dir)
    )
    return _select_predictions(scored, "quality")


def near_copy_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using a Jaccard threshold of 0.9 on 3-word shingles.

    ``n_links`` is the number of other documents that each one matches, including exact duplicates.
    """
    return find_jaccard_components(read_table(spark, data_dir, "documents"), 3, 0.9)


def compute_chat_digests(
    turns: DataFrame, budget: int = 1024, history: int = 256
) -> DataFrame:
    """Format conversations into windows, then hash the turns and targets parsed back from them.

    Hashing needs its entire input in one row, so unlike the formatting step, this aggregates each
    conversation into a single row.
    """
    windows = chat.format_chats(turns, budget, history)
    new_turns = F.filter(
        chat.parse_turns(col("text")), lambda _, i: i >= col("n_repeated")
    )
    lines = transform(
        "new", lambda turn: format_string("%s\n%s\n", turn.role, turn.text)
    )
    part = struct(
        "token_offset",
        array_join(lines, "").alias("turns"),
        array_join(chat.extract_targets(col("text"), col("loss_spans")), "").alias(
            "targets"
        ),
    )
    conversations = (
        windows.withColumn("new", new_turns)
        .groupBy("conv_id")
        .agg(
            sort_array(collect_list(part)).alias("parts"),
            F.sum(size("new")).alias("n_turns"),
            F.sum(length("text")).alias("formatted_chars"),
        )
    )
    targets = array_join("parts.targets", "")
    return conversations.select(
        "conv_id",
        "n_turns",
        sha2(array_join("parts.turns", ""), 256).alias("turns_sha256"),
        length(targets).cast("bigint").alias("loss_chars"),
        sha2(targets, 256).alias("loss_sha256"),
        "formatted_chars",
        size("parts").alias("n_windows"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 20-word sequences that occur earlier in the corpus and hash the remaining words."""
    deduplicated = remove_duplicate_substrings(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), 20
    )
    whitespace_pattern = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"
    normalized_text = trim(regexp_replace(sanitize_text(), whitespace_pattern, " "))
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count known-pattern secrets per document and list them along with high-entropy strings."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(parts, ",")

    kinds = [pattern.kind for pattern in SECRET_PATTERNS]
    return scan_secrets(_read_texts(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in kinds
        ),
        sha2(format_spans(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the copy retained by exact deduplication."""
    return mark_exact_duplicates(_read_texts(spark, data_dir))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 matches among all vectors for each vector whose id is divisible by 100."""
    vectors = read_table(spark, data_dir, "embeddings")
    return top_k_search(
        vectors.filter(col("vec_id") % 100 == 0), vectors, k=10, scale=1024
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity and flag those held out of training."""
    docs = _read_texts(spark, data_dir)
    model = fit_toxicity(docs, _read_training_labels(spark, data_dir, "toxic"))
    return _select_predictions(score_toxicity(docs, model), "toxic")


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, returning digests of the token ids and decoded bytes."""
    vocabulary = bpe.load_vocabulary(VOCABULARY_FILE, tokenizer_dir)
    encoded = bpe.encode(_read_texts(spark, data_dir), vocabulary)
    return encoded.select("doc_id", *compute_token_digests(col("ids"), vocabulary))


def compute_token_digests(
    token_ids: Column, vocabulary: bpe.Vocabulary
) -> list[Column]:
    """Return columns for the token count and the digests of the token ids and decoded bytes."""
    return [
        size(token_ids).cast("bigint").alias("n_tokens"),
        sha2(bpe.pack_ids(token_ids, vocabulary), 256).alias("ids_sha256"),
        sha2(bpe.decode(token_ids, vocabulary), 256).alias("decoded_sha256"),
    ]


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = repartition_if_small(read_table(spark, data_dir, "documents"), "doc_id")
    return docs.select("doc_id", "text")


def _read_training_labels(
    spark: SparkSession, data_dir: str, label_col: str
) -> DataFrame:
    labels = read_table(spark, data_dir, "labels").filter(
        ~in_fold(*_HOLDOUT_FOLDS[label_col])
    )
    return labels.select("doc_id", col(label_col).alias("label"))


def _select_predictions(scored: DataFrame, label_col: str) -> DataFrame:
    return scored.select(
        "doc_id",
        in_fold(*_HOLDOUT_FOLDS[label_col]).alias("held_out"),
        "score",
        (col("score") >= MIN_SCORE).cast("int").alias("predicted"),
    )
