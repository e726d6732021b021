"""Select labelled training examples for classifiers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    crc32,
    lit,
    octet_length,
    xxhash64,
)

from feedsieve.llm.rows import document_key, sanitize_text
from feedsieve.operators.summary import create_small_dataframe


def in_fold(n_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of the id string modulo ``n_folds`` is ``fold``; false if null."""
    checksum = crc32(col("doc_id").cast("string").cast("binary"))
    return coalesce(checksum % n_folds == fold, lit(False))


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_examples: int, max_bytes: int
) -> DataFrame:
    """Draw a deterministic random sample of whole labelled documents.

    The result has columns ``lot``, ``text`` and ``label``, with at most ``max_examples`` rows and
    ``max_bytes`` of text. ``labels`` has columns ``doc_id`` and ``label``. Labels that are not 0 or
    1 or match no document are ignored, and 1 takes precedence if an id has both. Duplicate
    documents are counted once.
    """
    label = col("label").try_cast("int")
    sample_key = xxhash64(document_key()).alias("lot")
    valid_labels = (
        labels.filter(label.isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max(label).alias("label"))
    )
    sizes = docs.select(
        "doc_id", sample_key, octet_length(sanitize_text()).alias("size")
    ).distinct()
    candidates = sizes.join(valid_labels, "doc_id").orderBy("lot").limit(max_examples)
    selected, remaining_bytes = [], max_bytes
    for example in candidates.select("lot", "label", "size").collect():
        if example.size <= remaining_bytes:
            selected.append((example.lot, example.label))
            remaining_bytes -= example.size
    selected_df = broadcast(
        create_small_dataframe(docs.sparkSession, selected, "lot bigint, label int")
    )
    return (
        docs.select(sample_key, sanitize_text().alias("text"))
        .join(selected_df, "lot")
        .distinct()
    )
