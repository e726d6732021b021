"""Score document quality with a byte-level convolutional network.

The network has a few thousand weights. It is trained on a bounded sample and serialized in the UDF
closure, so scoring a corpus is a projection and needs no shuffle.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from feedsieve.llm.batches import iter_text_slices
from feedsieve.llm.byte_network import ByteNetwork, train_network
from feedsieve.llm.memory import release_unused_memory
from feedsieve.llm.rows import sanitize_text
from feedsieve.llm.training import sample_labelled_docs

_SLICE_BYTES = 4 << 20


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 5000,
    max_bytes: int = 32 << 20,
    steps: int = 400,
    seed: int = 0,
) -> ByteNetwork:
    """Train a classifier from rows of ``doc_id`` and ``label`` (1 for high quality, 0 for low).

    Text is the only feature. :func:`~feedsieve.llm.training.sample_labelled_docs` samples whole
    documents up to ``max_examples`` and ``max_bytes``. Training is deterministic for a given input
    and seed. With no negative examples (e.g. an empty table), all texts score as high quality.
    """
    sample = (
        sample_labelled_docs(docs, labels, max_examples, max_bytes)
        .toArrow()
        .sort_by("lot")
    )
    network = train_network(sample["text"], sample["label"].to_numpy(), steps, seed)
    del sample
    release_unused_memory(docs.sparkSession)
    return network


def score_quality(docs: DataFrame, network: ByteNetwork) -> DataFrame:
    """Add a ``score`` column with the probability that the full text is high quality.

    Null text is scored as an empty string, which is a single chunk of padding. Rows are scored
    independently, so duplicate rows and nulls in other columns are allowed.
    """
    return docs.withColumn("score", _predict_probability(network))


def filter_by_quality(
    docs: DataFrame, network: ByteNetwork, min_score: float
) -> DataFrame:
    """Return the rows, unchanged, whose :func:`score_quality` score is at least ``min_score``."""
    return docs.filter(_predict_probability(network) >= min_score)


def _predict_probability(network: ByteNetwork) -> Column:
    @arrow_udf("double")
    def predict_batch(texts: pa.Array) -> pa.Array:
        scores = map(network.probabilities, iter_text_slices(texts, _SLICE_BYTES))
        return pa.array(np.concatenate([np.empty(0), *scores]))

    return predict_batch(sanitize_text())
