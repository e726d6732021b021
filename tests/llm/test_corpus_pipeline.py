import random
from collections import Counter

import pytest

import corpus_pipeline
from feedsieve.operators.summary import create_small_dataframe
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    make_empty_corpus,
    make_edge_case_documents,
    prose,
)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Write a synthetic corpus and return its directory.

    Documents 0-59 are high quality, 60-79 are low quality, 80 duplicates 0 apart from case, and 81
    is a near-duplicate of 1.
    """
    rng = random.Random(0)
    path = tmp_path_factory.mktemp("corpus")
    texts = [prose(rng, 100) for _ in range(60)]
    texts += [prose(rng, 100).upper().replace(" ", "## ") for _ in range(20)]
    texts += [texts[0].capitalize(), texts[1] + " kalo"]
    rows = [
        (doc_id, text, "ab"[30 <= doc_id < 40]) for doc_id, text in enumerate(texts)
    ]
    labels = [(doc_id, int(doc_id < 60)) for doc_id in range(80)]
    create_small_dataframe(spark, rows, DOCUMENTS_SCHEMA).write.parquet(
        f"{path}/documents.parquet"
    )
    create_small_dataframe(spark, labels, "doc_id bigint, quality int").write.parquet(
        f"{path}/labels.parquet"
    )
    return str(path)


def test_pipeline_applies_every_stage(spark, folder):
    rows = corpus_pipeline.run(spark, folder).collect()
    counts_by_id = Counter(row.doc_id for row in rows)
    assert counts_by_id.keys() <= {*range(1, 60), 80}
    # Upsampling of source b is capped at 3x its 10 documents, which limits source a to 30 of its 50.
    assert [counts_by_id[doc_id] for doc_id in range(30, 40)] == [3] * 10
    assert Counter(counts_by_id.values()) == {3: 10, 1: 30}
    assert all(row.n_tokens == len(row.ids) > 100 for row in rows)


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_handles_edge_case_rows_and_empty_input(spark, folder, name):
    stage = dict(corpus_pipeline.STAGES)[name]
    docs_df = make_edge_case_documents(spark)
    result_df = stage(spark, docs_df, folder)
    if stage is corpus_pipeline.encode_tokens:
        assert len(result_df.collect()) == docs_df.count()
    else:
        assert result_df.dtypes == docs_df.dtypes
        assert set() < set(result_df.collect()) <= set(docs_df.collect())
    assert stage(spark, make_empty_corpus(spark), folder).collect() == []
