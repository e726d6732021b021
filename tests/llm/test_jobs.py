"""Tests for the built-in LLM jobs, run against the sample tables."""

from collections import Counter

import pytest

from feedsieve.crosscheck import load_crosscheck_sql
from feedsieve.llm import jobs
from feedsieve.llm.jaccard import BLOCK_ROWS
from tests.llm.corpora import documents, run_corpus_sql
from tests.support import assert_same_rows, to_multiset

SQL_CHECKED_JOBS = [
    jobs.exact_copies,
    jobs.near_copy_components,
    jobs.repeated_passages,
    jobs.nearest_vectors,
]


@pytest.mark.parametrize("job", SQL_CHECKED_JOBS)
def test_job_matches_crosscheck_sql(spark, medium_feeds, job):
    result = job(spark, medium_feeds)
    expected = run_corpus_sql(load_crosscheck_sql(job), medium_feeds)
    assert result.columns == expected.column_names
    assert_same_rows(result, expected)


def test_counts_all_links_in_multi_block_component(spark, tmp_path):
    # Synthetic data: one passage with many different suffixes, a duplicate, and two singletons.
    passage = " ".join(f"w{i}" for i in range(30))
    num_variants = BLOCK_ROWS + 50
    texts = [f"{passage} end{i}" for i in range(num_variants)]
    texts += [texts[0].upper(), "something else", None]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    linked = [(doc_id, 29, 0, num_variants) for doc_id in range(num_variants + 1)]
    singletons = [
        (num_variants + 1, 1, num_variants + 1, 0),
        (num_variants + 2, 0, num_variants + 2, 0),
    ]
    assert to_multiset(jobs.near_copy_components(spark, str(tmp_path))) == Counter(
        linked + singletons
    )


@pytest.mark.parametrize(
    ("job", "label", "recalls"),
    [
        (jobs.quality_scores, "quality", (0.9, 0.97)),
        (jobs.toxicity_scores, "toxic", (0.98, 0.7)),
    ],
)
def test_classifier_meets_recall_targets_on_held_out_documents(
    spark, medium_feeds, job, label, recalls
):
    scores_df = job(spark, medium_feeds)
    held_out_df = scores_df.filter("held_out").join(
        jobs.read_table(spark, medium_feeds, "labels"), "doc_id"
    )
    counts = Counter(map(tuple, held_out_df.select(label, "predicted").collect()))
    for y_true, min_recall in enumerate(recalls):
        assert (
            counts[y_true, y_true]
            >= min_recall * (counts[y_true, 0] + counts[y_true, 1])
            > 0
        )
    assert (
        scores_df.count() == jobs.read_table(spark, medium_feeds, "documents").count()
    )
