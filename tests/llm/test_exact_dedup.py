import hashlib
import random
from collections import Counter

import pytest
from pyspark.sql.functions import col

from feedsieve.llm.exact_dedup import drop_exact_duplicates, mark_exact_duplicates
from feedsieve.llm.heavy_hitters import misra_gries
from feedsieve.operators.summary import create_small_dataframe
from tests.llm.corpora import documents, make_empty_corpus, make_edge_case_documents
from tests.support import to_multiset, get_query_plan


def make_skewed_numbers(count):
    rng = random.Random(0)
    return [int(rng.paretovariate(0.6)) for _ in range(count)]


def test_misra_gries_respects_size_and_error_bounds(spark):
    items, counters = make_skewed_numbers(30_000), 15
    df = create_small_dataframe(spark, zip(items), "number bigint")
    summary = dict(misra_gries(df, col("number"), len(items), counters).collect())
    assert 0 < len(summary) <= counters
    for item, count in Counter(items).items():
        assert count - len(items) / (counters + 1) <= summary.get(item, 0) <= count


@pytest.mark.parametrize("counters", [1, 12, 8192])
def test_heavy_hitter_split_does_not_affect_results(spark, counters):
    case_variants = ["Text é", "text é", "TEXT é", "text É"]
    texts = [
        f"{case_variants[i % 4]} {number}"
        for i, number in enumerate(make_skewed_numbers(900))
    ]
    normalized = [text.encode().lower() for text in texts]
    max_ids = {text: doc_id for doc_id, text in enumerate(normalized)}
    group_sizes = Counter(normalized)
    docs_df = documents(spark, texts)
    assert to_multiset(mark_exact_duplicates(docs_df, counters)) == Counter(
        (
            doc_id,
            max_ids[text],
            group_sizes[text],
            doc_id == max_ids[text],
            hashlib.sha256(text).hexdigest(),
        )
        for doc_id, text in enumerate(normalized)
    )
    assert to_multiset(drop_exact_duplicates(docs_df, counters)) == {
        (doc_id, texts[doc_id], "web"): 1 for doc_id in max_ids.values()
    }


def test_heavy_hitters_use_broadcast_join_without_python_udfs(unbroadcast):
    plan = get_query_plan(
        drop_exact_duplicates(documents(unbroadcast, ["same"] * 50)), "simple"
    )
    assert plan.index("Exchange hashpartitioning") < plan.index("BroadcastHashJoin")
    assert "Python" not in plan


@pytest.mark.parametrize("counters", [1, 8192])
def test_handles_edge_case_rows(spark, counters):
    docs_df = make_edge_case_documents(spark)
    unique_rows = [(doc_id, doc_id, 1, True) for doc_id in (3, 4, 6, 6, 8)]
    empty_text_rows = [(1, 2, 3, False), (2, 2, 3, True), (None, 2, 3, False)]
    duplicate_rows = [
        (5, 5, 2, True),
        (5, 5, 2, False),
        (7, 7, 2, True),
        (None, 7, 2, False),
    ]
    assert to_multiset(
        mark_exact_duplicates(docs_df, counters).drop("text_sha256")
    ) == Counter(unique_rows + empty_text_rows + duplicate_rows)
    assert to_multiset(drop_exact_duplicates(docs_df, counters)) == to_multiset(
        docs_df.distinct().filter("doc_id > 1")
    )


def test_handles_empty_input(spark):
    assert mark_exact_duplicates(make_empty_corpus(spark)).isEmpty()
    assert drop_exact_duplicates(make_empty_corpus(spark)).isEmpty()
