import math
import random
from collections import Counter, defaultdict

import pytest

from feedsieve.llm.mixing import assign_round_robin_weights, mix_sources, plan_mix
from feedsieve.llm.prefix_sums import with_prefix_sums
from feedsieve.operators.summary import create_small_dataframe
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    make_empty_corpus,
    make_edge_case_documents,
    make_edge_case_rows,
    words_of,
)
from tests.support import to_multiset, get_query_plan


def make_weights(spark, **weights):
    return create_small_dataframe(
        spark, weights.items(), "source string, weight double"
    )


def make_imbalanced_corpus(spark):
    rng = random.Random(0)
    sources = rng.choices(["big", "mid", "small", None], [60, 25, 2, 13], k=1500)
    sizes = (int(rng.lognormvariate(3, 1)) for _ in sources)
    rows = [
        (i, "w " * size, source) for i, (source, size) in enumerate(zip(sources, sizes))
    ]
    return create_small_dataframe(spark, rows, DOCUMENTS_SCHEMA)


def test_prefix_sums_accumulate_across_partitions(spark):
    rows = [(i % 2, i // 20, i // 4, i, i) for i in range(100)]
    df = create_small_dataframe(
        spark, rows, "side int, coarse int, fine int, at int, value bigint"
    )
    sums_df = with_prefix_sums(df, ["value"], ["side", "coarse", "fine"], ["at"])
    assert to_multiset(sums_df.select("at", "value_before", "value_total")) == Counter(
        (i, sum(range(i % 2, i, 2)), sum(range(i % 2, 100, 2))) for i in range(100)
    )


def test_round_robin_weights_use_code_point_order_with_nulls_last(spark):
    names = ["B", "a", "a10", "a2", "～", "\U0001f600", None]
    docs = create_small_dataframe(
        spark, [(0, "", name) for name in names[::-1] * 2], DOCUMENTS_SCHEMA
    )
    assert dict(assign_round_robin_weights(docs, (1, 2, 3)).collect()) == dict(
        zip(names, [1, 2, 3] * 3)
    )


def test_shortfall_from_capped_sources_is_redistributed_iteratively(spark):
    sizes = {"a": 10, "b": 100, "c": 590, "d": 300}
    docs = create_small_dataframe(
        spark,
        [(0, "w " * size, name) for name, size in sizes.items()],
        DOCUMENTS_SCHEMA,
    )
    plan_df = plan_mix(docs, make_weights(spark, a=3, b=2, c=2, d=1))
    # Capping a at 30 raises b from 250 to 388, so b is capped at 300, leaving 670 for c and d.
    assert dict(plan_df.select("source", "target").collect()) == pytest.approx(
        {"a": 30, "b": 300, "c": 670 * 2 / 3, "d": 670 / 3}
    )


@pytest.mark.parametrize("seed", [0, 1])
def test_each_source_is_within_one_document_of_its_target(unbroadcast, seed):
    docs = make_imbalanced_corpus(unbroadcast)
    rows_by_source = defaultdict(list)
    for row in plan_mix(
        docs, assign_round_robin_weights(docs, (1, 2, 3)), seed=seed
    ).collect():
        rows_by_source[row.source].append(row)
    for rows in rows_by_source.values():
        target = rows[0].target
        rate = rows[0].target / rows[0].source_size
        assert (
            {row.copies for row in rows}
            <= {math.floor(rate), math.ceil(rate)}
            <= {0, 1, 2, 3}
        )
        assert abs(sum(row.copies for row in rows) - rate * len(rows)) < 1
        assert abs(sum(row.taken for row in rows) - target) <= max(
            row.size for row in rows
        )


def test_mix_matches_plan_regardless_of_partitioning(spark):
    docs = make_imbalanced_corpus(spark)
    weights_df = make_weights(spark, big=1, mid=2, small=1)
    plan_df = plan_mix(docs, weights_df)
    mixed_df = mix_sources(docs.repartition(3, "text"), weights_df)
    assert to_multiset(mixed_df.select("doc_id")) == +Counter(
        {(r.doc_id,): r.copies for r in plan_df.collect()}
    )
    assert mixed_df.filter("source IS NULL").isEmpty()
    assert "Python" not in get_query_plan(mixed_df) + get_query_plan(plan_df)


def test_handles_edge_case_rows(spark):
    docs = make_edge_case_documents(spark)
    weights_df = assign_round_robin_weights(docs, [1])
    plan_df = plan_mix(docs, weights_df, share=3)
    sizes = ((doc_id, len(words_of(text))) for doc_id, text, _ in make_edge_case_rows())
    assert to_multiset(plan_df.select("doc_id", "size", "taken")) == Counter(
        (i, s, 3 * s) for i, s in sizes
    )
    assert to_multiset(mix_sources(docs, weights_df, share=3)) == to_multiset(
        docs.union(docs).union(docs)
    )


def test_handles_empty_corpus_and_null_text(spark):
    empty_df = make_empty_corpus(spark)
    null_text_df = create_small_dataframe(spark, [(1, None, "a")], DOCUMENTS_SCHEMA)
    assert mix_sources(empty_df, assign_round_robin_weights(empty_df, [1])).isEmpty()
    assert to_multiset(plan_mix(null_text_df, make_weights(spark, a=1))) == {
        (1, 0, 0, 0.0, 0, "a", 0): 1
    }


def test_mix_tokenizes_each_text_once(spark, tmp_path):
    synthetic_df = spark.range(50).selectExpr(
        "id AS doc_id", "repeat('ka ', id) AS text", "'a' source"
    )
    synthetic_df.write.parquet(str(tmp_path / "documents"))
    docs = spark.read.parquet(str(tmp_path / "documents"))
    mixed_df = mix_sources(docs, assign_round_robin_weights(docs, [1]))
    assert (
        mixed_df._jdf.queryExecution()
        .optimizedPlan()
        .toString()
        .count("regexp_extract_all")
        == 1
    )
    assert sorted(mixed_df.collect()) == sorted(docs.collect())
