"""Test skew-handling operators against brute-force results, with hot-key splitting forced."""

import itertools
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, spark_partition_id, when

from feedsieve.operators.graph import connected_components, find_roots
from feedsieve.operators.intervals import find_gaps, find_overlaps
from feedsieve.operators.lookup import join_lookup
from feedsieve.operators.nearest_name import find_fuzzy_matches
from feedsieve.operators.ranking import get_top_n_per_group
from feedsieve.operators.summary import create_small_dataframe
from feedsieve.operators.timeline import (
    RunningMax,
    NearestNonNull,
    Timeline,
    RunningSum,
    with_running_totals,
)
from feedsieve.session import clone_session
from feedsieve.storage import materialize
from tests.support import to_multiset, get_query_plan

INTERVALS_SCHEMA = "key int, id int, label string, start int, end int"


@pytest.fixture(scope="module")
def wide(unbroadcast):
    """Return a session with AQE disabled and many shuffle partitions, to make skew measurable."""
    settings = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "32",
    }
    return clone_session(unbroadcast, settings)


def make_skewed_frame(session, num_rows=30_000):
    key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 997 + 1)
    return session.range(num_rows).withColumn("key", key)


def max_task_share(df, required_column):
    partition_stats = (
        df.groupBy(spark_partition_id())
        .agg(F.count("*"), F.max(required_column))
        .collect()
    )
    return max(row[1] for row in partition_stats) / sum(
        row[1] for row in partition_stats
    )


def random_intervals(max_length):
    rng = random.Random(max_length)
    return [
        (
            rng.choice([0, rng.randint(1, 40)]),
            interval_id,
            f"{rng.randrange(10**6):06}",
            start := rng.randint(0, 300),
            start + rng.randint(1, max_length),
        )
        for interval_id in range(400)
    ]


@pytest.mark.parametrize(
    ("limit", "table_rows"), [("10m", 30), ("10k", 5000), ("-1", 30)]
)
def test_lookup_matches_left_join_at_any_broadcast_threshold(spark, limit, table_rows):
    session = clone_session(spark, {"spark.sql.autoBroadcastJoinThreshold": limit})
    keys = [7] * 100 + [None] * 40 + [-1] * 30 + list(range(30))
    df = create_small_dataframe(session, enumerate(keys), "id bigint, key bigint")
    lookup_df = session.range(table_rows).selectExpr("id AS key", "id * 2 AS value")
    joined_df = join_lookup(df, lookup_df, "key", spread_by="id", rows_per_lane=8)
    expected = [
        (key, id_, None if key in (None, -1) else key * 2)
        for id_, key in enumerate(keys)
    ]
    assert to_multiset(joined_df) == Counter(expected)


def test_lookup_distributes_hot_key_across_partitions(wide):
    lookup_df = wide.range(1000).selectExpr("id AS key", "id AS value")
    joined_df = join_lookup(
        make_skewed_frame(wide), lookup_df, "key", spread_by="id", rows_per_lane=300
    )
    assert max_task_share(joined_df, "value") < 0.1


@pytest.mark.parametrize("slice_rows", [3, 40, 290, 10_000])
def test_timeline_results_are_independent_of_slice_size(spark, slice_rows):
    rng = random.Random(1)
    rows = [
        (rng.choice([0, row_id % 20]), rng.randint(0, 50), row_id, value)
        for row_id in range(300)
        for value in [rng.choice([None, None, None, rng.randint(-9, 9)])]
    ]
    materialized = materialize(
        create_small_dataframe(spark, rows, "key int, time int, id int, value int"),
        "test",
    )
    value = col("value")
    measures = {
        "sum_before": RunningSum(value),
        "sum_after": RunningSum(value, later=True),
        "previous": NearestNonNull(value),
        "next": NearestNonNull(value, later=True),
        "peak": RunningMax(value),
    }
    timeline = Timeline(materialized, "key", ["time", "id"], min_slice_rows=slice_rows)

    def compute_expected(row):
        key_rows = [
            other
            for other in sorted(rows)
            if other[0] == row[0] and other[3] is not None
        ]
        before = [other[3] for other in key_rows if other[:3] < row[:3]]
        after = [other[3] for other in key_rows if other[:3] > row[:3]]
        nearest = next(reversed(before), None), next(iter(after), None)
        return row[2], sum(before), sum(after), *nearest, max(before, default=None)

    result_df = timeline.scan(materialized.frame, **measures).select("id", *measures)
    assert to_multiset(result_df) == Counter(map(compute_expected, rows))


def test_timeline_distributes_hot_key_and_supports_repeated_scans(wide):
    materialized = materialize(make_skewed_frame(wide), "test")
    timeline = Timeline(materialized, "key", ["id"], min_slice_rows=300)
    numbered_df = timeline.scan(materialized.frame, earlier=RunningSum(lit(1)))
    assert max_task_share(numbered_df, "earlier") < 0.1
    rescanned_df = timeline.scan(
        numbered_df.filter("earlier % 2500 = 0"), place=RunningSum(lit(1))
    )
    positions = dict(rescanned_df.filter("key = 0").select("id", "place").collect())
    assert positions == {0: 0, 7500: 1, 15_000: 2, 22_500: 3}


def test_query_plan_stays_small_at_max_slice_count(wide):
    materialized = materialize(make_skewed_frame(wide, 300_000), "test")
    timeline = Timeline(materialized, "key", ["id"], min_slice_rows=1)
    hot_key_df = timeline.scan(materialized.frame, earlier=RunningSum(lit(1))).filter(
        "key = 0"
    )
    assert len(get_query_plan(hot_key_df)) < 50_000
    mismatch_count = count_if(hot_key_df.earlier * 3 != hot_key_df.id)
    slices = hot_key_df.groupBy("_slice").agg(F.count("*"), mismatch_count).collect()
    assert len(slices) > 5_000
    assert all(row_count < 50 and not mismatches for _, row_count, mismatches in slices)


def test_large_running_totals_are_distributed_across_partitions(wide):
    materialized = materialize(wide.range(900_000), "test")
    totals_df = with_running_totals(
        materialized, ["id"], place=lit(1), so_far=col("id")
    )
    assert totals_df.filter("place != id + 1 OR 2 * so_far != id * (id + 1)").isEmpty()
    assert max_task_share(totals_df, "place") < 0.6


@pytest.mark.parametrize("longest", [3, 400])
def test_overlaps_match_pairwise_comparison(unbroadcast, longest):
    intervals = random_intervals(longest)
    overlaps = defaultdict(list)
    for a, b in itertools.permutations(intervals, 2):
        if a[0] == b[0] and a[3] < b[4] and b[3] < a[4]:
            overlaps[a[:3]].append(b[2])
    result_df = find_overlaps(
        create_small_dataframe(unbroadcast, intervals, INTERVALS_SCHEMA),
        min_slice_rows=25,
    )
    assert to_multiset(result_df) == Counter(
        (*interval, len(labels), min(labels)) for interval, labels in overlaps.items()
    )


def test_gaps_are_exactly_the_uncovered_times(spark):
    intervals = random_intervals(4)
    covered = defaultdict(set)
    for key, _, _, start, end in intervals:
        covered[key].update(range(start, end))
    expected = [
        (key, time)
        for key, times in covered.items()
        for time in {*range(min(times), max(times))} - times
    ]
    gaps = find_gaps(
        create_small_dataframe(spark, intervals, INTERVALS_SCHEMA), min_slice_rows=10
    ).collect()
    actual = [(gap.key, time) for gap in gaps for time in range(gap.start, gap.end)]
    assert sorted(actual) == sorted(expected)


def test_connected_components_of_long_chain_star_and_ring(spark):
    chain = range(150)
    star = range(200, 300)
    ring = range(400, 410)
    edges = [*itertools.pairwise(chain), *((250, node) for node in star), (999, 999)]
    edges += [*itertools.pairwise(ring), (409, 400), (400, 409), (500, 501)]
    components = defaultdict(set)
    edges_df = create_small_dataframe(spark, edges, "a int, b int")
    for node, component in connected_components(edges_df).collect():
        components[component].add(node)
    assert sorted(components.values(), key=min) == [
        set(chain),
        set(star),
        set(ring),
        {500, 501},
    ]


def test_graph_with_only_self_loops_has_no_components(spark):
    assert connected_components(
        create_small_dataframe(spark, [(1, 1)], "a int, b int")
    ).isEmpty()


def test_find_roots_handles_long_chain_fan_out_and_cycles(spark):
    chain = {node: node - 1 for node in range(40)}
    fan_out = dict.fromkeys(range(100, 140), 20)
    cyclic = {200: 200, 201: 202, 202: 203, 203: 201, 204: 203, 205: 204}
    parents = chain | fan_out | cyclic | {300: None}
    edges_df = create_small_dataframe(spark, parents.items(), "node int, parent int")
    expected = [(node, 0, node) for node in chain] + [(node, 0, 21) for node in fan_out]
    expected += [(node, None, None) for node in cyclic] + [(300, 300, 0)]
    assert to_multiset(find_roots(edges_df)) == Counter(expected)


@pytest.mark.parametrize("max_edits", [1, 2, 3])
def test_fuzzy_matching_finds_all_names_within_max_edits(spark, max_edits):
    rng = random.Random(max_edits)
    values, names = (
        {"".join(rng.choices("ab🚗", k=rng.randint(0, 8))) for _ in range(count)}
        for count in (200, 40)
    )
    matches_df = find_fuzzy_matches(
        create_small_dataframe(spark, zip(values), "value string"),
        create_small_dataframe(spark, zip(names), "name string"),
        max_edits,
    )
    distances = (
        (value, name, edit_distance(value, name)) for value in values for name in names
    )
    actual = set(to_multiset(matches_df.dropna().select("value", "name", "edits")))
    assert actual == {pair for pair in distances if pair[2] <= max_edits}


def edit_distance(source, target):
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    prev_row[j] + (source_char != target_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def test_top_n_applies_partial_limit_before_shuffle(spark):
    plan = get_query_plan(
        get_top_n_per_group(make_skewed_frame(spark), "key", ["id"], 10), "simple"
    )
    assert plan.index("Exchange") < plan.index("10, Partial")
