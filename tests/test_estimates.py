"""Approximate reports stay within their error bounds of the exact results."""

from collections import Counter

import pytest

from feedsieve.policies.reports import profiles
from tests.support import run_sql


@pytest.fixture(params=["medium_feeds", "awkward_feeds", "empty_feeds"])
def feeds(request):
    return request.getfixturevalue(request.param)


def query_exact_results(sql, data_dir):
    """Run a SQL query and return its rows keyed by their first two columns."""
    rows = (list(row.values()) for row in run_sql(sql, data_dir).to_pylist())
    return {tuple(row[:2]): row[2:] for row in rows}


def test_distinct_counts_are_within_five_percent(spark, feeds):
    expected = query_exact_results(
        """
        SELECT outcome, strftime(make_timestamp(epoch_us(received_at)), '%Y-%m') AS month,
            count(*), count(DISTINCT policy_number), count(DISTINCT plate_number)
        FROM (${checked_records})
        GROUP BY outcome, ROLLUP (month)
        """,
        feeds,
    )
    estimates = profiles.approx_field_cardinality(spark, feeds).collect()
    assert len(estimates) == len(expected)
    for row in estimates:
        record_count, *distinct_counts = expected[row.outcome, row.received_month]
        assert row.records == record_count
        assert [row.policies, row.plates] == pytest.approx(distinct_counts, rel=0.05)


def test_quantiles_are_observed_prices_within_rank_tolerance(spark, feeds):
    expected = query_exact_results(
        """
        SELECT coverage_type, variant, list(price) FROM (${checked_records})
        WHERE outcome = 'ok' AND isfinite(price)
        GROUP BY ALL
        """,
        feeds,
    )
    estimates = profiles.approx_price_quantiles(spark, feeds).collect()
    assert len(estimates) == len(expected)
    for row in estimates:
        (prices,) = expected[row.coverage_type, row.variant]
        assert row.records == len(prices)
        assert row.p01 <= row.p50 <= row.p99
        for quantile, estimate in ((0.01, row.p01), (0.5, row.p50), (0.99, row.p99)):
            assert estimate in prices
            assert (
                sum(price < estimate for price in prices)
                <= (quantile + 0.002) * len(prices) + 1
            )
            assert (
                sum(price <= estimate for price in prices)
                >= (quantile - 0.002) * len(prices) - 1
            )


def test_heavy_hitters_are_exactly_the_values_with_at_least_one_percent_frequency(
    spark, feeds
):
    records = run_sql("FROM policy_records", feeds)
    expected = []
    for field in ("policy_number", "plate_number", "vehicle_make", "policy_end_date"):
        values = records[field].drop_null().to_pylist()
        counts = Counter(values).items()
        expected += [
            (field, value, count)
            for value, count in counts
            if count * 100 >= len(values)
        ]
    assert sorted(
        map(tuple, profiles.approx_heavy_hitters(spark, feeds).collect())
    ) == sorted(expected)
