"""Test that sampling and sketch estimates are within their stated error bounds of exact results."""

import math
from bisect import bisect_left, bisect_right

import pytest

from campustally.operators.sketches import estimate_distinct, find_frequent_items
from campustally.plans import provinces, visitors
from campustally.plans.words_sql import WORD_COUNTS
from campustally.records.records_sql import HITS, LOCATED_HITS
from tests.comparing import collect_rows, fetch_sql_rows


@pytest.fixture(params=["medium_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_frequent(estimates: dict, exact: dict, total: int) -> None:
    assert {item for item, n in exact.items() if n * 1000 >= total} <= estimates.keys()
    for item, estimate in estimates.items():
        assert exact[item] >= total / 2000 >= abs(estimate - exact[item])


def test_finds_items_at_support_threshold_among_many_rare_items(spark):
    items = spark.range(0, 500_000, 1, 7).selectExpr(
        "IF(id % 1000 < 20, id % 1000, id) AS item"
    )
    estimates = dict(collect_rows(find_frequent_items(items, "item", 0.001)))
    assert_frequent(estimates, dict.fromkeys(range(20), 500), 500_000)


def test_addresses_per_province_are_within_five_percent(spark, data_dir):
    sql = f"""WITH {LOCATED_HITS}
        SELECT province, [count(*), count(DISTINCT ip_num)] FROM located GROUP BY province"""
    exact = dict(fetch_sql_rows(sql, data_dir))
    for province, n, estimate in collect_rows(
        provinces.approx_addresses_per_province(spark, data_dir)
    ):
        hit_count, address_count = exact.pop(province)
        assert n == hit_count and estimate >= 1
        assert estimate == pytest.approx(address_count, rel=0.05, abs=2)
    assert not exact


def test_distinct_estimate_is_accurate_beyond_sketch_capacity(spark):
    (estimate,) = spark.range(2_000_000).agg(estimate_distinct("id")).first()
    assert estimate == pytest.approx(2_000_000, rel=0.05)


def test_weekly_reach_is_within_five_percent(spark, data_dir):
    sql = f"""WITH {HITS},
        seen AS (SELECT *, request_time::DATE AS day FROM requests WHERE visitor IS NOT NULL)
        SELECT subject, days.day, count(DISTINCT visitor)
        FROM (SELECT DISTINCT subject, day FROM seen) days JOIN seen USING (subject)
        WHERE days.day - seen.day BETWEEN 0 AND 6
        GROUP BY ALL"""
    exact = {(subject, day): n for subject, day, n in fetch_sql_rows(sql, data_dir)}
    for subject, day, estimate in collect_rows(
        visitors.approx_subject_weekly_reach(spark, data_dir)
    ):
        assert estimate >= 1
        assert estimate == pytest.approx(exact.pop((subject, day)), rel=0.05, abs=3)
    assert not exact


def test_response_quantiles_are_within_rank_error_bound(spark, data_dir):
    sql = f"""WITH {LOCATED_HITS}
        SELECT province, list(millis ORDER BY millis) FROM located WHERE millis >= 0 GROUP BY ALL"""
    exact = dict(fetch_sql_rows(sql, data_dir))
    for province, n, *estimates in collect_rows(
        provinces.approx_response_quantiles(spark, data_dir)
    ):
        values = exact.pop(province)
        assert n == len(values) and estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimates):
            assert estimate in values
            assert bisect_left(values, estimate) <= (quantile + 0.002) * n
            assert bisect_right(values, estimate) >= (quantile - 0.002) * n
    assert not exact
