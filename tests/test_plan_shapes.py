"""Test the physical plan properties that determine whether a report scales."""

import re

import pytest

from campustally.plans import (
    countries,
    measurements,
    provinces,
    scores,
    visitors,
    visits,
)
from campustally.sources.scratch import materialize


def executed_plan(df) -> str:
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.split("== Initial Plan ==")[0]


@pytest.fixture(autouse=True)
def full_plan_text(configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})


@pytest.mark.parametrize(
    ("report", "table"),
    [
        (provinces.ip_range_matches, "access_log"),
        (provinces.top_addresses_per_province, "access_log"),
        (provinces.province_city_totals, "access_log"),
        (visitors.visitor_sessions, "access_log"),
        (countries.top_payloads_per_country, "country_lines"),
    ],
)
def test_large_table_is_scanned_once_without_nested_loop_joins(
    spark, small_dir, report, table
):
    plan = executed_plan(report(spark, small_dir))
    assert len(re.findall(rf"FileScan.*{table}\.parquet", plan)) == 1
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_lookup_does_not_shuffle_hits(spark, small_dir):
    hits_plan = executed_plan(provinces.ip_range_lookup(spark, small_dir)).split(
        "FileScan"
    )[0]
    assert "BroadcastHashJoin" in hits_plan and "Exchange" not in hits_plan
    assert "Python" not in hits_plan and "Arrow" not in hits_plan


def test_large_rule_files_use_salted_join(spark, small_dir, without_broadcasts):
    plan = executed_plan(provinces.ip_range_lookup(spark, small_dir))
    assert "Broadcast" not in plan and re.search(r"hashpartitioning\(_salt", plan)


def test_rankings_apply_group_limit_before_shuffle(spark, small_dir):
    plan = executed_plan(visits.top_teachers(spark, small_dir))
    assert re.search(r"WindowGroupLimit.*Partial", plan) and plan.count("Exchange") == 2


def test_filters_do_not_reparse_lines(spark, small_dir):
    plan = executed_plan(
        provinces.read_hits(spark, small_dir, "subject").filter("subject = 'php'")
    )
    assert not re.search(r"Filter .*(split|regexp_extract)\(", plan)


@pytest.mark.parametrize(
    "report",
    [measurements.geometric_mean_by_file, scores.student_score_geomean_sql],
)
def test_partial_aggregation_precedes_single_shuffle(spark, small_dir, report):
    plan = executed_plan(report(spark, small_dir))
    assert (
        "partial_count" in plan
        and plan.count("Exchange") == 1
        and "line_id" not in plan
    )


def test_score_filters_are_pushed_down(spark, small_dir):
    plan = executed_plan(scores.country_subject_scores(spark, small_dir))
    assert "GreaterThanOrEqual(score,0.0)" in plan and "study_hours" not in plan


def test_uses_skew_join_when_lookup_is_too_large_to_broadcast(
    spark, configure, without_broadcasts
):
    configure(
        {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        }
    )
    facts_df = spark.range(90_000).selectExpr(
        "IF(id % 3 = 0, 0, id) AS id", "xxhash64(id) AS payload"
    )
    lookup = materialize(spark.range(90_000).distinct(), "test")
    assert "skew=true" in executed_plan(facts_df.join(lookup.for_join(), "id", "left"))
