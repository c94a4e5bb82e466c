"""End-to-end tests for the batch jobs. All input lines are synthetic."""

import json

import pytest
from pyspark.errors import PySparkException

from campustally.jobs import provinces, simple_records, teachers
from campustally.plans.persons import load_persons
from campustally.plans.visits import visit_reports_from_shared_counts
from campustally.records.bad_lines import FAIL, BadLines
from campustally.sources.tables import read_table
from tests.building import log_line, rule_line, url, write_text_files
from tests.comparing import assert_same_rows

TEXT = (["a  A (x,1)", ""], ["a ,) 中 " + "w" * 40_000, "  "])
WORD_COUNTS = {"a": 2, "": 2, "A": 1, "(x,1)": 1, ",)": 1, "中": 1, "w" * 40_000: 1}

ODD_SUBJECTS = ["Java", "", "数学", "s" * 300]
PAGES = [f"java/{t}" for t in "aaadcbdcb"] + ["php/"] + [f"{s}/x" for s in ODD_SUBJECTS]

RULES = [
    rule_line(15, 16, '"内"'),
    "broken",
    rule_line(40, 40, ""),
    rule_line(10, 19, "A"),
    rule_line(10, 19, "A"),
]
ADDRESSES = ["0.0.0.10", "15", "0.15", "40", "41", "::1"]


@pytest.fixture
def text_path(tmp_path):
    return write_text_files(tmp_path / "text", *TEXT)


@pytest.fixture
def visits_path(tmp_path):
    return write_text_files(tmp_path / "visits", map(url, PAGES), ["no url"])


@pytest.fixture
def log_and_rules(tmp_path):
    log_path = write_text_files(tmp_path / "log", [log_line(ip=ip) for ip in ADDRESSES])
    return log_path, write_text_files(tmp_path / "rules", RULES[:2], RULES[2:])


def read_output_lines(output_dir):
    return [
        line
        for file in output_dir.glob("part-*")
        for line in file.read_text().splitlines()
    ]


def test_writes_one_file_per_subject_in_rank_order(spark, visits_path, tmp_path):
    counts_dir = tmp_path / "kept"
    output_dir = tmp_path / "out"
    ranking_df = teachers.write_top_teachers(
        spark, visits_path, str(counts_dir), str(output_dir)
    )
    assert read_output_lines(output_dir / "subject=java") == [
        "(java,(a,3))",
        "(java,(b,2))",
        "(java,(c,2))",
    ]
    contents = sorted(file.read_text() for file in output_dir.glob("subject=*/part-*"))
    assert len(contents) == 6 and {f"({s},(x,1))\n" for s in ODD_SUBJECTS} <= set(
        contents
    )
    assert ranking_df.count() == 8
    assert spark.read.parquet(f"{counts_dir}/*").filter(
        "problem IS NULL"
    ).count() == len(set(PAGES))
    with pytest.raises(FileExistsError):
        teachers.write_top_teachers(
            spark, visits_path, str(counts_dir), str(output_dir)
        )


def test_subject_filter_matches_exactly(spark, visits_path, tmp_path):
    quarantine = BadLines(folder=str(tmp_path / "aside"))
    top_df = teachers.top_teachers_of_subjects(
        spark, visits_path, ["java", "java", "art"], 2, quarantine
    )
    assert_same_rows(top_df, [("java", 1, "a", 3), ("java", 2, "b", 2)])
    assert_same_rows(
        spark.read.parquet(quarantine.folder), [("no page URL", "no url", 1)]
    )
    with pytest.raises(PySparkException, match="no url"):
        teachers.top_teachers_of_subjects(spark, visits_path, bad_lines=FAIL).collect()


def test_teacher_lists_are_complete_and_sorted(spark, visits_path):
    groups = dict(teachers.group_teachers_by_subject(spark, visits_path).collect())
    assert groups["java"] == [("a", 3), ("b", 2), ("c", 2), ("d", 2)]
    assert sum(entry.n for entries in groups.values() for entry in entries) == len(
        PAGES
    )


def test_first_rule_takes_precedence_and_overlaps_are_reported(
    spark, log_and_rules, tmp_path
):
    overlaps_dir = str(tmp_path / "overlaps")
    quarantine = BadLines(folder=str(tmp_path / "aside"))
    hits_df = provinces.count_province_hits(
        spark, *log_and_rules, overlaps_dir, quarantine
    )
    assert_same_rows(hits_df, [("A", 1), ('"内"', 2), ("", 1), (None, 1)])
    assert_same_rows(
        spark.read.parquet(overlaps_dir), [(1, 4, 15, 16, False), (5, 4, 10, 19, True)]
    )
    malformed_df = spark.read.parquet(quarantine.folder).select("line")
    assert_same_rows(malformed_df, [("broken",), (log_line(ip="::1"),)])


def test_sql_join_counts_every_matching_rule(spark, log_and_rules):
    expected = [("A", 6), ('"内"', 2), ("", 1)]
    assert_same_rows(
        provinces.count_province_matches_in_sql(spark, *log_and_rules), expected
    )
    naive_join_sql = """
        SELECT province, count(*)
        FROM ip_access JOIN ip_ranges ON ip_to_long(ip) BETWEEN start_num AND end_num
        GROUP BY province"""
    assert_same_rows(spark.sql(naive_join_sql), expected)


@pytest.mark.parametrize("broadcasting", [True, False])
def test_json_preserves_null_empty_and_quoted_provinces(
    spark, request, log_and_rules, tmp_path, broadcasting
):
    if not broadcasting:
        request.getfixturevalue("without_broadcasts")
    output_dir = tmp_path / "out"
    expected = [("A", 1), ('"内"', 2), ("", 1), (None, 1)]
    assert_same_rows(
        provinces.write_province_hits_json(spark, *log_and_rules, str(output_dir)),
        expected,
    )
    assert {"province": None, "n": 1} in map(json.loads, read_output_lines(output_dir))
    lookup_sql = (
        "SELECT ip_to_province(ip) province, count(*) FROM ip_access GROUP BY province"
    )
    assert_same_rows(spark.sql(lookup_sql), expected)
    with pytest.raises(FileExistsError):
        provinces.write_province_hits_json(spark, *log_and_rules, str(output_dir))


def test_country_mapping_and_default_can_be_overridden(spark, tmp_path):
    path = write_text_files(tmp_path / "in", ["cn,a,b", "cn,", "de,,x"])
    assert_same_rows(
        simple_records.label_countries(spark, path), [("中国", "a"), ("其他", "")]
    )
    custom_df = simple_records.label_countries(spark, path, {"de": "Germany"}, "?")
    assert_same_rows(custom_df, [("?", "a"), ("Germany", "")])


def test_load_delimited_applies_schema_and_registers_view(spark, tmp_path):
    path = write_text_files(tmp_path / "in", ["007  30 x", "7.0 bo 30", "8 cy"])
    loaded_df = simple_records.load_delimited(
        spark, path, "id int, name string, age int", view="p"
    )
    assert_same_rows(loaded_df, [(7, "", 30)])
    assert_same_rows(spark.sql("SELECT age + id FROM p"), [(37,)])


def test_loads_persons_from_list(spark):
    assert_same_rows(
        load_persons(spark, ["01 ann 17 99", "2 bo"]), [("01", "ann", 17, 99)]
    )
    assert spark.table("person").count() == 1


def test_geometric_mean_spans_all_files(spark, tmp_path):
    path = write_text_files(tmp_path / "in", ["1e300", " 1e300", "n/a"], ["1"], [""])
    assert_same_rows(simple_records.geometric_mean_of_files(spark, path), [(3, 1e200)])
    assert_same_rows(
        simple_records.geometric_mean_of_files(spark, f"{path}/2.txt"), [(0, None)]
    )


def test_address_views_materialize_only_one_row_per_ip(spark, tmp_path):
    log_path = write_text_files(tmp_path / "log", [log_line()] * 50)
    views = provinces.address_views(spark, log_path, BadLines())
    assert spark.read.parquet(*views["ip_hits"].inputFiles()).count() == 1
    assert all(log_path in file for file in views["ip_access"].inputFiles())


def test_shared_reports_read_only_materialized_counts(spark, small_dir, tmp_path):
    reports_df = visit_reports_from_shared_counts(
        spark, small_dir, str(tmp_path / "counts")
    )
    assert reports_df.inputFiles() and all(
        str(tmp_path) in file for file in reports_df.inputFiles()
    )
