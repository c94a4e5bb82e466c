"""Evaluate the ML jobs on held-out data."""

import random
from collections import Counter, defaultdict
from itertools import islice

import numpy as np
import pyarrow.parquet as pq
import pytest

from campustally.models.crawlers import crawler_detection, province_crawler_shares
from campustally.models.exam_scores import exam_score_prediction
from campustally.models.province_guess import uncovered_address_province_guess
from campustally.models.recommendations import recommend_pages, teacher_recommendations
from campustally.models.segments import build_subject_profiles, visitor_segments
from campustally.models.topics import file_topics, topic_terms
from campustally.plans.provinces import province_count
from campustally.plans.provinces_sql import HIT_PROVINCES
from campustally.records.records_sql import HITS
from campustally.sources.tables import create_dataframe, table_path
from tests.building import (
    NOON,
    access_rows,
    add_file,
    parse_utc,
    log_line,
    number_lines,
    rule_line,
    write_tables,
)
from tests.comparing import assert_same_rows, collect_rows, fetch_sql_rows

MODELS = [
    teacher_recommendations,
    visitor_segments,
    exam_score_prediction,
    uncovered_address_province_guess,
    crawler_detection,
    file_topics,
]


@pytest.mark.parametrize("model", MODELS)
def test_models_handle_edge_case_and_empty_inputs(spark, awkward_dir, empty_dir, model):
    edge_case_df = model(spark, awkward_dir)
    empty_df = model(spark, empty_dir)
    assert collect_rows(edge_case_df) and not collect_rows(empty_df)
    assert edge_case_df.dtypes == empty_df.dtypes


def test_recommendations_beat_popularity_baseline(spark, medium_dir):
    sql = f"""WITH {HITS}
        SELECT visitor, subject, teacher, request_time < '2025-03-24' FROM requests
        WHERE visitor IS NOT NULL AND request_time IS NOT NULL AND teacher <> ''"""
    train = defaultdict(set)
    holdout = defaultdict(set)
    recommendations = defaultdict(dict)
    for visitor, *page, is_train in fetch_sql_rows(sql, medium_dir):
        (train if is_train else holdout)[visitor].add(tuple(page))
    visitor_counts = Counter(page for pages in train.values() for page in pages)
    popular_pages = sorted(
        visitor_counts, key=lambda page: (-visitor_counts[page], page)
    )
    for visitor, rank, *page in collect_rows(
        teacher_recommendations(spark, medium_dir)
    ):
        recommendations[visitor][tuple(page)] = rank

    assert recommendations.keys() == train.keys()
    model_hits = baseline_hits = 0
    for visitor, pages in recommendations.items():
        assert sorted(pages.values()) == [1, 2, 3, 4, 5]
        assert pages.keys() <= visitor_counts.keys() - train[visitor]
        unseen = (page for page in popular_pages if page not in train[visitor])
        baseline_hits += len(holdout[visitor].intersection(islice(unseen, 5)))
        model_hits += len(holdout[visitor] & pages.keys())
    assert model_hits >= 1.5 * baseline_hits > 0


def test_recommends_all_unseen_pages_when_fewer_than_limit(spark):
    unseen_by_visitor = {"all": [], "most": ["t150", "t199"], "other": []}
    teachers = [f"t{i:03d}" for i in range(200)]
    rows = [
        (v, "java", t, 1)
        for v, unseen in unseen_by_visitor.items()
        for t in teachers
        if t not in unseen
    ]
    history_df = create_dataframe(
        spark, rows, "visitor string, subject string, teacher string, n bigint"
    )
    expected = [("most", 1, "java", "t150"), ("most", 2, "java", "t199")]
    assert_same_rows(recommend_pages(history_df, 5), expected)


def test_segments_converge_to_compact_clusters(spark, medium_dir):
    sql = f"""WITH {HITS} SELECT visitor, subject FROM requests
        WHERE visitor IS NOT NULL AND subject IS NOT NULL"""
    requests = Counter(fetch_sql_rows(sql, medium_dir))
    subjects = sorted({subject for _, subject in requests})
    visitors, totals, segments = map(
        np.array, zip(*collect_rows(visitor_segments(spark, medium_dir)))
    )
    counts = np.array(
        [[requests[visitor, s] for s in subjects] for visitor in visitors]
    )
    assert counts.sum() == requests.total() and (counts.sum(axis=1) == totals).all()
    assert set(segments) == set(range(6))

    profiles = counts / totals[:, None]
    centroids = np.array(
        [profiles[segments == segment].mean(axis=0) for segment in range(6)]
    )
    distances = ((profiles[:, None] - centroids) ** 2).sum(axis=2)
    assigned_distances = distances[np.arange(len(visitors)), segments]
    assert (assigned_distances <= distances.min(axis=1)).mean() >= 0.95
    assert (
        assigned_distances.sum()
        <= 0.75 * ((profiles - profiles.mean(axis=0)) ** 2).sum()
    )


def test_each_subject_has_unique_feature_index(spark):
    log_df = spark.range(120_000).selectExpr(
        "string(id % 100) AS visitor", "string(id) AS subject"
    )
    profiles = [row.features for row in build_subject_profiles(log_df).collect()]
    assert len({index for profile in profiles for index in profile.indices}) == 120_000


def test_score_predictions_beat_mean_baseline(spark, medium_dir):
    sql = """SELECT avg(score) FILTER (taken_at < '2025-03-24' AND score BETWEEN 0 AND 100),
        count(*) FILTER (taken_at >= '2025-03-24') FROM course_scores"""
    ((train_mean, holdout_count),) = fetch_sql_rows(sql, medium_dir)
    rows = collect_rows(exam_score_prediction(spark, medium_dir))
    assert len(rows) == holdout_count and all(
        0 <= predicted <= 100 for *_, predicted in rows
    )
    graded = [row[1:] for row in rows if row[1] is not None and 0 <= row[1] <= 100]
    scores, predictions = np.array(graded).T
    assert np.linalg.norm(scores - predictions) <= 0.85 * np.linalg.norm(
        scores - train_mean
    )


def test_holdout_scores_do_not_leak_into_predictions(spark, tmp_path):
    train = [(i, i % 3, "java", "ada", float(i), 40.0 + 3 * i, NOON) for i in range(12)]
    holdout = [
        (20, 1, "java", "ada", 1e300),
        (21, None, None, None, None),
        (22, 9, "x", "y", -5.0),
    ]
    predictions = []
    for score in (0.0, 100.0):
        rows = train + [(*row, score, parse_utc("2025-03-24")) for row in holdout]
        data_dir = write_tables(tmp_path / str(score), course_scores=rows)
        predictions.append(exam_score_prediction(spark, data_dir).drop("score"))
    assert_same_rows(predictions[0], collect_rows(predictions[1]))
    assert predictions[0].filter("predicted BETWEEN 0 AND 100").count() == 3


def test_province_prediction_accuracy_on_held_out_rules(spark, medium_dir, tmp_path):
    rules = pq.read_table(table_path(medium_dir, "ip_rules"))
    add_file(
        tmp_path,
        "ip_rules",
        rules.filter(np.random.default_rng(5).random(len(rules)) > 0.2),
    )
    add_file(
        tmp_path, "access_log", pq.read_table(table_path(medium_dir, "access_log"))
    )
    sql = f"SELECT DISTINCT ip_num, province FROM ({HIT_PROVINCES})"
    ground_truth = dict(fetch_sql_rows(sql, medium_dir))
    known = dict(fetch_sql_rows(sql, tmp_path))

    predictions = uncovered_address_province_guess(spark, str(tmp_path)).collect()
    assert sorted(row.ip_num for row in predictions) == sorted(
        ip for ip in known if known[ip] is None
    )
    holdout = sorted(
        (row for row in predictions if ground_truth[row.ip_num]),
        key=lambda row: row.confidence,
    )
    is_correct = np.array([row.province == ground_truth[row.ip_num] for row in holdout])
    assert is_correct.mean() > 0.7
    assert is_correct[len(is_correct) // 2 :].mean() > is_correct.mean()


def test_detects_crawlers_with_spoofed_user_agents(spark, tmp_path):
    # Synthetic traffic: 200 users, a shared proxy, and 8 crawlers, 3 with spoofed user agents.
    rng, lines = random.Random(6), []
    for user in range(200):
        ip = f"10.0.1.{user}" if user < 150 else "10.0.2.0"
        day = rng.randint(10, 28)
        for minute in rng.sample(range(10, 60), rng.randint(1, 12)):
            time = f"2025-03-{day} 12:{minute}:00"
            page = f"java/{rng.randrange(9)}"
            cookie = f"v{user}" if user % 20 else ""
            lines.append(log_line(time, ip, page, visitor=cookie, came_from="java/"))
    for crawler in range(8):
        agent = "examplebot/1.0" if crawler < 5 else "browser"
        for step in range(rng.randint(60, 120)):
            time = f"2025-03-10 03:0{step // 30}:{step % 30:02d}"
            lines.append(
                log_line(
                    time, f"0.0.0.{crawler}", f"art/{step}", visitor="", agent=agent
                )
            )
    rules = number_lines([rule_line(0, 255, "bots")])
    data_dir = write_tables(tmp_path, access_log=access_rows(lines), ip_rules=rules)

    crawlers_df = (
        crawler_detection(spark, data_dir)
        .filter("is_crawler")
        .select("ip_num", "declared")
    )
    assert_same_rows(crawlers_df, [(crawler, crawler < 5) for crawler in range(8)])
    human_hits = sum("|10.0." in line for line in lines)
    expected = [(None, human_hits, 0, 0), ("bots", 0, len(lines) - human_hits, 8)]
    assert_same_rows(province_crawler_shares(spark, data_dir), expected)

    invalid_time_rows = access_rows(
        [log_line("never", "0.0.0.1"), log_line("never", "0.0.0.99")], 10**6
    )
    duplicate_rows = access_rows(lines)[0], access_rows(lines)[-1]
    write_tables(tmp_path, access_log=[*invalid_time_rows, *duplicate_rows])
    shares_df = province_crawler_shares(spark, data_dir)
    assert_same_rows(
        shares_df,
        [(None, human_hits + 1, 0, 0), ("bots", 1, len(lines) - human_hits + 2, 8)],
    )
    totals_df = shares_df.selectExpr("province", "human_hits + crawler_hits")
    assert_same_rows(totals_df, collect_rows(province_count(spark, data_dir)))


def test_files_with_same_theme_share_topic(spark, tmp_path):
    rng = random.Random(7)
    rows = [(0, "blank", NOON, None)]
    for file in range(45):
        words = [f"theme{file % 3}word{rng.randrange(20)}" for _ in range(60)]
        rows.append((file + 1, str(file), NOON, " the ".join(words)))
    data_dir = write_tables(tmp_path, text_lines=rows)
    topics = file_topics(spark, data_dir, topics=3).collect()
    assert all(sum(row.mix) == pytest.approx(1) for row in topics)
    main_topics = {row.file_name: row.main_topic for row in topics}
    assert main_topics.pop("blank") is None
    assert len({(int(file) % 3, topic) for file, topic in main_topics.items()}) == 3
    assert set(main_topics.values()) == {0, 1, 2}
    themes_df = topic_terms(spark, data_dir, topics=3).selectExpr(
        "topic", "left(term, 6)"
    )
    assert_same_rows(
        themes_df,
        [(main_topics[str(theme)], f"theme{theme}") for theme in range(3)] * 10,
    )


def test_rare_term_topic_is_detected_and_reports_share_fitted_model(spark, tmp_path):
    # Synthetic corpus: two themes of 26,000 terms with a document frequency of 6,
    # and one theme whose terms have a document frequency of 2.
    rng, words = random.Random(9), defaultdict(list)
    themes = {"a": (range(500), 26_000, 6), "b": (range(500, 1000), 26_000, 6)}
    for theme, (files, terms, doc_freq) in (
        themes | {"c": (range(1000, 1040), 4000, 2)}
    ).items():
        for term in range(terms):
            for file in rng.sample(files, doc_freq):
                words[f"{theme}{file}"].append(f"{theme}{term}")
    rows = [
        (line_id, file, NOON, " ".join(words[file]))
        for line_id, file in enumerate(words)
    ]
    data_dir = write_tables(tmp_path, text_lines=rows)
    model_dir = str(tmp_path / "model")

    files = file_topics(spark, data_dir, model_dir, topics=3)
    topic_themes = collect_rows(
        files.selectExpr("main_topic", "left(file_name, 1)").distinct()
    )
    assert (
        sorted(topic for topic, _ in topic_themes) == [0, 1, 2]
        and files.count() == 1040
    )
    terms = topic_terms(spark, "the data is not read again", model_dir)
    assert_same_rows(terms.selectExpr("topic", "left(term, 1)"), topic_themes * 10)


def test_topics_are_distinct_and_do_not_depend_on_partitioning(
    spark, medium_dir, configure
):
    assignments = collect_rows(file_topics(spark, medium_dir).drop("mix"))
    configure({"spark.sql.shuffle.partitions": "7"})
    assert_same_rows(file_topics(spark, medium_dir).drop("mix"), assignments)
    terms = collect_rows(
        topic_terms(spark, medium_dir, limit=3).select("topic", "term")
    )
    assert {topic for topic, _ in terms} == {topic for _, topic in assignments}
    assert len({term for _, term in terms}) == len(terms) >= 3 * 6
