"""Command-line interface with one subcommand per job or report and one option per parameter."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from campustally.functions.geomean import register_geometric_mean
from campustally.jobs import incremental, simple_records, teachers, warehouse
from campustally.jobs import provinces as province_jobs
from campustally.jobs import words as word_jobs
from campustally.models import (
    crawlers,
    exam_scores,
    province_guess,
    recommendations,
    segments,
    topics,
)
from campustally.plans import (
    countries,
    ip_rules,
    measurements,
    pages,
    persons,
    provinces,
    quality,
    scores,
    visitors,
    visits,
    words,
)
from campustally.records.bad_lines import ACTIONS, BadLines
from campustally.sources.jdbc import Database
from campustally.sources.sinks import check_path_save_mode, write_parquet
from campustally.sources.stored import superseded_folders
from campustally.sources.views import run_query
from campustally.streaming import appends, running_totals, traffic
from campustally.streaming.runner import Pace

JOBS = (
    word_jobs.count_words_to_text,
    word_jobs.count_words_in_sql,
    word_jobs.count_words_to_database,
    teachers.write_top_teachers,
    teachers.top_teachers_of_subjects,
    teachers.group_teachers_by_subject,
    province_jobs.count_province_hits,
    province_jobs.count_province_matches_in_sql,
    province_jobs.write_province_hits_json,
    simple_records.label_countries,
    simple_records.load_delimited,
    simple_records.geometric_mean_of_files,
    warehouse.import_database_table,
    warehouse.open_parquet_folder,
    warehouse.warehouse_folder_query,
    warehouse.access_log_to_table,
    warehouse.exam_results_reconcile,
    incremental.word_count_incremental_merge,
    incremental.province_daily_refresh,
    incremental.person_upsert,
    superseded_folders,
    words.tokenize_lines,
    words.word_count,
    words.word_count_documents,
    words.top_words_per_file,
    words.word_frequency_ranks,
    words.word_skew_probe,
    words.approx_frequent_words,
    visits.visit_url_parts,
    visits.visits_of_listed_subjects,
    visits.distinct_subjects,
    visits.teacher_visit_counts,
    visits.top_teachers,
    visits.visit_reports_from_shared_counts,
    visits.weekly_teacher_ranks,
    ip_rules.ip_rules_load,
    ip_rules.ip_rule_overlaps,
    ip_rules.ip_rule_conflicts,
    ip_rules.ip_rules_flatten,
    ip_rules.ip_rule_gaps,
    provinces.access_address_numbers,
    provinces.ip_range_matches,
    provinces.ip_range_lookup,
    provinces.province_count,
    provinces.top_teachers_per_province,
    provinces.province_subject_shares,
    provinces.province_city_totals,
    provinces.top_addresses_per_province,
    provinces.province_response_geomean,
    provinces.collector_slowness_sql,
    provinces.approx_addresses_per_province,
    provinces.approx_response_quantiles,
    visitors.visitor_home_province,
    visitors.visitor_sessions,
    visitors.approx_subject_weekly_reach,
    visitors.visitors_linked_by_address,
    pages.teacher_page_influence,
    pages.teacher_click_depth,
    pages.teachers_visited_together,
    countries.unknown_country_codes,
    countries.top_payloads_per_country,
    persons.person_view_load,
    persons.persons_in_score_order,
    persons.top_persons_per_age,
    measurements.geometric_mean_by_file,
    scores.student_score_geomean_sql,
    scores.top_students_per_subject,
    scores.country_subject_scores,
    scores.teacher_visits_and_scores,
    quality.input_reject_report,
    quality.malformed_line_reasons,
    quality.access_log_delivery_report,
    running_totals.stream_word_count,
    running_totals.stream_top_teachers,
    running_totals.stream_geometric_mean,
    appends.stream_visits_once,
    appends.stream_country_labels,
    traffic.stream_province_hourly_hits,
    traffic.stream_address_bursts,
    traffic.stream_visitor_sessions,
    recommendations.teacher_recommendations,
    segments.visitor_segments,
    exam_scores.exam_score_prediction,
    province_guess.uncovered_address_province_guess,
    crawlers.crawler_detection,
    crawlers.province_crawler_shares,
    topics.file_topics,
    topics.topic_terms,
)

_SHOW_DEFAULT = "default: %(default)s"
_OPTION_HELP = {
    "data_dir": "the folder that holds the raw tables",
    "folder": "where the job keeps its table and progress; give the same one to go on",
    "model_folder": "where the fitted model is kept; one that is there already is used as it is",
    "table_folder": "the folder that holds the table's commits and data folders",
    "mode": "what to do if the target exists: overwrite, append or ignore; default: refuse",
    "rules_path": "text files of address rules, or their table if the path ends in .parquet",
}


def main(
    argv: Sequence[str] | None = None, jobs: Sequence[Callable] | None = None
) -> None:
    arguments = vars(_build_parser(jobs or JOBS).parse_args(argv))
    job, sql, save, show = (
        arguments.pop(name) for name in ("job", "sql", "save", "show")
    )
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("campustally").setLevel(logging.INFO)
    spark = SparkSession.builder.appName(f"campustally {job.__name__}").getOrCreate()
    if save:
        check_path_save_mode(spark, save, arguments.get("mode"))
    result = job(spark, **_build_job_arguments(arguments))
    if sql:
        register_geometric_mean(spark)
        result = run_query(spark, sql, result=result)
    if save:
        write_parquet(result, save, arguments.get("mode"))
    else:
        result.show(show, truncate=60)


def _build_parser(jobs: Sequence[Callable]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="campustally")
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    for job in jobs:
        description = inspect.getdoc(job).replace("``", "")
        summary = description.splitlines()[0].replace("%", "%%")
        _add_options(
            commands.add_parser(job.__name__, help=summary, description=description),
            job,
        )
    return parser


def _add_options(
    command: argparse.ArgumentParser, job: Callable[..., DataFrame]
) -> None:
    add = command.add_argument
    for name, parameter in list(inspect.signature(job).parameters.items())[1:]:
        flag = "--" + name.replace("_", "-")
        default = parameter.default
        if name == "bad_lines":
            add(flag, choices=ACTIONS, default=default.action, help=_SHOW_DEFAULT)
            add("--malformed-path", help="where to set malformed lines aside")
        elif name == "database":
            add(flag, required=True, metavar="JDBC_URL")
            add(
                "--database-options",
                type=_options_file,
                default={},
                metavar="KEY_VALUE_FILE",
            )
        elif name == "pace":
            add(
                "--every",
                help="keep running, with a batch per interval such as '1 minute'",
            )
            add(
                "--files-per-batch",
                type=int,
                default=default.files_per_batch,
                help=_SHOW_DEFAULT,
            )
        elif name == "names":
            add(
                flag,
                nargs="+",
                type=_pair,
                default=default.items(),
                metavar="CODE=NAME",
            )
        elif default is parameter.empty or default is None:
            add(flag, required=default is not None, help=_OPTION_HELP.get(name))
        else:
            add(
                flag,
                default=default,
                help=_SHOW_DEFAULT,
                **_infer_argument_kwargs(default),
            )
    add(
        "--sql",
        help="a query to run afterwards, in which the job's rows are the view 'result'",
    )
    add(
        "--save",
        metavar="PATH",
        help="write the result as Parquet instead of showing it",
    )
    add("--show", type=int, default=20, metavar="ROWS", help="how many rows to show")
    command.set_defaults(job=job)


def _infer_argument_kwargs(default: object) -> dict:
    if isinstance(default, tuple):
        return {"nargs": "+"}
    if isinstance(default, timedelta):
        return {"type": _minutes, "metavar": "MINUTES"}
    if isinstance(default, datetime):
        return {"type": _instant, "metavar": "ISO_TIME"}
    return {"type": type(default)}


def _build_job_arguments(options: dict) -> dict:
    options = dict(options)
    if "bad_lines" in options:
        options["bad_lines"] = BadLines(
            options["bad_lines"], options.pop("malformed_path")
        )
    if "database" in options:
        options["database"] = Database(
            options["database"], options.pop("database_options")
        )
    if "every" in options:
        options["pace"] = Pace(options.pop("every"), options.pop("files_per_batch"))
    if "names" in options:
        options["names"] = dict(options["names"])
    return options


def _pair(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _options_file(path: str) -> dict[str, str]:
    """Read options from a file to keep passwords out of process lists and shell history."""
    with open(path, encoding="utf-8") as lines:
        return dict(_pair(line.rstrip("\n")) for line in lines if line.strip())


def _minutes(text: str) -> timedelta:
    return timedelta(minutes=float(text))


def _instant(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
