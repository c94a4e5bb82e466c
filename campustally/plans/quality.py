"""Data quality checks on the raw inputs."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campustally.functions.times import utc_date
from campustally.operators.ranking import count_by
from campustally.records import formats
from campustally.records.access_log import parse_requests
from campustally.sources.tables import read_table

_PARSERS = {
    "access_log": lambda lines: parse_requests(lines, "ip_num"),
    "ip_rules": formats.parse_ip_rules,
    "visit_log": formats.parse_visits,
    "country_lines": formats.parse_country_records,
    "person_lines": formats.parse_persons,
    "number_lines": formats.parse_numbers,
}


def input_reject_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the undecodable, valid and malformed lines in each raw input."""
    reports = [
        parse(read_table(spark, data_dir, table_name)).selectExpr(
            f"'{table_name}' AS table_name",
            "count(*) AS total",
            "count(*) - count(line) AS null_lines",
            "count(*) - count(problem) AS good",
            "count_if(line IS NOT NULL AND problem IS NOT NULL) AS malformed",
        )
        for table_name, parse in _PARSERS.items()
    ]
    return reduce(DataFrame.union, reports)


def malformed_line_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected lines per raw input and ``problem``, with the first line as an example."""
    reports = [
        parse(read_table(spark, data_dir, table_name))
        .filter("problem IS NOT NULL")
        .groupBy(F.lit(table_name).alias("table_name"), "problem")
        .agg(F.count("*").alias("n"), F.min_by("line", "line_id").alias("example"))
        for table_name, parse in _PARSERS.items()
    ]
    return reduce(DataFrame.union, reports)


def access_log_delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count resent, untimestamped, late and early lines per collector and UTC arrival date.

    A line is late if it arrived over an hour after its request, and early if its arrival time
    precedes the request, which indicates clock skew.
    """
    parsed = parse_requests(
        read_table(spark, data_dir, "access_log"), optional=("request_time",)
    )
    delivery_counts = count_by(
        parsed,
        "line_id",
        "collector",
        utc_date(F.col("received_at")).alias("received_date"),
        F.expr("received_at > request_time + INTERVAL 1 HOUR").alias("is_late"),
        F.expr("received_at < request_time").alias("is_early"),
    )
    return delivery_counts.groupBy("collector", "received_date").agg(
        F.count("*").alias("distinct_lines"),
        F.sum(F.col("n") - 1).alias("resent"),
        F.count_if(F.col("is_late").isNull()).alias("untimed"),
        F.count_if("is_late").alias("late"),
        F.count_if("is_early").alias("early"),
    )
