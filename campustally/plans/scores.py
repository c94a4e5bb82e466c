"""Reports on exam results from the warehouse, including joins to students and visits.

A result is *graded* if its score is between 0 and 100; -1 marks an absence. The warehouse enforces
no primary key, and duplicate rows are not removed.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campustally.functions.fields import finite_or_null
from campustally.functions.geomean import register_geometric_mean
from campustally.operators.ranking import top_n
from campustally.plans.countries import with_country_label
from campustally.plans.visits import teacher_visit_counts
from campustally.sources.tables import read_table
from campustally.sources.views import run_query

IS_GRADED = "score BETWEEN 0 AND 100"


def read_graded_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "course_scores").filter(IS_GRADED)


def student_score_geomean_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the geometric mean of each student's raw scores, including zeros and absences."""
    scores = read_table(spark, data_dir, "course_scores")
    register_geometric_mean(spark)
    return run_query(
        spark,
        """
        SELECT student_id, count(score) AS n,
            gm(avg(gm_log(score)), sum(gm_sign(score)), max(abs(score))) AS gm
        FROM finite_scores
        GROUP BY student_id
        """,
        finite_scores=scores.withColumn("score", finite_or_null(F.col("score"))),
    )


def top_students_per_subject(
    spark: SparkSession, data_dir: str, limit: int = 3
) -> DataFrame:
    """Return the top enrolled students per subject, ranked by best score, then exam count."""
    graded = read_graded_scores(spark, data_dir).filter("subject IS NOT NULL")
    student_stats = graded.groupBy("subject", "student_id").agg(
        F.max("score").alias("best_score"), F.count_distinct("score_id").alias("exams")
    )
    student_names = read_table(spark, data_dir, "students").select(
        "student_id", "full_name"
    )
    order_by = [F.desc("best_score"), F.desc("exams"), "student_id"]
    return top_n(
        student_names.join(student_stats, "student_id"), ["subject"], order_by, limit
    )


def country_subject_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate graded results by student country and subject. Unknown students count as other."""
    # Pre-aggregate per student so that a frequent or null student id does not skew the join.
    student_totals = (
        read_graded_scores(spark, data_dir)
        .groupBy("student_id", "subject")
        .agg(F.count("*").alias("n"), F.sum("score").alias("points"))
    )
    country_codes = read_table(spark, data_dir, "students").select(
        "student_id", "country_code"
    )
    labelled = with_country_label(
        student_totals.join(country_codes, "student_id", "left"), "country_code"
    )
    return labelled.groupBy("label", "subject").agg(
        F.sum("n").alias("n"),
        F.count("student_id").alias("student_count"),
        (F.sum("points") / F.sum("n")).alias("mean_score"),
    )


def teacher_visits_and_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the visit count, graded result count and mean score per subject and teacher."""
    join_keys = ["subject", "teacher"]
    visits = teacher_visit_counts(spark, data_dir).withColumnRenamed("n", "visits")
    score_stats = (
        read_graded_scores(spark, data_dir)
        .filter("subject IS NOT NULL AND teacher IS NOT NULL")
        .groupBy(*join_keys)
        .agg(F.count("*").alias("graded"), F.avg("score").alias("mean_score"))
    )
    return visits.join(score_stats, join_keys, "full").fillna(0, ["visits", "graded"])
