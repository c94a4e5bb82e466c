"""Link graph and co-visitation reports for teacher pages.

A *page* is identified by subject and teacher. A *link* is a request whose referrer and requested
URL are different pages.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campustally.operators.companions import find_top_cooccurrences
from campustally.operators.graphs import shortest_depths
from campustally.operators.ordering import with_row_number
from campustally.operators.page_rank import page_rank
from campustally.records.access_log import parse_valid_requests
from campustally.sources.scratch import materialize
from campustally.sources.tables import read_table

PAGE_COLUMNS = ["subject", "teacher"]

# Subjects never contain a slash, so ``subject/teacher`` uniquely identifies a page.
_NODE_TO_PAGE_EXPRS = (
    "substring_index(node, '/', 1) AS subject",
    "substr(node, instr(node, '/') + 1) AS teacher",
)


def read_links(spark: SparkSession, data_dir: str) -> DataFrame:
    access_log = read_table(spark, data_dir, "access_log")
    links = parse_valid_requests(
        access_log, *PAGE_COLUMNS, "from_subject", "from_teacher"
    ).select(
        F.concat_ws("/", "from_subject", "from_teacher").alias("source"),
        F.concat_ws("/", *PAGE_COLUMNS).alias("target"),
    )
    return links.filter("source <> target")


def teacher_page_influence(
    spark: SparkSession, data_dir: str, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return each linked page's PageRank, which reflects link structure rather than hit count."""
    scores = page_rank(read_links(spark, data_dir), iterations, damping)
    return scores.selectExpr(*_NODE_TO_PAGE_EXPRS, "score")


def teacher_click_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each linked page's minimum click depth from any home page, or null if unreachable."""
    is_home_page = F.instr("node", "/") == F.length("node")
    depths = shortest_depths(read_links(spark, data_dir), is_home_page)
    return depths.selectExpr(*_NODE_TO_PAGE_EXPRS, "depth")


def teachers_visited_together(
    spark: SparkSession, data_dir: str, limit: int = 3
) -> DataFrame:
    """For each teacher page, return the other pages with the most distinct visitors in common."""
    visits = parse_valid_requests(
        read_table(spark, data_dir, "access_log"), "visitor", *PAGE_COLUMNS
    )
    visits = materialize(
        visits.filter("teacher <> ''").select("visitor", *PAGE_COLUMNS).distinct(),
        "seen",
    ).rows
    # Integer IDs assigned in name order keep pairs compact and preserve tie-breaking by name.
    pages = materialize(
        with_row_number(visits.select(*PAGE_COLUMNS).distinct(), PAGE_COLUMNS, "item"),
        "pages",
    )
    visitor_pages = visits.join(pages.for_join(), PAGE_COLUMNS).selectExpr(
        "visitor AS group", "item"
    )
    other_pages = pages.rows.toDF("other_subject", "other_teacher", "other")
    return (
        find_top_cooccurrences(materialize(visitor_pages, "members").rows, limit)
        .join(pages.for_join(), "item")
        .join(pages.for_join(other_pages), "other")
        .select(*PAGE_COLUMNS, "rank", "other_subject", "other_teacher", "shared")
    )
