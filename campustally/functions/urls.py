"""Extract the subject and teacher from a page URL.

``https://java.campus.example/ada?tab=1`` is the page of teacher ``ada`` in subject ``java``.
Spark's ``parse_url`` rejects spaces in paths and underscores in hosts, both common in real logs,
so a regex is used instead. Case and percent-encoding are preserved.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from campustally.functions.fields import empty_as_null

# scheme://[user@]host[:port]/path, with a dot in the host. The capture group spans host and path.
PAGE_URL_PATTERN = (
    r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)??([^./?#:@]*[.][^/?#@]*/[^?#]*)"
)


def subject_of(url: Column) -> Column:
    """Return the first label of the hostname, or null if ``url`` is not a page URL."""
    return F.substring_index(_extract_host_and_path(url), ".", 1)


def teacher_of(url: Column) -> Column:
    """Return the path without its leading slash: empty for a home page, null for a non-page URL."""
    host_and_path = _extract_host_and_path(url)
    return F.substr(host_and_path, F.instr(host_and_path, "/") + 1)


def _extract_host_and_path(url: Column) -> Column:
    # Subject and teacher share this subexpression, so selecting both evaluates the regex once.
    return empty_as_null(
        F.regexp_extract(F.btrim(url, F.lit(" \t")), PAGE_URL_PATTERN, 1)
    )
