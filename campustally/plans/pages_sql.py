"""Page relationship reports in DuckDB SQL."""

from campustally.records.records_sql import HITS

_LINKS = f"""{HITS},
links AS MATERIALIZED (
    SELECT [from_subject, from_teacher] AS source, [subject, teacher] AS target
    FROM requests
    WHERE from_subject IS NOT NULL AND subject IS NOT NULL AND source <> target
),
linked AS MATERIALIZED (SELECT source AS page FROM links UNION SELECT target FROM links)"""

PAGE_INFLUENCE = f"""
WITH RECURSIVE {_LINKS},
outgoing AS MATERIALIZED (
    SELECT page, count(target) AS degree, count(*) OVER () AS size
    FROM linked LEFT JOIN links ON source = page GROUP BY page
),
scores AS (
    SELECT 0 AS step, page, degree, 1 / size AS score FROM outgoing
    UNION ALL
    SELECT step + 1, page, degree, 0.15 / size + 0.85 * (coalesce(passed, 0) + stranded / size)
    FROM outgoing
    JOIN (
        SELECT step, sum(if(degree = 0, score, 0)) AS stranded FROM scores GROUP BY step
    ) ON step < 20
    LEFT JOIN (
        SELECT target, sum(score / degree) AS passed
        FROM scores JOIN links ON source = page GROUP BY target
    ) ON target = page
)
SELECT page[1] AS subject, page[2] AS teacher, score FROM scores WHERE step = 20
"""

CLICK_DEPTHS = f"""
WITH RECURSIVE {_LINKS},
reached (page, depth) USING KEY (page) AS (
    SELECT page, 0 FROM linked WHERE page[2] = ''
    UNION ALL
    SELECT DISTINCT target, depth + 1
    FROM reached JOIN links ON source = page
    WHERE target NOT IN (SELECT page FROM recurring.reached)
)
SELECT page[1] AS subject, page[2] AS teacher, depth FROM linked LEFT JOIN reached USING (page)
"""

PAGES_VISITED_TOGETHER = f"""
WITH {HITS},
seen AS (SELECT DISTINCT visitor, subject, teacher FROM requests WHERE teacher <> ''),
pairs AS (
    SELECT a.subject, a.teacher, b.subject AS other_subject, b.teacher AS other_teacher,
        count(*) AS shared
    FROM seen a JOIN seen b USING (visitor)
    WHERE a.subject <> b.subject OR a.teacher <> b.teacher
    GROUP BY ALL
)
SELECT subject, teacher,
    row_number() OVER (
        PARTITION BY subject, teacher ORDER BY shared DESC, other_subject, other_teacher
    )::INT AS rank,
    other_subject, other_teacher, shared
FROM pairs
QUALIFY rank <= 3
"""
