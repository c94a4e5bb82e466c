"""DuckDB reference queries for the IP range rule checks."""

from campustally.records.records_sql import HITS, RULES

TYPED_RULES = f"WITH {RULES} SELECT line_id, start_num, end_num, province FROM rules"

# OFFSET blocks predicate pushdown into the join, which would make it ten times slower.
_OVERLAPS = f"""{RULES},
proper AS (SELECT * FROM rules WHERE start_num <= end_num),
meetings AS (
    SELECT a, b, greatest(a.start_num, b.start_num) AS overlap_start,
        least(a.end_num, b.end_num) AS overlap_end, a.province = b.province AS same_province
    FROM proper a JOIN proper b ON a.start_num <= b.end_num AND b.start_num <= a.end_num
    OFFSET 0
)"""

RULE_OVERLAPS = f"""
WITH {_OVERLAPS}
SELECT a.line_id AS first_line_id, b.line_id AS second_line_id, * EXCLUDE (a, b)
FROM meetings
WHERE a.line_id < b.line_id
"""

RULE_CONFLICTS = f"""
WITH {_OVERLAPS}
SELECT a.line_id, b.line_id AS outer_line_id, * EXCLUDE (a, b)
FROM meetings
WHERE (b.start_num, b.line_id) < (a.start_num, a.line_id)
QUALIFY row_number() OVER (PARTITION BY a.line_id ORDER BY b.end_num DESC, b.line_id) = 1
"""

# Segments between consecutive rule boundaries; no rule starts or ends inside a segment.
_SEGMENTS = f"""{RULES},
cuts AS (
    SELECT start_num::HUGEINT AS low FROM rules
    UNION SELECT end_num::HUGEINT + 1 FROM rules
    UNION SELECT unnest([0, 4294967296])
),
winners AS (
    SELECT low, arg_min(province, line_id) AS province
    FROM cuts JOIN rules ON low BETWEEN start_num AND end_num
    GROUP BY low
),
stretches AS (
    SELECT low, lead(low) OVER (ORDER BY low) - 1 AS high, province,
        row_number() OVER (ORDER BY low) - row_number() OVER (PARTITION BY province ORDER BY low)
            AS run
    FROM cuts LEFT JOIN winners USING (low)
)"""

FLAT_RULES = f"""
WITH {_SEGMENTS}
SELECT min(low)::BIGINT AS start_num, max(high)::BIGINT AS end_num, province
FROM stretches WHERE province IS NOT NULL GROUP BY province, run
"""

RULE_GAPS = f"""
WITH {_SEGMENTS}, {HITS},
gaps AS (
    SELECT min(low)::BIGINT AS gap_start, max(high)::BIGINT AS gap_end
    FROM stretches WHERE province IS NULL AND low BETWEEN 0 AND 4294967295 GROUP BY run
)
SELECT gap_start, gap_end, count(ip_num) AS n, count(DISTINCT ip_num) AS addresses
FROM gaps LEFT JOIN hits ON ip_num BETWEEN gap_start AND gap_end
GROUP BY ALL
"""
