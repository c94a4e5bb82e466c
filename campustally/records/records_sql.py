"""DuckDB SQL parsers for the raw formats, as CTEs shared by the ``*_sql`` modules."""

_PAGE_URL = (
    "'^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^./?#:@]*)[.][^/?#@]*/([^?#]*)'"
)
_NUMBER = "' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *'"
_TIME_FORMAT = "'%Y-%m-%d %H:%M:%S'"
_TWO_TO_64 = f"{2**64}::HUGEINT"


def split_fields_sql(table: str, separator: str) -> str:
    """Return a subquery that splits each line of ``table`` into the 1-indexed list ``f``."""
    fields = f"string_split(nullif(rtrim(line, '{separator}'), ''), '{separator}')"
    return f"(SELECT *, {fields} AS f FROM {table})"


def parse_integer_sql(expr: str, sql_type: str = "BIGINT") -> str:
    return f"CASE WHEN regexp_full_match({expr}, '[+-]?[0-9]+') THEN try_cast({expr} AS {sql_type}) END"


def to_utc_sql(timestamp: str) -> str:
    return f"make_timestamp(epoch_us({timestamp}))"


def explode_words_sql(table: str) -> str:
    """Return a subquery that explodes each line of ``table`` into ``word``, ``word_pos`` rows."""
    return f"""(
        SELECT * EXCLUDE (line, pieces), unnest(pieces) AS word,
            (generate_subscripts(pieces, 1) - 1)::INT AS word_pos
        FROM (SELECT *, string_split(rtrim(line, ' '), ' ') AS pieces FROM {table})
        WHERE line = '' OR rtrim(line, ' ') <> ''
    )"""


def _parse_page_sql(url: str, prefix: str = "") -> str:
    trimmed = f"trim({url}, ' ' || chr(9))"
    return ", ".join(
        f"CASE WHEN regexp_matches({trimmed}, {_PAGE_URL}) "
        f"THEN regexp_extract({trimmed}, {_PAGE_URL}, {group}) END AS {prefix}{name}"
        for group, name in ((1, "subject"), (2, "teacher"))
    )


VISITS = f"""
    url_lines AS (SELECT line_id, {to_utc_sql("logged_at")} AS logged_at, {_parse_page_sql("line")} FROM visit_log),
    visits AS (SELECT * FROM url_lines WHERE subject IS NOT NULL)"""

RULES = f"""
    rules AS (
        SELECT line_id, {parse_integer_sql("f[3]")} AS start_num, {parse_integer_sql("f[4]")} AS end_num,
            f[7] AS province, nullif(f[8], '') AS city
        FROM {split_fields_sql("ip_rules", "|")}
        WHERE start_num IS NOT NULL AND end_num IS NOT NULL AND province IS NOT NULL
    )"""

HITS = f"""
    folded AS (
        SELECT *, list_reduce(
            list_transform(
                string_split(rtrim(f[2], '.'), '.'),
                lambda part: (({parse_integer_sql("part")}) + {_TWO_TO_64}) % {_TWO_TO_64}
            ),
            lambda number, part: ((number * 256) % {_TWO_TO_64}) | part
        ) AS unsigned
        FROM {split_fields_sql("access_log", "|")}
    ),
    requests AS (
        SELECT line_id, collector, {to_utc_sql("received_at")} AS received_at, f[2] AS ip,
            (unsigned - if(unsigned * 2 >= {_TWO_TO_64}, {_TWO_TO_64}, 0))::BIGINT AS ip_num,
            CASE WHEN strftime(try_strptime(f[1], {_TIME_FORMAT}), {_TIME_FORMAT}) = f[1]
                AND f[1] >= '0001' THEN try_strptime(f[1], {_TIME_FORMAT}) END AS request_time,
            {_parse_page_sql("f[3]")}, {parse_integer_sql("f[4]")} AS status, {parse_integer_sql("f[5]")} AS bytes_sent,
            {parse_integer_sql("f[6]")} AS millis, nullif(f[7], '') AS visitor, {_parse_page_sql("f[8]", "from_")}
        FROM folded
    ),
    hits AS (SELECT * FROM requests WHERE ip_num IS NOT NULL)"""

LOCATED_HITS = f"""{RULES}, {HITS},
    first_rules AS (
        SELECT ip_num, province, city
        FROM (SELECT DISTINCT ip_num FROM hits) JOIN rules ON ip_num BETWEEN start_num AND end_num
        QUALIFY row_number() OVER (PARTITION BY ip_num ORDER BY line_id) = 1
    ),
    located AS (SELECT * FROM hits LEFT JOIN first_rules USING (ip_num))"""

COUNTRY_RECORDS = f"""
    country_records AS (
        SELECT line_id, f[1] AS code, f[2] AS payload
        FROM {split_fields_sql("country_lines", ",")}
        WHERE payload IS NOT NULL
    )"""

PERSONS = f"""
    persons AS (
        SELECT line_id, {to_utc_sql("exported_at")} AS exported_at, f[1] AS id, f[2] AS name,
            {parse_integer_sql("f[3]", "INT")} AS age, {parse_integer_sql("f[4]", "INT")} AS fv
        FROM {split_fields_sql("person_lines", " ")}
        WHERE age IS NOT NULL AND fv IS NOT NULL
    )"""

MEASUREMENTS = f"""
    measurements AS (
        SELECT file_name,
            CASE WHEN regexp_full_match(line, {_NUMBER}) AND isfinite(try_cast(line AS DOUBLE))
                THEN try_cast(line AS DOUBLE) END AS value
        FROM number_lines
    )"""
