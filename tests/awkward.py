"""A few rows per table covering edge cases in the input formats and report logic.

All data is synthetic, including the corrupted lines, names and cookies.
"""

from datetime import date
from decimal import Decimal

from tests.building import (
    NOON,
    access_rows,
    parse_utc,
    log_line,
    number_lines,
    rule_line,
    url,
)

MIN_LONG, MAX_LONG = -(2**63), 2**63 - 1
TEN_NET_START = 10 << 24

# U+FF5A sorts before the emoji by code point, but after it in UTF-16.
_NAMES = ["ｚ", "😀", "Z", "a", "", "é", "é"]

_RULES = [
    "first|last|start_num|end_num|continent|country|province|city|carrier",
    rule_line(TEN_NET_START + 10, TEN_NET_START + 12, "inner"),
    rule_line(TEN_NET_START, TEN_NET_START + 255, "north", city=""),
    rule_line(TEN_NET_START, TEN_NET_START + 255, "repeat"),
    rule_line(TEN_NET_START + 256, TEN_NET_START + 511, "north"),
    rule_line(TEN_NET_START + 500, TEN_NET_START + 100_000, '"南", east'),
    rule_line(TEN_NET_START + 200_000, TEN_NET_START + 200_000, ""),
    rule_line(TEN_NET_START + 300_001, TEN_NET_START + 300_000, "reversed"),
    rule_line(2**32 - 5, 2**40, "beyond"),
    rule_line(2**39, MAX_LONG, "top"),
    rule_line(MIN_LONG, -1, "bottom"),
    rule_line(-3, "+0003", "zero"),
    f"-|-|{TEN_NET_START + 400_000}|{TEN_NET_START + 400_001}|-|-|no city",
    f"-|-|{TEN_NET_START + 500_000}|{TEN_NET_START + 500_001}|-|-|||",
    rule_line(" 5", 9, "padded"),
    rule_line(5, 2**63, "too large"),
    "",
    None,
]

_ADDRESSES = (
    "10.0.0.9 10.0.0.10 10.0.0.12 10.0.0.13 010.0.0.+13 10.0.1.255 10.0.2.0 10.3.13.64 "
    "10.4.147.224 10.6.26.128 10.7.161.32 10.0.1 10.0.1.256 10.0.0.1.. 255.255.255.255 "
    "255.255.255.250 0 4 -1 1.2.3.4.5 1.2.3.4.5.6.7.8.9 128.0.0.0.0.0.0.0 9223372036854775807 "
    "9223372036854775808 9223372036854775808.1.1.1.1.1.1.1.1 10..0.1 .10.0.0.1 ... + 1-1 ::1 "
    "10.0.0.1:80 １.2.3.4"
).split() + ["", " 10.0.0.1", "10.0.0.1\t", "10.0.0.1 "]

_TIMES = [
    "2025-03-09 23:45:00",
    "2025-03-10 00:15:00",
    "2025-03-10 00:45:01",
    "2025-03-10 00:45:01",
    "2025-03-09 02:30:00",
    "1969-12-31 23:59:59",
    "1970-01-01 00:00:00",
    "1582-10-10 00:00:00",
    "0001-01-01 12:00:00",
    "9999-12-31 12:00:00",
    "0000-01-01 00:00:00",
    "2025-02-29 10:00:00",
    "2025-03-10 24:00:00",
    "2025-03-10 10:59:60",
    "2025-3-10 10:00:00",
    "2025-03-10T10:00:00",
    "2025-03-10 10:00:00 ",
    "2025-03-10 10:59:59",
    "2025-03-10 11:00:00",
    "2025-03-10 12:00:01",
]

_REQUESTS = access_rows(
    [log_line(ip=ip, visitor=f"v{i % 7}") for i, ip in enumerate(_ADDRESSES)]
    + [
        log_line(t, f"10.0.0.{8 + i}", f"s{i}/t", visitor="timed")
        for i, t in enumerate(_TIMES)
    ]
    + [
        log_line(millis=millis, visitor="")
        for millis in (0, -1, "-", "1.5", "", MAX_LONG, " 7")
    ]
    + [
        log_line(page=f"php/{name}", visitor=name, came_from="java/ada")
        for name in _NAMES
    ]
    + [
        log_line(page=f"php/{name}", visitor=v, ip="10.9.9.9")
        for name in _NAMES
        for v in "xy"
    ]
    + [log_line(f"2025-03-10 23:5{8 + i % 2}:{i:02d}", "10.0.2.1") for i in range(30)]
    + [log_line(f"2025-03-11 00:00:{i:02d}", "10.0.2.1") for i in range(20)]
    + [
        log_line(page="java/ada", came_from="java/"),
        log_line(page="java/ada", came_from="java/ada"),
        log_line(page="art/a/", came_from="art/b"),
        log_line(page="art/b", came_from="art/a/", visitor="alone", ip="10.8.8.8"),
        "2025-03-10 12:00:00|10.0.0.1|not a url|||5|v9",
        "2025-03-10 12:00:00|10.0.0.1",
        "2025-03-10 12:00:00||||",
        "|10.0.0.1",
        "|||",
        "",
        None,
    ]
)

_URLS = [
    "http://Java.example.com:80/a/b%20c/?x=1#f",
    " \thttps://user:pw@big_data.example/x y \t",
    "http://a@b@c.example/x",
    "http://a.b@c/x",
    "http://a:80.example/x",
    "http://.example/x",
    "http://java.example/x@y ?z",
    "http://java.example/a,(b,1))",
    "http://java.example?x=/y",
    "http://java.example",
    "http://localhost/x",
    "1http://java.example/x",
    "http://数学.example/李",
    f"http://{'s' * 300}.example/{'t' * 3000}",
    "",
    None,
] + [url(f"php/{name}") for name in _NAMES]

_WEEKS = [
    ("2025-03-09 23:59:59", "aaabbbccde"),
    ("2025-03-10", "eeddf"),
    ("2025-03-24", "e"),
]
_VISITS = [(NOON, line) for line in _URLS] + [(None, url("bigdata/kim"))]
_VISITS += [
    (parse_utc(time), url(f"art/{teacher}"))
    for time, names in _WEEKS
    for teacher in names
]

_TEXT = [
    "a  b ",
    " a",
    "",
    "   ",
    "a\tb a b a　",
    '(x,1) "q" \\ ,) A',
    " ".join(_NAMES),
    None,
]

_PERSONS = [
    "7 ann 30 5 extra",
    "7 bea 30 5",
    "7 old 31 4",
    "7 mid 31 5",
    "7 abe 31 5",
    "7 zed 31 5",
    "007 cy +30 2147483647",
    "x1  -4 -2147483648  ",
    " dee 30 5",
    "8 eve 30 2147483648",
    "9 fay 30.0 1",
    "10 gus 30\t 1",
    "11 hal 30",
    "4294967296 ida 30 5",
    "",
    None,
]

_NUMBERS = {
    "plain": ["2", " 8. ", "n/a", "1,5", "", None],
    "zero": ["0", "-4", "9"],
    "even": ["-2", "-.8e1"],
    "odd": ["-2", "+8"],
    "one": ["-3"],
    "huge": ["1e308", "1.7976931348623157e308", "1e309"],
    "tiny": ["1e-300", "4.9e-300"],
    "none": ["NaN", "Infinity", "1d", "0x10", "\t1", "1\u0085", ".", "1e"],
}

_SCORES = [
    (1, "java", "ada", 80.0),
    (1, "java", "ada", 0.0),
    (2, "java", "ada", 80.0),
    (2, "Java", "ada", -1.0),
    (2**40, "java", None, 100.0),
    (3, None, "ada", 50.0),
    (3, "java", "ada", float("nan")),
    (3, "java", "ada", float("inf")),
    (99, "java", "bob", 100.5),
    (99, "java", "bob", 70.0),
    (None, "php", "", 60.0),
    (4, "php", "", None),
]

EDGE_CASE_TABLES = {
    "access_log": _REQUESTS + _REQUESTS[::3],
    "ip_rules": number_lines(_RULES)[::-1],
    "visit_log": [(i, *visit) for i, visit in enumerate(_VISITS)] + [(0, *_VISITS[0])],
    "text_lines": [
        (i, f"file{i % 3}", parse_utc(f"2025-03-{20 - i:02d}"), line)
        for i, line in enumerate(_TEXT * 2)
    ],
    "documents": number_lines(
        ["a b\r\n\r\nc\rd\n", "\n", "\r\r\n", "a b\n\n", "  \na", "", None]
    ),
    "country_lines": number_lines(
        [
            "cn,a,b",
            "cn,",
            "cn,,x",
            ",x",
            "CN,a",
            " us,a",
            'jp,"a,b"',
            "ｃｎ,a",
            "us",
            ",,",
            "",
            None,
        ]
        + [f"us,{name},x" for name in _NAMES]
    ),
    "person_lines": number_lines(_PERSONS, NOON)
    + [(MIN_LONG, parse_utc("2025-03-11"), "7 new 30 5")],
    "number_lines": [
        (i, *entry)
        for i, entry in enumerate(
            (name, x) for name, lines in _NUMBERS.items() for x in lines
        )
    ],
    "students": [
        (1, "Ann Lee", 20, "cn", Decimal("-0.01"), date(2024, 2, 29), NOON, ""),
        (
            2,
            " bo ",
            None,
            "CN",
            None,
            None,
            parse_utc("2025-03-09 02:30:00.000001"),
            None,
        ),
        (
            3,
            "李 😀",
            0,
            None,
            Decimal("9999999999.99"),
            date(1970, 1, 1),
            NOON,
            "a'b\"\r\nc ",
        ),
        (2**40, "", -1, "", Decimal("0.00"), None, NOON, "x" * 40_000),
    ],
    "course_scores": [
        (
            i // 2,
            student,
            subject,
            teacher,
            float(i),
            score,
            parse_utc(f"2025-03-{i + 15}"),
        )
        for i, (student, subject, teacher, score) in enumerate(_SCORES + _SCORES[:3])
    ],
}
