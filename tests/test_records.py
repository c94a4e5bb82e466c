import pytest

from campustally.plans.quality import malformed_line_reasons
from campustally.records.bad_lines import BadLines
from campustally.records.formats import parse_persons
from campustally.sources.tables import SCHEMAS
from tests.building import NOON, number_lines, write_tables
from tests.comparing import assert_same_rows

# Synthetic person records, including three distinct, intentionally malformed lines.
LINES = ["1 ann 30 5 extra", "2 bo 30 6", "3 cy x 5", "3 cy x 5", "4 di 30", None]
REJECTS = [
    ("no int in field 2 (age)", "3 cy x 5", 2),
    ("no int in field 3 (fv)", "4 di 30", 1),
    ("undecodable line", None, 1),
]


def test_reports_count_and_example_per_rejection_reason(spark, tmp_path):
    tables = dict.fromkeys(SCHEMAS, []) | {
        "person_lines": number_lines([*LINES, "5 ed"], NOON)
    }
    assert_same_rows(
        malformed_line_reasons(spark, write_tables(tmp_path, **tables)),
        [
            ("person_lines", "no int in field 2 (age)", 3, "3 cy x 5"),
            ("person_lines", "no int in field 3 (fv)", 1, "4 di 30"),
            ("person_lines", "undecodable line", 1, None),
        ],
    )


def test_bad_line_policy_rejects_unknown_action():
    with pytest.raises(ValueError, match="action"):
        BadLines("ignore")
