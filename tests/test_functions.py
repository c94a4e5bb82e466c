import math
from datetime import date

import pytest
from campustally.functions.geomean import geometric_mean
from campustally.sources.tables import create_dataframe
from tests.comparing import assert_same_rows

LINE = "line"


def test_geometric_mean_handles_zeros_negatives_nulls_and_extremes(spark):
    cases = [
        ([2, 8], 4.0),
        ([0, 4, -9], 0.0),
        ([-2, -8], 4.0),
        ([-2, 8], math.nan),
        ([-3], -3.0),
        ([None, 4, 9], 6.0),
        ([None], None),
        ([1e300, 1e200] * 500, 1e250),
        ([1e-300, 1e-200] * 500, 1e-250),
        ([1.7976931348623157e308] * 7, 1.7976931348623157e308),
        ([math.inf, 2], math.inf),
        ([math.nan, 2], math.nan),
        ([math.nan, 0], math.nan),
        ([math.inf, 0], math.nan),
    ]
    rows = [
        (group, value) for group, (values, _) in enumerate(cases) for value in values
    ]
    values = create_dataframe(spark, rows, "group int, value double").repartition(3)
    means = values.groupBy("group").agg(geometric_mean("value"))
    assert_same_rows(means, enumerate(mean for _, mean in cases))
