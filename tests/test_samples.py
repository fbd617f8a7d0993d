"""Test the transformations from bars to samples on series short enough to verify by hand."""

import math
from datetime import date

import pytest

from barcast.operators.returns import get_valid_bars, with_targets
from barcast.operators.samples import with_split, with_trim_check
from barcast.operators.series import with_trailing_means
from barcast.schemas import SCHEMAS
from barcast.settings import SPLITS, Sampling
from tests.odd_market import make_bar
from tests.support import collect_sorted_tuples


def make_january_date(day):
    return date(2024, 1, day)


def make_close_returns_df(spark, values):
    rows = [
        ("A", make_january_date(day), float(value))
        for day, value in enumerate(values, 1)
    ]
    return spark.createDataFrame(rows[::-1], "symbol string, date date, close_r double")


@pytest.mark.parametrize("bad_close", [None, 0, -1])
def test_invalid_close_excludes_two_days_from_returns_and_targets(spark, bad_close):
    closes = [1, 2, bad_close, 5, 15, 60]
    rows = [
        make_bar("A", make_january_date(day), close)
        for day, close in enumerate(closes, 1)
    ]
    valid_df = with_targets(
        get_valid_bars(spark.createDataFrame(rows, SCHEMAS["daily_bars"])), horizon=2
    )
    ln_2, ln_3, ln_4 = (pytest.approx(math.log(factor)) for factor in (2, 3, 4))
    assert collect_sorted_tuples(valid_df, "date", "close_r", "targets") == [
        (make_january_date(2), ln_2, [ln_3, ln_4]),
        (make_january_date(5), ln_3, [ln_4, None]),
        (make_january_date(6), ln_4, [None, None]),
    ]


@pytest.mark.parametrize(
    ("values", "survivors"),
    [([3, 1, 2, 4], [2, 3]), ([1, 1, 2, 3, 3], [2]), ([5, 5, 5], []), ([7], [])],
)
def test_trim_excludes_all_values_equal_to_bounds(spark, values, survivors):
    flagged_df = with_trim_check(
        make_close_returns_df(spark, values), Sampling(trim_on=("close_r",))
    )
    assert [
        value
        for (value,) in collect_sorted_tuples(
            flagged_df.filter("is_typical"), "close_r"
        )
    ] == survivors


@pytest.mark.parametrize(
    ("n_rows", "ratios", "sizes"),
    [
        (1, (0.8, 0.1, 0.1), (0, 0, 1)),
        (19, (0.8, 0.1, 0.1), (15, 1, 3)),
        (30, (0.8, 0.2, 0.2), (20, 5, 5)),
        (7, (1, 0, 0), (7, 0, 0)),
    ],
)
def test_split_sizes_round_down_with_remainder_in_test_split(
    spark, n_rows, ratios, sizes
):
    split_df = with_split(
        make_close_returns_df(spark, range(n_rows)), Sampling(ratios=ratios)
    )
    assert [
        row[1:]
        for row in collect_sorted_tuples(
            split_df, "date", "split", "row_no", "split_rows"
        )
    ] == [
        (split, row_no, size)
        for split, size in zip(SPLITS, sizes)
        for row_no in range(size)
    ]


def test_trailing_mean_is_null_until_window_is_full(spark):
    means_df = with_trailing_means(
        make_close_returns_df(spark, [1, 2, 6, 10]), mean=("close_r", 3)
    )
    assert [mean for _, mean in collect_sorted_tuples(means_df, "date", "mean")] == [
        None,
        None,
        3,
        6,
    ]
