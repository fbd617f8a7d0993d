import contextlib
import json
import math
import random
import re
import sys
from datetime import date, timedelta
from itertools import accumulate

import pandas as pd
import pytest
from pyspark.sql.functions import col, lit, sequence, transform

from barcast.functions.columns import count_sorted
from barcast.functions.json_text import parse_number_array
from barcast.functions.prices import compound_returns, round_to_cents, add_weekdays
from barcast.functions.text import parse_day, parse_positive_int, tidy
from barcast.settings import Sampling, TrainingConfig
from tests.odd_market import corrupt_json_texts


def apply_column_function(spark, function, values, data_type="string"):
    df = spark.createDataFrame(list(enumerate(values)), f"id int, value {data_type}")
    results = df.select("id", function(col("value"))).collect()
    return [result for _, result in sorted(results)]


def test_whitespace_normalization_matches_python(spark):
    whitespace_chars = [
        chr(code) for code in range(sys.maxunicode) if chr(code).isspace()
    ]
    rng = random.Random(0)
    alphabet = [*whitespace_chars, *"ab😀\u200b\ufeff\u180e" * 4]
    texts = ["".join(rng.choices(alphabet, k=8)) for _ in range(2000)]
    texts.append("a" + " " * 200_000 + "b ")
    expected = [re.sub(r"\s\s+", " ", text.strip()) for text in texts]
    assert apply_column_function(spark, tidy, [*texts, None]) == [*expected, None]
    assert apply_column_function(spark, tidy, expected) == expected


def test_parse_day_accepts_only_valid_zero_padded_dates(spark):
    texts = [
        "\u2003 2024-02-29\n",
        "2023-02-29",
        "2024-2-29",
        "2024-02-29 x",
        "+2024-02-29",
        None,
    ]
    assert apply_column_function(spark, parse_day, texts) == [
        date(2024, 2, 29),
        *[None] * 5,
    ]


def test_parse_positive_int(spark):
    valid = {" +007 ": 7, "100": 100, "2147483647": 2**31 - 1}
    invalid = ["0", "000", "-1", "2147483648", "5.0", "1e2", "", "5\n", "٣"]
    expected = [*valid.values(), *[None] * len(invalid)]
    assert (
        apply_column_function(spark, parse_positive_int, [*valid, *invalid]) == expected
    )


def test_parse_number_array_handles_long_and_double_encoded_arrays(spark):
    numbers = [index / 7 for index in range(50_000)]
    texts = [
        json.dumps(numbers),
        json.dumps(json.dumps(numbers, indent=1)),
        "[1, null]",
        "[]",
    ]
    assert apply_column_function(spark, parse_number_array, texts) == [
        numbers,
        numbers,
        None,
        None,
    ]


def test_parse_number_array_matches_strict_parser(spark):
    def parse_in_python(text):
        with contextlib.suppress(ValueError):
            items = json.loads(text)
            items = json.loads(items) if isinstance(items, str) else items
            if (
                isinstance(items, list)
                and items
                and {*map(type, items)} <= {int, float}
            ):
                return items

    # Synthetic values, deliberately corrupted.
    texts = corrupt_json_texts(["[0.5, -12, 3e-2]", '"[0.5, -12]"', " [7] "], 6000)
    parsed = zip(
        texts, apply_column_function(spark, parse_number_array, texts), strict=True
    )
    assert {
        text: items for text, items in parsed if items != parse_in_python(text)
    } == {}


def test_add_weekdays_matches_pandas(spark):
    days = [date(2024, 2, 20) + timedelta(offset) for offset in range(14)]

    def get_next_weekdays(day):
        return transform(
            sequence(lit(1), lit(12)), lambda step: add_weekdays(day, step)
        )

    expected = [list(pd.bdate_range(day, periods=13).date[1:]) for day in days]
    assert apply_column_function(spark, get_next_weekdays, days, "date") == expected


def test_compound_returns_matches_cumulative_product(spark):
    rng = random.Random(0)
    return_series = [
        [rng.gauss(0, 0.02) for _ in range(n)] for n in (1, 2, 3, 7, 8, 9, 64, 65, 3000)
    ]
    prices = apply_column_function(
        spark, lambda _: compound_returns("10", "value"), return_series, "array<double>"
    )
    for returns, result in zip(return_series, prices, strict=True):
        expected = accumulate(
            returns, lambda price, log_return: price * math.exp(log_return), initial=10
        )
        assert result == pytest.approx(list(expected)[1:], rel=1e-11)


def test_round_to_cents_rounds_half_to_even(spark):
    prices = [0.125, 0.375, 1.005, 2.675]
    expected = [0.12, 0.38, 1.0, 2.68]
    assert apply_column_function(
        spark, lambda _: round_to_cents("value"), [prices], "array<double>"
    ) == [expected]


def test_count_sorted(spark):
    arrays = [None, [], [6], [5], [1, 5, 5, 9], list(range(-10, 6)), list(range(-7, 9))]
    counts = apply_column_function(
        spark, lambda _: count_sorted("value", "<= 5", at_most=16), arrays, "array<int>"
    )
    assert counts == [0, 0, 0, 1, 3, 16, 13]


@pytest.mark.parametrize(
    "wrong",
    [
        {"lookback": 0},
        {"horizon": "5"},
        {"ratios": (0, 0, 0)},
        {"ratios": (1, -1, 1)},
        {"trim_on": ("close",)},
        {"trim_quantiles": (0.9, 0.1)},
        {"anchor": "middle"},
    ],
)
def test_sampling_config_rejects_invalid_values(wrong):
    with pytest.raises(ValueError):
        Sampling(**wrong)


def test_early_stopping_ignores_warm_up_and_ties():
    config = TrainingConfig(warm_up=2, patience=3)
    losses = [0.1, 0.1, 0.9, 0.5, 0.5, 0.7, 0.6]
    assert config.best_epoch(losses[:2]) is None
    assert config.best_epoch(losses) == 4
    assert [config.should_stop(losses[:n]) for n in range(8)] == [False] * 7 + [True]
