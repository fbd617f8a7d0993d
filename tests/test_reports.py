"""Test backtests, exploration, charts and windows against pure pandas reference implementations."""

import json
from collections import defaultdict
from itertools import accumulate, product

import numpy as np
import pandas as pd
import pytest

from barcast.operators.indicators import IndicatorPeriods
from barcast.plans import backtests, charts, features, track_record, windows
from barcast.schemas import OHLCV_COLUMNS, PRICE_RETURN_COLUMNS, RETURN_COLUMNS
from barcast.settings import ANCHORS, DEPLOYMENT_RATIOS, SPLITS, Sampling
from tests.brute_force import read_bar_series, read_filtered_series, build_windows
from tests.odd_market import make_timestamp, make_edge_case_tables
from tests.support import collect_sorted_tuples, write_tables

SYMBOL = "HOLES"
# (id, date, config, lookback, returns). The last prediction is dated after the final bar.
PREDICTIONS = [
    (1, "2023-03-01", "a", 20, [0.01, -0.02, 0.005]),
    (2, "2023-09-09", "a", 100, [0.0]),
    (3, "2024-05-21", "b", 5, [0.03] * 8),
    (4, "2024-06-01", "b", 5, [0.01, 0.02]),
]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    predictions = [
        (
            prediction_id,
            pd.Timestamp(day).date(),
            config,
            SYMBOL,
            lookback,
            5,
            json.dumps(returns),
        )
        for prediction_id, day, config, lookback, returns in PREDICTIONS
    ]
    return write_tables(
        tmp_path_factory.mktemp("one"),
        daily_bars=[
            row for row in make_edge_case_tables()["daily_bars"] if row[0] == SYMBOL
        ],
        predictions=predictions,
        forecast_requests=[
            (1, make_timestamp(3), SYMBOL, "30", "7"),
            (2, make_timestamp(3), SYMBOL, "5000", None),
        ],
    )


@pytest.fixture(scope="module")
def kept(data_dir):
    return read_filtered_series(data_dir)[SYMBOL]


def get_split_rows(valid_bars, *splits):
    """Return the outlier-trimmed rows of the given splits, using single-row windows."""
    split_dates = [
        w.end_date
        for w in build_windows(valid_bars, Sampling(lookback=1))
        if w.split in splits
    ]
    return valid_bars.loc[split_dates]


def assert_close(result_df, expected):
    actual = collect_sorted_tuples(result_df.drop("symbol"))
    expected = sorted(expected)
    assert len(actual) == len(expected) > 0
    for actual_column, expected_column in zip(
        zip(*actual), zip(*expected), strict=True
    ):
        assert all(
            a == b or a == pytest.approx(b)
            for a, b in zip(actual_column, expected_column)
        )


def compute_error_metrics(errors):
    return len(errors), np.mean(np.square(errors)), np.mean(np.abs(errors))


def test_baseline_errors(spark, data_dir, kept):
    expected = []
    for split, anchor in product(SPLITS, ANCHORS):
        split_windows = [
            w for w in build_windows(kept, Sampling(anchor=anchor)) if w.split == split
        ]
        expected.append(
            (
                split,
                anchor,
                *compute_error_metrics(
                    [w.targets - w.values[:, 3].mean() for w in split_windows]
                ),
            )
        )
    assert_close(backtests.evaluate_naive(spark, data_dir), expected)


def test_baseline_leaderboard(spark, data_dir, kept):
    test_windows = [w for w in build_windows(kept, Sampling()) if w.split == "test"]
    baselines = {
        "naive": np.mean,
        "zero": lambda _: 0,
        "last": lambda returns: returns[-1],
    }
    scores = {
        m: compute_error_metrics(
            [w.targets - predict(w.values[:, 3]) for w in test_windows]
        )
        for m, predict in baselines.items()
    }
    ranking = sorted(scores, key=lambda model: scores[model][2])
    expected = [
        (m, *scores[m], scores[m][2] < scores["naive"][2], rank)
        for rank, m in enumerate(ranking, 1)
    ]
    assert_close(backtests.baseline_leaderboard(spark, data_dir), expected)


def test_rolling_backtest(spark, data_dir, kept):
    bars = [*kept.close.items(), *[(None, None)] * 5]
    means = kept.close_r.rolling(100).mean().tolist()
    expected = [
        (
            bars[origin][0],
            step,
            bars[origin][1] * np.exp(step * means[origin]),
            *bars[origin + step],
        )
        for origin, step in product(range(99, len(kept)), range(1, 6))
    ]
    assert_close(backtests.rolling_naive_backtest(spark, data_dir), expected)


def test_lookback_horizon_sweep(spark, data_dir, kept):
    returns, expected = kept.close_r.to_numpy(), []
    for lookback, horizon in product((20, 60, 100, 252), (1, 5, 10)):
        window_ends = range(lookback, len(returns) - horizon + 1)
        errors = [
            returns[end : end + horizon] - returns[end - lookback : end].mean()
            for end in window_ends
        ]
        expected.append((lookback, horizon, *compute_error_metrics(errors)))
    assert_close(backtests.lookback_horizon_sweep(spark, data_dir), expected)


def test_track_record(spark, data_dir, kept):
    paths = []
    scores = []
    errors_by_config = defaultdict(list)
    for prediction_id, day, config, lookback, returns in PREDICTIONS:
        history = kept[kept.index <= pd.Timestamp(day).date()]
        dates = pd.bdate_range(history.index[-1], periods=len(returns) + 1).date[1:]
        path = list(zip(dates, history.close.iloc[-1] * np.exp(np.cumsum(returns))))
        paths += [
            (prediction_id, step, history.index[-1], *point)
            for step, point in enumerate(path, 1)
        ]
        actual = kept.close_r.to_numpy()[len(history) :][: len(returns)]
        errors = actual - returns[: len(actual)]
        scores.append(
            (
                prediction_id,
                len(returns),
                *(compute_error_metrics(errors) if len(actual) else (0, None, None)),
            )
        )
        if len(actual):
            errors_by_config[config].append(
                [errors, actual - history.close_r.tail(lookback).mean()]
            )
    assert_close(track_record.build_stored_prediction_paths(spark, data_dir), paths)
    assert_close(track_record.score_stored_predictions(spark, data_dir), scores)

    recent_closes = list(history.close.tail(100).items())
    chart_lines = {"actual": recent_closes, "predicted": recent_closes[-1:] + path}
    expected = [
        (name, *point, 4) for name, points in chart_lines.items() for point in points
    ]
    assert_close(track_record.build_forecast_chart_lines(spark, data_dir), expected)

    leaderboard = []
    for rank, (config, error_pairs) in enumerate(errors_by_config.items(), 1):
        mae, naive_mae = np.abs(np.hstack(error_pairs)).mean(axis=1)
        leaderboard.append(
            (
                config,
                len(error_pairs),
                np.hstack(error_pairs).shape[1],
                mae,
                naive_mae,
                mae < naive_mae,
                rank,
            )
        )
    assert_close(track_record.rank_stored_models(spark, data_dir), leaderboard)


def compute_box_plot_stats(returns):
    for feature in RETURN_COLUMNS:
        values = np.sort(returns[feature])
        q1, median, q3 = np.quantile(values, (0.25, 0.5, 0.75))
        is_inlier = (values >= q1 - 1.5 * (q3 - q1)) & (values <= q3 + 1.5 * (q3 - q1))
        whiskers = values[is_inlier][[0, -1]]
        outliers = list(values[~is_inlier])
        yield feature, len(values), q1, median, q3, *whiskers, len(outliers), outliers


def test_charts(spark, data_dir, kept):
    trailing_year = kept.tail(252)
    bars = read_bar_series(data_dir)[SYMBOL].loc[kept.index[-100:]]
    expected_candles = [
        (*b, position, "up" if b.close >= b.open else "down")
        for position, b in enumerate(bars.itertuples())
    ]
    candles_df = charts.candles(spark, data_dir)
    assert_close(
        candles_df.withColumns(
            {name: candles_df[name].cast("double") for name in OHLCV_COLUMNS}
        ),
        expected_candles,
    )
    expected_panels = [
        (day, name, value)
        for name in PRICE_RETURN_COLUMNS
        for day, value in trailing_year[name].items()
    ]
    assert_close(charts.return_panels(spark, data_dir), expected_panels)
    assert_close(
        charts.price_line(spark, data_dir),
        [(252, list(trailing_year.index), list(trailing_year.close))],
    )


def test_forecast_and_deployment_windows(spark, data_dir, kept):
    all_windows = build_windows(kept, Sampling())
    purged_windows = [
        w for split in SPLITS for w in [w for w in all_windows if w.split == split][:-5]
    ]
    expected = [
        (*w[:3], list(w.values.ravel()), list(w.targets)) for w in purged_windows
    ]
    assert_close(windows.forecast_windows(spark, data_dir), expected)

    deployment_windows = build_windows(
        kept, Sampling(30, 7, DEPLOYMENT_RATIOS, anchor="start")
    )
    expected = [
        (30, 7, n, w.start_date, w.end_date, list(w.targets))
        for n, w in enumerate(deployment_windows)
    ]
    assert_close(windows.build_deployment_windows(spark, data_dir), expected)


def test_target_leakage_audit(spark, data_dir, kept):
    expected = []
    for split, (anchor, anchor_index) in product(SPLITS, (("start", 0), ("end", -1))):
        split_dates = list(get_split_rows(kept, split).index)
        input_windows = [
            split_dates[start : start + 100] for start in range(len(split_dates) - 99)
        ]
        targets = [
            kept.index[kept.index > window[anchor_index]][:5]
            for window in input_windows
        ]
        n_overlapping = sum(
            bool(set(window) & set(dates))
            for window, dates in zip(input_windows, targets)
        )
        expected.append(
            (
                split,
                anchor,
                len(input_windows),
                n_overlapping,
                sum(max(t) > split_dates[-1] for t in targets),
            )
        )
    assert_close(windows.audit_target_leakage(spark, data_dir), expected)


@pytest.mark.parametrize("periods", [IndicatorPeriods(), IndicatorPeriods(2, 5, 3, 1)])
def test_indicators_match_recursive_definitions(spark, odd_dir, periods):
    def compute_ema(values, alpha):
        return np.array(
            list(accumulate(values, lambda acc, x: acc + alpha * (x - acc)))
        )

    indicators = features.build_indicator_table(
        spark, odd_dir, periods=periods
    ).toPandas()
    for symbol, bars in read_bar_series(odd_dir, "archive_bars").items():
        closes, rsi_period = bars.close[bars.close > 0], periods.strength
        fast_ema, slow_ema = (
            compute_ema(closes, 2 / (span + 1)) for span in (periods.fast, periods.slow)
        )
        rsi = np.full(len(closes), np.nan)
        if len(closes) > rsi_period:
            gains_and_losses = (
                np.maximum(sign * np.diff(closes), 0) for sign in (1, -1)
            )
            avg_gains, avg_losses = (
                compute_ema(
                    [moves[:rsi_period].mean(), *moves[rsi_period:]], 1 / rsi_period
                )
                for moves in gains_and_losses
            )
            rsi[rsi_period:] = [
                100 * gain / (gain + loss) if gain + loss else 50
                for gain, loss in zip(avg_gains, avg_losses)
            ]
        signal = compute_ema(fast_ema - slow_ema, 2 / (periods.signal + 1))
        actual = indicators[indicators.symbol == symbol].sort_values("date")
        assert list(actual.date) == list(closes.index)
        expected = np.column_stack(
            [closes, fast_ema, slow_ema, fast_ema - slow_ema, signal, rsi]
        )
        np.testing.assert_allclose(actual.iloc[:, 2:], expected, atol=1e-9)
