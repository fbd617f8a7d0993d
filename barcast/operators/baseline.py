"""Naive baseline that predicts the lookback window's mean close return for every future day."""

from pyspark.sql import DataFrame

from barcast.operators.forecasts import recent_prices, with_price_path
from barcast.operators.series import with_trailing_means
from barcast.operators.windows import get_window_end_rows
from barcast.settings import Sampling, require_positive

# Identifies the baseline in the prediction table.
BASELINE_CONFIG = '{"model":"naive"}'


def with_baseline(df: DataFrame, lookback: int) -> DataFrame:
    """Add ``naive``, the mean close return over the ``lookback`` rows ending at the current row."""
    return with_trailing_means(df, naive=("close_r", lookback))


def baseline_windows(samples: DataFrame, sampling: Sampling) -> DataFrame:
    """Return the output of ``get_window_end_rows`` with each window's baseline prediction."""
    return get_window_end_rows(with_baseline(samples, sampling.lookback), sampling)


def baseline_predictions(
    samples: DataFrame, sampling: Sampling, *columns: str
) -> DataFrame:
    """Return ``symbol, model, end_date, targets, predicted`` and ``columns`` for each window."""
    prediction_sql = f"array_repeat(naive, {sampling.horizon}) AS predicted"
    return baseline_windows(samples, sampling).selectExpr(
        "symbol", "'naive' AS model", "end_date", "targets", prediction_sql, *columns
    )


def baseline_forecasts(bars: DataFrame, lookback: int, horizon: int) -> DataFrame:
    """Return the current baseline forecast for each symbol with at least ``lookback`` valid bars."""
    require_positive(horizon=horizon)
    return with_price_path(
        recent_prices(bars, lookback).selectExpr(
            "*",
            "mean_return AS predicted_return",
            f"array_repeat(mean_return, {horizon}) AS predicted_returns",
        )
    )
