"""Brute-force reference implementation of sampling and windowing, used to verify the Spark jobs."""

import math
from typing import NamedTuple

import numpy as np
import pandas as pd

from barcast.schemas import OHLCV_COLUMNS, RETURN_COLUMNS
from barcast.settings import SPLITS


class Window(NamedTuple):
    split: str
    start_date: object
    end_date: object
    values: np.ndarray
    targets: np.ndarray


def read_bar_series(data_dir, *archive_tables):
    """Return date-indexed bars per symbol, backfilling missing dates from ``archive_tables``."""
    tables = (
        pd.read_parquet(f"{data_dir}/{name}.parquet")
        for name in ("daily_bars", *archive_tables)
    )
    by_symbol = pd.concat(tables).drop_duplicates(["symbol", "date"]).groupby("symbol")
    return {
        symbol: bars.set_index("date").sort_index()[list(OHLCV_COLUMNS)].astype(float)
        for symbol, bars in by_symbol
    }


def read_filtered_series(data_dir, *archive_tables):
    """Return date-indexed ``close`` and the five log returns per symbol, dropping rows with NaN."""
    series = {}
    for symbol, bars in read_bar_series(data_dir, *archive_tables).items():
        positive = bars.where(bars > 0)
        returns = np.log(positive / positive.shift()).add_suffix("_r")
        series[symbol] = returns.assign(close=bars["close"]).dropna()
    return series


def build_windows(series, sampling):
    features = series[list(RETURN_COLUMNS)].to_numpy()
    close_returns = series["close_r"].to_numpy()
    labelled = series[list(sampling.trim_on)].to_numpy()[
        : max(len(series) - sampling.horizon, 0)
    ]
    if not len(labelled):
        return []
    low, high = np.quantile(labelled, sampling.trim_quantiles, axis=0)
    inlier_indices = [
        i for i, row in enumerate(labelled) if all(low < row) and all(row < high)
    ]
    split_sizes = [
        math.floor(fraction * len(inlier_indices)) for fraction in sampling.shares[:2]
    ]
    windows = []
    for split, split_indices in zip(
        SPLITS, np.split(np.array(inlier_indices, int), np.cumsum(split_sizes))
    ):
        for start in range(len(split_indices) - sampling.lookback + 1):
            indices = split_indices[start : start + sampling.lookback]
            target_start = 1 + indices[0 if sampling.anchor == "start" else -1]
            targets = close_returns[target_start : target_start + sampling.horizon]
            windows.append(
                Window(
                    split, *series.index[indices[[0, -1]]], features[indices], targets
                )
            )
    return windows
