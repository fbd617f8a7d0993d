"""Standardize returns using statistics fitted on the training windows only."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from barcast.functions.columns import format_each
from barcast.operators.series import SYMBOL_SERIES, SeriesSpec
from barcast.schemas import OHLCV_COLUMNS, RETURN_COLUMNS

# Prevents division by zero when a return is constant.
MIN_STDDEV = 1e-7

SCALER_COLUMNS = (
    *format_each("{0}_mean", RETURN_COLUMNS),
    *format_each("{0}_variance", RETURN_COLUMNS),
)


def _window_count_sql(lookback: int | str) -> str:
    """Return SQL for the number of training windows that contain a sample row."""
    n_windows_sql = f"split_rows - {lookback} + 1"
    weight_sql = f"least(row_no + 1, split_rows - row_no, {lookback}, {n_windows_sql})"
    return f"if(split = 'train', greatest({weight_sql}, 0), 0) AS _weight"


def with_window_statistics(
    samples: DataFrame, lookback: int | str, series: SeriesSpec = SYMBOL_SERIES
) -> DataFrame:
    """Add each return's mean and population variance over the series' training windows.

    Each row is weighted by the number of windows containing it. The weight has a closed form, so
    windows are never materialized. ``lookback`` is an integer or a column name. Also adds
    ``n_train``, the number of training windows; the statistics are null where it is 0.
    """

    def weighted_mean_sql(value_sql: str) -> str:
        return f"try_divide(sum(_weight * {value_sql}) {series.whole}, sum(_weight) {series.whole})"

    squared_deviation = "({0} - {0}_mean) * ({0} - {0}_mean)"
    return (
        samples.selectExpr("*", _window_count_sql(lookback))
        .selectExpr(
            "*",
            f"sum(_weight) {series.whole} DIV {lookback} AS n_train",
            *format_each(weighted_mean_sql("{0}") + " AS {0}_mean", RETURN_COLUMNS),
        )
        .selectExpr(
            "*",
            *format_each(
                weighted_mean_sql(squared_deviation) + " AS {0}_variance",
                RETURN_COLUMNS,
            ),
        )
        .drop("_weight")
    )


def fit_scalers(samples: DataFrame, lookback: int) -> DataFrame:
    """Compute ``n_train`` and the ``SCALER_COLUMNS`` for each symbol with a training window."""
    train_df = samples.filter(f"split = 'train' AND split_rows >= {lookback}")
    scalers = with_window_statistics(train_df, lookback).filter("row_no = 0")
    return scalers.selectExpr("symbol", "n_train", *SCALER_COLUMNS)


def fit_market_scaler(samples: DataFrame, lookback: int) -> dict[str, float]:
    """Compute ``n_train`` and the ``SCALER_COLUMNS`` across all symbols' training windows."""
    mean_template = "coalesce(try_divide(sum(_weight * {0}), sum(_weight)), 0)"
    mean_square_template = "try_divide(sum(_weight * {0} * {0}), sum(_weight))"
    pooled_stats = samples.selectExpr("*", _window_count_sql(lookback)).selectExpr(
        f"coalesce(sum(_weight) DIV {lookback}, 0) AS n_train",
        *format_each(mean_template + " AS {0}_mean", RETURN_COLUMNS),
        *format_each(
            f"greatest({mean_square_template} - pow({mean_template}, 2), 0) AS {{0}}_variance",
            RETURN_COLUMNS,
        ),
    )
    return pooled_stats.first().asDict()


def with_market_scores(df: DataFrame, scaler: dict[str, float]) -> DataFrame:
    """Add z-scores using a scaler from ``fit_market_scaler``."""
    statistics = {name: lit(scaler[name]) for name in SCALER_COLUMNS}
    return with_standard_scores(df.withColumns(statistics))


def with_standard_scores(df: DataFrame) -> DataFrame:
    """Add the z-scores ``open_z`` to ``volume_z``, computed from returns and ``SCALER_COLUMNS``."""
    stddev_template = f"greatest(sqrt({{0}}_r_variance), {MIN_STDDEV})"
    z_score_exprs = format_each(
        f"({{0}}_r - {{0}}_r_mean) / {stddev_template} AS {{0}}_z", OHLCV_COLUMNS
    )
    return df.selectExpr("*", *z_score_exprs)


def standardize(df: DataFrame, scalers: DataFrame) -> DataFrame:
    """Apply fitted per-symbol scalers to returns, such as the latest returns at inference time."""
    return with_standard_scores(df.join(scalers, "symbol"))
