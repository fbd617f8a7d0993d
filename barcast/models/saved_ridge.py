"""Batch inference with each symbol's saved ridge weights, using built-in Spark functions."""

from pyspark.sql import DataFrame

from barcast.functions.columns import format_each
from barcast.operators.baseline import with_baseline
from barcast.operators.returns import get_labelled_rows
from barcast.operators.scaling import SCALER_COLUMNS, standardize
from barcast.operators.series import SYMBOL_SERIES, collect_series
from barcast.operators.skew import hint_sort_merge_join
from barcast.schemas import Z_SCORE_COLUMNS
from barcast.settings import Sampling


def predict_since_training(
    models: DataFrame, bars: DataFrame, sampling: Sampling
) -> DataFrame:
    """Predict for each untrimmed window that ends on or after its model's ``trained_until``.

    Returns ``symbol, end_date, targets, predicted`` and the baseline's ``naive``. Older rows are
    filtered out and the rest collected into an array, so weights are joined only once per symbol.
    """
    lookback = sampling.lookback
    horizon = sampling.horizon
    scalers = models.select("symbol", "trained_until", *SCALER_COLUMNS)
    scaled_df = standardize(
        with_baseline(get_labelled_rows(bars, horizon), lookback), scalers
    )
    last_end_sql = f"lead(date, {lookback - 1}) {SYMBOL_SERIES.by_date} AS last_end"
    recent_df = scaled_df.selectExpr("*", last_end_sql).filter(
        "last_end IS NULL OR last_end >= trained_until"
    )
    features_df = recent_df.selectExpr(
        "*", f"array({', '.join(Z_SCORE_COLUMNS)}) AS scores"
    )
    series_df = collect_series(features_df, ("scores", "targets", "naive"), "rows")
    terms_template = f"transform(inputs, (value, at) -> value * weights[(at + 1) * {horizon} + {{0}}])"
    prediction_exprs = format_each(
        f"aggregate({terms_template}, weights[{{0}}], (sum, term) -> sum + term)",
        range(horizon),
    )
    return (
        series_df.join(hint_sort_merge_join(models), "symbol")
        .selectExpr("*", "posexplode(rows) AS (place, last)")
        .filter(f"place >= {lookback - 1} AND last.date >= trained_until")
        .selectExpr(
            "*",
            f"flatten(slice(rows, place - {lookback} + 2, {lookback}).scores) AS inputs",
        )
        .selectExpr(
            *("symbol", "last.date AS end_date", "last.targets"),
            f"array({', '.join(prediction_exprs)}) AS predicted",
            "last.naive",
        )
    )
