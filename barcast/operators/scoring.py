"""Compute prediction error metrics and compare models with the baseline."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from barcast.functions.columns import format_each, exprs


def mean_errors(
    targets_col: str, prediction_template: str, horizon: int
) -> tuple[str, str, str]:
    """Return SQL aggregates ``n_windows``, ``mse`` and ``mae`` over the first ``horizon`` targets.

    In ``prediction_template``, ``{0}`` is the target index. Windows with a null prediction or
    target are excluded. The sums are unrolled so that they stay within whole-stage codegen.
    """
    residuals = format_each(
        f"({targets_col}[{{0}}] - {prediction_template})", range(horizon)
    )
    squared_error_sql = " + ".join(format_each("{0} * {0}", residuals))
    absolute_error_sql = " + ".join(format_each("abs{0}", residuals))
    return (
        f"count({residuals[-1]}) AS n_windows",
        f"avg({squared_error_sql}) / {horizon} AS mse",
        f"avg({absolute_error_sql}) / {horizon} AS mae",
    )


def union_by_model(dfs_by_model: Mapping[str, DataFrame]) -> DataFrame:
    """Union the per-model DataFrames, tagging each row with its ``model`` name."""
    tagged_dfs = (
        df.withColumn("model", lit(name)) for name, df in dfs_by_model.items()
    )
    return reduce(DataFrame.unionByName, tagged_dfs)


def score_models(predictions: DataFrame, horizon: int) -> DataFrame:
    """Compute errors per ``symbol`` and ``model`` from the ``targets`` and ``predicted`` arrays."""
    metric_exprs = mean_errors("targets", "predicted[{0}]", horizon)
    return predictions.groupBy("symbol", "model").agg(*exprs(*metric_exprs))


def rank_models(scores: DataFrame) -> DataFrame:
    """Add ``naive_mae``, ``outperforms`` and a ``rank`` by MAE among each symbol's few models."""
    return scores.selectExpr(
        "*",
        "max(if(model = 'naive', mae, NULL)) OVER (PARTITION BY symbol) AS naive_mae",
        "row_number() OVER (PARTITION BY symbol ORDER BY mae, model) AS rank",
    ).selectExpr("*", "mae < naive_mae AS outperforms")


def explode_prediction_steps(predictions: DataFrame) -> DataFrame:
    """Return one row per window and forecast step, with ``actual`` and ``predicted`` returns."""
    return predictions.selectExpr(
        "*", "posexplode(targets) AS (index, actual)"
    ).selectExpr(
        "symbol",
        "end_date",
        "index + 1 AS step",
        "actual",
        "predicted[index] AS predicted",
    )
