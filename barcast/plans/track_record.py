"""Price paths and realised accuracy of stored predictions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from barcast.functions.columns import exprs
from barcast.operators.forecasts import chart_lines, forecast_steps
from barcast.operators.predictions import (
    with_price_history,
    mean_over_steps,
    filter_valid_predictions,
    with_realised_returns,
)
from barcast.operators.skew import with_global_rank
from barcast.session import checkpoint
from barcast.settings import LOOKBACK
from barcast.sources.tables import read_bars, read_table

_RESIDUAL_EXPR = "actual - predicted_returns[index]"


def build_stored_prediction_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each valid prediction to weekday prices, based on the last close as of its date."""
    predictions = read_table(spark, data_dir, "predictions")
    forecasts = with_price_history(predictions, read_bars(spark, data_dir), n_bars=1)
    steps = forecast_steps(
        forecasts, "prediction_id", "symbol", "actual_dates[0] AS base_date"
    )
    return steps.selectExpr(
        "prediction_id", "step", "symbol", "base_date", "date AS target_date", "price"
    )


def build_forecast_chart_lines(
    spark: SparkSession, data_dir: str, *, n_bars: int = LOOKBACK
) -> DataFrame:
    """Build chart lines for each symbol's latest valid prediction and the preceding prices."""
    latest_predictions = checkpoint(
        filter_valid_predictions(read_table(spark, data_dir, "predictions"))
        .groupBy("symbol")
        .agg(expr("max(struct(date, prediction_id, value)) AS newest"))
        .select("symbol", "newest.*")
    )
    return chart_lines(
        with_price_history(latest_predictions, read_bars(spark, data_dir), n_bars),
        "prediction_id",
    )


def score_stored_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each valid prediction's MSE and MAE over its realised steps; null if it has none."""
    scored = with_realised_returns(
        read_table(spark, data_dir, "predictions"), read_bars(spark, data_dir)
    )
    return scored.select(
        *exprs("prediction_id", "size(predicted_returns) AS n_steps", "n_scored"),
        mean_over_steps(f"pow({_RESIDUAL_EXPR}, 2)").alias("mse"),
        mean_over_steps(f"abs({_RESIDUAL_EXPR})").alias("mae"),
    )


def rank_stored_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the stored model configurations by realised MAE and compare each with the baseline.

    The baseline is recomputed with each prediction's date and lookback and scored on the same
    steps. Predictions for which that is impossible are excluded from both metrics.
    """
    scored = with_realised_returns(
        read_table(spark, data_dir, "predictions"), read_bars(spark, data_dir)
    )
    errors = scored.filter(
        "n_days_backward BETWEEN 1 AND n_known AND n_known < n_kept"
    ).select(
        "config",
        "n_scored",
        mean_over_steps(f"abs({_RESIDUAL_EXPR})").alias("mae"),
        mean_over_steps("abs(actual - naive)").alias("naive_mae"),
    )
    config_metrics = errors.groupBy("config").agg(
        *exprs(
            "count(*) AS n_predictions",
            "sum(n_scored) AS n_scored",
            "sum(mae * n_scored) / sum(n_scored) AS mae",
            "sum(naive_mae * n_scored) / sum(n_scored) AS naive_mae",
        )
    )
    comparison = config_metrics.selectExpr("*", "mae < naive_mae AS outperforms")
    return with_global_rank(checkpoint(comparison), ["mae", "config"])
