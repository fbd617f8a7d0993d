"""Join stored predictions to the bars before and after their prediction date.

A prediction is valid if its value is a non-empty JSON array of numbers, possibly wrapped in a
JSON string. Its horizon is the length of that array, regardless of ``n_days_forward``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_compact, explode, expr, size

from barcast.functions.json_text import parse_number_array
from barcast.functions.prices import array_mean
from barcast.operators.forecasts import with_price_path
from barcast.operators.history import with_history_as_of
from barcast.settings import require_positive


def filter_valid_predictions(predictions: DataFrame) -> DataFrame:
    """Return the valid predictions, with their value parsed into ``predicted_returns``."""
    # Use explode because filtering on the parsed column would parse each value several times.
    parsed_or_empty = array_compact(array(parse_number_array(predictions["value"])))
    return predictions.withColumn("predicted_returns", explode(parsed_or_empty))


def with_price_history(
    predictions: DataFrame, bars: DataFrame, n_bars: int
) -> DataFrame:
    """Add up to ``n_bars`` bars as of each valid prediction's date; drop those with no history."""
    require_positive(n_bars=n_bars)
    length_sql = f"least(n_known, {n_bars})"
    history_df = (
        with_history_as_of(predictions, bars, ["close"], "prediction_id")
        .filter("n_known > 0")
        .withColumn(
            "recent", expr(f"slice(history, n_known - {length_sql} + 1, {length_sql})")
        )
        .selectExpr("*", "recent.date AS actual_dates", "recent.close AS actual_prices")
    )
    return with_price_path(filter_valid_predictions(history_df))


def with_realised_returns(predictions: DataFrame, bars: DataFrame) -> DataFrame:
    """Return valid predictions with their ``realised`` close returns for ``n_scored`` steps.

    ``naive`` is the baseline prediction for the same date and lookback, or null if too few bars
    were available on that date.
    """
    realised_sql = "slice(history, n_known + 1, size(predicted_returns)).close_r"
    window_sql = (
        "slice(history, n_known - n_days_backward + 1, n_days_backward).close_r"
    )
    full_window_sql = f"if(n_days_backward BETWEEN 1 AND n_known, {window_sql}, NULL)"
    return (
        filter_valid_predictions(
            with_history_as_of(predictions, bars, ["close_r"], "prediction_id")
        )
        .withColumn("realised", expr(f"coalesce({realised_sql}, array())"))
        .withColumn("n_scored", size("realised"))
        .withColumn("naive", array_mean(full_window_sql))
    )


def mean_over_steps(error_sql: str) -> Column:
    """Average ``error_sql`` over the realised steps; it may reference ``actual`` and ``index``."""
    return array_mean(f"transform(realised, (actual, index) -> {error_sql})")
