"""Baseline forecasts for all symbols and for individual requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct, to_json

from barcast.functions.columns import exprs
from barcast.operators.baseline import BASELINE_CONFIG, baseline_forecasts
from barcast.operators.forecasts import (
    as_predictions,
    forecast_table,
    in_cents,
    price_maps,
)
from barcast.operators.serving import ANSWER_COLUMNS, answer_with_baseline, replies
from barcast.session import checkpoint
from barcast.settings import HORIZON, LOOKBACK, RunDate
from barcast.sources.requests import parse_requests
from barcast.sources.tables import Symbols, read_bars, read_table
from barcast.store.loads import store_predictions
from barcast.store.market import MarketStore


def forecast_all_symbols(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    lookback: int = LOOKBACK,
    horizon: int = HORIZON,
    symbols: Symbols = None,
) -> DataFrame:
    """Write ``forecasts``: each symbol's latest actual closes, followed by its predicted closes.

    The mean close return of the last ``lookback`` valid bars is compounded over the next
    ``horizon`` weekdays. Symbols with fewer than ``lookback`` valid bars are skipped.
    """
    forecasts_df = baseline_forecasts(
        read_bars(spark, data_dir, symbols), lookback, horizon
    )
    return MarketStore(spark, store_dir).publish(
        "forecasts", forecast_table(forecasts_df)
    )


def write_forecast_json(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    lookback: int = LOOKBACK,
    horizon: int = HORIZON,
    symbols: Symbols = None,
) -> DataFrame:
    """Write ``forecast_documents``: each symbol's forecast as the JSON that the service returns."""
    forecasts_df = in_cents(
        baseline_forecasts(read_bars(spark, data_dir, symbols), lookback, horizon)
    )
    summary_columns = exprs(
        "last_date",
        "element_at(actual_prices, -1) AS last_price",
        "element_at(predicted_dates, -1) AS final_date",
        "element_at(predicted_prices, -1) AS final_price",
    )
    body_column = struct("symbol", *price_maps()).alias("body")
    documents_df = checkpoint(
        forecasts_df.select("symbol", body_column, *summary_columns)
    )
    json_table = MarketStore(spark, store_dir).table(
        "forecast_documents", file_format="json"
    )
    json_table.replace(documents_df.select("body.*"))
    return documents_df.withColumn("body", to_json("body"))


def save_daily_forecasts(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    run_date: RunDate = None,
    lookback: int = LOOKBACK,
    horizon: int = HORIZON,
    symbols: Symbols = None,
) -> DataFrame:
    """Insert each symbol's predicted returns into the prediction table, once per run date.

    An existing forecast is left unchanged, and its ID is returned in ``existing_id``.
    """
    forecasts_df = baseline_forecasts(
        read_bars(spark, data_dir, symbols), lookback, horizon
    )
    predictions_df = as_predictions(forecasts_df, run_date, BASELINE_CONFIG)
    return store_predictions(
        MarketStore(spark, store_dir, data_dir), predictions_df
    ).selectExpr(
        "symbol",
        "from_json(value, 'array<double>')[0] AS predicted_return",
        "existing_id IS NULL AS inserted",
        "existing_id",
    )


def serve_naive_requests(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Serve a baseline forecast for each request, using the requested lookback and horizon.

    Writes one JSON line per request to ``replies``: prices by date, or the failure reason.
    """
    requests_df = parse_requests(read_table(spark, data_dir, "forecast_requests"))
    forecasts_df = in_cents(
        answer_with_baseline(requests_df, read_bars(spark, data_dir))
    )
    responses_df = checkpoint(forecasts_df.select("symbol", *ANSWER_COLUMNS))
    MarketStore(spark, store_dir).table("replies", file_format="json").replace(
        replies(responses_df)
    )
    return responses_df.select(*ANSWER_COLUMNS)
