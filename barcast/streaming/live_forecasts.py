"""Streams that produce baseline forecasts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from barcast.operators.serving import QUESTION, answer_with_baseline, replies
from barcast.session import checkpoint
from barcast.settings import HORIZON, LOOKBACK
from barcast.sources.requests import parse_requests
from barcast.sources.tables import with_double_prices
from barcast.store.derived import refresh_forecasts
from barcast.store.loads import load_bar_records
from barcast.store.market import MarketStore
from barcast.store.tables import BY_MONTH
from barcast.streaming.runner import TriggerConfig, run_stream

_DAILY_KEY = ["date", *QUESTION.keys]
_DAILY_KEY_SCHEMA = "date date, symbol string, n_days_backward int, n_days_forward int"
_FORECAST_SCHEMA = f"{_DAILY_KEY_SCHEMA}, predicted_return double, final_price double"
_REPLY_SCHEMA = (
    f"request_id bigint, {_DAILY_KEY_SCHEMA}, "
    "actual map<string,double>, predicted map<string,double>, error string"
)


def stream_forecast_requests(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Serve requests as they arrive, and return each day's forecasts with their request counts.

    ``stream_replies`` gets one response per request id, and ``requested_forecasts`` one row per
    date, symbol, lookback and horizon. Responses are written last because they mark a request as
    processed. Each micro-batch reads only its own dates from both tables.
    """
    store = MarketStore(spark, store_dir, data_dir)
    responses = store.table("stream_replies", _REPLY_SCHEMA, layout=BY_MONTH)
    forecasts = store.table("requested_forecasts", _FORECAST_SCHEMA, layout=BY_MONTH)

    def load_batch(requests: DataFrame) -> None:
        parsed = parse_requests(requests)
        dates = parsed.select("date").distinct()
        pending = parsed.join(responses.read(only=dates), "request_id", "left_anti")
        bars = with_double_prices(
            store.bars.read(only=requests.select("symbol").distinct())
        )
        results = checkpoint(answer_with_baseline(pending, bars))
        successful = results.filter("status = 'ok'").selectExpr(
            *_DAILY_KEY,
            "predicted_return",
            "element_at(predicted_prices, -1) AS final_price",
        )
        daily_forecasts = successful.dropDuplicates(_DAILY_KEY)
        forecasts.append(
            daily_forecasts.join(forecasts.read(only=dates), _DAILY_KEY, "left_anti")
        )
        responses.append(replies(results, "date", "n_days_backward", "n_days_forward"))

    run_stream(store, "requests", data_dir, "forecast_requests", load_batch, pace)
    successful_responses = responses.read().filter("error IS NULL")
    request_counts = successful_responses.groupBy(_DAILY_KEY).agg(
        count("*").alias("n_requests")
    )
    return request_counts.join(forecasts.read(), _DAILY_KEY)


def stream_latest_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
    lookback: int = LOOKBACK,
    horizon: int = HORIZON,
) -> DataFrame:
    """Upsert bar records as they arrive and refresh their symbols' forecasts after each batch.

    A correction can invalidate any past bar, shifting older bars into the lookback window.
    Forecasts are therefore recomputed from the bar table rather than from bounded state.
    """
    store = MarketStore(spark, store_dir, data_dir)

    def load_batch(records: DataFrame) -> None:
        load_bar_records(store, records)
        refresh_forecasts(store, lookback, horizon)

    run_stream(store, "latest_forecasts", data_dir, "bar_feed", load_batch, pace)
    return refresh_forecasts(store, lookback, horizon)
