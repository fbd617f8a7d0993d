"""On-demand forecasting for a single symbol, for use in a web handler or notebook."""

import datetime

from pyspark.sql import SparkSession

from barcast.models.on_demand import answer_with_trainer
from barcast.operators.serving import replies
from barcast.settings import HORIZON, LOOKBACK
from barcast.sources.requests import parse_requests
from barcast.sources.tables import read_bars
from barcast.store.market import MarketStore


def predict(
    spark: SparkSession,
    data_dir: str,
    symbol: str,
    backward: int | str = LOOKBACK,
    forward: int | str = HORIZON,
    *,
    store_dir: str | None = None,
    **options,
) -> dict:
    """Train on the symbol's history and return ``symbol``, ``actual`` and ``predicted`` prices.

    Equivalent to ``serve_linear_requests`` for one request dated today, reading only that symbol's
    bars. ``options`` are passed to ``answer_with_trainer``. Raises ``ValueError`` if the request
    cannot be served.
    """
    request = spark.sql(
        "SELECT 0L AS request_id, ? AS received_at, ? AS symbol, ? AS backward, ? AS forward",
        args=[datetime.date.today(), symbol, str(backward), str(forward)],
    )
    bars = read_bars(spark, data_dir, [symbol])
    store = MarketStore(spark, store_dir, data_dir)
    response = replies(
        answer_with_trainer(store, parse_requests(request), bars, **options)
    ).first()
    if response.error:
        raise ValueError(response.error)
    prices = {
        series: dict(sorted(response[series].items()))
        for series in ("actual", "predicted")
    }
    return {"symbol": symbol} | prices
