import json
from datetime import date

import numpy as np
import pandas as pd
import pytest

from barcast.plans import forecasts
from barcast.store.market import MarketStore
from tests.brute_force import read_filtered_series
from tests.odd_market import NAIVE_CONFIG, make_bar
from tests.support import read_json_lines, collect_sorted_tuples, write_tables


def test_forecast_extrapolates_growth_from_tuesday_after_weekend_bar(
    spark, tmp_path, store_dir
):
    bars = [make_bar("A", date(2024, 6, day), 2**day) for day in range(5, 9)]
    forecast_df = forecasts.forecast_all_symbols(
        spark,
        write_tables(tmp_path, daily_bars=bars),
        store_dir=store_dir,
        lookback=2,
        horizon=2,
    )
    assert collect_sorted_tuples(forecast_df) == [
        ("A", date(2024, 6, 7), "actual", 128),
        ("A", date(2024, 6, 8), "actual", 256),
        ("A", date(2024, 6, 11), "predicted", pytest.approx(512)),
        ("A", date(2024, 6, 12), "predicted", pytest.approx(1024)),
    ]
    assert collect_sorted_tuples(
        MarketStore(spark, store_dir).table("forecasts").read()
    ) == collect_sorted_tuples(forecast_df)


def test_forecast_json_maps_dates_to_prices_rounded_to_cents(spark, odd_dir, store_dir):
    expected = []
    for symbol, valid_bars in read_filtered_series(odd_dir).items():
        if len(valid_bars) >= 100:
            actual = valid_bars["close"].tail(100)
            growth = np.exp(np.arange(1, 6) * valid_bars["close_r"].tail(100).mean())
            dates = pd.bdate_range(actual.index[-1], periods=6).date[1:]
            price_series = {
                "actual": actual,
                "predicted": pd.Series(actual.iloc[-1] * growth, dates),
            }
            price_maps = {
                name: series.round(2).rename(str).to_dict()
                for name, series in price_series.items()
            }
            expected.append({"symbol": symbol} | price_maps)

    rows = collect_sorted_tuples(
        forecasts.write_forecast_json(spark, odd_dir, store_dir=store_dir)
    )
    for (_, json_text, *last_points), document in zip(rows, expected, strict=True):
        assert json.dumps(json.loads(json_text)) == json.dumps(document)
        last_actual, last_predicted = (
            list(document[name].items())[-1] for name in ("actual", "predicted")
        )
        assert list(map(str, last_points)) == list(
            map(str, (*last_actual, *last_predicted))
        )
    written_documents = read_json_lines(f"{store_dir}/forecast_documents")
    assert (
        sorted(written_documents, key=lambda document: document["symbol"]) == expected
    )


def test_save_daily_forecasts_is_idempotent_per_run_date(spark, odd_dir, store_dir):
    def save_forecasts(run_date):
        return forecasts.save_daily_forecasts(
            spark, odd_dir, store_dir=store_dir, run_date=run_date
        )

    first_run = save_forecasts("2024-06-04").collect()
    second_run = save_forecasts(date(2024, 6, 4)).collect()
    assert all(row.inserted for row in first_run) and not any(
        row.inserted for row in second_run
    )
    stored_df = MarketStore(spark, store_dir).predictions.read()
    inserted_by_symbol = {
        row.symbol: row for row in stored_df.where("date = '2024-06-04'").collect()
    }
    initial_count = spark.read.parquet(f"{odd_dir}/predictions.parquet").count()
    assert stored_df.count() == initial_count + len(first_run)
    for row in second_run:
        prediction = inserted_by_symbol[row.symbol]
        assert prediction[:-1] == (
            row.existing_id,
            date(2024, 6, 4),
            NAIVE_CONFIG,
            row.symbol,
            100,
            5,
        )
        assert json.loads(prediction.value) == [row.predicted_return] * 5


def test_every_request_gets_one_reply(spark, odd_dir, store_dir):
    results = sorted(
        forecasts.serve_naive_requests(spark, odd_dir, store_dir=store_dir).collect()
    )
    replies = sorted(
        read_json_lines(f"{store_dir}/replies"), key=lambda reply: reply["request_id"]
    )
    assert {result.status for result in results} == {
        "ok",
        "bad_days",
        "no_symbol",
        "short_history",
    }
    for result, reply in zip(results, replies, strict=True):
        if result.status == "ok":
            assert set(reply) == {"request_id", "symbol", "actual", "predicted"}
            assert reply["actual"] == dict(
                zip(map(str, result.actual_dates), result.actual_prices)
            )
            assert list(reply["predicted"].values()) == result.predicted_prices
        else:
            assert set(reply) - {"symbol"} == {"request_id", "error"}
