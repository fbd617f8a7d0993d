"""Backtests of the mean-return baseline."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from barcast.functions.columns import (
    explode_structs,
    format_each,
    exprs,
    unpivot_columns,
)
from barcast.operators.baseline import (
    baseline_predictions,
    baseline_windows,
    with_baseline,
)
from barcast.operators.returns import get_valid_bars, with_targets
from barcast.operators.samples import build_samples
from barcast.operators.scoring import rank_models, mean_errors, explode_prediction_steps
from barcast.operators.sectors import with_sector
from barcast.operators.series import SYMBOL_SERIES, with_trailing_means
from barcast.schemas import PRICE_RETURN_COLUMNS
from barcast.settings import ANCHORS, HORIZON, LOOKBACK, Sampling, require_positive
from barcast.sources.csv_bars import deduplicate_csv_bars, read_csv_lines
from barcast.sources.tables import Symbols, read_bars, read_table
from barcast.store.loads import accept_csv_lines
from barcast.store.market import MarketStore


def _test_windows(bars: DataFrame, sampling: Sampling) -> DataFrame:
    return baseline_windows(
        build_samples(bars, sampling).filter("split = 'test'"), sampling
    )


def naive_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    sampling: Sampling = Sampling(),
    symbols: Symbols = None,
) -> DataFrame:
    """Return baseline predictions for every test window, in the trained models' output schema."""
    test_samples = build_samples(read_bars(spark, data_dir, symbols), sampling).filter(
        "split = 'test'"
    )
    return explode_prediction_steps(baseline_predictions(test_samples, sampling))


def evaluate_naive(
    spark: SparkSession,
    data_dir: str,
    *,
    sampling: Sampling = Sampling(),
    symbols: Symbols = None,
) -> DataFrame:
    """Compute baseline error metrics per symbol, split and target anchor."""
    windows = baseline_windows(
        build_samples(read_bars(spark, data_dir, symbols), sampling), sampling
    )
    targets_by_anchor = unpivot_columns("anchor", ANCHORS, targets="{0}_targets")
    return (
        windows.select("symbol", "split", "naive", targets_by_anchor)
        .groupBy("symbol", "split", "anchor")
        .agg(*exprs(*mean_errors("targets", "naive", sampling.horizon)))
    )


def sector_horizon_errors(
    spark: SparkSession,
    data_dir: str,
    *,
    sampling: Sampling = Sampling(),
    symbols: Symbols = None,
) -> DataFrame:
    """Compute baseline test errors by sector and forecast step, weighting all windows equally.

    Errors are pre-aggregated by symbol, so a large sector contributes only a few rows per symbol.
    """
    symbol_errors = (
        _test_windows(read_bars(spark, data_dir, symbols), sampling)
        .selectExpr("symbol", "naive", "posexplode(targets) AS (index, target)")
        .selectExpr("symbol", "index + 1 AS step", "target - naive AS miss")
        .groupBy("symbol", "step")
        .agg(
            *exprs(
                "count(*) AS n",
                "sum(miss * miss) AS squared",
                "sum(abs(miss)) AS absolute",
            )
        )
    )
    sector_metrics = exprs(
        "count(*) AS n_symbols",
        "sum(n) AS n_windows",
        "sum(squared) / sum(n) AS mse",
        "sum(absolute) / sum(n) AS mae",
    )
    companies = read_table(spark, data_dir, "companies")
    return (
        with_sector(symbol_errors, companies)
        .groupBy("sector", "step")
        .agg(*sector_metrics)
    )


def baseline_leaderboard(
    spark: SparkSession,
    data_dir: str,
    *,
    sampling: Sampling = Sampling(),
    symbols: Symbols = None,
) -> DataFrame:
    """Rank the baseline and two controls (zero return and last return) by test error."""
    windows = _test_windows(read_bars(spark, data_dir, symbols), sampling)
    scores = (
        windows.selectExpr(
            "symbol", "targets", "naive", "0D AS zero", "close_r AS last"
        )
        .select(
            "symbol",
            "targets",
            unpivot_columns("model", ("naive", "zero", "last"), guess="{0}"),
        )
        .groupBy("symbol", "model")
        .agg(*exprs(*mean_errors("targets", "guess", sampling.horizon)))
    )
    return rank_models(scores).select(*scores.columns, "outperforms", "rank")


def rolling_naive_backtest(
    spark: SparkSession,
    data_dir: str,
    *,
    lookback: int = LOOKBACK,
    horizon: int = HORIZON,
    symbols: Symbols = None,
) -> DataFrame:
    """Return baseline price forecasts and actual prices for each historical origin date."""
    require_positive(lookback=lookback, horizon=horizon)
    lead_exprs = format_each(
        f"lead(struct(date, close), {{0}}) {SYMBOL_SERIES.by_date}",
        range(1, horizon + 1),
    )
    return (
        with_baseline(get_valid_bars(read_bars(spark, data_dir, symbols)), lookback)
        .selectExpr("*", f"array({', '.join(lead_exprs)}) AS later_bars")
        .filter("naive IS NOT NULL")
        .selectExpr("*", "posexplode(later_bars) AS (index, later)")
        .selectExpr(
            "symbol",
            "date AS origin_date",
            "index + 1 AS step",
            "close * exp((index + 1) * naive) AS predicted_price",
            "later.date AS actual_date",
            "later.close AS actual_price",
        )
    )


def lookback_horizon_sweep(
    spark: SparkSession,
    data_dir: str,
    *,
    lookbacks: Sequence[int] = (20, 60, 100, 252),
    horizons: Sequence[int] = (1, 5, 10),
    symbols: Symbols = None,
) -> DataFrame:
    """Compute baseline errors on each symbol's untrimmed history over a lookback/horizon grid.

    All combinations are scored in one pass over the series.
    """
    require_positive(lookback=min(lookbacks), horizon=min(horizons))
    predictions = with_trailing_means(
        with_targets(
            get_valid_bars(read_bars(spark, data_dir, symbols)), max(horizons)
        ),
        **{f"naive_{lookback}": ("close_r", lookback) for lookback in lookbacks},
    )
    score_exprs = (
        f"""struct({lookback} AS n_days_backward, {horizon} AS n_days_forward,
            {", ".join(mean_errors("targets", f"naive_{lookback}", horizon))})"""
        for lookback in lookbacks
        for horizon in horizons
    )
    return (
        predictions.groupBy("symbol")
        .agg(explode_structs(score_exprs))
        .filter("n_windows > 0")
    )


def csv_baseline_experiment(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    csv_dir: str | None = None,
    sampling: Sampling = Sampling(trim_on=PRICE_RETURN_COLUMNS, anchor="start"),
) -> DataFrame:
    """Compute baseline test errors directly from CSV exports, quarantining malformed lines.

    ``mae`` is already averaged over the horizon. ``mae_per_day`` divides it by the horizon again,
    for comparison with figures that were reported that way. If ``csv_dir`` is set, its files are
    read instead of the ``csv_lines`` table.
    """
    lines = (
        read_csv_lines(spark, csv_dir)
        if csv_dir
        else read_table(spark, data_dir, "csv_lines")
    )
    bars = deduplicate_csv_bars(accept_csv_lines(MarketStore(spark, store_dir), lines))
    error_metrics = exprs(*mean_errors("targets", "naive", sampling.horizon))
    scores = _test_windows(bars, sampling).groupBy("symbol").agg(*error_metrics)
    return scores.selectExpr("*", f"mae / {sampling.horizon} AS mae_per_day")
