"""Log returns, targets, outlier trimming and chronological train/validation/test splits."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from barcast.functions.columns import (
    any_of,
    explode_structs,
    format_each,
    exprs,
    first_matching_label,
    matching_labels,
    unpivot_columns,
)
from barcast.operators.indicators import IndicatorPeriods, compute_indicators
from barcast.operators.returns import (
    get_valid_bars,
    get_labelled_rows,
    with_returns,
    with_targets,
)
from barcast.operators.samples import (
    build_samples,
    split_boundaries,
    trim_bounds,
    get_trimmed_rows,
    with_trim_check,
)
from barcast.operators.series import get_latest_rows, with_position
from barcast.schemas import (
    BAR_COLUMNS,
    OHLCV_COLUMNS,
    PRICE_RETURN_COLUMNS,
    RETURN_COLUMNS,
)
from barcast.settings import (
    BATCH_SIZE,
    DEPLOYMENT_RATIOS,
    EXPERIMENT_RATIOS,
    HORIZON,
    LOOKBACK,
    Sampling,
)
from barcast.sources.tables import Symbols, read_bars, read_long_history
from barcast.store.market import MarketStore


def log_returns(
    spark: SparkSession, data_dir: str, *, symbols: Symbols = None
) -> DataFrame:
    """Compute each bar's daily OHLCV log returns relative to the symbol's previous bar.

    No bars are dropped: a return is null if either value is null or non-positive.
    """
    returns_df = with_returns(read_bars(spark, data_dir, symbols))
    return returns_df.select("symbol", "date", "previous_date", *RETURN_COLUMNS)


def dropped_bars(
    spark: SparkSession, data_dir: str, *, symbols: Symbols = None
) -> DataFrame:
    """Return the bars excluded from the features, with the ``reason`` and ``missing`` returns.

    Shows where fixing the bar table would recover samples: one bad value invalidates two days.
    """
    reason = first_matching_label(
        {
            "bad_value": any_of(format_each("{0} IS NULL OR {0} <= 0", OHLCV_COLUMNS)),
            "first_bar": "previous_date IS NULL",
            "after_bad_value": "true",
        }
    )
    null_checks = {name: f"{name} IS NULL" for name in RETURN_COLUMNS}
    return (
        with_returns(read_bars(spark, data_dir, symbols))
        .filter(any_of(null_checks.values()))
        .select(
            "symbol",
            "date",
            reason.alias("reason"),
            matching_labels(null_checks).alias("missing"),
        )
    )


def build_feature_table(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    horizon: int = HORIZON,
    symbols: Symbols = None,
) -> DataFrame:
    """Write ``features``: each valid bar with its returns and its target close returns.

    ``close_r1`` is the next valid bar's close return, and so on. A symbol's latest rows are
    retained with null targets because they are the input to its next forecast.
    """
    targets_df = with_targets(
        get_valid_bars(read_bars(spark, data_dir, symbols)), horizon
    )
    target_exprs = (
        f"targets[{index}] AS close_r{index + 1}" for index in range(horizon)
    )
    features_df = targets_df.selectExpr(*BAR_COLUMNS, *RETURN_COLUMNS, *target_exprs)
    return MarketStore(spark, store_dir).publish("features", features_df)


def build_indicator_table(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    periods: IndicatorPeriods = IndicatorPeriods(),
    symbols: Symbols = None,
) -> DataFrame:
    """Write ``indicators``: moving averages, MACD and RSI for every bar with a positive close.

    Indicators use a symbol's full history, including archived years, with no look-ahead.
    """
    indicators_df = compute_indicators(
        read_long_history(spark, data_dir, symbols), periods
    )
    return MarketStore(spark, store_dir).publish("indicators", indicators_df)


def last_sample(
    spark: SparkSession,
    data_dir: str,
    *,
    lookback: int = LOOKBACK,
    symbols: Symbols = None,
) -> DataFrame:
    """Return each symbol's next forecast input: its latest valid bars, untrimmed and numbered."""
    latest_df = get_latest_rows(
        get_valid_bars(read_bars(spark, data_dir, symbols)), lookback
    )
    return latest_df.select("symbol", "date", "row_no", "close", *RETURN_COLUMNS)


def quantile_thresholds(
    spark: SparkSession,
    data_dir: str,
    *,
    sampling: Sampling = Sampling(),
    symbols: Symbols = None,
) -> DataFrame:
    """Compute the exact quantile bounds used to trim outliers, per symbol and return column."""
    labelled_df = get_labelled_rows(
        read_bars(spark, data_dir, symbols), sampling.horizon
    )
    bounds_df = labelled_df.groupBy("symbol").agg(
        *exprs("count(*) AS n_rows", *trim_bounds(sampling))
    )
    feature_bounds = unpivot_columns(
        "feature",
        sampling.trim_on,
        n_rows="n_rows",
        lower_bound="{0}_bounds[0]",
        upper_bound="{0}_bounds[1]",
    )
    return bounds_df.select("symbol", feature_bounds)


def drop_extremes(
    spark: SparkSession,
    data_dir: str,
    *,
    sampling: Sampling = Sampling(),
    symbols: Symbols = None,
) -> DataFrame:
    """Remove outliers and return the rows eligible for training, with their targets.

    Prices are unadjusted, so a stock split looks like a crash. Days on which any return is at or
    beyond its symbol's quantile bounds are dropped.
    """
    trimmed_df = get_trimmed_rows(read_bars(spark, data_dir, symbols), sampling)
    return trimmed_df.select("symbol", "date", *RETURN_COLUMNS, "targets")


def extreme_price_days(
    spark: SparkSession,
    data_dir: str,
    *,
    sampling: Sampling = Sampling(trim_on=PRICE_RETURN_COLUMNS),
    symbols: Symbols = None,
) -> DataFrame:
    """Return the days with outlier price returns, listing the columns at or beyond each bound."""
    flagged_df = with_trim_check(
        get_labelled_rows(read_bars(spark, data_dir, symbols), sampling.horizon),
        sampling,
    )
    too_low = matching_labels(
        {name: f"{name} <= {name}_bounds[0]" for name in sampling.trim_on}
    )
    too_high = matching_labels(
        {name: f"{name} >= {name}_bounds[1]" for name in sampling.trim_on}
    )
    return flagged_df.filter("NOT is_typical").select(
        "symbol",
        "date",
        "close_r",
        too_low.alias("too_low"),
        too_high.alias("too_high"),
    )


def sequential_split(
    spark: SparkSession,
    data_dir: str,
    *,
    sampling: Sampling = Sampling(),
    symbols: Symbols = None,
) -> DataFrame:
    """Assign each trimmed row a split and row number by date, so models are tested on later data."""
    samples_df = build_samples(read_bars(spark, data_dir, symbols), sampling)
    return samples_df.select("symbol", "date", "split", "row_no", "close_r")


def split_periods(
    spark: SparkSession,
    data_dir: str,
    *,
    sampling: Sampling = Sampling(),
    candidates: Sequence[tuple] = (
        EXPERIMENT_RATIOS,
        DEPLOYMENT_RATIOS,
        (0.8, 0.2, 0.2),
    ),
    batch_size: int = BATCH_SIZE,
    symbols: Symbols = None,
) -> DataFrame:
    """Report each split's date range and row, window and batch counts for each candidate ratio.

    Empty splits are included to show which symbols have too little history to validate or test.
    """
    split_structs = []
    for ratios in candidates:
        for split, (start, end) in split_boundaries(
            replace(sampling, ratios=ratios)
        ).items():
            split_filter = f"FILTER (WHERE position >= {start} AND position < {end})"
            split_structs.append(
                f"""struct('{"/".join(map(str, ratios))}' AS ratios, '{split}' AS split,
                    count(*) {split_filter} AS n_rows,
                    min(date) {split_filter} AS first_date, max(date) {split_filter} AS last_date)"""
            )
    trimmed_df = with_position(
        get_trimmed_rows(read_bars(spark, data_dir, symbols), sampling)
    )
    return (
        trimmed_df.groupBy("symbol")
        .agg(explode_structs(split_structs))
        .selectExpr("*", f"greatest(n_rows - {sampling.lookback - 1}, 0) AS n_windows")
        .selectExpr("*", f"ceil(n_windows / {batch_size}) AS n_batches")
    )
