"""Compute daily log returns and prediction targets from bars."""

from pyspark.sql import DataFrame

from barcast.functions.columns import format_each
from barcast.functions.prices import log_return
from barcast.operators.series import SYMBOL_SERIES
from barcast.schemas import OHLCV_COLUMNS, RETURN_COLUMNS
from barcast.settings import require_positive


def with_returns(bars: DataFrame) -> DataFrame:
    """Add ``previous_date`` and the five log returns relative to that bar, regardless of gaps."""
    lagged_df = bars.selectExpr(
        "*",
        *format_each(
            f"lag({{0}}) {SYMBOL_SERIES.by_date} AS previous_{{0}}",
            ("date", *OHLCV_COLUMNS),
        ),
    )
    return_exprs = (
        log_return(name, f"previous_{name}").alias(f"{name}_r")
        for name in OHLCV_COLUMNS
    )
    return lagged_df.select(*bars.columns, "previous_date", *return_exprs)


def get_valid_bars(bars: DataFrame) -> DataFrame:
    """Add the five log returns and keep only the bars where all are defined.

    A symbol's first bar has no returns, and a null or non-positive value invalidates both its own
    bar and the next. Validity is computed as a single flag before the shuffle, so a job that only
    needs closes can prune the other columns.
    """
    flagged_df = bars.selectExpr(
        "*", f"{' AND '.join(format_each('{0} > 0', OHLCV_COLUMNS))} AS sound"
    )
    lagged_df = flagged_df.selectExpr(
        "*",
        *format_each(
            f"lag({{0}}) {SYMBOL_SERIES.by_date} AS previous_{{0}}",
            ("sound", *OHLCV_COLUMNS),
        ),
    )
    return_exprs = format_each(
        "ln(try_divide(double({0}), double(previous_{0}))) AS {0}_r", OHLCV_COLUMNS
    )
    return lagged_df.filter("sound AND previous_sound").selectExpr(
        *bars.columns, *return_exprs
    )


def with_targets(valid_bars: DataFrame, horizon: int) -> DataFrame:
    """Add ``targets``, the next ``horizon`` close returns, and ``last_target_date``.

    The horizon counts valid bars, skipping invalid days. Targets past a symbol's last bar are null.
    """
    require_positive(horizon=horizon)
    lead_exprs = format_each(
        f"lead(close_r, {{0}}) {SYMBOL_SERIES.by_date}", range(1, horizon + 1)
    )
    return valid_bars.selectExpr(
        "*",
        f"array({', '.join(lead_exprs)}) AS targets",
        f"lead(date, {horizon}) {SYMBOL_SERIES.by_date} AS last_target_date",
    )


def get_labelled_rows(bars: DataFrame, horizon: int) -> DataFrame:
    """Return the valid bars with complete targets: all but each symbol's last ``horizon``."""
    return with_targets(get_valid_bars(bars), horizon).filter(
        "last_target_date IS NOT NULL"
    )


def get_affected_returns(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compute returns in ``after`` for each inserted or updated bar (``changed``) and the next bar.

    The snapshots are unioned and sorted so that each bar follows its previous version. Change
    detection therefore reuses the shuffle already needed to compute the returns.
    """
    bar_sql = f"struct(date, {', '.join(OHLCV_COLUMNS)})"
    previous_bar_sql = (
        f"lag({bar_sql}) OVER (PARTITION BY symbol ORDER BY date, is_current)"
    )
    current_df = (
        before.selectExpr("*", "false AS is_current")
        .unionByName(after.selectExpr("*", "true AS is_current"))
        .selectExpr("*", f"NOT {previous_bar_sql} <=> {bar_sql} AS changed")
        .filter("is_current")
        .selectExpr("*", f"lag(changed) {SYMBOL_SERIES.by_date} AS follows_change")
    )
    affected_df = with_returns(current_df).filter("changed OR follows_change")
    return affected_df.select("symbol", "date", "changed", *RETURN_COLUMNS)
