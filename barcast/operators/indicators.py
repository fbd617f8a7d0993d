"""Technical indicators computed from each symbol's closing prices.

The indicators are recursive and cannot be expressed as window frames, so they are computed per
symbol in pandas. A symbol has at most one row per day, so its closes fit in a single task.
"""

from dataclasses import asdict, dataclass

import pandas as pd
from pyspark.sql import DataFrame

from barcast.functions.columns import format_each
from barcast.settings import require_positive


@dataclass(frozen=True)
class IndicatorPeriods:
    """Periods, in rows, of the fast and slow EMAs, the MACD signal line and the RSI."""

    fast: int = 12
    slow: int = 26
    signal: int = 9
    strength: int = 14

    def __post_init__(self) -> None:
        require_positive(**asdict(self))
        if self.fast >= self.slow:
            raise ValueError(
                f"fast must be shorter than slow, not {self.fast} and {self.slow}"
            )


def _ema(values: pd.Series, period: int) -> pd.Series:
    return values.ewm(span=period, adjust=False).mean()


def _wilder_average(changes: pd.Series, period: int) -> pd.Series:
    """Smooth with ``alpha = 1 / period``, seeded with the mean of the first ``period`` changes."""
    seeded = changes.iloc[period:].copy()
    seeded.iloc[:1] = changes.iloc[1 : period + 1].mean()
    return seeded.ewm(alpha=1 / period, adjust=False).mean()


def compute_indicators(bars: DataFrame, periods: IndicatorPeriods) -> DataFrame:
    """Compute ``ema_<fast>``, ``ema_<slow>``, MACD, its signal and RSI where the close is positive.

    Each EMA is seeded with the first value of its series. The RSI is null until there are
    ``strength`` price changes, and 50 while all changes are zero.
    """
    indicator_cols = (
        f"ema_{periods.fast}",
        f"ema_{periods.slow}",
        "macd",
        "macd_signal",
    )
    indicator_cols += (f"rsi_{periods.strength}",)

    def compute_symbol_indicators(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("date", ignore_index=True)
        fast_ema, slow_ema = (
            _ema(pdf.close, period) for period in (periods.fast, periods.slow)
        )
        changes = pdf.close.diff()
        gain, loss = (
            _wilder_average(delta.clip(lower=0), periods.strength)
            for delta in (changes, -changes)
        )
        rsi = (100 * gain / (gain + loss)).fillna(50.0)
        values = (
            fast_ema,
            slow_ema,
            fast_ema - slow_ema,
            _ema(fast_ema - slow_ema, periods.signal),
            rsi,
        )
        return pdf.assign(**dict(zip(indicator_cols, values)))

    closes = bars.where("close > 0").select("symbol", "date", "close")
    schema = ", ".join(
        [closes.schema.toDDL(), *format_each("{0} double", indicator_cols)]
    )
    return closes.groupBy("symbol").applyInPandas(compute_symbol_indicators, schema)
