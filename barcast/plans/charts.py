"""Data for each symbol's price and return charts. Rendering is left to the caller."""

from pyspark.sql import DataFrame, SparkSession

from barcast.functions.columns import unpivot_columns
from barcast.operators.returns import get_valid_bars
from barcast.operators.series import get_latest_rows, collect_series
from barcast.schemas import BAR_COLUMNS, PRICE_RETURN_COLUMNS
from barcast.settings import LOOKBACK, TRADING_DAYS_PER_YEAR
from barcast.sources.tables import Symbols, read_bars, read_table


def candles(
    spark: SparkSession,
    data_dir: str,
    *,
    n_bars: int = LOOKBACK,
    symbols: Symbols = None,
) -> DataFrame:
    """Return each symbol's latest valid bars as candlesticks, without gaps for non-trading days."""
    latest_bars = get_latest_rows(
        get_valid_bars(read_table(spark, data_dir, "daily_bars", symbols)), n_bars
    )
    return latest_bars.selectExpr(
        *BAR_COLUMNS, "row_no AS slot", "if(close >= open, 'up', 'down') AS direction"
    )


def return_panels(
    spark: SparkSession,
    data_dir: str,
    *,
    n_bars: int = TRADING_DAYS_PER_YEAR,
    symbols: Symbols = None,
) -> DataFrame:
    """Unpivot the OHLC returns of each symbol's latest ``n_bars`` bars for panel charts."""
    latest_bars = get_latest_rows(
        get_valid_bars(read_bars(spark, data_dir, symbols)), n_bars
    )
    return latest_bars.select(
        "symbol", "date", unpivot_columns("series", PRICE_RETURN_COLUMNS, value="{0}")
    )


def price_line(
    spark: SparkSession,
    data_dir: str,
    *,
    n_bars: int = TRADING_DAYS_PER_YEAR,
    symbols: Symbols = None,
) -> DataFrame:
    """Collect each symbol's latest ``n_bars`` closes into ``dates`` and ``prices`` arrays."""
    latest_bars = get_latest_rows(
        get_valid_bars(read_bars(spark, data_dir, symbols)), n_bars
    )
    return collect_series(latest_bars, ["close"], "points").selectExpr(
        "symbol",
        "size(points) AS n_points",
        "points.date AS dates",
        "points.close AS prices",
    )
