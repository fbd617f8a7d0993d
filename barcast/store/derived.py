"""Tables derived from the bar table and refreshed incrementally.

Each is labelled with the last bar table version it processed, so a refresh is correct regardless
of which job changed the bars or how many commits or interruptions occurred in between.
"""

from pyspark.sql import DataFrame

from barcast.functions.columns import format_each
from barcast.operators.baseline import baseline_forecasts
from barcast.operators.returns import get_affected_returns, with_returns
from barcast.schemas import BAR_KEY, RETURN_COLUMNS
from barcast.session import checkpoint
from barcast.sources.tables import with_double_prices
from barcast.store.market import MarketStore
from barcast.store.tables import KeyedTable

_RETURN_SCHEMA = ", ".join(
    ["symbol string", "date date", *format_each("{0} double", RETURN_COLUMNS)]
)
_FORECAST_SCHEMA = "symbol string, last_date date, last_close double, predicted_return double, final_price double"
_LABEL_PREFIX = "bars."


def _get_processed_bar_version(table: KeyedTable) -> int:
    return int((table.label() or "0").removeprefix(_LABEL_PREFIX))


def _symbols_changed_since(store: MarketStore, version: int) -> DataFrame | None:
    """Return the changed symbols, or None (all symbols) if the bar table was fully rewritten.

    A full scan is acceptable in that case because it costs about as much as the rewrite did.
    """
    added = store.bars.added_since(version)
    return None if added is None else added.select("symbol").distinct()


def _read_symbol_bars(
    store: MarketStore, symbols: DataFrame | None, version: int
) -> DataFrame:
    return with_double_prices(store.bars.read(version, only=symbols))


def get_returns_table(store: MarketStore) -> KeyedTable:
    """Return the table that holds the five log returns of every stored bar."""
    return store.keyed_table("daily_returns", _RETURN_SCHEMA, BAR_KEY)


def create_returns(store: MarketStore) -> None:
    """Build the full returns table if it does not exist. Later updates are incremental."""
    table = get_returns_table(store)
    version = store.bars.version()
    if not table.version():
        table.reset(
            with_returns(_read_symbol_bars(store, None, version)),
            f"{_LABEL_PREFIX}{version}",
        )


def clear_returns(store: MarketStore) -> None:
    """Truncate the returns table, if it exists, to match a bar table that was just truncated."""
    table = get_returns_table(store)
    if table.version():
        table.replace(table.read().limit(0), f"{_LABEL_PREFIX}{store.bars.version()}")


def refresh_returns(store: MarketStore) -> DataFrame:
    """Upsert the returns affected by bar changes since the last refresh, and return those rows."""
    create_returns(store)
    table = get_returns_table(store)
    version = store.bars.version()
    processed_version = _get_processed_bar_version(table)
    symbols = _symbols_changed_since(store, processed_version)
    before = _read_symbol_bars(store, symbols, processed_version)
    after = _read_symbol_bars(store, symbols, version)
    # A bar that was deleted with its returns and then re-fetched unchanged must still count as new.
    processed_bars = before.join(table.read(only=symbols), list(BAR_KEY), "left_semi")
    affected = checkpoint(get_affected_returns(processed_bars, after))
    table.upsert(affected, f"{_LABEL_PREFIX}{version}")
    return affected


def refresh_forecasts(store: MarketStore, lookback: int, horizon: int) -> DataFrame:
    """Recompute baseline forecasts for symbols whose bars changed, and return all forecasts.

    A correction can leave a symbol with too few usable bars. Its forecast is then set to null and
    excluded from the result.
    """
    name = f"latest_forecasts_{lookback}_{horizon}"
    table = store.keyed_table(name, _FORECAST_SCHEMA, ["symbol"])
    version = store.bars.version()
    symbols = (
        _symbols_changed_since(store, _get_processed_bar_version(table))
        if table.version()
        else None
    )
    forecasts = baseline_forecasts(
        _read_symbol_bars(store, symbols, version), lookback, horizon
    ).selectExpr(
        "symbol",
        "last_date",
        "last_close",
        "predicted_return",
        f"last_close * exp({horizon} * predicted_return) AS final_price",
    )
    if symbols is None:
        table.reset(forecasts, f"{_LABEL_PREFIX}{version}")
    else:
        table.upsert(
            symbols.join(forecasts, "symbol", "left"), f"{_LABEL_PREFIX}{version}"
        )
    return table.read().filter("last_date IS NOT NULL").select(forecasts.columns)
