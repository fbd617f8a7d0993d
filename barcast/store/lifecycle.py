"""Store lifecycle operations: initial load, cascading delete and drop."""

from functools import partial

from pyspark.sql import DataFrame

from barcast.operators.validation import (
    validate_stored_bars,
    validate_stored_companies,
    validate_stored_predictions,
)
from barcast.session import run_concurrently
from barcast.store.derived import clear_returns, get_returns_table
from barcast.store.market import MarketStore
from barcast.store.tables import Table

_DROPPED_LABEL = "dropped"


def _is_missing_or_dropped(table: Table) -> bool:
    return not table.version() or table.label() == _DROPPED_LABEL


def create_missing_tables(
    store: MarketStore, companies: DataFrame, bars: DataFrame, predictions: DataFrame
) -> None:
    """Create each missing table from the rows that satisfy its constraints.

    Invalid rows overwrite the table's quarantine. Existing tables are skipped, so this also
    resumes an interrupted run.
    """
    validated_companies = validate_stored_companies(companies)
    initial_loads = {
        "companies": (store.companies, validated_companies),
        "daily_bars": (
            store.bars,
            validate_stored_bars(bars, validated_companies.filter("is_valid")),
        ),
        "predictions": (store.predictions, validate_stored_predictions(predictions)),
    }

    def create_table(name: str) -> None:
        table, validated = initial_loads[name]
        if _is_missing_or_dropped(table):
            store.quarantine(name).reset(validated.filter("NOT is_valid"))
            table.reset(validated.filter("is_valid"))

    create_table("companies")
    run_concurrently(
        store.spark,
        partial(create_table, "daily_bars"),
        partial(create_table, "predictions"),
    )


def drop_store(store: MarketStore) -> None:
    """Truncate the three main tables, child tables first. Old versions remain in storage."""
    for table in (store.predictions, store.bars, store.companies):
        table.replace(table.read().limit(0), _DROPPED_LABEL)
    clear_returns(store)


def delete_companies(store: MarketStore, symbols: DataFrame) -> None:
    """Delete companies by symbol, cascading to their bars and returns but not their predictions.

    Child rows are deleted first, so an interrupted job never leaves orphaned bars visible.
    """
    returns = get_returns_table(store)
    child_tables = [returns, store.bars] if returns.version() else [store.bars]
    for table in (*child_tables, store.companies):
        table.replace(table.read().join(symbols, "symbol", "left_anti"), table.label())
