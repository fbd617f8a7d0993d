"""Readers for the input tables, always using their declared schemas."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit

from barcast.functions.columns import format_each
from barcast.schemas import BAR_COLUMNS, PRICE_COLUMNS, SCHEMAS
from barcast.store.market import MarketStore
from barcast.store.tables import create_empty_df

# Optional symbol filter; None selects all symbols.
Symbols = Sequence[str] | None


def read_files(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet``, which may be a single file or a directory."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_table(
    spark: SparkSession, data_dir: str, name: str, symbols: Symbols = None
) -> DataFrame:
    """Read a ``SCHEMAS`` table from the store at ``data_dir``, falling back to plain Parquet.

    The ``symbols`` filter is pushed down to the scan and prunes the store's bar partitions.
    """
    table = MarketStore(spark, data_dir).main_tables.get(name)
    symbols_df = None
    if symbols is not None:
        symbol_array = lit(list(symbols)).cast("array<string>")
        symbols_df = spark.range(1, numPartitions=1).select(
            explode(symbol_array).alias("symbol")
        )
    if table and table.version():
        df = table.read(only=symbols_df).select(
            create_empty_df(spark, SCHEMAS[name]).columns
        )
    else:
        df = read_files(spark, data_dir, name)
    return df if symbols is None else df.filter(col("symbol").isin(list(symbols)))


def with_double_prices(bars: DataFrame) -> DataFrame:
    """Cast bar prices from their stored decimal type to double for arithmetic."""
    return bars.selectExpr(
        "symbol", "date", *format_each("double({0}) AS {0}", PRICE_COLUMNS), "volume"
    )


def read_bars(spark: SparkSession, data_dir: str, symbols: Symbols = None) -> DataFrame:
    """Read the bar table for analysis."""
    return with_double_prices(read_table(spark, data_dir, "daily_bars", symbols))


def read_long_history(
    spark: SparkSession, data_dir: str, symbols: Symbols = None
) -> DataFrame:
    """Read the bar table, backfilling each symbol's missing dates from ``archive_bars``."""
    archived = with_double_prices(read_table(spark, data_dir, "archive_bars", symbols))
    current = read_bars(spark, data_dir, symbols).selectExpr(
        "*", "false AS is_archived"
    )
    combined = current.unionByName(archived.selectExpr("*", "true AS is_archived"))
    is_duplicate_date = (
        "date <=> lag(date) OVER (PARTITION BY symbol ORDER BY date, is_archived)"
    )
    flagged = combined.selectExpr("*", f"{is_duplicate_date} AS is_superseded")
    return flagged.filter("NOT is_superseded").select(*BAR_COLUMNS)
