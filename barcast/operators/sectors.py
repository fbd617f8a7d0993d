"""Look up each symbol's sector for reporting."""

from pyspark.sql import DataFrame


def with_sector(df: DataFrame, companies: DataFrame) -> DataFrame:
    """Add ``sector``, which is ``unknown`` if the company or its sector is missing."""
    joined_df = df.join(companies.select("symbol", "gics"), "symbol", "left")
    return joined_df.selectExpr(*df.columns, "coalesce(gics, 'unknown') AS sector")
