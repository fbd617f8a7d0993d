"""The store directory that holds the company, bar and prediction tables and their derived tables."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from barcast.schemas import BAR_KEY, SCHEMAS
from barcast.session import new_shared_path
from barcast.store.tables import (
    BY_MONTH,
    BY_SYMBOL,
    KeyedTable,
    Table,
    create_empty_df,
    path_exists,
)


class MarketStore:
    """Catalog of the tables under ``root``, or under a new shared directory if ``root`` is None.

    Until their first write, ``companies``, ``bars`` and ``predictions`` read from the matching
    table in ``seed_dir``, if there is one. The seed data is never modified.
    """

    def __init__(
        self, spark: SparkSession, root: str | None = None, seed_dir: str | None = None
    ) -> None:
        self.spark = spark
        self.root = root or new_shared_path(spark, "store")
        self.seed_dir = seed_dir
        company_args, bar_args, prediction_args = (
            {"name": name, "schema": SCHEMAS[name], "seed": partial(self._seed, name)}
            for name in ("companies", "daily_bars", "predictions")
        )
        self.companies = self.keyed_table(**company_args, key=["symbol"])
        self.bars = self.keyed_table(**bar_args, key=BAR_KEY, layout=BY_SYMBOL)
        self.predictions = self.table(**prediction_args, layout=BY_MONTH)
        self.retry_queue = self.table("retry_queue", SCHEMAS["api_responses"])

    @property
    def main_tables(self) -> dict[str, Table]:
        """The company, bar and prediction tables by name."""
        return {
            "companies": self.companies,
            "daily_bars": self.bars,
            "predictions": self.predictions,
        }

    def table(self, name: str, schema: str | None = None, **kwargs) -> Table:
        """Return the named table, passing ``kwargs`` to ``Table``."""
        return Table(self.spark, f"{self.root}/{name}", schema, **kwargs)

    def keyed_table(
        self, name: str, schema: str, key: Sequence[str], **kwargs
    ) -> KeyedTable:
        """Return the named table with ``key`` as its primary key."""
        return KeyedTable(self.spark, f"{self.root}/{name}", schema, key, **kwargs)

    def quarantine(self, source: str) -> Table:
        """Return the table that holds the raw rejected rows of ``source`` with their ``reasons``."""
        return self.table(
            f"quarantine/{source}", f"{SCHEMAS[source]}, reasons array<string>"
        )

    def publish(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = (), **kwargs
    ) -> DataFrame:
        """Overwrite the table ``name`` with ``df`` and read back the written rows."""
        table = self.table(name, df.schema.toDDL(), **kwargs)
        table.replace(df, partition_by=partition_by)
        return table.read().select(df.columns)

    def _seed(self, name: str) -> DataFrame:
        path = f"{self.seed_dir}/{name}.parquet"
        if self.seed_dir and path_exists(self.spark, path):
            return self.spark.read.schema(SCHEMAS[name]).parquet(path)
        return create_empty_df(self.spark, SCHEMAS[name])
