"""Jobs that write to the market store.

``store_dir`` is the store location. Any of its three tables that has never been written is
seeded from the table of the same name in ``data_dir``, which also holds the landed input.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr

from barcast.functions.columns import exprs, first_matching_label
from barcast.functions.text import strip
from barcast.operators.fetching import plan_loads
from barcast.operators.skew import lookup, hint_sort_merge_join
from barcast.operators.validation import validate_prediction_attempts
from barcast.schemas import BAR_COLUMNS, COMPANY_COLUMNS, PREDICTION_KEY, PRICE_TYPE
from barcast.session import checkpoint
from barcast.sources.csv_bars import CSV_COLUMNS, CSV_DIALECT, build_csv_schema
from barcast.sources.tables import read_files, read_table
from barcast.store.derived import create_returns, refresh_returns
from barcast.store.lifecycle import delete_companies, drop_store, create_missing_tables
from barcast.store.loads import (
    load_attempts,
    load_bar_records,
    load_listings,
    load_pages,
    load_responses,
)
from barcast.store.market import MarketStore


def init_market_store(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    recreate: bool = False,
) -> DataFrame:
    """Create the store from the rows that satisfy its constraints and return per-table statistics.

    Existing tables are preserved unless ``recreate`` is set, which drops the store first.
    """
    store = MarketStore(spark, store_dir)
    tables = store.main_tables
    source_dfs = [read_files(spark, data_dir, name) for name in tables]
    if recreate:
        drop_store(store)
    create_missing_tables(store, *source_dfs)

    def summarize_table(name: str) -> DataFrame:
        date_expr = "date(NULL)" if name == "companies" else "date"
        return (
            tables[name]
            .read()
            .select(
                *exprs(f"'{name}' AS table_name", "count(*) AS n_rows"),
                store.quarantine(name)
                .read()
                .selectExpr("count(*)")
                .scalar()
                .alias("n_rejected"),
                *exprs("count(DISTINCT symbol) AS n_symbols"),
                *exprs(
                    f"min({date_expr}) AS first_date", f"max({date_expr}) AS last_date"
                ),
            )
        )

    return reduce(DataFrame.unionByName, map(summarize_table, tables))


def upsert_companies(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Upsert each symbol's latest valid normalized listing, replacing the entire company row."""
    store = MarketStore(spark, store_dir, data_dir)
    version = load_listings(store, read_table(spark, data_dir, "company_feed"))
    return store.companies.read().select(
        *COMPANY_COLUMNS, store.companies.action_in(version)
    )


def upsert_bars(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Upsert valid bar records into the bar table.

    Records are deduplicated per symbol and date by latest fetch time, not arrival order, so a
    late-arriving older record cannot overwrite a correction.
    """
    store = MarketStore(spark, store_dir, data_dir)
    version = load_bar_records(store, read_table(spark, data_dir, "bar_feed"))
    return store.bars.read().select(*BAR_COLUMNS, store.bars.action_in(version))


def refresh_company_list(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Update the company table from constituent list pages and return it with source page IDs.

    A page with an incomplete row, duplicate symbol or over-length value is quarantined in full.
    """
    store = MarketStore(spark, store_dir, data_dir)
    load_pages(store, read_table(spark, data_dir, "company_pages"))
    return store.companies.read().selectExpr(*COMPANY_COLUMNS, "source_id AS page_id")


def refresh_daily_bars(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Update the bar table from price API responses and return it with source response IDs.

    A response with any invalid date or value is quarantined in full; rate-limited responses are
    written to ``retry_queue``.
    """
    store = MarketStore(spark, store_dir, data_dir)
    load_responses(store, read_table(spark, data_dir, "api_responses"))
    return store.bars.read().selectExpr(*BAR_COLUMNS, "source_id AS response_id")


def run_nightly_refresh(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Run the daily load (companies, ``load_plan``, then bars) and return a row per company.

    Companies load first so that a new constituent's bars are accepted in the same run. Replacing
    a company preserves its bars. The job is safe to rerun after a failure at any point: the
    report still compares against the table versions from before the first attempt.
    """
    store = MarketStore(spark, store_dir, data_dir)
    run_state = store.table("unfinished_night", "companies int, bars int")
    start_versions = run_state.read().first()
    if start_versions is None:
        start_versions = store.companies.version(), store.bars.version()
        run_state.replace(
            spark.sql("SELECT ? AS companies, ? AS bars", args=list(start_versions))
        )
    companies_version, bars_version = start_versions

    load_listings(store, read_table(spark, data_dir, "company_feed"))
    is_new = f"created_in > {companies_version} AS is_new"
    companies_df = store.companies.read().selectExpr("symbol", is_new)
    plan_df = store.publish(
        "load_plan", plan_loads(companies_df, store.bars.read(bars_version))
    )
    load_bar_records(store, read_table(spark, data_dir, "bar_feed"))
    run_state.replace(run_state.read().limit(0))

    bars_df = store.bars.read()
    load_stats_df = bars_df.groupBy("symbol").agg(
        *exprs(
            f"count_if(created_in > {bars_version}) AS n_inserted",
            f"count_if(created_in <= {bars_version} AND updated_in > {bars_version}) AS n_replaced",
            "count(*) AS n_bars",
            "max(date) AS last_date",
        )
    )
    return (
        companies_df.join(plan_df.select("symbol", "output_size"), "symbol")
        .join(load_stats_df, "symbol", "left")
        .fillna(0)
    )


def cascade_delete_companies(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Delete companies absent from the feed, cascade to their bars and report the row counts.

    ``company_feed`` must be a full snapshot: an empty feed deletes every company.
    """
    store = MarketStore(spark, store_dir, data_dir)
    listed_df = read_table(spark, data_dir, "company_feed").select(
        strip("symbol").alias("symbol")
    )
    companies_df = checkpoint(
        store.companies.read()
        .join(
            listed_df.distinct().selectExpr("symbol", "true AS is_listed"),
            "symbol",
            "left",
        )
        .selectExpr("symbol", "is_listed IS NULL AS deleted")
    )
    bars_before_df = store.bars.read()
    delete_companies(store, companies_df.filter("deleted").select("symbol"))

    count_sources = {
        "bars_before": bars_before_df,
        "bars_left": store.bars.read(),
        "predictions_left": store.predictions.read(),
    }
    for name, df in count_sources.items():
        counts_df = df.groupBy("symbol").agg(count("*").alias(name))
        companies_df = companies_df.join(counts_df, "symbol", "left")
    return companies_df.fillna(0).selectExpr(
        "symbol",
        "deleted",
        "bars_before - bars_left AS bars_deleted",
        "bars_left",
        "predictions_left",
    )


def insert_predictions_if_absent(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Insert the first valid attempt per new prediction key and return every attempt's outcome.

    ``winner_id`` identifies the attempt inserted for the key in this run.
    """
    attempts_df = read_table(spark, data_dir, "prediction_feed")
    first_attempts_df = load_attempts(
        MarketStore(spark, store_dir, data_dir), attempts_df
    )
    keys_df = first_attempts_df.selectExpr(
        *PREDICTION_KEY, "attempt_id AS first_id", "existing_id"
    )
    validated_df = validate_prediction_attempts(attempts_df).select(
        "attempt_id", *PREDICTION_KEY, "is_valid"
    )
    outcome = first_matching_label(
        {
            "rejected": "NOT is_valid",
            "already_stored": "existing_id IS NOT NULL",
            "inserted": "attempt_id = first_id",
            "repeat": "true",
        }
    )
    return lookup(
        validated_df.distinct(),
        hint_sort_merge_join(keys_df),
        PREDICTION_KEY,
        "attempt_id",
    ).select(
        "attempt_id",
        outcome.alias("outcome"),
        expr("if(is_valid AND existing_id IS NULL, first_id, NULL) AS winner_id"),
    )


def refresh_returns_incrementally(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Upsert bar records, then recompute only the affected rows of ``daily_returns``.

    These are the returns of each new or modified bar (``changed``) and of the bar after it.
    """
    store = MarketStore(spark, store_dir, data_dir)
    create_returns(store)
    load_bar_records(store, read_table(spark, data_dir, "bar_feed"))
    return refresh_returns(store)


def export_bars_csv(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Export the bar table to ``exports/daily_bars`` as CSV and return the rows read back.

    Each export atomically replaces the previous one: ``exports/daily_bars/manifest.txt`` always
    lists exactly the files of the latest complete export.
    """
    store = MarketStore(spark, store_dir, data_dir)
    options = CSV_DIALECT | {"header": "true", "multiLine": "true", "lineSep": "\n"}
    export_table = store.table(
        "exports/daily_bars",
        build_csv_schema(PRICE_TYPE),
        file_format="csv",
        options=options,
    )
    export_table.replace(store.bars.read().select(*CSV_COLUMNS))
    export_table.write_manifest()
    # Spark reads empty strings as null; restore them, since a bar's symbol is never null.
    return export_table.read().select(*BAR_COLUMNS).fillna({"symbol": ""})
