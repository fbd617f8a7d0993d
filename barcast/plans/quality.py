"""Data quality checks of incoming rows against the store's constraints."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, pmod, xxhash64

from barcast.functions.columns import explode_structs, exprs, matching_labels
from barcast.functions.text import parse_day, strip
from barcast.operators.skew import (
    has_hot_key,
    lookup,
    with_previous,
    with_previous_in_blocks,
)
from barcast.operators.validation import (
    cast_to_bar_schema,
    is_out_of_range,
    is_too_long,
    is_unrepresentable,
    validate_bar_records,
    with_normalized_company,
)
from barcast.schemas import (
    BAR_KEY,
    COMPANY_COLUMNS,
    DAY_COUNT_COLUMNS,
    OHLCV_COLUMNS,
    PREDICTION_KEY,
)
from barcast.session import (
    cached,
    checkpoint,
    run_concurrently,
    get_partition_count_by_rows,
)
from barcast.sources.tables import read_table
from barcast.store.loads import quarantine_invalid_rows
from barcast.store.market import MarketStore

# Keys are nearly all unique, so a task's hash tables hold every one of its input rows.
_KEYS_PER_TASK = 250_000
_ID_SLICES_PER_TASK = 16


def _union_reports(**reports: DataFrame) -> DataFrame:
    """Union the reports, prepending a ``table_name`` column that identifies each source table."""
    tagged_dfs = (
        df.selectExpr(f"'{name}' AS table_name", "*") for name, df in reports.items()
    )
    return reduce(DataFrame.unionByName, tagged_dfs)


def _read_validated_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return validate_bar_records(
        read_table(spark, data_dir, "bar_feed"),
        read_table(spark, data_dir, "companies"),
    )


def check_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls, negative prices or volumes, and day counts below one per feed column."""

    def count_violations(table: str, columns: tuple[str, ...]) -> DataFrame:
        count_structs = (
            f"""struct('{column}' AS column_name, count(*) AS n_rows,
                count_if({column} IS NULL) AS n_null,
                count_if({is_out_of_range(column)}) AS n_violations)"""
            for column in columns
        )
        return read_table(spark, data_dir, table).select(explode_structs(count_structs))

    return _union_reports(
        bar_feed=count_violations("bar_feed", OHLCV_COLUMNS),
        prediction_feed=count_violations("prediction_feed", DAY_COUNT_COLUMNS),
    )


def check_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count not-null, maximum length and type violations per feed column and rule.

    Company strings are checked after normalization, as they would be stored.
    """

    def count_violations(
        df: DataFrame,
        required: list[str],
        length_limited: list[str],
        **type_checks: str,
    ) -> DataFrame:
        rules = {
            "not_null": {column: f"{column} IS NULL" for column in required},
            "max_length": {column: is_too_long(column) for column in length_limited},
            "type": type_checks,
        }
        count_structs = (
            f"struct('{column}' AS column_name, '{rule}' AS rule, count_if({predicate}) AS n_violations)"
            for rule, predicates in rules.items()
            for column, predicate in predicates.items()
        )
        return df.select(explode_structs(count_structs))

    listings_df = with_normalized_company(
        read_table(spark, data_dir, "company_feed")
    ).select("company.*")
    records_df = read_table(spark, data_dir, "bar_feed").withColumn(
        "day", parse_day(col("date"))
    )
    attempts_df = read_table(spark, data_dir, "prediction_feed")
    type_checks = {"date": "date IS NOT NULL AND day IS NULL"} | {
        name: is_unrepresentable(name) for name in OHLCV_COLUMNS
    }
    return _union_reports(
        company_feed=count_violations(listings_df, ["symbol"], list(COMPANY_COLUMNS)),
        bar_feed=count_violations(
            records_df, ["symbol", "date"], ["symbol"], **type_checks
        ),
        prediction_feed=count_violations(
            attempts_df, ["date", "config", "value"], ["symbol"]
        ),
    )


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate keys within a load, identified by their first and last row IDs.

    Redelivered rows and keys containing a null are not conflicts. IDs are pre-aggregated in
    hash buckets so that a hot key does not send all its rows to one task.
    """

    def find_duplicate_keys(table: str, *key_columns) -> DataFrame:
        df = read_table(spark, data_dir, table)
        n_partitions = get_partition_count_by_rows(df, _KEYS_PER_TASK)
        keys_df = df.select(df[0].alias("id"), *key_columns).dropna()
        key_names = keys_df.columns[1:]
        salt = pmod(xxhash64("id"), n_partitions * _ID_SLICES_PER_TASK)
        salted_df = (
            keys_df.withColumn("id_slice", salt)
            .repartition(n_partitions, "id_slice")
            .distinct()
        )
        partial_aggs = exprs(
            "min(id) AS first_id", "max(id) AS last_id", "count(*) AS n_ids"
        )
        partial_df = (
            salted_df.groupBy("id_slice", *key_names)
            .agg(*partial_aggs)
            .repartition(n_partitions, *key_names)
        )
        final_aggs = exprs(
            "min(first_id) AS first_id",
            "max(last_id) AS last_id",
            "sum(n_ids) AS n_ids",
        )
        duplicates_df = (
            partial_df.groupBy(key_names).agg(*final_aggs).filter("n_ids > 1")
        )
        return duplicates_df.select("first_id", "last_id", "n_ids")

    return _union_reports(
        company_feed=find_duplicate_keys(
            "company_feed", "batch_id", strip("symbol").alias("symbol")
        ),
        bar_feed=find_duplicate_keys(
            "bar_feed", "fetch_id", "symbol", strip("date").alias("date")
        ),
        prediction_feed=find_duplicate_keys("prediction_feed", *PREDICTION_KEY),
    )


def check_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts for stored and incoming bar symbols that have no matching company."""
    counts_by_table = {
        table: read_table(spark, data_dir, table)
        .filter("symbol IS NOT NULL")
        .groupBy("symbol")
        .agg(expr("count(*) AS n_rows"))
        for table in ("daily_bars", "bar_feed", "api_responses")
    }
    orphans_df = _union_reports(**counts_by_table).join(
        read_table(spark, data_dir, "companies"), "symbol", "left_anti"
    )
    return orphans_df.select("table_name", "symbol", "n_rows")


def quarantine_bars(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Write valid incoming bar records to ``loadable_bars``; quarantine and return the rest.

    Valid records are cast to the bar schema. Invalid records keep their raw values and list
    every rule they violate.
    """
    store = MarketStore(spark, store_dir)
    validated_df = _read_validated_records(spark, data_dir)
    loadable_df = cast_to_bar_schema(
        validated_df.filter("is_valid"), "record_id", "fetch_id", "fetched_at"
    )

    def quarantine_invalid() -> DataFrame:
        invalid_df = checkpoint(validated_df.filter("NOT is_valid").distinct())
        quarantine_invalid_rows(store, "bar_feed", invalid_df)
        return invalid_df.select("record_id", "fetch_id", "reasons")

    def publish_valid() -> DataFrame:
        return store.publish("loadable_bars", loadable_df.distinct())

    quarantined_df, _ = run_concurrently(spark, quarantine_invalid, publish_valid)
    return quarantined_df


def validate_fetch_batches(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Validate each fetch as a transaction: any invalid record or duplicate key rejects it in full.

    Records are written to ``accepted_fetches`` or ``quarantine/fetches`` accordingly.
    """
    store = MarketStore(spark, store_dir)
    with cached(_read_validated_records(spark, data_dir).distinct()) as records_df:
        key_counts_df = records_df.groupBy(
            "fetch_id", "is_valid", "symbol", "day"
        ).count()
        fetch_counts_df = key_counts_df.groupBy("fetch_id").agg(
            *exprs(
                "sum(count) AS n_records",
                "sum(if(is_valid, 0, count)) AS n_invalid",
                "count_if(is_valid AND count > 1) AS n_repeated_keys",
            )
        )
        results_df = store.publish(
            "fetch_verdicts",
            fetch_counts_df.selectExpr(
                "*", "n_invalid + n_repeated_keys = 0 AS accepted"
            ),
        )
        flagged_df = lookup(records_df, results_df, ["fetch_id"], "record_id")
        accepted_df = cast_to_bar_schema(
            flagged_df.filter("accepted"), "record_id", "fetch_id", "fetched_at"
        )
        rejected_df = flagged_df.filter("NOT accepted").select(
            *read_table(spark, data_dir, "bar_feed").columns, "reasons"
        )
        run_concurrently(
            spark,
            lambda: store.publish("accepted_fetches", accepted_df),
            lambda: store.publish("quarantine/fetches", rejected_df),
        )
    return results_df


def find_bar_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid records that change a bar's previous version, with old and new close and volume.

    A bar's versions are ordered with the stored row first, then its feed records by fetch time.
    """
    feed_df = read_table(spark, data_dir, "bar_feed")
    order_columns = ("fetched_at", "record_id")
    records_df = cast_to_bar_schema(
        _read_validated_records(spark, data_dir).filter("is_valid"), *order_columns
    )
    stored_df = read_table(spark, data_dir, "daily_bars")
    versions_df = records_df.unionByName(stored_df, allowMissingColumns=True)
    is_skewed = has_hot_key(feed_df, ["symbol", parse_day(feed_df["date"])])
    add_previous = with_previous_in_blocks if is_skewed else with_previous
    changed_columns = matching_labels(
        {name: f"NOT {name} <=> previous.{name}" for name in OHLCV_COLUMNS}
    )
    return (
        add_previous(versions_df, BAR_KEY, order_columns, OHLCV_COLUMNS)
        .filter(f"previous != struct({', '.join(OHLCV_COLUMNS)})")
        .select(
            "record_id",
            *BAR_KEY,
            changed_columns.alias("changed_columns"),
            *exprs("previous.close AS old_close", "close AS new_close"),
            *exprs("previous.volume AS old_volume", "volume AS new_volume"),
        )
    )
