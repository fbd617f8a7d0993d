"""Loaders that write input data to the store, shared by the batch and streaming jobs.

Every load is idempotent: rerunning it on the same rows produces the same tables, whether or not
the earlier run finished. This makes restarts, replayed batches and duplicate deliveries safe.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from barcast.operators.validation import (
    cast_to_bar_schema,
    get_existing_keys,
    validate_prediction_attempts,
    validate_bar_records,
    validate_listings,
    validate_pages,
    validate_responses,
)
from barcast.schemas import BAR_KEY, PREDICTION_KEY
from barcast.session import (
    cached,
    checkpoint,
    repartition_small_scan,
    run_concurrently,
    get_partition_count,
)
from barcast.sources.csv_bars import parse_lines, validate_lines
from barcast.store.market import MarketStore
from barcast.store.tables import Table


def append_new_rows(table: Table, df: DataFrame) -> None:
    """Append the distinct rows whose id (the table's first column) is not in the table yet."""
    if df.isEmpty():
        return
    existing = table.read()
    id_column = existing.columns[0]
    table.append(
        df.select(existing.columns).distinct().join(existing, id_column, "left_anti")
    )


def quarantine_invalid_rows(
    store: MarketStore, source: str, validated: DataFrame
) -> None:
    """Append the rows that failed validation to the quarantine table for ``source``."""
    append_new_rows(store.quarantine(source), validated.filter("NOT is_valid"))


def load_listings(store: MarketStore, listings: DataFrame) -> int | None:
    """Upsert valid company listings. Returns the table's new version, or None if none was valid."""
    validated = validate_listings(listings)
    companies = validated.filter("is_valid").selectExpr(
        "company.*", "fetched_at", "listing_id AS source_id"
    )
    return run_concurrently(
        store.spark,
        lambda: store.companies.upsert(companies),
        lambda: quarantine_invalid_rows(store, "company_feed", validated),
    )[0]


def load_pages(store: MarketStore, pages: DataFrame) -> int | None:
    """Upsert the companies from fully valid pages and quarantine the other pages."""
    with cached(validate_pages(repartition_small_scan(pages))) as validated:
        companies = validated.filter("is_valid").selectExpr(
            "inline(members)", "fetched_at", "page_id AS source_id"
        )
        return run_concurrently(
            store.spark,
            lambda: store.companies.upsert(companies),
            lambda: quarantine_invalid_rows(store, "company_pages", validated),
        )[0]


def load_bar_records(store: MarketStore, records: DataFrame) -> int | None:
    """Upsert valid bar records. Returns the table's new version, or None if none was valid."""
    with cached(validate_bar_records(records, store.companies.read())) as validated:
        bars = cast_to_bar_schema(
            validated.filter("is_valid"), "fetched_at", "record_id AS source_id"
        )
        return run_concurrently(
            store.spark,
            lambda: store.bars.upsert(bars),
            lambda: quarantine_invalid_rows(store, "bar_feed", validated),
        )[0]


def load_responses(store: MarketStore, responses: DataFrame) -> int | None:
    """Upsert the bars from fully valid responses and queue rate-limited responses for retry."""
    parsed = validate_responses(
        repartition_small_scan(responses), store.companies.read()
    )
    with cached(
        parsed.withColumn("body", expr("if(is_valid, NULL, body)"))
    ) as validated:
        exploded = validated.filter("is_valid").selectExpr("*", "inline(bars)")
        bars = exploded.selectExpr(
            *BAR_KEY, "stored.*", "fetched_at", "response_id AS source_id"
        )
        return run_concurrently(
            store.spark,
            lambda: store.bars.upsert(bars),
            lambda: append_new_rows(
                store.retry_queue, validated.filter("status = 'retry'")
            ),
            lambda: quarantine_invalid_rows(
                store, "api_responses", validated.filter("status != 'retry'")
            ),
        )[0]


def accept_csv_lines(
    store: MarketStore, lines: DataFrame, symbols: Sequence[str] | None = None
) -> DataFrame:
    """Parse well-formed CSV lines into bars and overwrite the quarantine with malformed lines."""
    validated = validate_lines(lines)
    malformed = validated.filter("fault != 'header'").selectExpr(
        "*", "array(fault) AS reasons"
    )
    store.quarantine("csv_lines").reset(malformed)
    return parse_lines(validated.filter("fault IS NULL"), symbols)


def _assign_prediction_ids(df: DataFrame, last_written: DataFrame) -> DataFrame:
    """Assign ids above the maximum id in ``last_written``.

    Ids are interleaved across hash buckets so that the buckets can be numbered in parallel.
    """
    num_buckets = get_partition_count(df.sparkSession)
    key = ", ".join(PREDICTION_KEY)
    row_index = f"bigint(row_number() OVER (PARTITION BY lane ORDER BY {key}) - 1)"
    first_id = (last_written.agg(F.max("prediction_id")).first()[0] or 0) + 1
    bucketed = df.selectExpr("*", f"pmod(xxhash64({key}), {num_buckets}) AS lane")
    return bucketed.selectExpr(
        "*", f"{first_id} + {row_index} * {num_buckets} + lane AS prediction_id"
    )


def store_predictions(store: MarketStore, incoming: DataFrame) -> DataFrame:
    """Append the predictions whose key is not stored yet. Keys in ``incoming`` must be unique.

    Returns ``incoming`` with ``existing_id``: the id of the first stored row for the key, or null.
    """
    incoming = checkpoint(incoming)
    existing = store.predictions.read(only=incoming.select("date").distinct())
    joined = checkpoint(
        incoming.join(get_existing_keys(existing), list(PREDICTION_KEY), "left")
    )
    new_predictions = joined.filter("existing_id IS NULL")
    if not new_predictions.isEmpty():
        with_ids = _assign_prediction_ids(
            new_predictions, store.predictions.last_written()
        )
        store.predictions.append(with_ids.select(existing.columns))
    return joined


def load_attempts(store: MarketStore, attempts: DataFrame) -> DataFrame:
    """Pass the first valid attempt per key to ``store_predictions`` and return its result."""
    validated = validate_prediction_attempts(attempts)
    return run_concurrently(
        store.spark,
        lambda: store_predictions(
            store, get_first_attempts(validated.filter("is_valid"))
        ),
        lambda: quarantine_invalid_rows(store, "prediction_feed", validated),
    )[0]


def get_first_attempts(valid_attempts: DataFrame) -> DataFrame:
    """Return the ``attempt_id`` and ``value`` of the earliest attempt for each key."""
    first_attempt_expr = expr("min(struct(attempt_id, value)) AS first")
    first_attempts = valid_attempts.groupBy(*PREDICTION_KEY).agg(first_attempt_expr)
    return first_attempts.select("first.attempt_id", *PREDICTION_KEY, "first.value")
