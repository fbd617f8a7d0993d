"""Streaming ingestion into the store's tables.

The streams use the same loaders as the batch jobs. Deduplication by key relies on the tables
themselves, so there is no watermark or state store, and late data is never dropped.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from barcast.operators.validation import get_existing_keys, validate_prediction_attempts
from barcast.schemas import BAR_COLUMNS, COMPANY_COLUMNS, PREDICTION_KEY, SCHEMAS
from barcast.store.loads import (
    get_first_attempts,
    load_bar_records,
    load_pages,
    load_responses,
    quarantine_invalid_rows,
    store_predictions,
)
from barcast.store.market import MarketStore
from barcast.store.tables import BY_MONTH
from barcast.streaming.runner import TriggerConfig, run_stream


def stream_response_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig()
) -> DataFrame:
    """Upsert bars from price API responses as they arrive, and return the final bar table."""
    store = MarketStore(spark, store_dir, data_dir)
    run_stream(
        store,
        "responses",
        data_dir,
        "api_responses",
        partial(load_responses, store),
        pace,
    )
    return store.bars.read().selectExpr(*BAR_COLUMNS, "source_id AS response_id")


def stream_bar_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig()
) -> DataFrame:
    """Upsert bar records as they arrive, and return the final bar table."""
    store = MarketStore(spark, store_dir, data_dir)
    run_stream(
        store, "bars", data_dir, "bar_feed", partial(load_bar_records, store), pace
    )
    return store.bars.read().selectExpr(*BAR_COLUMNS, "source_id AS record_id")


def stream_company_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig()
) -> DataFrame:
    """Upsert companies from pages as they arrive, and return the final company table."""
    store = MarketStore(spark, store_dir, data_dir)
    run_stream(
        store, "companies", data_dir, "company_pages", partial(load_pages, store), pace
    )
    return store.companies.read().selectExpr(*COMPANY_COLUMNS, "source_id AS page_id")


def stream_prediction_store(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig()
) -> DataFrame:
    """Store the first valid attempt per prediction key, and return all attempts the stream stored.

    Micro-batches only stage candidates. Deduplication runs over all files received so far, so the
    result does not depend on file timestamps or batch boundaries. Stored predictions are final.
    Accepted attempts are written to ``stored_attempts`` first, because a restart could not
    otherwise distinguish them from pre-existing predictions.
    """
    store = MarketStore(spark, store_dir, data_dir)
    key = list(PREDICTION_KEY)
    schema = SCHEMAS["predictions"].replace("prediction_id", "attempt_id")
    candidates = store.table("candidate_attempts", schema)
    accepted = store.table("stored_attempts", schema, layout=BY_MONTH)

    def stage_candidates(attempts: DataFrame) -> None:
        validated = validate_prediction_attempts(attempts)
        quarantine_invalid_rows(store, "prediction_feed", validated)
        candidates.append(get_first_attempts(validated.filter("is_valid")))

    def commit_candidates() -> None:
        pending = candidates.read()
        if pending.isEmpty():
            return
        dates = pending.select("date").distinct()
        existing = store.predictions.read(only=dates).union(accepted.read(only=dates))
        accepted.append(
            get_first_attempts(pending).join(
                get_existing_keys(existing), key, "left_anti"
            )
        )
        store_predictions(store, accepted.read(only=dates))
        candidates.replace(pending.limit(0))

    run_stream(
        store,
        "predictions",
        data_dir,
        "prediction_feed",
        stage_candidates,
        pace,
        commit_candidates,
    )
    return accepted.read()
