"""DuckDB reference queries for the final results of the ``ingest`` streams on a new store."""

from barcast.plans.shared_sql import (
    ATTEMPT_CTES,
    PREDICTION_KEY_SQL,
    BAR_MERGE_CTES,
    RECORD_CTES,
)

FINAL_BARS_SQL = f"""WITH {RECORD_CTES}, {BAR_MERGE_CTES}
SELECT * EXCLUDE (source_id), source_id AS record_id FROM merged
"""

STORED_ATTEMPTS_SQL = f"""WITH {ATTEMPT_CTES}
SELECT attempt_id, {PREDICTION_KEY_SQL}, value FROM attempts WHERE attempt_id IN (SELECT winner_id FROM inserted)
"""
