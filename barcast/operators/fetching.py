"""Plan loads, backfills and retries against the price service."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from barcast.functions.columns import exprs
from barcast.operators.series import SYMBOL_SERIES
from barcast.operators.skew import lookup
from barcast.session import checkpoint

# Number of trading days returned by a compact fetch.
COMPACT_DAYS = 100


def plan_loads(companies: DataFrame, bars: DataFrame) -> DataFrame:
    """Return each company's bar stats and load type: ``full`` if it has no bars, else ``compact``."""
    bar_stats = bars.groupBy("symbol").agg(
        *exprs("count(*) AS n_bars", "max(date) AS last_date")
    )
    return companies.join(bar_stats, "symbol", "left").selectExpr(
        "symbol",
        "if(n_bars IS NULL, 'full', 'compact') AS output_size",
        "coalesce(n_bars, 0) AS n_bars",
        "last_date",
    )


def find_missing_date_ranges(companies: DataFrame, bars: DataFrame) -> DataFrame:
    """Find trading-day gaps after each company's first bar, and the fetch size to backfill them.

    A trading day is a weekday on which any symbol has a bar. Gaps are detected as jumps in the day
    number between consecutive bars, so missing days are never enumerated. The calendar table has
    only one row per date, so it is small enough to number in a single task and to broadcast.
    """
    calendar = checkpoint(
        bars.select("date")
        .distinct()
        .selectExpr("date", "weekday(date) < 5 AS is_trading")
        .selectExpr("*", "count_if(is_trading) OVER (ORDER BY date) AS day_no")
    )
    trading_days = calendar.filter("is_trading").select("day_no", "date")
    latest_day_no = trading_days.count()
    gaps = (
        bars.join(companies, "symbol", "left_semi")
        .join(broadcast(calendar), "date")
        .selectExpr("*", f"lag(date) {SYMBOL_SERIES.by_date} IS NULL AS is_first")
        .filter("is_trading OR is_first")
        .selectExpr(
            "symbol",
            "day_no + 1 AS first_no",
            f"lead(day_no, 1, {latest_day_no + 1}L) {SYMBOL_SERIES.by_date} - 1 AS last_no",
        )
        .filter("first_no <= last_no")
    )
    for boundary in ("first", "last"):
        gaps = gaps.join(
            broadcast(trading_days.toDF(f"{boundary}_no", f"{boundary}_date")),
            f"{boundary}_no",
        )
    return gaps.selectExpr(
        *("symbol", "first_date", "last_date", "int(last_no - first_no + 1) AS n_days"),
        f"last_no = {latest_day_no} AS is_open",
        f"if(first_no > {latest_day_no - COMPACT_DAYS}, 'compact', 'full') AS output_size",
    )


def summarize_retries(responses: DataFrame) -> DataFrame:
    """Summarize each symbol's classified responses in fetch order.

    ``open_retries`` counts the trailing rate-limited responses. They are found by comparison with
    the last non-retry response, which avoids sorting a heavily polled symbol's history in one task.
    """
    sort_key_sql = "struct(fetched_at, response_id) AS place"
    attempts = checkpoint(
        responses.selectExpr("symbol", sort_key_sql, "status", "output_size").distinct()
    )
    non_retries_by_symbol = attempts.filter("status != 'retry'").groupBy("symbol")
    latest_non_retries = non_retries_by_symbol.agg(*exprs("max(place) AS last_answer"))
    open_retries_sql = "count_if(last_answer IS NULL OR place > last_answer)"
    return (
        lookup(attempts, latest_non_retries, ["symbol"], "place")
        .groupBy("symbol")
        .agg(
            *exprs(
                "count(*) AS n_attempts",
                "count_if(status = 'retry') AS n_retries",
                "max_by(status, place) AS last_status",
                "max_by(output_size, place) AS output_size",
                f"{open_retries_sql} AS open_retries",
                f"{open_retries_sql} > 0 AS needs_retry",
                "max(if(status = 'ok', place, NULL)).response_id AS last_ok_id",
            )
        )
    )
