"""Jobs that parse raw payloads and plan the next fetches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, inline, posexplode

from barcast.functions.columns import exprs
from barcast.operators.fetching import (
    find_missing_date_ranges,
    plan_loads,
    summarize_retries,
)
from barcast.operators.series import SYMBOL_SERIES
from barcast.operators.validation import with_normalized_company
from barcast.schemas import BAR_COLUMNS, COMPANY_COLUMNS, DAY_COUNT_COLUMNS
from barcast.session import repartition_small_scan
from barcast.sources.csv_bars import read_csv_lines
from barcast.sources.pages import extract_page_members
from barcast.sources.requests import parse_requests
from barcast.sources.responses import classify_responses, parse_series_bars
from barcast.sources.tables import Symbols, read_bars, read_table
from barcast.store.loads import accept_csv_lines
from barcast.store.market import MarketStore


def _classified_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return classify_responses(
        repartition_small_scan(read_table(spark, data_dir, "api_responses"))
    )


def html_table_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract unvalidated symbol, name and sector rows from each page's member table."""
    pages = repartition_small_scan(read_table(spark, data_dir, "company_pages"))
    members = pages.select(
        "page_id", posexplode(extract_page_members("html")).alias("index", "member")
    )
    return members.selectExpr("page_id", "index + 1 AS row_no", "member.*").distinct()


def clean_company_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim and collapse whitespace in each listing, flagging modified rows as ``changed``."""
    listings = read_table(spark, data_dir, "company_feed").select(
        "listing_id", *COMPANY_COLUMNS
    )
    return with_normalized_company(listings.distinct()).selectExpr(
        "listing_id",
        "company.*",
        "NOT company <=> struct(symbol, name, gics) AS changed",
    )


def response_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each response as successful, rate-limited, symbol not found, or malformed."""
    responses = _classified_responses(spark, data_dir)
    n_entries = "array_size(array_distinct(map_keys(series))) AS n_entries"
    return responses.selectExpr("response_id", "symbol", "status", n_entries).distinct()


def json_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse typed, unadjusted bars from all successful responses without validating them.

    Duplicate responses are removed after parsing, when the data is much smaller.
    """
    responses = _classified_responses(spark, data_dir)
    return (
        responses.select(
            "response_id", "symbol", inline(parse_series_bars(responses["series"]))
        )
        .select("response_id", "date_text", *BAR_COLUMNS)
        .distinct()
    )


def fetch_retry_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each symbol's fetch history, flagging those whose last fetch was rate-limited."""
    return summarize_retries(_classified_responses(spark, data_dir))


def load_plan(
    spark: SparkSession, data_dir: str, *, symbols: Symbols = None
) -> DataFrame:
    """Determine whether each company needs a full or an incremental load."""
    return plan_loads(
        read_table(spark, data_dir, "companies", symbols),
        read_table(spark, data_dir, "daily_bars", symbols),
    )


def plan_gap_backfill(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Find each company's missing trading-day ranges and write them to ``gaps``.

    Also write one row per company to ``backfill_plan``: ``full`` if it has no bars or has a gap
    outside the range of the nightly compact fetch, otherwise ``compact``.
    """
    store = MarketStore(spark, store_dir)
    companies, bars = (
        read_table(spark, data_dir, name) for name in ("companies", "daily_bars")
    )
    gaps = store.publish("gaps", find_missing_date_ranges(companies, bars))
    required_loads = plan_loads(companies, bars).unionByName(
        gaps, allowMissingColumns=True
    )
    max_output_size = expr(
        "if(bool_or(output_size = 'full'), 'full', 'compact') AS output_size"
    )
    store.publish(
        "backfill_plan", required_loads.groupBy("symbol").agg(max_output_size)
    )
    return gaps


def scan_csv_bars(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    csv_dir: str | None = None,
    symbols: Symbols = None,
) -> DataFrame:
    """Return one bar per well-formed line of the CSV exports, quarantining malformed lines.

    Duplicate and restated bars are retained, as are negative values. ``symbols`` filters the
    result. If ``csv_dir`` is set, its files are read instead of the ``csv_lines`` table.
    """
    lines = (
        read_csv_lines(spark, csv_dir)
        if csv_dir
        else read_table(spark, data_dir, "csv_lines")
    )
    return accept_csv_lines(MarketStore(spark, store_dir), lines, symbols).select(
        *BAR_COLUMNS
    )


def scan_requested_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bars for every requested symbol, numbered in date order."""
    requests = read_table(spark, data_dir, "forecast_requests")
    symbols = requests.filter("symbol != ''").select("symbol").distinct()
    bars = read_bars(spark, data_dir).join(symbols, "symbol", "left_semi")
    return bars.select("*", *exprs(f"row_number() {SYMBOL_SERIES.by_date} AS bar_no"))


def request_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's day counts, with defaults applied, and its validation status."""
    requests = parse_requests(read_table(spark, data_dir, "forecast_requests"))
    return requests.select("request_id", "symbol", *DAY_COUNT_COLUMNS, "status")
