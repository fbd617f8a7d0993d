"""Sector-level and market-wide statistics."""

from pyspark.sql import DataFrame, SparkSession

from barcast.functions.columns import exprs
from barcast.operators.pooling import (
    estimate_box_stats,
    estimate_densities,
    estimate_trim_bounds,
    scatter_counts,
)
from barcast.operators.returns import get_valid_bars, get_labelled_rows
from barcast.operators.samples import get_training_rows, get_trimmed_rows
from barcast.operators.sectors import with_sector
from barcast.settings import Sampling
from barcast.sources.tables import read_bars, read_table

# Sketches retain the 2^14 smallest hashes: exact up to that count, then about 0.8% standard error.
_SKETCH_BITS = 14


def market_trim_limits_approx(
    spark: SparkSession,
    data_dir: str,
    *,
    sampling: Sampling = Sampling(),
    k: int = 65_535,
) -> DataFrame:
    """Estimate market-wide trim bounds for each return, with a rank error of about ``3 / k``.

    They serve as a benchmark for per-symbol bounds and a fallback for symbols with too few rows.
    """
    labelled_df = get_labelled_rows(read_bars(spark, data_dir), sampling.horizon)
    return estimate_trim_bounds(labelled_df, *sampling.trim_quantiles, k)


def sector_box_stats_approx(
    spark: SparkSession, data_dir: str, *, k: int = 16_384
) -> DataFrame:
    """Estimate box plot statistics of untrimmed returns by sector (rank error about ``3 / k``)."""
    companies_df = read_table(spark, data_dir, "companies")
    bars_df = with_sector(get_valid_bars(read_bars(spark, data_dir)), companies_df)
    return estimate_box_stats(bars_df, "sector", k)


def estimate_market_return_kde(
    spark: SparkSession, data_dir: str, *, sampling: Sampling = Sampling()
) -> DataFrame:
    """Estimate the market-wide density of each trimmed return used to train the pooled models."""
    return estimate_densities(get_trimmed_rows(read_bars(spark, data_dir), sampling))


def compute_return_pair_density(
    spark: SparkSession, data_dir: str, *, sampling: Sampling = Sampling()
) -> DataFrame:
    """Compute market-wide 20x20 histograms of open and volume returns against close returns.

    Replaces a scatter plot of all training rows, which would have too many points to render.
    """
    return scatter_counts(get_training_rows(read_bars(spark, data_dir), sampling))


def estimate_feed_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and estimate distinct symbols, bars and cumulative bars per fetch date.

    The row count minus the new bars is the number of refetched rows. Theta sketches depend only
    on the set of values, so duplicates and row order do not affect the estimates. The cumulative
    union runs over one sketch per calendar day.
    """
    hashed_keys_df = read_table(spark, data_dir, "bar_feed").selectExpr(
        "date(fetched_at) AS fetch_date",
        "if(symbol IS NULL, NULL, xxhash64(symbol)) AS symbol_hash",
        "if(symbol IS NULL OR date IS NULL, NULL, xxhash64(symbol, date)) AS bar_hash",
    )
    daily_sketches_df = hashed_keys_df.groupBy("fetch_date").agg(
        *exprs(
            "count(*) AS n_rows",
            f"theta_sketch_agg(symbol_hash, {_SKETCH_BITS}) AS symbols",
            f"theta_sketch_agg(bar_hash, {_SKETCH_BITS}) AS bars",
        )
    )
    cumulative_sketch = (
        f"theta_union_agg(bars, {_SKETCH_BITS}) OVER (ORDER BY fetch_date)"
    )
    return daily_sketches_df.selectExpr(
        "fetch_date",
        "n_rows",
        "theta_sketch_estimate(symbols) AS n_symbols",
        "theta_sketch_estimate(bars) AS n_keys",
        f"theta_sketch_estimate({cumulative_sketch}) AS n_keys_to_date",
    )
