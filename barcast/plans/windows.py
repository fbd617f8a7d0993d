"""Jobs that build, batch and scale training windows."""

from pyspark.sql import DataFrame, SparkSession

from barcast.functions.columns import exprs, unpivot_columns
from barcast.operators.samples import struct_on_first_train_row, build_samples
from barcast.operators.scaling import (
    SCALER_COLUMNS,
    fit_scalers,
    with_standard_scores,
    with_window_statistics,
)
from barcast.operators.series import SYMBOL_SERIES
from barcast.operators.serving import answerable_questions, question_windows
from barcast.operators.windows import (
    expand_windows,
    build_segments,
    get_window_end_rows,
    with_shuffled_batches,
)
from barcast.schemas import RETURN_COLUMNS, Z_SCORE_COLUMNS
from barcast.session import checkpoint, get_partition_count_by_rows
from barcast.settings import ANCHORS, BATCH_SIZE, SEED, Sampling
from barcast.sources.requests import parse_requests
from barcast.sources.tables import Symbols, read_bars, read_table
from barcast.store.market import MarketStore

# Limit the row group size: packed rows are wide, and a reader may load a whole group at once.
_PACKED_WRITE_OPTIONS = {
    "parquet.block.size": str(16 * 2**20),
    "parquet.enable.dictionary": "false",
}
# Overlapping windows repeat bytes that Zstandard compresses; dictionary encoding would hide them.
_EXPANDED_WRITE_OPTIONS = {"compression": "zstd", "parquet.enable.dictionary": "false"}
# This many bars expand to at most 64 MB of windows. Their returns also fit in the dictionary of
# one Parquet file, which then stores dictionary indices instead of repeated values.
_BARS_PER_TASK = 16_000


def build_training_windows(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    sampling: Sampling = Sampling(anchor="start"),
    spelled_out: bool = False,
    symbols: Symbols = None,
) -> DataFrame:
    """Write ``training_windows``, partitioned by split, and return one row per written window.

    A window is a sequence of consecutive trimmed rows in one split, each with its five returns. By
    default it is paired with the targets of its first row; see ``Sampling.anchor``.

    Overlapping windows are stored as packed segments, which ``expand_windows`` unpacks.
    ``spelled_out`` stores each window in full instead, writing ``lookback`` times as many values.
    """
    store = MarketStore(spark, store_dir)
    bars = read_bars(spark, data_dir, symbols)
    segments = build_segments(build_samples(bars, sampling), sampling)
    if spelled_out:
        windows = expand_windows(segments)
        return store.publish(
            "training_windows", windows, ["split"], options=_EXPANDED_WRITE_OPTIONS
        )
    stored_segments = store.publish(
        "training_windows", segments, ["split"], options=_PACKED_WRITE_OPTIONS
    )
    n_partitions = get_partition_count_by_rows(bars, _BARS_PER_TASK)
    return expand_windows(
        stored_segments.repartition(n_partitions, "symbol", "split", "first_window")
    )


def forecast_windows(
    spark: SparkSession,
    data_dir: str,
    *,
    sampling: Sampling = Sampling(),
    symbols: Symbols = None,
) -> DataFrame:
    """Build flattened windows with future targets that do not overlap the next split.

    The last ``horizon`` rows of each split are dropped, as their targets fall in a later period.
    """
    bars = read_bars(spark, data_dir, symbols)
    partitioned_bars = bars.repartition(
        get_partition_count_by_rows(bars, _BARS_PER_TASK), "symbol"
    )
    samples = build_samples(partitioned_bars, sampling)
    truncated = samples.withColumn(
        "split_rows", samples["split_rows"] - sampling.horizon
    )
    segments = build_segments(truncated.filter("row_no < split_rows"), sampling)
    return expand_windows(segments, flat=True).drop("window_no")


def build_deployment_windows(
    spark: SparkSession, data_dir: str, *, sampling: Sampling = Sampling(anchor="start")
) -> DataFrame:
    """Build full-history training windows for every requested symbol, lookback and horizon.

    Only the trim and anchor settings of ``sampling`` apply; the day counts come from each request.
    """
    requests = parse_requests(read_table(spark, data_dir, "forecast_requests"))
    return question_windows(
        answerable_questions(requests, read_bars(spark, data_dir)), sampling
    )


def assign_shuffled_window_batches(
    spark: SparkSession,
    data_dir: str,
    *,
    sampling: Sampling = Sampling(),
    batch_size: int = BATCH_SIZE,
    seed: int = SEED,
    symbols: Symbols = None,
) -> DataFrame:
    """Assign each window a batch and slot after a seeded shuffle within its symbol and split."""
    windows = get_window_end_rows(
        build_samples(read_bars(spark, data_dir, symbols), sampling), sampling
    )
    window_metadata = windows.select(
        "symbol", "split", "window_no", "start_date", "n_windows"
    )
    return with_shuffled_batches(window_metadata, batch_size, seed)


def compute_window_feature_stats(
    spark: SparkSession,
    data_dir: str,
    *,
    sampling: Sampling = Sampling(),
    symbols: Symbols = None,
) -> DataFrame:
    """Compute the mean and variance of each return feature over each symbol's training windows."""
    scalers = fit_scalers(
        build_samples(read_bars(spark, data_dir, symbols), sampling), sampling.lookback
    )
    feature_stats = unpivot_columns(
        "feature",
        RETURN_COLUMNS,
        n_windows="n_train",
        mean="{0}_mean",
        variance="{0}_variance",
    )
    return scalers.select("symbol", feature_stats)


def standardize_features(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    sampling: Sampling = Sampling(),
    symbols: Symbols = None,
) -> DataFrame:
    """Convert the returns in all splits to z-scores using each symbol's training statistics.

    The statistics are written to ``scalers``, so that later inputs can be scaled the same way.
    Symbols without a training window have no statistics and are excluded.
    """
    samples = build_samples(read_bars(spark, data_dir, symbols), sampling)
    samples_with_stats = with_window_statistics(samples, sampling.lookback).filter(
        "n_train > 0"
    )
    scaler = struct_on_first_train_row("n_train", *SCALER_COLUMNS).alias("scaler")
    scaled = checkpoint(
        with_standard_scores(samples_with_stats).select(
            "symbol", "date", "split", *Z_SCORE_COLUMNS, scaler
        )
    )
    scalers = scaled.filter("scaler IS NOT NULL").select("symbol", "scaler.*")
    MarketStore(spark, store_dir).publish("scalers", scalers)
    return scaled.drop("scaler")


def audit_target_leakage(
    spark: SparkSession,
    data_dir: str,
    *,
    sampling: Sampling = Sampling(),
    symbols: Symbols = None,
) -> DataFrame:
    """Count the windows with target leakage under each anchor.

    ``n_inside`` counts windows that contain one of their own targets; ``n_beyond`` counts those
    with a target dated after their split. Targets are consecutive bars with valid returns, so a
    window contains one if and only if the row after the anchor is in the window and is no later
    than the last target.
    """
    start_offset = sampling.lookback - 1
    samples_with_dates = build_samples(
        read_bars(spark, data_dir, symbols), sampling
    ).selectExpr(
        "*",
        f"lag(last_target_date, {start_offset}) {SYMBOL_SERIES.by_date} AS start_reach",
        f"lag(date, {start_offset - 1}) {SYMBOL_SERIES.by_date} AS start_next",
        "last_target_date AS end_reach",
        f"lead(date) {SYMBOL_SERIES.by_date} AS end_next",
    )
    windows = get_window_end_rows(samples_with_dates, sampling).selectExpr(
        "*", "max(date) OVER (PARTITION BY symbol, split) AS split_end"
    )
    leakage_flags = unpivot_columns(
        "anchor",
        ANCHORS,
        is_inside="{0}_next <= least({0}_reach, end_date)",
        is_beyond="{0}_reach > split_end",
    )
    counts = exprs(
        "count(*) AS n_windows",
        "count_if(is_inside) AS n_inside",
        "count_if(is_beyond) AS n_beyond",
    )
    flagged_windows = windows.select("symbol", "split", leakage_flags)
    return flagged_windows.groupBy("symbol", "split", "anchor").agg(*counts)
