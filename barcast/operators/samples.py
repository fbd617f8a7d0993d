"""Build samples from returns by trimming outliers and splitting each series chronologically."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from barcast.functions.columns import format_each
from barcast.operators.returns import get_valid_bars, get_labelled_rows, with_targets
from barcast.operators.series import (
    SYMBOL_SERIES,
    SeriesSpec,
    get_latest_rows,
    with_position,
)
from barcast.schemas import RETURN_COLUMNS
from barcast.session import checkpoint
from barcast.settings import Sampling


def trim_bounds(sampling: Sampling, over_clause: str = "") -> list[str]:
    """Return SQL aggregates for ``<return>_bounds``, the exact, interpolated trim quantiles."""
    lower, upper = sampling.trim_quantiles
    bounds_template = (
        f"percentile({{0}}, array({lower}D, {upper}D)) {over_clause} AS {{0}}_bounds"
    )
    return format_each(bounds_template, sampling.trim_on)


def with_trim_check(
    df: DataFrame, sampling: Sampling, series: SeriesSpec = SYMBOL_SERIES
) -> DataFrame:
    """Add trim bounds and ``is_typical``, true if all ``trim_on`` returns are strictly inside them."""
    conditions = format_each(
        "{0} > {0}_bounds[0] AND {0} < {0}_bounds[1]", sampling.trim_on
    )
    bounds_df = df.selectExpr("*", *trim_bounds(sampling, series.whole))
    return bounds_df.selectExpr(
        "*", f"{' AND '.join(conditions) or 'true'} AS is_typical"
    )


def get_trimmed_rows(bars: DataFrame, sampling: Sampling) -> DataFrame:
    """Return labelled rows without outliers. Targets are computed first and may contain outliers."""
    labelled_df = get_labelled_rows(bars, sampling.horizon)
    return (
        with_trim_check(labelled_df, sampling)
        .filter("is_typical")
        .selectExpr(*labelled_df.columns)
    )


def split_boundaries(sampling: Sampling) -> dict[str, tuple[str, str]]:
    """Return SQL for each split's ``[start, end)`` positions in terms of ``series_rows``.

    The train and validation sizes are rounded down, and the test split gets the remainder.
    """
    train_size, validation_size, _ = (
        f"(series_rows * {fraction.numerator} DIV {fraction.denominator})"
        for fraction in sampling.shares
    )
    return {
        "train": ("0", train_size),
        "validation": (train_size, f"({train_size} + {validation_size})"),
        "test": (f"({train_size} + {validation_size})", "series_rows"),
    }


def with_split(
    df: DataFrame, sampling: Sampling, series: SeriesSpec = SYMBOL_SERIES
) -> DataFrame:
    """Add ``split``, ``row_no`` (zero-based within the split) and ``split_rows`` (the split size)."""
    boundaries = split_boundaries(sampling)

    def build_case_sql(template: str) -> str:
        branches = (
            f"WHEN position < {end} THEN {template.format(split=split, start=start, end=end)}"
            for split, (start, end) in boundaries.items()
        )
        return f"CASE {' '.join(branches)} END"

    return with_position(df, series).selectExpr(
        *df.columns,
        build_case_sql("'{split}'") + " AS split",
        build_case_sql("int(position - {start})") + " AS row_no",
        build_case_sql("int({end} - {start})") + " AS split_rows",
    )


def struct_on_first_train_row(*columns: str) -> Column:
    """Return series-level ``columns`` as a struct on the first training row, and null elsewhere."""
    return expr(
        f"if(split = 'train' AND row_no = 0, struct({', '.join(columns)}), NULL)"
    )


def build_samples(bars: DataFrame, sampling: Sampling) -> DataFrame:
    """Label, trim and split bars into the sample rows used to build windows."""
    return with_split(get_trimmed_rows(bars, sampling), sampling)


def get_latest_samples(bars: DataFrame, lookback: int) -> DataFrame:
    """Return each symbol's last window of valid bars as split ``latest``, untrimmed and unlabelled."""
    latest_df = get_latest_rows(get_valid_bars(bars), lookback).filter(
        f"series_rows >= {lookback}"
    )
    empty_targets_sql = "cast(array() AS array<double>) AS targets"
    return latest_df.selectExpr(
        "*", "'latest' AS split", f"{lookback} AS split_rows", empty_targets_sql
    )


def build_samples_with_latest(bars: DataFrame, sampling: Sampling) -> DataFrame:
    """Compute ``build_samples`` and ``get_latest_samples`` in one pass; shared bars appear twice."""
    sample_flag_sql = "if(last_target_date IS NOT NULL, false, NULL)"
    latest_flag_sql = f"if(series_rows - position <= {sampling.lookback}, true, NULL)"
    targets_df = with_targets(get_valid_bars(bars), sampling.horizon)
    is_latest_sql = f"explode(array_compact(array({sample_flag_sql}, {latest_flag_sql}))) AS is_latest"
    exploded_df = with_position(targets_df).selectExpr(
        *targets_df.columns, is_latest_sql
    )
    series = SeriesSpec(("symbol", "is_latest"))
    trimmed_df = with_trim_check(exploded_df, sampling, series).filter(
        "is_typical OR is_latest"
    )
    split_df = with_split(trimmed_df.select(exploded_df.columns), sampling, series)
    return split_df.withColumn("split", expr("if(is_latest, 'latest', split)")).drop(
        "is_latest"
    )


def build_checkpointed_samples(bars: DataFrame, sampling: Sampling) -> DataFrame:
    """Checkpoint the ``build_samples`` columns that models need, for jobs that reuse them."""
    columns = (
        "symbol",
        "date",
        "close",
        "split",
        "row_no",
        "split_rows",
        *RETURN_COLUMNS,
        "targets",
    )
    return checkpoint(build_samples(bars, sampling).selectExpr(*columns))


def get_training_rows(bars: DataFrame, sampling: Sampling) -> DataFrame:
    """Return the train split, the only data that exploratory analysis may use."""
    return build_samples(bars, sampling).filter("split = 'train'")
