"""Sliding windows over sample rows.

Spelling windows out multiplies the data by the lookback. So most jobs let a window's last row
stand for it (``window_ends``), models receive runs of overlapping windows packed once
(``segments``), and only jobs that publish windows expand them, after their last shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, flatten

from barcast.functions.columns import exprs
from barcast.operators.series import SYMBOL_SERIES
from barcast.schemas import RETURN_COLUMNS
from barcast.settings import Sampling, require_positive

WINDOWS_PER_SEGMENT = 2048


def get_window_end_rows(samples: DataFrame, sampling: Sampling) -> DataFrame:
    """One row per window: its last row, with what is known about the window added.

    ``window_no``, ``n_windows`` (of its split), ``start_date`` and ``end_date`` place the window.
    ``start_targets`` and ``end_targets`` are its targets under either anchor, and ``targets``
    those under the chosen one. Whatever a job does not use is pruned from its plan.
    """
    span = sampling.lookback - 1
    windows = samples.withColumnRenamed("targets", "end_targets").selectExpr(
        "*",
        f"row_no - {span} AS window_no",
        f"split_rows - {span} AS n_windows",
        f"lag(date, {span}) {SYMBOL_SERIES.by_date} AS start_date",
        "date AS end_date",
        f"lag(end_targets, {span}) {SYMBOL_SERIES.by_date} AS start_targets",
    )
    return windows.filter("window_no >= 0").selectExpr(
        "*", f"{sampling.anchor}_targets AS targets"
    )


def build_segments(
    samples: DataFrame, sampling: Sampling, features: Sequence[str] = RETURN_COLUMNS
) -> DataFrame:
    """Pack each split into rows that hold a bounded run of consecutive windows.

    A segment has ``dates`` and ``inputs`` (one entry per sample row), ``targets`` (one per
    window), ``n_windows``, and ``first_window``, the number of its first window in the split.
    Neighbouring segments share the rows that windows of both need.
    """
    span = sampling.lookback - 1
    first = f"greatest(row_no - {span}, 0) DIV {WINDOWS_PER_SEGMENT}"
    last = f"least(row_no, split_rows - {sampling.lookback}) DIV {WINDOWS_PER_SEGMENT}"
    members = samples.filter(f"split_rows > {span}").selectExpr(
        "symbol",
        "split",
        f"struct(date, array({', '.join(features)}) AS inputs, targets) AS row",
        f"explode(sequence({first}, {last})) AS segment",
    )
    packed = members.groupBy("symbol", "split", "segment").agg(
        expr("sort_array(collect_list(row)) AS rows")
    )
    first_target = sampling.lookback if sampling.anchor == "end" else 1
    return packed.selectExpr(
        "symbol",
        "split",
        f"int(segment * {WINDOWS_PER_SEGMENT}) AS first_window",
        f"size(rows) - {span} AS n_windows",
        "rows.date AS dates",
        "rows.inputs AS inputs",
        f"slice(rows.targets, {first_target}, size(rows) - {span}) AS targets",
    )


def expand_windows(packed: DataFrame, flat: bool = False) -> DataFrame:
    """One row per window of ``segments``; ``features`` is a list of rows, or one flat list."""
    span = "(size(dates) - n_windows)"
    width = len(RETURN_COLUMNS) if flat else 1
    if flat:
        packed = packed.withColumn("inputs", flatten("inputs"))
    return packed.selectExpr(
        "*", "posexplode(targets) AS (offset, window_targets)"
    ).selectExpr(
        "symbol",
        "split",
        "first_window + offset AS window_no",
        "dates[offset] AS start_date",
        f"dates[offset + {span}] AS end_date",
        f"slice(inputs, offset * {width} + 1, ({span} + 1) * {width}) AS features",
        "window_targets AS targets",
    )


def with_shuffled_batches(windows: DataFrame, batch_size: int, seed: int) -> DataFrame:
    """Deal each split's windows into batches (``batch_no``, ``slot``) in a repeatable shuffle.

    The order comes from a hash of the window's identity, so it survives task retries and does not
    depend on how the input is partitioned.
    """
    require_positive(batch_size=batch_size)
    order = f"xxhash64({int(seed)}, symbol, split, window_no), window_no"
    place = (
        f"row_number() OVER (PARTITION BY symbol, split ORDER BY {order}) - 1 AS place"
    )
    slots = exprs(
        f"int(place DIV {batch_size}) AS batch_no", f"place % {batch_size} AS slot"
    )
    return windows.selectExpr("*", place).select("*", *slots).drop("place")
