from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id

from barcast.operators.returns import get_valid_bars
from barcast.operators.scaling import standardize
from barcast.operators.windows import WINDOWS_PER_SEGMENT
from barcast.plans import features, windows
from barcast.settings import SPLITS, Sampling
from barcast.sources.tables import read_bars
from barcast.store.market import MarketStore
from tests.brute_force import read_filtered_series, build_windows
from tests.odd_market import make_edge_case_tables, make_random_walk
from tests.support import settings, collect_sorted_tuples, write_tables


@pytest.mark.parametrize(
    "sampling",
    [
        Sampling(lookback=7, horizon=2, ratios=(0.8, 0.2, 0.2), trim_on=("close_r",)),
        Sampling(lookback=1, horizon=1, ratios=(8, 1, 1), trim_on=(), anchor="start"),
    ],
)
def test_windows_of_multi_segment_series_match_brute_force(
    spark, tmp_path, store_dir, sampling
):
    bars = make_random_walk("A", 4 * WINDOWS_PER_SEGMENT, seed=1) + make_random_walk(
        "B", 12, seed=2
    )
    data_dir = write_tables(tmp_path, daily_bars=bars)
    windows_df = windows.build_training_windows(
        spark, data_dir, store_dir=store_dir, sampling=sampling
    )
    rows = windows_df.orderBy("symbol", "end_date").collect()
    expected = [
        w
        for series in read_filtered_series(data_dir).values()
        for w in build_windows(series, sampling)
    ]
    assert [(row.split, row.start_date, row.end_date) for row in rows] == [
        w[:3] for w in expected
    ]
    np.testing.assert_allclose(
        [row.features for row in rows], [w.values for w in expected]
    )
    np.testing.assert_allclose(
        [row.targets for row in rows], [w.targets for w in expected]
    )
    partition_dirs = {file.parent.name for file in Path(store_dir).rglob("*.parquet")}
    assert partition_dirs == {f"split={split}" for split in SPLITS}


def test_batches_are_deterministic_shuffle_of_all_windows(spark, odd_dir, tmp_path):
    batches_df = windows.assign_shuffled_window_batches(spark, odd_dir)
    assert collect_sorted_tuples(batches_df, "symbol", "start_date", "split") == [
        (symbol, window.start_date, window.split)
        for symbol, series in read_filtered_series(odd_dir).items()
        for window in build_windows(series, Sampling())
    ]
    for _, split_pdf in batches_df.toPandas().groupby(["symbol", "split"]):
        positions = split_pdf.batch_no * 64 + split_pdf.slot
        assert (
            sorted(positions)
            == sorted(split_pdf.window_no)
            == list(range(split_pdf.n_windows.iloc[0]))
        )
        assert split_pdf.slot.max() < 64
        assert len(split_pdf) < 200 or abs(positions.corr(split_pdf.window_no)) < 0.25

    reversed_dir = write_tables(
        tmp_path, daily_bars=make_edge_case_tables()["daily_bars"][::-1]
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert collect_sorted_tuples(
            windows.assign_shuffled_window_batches(spark, reversed_dir)
        ) == collect_sorted_tuples(batches_df)
    assert collect_sorted_tuples(
        windows.assign_shuffled_window_batches(spark, odd_dir, seed=1)
    ) != collect_sorted_tuples(batches_df)


def test_saved_scalers_reproduce_z_scores(spark, odd_dir, store_dir):
    z_scores_df = windows.standardize_features(
        spark, odd_dir, store_dir=store_dir
    ).drop("split")
    scalers_df = MarketStore(spark, store_dir).table("scalers").read()
    recomputed_df = standardize(get_valid_bars(read_bars(spark, odd_dir)), scalers_df)
    assert set(collect_sorted_tuples(z_scores_df)) < set(
        collect_sorted_tuples(recomputed_df, *z_scores_df.columns)
    )


def test_feature_table_has_one_target_column_per_horizon_step(
    spark, odd_dir, store_dir
):
    features_df = features.build_feature_table(
        spark, odd_dir, store_dir=store_dir, horizon=2
    )
    assert features_df.columns[-3:] == ["volume_r", "close_r1", "close_r2"]
    assert collect_sorted_tuples(
        MarketStore(spark, store_dir).table("features").read()
    ) == collect_sorted_tuples(features_df)


def get_max_partition_fraction(spark, data_dir, job):
    bars = [
        row for seed in range(120) for row in make_random_walk(f"S{seed}", 40, seed)
    ]
    result_df = job(
        spark,
        write_tables(data_dir, daily_bars=bars),
        sampling=Sampling(10, 1, trim_on=()),
    )
    partition_sizes_df = result_df.groupBy(spark_partition_id()).count()
    return partition_sizes_df.selectExpr("max(count) / sum(count)").first()[0]


def test_forecast_window_partitions_scale_with_bar_count(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(windows, "_BARS_PER_TASK", 80)
    assert get_max_partition_fraction(spark, tmp_path, windows.forecast_windows) < 0.08


def test_training_window_partitions_scale_with_bar_count(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(windows, "_BARS_PER_TASK", 80)
    assert (
        get_max_partition_fraction(spark, tmp_path, windows.build_training_windows)
        < 0.08
    )
