"""Test that the approximate jobs stay within their documented error bounds."""

import math
from datetime import date

import numpy as np
import pytest

from barcast.operators.pooling import estimate_quantiles
from barcast.plans import market
from barcast.plans.shared_sql import SERIES_CTES, unpivot_returns_sql
from barcast.schemas import RETURN_COLUMNS
from tests.odd_market import make_timestamp
from tests.support import run_sql, collect_sorted_tuples, write_tables


@pytest.fixture(params=["sample_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def query_pooled_values(data_dir, source_cte, group_expr="'market'"):
    table = run_sql(
        data_dir,
        f"""WITH {SERIES_CTES} SELECT {group_expr} AS pool, feature, list(value ORDER BY value) AS sorted
        FROM {unpivot_returns_sql(source_cte)} LEFT JOIN companies USING (symbol) GROUP BY ALL""",
    )
    return {
        (row["pool"], row["feature"]): np.array(row["sorted"])
        for row in table.to_pylist()
    }


def assert_near_quantile(estimate, values, probability, rank_error):
    ranks = (
        math.floor((probability - rank_error) * len(values)),
        math.ceil((probability + rank_error) * len(values)) + 1,
    )
    low, high = values[np.clip(ranks, 1, len(values)) - 1]
    assert low - 1e-12 <= estimate <= high + 1e-12


def test_market_trim_limits(spark, data_dir):
    exact = query_pooled_values(data_dir, "labelled")
    rows = market.market_trim_limits_approx(spark, data_dir).collect()
    assert len(rows) == len(exact)
    for row in rows:
        values = exact["market", row.feature]
        assert_near_quantile(row.lower_bound, values, 0.001, 0.0002)
        assert_near_quantile(row.upper_bound, values, 0.999, 0.0002)
        in_bounds = (values > row.lower_bound + 1e-12) & (
            values < row.upper_bound - 1e-12
        )
        assert (row.n_rows, row.n_inside) == (len(values), in_bounds.sum())


def test_sector_quartiles(spark, data_dir):
    exact = query_pooled_values(data_dir, "kept", "coalesce(gics, 'unknown')")
    rows = market.sector_box_stats_approx(spark, data_dir).collect()
    assert len(rows) == len(exact)
    for row in rows:
        values = exact[row.sector, row.feature]
        assert row.n_rows == len(values)
        assert (row.minimum, row.maximum) == pytest.approx((values[0], values[-1]))
        assert row.q1 <= row.median <= row.q3
        for estimate, probability in (
            (row.q1, 0.25),
            (row.median, 0.5),
            (row.q3, 0.75),
        ):
            assert_near_quantile(estimate, values, probability, 0.001)


@pytest.mark.parametrize(
    ("job", "shares", "slack"),
    [
        (market.market_trim_limits_approx, (0.001, 0.999), 0.0002),
        (market.sector_box_stats_approx, (0.25, 0.5, 0.75), 0.001),
    ],
)
def test_compacted_sketches_stay_within_error_bounds_after_tree_merge(
    spark, job, shares, slack
):
    # Each value equals its normalized rank, and the input is 30x the larger sketch's capacity.
    n_rows = 2_000_003
    value_exprs = (
        f"id * 7919 % {n_rows} / {n_rows} AS {name}" for name in RETURN_COLUMNS
    )
    df = spark.range(0, n_rows, 1, 130).selectExpr("'all' AS pool", *value_exprs)
    (result,) = estimate_quantiles(
        df, "pool", shares, job.__kwdefaults__["k"]
    ).collect()
    assert result.n_rows == n_rows
    for name in RETURN_COLUMNS:
        assert result[f"{name}_quantiles"] == pytest.approx(shares, abs=slack)


def test_market_density(spark, data_dir):
    exact = query_pooled_values(data_dir, "trimmed")
    curves = (
        market.estimate_market_return_kde(spark, data_dir)
        .toPandas()
        .sort_values("point")
    )
    assert len(curves) == 200 * len(exact)
    for feature, curve in curves.groupby("feature"):
        values = exact["market", feature]
        bandwidth = 3 * values.std(ddof=1) * len(values) ** -0.2
        grid = np.linspace(values[0], values[-1], 200)
        kernels = np.exp(-0.5 * ((grid[:, None] - values) / bandwidth) ** 2)
        density = kernels.mean(axis=1) / (bandwidth * math.sqrt(2 * math.pi))
        assert set(curve.n_rows) == {len(values)}
        np.testing.assert_allclose(curve.bandwidth, bandwidth)
        np.testing.assert_allclose(curve.x, grid, atol=1e-12)
        np.testing.assert_allclose(curve.density, density, atol=0.003 * density.max())


def test_feed_overlap_in_sketch_estimation_mode(spark, tmp_path):
    def make_records(day, record_ids):
        return [
            (n, day, make_timestamp(day), f"S{n % 700}", str(n // 700), *[1.0] * 5)
            for n in record_ids
        ]

    null_key_records = [
        (0, 5, make_timestamp(5), None, "x", *[None] * 5),
        (1, 5, make_timestamp(5), "", None, *[None] * 5),
    ]
    feed = (
        make_records(3, range(60_000))
        + make_records(4, range(40_000, 90_000))
        + null_key_records
    )
    daily_counts = collect_sorted_tuples(
        market.estimate_feed_overlap(
            spark, write_tables(tmp_path / "once", bar_feed=feed)
        )
    )
    assert [row[:2] for row in daily_counts] == [
        (date(2024, 6, 3), 60_000),
        (date(2024, 6, 4), 50_000),
        (date(2024, 6, 5), 2),
    ]
    exact = [(700, 60_000, 60_000), (700, 50_000, 90_000), (1, 0, 90_000)]
    np.testing.assert_allclose([row[2:] for row in daily_counts], exact, rtol=0.03)

    duplicates_dir = write_tables(tmp_path / "again", bar_feed=feed[::-1] + feed[::3])
    assert [
        row[2:]
        for row in collect_sorted_tuples(
            market.estimate_feed_overlap(spark, duplicates_dir)
        )
    ] == [row[2:] for row in daily_counts]
