"""Test that skew-aware operators match standard ones and distribute hot keys across partitions."""

from functools import partial

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import lag

from barcast.operators import skew
from tests.support import assert_same_table, settings, collect_sorted_tuples

N_ROWS = 30_000
SHUFFLE_JOIN_CONFIG = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "16",
}


@pytest.fixture
def rows(spark):
    """Yield a DataFrame where half the rows share a key and time; some keys and times are null."""
    with settings(spark, SHUFFLE_JOIN_CONFIG):
        yield spark.range(0, N_ROWS, numPartitions=32).selectExpr(
            "id",
            "CASE WHEN id % 2 = 0 THEN 'hot' WHEN id % 101 > 0 THEN string(id % 997) END AS key",
            "CASE WHEN id % 2 = 0 THEN 1 WHEN id % 7 > 0 THEN id % 5 END AS time",
        )


def get_max_partition_size(df):
    return df.rdd.glom().map(len).max()


def test_detects_hot_key_from_sample(rows):
    assert skew.has_hot_key(rows, ["key"], limit=N_ROWS // 2)
    assert not skew.has_hot_key(rows.filter("key != 'hot'"), ["key"], limit=1000)


def test_salted_lookup_matches_left_join_without_skew(rows):
    lookup_df = (
        rows.filter("key NOT LIKE '9%'").groupBy("key").agg(F.min("id").alias("first"))
    )
    joined_df = skew.lookup(rows, lookup_df, ["key"], "id", rows_per_salt=100)
    assert_same_table(
        joined_df.toArrow(), rows.join(lookup_df, "key", "left").toArrow()
    )
    assert get_max_partition_size(joined_df) < N_ROWS / 6


def test_membership_is_unchanged_above_broadcast_threshold(spark, rows, monkeypatch):
    members_df = spark.createDataFrame([("hot",), ("13",), ("absent",)], "key string")
    keys_df = rows.select("key")
    expected = keys_df.selectExpr(
        "*", "coalesce(key IN ('hot', '13'), false) AS known"
    ).toArrow()
    assert_same_table(
        skew.with_membership(keys_df, members_df, "key", "known").toArrow(), expected
    )
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(skew, "lookup", partial(skew.lookup, rows_per_salt=100))
    flagged_df = skew.with_membership(keys_df, members_df, "key", "known")
    assert_same_table(flagged_df.toArrow(), expected)
    assert get_max_partition_size(flagged_df) < N_ROWS / 6


def test_with_previous_matches_lag_without_skew(rows):
    duplicated_df = rows.union(rows.filter("id % 3 = 0"))
    expected = collect_sorted_tuples(
        rows, "id", lag("id").over(Window.partitionBy("key").orderBy("time", "id"))
    )
    for lag_operator in (skew.with_previous, skew.with_previous_in_blocks):
        lagged_df = lag_operator(duplicated_df, ["key"], ["time", "id"], ["id"])
        assert collect_sorted_tuples(lagged_df, "id", "previous.id") == expected
    assert get_max_partition_size(lagged_df) < N_ROWS / 6


def test_global_rank_matches_row_number_across_partitions(rows):
    ranked_df = skew.with_global_rank(rows, ["time", "id"])
    sorted_rows = rows.orderBy("time", "id").collect()
    assert collect_sorted_tuples(ranked_df, "rank", "id") == [
        (rank, row.id) for rank, row in enumerate(sorted_rows, 1)
    ]
    assert get_max_partition_size(ranked_df) < N_ROWS / 6
