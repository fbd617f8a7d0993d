"""Test the physical plan properties that determine how the jobs scale."""

import re

import pytest

from barcast.plans import backtests, charts, extraction, features, windows
from tests.support import settings


def get_physical_plan(df, capsys):
    df.explain()
    return capsys.readouterr().out


def test_series_is_sorted_once(spark, small_dir, capsys):
    assert (
        get_physical_plan(backtests.evaluate_naive(spark, small_dir), capsys).count(
            "Sort ["
        )
        == 1
    )


def test_symbol_filter_is_pushed_down_to_scan(spark, small_dir, capsys):
    backtests.evaluate_naive(spark, small_dir).filter("symbol = 'A'").explain(
        "formatted"
    )
    assert "EqualTo(symbol,A)" in capsys.readouterr().out


def test_deployment_windows_scan_bars_once(spark, small_dir, capsys):
    plan = get_physical_plan(windows.build_deployment_windows(spark, small_dir), capsys)
    assert len(re.findall("FileScan.*volume", plan)) == 1


def test_price_line_prunes_unused_columns_before_shuffle(spark, small_dir, capsys):
    plan = get_physical_plan(charts.price_line(spark, small_dir), capsys)
    post_shuffle_plan = plan.split("Exchange")[0]
    assert not re.search("(open|high|low|volume)#", post_shuffle_plan)


def test_payloads_are_shuffled_only_when_scan_parallelism_is_low(
    spark, small_dir, capsys
):
    assert (
        get_physical_plan(extraction.json_bars(spark, small_dir), capsys).count(
            "Exchange"
        )
        <= 2
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "40"}):
        plan = get_physical_plan(extraction.json_bars(spark, small_dir), capsys)
    assert plan.count("Exchange") == 1 and "body" not in plan.split("Exchange")[0]


def test_load_plan_reads_only_key_columns(spark, small_dir, capsys):
    plan = get_physical_plan(extraction.load_plan(spark, small_dir), capsys)
    assert set(re.findall("ReadSchema: (.*)", plan)) == {
        "struct<symbol:string>",
        "struct<symbol:string,date:date>",
    }
