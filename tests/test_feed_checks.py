"""Test data quality checks on raw feeds using synthetic rows with hand-computed results."""

from datetime import date

import pytest

from barcast.plans import extraction, quality
from tests.odd_market import NAN, make_timestamp, make_bar, make_response_body
from tests.support import collect_sorted_tuples, write_tables

DAY = date(2024, 6, 3)


def make_bar_record(record_id, fetch_id, symbol, close, day="2024-06-03", volume=100.0):
    return (
        record_id,
        fetch_id,
        make_timestamp(fetch_id),
        symbol,
        day,
        5.0,
        5.0,
        5.0,
        close,
        volume,
    )


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    rate_limit_body = '{"Information": "wait"}'
    return write_tables(
        tmp_path_factory.mktemp("feeds"),
        companies=[("A", None, None)],
        daily_bars=[make_bar("A", DAY, 5), make_bar("a", DAY, 5)],
        bar_feed=[
            make_bar_record(1, 3, "A", 5.0000004),
            make_bar_record(2, 6, "A", 6.0, volume=None),
            make_bar_record(3, 4, "A", 6.0),
            make_bar_record(4, 4, "A", -1.0, " 2024-06-03"),
            *[make_bar_record(5, 5, "ELEVENCHARS", NAN, "2024-02-30")] * 2,
            make_bar_record(6, 5, None, 1e9, None),
        ],
        company_feed=[
            (1, 1, make_timestamp(3), " A ", "n" * 101, None),
            (2, 1, make_timestamp(3), "A", f" {'n' * 100} ", None),
        ],
        prediction_feed=[(1, make_timestamp(3), DAY, None, "A", 0, None, "[]")],
        api_responses=[
            (1, make_timestamp(3), "A", "full", rate_limit_body),
            (2, make_timestamp(6), "A", "compact", rate_limit_body),
            (3, make_timestamp(4), "A", "full", make_response_body({})),
            *[(4, make_timestamp(5), "A", "full", rate_limit_body)] * 2,
            (5, make_timestamp(3), "B", "full", '{"Error Message": ""}'),
        ],
    )


def test_ranges(spark, data_dir):
    assert collect_sorted_tuples(
        quality.check_ranges(spark, data_dir).filter("n_null + n_violations > 0")
    ) == [
        ("bar_feed", "close", 7, 0, 1),
        ("bar_feed", "volume", 7, 1, 0),
        ("prediction_feed", "n_days_backward", 1, 0, 1),
        ("prediction_feed", "n_days_forward", 1, 1, 0),
    ]


def test_domain(spark, data_dir):
    assert collect_sorted_tuples(
        quality.check_domain(spark, data_dir).filter("n_violations > 0")
    ) == [
        ("bar_feed", "close", "type", 3),
        ("bar_feed", "date", "not_null", 1),
        ("bar_feed", "date", "type", 2),
        ("bar_feed", "symbol", "max_length", 2),
        ("bar_feed", "symbol", "not_null", 1),
        ("company_feed", "name", "max_length", 1),
        ("prediction_feed", "config", "not_null", 1),
    ]


def test_unique_keys(spark, data_dir):
    conflicts = collect_sorted_tuples(quality.check_unique_keys(spark, data_dir))
    assert conflicts == [("bar_feed", 3, 4, 2), ("company_feed", 1, 2, 2)]


def test_orphans(spark, data_dir):
    assert collect_sorted_tuples(quality.check_orphans(spark, data_dir)) == [
        ("api_responses", "B", 1),
        ("bar_feed", "ELEVENCHARS", 2),
        ("daily_bars", "a", 1),
    ]


def test_corrections_follow_fetch_order(spark, data_dir):
    assert collect_sorted_tuples(quality.find_bar_corrections(spark, data_dir)) == [
        (2, "A", DAY, ["volume"], 6, 6, 100, None),
        (3, "A", DAY, ["close"], 5, 6, 100, 100),
    ]


def test_retry_queue(spark, data_dir):
    assert collect_sorted_tuples(extraction.fetch_retry_queue(spark, data_dir)) == [
        ("A", 4, 3, "retry", "compact", 2, True, 3),
        ("B", 1, 0, "not_found", "full", 0, False, None),
    ]


def test_unique_key_check_scales_partitions_with_row_count(
    spark, tmp_path, monkeypatch, capsys
):
    feed = [
        make_bar_record(n, 1, "HOT" if n < 200 else f"S{n}", 5.0) for n in range(300)
    ]
    monkeypatch.setattr(quality, "_KEYS_PER_TASK", 4)
    conflicts_df = quality.check_unique_keys(
        spark, write_tables(tmp_path, bar_feed=feed * 2)
    )
    conflicts_df.explain()
    assert capsys.readouterr().out.count(", 150), REPARTITION_BY_NUM") == 2
    assert collect_sorted_tuples(conflicts_df) == [("bar_feed", 0, 199, 200)]
