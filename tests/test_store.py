from datetime import date
from itertools import product
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException

from barcast.operators.returns import with_returns
from barcast.plans import extraction, loading, loading_sql, quality
from barcast.schemas import BAR_COLUMNS, RETURN_COLUMNS
from barcast.session import get_shared_dir
from barcast.sources.tables import read_bars
from barcast.store import tables
from barcast.store.derived import refresh_returns, get_returns_table
from barcast.store.lifecycle import delete_companies
from barcast.store.loads import store_predictions
from barcast.store.market import MarketStore
from barcast.store.tables import KeyedTable, Table
from tests.odd_market import (
    make_timestamp,
    make_bar,
    make_response_body,
    make_series_entry,
)
from tests.support import (
    assert_same_table,
    run_sql,
    collect_sorted_tuples,
    write_tables,
)

BATCH_SCHEMA = "key string, value int, fetched_at timestamp_ntz, source_id bigint"


class SimulatedCrash(Exception):
    pass


def crash_before_writing(monkeypatch, table_name):
    """Patch Table._write to raise SimulatedCrash before writing the given table."""
    original_write = Table._write

    def write_or_crash(table, *args):
        if table.path.endswith(f"/store/{table_name}"):
            raise SimulatedCrash
        return original_write(table, *args)

    monkeypatch.setattr(Table, "_write", write_or_crash)


def test_failed_write_is_not_visible_to_readers(spark, store_dir):
    table = Table(spark, store_dir, "id bigint")
    table.replace(spark.range(2))
    snapshot_df = table.read()
    failing_df = spark.range(0, 100, 1, 4).selectExpr(
        "if(id < 99, id, raise_error('lost')) AS id"
    )
    with pytest.raises(PySparkException):
        table.replace(failing_df)
    assert collect_sorted_tuples(table.read()) == [(0,), (1,)]
    table.append(spark.range(2, 3))
    assert collect_sorted_tuples(table.added_since(1)) == [(2,)]
    table.compact()
    assert collect_sorted_tuples(table.read()) == [(0,), (1,), (2,)]
    assert (
        collect_sorted_tuples(snapshot_df)
        == collect_sorted_tuples(table.read(version=1))
        == [(0,), (1,)]
    )
    assert table.added_since(1) is None


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 1, 0, 1)])
def test_upsert_keeps_latest_row_regardless_of_batch_order(spark, store_dir, order):
    batches = [
        [("a", 1, make_timestamp(3), 9), ("b", 1, make_timestamp(5), 1)],
        [("a", None, make_timestamp(4), 2), ("c", 2, make_timestamp(3), 3)],
        [("b", 3, make_timestamp(5), 4), ("b", 4, make_timestamp(4), 5)],
    ]
    seed_df = spark.createDataFrame([("a", 0), ("z", 0)], "key string, value int")
    table = KeyedTable(
        spark, store_dir, "key string, value int", ["key"], lambda: seed_df
    )
    for index in order:
        table.upsert(spark.createDataFrame(batches[index], BATCH_SCHEMA))
    assert collect_sorted_tuples(table.read(), "key", "value") == [
        ("a", None),
        ("b", 3),
        ("c", 2),
        ("z", 0),
    ]


def test_small_upsert_writes_only_batch_rows(spark, store_dir):
    table = KeyedTable(spark, store_dir, "key string, value int", ["key"])
    table.reset(spark.range(20_000).selectExpr("string(id) AS key", "0 AS value"))
    version = table.upsert(
        spark.createDataFrame(
            [("7", 1, make_timestamp(3), 1), ("x", 1, make_timestamp(3), 2)],
            BATCH_SCHEMA,
        )
    )
    assert table.added_since(1).count() == 2
    action_counts_df = table.read().groupBy(table.action_in(version)).count()
    assert collect_sorted_tuples(action_counts_df) == [
        ("inserted", 1),
        ("replaced", 1),
        ("untouched", 19_999),
    ]


@pytest.mark.parametrize("job", [loading.upsert_bars, loading.refresh_daily_bars])
def test_empty_batch_writes_nothing(spark, empty_dir, store_dir, job):
    job(spark, empty_dir, store_dir=store_dir)
    assert not Path(store_dir).exists()


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
    configured_session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert get_shared_dir(configured_session) == "hdfs:///shared"


def test_nightly_refresh_resumes_after_crash_between_loads(
    spark, odd_dir, store_dir, monkeypatch
):
    store = MarketStore(spark, store_dir)
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        crash_before_writing(patch, "daily_bars")
        loading.run_nightly_refresh(spark, odd_dir, store_dir=store_dir)
    assert store.companies.version() and not store.bars.version()

    report_df = loading.run_nightly_refresh(spark, odd_dir, store_dir=store_dir)
    expected = run_sql(odd_dir, loading_sql.NIGHTLY_REPORT_SQL)
    assert_same_table(report_df.toArrow(), expected)
    assert store.table("load_plan").read().count() == expected.num_rows
    for feed in ("company_feed", "bar_feed"):
        quarantined_df = store.quarantine(feed).read()
        assert (
            0
            < quarantined_df.count()
            == quarantined_df.select(quarantined_df.columns[0]).distinct().count()
        )
    assert (
        loading.run_nightly_refresh(spark, odd_dir, store_dir=store_dir)
        .filter("is_new")
        .isEmpty()
    )


def test_interrupted_cascade_delete_leaves_no_orphan_bars(
    spark, odd_dir, store_dir, monkeypatch
):
    loading.init_market_store(spark, odd_dir, store_dir=store_dir)
    store = MarketStore(spark, store_dir)
    n_predictions = store.predictions.read().count()
    for table_name in ("daily_bars", "companies"):
        with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
            crash_before_writing(patch, table_name)
            loading.cascade_delete_companies(spark, odd_dir, store_dir=store_dir)
        assert (
            store.bars.read()
            .join(store.companies.read(), "symbol", "left_anti")
            .isEmpty()
        )
    loading.cascade_delete_companies(spark, odd_dir, store_dir=store_dir)
    assert collect_sorted_tuples(store.companies.read(), "symbol") == [
        ("",),
        ("HOLES",),
        ("LONG",),
    ]
    assert store.predictions.read().count() == n_predictions


def test_init_preserves_existing_store_unless_recreate_is_set(
    spark, odd_dir, empty_dir, store_dir
):
    initial_summary = collect_sorted_tuples(
        loading.init_market_store(spark, odd_dir, store_dir=store_dir)
    )
    assert (
        collect_sorted_tuples(
            loading.init_market_store(spark, empty_dir, store_dir=store_dir)
        )
        == initial_summary
    )
    recreated_summary_df = loading.init_market_store(
        spark, empty_dir, store_dir=store_dir, recreate=True
    )
    assert (
        collect_sorted_tuples(recreated_summary_df, "n_rows", "n_rejected")
        == [(0, 0)] * 3
    )


def test_prediction_insert_is_idempotent_and_assigns_unique_ids(
    spark, odd_dir, store_dir
):
    rows_before = collect_sorted_tuples(
        spark.read.parquet(f"{odd_dir}/predictions.parquet")
    )
    outcomes_df = loading.insert_predictions_if_absent(
        spark, odd_dir, store_dir=store_dir
    )
    outcome_counts = dict(collect_sorted_tuples(outcomes_df.groupBy("outcome").count()))
    store = MarketStore(spark, store_dir)
    rows_after = collect_sorted_tuples(store.predictions.read())
    assert rows_after[: len(rows_before)] == rows_before
    assert (
        len({row[0] for row in rows_after})
        == len(rows_after)
        == len(rows_before) + outcome_counts["inserted"]
    )

    rerun_df = loading.insert_predictions_if_absent(spark, odd_dir, store_dir=store_dir)
    assert set(collect_sorted_tuples(rerun_df, "outcome")) == {
        ("already_stored",),
        ("rejected",),
    }
    assert collect_sorted_tuples(store.predictions.read()) == rows_after
    assert (
        store.quarantine("prediction_feed").read().count() == outcome_counts["rejected"]
    )


def test_invalid_responses_are_quarantined_and_rate_limited_are_queued(
    spark, odd_dir, store_dir
):
    bars_df = loading.refresh_daily_bars(spark, odd_dir, store_dir=store_dir)
    store = MarketStore(spark, store_dir)
    quarantined_df = store.quarantine("api_responses").read()
    retry_df = store.retry_queue.read()
    raw_responses = set(
        collect_sorted_tuples(spark.read.parquet(f"{odd_dir}/api_responses.parquet"))
    )
    assert (
        set(collect_sorted_tuples(quarantined_df.drop("reasons")))
        | set(collect_sorted_tuples(retry_df))
        < raw_responses
    )
    assert retry_df.count() == 7
    assert quarantined_df.join(retry_df, "response_id").isEmpty()
    assert quarantined_df.join(bars_df, "response_id").isEmpty()
    assert {
        reason
        for (reasons,) in collect_sorted_tuples(quarantined_df, "reasons")
        for reason in reasons
    } == {
        *("malformed", "not_found", "unknown_symbol", "repeated_date"),
        *("bad_date", "missing_value", "negative", "unfit"),
    }


def test_every_record_is_either_accepted_or_quarantined(spark, odd_dir, store_dir):
    quality.quarantine_bars(spark, odd_dir, store_dir=store_dir)
    validation_df = quality.validate_fetch_batches(spark, odd_dir, store_dir=store_dir)
    store = MarketStore(spark, store_dir)
    record_ids = sorted(
        set(
            collect_sorted_tuples(
                spark.read.parquet(f"{odd_dir}/bar_feed.parquet"), "record_id"
            )
        )
    )
    record_level_tables = ("loadable_bars", "quarantine/bar_feed")
    fetch_level_tables = ("accepted_fetches", "quarantine/fetches")
    for table_names in (record_level_tables, fetch_level_tables):
        accepted_ids, quarantined_ids = (
            collect_sorted_tuples(store.table(name).read(), "record_id")
            for name in table_names
        )
        assert (
            accepted_ids
            and quarantined_ids
            and sorted(accepted_ids + quarantined_ids) == record_ids
        )
    accepted_counts_df = (
        store.table("accepted_fetches").read().groupBy("fetch_id").count()
    )
    assert collect_sorted_tuples(accepted_counts_df) == collect_sorted_tuples(
        validation_df.filter("accepted"), "fetch_id", "n_records"
    )


def test_incremental_returns_include_changes_from_other_loads(
    spark, odd_dir, store_dir, tmp_path
):
    def write_correction(record_id, symbol, day):
        record = (
            record_id,
            record_id,
            make_timestamp(20),
            symbol,
            day,
            3.0,
            3.0,
            3.0,
            3.0,
            3.0,
        )
        companies = [(symbol, None, None)]
        return write_tables(
            tmp_path / str(record_id), companies=companies, bar_feed=[record]
        )

    loading.refresh_returns_incrementally(spark, odd_dir, store_dir=store_dir)
    loading.upsert_bars(
        spark, write_correction(900, "LONG", "2024-01-10"), store_dir=store_dir
    )
    affected_df = loading.refresh_returns_incrementally(
        spark, write_correction(901, "N14", "2024-06-20"), store_dir=store_dir
    )
    assert collect_sorted_tuples(affected_df, "symbol", "date", "changed") == [
        ("LONG", date(2024, 1, 10), True),
        ("LONG", date(2024, 1, 11), False),
        ("N14", date(2024, 6, 20), True),
    ]
    store = MarketStore(spark, store_dir)
    columns = ("symbol", "date", *RETURN_COLUMNS)
    recomputed_df = with_returns(store.bars.read().select(*BAR_COLUMNS))
    assert collect_sorted_tuples(
        get_returns_table(store).read(), *columns
    ) == collect_sorted_tuples(recomputed_df, *columns)


def test_returns_are_rebuilt_after_company_is_deleted_and_reloaded(
    spark, store_dir, tmp_path
):
    data_dir = write_tables(
        tmp_path,
        companies=[("B", None, None)],
        company_feed=[(1, 1, make_timestamp(9), "B", None, None)],
        bar_feed=[
            (day, 1, make_timestamp(9), "B", f"2024-06-0{day}", *[float(day)] * 5)
            for day in (3, 4, 5)
        ],
    )
    initial_rows = collect_sorted_tuples(
        loading.refresh_returns_incrementally(spark, data_dir, store_dir=store_dir)
    )
    store = MarketStore(spark, store_dir, data_dir)
    delete_companies(store, store.companies.read().select("symbol"))
    assert (
        refresh_returns(store).isEmpty() and get_returns_table(store).read().isEmpty()
    )

    loading.upsert_companies(spark, data_dir, store_dir=store_dir)
    assert (
        collect_sorted_tuples(
            loading.refresh_returns_incrementally(spark, data_dir, store_dir=store_dir)
        )
        == initial_rows
    )
    recomputed_df = with_returns(read_bars(spark, store_dir))
    columns = ("date", *RETURN_COLUMNS)
    assert len(initial_rows) == 3
    assert collect_sorted_tuples(
        get_returns_table(store).read(), *columns
    ) == collect_sorted_tuples(recomputed_df, *columns)


def corrupt_files(files):
    """Overwrite the files with invalid Parquet data so that reading any of them fails."""
    assert files
    for file in files:
        file.write_bytes(b"not parquet")


def test_single_symbol_read_prunes_to_one_bucket(spark, odd_dir, store_dir, tmp_path):
    loading.init_market_store(spark, odd_dir, store_dir=store_dir)
    record = (1, 1, make_timestamp(9), "LONG", "2024-06-03", *[1.0] * 5)
    loading.upsert_bars(
        spark, write_tables(tmp_path, bar_feed=[record]), store_dir=store_dir
    )
    (bucket_dir,) = Path(store_dir).glob("daily_bars/*-added/part=*")
    files = Path(store_dir, "daily_bars").rglob("*.parquet")
    corrupt_files([file for file in files if file.parent.name != bucket_dir.name])
    assert read_bars(spark, store_dir, ["LONG"]).count() == 1201


def test_store_predictions_reads_only_matching_month_partitions_and_latest_ids(
    spark, store_dir
):
    store = MarketStore(spark, store_dir)

    def insert_if_absent(day):
        key_columns_sql = (
            "'{}' AS config, 'A' AS symbol, 1 AS n_days_backward, 1 AS n_days_forward"
        )
        prediction_df = spark.sql(
            f"SELECT DATE '{day}' AS date, {key_columns_sql}, '[0]' AS value"
        )
        return store_predictions(store, prediction_df).first().existing_id

    assert [insert_if_absent("2024-04-30"), insert_if_absent("2024-06-03")] == [
        None,
        None,
    ]
    corrupt_files(list(Path(store_dir).glob("predictions/*/part=202404/*.parquet")))
    assert insert_if_absent("2024-06-04") is None
    assert insert_if_absent("2024-06-04") > insert_if_absent("2024-06-03")


def test_repeated_appends_trigger_compaction(spark, store_dir, monkeypatch):
    monkeypatch.setattr(tables, "APPENDS_PER_COMPACTION", 3)
    table = Table(spark, store_dir, "id bigint")
    for row_id in range(6):
        table.append(spark.range(row_id, row_id + 1, numPartitions=1))
    assert collect_sorted_tuples(table.read()) == [(row_id,) for row_id in range(6)]
    assert len({file.rpartition("/")[0] for file in table.read().inputFiles()}) == 2


def test_response_volumes_are_stored_without_precision_loss(spark, tmp_path):
    volumes = {
        "9007199254740993": 2**53 + 1,
        "9223372036854775807.4": 2**63 - 1,
        "9223372036854775807.5": None,
        "0.49999999999999999999": 0,
        " 25e-1 ": 3,
        "1e-999999999": 0,
        "1e999999999": None,
    }
    responses = [
        (
            day,
            make_timestamp(9),
            "A",
            "full",
            make_response_body(
                {f"2024-06-0{day}": make_series_entry(volume=raw_volume)}
            ),
        )
        for day, raw_volume in enumerate(volumes, 1)
    ]
    data_dir = write_tables(
        tmp_path, companies=[("A", None, None)], api_responses=responses
    )
    expected = [row for row in enumerate(volumes.values(), 1) if row[1] is not None]
    assert (
        collect_sorted_tuples(
            loading.refresh_daily_bars(spark, data_dir), "response_id", "volume"
        )
        == expected
    )


def test_export_replaces_previous_export(spark, odd_dir, small_dir, store_dir):
    loading.export_bars_csv(spark, odd_dir, store_dir=store_dir)
    exported_df = loading.export_bars_csv(spark, small_dir, store_dir=store_dir)
    assert_same_table(
        exported_df.toArrow(), run_sql(small_dir, loading_sql.EXPORTED_BARS_SQL)
    )
    manifest_uris = (
        Path(store_dir, "exports", "daily_bars", "manifest.txt")
        .read_text()
        .splitlines()
    )
    lines_per_file = [
        Path(urlparse(uri).path).read_text().splitlines() for uri in manifest_uris
    ]
    assert {lines[0] for lines in lines_per_file} == {
        "date,symbol,open,high,low,close,volume"
    }
    assert sum(len(lines) - 1 for lines in lines_per_file) == exported_df.count()


def test_csv_export_can_be_scanned_as_input(spark, small_dir, empty_dir, store_dir):
    loading.export_bars_csv(spark, small_dir, store_dir=store_dir)
    (export_dir,) = Path(store_dir, "exports", "daily_bars").glob("*-full")
    scanned_df = extraction.scan_csv_bars(spark, empty_dir, csv_dir=str(export_dir))
    assert_same_table(scanned_df.toArrow(), read_bars(spark, small_dir).toArrow())


def test_csv_export_preserves_special_characters_in_symbols(spark, tmp_path):
    # Build synthetic symbols from characters that CSV readers treat specially.
    special_chars = [
        '"',
        ",",
        "\\",
        "\r",
        "\n",
        " ",
        "\t",
        "#",
        "\0",
        "\ufeff",
        "'",
        "😀",
        "a",
    ]
    symbols = [
        "".join(chars)
        for length in range(4)
        for chars in product(special_chars, repeat=length)
    ]
    bars = [make_bar(symbol, date(2024, 6, 3), None, None) for symbol in symbols]
    exported_df = loading.export_bars_csv(
        spark, write_tables(tmp_path, daily_bars=bars)
    )
    assert collect_sorted_tuples(exported_df) == sorted(bars)
