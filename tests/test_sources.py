"""Test the raw payload parsers. All HTML, JSON and CSV inputs, valid or malformed, are synthetic."""

import contextlib
import csv
import html
import json
import random
import re
from datetime import date
from itertools import product

import pandas as pd

from barcast.plans.extraction import (
    html_table_rows,
    json_bars,
    response_status,
    scan_csv_bars,
)
from barcast.plans.loading import refresh_company_list
from barcast.sources.csv_bars import deduplicate_csv_bars, read_csv_lines
from barcast.sources.responses import BAR_FIELDS
from barcast.store.loads import accept_csv_lines
from barcast.store.market import MarketStore
from tests.odd_market import (
    SERIES_KEY,
    make_timestamp,
    make_response_body,
    corrupt_json_texts,
    make_series_entry,
    make_html_page,
)
from tests.support import settings, collect_sorted_tuples, write_tables

HEADER = "<tr><th>Symbol</th></tr>"
DECOY_PAGE = make_html_page(("X", "Y", "Z"))
NESTED_TABLE = "<table><tbody><tr><td>B</td></tr></tbody></table>"
PAGES = {
    f"<TABLE><TBODY>{HEADER}<TR><TD><a href='x>y'>A</a>\n</TD><TD><b>B &amp; C</b>"
    "<sup>[1]</sup></TD><TD>D</TD></TR></TBODY></TABLE>": [("A", "B & C", "[1]")],
    f"<tbody>{HEADER}<tr><td>&nbsp;<img alt=x></td><td>\x1cA  a\u2003</td>"
    "<td>1 < 2</td></tr></tbody>": [("A  a", "1 < 2", None)],
    f"<!-- {DECOY_PAGE} -->{make_html_page(('<!-- note -->A', 'B', 'C'))}{DECOY_PAGE}": [
        ("A", "B", "C")
    ],
    f"<table><thead>{HEADER}</thead><tbody>{HEADER}<tr><td>A<td>B<tr><tr><td>A<tbody><tr><td>X": [
        ("A", "B", None),
        (None, None, None),
        ("A", None, None),
    ],
    make_html_page(("A", NESTED_TABLE, "C"), ("D", "<style>x</style>E")): [
        ("A", "B", "C"),
        ("B", None, None),
        ("D", "E", None),
    ],
    f"<tbody>{HEADER}<tr><td>A</td><td>cut of": [("A", "cut of", None)],
    f"<table>{HEADER}<tr><td>No body</td></tr></table>": [],
    make_html_page(("<![if x]>A<![endif]>", "<![?]>B", "<?pi?>C")): [("A", "B", "C")],
    make_html_page(): [],
    None: [],
}


def test_extracts_table_rows_from_edge_case_html(spark, tmp_path):
    pages = [(page_id, make_timestamp(3), text) for page_id, text in enumerate(PAGES)]
    data_dir = write_tables(tmp_path, company_pages=pages * 2)
    assert collect_sorted_tuples(html_table_rows(spark, data_dir)) == [
        (page_id, row_no, *row)
        for page_id, rows in enumerate(PAGES.values())
        for row_no, row in enumerate(rows, 1)
    ]


def test_html_tables_round_trip(spark, tmp_path):
    rng = random.Random(0)

    def make_random_text():
        return "x" + "".join(rng.choices("ab <>&;\"'#\n\té精😀-!/", k=12)) + "y"

    tables = [
        [
            (make_random_text(), make_random_text(), make_random_text())
            for _ in range(size)
        ]
        for size in (1, 20, 3000)
    ]
    pages = [
        (
            page_id,
            make_timestamp(3),
            make_html_page(*([html.escape(cell) for cell in row] for row in rows)),
        )
        for page_id, rows in enumerate(tables)
    ]
    rows = collect_sorted_tuples(
        html_table_rows(spark, write_tables(tmp_path, company_pages=pages))
    )
    assert [row[2:] for row in rows] == [row for table in tables for row in table]


def test_company_page_loads_atomically(spark, odd_dir, store_dir):
    companies_df = refresh_company_list(spark, odd_dir, store_dir=store_dir)
    assert collect_sorted_tuples(companies_df.where("page_id IS NOT NULL")) == [
        ("LONG", "Long & Short", "Fuels", 1),
        ("N1", "One", "Media", 2),
        ("NEW", "Tied, later id", "Media", 3),
    ]
    stored_df = spark.read.parquet(f"{odd_dir}/companies.parquet")
    unchanged_df = stored_df.where("symbol NOT IN ('LONG', 'N1')")
    assert collect_sorted_tuples(
        companies_df.where("page_id IS NULL").drop("page_id")
    ) == collect_sorted_tuples(unchanged_df)
    quarantined_df = MarketStore(spark, store_dir).quarantine("company_pages").read()
    assert collect_sorted_tuples(quarantined_df, "page_id", "reasons") == [
        (4, ["short_row"]),
        (5, ["repeated_symbol"]),
        (6, ["too_long"]),
    ]


def status_by_python(text):
    try:
        document = json.loads(text)
    except ValueError:
        return "malformed", None
    if not isinstance(document, dict):
        return "malformed", None
    for key, status in (("Information", "retry"), ("Error Message", "not_found")):
        if key in document:
            return status, None
    series = document.get(SERIES_KEY)
    return ("ok", len(series)) if isinstance(series, dict) else ("malformed", None)


def parse_bars_in_python(text):
    def parse_number(fields, name):
        value = fields.get(name) if isinstance(fields, dict) else None
        with contextlib.suppress(TypeError, ValueError):
            return None if isinstance(value, bool) else float(value)

    series = json.loads(text)[SERIES_KEY] if status_by_python(text)[0] == "ok" else {}
    field_names = BAR_FIELDS.values()
    return [
        (key, *(parse_number(series[key], name) for name in field_names))
        for key in sorted(series)
    ]


def test_malformed_json_parsing_matches_strict_parser(spark, tmp_path):
    series = {
        "2024-06-03": make_series_entry(1.5),
        "2024-06-04": {"a": [None, True]},
        "2024-06-030": make_series_entry(),
    }
    valid_json = [
        make_response_body(series),
        make_response_body(series, Information="x"),
        make_response_body(5, **{"Error Message": [1]}),
    ]
    bodies = [
        valid_json[0][:length] for length in range(len(valid_json[0]))
    ] + corrupt_json_texts(valid_json, 6000)
    responses = [
        (response_id, make_timestamp(3), "A", "full", text)
        for response_id, text in enumerate(bodies)
    ]
    data_dir = write_tables(tmp_path, api_responses=responses)
    statuses = [
        row[2:] for row in collect_sorted_tuples(response_status(spark, data_dir))
    ]
    assert statuses == list(map(status_by_python, bodies))
    assert collect_sorted_tuples(json_bars(spark, data_dir).drop("symbol", "date")) == [
        (response_id, *row)
        for response_id, text in enumerate(bodies)
        for row in parse_bars_in_python(text)
    ]


def test_csv_filter_and_quarantine(spark, odd_dir, store_dir):
    all_bars_df = scan_csv_bars(spark, odd_dir, store_dir=store_dir)
    filtered_df = scan_csv_bars(
        spark, odd_dir, store_dir=store_dir, symbols=["A,B", 'A"B']
    )
    assert collect_sorted_tuples(filtered_df, "symbol") == [
        ('A"B',),
        ('A"B',),
        ("A,B",),
    ]
    quarantined_df = MarketStore(spark, store_dir).quarantine("csv_lines").read()
    n_lines = spark.read.parquet(f"{odd_dir}/csv_lines.parquet").count()
    n_headers = 2
    assert all_bars_df.count() + quarantined_df.count() + n_headers == n_lines


def test_csv_reader_preserves_line_order(spark, tmp_path):
    restatements = (f"2024-01-05,A,1,1,1,{close},1" for close in range(50))
    lines = ["date,symbol,open,high,low,close,volume", *restatements]
    (tmp_path / "a.csv").write_bytes("\r\n".join(lines).encode() + b"\r\n")
    (tmp_path / "b é.csv").write_text("2024-01-05,B,1,1,1,7,1")
    store = MarketStore(spark)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "300"}):
        lines_df = read_csv_lines(spark, str(tmp_path))
        assert [row[2] for row in collect_sorted_tuples(lines_df)][:-1] == lines
        bars_df = deduplicate_csv_bars(accept_csv_lines(store, lines_df))
        day = date(2024, 1, 5)
        assert collect_sorted_tuples(bars_df, "symbol", "date", "close") == [
            ("A", day, 49.0),
            ("B", day, 7.0),
        ]
    assert store.quarantine("csv_lines").read().isEmpty()


def parse_rows_with_regex(text):
    """Parse HTML table rows with regexes as a simple reference. Requires properly closed tags."""
    uncommented = re.sub(r"(?s)<!--.*?-->", "<x>", text or "")
    table_body = re.search(r"(?is)<tbody.*?</tbody>", uncommented)
    rows = re.findall(r"(?is)<tr\b.*?</tr>", table_body[0])[1:] if table_body else []
    row_fragments = (re.split(r'<(?:"[^"]*"|[^>"])*>', row) for row in rows)
    return [
        [text for fragment in row if (text := html.unescape(fragment).strip())][:3]
        for row in row_fragments
    ]


def test_sample_page_parsing_matches_regex_parser(spark, sample_dir):
    pages = pd.read_parquet(f"{sample_dir}/company_pages.parquet").drop_duplicates()
    stored_df = spark.read.parquet(f"{sample_dir}/companies.parquet")
    expected_rows = []
    companies = {row[0]: (*row, None) for row in collect_sorted_tuples(stored_df)}
    for page in pages.sort_values(["fetched_at", "page_id"]).itertuples():
        rows = parse_rows_with_regex(page.html)
        for row_no, row in enumerate(rows, 1):
            expected_rows.append((page.page_id, row_no, *row, *[None] * (3 - len(row))))
        normalized_rows = [
            [re.sub(r"\s\s+", " ", text) for text in row]
            for row in rows
            if len(row) == 3
        ]
        has_valid_lengths = all(
            len(text) <= limit
            for row in normalized_rows
            for text, limit in zip(row, (10, 100, 50))
        )
        if has_valid_lengths and len({row[0] for row in normalized_rows}) == len(rows):
            companies |= {row[0]: (*row, page.page_id) for row in normalized_rows}
    assert collect_sorted_tuples(html_table_rows(spark, sample_dir)) == sorted(
        expected_rows
    )
    assert collect_sorted_tuples(refresh_company_list(spark, sample_dir)) == sorted(
        companies.values()
    )


def test_csv_symbol_parsing_matches_strict_reader(spark, tmp_path):
    characters = ['"', ",", "\\", " ", "\t", "#", "\0", "😀", "a"]
    fields = (
        "".join(chars)
        for size in range(5)
        for chars in product(characters, repeat=size)
    )
    lines = [
        f"2024-01-05,{field},1,1,1,1,{index}" for index, field in enumerate(fields)
    ]
    expected = []
    for index, line in enumerate(lines):
        with contextlib.suppress(csv.Error):
            (row,) = csv.reader([line], strict=True)
            if len(row) == 7 and row[1]:
                expected.append((index, row[1]))
    rows = [(index, 1, line) for index, line in enumerate(lines)]
    bars_df = scan_csv_bars(spark, write_tables(tmp_path, csv_lines=rows))
    assert collect_sorted_tuples(bars_df, "volume", "symbol") == expected
