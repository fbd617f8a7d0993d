"""A small market dataset of edge cases. All data, including the corrupted payloads, is synthetic."""

import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

import numpy as np

NAIVE_CONFIG = '{"model":"naive"}'
SERIES_KEY = "Time Series (Daily)"
NAN, INFINITY = float("nan"), float("inf")
EDGE_CASE_SYMBOLS = [
    "",
    " pad ",
    "O'Q\"x,y",
    "li\r\nne",
    "back\\",
    "精機😀",
    "#hash",
    "null",
]


def make_timestamp(day, hour=0):
    return datetime(2024, 6, day, hour)


def price(value):
    return None if value is None else Decimal(f"{value:.6f}")


def make_bar(symbol, day, close, volume=100):
    """Build a bar in the storage schema with all four OHLC prices set to ``close``."""
    return (symbol, day, *[price(close)] * 4, volume)


def make_random_walk(symbol, n_bars, seed, end_date=date(2024, 5, 31), memory=0.0):
    """Generate bars on consecutive days; close log returns are AR(1) with coefficient ``memory``."""
    rng = np.random.default_rng(seed)
    returns = 0.012 * rng.standard_t(5, n_bars)
    for index in range(1, n_bars):
        returns[index] += memory * returns[index - 1]
    ohlc_offsets = rng.normal(0, 0.004, (n_bars, 4)) * [1, 1, 1, 0]
    prices = 50 * np.exp(np.cumsum(returns)[:, None] + ohlc_offsets)
    volumes = rng.integers(1_000, 5_000_000_000, n_bars)
    return [
        (
            symbol,
            end_date - timedelta(n_bars - 1 - index),
            *map(price, row),
            int(volumes[index]),
        )
        for index, row in enumerate(prices)
    ]


def _make_daily_bars():
    corrupted_bars = [
        list(row) for row in make_random_walk("HOLES", 1150, 2, date(2024, 5, 26))
    ]
    for index, column, value in [
        (9, 2, None),
        (10, 6, 0),
        (300, 5, price(0)),
        (700, 3, price(-1)),
    ]:
        corrupted_bars[index][column] = value
    corrupted_bars[-3][2:] = [None] * 5
    ticks = np.random.default_rng(3).integers(1, 5, (400, 5))
    days = [date(2022, 1, 1) + timedelta(index) for index in range(400)]
    return [
        *make_random_walk("LONG", 1200, 1, memory=0.3),
        *map(tuple, corrupted_bars[:500] + corrupted_bars[540:]),
        *make_random_walk("ORPHAN", 1030, 4, date(2024, 5, 25)),
        *(
            ("TICKS", day, *map(price, row[:4]), int(row[4]))
            for day, row in zip(days, ticks)
        ),
        *(make_bar("FLAT", day, 7) for day in days[:330]),
        *(
            make_bar("SAME", row[1], row[5], row[6])
            for row in make_random_walk("SAME", 340, 5)
        ),
        *(
            row
            for n in (1, 2, 6, 7, 14, 18, 100, 101, 106)
            for row in make_random_walk(f"N{n}", n, n)
        ),
        *(
            row
            for symbol in EDGE_CASE_SYMBOLS
            for row in make_random_walk(symbol, 3, 6)
        ),
        *make_random_walk("ELEVENCHARS", 120, 7),
        make_bar("HUGE", date(2024, 5, 30), Decimal("999999999.999999"), 2**63 - 1),
        make_bar("HUGE", date(2024, 5, 31), 0.000001, 1),
        make_bar("OLD", date(1500, 3, 1), 1),
    ]


def _make_companies(bars):
    symbols = sorted({row[0] for row in bars} - {"ORPHAN", "N2"}) + ["NOBARS"]
    sectors = ["Fuels", None, "unknown", " Media "]
    rows = [
        (s, f"{s} Ltd" if i % 5 else None, sectors[i % 4])
        for i, s in enumerate(symbols)
    ]
    return [*rows, ("N2", "n" * 101, "Fuels"), ("WIDE", "😀" * 100, "g" * 51)]


def _make_bar_feed(bars):
    prices = [
        NAN,
        INFINITY,
        -INFINITY,
        -0.0,
        -1e-9,
        0.0,
        None,
        1.0000005,
        2.12345649,
        1e-7,
    ]
    prices += [999999999.9999994, 999999999.9999996, 1e9]
    volumes = [
        NAN,
        INFINITY,
        -1.0,
        0.5,
        2.5,
        0.49999999999999994,
        2.0**63,
        2.0**63 - 1024,
        None,
    ]
    dates = [
        None,
        "",
        "n/a",
        "2023-02-29",
        "2024-02-29",
        "2024-6-3",
        "2024-06-03 x",
        "0000-01-01",
    ]
    dates += ["\u2003 2024-06-04\r\n", "2024-06-04\xa0", "2024-06-04T00:00"]
    dates += ["２０２４-06-05", "20240605"]
    default_ohlc = (1.5, 2.5, 1.0, 2.0)
    restated_bars = [row for row in bars if row[0] == "LONG"][-30:]
    records = [
        *(
            (1, make_timestamp(3), "N1", f"2024-07-{i:02}", *(1.0, v) * 2, 5.0)
            for i, v in enumerate(prices, 1)
        ),
        *(
            (2, make_timestamp(3), "N6", f"2024-07-{i + 1:02}", *default_ohlc, v)
            for i, v in enumerate(volumes)
        ),
        *((3, make_timestamp(4), "N7", text, *default_ohlc, 5.0) for text in dates),
        *(
            (4, make_timestamp(4), s, "2024-06-03", *default_ohlc, 5.0)
            for s in [None, "long", " LONG", "", "X" * 11]
        ),
        *(
            (5, make_timestamp(5), r[0], str(r[1]), *map(float, r[2:]))
            for r in restated_bars
        ),
        (6, make_timestamp(9), "LONG", "2024-05-20", *default_ohlc, 9.0),
        (7, make_timestamp(8), "LONG", "2024-05-20", *default_ohlc, 8.0),
        (8, make_timestamp(9), "LONG", "2024-05-20", None, 2.5, 1.0, 2.0, 9.0),
        (9, make_timestamp(10), "LONG", "2024-05-20", -1.0, 2.5, 1.0, 2.0, 10.0),
        (10, make_timestamp(9), "N101", "2024-05-01", 0.0, 2.5, 1.0, 2.0, 9.0),
        (11, make_timestamp(9), "N100", "2024-06-08", *default_ohlc, 9.0),
        (12, make_timestamp(9), "NEW", "2024-06-03", *default_ohlc, 9.0),
        (13, make_timestamp(9), "NOBARS", "2024-06-03", *default_ohlc, 9.0),
        (13, make_timestamp(9), "NOBARS", "2024-06-03", *default_ohlc, 9.0),
        (14, make_timestamp(9), None, None, None, None, None, None, None),
    ]
    rows = [(row_id, *record) for row_id, record in enumerate(records, 1)]
    return rows + rows[::4]


def make_series_entry(close="2.0", **overrides):
    json_keys = {
        "open": "1. open",
        "high": "2. high",
        "low": "3. low",
        "volume": "6. volume",
    }
    defaults = {"1. open": "1.5", "2. high": "2.5", "3. low": "1", "4. close": close}
    defaults |= {"5. adjusted close": "x", "6. volume": "10"}
    return defaults | {json_keys[name]: value for name, value in overrides.items()}


def make_response_body(series, **extra_fields):
    return json.dumps(
        {"Meta Data": {"Information": "nested"}, SERIES_KEY: series} | extra_fields
    )


def corrupt_json_texts(texts, count):
    """Sample ``count`` JSON texts and insert, delete or replace up to two characters in each."""
    rng, corrupted_texts = random.Random(0), []
    for text in rng.choices(texts, k=count):
        position = rng.randrange(len(text) + 1)
        replacement = rng.choice(["", *"{}[]\",:'\\ 0xe.+\n/-"])
        corrupted_texts.append(
            text[:position] + replacement + text[position + rng.randrange(3) :]
        )
    return corrupted_texts


def _make_api_responses():
    valid_body = make_response_body({"2024-06-03": make_series_entry()})
    entry_json = json.dumps(make_series_entry())
    close_values = [
        "-1",
        "1e9",
        " +1.5E2 ",
        "",
        "1,204.5",
        "NaN",
        "1d",
        "0x10",
        None,
        3,
        2.5e-3,
        True,
    ]
    close_values += ["1.0000005", ".5", "5.", "\t1", [1], "Infinity"]
    bodies = [
        *(None, "", "null", "[]", "{}", "7", '"text"', "<html>", f"[{valid_body}]"),
        *(valid_body + ",null]", valid_body + ",{}]", '{"Information": 1},{}] junk'),
        valid_body.replace('"', "'"),
        *(
            valid_body[:-1],
            valid_body[:-9],
            valid_body + " x",
            valid_body + "}",
            f"{valid_body},{valid_body}",
            f" \n{valid_body}\n ",
        ),
        *(make_response_body(series) for series in (None, {}, [], "{}", 5, "")),
        make_response_body({"2024-06-03": make_series_entry()}, Information=None),
        make_response_body(
            {"2024-06-03": make_series_entry()},
            **{"Error Message": "", "Information": ""},
        ),
        make_response_body(
            {"2024-06-03": make_series_entry()}, **{"Error Message": None}
        ),
        make_response_body(
            {"2024-06-05": make_series_entry()}, information="", Note="Information"
        ),
        '{"\\u0049nformation": 1}',
        f'{{"{SERIES_KEY}": {{"2024-06-06": {{}}, "2024-06-07": {entry_json}, "2024-06-06": {entry_json}}}}}',
        f'{{"{SERIES_KEY}": {{"2024-06-06": {entry_json}, "2024-06-06": {{}}}}}}',
        f'{{"Note": "\\q", "{SERIES_KEY}": {{}}}}',
        make_response_body(
            {"2024-06-10": make_series_entry(), " 2024-06-10": make_series_entry()}
        ),
        make_response_body(
            {
                "\xa02024-06-11\n": make_series_entry(volume="2.5"),
                "2024-05-31": make_series_entry(),
            }
        ),
        make_response_body(
            {
                "2024-02-30": make_series_entry(),
                "": make_series_entry(),
                "2024-06-12": make_series_entry(),
            }
        ),
        make_response_body(
            {
                "2024-06-13": None,
                "2024-06-14": 5,
                "2024-06-15": [make_series_entry()],
                "2024-06-16": "x",
            }
        ),
        make_response_body({"2024-06-17": make_series_entry(volume="1e19")}),
        *(
            make_response_body({f"2024-08-{i + 1:02}": make_series_entry(close)})
            for i, close in enumerate(close_values)
        ),
    ]
    rate_limit_body = '{"Information": "wait"}'
    other_responses = [
        *(
            (make_timestamp(day), "N1", "full", text)
            for day, text in [
                (3, rate_limit_body),
                (4, valid_body),
                (5, rate_limit_body),
            ]
        ),
        (make_timestamp(5), "N1", "compact", rate_limit_body),
        (
            make_timestamp(6),
            "N6",
            "full",
            make_response_body({"2024-06-03": make_series_entry("6")}),
        ),
        (
            make_timestamp(6),
            "N6",
            "full",
            make_response_body({"2024-06-03": make_series_entry("7")}),
        ),
        (
            make_timestamp(5),
            "N6",
            "compact",
            make_response_body({"2024-06-03": make_series_entry("8")}),
        ),
        (make_timestamp(3), "N7", "full", rate_limit_body),
        (make_timestamp(3), "ORPHAN", "full", valid_body),
    ]
    responses = [
        (make_timestamp(3), "LONG", "compact", text) for text in bodies
    ] + other_responses
    rows = [(row_id, *response) for row_id, response in enumerate(responses, 1)]
    return rows + rows[::3]


def make_html_page(*rows):
    table = [("Symbol", "Name", "Sector"), *rows]
    markup = "".join(f"<tr><td>{'</td><td>'.join(row)}</td></tr>" for row in table)
    return f"<html><table><tbody>{markup}</tbody></table></html>"


def _make_company_feed():
    listings = [
        (
            1,
            make_timestamp(5),
            " LONG\x1c",
            "\u2003Long \t\n Holdings\xa0",
            "Fuels\nand\tOres",
        ),
        (1, make_timestamp(5), "LONG", "Tied, later id", None),
        (2, make_timestamp(4), "LONG", "Late and old", "Media"),
        (2, make_timestamp(6), "LONG", "n" * 101, "Media"),
        (2, make_timestamp(4), "NEW", "", "  "),
        (2, make_timestamp(4), "new", "😀" * 100, "g" * 50 + "   "),
        (3, make_timestamp(4), None, "No symbol", "Media"),
        (3, make_timestamp(4), None, "No symbol", "Media"),
        (3, make_timestamp(4), " \t", "Blank", "Media"),
        (3, make_timestamp(4), "", "Empty", "Media"),
        (3, make_timestamp(4), "ELEVENCHARS", "Too long", "g" * 51),
        (3, make_timestamp(4), "A  \u200b  B", "Zero width is no space\n", "x\x85"),
        (3, make_timestamp(4), "HOLES", None, None),
    ]
    rows = [(row_id, *listing) for row_id, listing in enumerate(listings, 1)]
    return rows + rows[::5]


def _make_predictions():
    values = [
        "[0.01, -0.02, 3e-3]",
        '"[0.01,0.02]"',
        " [ 1 ] ",
        "[]",
        '"[]"',
        "[0.1, null]",
        "{}",
    ]
    values += [
        '["0.1"]',
        "[[0.1]]",
        "[0.1",
        "[0.1] x",
        "0.1",
        "[true]",
        json.dumps('"[0.1]"'),
        "",
    ]
    values += ["[01]", "[1 2]", "[-]", json.dumps([0.001] * 70), '"[0.1]" x']
    days = [date(2019, 1, 1), date(2024, 5, 25), date(2024, 5, 29), date(2024, 6, 3)]
    predictions = [
        *(
            (date(2024, 3, 1 + i), "mlp", "LONG", 100, 5, value)
            for i, value in enumerate(values)
        ),
        *(
            (d, "gru", s, 20, 3, values[0])
            for d in days
            for s in ("HOLES", "ORPHAN", "N14", "N7")
        ),
        *(
            (days[1], "odd", "LONG", n, 5, values[1])
            for n in (None, None, 0, -1, 1, 2**31 - 1)
        ),
        *(
            (days[1], "odd", s, 5, None, values[0])
            for s in (None, "NOBARS", "X" * 11, "")
        ),
        *((days[3], NAIVE_CONFIG, "N106", 100, 5, value) for value in values[:2]),
        (days[3], NAIVE_CONFIG, "N101", 100, None, values[0]),
        (days[0], "early", "N18", 1, 1, values[0]),
    ]
    return [(3 * index, *prediction) for index, prediction in enumerate(predictions, 1)]


def _make_prediction_feed():
    defaults = (date(2024, 6, 4), "mlp", "LONG", 100, 5, "[0.1]")
    overrides = [
        (5, None),
        (5, "first"),
        (5, "second"),
        (0, None),
        (1, None),
        (2, None),
        (3, None),
    ]
    overrides += [
        (4, None),
        (3, 0),
        (4, -1),
        (2, "X" * 11),
        (2, ""),
        (2, "long"),
        (1, "mlp "),
    ]
    overrides += [(0, date(2024, 3, 1))] * 2
    records = [
        (*defaults[:index], value, *defaults[index + 1 :]) for index, value in overrides
    ]
    rows = [
        (row_id, make_timestamp(20 - row_id), *record)
        for row_id, record in enumerate(records, 1)
    ]
    return rows + rows[::2]


def _make_forecast_requests():
    counts = [
        "",
        "0",
        "-5",
        "+7",
        " 007 ",
        "5.0",
        "1e2",
        "ten",
        "2147483647",
        "2147483648",
        "٣",
    ]
    counts += ["\t5", "5\n", "+ 5", "0" * 30 + "1", "9" * 30]
    requests = [
        *(("LONG", count, None) for count in counts),
        *(("N106", "20", count) for count in counts),
        *(
            (s, None, None)
            for s in (None, "", "long", "LONG ", "HOLES", "ORPHAN", "N101", "N106")
        ),
        *((symbol, "1", "1") for symbol in ("FLAT", "N2", *EDGE_CASE_SYMBOLS)),
        *(("N14", "10", count) for count in ("3", "3", "4")),
        (None, "x", None),
        ("LONG", "2147483647", "2147483647"),
    ]
    rows = [
        (row_id, make_timestamp(3 + row_id // 20, 23), *request)
        for row_id, request in enumerate(requests, 1)
    ]
    return rows + rows[::3]


def _make_csv_lines(bars):
    def format_csv_line(row):
        return ",".join(
            "" if field is None else str(field) for field in (row[1], row[0], *row[2:])
        )

    high_values = [
        "",
        '""',
        '"1.5"',
        "-0",
        "+.5",
        "5.",
        "1e-3",
        " 1",
        "NaN",
        "1d",
        '"1,204.5"',
        "0x1",
    ]
    volumes = ["", "-5", "+5", "5.0", "1e3", str(2**63 - 1), str(2**63), '"7"', "7\r"]
    symbols = ["", '""', " a ", '"A,B"', '"A""B"', 'A"B', "\\", '"\\"', "null"]
    days = [
        "2023-02-29",
        " 2024-01-05",
        "2024-1-5",
        '"2024-01-05"',
        "",
        "0000-01-01",
        "1500-03-01",
    ]
    lines = [
        *(
            "date,symbol,open,high,low,close,volume",
            '"date","symbol",open,high,low,close,volume',
        ),
        *(None, "", ",,,,,,", "2024-01-05,A,1,2,3,4", "2024-01-05,A,1,2,3,4,5,"),
        *(format_csv_line(row) for row in bars if row[0] in ("LONG", "HOLES")),
        *(f"2024-01-05,A,1,{high},3,4,5" for high in high_values),
        *(f"2024-01-05,A,1,2,3,4,{volume}" for volume in volumes),
        *(f"2024-01-05,{symbol},1,2,3,4,5" for symbol in symbols),
        *(f"{day},A,1,2,3,4,5" for day in days),
        *["2024-04-05,LONG,50,51,49,50.5,1000"] * 2,
        "2024-04-05,LONG,x,51,49,50.5,1000",
    ]
    return [(row_id, 1 + row_id // 900, text) for row_id, text in enumerate(lines, 1)]


def _make_company_pages():
    pages = [
        (
            make_timestamp(5),
            make_html_page(
                ("LONG", "Long  &amp;\n Short", "Fuels"), ("NEW", "New", "Media")
            ),
        ),
        (
            make_timestamp(4),
            make_html_page(("LONG", "Late and old", "Media"), ("N1", "One", "Media")),
        ),
        (make_timestamp(5), make_html_page(("NEW", "Tied, later id", "Media"))),
        (
            make_timestamp(6),
            make_html_page(("N6", "Fine", "Media"), ("N7", "Two texts")),
        ),
        (
            make_timestamp(6),
            make_html_page(("N6", "Once", "Media"), (" N6\xa0", "Twice", "Media")),
        ),
        (make_timestamp(6), make_html_page(("N6", "n" * 101, "Media"))),
        *(
            (make_timestamp(7), html)
            for html in (None, "", "<p>No table</p>", make_html_page())
        ),
    ]
    rows = [(row_id, *page) for row_id, page in enumerate(pages, 1)]
    return rows + rows[::3]


def make_edge_case_tables():
    bars = _make_daily_bars()
    return {
        "companies": _make_companies(bars),
        "daily_bars": [
            bars[index] for index in np.random.default_rng(0).permutation(len(bars))
        ],
        "archive_bars": make_random_walk("LONG", 300, 8, date(2021, 2, 25))
        + make_random_walk("GONE", 40, 9),
        "predictions": _make_predictions(),
        "bar_feed": _make_bar_feed(bars),
        "api_responses": _make_api_responses(),
        "company_pages": _make_company_pages(),
        "company_feed": _make_company_feed(),
        "prediction_feed": _make_prediction_feed(),
        "forecast_requests": _make_forecast_requests(),
        "csv_lines": _make_csv_lines(bars),
    }
