import itertools
import re

import pyarrow as pa
import pytest

from barcast.llm import frames, jobs
from barcast.llm.url_rules import apply_url_rules
from tests.llm.corpus import assert_same_rows, make_df, read_sample_rows

RULES = [
    *jobs.URL_RULES,
    ("a.example.net", "/", "block"),
    ("example.net", "/en/private", "block"),
    ("example.org", "", "block"),
    ("example.com", "/de/", "allow"),
    ("example.com", "/x/", "block"),
    ("a.example.com", "/", "allow"),
]
INVALID_RULES = [
    (None, "/", "block"),
    ("", "", "block"),
    ("com", "/", None),
    ("co", "m/", "block"),
]
HOSTS = [
    "net",
    "example.net",
    "A.Example.NET",
    "badexample.net",
    "example.net.org",
    "example.net:80",
]
HOSTS += [
    "É.example.com",
    "a.example.com",
    "example.org",
    ".org",
    "x." * 2000 + "org",
    "",
]
PATHS = [
    "",
    "/",
    "/en",
    "/en/",
    "/EN/",
    "/en/privateer",
    "/de/1?a=/b",
    "/x/",
    "?/fr/",
    "#/",
    "/fr/\n" * 999,
]
URLS = [f"https://{host}{path}" for host, path in itertools.product(HOSTS, PATHS)]
URLS += [None, "", "example.net/en/", "://net/", "a://b/c://example.net/"]


def brute_force_url_matches(rows, rules, default_verdict="allow"):
    for page_id, url in rows:
        host, path = re.match(
            "([^/?#]*)([^?#]*)", (url or "").partition("://")[2]
        ).groups()
        host = host.encode().lower().decode()
        matching_rules = [
            (len(suffix + prefix), len(suffix), verdict, suffix + prefix)
            for suffix, prefix, verdict in rules
            if f".{host}".endswith(f".{suffix}") and path.startswith(prefix)
        ]
        *_, verdict, rule = max(matching_rules, default=(default_verdict, None))
        yield page_id, host, path, rule, verdict


@pytest.mark.parametrize(
    ("rules", "prefix_bytes", "broadcast_bytes"),
    [(RULES, 4, 2**20), (RULES, 0, -1), ([], 4, 2**20)],
)
def test_verdicts_match_brute_force_even_if_all_prefixes_collide(
    spark, monkeypatch, rules, prefix_bytes, broadcast_bytes
):
    monkeypatch.setattr(frames, "BROADCAST_BYTES", broadcast_bytes)
    rows = [*enumerate(URLS), (1, URLS[1]), (1, URLS[14]), (None, URLS[1])]
    pages_df = make_df(spark, {"page_id": pa.int64(), "url": pa.string()}, rows)
    rules_df = make_df(
        spark,
        dict.fromkeys(["host", "path", "verdict"], pa.string()),
        rules * 2 + INVALID_RULES,
    )
    assert_same_rows(
        apply_url_rules(pages_df, rules_df, "block", prefix_bytes),
        brute_force_url_matches(rows, rules, "block"),
    )


def test_verdicts_match_brute_force_on_sample_pages(spark, sample_dir):
    rows = read_sample_rows(sample_dir, "pages", "page_id", "url")
    assert_same_rows(
        jobs.url_verdicts(spark, sample_dir),
        brute_force_url_matches(rows, jobs.URL_RULES),
    )
