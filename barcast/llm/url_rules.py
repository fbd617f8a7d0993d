"""URL allowlist and blocklist matching by hash prefix, using only built-in DataFrame functions.

Each URL is expanded into the few ``host suffix + path prefix`` expressions that could match a rule.
These are equi-joined to the rules on a four-byte SHA-256 prefix, each candidate is verified against
the full digest, and the longest matching rule takes precedence.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    call_function,
    coalesce,
    col,
    concat,
    explode,
    expr,
    flatten,
    left,
    lit,
    regexp_extract,
    sha2,
    struct,
    substring,
    transform,
    translate,
    unhex,
)

from barcast.llm.frames import is_broadcastable, salted_join

RULE_SCHEMA = "host string, path string, verdict string"
VERDICTS = ("allow", "block")
_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"


def _ascii_lower(text: Column | str) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _normalize_rules(rules: DataFrame) -> DataFrame:
    normalized_df = rules.select(
        _ascii_lower("host").alias("host"),
        expr("coalesce(path, '') AS path"),
        "verdict",
    )
    return normalized_df.filter("host != '' AND left(path, 1) IN ('', '/')").filter(
        col("verdict").isin(*VERDICTS)
    )


def _url_lookup_expressions(rules: DataFrame) -> Column:
    """Build the array of lookup expressions for a row's ``host`` and ``path``.

    Only host label counts and path lengths that occur in the rules are used; their number is
    bounded by the longest rule's length. Directory rules are only checked at slashes in the path.
    """
    rule_sizes = rules.selectExpr(
        "collect_set(size(split(host, '[.]')))",
        "collect_set(length(path)) FILTER (WHERE endswith(path, '/'))",
        "collect_set(length(path)) FILTER (WHERE NOT endswith(path, '/'))",
    ).first()
    label_counts, dir_lengths, other_lengths = (
        lit(sorted(sizes)).cast("array<int>") for sizes in rule_sizes
    )
    host, path = col("host"), col("path")
    prefix_lengths = concat(
        F.filter(dir_lengths, lambda size: substring(path, size, 1) == "/"),
        other_lengths,
    )

    def build_suffix_expressions(label_count: Column) -> Column:
        suffix = call_function("substring_index", host, lit("."), -label_count)
        return transform(prefix_lengths, lambda size: concat(suffix, left(path, size)))

    return array_distinct(flatten(transform(label_counts, build_suffix_expressions)))


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow", prefix_bytes: int = 4
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, the matched ``rule`` and ``verdict`` for each page.

    A rule (see ``RULE_SCHEMA``) matches its host and all subdomains when its path is a prefix of
    the URL's. The longest rule takes precedence; ties go to the longer host, then to ``block``. If
    no rule matches, ``rule`` is null and the verdict is ``default``. A rule without a path matches
    every path. Rules with no host, an unknown verdict or a path with no leading slash are ignored.

    The host follows the first ``://``, includes the port and is ASCII-lowercased. A null URL or one
    without ``://`` has an empty host and path. Duplicate rows and rows with null ids are preserved.
    """
    if default not in VERDICTS:
        raise ValueError(f"default must be one of {VERDICTS}, not {default!r}")
    url = coalesce("url", lit(""))
    parsed_pages = pages.select(
        struct(
            "page_id",
            _ascii_lower(regexp_extract(url, _HOST_AND_PATH, 1)).alias("host"),
            regexp_extract(url, _HOST_AND_PATH, 2).alias("path"),
        ).alias("page")
    )
    rules = _normalize_rules(rules).distinct()

    def with_hash_prefix(df: DataFrame, text_col: str, digest_col: str) -> DataFrame:
        hashed_df = df.withColumn(digest_col, unhex(sha2(text_col, 256)))
        return hashed_df.withColumn("prefix", substring(digest_col, 1, prefix_bytes))

    rule_lookup = rules.selectExpr(
        "host || path AS rule", "length(host) AS host_length", "verdict"
    )
    rule_lookup = with_hash_prefix(rule_lookup, "rule", "rule_digest")
    exploded_df = parsed_pages.select("page", "page.*").withColumn(
        "text", explode(_url_lookup_expressions(rules))
    )
    url_hashes = with_hash_prefix(exploded_df, "text", "digest").select(
        "page", "digest", "prefix"
    )
    if is_broadcastable(rule_lookup, "octet_length(rule) + 128"):
        candidates = url_hashes.join(broadcast(rule_lookup), "prefix")
    else:
        candidates = salted_join(url_hashes, rule_lookup, "prefix", spread_by="page")
    precedence = expr("max(struct(length(rule), host_length, verdict, rule)) AS best")
    best_matches = (
        candidates.filter("digest = rule_digest").groupBy("page").agg(precedence)
    )
    verdict = coalesce("best.verdict", lit(default)).alias("verdict")
    return parsed_pages.join(best_matches, "page", "left").select(
        "page.*", "best.rule", verdict
    )
