"""Benchmark decontamination using a prefix-filtered set join.

Each benchmark n-gram (``window``) is a set of word shingles, ordered by ascending corpus frequency.
A document that contains the n-gram contains all its shingles, so the prefix filter needs only one
token: the rarest shingle. Documents are joined to n-grams on that token, length and position
filters prune the candidates, and an exact word comparison verifies the rest.

Documents are scanned twice, to count and to match, and are never shuffled: a bounded-size Bloom
filter limits the scan output to shingles that may occur in the benchmark.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    collect_set,
    expr,
    flatten,
    sort_array,
    struct,
)

from barcast.llm.batches import to_list_array, map_columns, lengths_to_offsets
from barcast.llm.frames import (
    broadcast_if_small,
    is_broadcastable,
    row_key,
    salted_join,
    unique_column_name,
)
from barcast.llm.shingles import Words, hash_shingles
from barcast.operators.skew import hint_sort_merge_join
from barcast.session import checkpoint
from barcast.settings import require_positive

_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_SHINGLE_WORDS = 3
# Number of 64-bit Bloom filter cells per token, capped at 32 MB in total. A more saturated filter
# sends more false positives to the join but does not change the result.
_CELLS_PER_TOKEN = 64
_MAX_CELLS = 2**22


@dataclass(frozen=True)
class OverlapConfig:
    """Thresholds for n-gram overlap with a benchmark.

    A document is contaminated if at least ``percent`` percent of its words are covered by benchmark
    n-grams of ``window`` words.
    """

    window: int = 13
    percent: int = 5

    def __post_init__(self) -> None:
        require_positive(window=self.window)


def _benchmark_ngrams(benchmark: DataFrame, ngram_size: int) -> DataFrame:
    """Return distinct rows of ``item_id``, n-gram (``window``) and shingle hashes (``tokens``)."""
    shingle_size = min(_SHINGLE_WORDS, ngram_size)

    def extract_shingles(texts: pa.Array) -> list[pa.Array]:
        words = Words.of(texts, _SEPARATORS)
        shingles = words.shingles(shingle_size)
        tokens = to_list_array(
            lengths_to_offsets([len(hashes) for hashes in shingles]),
            np.concatenate(shingles),
        )
        return [to_list_array(words.offsets, words.values), tokens]

    output_schema = "words array<string>, tokens array<long>"
    items = map_columns(
        benchmark.select("item_id", "text"), ["text"], extract_shingles, output_schema
    )
    starts = expr(f"explode(sequence(1, greatest(size(words) - {ngram_size} + 1, 1)))")
    exploded = items.filter("size(words) > 0").withColumn("start", starts)
    return exploded.selectExpr(
        "item_id",
        f"slice(words, start, {ngram_size}) AS window",
        f"slice(tokens, start, {ngram_size - shingle_size + 1}) AS tokens",
    ).distinct()


def _build_bit_filter(tokens: DataFrame) -> np.ndarray:
    """Build a single-hash Bloom filter on ``token`` with a power-of-two number of 64-bit cells."""
    num_cells = min(1 << (tokens.count() * _CELLS_PER_TOKEN).bit_length(), _MAX_CELLS)
    cell_index = expr(f"shiftright(token, 6) & {num_cells - 1}").alias("cell")
    bitmasks = (
        tokens.groupBy(cell_index)
        .agg(expr("bit_or(shiftleft(1L, int(token & 63)))"))
        .toArrow()
    )
    cells = np.zeros(num_cells, np.int64)
    cells[bitmasks[0].to_numpy()] = bitmasks[1].to_numpy()
    return cells


def _scan(
    docs: DataFrame, tokens: DataFrame, shingle_sizes: Sequence[int], with_words: bool
) -> DataFrame:
    """Return each document's ``n_words`` and the shingles (``found``) that may be in ``tokens``.

    ``words`` is populated only if ``with_words`` is set and the document has a candidate shingle.
    """
    filter_bc = docs.sparkSession.sparkContext.broadcast(
        _build_bit_filter(tokens.select("token").distinct())
    )

    def scan_batch(batch: pa.Array) -> list[pa.Array | np.ndarray]:
        words = Words.of(batch, _SEPARATORS)
        cells = filter_bc.value
        starts = [np.empty(0, np.int64)]
        hashes = [np.empty(0, np.int64)]
        for shingle_size in shingle_sizes:
            shingles = hash_shingles(words.hashes, shingle_size)
            hit_indices = np.flatnonzero(
                (cells[(shingles >> 6) & (len(cells) - 1)] >> (shingles & 63)) & 1
            )
            doc_ends = words.offsets[
                np.searchsorted(words.offsets, hit_indices, "right")
            ]
            starts.append(hit_indices[hit_indices + shingle_size <= doc_ends])
            hashes.append(shingles[starts[-1]])
        order = np.argsort(np.concatenate(starts))
        starts = np.concatenate(starts)[order]
        hashes = np.concatenate(hashes)[order]
        offsets = np.searchsorted(starts, words.offsets)
        positions = (starts - np.repeat(words.offsets[:-1], np.diff(offsets))).astype(
            np.int32
        )
        candidates = pa.StructArray.from_arrays(
            [positions, hashes], ["position", "token"]
        )
        include_words = (np.diff(offsets) > 0) & with_words
        values = words.values.filter(np.repeat(include_words, words.counts))
        word_lists = to_list_array(
            lengths_to_offsets(words.counts * include_words), values
        )
        return [words.counts, to_list_array(offsets, candidates), word_lists]

    output_schema = "n_words long, found array<struct<position: int, token: long>>, words array<string>"
    return map_columns(docs, ["text"], scan_batch, output_schema)


def _select_rarest_tokens(ngrams: DataFrame, scanned_docs: DataFrame) -> DataFrame:
    """Return each distinct ``window`` with its rarest ``token`` and that token's ``offset``."""
    token_counts = (
        scanned_docs.selectExpr("explode(found.token) AS token")
        .groupBy("token")
        .count()
    )
    distinct_ngrams = ngrams.select("window", "tokens").distinct()
    ngram_tokens = distinct_ngrams.selectExpr(
        "window", "posexplode(tokens) AS (offset, token)"
    )
    rarest = expr("min(struct(coalesce(count, 0) AS count, token, offset)) AS rarest")
    rarest_tokens = (
        ngram_tokens.join(token_counts, "token", "left").groupBy("window").agg(rarest)
    )
    return rarest_tokens.filter("rarest.count > 0").select(
        "window", "rarest.token", "rarest.offset"
    )


def _join_benchmark(rows: DataFrame, ngrams: DataFrame, key: str) -> DataFrame:
    if is_broadcastable(
        ngrams, "octet_length(array_join(window, '')) + 16 * size(window) + 64"
    ):
        return rows.join(broadcast(ngrams), key)
    return salted_join(checkpoint(rows), ngrams, key, spread_by="doc")


def _find_ngram_occurrences(
    scanned_docs: DataFrame, prefixes: DataFrame, ngram_size: int
) -> DataFrame:
    """Find every occurrence of a ``window`` in a ``doc``, with its 0-based word index ``start``."""
    probes = scanned_docs.selectExpr(
        "doc", "n_words", "words", "inline(found)"
    ).selectExpr(
        *("doc", "n_words", "position", "token"),
        f"greatest(position - {ngram_size - 1}, 0) AS context_start",
        f"slice(words, context_start + 1, position - context_start + {ngram_size}) AS context",
    )
    joined = _join_benchmark(probes, prefixes, "token")
    candidates = joined.withColumn("start", expr("position - offset"))
    in_bounds = candidates.filter(
        "size(window) <= n_words AND start BETWEEN 0 AND n_words - size(window)"
    )
    is_exact_match = (
        "slice(context, greatest(start - context_start, 0) + 1, size(window)) = window"
    )
    return in_bounds.filter(is_exact_match).select("doc", "start", "window")


def _find_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapConfig
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return per-row word counts, n-gram occurrences, and the occurrences joined to ``item_id``."""
    keyed_docs = docs.select(row_key("doc_id", "text").alias("doc"), "text")
    ngrams = checkpoint(_benchmark_ngrams(benchmark, overlap.window))
    shingle_sizes = ngrams.selectExpr(
        "collect_set(size(window) - size(tokens) + 1)"
    ).first()[0]
    all_tokens = ngrams.selectExpr("explode(tokens) AS token")
    scanned_docs = checkpoint(
        _scan(keyed_docs, all_tokens, shingle_sizes, with_words=False)
    )
    prefixes = checkpoint(_select_rarest_tokens(ngrams, scanned_docs))
    candidates = _scan(keyed_docs, prefixes, shingle_sizes, with_words=True)
    occurrences = checkpoint(
        _find_ngram_occurrences(candidates, prefixes, overlap.window)
    )
    item_matches = _join_benchmark(
        occurrences, ngrams.select("window", "item_id"), "window"
    )
    return scanned_docs.select("doc", "n_words"), occurrences, item_matches


def _score_contamination(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapConfig
) -> DataFrame:
    word_counts, occurrences, item_matches = _find_benchmark_matches(
        docs, benchmark, overlap
    )
    hit_positions = occurrences.selectExpr(
        "doc", "explode(sequence(start, start + size(window) - 1))"
    )
    hit_counts = hit_positions.distinct().groupBy("doc").count()
    items = item_matches.groupBy("doc").agg(
        sort_array(collect_set("item_id")).alias("items")
    )
    return word_counts.join(
        hint_sort_merge_join(hit_counts.join(items, "doc")), "doc", "left"
    ).selectExpr(
        "doc",
        "n_words",
        "coalesce(count, 0) AS n_hit",
        "coalesce(items, array()) AS item_ids",
        f"n_hit > 0 AND 100 * n_hit >= {overlap.percent} * n_words AS contaminated",
    )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit``, matched ``item_ids`` and ``contaminated`` per row.

    Text is split into words on ASCII punctuation, whitespace and control characters, and A-Z is
    lowercased. A word is a hit if it is covered by any n-gram of ``benchmark`` (``item_id``,
    ``text``). An item shorter than the n-gram size is a single n-gram; one without words has none.

    Null text has no words and is never flagged, and an empty benchmark flags nothing. Duplicate
    rows and null doc ids are preserved. ``item_ids`` is deduplicated; items with a null id
    contribute hits but are not listed.
    """
    scores = _score_contamination(docs, benchmark, overlap)
    return scores.selectExpr("doc.id AS doc_id", "* EXCEPT (doc)")


def find_passages(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return the matches behind ``find_contamination``, one row per span covered by an item.

    Overlapping or adjacent n-grams of the same ``item_id`` are merged into one span. ``start`` and
    ``end`` (exclusive) are 0-based word indices into ``doc_id``, and ``passage`` holds the
    normalised words. Documents without a hit, including null text, produce no rows. Duplicate rows
    are reported once, and items with a null id are treated as a single item.
    """
    _, _, item_matches = _find_benchmark_matches(docs, benchmark, overlap)
    window_spec = "PARTITION BY doc, item_id ORDER BY start, size(window)"
    preceding_spec = f"{window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    with_prev_end = item_matches.selectExpr(
        "*", f"max(start + size(window)) OVER ({preceding_spec}) AS reach"
    )
    with_span_id = with_prev_end.selectExpr(
        *("doc", "item_id", "start"),
        f"count_if(start > reach) OVER ({window_spec}) AS stretch",
        "slice(window, greatest(reach - start, 0) + 1, size(window)) AS fresh",
    )
    words = flatten(sort_array(collect_list(struct("start", "fresh"))).fresh)
    spans = with_span_id.groupBy("doc", "item_id", "stretch").agg(
        F.min("start").alias("start"), words.alias("words")
    )
    return spans.selectExpr(
        *("doc.id AS doc_id", "item_id", "start", "start + size(words) AS end"),
        "array_join(words, ' ') AS passage",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Drop the rows flagged by ``find_contamination`` and return the rest unchanged."""
    key_col = unique_column_name(docs, "doc")
    scores = _score_contamination(docs, benchmark, overlap)
    contaminated_keys = checkpoint(
        scores.filter("contaminated").select(col("doc").alias(key_col))
    )
    join_condition = row_key("doc_id", "text") == col(key_col)
    return docs.join(
        broadcast_if_small(contaminated_keys, "64"), join_condition, "left_anti"
    )
