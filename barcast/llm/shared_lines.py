"""Line deduplication by pairwise alignment.

Each span of lines that also occurs in earlier documents is matched to one source: the first
document containing the whole span. The pair is aligned with patience diff, and common blocks are
removed from the later document. A passage shared by n documents therefore produces O(n) pairs
rather than O(n^2), with no frequency cap that would let duplicates through. Only line hashes are
shuffled until the deletions are applied.
"""

from collections.abc import Iterator
from functools import partial
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    array_join,
    btrim,
    coalesce,
    collect_list,
    collect_set,
    expr,
    inline,
    length,
    lit,
    row_number,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from barcast.functions.columns import exprs, let
from barcast.llm.alignment import patience_diff
from barcast.llm.batches import map_columns
from barcast.llm.frames import (
    WORD,
    broadcast_if_small,
    row_key,
    salted_join,
    unique_column_name,
    with_group_aggregates,
)
from barcast.operators.skew import hint_sort_merge_join
from barcast.session import checkpoint
from barcast.settings import require_positive

MIN_BLOCK_CHARS = 25


def _hash_lines(docs: DataFrame) -> DataFrame:
    """Return the hash, length and line number of each document's non-blank ``lines``."""
    trimmed = transform(split("text", "\n"), lambda line: btrim(line, lit(" \t\v\f\r")))
    line_structs = transform(
        trimmed,
        lambda line, number: struct(
            xxhash64(line).alias("hash"),
            length(line).alias("chars"),
            number.alias("number"),
        ),
    )
    lines = F.filter(line_structs, lambda line: line.chars > 0).alias("lines")
    valid_docs = docs.filter("doc_id IS NOT NULL AND text IS NOT NULL")
    return valid_docs.select(
        row_key("doc_id", "text").alias("doc"), lines
    ).dropDuplicates(["doc"])


def _find_shared_spans(hashed_docs: DataFrame, min_chars: int) -> DataFrame:
    """Return the ``hash``, start index ``place`` and line range ``span`` of each shared span.

    A span is the shortest sequence of lines with at least ``min_chars`` characters that starts or
    ends at a given line of a ``doc``, so every block of that size is covered by its spans. Two
    adjacent lines totalling that size also form a span, to cover the blank lines between them; if
    there are none, its ``span`` column is null.
    """
    lines = hashed_docs.selectExpr("doc", "posexplode(lines) AS (place, line)")
    shared = with_group_aggregates(
        lines.select("doc", "place", "line.*"),
        "hash",
        "doc",
        "is_shared",
        is_shared="min(doc.id) < max(doc.id)",
    )
    doc_window = Window.partitionBy("doc").orderBy("place")
    with_offsets = shared.select(
        "*",
        (F.col("place") - row_number().over(doc_window)).alias("run"),
        (F.sum("chars").over(doc_window) - F.col("chars")).alias("start"),
        F.sum("chars").over(doc_window).alias("stop"),
    )

    def build_span(frame: WindowSpec) -> Column:
        first_line, last_line = (agg("number").over(frame) for agg in (F.min, F.max))
        span_struct = struct(
            xxhash64(collect_list("hash").over(frame)).alias("hash"),
            F.min("place").over(frame).alias("place"),
            struct(first_line.alias("top"), last_line.alias("bottom")).alias("span"),
        )
        return when(F.sum("chars").over(frame) >= min_chars, span_struct)

    run_window = Window.partitionBy("doc", "run")
    spans = with_offsets.select(
        "doc",
        build_span(run_window.orderBy("start").rangeBetween(0, min_chars - 1)).alias(
            "ahead"
        ),
        build_span(run_window.orderBy("start").rowsBetween(0, 1)).alias("pair"),
        build_span(run_window.orderBy("stop").rangeBetween(1 - min_chars, 0)).alias(
            "behind"
        ),
    )
    span = spans.pair.span
    pair = spans.pair.withField("span", when(span.bottom > span.top + 1, span))
    distinct_spans = array_distinct(array_compact(array("ahead", "behind", pair)))
    return spans.select("doc", inline(distinct_spans))


def _find_candidate_pairs(hashed_docs: DataFrame, min_chars: int) -> DataFrame:
    """Return pairs of ``doc`` and earlier source ``partner``, with matched positions and lines."""
    with_origin = with_group_aggregates(
        _find_shared_spans(hashed_docs, min_chars),
        "hash",
        "doc",
        "origin.doc.id < latest",
        origin="min(struct(doc, place))",
        latest="max(doc.id)",
    )
    matches = with_origin.filter("origin.doc.id < doc.id AND span IS NOT NULL")
    return matches.groupBy("doc", F.col("origin.doc").alias("partner")).agg(
        *exprs("min(place) AS first", "max(place) AS last"),
        *exprs("min(origin.place) AS their_first", "max(origin.place) AS their_last"),
        expr(
            "array_distinct(flatten(collect_list(sequence(span.top, span.bottom)))) AS tied"
        ),
    )


def _find_common_blocks(ours: list[int], theirs: list[int]) -> Iterator[list[int]]:
    """Yield the indices in ``ours`` of each common block that is contiguous on both sides.

    Lines aligned by the diff are matched first, followed by moved lines.
    """
    alignment = dict(patience_diff(ours, theirs))
    first_index = {line: index for index, line in reversed(list(enumerate(theirs)))}
    for index, line in enumerate(ours):
        if index not in alignment and line in first_index:
            next_index = alignment.get(index - 1, len(theirs)) + 1
            continues_block = theirs[next_index : next_index + 1] == [line]
            alignment[index] = next_index if continues_block else first_index[line]
    matches = enumerate(sorted(alignment.items()))
    for _, block in groupby(
        matches, lambda item: (item[1][0] - item[0], item[1][1] - item[0])
    ):
        yield [index for _, (index, _) in block]


def _find_lines_to_delete(
    hashes: pa.Array,
    chars: pa.Array,
    numbers: pa.Array,
    theirs: pa.Array,
    min_chars: int,
) -> list[pa.Array]:
    """Return one column of each pair's line numbers in common blocks of at least ``min_chars``."""
    pairs = zip(*(column.to_pylist() for column in (hashes, chars, numbers, theirs)))
    deleted = [
        [
            line
            for block in _find_common_blocks(doc_hashes, source_hashes)
            if sum(line_lengths[index] for index in block) >= min_chars
            for line in range(line_numbers[block[0]], line_numbers[block[-1]] + 1)
        ]
        for doc_hashes, line_lengths, line_numbers, source_hashes in pairs
    ]
    return [pa.array(deleted, pa.list_(pa.int32()))]


def find_shared_blocks(docs: DataFrame, min_chars: int = MIN_BLOCK_CHARS) -> DataFrame:
    """Return ``deleted`` line numbers and ``sources`` for each ``doc`` that repeats earlier ones.

    Each pair is aligned from ``min_chars`` lines before its first match to ``min_chars`` lines after
    its last. Spans outside that range are paired with their own source, so no duplicates are missed
    and a long document is not shuffled in full to every document it shares a line with. A pair's
    matched spans are deleted even if the diff aligns their lines with other copies in the source.
    """
    require_positive(min_chars=min_chars)

    def slice_with_context(lines: str, first: str, last: str) -> str:
        start = f"greatest({first} - {min_chars}, 0)"
        return f"slice({lines}, {start} + 1, {last} + {min_chars} - {start} + 1)"

    hashed_docs = checkpoint(_hash_lines(docs))
    candidates = _find_candidate_pairs(hashed_docs, min_chars).join(
        hint_sort_merge_join(hashed_docs), "doc"
    )
    pairs = candidates.selectExpr(
        "doc",
        "partner",
        "tied",
        f"{slice_with_context('lines', 'first', 'last')} AS ours",
        "their_first",
        "greatest(their_last, their_first + last - first) AS their_last",
    )
    source_docs = hashed_docs.withColumnRenamed("doc", "partner")
    joined = salted_join(checkpoint(pairs), source_docs, "partner", "doc").selectExpr(
        "doc",
        "partner.id AS source",
        "tied",
        *("ours.hash", "ours.chars", "ours.number"),
        f"{slice_with_context('lines', 'their_first', 'their_last')}.hash AS theirs",
    )
    align = partial(_find_lines_to_delete, min_chars=min_chars)
    aligned = map_columns(
        joined, ["hash", "chars", "number", "theirs"], align, "deleted array<int>"
    )
    lines = aligned.selectExpr(
        "doc", "source", "explode(array_union(deleted, tied)) AS line"
    )
    return lines.groupBy("doc").agg(
        sort_array(collect_set("line")).alias("deleted"),
        sort_array(collect_set("source")).alias("sources"),
    )


def _with_dedup_result(docs: DataFrame, result_col: str, min_chars: int) -> DataFrame:
    """Add ``result_col``, a struct of the remaining ``text``, ``n_deleted`` and ``sources``.

    The struct is null for unchanged documents.
    """
    shared_blocks = checkpoint(find_shared_blocks(docs, min_chars))
    edits = broadcast_if_small(
        shared_blocks, "96 + 4 * size(deleted) + 8 * size(sources)"
    )
    edit = F.col(result_col)
    joined = docs.join(
        edits.select(struct("*").alias(result_col)),
        row_key("doc_id", "text") == edit.doc,
        "left",
    )

    def apply_deletions(lines: Column) -> Column:
        numbers = array_except(sequence(lit(0), size(lines) - 1), edit.deleted)
        return array_join(transform(numbers, lambda number: lines[number]), "\n")

    result = struct(
        let(split("text", "\n"), apply_deletions).alias("text"),
        size(edit.deleted).cast("long").alias("n_deleted"),
        edit.sources.alias("sources"),
    )
    return joined.withColumn(result_col, when(edit.isNotNull(), result))


def deduplicate_lines(docs: DataFrame, min_chars: int = MIN_BLOCK_CHARS) -> DataFrame:
    """Return ``doc_id``, deduplicated ``text``, ``n_deleted_lines`` and ``source_ids`` per row.

    A block of lines is removed if it also occurs in a document with a lower id and has at least
    ``min_chars`` characters; shorter blocks can match by chance. Lines are trimmed before
    comparison, and blank lines are removed only inside a block. The first document containing a
    line always keeps it.

    Null and empty texts are unchanged. Rows with the same id are not deduplicated against each
    other, and rows with a null id are neither modified nor used as sources.
    """
    return _with_dedup_result(
        docs.select("doc_id", "text"), "outcome", min_chars
    ).selectExpr(
        "doc_id",
        "coalesce(outcome.text, text) AS text",
        "coalesce(outcome.n_deleted, 0) AS n_deleted_lines",
        "coalesce(outcome.sources, array()) AS source_ids",
    )


def drop_shared_lines(docs: DataFrame, min_chars: int = MIN_BLOCK_CHARS) -> DataFrame:
    """Deduplicate ``text`` as in ``deduplicate_lines`` and update ``n_chars`` if present.

    Documents that lose all their words are dropped.
    """
    result_col = unique_column_name(docs, "outcome")
    text = F.col(result_col).text
    updates = {"text": text, "n_chars": length(text)}
    deduplicated = _with_dedup_result(docs, result_col, min_chars).filter(
        coalesce(text.rlike(WORD), lit(True))
    )
    update_cols = updates.keys() & docs.columns
    return deduplicated.withColumns(
        {col: coalesce(updates[col], col) for col in update_cols}
    ).drop(result_col)
