"""Extract the main text of web pages by diffing each page against its nearest neighbour by URL.

Pages with adjacent paths on the same host share a template. Their text lines are aligned by longest
common subsequence, and matching lines are removed. Markup then handles two cases the diff cannot:
ads, menus and comments are removed even when they vary between pages, and paragraphs marked up as
article content are kept even when they are shared.
"""

from collections.abc import Iterator
from functools import reduce
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, lower, regexp_extract

from barcast.functions.columns import exprs
from barcast.llm.alignment import longest_common_subsequence
from barcast.llm.batches import map_columns
from barcast.llm.frames import broadcast_if_small, row_key, salted_join, stored
from barcast.llm.html_lines import Line, extract_lines
from barcast.operators.skew import (
    hint_sort_merge_join,
    with_global_rank,
    with_previous_in_blocks,
)

DUPLICATE_THRESHOLD = 0.9


def _parse_pages(pages: pa.Array) -> list[pa.Array]:
    line_type = pa.struct([(name, pa.string()) for name in Line._fields])
    return [
        pa.array(
            [extract_lines(html) for html in pages.to_pylist()], pa.list_(line_type)
        )
    ]


def _extract_host_and_path(parsed: DataFrame) -> DataFrame:
    """Return distinct ``page``, ``host`` and ``path`` rows, excluding pages without a host."""
    page_paths = parsed.select(
        "page",
        lower(regexp_extract("url", "://([^/?#]*)", 1)).alias("host"),
        regexp_extract("url", "://[^/?#]*([^#]*)", 1).alias("path"),
    )
    return page_paths.filter("host != ''").distinct()


def _pair_adjacent_pages(page_paths: DataFrame) -> DataFrame:
    """Pair each ``page`` with the previous and next page (``other``) on its host, in path order."""
    lagged = with_previous_in_blocks(
        page_paths, ["host"], ["path", "page"], ["page", "path"]
    )
    pairs_sql = "struct(page, previous.page AS other), struct(previous.page AS page, page AS other)"
    return lagged.filter("previous IS NOT NULL").selectExpr(
        "page AS later",
        f"inline(array({pairs_sql}))",
        "array(path, previous.path) AS paths",
    )


def _align_pages(paths: pa.Array, ours: pa.Array, theirs: pa.Array) -> list[pa.Array]:
    """Return two columns: the common path prefix length and the matched line indices in ``ours``."""
    alignments = map(longest_common_subsequence, ours.to_pylist(), theirs.to_pylist())
    return [
        pa.array([len(commonprefix(pair)) for pair in paths.to_pylist()], pa.int32()),
        pa.array(
            [[index for index, _ in matches] for matches in alignments],
            pa.list_(pa.int32()),
        ),
    ]


def _compare_page_pairs(
    pairs: DataFrame, fingerprints: DataFrame, duplicate_threshold: float
) -> DataFrame:
    """Add each pair's path ``nearness``, ``shared`` line indices and ``differs`` flag."""
    joined = pairs.join(fingerprints, "page")
    aligned = map_columns(
        joined,
        ["paths", "ours", "theirs"],
        _align_pages,
        "nearness int, shared array<int>",
    )
    shared_size_sql = "aggregate(shared, 0L, (total, place) -> total + sizes[place])"
    total_size_sql = "aggregate(sizes, 0L, (total, size) -> total + size)"
    differs_sql = (
        f"{shared_size_sql} < {duplicate_threshold} * {total_size_sql} AS differs"
    )
    comparisons = (
        aligned.filter(f"{total_size_sql} > 0")
        .selectExpr("*", differs_sql)
        .drop("sizes")
    )
    return stored(comparisons, "page-pairs")


def _with_duplicate_runs(page_paths: DataFrame, adjacent_pairs: DataFrame) -> DataFrame:
    """Add a ``run`` id that increases in path order and is shared by adjacent mutual duplicates."""
    mutual_duplicates = (
        adjacent_pairs.filter("NOT differs")
        .groupBy("later")
        .count()
        .filter("count = 2")
    )
    ranked = with_global_rank(page_paths, ["host", "path", "page"]).withColumnRenamed(
        "rank", "place"
    )
    duplicate_flags = mutual_duplicates.selectExpr("later AS page", "true AS follows")
    flagged = stored(ranked.join(duplicate_flags, "page", "left"), "page-places")
    run_starts = with_global_rank(flagged.filter("follows IS NULL"), ["place"])
    continuations = with_global_rank(flagged.filter("follows"), ["place"])
    run_sql = "if(follows, place - rank, rank) AS run"
    return stored(
        run_starts.unionByName(continuations).selectExpr(*page_paths.columns, run_sql),
        "page-runs",
    )


def _find_nearest_distinct_page(comparisons: DataFrame) -> DataFrame:
    """Return each page's ``nearest`` non-duplicate, or null; ``met_copy`` flags any duplicate match."""
    nearest_sql = "max(struct(-distance, nearness, other, shared)) FILTER (WHERE differs) AS nearest"
    return comparisons.groupBy("page").agg(
        *exprs(nearest_sql, "bool_or(NOT differs) AS met_copy")
    )


def _find_nearest_across_runs(
    unresolved: DataFrame,
    runs: DataFrame,
    fingerprints: DataFrame,
    duplicate_threshold: float,
) -> Iterator[DataFrame]:
    """Yield ``_find_nearest_distinct_page`` results for ``unresolved`` pages by searching nearby runs.

    Each page is compared with the closest boundary page of each surrounding run. If it finds only
    duplicates, the search radius doubles each iteration until its host has no more runs.
    """
    boundaries_sql = "struct(1 AS side, min(struct(path, page)) AS edge)"
    boundaries_sql += ", struct(-1 AS side, max(struct(path, page)) AS edge)"
    boundaries = runs.groupBy("host", "run").agg(
        expr(f"inline(array({boundaries_sql}))")
    )
    boundaries = boundaries.selectExpr(
        "struct(host, run, side) AS target", "edge.*"
    ).join(fingerprints, "page")
    boundaries = boundaries.selectExpr(
        "target", "page AS other", "path AS their_path", "ours AS theirs"
    )
    radius = 1
    while not unresolved.isEmpty():
        offsets = unresolved.select("page").join(runs, "page")
        offsets = offsets.selectExpr(
            "*", f"explode(sequence({radius}, {2 * radius - 1})) AS distance"
        )
        probes = offsets.selectExpr("*", "explode(array(-1, 1)) AS side").selectExpr(
            "page",
            "path",
            "distance",
            "struct(host, run + side * distance AS run, side) AS target",
        )
        pairs = salted_join(probes, boundaries, "target", "page").selectExpr(
            "page", "other", "distance", "theirs", "array(path, their_path) AS paths"
        )
        neighbours = _find_nearest_distinct_page(
            _compare_page_pairs(pairs, fingerprints, duplicate_threshold)
        )
        yield neighbours.filter("nearest IS NOT NULL")
        unresolved = neighbours.filter("nearest IS NULL")
        radius = 2 * radius


def _find_shared_lines(parsed: DataFrame, duplicate_threshold: float) -> DataFrame:
    """Return each page's nearest non-duplicate neighbour and the indices of its ``shared`` lines."""
    fingerprints = parsed.selectExpr(
        "page",
        "transform(lines, line -> xxhash64(line.block, line.text)) AS ours",
        "transform(lines, line -> if(line.label = 'furniture', 0, length(line.text))) AS sizes",
    )
    fingerprints = hint_sort_merge_join(
        stored(fingerprints.dropDuplicates(["page"]), "page-outlines")
    )
    other_pages = fingerprints.selectExpr("page AS other", "ours AS theirs")
    page_paths = stored(_extract_host_and_path(parsed), "page-paths")
    adjacent_pairs = _compare_page_pairs(
        _pair_adjacent_pages(page_paths).join(other_pages, "other"),
        fingerprints,
        duplicate_threshold,
    )
    neighbours = _find_nearest_distinct_page(
        adjacent_pairs.withColumn("distance", lit(1))
    )
    resolved = neighbours.filter("NOT met_copy")
    unresolved = neighbours.filter("met_copy")
    if not unresolved.isEmpty():
        cross_run_matches = _find_nearest_across_runs(
            unresolved,
            _with_duplicate_runs(page_paths, adjacent_pairs),
            fingerprints,
            duplicate_threshold,
        )
        resolved = reduce(DataFrame.unionByName, cross_run_matches, resolved)
    return resolved.selectExpr(
        "page", "nearest.other.id AS neighbour_id", "nearest.shared"
    )


def extract_main_text(
    pages: DataFrame, duplicate_threshold: float = DUPLICATE_THRESHOLD
) -> DataFrame:
    """Return each row's ``page_id``, ``url`` and the main ``text`` of ``html``, one line per block.

    ``neighbour_id`` identifies the page used for comparison. ``n_shared_lines`` counts lines removed
    because they are shared with it, and ``n_furniture_lines`` counts lines removed as boilerplate
    based on markup. A neighbour containing at least the ``duplicate_threshold`` fraction of the
    page's text is treated as the same article under another URL. Adjacent mutual duplicates form a
    run, whose members all use the nearest non-duplicate page before or after the run, with ties
    broken by id. Pages without a usable neighbour or a host are filtered by markup alone.

    Null or empty HTML produces an empty string. Duplicate rows and rows with null ids are preserved.
    The HTML is parsed once; pairing and alignment shuffle only URLs and line hashes, and large hosts
    are sorted in blocks.
    """
    keyed = pages.select(row_key("page_id", "url", "html").alias("page"), "url", "html")
    lines_schema = "lines array<struct<text: string, block: string, label: string>>"
    parsed = stored(
        map_columns(keyed, ["html"], _parse_pages, lines_schema), "page-lines"
    )
    shared_lines = stored(
        _find_shared_lines(parsed, duplicate_threshold), "page-shared-lines"
    )
    shared_lookup = broadcast_if_small(shared_lines, "96 + 4 * size(shared)")
    diffed = parsed.join(shared_lookup, "page", "left").selectExpr(
        "*",
        "filter(coalesce(shared, array()), place -> lines[place].label != 'prose') AS deleted",
        "array_except(transform(lines, (line, place) -> place), deleted) AS own",
        "filter(transform(own, place -> lines[place]), line -> line.label != 'furniture') AS main",
    )
    return diffed.selectExpr(
        "page.id AS page_id",
        "url",
        r"array_join(main.text, '\n') AS text",
        "neighbour_id",
        "size(deleted) AS n_shared_lines",
        "size(own) - size(main) AS n_furniture_lines",
    )
