"""Near-duplicate clustering: circulant MinHash, LSH banding, exact Jaccard and connected components.

No step materializes all pairs in a group. Texts with identical shingle sets are deduplicated first.
LSH buckets with the same minimum document id (their hub) form a neighbourhood. Each task compares
the full shingle sets in one bounded tile of a neighbourhood and emits at most one edge per document.
A neighbourhood too large for one tile is split into blocks with the hub replicated to each, which
connects a group of near duplicates in linear time. Documents that remain unconnected are then
compared with every block, so no candidate pair is missed.
"""

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    row_number,
    struct,
    to_json,
    xxhash64,
)

from barcast.llm.batches import map_columns
from barcast.llm.components import connected_components
from barcast.llm.frames import (
    broadcast_if_small,
    salted_join,
    unique_column_name,
    with_group_aggregates,
)
from barcast.llm.minhash import (
    CirculantMinHash,
    SimilarityConfig,
    shingle_sets,
    find_spanning_edges,
)
from barcast.session import checkpoint

BLOCK_WEIGHT = 2**19
# Added to each document's shingle count, so the block weight also limits documents per block.
_DOCUMENT_WEIGHT = 512


def _build_candidate_neighbourhoods(
    sketches: DataFrame, block_weight: int
) -> DataFrame:
    """Return each member's ``hub``, ``doc_id``, ``weight`` and neighbourhood size in ``blocks``."""
    bucketed = sketches.selectExpr("doc_id", "explode(buckets) AS bucket")
    collisions = with_group_aggregates(
        bucketed,
        "bucket",
        "doc_id",
        "hub < latest",
        hub="min(doc_id)",
        latest="max(doc_id)",
    )
    weight = (F.max("n_shingles") + _DOCUMENT_WEIGHT).alias("weight")
    weights = sketches.groupBy("doc_id").agg(weight)
    members = checkpoint(
        collisions.select("hub", "doc_id").distinct().join(weights, "doc_id")
    )
    return with_group_aggregates(
        members, "hub", "doc_id", blocks=f"ceil(sum(weight) / {block_weight})"
    )


def _build_hub_tiles(members: DataFrame) -> DataFrame:
    """Build one tile per neighbourhood block, replicating the hub to each."""
    blocks_sql = "if(doc_id = hub, sequence(0, blocks - 1), array(pmod(xxhash64(doc_id), blocks)))"
    assignments = members.selectExpr("doc_id", "hub", f"explode({blocks_sql}) AS block")
    return assignments.selectExpr("doc_id", "array(hub, block) AS tile")


def _find_isolated_docs(sets: DataFrame, percent: int) -> DataFrame:
    """Find documents with too many unique shingles to match any other document in ``sets``.

    Texts that only share a common passage create large buckets; this prunes them in linear time.
    """
    doc_shingles = sets.selectExpr(
        "doc_id", "size(shingles) AS size", "explode(shingles) AS shingle"
    )
    shingle_stats = doc_shingles.groupBy("shingle").agg(
        F.min("doc_id").alias("doc_id"),
        F.min("size").alias("size"),
        count("*").alias("holders"),
    )
    unique_counts = (
        shingle_stats.filter("holders = 1").groupBy("doc_id", "size").count()
    )
    return unique_counts.filter(
        f"100 * (size - count) < {percent} * bigint(size)"
    ).select("doc_id")


def _build_remaining_tiles(
    oversized: DataFrame, roots: DataFrame, block_weight: int
) -> DataFrame:
    """Build tiles covering all pairs in a neighbourhood, except pairs within its core.

    The core is the cluster with the largest total weight. Neighbourhoods with the same core overlap,
    so they are merged.
    """
    clustered = oversized.join(
        roots.withColumnRenamed("node", "doc_id"), "doc_id", "left"
    )
    clustered = checkpoint(clustered.withColumn("root", coalesce("root", "doc_id")))
    cluster_weights = clustered.groupBy("hub", "root").agg(
        F.sum("weight").alias("weight")
    )
    cores = cluster_weights.groupBy("hub").agg(
        expr("max(struct(weight, root)).root AS core")
    )
    merged = salted_join(clustered, cores, "hub", "doc_id").select(
        "core", "doc_id", "root", "weight"
    )
    with_block_counts = with_group_aggregates(
        checkpoint(merged.distinct()),
        "core",
        "doc_id",
        "outside > 0",
        outside=f"ceil(sum(if(root = core, 0, weight)) / {block_weight})",
        inside=f"ceil(sum(if(root = core, weight, 0)) / {block_weight})",
    )
    hash_sql = "xxhash64(doc_id, core)"
    assignments = with_block_counts.selectExpr(
        "doc_id",
        "core",
        f"if(root = core, outside + pmod({hash_sql}, inside), pmod({hash_sql}, outside)) AS own",
        "explode(sequence(0, outside + if(root = core, 0, inside) - 1)) AS other",
    )
    return assignments.selectExpr(
        "doc_id", "array(core, least(own, other), greatest(own, other)) AS tile"
    )


def _filter_by_doc_ids(rows: DataFrame, members: DataFrame) -> DataFrame:
    return rows.join(
        broadcast_if_small(members.select("doc_id"), "16"), "doc_id", "left_semi"
    )


def _verified_links(tiles: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    by_tile = sets.join(broadcast_if_small(checkpoint(tiles), "64"), "doc_id").groupBy(
        "tile"
    )
    return by_tile.applyInArrow(
        lambda tile: find_spanning_edges(tile, percent), "node long, root long"
    )


def _find_similarity_edges(
    texts: DataFrame,
    sketches: DataFrame,
    similarity: SimilarityConfig,
    block_weight: int,
) -> DataFrame:
    """Return enough verified edges to span each component of the similarity graph of ``sketches``."""
    members = checkpoint(_build_candidate_neighbourhoods(sketches, block_weight))
    to_sets = partial(shingle_sets, width=similarity.width)
    candidates = _filter_by_doc_ids(texts, members).distinct()
    sets = checkpoint(
        map_columns(candidates, ["text"], to_sets, "shingles array<long>")
    )
    edges = _verified_links(_build_hub_tiles(members), sets, similarity.percent)
    oversized = members.filter("blocks > 1")
    if oversized.isEmpty():
        return edges
    roots = connected_components(edges)
    sets = checkpoint(_filter_by_doc_ids(sets, oversized))
    isolated_docs = _find_isolated_docs(sets, similarity.percent)
    tiles = _build_remaining_tiles(
        oversized.join(isolated_docs, "doc_id", "left_anti"), roots, block_weight
    )
    return roots.union(_verified_links(tiles, sets, similarity.percent))


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_weight: int = BLOCK_WEIGHT,
) -> DataFrame:
    """Assign each row to a near-duplicate cluster.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the cluster's minimum id) and ``kept``.

    Text is split on ASCII whitespace with A-Z lowercased, and shingles are compared by 64-bit hash.
    A text shorter than the shingle width is treated as a single shingle. Null or blank text has no
    shingles and never matches. Rows with the same id count as one document and share a cluster.
    A row with a null id never matches: its ``component_id`` is null and it is kept.

    ``block_weight`` limits the work per task and does not affect which candidates are checked.
    """
    texts = docs.selectExpr("bigint(doc_id) AS doc_id", "text")
    minhash_bc = docs.sparkSession.sparkContext.broadcast(CirculantMinHash(similarity))
    sketch_schema = "n_shingles long, digest binary, buckets array<long>"
    sketches = checkpoint(
        map_columns(
            texts, ["text"], lambda batch: minhash_bc.value.sketch(batch), sketch_schema
        )
    )
    valid_sketches = sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    exact_matches = with_group_aggregates(
        valid_sketches.select("doc_id", "digest"),
        "digest",
        "doc_id",
        "original < latest",
        original="min(doc_id)",
        latest="max(doc_id)",
    )
    duplicates = checkpoint(exact_matches.filter("doc_id > original"))
    unique_sketches = valid_sketches.join(
        broadcast_if_small(duplicates, "64"), ["doc_id", "digest"], "left_anti"
    )
    edges = _find_similarity_edges(texts, unique_sketches, similarity, block_weight)
    roots = connected_components(edges.union(duplicates.select("doc_id", "original")))
    clustered = sketches.join(
        roots.withColumnRenamed("node", "doc_id"), "doc_id", "left"
    )
    return clustered.selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(root, doc_id) AS component_id",
        "root IS NULL AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the lowest-id row of each cluster unchanged, keeping one row per duplicated id."""
    clusters = checkpoint(
        find_near_duplicates(docs, similarity).filter("doc_id IS NOT NULL")
    )
    duplicate_ids = broadcast_if_small(
        clusters.filter("NOT kept").select("doc_id"), "16"
    )
    deduplicated = docs.join(
        duplicate_ids, docs["doc_id"] == duplicate_ids["doc_id"], "left_anti"
    )
    if clusters.groupBy("doc_id").count().filter("count > 1").isEmpty():
        return deduplicated
    rank_col = unique_column_name(docs, "place")
    row_hash = xxhash64(to_json(struct("*")))
    ranked = deduplicated.filter("doc_id IS NOT NULL").withColumn(
        rank_col, row_number().over(Window.partitionBy("doc_id").orderBy(row_hash))
    )
    return (
        ranked.filter(col(rank_col) == 1)
        .drop(rank_col)
        .union(deduplicated.filter("doc_id IS NULL"))
    )
