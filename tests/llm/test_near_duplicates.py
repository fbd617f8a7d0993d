import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from barcast.llm import jobs, near_duplicates
from barcast.llm.components import connected_components
from barcast.llm.minhash import CirculantMinHash, SimilarityConfig
from barcast.llm.near_duplicates import (
    BLOCK_WEIGHT,
    drop_near_duplicates,
    find_near_duplicates,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_same_rows,
    make_documents_df,
    replace_random_words,
    make_df,
    generate_text,
    read_sample_rows,
    with_edge_case_rows,
)


def build_shingle_set(text):
    words = (text or "").encode().lower().split()
    return (
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def find_component_roots(nodes, edges):
    roots = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if roots[a] != roots[b]]:
        for a, b in unmerged_edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    return roots


def brute_force_near_duplicates(rows):
    shingle_sets = [build_shingle_set(text) for _, text in rows]
    inverted_index = defaultdict(list)
    edges = []
    for index, (doc_id, _) in enumerate(rows):
        if doc_id is not None:
            overlap_counts = Counter(
                other
                for shingle in shingle_sets[index]
                for other in inverted_index[shingle]
            )
            for other, overlap in overlap_counts.items():
                if 100 * overlap >= 75 * (
                    len(shingle_sets[index]) + len(shingle_sets[other]) - overlap
                ):
                    edges.append((doc_id, rows[other][0]))
            for shingle in shingle_sets[index]:
                inverted_index[shingle].append(index)
    roots = find_component_roots([doc_id for doc_id, _ in rows], edges)
    return [
        (i, len(shingles), roots[i], roots[i] == i)
        for (i, _), shingles in zip(rows, shingle_sets)
    ]


def make_near_duplicate_texts():
    """Build texts that exercise the 0.75 Jaccard similarity threshold.

    Includes a cluster near the threshold, a long transitive chain, exact duplicates, and pairs
    exactly at and just below the threshold.
    """
    base_text = generate_text("cloud", 200)
    chain_words = generate_text("chain", 400).split()
    boundary_words = generate_text("border", 204).split()
    texts = [replace_random_words(base_text, seed, 1 + seed % 8) for seed in range(90)]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 10)]
    texts += [generate_text("copy", 50)] * 30 + [
        generate_text("copy", 50).replace("a", "A").replace(" ", "\t ")
    ]
    texts += [
        " ".join(boundary_words[:104]),
        " ".join(boundary_words[:79]),
        " ".join(boundary_words[100:]),
        " ".join(boundary_words[126:]),
    ]
    random.Random(1).shuffle(texts)
    return texts + EDGE_CASE_TEXTS + EDGE_CASE_TEXTS


@pytest.mark.parametrize("block_weight", [BLOCK_WEIGHT, 4000])
def test_clusters_match_brute_force_regardless_of_block_weight(spark, block_weight):
    rows = with_edge_case_rows(make_near_duplicate_texts())
    result_df = find_near_duplicates(
        make_documents_df(spark, rows), block_weight=block_weight
    )
    assert_same_rows(result_df, brute_force_near_duplicates(rows))


def test_clusters_match_brute_force_on_sample_corpus(spark, sample_dir):
    rows = read_sample_rows(sample_dir, "documents", "doc_id", "text")
    assert_same_rows(
        jobs.near_duplicate_classes(spark, sample_dir),
        brute_force_near_duplicates(rows),
    )


def test_large_clusters_and_common_passages_need_no_second_verification_pass(
    spark, monkeypatch
):
    tile_counts = []
    original_verified_links = near_duplicates._verified_links

    def spy_verified_links(tiles_df, *args):
        tile_counts.append(tiles_df.count())
        return original_verified_links(tiles_df, *args)

    monkeypatch.setattr(near_duplicates, "_verified_links", spy_verified_links)
    texts = [
        replace_random_words(generate_text("group", 300), seed, 1)
        for seed in range(200)
    ]
    texts += [
        f"{generate_text('passage', 100)} {generate_text(seed, 50)}"
        for seed in range(200)
    ]
    result_df = find_near_duplicates(
        make_documents_df(spark, enumerate(texts)), block_weight=8000
    )
    assert result_df.filter("kept").count() == 201
    assert tile_counts[0] > 0 and tile_counts[1] == 0


def test_deduplication_keeps_one_row_per_cluster(spark):
    text = generate_text("a", 100)
    other_text = generate_text("b", 100)
    rows = [
        (1, text),
        (1, text),
        (2, replace_random_words(text, 0, 1)),
        (3, other_text),
        (4, ""),
        (5, ""),
        (None, text),
    ]
    deduplicated_df = drop_near_duplicates(
        make_documents_df(spark, rows + rows[:1] * 3000)
    )
    assert_same_rows(
        deduplicated_df, [(1, text), (3, other_text), (4, ""), (5, ""), (None, text)]
    )


def test_signatures_use_circular_shifts_of_one_permutation_and_estimate_jaccard():
    minhash = CirculantMinHash(SimilarityConfig())
    hashes = np.random.default_rng(0).integers(-(2**63), 2**63, (50, 2000))
    left = minhash.signatures(list(hashes[:, :1500]))
    right = minhash.signatures(list(hashes[:, 500:]))
    assert (left == right).mean() == pytest.approx(0.5, abs=0.02)
    size = len(minhash.scatter)
    for shift in (0, 1, 191):
        shifted = np.roll(minhash.circle[:size], -shift)
        assert left[0, shift] == shifted[minhash.scatter[hashes[0, :1500] % size]].min()


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(2)
    edges = (
        [(i, i + 1) for i in range(1000, 3000)]
        + [(500, i) for i in range(400, 499)]
        + [(7, 7)]
    )
    edges += [(rng.randrange(100, 300), rng.randrange(100, 300)) for _ in range(150)]
    roots = find_component_roots({node for edge in edges for node in edge}, edges)
    result_df = connected_components(
        make_df(spark, {"a": pa.int64(), "b": pa.int64()}, edges)
    )
    assert_same_rows(
        result_df, [(node, root) for node, root in roots.items() if node != root]
    )
