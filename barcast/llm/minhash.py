"""Circulant MinHash signatures (Li and Li, 2022) and exact Jaccard verification of candidates."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view

from barcast.llm.batches import to_list_array, list_offsets, lengths_to_offsets
from barcast.llm.shingles import Words
from barcast.settings import SEED, require_positive

# Shingle hashes are mapped to this many slots for MinHash. Collisions only add candidates.
_NUM_SLOTS = 2**20
_SHINGLES_PER_BATCH = 1024
_CELLS_PER_BATCH = 2**22


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingling, similarity threshold and LSH banding parameters.

    Texts match if their sets of ``width``-word shingles have a Jaccard similarity of at least
    ``percent`` percent. A pair is a candidate if all ``rows`` signature values agree in any of the
    ``bands`` bands. With the defaults, the false negative rate is about 1 in 10^8 for a pair at the
    threshold, and far lower for more similar pairs.
    """

    width: int = 5
    percent: int = 75
    bands: int = 48
    rows: int = 4
    seed: int = SEED

    def __post_init__(self) -> None:
        require_positive(
            width=self.width, percent=self.percent, bands=self.bands, rows=self.rows
        )


def _build_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    sorted_hashes = map(np.sort, Words.of(texts).shingles(width))
    return [
        np.append(hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]])
        for hashes in sorted_hashes
    ]


def shingle_sets(texts: pa.Array, width: int) -> list[pa.Array]:
    """Return a single column containing each text's distinct shingle hashes."""
    sets = _build_shingle_sets(texts, width)
    return [
        to_list_array(
            lengths_to_offsets([len(hashes) for hashes in sets]), np.concatenate(sets)
        )
    ]


class CirculantMinHash:
    """MinHash variant that computes a full signature from just two permutations.

    The first permutes a set's slots. Signature value ``k`` is then the set's minimum under the
    second, circularly shifted by ``k``. All shifts of a slot are contiguous in memory.
    """

    def __init__(self, similarity: SimilarityConfig) -> None:
        rng = np.random.default_rng(similarity.seed)
        self.similarity = similarity
        self.length = similarity.bands * similarity.rows
        self.scatter = rng.permutation(_NUM_SLOTS).astype(np.int32)
        self.circle = np.resize(
            rng.permutation(_NUM_SLOTS), _NUM_SLOTS + self.length
        ).astype(np.int32)
        self.band_weights = (
            rng.integers(0, 2**63, (similarity.bands, similarity.rows)) | 1
        )

    def signatures(self, sets: list[np.ndarray]) -> np.ndarray:
        """Compute one signature row of ``bands * rows`` values for each set of hashes."""
        shifts = sliding_window_view(self.circle, self.length)
        signature_matrix = np.full((len(sets), self.length), _NUM_SLOTS, np.int32)
        for signature, hashes in zip(signature_matrix, sets):
            slots = self.scatter[hashes & (_NUM_SLOTS - 1)]
            for start in range(0, len(slots), _SHINGLES_PER_BATCH):
                permuted = shifts[slots[start : start + _SHINGLES_PER_BATCH]]
                np.minimum(signature, permuted.min(axis=0), out=signature)
        return signature_matrix

    def sketch(self, texts: pa.Array) -> list[pa.Array]:
        """Return three columns: shingle set size, shingle set digest and one LSH bucket per band."""
        sets = _build_shingle_sets(texts, self.similarity.width)
        banded = self.signatures(sets).reshape(len(sets), *self.band_weights.shape)
        buckets = ((banded + 1) * self.band_weights).sum(axis=2)
        return [
            pa.array([len(hashes) for hashes in sets], pa.int64()),
            pa.array([xxhash.xxh3_128_digest(hashes) for hashes in sets], pa.binary()),
            to_list_array(
                np.arange(len(sets) + 1) * self.similarity.bands, buckets.ravel()
            ),
        ]


def _pairwise_intersection_sizes(sets: pa.ListArray, sizes: np.ndarray) -> np.ndarray:
    """Return a matrix of the intersection size of every pair of sets."""
    _, shingle_ids, doc_freq = np.unique(
        sets.flatten(), return_inverse=True, return_counts=True
    )
    is_shared = doc_freq[shingle_ids] > 1
    row_idx = np.repeat(np.arange(len(sets)), sizes)[is_shared]
    col_idx = (np.cumsum(doc_freq > 1) - 1)[shingle_ids[is_shared]]
    num_cols = np.count_nonzero(doc_freq > 1)
    batch_size = max(_CELLS_PER_BATCH // len(sets), 1)
    intersection_sizes = np.zeros((len(sets), len(sets)))
    for start in range(0, num_cols, batch_size):
        in_batch = (col_idx >= start) & (col_idx < start + batch_size)
        incidence = np.zeros((len(sets), min(batch_size, num_cols - start)), np.float32)
        incidence[row_idx[in_batch], col_idx[in_batch] - start] = 1
        intersection_sizes += incidence @ incidence.T
    return intersection_sizes


def find_spanning_edges(tile: pa.Table, percent: int) -> pa.Table:
    """Cluster a tile by Jaccard similarity and link each ``doc_id`` to its cluster's minimum id."""
    tile = tile.sort_by("doc_id")
    sets = tile["shingles"].combine_chunks()
    sizes = np.diff(list_offsets(sets))
    adjacency = (100 + percent) * _pairwise_intersection_sizes(
        sets, sizes
    ) >= percent * (sizes[:, None] + sizes)
    np.fill_diagonal(adjacency, True)
    roots = indices = np.arange(len(sets), dtype=np.int32)
    while not np.array_equal(
        min_roots := np.where(adjacency, roots, len(sets)).min(axis=1), roots
    ):
        roots = min_roots[min_roots]
    edges = pa.table({"node": tile["doc_id"], "root": tile["doc_id"].take(roots)})
    return edges.filter(roots != indices)
