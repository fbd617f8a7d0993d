"""Sequence alignment for line hashes. Matches are index pairs, increasing in both sequences."""

from bisect import bisect_left
from collections import Counter
from collections.abc import Sequence
from itertools import pairwise

import numpy as np

Match = tuple[int, int]


def _match_prefix_and_suffix(
    left: Sequence[int], right: Sequence[int], left_range: range, right_range: range
) -> tuple[list[Match], range, range]:
    """Return the common prefix and suffix matches of two ranges, and the remaining ranges."""
    matches = []
    while left_range and right_range and left[left_range[0]] == right[right_range[0]]:
        matches.append((left_range[0], right_range[0]))
        left_range = left_range[1:]
        right_range = right_range[1:]
    while left_range and right_range and left[left_range[-1]] == right[right_range[-1]]:
        matches.append((left_range[-1], right_range[-1]))
        left_range = left_range[:-1]
        right_range = right_range[:-1]
    return matches, left_range, right_range


def _lcs_prefix_lengths(left: Sequence[int], right: Sequence[int]) -> np.ndarray:
    """Return the longest common subsequence length of ``left`` and each prefix of ``right``."""
    right_array = np.array(right)
    lengths = np.zeros(len(right) + 1, np.int32)
    for line in left:
        lengths[1:] = np.maximum.accumulate(
            np.maximum(lengths[1:], lengths[:-1] + (right_array == line))
        )
    return lengths


def longest_common_subsequence(
    ours: Sequence[int], theirs: Sequence[int]
) -> list[Match]:
    """Compute an exact longest common subsequence in linear space (Hirschberg, 1975)."""
    common = set(ours) & set(theirs)
    left_indices = [index for index, line in enumerate(ours) if line in common]
    right_indices = [index for index, line in enumerate(theirs) if line in common]
    ours, theirs = [ours[i] for i in left_indices], [theirs[j] for j in right_indices]
    matches, gaps = [], [(range(len(ours)), range(len(theirs)))]
    while gaps:
        boundary_matches, left_range, right_range = _match_prefix_and_suffix(
            ours, theirs, *gaps.pop()
        )
        matches += boundary_matches
        left = ours[left_range.start : left_range.stop]
        right = theirs[right_range.start : right_range.stop]
        if len(left) == 1 and left[0] in right:
            matches.append((left_range[0], right_range[right.index(left[0])]))
        elif len(left) > 1 and right:
            mid = len(left) // 2
            suffix_lengths = _lcs_prefix_lengths(left[mid:][::-1], right[::-1])[::-1]
            split = int(
                np.argmax(_lcs_prefix_lengths(left[:mid], right) + suffix_lengths)
            )
            gaps += [
                (left_range[:mid], right_range[:split]),
                (left_range[mid:], right_range[split:]),
            ]
    return sorted((left_indices[i], right_indices[j]) for i, j in matches)


def _unique_line_positions(lines: Sequence[int], indices: range) -> dict[int, int]:
    counts = Counter(lines[indices.start : indices.stop])
    return {lines[index]: index for index in indices if counts[lines[index]] == 1}


def _longest_increasing_subsequence(matches: list[Match]) -> list[Match]:
    """Find the longest subsequence with an increasing second index, using patience sorting."""
    top_indices = []
    top_matches = []
    predecessors = {}
    for match in matches:
        pile = bisect_left(top_indices, match[1])
        predecessors[match] = top_matches[pile - 1] if pile else None
        top_indices[pile : pile + 1], top_matches[pile : pile + 1] = [match[1]], [match]
    subsequence = top_matches[-1:]
    while subsequence and predecessors[subsequence[-1]]:
        subsequence.append(predecessors[subsequence[-1]])
    return subsequence[::-1]


def patience_diff(ours: Sequence[int], theirs: Sequence[int]) -> list[Match]:
    """Match the common prefix and suffix, anchor on shared unique lines, and repeat in each gap."""
    matches = []
    gaps = [(range(len(ours)), range(len(theirs)))]
    while gaps:
        boundary_matches, left_range, right_range = _match_prefix_and_suffix(
            ours, theirs, *gaps.pop()
        )
        matches += boundary_matches
        if not left_range or not right_range:
            continue
        left, right = _unique_line_positions(ours, left_range), _unique_line_positions(
            theirs, right_range
        )
        anchors = _longest_increasing_subsequence(
            [(i, right[line]) for line, i in left.items() if line in right]
        )
        if anchors:
            matches += anchors
            bounds = [
                (left_range.start - 1, right_range.start - 1),
                *anchors,
                (left_range.stop, right_range.stop),
            ]
            gaps += [
                (range(a + 1, c), range(b + 1, d))
                for (a, b), (c, d) in pairwise(bounds)
            ]
    return sorted(matches)
