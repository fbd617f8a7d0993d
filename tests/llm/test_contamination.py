import hashlib
import re
from collections import defaultdict
from itertools import batched, product

import pyarrow as pa
import pytest

from barcast.llm import contamination, frames, jobs
from barcast.llm.contamination import (
    drop_contaminated,
    find_contamination,
    find_passages,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_same_rows,
    make_documents_df,
    make_df,
    generate_text,
    read_sample_rows,
    with_edge_case_rows,
)

QUESTION = generate_text("question", 40).split()
ITEMS = [
    (10, " ".join(QUESTION)),
    (10, " ".join(QUESTION)),
    (9, " ".join(QUESTION[5:25])),
    (3, "Two, words!"),
    (4, "ONE"),
    (5, "again and " * 10),
    (6, "exactly five words in all"),
    (7, "?!"),
    (8, None),
    (None, "an item without a number"),
]
TEXTS = [
    " ".join(QUESTION),
    " ".join(QUESTION[:12]),
    " ".join(QUESTION[12:]),
    "--".join(QUESTION[3:16]).replace("a", "A"),
    " ".join(QUESTION[:6] + QUESTION[7:14]),
    " ".join(reversed(QUESTION)),
    f"{generate_text('a', 247)} {' '.join(QUESTION[:13])}",
    f"{' '.join(QUESTION[-13:])} {generate_text('b', 248)}",
    "exactly five words in",
    "all exactly five words in all exactly five words in all",
    "An item without a number.",
]


def make_benchmark_df(spark, items):
    return make_df(spark, {"item_id": pa.int64(), "text": pa.string()}, items)


def tokenize_words(text):
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def brute_force_contamination(rows, items):
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = tokenize_words(text)
        for start in range(max(len(words) - 12, 1) if words else 0):
            item_ids_by_ngram[words[start : start + 13]].add(item_id)
    for doc_id, text in rows:
        words = tokenize_words(text)
        matched_positions = set()
        matched_ids = set()
        for size in set(map(len, item_ids_by_ngram)):
            for start in range(len(words) - size + 1):
                if words[start : start + size] in item_ids_by_ngram:
                    matched_positions.update(range(start, start + size))
                    matched_ids |= item_ids_by_ngram[words[start : start + size]]
        yield doc_id, len(words), len(matched_positions), sorted(
            matched_ids - {None}
        ), 0 < 20 * len(matched_positions) >= len(words)


@pytest.mark.parametrize("is_huge", [False, True])
def test_contamination_matches_brute_force_at_any_benchmark_size(
    spark, monkeypatch, is_huge
):
    if is_huge:
        monkeypatch.setattr(frames, "BROADCAST_BYTES", -1)
        monkeypatch.setattr(contamination, "_MAX_CELLS", 1)
    rows = [
        *with_edge_case_rows(TEXTS + EDGE_CASE_TEXTS),
        (0, TEXTS[0]),
        (0, TEXTS[1]),
        (None, TEXTS[2]),
    ]
    result_df = find_contamination(
        make_documents_df(spark, rows), make_benchmark_df(spark, ITEMS)
    )
    assert_same_rows(result_df, brute_force_contamination(rows, ITEMS))


def test_contamination_job_matches_brute_force_on_sample_corpus(spark, sample_dir):
    rows = read_sample_rows(sample_dir, "documents", "doc_id", "text")
    reference_rows = list(
        brute_force_contamination(
            rows, read_sample_rows(sample_dir, "benchmark", "item_id", "text")
        )
    )
    assert any(row[-1] for row in reference_rows)

    def hash_ids(ids):
        return hashlib.sha256(",".join(sorted(map(str, ids))).encode()).hexdigest()

    expected = [
        (*counts, len(ids), hash_ids(ids), is_contaminated)
        for *counts, ids, is_contaminated in reference_rows
    ]
    assert_same_rows(jobs.benchmark_contamination(spark, sample_dir), expected)


@pytest.mark.parametrize("items", [ITEMS, []])
def test_drops_only_contaminated_rows(spark, items):
    rows = [*enumerate(TEXTS), (0, "same id but clean"), (None, TEXTS[0]), (20, None)]
    clean_rows = [
        row
        for row, reference_row in zip(rows, brute_force_contamination(rows, items))
        if not reference_row[-1]
    ]
    assert_same_rows(
        drop_contaminated(
            make_documents_df(spark, rows), make_benchmark_df(spark, items)
        ),
        clean_rows,
    )


def brute_force_passages(rows, items):
    for (doc_id, text), (item_id, item_text) in product(set(rows), set(items)):
        words, item_words = tokenize_words(text), tokenize_words(item_text)
        size = min(len(item_words), 13)
        ngrams = {
            item_words[start : start + size]
            for start in range(len(item_words) - size + 1)
        }
        starts = [
            start
            for start in range(len(words))
            if words[start : start + size] in ngrams
        ]
        matched_positions = {
            start + offset for start in starts for offset in range(size)
        }
        for start, end in batched(
            sorted(
                matched_positions ^ {position + 1 for position in matched_positions}
            ),
            2,
        ):
            yield doc_id, item_id, start, end, b" ".join(words[start:end]).decode()


def test_find_passages_returns_matched_spans_per_item(spark):
    multi_span_text = " ".join(
        [*QUESTION[:15], "aside", *QUESTION[20:], "one one and one"]
    )
    rows = [
        *with_edge_case_rows([*TEXTS, multi_span_text, *EDGE_CASE_TEXTS]),
        (0, TEXTS[0]),
        (None, TEXTS[2]),
    ]
    result_df = find_passages(
        make_documents_df(spark, rows), make_benchmark_df(spark, ITEMS)
    )
    assert_same_rows(result_df, brute_force_passages(rows, ITEMS))
