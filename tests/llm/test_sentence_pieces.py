import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from barcast.llm.token_counts import TokenCounter, count_tokens
from barcast.llm.tokenizer_files import (
    between_spaces,
    split_preserves_tokens,
    tokenizer_path,
    word_views,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_same_rows,
    make_documents_df,
    read_sample_rows,
    with_edge_case_rows,
)

FRAGMENTS = (
    "the",
    "é",
    "語",
    "7",
    ".",
    " ",
    "  ",
    "\n",
    "\t",
    "\xa0",
    "▁",
    "<s>",
    "\0",
    "🙂",
)
TEXTS = st.lists(st.sampled_from(FRAGMENTS)).map("".join)


@pytest.fixture(scope="module")
def model_file(tokenizer_dir):
    return tokenizer_path("piece_bpe_32k.model", tokenizer_dir)


@pytest.fixture(scope="module")
def model(model_file):
    return SentencePieceProcessor(model_file=model_file)


@pytest.fixture(scope="module")
def counter(model_file):
    return TokenCounter.from_file(model_file)


def test_counter_uses_token_preserving_splitter(model, counter):
    assert counter.cut is between_spaces
    assert not split_preserves_tokens(word_views, model.encode)


@settings(deadline=None, derandomize=True, database=None)
@given(st.lists(TEXTS, min_size=20))
def test_splitting_text_preserves_token_counts(model, counter, texts):
    assert list(counter.count(pa.array(texts))) == [
        len(model.encode(text)) for text in texts
    ]


def test_token_counts_match_sentencepiece_on_edge_case_and_sample_rows(
    spark, small_dir, model_file, model
):
    rows = with_edge_case_rows(EDGE_CASE_TEXTS) + read_sample_rows(
        small_dir, "documents", "doc_id", "text"
    )
    filled_rows = [(doc_id, text or "") for doc_id, text in rows]
    expected = [
        (doc_id, len(text.encode()), len(model.encode(text)))
        for doc_id, text in filled_rows
    ]
    assert_same_rows(
        count_tokens(make_documents_df(spark, rows), model_file, batch_bytes=2**16),
        expected,
    )
