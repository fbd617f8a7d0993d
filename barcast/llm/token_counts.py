"""Token counting by batch encoding. Python workers return only counts, not tokens."""

from collections.abc import Callable, Iterator, Sized
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit, make_valid_utf8, octet_length
from sentencepiece import SentencePieceProcessor

from barcast.llm.batches import (
    to_list_array,
    slice_by_bytes,
    list_offsets,
    map_columns,
    lengths_to_offsets,
)
from barcast.llm.tokenizer_files import (
    CALL_BYTES,
    between_spaces,
    encodes_word_by_word,
    encodings,
    split_preserves_tokens,
    load_tokenizer,
    word_views,
)


def _to_singleton_lists(texts: pa.Array) -> pa.ListArray:
    return to_list_array(np.arange(len(texts) + 1), texts)


def _encode_sentencepiece(
    model: SentencePieceProcessor, texts: pa.Array
) -> Iterator[list[int]]:
    for span in slice_by_bytes([texts], CALL_BYTES):
        yield from model.encode(texts[span].to_pylist(), num_threads=1)


@dataclass(frozen=True)
class TokenCounter:
    """Counts tokens by splitting texts with ``cut`` and passing the segments to ``encode``."""

    cut: Callable[[pa.Array], pa.ListArray]
    encode: Callable[[pa.Array], Iterator[Sized]]

    @classmethod
    def from_file(cls, path: str) -> "TokenCounter":
        """Load a ``.model`` file with SentencePiece, or any other file with ``tokenizers``."""
        if path.endswith(".model"):
            model = SentencePieceProcessor(model_file=path)
            can_split = split_preserves_tokens(between_spaces, model.encode)
            return cls(
                between_spaces if can_split else _to_singleton_lists,
                partial(_encode_sentencepiece, model),
            )
        tokenizer = load_tokenizer(path)
        can_split = encodes_word_by_word(tokenizer)
        return cls(
            word_views if can_split else _to_singleton_lists,
            partial(encodings, tokenizer),
        )

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text, encoding each distinct segment only once."""
        segments = self.cut(texts)
        dict_encoded = segments.flatten().dictionary_encode()
        lengths = np.fromiter(map(len, self.encode(dict_encoded.dictionary)), np.int32)
        return np.diff(
            lengths_to_offsets(lengths[dict_encoded.indices.to_numpy()])[
                list_offsets(segments)
            ]
        )


def count_tokens(
    docs: DataFrame, tokenizer_file: str, batch_bytes: int = 16 * 2**20
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (the UTF-8 size of ``text``) and ``n_tokens`` for each row.

    Uses SentencePiece for a ``.model`` file and the ``tokenizers`` library otherwise, without adding
    special tokens. Texts are split at boundaries that no token crosses, so a very long text needs
    no more memory than many short ones, and duplicate segments within a batch of ``batch_bytes``
    are encoded once. If the tokenizer has no such boundaries, texts are encoded whole. No shuffle
    is required.

    Null text counts as empty. Duplicate rows and rows with null ids are preserved.
    """
    counter = docs.sparkSession.sparkContext.broadcast(
        TokenCounter.from_file(tokenizer_file)
    )
    text = coalesce("text", lit(""))
    n_bytes = octet_length(text).cast("long").alias("n_bytes")
    prepared = docs.select("doc_id", n_bytes, make_valid_utf8(text).alias("text"))
    return map_columns(
        prepared,
        ["text"],
        lambda texts: [counter.value.count(texts)],
        "n_tokens long",
        batch_bytes,
    )
