"""Load tokenizer files and split text at boundaries that preserve its tokens."""

import os
import re
from collections.abc import Callable, Iterator, Sequence
from itertools import chain, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_extract_all
from tokenizers import Encoding, Tokenizer

from barcast.llm.batches import (
    to_binary_array,
    to_list_array,
    slice_by_bytes,
    lengths_to_offsets,
)

CALL_BYTES = 32 * 2**10

# Unicode whitespace, as a character class for Spark regexes and as explicit code points.
_SPACE = r"\x20\t-\r\x85\p{Z}"
_ASCII_SPACES = b"\t\n\v\f\r "
_WIDE_SPACES = (
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)
_PUNCTUATION = ".,;:!?"
# SentencePiece represents spaces as U+2581, so it also treats that character as a space.
_LONE_SPACE = re.compile(r"(?<=\S)(?<!▁) (?=\S)".encode())


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path to ``name`` in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def load_tokenizer(path: str) -> Tokenizer:
    """Load a ``tokenizers`` file with a single local read, and disable truncation and padding."""
    tokenizer = Tokenizer.from_str(Path(path).read_text(encoding="utf-8"))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def split_words(text: Column) -> Column:
    """Split text into words that concatenate back to the original. Null yields no words.

    A new word starts at the beginning of a whitespace run and at a punctuation mark following a-z.
    """
    tail_pattern = f"(?:[^{_SPACE}{_PUNCTUATION}]++|(?<![a-z])[{_PUNCTUATION}])*+"
    word_pattern = f"[{_SPACE}]*+[^{_SPACE}]{tail_pattern}|[{_SPACE}]++"
    return regexp_extract_all(coalesce(text, lit("")), lit(word_pattern), 0)


def word_views(texts: pa.Array) -> pa.ListArray:
    """Split an Arrow batch like ``split_words``, returning words as views into one byte buffer."""
    raw_texts = texts.fill_null("").cast(pa.binary()).to_pylist()
    data = b"".join(raw_texts)
    offsets = lengths_to_offsets([len(text) for text in raw_texts])

    def match_bytes(values: bytes | range) -> np.ndarray:
        return np.frombuffer(
            data.translate(bytes(byte in values for byte in range(256))), bool
        )

    is_space = match_bytes(_ASCII_SPACES).copy()
    for match in re.finditer("|".join(map(chr, _WIDE_SPACES)).encode(), data):
        is_space[match.start() : match.end()] = True
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
    is_boundary[1:-1] |= (
        match_bytes(_PUNCTUATION.encode())[1:]
        & match_bytes(range(ord("a"), ord("z") + 1))[:-1]
    )
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return to_list_array(
        np.searchsorted(boundaries, offsets),
        to_binary_array(boundaries, data).view(pa.string()),
    )


def between_spaces(texts: pa.Array) -> pa.ListArray:
    """Split on single spaces and drop them, since SentencePiece prepends a space to each input."""
    sentinel = b"\xff"  # Never occurs in valid UTF-8.
    raw_texts = texts.fill_null("").cast(pa.binary()).to_pylist()
    delimited = pa.array(
        [_LONE_SPACE.sub(sentinel, text) for text in raw_texts], pa.binary()
    )
    return pc.split_pattern(delimited, sentinel).cast(pa.list_(pa.string()))


def split_preserves_tokens(
    split: Callable[[pa.Array], pa.ListArray],
    encode: Callable[[str], list[int]],
    special_tokens: Sequence[str] = (),
) -> bool:
    """Return whether split and unsplit texts encode to the same ids for every boundary type."""
    samples = ("word", "É", "12", ".", ")", "'s", " ", "\n", "\xa0")
    probes = ["".join(parts) for parts in product(samples, repeat=3)]
    probes += [
        f"a{sample}{token}{sample}a" for token in special_tokens for sample in samples
    ]
    split_probes = split(pa.array(probes)).to_pylist()
    return all(
        encode(text) == [*chain(*map(encode, parts))]
        for text, parts in zip(probes, split_probes)
    )


def encodes_word_by_word(tokenizer: Tokenizer) -> bool:
    """Return whether splitting with ``split_words`` preserves this tokenizer's output."""

    def encode(text: str) -> list[int]:
        return tokenizer.encode(text, add_special_tokens=False).ids

    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    return split_preserves_tokens(word_views, encode, added_tokens)


def encodings(tokenizer: Tokenizer, texts: pa.Array) -> Iterator[Encoding]:
    """Encode in batches of similar byte size, since an encoding is about 100x its text's size."""
    for span in slice_by_bytes([texts], CALL_BYTES):
        batch = texts[span].to_numpy(zero_copy_only=False).tolist()
        yield from tokenizer.encode_batch_fast(batch, add_special_tokens=False)
