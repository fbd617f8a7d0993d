"""Word splitting and 64-bit shingle hashing for batches of texts."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from barcast.llm.batches import list_offsets, lengths_to_offsets

# An odd multiplier with well-mixed bits: 2^64 divided by the golden ratio.
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Words:
    """Flattened words of a batch of texts; text ``i`` spans ``offsets[i]:offsets[i + 1]``."""

    values: pa.Array
    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, separators: bytes = b"") -> "Words":
        """Lowercase A-Z and split on ASCII whitespace and ``separators``. Null yields no words."""
        lowered = pc.ascii_lower(texts.fill_null(""))
        if separators:
            translation_table = bytes.maketrans(separators, b" " * len(separators))
            raw = lowered.cast(pa.binary()).to_pylist()
            lowered = pa.array(
                [text.translate(translation_table) for text in raw], pa.string()
            )
        parts = pc.ascii_split_whitespace(lowered)
        is_word = pc.binary_length(parts.flatten()).to_numpy() > 0
        values = parts.flatten().filter(is_word)
        dict_encoded = values.dictionary_encode()
        distinct = dict_encoded.dictionary.cast(pa.binary()).to_numpy(
            zero_copy_only=False
        )
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct)
        )
        offsets = lengths_to_offsets(is_word)[list_offsets(parts)]
        return cls(values, hashes[dict_encoded.indices.to_numpy()], offsets)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def shingles(self, width: int) -> list[np.ndarray]:
        """Return the hashes of each text's ``width``-word shingles, in order.

        A text with fewer than ``width`` words yields one shingle, or none if it has no words.
        """
        shingle_hashes = hash_shingles(self.hashes, width)
        return [
            (
                shingle_hashes[start : end - width + 1]
                if end - start >= width
                else hash_shingles(self.hashes[start:end], max(end - start, 1))
            )
            for start, end in zip(self.offsets[:-1].tolist(), self.offsets[1:].tolist())
        ]


def hash_shingles(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Return a signed, order-sensitive hash of each window of ``width`` consecutive word hashes."""
    n_shingles = max(len(word_hashes) - width + 1, 0)
    shingle_hashes = np.zeros(n_shingles, np.uint64)
    for offset in range(width):
        shingle_hashes += word_hashes[offset : offset + n_shingles]
        shingle_hashes *= _MULTIPLIER
        shingle_hashes ^= shingle_hashes >> np.uint64(32)
    return shingle_hashes.view(np.int64)
