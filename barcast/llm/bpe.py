"""Byte-level BPE tokenization using a lookup table of distinct words.

Spark splits documents into words and counts them, and each distinct word is encoded once for the
whole corpus. Two joins then map token ids back to word positions. Frequent words, which would be
hot keys, are broadcast up to a size limit and joined map-side. The remaining words go through a
shuffle join, during which each document is held in a compact form of about two bytes per word.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_set,
    explode,
    expr,
    make_valid_utf8,
    posexplode,
    sort_array,
    struct,
)
from tokenizers import Tokenizer, decoders

from barcast.llm.batches import (
    to_binary_array,
    to_list_array,
    list_offsets,
    map_columns,
    lengths_to_offsets,
    release_memory,
)
from barcast.llm.frames import row_key, stored
from barcast.llm.tokenizer_files import (
    encodes_word_by_word,
    encodings,
    load_tokenizer,
    split_words,
    word_views,
)
from barcast.operators.skew import BROADCAST_BYTES, hint_sort_merge_join

_LONGEST_BROADCAST_WORD = 256
# Use small batches for distinct words and packed ranks, which expand many times over in a task.
_DENSE_BATCH_BYTES = 2**18


def build_word_table(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Return each distinct ``word`` in the corpus with its ``count`` and token ``ids``."""
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def encode_words(words: pa.Array) -> list[pa.Array]:
        ids = [encoding.ids for encoding in encodings(tokenizer_bc.value, words)]
        return [words, pa.array(ids, pa.list_(pa.int32()))]

    occurrences = docs.select(explode(split_words(col("text"))).alias("word"))
    word_counts = occurrences.groupBy("word").count()
    output_schema = "word string, ids array<int>"
    return map_columns(
        word_counts, ["word"], encode_words, output_schema, _DENSE_BATCH_BYTES
    )


def _is_frequent(word_table: DataFrame, max_bytes: int) -> Column:
    """Build a predicate selecting the most frequent repeated words that fit in ``max_bytes``."""
    is_eligible = f"count > 1 AND octet_length(word) <= {_LONGEST_BROADCAST_WORD}"
    frequency_bucket = expr(f"if({is_eligible}, floor(4 * log2(count)), 0)")
    bucket_sizes = word_table.groupBy(frequency_bucket).agg(
        expr("sum(octet_length(word) + 4 * size(ids) + 8)")
    )
    buckets = sorted(bucket_sizes.collect(), reverse=True)
    cumulative_bytes = np.cumsum([size for _, size in buckets])
    selected = [
        bucket
        for (bucket, _), total in zip(buckets, cumulative_bytes)
        if bucket and total <= max_bytes
    ]
    return frequency_bucket.isin(selected)


def _broadcast_by_rank(frequent_words: DataFrame) -> list[Broadcast]:
    """Broadcast the words and their token ids as two arrays, sorted by descending frequency."""
    table = frequent_words.toArrow()
    sc = frequent_words.sparkSession.sparkContext
    order = pc.sort_indices(table, [("count", "descending")])
    return [
        sc.broadcast(table[name].combine_chunks().take(order))
        for name in ("word", "ids")
    ]


def _encode_varints(numbers: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode each segment as little-endian 7-bit varints, with the high bit set on first bytes."""
    width = max(-(-int(numbers.max(initial=0)).bit_length() // 7), 1)
    digits = np.stack(
        [numbers >> 7 * byte_index for byte_index in range(width)], axis=1
    )
    is_significant = digits > 0
    is_significant[:, 0] = True
    digits = digits.astype(np.uint8) & 127
    digits[:, 0] |= 128
    data = digits[is_significant]
    return to_binary_array(
        np.append(np.flatnonzero(data >= 128), len(data))[offsets], data
    )


def _decode_varints(packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of ``_encode_varints`` back into numbers and offsets."""
    data = np.frombuffer(b"".join(packed.to_pylist()), np.uint8)
    starts = np.flatnonzero(data >= 128)
    widths = np.diff(starts, append=len(data))
    numbers = (data[starts] & 127).astype(np.int32)
    for byte_index in range(1, widths.max(initial=0)):
        incomplete = np.flatnonzero(widths > byte_index)
        numbers[incomplete] |= (
            data[starts[incomplete] + byte_index].astype(np.int32) << 7 * byte_index
        )
    return numbers, np.searchsorted(
        starts, lengths_to_offsets(pc.binary_length(packed).to_numpy())
    )


def _encode_word_ranks(texts: pa.Array, frequent_words: pa.Array) -> list[pa.Array]:
    """Return two columns: each word's packed 1-based rank in ``frequent_words``, and rare words.

    Rank 0 is a placeholder for the next rare word. The hash table is built on the batch's words
    because they are the smaller side.
    """
    words = word_views(texts)
    dict_encoded = words.flatten().dictionary_encode()
    offsets = list_offsets(words)
    dict_indices = (
        pc.index_in(frequent_words, dict_encoded.dictionary).fill_null(-1).to_numpy()
    )
    rank_lookup = np.zeros(len(dict_encoded.dictionary), np.int32)
    rank_lookup[dict_indices[dict_indices >= 0]] = np.flatnonzero(dict_indices >= 0) + 1
    ranks = rank_lookup[dict_encoded.indices.to_numpy()]
    rare_indices = np.flatnonzero(ranks == 0)
    rare_words = to_list_array(
        np.searchsorted(rare_indices, offsets), words.flatten().take(rare_indices)
    )
    return [_encode_varints(ranks, offsets), rare_words]


def _assemble_token_ids(
    packed_ranks: pa.Array, rare_ids: pa.ListArray, frequent_ids: pa.ListArray
) -> pa.ListArray:
    """Concatenate the token ids of each document's frequent and rare words in word order."""
    ranks, offsets = _decode_varints(packed_ranks)
    frequent = frequent_ids.take(ranks[ranks > 0] - 1)
    rare = rare_ids.flatten()
    indices = (
        np.where(ranks > 0, np.cumsum(ranks > 0), len(frequent) + np.cumsum(ranks == 0))
        - 1
    )
    ids_per_word = pa.concat_arrays([frequent, rare.cast(frequent.type)]).take(indices)
    return to_list_array(list_offsets(ids_per_word)[offsets], ids_per_word.flatten())


def _encode_and_transform(
    docs: DataFrame,
    tokenizer: Tokenizer,
    broadcast_bytes: int,
    transform: Callable[[pa.ListArray], list[pa.Array]],
    output_schema: str,
) -> DataFrame:
    """Tokenize and apply ``transform`` in the same task, returning ``doc_id`` and the output."""
    if not encodes_word_by_word(tokenizer):
        raise ValueError("this tokenizer makes tokens that reach across words")
    word_table = stored(build_word_table(docs, tokenizer), "word-table")
    is_frequent = _is_frequent(word_table, broadcast_bytes)
    words_bc, ids_bc = _broadcast_by_rank(word_table.filter(is_frequent))
    release_memory()

    doc_key = row_key("doc_id", "text").alias("doc")
    packed_docs = map_columns(
        docs.select(doc_key, make_valid_utf8("text").alias("text")),
        ["text"],
        lambda batch: _encode_word_ranks(batch, words_bc.value),
        "layout binary, rare array<string>",
    )
    rare_words = packed_docs.select("doc", posexplode("rare").alias("position", "word"))
    encoded_rare_words = rare_words.join(
        hint_sort_merge_join(word_table.filter(~is_frequent)), "word"
    )
    ordered_ids = sort_array(collect_set(struct("position", "ids"))).ids.alias(
        "rare_ids"
    )
    rare_ids = stored(
        encoded_rare_words.groupBy("doc").agg(ordered_ids), "rare-word-ids"
    )
    joined = packed_docs.join(hint_sort_merge_join(rare_ids), "doc", "left")
    return map_columns(
        joined.selectExpr("doc.id AS doc_id", "layout", "rare_ids"),
        ["layout", "rare_ids"],
        lambda packed_ranks, rare: transform(
            _assemble_token_ids(packed_ranks, rare, ids_bc.value)
        ),
        output_schema,
        _DENSE_BATCH_BYTES,
    )


def encode(
    docs: DataFrame, tokenizer_file: str, broadcast_bytes: int = BROADCAST_BYTES
) -> DataFrame:
    """Tokenize each row's full ``text``, returning ``doc_id`` and ``ids``; adds no special tokens.

    The ids match the tokenizers library regardless of ``broadcast_bytes``. Null or empty text
    yields no ids. Duplicate rows and null doc ids are preserved, and empty input gives no rows.
    """
    tokenizer = load_tokenizer(tokenizer_file)
    return _encode_and_transform(
        docs, tokenizer, broadcast_bytes, lambda ids: [ids], "ids array<int>"
    )


def build_piece_table(tokenizer: Tokenizer) -> pa.Table:
    """Build a lookup table from each token ``id`` to its raw bytes, ``piece``."""
    if not isinstance(tokenizer.decoder, decoders.ByteLevel):
        raise ValueError("only byte-level tokenizers can be decoded")
    # Vocabularies map printable bytes to themselves and the rest, in order, to U+0100 onwards.
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    non_printable = [byte for byte in range(256) if byte not in printable]
    char_to_byte = {chr(byte): byte for byte in printable}
    char_to_byte |= {
        chr(0x100 + index): byte for index, byte in enumerate(non_printable)
    }
    vocabulary = tokenizer.get_vocab()
    pieces = [
        (
            bytes(map(char_to_byte.get, token))
            if char_to_byte.keys() >= set(token)
            else token.encode()
        )
        for token in vocabulary
    ]
    return pa.table({"id": pa.array(vocabulary.values(), pa.int32()), "piece": pieces})


def _decode_token_ids(ids: pa.ListArray, piece_table: pa.Table) -> pa.Array:
    indices = pc.index_in(ids.flatten(), piece_table["id"])
    pieces = piece_table["piece"].combine_chunks().take(indices).fill_null(b"")
    texts = pc.binary_join(to_list_array(list_offsets(ids), pieces), b"").to_pylist()
    return pa.array([text.decode(errors="replace") for text in texts], pa.string())


def decode(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """Decode each row's ``ids``, including special tokens, returning ``doc_id`` and ``decoded``.

    The ids are hash-joined to the broadcast piece table, which has one row per vocabulary entry.
    The join runs on Arrow batches, which keeps each document's pieces together and in order, so no
    shuffle is needed to regroup them. Null and unknown ids are skipped, a null list decodes to an
    empty string, and invalid UTF-8 is replaced with U+FFFD.
    """
    sc = encoded.sparkSession.sparkContext
    pieces_bc = sc.broadcast(build_piece_table(load_tokenizer(tokenizer_file)))
    df = encoded.select("doc_id", "ids")
    return map_columns(
        df,
        ["ids"],
        lambda ids: [_decode_token_ids(ids, pieces_bc.value)],
        "decoded string",
    )


def encode_and_decode(
    docs: DataFrame, tokenizer_file: str, broadcast_bytes: int = BROADCAST_BYTES
) -> DataFrame:
    """Encode then decode in one Python worker, returning ``doc_id``, ``tokens`` and ``decoded``.

    ``tokens`` holds the ids as little-endian unsigned 32-bit integers, the training file format.
    """
    tokenizer = load_tokenizer(tokenizer_file)
    pieces_bc = docs.sparkSession.sparkContext.broadcast(build_piece_table(tokenizer))

    def pack_and_decode(ids: pa.ListArray) -> list[pa.Array]:
        tokens = to_binary_array(
            4 * list_offsets(ids), ids.flatten().to_numpy().astype("<u4")
        )
        return [tokens, _decode_token_ids(ids, pieces_bc.value)]

    return _encode_and_transform(
        docs,
        tokenizer,
        broadcast_bytes,
        pack_and_decode,
        "tokens binary, decoded string",
    )
