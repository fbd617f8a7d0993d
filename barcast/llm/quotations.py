"""Reconstruct chats from threads with quoted replies, using only DataFrame functions.

Lines that start with ``>`` are quotes, with one nesting level per marker. Quoted lines and
paragraphs are normalised, hashed and joined to the message they first appeared in, which identifies
each message's parent. The quotes are then removed, and each thread's reply tree is split into
linear conversations in which every message replies to the previous one.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    btrim,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    get,
    length,
    lit,
    lower,
    ltrim,
    regexp_count,
    regexp_extract,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
    xxhash64,
)

from barcast.functions.columns import exprs, let
from barcast.llm.frames import broadcast_if_small, stored, with_group_aggregates
from barcast.operators.skew import hint_sort_merge_join, with_previous_in_blocks
from barcast.session import checkpoint
from barcast.settings import require_positive

MESSAGES_PER_PART = 1000
_QUOTE_PREFIX_CHARS = " \t>"
# Matches any whitespace except a single space, which is by far the most common and needs no change.
_IRREGULAR_WHITESPACE_PATTERN = r"(?U)\s(?:\s++|(?<! ))"
# Quote attribution lines added by email and forum software, in English, German, French and Spanish.
_ATTRIBUTION_PATTERN = r"(?:wrote|writes|said|schrieb[^:]{0,80}|a écrit|escribió) ?:$"


def _parse_lines(text: Column) -> Column:
    """Parse lines into ``raw`` text, quote ``level`` and ``normal`` form, dropping attributions."""

    def parse_line(line: Column) -> Column:
        body = regexp_replace(
            ltrim(line, lit(_QUOTE_PREFIX_CHARS)), _IRREGULAR_WHITESPACE_PATTERN, " "
        )
        n_markers = regexp_count(
            regexp_extract(line, f"^[{_QUOTE_PREFIX_CHARS}]*+", 0), lit(">")
        )
        return struct(
            line.alias("raw"),
            when(line.contains(">"), n_markers).otherwise(0).alias("level"),
            lower(trim(body)).alias("normal"),
        )

    def drop_attributions(lines: Column) -> Column:
        def should_keep(line: Column, index: Column) -> Column:
            next_line = get(lines, index + 1)
            quoted_line = when(next_line.normal == "", get(lines, index + 2)).otherwise(
                next_line
            )
            precedes_quote = coalesce(quoted_line.level, lit(0)) > line.level
            return ~(precedes_quote & line.normal.rlike(_ATTRIBUTION_PATTERN))

        return F.filter(lines, should_keep)

    return let(
        transform(split(coalesce(text, lit("")), "\n"), parse_line), drop_attributions
    )


def _hash_passages(lines: Column) -> Column:
    """Return the quote level, hash and length of every line and paragraph.

    Paragraph hashes still match after the text has been re-wrapped.
    """

    def build_passage(level: Column, text: Column) -> Column:
        return struct(
            level.alias("level"),
            xxhash64(text).alias("hash"),
            length(text).alias("chars"),
        )

    def paragraph_start_or_null(line: Column, index: Column) -> Column:
        previous = get(lines, index - 1)
        is_continuation = (
            (previous.level == line.level)
            & (previous.normal != "")
            & (line.normal != "")
        )
        return when(is_continuation, None).otherwise(index)

    def hash_paragraphs(starts: Column) -> Column:
        def hash_paragraph(start: Column, index: Column) -> Column:
            n_lines = coalesce(get(starts, index + 1), size(lines)) - start
            text = array_join(F.slice(lines, start + 1, n_lines).normal, " ")
            return when(n_lines > 1, build_passage(lines[start].level, text))

        return transform(starts, hash_paragraph)

    single_lines = transform(lines, lambda line: build_passage(line.level, line.normal))
    paragraphs = let(
        array_compact(transform(lines, paragraph_start_or_null)), hash_paragraphs
    )
    return F.filter(concat(single_lines, paragraphs), lambda passage: passage.chars > 0)


def _extract_unquoted_text(lines: Column) -> Column:
    unquoted = F.filter(lines, lambda line: line.level == 0)
    return btrim(array_join(unquoted.raw, "\n"), lit("\r\n"))


def _parse_messages(messages: DataFrame) -> DataFrame:
    """Return each row's ``message`` key, ``role``, unquoted ``text`` and hashed ``passages``."""
    message_key = struct("conv_id", "turn", xxhash64("role", "text").alias("content"))
    parsed = messages.select(
        message_key.alias("message"), "role", _parse_lines(col("text")).alias("lines")
    )
    text = _extract_unquoted_text(parsed.lines)
    passages = _hash_passages(parsed.lines)
    return parsed.select(
        "message", "role", text.alias("text"), passages.alias("passages")
    )


def _find_quoted_messages(parsed: DataFrame) -> DataFrame:
    """Find the primary ``quoted`` message for each ``message`` that quotes earlier ones.

    Candidates are ranked by lowest quote level, then by most quoted characters.
    """
    exploded = parsed.selectExpr("message", "inline(passages)")
    passages = exploded.withColumn("passage", xxhash64("message.conv_id", "hash")).drop(
        "hash"
    )
    with_origin = with_group_aggregates(
        passages,
        "passage",
        "message",
        "deepest > 0",
        original="min(message) FILTER (WHERE level = 0)",
        deepest="max(level)",
    )
    quotes = with_origin.filter(
        "level > 0 AND original < message AND original.conv_id <=> message.conv_id"
    )
    quote_lengths = quotes.groupBy("message", "original", "level").agg(
        F.sum("chars").alias("chars")
    )
    return quote_lengths.groupBy("message").agg(
        *exprs(
            "max(struct(-level, chars, original)).original AS quoted",
            "sort_array(collect_set(original.turn)) AS quoted_turns",
        )
    )


def _resolve_parents(parsed: DataFrame) -> DataFrame:
    """Resolve each message's ``parent``: the message it quotes, or else the previous message."""
    keys = parsed.selectExpr("message", "struct(message.conv_id) AS thread")
    with_previous = with_previous_in_blocks(keys, ["thread"], ["message"], ["message"])
    return with_previous.join(
        _find_quoted_messages(parsed), "message", "left"
    ).selectExpr(
        "message",
        "coalesce(quoted, previous.message) AS parent",
        "coalesce(quoted_turns, array()) AS quoted_turns",
    )


def _compute_branch_positions(replies: DataFrame) -> DataFrame:
    """Return each ``message`` with its branch ``head`` and zero-based ``position`` in the branch.

    The first reply to a message continues its branch. Pointer doubling finds the heads in O(log n)
    joins with no duplicate join keys, regardless of conversation length.
    """
    children = replies.filter("parent IS NOT NULL")
    first_children = children.groupBy("parent").agg(F.min("message").alias("message"))
    pointers = replies.select("message").join(first_children, "message", "left")
    pointers = pointers.selectExpr(
        "message",
        "coalesce(parent, message) AS head",
        "bigint(parent IS NOT NULL) AS position",
    )
    non_heads = first_children.selectExpr("message AS head", "true AS goes_on")
    positions = checkpoint(
        pointers.join(non_heads, "head", "left").fillna({"goes_on": False})
    )
    while not (unresolved := positions.filter("goes_on")).isEmpty():
        first_hop = unresolved.selectExpr(
            "message", "head AS via", "position AS so_far"
        )
        second_hop = positions.withColumnRenamed("message", "via")
        joined = second_hop.join(broadcast_if_small(first_hop, "128"), "via")
        updated = joined.selectExpr(
            "message", "head", "so_far + position AS position", "goes_on"
        )
        positions = stored(
            positions.filter("NOT goes_on").unionByName(updated), "branch-places"
        )
    return positions


def link_messages(messages: DataFrame) -> DataFrame:
    """Strip quotes and link messages (``conv_id``, ``turn``, ``role``, ``text``) into reply trees.

    ``reply_to`` is the parent's turn and ``quoted_turns`` lists all turns quoted at any level. The
    parent is the earlier message in the thread quoted at the lowest level, with ties broken by most
    quoted characters, then by recency. A message that quotes none replies to the previous message.
    ``branch`` identifies the first message of the linear conversation, and ``position`` is the
    offset from that message.

    Duplicate rows are deduplicated. Distinct messages with the same turn are ordered by hash, and
    null turns sort first. Rows with a null ``conv_id`` form one thread. Null text counts as empty.
    """
    parsed = stored(_parse_messages(messages), "parsed-messages")
    replies = checkpoint(_resolve_parents(parsed))
    deduplicated = hint_sort_merge_join(
        parsed.drop("passages").dropDuplicates(["message"])
    )
    linked = deduplicated.join(
        replies.join(_compute_branch_positions(replies), "message"), "message"
    )
    return linked.selectExpr(
        *(
            "message.conv_id",
            "head AS branch",
            "position",
            "message.turn",
            "role",
            "text",
        ),
        *("parent.turn AS reply_to", "quoted_turns"),
    )


def build_chats(
    messages: DataFrame, messages_per_part: int = MESSAGES_PER_PART
) -> DataFrame:
    """Return one row per linear conversation, with ``messages`` in reply order and ``chat`` text.

    A conversation is identified by ``conv_id`` and ``first_turn``. Conversations longer than
    ``messages_per_part`` are split across rows numbered by ``part``, so every message from
    ``link_messages`` appears exactly once. A null role is rendered as ``unknown``.
    """
    require_positive(messages_per_part=messages_per_part)
    part = expr(f"position div {messages_per_part}").alias("part")
    entry = struct("position", "turn", "role", "text", "reply_to", "quoted_turns")
    grouped = link_messages(messages).groupBy("conv_id", "branch", part)
    format_expr = r"concat('<|', coalesce(one.role, 'unknown'), '|>\n', one.text)"
    return grouped.agg(sort_array(collect_list(entry)).alias("messages")).selectExpr(
        *(
            "conv_id",
            "branch.turn AS first_turn",
            "part",
            "size(messages) AS n_messages",
        ),
        "messages",
        rf"array_join(transform(messages, one -> {format_expr}), '\n') AS chat",
    )
