"""Tests for quotation-based reply threading. All chat turns are synthetic."""

import random

import pyarrow as pa

from barcast.llm import jobs
from barcast.llm.quotations import build_chats, link_messages
from tests.llm.corpus import assert_same_rows, make_df, generate_text, read_sample_rows

COLUMNS = {
    "conv_id": pa.int64(),
    "turn": pa.int64(),
    "role": pa.string(),
    "text": pa.string(),
}


def quote_text(text):
    return "\n".join(f"> {line}" for line in text.split("\n"))


def test_links_replies_and_builds_chats_for_example_thread(spark):
    texts = [
        "Which train goes to the coast\non Sundays?\n\nThanks.",
        "Ann wrote:\n> which TRAIN goes\n> to the  coast on Sundays?\n\nThe nine o'clock.",
        "Take the bus.\n\nOn Monday, Ann wrote:\n\n>on Sundays?",
        ">> Thanks.\n> The nine o'clock.\nIs it fast?",
        "Yes, if 3 > 2.",
        "> From a timetable that nobody posted\nIt says so.",
    ]
    rows = [
        (1, turn, ["user", "assistant"][turn in (1, 2, 4)], text)
        for turn, text in enumerate(texts)
    ]
    messages_df = make_df(
        spark, COLUMNS, [*rows, (2, 9, "user", "> Take the bus.\nWrong thread.")]
    )
    expected = [
        (0, texts[0], None, [], 0, 0),
        (1, "The nine o'clock.", 0, [0], 0, 1),
        (2, "Take the bus.", 0, [0], 2, 0),
        (3, "Is it fast?", 1, [0, 1], 0, 2),
        (4, "Yes, if 3 > 2.", 3, [], 0, 3),
        (5, "It says so.", 4, [], 0, 4),
        (9, "Wrong thread.", None, [], 9, 0),
    ]
    linked_df = link_messages(messages_df)
    assert_same_rows(
        linked_df.select(
            "turn", "text", "reply_to", "quoted_turns", "branch.turn", "position"
        ),
        expected,
    )
    second_part_df = (
        build_chats(messages_df, 2).filter("part = 1").select("first_turn", "chat")
    )
    assert_same_rows(
        second_part_df, [(0, "<|user|>\nIs it fast?\n<|assistant|>\nYes, if 3 > 2.")]
    )


def test_recovers_random_reply_trees_from_nested_quotations(spark):
    rng, rows, expected = random.Random(7), [], []
    for conv_id in range(8):
        raw_texts = []
        branch_positions = []
        turns_with_replies = set()
        for turn in range(30):
            body = generate_text(f"{conv_id}/{turn}", 20)
            parent = rng.randrange(max(turn - 3, 0), turn) if turn else None
            raw_texts.append(
                f"{quote_text(raw_texts[parent])}\n\n{body}" if turn else body
            )
            continues_branch = turn and parent not in turns_with_replies
            branch_positions.append(
                (branch_positions[parent][0], branch_positions[parent][1] + 1)
                if continues_branch
                else (turn, 0)
            )
            turns_with_replies.add(parent)
            rows.append((conv_id, turn, "user", raw_texts[-1]))
            expected.append((conv_id, turn, body, parent, *branch_positions[-1]))
    linked_df = link_messages(make_df(spark, COLUMNS, rows))
    assert_same_rows(
        linked_df.select(
            "conv_id", "turn", "text", "reply_to", "branch.turn", "position"
        ),
        expected,
    )


def test_quotation_matching_normalizes_whitespace(spark):
    quote_variants = [
        " \t> >\tone\ttwo\u00a0three\r",
        ">\u2003one \u2003 two   THREE ",
        ">one two three",
    ]
    texts = ["One two three", "Something else", *quote_variants]
    messages_df = make_df(
        spark, COLUMNS, [(1, turn, "user", text) for turn, text in enumerate(texts)]
    )
    linked_df = link_messages(messages_df).filter("turn > 1").select("text", "reply_to")
    assert_same_rows(linked_df, [("", 0)] * len(quote_variants))


def test_splits_long_conversation_into_parts(spark):
    rows = [(1, 2 * turn, "user", "ok") for turn in range(2500)]
    chats_df = build_chats(make_df(spark, COLUMNS, rows)).select(
        "part", "messages.turn"
    )
    turns = [turn for _, turn, _, _ in rows]
    assert_same_rows(
        chats_df, [(part, turns[1000 * part : 1000 * (part + 1)]) for part in range(3)]
    )


def test_build_chats_handles_edge_case_rows(spark):
    long_text = generate_text("long", 40_000)
    rows = [
        (1, 0, "user", long_text),
        (1, 0, "user", long_text),
        (1, None, None, None),
        (1, 1, "user", ""),
    ]
    rows += [
        (1, 2, "user", f"{quote_text(long_text)}\n{'>' * 9000}\nagreed"),
        (None, 5, "a", "x"),
        (None, 5, "b", "x"),
    ]
    chats = {
        (row.conv_id, row.first_turn): row
        for row in build_chats(make_df(spark, COLUMNS, rows)).collect()
    }
    assert chats.keys() == {(1, None), (1, 2), (None, 5)}
    assert chats[1, None].chat == f"<|unknown|>\n\n<|user|>\n{long_text}\n<|user|>\n"
    assert [(message.text, message.reply_to) for message in chats[1, 2].messages] == [
        ("agreed", 0)
    ]
    assert {message.role for message in chats[None, 5].messages} == {"a", "b"}


def test_threads_without_quotations_preserve_order_and_text(spark, sample_dir):
    messages_df = jobs.reply_ordered_chats(spark, sample_dir).selectExpr(
        "conv_id", "inline(messages)"
    )
    expected = read_sample_rows(sample_dir, "conversations", *COLUMNS)
    assert_same_rows(
        messages_df.select("conv_id", "position", "role", "text"), expected
    )
