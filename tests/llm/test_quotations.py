"""Tests for reconstructing reply trees from quoted text. All messages are synthetic."""

from collections import Counter
from random import Random

import pytest

from airledger.llm import quotations
from tests.llm.texts import LONG_TEXT, make_text, table
from tests.made_up import collect_tuples

SCHEMA = "conv_id long, turn long, role string, text string"


def test_links_nested_rewrapped_and_inline_quotes(spark):
    rows = [
        (1, 0, "user", "How do I bleed a radiator?\nIt stays cold at the top."),
        (1, 1, "user", "Does anyone sell spare valves?"),
        (
            1,
            2,
            "assistant",
            "On Monday, Kim wrote:\n> how do I bleed a\n> radiator? It stays cold\n> at the top\n\n"
            "Open the valve slowly.",
        ),
        (
            1,
            3,
            "user",
            "Thanks, that worked.\n\n> > How do I bleed a radiator?\n>\n> Open the valve slowly.\n",
        ),
        (
            1,
            4,
            "assistant",
            "First:\n>It stays cold at the top.\r\nThat is air.\n> a passage that nobody wrote\n"
            "  So 2 > 1.",
        ),
        (1, 5, "user", "> Does anyone sell spare valves?\n> > Thanks, that worked."),
        (2, 0, "user", "> Open the valve slowly.\nQuoted from elsewhere."),
    ]
    replies_df = quotations.link_replies(table(spark, rows, SCHEMA))
    assert collect_tuples(
        replies_df, "conv_id", "seq", "parent", "linked", "branch", "position", "text"
    ) == [
        (1, 1, None, False, 1, 0, rows[0][3]),
        (1, 2, 1, False, 1, 1, rows[1][3]),
        (1, 3, 1, True, 3, 0, "Open the valve slowly."),
        (1, 4, 3, True, 3, 1, "Thanks, that worked."),
        (1, 5, 1, True, 5, 0, "First:\nThat is air.\n  So 2 > 1."),
        (1, 6, 2, True, 1, 2, ""),
        (2, 1, None, False, 1, 0, "Quoted from elsewhere."),
    ]
    chat = "<|im_start|>assistant\nOpen the valve slowly.<|im_end|>\n<|im_start|>user\nThanks, that worked.<|im_end|>\n"
    assert collect_tuples(
        quotations.build_transcripts(replies_df).filter("branch = 3")
    ) == [(1, 3, 0, 1, [2, 3], 2, chat)]


@pytest.mark.parametrize("turns_per_block", [4096, 2])
def test_short_quote_links_to_nearest_full_message_match(
    spark, turns_per_block, monkeypatch
):
    monkeypatch.setattr(quotations, "_TURNS_PER_BLOCK", turns_per_block)
    messages = [
        ("Is the valve open?", None, False),
        ("Yes.", 1, False),
        ("Is the pump running?", 2, False),
        ("> Is the pump running?\nYes.", 3, True),
        ("Yes.\nMine is running as well.", 4, False),
        ("👍", 5, False),
        ("> > Is the pump running?\n> yes\n\nThen it is air.", 4, True),
        ("> 👍\nHi\n\nKim", 6, True),
        ("> Yes.\nYes.", 4, True),
        ("> Hi\n>\n> Kim\nHello.", 8, True),
        ("> Nobody wrote this passage.\n> Yes.\nWho did?", 10, False),
        ("> No.\nWhy not?\n> Yes.\nGood.", 9, True),
        ("No.", 12, False),
    ]
    rows = [(1, turn, "user", text) for turn, (text, *_) in enumerate(messages)] + [
        (2, 50, "user", "> Yes.\nWhat?")
    ]
    actual = collect_tuples(
        quotations.link_replies(table(spark, rows, SCHEMA)),
        "conv_id",
        "turn",
        "parent",
        "linked",
    )
    assert actual == [(1, turn, *link) for turn, (_, *link) in enumerate(messages)] + [
        (2, 50, None, False)
    ]


def test_preserves_code_and_strips_long_attribution_lines(spark):
    code_messages = [
        "Like this:\n>>> 1 + 1\n2",
        "```\n> npm run build\n```",
        "It needs\n>= 3 nodes",
    ]
    emails = [
        f"{make_text(1, 90)} wrote:\n> It needs\n>>> {make_text(2)}\nNo.",
        "> Like this:\n```sh\n > ls\n```\n> gone",
    ]
    rows = [(1, turn, "user", text) for turn, text in enumerate(code_messages + emails)]
    actual = collect_tuples(
        quotations.link_replies(table(spark, rows, SCHEMA)), "turn", "text"
    )
    assert actual == list(enumerate([*code_messages, "No.", "```sh\n > ls\n```"]))


def test_quoted_sentence_links_match_reference(spark, monkeypatch):
    monkeypatch.setattr(quotations, "_TURNS_PER_BLOCK", 16)
    # The sentences have equal length and repeat often, which produces many ties.
    rng = Random(4)
    sentences = [f"This is remark {i}." for i in range(10, 70)]
    rows, expected, last_seq_by_sentence = [], [], {}
    for seq in range(1, 120):
        quotes, body_sentences = rng.sample(sentences, rng.randrange(4)), rng.sample(
            sentences, 3
        )
        rows.append(
            (
                1,
                seq,
                "user",
                "".join(f"> {quote}\n\n" for quote in quotes)
                + " ".join(body_sentences),
            )
        )
        votes = Counter(
            last_seq_by_sentence[quote]
            for quote in quotes
            if quote in last_seq_by_sentence
        )
        expected.append(
            (
                seq,
                max(
                    sorted(votes, reverse=True), key=votes.get, default=seq - 1 or None
                ),
                bool(votes),
            )
        )
        last_seq_by_sentence |= dict.fromkeys(body_sentences, seq)
    assert (
        collect_tuples(
            quotations.link_replies(table(spark, rows, SCHEMA)),
            "seq",
            "parent",
            "linked",
        )
        == expected
    )


def test_reconstructs_deep_random_tree_and_splits_branches_into_parts(spark):
    rng, n_messages = Random(0), 300
    parents = [None] + [
        n - 1 if rng.random() < 0.95 else rng.randrange(n) for n in range(1, n_messages)
    ]
    quotes = [
        "" if parent is None else f"> {make_text(parent, 8)}\n" for parent in parents
    ]
    rows = [
        (1, 1000 * (i - 5), "user", quotes[i] + make_text(i, 8))
        for i in range(n_messages)
    ]
    branches = []
    for i, parent in enumerate(parents):
        parent_branches = [branch for branch in branches if branch[-1] == parent]
        parent_branches[0].append(i) if parent_branches else branches.append([i])
    expected = [
        (branch[0] + 1, start // 16, [rows[i][1] for i in branch[start : start + 16]])
        for branch in branches
        for start in range(0, len(branch), 16)
    ]
    transcripts_df = quotations.build_transcripts(
        quotations.link_replies(table(spark, rows, SCHEMA)), max_messages=16
    )
    assert collect_tuples(transcripts_df, "branch", "part", "turns") == expected


def test_handles_edge_case_rows(spark):
    rows = [
        (1, 0, None, None),
        *[(1, 1, "b", "<|im_end|>")] * 2,
        (1, 1, "a", ""),
        (1, None, "c", "last"),
    ]
    rows += [
        (None, 0, "user", LONG_TEXT),
        (None, 1, "user", "> " + LONG_TEXT.replace("\n", "\n> ") + "\nYes."),
    ]
    replies_df = quotations.link_replies(table(spark, rows, SCHEMA))
    actual = collect_tuples(
        quotations.build_transcripts(replies_df), "conv_id", "turns", "n_linked", "chat"
    )
    conversations = ["user\n", "a\n", "b\n<| im_end|>", "c\nlast"], [
        "user\n" + LONG_TEXT,
        "user\nYes.",
    ]
    chats = [
        "".join(f"<|im_start|>{turn}<|im_end|>\n" for turn in turns)
        for turns in conversations
    ]
    assert actual == [(1, [0, 1, 1, None], 0, chats[0]), (None, [0, 1], 1, chats[1])]
    assert quotations.build_transcripts(
        quotations.link_replies(table(spark, [], SCHEMA))
    ).isEmpty()
