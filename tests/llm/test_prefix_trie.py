"""Tests for the conversation trie against a dict-based reference implementation. All chat turns are synthetic."""

import hashlib
from collections import defaultdict
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from airledger.llm import prefix_trie, queries
from tests.llm.texts import LONG_TEXT, table
from tests.made_up import collect_tuples

SCHEMA = "conv_id long, turn long, role string, text string"


def sha256(*ids):
    return hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()


def reference_trie(conversations):
    ids_by_prefix = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[tuple(turns[:depth])].append(conv_id)
    parents = [prefix[:-1] for prefix in ids_by_prefix if prefix]
    nodes = []
    for prefix, ids in ids_by_prefix.items():
        subtree = [path for path in ids_by_prefix if path[: len(prefix)] == prefix]
        n_leaves = sum(path not in parents for path in subtree)
        saved_bytes = sum(
            (len(ids_by_prefix[path]) - 1) * len(path[-1][1].encode())
            for path in subtree
            if path
        )
        endings_digest = sha256(
            *[conv_id for conv_id in ids if len(conversations[conv_id]) == len(prefix)]
        )
        parent = ids_by_prefix[prefix[:-1]][0] if prefix else None
        nodes.append(
            (
                ids[0],
                len(prefix),
                parent,
                len(ids),
                parents.count(prefix),
                n_leaves,
                saved_bytes,
                endings_digest,
            )
        )
    endings = [
        (conv_id, len(turns), ids_by_prefix[tuple(turns)][0])
        for conv_id, turns in conversations.items()
    ]
    return sorted(nodes), sorted(endings)


def build_trie_rows(spark, conversations, **settings):
    rows = [
        (conv_id, 3 * i, *turn)
        for conv_id, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]
    Random(0).shuffle(rows)
    ids_df = table(spark, [(conv_id,) for conv_id in conversations], "conv_id long")
    trie = prefix_trie.build(table(spark, rows, SCHEMA), ids_df, **settings)
    return collect_tuples(trie.nodes), collect_tuples(trie.endings)


@pytest.mark.parametrize(
    ("session", "settings"),
    [
        ("spark", {}),
        ("spark", {"shard_rows": 7, "segment_turns": 3}),
        ("tight_spark", {"segment_turns": 1}),
    ],
)
def test_random_short_conversations_match_reference(request, session, settings):
    rng = Random(1)
    turn_pool = [("user", "hi"), ("assistant", "hi"), ("user", "é" * 9), ("use", "rhi")]
    conversations = {
        i: rng.choices(turn_pool, [12, 2, 1, 1], k=rng.randrange(11))
        for i in range(-20, 100)
    }
    conversations |= dict.fromkeys(range(100, 160), turn_pool + turn_pool[:2])
    assert build_trie_rows(
        request.getfixturevalue(session), conversations, **settings
    ) == reference_trie(conversations)


def test_long_conversations_are_split_into_bounded_segments(spark, monkeypatch):
    max_segment_sizes = []
    original_pieces = prefix_trie._pieces

    def spy_pieces(segments, shard_rows):
        max_segment_sizes.append(segments.agg(F.max(F.size("tokens"))).first()[0])
        return original_pieces(segments, shard_rows)

    monkeypatch.setattr(prefix_trie, "_pieces", spy_pieces)
    turns = [("user", f"turn {i}") for i in range(300)]
    conversations = {
        5: turns,
        4: turns[:128],
        3: [*turns[:200], ("user", "no")],
        9: turns,
        1: turns[1:70],
    }
    assert build_trie_rows(spark, conversations) == reference_trie(conversations)
    assert max(max_segment_sizes) == 65


def test_handles_nulls_ties_duplicates_and_long_text(spark):
    rows = [
        (1, 0, "user", LONG_TEXT),
        (1, None, None, None),
        (2, 5, "", ""),
        (2, 9, "user", LONG_TEXT),
    ]
    rows += [
        (3, 0, "a", "x"),
        (3, 0, "b", "y"),
        (4, 7, "b", "y"),
        (4, 7, "a", "x"),
        (None, 0, "user", "lost"),
    ]
    rows += [(5, 0, "user", "again")] * 2
    n_bytes = len(LONG_TEXT.encode())
    assert collect_tuples(prefix_trie.build(table(spark, rows, SCHEMA)).nodes) == [
        (1, 0, None, 5, 3, 3, n_bytes + 2, sha256()),
        (1, 1, 1, 2, 1, 1, n_bytes, sha256()),
        (1, 2, 1, 2, 0, 1, n_bytes, sha256(1, 2)),
        (3, 1, 1, 2, 1, 1, 2, sha256()),
        (3, 2, 3, 2, 0, 1, 1, sha256(3, 4)),
        (5, 1, 1, 1, 1, 1, 0, sha256()),
        (5, 2, 5, 1, 0, 1, 0, sha256(5)),
    ]


def test_saved_tokens_uses_custom_token_count_expression(spark):
    messages_df = table(
        spark,
        [(conv_id, 0, "user", "three short words") for conv_id in range(4)],
        SCHEMA,
    )
    nodes_df = prefix_trie.build(messages_df, tokens=F.size(F.split("text", " "))).nodes
    assert collect_tuples(nodes_df, "depth", "saved_tokens") == [(0, 9), (1, 9)]


@pytest.mark.parametrize("conversations", [{}, {2: [], 10: []}])
def test_handles_input_without_turns(spark, conversations):
    assert build_trie_rows(spark, conversations) == reference_trie(conversations)


def test_sample_table_matches_reference(spark, data_root):
    conversations = defaultdict(list)
    for row in (
        pq.read_table(data_root / "sf0.01" / "conversations.parquet")
        .sort_by("turn")
        .to_pylist()
    ):
        conversations[row["conv_id"]].append((row["role"], row["text"]))
    assert (
        collect_tuples(queries.conversation_prefixes(spark, str(data_root / "sf0.01")))
        == reference_trie(conversations)[0]
    )
