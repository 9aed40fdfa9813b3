"""Tests for Re-Pair grammar compression and the token shard stores built on it."""

import zlib
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from airledger.llm import queries, token_shards
from airledger.llm.grammar import Grammar, _prefilter_frequent_pairs, compress
from tests.llm.texts import EDGE_CASE_ROWS, documents, make_text
from tests.made_up import collect_tuples


def reference_token_ids(name, texts):
    tokenizer = Tokenizer.from_file(queries.resolve_tokenizer_path(name))
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [[*encoding.ids, 2] for encoding in encodings]


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([0, 1, 2, 70_000]), max_size=400),
    st.integers(-5, 410),
    st.integers(-5, 410),
)
def test_decodes_any_range_after_serialisation(ids, start, end):
    grammar = Grammar.from_bytes(
        compress(np.array(ids, np.int32), min_count=2).to_bytes()
    )
    assert grammar.decode().tolist() == ids
    assert grammar.decode(start, end).tolist() == ids[max(start, 0) : max(end, 0)]


@pytest.mark.parametrize(
    "ids", [np.zeros(50_000, np.int32), np.tile(np.arange(100, dtype=np.int32), 500)]
)
def test_repetitive_input_compresses_into_nested_rules(ids):
    grammar = compress(ids)
    assert len(grammar.to_bytes()) < ids.nbytes / 50 and grammar.lengths.max() > 50
    assert np.array_equal(grammar.decode(), ids)


def test_compression_without_early_stopping_is_close_to_sequential_re_pair():
    [ids] = reference_token_ids(
        queries.WORD_TOKENIZER,
        [" ".join(make_text(seed % 9, 30) for seed in range(0, 400, 7))],
    )
    text, n_rules = "".join(map(chr, ids)), 0
    while (
        text.count(pair := Counter(map("".join, pairwise(text))).most_common(1)[0][0])
        >= 2
    ):
        text = text.replace(pair, chr(70_000 + n_rules))
        n_rules = n_rules + 1
    converged, early_stopped = (
        compress(np.array(ids), min_count=2, least_gain=gain) for gain in (0, 0.9)
    )
    assert converged.decode().tolist() == early_stopped.decode().tolist() == ids
    assert (
        len(converged.symbols) + converged.rules.size
        <= 1.15 * (len(text) + 2 * n_rules)
        < len(early_stopped.symbols)
    )


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 30) | st.integers(0, 2**62), min_size=1, max_size=300),
    st.integers(1, 6),
)
def test_frequent_pair_prefilter_has_no_false_negatives(pairs, min_count):
    counts = Counter(pairs)
    frequent_indices = {i for i, pair in enumerate(pairs) if counts[pair] >= min_count}
    assert frequent_indices <= set(
        _prefilter_frequent_pairs(np.array(pairs), min_count).tolist()
    )


def test_round_trips_vocabulary_exceeding_16_bits():
    ids = np.tile(np.random.default_rng(0).permutation(70_000), 6)
    assert np.array_equal(
        Grammar.from_bytes(compress(ids).to_bytes()).decode(123, 300_000),
        ids[123:300_000],
    )


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_edge_case_rows_are_stored_in_doc_id_order_with_reference_token_ids(
    spark, tmp_path, name
):
    rows = EDGE_CASE_ROWS + [
        (100 - seed, make_text(seed).title()) for seed in range(40)
    ]
    path = str(tmp_path / "store")
    token_shards.write_shards(
        documents(spark, rows),
        path,
        queries.resolve_tokenizer_path(name),
        2,
        shard_tokens=500,
    )
    stored = collect_tuples(
        token_shards.read_documents(spark, path), "start", "doc_id", "n_tokens", "ids"
    )

    assert [row[1] for row in stored] == [
        None,
        *sorted(doc_id for doc_id, _ in rows if doc_id is not None),
    ]
    expected = zip(
        [doc_id for doc_id, _ in rows],
        reference_token_ids(name, [text for _, text in rows]),
        strict=True,
    )
    assert sorted(map(repr, expected)) == sorted(
        repr((row[1], row[3])) for row in stored
    )
    assert [row[0] for row in stored] == [
        0,
        *np.cumsum([row[2] for row in stored])[:-1],
    ]
    all_tokens = [token for row in stored for token in row[3]]
    start = len(all_tokens) - 3000
    end = len(all_tokens) - 7
    chunks = collect_tuples(token_shards.read_range(spark, path, start, end))
    assert (
        len(chunks) > 1
        and [token for _, ids in chunks for token in ids] == all_tokens[start:end]
    )


def test_handles_text_containing_word_delimiter(spark, tmp_path):
    rows = [(1, "One \x01 two\x01, three."), (2, make_text(1))]
    path = str(tmp_path / "store")
    token_shards.write_shards(
        documents(spark, rows),
        path,
        queries.resolve_tokenizer_path(queries.WORD_TOKENIZER),
        2,
    )
    stored = collect_tuples(token_shards.read_documents(spark, path), "doc_id", "ids")
    assert [ids for _, ids in stored] == reference_token_ids(
        queries.WORD_TOKENIZER, [text for _, text in rows]
    )


def test_empty_input_writes_empty_store(spark, tmp_path):
    path = str(tmp_path / "store")
    token_shards.write_shards(
        documents(spark, []),
        path,
        queries.resolve_tokenizer_path(queries.WORD_TOKENIZER),
        2,
    )
    assert token_shards.read_documents(spark, path).isEmpty()


def test_sample_table_digests_match_reference(spark, data_root):
    sample = (
        pq.read_table(data_root / "sf0.01" / "documents.parquet")
        .sort_by("doc_id")
        .to_pydict()
    )
    expected, start = [], 0
    for doc_id, ids in zip(
        sample["doc_id"],
        reference_token_ids(queries.WORD_TOKENIZER, sample["text"]),
        strict=True,
    ):
        expected.append(
            (doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        )
        start += len(ids)
    assert (
        collect_tuples(queries.token_digests(spark, str(data_root / "sf0.01")))
        == expected
    )
