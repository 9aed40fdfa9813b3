"""Tests for batched Viterbi encoding against the sentencepiece library and brute-force segmentation."""

from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from airledger.llm import queries, sentence_pieces
from airledger.llm.piece_model import build_model, load_model
from airledger.llm.words import WordCache
from tests.llm.texts import EDGE_CASE_ROWS, documents, table
from tests.made_up import collect_tuples


@cache
def models():
    path = queries.resolve_tokenizer_path(queries.PIECE_MODEL)
    return load_model(path), SentencePieceProcessor(model_file=path)


def encode(model, texts, word_cache=None):
    return sentence_pieces.encode_texts(
        model, pa.array(texts, pa.string()), word_cache or WordCache()
    )


@settings(deadline=None, max_examples=150)
@given(st.lists(st.text() | st.text("aeinrst .-=\n▁é"), min_size=1, max_size=8))
def test_ids_match_sentencepiece_and_round_trip(texts):
    model, reference = models()
    ids = encode(model, texts)
    assert ids.to_pylist() == reference.encode(texts)
    assert sentence_pieces.decode_ids(model, ids).to_pylist() == [
        text.replace("▁", " ").encode() for text in texts
    ]


def test_sample_table_matches_sentencepiece_when_cache_overflows(data_root):
    (model, reference), word_cache = models(), WordCache(max_words=5000)
    texts = pq.read_table(data_root / "sf0.01" / "documents.parquet")[
        "text"
    ].to_pylist()
    texts += [" " * n + "x" for n in range(40)]
    for start in range(0, len(texts), 100):
        batch = texts[start : start + 100]
        assert encode(model, batch, word_cache).to_pylist() == reference.encode(batch)


@settings(deadline=None)
@given(st.text("abc", min_size=1, max_size=12))
def test_unigram_model_returns_highest_scoring_segmentation(word):
    pieces = [""] * 256 + "a b c ab bc ca abc cab aa bcab".split()
    scores = -np.random.default_rng(1).uniform(1, 6, len(pieces))

    def best_score(suffix):
        matching_ids = [
            i for i, piece in enumerate(pieces) if piece and suffix.startswith(piece)
        ]
        candidate_scores = [
            scores[i] + best_score(suffix[len(pieces[i]) :]) for i in matching_ids
        ]
        return max(candidate_scores, default=0)

    [ids] = encode(
        build_model(pieces, scores, 0, merges=False, prefix=False), [word]
    ).to_pylist()
    assert "".join(pieces[i] for i in ids) == word and scores[
        ids
    ].sum() == pytest.approx(best_score(word))


def test_edge_case_rows_round_trip(spark):
    model, reference = models()
    encoded_df = sentence_pieces.encode(documents(spark, EDGE_CASE_ROWS), model)
    expected = [
        (doc_id, ids, len(ids), True)
        for doc_id, text in EDGE_CASE_ROWS
        for ids in [reference.encode(text or "")]
    ]
    assert sorted(map(repr, collect_tuples(encoded_df))) == sorted(map(repr, expected))
    decoded_rows = collect_tuples(sentence_pieces.decode(encoded_df, model))
    assert sorted(map(repr, decoded_rows)) == sorted(
        repr((doc_id, text or "")) for doc_id, text in EDGE_CASE_ROWS
    )
    assert sentence_pieces.encode(documents(spark, []), model).isEmpty()


def test_decode_skips_control_and_invalid_ids_and_replaces_incomplete_utf8(spark):
    model, reference = models()
    rows = [
        (1, None),
        (2, [1, *reference.encode("one"), None, -4, 10**6, 2]),
        (3, [3 + 0xC3]),
    ]
    decoded_df = sentence_pieces.decode(
        table(spark, rows, "doc_id long, ids array<int>"), model
    )
    assert collect_tuples(decoded_df) == [(1, ""), (2, "one"), (3, "�")]


def test_score_ties_prefer_longer_trailing_pieces():
    pieces = [""] * 256 + ["a", "b", "c", "ab", "bc"]
    [ids] = encode(
        build_model(pieces, -np.ones(len(pieces)), 0, merges=False, prefix=False),
        ["abc"],
    ).to_pylist()
    assert [pieces[i] for i in ids] == ["a", "bc"]


def test_output_column_overwrites_passthrough_column_with_same_name(spark):
    encoded_df = sentence_pieces.encode(
        documents(spark, [(1, "")]), models()[0], keep=["doc_id", "ids", "_input0"]
    )
    assert encoded_df.columns == ["doc_id", "_input0", "ids", "n_tokens", "round_trips"]
    assert collect_tuples(encoded_df) == [(1, "extra", [], 0, True)]
