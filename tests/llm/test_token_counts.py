"""Tests for cached token counts against the reference tokenizer libraries."""

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from airledger.llm import queries
from airledger.llm.token_counts import count_tokens
from tests.llm.texts import EDGE_CASE_ROWS, documents, make_text
from tests.made_up import collect_tuples


def reference_token_counts(path, texts):
    texts = [text or "" for text in texts]
    if path.endswith(".model"):
        return list(
            map(
                len, sentencepiece.SentencePieceProcessor(model_file=path).encode(texts)
            )
        )
    return list(
        map(
            len, Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
        )
    )


def entries(cache_dir):
    return sum(pq.read_metadata(path).num_rows for path in cache_dir.rglob("*.parquet"))


@pytest.fixture
def words():
    return queries.resolve_tokenizer_path(queries.WORD_TOKENIZER)


@pytest.mark.parametrize(
    "name", ["word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"]
)
def test_counts_match_reference_for_edge_cases_and_normalisation_variants(
    spark, tmp_path, name
):
    variants = [
        "a b",
        " a\t\r\n b ",
        "a  b",
        "A B",
        "a\xa0b",
        "ab",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
        "J̌",
        "ǰ",
        "a\x1cb",
    ]
    rows = EDGE_CASE_ROWS + list(enumerate(variants, 100))
    path = queries.resolve_tokenizer_path(name)
    counts = reference_token_counts(path, [text for _, text in rows])
    expected = [
        (doc_id, len((text or "").encode()), n, False)
        for (doc_id, text), n in zip(rows, counts, strict=True)
    ]
    actual = collect_tuples(count_tokens(documents(spark, rows), path, str(tmp_path)))
    assert sorted(map(repr, actual)) == sorted(map(repr, expected))


def test_only_distinct_cache_misses_are_encoded_and_appended(
    either_spark, tmp_path, words
):
    first_batch = [(i, make_text(1)) for i in range(50)] + [
        (50, make_text(1).replace(" ", "\n ")),
        (51, make_text(2)),
    ]
    count_tokens(documents(either_spark, first_batch), words, str(tmp_path))
    assert entries(tmp_path) == 2
    second_batch = [(1, make_text(2)), (2, make_text(3)), (3, make_text(3))]
    counts = reference_token_counts(words, [text for _, text in second_batch])
    result_df = count_tokens(
        documents(either_spark, second_batch), words, str(tmp_path)
    )
    assert collect_tuples(result_df, "doc_id", "n_tokens", "cached") == [
        (n, counts[n - 1], n == 1) for n in (1, 2, 3)
    ]
    cache_files = set(tmp_path.rglob("*.parquet"))
    assert (
        collect_tuples(
            count_tokens(documents(either_spark, second_batch), words, str(tmp_path)),
            "cached",
        )
        == [(True,)] * 3
    )
    assert entries(tmp_path) == 3 and set(tmp_path.rglob("*.parquet")) == cache_files


@pytest.mark.parametrize("n_lone", [0, 12])
def test_duplicates_with_shared_or_null_id_are_encoded_once(
    either_spark, tmp_path, words, n_lone
):
    count_tokens(documents(either_spark, [(7, make_text(1))]), words, str(tmp_path))
    duplicates = (
        [(None, make_text(2))] * 3
        + [(1, make_text(3))] * 3
        + [(1, make_text(4)), (2, make_text(4)), (1, make_text(1))]
    )
    rows = duplicates + [(i % 2 or None, make_text(10 + i)) for i in range(n_lone)]
    rows_with_counts = zip(
        rows, reference_token_counts(words, [text for _, text in rows]), strict=True
    )
    expected = [
        (doc_id, n, text == make_text(1)) for (doc_id, text), n in rows_with_counts
    ]
    name_collision_df = documents(either_spark, rows).withColumns(
        dict.fromkeys(["digest", "first_id", "content"], F.lit(0))
    )
    actual = collect_tuples(
        count_tokens(name_collision_df, words, str(tmp_path)),
        "doc_id",
        "n_tokens",
        "cached",
    )
    assert (
        sorted(map(repr, actual)) == sorted(map(repr, expected))
        and entries(tmp_path) == 4 + n_lone
    )


def test_duplicate_cache_entries_do_not_duplicate_output_rows(spark, tmp_path, words):
    df = documents(spark, [(1, "one two")])
    count_tokens(df, words, str(tmp_path))
    for path in list(tmp_path.rglob("*.parquet")):
        path.with_name(f"again-{path.name}").write_bytes(path.read_bytes())
    assert collect_tuples(count_tokens(df, words, str(tmp_path))) == [(1, 7, 2, True)]


def test_modified_tokenizer_uses_separate_cache_and_ignores_truncation(
    spark, tmp_path, words
):
    config = json.loads(Path(words).read_text(encoding="utf-8"))
    config["truncation"] = {
        "direction": "Right",
        "max_length": 4,
        "strategy": "LongestFirst",
        "stride": 0,
    }
    (edited_path := tmp_path / "edited.json").write_text(json.dumps(config))
    df = documents(spark, [(1, make_text(1))])
    cache_dir = tmp_path / "cache"
    expected = [(*reference_token_counts(words, [make_text(1)]), False)]
    for path in (words, str(edited_path)):
        assert (
            collect_tuples(count_tokens(df, path, str(cache_dir)), "n_tokens", "cached")
            == expected
        )
    assert len(list(cache_dir.iterdir())) == 2


def test_handles_empty_input(spark, tmp_path, words):
    assert count_tokens(documents(spark, []), words, str(tmp_path)).isEmpty()


def test_sample_table_matches_reference(spark, data_root, words):
    sample = (
        pq.read_table(data_root / "sf0.01" / "documents.parquet")
        .sort_by("doc_id")
        .to_pydict()
    )
    rows_with_counts = zip(
        sample["doc_id"],
        sample["text"],
        reference_token_counts(words, sample["text"]),
        strict=True,
    )
    expected = [
        (doc_id, len(text.encode()), n, n > 2048, False)
        for doc_id, text, n in rows_with_counts
    ]
    assert (
        collect_tuples(queries.document_token_counts(spark, str(data_root / "sf0.01")))
        == expected
    )
