"""Test that the q-gram filter has no false negatives compared with brute-force alignment of every window."""

import re
from random import Random

import numpy as np
import pytest

from airledger.llm import decontamination
from airledger.llm.decontamination import (
    MatchConfig,
    build_index,
    find_leaks,
    search,
    find_short_items,
)
from tests.llm.texts import LONG_TEXT, EDGE_CASE_ROWS, documents, make_text, table
from tests.made_up import collect_tuples


def min_edit_distance(window, text):
    dp_row = np.zeros(len(text) + 1, int)
    offsets = np.arange(len(text) + 1)
    for window_char in window:
        dp_row = np.append(
            dp_row[0] + 1,
            np.minimum(
                dp_row[:-1] + [text_char != window_char for text_char in text],
                dp_row[1:] + 1,
            ),
        )
        dp_row = np.minimum.accumulate(dp_row - offsets) + offsets
    return int(dp_row.min())


def reference_leaks(items, text, config):
    text, leaks = re.sub(r"[\W_]+", " ", text.lower()).lstrip(), {}
    for item_id, item in items:
        item = re.sub(r"[\W_]+", " ", item.lower()).strip()
        width = min(len(item), config.window)
        if width >= config.q and text:
            edits = min(
                min_edit_distance(item[start : start + width], text)
                for start in range(len(item) - width + 1)
            )
            if edits <= config.edits_for(width):
                leaks[item_id] = edits
    return leaks


def corrupt_text(text, num_edits, rng):
    """Apply random character deletions, substitutions and insertions to ``text``."""
    chars = list(text)
    for _ in range(num_edits if chars else 0):
        pos = rng.randrange(len(chars))
        chars[pos : pos + 1] = rng.choice([[], ["x"], ["x", chars[pos]]]) or ["y"] * (
            len(chars) == 1
        )
    return "".join(chars)


@pytest.mark.parametrize("hits_at_once", [2**19, 7])
@pytest.mark.parametrize(
    "budget",
    [
        MatchConfig(24, 3, 4),
        MatchConfig(16, 1, 8),
        MatchConfig(12, 0, 3),
        MatchConfig(30, 9, 3),
    ],
)
def test_search_matches_brute_force_alignment(budget, hits_at_once, monkeypatch):
    monkeypatch.setattr(decontamination, "_HITS_AT_ONCE", hits_at_once)
    rng = Random(budget.window)
    items = list(
        enumerate(
            [
                make_text(1, 6),
                make_text(2, 5),
                make_text(3, 2),
                "ab",
                "",
                "a" * 32,
                " Kedi, molu! ",
            ]
        )
    )
    texts = [
        make_text(seed, seed % 3)
        + corrupt_text(rng.choice(items)[1], seed % 9, rng)
        + make_text(-seed, seed % 2)
        for seed in range(45)
    ]
    expected = [reference_leaks(items, text, budget) for text in texts]
    for blocks in ([items], [items[:2], [], items[2:]]):
        indexes = [build_index(block, budget) for block in blocks]
        actual = [
            {leak[0]: leak[3] for leak in leaks}
            for leaks in search(indexes, texts, budget)
        ]
        assert actual == expected
    assert 5 < sum(map(bool, actual)) < len(texts)


@pytest.mark.parametrize("block_chars", [2**21, 300])
def test_finds_leaks_among_edge_case_rows(either_spark, block_chars):
    item = make_text(50, 30)
    items = [
        (1, item),
        (1, item),
        (None, make_text(51, 30)),
        (3, None),
        (4, ""),
        (5, "word"),
        (6, make_text(52, 30)),
    ]
    benchmark_df = table(either_spark, items, "item_id long, text string")
    contaminated_rows = [
        (20, f"{LONG_TEXT} {item} and more"),
        (21, item.upper().replace(" ", " --\n")),
        (22, corrupt_text(item, 6, Random(0))),
        (None, make_text(51, 30)[40:140]),
    ]
    docs_df = documents(
        either_spark,
        EDGE_CASE_ROWS + contaminated_rows + [(23, item[:45] + " " + make_text(53))],
    )
    result_df = decontamination.find_leaks(
        docs_df, benchmark_df, block_chars=block_chars
    )
    assert result_df.count() == docs_df.count()
    leaks = dict(collect_tuples(result_df.filter("contaminated"), "doc_id", "leaks"))
    item_ids = {
        doc_id: [leak["item_id"] for leak in doc_leaks]
        for doc_id, doc_leaks in leaks.items()
    }
    assert item_ids == {20: [1], 21: [1], 22: [1], None: [None]}
    assert abs(leaks[20][0]["start"] - len(LONG_TEXT) - 1) <= 4
    assert abs(leaks[20][0]["end"] - len(contaminated_rows[0][1]) + 9) <= 4

    clean_df = decontamination.drop_contaminated(
        docs_df, benchmark_df, block_chars=block_chars
    )
    assert (
        clean_df.columns == docs_df.columns
        and clean_df.count() == len(EDGE_CASE_ROWS) + 1
    )


def test_large_benchmark_is_joined_without_collecting_to_driver(
    tight_spark, monkeypatch
):
    monkeypatch.setattr(
        type(tight_spark.range(0)),
        "toLocalIterator",
        lambda *_: pytest.fail("collected"),
    )
    rng, config = Random(1), MatchConfig(24, 3, 4)
    items = [
        *enumerate(
            [
                make_text(1, 6),
                make_text(2, 5),
                make_text(3, 2),
                "ab",
                "",
                "a" * 32,
                " Kedi, molu! ",
            ]
        ),
        (9, make_text(1, 6)),
    ]
    texts = [
        make_text(seed, seed % 3) + corrupt_text(rng.choice(items)[1], seed % 9, rng)
        for seed in range(60)
    ]
    benchmark_df = table(tight_spark, items, "item_id long, text string")
    result_df = decontamination.find_leaks(
        documents(tight_spark, enumerate(texts)), benchmark_df, config
    )
    edits = [
        {leak["item_id"]: leak["edits"] for leak in leaks}
        for _, leaks in collect_tuples(result_df, "doc_id", "leaks")
    ]
    assert edits == [
        reference_leaks(items, text, config) for text in texts
    ] and 5 < sum(map(bool, edits)) < len(texts)


def test_wide_code_points_do_not_collide_in_narrow_dtype_index():
    indexes = [
        build_index([item], MatchConfig())
        for item in [(1, "a" * 12), (2, "š" * 12), (3, "𠀀" * 12)]
    ]
    results = search(indexes, ["𠀀" * 12, "š" * 12, "a" * 12], MatchConfig())
    assert [[leak[0] for leak in leaks] for leaks in results] == [[3], [2], [1]]


def test_scans_documents_once_across_benchmark_blocks(spark):
    items = [(item_id, make_text(item_id, 30)) for item_id in range(6)]
    rows_scanned = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_scanned.add(len(batch))
            yield batch

    docs_df = documents(spark, items)
    benchmark_df = table(spark, items, "item_id long, text string")
    result_df = decontamination._find_leaks_per_text(
        docs_df.mapInArrow(count_rows, docs_df.schema),
        benchmark_df,
        MatchConfig(),
        block_chars=1,
    )
    assert result_df.count() == len(items) == rows_scanned.value


def test_bitmap_prefilter_keeps_only_candidate_qgrams(spark):
    item = make_text(1, 30)
    unrelated_text = " ".join(map(str, range(2000)))
    texts_df = table(
        spark,
        [(1, item), (2, unrelated_text), (3, ""), (4, f"0 {item}")],
        "id long, text string",
    )
    item_qgrams_df = decontamination._explode_qgrams(
        texts_df.filter("id = 1"), "id", 11, trim=False
    )
    bitmap = spark.sparkContext.broadcast(decontamination._build_bitmap(item_qgrams_df))
    candidates_df = decontamination._explode_qgrams(
        texts_df, "id", 11, trim=False, bitmap=bitmap
    )
    shifted_qgrams = {
        (pos + 2, gram) for pos, gram in collect_tuples(item_qgrams_df, "place", "gram")
    }
    assert shifted_qgrams <= set(
        collect_tuples(candidates_df.filter("id = 4"), "place", "gram")
    )
    assert candidates_df.filter("id = 2").count() < len(unrelated_text) / 32


def test_empty_tables(spark):
    empty_benchmark_df = table(spark, [], "item_id long, text string")
    assert decontamination.drop_contaminated(
        documents(spark, EDGE_CASE_ROWS), empty_benchmark_df
    ).count() == len(EDGE_CASE_ROWS)
    assert decontamination.find_leaks(
        documents(spark, []), empty_benchmark_df
    ).isEmpty()


def test_rejects_config_with_no_guaranteed_qgram_match():
    with pytest.raises(ValueError, match="q-gram"):
        MatchConfig(window=20, max_edits=2, q=7)


def test_short_items_are_reported_and_match_with_smaller_q(spark, caplog):
    benchmark_df = table(
        spark,
        [(1, "Six, seven!"), (2, None), (3, "six or seven")],
        "item_id long, text string",
    )
    docs_df = documents(spark, [(1, "five six seven eight")])
    assert collect_tuples(find_short_items(benchmark_df), "item_id") == [(1,), (2,)]
    assert collect_tuples(find_leaks(docs_df, benchmark_df), "contaminated") == [
        (False,)
    ]
    assert "2 benchmark items have fewer than 11 characters" in caplog.text
    assert collect_tuples(
        find_leaks(docs_df, benchmark_df, MatchConfig(q=4)), "contaminated"
    ) == [(True,)]
