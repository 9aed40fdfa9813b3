"""Test template-based line deduplication on handwritten cases and against a pure-Python reference."""

from collections import Counter, defaultdict
from itertools import product
from random import Random

import pyarrow.parquet as pq
import pytest

from airledger.llm import queries
from airledger.llm.line_templates import TemplateConfig, drop_recurring_lines
from tests.llm.texts import EDGE_CASE_ROWS, documents, make_text
from tests.made_up import collect_tuples
from tests.sessions import create_session


def reference_template_dedup(rows, config, keep_first):
    """Deduplicate lines by brute force, counting every token of every line without prefiltering."""

    def tokenize(line):
        tokens = line.split()
        masked = ["<*>" if any(map(str.isdigit, token)) else token for token in tokens]
        return tuple(masked if 2 * masked.count("<*>") <= len(tokens) else tokens)

    def get_fields(tokens):
        return [
            (len(tokens), tokens[: config.depth], pos, token)
            for pos, token in enumerate(tokens)
        ]

    def get_template(tokens):
        min_count = sorted(field_counts[field] for field in get_fields(tokens))[
            int((1 - config.similarity) * len(tokens) + 1e-9)
        ]
        return tuple(
            field for field in get_fields(tokens) if field_counts[field] >= min_count
        )

    def should_keep_line(text, tokens):
        texts = (
            list(dict.fromkeys(texts_by_template[get_template(tokens)]))
            if tokens
            else []
        )
        min_texts = (
            config.min_texts_long
            if len(tokens) > config.long_tokens
            else config.min_texts
        )
        return len(texts) < min_texts or keep_first and texts[0] == text

    lines = [
        (text, tokenize(line))
        for _, text in sorted(rows)
        for line in text.split("\n")
        if line.split()
    ]
    field_counts = Counter(
        field
        for line_tokens in {line_tokens for _, line_tokens in lines}
        for field in get_fields(line_tokens)
    )
    texts_by_template = defaultdict(list)
    for text, tokens in lines:
        texts_by_template[get_template(tokens)].append(text)
    return sorted(
        (
            doc_id,
            "\n".join(
                line
                for line in text.split("\n")
                if should_keep_line(text, tokenize(line))
            ),
        )
        for doc_id, text in rows
    )


@pytest.mark.parametrize(
    ("tree", "keep_first", "partitions"),
    [
        (TemplateConfig(), True, 1),
        (TemplateConfig(1, 0.6, 4), False, 12),
        (TemplateConfig(1, 0.7, long_tokens=5), True, 40),
    ],
)
def test_random_small_vocabulary_lines_match_reference(
    spark, tree, keep_first, partitions
):
    # With more shuffle partitions, more parse tree leaves are too large for a single partition.
    rng = Random(3)
    session = create_session(spark, {"spark.sql.shuffle.partitions": str(partitions)})

    def make_line():
        length = rng.choice([*range(9), 19, 24, 60])
        words = ["a", "b", "7", f"w{rng.randrange(9)}", make_text(rng.random(), 1)]
        return " ".join(rng.choices(words, [max(9, 2 * length), 3, 1, 1, 2], k=length))

    rows = [(doc_id, "\n".join(make_line() for _ in range(5))) for doc_id in range(150)]
    actual = collect_tuples(
        drop_recurring_lines(documents(session, rows), tree, keep_first),
        "doc_id",
        "text",
    )
    assert actual == reference_template_dedup(rows, tree, keep_first) and actual != rows


def test_sample_data_matches_reference(spark, data_root):
    sample = pq.read_table(data_root / "sf0.01" / "documents.parquet").to_pydict()
    actual = collect_tuples(
        queries.documents_without_boilerplate(spark, str(data_root / "sf0.01")),
        "doc_id",
        "text",
    )
    assert actual == reference_template_dedup(
        list(zip(sample["doc_id"], sample["text"], strict=True)), TemplateConfig(), True
    )


def test_drops_templated_lines_and_keeps_prose_and_numeric_lines(either_spark):
    def make_page(doc_id, author):
        byline = f"Posted by {author} on 2021-03-0{doc_id}"
        footer = f"  Page {doc_id} of 9\r"
        lines = [byline, make_text(doc_id), "", f"{doc_id} {doc_id * 7} 12", footer]
        return doc_id, "\n".join(lines)

    rows = [
        make_page(doc_id, author)
        for doc_id, author in enumerate(["kim", "lou", "max", "noa"], 1)
    ]
    duplicate_rows = [
        (doc_id, make_text(20) + "\n" + make_text(21)) for doc_id in range(10, 15)
    ]
    footer_rows = [(30, "Page 5 of 7"), (None, "Page 6 of 7\nend")]
    result_df = drop_recurring_lines(
        documents(either_spark, rows + duplicate_rows + footer_rows)
    )
    trimmed_rows = [
        (doc_id, "\n".join(text.split("\n")[1:4]), 2) for doc_id, text in rows[1:]
    ]
    expected = [
        (*rows[0], 0),
        *trimmed_rows,
        *[(*row, 0) for row in duplicate_rows],
        (30, "", 1),
        (None, "end", 1),
    ]
    assert collect_tuples(result_df, "doc_id", "text", "n_dropped_lines") == expected


def test_tokenizes_on_any_whitespace_including_in_large_documents(spark):
    notices = [
        "All rights reserved",
        "All\trights  reserved\r",
        " All\x0brights\x0creserved",
    ]
    bodies = [make_text(1), make_text(2), "\n".join(["and so on"] * 50_000)]
    rows = [
        (doc_id, f"{text}\n{notice}")
        for doc_id, (text, notice) in enumerate(zip(bodies, notices, strict=True))
    ]
    assert collect_tuples(
        drop_recurring_lines(documents(spark, rows)), "doc_id", "text"
    ) == [rows[0], (1, bodies[1]), (2, bodies[2])]


def test_drops_long_but_not_short_lines_shared_by_two_texts(either_spark):
    long_line = make_text(1, 51)
    short_line = make_text(2, 50)
    duplicated_line = make_text(3, 150)
    rows = [
        (1, f"{long_line}\n{short_line}"),
        (2, f"{short_line}\n{long_line}\nend"),
        (3, f"{duplicated_line}\nown"),
    ]
    rows += [(doc_id, duplicated_line) for doc_id in range(4, 8)]
    actual = collect_tuples(
        drop_recurring_lines(documents(either_spark, rows)),
        "doc_id",
        "text",
        "n_dropped_lines",
    )
    assert actual == [
        (*rows[0], 0),
        (2, f"{short_line}\nend", 1),
        (*rows[2], 0),
        *[(doc_id, "", 1) for doc_id in range(4, 8)],
    ]


def test_value_shared_by_two_texts_does_not_split_long_template(spark):
    notices = [
        f"{make_text(1, 30)} {name} {make_text(2, 30)}"
        for name in ("kim", "kim", "lou")
    ]
    rows = [
        (doc_id, f"{notice}\n{make_text(10 + doc_id)}")
        for doc_id, notice in enumerate(notices)
    ]
    actual = collect_tuples(
        drop_recurring_lines(documents(spark, rows)),
        "doc_id",
        "text",
        "n_dropped_lines",
    )
    assert actual == [(*rows[0], 0), (1, make_text(11), 1), (2, make_text(12), 1)]


def test_non_adjacent_variable_tokens_are_counted_individually(either_spark):
    def make_notice(seed, num_words, variable_positions, name):
        return " ".join(
            name if pos in variable_positions else word
            for pos, word in enumerate(make_text(seed, num_words).split())
        )

    # The last two have a variable token in every multi-token field, and just pass and just fail the similarity threshold.
    notice_specs = [
        (1, 60, {5, 20, 35, 50}),
        (2, 100, range(2, 82, 4)),
        (3, 100, range(2, 86, 4)),
    ]
    rows = [
        (doc_id, "\n".join(make_notice(*spec, name) for spec in notice_specs))
        for doc_id, name in enumerate(["kim", "lou", "max"])
    ]
    actual = collect_tuples(
        drop_recurring_lines(documents(either_spark, rows)), "doc_id", "text"
    )
    assert actual == [
        rows[0],
        *[(doc_id, text.split("\n")[2]) for doc_id, text in rows[1:]],
    ]


def test_adjacent_variable_tokens_count_as_one_value_at_any_line_length(spark):
    names = product(["kim", "lou", "max"], ["ash", "elm", "oak"])
    notices = "\n".join(
        f"{make_text(1, num_words)} NAME {make_text(2, num_words)}"
        for num_words in (4, 8, 20)
    )
    rows = [
        (doc_id, notices.replace("NAME", " ".join(name)))
        for doc_id, name in enumerate(names)
    ]
    actual = collect_tuples(
        drop_recurring_lines(documents(spark, rows)), "doc_id", "text"
    )
    assert actual == [rows[0], *[(doc_id, "") for doc_id, _ in rows[1:]]]


def test_edge_case_rows_pass_through_unchanged(spark):
    docs_df = documents(spark, EDGE_CASE_ROWS)
    result_df = drop_recurring_lines(docs_df)
    assert collect_tuples(result_df, *docs_df.columns) == collect_tuples(docs_df)
    assert drop_recurring_lines(result_df).columns == result_df.columns
    assert drop_recurring_lines(documents(spark, [])).isEmpty()
