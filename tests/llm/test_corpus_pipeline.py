"""Test that each pipeline stage removes exactly the documents it targets."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from airledger.runtime import materialize
from tests.llm.test_toxicity import text
from tests.llm.texts import LONG_TEXT, make_text, table
from tests.made_up import collect_tuples

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def write_tables(spark, data_dir, rows, labels, benchmark_items):
    documents = [
        (doc_id, doc_text, None, "web", None if doc_text is None else len(doc_text))
        for doc_id, doc_text in rows
    ]
    table(spark, documents, SCHEMA).write.parquet(f"{data_dir}/documents.parquet")
    table(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    table(spark, benchmark_items, "item_id long, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def test_each_stage_drops_expected_documents(spark, tmp_path):
    labelled_rows = [(seed, text(seed, seed % 5 == 0)) for seed in range(500)]
    footer_rows = [
        (600 + i, f"{make_text(600 + i)}\nSeen {i} times today") for i in range(4)
    ]
    original = make_text(700, 3000)
    duplicate_rows = [
        (700, original),
        (701, original),
        (702, original + " more"),
        (703, LONG_TEXT),
        (703, LONG_TEXT),
    ]
    # Line deduplication reduces this near-duplicate of an 80-line text to its single edited line.
    duplicate_rows += [(704, LONG_TEXT + " more")]
    other_rows = [
        (604, "Seen 9 times today"),
        (800, f"{make_text(800)} {make_text(900, 25)}"),
        (801, text(801, True)),
    ]
    rows = [
        *labelled_rows,
        *footer_rows,
        *duplicate_rows,
        *other_rows,
        (802, None),
        (803, ""),
    ]
    labels = [(seed, int(seed % 5 == 0)) for seed in range(500)] + [(802, None)]
    data_dir = write_tables(
        spark, tmp_path, rows, labels, [(1, make_text(900, 25)), (2, None)]
    )

    docs, dropped_ids_by_stage = spark.read.parquet(f"{data_dir}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        output_df = materialize(stage(spark, docs, data_dir))
        assert output_df.columns == corpus_pipeline.COLUMNS
        assert output_df.filter(
            ~F.length("text").eqNullSafe(F.col("n_chars"))
        ).isEmpty()
        dropped_ids_by_stage[name] = [
            doc_id
            for (doc_id,) in collect_tuples(
                docs.select("doc_id").exceptAll(output_df.select("doc_id"))
            )
        ]
        docs = output_df
    assert dropped_ids_by_stage == {
        "toxicity": [*range(0, 500, 5), 801],
        "line_dedup": [604],
        "simhash_dedup": [701, 702, 703, 704, 803],
        "decontamination": [800],
    }
    assert collect_tuples(docs.filter("text LIKE '%Seen%'"), "doc_id") == [(600,)]
    encoded_df = corpus_pipeline.STAGES[-1][1](spark, docs, data_dir)
    assert collect_tuples(encoded_df.filter("round_trips"), "doc_id") == collect_tuples(
        docs, "doc_id"
    )


@pytest.mark.parametrize("rows", [[], [(None, None)]])
def test_handles_empty_and_all_null_input(spark, tmp_path, rows):
    assert corpus_pipeline.run(
        spark, write_tables(spark, tmp_path, rows, [], [])
    ).count() == len(rows)
