"""Corpus preprocessing: remove toxic text, boilerplate, near-duplicates and benchmark contamination, then tokenize.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains ``documents``, ``labels`` and ``benchmark``.
All stages but the last return only ``doc_id, text, lang, source, n_chars``. Null and empty texts get no special
handling, so they form one duplicate group and are deduplicated to a single row. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.llm import (
    decontamination,
    line_templates,
    sentence_pieces,
    simhash,
    toxicity,
)
from airledger.llm.piece_model import load_model
from airledger.llm.queries import (
    PIECE_MODEL,
    read_table,
    resolve_tokenizer_path,
    train_toxicity_model,
)
from airledger.runtime import scratch

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled subset of ``docs`` and drop the documents it flags."""
    return toxicity.drop_toxic(
        docs.select(COLUMNS),
        train_toxicity_model(docs, read_table(spark, sf_dir, "labels")),
    )


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove recurring lines and update ``n_chars``. Drop documents that become blank as a result."""
    cleaned_df = line_templates.drop_recurring_lines(docs.select(COLUMNS))
    is_modified = F.col("n_dropped_lines") > 0
    n_chars = F.when(is_modified, F.length("text").cast("long")).otherwise(
        F.col("n_chars")
    )
    return (
        cleaned_df.withColumn("n_chars", n_chars)
        .filter(~is_modified | F.col("text").rlike(r"\S"))
        .select(COLUMNS)
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping the document with the smallest ID in each SimHash cluster.

    The previous stage strips the lines that an edited copy shares with its original. To still detect the
    remainder as a duplicate, documents are also matched on the fingerprint of their raw text in ``documents``.
    """
    raw_docs = read_table(spark, sf_dir, "documents")
    return simhash.drop_near_duplicates(
        docs.select(COLUMNS), shingle_words=4, max_distance=4, uncut=raw_docs
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a passage from the benchmark."""
    return decontamination.drop_contaminated(
        docs.select(COLUMNS), read_table(spark, sf_dir, "benchmark")
    )


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's SentencePiece token IDs and whether they decode back to its text."""
    return sentence_pieces.encode(
        docs,
        load_model(resolve_tokenizer_path(PIECE_MODEL)),
        keep=["doc_id", "lang", "source"],
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_boilerplate),
    ("simhash_dedup", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each result to shared storage for the next stage to read.

    A stage's intermediate data is deleted when the stage finishes.
    """
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        with scratch(spark) as checkpoint:
            docs = checkpoint(stage(spark, docs, sf_dir))
    return docs
