"""Queries that run each operator with its production settings on a full table in ``data_dir``."""

import logging
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.llm import (
    decontamination,
    knn_join,
    line_templates,
    main_text,
    prefix_trie,
    quotations,
    sentence_pieces,
    simhash,
    surrogates,
    token_counts,
    token_shards,
    toxicity,
    whitening,
)
from airledger.llm.page_layouts import generate_labelled_layouts
from airledger.llm.piece_model import load_model
from airledger.operators.joins import lookup
from airledger.runtime import new_scratch_path

logger = logging.getLogger(__name__)

SURROGATE_KEY = "spark.airledger.surrogateKey"
_DEFAULT_SURROGATE_KEY = b"not a secret"
WORD_TOKENIZER, END_ID = "word_bpe_49k.json", 2
PIECE_MODEL = "piece_bpe_32k.model"
CONTEXT_TOKENS = 2048

NEAREST_EMBEDDINGS_SQL = """
WITH whole AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(1024 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE embedding IS NOT NULL AND len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM whole q JOIN whole c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 100 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scores
QUALIFY rank <= 10
"""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``documents``, ``labels``, ``benchmark``, ``pages``, ``embeddings`` or ``conversations`` from Parquet."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def _is_held_out() -> Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def train_toxicity_model(
    documents: DataFrame, labels: DataFrame
) -> toxicity.ToxicityModel:
    """Train on the labelled documents, excluding the 25% holdout set. Conflicting labels resolve to toxic."""
    train_labels = (
        labels.filter(~_is_held_out())
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    return toxicity.fit(
        lookup(documents.select("doc_id", "text"), train_labels, ["doc_id"], "inner")
    )


def token_digests(
    spark: SparkSession,
    data_dir: str,
    output_path: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents to compressed token shards, then read back each document's offset, length and checksum."""
    output_path = output_path or new_scratch_path(spark, "tokens")
    documents = read_table(spark, data_dir, "documents")
    token_shards.write_shards(
        documents,
        output_path,
        resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir),
        END_ID,
    )
    stored = token_shards.read_documents(spark, output_path, as_bytes=True)
    return stored.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, using a model trained on the built-in labelled layouts."""
    return main_text.extract(
        read_table(spark, data_dir, "pages"),
        main_text.train(generate_labelled_layouts()),
    )


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the personal data in all documents with surrogates.

    The key is read from the session config ``spark.airledger.surrogateKey``. If it is unset, a warning is
    logged and a publicly known default is used: results are reproducible, but open to dictionary attacks.
    """
    if not (key := spark.conf.get(SURROGATE_KEY, "").encode()):
        logger.warning(
            "%s is not set, so surrogates are drawn with a public key", SURROGATE_KEY
        )
        key = _DEFAULT_SURROGATE_KEY
    return surrogates.pseudonymise(read_table(spark, data_dir, "documents"), key)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, find the benchmark items that it shares a passage with."""
    documents, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_leaks(documents, benchmark)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, its predicted label, and whether it was held out from training."""
    documents = read_table(spark, data_dir, "documents")
    scores = toxicity.score(
        documents,
        train_toxicity_model(documents, read_table(spark, data_dir, "labels")),
    )
    predicted = (F.col("score") >= toxicity.THRESHOLD).cast("int")
    return scores.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def piece_ids(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece ids, and report whether they round-trip to the original text."""
    model = load_model(resolve_tokenizer_path(PIECE_MODEL, tokenizer_dir))
    return sentence_pieces.encode(read_table(spark, data_dir, "documents"), model)


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the lines whose template recurs across the corpus."""
    return line_templates.drop_recurring_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 10 nearest neighbours of every 100th vector by inner product, after quantising to steps of 1/1024."""
    vectors = knn_join.quantise(
        read_table(spark, data_dir, "embeddings"), "vec_id", "embedding", 1024
    )
    return knn_join.top_k(vectors.filter(F.col("id") % 100 == 0), vectors, 10)


def chat_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each conversation as ChatML in reply order, with quoted text removed."""
    return quotations.build_transcripts(
        quotations.link_replies(read_table(spark, data_dir, "conversations"))
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash of 4-word shingles and its cluster, linking pairs within Hamming distance 4."""
    return simhash.find_near_duplicates(
        read_table(spark, data_dir, "documents"), shingle_words=4, max_distance=4
    )


def conversation_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct conversation prefix and the savings from storing shared turns once."""
    return prefix_trie.build(read_table(spark, data_dir, "conversations")).nodes


def document_token_counts(
    spark: SparkSession,
    data_dir: str,
    cache_path: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context window.

    Pass ``cache_path`` to reuse counts across runs.
    """
    documents = read_table(spark, data_dir, "documents")
    cache_path = cache_path or new_scratch_path(spark, "token-counts")
    counts = token_counts.count_tokens(
        documents, resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir), cache_path
    )
    over_limit = (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit")
    return counts.select("doc_id", "n_bytes", "n_tokens", over_limit, "cached")


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each embedding onto the top 32 principal components, scaled to unit variance."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return whitening.whiten(embeddings, whitening.fit(embeddings))
