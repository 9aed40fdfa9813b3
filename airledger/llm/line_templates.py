"""Remove lines that recur across documents, using templates mined from a fixed-depth parse tree.

The tree follows Drain (He et al., 2017): a line's token count and leading tokens determine its leaf.
Drain then merges lines sequentially. This implementation derives templates from token frequencies
instead, so the result is order-independent: a line's variable fields are those whose value occurs at
that position in the fewest distinct lines of the leaf.

Only built-in DataFrame functions are used. Lines are shuffled once, by leaf, and tokens are counted
within each partition, so shuffle volume scales with corpus size rather than with lines per leaf.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airledger.operators.joins import lookup
from airledger.runtime import materialize, scratch

_TEXT_KEY = ["text_hash", "text_bytes"]
_TOKEN_WITH_DIGIT = r"(?<!\S)[^\s0-9]*+[0-9]\S*+"
_DIGIT_OR_CONTROL_WHITESPACE = r"[0-9\t-\r]"
_WILDCARD = "<*>"


@dataclass(frozen=True)
class TemplateConfig:
    """Settings for line parsing and recurring template detection.

    The first ``depth`` tokens and the token count determine a line's leaf. Its template keeps the
    ``similarity`` fraction of its tokens that are most frequent in the leaf, including ties. A template
    is recurring if it appears in at least ``min_texts`` distinct texts. Lines longer than ``long_tokens``
    tokens are unlikely to match by chance, so ``min_texts_long`` texts are sufficient for them.
    """

    depth: int = 2
    similarity: float = 0.8
    min_texts: int = 3
    long_tokens: int = 50
    min_texts_long: int = 2


def _with_text_key(documents: DataFrame, *columns: Column | str) -> DataFrame:
    text = F.col("text").cast("string")
    key = F.struct(
        F.xxhash64(text).alias("text_hash"), F.octet_length(text).alias("text_bytes")
    )
    # Use a generator to hash each text once. Spark would defer a plain column and recompute the hash for every line.
    return documents.select(*columns, text.alias("text"), F.inline(F.array(key)))


def _normalise_line(line: Column) -> Column:
    """Collapse whitespace to single spaces and replace tokens that contain a digit with a wildcard."""
    # Treat mostly numeric lines as data and leave them unmasked; otherwise unrelated table rows would all match.
    is_prose = 2 * F.regexp_count(line, F.lit(_TOKEN_WITH_DIGIT)) <= F.regexp_count(
        line, F.lit(r"\S++")
    )
    masked = F.when(
        is_prose, F.regexp_replace(line, _TOKEN_WITH_DIGIT, _WILDCARD)
    ).otherwise(line)
    needs_normalising = line.rlike(_DIGIT_OR_CONTROL_WHITESPACE) | line.contains("  ")
    return F.trim(
        F.when(needs_normalising, F.regexp_replace(masked, r"\s+", " ")).otherwise(line)
    )


def _parse_lines(documents: DataFrame, config: TemplateConfig) -> DataFrame:
    """Return one row per non-blank ``line`` with its ``n_tokens`` and ``leaf``, without tokenising it yet."""
    texts = _with_text_key(documents, F.col("doc_id").cast("long"))
    line = F.col("line")
    lines = texts.select(
        "doc_id",
        *_TEXT_KEY,
        F.posexplode(F.split("text", "\n")).alias("line_no", "line"),
    )
    lines = lines.withColumn("line", F.explode(F.array(_normalise_line(line)))).filter(
        line != ""
    )
    n_tokens = F.octet_length(line) - F.octet_length(F.replace(line, F.lit(" "))) + 1
    with_token_counts = lines.withColumn("n_tokens", F.explode(F.array(n_tokens)))
    return with_token_counts.withColumn(
        "leaf", F.xxhash64("n_tokens", F.substring_index(line, " ", config.depth))
    )


def _explode_fields(lines: DataFrame) -> DataFrame:
    """Explode lines into one row per token, with ``field`` as the hash of its leaf, position and value."""
    with_line_ids = lines.withColumn("line_id", F.explode(F.array(F.xxhash64("line"))))
    tokens = with_line_ids.select(
        "leaf", "line_id", "n_tokens", F.posexplode(F.split("line", " "))
    )
    return tokens.select(
        "leaf", "line_id", "n_tokens", F.xxhash64("leaf", "pos", "col").alias("field")
    )


def _find_shared_fields_local(lines: DataFrame) -> DataFrame:
    """Return fields shared by multiple distinct ``lines``. Only the initial repartition by leaf shuffles."""
    distinct_lines = (
        lines.repartition("leaf")
        .distinct()
        .withColumn("lines", F.count("*").over(Window.partitionBy("leaf")))
    )
    fields = _explode_fields(distinct_lines.filter(F.col("lines") > 1))
    return fields.withColumn(
        "lines", F.count("*").over(Window.partitionBy("field", "leaf"))
    ).filter(F.col("lines") > 1)


def _find_shared_fields_distributed(lines: DataFrame) -> DataFrame:
    """Variant of ``_find_shared_fields_local`` for skewed leaves that are too large for a single task."""
    fields = materialize(_explode_fields(lines.distinct()))
    shared_field_counts = (
        fields.groupBy("field")
        .agg(F.count("*").alias("lines"))
        .filter(F.col("lines") > 1)
    )
    return lookup(fields, materialize(shared_field_counts), ["field"], "inner")


def _build_templates(shared_fields: DataFrame, config: TemplateConfig) -> DataFrame:
    """Return ``line_id, template``, omitting lines with too few ``shared_fields`` since their template is unique."""
    fields_by_frequency = F.sort_array(
        F.collect_list(F.struct("lines", "field")), asc=False
    )
    lines = shared_fields.groupBy("leaf", "line_id", "n_tokens").agg(
        fields_by_frequency.alias("fields")
    )
    n_constant = F.greatest(
        F.ceil(config.similarity * F.col("n_tokens") - 1e-9), F.lit(1)
    ).cast("int")
    eligible_lines = lines.withColumn(
        "bar", F.try_element_at("fields", n_constant)["lines"]
    ).dropna(subset="bar")
    constant_fields = F.filter("fields", lambda field: field["lines"] >= F.col("bar"))
    return eligible_lines.select(
        "line_id", F.xxhash64(constant_fields["field"]).alias("template")
    )


def _mine_templates(
    lines: DataFrame, token_counts: DataFrame, config: TemplateConfig
) -> DataFrame:
    """Build templates for all leaves, distributing the few that exceed the average shuffle partition size."""
    n_partitions = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    skew_threshold = (
        token_counts.agg(F.sum("n_tokens")).first()[0] or 0
    ) / n_partitions
    skewed_leaf_sizes = (
        token_counts.groupBy("leaf")
        .agg(F.sum("n_tokens").alias("size"))
        .filter(F.col("size") > skew_threshold)
    )
    is_skewed = F.col("leaf").isin(
        skewed_leaves := [leaf for leaf, _ in skewed_leaf_sizes.collect()]
    )
    templates = _build_templates(
        _find_shared_fields_local(lines.filter(~is_skewed)), config
    )
    if skewed_leaves:
        templates = templates.union(
            _build_templates(
                _find_shared_fields_distributed(lines.filter(is_skewed)), config
            )
        )
    return materialize(templates)


def _find_lines_to_drop(
    documents: DataFrame, config: TemplateConfig, keep_first: bool
) -> DataFrame:
    """For each distinct text, collect the line numbers that match a recurring template into ``dropped``."""
    lines = _parse_lines(documents, config)
    line_metadata = materialize(
        lines.withColumn("line_id", F.xxhash64("line")).drop("line")
    )
    occurrences = lookup(
        line_metadata,
        _mine_templates(
            lines.select("leaf", "n_tokens", "line"), line_metadata, config
        ),
        ["line_id"],
    )
    is_long = F.col("n_tokens") > config.long_tokens
    min_texts = (
        F.when(is_long, min(config.min_texts_long, config.min_texts))
        .otherwise(config.min_texts)
        .alias("needed")
    )
    occurrences = occurrences.select(
        "doc_id",
        *_TEXT_KEY,
        "line_no",
        F.coalesce("template", "line_id").alias("template"),
        min_texts,
    )

    texts = occurrences.groupBy("template", "needed", "text_hash").agg(
        F.min("doc_id").alias("doc_id")
    )
    first_text_hash = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash"))[
        "text_hash"
    ]
    templates = texts.groupBy("template", "needed").agg(
        F.count("*").alias("texts"), first_text_hash.alias("first_text")
    )
    recurring = materialize(
        templates.filter(F.col("texts") >= F.col("needed")).select(
            "template", "first_text"
        )
    )
    lines_to_drop = lookup(occurrences, recurring, ["template"], "inner")
    if keep_first:
        lines_to_drop = lines_to_drop.filter(F.col("text_hash") != F.col("first_text"))
    return lines_to_drop.groupBy(*_TEXT_KEY).agg(
        F.collect_set("line_no").alias("dropped")
    )


def drop_recurring_lines(
    documents: DataFrame,
    config: TemplateConfig = TemplateConfig(),
    keep_first: bool = True,
) -> DataFrame:
    """Remove recurring lines from ``text`` and add ``n_dropped_lines``, keeping all rows and columns.

    ``documents`` must have ``doc_id`` and ``text`` columns. Tokens that contain a digit are always treated
    as variable, unless they make up most of their line. With ``keep_first``, the text with the smallest id
    retains its lines for each template, so no passage is removed from the corpus entirely; null ids sort
    last, and ties are broken by the smallest text hash. Exact duplicates count as one text and get the
    same result. Blank lines are preserved, null text stays null, a text with every line removed becomes
    empty, and empty input produces empty output. Texts and lines may be of any length. An existing
    ``n_dropped_lines`` column is replaced.
    """
    with scratch(documents.sparkSession) as retain:
        lines_to_drop = retain(_find_lines_to_drop(documents, config, keep_first))
    passthrough = F.struct(*[F.col(f"`{c}`") for c in documents.columns if c != "text"])
    joined = lookup(
        _with_text_key(documents, passthrough.alias("row")), lines_to_drop, _TEXT_KEY
    )
    joined = joined.withColumn(
        "lines", F.when(F.col("dropped").isNotNull(), F.split("text", "\n"))
    )
    lines = F.col("lines")
    remaining_lines = F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "dropped"),
        lambda i: lines[i],
    )
    text = F.when(lines.isNotNull(), F.array_join(remaining_lines, "\n")).otherwise(
        F.col("text")
    )
    column_names = [c for c in documents.columns if c.lower() != "n_dropped_lines"]
    columns = [
        text.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in column_names
    ]
    return joined.select(
        *columns, F.coalesce(F.array_size("dropped"), F.lit(0)).alias("n_dropped_lines")
    )
