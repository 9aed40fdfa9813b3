"""Detect benchmark contamination in documents using q-gram filtering and banded alignment.

A window of w characters that matches with e edits still shares at least w + 1 - q(e + 1) q-grams
with the match, all on e + 1 adjacent diagonals (Jokinen and Ukkonen, 1991; Rasmussen, Stoye and
Myers, 2006). We therefore count q-gram hits in overlapping diagonal bands and run a banded
alignment only on windows that reach this threshold. The filter has no false negatives.
"""

import logging
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.llm.batches import (
    to_list_array,
    map_texts,
    lengths_to_offsets,
    runs,
    spans,
    to_python_strings,
    text_or_empty,
)
from airledger.llm.words import SPACE, to_normalized_code_points
from airledger.operators.joins import fits_broadcast, lookup, salted_join
from airledger.runtime import materialize, scratch

logger = logging.getLogger(__name__)

_LEAKS = "leaks array<struct<item_id: long, start: int, end: int, edits: int>>"
_MULTIPLIER = np.uint32(2654435761)
_HITS_AT_ONCE = 2**19
_WINDOWS_AT_ONCE = 2**13
_BETWEEN_TEXTS, _BETWEEN_ITEMS = 0, 1
# Maximum hash prefix bits per bitmap. Caps its size at 2 MiB for one index and 32 MiB for a whole benchmark.
_INDEX_BITS, _BENCHMARK_BITS = 24, 28


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds for approximate matching of benchmark items.

    A leak is ``window`` consecutive characters of an item that appear in a document with at most
    ``max_edits`` edits. Shorter items must match in full, with the edit limit scaled down in proportion
    and capped so that at least one q-gram stays intact. Items shorter than ``q`` never match, because
    a match would be indistinguishable from chance; see ``find_short_items``.
    """

    window: int = 64
    max_edits: int = 4
    q: int = 11

    def __post_init__(self):
        if (
            self.q < 1
            or self.max_edits < 0
            or self.window < self.q * (self.max_edits + 1)
        ):
            raise ValueError("the edits must leave a window at least one q-gram")

    @property
    def band_step(self) -> int:
        """Stride between bands, in diagonals. Each band also overlaps the next by ``max_edits`` diagonals."""
        return max(8, self.max_edits)

    def edits_for(self, width: np.ndarray | int) -> np.ndarray:
        """Return the maximum number of edits allowed for each window width."""
        return np.minimum(width * self.max_edits // self.window, width // self.q - 1)


def _hash_qgrams(points: np.ndarray, q: int) -> np.ndarray:
    n_grams = max(len(points) - q + 1, 0)
    hashes = np.zeros(n_grams, np.uint32)
    for shift in range(q):
        hashes += points[shift : shift + n_grams]
        hashes *= _MULTIPLIER
    return hashes


def _normalise(texts: list[str], gap: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Case-fold the texts, collapse repeated spaces and concatenate them with ``gap`` separators.

    Returns the code points, the original position of each, and the original start offset of each text.
    """
    points, text_offsets = to_normalized_code_points(texts, gap)
    points[spans(text_offsets - gap, np.full(len(text_offsets), gap))] = _BETWEEN_TEXTS
    source_positions = np.flatnonzero(
        np.concatenate([[True], (points[1:] != SPACE) | (points[:-1] > SPACE)])
    )
    return points[source_positions], source_positions, text_offsets


def build_index(items: list[tuple[int | None, str]], config: MatchConfig) -> dict:
    """Build an index of item ids, code points and boundaries, with the q-grams sorted by hash."""
    points, source_positions, text_offsets = _normalise([text for _, text in items], 1)
    bounds = np.searchsorted(source_positions, text_offsets)
    starts, ends = bounds[:-1], bounds[1:] - 1
    ends = ends - (points[ends - 1] == SPACE)
    points[points == _BETWEEN_TEXTS] = _BETWEEN_ITEMS
    positions = spans(starts, np.maximum(ends - starts - config.q + 1, 0))
    hashes = _hash_qgrams(points, config.q)[positions]
    order = np.argsort(hashes, kind="stable")
    bits = _choose_bitmap_bits(len(positions), _INDEX_BITS)
    present = np.zeros(2**bits, bool)
    present[hashes >> np.uint32(32 - bits)] = True
    bitmap = np.packbits(present, bitorder="little")
    points = points.astype(np.min_scalar_type(points.max()))
    grams = {
        "hashes": hashes[order],
        "places": positions[order].astype(np.int32),
        "bitmap": bitmap,
    }
    return {
        "ids": [item_id for item_id, _ in items],
        "points": points,
        "first": starts,
        "end": ends,
        **grams,
    }


def _choose_bitmap_bits(n_grams: int, max_bits: int) -> int:
    """Return the hash prefix length for a false positive rate of at most 1/64, capped at ``max_bits``."""
    return min(n_grams.bit_length() + 6, max_bits)


def _probe_bitmap(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return the indices of the hashes whose prefix is set in the byte-packed ``bitmap``."""
    slots = hashes >> np.uint32(33 - (8 * len(bitmap)).bit_length())
    return np.flatnonzero(
        (bitmap.take(slots >> 3) >> (slots.astype(np.uint8) & 7) & 1).view(bool)
    )


def _iter_qgram_hits(
    index: dict, hashes: np.ndarray, config: MatchConfig
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the text and item positions of shared q-grams, in bounded batches that overlap by one window."""
    positions = _probe_bitmap(index["bitmap"], hashes)
    low, high = (
        np.searchsorted(index["hashes"], hashes[positions], side)
        for side in ("left", "right")
    )
    counts = high - low
    for start, end in runs(counts, _HITS_AT_ONCE):
        batch = slice(
            start,
            np.searchsorted(
                positions, positions[end - 1] + config.window + config.max_edits
            ),
        )
        yield np.repeat(positions[batch], counts[batch]), index["places"][
            spans(low[batch], counts[batch])
        ].astype(np.int64)


def _find_candidate_windows(
    index: dict,
    text_positions: np.ndarray,
    item_positions: np.ndarray,
    config: MatchConfig,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start of each window that reaches the hit threshold in a band, and that band's lowest diagonal."""
    stride = len(index["points"]) + config.window
    band, band_offset = np.divmod(text_positions - item_positions, config.band_step)
    keys = band * stride + item_positions
    keys = np.sort(
        np.concatenate([keys, keys[band_offset < config.max_edits] - stride])
    )
    keys = keys[np.diff(keys, prepend=keys[:1] - 1) > 0]
    position = keys % stride
    item_idx = np.searchsorted(index["first"], position, "right") - 1
    item_start = index["first"][item_idx]
    item_end = index["end"][item_idx]
    width = np.minimum(item_end - item_start, config.window)
    min_hits = width + 1 - config.q * (config.edits_for(width) + 1)
    # A candidate window must contain a hit and the min_hits - 1 hits that follow it.
    last_hit = np.append(keys, np.iinfo(np.int64).max // 2)[
        np.minimum(np.arange(len(keys)) + min_hits - 1, len(keys))
    ]
    low = np.maximum(last_hit + config.q - width, keys - position + item_start)
    high = np.minimum(keys, keys - position + item_end - width)
    low, high = low[low <= high], high[low <= high]
    low[1:] = np.maximum(low[1:], high[:-1] + 1)
    band, start = np.divmod(spans(low, np.maximum(high - low + 1, 0)), stride)
    return start, band * config.band_step


def _align_banded(
    windows: np.ndarray, texts: np.ndarray, max_edits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's minimum edit distance to a substring of its text, and the diagonal where it ends.

    Each column is one window/text pair. The band spans ``len(texts) - len(windows) + 1`` diagonals.
    """
    n_diagonals = len(texts) - len(windows) + 1
    edits = np.zeros((n_diagonals, windows.shape[1]), np.int16)
    for row, characters in enumerate(windows):
        deletion_cost = edits[1:] + 1
        edits += texts[row : row + n_diagonals] != characters
        np.minimum(edits[:-1], deletion_cost, out=edits[:-1])
        for power in range(max_edits.bit_length()):
            np.minimum(
                edits[2**power :],
                edits[: -(2**power)] + 2**power,
                out=edits[2**power :],
            )
    return edits.min(axis=0), edits.argmin(axis=0)


def _verify_matches(
    index: dict, points: np.ndarray, hashes: np.ndarray, config: MatchConfig
) -> Iterator[np.ndarray]:
    """Align the candidate windows and yield batches of (item index, start, end, edits) rows for those that match."""
    n_diagonals = config.band_step + config.max_edits
    for hits in _iter_qgram_hits(index, hashes, config):
        starts, min_diagonals = _find_candidate_windows(index, *hits, config)
        item_idx = np.searchsorted(index["first"], starts, "right") - 1
        widths = np.minimum(
            index["end"][item_idx] - index["first"][item_idx], config.window
        )
        for width in np.unique(widths).tolist():
            window_idx = np.flatnonzero(widths == width)
            rows = np.arange(width + n_diagonals - 1)[:, None]
            for batch in np.split(
                window_idx, range(_WINDOWS_AT_ONCE, len(window_idx), _WINDOWS_AT_ONCE)
            ):
                band_start = starts[batch] + min_diagonals[batch]
                windows = index["points"][starts[batch] + rows[:width]]
                texts = points.take(band_start + rows, mode="clip")
                edits, diagonal = _align_banded(windows, texts, config.max_edits)
                alignments = np.column_stack(
                    [
                        item_idx[batch],
                        band_start + diagonal,
                        band_start + diagonal + width,
                        edits,
                    ]
                )
                yield alignments[edits <= config.edits_for(width)]


def _merged(
    matches: Iterable[np.ndarray],
    source_positions: np.ndarray,
    text_offsets: np.ndarray,
    n_items: int,
) -> dict[tuple, tuple]:
    """Aggregate matching windows by (text, item), taking the minimum start, negated last position and edit count."""
    leaks = {}
    for batch in matches:
        item_idx, start, end, edits = batch.T
        middle, start, last = (
            source_positions.take(pos, mode="clip")
            for pos in ((start + end) // 2, start, end - 1)
        )
        text_idx = np.searchsorted(text_offsets, middle, "right") - 1
        order = np.lexsort((item_idx, text_idx))
        group_starts = np.flatnonzero(
            np.diff(text_idx[order] * n_items + item_idx[order], prepend=-1)
        )
        minima = [
            np.minimum.reduceat(values[order], group_starts).tolist()
            for values in (start, -last, edits)
        ]
        for key, *values in zip(
            zip(
                text_idx[order[group_starts]].tolist(),
                item_idx[order[group_starts]].tolist(),
            ),
            *minima,
            strict=True,
        ):
            leaks[key] = tuple(map(min, leaks.get(key, values), values))
    return leaks


def search(
    indexes: Iterable[dict], texts: list[str], config: MatchConfig
) -> list[list[tuple]]:
    """Return the items leaked by each text, with the span of their matching windows and the minimum edit count.

    The texts are normalised and hashed once, then reused for all ``indexes``.
    """
    points, source_positions, text_offsets = _normalise(texts, 2 * config.max_edits + 1)
    hashes = _hash_qgrams(points, config.q)
    leaks_by_text = [[] for _ in texts]
    for index in indexes:
        leaks = _merged(
            _verify_matches(index, points, hashes, config),
            source_positions,
            text_offsets,
            len(index["ids"]),
        )
        for (text_idx, item_idx), (start, neg_last, edits) in leaks.items():
            span = max(start - text_offsets[text_idx], 0), min(
                1 - neg_last - text_offsets[text_idx], len(texts[text_idx])
            )
            leaks_by_text[text_idx].append((index["ids"][item_idx], *span, edits))
    return leaks_by_text


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_chars: int
) -> Iterator[list[tuple]]:
    """Stream the items in blocks of about ``block_chars`` characters, holding one block in memory at a time.

    Always yields at least one block, even for an empty benchmark.
    """
    block, size = [], 0
    for item in benchmark.select(
        F.col("item_id").cast("long"), text_or_empty()
    ).toLocalIterator():
        if size >= block_chars:
            yield block
            block, size = [], 0
        block.append(tuple(item))
        size += len(item[1]) + 1
    yield block


def _find_leaks_by_broadcast(
    documents: DataFrame, benchmark: DataFrame, config: MatchConfig, block_chars: int
) -> DataFrame:
    """Return ``text_hash, leak`` by probing a broadcast index of each benchmark block in one pass over the documents."""
    sc = documents.sparkSession.sparkContext
    indexes = [
        sc.broadcast(build_index(block, config))
        for block in _iter_benchmark_blocks(benchmark, block_chars)
    ]

    def search_batch(texts: pa.Array) -> list:
        return [
            search([index.value for index in indexes], to_python_strings(texts), config)
        ]

    results_df = map_texts(
        documents,
        [F.xxhash64(text_or_empty()).alias("text_hash")],
        [text_or_empty()],
        _LEAKS,
        search_batch,
    )
    leaks_df = materialize(
        results_df.select("text_hash", F.explode("leaks").alias("leak"))
    )
    for index in indexes:
        index.unpersist()
    return leaks_df


def _explode_qgrams(
    df: DataFrame, key: str, q: int, trim: bool, bitmap: Broadcast | None = None
) -> DataFrame:
    """Explode each normalised ``text`` into ``key, grams, place, gram`` rows, where ``grams`` is its q-gram count.

    ``trim`` strips a trailing space, as ``build_index`` does for items. If a ``bitmap`` is given, tasks
    emit only the q-grams that are set in it.
    """

    def extract_qgrams(texts: pa.Array) -> list:
        points, source_positions, text_offsets = _normalise(to_python_strings(texts), 1)
        bounds = np.searchsorted(source_positions, text_offsets)
        starts, ends = bounds[:-1], bounds[1:] - 1
        counts = np.maximum(
            ends - trim * (points[ends - 1] == SPACE) - starts - q + 1, 0
        )
        hashes = _hash_qgrams(points, q)[spans(starts, counts)]
        gram_offsets = lengths_to_offsets(counts)
        selected = (
            _probe_bitmap(bitmap.value, hashes) if bitmap else np.arange(len(hashes))
        )
        offsets = np.searchsorted(selected, gram_offsets)
        positions = selected - np.repeat(gram_offsets[:-1], np.diff(offsets))
        return [
            counts,
            to_list_array(positions, offsets),
            to_list_array(hashes[selected].view(np.int32), offsets),
        ]

    qgram_schema = "grams long, place array<int>, gram array<int>"
    qgrams_df = materialize(
        map_texts(df, [key], [F.col("text")], qgram_schema, extract_qgrams)
    )
    return qgrams_df.select(key, "grams", F.inline(F.arrays_zip("place", "gram")))


def _build_bitmap(qgrams_df: DataFrame) -> np.ndarray:
    """Build a bitmap of all ``gram`` values. Executors aggregate the 64-bit words, so only those are collected."""
    bits = _choose_bitmap_bits(qgrams_df.count(), _BENCHMARK_BITS)
    slot = F.shiftrightunsigned("gram", 32 - bits)
    bit_mask = F.call_function("shiftleft", F.lit(1).cast("long"), slot % 64)
    word_idx, words = (
        qgrams_df.groupBy(F.shiftright(slot, 6))
        .agg(F.bit_or(bit_mask))
        .toArrow()
        .columns
    )
    bitmap = np.zeros(2**bits // 64, "<i8")
    bitmap[word_idx.to_numpy()] = words.to_numpy()
    return bitmap.view(np.uint8)


def _find_candidate_pairs(
    texts_df: DataFrame, items_df: DataFrame, config: MatchConfig
) -> DataFrame:
    """Return the ``text_hash, item_hash`` pairs that reach the q-gram hit threshold within one diagonal band."""
    width = F.least(F.col("grams") + config.q - 1, F.lit(config.window))
    edits = F.least(
        F.floor(width * config.max_edits / config.window), F.floor(width / config.q) - 1
    )
    min_hits = (width + 1 - config.q * (edits + 1)).alias("needed")
    item_grams_df = _explode_qgrams(items_df, "item_hash", config.q, trim=True)
    item_grams_df = item_grams_df.select(
        "item_hash", "gram", F.col("place").alias("in_item"), min_hits
    )
    bitmap = texts_df.sparkSession.sparkContext.broadcast(_build_bitmap(item_grams_df))
    text_grams_df = _explode_qgrams(
        texts_df, "text_hash", config.q, trim=False, bitmap=bitmap
    )
    bitmap.unpersist()
    hits_df = salted_join(text_grams_df.drop("grams"), item_grams_df, ["gram"], "inner")
    diagonal = F.col("place") - F.col("in_item")
    bands = F.sequence(
        F.floor((diagonal - config.max_edits) / config.band_step),
        F.floor(diagonal / config.band_step),
    )
    counts_df = (
        hits_df.withColumn("band", F.explode(bands))
        .groupBy("text_hash", "item_hash", "needed", "band")
        .count()
    )
    return (
        counts_df.filter(F.col("count") >= F.col("needed"))
        .select("text_hash", "item_hash")
        .distinct()
    )


def _find_leaks_by_join(
    documents: DataFrame, benchmark: DataFrame, config: MatchConfig
) -> DataFrame:
    """Return ``text_hash, leak`` by joining on q-grams and aligning the candidate pairs, without collecting items."""

    def align_pairs(concatenated: pa.Array, item_sizes: pa.Array) -> list:
        pairs = zip(concatenated.to_pylist(), item_sizes.to_pylist(), strict=True)
        pairs = (
            (data[:size].decode(errors="replace"), data[size:].decode(errors="replace"))
            for data, size in pairs
        )
        return [
            [
                search([build_index([(None, item)], config)], [text], config)[0]
                for item, text in pairs
            ]
        ]

    texts_df = documents.select(
        F.xxhash64(text_or_empty()).alias("text_hash"), text_or_empty().alias("text")
    )
    items_df = benchmark.select(
        F.xxhash64(text_or_empty()).alias("item_hash"),
        "item_id",
        text_or_empty().alias("text"),
    )
    items_df = items_df.withColumn("item_id", F.col("item_id").cast("long"))
    with scratch(documents.sparkSession) as keep:
        texts_df = materialize(texts_df.dropDuplicates(["text_hash"]))
        pairs_df = materialize(
            _find_candidate_pairs(
                texts_df, items_df.dropDuplicates(["item_hash"]), config
            )
        )
        pairs_df = lookup(
            pairs_df,
            items_df.toDF("item_hash", "item_id", "item").distinct(),
            ["item_hash"],
            "inner",
        )
        pairs_df = lookup(materialize(pairs_df), texts_df, ["text_hash"], "inner")
        # Concatenate item and text into one input so that both count towards the batch size limit.
        inputs = [F.concat("item", "text").cast("binary"), F.octet_length("item")]
        leaks_df = map_texts(
            pairs_df, ["text_hash", "item_id"], inputs, _LEAKS, align_pairs
        )
        leaks_df = leaks_df.select(
            "text_hash", "item_id", F.explode("leaks").alias("leak")
        )
        return keep(
            leaks_df.select(
                "text_hash",
                F.col("leak").withField("item_id", F.col("item_id")).alias("leak"),
            )
        )


def find_short_items(
    benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return the ``benchmark`` rows that are too short to contain a q-gram and never match. Lower ``q`` to cover them."""
    return benchmark.filter(
        F.length(F.trim(F.regexp_replace(text_or_empty(), r"[^\p{L}\p{N}\p{M}]+", " ")))
        < config.q
    )


def _find_leaks_per_text(
    documents: DataFrame, benchmark: DataFrame, config: MatchConfig, block_chars: int
) -> DataFrame:
    """Return ``text_hash, leaks`` for each distinct contaminated text."""
    if n_short := find_short_items(benchmark, config).count():
        logger.warning(
            "%d benchmark items have fewer than %d characters and cannot match",
            n_short,
            config.q,
        )
    if fits_broadcast(benchmark.select("item_id", text_or_empty().alias("text"))):
        leaks_df = _find_leaks_by_broadcast(documents, benchmark, config, block_chars)
    else:
        leaks_df = _find_leaks_by_join(documents, benchmark, config)
    return materialize(
        leaks_df.groupBy("text_hash").agg(
            F.array_sort(F.collect_set("leak")).alias("leaks")
        )
    )


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    block_chars: int = 2**21,
) -> DataFrame:
    """Check ``documents`` (``doc_id, text``) for passages from ``benchmark`` (``item_id, text``).

    Returns ``doc_id, contaminated, leaks`` for each document row. ``leaks`` holds one
    ``item_id, start, end, edits`` struct per matching item (see ``MatchConfig``). Spans are in code
    points and accurate to within the number of edits.

    Texts are lowercased and each run of whitespace and punctuation is collapsed to one space before
    comparison. Null and empty texts never match, ids may be null or duplicated, and other columns are
    ignored. Empty ``documents`` yield no rows, and an empty benchmark flags nothing. The number of
    items too short to match is logged (see ``find_short_items``).

    If the benchmark fits the session's broadcast threshold, it is indexed in blocks of ``block_chars``
    and all blocks are probed in one pass over the documents, without shuffling texts. This takes 10 to 13
    bytes of worker memory per benchmark character. A larger benchmark is joined on q-grams, with the same
    result. In that case only the document q-grams that pass the benchmark's bitmap filter are shuffled.
    """
    hashed_df = documents.select(
        "doc_id", F.xxhash64(text_or_empty()).alias("text_hash")
    )
    flagged_df = lookup(
        hashed_df,
        _find_leaks_per_text(documents, benchmark, config, block_chars),
        ["text_hash"],
    )
    leaks = F.coalesce("leaks", F.array()).alias("leaks")
    return flagged_df.select(
        "doc_id", F.col("leaks").isNotNull().alias("contaminated"), leaks
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    block_chars: int = 2**21,
) -> DataFrame:
    """Drop the documents that ``find_leaks`` would flag, preserving all columns."""
    contaminated_df = _find_leaks_per_text(
        documents, benchmark, config, block_chars
    ).select("text_hash")
    hashed_df = documents.select(
        F.struct("*").alias("row"), F.xxhash64(text_or_empty()).alias("text_hash")
    )
    return lookup(hashed_df, contaminated_df, ["text_hash"], "left_anti").select(
        "row.*"
    )
