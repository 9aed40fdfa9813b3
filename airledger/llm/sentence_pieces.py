"""SentencePiece encoding with batched Viterbi search, and decoding.

Texts are split into words at boundaries that no piece can span. Words of equal length are then processed
as a batch, one character at a time: hashes of the substrings ending at that position are looked up in the
sorted piece keys, and an argmax over the matching pieces gives each word's backpointer.

In a unigram model the best path has the highest total score. BPE scores only define the merge order, so
maximising their sum does not reproduce the model's output. However, a path is the BPE result if and only
if every pair of adjacent pieces stays separate when BPE runs on that pair alone, so for BPE models all
other transitions are disallowed. In both cases the ids match those of the sentencepiece library.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.llm.batches import (
    to_binary_array,
    to_byte_buffer,
    to_list_array,
    map_texts,
    lengths_to_offsets,
    spans,
    to_python_strings,
    text_or_empty,
)
from airledger.llm.piece_model import HASH_BASE, NO_MERGE_RANK
from airledger.llm.words import WordCache, get_worker_cache

_WORD_CACHE_SIZE = 200_000
_MAX_CELLS_PER_BATCH = 2**15
_PAIR_CACHE_SIZE = 2**20 - 3


def _lookup_piece_ids(model: dict, hashes: np.ndarray) -> np.ndarray:
    """Return the piece id for each hash, or -1. An index on the leading bits gives the starting position in the keys."""
    keys = model["keys"]
    query_keys = hashes.ravel() * HASH_BASE
    positions = model["directory"][query_keys >> np.uint64(46)].astype(np.intp)
    pending = np.flatnonzero(keys[positions] < query_keys)
    while len(pending):
        positions[pending] += 1
        pending = pending[keys[positions[pending]] < query_keys[pending]]
    return np.where(
        keys[positions] == query_keys, model["key_ids"][positions], -1
    ).reshape(hashes.shape)


def _replay_merges(model: dict, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return whether running BPE on each concatenated pair produces both pieces, with no merge across their boundary."""
    steps = model["steps"]
    next_rank = model["step_rank"]
    is_valid_pair = (steps[left + 1] > steps[left]) & (steps[right + 1] > steps[right])
    rows = np.flatnonzero(is_valid_pair)
    left = steps[left[rows]]
    right = steps[right[rows]]
    while len(rows):
        last = model["step_last"][left]
        first = model["step_first"][right]
        merged_ids = _lookup_piece_ids(
            model,
            model["hashes"][last] * model["powers"][model["lengths"][first]]
            + model["hashes"][first],
        )
        boundary_rank = np.where(
            merged_ids >= 0, model["ranks"][merged_ids], NO_MERGE_RANK
        )
        left_rank = next_rank[left]
        right_rank = next_rank[right]
        # Rank ties are broken in favour of the leftmost merge.
        crosses_boundary = (boundary_rank < left_rank) & (boundary_rank <= right_rank)
        is_valid_pair[rows[crosses_boundary]] = False
        active = np.flatnonzero(
            ~crosses_boundary & (np.minimum(left_rank, right_rank) < NO_MERGE_RANK)
        )
        advance_left = left_rank <= right_rank
        rows = rows[active]
        left = (left + advance_left)[active]
        right = (right + ~advance_left)[active]
    return is_valid_pair


def _replay_merges_cached(
    model: dict, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Memoize ``_replay_merges`` in a fixed-size, direct-mapped cache."""
    if "answers" not in model:
        model["answers"] = np.full(_PAIR_CACHE_SIZE, -1)
    pair_keys = left * len(model["lengths"]) + right
    slots = pair_keys % _PAIR_CACHE_SIZE
    entries = model["answers"][slots]
    if len(misses := np.flatnonzero(entries >> 1 != pair_keys)):
        model["answers"][slots[misses]] = entries[misses] = pair_keys[
            misses
        ] << 1 | _replay_merges(model, left[misses], right[misses])
    return entries & 1 == 1


def _viterbi(model: dict, code_points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the id and length of the last piece on the best path for each prefix of each word.

    Each column of ``code_points`` is one word. Piece id -1 marks an out-of-vocabulary character.
    """
    word_length, n_words = code_points.shape
    max_piece_length = len(model["powers"]) - 1
    columns = np.arange(n_words)
    prefix_hashes = np.zeros((word_length + 1, n_words), np.uint64)
    best_scores = np.zeros((word_length + 1, n_words))
    piece_ids = np.full((word_length + 1, n_words), -1)
    piece_lengths = np.ones((word_length + 1, n_words), np.intp)
    for end in range(1, word_length + 1):
        prefix_hashes[end] = (
            prefix_hashes[end - 1] * HASH_BASE + code_points[end - 1] + np.uint64(1)
        )
        starts = slice(max(end - max_piece_length, 0), end)
        candidates = _lookup_piece_ids(
            model,
            prefix_hashes[end]
            - prefix_hashes[starts]
            * model["powers"][end - starts.start : 0 : -1, None],
        )
        if "ranks" in model:
            scores = np.where(candidates >= 0, 0.0, -np.inf)
            matches = np.flatnonzero(candidates >= 0)
            previous_ids = piece_ids[starts].ravel()[matches]
            current_ids = candidates.ravel()[matches]
            allowed = model["steps"][current_ids + 1] > model["steps"][current_ids]
            with_previous = np.flatnonzero(previous_ids >= 0)
            allowed[with_previous] = _replay_merges_cached(
                model, previous_ids[with_previous], current_ids[with_previous]
            )
            scores.ravel()[matches[~allowed]] = -np.inf
        else:
            scores = np.where(candidates >= 0, model["scores"][candidates], -np.inf)
        scores[-1, candidates[-1] < 0] = model["unknown_score"]
        path_scores = best_scores[starts] + scores
        best_idx = path_scores.argmax(axis=0)
        best_scores[end], piece_ids[end], piece_lengths[end] = (
            path_scores[best_idx, columns],
            candidates[best_idx, columns],
            len(candidates) - best_idx,
        )
    return piece_ids, piece_lengths


def _encode_words(model: dict, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token ids of all words and the token count of each word."""
    strings = to_python_strings(words)
    joined = "".join(strings)
    lengths = np.fromiter(map(len, strings), np.intp, len(strings))
    code_points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    offsets = lengths_to_offsets(lengths)
    # Store each piece id at the position of its last character; all other positions hold -2.
    ids_by_end = np.full(len(code_points), -2)
    for length in np.unique(lengths).tolist():
        word_starts = offsets[:-1][lengths == length]
        batch_size = max(_MAX_CELLS_PER_BATCH // length, 1)
        for starts in np.split(
            word_starts, range(batch_size, len(word_starts), batch_size)
        ):
            piece_ids, piece_lengths = _viterbi(
                model, code_points[starts + np.arange(length)[:, None]]
            )
            word_idx = np.arange(len(starts))
            end = np.full(len(starts), length)
            while len(word_idx):
                ids_by_end[starts[word_idx] + end - 1] = piece_ids[end, word_idx]
                end = end - piece_lengths[end, word_idx]
                word_idx, end = word_idx[end > 0], end[end > 0]
    utf8_lengths = 1 + np.searchsorted([0x80, 0x800, 0x10000], code_points, "right")
    fallback_bytes = np.frombuffer(joined.encode(), np.uint8)[
        np.repeat(ids_by_end == -1, utf8_lengths)
    ]
    counts = np.where(ids_by_end == -1, utf8_lengths, ids_by_end >= 0)
    ids = np.repeat(ids_by_end, counts)
    ids[ids == -1] = fallback_bytes.astype(np.int64) + model["first_byte"]
    return ids, np.add.reduceat(counts, offsets[:-1])


def encode_texts(model: dict, texts: pa.Array, cache: WordCache) -> pa.ListArray:
    """Return the token ids of each text. ``texts`` must not contain nulls."""
    data, offsets = to_byte_buffer(
        pc.replace_substring(texts.cast(pa.large_binary()), "▁".encode(), b" ")
    )
    if model["prefix"]:
        non_empty = np.diff(offsets) > 0
        data = np.insert(data, offsets[:-1][non_empty], ord(" "))
        offsets = offsets + lengths_to_offsets(non_empty)
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = ~model["bridged"].take(
        data[:-1].astype(np.uint16) << 8 | data[1:]
    )
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    ids, word_offsets = cache.encode(
        to_binary_array(data, boundaries),
        lambda uncached_words: _encode_words(model, uncached_words),
    )
    return to_list_array(ids, word_offsets[np.searchsorted(boundaries, offsets)])


def decode_ids(model: dict, id_lists: pa.ListArray) -> pa.Array:
    """Decode each list of token ids to bytes. Special, null and unknown ids are skipped."""
    surface_offsets = model["surface_offsets"]
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    ids = np.where((ids >= 0) & (ids < len(surface_offsets) - 1), ids, -1)
    byte_lengths = np.append(np.diff(surface_offsets), 0)[ids]
    byte_offsets = lengths_to_offsets(byte_lengths)
    row_offsets = lengths_to_offsets(
        pc.list_value_length(id_lists).fill_null(0).to_numpy()
    )
    data = model["surfaces"][spans(surface_offsets[ids], byte_lengths)]
    offsets = byte_offsets[row_offsets]
    if model["prefix"]:
        has_prefix = (np.diff(offsets) > 0) & (
            np.append(data, np.uint8(0))[offsets[:-1]] == ord(" ")
        )
        data = np.delete(data, offsets[:-1][has_prefix])
        offsets = offsets - lengths_to_offsets(has_prefix)
    return to_binary_array(data, offsets)


def encode(
    documents: DataFrame, model: dict, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Tokenize ``text`` and return the ``keep`` columns plus ``ids``, ``n_tokens`` and ``round_trips``.

    ``model`` comes from ``piece_model.load_model``. Null or empty text produces no ids, and duplicate
    rows are preserved. ``round_trips`` is true if the ids decode to the original text. It is false only
    for invalid UTF-8 and for U+2581, which the models treat as a space. In a unigram model, ties go to
    the segmentation whose later pieces are longer. Empty input produces empty output, and an added
    column replaces any ``keep`` column of the same name.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)

    def encode_batch(texts: pa.Array) -> list:
        ids = encode_texts(
            broadcast_model.value,
            texts,
            get_worker_cache(broadcast_model.value, _WORD_CACHE_SIZE),
        )
        return [
            ids,
            pc.list_value_length(ids),
            pc.equal(
                decode_ids(broadcast_model.value, ids), texts.cast(pa.large_binary())
            ),
        ]

    added_schema = "ids array<int>, n_tokens long, round_trips boolean"
    return map_texts(documents, keep, [text_or_empty()], added_schema, encode_batch)


def decode(
    encoded_df: DataFrame, model: dict, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Decode ``ids`` and return the ``keep`` columns plus ``text``.

    A null list decodes to an empty string, out-of-vocabulary ids are skipped, and invalid UTF-8 becomes U+FFFD.
    """
    broadcast_model = encoded_df.sparkSession.sparkContext.broadcast(model)

    def decode_batch(ids: pa.ListArray) -> list:
        return [to_python_strings(decode_ids(broadcast_model.value, ids))]

    return map_texts(
        encoded_df,
        keep,
        [F.col("ids").cast("array<long>")],
        "text string",
        decode_batch,
    )
