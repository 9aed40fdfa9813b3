"""Vectorised word utilities: character normalisation and a cache of token ids per word."""

import unicodedata
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from airledger.llm.batches import to_list_array, lengths_to_offsets

SPACE = ord(" ")


def _normalize_char(character: str) -> int:
    is_word_char = character.isalnum() or unicodedata.category(character).startswith(
        "M"
    )
    return ord(character.lower()[0]) if is_word_char else SPACE


def to_normalized_code_points(
    texts: Sequence[str], gap: int = 1
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated, normalised code points of all texts and each text's start offset.

    ``gap`` spaces are inserted before, between and after the texts. Letters are lowercased, and anything
    other than a letter, digit or combining mark becomes a space. Each character maps to exactly one code
    point, so positions within a text are preserved.
    """
    code_points = np.frombuffer(
        (" " * gap).join(["", *texts, ""]).encode("utf-32-le"), np.uint32
    ).astype(np.intp)
    distinct_points = np.flatnonzero(np.bincount(code_points))
    translation_table = np.zeros(distinct_points[-1] + 1, np.uint32)
    translation_table[distinct_points] = [
        _normalize_char(chr(point)) for point in distinct_points.tolist()
    ]
    return (
        translation_table[code_points],
        lengths_to_offsets([len(text) + gap for text in texts]) + gap,
    )


class WordCache:
    """Cache of token ids per word, to avoid tokenizing the same word repeatedly.

    When it exceeds ``max_words``, the newer half is evicted, since the words seen first tend to be the most frequent.
    """

    def __init__(self, max_words: int = 2**16):
        self._max_words = max_words
        self._words = pa.array([], pa.large_binary())
        self._ids = np.zeros(0, np.int32)
        self._offsets = np.zeros(1, np.int64)

    def encode(
        self,
        words: pa.Array,
        encode_uncached: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]],
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of ``words`` and each word's offset into them.

        ``encode_uncached`` is called on cache misses and returns their token ids and a token count per word.
        """
        # A batch has far fewer distinct words than the cache, so build the hash table from the batch.
        encoded = words.dictionary_encode()
        batch_indices = (
            pc.index_in(self._words, encoded.dictionary).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(encoded.dictionary), -1)
        cache_indices[batch_indices[batch_indices >= 0]] = np.flatnonzero(
            batch_indices >= 0
        )
        if len(new_words := encoded.dictionary.filter(cache_indices < 0)):
            new_ids, counts = encode_uncached(new_words)
            cache_indices[cache_indices < 0] = len(self._words) + np.arange(
                len(new_words)
            )
            self._ids = np.concatenate([self._ids, new_ids.astype(np.int32)])
            self._offsets = np.concatenate(
                [self._offsets[:-1], lengths_to_offsets(counts) + self._offsets[-1]]
            )
            self._words = pa.concat_arrays([self._words, new_words])
        token_ids = (
            to_list_array(self._ids, self._offsets)
            .take(cache_indices)
            .take(encoded.indices)
        )
        if len(self._words) > self._max_words or len(self._ids) > 8 * self._max_words:
            half = len(self._words) // 2
            self._words, self._offsets = self._words[:half], self._offsets[: half + 1]
            self._ids = self._ids[: self._offsets[-1]]
        return token_ids.values.to_numpy(), token_ids.offsets.to_numpy()


def get_worker_cache(broadcast_state: dict, max_words: int) -> WordCache:
    """Get or create the cache in a broadcast dict, so that all of a job's tasks in one Python worker share it."""
    return broadcast_state.setdefault("cache", WordCache(max_words))
