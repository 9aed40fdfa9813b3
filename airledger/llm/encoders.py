"""Broadcast a pretrained tokenizer to tasks, caching token ids per word when that gives identical output."""

import hashlib
import os
from dataclasses import dataclass
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
import tokenizers
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from airledger.llm.batches import to_binary_array, to_byte_buffer, to_python_strings
from airledger.llm.words import WordCache, get_worker_cache

_WORD_CACHE_SIZE = 800_000
_TEXTS_PER_CALL, _WORDS_PER_TEXT = 256, 64
_WORD_SEPARATOR = "\x01"

# Detects tokenizers that are sensitive to case, whitespace or the letter preceding a punctuation mark.
_PROBE_TEXT = "The  quick\tBrown fox.\nIt's here, isn't It?! A: b; 12.5... Émile's dog,cat\r\n End. "


def _encode_full_texts(
    tokenizer: Tokenizer, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened token ids and the token count of each text."""
    ids, counts = [], []
    for start in range(0, len(texts), _TEXTS_PER_CALL):
        batch = to_python_strings(texts[start : start + _TEXTS_PER_CALL])
        id_lists = [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(batch, add_special_tokens=False)
        ]
        ids.append(np.fromiter(chain.from_iterable(id_lists), np.int32))
        counts += map(len, id_lists)
    return np.concatenate(ids), np.array(counts)


def _encode_joined_words(
    tokenizer: Tokenizer, words: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Encode words like ``_encode_full_texts``, joining them with separators to amortise the high per-text overhead."""
    strings = to_python_strings(words)
    separator_ids = tokenizer.encode(_WORD_SEPARATOR, add_special_tokens=False).ids
    joined_texts = [
        f" {_WORD_SEPARATOR} ".join([*batch, ""])
        for batch in batched(strings, _WORDS_PER_TEXT)
    ]
    ids, _ = _encode_full_texts(tokenizer, pa.array(joined_texts))
    is_separator = np.isin(ids, separator_ids)
    if len(separator_ids) != 1 or is_separator.sum() != len(strings):
        return _encode_full_texts(tokenizer, words)
    return ids[~is_separator], np.diff(np.flatnonzero(is_separator), prepend=-1) - 1


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split the texts into a flat array of words, and return it with each text's offset into it.

    To reduce the number of distinct words, punctuation after a letter starts a new word, and an initial
    capital is lowercased unless the next byte is non-ASCII and could be a combining accent.
    """
    data, offsets = to_byte_buffer(texts)
    padded = np.concatenate([np.uint8([32]), data, np.uint8([32])])
    non_space = (padded != 32) & (padded - np.uint8(9) > 4)
    is_punctuation = (
        (data == ord("."))
        | (data == ord(","))
        | (data == ord("!"))
        | (data == ord("?"))
    )
    is_boundary = ~non_space[:-2] | (
        is_punctuation & (padded[:-2] - np.uint8(ord("a")) < 26)
    )
    is_boundary[offsets[offsets < len(data)]] = True
    starts = np.flatnonzero(is_boundary & non_space[1:-1])
    padded[1:][
        starts[(data[starts] - np.uint8(ord("A")) < 26) & (padded[2:][starts] < 128)]
    ] += 32
    word_bytes = padded[non_space]
    word_offsets = np.append(
        np.flatnonzero(is_boundary[non_space[1:-1]]), len(word_bytes)
    )
    return to_binary_array(word_bytes, word_offsets), np.searchsorted(starts, offsets)


def _encode_by_words(
    tokenizer: Tokenizer, texts: pa.Array, cache: WordCache
) -> tuple[np.ndarray, np.ndarray]:
    words, text_offsets = _split_words(texts)
    ids, word_offsets = cache.encode(
        words, lambda uncached_words: _encode_joined_words(tokenizer, uncached_words)
    )
    return ids, np.diff(word_offsets[text_offsets])


def _can_encode_by_words(tokenizer: Tokenizer) -> bool:
    probe = pa.array([_PROBE_TEXT])
    return np.array_equal(
        _encode_full_texts(tokenizer, probe)[0],
        _encode_by_words(tokenizer, probe, WordCache())[0],
    )


def _load_tokenizer(definition: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


@dataclass(frozen=True)
class Encoder:
    """A broadcast tokenizer for use in Spark tasks.

    ``version`` is a digest of the tokenizer file and the library version. When ``by_words`` is true, all
    runs of ASCII whitespace are equivalent, and leading and trailing whitespace is ignored.
    """

    shared: Broadcast
    version: str
    by_words: bool

    @property
    def batch_bytes(self) -> int:
        """Bytes of text to pass per ``encode`` call. The libraries' result objects use far more memory than the ids."""
        return 6 * 2**20 if self.by_words else 2**20

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and the token count of each text.

        Runs inside a task. Does not add special tokens or truncate.
        """
        state = self.shared.value
        if "pieces" in state:
            if "tokenizer" not in state:
                state["tokenizer"] = sentencepiece.SentencePieceProcessor(
                    model_proto=state["pieces"]
                )
            id_lists = state["tokenizer"].encode(
                to_python_strings(texts), num_threads=1
            )
            return np.fromiter(chain.from_iterable(id_lists), np.int32), np.array(
                list(map(len, id_lists))
            )
        if "tokenizer" not in state:
            # Disable parallelism because Spark allocates one core per task.
            os.environ["TOKENIZERS_PARALLELISM"] = "false"
            state["tokenizer"] = _load_tokenizer(state["definition"])
        if self.by_words:
            return _encode_by_words(
                state["tokenizer"], texts, get_worker_cache(state, _WORD_CACHE_SIZE)
            )
        return _encode_full_texts(state["tokenizer"], texts)


def broadcast_encoder(spark: SparkSession, tokenizer_path: str) -> Encoder:
    """Broadcast an encoder from a SentencePiece ``.model`` or ``tokenizers`` JSON file, read only on the driver."""
    data = Path(tokenizer_path).read_bytes()
    is_sentencepiece = Path(tokenizer_path).suffix == ".model"
    library = sentencepiece if is_sentencepiece else tokenizers
    version = hashlib.sha256(
        f"{library.__name__} {library.__version__}\n".encode() + data
    ).hexdigest()
    state = {"pieces": data} if is_sentencepiece else {"definition": data.decode()}
    by_words = not is_sentencepiece and _can_encode_by_words(
        _load_tokenizer(state["definition"])
    )
    return Encoder(spark.sparkContext.broadcast(state), version, by_words)
