"""Load a SentencePiece vocabulary into NumPy arrays for batched lookups."""

import struct
from collections.abc import Iterator, Sequence
from pathlib import Path

import numpy as np

from airledger.llm.batches import lengths_to_offsets

HASH_BASE = np.uint64(0x9E3779B97F4A7C15)
NO_MERGE_RANK = np.iinfo(np.int32).max

# Piece type and model type enum values from the SentencePiece protobuf schema.
_NORMAL, _USER_DEFINED, _BYTE = 1, 4, 6
_UNIGRAM, _BPE = 1, 2
_UNKNOWN_PENALTY = 10


def _read_varint(data: bytes, pos: int) -> tuple[int, int]:
    value = shift = 0
    while data[pos] & 0x80:
        value = value | (data[pos] & 0x7F) << shift
        shift = shift + 7
        pos = pos + 1
    return value | data[pos] << shift, pos + 1


def _iter_protobuf_fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield ``(field_number, value)`` for each field of a serialised protobuf message."""
    pos = 0
    while pos < len(data):
        tag, pos = _read_varint(data, pos)
        if tag & 7 == 0:
            value, pos = _read_varint(data, pos)
        else:
            size, pos = (
                _read_varint(data, pos)
                if tag & 7 == 2
                else ({1: 8, 5: 4}[tag & 7], pos)
            )
            value, pos = data[pos : pos + size], pos + size
        yield tag >> 3, value


def load_model(path: str) -> dict:
    """Load a unigram or BPE ``.model`` file. The model must use byte fallback and must not normalise text."""
    fields = list(_iter_protobuf_fields(Path(path).read_bytes()))
    entries = [
        dict(_iter_protobuf_fields(value)) for number, value in fields if number == 1
    ]
    trainer, normalizer = (
        dict(_iter_protobuf_fields(dict(fields).get(number, b""))) for number in (2, 3)
    )
    piece_types = [entry.get(3, _NORMAL) for entry in entries]
    model_type = trainer.get(3, _UNIGRAM)
    modifies_text = (
        normalizer.get(2)
        or normalizer.get(4, 1)
        or not normalizer.get(5, 1)
        or trainer.get(24)
    )
    if (
        modifies_text
        or model_type not in (_UNIGRAM, _BPE)
        or _BYTE not in piece_types
        or _USER_DEFINED in piece_types
    ):
        raise ValueError(
            f"{path} is no lossless unigram or BPE model with byte fallback and plain pieces"
        )
    pieces = [
        entry[1].decode() if kind == _NORMAL else ""
        for entry, kind in zip(entries, piece_types, strict=True)
    ]
    scores = [struct.unpack("<f", entry.get(2, bytes(4)))[0] for entry in entries]
    return build_model(
        pieces,
        scores,
        piece_types.index(_BYTE),
        model_type == _BPE,
        bool(normalizer.get(3, 1)),
    )


def _trace_merge_history(
    piece: str, ranks: dict[str, int]
) -> list[tuple[str, str, int]] | None:
    """Run BPE on ``piece`` in isolation and return the first symbol, last symbol and next merge rank of each step.

    Return None if the merges never produce the piece.
    """
    symbols, steps = list(piece), []
    while len(symbols) > 1:
        min_rank, pos = min(
            (ranks.get(symbols[i] + symbols[i + 1], NO_MERGE_RANK), i)
            for i in range(len(symbols) - 1)
        )
        if min_rank == NO_MERGE_RANK:
            return None
        steps.append((symbols[0], symbols[-1], min_rank))
        symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]
    return [*steps, (piece, piece, NO_MERGE_RANK)]


def _build_merge_tables(pieces: Sequence[str], scores: np.ndarray) -> dict:
    ranks = np.unique(-scores, return_inverse=True)[1]
    vocab = {piece: i for i, piece in enumerate(pieces) if piece}
    rank_by_piece = {piece: int(ranks[i]) for piece, i in vocab.items()}
    histories = [
        piece and _trace_merge_history(piece, rank_by_piece) or [] for piece in pieces
    ]
    steps = np.array(
        [
            (vocab[first], vocab[last], rank)
            for history in histories
            for first, last, rank in history
        ]
    )
    step_arrays = {
        "step_first": steps[:, 0].copy(),
        "step_last": steps[:, 1].copy(),
        "step_rank": steps[:, 2].copy(),
    }
    return {
        "ranks": ranks,
        "steps": lengths_to_offsets(list(map(len, histories))),
        **step_arrays,
    }


def _hash_piece(piece: str) -> int:
    value = 0
    for character in piece:
        value = (value * int(HASH_BASE) + ord(character) + 1) % 2**64
    return value


def build_model(
    pieces: Sequence[str],
    scores: Sequence[float],
    first_byte: int,
    merges: bool,
    prefix: bool = True,
) -> dict:
    """Build the lookup arrays for ``pieces``, given in id order.

    Special and byte pieces are empty strings, and the 256 byte pieces start at id ``first_byte``.
    If ``merges`` is true, the scores are BPE merge priorities rather than log-probabilities.
    If ``prefix`` is true, a space is prepended to each text.
    """
    pieces, scores = [piece.replace("▁", " ") for piece in pieces], np.array(
        scores, np.float64
    )
    ids = np.flatnonzero([bool(piece) for piece in pieces])
    hashes = np.array(list(map(_hash_piece, pieces)), np.uint64)
    keys = hashes[ids] * HASH_BASE
    order = np.argsort(keys)
    if (np.diff(keys[order]) == 0).any():
        raise ValueError("two pieces have the same hash")
    surfaces = [piece.encode() for piece in pieces]
    # Text can be split between two bytes that are not adjacent in any piece, except inside a UTF-8 character.
    unsplittable_pairs = np.zeros((256, 256), bool)
    unsplittable_pairs[:, 0x80:0xC0] = True
    for surface in surfaces:
        unsplittable_pairs[list(surface[:-1]), list(surface[1:])] = True
    surfaces[first_byte : first_byte + 256] = [bytes([value]) for value in range(256)]
    lengths = np.array(list(map(len, pieces)))
    return {
        "keys": np.append(keys[order], np.uint64(2**64 - 1)),
        "key_ids": np.append(ids[order], -1),
        "directory": np.searchsorted(
            keys[order], np.arange(2**18, dtype=np.uint64) << np.uint64(46)
        ).astype(np.int32),
        "hashes": hashes,
        "lengths": lengths,
        "powers": np.cumprod(np.array([1, *[HASH_BASE] * lengths.max()], np.uint64)),
        "scores": scores,
        "unknown_score": scores[ids].min() - _UNKNOWN_PENALTY,
        "bridged": unsplittable_pairs.ravel(),
        "surfaces": np.frombuffer(b"".join(surfaces), np.uint8),
        "surface_offsets": lengths_to_offsets(list(map(len, surfaces))),
        "first_byte": first_byte,
        "prefix": prefix,
        **(_build_merge_tables(pieces, scores) if merges else {}),
    }
