"""Re-Pair grammar compression of token ids (Larsson and Moffat, "Off-line dictionary-based compression", 2000)."""

from dataclasses import dataclass

import numpy as np

from airledger.llm.batches import lengths_to_offsets

MIN_GAIN = 0.03

# Break frequency ties with an invertible permutation of the pair indices. In natural order, an
# ascending run of ids would have a single local maximum and shrink by only one pair per pass.
_SHUFFLE, _NUMBERS = 1327217885, 2**31
# 2**64 divided by the golden ratio, for multiplicative hashing.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Grammar:
    """A token id sequence compressed into ``symbols``.

    A symbol ``s < len(terminals)`` represents the token id ``terminals[s]``. Each higher symbol is a rule:
    its row in ``rules`` holds its two child symbols, and ``lengths`` holds its expanded length in tokens.
    """

    terminals: np.ndarray
    rules: np.ndarray
    lengths: np.ndarray
    symbols: np.ndarray

    def to_bytes(self) -> bytes:
        """Serialise as little-endian: the terminal, rule and symbol counts, then terminals, lengths, rules, symbols.

        Values are four bytes wide, except that rules and symbols use two if the alphabet size is at most 65,536.
        """
        dtype = _symbol_dtype(len(self.terminals) + len(self.rules))
        header = np.concatenate(
            [
                [len(self.terminals), len(self.rules), len(self.symbols)],
                self.terminals,
                self.lengths,
            ]
        )
        return (
            header.astype("<u4").tobytes()
            + self.rules.astype(dtype).tobytes()
            + self.symbols.astype(dtype).tobytes()
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> "Grammar":
        """Deserialise a grammar written by ``to_bytes``."""
        n_terminals, n_rules, n_symbols = np.frombuffer(data, "<u4", 3).tolist()
        header = np.frombuffer(data, "<u4", n_terminals + n_rules, 12)
        body = np.frombuffer(
            data,
            _symbol_dtype(n_terminals + n_rules),
            2 * n_rules + n_symbols,
            12 + header.nbytes,
        )
        return cls(
            header[:n_terminals],
            body[: 2 * n_rules].reshape(-1, 2),
            header[n_terminals:],
            body[2 * n_rules :],
        )

    def decode(self, start: int = 0, end: int | None = None) -> np.ndarray:
        """Return the token ids in ``[start, end)``, expanding only the rules that overlap that range."""
        first_rule = len(self.terminals)
        lengths = np.concatenate([np.ones(first_rule, np.int64), self.lengths])
        left, right = np.concatenate(
            [np.zeros((first_rule, 2), np.intp), self.rules]
        ).T.copy()
        offsets = lengths_to_offsets(lengths[self.symbols])
        start = max(start, 0)
        end = int(offsets[-1] if end is None else min(end, offsets[-1]))
        is_full_range = start == 0 and end == offsets[-1]
        ids = np.empty(max(end - start, 0), np.intp)
        symbols = self.symbols.astype(np.intp)
        offsets = offsets[:-1] - start
        while len(symbols) and len(ids):
            if not is_full_range:
                overlaps = (offsets < len(ids)) & (offsets + lengths[symbols] > 0)
                symbols = symbols[overlaps]
                offsets = offsets[overlaps]
            # A rule is written at its start offset as a placeholder, which its left child later overwrites.
            ids[np.maximum(offsets, 0)] = symbols
            rule_idx = np.flatnonzero(symbols >= first_rule)
            symbols = symbols[rule_idx]
            offsets = offsets[rule_idx]
            left_children = left[symbols]
            offsets = np.concatenate([offsets, offsets + lengths[left_children]])
            symbols = np.concatenate([left_children, right[symbols]])
        return self.terminals[ids]


def _symbol_dtype(alphabet_size: int) -> str:
    return "<u2" if alphabet_size <= 2**16 else "<u4"


def _prefilter_frequent_pairs(pairs: np.ndarray, min_count: int) -> np.ndarray:
    """Return the positions of pairs whose hash bucket has at least ``min_count`` hits. No frequent pair is missed."""
    buckets = pairs.view(np.uint64) * _HASH_MULTIPLIER
    buckets >>= np.uint64(64 - (len(pairs) // 2 + 1).bit_length())
    buckets = buckets.view(np.int64)
    return np.flatnonzero((np.bincount(buckets) >= min_count).take(buckets))


def _sort_candidate_pairs(
    symbols: np.ndarray, alphabet_size: int, min_count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the potentially frequent adjacent pairs as sorted integer keys, along with their positions."""
    pairs = symbols[:-1] * alphabet_size
    pairs += symbols[1:]
    position_bits = len(pairs).bit_length()
    positions = _prefilter_frequent_pairs(pairs, min_count)
    pairs = pairs.take(positions)
    if (alphabet_size * alphabet_size).bit_length() + position_bits > 63:
        order = np.argsort(pairs)
        return pairs[order], positions[order]
    # Pack the position into the low bits, because sort is several times faster than argsort.
    pairs <<= position_bits
    pairs |= positions
    pairs.sort()
    return pairs >> position_bits, pairs & ((1 << position_bits) - 1)


def _replace_pairs(
    symbols: np.ndarray, alphabet_size: int, min_count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Run one replacement pass and return the shortened sequence and the new rules.

    A pair is replaced wherever it is more frequent than both overlapping pairs. At these positions,
    sequential Re-Pair, which replaces one most frequent pair at a time, would also pick it first. Rare
    pairs need no exact count, since they neither become rules nor outrank a pair that does.
    """
    pairs, positions = _sort_candidate_pairs(symbols, alphabet_size, min_count)
    group_starts = np.flatnonzero(np.concatenate([[True], pairs[1:] != pairs[:-1]]))
    counts = np.diff(group_starts, append=len(pairs))
    padded_priority = np.full(len(symbols) + 1, -1)
    padded_priority[1:-1][positions] = np.repeat(
        counts << 32 | (np.arange(len(group_starts)) * _SHUFFLE & _NUMBERS - 1) << 1,
        counts,
    )
    # Break ties by position parity so that alternate pairs are selected in a run of one symbol.
    padded_priority[1:-1:2] |= 1
    priority = padded_priority[1:-1]
    local_maxima = np.flatnonzero(
        (priority > padded_priority[:-2]) & (priority > padded_priority[2:])
    )
    pair_idx = (priority[local_maxima] >> 1 & _NUMBERS - 1) * pow(
        _SHUFFLE, -1, _NUMBERS
    ) & _NUMBERS - 1
    is_frequent = np.bincount(pair_idx, minlength=len(group_starts)) >= min_count
    replace_idx = np.flatnonzero(is_frequent[pair_idx])
    local_maxima = local_maxima[replace_idx]
    symbols[local_maxima] = (np.cumsum(is_frequent) + (alphabet_size - 1))[
        pair_idx[replace_idx]
    ]
    keep_mask = np.ones(len(symbols), bool)
    keep_mask[local_maxima + 1] = False
    return symbols[np.flatnonzero(keep_mask)], np.column_stack(
        np.divmod(pairs[group_starts[is_frequent]], alphabet_size)
    )


def compress(
    ids: np.ndarray, min_count: int = 5, least_gain: float = MIN_GAIN
) -> Grammar:
    """Losslessly compress token ids by repeatedly replacing frequent pairs with rules.

    ``min_count`` is the minimum number of uses per rule. It defaults to 5 because a rule takes as much
    space as four symbols. Compression stops after the first pass that shortens the sequence by at most
    the fraction ``least_gain``; with 0, it continues until no pair is replaced.
    """
    is_used = np.bincount(ids) > 0
    terminals = np.flatnonzero(is_used)
    symbols = (np.cumsum(is_used) - 1)[ids]
    rules = np.zeros((0, 2), np.int64)
    lengths = np.ones(len(terminals), np.int64)
    while (prev_size := len(symbols)) > min_count:
        symbols, new_rules = _replace_pairs(symbols, len(lengths), min_count)
        rules = np.concatenate([rules, new_rules])
        lengths = np.concatenate([lengths, lengths[new_rules].sum(axis=1)])
        if len(symbols) >= (1 - least_gain) * prev_size:
            break
    return Grammar(
        terminals.astype(np.uint32), rules, lengths[len(terminals) :], symbols
    )
