"""Re-Pair grammar compression of an id sequence, with random-access decoding."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from riskledger.llm.arrays import sizes_to_offsets, is_run_start, run_offsets

# A rule stores three integers, so it only saves space when used at least four times.
MIN_USES = 4


class Grammar(NamedTuple):
    """Symbol ``n_ids + r`` expands to ``lefts[r]``, ``rights[r]`` and spans ``lengths[r]`` ids."""

    n_ids: int
    lefts: np.ndarray
    rights: np.ndarray
    lengths: np.ndarray
    sequence: np.ndarray

    def decode(self, start: int, stop: int) -> np.ndarray:
        """Decode the ids in ``[start, stop)``, expanding only symbols that overlap the range."""
        lengths = np.concatenate(
            [np.ones(self.n_ids, np.int32), self.lengths.astype(np.int32)]
        )
        offsets = sizes_to_offsets(lengths[self.sequence])
        first = np.searchsorted(offsets, start, "right") - 1
        last = np.searchsorted(offsets, stop)
        positions = offsets[first:last] - offsets[first]
        symbols = self.sequence[first:last]
        ids = np.empty(offsets[last] - offsets[first], np.uint32)
        while len(symbols):
            ids[positions] = symbols
            nonterminals = np.flatnonzero(symbols >= self.n_ids)
            rules = (symbols[nonterminals] - self.n_ids).astype(np.intp)
            positions = positions[nonterminals]
            lefts = self.lefts[rules]
            symbols = np.concatenate([lefts, self.rights[rules]])
            positions = np.concatenate([positions, positions + lengths[lefts]])
        return ids[start - offsets[first] : stop - offsets[first]]


def compress(ids: np.ndarray, n_ids: int) -> Grammar:
    """Replace frequent pairs with new symbols until none can be replaced ``MIN_USES`` times.

    Each pass replaces many pairs at once, preferring the more frequent pair where two overlap. A
    rare pair can never become frequent, so later passes count only the pairs that are still active.
    """
    n = len(ids)
    # Two symbols and a position must fit in one sort key.
    symbol_bits = min(31, (63 - n.bit_length()) // 2)
    # Symbols stay in place and form a doubly linked list. Position n is the sentinel.
    sequence = np.append(ids, 0).astype(np.int32)
    next_pos = np.arange(1, n + 2)
    prev_pos = np.roll(next_pos - 1, 1)
    lefts = sequence[:0]
    rights = sequence[:0]
    lengths = np.ones(n_ids, np.int32)
    is_active = np.zeros(n + 1, bool)
    left_pos = np.arange(max(n - 1, 0))
    while (n_free_symbols := (1 << symbol_bits) - len(lengths)) > 0:
        right_pos = next_pos.take(left_pos)
        ranks, pairs = _rank_pairs(
            sequence.take(left_pos), sequence.take(right_pos), symbol_bits
        )
        candidates = np.flatnonzero(
            _is_local_maximum(ranks, left_pos[1:] == right_pos[:-1])
        )
        candidate_ranks = ranks.take(candidates).astype(np.intp)
        becomes_rule = (
            np.bincount(candidate_ranks, minlength=len(pairs) + 1) >= MIN_USES
        )
        becomes_rule[:-n_free_symbols] = False
        if not becomes_rule.any():
            break
        is_active[left_pos] = ranks > 0
        selected = np.flatnonzero(becomes_rule.take(candidate_ranks))
        candidates = candidates.take(selected)
        heads = left_pos.take(candidates)
        tails = right_pos.take(candidates)
        symbols = np.cumsum(becomes_rule, dtype=np.int32) + len(lengths) - 1
        sequence[heads], sequence[tails] = (
            symbols.take(candidate_ranks.take(selected)),
            -1,
        )
        next_pos[heads] = successors = next_pos.take(tails)
        prev_pos[successors] = heads
        is_active[tails] = False
        is_active[prev_pos.take(heads)] = True
        is_active[[prev_pos[n], n]] = False
        left_pos = np.flatnonzero(is_active)

        new_lefts, new_rights = np.divmod(pairs[becomes_rule[1:]], 1 << symbol_bits)
        lefts = np.append(lefts, new_lefts)
        rights = np.append(rights, new_rights)
        lengths = np.append(lengths, lengths[new_lefts] + lengths[new_rights])
    fields = (lefts, rights, lengths[n_ids:], sequence[:n].compress(sequence[:n] >= 0))
    return Grammar(n_ids, *(field.astype(np.uint32) for field in fields))


def _rank_pairs(
    lefts: np.ndarray, rights: np.ndarray, bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each occurrence's frequency rank and the frequent pairs in rank order.

    Ranks start at 1 and increase with frequency. Rare pairs get rank 0.
    """
    position_bits = len(lefts).bit_length()
    keys = lefts.astype(np.int64)
    keys <<= bits
    keys |= rights
    keys <<= position_bits
    keys |= np.arange(len(keys))
    keys.sort()
    lag = MIN_USES - 1
    is_frequent = np.zeros(len(keys), bool)
    is_same_pair = keys[lag:] ^ keys[:-lag] < 1 << position_bits
    for shift in range(MIN_USES):
        is_frequent[shift : shift + len(is_same_pair)] |= is_same_pair
    keys = keys.compress(is_frequent)
    offsets = run_offsets(keys >> position_bits)
    counts = np.diff(offsets)
    order = np.argsort(counts, kind="stable")
    pair_ranks = np.empty(len(counts), np.int32)
    ranks = np.zeros(len(lefts), np.int32)
    pair_ranks[order] = np.arange(1, len(counts) + 1)
    ranks[keys & (1 << position_bits) - 1] = np.repeat(pair_ranks, counts)
    return ranks, keys[offsets[order]] >> position_bits


def _is_local_maximum(ranks: np.ndarray, overlaps_next: np.ndarray) -> np.ndarray:
    """Flag occurrences that outrank those they overlap, alternating within runs of equal rank."""
    ranks = ranks.copy()
    ties = (
        np.flatnonzero(overlaps_next & (ranks[1:] == ranks[:-1]) & (ranks[1:] > 0)) + 1
    )
    starts_run = is_run_start(ties - np.arange(len(ties)))
    ranks[ties[(ties - np.maximum.accumulate(ties * starts_run)) % 2 == 0]] = 0
    is_maximum = ranks > 0
    is_maximum[1:] &= ~overlaps_next | (ranks[1:] > ranks[:-1])
    is_maximum[:-1] &= ~overlaps_next | (ranks[:-1] > ranks[1:])
    return is_maximum
