"""Word-level edit distance and two lossless candidate filters for approximate matching."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np

from riskledger.llm import arrays
from riskledger.llm.arrays import RaggedArray

_MAX_QGRAM_LENGTH = 3
_PAIRS_PER_BATCH = 1 << 18


def distances_within(items: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Return, for each row, the minimum edit distance between the item and any span of the text.

    The dynamic programming table is vectorized across all pairs. Each cell stores its distance
    minus its column index, so deleting words from the text reduces to a cumulative minimum.
    """
    texts = np.ascontiguousarray(texts.T)
    columns = np.arange(len(texts) + 1, dtype=np.int32)[:, None]
    costs = np.repeat(-columns, len(items), axis=1)
    for words in np.ascontiguousarray(items.T):
        diagonal_costs = costs[:-1] - (texts == words)
        costs += 1
        np.minimum(costs[1:], diagonal_costs, out=costs[1:])
        np.minimum.accumulate(costs, axis=0, out=costs)
    return (costs + columns).min(axis=0)


class QGramFilter:
    """Prunes start positions that cannot match any item, without identifying individual items.

    One edit changes at most q of an item's q-grams (Ukkonen's q-gram lemma). An item-length window
    at the start of a match must therefore contain a minimum number of q-grams that occur in items
    of that length.
    """

    def __init__(self, items: RaggedArray, max_edits: dict[int, int]) -> None:
        self._demands = {
            width: _choose_qgram_params(width, edits)
            for width, edits in max_edits.items()
        }
        qgram_lengths = np.array([self._demands[width][0] for width in items.sizes])
        self._tables = {}
        for q in np.unique(qgram_lengths).tolist():
            group = items.take(np.flatnonzero(qgram_lengths == q))
            n_grams = group.sizes - q + 1
            qgrams = _hash_qgrams(group.values, q)[
                arrays.concat_ranges(group.bounds[:-1], n_grams)
            ]
            qgrams, qgram_ids = np.unique(qgrams, return_inverse=True)
            width_masks = np.zeros(len(qgrams), np.uint64)
            np.bitwise_or.at(
                width_masks, qgram_ids, np.repeat(_width_bitmask(group.sizes), n_grams)
            )
            self._tables[q] = arrays.SortedHashes(qgrams), width_masks

    def starts(self, words: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each item width with its candidate start positions in ``words``, if it has any."""
        hits_by_q = {}
        for q, (qgrams, width_masks) in self._tables.items():
            positions, qgram_ids = qgrams.find(_hash_qgrams(words, q))
            hits_by_q[q] = positions, width_masks[qgram_ids]
        for width, (q, min_hits) in self._demands.items():
            positions, width_masks = hits_by_q[q]
            hits = positions[width_masks & _width_bitmask(width) != 0]
            last_hits = hits[min_hits - 1 :]
            earliest = np.maximum(
                last_hits + q - width, np.append(0, hits + 1)[: len(last_hits)]
            )
            starts = arrays.concat_ranges(
                earliest, np.maximum(hits[: len(last_hits)] + 1 - earliest, 0)
            )
            if len(starts):
                yield width, starts


class RareWordFilter:
    """Distinguishes equal-length items that share much of their text, such as an instruction.

    A match with k edits preserves at least three of any k + 3 words of its item, in order and with
    a relative shift of at most k positions. Each item in ``members`` is therefore indexed by its
    k + 3 rarest words.
    """

    def __init__(self, items: RaggedArray, members: np.ndarray, max_edits: int) -> None:
        words = items.values.reshape(len(items.sizes), -1)[members]
        # Score each word by its frequency in these items, both overall and at its position.
        frequency_scores = _count_occurrences(words) * _count_occurrences(
            words + np.arange(words.shape[1], dtype=np.uint64)
        )
        positions = frequency_scores.argsort(axis=1)[:, : max_edits + 3]
        rare_words = np.take_along_axis(words, positions, axis=1).ravel()
        order = np.argsort(rare_words)
        self._words = rare_words[order]
        self._places = positions.ravel()[order]
        self._members = np.repeat(members.astype(np.int64), positions.shape[1])[order]
        self._width = words.shape[1]
        self._max_edits = max_edits

    def pairs(self, words: np.ndarray, starts: np.ndarray) -> Iterator[np.ndarray]:
        """Yield 2 x n arrays of (item, approximate start) candidates. ``starts`` must be sorted."""
        max_length = self._width + self._max_edits
        ends = np.minimum(starts + max_length, np.append(starts[1:], len(words)))
        positions = arrays.concat_ranges(starts, ends - starts)
        posting_starts = np.searchsorted(self._words, words[positions])
        sizes = np.searchsorted(self._words, words[positions], "right") - posting_starts
        for chunk in arrays.chunk_slices(
            arrays.sizes_to_offsets(sizes), _PAIRS_PER_BATCH
        ):
            chunk = slice(chunk.start, chunk.stop + max_length)
            postings = arrays.concat_ranges(posting_starts[chunk], sizes[chunk])
            text_pos = np.repeat(positions[chunk], sizes[chunk])
            item_pos = self._places[postings]
            hits = self._members[postings] << 32 | text_pos - item_pos + self._width
            order = np.argsort(hits)
            hits = hits[order][
                self._is_backed(hits[order], text_pos[order], item_pos[order])
            ]
            yield np.stack([hits >> 32, hits % (1 << 32) - self._width])

    def _is_backed(
        self, hits: np.ndarray, text_pos: np.ndarray, item_pos: np.ndarray
    ) -> np.ndarray:
        """Flag hits with both an earlier and a later hit for the same item at a similar offset."""
        has_earlier, has_later = np.full(
            (2, len(hits)), self._width < self._max_edits + 3
        )
        left = np.arange(len(hits))
        for gap in count(1):
            left = left[left + gap < len(hits)]
            if not len(left := left[hits[left + gap] - hits[left] <= self._max_edits]):
                return has_earlier & has_later
            for i, j in ((left, left + gap), (left + gap, left)):
                precedes = (text_pos[i] < text_pos[j]) & (item_pos[i] < item_pos[j])
                has_later[i[precedes]] = has_earlier[j[precedes]] = True


def _count_occurrences(values: np.ndarray) -> np.ndarray:
    _, inverse, counts = np.unique(values, return_inverse=True, return_counts=True)
    return counts[inverse].reshape(values.shape)


def _choose_qgram_params(width: int, max_edits: int) -> tuple[int, int]:
    """Return the q-gram length and the minimum number of q-grams that a match preserves.

    Uses the largest q for which that minimum is at least ``width / 4``, falling back to unigrams.
    """
    for q in range(_MAX_QGRAM_LENGTH, 1, -1):
        if (min_hits := width - q + 1 - q * max_edits) >= width / 4:
            return q, min_hits
    return 1, width - max_edits


def _hash_qgrams(words: np.ndarray, q: int) -> np.ndarray:
    hashes = np.zeros(max(len(words) - q + 1, 0), np.uint64)
    for offset in range(q):
        hashes += words[offset : offset + len(hashes)]
        hashes *= arrays.GOLDEN_RATIO_64
    return hashes


def _width_bitmask(widths: np.ndarray | int) -> np.ndarray:
    return np.uint64(1) << np.asarray(widths % 64, np.uint64)
