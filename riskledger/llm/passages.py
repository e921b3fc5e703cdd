"""An index for finding passages in texts, either exactly or within a small edit distance.

Passages are grouped by length and matched against text windows of the same length. A window's CGK
keys retrieve candidate passages, which are verified by exact edit distance. A q-gram filter skips
the CGK walks at positions where no match can start.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from riskledger.llm import arrays
from riskledger.llm.arrays import RaggedArray
from riskledger.llm.cgk import calibrate_walks
from riskledger.llm.edit_distance import QGramFilter, RareWordFilter, distances_within

# Maximum passages per key. Keys over the limit get no postings and use the rare-word filter.
_CROWD = 2
_WORDS_AT_ONCE = 1 << 15


class PassageIndex:
    """Index that matches non-empty passages with at most ``edit_share`` of their words edited."""

    def __init__(
        self, passages: RaggedArray, edit_share: float, recall: float, seed: int
    ) -> None:
        max_edits = {
            w: int(w * edit_share + 1e-9) for w in np.unique(passages.sizes).tolist()
        }
        self._screen = QGramFilter(passages, max_edits)
        self._numbers = {
            width: np.flatnonzero(passages.sizes == width) for width in max_edits
        }
        self._shelves = {
            width: _LengthIndex(
                passages.take(passage_ids), max_edits[width], recall, seed
            )
            for width, passage_ids in self._numbers.items()
        }

    def find(self, texts: RaggedArray) -> Iterator[tuple[int, int, int]]:
        """Yield (text index, passage index, edit distance) for each passage found in a text."""
        for width, starts in self._screen.starts(texts.values):
            for (text_id, passage_id), distance in (
                self._shelves[width].find(texts, starts).items()
            ):
                yield text_id, int(self._numbers[width][passage_id]), distance


class _LengthIndex:
    """Inverted index from CGK keys to passages of a single length."""

    def __init__(
        self, passages: RaggedArray, max_edits: int, recall: float, seed: int
    ) -> None:
        self._items = passages
        self._width = int(passages.sizes[0])
        self._max_edits = max_edits
        rng = np.random.default_rng([seed, self._width])
        self._walks = calibrate_walks(passages, max_edits, recall, rng)
        entries = [
            (keys[keys != 0], (chunk.start + keys.nonzero()[1]).astype(np.int32))
            for chunk, keys in self._walks.keys_at(passages, passages.bounds[:-1])
        ]
        keys, passage_ids = map(np.concatenate, zip(*entries))
        order = np.argsort(keys)
        keys, passage_ids = keys[order], passage_ids[order]
        bounds = arrays.run_offsets(keys)
        sizes = np.diff(bounds)
        is_hot_key = np.repeat(sizes > _CROWD, sizes)
        self._keys = arrays.SortedHashes(keys[bounds[:-1]])
        bounds = arrays.sizes_to_offsets(sizes * (sizes <= _CROWD)).astype(np.int32)
        self._owners = RaggedArray(passage_ids[~is_hot_key], bounds)
        self._crowd = RareWordFilter(
            passages, np.unique(passage_ids[is_hot_key]), max_edits
        )

    def find(
        self, texts: RaggedArray, starts: np.ndarray
    ) -> dict[tuple[int, int], int]:
        """Return the minimum edit distance per (text, passage) for matches near ``starts``.

        ``starts`` must be sorted in ascending order.
        """
        matches: dict[tuple[int, int], int] = {}
        batch_size = max(1, _WORDS_AT_ONCE // self._width)
        for pairs in self._candidates(texts, starts):
            regions = self._regions(texts, *pairs)
            for offset in range(0, regions.shape[1], batch_size):
                for text_id, passage_id, distance in self._verified(
                    texts, regions[:, offset:][:, :batch_size]
                ):
                    matches[text_id, passage_id] = min(
                        distance, matches.get((text_id, passage_id), distance)
                    )
        return matches

    def _candidates(
        self, texts: RaggedArray, starts: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield bounded batches of (passage, window start) pairs sharing a key, one per column."""
        for chunk, keys in self._walks.keys_at(texts, starts):
            positions, key_ids = self._keys.find(keys.ravel())
            hit_starts = starts[chunk][positions % keys.shape[1]]
            postings = self._owners.take(key_ids)
            yield np.stack([postings.values, np.repeat(hit_starts, postings.sizes)])
            yield from self._crowd.pairs(
                texts.values, np.unique(hit_starts[postings.sizes == 0])
            )

    def _verified(self, texts: RaggedArray, regions: np.ndarray) -> list[list[int]]:
        text_ids, passage_ids, begins, ends = regions
        positions = begins[:, None] + np.arange((ends - begins).max())
        spans = texts.values.take(positions, mode="clip") * (positions < ends[:, None])
        distances = distances_within(
            self._items.values.reshape(-1, self._width)[passage_ids], spans
        )
        return np.transpose([text_ids, passage_ids, distances])[
            distances <= self._max_edits
        ].tolist()

    def _regions(
        self, texts: RaggedArray, passage_ids: np.ndarray, starts: np.ndarray
    ) -> np.ndarray:
        """Pad candidate windows, merge nearby ones and split them at text boundaries.

        Returns one (text, passage, begin, end) column per region.
        """
        order = np.lexsort((starts, passage_ids))
        passage_ids = passage_ids[order]
        begins = np.maximum(starts[order] - 2 * self._max_edits, 0)
        ends = np.minimum(
            starts[order] + self._width + 2 * self._max_edits, len(texts.values)
        )
        is_start = arrays.is_run_start(passage_ids) | arrays.is_run_start(
            begins // self._width
        )
        passage_ids = passage_ids[is_start]
        begins = begins[is_start]
        ends = ends[np.roll(is_start, -1)]
        n_texts = texts.owners(ends - 1) + 1 - texts.owners(begins)
        text_ids = arrays.concat_ranges(texts.owners(begins), n_texts)
        begins = np.maximum(np.repeat(begins, n_texts), texts.bounds[text_ids])
        ends = np.minimum(np.repeat(ends, n_texts), texts.bounds[text_ids + 1])
        return np.stack([text_ids, np.repeat(passage_ids, n_texts), begins, ends])
