"""CGK embedding of edit distance into Hamming distance, with locality-sensitive hash (LSH) keys.

A random walk scans a window of words. At each step it emits the current word, and a random bit
determined by the step and the word decides whether it advances. Walks over two windows that differ
by a few edits resynchronise, so their outputs differ in few positions (Chakraborty, Goldenberg and
Koucký, 2016). Sampling a few output positions gives a key that such windows are likely to share.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from riskledger.errors import SettingError
from riskledger.llm import arrays
from riskledger.llm.arrays import RaggedArray

_STEPS_PER_WORD = 3
_POSITIONS_PER_KEY = 4
_TRIALS = 256
_WALKS_PER_BATCH = 4
_MAX_WALKS = 2000
# Total steps per batch, across all walks and windows; this bounds memory usage.
_STEPS_PER_BATCH = 1 << 22


def extract_windows(texts: RaggedArray, starts: np.ndarray, width: int) -> np.ndarray:
    """Return one row per start: ``width`` words, zero-padded past the text's end, and a final 0."""
    positions = starts[:, None] + np.arange(width + 1)
    ends = np.minimum(texts.bounds[texts.owners(starts) + 1], starts + width)
    return (texts.values.take(positions, mode="clip").astype(np.uint32) | 1) * (
        positions < ends[:, None]
    )


class CgkWalks(NamedTuple):
    """Independent CGK embeddings for fixed-width windows, with the positions sampled for keys.

    ``coins`` is indexed by (step, walk), and ``sampled`` by (position in key, key, walk).
    """

    coins: np.ndarray
    sampled: np.ndarray

    @classmethod
    def draw(cls, width: int, n_walks: int, rng: np.random.Generator) -> CgkWalks:
        """Generate random walks and sample their key positions.

        Sampling is limited to the steps where a walk is likely to still be inside the window, at
        about two steps per word.
        """
        n_steps = _STEPS_PER_WORD * width
        sample_limit = min(n_steps, round(2 * width + 2 * (2 * width) ** 0.5))
        coins = rng.integers(1 << 32, size=(n_steps, n_walks), dtype=np.uint32) | 1
        sampled = rng.integers(
            sample_limit, size=(_POSITIONS_PER_KEY, width, n_walks), dtype=np.int32
        )
        return cls(coins, np.sort(sampled, axis=0))

    def embed(self, windows: np.ndarray) -> np.ndarray:
        """Return the emitted word's index in the flattened ``windows`` per (step, walk, window)."""
        words = windows.ravel()
        trace = np.empty((*self.coins.shape, len(windows)), np.intp)
        trace[0] = np.arange(len(windows)) * windows.shape[1]
        for step, coins in enumerate(self.coins[:-1, :, None]):
            np.add(
                trace[step], words.take(trace[step]) * coins >> 31, out=trace[step + 1]
            )
        return trace

    def keys(self, windows: np.ndarray) -> np.ndarray:
        """Hash the sampled words into LSH keys, indexed by (key, window).

        A key is set to 0 as uninformative if it samples padding or covers fewer than three words
        of the window. The first key hashes the entire first walk, so identical windows always
        share at least one key.
        """
        trace = self.embed(windows)
        positions = trace[self.sampled, np.arange(trace.shape[1])]
        sampled_words = windows.take(positions)
        keys = np.multiply(
            self.sampled[0], self.coins[0], dtype=np.uint64, casting="unsafe"
        )
        keys = (keys + self.coins[-1])[:, :, None]
        for words in sampled_words:
            keys = (keys + words) * arrays.GOLDEN_RATIO_64
        keys *= (sampled_words[-1] != 0) & (
            (positions[1:] == positions[:-1]).sum(axis=0, dtype=np.uint8) < 2
        )
        first_walk_hashes = arrays.mix(
            windows.take(trace[:, 0]) * self.coins[:, :1].astype(np.uint64)
        )
        return np.vstack(
            [first_walk_hashes.sum(axis=0) | 1, keys.reshape(-1, len(windows))]
        )

    def keys_at(
        self, texts: RaggedArray, starts: np.ndarray
    ) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield, for each batch, a slice into ``starts`` and the ``keys`` of those windows."""
        batch_size = max(1, _STEPS_PER_BATCH // self.coins.size)
        for offset in range(0, len(starts), batch_size):
            batch_slice = slice(offset, offset + batch_size)
            width = len(self.coins) // _STEPS_PER_WORD
            yield batch_slice, self.keys(
                extract_windows(texts, starts[batch_slice], width)
            )


def calibrate_walks(
    items: RaggedArray, max_edits: int, recall: float, rng: np.random.Generator
) -> CgkWalks:
    """Draw enough walks to detect near-duplicates of equal-length ``items`` at the target ``recall``.

    Walks are added until the simulated recall reaches the target with a margin of one standard
    error. Each simulated copy has ``max_edits`` edits, placed randomly in half of the copies and
    evenly spaced in the rest.
    """
    width = int(items.sizes[0])
    if not max_edits:
        single_walk = CgkWalks.draw(width, 1, rng)
        return single_walk._replace(sampled=single_walk.sampled[:, :0])
    originals = items.take(rng.integers(len(items.sizes), size=_TRIALS))
    copies = _apply_random_edits(originals, max_edits, rng)
    walk_batches = []
    missed, allowed_misses = np.arange(_TRIALS), (1 - recall) * _TRIALS
    while len(missed) > max(0, allowed_misses - allowed_misses**0.5):
        if len(walk_batches) * _WALKS_PER_BATCH >= _MAX_WALKS:
            raise SettingError(
                f"{_MAX_WALKS} walks do not reach the recall; allow fewer edits"
            )
        walk_batches.append(CgkWalks.draw(width, _WALKS_PER_BATCH, rng))
        key_pairs = zip(
            *(
                walk_batches[-1].keys_at(texts, texts.bounds[missed])
                for texts in (originals, copies)
            )
        )
        is_match = [
            ((keys == copy_keys) & (keys != 0)).any(axis=0)
            for (_, keys), (_, copy_keys) in key_pairs
        ]
        missed = missed[~np.concatenate(is_match)]
    return CgkWalks(*(np.concatenate(parts, axis=-1) for parts in zip(*walk_batches)))


def _apply_random_edits(
    items: RaggedArray, n_edits: int, rng: np.random.Generator
) -> RaggedArray:
    """Apply ``n_edits`` word substitutions, deletions or insertions to each equal-length item."""
    shape = len(items.sizes), items.sizes[0]
    edit_positions = rng.random(shape).argsort(axis=1)[:, :n_edits]
    edit_positions[::2] = (
        edit_positions[::2, :1] + np.arange(n_edits) * shape[1] // n_edits
    ) % shape[1]
    edit_positions = (edit_positions + items.bounds[:-1, None]).ravel()
    repeats = np.ones(len(items.values), np.int64)
    repeats[edit_positions] = rng.integers(3, size=len(edit_positions))
    offsets = arrays.sizes_to_offsets(repeats)
    words = np.repeat(items.values, repeats)
    new_word_positions = offsets[edit_positions[repeats[edit_positions] > 0]]
    words[new_word_positions] = rng.integers(
        1 << 64, size=len(new_word_positions), dtype=np.uint64
    )
    return RaggedArray(words, offsets[items.bounds])
