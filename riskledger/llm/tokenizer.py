"""Batched byte-level BPE tokenization that encodes each distinct word only once."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable
from functools import lru_cache, reduce
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from riskledger.errors import InputError, SettingError
from riskledger.llm.arrays import RaggedArray, sizes_to_offsets, mix, padded_rows

DEFAULT_FILE = "byte_bpe_50k.json"

_PUNCTUATION = b".,;:!?"
# The second-to-last byte in the UTF-8 encoding of each non-ASCII whitespace character.
_BEFORE_END_OF_WIDE_SPACE = b"\xc2\x80\x81\x9a"
# Matches a space after a non-whitespace character, in the byte-level token alphabet.
_SPACE_AFTER_LETTER = re.compile("(?<=[^ĠĉĊč])(?<!Âł)Ġ")

# These limits cap each word cache at 85 MB.
_SLOT_BITS = 22
_KEY_BYTES = 24
_MAX_ENTRIES = 1_400_000
_POOL_BYTES = 28_000_000
_WORDS_PER_CALL = 200


def read_tokenizer_definition(path: str | None = None) -> str:
    """Read a byte-level BPE tokenizer's JSON, by default from ``DEFAULT_FILE`` in TOKENIZER_DIR.

    The file is read on the driver and its contents are serialized with the tasks. The tokenizer
    must use the standard byte-level regex and must not alter the text, or words could not be
    encoded independently.
    """
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise InputError("Name a tokenizer file, or set TOKENIZER_DIR")
    file = Path(path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE))
    if not file.is_file():
        raise InputError(f"There is no tokenizer at {file}")
    definition = file.read_text(encoding="utf-8")
    if not _is_plain_byte_bpe(json.loads(definition)):
        raise SettingError(f"{file} is not a plain byte-level BPE tokenizer")
    return definition


def _is_plain_byte_bpe(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    return (
        (model.get("type"), pre_tokenizer.get("type")) == ("BPE", "ByteLevel")
        and pre_tokenizer.get("use_regex", True)
        and not (config["normalizer"] or pre_tokenizer["add_prefix_space"])
        and not any(
            model.get(key) for key in ("dropout", "ignore_merges", "end_of_word_suffix")
        )
        and all(
            re.fullmatch(r"<[\w|/]+>", token["content"], re.ASCII)
            and not (token["lstrip"] or token["rstrip"] or token["single_word"])
            for token in config["added_tokens"]
        )
    )


def pretokenize(texts: RaggedArray) -> RaggedArray:
    """Split texts into words at byte boundaries that no token can span, whatever follows.

    Splits occur before whitespace that follows non-whitespace, and between a letter and
    punctuation. Omitting a split is always safe, so ambiguous ones are skipped.
    """
    data = texts.values
    is_space = (data == 32) | (data - np.uint8(9) < 5)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_space[1:] & (data[:-1] > 32)
    is_boundary[2:-1] &= (data[1:-1] < 128) | ~_is_any(
        data[:-2], _BEFORE_END_OF_WIDE_SPACE
    )
    is_boundary[1:-1] |= _is_letter(data)[:-1] & _is_any(data[1:], _PUNCTUATION)
    is_boundary[texts.bounds] = True
    return RaggedArray(data, np.flatnonzero(is_boundary))


def _is_letter(data: np.ndarray) -> np.ndarray:
    """Flag the bytes of ASCII letters and Latin-1 letters from U+00C0 (except U+00D7, U+00F7)."""
    mask = (data | 32) - np.uint8(ord("a")) < 26
    is_accented = (data[:-1] == 0xC3) & (data[1:] | 32 != 0xB7)
    mask[:-1] |= is_accented
    mask[1:] |= is_accented
    return mask


def _is_any(data: np.ndarray, wanted: bytes) -> np.ndarray:
    mask = np.zeros(len(data), bool)
    for byte in wanted:
        mask |= data == byte
    return mask


class WordCache:
    """Maps texts to numeric values word by word, caching short words in fixed-size arrays.

    ``compute`` returns the values, of type ``dtype``, for cache misses. A word's hash selects the
    slot that points to its entry, and the entry's key stores the word's bytes.
    """

    def __init__(
        self, compute: Callable[[RaggedArray], RaggedArray], dtype: type
    ) -> None:
        self._compute = compute
        self._entry_in_slot = np.zeros(1 << _SLOT_BITS, np.int32)
        self._keys = np.zeros((_MAX_ENTRIES, _KEY_BYTES // 8), np.uint64)
        pool = np.zeros(_POOL_BYTES, np.uint8).view(dtype)
        self._known = RaggedArray(pool, np.zeros(_MAX_ENTRIES, np.int32))
        # Entry 0 is an empty sentinel whose key matches no word.
        self._n_entries = 1

    def __call__(self, texts: RaggedArray) -> RaggedArray:
        words = pretokenize(texts)
        encoded = words.to_binary().dictionary_encode()
        results = self._look_up(RaggedArray.of_bytes(encoded.dictionary)).take(
            encoded.indices.to_numpy()
        )
        return RaggedArray(
            results.values, results.bounds[np.searchsorted(words.bounds, texts.bounds)]
        )

    def _look_up(self, words: RaggedArray) -> RaggedArray:
        is_cacheable = words.sizes < _KEY_BYTES
        keys = padded_rows(
            words.values, words.bounds[:-1], words.sizes * is_cacheable, _KEY_BYTES
        )
        keys = keys.view(np.uint64)
        hashes = reduce(lambda acc, part: mix(acc + part), keys.T, np.uint64(0))
        slots = hashes >> (64 - _SLOT_BITS)
        entries = self._entry_in_slot[slots]
        is_hit = is_cacheable & (self._keys.take(entries, axis=0) == keys).all(axis=1)
        misses = np.flatnonzero(~is_hit)
        cached = self._known.take(entries[is_hit])
        computed = self._compute(words.take(misses))
        to_cache = np.flatnonzero(is_cacheable[misses])
        self._remember(
            slots[misses[to_cache]], keys[misses[to_cache]], computed.take(to_cache)
        )
        return RaggedArray.interleave(is_hit, cached, computed)

    def _remember(
        self, slots: np.ndarray, keys: np.ndarray, results: RaggedArray
    ) -> None:
        start = self._n_entries
        stop = self._n_entries + len(slots)
        bounds = self._known.bounds[start] + results.bounds
        if stop >= _MAX_ENTRIES or bounds[-1] > len(self._known.values):
            # Frequent words are cached early, so evict the newer half of the entries.
            self._n_entries = start // 2 + 1
            self._entry_in_slot[self._entry_in_slot >= self._n_entries] = 0
            return
        self._entry_in_slot[slots] = np.arange(start, stop)
        self._keys[start:stop] = keys
        self._known.bounds[start : stop + 1] = bounds
        self._known.values[bounds[0] : bounds[-1]] = results.values
        self._n_entries = stop


class Encoder:
    """Produces the same ids as ``tokenizers`` without special tokens, truncation or padding."""

    def __init__(self, definition: str) -> None:
        # A task has one core, so the library's threads would only contend with each other.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._without_pattern = Tokenizer(self._tokenizer.model)
        self._without_pattern.pre_tokenizer = ByteLevel(
            add_prefix_space=False, use_regex=False
        )
        vocabulary = self.vocabulary
        self.n_ids = max(vocabulary.values()) + 1
        # A byte-level token represents each byte as one character.
        self._n_bytes = np.zeros(self.n_ids, np.int64)
        self._n_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._spaces_divide = not any(map(_SPACE_AFTER_LETTER.search, vocabulary))
        self.encode = WordCache(self._encode_words, np.uint32)

    @property
    def vocabulary(self) -> dict[str, int]:
        return self._tokenizer.get_vocab()

    def _encode_words(self, words: RaggedArray) -> RaggedArray:
        """Encode words, skipping the regex (half the library's runtime) for a space plus letters."""
        data, starts = words.values, words.bounds[:-1]
        n_non_letters = np.diff(sizes_to_offsets(~_is_letter(data))[words.bounds])
        is_plain = (
            (data[starts] == 32)
            & (n_non_letters == 1)
            & (words.sizes > 1)
            & self._spaces_divide
        )
        plain_ids = self._through(
            self._without_pattern, words.take(np.flatnonzero(is_plain))
        )
        other_ids = self._through(
            self._tokenizer, words.take(np.flatnonzero(~is_plain))
        )
        return RaggedArray.interleave(is_plain, plain_ids, other_ids)

    def _through(self, tokenizer: Tokenizer, words: RaggedArray) -> RaggedArray:
        """Encode words with ``tokenizer``, concatenating those it will split apart again."""
        is_boundary = np.zeros(len(words.values) + 1, bool)
        is_boundary[
            pretokenize(RaggedArray(words.values, words.bounds[[0, -1]])).bounds[:-1]
        ] = True
        is_chunk_start = ~is_boundary[words.bounds]
        is_chunk_start[::_WORDS_PER_CALL] = True
        texts = (
            RaggedArray(words.values, words.bounds[is_chunk_start])
            .to_binary()
            .cast(pa.string())
        )
        encodings = tokenizer.encode_batch_fast(
            texts.to_pylist(), add_special_tokens=False
        )
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), np.uint32
        )
        return RaggedArray(
            ids, np.searchsorted(sizes_to_offsets(self._n_bytes[ids]), words.bounds)
        )


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> Encoder:
    """Return the worker process's shared encoder, so its word cache is reused across tasks."""
    return Encoder(definition)
