"""Vectorised tokenization of text batches into 64-bit word hashes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from riskledger.llm.arrays import RaggedArray, hash_slices

# Inclusive code point ranges for scripts written without spaces and for non-ASCII punctuation.
_UNSPACED_SCRIPT_RANGES = (
    (0x0E00, 0x109F),  # Thai, Lao, Tibetan, Myanmar
    (0x1780, 0x17FF),  # Khmer
    (0x2E80, 0x2FDF),  # Han radicals
    (0x3040, 0xA4CF),  # kana, Bopomofo, Han, Yi
    (0xF900, 0xFAFF),  # Han compatibility forms
    (0xFF66, 0xFF9F),  # half-width katakana
    (0x20000, 0x3FFFF),  # Han extensions
)
_PUNCTUATION_RANGES = (
    (0x0080, 0x00BF),  # Latin-1 symbols
    (0x2000, 0x207F),  # general punctuation
    (0x3000, 0x303F),  # CJK
    (0xFF01, 0xFF0F),  # full-width forms, excluding digits and letters
    (0xFF1A, 0xFF20),
    (0xFF3B, 0xFF40),
    (0xFF5B, 0xFF65),
)


def tokenize_whitespace(texts: pa.Array) -> RaggedArray:
    """Split each text on ASCII whitespace and hash the tokens, lowercasing only A to Z."""
    data, offsets = RaggedArray.of_bytes(texts)
    lowercased = data | (data - np.uint8(ord("A")) < 26).view(np.uint8) * np.uint8(32)
    return _hash_tokens(
        RaggedArray(lowercased, offsets),
        (data != 32) & (data - np.uint8(9) >= 5),
        offsets,
    )


def tokenize_alphanumeric(texts: pa.Array) -> RaggedArray:
    """Split each text into lowercase alphanumeric tokens and hash them, discarding punctuation.

    In scripts written without spaces, each character is a separate token.
    """
    data, offsets = lowercased = RaggedArray.of_bytes(pc.utf8_lower(texts))
    token_mask = (
        (data >= 128)
        | (data - np.uint8(ord("a")) < 26)
        | (data - np.uint8(ord("0")) < 10)
    )
    non_ascii = np.flatnonzero(data >= 128)
    is_lead_byte = data[non_ascii] >= 0xC0
    code_points = np.frombuffer(
        data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    char_indices = np.cumsum(is_lead_byte) - 1
    token_mask[
        non_ascii[_is_in_ranges(code_points, _PUNCTUATION_RANGES)[char_indices]]
    ] = False
    is_unspaced = _is_in_ranges(code_points, _UNSPACED_SCRIPT_RANGES)[char_indices]
    starts = non_ascii[is_unspaced & is_lead_byte]
    inclusive_ends = non_ascii[is_unspaced & np.roll(is_lead_byte, -1)]
    return _hash_tokens(
        lowercased, token_mask, np.concatenate([offsets, starts, inclusive_ends + 1])
    )


def _is_in_ranges(
    code_points: np.ndarray, ranges: tuple[tuple[int, int], ...]
) -> np.ndarray:
    return (
        np.searchsorted(np.add(ranges, (0, 1)).ravel(), code_points, "right") % 2 == 1
    )


def _hash_tokens(
    texts: RaggedArray, token_mask: np.ndarray, split_offsets: np.ndarray
) -> RaggedArray:
    is_boundary = np.zeros(len(token_mask) + 1, bool)
    is_boundary[1:-1] = token_mask[1:] != token_mask[:-1]
    is_boundary[split_offsets] = True
    starts = np.flatnonzero(is_boundary[:-1] & token_mask)
    ends = np.flatnonzero(is_boundary[1:] & token_mask) + 1
    hashes = hash_slices(texts.values, starts, ends - starts)
    return RaggedArray(hashes, np.searchsorted(starts, texts.bounds))
