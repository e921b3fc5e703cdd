"""Token counts for every prefix of a text, for truncating to a token budget without re-encoding."""

from __future__ import annotations

import re
from array import array
from functools import lru_cache, partial
from operator import sub

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from tokenizers import Tokenizer

from riskledger.functions.text import WHITE_SPACE
from riskledger.llm.arrays import RaggedArray, sizes_to_offsets
from riskledger.llm.tasks import (
    DOC_ID,
    VALID_TEXT,
    Batches,
    make_batch,
    split_batches_by_bytes,
    map_batches,
)
from riskledger.llm.tokenizer import WordCache, read_tokenizer_definition

_BATCH_BYTES = 1 << 20
_PAIR_CACHE_SIZE = 1 << 18

_TWO_SPACES = re.compile(f"[{WHITE_SPACE}]{{2}}")
# Contractions that the byte-level regex splits when they are truncated.
_LONG_CONTRACTIONS = ("'re", "'ve", "'ll")


def count_prefix_tokens(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``n_tokens`` and the ``prefix_tokens`` array for each row.

    Element k (zero-based) is the exact token count of the text's first k code points encoded on
    their own, with no special tokens added. Counts are not monotonic, since one more character may
    complete a longer token. Query the array with ``tokens_of_prefix`` and ``longest_prefix_within``.

    Each row is counted independently and in full, so ids may be null or duplicated. Null text is
    treated as empty and gives [0]. Other columns are ignored. Empty input gives an empty result.
    """
    return map_batches(
        docs.selectExpr(DOC_ID, f"{VALID_TEXT} AS text"),
        partial(_count_batches, read_tokenizer_definition(tokenizer)),
        "doc_id bigint, n_bytes bigint, prefix_tokens array<int>",
    ).withColumn("n_tokens", expr("bigint(element_at(prefix_tokens, -1))"))


def tokens_of_prefix(n_chars: str | int) -> str:
    """Return SQL for the token count of the text truncated to at most ``n_chars`` code points."""
    return f"prefix_tokens[int(least(greatest({n_chars}, 0), size(prefix_tokens) - 1))]"


def longest_prefix_within(budget: str | int) -> str:
    """Return SQL for the maximum prefix length, in code points, within a token budget >= 0."""
    within_budget = f"transform(prefix_tokens, _n -> _n <= {budget})"
    return f"size(prefix_tokens) - array_position(reverse({within_budget}), true)"


class PrefixCounter:
    """Counts prefix tokens by dynamic programming over the last token of each prefix.

    Dropping the last token of a BPE encoding gives the encoding of the remaining text. A prefix's
    last token is therefore the only token that ends there and can follow the last token of the
    shorter prefix before it, and the count is that shorter prefix's count plus one.
    """

    def __init__(self, definition: str) -> None:
        tokenizer = Tokenizer.from_str(definition)
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str
        self._merge = tokenizer.model.tokenize
        self._tokens = {
            token: token for token in tokenizer.get_vocab(with_added_tokens=False)
        }
        self._longest = max(map(len, self._tokens))
        added_patterns = [
            re.escape(token.content)
            for token in tokenizer.get_added_tokens_decoder().values()
        ]
        self._added = re.compile("|".join(added_patterns) or "(?!)")
        self._may_follow = lru_cache(_PAIR_CACHE_SIZE)(self._stay_apart)
        self._steps = WordCache(self._steps_of_words, np.int16)

    def count(self, texts: RaggedArray) -> RaggedArray:
        """Return each text's token count after every code point, with a leading zero."""
        deltas = self._steps(texts).values
        cumulative = np.zeros(len(deltas) + 1, np.int32)
        np.cumsum(deltas, dtype=np.int32, out=cumulative[1:])
        char_starts = np.flatnonzero(texts.values & 0xC0 != 0x80)
        char_bounds = np.searchsorted(char_starts, texts.bounds)
        counts = np.insert(
            cumulative[char_starts], char_bounds[1:], cumulative[texts.bounds[1:]]
        )
        sizes = np.diff(char_bounds) + 1
        return RaggedArray(
            counts - np.repeat(cumulative[texts.bounds[:-1]], sizes),
            sizes_to_offsets(sizes),
        )

    def _steps_of_words(self, words: RaggedArray) -> RaggedArray:
        deltas = b"".join(
            map(self._word_steps, words.to_binary().to_numpy(zero_copy_only=False))
        )
        return RaggedArray(np.frombuffer(deltas, np.int16), words.bounds)

    def _word_steps(self, word: bytes) -> bytes:
        """Return the token count delta per byte. An incomplete added token counts as plain text."""
        text, counts, offset = word.decode(), [0], 0
        for match in self._added.finditer(text):
            self._extend(counts, text[offset : match.end() - 1])
            counts.append(counts[-len(match[0])] + 1)
            offset = match.end()
        self._extend(counts, text[offset:])
        return array("h", map(sub, counts[1:], counts)).tobytes()

    def _extend(self, counts: list[int], text: str) -> None:
        """Append the token count after each byte of ``text``, which must have no added tokens."""
        prev_piece = ""
        prev_base_count = 0
        base_count = counts[-1]
        for piece, (start, _) in self._split(text):
            piece_counts = self._piece_counts(piece, base_count)
            end_count = piece_counts[-1]
            if piece in _LONG_CONTRACTIONS:
                piece_counts[1] = piece_counts[0] + 1
            elif start and _TWO_SPACES.match(text, start - 1):
                # Trailing whitespace is one piece; its last character splits off only if text follows.
                size = len(text[start].encode())
                piece_counts[size - 1] = self._piece_counts(
                    prev_piece + piece[:size], prev_base_count
                )[-1]
            counts += piece_counts
            prev_piece = piece
            prev_base_count = base_count
            base_count = end_count

    def _piece_counts(self, piece: str, base_count: int) -> list[int]:
        get_token = self._tokens.get
        may_follow = self._may_follow
        last_tokens = ["", piece[0]]
        counts = [base_count, base_count + 1]
        start = 0
        for end in range(2, len(piece) + 1):
            # The last token usually just grows by one byte, so try its start position first.
            token = get_token(piece[start:end])
            if not (token and may_follow(last_tokens[start], token)):
                for start in range(end - 1, max(end - self._longest, 0) - 1, -1):
                    token = get_token(piece[start:end])
                    if token and may_follow(last_tokens[start], token):
                        break
            last_tokens.append(token)
            counts.append(counts[start] + 1)
        return counts[1:]

    def _stay_apart(self, left: str, right: str) -> bool:
        """Check whether BPE encodes ``left + right`` as these same tokens; ``left`` may be empty."""
        merged = [token.value for token in self._merge(left + right)]
        return merged == ([left, right] if left else [right])


@lru_cache(maxsize=1)
def _get_prefix_counter(definition: str) -> PrefixCounter:
    return PrefixCounter(definition)


def _count_batches(definition: str, batches: Batches) -> Batches:
    for batch in split_batches_by_bytes(batches, "text", _BATCH_BYTES):
        texts = RaggedArray.of_bytes(batch["text"])
        yield make_batch(
            doc_id=batch["doc_id"],
            n_bytes=pa.array(texts.sizes),
            prefix_tokens=_get_prefix_counter(definition).count(texts).to_lists(),
        )
