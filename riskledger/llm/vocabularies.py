"""A common encode/decode interface for byte-level BPE and SentencePiece tokenizers."""

from __future__ import annotations

import json
import os
from collections.abc import Callable
from functools import lru_cache
from itertools import chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from riskledger.errors import InputError
from riskledger.llm.arrays import RaggedArray, sizes_to_offsets
from riskledger.llm.tokenizer import Encoder, read_tokenizer_definition

DEFAULT_PIECE_FILE = "piece_bpe_32k.model"

# Bytes that a byte-level vocabulary maps to their own code point. The rest map to U+0100 and up.
_VISIBLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


class TokenizerPair(NamedTuple):
    """The contents of a byte-level BPE JSON file and a SentencePiece model file."""

    byte_bpe: str
    pieces: bytes

    @classmethod
    def read(
        cls, byte_bpe: str | None = None, pieces: str | None = None
    ) -> TokenizerPair:
        """Read both tokenizer files on the driver, defaulting to those in TOKENIZER_DIR."""
        model_path = Path(
            pieces
            or os.path.join(os.environ.get("TOKENIZER_DIR", ""), DEFAULT_PIECE_FILE)
        )
        if not model_path.is_file():
            raise InputError(f"There is no SentencePiece model at {model_path}")
        return cls(read_tokenizer_definition(byte_bpe), model_path.read_bytes())


class Vocabulary(NamedTuple):
    """``encode`` tokenizes each text with a leading space; ``entries`` maps token ids to bytes."""

    encode: Callable[[pa.Array], RaggedArray]
    entries: RaggedArray

    def token_bounds(self, ids: RaggedArray) -> np.ndarray:
        """Return each token's byte offset in the concatenated texts, plus the final end offset."""
        return sizes_to_offsets(self.entries.sizes.take(ids.values))

    def spell(self, ids: RaggedArray) -> pa.Array:
        """Decode each text's token ids to bytes."""
        tokens = self.entries.take(ids.values)
        return RaggedArray(tokens.values, tokens.bounds[ids.bounds]).to_binary()


@lru_cache(maxsize=1)
def load_pair(files: TokenizerPair) -> tuple[Vocabulary, Vocabulary]:
    """Load both vocabularies, cached per worker process."""
    return _load_byte_bpe(files.byte_bpe), _load_sentencepiece(files.pieces)


def _load_byte_bpe(definition: str) -> Vocabulary:
    config = json.loads(definition)
    config["added_tokens"] = [
        token for token in config["added_tokens"] if not token["special"]
    ]
    encoder = Encoder(json.dumps(config))
    remapped_bytes = sorted(set(range(256)) - set(_VISIBLE_BYTES))
    code_point_to_byte = dict(enumerate(remapped_bytes, start=0x100))
    entries = [b""] * encoder.n_ids
    for token, token_id in encoder.vocabulary.items():
        entries[token_id] = token.translate(code_point_to_byte).encode("latin-1")

    def encode(texts: pa.Array) -> RaggedArray:
        ids = encoder.encode(
            RaggedArray.of_bytes(pc.utf8_replace_slice(texts, 0, 0, " "))
        )
        return RaggedArray(ids.values.view(np.int32), ids.bounds)

    return Vocabulary(encode, RaggedArray.of_bytes(pa.array(entries)))


def _load_sentencepiece(model: bytes) -> Vocabulary:
    processor = SentencePieceProcessor(model_proto=model)
    pieces = processor.id_to_piece(list(range(len(processor))))
    entries = [
        (
            bytes.fromhex(piece[3:5])
            if processor.is_byte(token_id)
            else piece.replace("▁", " ").encode()
        )
        for token_id, piece in enumerate(pieces)
    ]

    def encode(texts: pa.Array) -> RaggedArray:
        ids = [processor.encode(text) for text in texts.to_pylist()]
        offsets = sizes_to_offsets(np.fromiter(map(len, ids), np.int64))
        return RaggedArray(
            np.fromiter(chain.from_iterable(ids), np.int32, offsets[-1]), offsets
        )

    return Vocabulary(encode, RaggedArray.of_bytes(pa.array(entries)))
