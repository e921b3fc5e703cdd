from __future__ import annotations

import hashlib
from collections import Counter
from itertools import accumulate

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from riskledger.errors import InputError
from riskledger.llm import queries
from riskledger.llm.alignment import (
    align_distinct_texts,
    count_links,
    compute_alignment_metrics,
)
from riskledger.llm.vocabularies import TokenizerPair
from tests.llm.corpora import (
    documents,
    make_edge_case_documents,
    generate_text,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, collect_rows

# Synthetic texts that the two tokenizers are likely to tokenize differently.
EDGE_CASE_TEXTS = [
    "a <|endoftext|> b <s></s> <unk> <0x41>",
    "the mark ▁ turns into a space",
    "  two  spaces\t\ttabs\r\n\r\nand an end ",
    "🙂🙂 𝔘 ꙮ é  x ﻿� 12345",
    "it's they'll\x7f\x01",
]


@pytest.fixture(scope="module")
def tokenizers() -> TokenizerPair:
    return TokenizerPair.read()


def reference_alignment(tokenizers, rows):
    """Yield expected metrics by aligning each row directly with the two tokenizer libraries."""
    bpe = Tokenizer.from_str(tokenizers.byte_bpe)
    bpe.encode_special_tokens = True
    spm = SentencePieceProcessor(model_proto=tokenizers.pieces)

    def decode_piece(piece_id):
        piece = spm.id_to_piece(piece_id)
        is_byte = len(piece) == 6 and piece.startswith("<0x")
        return (
            bytes([int(piece[1:5], 16)])
            if is_byte
            else piece.replace("▁", " ").encode()
        )

    def align_tokens(text):
        a = bpe.encode(f" {text}", add_special_tokens=False)
        b = spm.encode(text)
        if not text or b"".join(map(decode_piece, b)) != f" {text}".encode():
            return []
        ends_a = dict(zip(accumulate(map(len, a.tokens)), a.ids))
        ends_b = dict(zip(accumulate(len(decode_piece(piece_id)) for piece_id in b), b))
        groups = [([], [])]
        for end in sorted(ends_a | ends_b):
            for side, ends in zip(groups[-1], (ends_a, ends_b)):
                side += [ends[end]] if end in ends else []
            groups += [([], [])] if end in ends_a and end in ends_b else []
        return groups[:-1]

    alignments = [(doc_id, align_tokens(text or "")) for doc_id, text in rows]
    counts = Counter((a[-1], b[-1]) for _, groups in alignments for a, b in groups)
    max_counts = {b: count for (_, b), count in reversed(counts.most_common())}
    for doc_id, groups in alignments:
        links = [(a[-1], b[-1]) for a, b in groups]
        serialized = ";".join(
            "|".join(",".join(map(str, ids)) for ids in pair) for pair in groups
        )
        yield (
            doc_id,
            *(sum(len(group[side]) for group in groups) for side in (0, 1)),
            len(groups),
            len(links),
            sum(counts[link] == max_counts[link[1]] for link in links),
            sum(counts[link] for link in links),
            hashlib.sha256(serialized.encode()).hexdigest() if groups else "",
        )


def test_query_matches_reference_on_edge_cases(
    spark, tmp_path, tokenizers, many_partitions
):
    rows = [
        *make_edge_case_documents(),
        *enumerate(EDGE_CASE_TEXTS),
        *((n, generate_text(n % 7, 50)) for n in range(10, 70)),
    ]
    docs = add_conflicting_columns(
        documents(spark, rows), ["digest", "copies", "groups", "count"]
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    actual = queries.tokenizer_alignment(spark, str(tmp_path))
    assert_same_rows(actual, reference_alignment(tokenizers, rows))


def test_query_matches_reference_on_sample_data(spark, small_dir, tokenizers):
    rows = collect_rows(
        queries.read_corpus_table(spark, small_dir).select("doc_id", "text")
    )
    actual = queries.tokenizer_alignment(spark, small_dir)
    assert_same_rows(actual, reference_alignment(tokenizers, rows))


def test_duplicates_are_aligned_once_and_included_in_link_counts(spark, tokenizers):
    aligned = align_distinct_texts(
        documents(spark, [(n, "the") for n in range(500)]), tokenizers
    )
    assert_same_rows(aligned.select("copies", "n_a", "n_b"), [(500, 1, 1)])
    assert_same_rows(count_links(aligned).select("count", "is_best"), [(500, True)])


def test_unseen_links_and_invalid_utf8_count_as_zero(spark, tokenizers):
    counts = count_links(
        align_distinct_texts(documents(spark, [(1, "the")]), tokenizers)
    )
    docs = spark.sql(
        "VALUES (1, 'the house'), (2, string(X'61FF')) AS docs(doc_id, text)"
    )
    actual = compute_alignment_metrics(
        docs, align_distinct_texts(docs, tokenizers), counts
    )
    assert_same_rows(
        actual.select("doc_id", "n_links", "count_sum"), [(1, 2, 1), (2, 0, 0)]
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_handles_tables_without_tokens(spark, tmp_path, tokenizers, rows):
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    actual = queries.tokenizer_alignment(spark, str(tmp_path))
    assert_same_rows(actual, [(doc_id, 0, 0, 0, 0, 0, 0, "") for doc_id, _ in rows])


def test_missing_model_raises_input_error(tmp_path):
    with pytest.raises(InputError):
        TokenizerPair.read(pieces=str(tmp_path / "none.model"))
