from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskledger.errors import InputError, OutputError, SettingError
from riskledger.llm import tokenizer
from riskledger.llm.arrays import RaggedArray
from riskledger.llm.grammar import compress
from riskledger.llm.token_counts import (
    PrefixCounter,
    count_prefix_tokens,
    longest_prefix_within,
    tokens_of_prefix,
)
from riskledger.llm.token_files import read_token_files, write_token_files
from riskledger.llm.tokenizer import encoder_for, read_tokenizer_definition
from tests.llm.corpora import (
    documents,
    make_edge_case_documents,
    generate_text,
    add_conflicting_columns,
)
from tests.support import assert_same_rows

FRAGMENTS = [
    *(
        " ",
        "  ",
        "\n",
        "\n\n",
        "\t",
        "\r",
        "\x1c",
        "\x85",
        "\xa0",
        "\u2003",
        "\u2028",
        "\u3000",
    ),
    *("'", "'s", "'re", "'ll", "'ve", ".", "...", ",", "!?"),
    *("<|endoftext|>", "<|endoftext", "|>", "<"),
    *(
        "the",
        "information",
        "é",
        "à",
        "ß",
        "東京",
        "🙂",
        "𐀀",
        "12",
        "2024",
        "A",
        "e",
        "\0",
    ),
]
texts = st.lists(
    st.lists(
        st.sampled_from(FRAGMENTS) | st.characters(codec="utf-8"), max_size=12
    ).map("".join),
    max_size=5,
)


def to_ragged_bytes(batch):
    return RaggedArray.of_bytes(pa.array(batch, pa.string()))


@pytest.fixture(scope="module")
def counter(definition):
    return PrefixCounter(definition)


@settings(deadline=None, database=None, max_examples=600)
@given(texts)
def test_per_word_encoding_matches_reference_tokenizer(definition, library_ids, batch):
    encoded = encoder_for(definition).encode(to_ragged_bytes(batch))
    assert encoded.to_lists().to_pylist() == list(map(library_ids, batch))


@settings(deadline=None, database=None, max_examples=600)
@given(texts)
def test_prefix_counts_match_reference_tokenizer(counter, library_ids, batch):
    expected = [
        [len(library_ids(text[:n])) for n in range(len(text) + 1)] for text in batch
    ]
    assert counter.count(to_ragged_bytes(batch)).to_lists().to_pylist() == expected


def test_encoding_is_correct_after_cache_overflow(definition, library_ids, monkeypatch):
    monkeypatch.setattr(tokenizer, "_MAX_ENTRIES", 200)
    monkeypatch.setattr(tokenizer, "_SLOT_BITS", 7)
    encoder = tokenizer.Encoder(definition)
    for seed in range(40):
        text = generate_text(seed % 9, 20 + seed % 4 * 90)
        assert encoder.encode(to_ragged_bytes([text])).values.tolist() == library_ids(
            text
        )


def test_invalid_utf8_is_tokenized_as_replacement_character(
    spark, library_ids, tmp_path
):
    # The invalid byte is synthetic test data.
    docs = spark.sql("SELECT 1 AS doc_id, string(X'61FF62') AS text")
    assert count_prefix_tokens(docs).first().n_tokens == len(library_ids("a\ufffdb"))
    write_token_files(docs, str(tmp_path))
    stored_ids = read_token_files(spark, str(tmp_path)).first().ids
    assert np.frombuffer(stored_ids, "<u4").tolist() == [*library_ids("a\ufffdb"), 0]


def test_edge_case_counts_match_reference_tokenizer(spark, library_ids):
    rows = make_edge_case_documents()
    result = count_prefix_tokens(
        add_conflicting_columns(documents(spark, rows), ["n_tokens", "n_bytes"])
    )
    expected = [
        (i, len((text or "").encode()), len(library_ids(text))) for i, text in rows
    ]
    assert_same_rows(result.select("doc_id", "n_bytes", "n_tokens"), expected)
    assert count_prefix_tokens(documents(spark, [])).count() == 0


def test_token_budget_queries_handle_non_monotonic_counts(spark, library_ids):
    text = "some information 🙂"
    counts = [len(library_ids(text[:n])) for n in range(len(text) + 1)]
    assert counts != sorted(counts)
    exprs = [*map(longest_prefix_within, range(4)), *map(tokens_of_prefix, (0, 13, 99))]
    max_prefix_lengths = [
        max(n for n, count in enumerate(counts) if count <= budget)
        for budget in range(4)
    ]
    actual = (
        count_prefix_tokens(documents(spark, [(1, text)])).selectExpr(*exprs).first()
    )
    assert list(actual) == [*max_prefix_lengths, 0, counts[13], counts[-1]]


def test_rejects_missing_or_unsupported_tokenizer(definition, tmp_path):
    path = tmp_path / "tokenizer.json"
    with pytest.raises(InputError):
        read_tokenizer_definition(str(path))
    path.write_text(definition.replace("ByteLevel", "Whitespace"), encoding="utf-8")
    with pytest.raises(SettingError):
        read_tokenizer_definition(str(path))


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.integers(0, 3), min_size=1, max_size=80), st.integers(1, 12), st.data()
)
def test_grammar_decodes_arbitrary_slices(pattern, repeats, data):
    ids = np.array(pattern * repeats, np.uint32)
    grammar = compress(ids, 4)
    start = data.draw(st.integers(0, len(ids)))
    stop = data.draw(st.integers(start, len(ids)))
    assert grammar.decode(start, stop).tolist() == ids[start:stop].tolist()


@pytest.mark.parametrize("pattern", [[5], [5, 6], range(300)])
def test_repeated_patterns_compress_to_nested_rules(pattern):
    ids = np.resize(np.array(pattern, np.uint32), 60_000)
    grammar = compress(ids, 300)
    assert len(grammar.sequence) + len(grammar.lefts) < 400
    assert grammar.lengths.max() > 1000


def test_token_files_round_trip_in_id_order(
    spark, many_partitions, library_ids, tmp_path
):
    rows = [
        *((n * 7 % 60, generate_text(n % 9, 90)) for n in range(60)),
        *make_edge_case_documents(),
    ]
    docs = add_conflicting_columns(
        documents(spark, rows), ["part", "offset", "text_hash"]
    )
    write_token_files(docs, str(tmp_path), shard_bytes=4000)
    stored_rows = read_token_files(spark, str(tmp_path)).orderBy("start").collect()

    actual = Counter(
        (row.doc_id, *np.frombuffer(row.ids, "<u4").tolist()) for row in stored_rows
    )
    assert actual == Counter((doc_id, *library_ids(text), 0) for doc_id, text in rows)
    doc_ids = [row.doc_id for row in stored_rows]
    assert doc_ids == sorted(doc_ids, key=lambda doc_id: (doc_id is not None, doc_id))
    assert [row.start for row in stored_rows] == [
        0,
        *np.cumsum([len(r.ids) // 4 for r in stored_rows[:-1]]),
    ]
    rows_in_range = (
        read_token_files(spark, str(tmp_path), between=(13, 21))
        .orderBy("start")
        .collect()
    )
    assert rows_in_range == [row for row in stored_rows if row.doc_id in range(13, 22)]
    with pytest.raises(OutputError):
        write_token_files(docs, str(tmp_path))


def test_empty_and_incomplete_token_files(spark, tmp_path):
    with pytest.raises(InputError):
        read_token_files(spark, str(tmp_path))
    write_token_files(documents(spark, []), str(tmp_path))
    assert read_token_files(spark, str(tmp_path)).count() == 0
