from __future__ import annotations

import pytest

from riskledger.llm.cli import main
from riskledger.llm.token_files import read_token_files
from tests.llm.corpora import documents, generate_text


@pytest.fixture(scope="module")
def table(spark, tmp_path_factory) -> str:
    """Write a three-row table that satisfies every input schema. The password is a dummy value."""
    path = str(tmp_path_factory.mktemp("corpus") / "table")
    rows = [
        (1, generate_text(1, 60)),
        (2, generate_text(1, 60)),
        (3, "password=made-up-value"),
    ]
    extra_columns = (
        "'web' source",
        "doc_id item_id",
        "doc_id page_id",
        "'u' url",
        "text html",
    )
    extra_columns += (
        "doc_id vec_id",
        "array(1F, float(doc_id)) embedding",
        "'a' label",
    )
    documents(spark, rows, 1).selectExpr("*", *extra_columns).write.parquet(path)
    return path


@pytest.mark.parametrize(
    ("command", "n_rows"),
    [
        ("quality", 2),
        ("near-dedup", 2),
        ("suffix-dedup", 3),
        ("decontaminate --benchmark={table}", 0),
        ("decontaminate --benchmark={table} --min-words=5", 1),
        ("secrets", 1),
        ("mix --weights=[1] --blocks", 1),
        ("shard --shards=2", 3),
        ("count-tokens", 3),
        ("vector-dedup --cosine=0.98", 3),
        ("whiten --components=1", 3),
    ],
)
def test_commands_write_expected_row_counts(spark, table, tmp_path, command, n_rows):
    output = str(tmp_path / "out")
    assert main([*command.format(table=table).split(), table, output]) == 0
    assert spark.read.parquet(output).count() == n_rows


def test_output_files_persist_and_are_not_overwritten(spark, table, tmp_path):
    tokens, archives, captures = (
        str(tmp_path / name) for name in ("tokens", "warc", "captures")
    )
    assert main(["tokenize", table, tokens]) == 0
    assert main(["tokenize", table, tokens]) == 1
    assert read_token_files(spark, tokens).count() == 3
    assert (
        main(["archive", table, archives])
        == main(["unarchive", archives, captures])
        == 0
    )
    assert spark.read.parquet(captures).count() == 3


def test_align_writes_consistent_pair_and_document_tables(spark, table, tmp_path):
    assert main(["align", table, str(tmp_path)]) == 0
    pairs, docs = (
        spark.read.parquet(str(tmp_path / name)) for name in ("pairs", "documents")
    )
    n_groups = sum(len(row.groups.split(";")) for row in docs.collect())
    assert pairs.groupBy().sum("count").first()[0] == n_groups
