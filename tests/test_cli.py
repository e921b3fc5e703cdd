"""End-to-end CLI tests, from file ingestion to published predictions."""

from __future__ import annotations

from datetime import date
from functools import partial

import pytest

from riskledger.cli import main
from riskledger.config import FeatureWindow
from riskledger.jobs.features import FeatureStore
from riskledger.jobs.ledger import LedgerStore
from riskledger.queries import streams_sql
from riskledger.sources.predictions import read_predictions
from riskledger.sources.schemas import PAST_SCORES, SOURCE_COLUMNS
from tests.portfolios import WORKED_EXAMPLE, WORKED_EXAMPLE_LEDGER
from tests.support import (
    assert_same_rows,
    read_csv_parts,
    run_sql,
    write_csv_sources,
    write_tables,
)

pytestmark = pytest.mark.usefixtures("spark")


def run(*words: str, **options) -> int:
    flags = (f"--{name.replace('_', '-')}={value}" for name, value in options.items())
    return main([*words, *flags])


def test_ingests_deliveries_and_builds_ledger_and_features(spark, tmp_path):
    write_csv_sources(tmp_path, WORKED_EXAMPLE)
    inbox = tmp_path / "inbox"
    store = tmp_path / "store"
    ledger = tmp_path / "ledger"
    for index, name in enumerate(f"{source}.csv" for source in SOURCE_COLUMNS):
        (inbox / str(index)).mkdir(parents=True)
        (inbox / str(index) / name).write_bytes((tmp_path / name).read_bytes())

    assert run("validate", deliveries=inbox) == 0
    assert run("ingest", deliveries=inbox, store=store) == 0
    assert (
        run("ledger", "--day-first", sources=store, format="ingested", ledger=ledger)
        == 0
    )
    assert len(read_csv_parts(ledger)) == len(WORKED_EXAMPLE_LEDGER) + 1

    window = {"window_days": 4, "blackout_days": 0, "bucket_days": 2}
    assert (
        run(
            "refresh-features",
            ledger_files=ledger,
            store=tmp_path / "features",
            **window,
        )
        == 0
    )
    features_df = FeatureStore(
        spark, str(tmp_path / "features"), FeatureWindow(**window)
    ).read()
    assert_same_rows(features_df.select("id_cliente", "pag_gpo_0"), [(1, 125), (2, 0)])


def test_scores_accumulate_across_cli_runs(spark, tmp_path):
    july = date(2024, 7, 31)
    august = date(2024, 8, 31)
    for run_date, score in ((july, 0.9), (august, 0.2)):
        run_dir = tmp_path / str(run_date)
        run_dir.mkdir()
        data = write_tables(run_dir, {PAST_SCORES: [(1, run_date, score)]})
        assert run("publish-runs", data=data, predictions=tmp_path / "runs") == 0
        assert (
            run(
                "latest-scores",
                data=data,
                store=tmp_path / "store",
                output=run_dir / "out",
            )
            == 0
        )
    published_df = read_predictions(spark, str(tmp_path / "runs"))
    assert_same_rows(published_df, [(1, 1, 0.9, july), (1, 0, 0.2, august)])
    assert_same_rows(
        spark.read.parquet(str(run_dir / "out")), [(1, august, 0, 0.2, july)]
    )


def test_snapshots_and_rejects_are_persisted(spark, worked_dir, tmp_path):
    run_on_sources = partial(run, sources=worked_dir, format="parquet")
    for cutoff in ("2024-02-29", "2024-03-31"):
        assert (
            run_on_sources("snapshots", cutoffs=cutoff, store=tmp_path / "snapshots")
            == 0
        )
    counts_df = (
        spark.read.parquet(str(tmp_path / "snapshots")).groupBy("cutoff").count()
    )
    assert_same_rows(counts_df, [(date(2024, 2, 29), 3), (date(2024, 3, 31), 3)])
    assert run_on_sources("rejects", store=tmp_path / "rejects") == 0
    reasons = (
        spark.read.parquet(str(tmp_path / "rejects"))
        .filter("id_cliente = 9")
        .select("reason")
    )
    assert_same_rows(reasons, [("unknown_client",)])


def test_stream_supports_day_first_dates(spark, worked_dir, tmp_path):
    assert run("stream", "ledger", "--day-first", data=worked_dir, store=tmp_path) == 0
    assert (
        spark.read.parquet(str(tmp_path / "ledger")).filter("id_cliente = 5").count()
        == 1
    )


def test_imports_csv_merges_ledger_and_writes_statements(spark, tmp_path):
    data, store, output = (tmp_path / name for name in ("data", "store", "statements"))
    assert (
        run(
            "import-csv", sources=write_csv_sources(tmp_path, WORKED_EXAMPLE), data=data
        )
        == 0
    )
    assert run("merge-ledger", data=data, store=store, tag="january") == 0
    ledger = LedgerStore(spark, str(store)).read()
    assert_same_rows(ledger.drop("source", "seq", "action"), WORKED_EXAMPLE_LEDGER)

    assert run("preview-load", data=data, store=store, output=tmp_path / "preview") == 0
    assert spark.read.parquet(str(tmp_path / "preview")).isEmpty()

    assert (
        run("statements", "--clients", "1", "4", "99", store=store, output=output) == 0
    )
    balances = spark.read.parquet(str(output)).select("id_cliente", "balance")
    assert_same_rows(balances, [(1, 200)] * 4 + [(1, 100), (1, 75), (4, 0), (4, -30)])


@pytest.mark.parametrize(
    ("stream", "table", "sql"),
    [
        ("ledger", "ledger", streams_sql.STREAM_EVENT_LEDGER),
        ("branch-totals", "totals", streams_sql.STREAM_BRANCH_DAILY_TOTALS),
        ("client-state", "clients", streams_sql.STREAM_CLIENT_STATE),
        ("alerts", "alerts", streams_sql.STREAM_RISK_ALERTS),
    ],
    ids=["ledger", "branch-totals", "client-state", "alerts"],
)
def test_stream_output_matches_reference_sql(
    spark, small_dir, tmp_path, stream, table, sql
):
    assert run("stream", stream, data=small_dir, store=tmp_path) == 0
    expected = run_sql(small_dir, sql)
    actual = spark.read.parquet(str(tmp_path / table)).select(*expected.column_names)
    assert_same_rows(actual, expected)


def test_streaming_scores_requires_model(small_dir, tmp_path):
    assert run("stream", "client-scores", data=small_dir, store=tmp_path) == 1


def test_writes_predefined_query_result(spark, worked_dir, tmp_path):
    assert run("query", "delinquency_label", data=worked_dir, output=tmp_path) == 0
    expected = [
        (1, 1, "current"),
        (2, 0, "clean"),
        (3, -1, "undetermined"),
        (4, 1, "history"),
    ]
    assert_same_rows(spark.read.parquet(str(tmp_path)), [*expected, (5, 0, "clean")])
