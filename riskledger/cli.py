"""Find the credit accounts that are likely to become delinquent."""

from __future__ import annotations

import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence
from datetime import date
from functools import partial

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from riskledger.config import DEFAULT_THRESHOLD, TRAINING_WINDOW, FeatureWindow, Rules
from riskledger.errors import InputError, RiskLedgerError
from riskledger.jobs import cleaning, scoring, training
from riskledger.jobs.features import FeatureStore, write_snapshots
from riskledger.jobs.ingestion import SourceStore, import_csv_sources
from riskledger.jobs.latest_scores import LatestScoreStore
from riskledger.jobs.ledger import LedgerStore, export_ledger
from riskledger.jobs.recurring import ScoredPortfolioStore
from riskledger.ml.calibration import (
    fit_calibration,
    load_calibration,
    save_calibration,
)
from riskledger.plans.accounts import build_accounts
from riskledger.plans.scores import (
    apply_threshold,
    build_labelled_scores,
    get_valid_scores,
)
from riskledger.queries import catalogue
from riskledger.session import build_session, create_small_dataframe
from riskledger.sources import deliveries, schemas
from riskledger.sources.csv_files import read_csv_sources, write_csv
from riskledger.sources.ledger_files import read_ledger_files
from riskledger.sources.predictions import write_predictions
from riskledger.sources.tables import (
    Sources,
    read_sources,
    read_table,
    read_tables,
    write_table,
)
from riskledger.streaming.alerts import RiskAlerts
from riskledger.streaming.arrivals import (
    process_available,
    build_stream_writer,
    read_stream,
)
from riskledger.streaming.branch_totals import BranchDailyTotals
from riskledger.streaming.client_scores import ClientScores
from riskledger.streaming.client_state import ClientState
from riskledger.streaming.ledger import TransactionLedger

_SOURCE_FORMATS = ("csv", "parquet", "ingested")
_STREAMS = ("ledger", "branch-totals", "client-state", "client-scores", "alerts")

_OPTIONS = {
    "--deliveries": {
        "required": True,
        "help": "folder of <delivery number>/<file name>",
    },
    "--sources": {"required": True, "help": "folder that holds the four sources"},
    "--format": {
        "choices": _SOURCE_FORMATS,
        "default": "csv",
        "help": "form of the sources",
    },
    "--day-first": {"action": "store_true", "help": "also accept day/month/year dates"},
    "--quarantine": {"help": "folder that takes the CSV records left out, as Parquet"},
    "--data": {"required": True, "help": "folder of Parquet tables"},
    "--store": {"required": True, "help": "folder in which the job keeps its tables"},
    "--ledger": {"required": True, "help": "where to write the ledger"},
    "--no-label": {"action": "store_true", "help": "leave the label out of the ledger"},
    "--no-branch": {
        "action": "store_true",
        "help": "leave the branch out of the ledger",
    },
    "--ledger-files": {
        "required": True,
        "nargs": "+",
        "help": "ledger CSV files or folders",
    },
    "--model": {"required": True, "help": "folder of the model"},
    "--window-days": {"type": int, "default": TRAINING_WINDOW.window_days},
    "--blackout-days": {"type": int, "default": TRAINING_WINDOW.blackout_days},
    "--bucket-days": {"type": int, "default": TRAINING_WINDOW.bucket_days},
    "--max-fit-rows": {
        "type": int,
        "default": None,
        "help": "for the untuned forest; else all",
    },
    "--cutoffs": {
        "required": True,
        "nargs": "+",
        "type": date.fromisoformat,
        "help": "ISO dates",
    },
    "--calibration": {
        "help": "store of the calibrate command; adds each score's calibrated rate"
    },
    "--predictions": {"required": True, "help": "where to write the predictions"},
    "--threshold": {
        "type": float,
        "default": DEFAULT_THRESHOLD,
        "help": "lowest score to flag",
    },
    "--clients": {"required": True, "nargs": "+", "type": int, "help": "client ids"},
    "--tag": {"help": "name of the load; one that was applied before is skipped"},
    "stream": {"choices": _STREAMS},
    "--with-model": {"help": "folder of the model, for client-scores"},
    "--every": {"help": "keep running at this interval, such as '5 minutes'"},
    "name": {
        "choices": sorted(catalogue()),
        "metavar": "name",
        "help": "one of: %(choices)s",
    },
    "--output": {
        "help": "new folder for the result as Parquet; without it, the first rows show"
    },
}
_SOURCE_OPTIONS = ("--sources", "--format", "--day-first", "--quarantine")
_LEDGER_FILE_OPTIONS = ("--ledger-files", "--quarantine")
_TABLE_OPTIONS = ("--data", "--day-first")
_WINDOW_OPTIONS = ("--window-days", "--blackout-days", "--bucket-days")
_PUBLISH_OPTIONS = ("--model", "--predictions", "--threshold")


def validate(spark: SparkSession, args: Namespace) -> None:
    """List the delivered CSV files that have validation errors, without loading any."""
    parsed_df = deliveries.parse_deliveries(
        deliveries.read_delivery_folder(spark, args.deliveries)
    )
    _write_or_show(
        deliveries.summarize_file_statuses(parsed_df).where(
            "status != 'ok' OR n_rejected > 0"
        ),
        args,
    )


def ingest(spark: SparkSession, args: Namespace) -> None:
    """Load new deliveries into typed tables and quarantine invalid records."""
    store = SourceStore(spark, args.store)
    store.apply_folder(args.deliveries)
    store.files().groupBy("status").count().show()


def import_csv(spark: SparkSession, args: Namespace) -> None:
    """Convert the four CSV sources to Parquet tables, with rows numbered in file order."""
    import_csv_sources(spark, args.sources, args.data, args.quarantine)


def ledger(spark: SparkSession, args: Namespace) -> None:
    """Build the event ledger from the four sources and write it as CSV."""
    column_options = {
        "with_label": not args.no_label,
        "with_branch": not args.no_branch,
    }
    export_ledger(
        _load_sources(spark, args), args.ledger, rules=_rules(args), **column_options
    )


def train(spark: SparkSession, args: Namespace) -> None:
    """Tune, evaluate and store a model from ledger files."""
    rows = _load_ledger_rows(spark, args)
    result = training.train(
        rows, args.model, _window(args), max_fit_rows=args.max_fit_rows
    )
    for title, rows in result.model.reports.items():
        print(f"\n{title}\n{pd.DataFrame(rows).to_string(index=False)}")


def retrain(spark: SparkSession, args: Namespace) -> None:
    """Fit a candidate model on ledger files, and promote it if it outperforms the stored model."""
    training.retrain(_load_ledger_rows(spark, args), args.model)


def score(spark: SparkSession, args: Namespace) -> None:
    """Score the undetermined clients in ledger files with a stored model."""
    calibration_df = _load_optional_calibration(spark, args)
    ledger_df = _load_ledger_rows(spark, args)
    scoring.score_ledger(
        ledger_df, args.model, args.predictions, args.threshold, calibration_df
    )


def predict(spark: SparkSession, args: Namespace) -> None:
    """Write the ledger from the four sources, then score it with a stored model."""
    calibration_df = _load_optional_calibration(spark, args)
    paths = (args.ledger, args.model, args.predictions)
    scoring.predict(
        _load_sources(spark, args), *paths, args.threshold, _rules(args), calibration_df
    )


def first_run(spark: SparkSession, args: Namespace) -> None:
    """Build the ledger, train on it and score it, resuming an interrupted run."""
    sources = _load_sources(spark, args)
    scoring.run_initial_scoring(
        sources, args.store, args.threshold, _window(args), rules=_rules(args)
    )


def deliver(spark: SparkSession, args: Namespace) -> None:
    """Merge new deliveries into the ledger built from Parquet sources, and publish predictions."""
    portfolio = ScoredPortfolioStore(
        spark, args.model, args.store, args.threshold, _rules(args)
    )
    portfolio.open(read_sources(spark, args.data))
    portfolio.deliver_folder(args.deliveries).groupBy("action").count().show()
    write_csv(portfolio.predictions(), args.predictions)


def merge_ledger(spark: SparkSession, args: Namespace) -> None:
    """Merge a load of new and late-arriving source rows into a stored ledger."""
    LedgerStore(spark, args.store, _rules(args)).apply(
        read_sources(spark, args.data), args.tag
    )


def preview_load(spark: SparkSession, args: Namespace) -> None:
    """List what a load would change in a stored ledger, per client, without merging it."""
    store = LedgerStore(spark, args.store, _rules(args))
    _write_or_show(store.preview(read_sources(spark, args.data)), args)


def statements(spark: SparkSession, args: Namespace) -> None:
    """List the given clients' events in a stored ledger, with their running balance."""
    clients_df = create_small_dataframe(
        spark, [(client_id,) for client_id in args.clients], "id_cliente bigint"
    )
    _write_or_show(LedgerStore(spark, args.store).statements(clients_df), args)


def refresh_features(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update the stored training features from unprocessed ledger files."""
    store = FeatureStore(spark, args.store, _window(args))
    store.apply(_load_ledger_rows(spark, args))


def snapshots(spark: SparkSession, args: Namespace) -> None:
    """Write point-in-time features for each cut-off, overwriting only those partitions."""
    write_snapshots(
        _load_sources(spark, args), args.cutoffs, args.store, rules=_rules(args)
    )


def rejects(spark: SparkSession, args: Namespace) -> None:
    """Write every source row excluded from the ledger to a new folder, with the reason."""
    cleaning.quarantine_rejects(_load_sources(spark, args), args.store, _rules(args))


def publish_runs(spark: SparkSession, args: Namespace) -> None:
    """Apply the threshold to past scores and publish each run as CSV, replacing only those runs."""
    valid_scores_df = get_valid_scores(
        read_table(spark, args.data, schemas.PAST_SCORES)
    )
    write_predictions(
        apply_threshold(valid_scores_df, args.threshold), args.predictions
    )


def latest_scores(spark: SparkSession, args: Namespace) -> None:
    """Upsert past scores into the stored table of each client's current score, and list it."""
    store = LatestScoreStore(spark, args.store, args.threshold)
    store.apply_runs(read_table(spark, args.data, schemas.PAST_SCORES))
    _write_or_show(store.read(), args)


def calibrate(spark: SparkSession, args: Namespace) -> None:
    """Fit and save a calibration from past scores to observed delinquency rates."""
    table_names = schemas.PAST_SCORES, schemas.MASTER, schemas.CHANGES
    scores_df, master_df, changes_df = read_tables(spark, args.data, *table_names)
    labelled_df = build_labelled_scores(
        get_valid_scores(scores_df), build_accounts(master_df, changes_df, _rules(args))
    )
    save_calibration(fit_calibration(labelled_df), args.store)


def stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job: process available data and stop, or keep running with --every."""
    writer = _build_stream_writer(spark, args)
    if args.every:
        writer.trigger(processingTime=args.every).start().awaitTermination()
    else:
        process_available(writer)


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query on a folder of Parquet tables."""
    _write_or_show(catalogue()[args.name](spark, args.data), args)


_COMMANDS = {
    validate: ("--deliveries", "--output"),
    ingest: ("--deliveries", "--store"),
    import_csv: ("--sources", "--data", "--quarantine"),
    ledger: (*_SOURCE_OPTIONS, "--ledger", "--no-label", "--no-branch"),
    train: (*_LEDGER_FILE_OPTIONS, "--model", *_WINDOW_OPTIONS, "--max-fit-rows"),
    retrain: (*_LEDGER_FILE_OPTIONS, "--model"),
    score: (*_LEDGER_FILE_OPTIONS, *_PUBLISH_OPTIONS, "--calibration"),
    predict: (*_SOURCE_OPTIONS, "--ledger", *_PUBLISH_OPTIONS, "--calibration"),
    first_run: (*_SOURCE_OPTIONS, "--store", "--threshold", *_WINDOW_OPTIONS),
    deliver: (*_TABLE_OPTIONS, "--deliveries", "--store", *_PUBLISH_OPTIONS),
    merge_ledger: (*_TABLE_OPTIONS, "--store", "--tag"),
    preview_load: (*_TABLE_OPTIONS, "--store", "--output"),
    statements: ("--store", "--clients", "--output"),
    refresh_features: (*_LEDGER_FILE_OPTIONS, "--store", *_WINDOW_OPTIONS),
    snapshots: (*_SOURCE_OPTIONS, "--cutoffs", "--store"),
    rejects: (*_SOURCE_OPTIONS, "--store"),
    publish_runs: ("--data", "--predictions", "--threshold"),
    latest_scores: ("--data", "--store", "--threshold", "--output"),
    calibrate: (*_TABLE_OPTIONS, "--store"),
    stream: (
        "stream",
        *_TABLE_OPTIONS,
        "--store",
        "--with-model",
        "--threshold",
        "--every",
    ),
    query: ("name", "--data", "--output"),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("riskledger").setLevel(logging.INFO)
    try:
        args.command(build_session(), args)
    except RiskLedgerError as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="riskledger", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command, options in _COMMANDS.items():
        name = command.__name__.replace("_", "-")
        help_text = command.__doc__
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(command=command)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    return parser


def _write_or_show(df: DataFrame, args: Namespace) -> None:
    if args.output:
        write_table(df, args.output)
    else:
        df.show(truncate=False)


def _load_sources(spark: SparkSession, args: Namespace) -> Sources:
    if args.format == "csv":
        return read_csv_sources(spark, args.sources, args.quarantine)
    if args.format == "ingested":
        return SourceStore(spark, args.sources).sources()
    return read_sources(spark, args.sources)


def _load_ledger_rows(spark: SparkSession, args: Namespace) -> DataFrame:
    return read_ledger_files(spark, args.ledger_files, args.quarantine)


def _load_optional_calibration(
    spark: SparkSession, args: Namespace
) -> DataFrame | None:
    return load_calibration(spark, args.calibration) if args.calibration else None


def _rules(args: Namespace) -> Rules:
    return Rules(day_first_dates=args.day_first)


def _window(args: Namespace) -> FeatureWindow:
    return FeatureWindow(args.window_days, args.blackout_days, args.bucket_days)


def _build_stream_writer(spark: SparkSession, args: Namespace) -> DataStreamWriter:
    load_table = partial(read_table, spark, args.data)
    load_stream = partial(read_stream, spark, args.data)
    store_dir, rules = args.store, _rules(args)
    if args.stream == "ledger":
        ledger_sink = TransactionLedger(
            load_table(schemas.MASTER), load_table(schemas.CHANGES), store_dir, rules
        )
        return build_stream_writer(
            ledger_sink.events(
                load_stream(schemas.VOUCHERS), load_stream(schemas.PAYMENTS)
            ),
            ledger_sink,
        )
    if args.stream == "branch-totals":
        totals = BranchDailyTotals(load_table(schemas.MASTER), store_dir, rules)
        return build_stream_writer(load_stream(schemas.PAYMENTS), totals)
    if args.stream == "client-state":
        state = ClientState(load_table(schemas.MASTER), store_dir, rules)
        return build_stream_writer(load_stream(schemas.CHANGES), state)
    if args.stream == "alerts":
        alerts = RiskAlerts(spark, store_dir, args.threshold)
        return build_stream_writer(load_stream(schemas.PAST_SCORES), alerts)
    if not args.with_model:
        raise InputError("The client-scores stream needs --with-model")
    scores = ClientScores(spark, args.with_model, store_dir, args.threshold)
    return build_stream_writer(load_stream(schemas.HISTORY), scores)
