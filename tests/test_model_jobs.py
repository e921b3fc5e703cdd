"""End-to-end tests for the training and scoring jobs on the sample tables."""

from __future__ import annotations

from datetime import date
from unittest import mock

import pandas as pd
import pytest

from riskledger.errors import ModelNotFoundError, SettingError, TrainingError
from riskledger.jobs import scoring
from riskledger.ml import experiments
from riskledger.ml.forest import ForestParams
from riskledger.queries import features_sql, models, portfolio, streams
from riskledger.sources.predictions import read_predictions
from riskledger.sources.schemas import HISTORY
from riskledger.sources.tables import read_sources, read_table
from tests.portfolios import WORKED_EXAMPLE_LEDGER
from tests.support import (
    assert_same_rows,
    read_csv_parts,
    collect_rows,
    run_sql,
    stop_before_commit,
)

UNDETERMINED_IN_SOURCES = f"FROM ({features_sql.FEATURE_MATRIX}) WHERE estatus_cli = -1"


def auc(y_true: pd.Series, y_score: pd.Series) -> float:
    return (y_score.rank()[y_true == 1].mean() - (y_true.sum() + 1) / 2) / (
        y_true == 0
    ).sum()


def assert_valid_predictions(predictions, data_dir: str, matrix_sql: str) -> None:
    """Assert one valid prediction per client, with a higher mean score for CM clients."""
    matrix = run_sql(data_dir, matrix_sql).to_pandas().set_index("id_cliente")
    actual = predictions.toPandas().set_index("id_cliente")
    assert sorted(actual.index) == sorted(matrix.index)
    assert actual.probabilidad.between(0, 1).all()
    assert (actual.prediccion == (actual.probabilidad >= 0.5)).all()
    means = actual.probabilidad.groupby(
        matrix.filter(like="cm_gpo").sum(axis=1) > 0
    ).mean()
    assert means[True] > means[False]


def test_untuned_forest_overfits_but_generalises(spark, large_dir):
    folds = models.cross_validate_forest(spark, large_dir).toPandas()
    assert (folds.n_train + folds.n_validation == folds.n_validation.sum()).all()
    assert folds.mean_train_accuracy[0] >= 0.9
    assert 0.72 <= folds.mean_validation_accuracy[0] <= 0.9


def test_batch_and_streaming_scores_match(spark, medium_dir):
    batch = models.score_clients(spark, medium_dir)
    assert_valid_predictions(batch, medium_dir, features_sql.SCORING_FEATURES)
    streamed = streams.stream_client_scores(spark, medium_dir).select(*batch.columns)
    assert sorted(collect_rows(streamed)) == sorted(collect_rows(batch))


def test_predict_delinquency_scores_undetermined_clients(spark, medium_dir):
    predictions = models.predict_delinquency(spark, medium_dir)
    assert_valid_predictions(predictions, medium_dir, UNDETERMINED_IN_SOURCES)


def test_predict_scores_from_exported_ledger_files(spark, worked_dir, tmp_path):
    paths = [str(tmp_path / name) for name in ("ledger", "model", "predictions")]
    with mock.patch.object(scoring, "score_ledger") as mock_score:
        scoring.predict(read_sources(spark, worked_dir), *paths)
    ledger_files = {part.as_uri() for part in (tmp_path / "ledger").glob("part-*")}
    assert (
        ledger_files and set(mock_score.call_args.args[0].inputFiles()) == ledger_files
    )


def test_predict_keeps_ledger_when_model_is_missing(spark, worked_dir, tmp_path):
    paths = [str(tmp_path / name) for name in ("ledger", "model", "predictions")]
    with pytest.raises(ModelNotFoundError):
        scoring.predict(read_sources(spark, worked_dir), *paths)
    assert len(read_csv_parts(tmp_path / "ledger")) == len(WORKED_EXAMPLE_LEDGER)
    assert not (tmp_path / "predictions").exists()


def test_invalid_settings_raise_before_any_write(spark, worked_dir, tmp_path):
    sources = read_sources(spark, worked_dir)
    path = str(tmp_path / "out")
    with pytest.raises(SettingError, match="threshold"):
        scoring.run_initial_scoring(sources, path, threshold=50)
    with pytest.raises(SettingError, match="replace the ledger"):
        scoring.predict(sources, path, str(tmp_path / "model"), f"{path}/")
    assert not any(tmp_path.iterdir())


def test_interrupted_initial_scoring_resumes_with_same_results(
    spark, medium_dir, tmp_path
):
    expected = models.first_run_train_and_score(spark, medium_dir)
    assert_valid_predictions(expected, medium_dir, UNDETERMINED_IN_SOURCES)
    scoring_clients = portfolio.model_coverage(spark, medium_dir).where(
        "outcome = 'scoring'"
    )
    assert_same_rows(
        scoring_clients.select("id_cliente"), expected.select("id_cliente")
    )

    # Simulate partial output left by interrupted writes.
    for stage in ("ledger", "predictions"):
        (tmp_path / stage).mkdir()
        (tmp_path / stage / "part-00000.csv").write_text("id_cliente,dias\n1,")
    sources = read_sources(spark, medium_dir)
    output_dir = str(tmp_path)
    with stop_before_commit():
        scoring.run_initial_scoring(sources, output_dir)
    with mock.patch.object(scoring, "export_ledger", side_effect=AssertionError):
        scoring_failure = mock.patch.object(
            scoring, "score_ledger", side_effect=OSError
        )
        with scoring_failure, pytest.raises(OSError):
            scoring.run_initial_scoring(sources, output_dir)
        with mock.patch.object(
            scoring, "train_with_setting", side_effect=AssertionError
        ):
            resumed = scoring.run_initial_scoring(sources, output_dir)
    with mock.patch.object(scoring, "score_ledger", side_effect=AssertionError):
        rerun = scoring.run_initial_scoring(sources, output_dir)
    for result in (
        resumed,
        rerun,
        read_predictions(spark, str(tmp_path / "predictions")),
    ):
        assert sorted(collect_rows(result)) == sorted(collect_rows(expected))

    # A ledger newer than the model triggers retraining.
    (tmp_path / "ledger" / "_SUCCESS").touch()
    with stop_before_commit():
        scoring.run_initial_scoring(sources, output_dir)


def test_initial_scoring_raises_when_training_fails(spark, worked_dir, tmp_path):
    with pytest.raises(TrainingError):
        scoring.run_initial_scoring(read_sources(spark, worked_dir), str(tmp_path))


def test_holdout_report_covers_test_set_and_beats_majority_baseline(spark, medium_dir):
    report = models.holdout_report(spark, medium_dir).toPandas()
    test = models.train_test_split(spark, medium_dir).where("split = 'test'")
    assert_same_rows(
        test.groupBy("estatus_cli").count(), zip(report.estatus_cli, report.support)
    )
    assert report.accuracy[0] > report.support.max() / report.support.sum()


def test_window_search_uses_clients_with_enough_history(spark, medium_dir):
    results = models.window_setting_search(spark, medium_dir).toPandas()
    last_days = f"""SELECT max(dias_desde_ingreso) AS day FROM ({features_sql.TRAINING_ROWS})
                    GROUP BY id_cliente"""
    days = run_sql(medium_dir, last_days).to_pandas().day
    assert len(results) == 12 and results.test_auc.between(0.6, 0.95).all()
    for row in results.itertuples():
        assert row.n_clients == (days >= row.window_days + row.blackout_days).sum()
        assert row.n_features == 6 * row.window_days // row.bucket_days


def test_backtest_trains_only_on_labels_known_at_cutoff(spark):
    # Payments predict default in January; the relationship is reversed in all later snapshots.
    months = "array(DATE '2024-01-31', DATE '2024-02-29', DATE '2024-04-30')"
    zero_features = (
        f"0D AS {name}" for name in features_sql.FEATURES if name != "pag_gpo_0"
    )
    snapshots = spark.range(1000).selectExpr(
        f"{months}[CASE WHEN id < 100 THEN 0 WHEN id < 900 THEN 1 ELSE 2 END] AS cutoff",
        "id AS id_cliente",
        "double(id % 2) AS pag_gpo_0",
        "int((id % 2 = 1) = (id < 100)) AS defaulted",
        *zero_features,
    )
    cutoffs = [date(2024, 2, 29), date(2024, 4, 30)]
    results = experiments.backtest(snapshots, cutoffs, ForestParams(2, "all", 3))
    assert collect_rows(results) == [
        (cutoffs[0], 0, 800, 400, None),
        (cutoffs[1], 100, 100, 50, 0.0),
    ]


def test_backtest_uses_point_in_time_snapshots(spark, medium_dir):
    snapshots = run_sql(medium_dir, features_sql.POINT_IN_TIME_FEATURES).to_pandas()
    results = collect_rows(models.out_of_time_backtest(spark, medium_dir))
    assert [row[0].month for row in results] == [6, 7, 8, 9]
    for cutoff, n_train, n_test, n_defaulted, test_auc in results:
        test = snapshots[snapshots.cutoff == cutoff]
        n_matured = sum(
            (cutoff - snapshot_date).days >= 90 for snapshot_date in snapshots.cutoff
        )
        assert (n_train, n_test, n_defaulted) == (
            n_matured,
            len(test),
            test.defaulted.sum(),
        )
        assert test_auc > 0.55


def test_backtest_returns_null_auc_on_empty_tables(spark, empty_dir):
    assert {
        row[1:] for row in collect_rows(models.out_of_time_backtest(spark, empty_dir))
    } == {(0, 0, 0, None)}
