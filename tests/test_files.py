"""Tests for ledger file I/O and publishing predictions. The malformed files are synthetic."""

from __future__ import annotations

import gzip
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from riskledger.errors import InputError, OutputError
from riskledger.jobs.ledger import export_ledger
from riskledger.plans.scores import apply_threshold, get_valid_scores
from riskledger.sources.csv_files import inspect_files, read_csv_source
from riskledger.sources.ledger_files import read_ledger_files
from riskledger.sources.predictions import read_predictions, write_predictions
from riskledger.sources.schemas import PAST_SCORES, VOUCHERS
from riskledger.sources.tables import read_sources, write_table
from tests.portfolios import WORKED_EXAMPLE_LEDGER
from tests.support import (
    assert_same_rows,
    make_dataframe,
    read_csv_parts,
    spark_settings,
)

JULY = date(2024, 7, 31)
AUGUST = date(2024, 8, 31)
LEDGER_HEADER = "id_cliente,dias_desde_ingreso,evento,monto,limite\n"


def test_unions_mixed_schemas_and_skips_unreadable_files(
    spark, worked_dir, tmp_path, caplog
):
    readable = {
        "año 2023+.csv": "id_cliente,diasDesdeIngreso,evento,monto,limite,estatus_cli,Sucursal\r\n"
        '7,3.0,PAG,1.5,100.0,1.0," Plaza ""Sol"", 2 "\r\n7,3,NA,,100,,N/A\r\n',
        "bare.csv": 'limite,monto,evento,dias_desde_ingreso,id_cliente,x\n5,4,"a\nb",2,8,y\n',
    }
    unreadable = {
        "empty.csv": "",
        "other.csv": "a,b\n1,2\n",
        "corrupt.csv.gz": "no gzip",
    }
    for name, text in (readable | unreadable).items():
        (tmp_path / name).write_bytes(text.encode())
    export_ledger(read_sources(spark, worked_dir), str(tmp_path / "export"))

    names = [*readable, *unreadable, "missing.csv", "export"]
    ledger = read_ledger_files(spark, [str(tmp_path / name) for name in names])
    expected = [
        (7, 3, "PAG", Decimal("1.5"), 100, 1, ' Plaza "Sol", 2 ', "año 2023+.csv"),
        (7, 3, None, None, 100, None, None, "año 2023+.csv"),
        (8, 2, "a\nb", 4, 5, None, None, "bare.csv"),
        *((*row, "export") for row in WORKED_EXAMPLE_LEDGER),
    ]
    assert_same_rows(
        ledger, [(*row[:-1], f"file:{tmp_path / row[-1]}") for row in expected]
    )
    assert all(name in caplog.text for name in [*unreadable, "missing.csv"])


def make_ledger_csv(client_ids: range) -> str:
    return LEDGER_HEADER + "".join(
        f"{client_id},1,PAG,{client_id * 7919 % 1000},9\n" for client_id in client_ids
    )


def test_file_truncated_after_header_is_skipped_entirely(spark, tmp_path, caplog):
    compressed = gzip.compress(make_ledger_csv(range(100, 50_000)).encode())
    (tmp_path / "half.csv.gz").write_bytes(compressed[: len(compressed) // 2])
    (tmp_path / "sound.csv.gz").write_bytes(
        gzip.compress(make_ledger_csv(range(1)).encode())
    )
    (tmp_path / "plain [1].csv").write_text(
        "\ufeff" + make_ledger_csv(range(1, 3)), encoding="utf-8"
    )
    ledger = read_ledger_files(spark, [str(path) for path in tmp_path.iterdir()])
    assert_same_rows(ledger.select("id_cliente"), [(0,), (1,), (2,)])
    assert "half.csv.gz is damaged" in caplog.text


@pytest.mark.parametrize("note", ["DV", '"in two\nlines"'])
def test_quarantines_records_with_extra_fields_or_invalid_numbers(
    spark, tmp_path, caplog, note
):
    invalid_lines = [
        "1,2024-01-01,DV,1,200.50",
        "2,2024-01-01,DV,$1200",
        "x,2024-01-01,DV,3",
    ]
    valid_lines = [f"4,,{note},NA", "5,2024-01-01", "6,,DV,6"]
    lines = ["id_cliente,fecha_vale,tipo,total", *invalid_lines, *valid_lines]
    (tmp_path / f"{VOUCHERS}.csv").write_text("\n".join(lines))
    vouchers = read_csv_source(
        spark, str(tmp_path), VOUCHERS, str(tmp_path / "quarantine")
    )
    assert_same_rows(
        vouchers.select("id_cliente", "total"), [(4, None), (5, None), (6, 6)]
    )
    reasons = ["extra_fields", "bad_total", "bad_id_cliente"]
    quarantined_df = spark.read.parquet(str(tmp_path / "quarantine" / VOUCHERS))
    assert_same_rows(
        quarantined_df.select("reason", "text"), zip(reasons, invalid_lines)
    )
    assert all(reason in caplog.text for reason in reasons)


def test_files_are_split_with_or_without_quoted_line_breaks(spark, tmp_path):
    source_dir = tmp_path / f"{VOUCHERS}.csv"
    source_dir.mkdir()
    for name, value in {"plain": "DV", "stray": '5" x', "broken": '"a\nb"'}.items():
        (source_dir / name).write_text(
            "id_cliente,fecha_vale,tipo,total\n" + f"1,,{value},1\n" * 2000
        )
    with spark_settings(spark, {"spark.sql.files.maxPartitionBytes": "8k"}):
        vouchers = read_csv_source(spark, str(tmp_path), VOUCHERS)
    splits = vouchers.groupBy("seq.file", "tipo").agg(F.max("seq.split").alias("last"))
    expected = [
        ("plain", "DV", True),
        ("stray", '5" x', True),
        ("broken", "a\nb", True),
    ]
    assert_same_rows(splits.selectExpr("file", "tipo", "last > 0"), expected)
    assert vouchers.count() == 6000


def test_hundreds_of_files_are_inspected_in_one_pass(spark, tmp_path):
    files = [tmp_path / f"{index}.csv" for index in range(300)]
    for index, file in enumerate(files):
        file.write_text(make_ledger_csv(range(index, index + 1)))
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "inspection")
    try:
        assert len(inspect_files(spark, list(map(str, files)))) == 300
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert len(sc.statusTracker().getJobIdsForGroup("inspection")) <= 4
    ledger = read_ledger_files(spark, list(map(str, files)))
    assert ledger.select("archivo").distinct().count() == 300


def test_reading_fails_if_no_ledger_is_readable(spark, tmp_path):
    with pytest.raises(InputError, match="None of the 1 ledger files"):
        read_ledger_files(spark, [str(tmp_path / "missing.csv")])


def predictions(spark, scores: list[tuple], threshold: float = 0.5):
    return apply_threshold(
        get_valid_scores(make_dataframe(spark, PAST_SCORES, scores)), threshold
    )


def test_publishing_run_overwrites_only_its_partition(spark, tmp_path):
    initial_scores = [(1, JULY, 0.5), (2, JULY, 0.1 + 0.2), (1, AUGUST, 0.9)]
    write_predictions(predictions(spark, initial_scores), str(tmp_path))
    write_predictions(
        predictions(spark, [(2, AUGUST, 0.25)], threshold=0.25), str(tmp_path)
    )
    published = sorted(map(tuple, read_predictions(spark, str(tmp_path)).collect()))
    assert published == [
        (1, 1, 0.5, JULY),
        (2, 0, 0.1 + 0.2, JULY),
        (2, 1, 0.25, AUGUST),
    ]
    august_rows = read_csv_parts(tmp_path / f"fecha_corrida={AUGUST}")
    assert august_rows == [
        {"id_cliente": "2", "prediccion": "1", "probabilidad": "0.25"}
    ]


def test_empty_predictions_preserve_existing_output(spark, tmp_path, caplog):
    for scores in ([(1, JULY, 0.75)], [(1, JULY, None)]):
        write_predictions(
            predictions(spark, scores).drop("fecha_corrida"), str(tmp_path)
        )
    assert_same_rows(read_predictions(spark, str(tmp_path)), [(1, 1, 0.75)])
    assert "no predictions" in caplog.text


@pytest.mark.parametrize("target", ["", "ventas.csv"])
def test_export_does_not_overwrite_unrelated_files(spark, worked_dir, tmp_path, target):
    (tmp_path / "ventas.csv").write_text("keep")
    with pytest.raises(OutputError):
        export_ledger(read_sources(spark, worked_dir), str(tmp_path / target))
    with pytest.raises(OutputError):
        write_table(spark.range(1), str(tmp_path / target))
    assert [path.read_text() for path in tmp_path.iterdir()] == ["keep"]
