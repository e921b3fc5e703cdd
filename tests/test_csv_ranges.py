"""Tests for splitting multiline CSV files into byte ranges. The malformed files are synthetic."""

from __future__ import annotations

import csv
import gzip
import io
import random

import pytest

from riskledger.sources import csv_ranges
from riskledger.sources.csv_files import read_csv_source
from riskledger.sources.csv_ranges import read_records
from riskledger.sources.ledger_files import read_ledger_files
from riskledger.sources.schemas import CHANGES, SOURCE_COLUMNS, VOUCHERS
from tests.support import assert_same_rows, collect_rows, spark_settings, task_metrics

VOUCHER_HEADER = "id_cliente,fecha_vale,tipo,total\n"
NOTES = [
    "plain",
    'a "quoted" word, and\na second line',
    "looks like records:\n1,2024-01-01,1,2,x,ACTIVO,ACTIVO\n2,2024-01-01,1,2,x,ACTIVO,BAJA\n",
    "\n\n",
    '"\n"',
    "windows\r\nand old\rendings",
    " año 東京\n ",
    "a line\n" * 700,
]


def override_split_size(spark, size: str):
    return spark_settings(spark, {"spark.sql.files.maxPartitionBytes": size})


def parse_csv(text: str) -> list[list[str]]:
    return [fields for fields in csv.reader(io.StringIO(text, newline="")) if fields]


@pytest.mark.parametrize("line_end", ["\n", "\r\n", "\r"])
def test_parallel_read_preserves_rows_and_order(spark, tmp_path, line_end):
    notes = random.Random(1).choices(NOTES, [30] * 7 + [1], k=1500)
    with open(
        tmp_path / f"{CHANGES}.csv", "w", newline="", encoding="utf-8-sig"
    ) as file:
        records = (
            (n, "2024-01-01", 1, 2, note, "", "BAJA") for n, note in enumerate(notes)
        )
        csv.writer(file, lineterminator=line_end).writerows(
            [SOURCE_COLUMNS[CHANGES], *records]
        )
    with override_split_size(spark, "4k"), task_metrics(
        spark, tmp_path / "events"
    ) as tasks:
        changes = read_csv_source(spark, str(tmp_path), CHANGES)
    actual = changes.orderBy("seq").select("id_cliente", "motivo", "nuevo_estatus_cli")
    assert collect_rows(actual) == [(n, note, "BAJA") for n, note in enumerate(notes)]
    assert changes.select("seq.split").distinct().count() > 20
    assert max(task.rows_written for task in tasks) < len(notes) / 10


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize("line_end", ["\n", "\r"])
def test_record_boundaries_match_sequential_reader_with_random_quotes(
    spark, tmp_path, line_end
):
    rng, expected = random.Random(2), {}
    for index, quote_weight in enumerate([1, 3, 9, 30]):
        body = "".join(rng.choices('"\n,\ra', [quote_weight, 12, 6, 1, 9], k=1500))
        # The suffix closes any open quoted field and never opens a new one.
        text = f'\n\n"the\nheader"\n{body}a"\n'
        (tmp_path / f"{index}.csv").write_text(text, newline="")
        expected[f"{index}.csv"] = parse_csv(text)[1:]
    with override_split_size(spark, "120"):
        records = read_records(
            spark, [str(tmp_path / name) for name in expected], line_end
        )
    actual = {name: [] for name in expected}
    for name, record in collect_rows(
        records.orderBy("seq").select("seq.file", "record")
    ):
        [fields] = parse_csv(record)
        actual[name].append(fields)
    assert actual == expected


def test_file_with_cr_line_endings_is_split_across_tasks(spark, tmp_path):
    records = "".join(f'{n},,"two\nlines",1\n' for n in range(3000))
    text = f"{VOUCHER_HEADER}{records}".replace("\n", "\r")
    (tmp_path / f"{VOUCHERS}.csv").write_text(text, newline="")
    with override_split_size(spark, "4k"), task_metrics(
        spark, tmp_path / "events"
    ) as tasks:
        vouchers = read_csv_source(spark, str(tmp_path), VOUCHERS)
    actual = vouchers.orderBy("seq").select("id_cliente", "tipo")
    assert collect_rows(actual) == [(n, "two\rlines") for n in range(3000)]
    assert max(task.rows_written for task in tasks) < 300


def test_large_multiline_ledger_files_are_read_in_blocks(spark, tmp_path):
    records = "".join(f'{n},1,"line\n{n}",2,3\n' for n in range(30_000))
    text = f"id_cliente,dias_desde_ingreso,evento,monto,limite\n{records}"
    (tmp_path / "packed.csv.gz").write_bytes(gzip.compress(text.encode()))
    (tmp_path / "old mac.csv").write_text(text.replace("\n", "\r"), newline="")
    ledger = read_ledger_files(spark, [str(path) for path in tmp_path.iterdir()])
    expected = [(n, f"line{line_end}{n}") for n in range(30_000) for line_end in "\n\r"]
    assert_same_rows(ledger.select("id_cliente", "evento"), expected)


@pytest.mark.parametrize("ending", ["", '",5\n9,,DV,9\n'])
def test_unclosed_quote_is_quarantined_in_chunks(
    spark, tmp_path, monkeypatch, caplog, ending
):
    monkeypatch.setattr(csv_ranges, "MAX_RECORD_BYTES", 3000)
    malformed = '2,,"DV,2\n' + "3,,DV,3\n" * 500
    (tmp_path / f"{VOUCHERS}.csv").write_text(
        f"{VOUCHER_HEADER}1,,DV,1\n{malformed}{ending}"
    )
    with override_split_size(spark, "1k"):
        vouchers = read_csv_source(
            spark, str(tmp_path), VOUCHERS, str(tmp_path / "quarantine")
        )
    assert_same_rows(vouchers.select("id_cliente"), [(1,), (9,)] if ending else [(1,)])
    chunks = collect_rows(
        spark.read.parquet(str(tmp_path / "quarantine" / VOUCHERS)).select("text")
    )
    assert sorted("".join(text for (text,) in chunks)) == sorted(malformed + ending[:3])
    assert len(chunks) > 3 and "unclosed_quote" in caplog.text
