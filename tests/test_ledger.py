"""Tests for ledger logic on hand-computed examples, source reading and ledger export."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from riskledger.config import Rules
from riskledger.errors import InputError
from riskledger.jobs import cleaning
from riskledger.jobs.ledger import export_ledger
from riskledger.plans.ledger import build_ledger
from riskledger.sources.csv_files import read_csv_source, read_csv_sources
from riskledger.sources.schemas import (
    CHANGES,
    MASTER,
    PAYMENTS,
    SOURCE_COLUMNS,
    VOUCHERS,
)
from riskledger.sources.tables import read_sources, read_table
from tests.portfolios import WORKED_EXAMPLE, WORKED_EXAMPLE_LEDGER
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    read_csv_parts,
    collect_rows,
    make_sources,
    spark_settings,
    write_csv_sources,
    write_tables,
)

ACCOUNT = (1, 1, "2024-01-01", "ACTIVO", 700, "N")


def get_limits_by_day(spark, changes: list[tuple], days: list[int]) -> list:
    tables = {
        MASTER: [ACCOUNT],
        CHANGES: [
            (i, 1, f"2024-1-{d}", *lim, "", "", "")
            for i, (d, *lim) in enumerate(changes)
        ],
        PAYMENTS: [(day, 1, f"2024-1-{day}", "P", 1) for day in days],
    }
    payments = build_ledger(make_sources(spark, tables)).filter("evento = 'PAG'")
    return [
        limit for _, limit in sorted(collect_rows(payments.select("seq", "limite")))
    ]


def test_ledger_matches_worked_example(spark, worked_dir, tmp_path):
    assert_same_rows(
        export_ledger(read_sources(spark, worked_dir), str(tmp_path)),
        WORKED_EXAMPLE_LEDGER,
    )


def test_opening_limit_uses_first_row_in_file_order(spark):
    assert get_limits_by_day(spark, [(20, 300, 400), (10, 100, 200)], [5, 10, 20]) == [
        300,
        200,
        400,
    ]


def test_null_limit_carries_forward_until_limit_changes(spark):
    changes = [(10, 100, None), (12, 500, 500), (20, None, 300)]
    assert get_limits_by_day(spark, changes, [9, 10, 12, 20]) == [100, None, None, 300]


def test_master_deduplication_keeps_last_date_and_first_attributes(spark):
    tables = {
        MASTER: [ACCOUNT, (2, 1, "2024-01-03", "JURIDICO", 5, "S")],
        PAYMENTS: [(1, 1, "2024-01-02", "P", 1), (2, 1, "2024-01-04", "P", 2)],
    }
    ledger = build_ledger(make_sources(spark, tables))
    assert collect_rows(ledger) == [(PAYMENTS, 2, 1, 1, "PAG", 2, 700, 0, "N")]


def test_source_rules_can_be_overridden(spark, worked_dir):
    rules = Rules(
        payment_codes={},
        voucher_types=("OTRO", "NORMAL"),
        delinquent_statuses=("BLOQUEADO",),
        day_first_dates=True,
    )
    ledger = build_ledger(read_sources(spark, worked_dir), rules)
    events = set(
        collect_rows(ledger.select("id_cliente", "evento", "monto", "estatus_cli"))
    )
    expected = {(1, "Canje Vale", 999, -1), (1, "B", 10, -1), (3, "XX", 7, 1)}
    assert expected | {(5, "Canje Vale", 10, 0)} <= events


@pytest.mark.usefixtures("many_partitions")
def test_export_is_sorted_by_client_day_source_and_file_order(spark, tmp_path):
    client_ids = range(1, 9)
    tables = {
        MASTER: [(c, c, *ACCOUNT[2:]) for c in client_ids],
        CHANGES: [(900 - c, c, "2024-01-02", 0, 2, "", "", "") for c in client_ids],
        VOUCHERS: [(500 - c, c, "2024-01-02", "DV", 3) for c in client_ids],
        PAYMENTS: [
            (seq - c, c, f"2024-01-0{day}", "P", amount)
            for c in client_ids
            for seq, day, amount in ((30, 1, 1), (20, 2, 5), (10, 2, 4))
        ],
    }
    export_ledger(make_sources(spark, tables), str(tmp_path))
    assert len(list(tmp_path.glob("part-*"))) > 1
    actual = [(row["id_cliente"], row["monto"]) for row in read_csv_parts(tmp_path)]
    assert actual == [
        (str(c), f"{amount}.00") for c in client_ids for amount in range(1, 6)
    ]


def test_export_overwrites_previous_output_and_schema(spark, worked_dir, tmp_path):
    required = ["id_cliente", "dias_desde_ingreso", "evento", "monto", "limite"]
    layouts = {
        (True, False): ["estatus_cli"],
        (False, True): ["sucursal"],
        (False, False): [],
    }
    for flags, optional in layouts.items():
        export_ledger(read_sources(spark, worked_dir), str(tmp_path), *flags)
        rows = read_csv_parts(tmp_path)
        assert (len(rows), list(rows[0])) == (
            len(WORKED_EXAMPLE_LEDGER),
            required + optional,
        )


def test_csv_sources_resolve_columns_by_name_and_produce_same_ledger(spark, tmp_path):
    sources = read_csv_sources(spark, write_csv_sources(tmp_path, WORKED_EXAMPLE))
    assert_same_rows(build_ledger(sources).drop("source", "seq"), WORKED_EXAMPLE_LEDGER)


def test_csv_source_preserves_order_across_part_files_and_splits(spark, tmp_path):
    source_dir = tmp_path / "canje_vales.csv"
    source_dir.mkdir()
    for name, ids in (("a.csv", range(50)), ("b.csv", range(50, 900))):
        lines = "".join(f"{i},NA,DV,1\n" for i in ids)
        (source_dir / name).write_text(
            "\ufeffid_cliente,fecha_vale,tipo,total\n" + lines
        )
    with spark_settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        vouchers = read_csv_source(spark, str(tmp_path), VOUCHERS)
        assert vouchers.select("seq.split").distinct().count() > 2
        sorted_rows = collect_rows(vouchers.orderBy("seq").drop("seq"))
    assert sorted_rows == [(i, None, "DV", 1) for i in range(900)]


def test_part_files_with_different_headers_resolve_columns_by_name(spark, tmp_path):
    source_dir = tmp_path / "canje_vales.csv"
    source_dir.mkdir()
    (source_dir / "a.csv").write_text("id_cliente,fecha_vale,tipo,total\n1,,DV,50\n")
    (source_dir / "b.csv").write_text("total,fecha_vale,tipo,id_cliente\n50,,DV,1\n")
    vouchers = read_csv_source(spark, str(tmp_path), VOUCHERS)
    assert_same_rows(vouchers.drop("seq"), [(1, None, "DV", 50)] * 2)


@pytest.mark.parametrize("read", [read_sources, read_csv_sources])
def test_error_reports_missing_source(spark, tmp_path, read):
    with pytest.raises(InputError, match=MASTER):
        read(spark, str(tmp_path))


def test_parquet_columns_are_cast_to_declared_schema(spark, tmp_path):
    row = {
        "monto": 0.29,
        "fecha_pb": date(2024, 1, 2),
        "tipo_pago_bono": "P",
        "id_cliente": "7",
    }
    pq.write_table(
        pa.Table.from_pylist([{**row, "seq": 1}]), tmp_path / f"{PAYMENTS}.parquet"
    )
    expected = [(1, 7, "2024-01-02", "P", Decimal("0.29"))]
    assert collect_rows(read_table(spark, str(tmp_path), PAYMENTS)) == expected


def test_error_reports_missing_column(spark, tmp_path):
    write_tables(tmp_path, {})
    write_csv_sources(tmp_path, dict.fromkeys(SOURCE_COLUMNS, []))
    pq.write_table(
        make_arrow_table(PAYMENTS, []).drop(["monto"]), tmp_path / f"{PAYMENTS}.parquet"
    )
    (tmp_path / f"{PAYMENTS}.csv").write_text(
        "id_cliente,fecha_pb,tipo_pago_bono,Monto\n"
    )
    for read in (read_sources, read_csv_sources):
        with pytest.raises(InputError, match=f"{PAYMENTS}.* lacks .*: monto"):
            read(spark, str(tmp_path))


def test_input_valid_and_rejected_row_counts_reconcile(spark, worked_dir, tmp_path):
    sources = read_sources(spark, worked_dir)
    cleaned = cleaning.write_clean_facts(sources, str(tmp_path / "clean"))
    assert cleaned.counts == {CHANGES: (6, 5), VOUCHERS: (6, 4), PAYMENTS: (6, 6)}

    rejects = cleaning.quarantine_rejects(sources, str(tmp_path / "rejects"))
    assert sum(count.kept for count in rejects.counts.values()) == len(
        WORKED_EXAMPLE_LEDGER
    )
    assert (
        sum(count.rejected for count in rejects.counts.values())
        == rejects.rows.count()
        == 6
    )
