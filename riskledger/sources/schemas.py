"""Table names and schemas. Columns keep the Spanish names used in the lender's files."""

from __future__ import annotations

from collections.abc import Mapping

from riskledger.config import MONEY_TYPE

MASTER = "distribuidores"
CHANGES = "bitacora_cambios"
VOUCHERS = "canje_vales"
PAYMENTS = "pagos_bonos"
HISTORY = "bitacora_historica"
PAST_SCORES = "puntajes_previos"
DELIVERIES = "archivos_csv"

# Schemas of the four source files. Their tables add ``seq``, the row's position in its file.
SOURCE_COLUMNS = {
    MASTER: {
        "id_cliente": "bigint",
        "fecha_ingreso": "string",
        "estatus_actual_distribuidor": "string",
        "limite_distribuidor": MONEY_TYPE,
        "sucursal": "string",
    },
    CHANGES: {
        "id_cliente": "bigint",
        "fecha_bc": "string",
        "limite_bc": MONEY_TYPE,
        "nuevo_limite": MONEY_TYPE,
        "motivo": "string",
        "estatus_cli": "string",
        "nuevo_estatus_cli": "string",
    },
    VOUCHERS: {
        "id_cliente": "bigint",
        "fecha_vale": "string",
        "tipo": "string",
        "total": MONEY_TYPE,
    },
    PAYMENTS: {
        "id_cliente": "bigint",
        "fecha_pb": "string",
        "tipo_pago_bono": "string",
        "monto": MONEY_TYPE,
    },
}

# Every ledger has these five columns; label and branch are optional.
EVENT_COLUMNS = {
    "id_cliente": "bigint",
    "dias_desde_ingreso": "int",
    "evento": "string",
    "monto": MONEY_TYPE,
    "limite": MONEY_TYPE,
}
LEDGER_COLUMNS = {**EVENT_COLUMNS, "estatus_cli": "int", "sucursal": "string"}

PREDICTION_COLUMNS = {
    "id_cliente": "bigint",
    "prediccion": "int",
    "probabilidad": "double",
}

TABLE_COLUMNS = {
    **{name: {"seq": "bigint", **columns} for name, columns in SOURCE_COLUMNS.items()},
    HISTORY: {**LEDGER_COLUMNS, "archivo": "string"},
    PAST_SCORES: {
        "id_cliente": "bigint",
        "fecha_corrida": "date",
        "probabilidad": "double",
    },
    DELIVERIES: {"id_archivo": "bigint", "nombre": "string", "contenido": "string"},
}


def get_ledger_columns(
    with_label: bool = True, with_branch: bool = True
) -> dict[str, str]:
    """Return the ledger schema, with or without the optional label and branch columns."""
    include_column = {"estatus_cli": with_label, "sucursal": with_branch}
    return {
        name: dtype
        for name, dtype in LEDGER_COLUMNS.items()
        if include_column.get(name, True)
    }


def to_ddl(columns: Mapping[str, str]) -> str:
    return ", ".join(f"{name} {dtype}" for name, dtype in columns.items())


def build_cast_exprs(columns: Mapping[str, str]) -> list[str]:
    return [f"CAST({name} AS {dtype}) AS {name}" for name, dtype in columns.items()]
