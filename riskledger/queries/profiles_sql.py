"""DuckDB SQL equivalents of the data profiling queries."""

from riskledger.queries.features_sql import (
    FEATURES,
    SCORING_ROWS,
    TRAINING_FEATURES,
    TRAINING_ROWS,
    unpivot_sql,
)

LABELLED_POPULATION = TRAINING_ROWS
SCORING_POPULATION = SCORING_ROWS

_COLUMN_TYPES = {
    "id_cliente": "bigint",
    "dias_desde_ingreso": "int",
    "evento": "string",
    "monto": "decimal(18,2)",
    "limite": "decimal(18,2)",
    "estatus_cli": "int",
    "sucursal": "string",
}

TABLE_SUMMARY = " UNION ALL ".join(
    f"""SELECT {position} AS position, '{name}' AS column_name, '{data_type}' AS data_type,
               count(*) AS n_rows, count({name}) AS n_filled
        FROM bitacora_historica"""
    for position, (name, data_type) in enumerate(
        {**_COLUMN_TYPES, "archivo": "string"}.items()
    )
)

_STAGE_FILTERS = {
    "raw": "true",
    "complete": "COLUMNS(*) IS NOT NULL",
    "labelled": "COLUMNS(*) IS NOT NULL AND estatus_cli IN (0, 1)",
    "undetermined": "estatus_cli IS NULL OR estatus_cli NOT IN (0, 1)",
}
LEDGER_NULL_PROFILE = " UNION ALL ".join(
    f"""SELECT '{stage}' AS stage, '{name}' AS column_name, count(*) AS n_rows,
               count(*) - count({name}) AS n_null
        FROM bitacora_historica WHERE {condition}"""
    for stage, condition in _STAGE_FILTERS.items()
    for name in _COLUMN_TYPES
)

_DISTINCT_COUNTS = ", ".join(
    f"count(DISTINCT {name}) AS n_{name}"
    for name in (
        "sucursal",
        "evento",
        "estatus_cli",
        "limite",
        "dias_desde_ingreso",
        "monto",
    )
)
DISTINCT_PER_CLIENT = (
    f"SELECT id_cliente, {_DISTINCT_COUNTS} FROM ({TRAINING_ROWS}) GROUP BY ALL"
)
PAYMENT_DISTINCT_PER_CLIENT = f"""
SELECT id_cliente, {_DISTINCT_COUNTS} FROM ({TRAINING_ROWS}) WHERE evento = 'PAG' GROUP BY ALL
"""

EVENT_COUNTS = f"SELECT evento, count(*) AS n_rows FROM ({TRAINING_ROWS}) GROUP BY ALL"

CLASS_COUNTS = f"""
SELECT estatus_cli, count(*) AS n_rows, count(DISTINCT id_cliente) AS n_clients
FROM ({TRAINING_ROWS}) GROUP BY ALL
"""

DAILY_EVENT_TOTALS = f"""
SELECT id_cliente, dias_desde_ingreso, evento, sum(monto)::DECIMAL(28, 2) AS monto
FROM ({TRAINING_ROWS}) GROUP BY ALL
"""

MISSING_EVENT_TYPES = f"""
SELECT archivo, unnest(['BOD', 'CM', 'Canje Vale', 'Incremento de Limite', 'PAG']) AS evento
FROM (SELECT DISTINCT archivo FROM bitacora_historica)
EXCEPT
SELECT archivo, evento FROM ({SCORING_ROWS})
"""

_DATED_ROWS = """
SELECT * FROM bitacora_historica WHERE id_cliente IS NOT NULL AND dias_desde_ingreso IS NOT NULL
"""

ROLLING_ACTIVITY = f"""
SELECT *, CASE WHEN vouchers > 0 THEN payments::DOUBLE / vouchers::DOUBLE END AS repayment_ratio
FROM (SELECT d.id_cliente, d.dias_desde_ingreso, count(*) AS n_events,
             coalesce(sum(monto) FILTER (evento = 'Canje Vale'), 0)::DECIMAL(28, 2) AS vouchers,
             coalesce(sum(monto) FILTER (evento = 'PAG'), 0)::DECIMAL(28, 2) AS payments
      FROM (SELECT DISTINCT id_cliente, dias_desde_ingreso FROM ({_DATED_ROWS})) d
      JOIN ({_DATED_ROWS}) e ON e.id_cliente = d.id_cliente
       AND d.dias_desde_ingreso - e.dias_desde_ingreso BETWEEN 0 AND 29
      GROUP BY ALL)
"""

PAYMENT_GAPS = f"""
WITH clients AS (
    SELECT id_cliente, max(dias_desde_ingreso) AS last_day,
           list_sort(list(DISTINCT dias_desde_ingreso) FILTER (evento = 'PAG' AND monto > 0))
               AS paid
    FROM ({_DATED_ROWS}) GROUP BY id_cliente
)
SELECT id_cliente, coalesce(len(paid), 0) AS n_payment_days, list_max(gaps) AS longest_gap,
       list_median(gaps)::DOUBLE AS median_gap, last_day - paid[-1] AS days_since_payment
FROM (SELECT *, [paid[i + 1] - paid[i] FOR i IN range(1, len(paid))] AS gaps FROM clients)
"""

FEATURE_MATRIX_SUMMARY = f"""
SELECT feature, count(id_cliente) AS n_rows, count(DISTINCT id_cliente) AS n_clients,
       count(value) AS n_filled, count(*) FILTER (value = 0) AS n_zero,
       min(value) AS min_value, max(value) AS max_value
FROM (SELECT unnest({FEATURES}) AS feature)
LEFT JOIN ({unpivot_sql(TRAINING_FEATURES)}) USING (feature)
GROUP BY feature
"""

_PREVIEW_ROWS = f"SELECT * FROM ({TRAINING_FEATURES}) ORDER BY id_cliente LIMIT 5"
FEATURE_PREVIEW = f"""
SELECT id_cliente, feature AS column_name, value
FROM ({unpivot_sql(_PREVIEW_ROWS, [*FEATURES, "estatus_cli"])})
"""

LEDGER_FILE_OVERLAP = """
SELECT archivo, count(*) AS n_rows, count(*) - count(DISTINCT event) AS n_extra_copies,
       count(*) FILTER (is_shared) AS n_shared
FROM (SELECT *, min(archivo) OVER copies != max(archivo) OVER copies AS is_shared
      FROM (SELECT archivo, (id_cliente, dias_desde_ingreso, evento, monto, limite) AS event
            FROM bitacora_historica)
      WINDOW copies AS (PARTITION BY event))
GROUP BY archivo
"""

LABEL_CONFLICTS = """
SELECT id_cliente, count(*) FILTER (estatus_cli = 1) AS n_delinquent,
       count(*) FILTER (estatus_cli = 0) AS n_good,
       count(estatus_cli) - n_delinquent - n_good AS n_undetermined
FROM bitacora_historica WHERE id_cliente IS NOT NULL
GROUP BY id_cliente HAVING greatest(n_delinquent, n_good, n_undetermined) < count(estatus_cli)
"""
