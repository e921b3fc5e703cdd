"""DuckDB SQL equivalents of the source queries, plus row-level rules shared with other modules."""


def _parse_date(expr: str, pattern: str, date_format: str) -> str:
    parsed = f"try_strptime({expr}, '{date_format}')::DATE"
    is_valid = f"regexp_full_match({expr}, '{pattern}') AND year({parsed}) > 0"
    return f"CASE WHEN {is_valid} THEN {parsed} END"


def _parse_year_first_date(expr: str) -> str:
    return _parse_date(expr, "[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}", "%Y-%m-%d")


def _parse_mixed_format_date(expr: str) -> str:
    day_first = _parse_date(expr, "[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}", "%d/%m/%Y")
    return f"coalesce({_parse_year_first_date(expr)}, {day_first})"


def _strip_whitespace(expr: str) -> str:
    return rf"regexp_replace({expr}, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')"


def _normalize_text(expr: str) -> str:
    return f"strip_accents(upper({_strip_whitespace(expr)}))"


DELINQUENT_STATUSES = "('JURIDICO', 'GESTORIA', 'CONVENIO COMERCIAL')"

_STRIPPED_PAYMENT_CODE = _strip_whitespace("tipo_pago_bono")
_PAYMENT_CODE = f"CASE {_STRIPPED_PAYMENT_CODE} WHEN 'P' THEN 'PAG' WHEN 'B' THEN 'BOD' ELSE {_STRIPPED_PAYMENT_CODE} END"

CLIENT_MASTER = f"""
SELECT ends.id_cliente, {_parse_year_first_date("newest.fecha_ingreso")} AS fecha_ingreso,
       oldest.estatus_actual_distribuidor, oldest.limite_distribuidor, oldest.sucursal, ends.n_rows
FROM (SELECT id_cliente, min(seq) AS low, max(seq) AS high, count(*) AS n_rows
      FROM distribuidores WHERE id_cliente IS NOT NULL GROUP BY id_cliente) ends
JOIN distribuidores oldest ON oldest.seq = ends.low
JOIN distribuidores newest ON newest.seq = ends.high
"""

_FACTS = f"""
SELECT 'bitacora_cambios' AS source, seq, id_cliente, fecha_bc AS date_text,
       nuevo_estatus_cli AS code, nuevo_limite AS amount, limite_bc AS old_limit,
       'Incremento de Limite' AS evento, (nuevo_limite - limite_bc)::DECIMAL(18, 2) AS monto,
       nuevo_limite - limite_bc IS DISTINCT FROM 0 AS is_event
FROM bitacora_cambios
UNION ALL
SELECT 'canje_vales', seq, id_cliente, fecha_vale, tipo, total, NULL, 'Canje Vale', total,
       coalesce(tipo, '') IN
           ('NORMAL', 'SEMANASANTA2024', 'VERANO2024', 'DISTRIBUIDOR PROMOCION', 'DV')
FROM canje_vales
UNION ALL
SELECT 'pagos_bonos', seq, id_cliente, fecha_pb, {_PAYMENT_CODE}, monto, NULL, {_PAYMENT_CODE},
       monto, true
FROM pagos_bonos
"""

_DATED_FACTS = f"""
SELECT f.*, m.* EXCLUDE (id_cliente), {_parse_year_first_date("date_text")} AS fecha,
       (fecha - m.fecha_ingreso)::INT AS dias_desde_ingreso
FROM ({_FACTS}) f LEFT JOIN ({CLIENT_MASTER}) m ON m.id_cliente = f.id_cliente
"""

VALID_FACTS = f"SELECT * FROM ({_DATED_FACTS}) WHERE dias_desde_ingreso >= 0"
VALID_CHANGES = f"SELECT * FROM ({VALID_FACTS}) WHERE source = 'bitacora_cambios'"

CLEAN_SOURCES = f"""
SELECT source, seq, id_cliente, dias_desde_ingreso, code, amount FROM ({VALID_FACTS})
"""

SOURCE_REJECTS = f"""
SELECT source, seq, id_cliente, date_text,
       CASE WHEN id_cliente IS NULL THEN 'no_client'
            WHEN n_rows IS NULL THEN 'unknown_client'
            WHEN fecha_ingreso IS NULL THEN 'bad_enrolment_date'
            WHEN fecha IS NULL THEN 'bad_date'
            WHEN dias_desde_ingreso < 0 THEN 'before_enrolment'
            WHEN source = 'canje_vales' THEN 'voucher_type'
            ELSE 'no_limit_change' END AS reason
FROM ({_DATED_FACTS})
WHERE NOT coalesce(is_event AND dias_desde_ingreso >= 0, false)
"""

SOURCE_RECONCILIATION = f"""
SELECT source, coalesce(reason, 'posted') AS outcome, count(*) AS n_rows,
       coalesce(sum(monto), 0)::DECIMAL(28, 2) AS total
FROM ({_FACTS}) LEFT JOIN ({SOURCE_REJECTS}) USING (source, seq)
GROUP BY ALL
"""

PAYMENT_CODE_PROFILE = f"""
SELECT tipo_pago_bono, evento,
       coalesce(evento, '') IN ('BOD', 'CM', 'PAG', 'Canje Vale', 'Incremento de Limite')
           AS is_feature,
       count(*) AS n_rows, coalesce(sum(monto), 0)::DECIMAL(28, 2) AS total
FROM (SELECT *, {_PAYMENT_CODE} AS evento FROM pagos_bonos)
GROUP BY tipo_pago_bono, evento
"""

DAY_FIRST_DATE_RECOVERY = f"""
WITH enrolled AS (
    SELECT id_cliente, {_parse_mixed_format_date("fecha_ingreso")} AS since FROM distribuidores
    QUALIFY seq = max(seq) OVER (PARTITION BY id_cliente)
), dropped AS (
    SELECT *, {_parse_mixed_format_date("date_text")} AS fecha
    FROM ({_FACTS}) ANTI JOIN ({CLEAN_SOURCES}) USING (source, seq)
)
SELECT source, seq, id_cliente, fecha, (fecha - since)::INT AS dias_desde_ingreso
FROM dropped JOIN enrolled USING (id_cliente)
WHERE fecha >= since
"""

REPEATED_TRANSACTIONS = f"""
SELECT source, min(seq) AS first_seq, id_cliente, dias_desde_ingreso, code, amount,
       count(*) AS n_copies, (sum(amount) - amount)::DECIMAL(28, 2) AS excess_amount
FROM ({CLEAN_SOURCES})
WHERE source != 'bitacora_cambios'
GROUP BY source, id_cliente, dias_desde_ingreso, code, amount
HAVING count(*) > 1
"""

CHANGE_LOG_BREAKS = f"""
WITH log AS (
    SELECT *, lag(amount) OVER history AS previous, lead(seq) OVER history IS NULL AS is_last
    FROM ({VALID_CHANGES})
    WINDOW history AS (PARTITION BY id_cliente ORDER BY dias_desde_ingreso, seq)
)
SELECT seq, 'chain' AS kind, id_cliente, previous AS expected, old_limit AS found
FROM log WHERE previous != old_limit
UNION ALL
SELECT seq, 'master', id_cliente, amount, limite_distribuidor
FROM log WHERE is_last AND amount != limite_distribuidor
"""

HEAVY_CLIENTS = """
SELECT id_cliente, count(*) AS estimated_rows,
       (SELECT count(id_cliente) FROM pagos_bonos) AS total_rows
FROM pagos_bonos WHERE id_cliente IS NOT NULL
GROUP BY id_cliente
HAVING count(*) >= 0.002 * (SELECT count(id_cliente) FROM pagos_bonos)
"""

BRANCH_NAME_VARIANTS = f"""
WITH spellings AS (
    SELECT sucursal, {_normalize_text("sucursal")} AS folded, count(*) AS n_clients
    FROM ({CLIENT_MASTER}) GROUP BY sucursal
), commonest AS (
    SELECT DISTINCT ON (folded) folded, sucursal AS usual FROM spellings
    ORDER BY n_clients DESC, sucursal
)
SELECT sucursal, usual, n_clients FROM spellings JOIN commonest USING (folded)
WHERE sucursal != usual
"""


def _build_label_expr(current_status: str, logged_status: str) -> str:
    return f"""
    CASE WHEN bool_or({current_status} IN {DELINQUENT_STATUSES}) THEN (1, 'current')
         WHEN bool_or({logged_status} IN {DELINQUENT_STATUSES}) THEN (1, 'history')
         WHEN bool_and({current_status} = 'ACTIVO') AND bool_and({logged_status} IS DISTINCT FROM 'BLOQUEADO')
         THEN (0, 'clean') ELSE (-1, 'undetermined') END
    """


MISSPELLED_STATUS_LABELS = f"""
SELECT id_cliente, written[1] AS estatus_cli, meant[1] AS corrected, meant[2] AS reason
FROM (SELECT id_cliente, {_build_label_expr("m.estatus_actual_distribuidor", "code")} AS written,
             {_build_label_expr(_normalize_text("m.estatus_actual_distribuidor"), _normalize_text("code"))} AS meant
      FROM ({CLIENT_MASTER}) m LEFT JOIN ({VALID_CHANGES}) USING (id_cliente) GROUP BY id_cliente)
WHERE written[1] != meant[1]
"""
