"""The ledger queries in DuckDB SQL. Credit limit fallback tiers use separate joins."""

from riskledger.queries.sources_sql import (
    CLIENT_MASTER,
    DELINQUENT_STATUSES,
    VALID_CHANGES,
    VALID_FACTS,
)

STATUS_HISTORY_FLAGS = f"""
WITH log AS ({VALID_CHANGES}),
defaults AS (
    SELECT id_cliente, min(fecha) AS default_date FROM log
    WHERE code IN {DELINQUENT_STATUSES} GROUP BY id_cliente
)
SELECT id_cliente, default_date IS NOT NULL AS was_delinquent,
       id_cliente IN (SELECT id_cliente FROM log WHERE code = 'BLOQUEADO') AS was_blocked,
       default_date
FROM ({CLIENT_MASTER}) LEFT JOIN defaults USING (id_cliente)
"""

ACCOUNTS = (
    f"SELECT * FROM ({CLIENT_MASTER}) JOIN ({STATUS_HISTORY_FLAGS}) USING (id_cliente)"
)

DELINQUENCY_LABEL = f"""
SELECT id_cliente,
       CASE reason WHEN 'clean' THEN 0 WHEN 'undetermined' THEN -1 ELSE 1 END AS estatus_cli, reason
FROM (SELECT id_cliente,
             CASE WHEN estatus_actual_distribuidor IN {DELINQUENT_STATUSES} THEN 'current'
                  WHEN was_delinquent THEN 'history'
                  WHEN estatus_actual_distribuidor = 'ACTIVO' AND NOT was_blocked THEN 'clean'
                  ELSE 'undetermined' END AS reason
      FROM ({ACCOUNTS}))
"""

_FACTS_WITH_LIMIT = f"""
WITH facts AS ({VALID_FACTS}),
log AS (SELECT * FROM facts WHERE source = 'bitacora_cambios'),
moved AS (SELECT id_cliente, fecha, max(amount) AS limite FROM log WHERE is_event GROUP BY ALL),
logged AS (SELECT id_cliente, fecha, max(amount) AS limite FROM log GROUP BY ALL),
opening AS (SELECT * FROM log QUALIFY seq = min(seq) OVER (PARTITION BY id_cliente))
SELECT f.*,
       CASE WHEN m.fecha IS NOT NULL THEN 1 WHEN l.fecha IS NOT NULL THEN 2
            WHEN o.seq IS NOT NULL THEN 3 ELSE 4 END AS tier,
       [m.limite, l.limite, o.old_limit, f.limite_distribuidor][tier] AS limite
FROM facts f
ASOF LEFT JOIN moved m ON f.id_cliente = m.id_cliente AND f.fecha >= m.fecha
ASOF LEFT JOIN logged l ON f.id_cliente = l.id_cliente AND f.fecha >= l.fecha
LEFT JOIN opening o ON f.id_cliente = o.id_cliente
"""

POSTED_EVENTS = f"""
SELECT * FROM ({_FACTS_WITH_LIMIT}) JOIN ({DELINQUENCY_LABEL}) USING (id_cliente) WHERE is_event
"""

EVENT_LEDGER = f"""
SELECT id_cliente, dias_desde_ingreso, evento, monto, limite, estatus_cli, sucursal
FROM ({POSTED_EVENTS})
"""

EVENT_LEDGER_UNLABELLED = (
    f"SELECT * EXCLUDE (estatus_cli, sucursal) FROM ({EVENT_LEDGER})"
)

_EVENTS = f"""
SELECT seq, id_cliente, dias_desde_ingreso, evento, monto FROM ({VALID_FACTS}) WHERE is_event
"""
LIMIT_CHANGE_EVENTS = f"{_EVENTS} AND source = 'bitacora_cambios'"
VOUCHER_EVENTS = f"{_EVENTS} AND source = 'canje_vales'"
PAYMENT_EVENTS = f"{_EVENTS} AND source = 'pagos_bonos'"

VOUCHER_EFFECTIVE_LIMIT = f"""
SELECT seq, id_cliente, dias_desde_ingreso, amount AS total, limite, tier,
       amount > limite AS over_limit
FROM ({_FACTS_WITH_LIMIT}) WHERE source = 'canje_vales'
"""

LIMIT_HISTORY = f"""
WITH days AS (
    SELECT id_cliente, fecha, max(amount) AS limite FROM ({VALID_CHANGES})
    WHERE is_event GROUP BY ALL
), islands AS (
    SELECT *, row_number() OVER (PARTITION BY id_cliente ORDER BY fecha)
              - row_number() OVER (PARTITION BY id_cliente, limite ORDER BY fecha) AS island
    FROM days
)
SELECT id_cliente, min(fecha) AS valid_from,
       lead(min(fecha)) OVER (PARTITION BY id_cliente ORDER BY min(fecha)) AS valid_to, limite
FROM islands GROUP BY id_cliente, limite, island
"""

LIMIT_UTILISATION = f"""
SELECT *, CASE WHEN limite > 0 THEN balance::DOUBLE / limite::DOUBLE END AS utilisation,
       balance > limite AS over_limit
FROM (SELECT DISTINCT id_cliente, dias_desde_ingreso,
             coalesce(sum(CASE evento WHEN 'Canje Vale' THEN monto WHEN 'PAG' THEN -monto END)
                      OVER (PARTITION BY id_cliente ORDER BY dias_desde_ingreso),
                      0)::DECIMAL(28, 2) AS balance,
             limite
      FROM ({EVENT_LEDGER}))
"""

FLAGGED_CLIENT_STATEMENTS = f"""
WITH scores AS (
    FROM puntajes_previos
    WHERE id_cliente IS NOT NULL AND NOT isnan(probabilidad) AND probabilidad BETWEEN 0 AND 1)
SELECT source, seq, id_cliente, dias_desde_ingreso, evento, monto, limite, estatus_cli, sucursal,
       coalesce(sum(CASE evento WHEN 'Canje Vale' THEN monto WHEN 'PAG' THEN -monto END)
                OVER (PARTITION BY id_cliente ORDER BY dias_desde_ingreso, source, seq),
                0)::DECIMAL(28, 2) AS balance
FROM ({POSTED_EVENTS})
WHERE id_cliente IN (
    SELECT id_cliente FROM scores
    WHERE probabilidad >= 0.5 AND fecha_corrida = (SELECT max(fecha_corrida) FROM scores))
"""
