"""DuckDB SQL batch queries equivalent to the final output of each streaming job."""

from riskledger.queries.ledger_sql import DELINQUENCY_LABEL, POSTED_EVENTS
from riskledger.queries.monitoring_sql import EXPORT_PREDICTIONS
from riskledger.queries.sources_sql import VALID_CHANGES, VALID_FACTS

STREAM_EVENT_LEDGER = f"""
SELECT source, seq, id_cliente, dias_desde_ingreso, evento, monto, limite, estatus_cli, sucursal
FROM ({POSTED_EVENTS}) WHERE source != 'bitacora_cambios'
"""

STREAM_BRANCH_DAILY_TOTALS = f"""
SELECT sucursal, fecha, evento, count(*) AS n_rows, coalesce(sum(monto), 0)::DECIMAL(28, 2) AS total
FROM ({VALID_FACTS}) WHERE source = 'pagos_bonos' GROUP BY sucursal, fecha, evento
"""

_LATEST_LIMIT = "first(amount ORDER BY fecha DESC, amount DESC NULLS LAST)"
STREAM_CLIENT_STATE = f"""
SELECT id_cliente, count(*) AS n_changes, max(fecha) AS last_change,
       CASE WHEN bool_or(is_event) THEN {_LATEST_LIMIT} FILTER (is_event)
            ELSE {_LATEST_LIMIT} END AS limite,
       first(code ORDER BY fecha DESC, seq DESC) AS latest_status, estatus_cli
FROM ({VALID_CHANGES}) JOIN ({DELINQUENCY_LABEL}) USING (id_cliente)
GROUP BY id_cliente, estatus_cli
"""

STREAM_RISK_ALERTS = f"""
WITH scores AS ({EXPORT_PREDICTIONS})
SELECT s.id_cliente, s.fecha_corrida, s.probabilidad, p.probabilidad AS previous_probabilidad
FROM scores s
ASOF LEFT JOIN scores p ON s.id_cliente = p.id_cliente AND s.fecha_corrida > p.fecha_corrida
WHERE s.prediccion = 1 AND p.prediccion IS DISTINCT FROM 1
"""
