"""The monitoring queries in DuckDB SQL."""

from riskledger.queries.ledger_sql import ACCOUNTS, DELINQUENCY_LABEL
from riskledger.queries.portfolio_sql import DEBT_MOVEMENTS
from riskledger.queries.sources_sql import (
    CLIENT_MASTER,
    DELINQUENT_STATUSES,
    VALID_CHANGES,
)

EXPORT_PREDICTIONS = """
SELECT fecha_corrida, id_cliente, (max(probabilidad) >= 0.5)::INT AS prediccion,
       max(probabilidad) AS probabilidad
FROM puntajes_previos
WHERE id_cliente IS NOT NULL AND NOT isnan(probabilidad) AND probabilidad BETWEEN 0 AND 1
GROUP BY fecha_corrida, id_cliente
"""

LATEST_SCORE_UPSERT = f"""
SELECT id_cliente, max(fecha_corrida) AS fecha_corrida,
       arg_max(prediccion, fecha_corrida) AS prediccion,
       arg_max(probabilidad, fecha_corrida) AS probabilidad,
       min(fecha_corrida) FILTER (prediccion = 1) AS first_flagged
FROM ({EXPORT_PREDICTIONS}) GROUP BY id_cliente
"""

LABELLED_SCORES = f"""
SELECT * FROM ({EXPORT_PREDICTIONS}) JOIN ({DELINQUENCY_LABEL}) USING (id_cliente)
WHERE estatus_cli IN (0, 1)
"""

CONFUSION_MATRIX = f"""
SELECT fecha_corrida, truth AS estatus_cli, flag AS prediccion,
       count(*) FILTER (s.estatus_cli = truth AND s.prediccion = flag) AS n_clients
FROM (SELECT *, unnest([0, 0, 1, 1]) AS truth, unnest([0, 1, 0, 1]) AS flag
      FROM ({LABELLED_SCORES})) s
GROUP BY fecha_corrida, truth, flag
"""

CLASSIFICATION_REPORT = f"""
WITH rates AS (
    SELECT fecha_corrida, class,
           coalesce(avg((estatus_cli = class)::INT) FILTER (prediccion = class), 0) AS precision,
           coalesce(avg((prediccion = class)::INT) FILTER (estatus_cli = class), 0) AS recall,
           count(*) FILTER (estatus_cli = class) AS support,
           avg((prediccion = estatus_cli)::INT) AS accuracy
    FROM (SELECT *, unnest([0, 1]) AS class FROM ({LABELLED_SCORES}))
    GROUP BY fecha_corrida, class
), classes AS (
    SELECT *, coalesce(2 * precision * recall / nullif(precision + recall, 0), 0) AS f1 FROM rates
)
SELECT fecha_corrida, class::TEXT AS line, precision, recall, f1, support, accuracy FROM classes
UNION ALL
SELECT fecha_corrida, 'macro', avg(precision), avg(recall), avg(f1), sum(support)::BIGINT,
       max(accuracy)
FROM classes GROUP BY fecha_corrida
UNION ALL
SELECT fecha_corrida, 'weighted', weighted_avg(precision, support), weighted_avg(recall, support),
       weighted_avg(f1, support), sum(support)::BIGINT, max(accuracy)
FROM classes GROUP BY fecha_corrida
"""

THRESHOLD_SWEEP = f"""
WITH flags AS (
    SELECT *, probabilidad >= threshold_pct::DOUBLE / 100 AS flagged
    FROM (SELECT *, unnest(range(101))::INT AS threshold_pct FROM ({LABELLED_SCORES}))
), outcomes AS (
    SELECT fecha_corrida, threshold_pct,
           count(*) FILTER (flagged AND estatus_cli = 1) AS tp,
           count(*) FILTER (flagged AND estatus_cli = 0) AS fp,
           count(*) FILTER (NOT flagged AND estatus_cli = 1) AS fn,
           count(*) FILTER (NOT flagged AND estatus_cli = 0) AS tn
    FROM flags GROUP BY ALL
), rates AS (
    SELECT *, coalesce(tp / nullif(tp + fp, 0), 0) AS precision,
           coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
           coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1
    FROM outcomes
)
SELECT *, rank() OVER (PARTITION BY fecha_corrida ORDER BY f1 DESC, threshold_pct) = 1 AS is_best
FROM rates
"""

SCORE_RANKING_QUALITY = f"""
WITH ranked AS (
    SELECT *, (rank() OVER ascending + count(*) OVER ascending) / 2 AS mean_rank,
           sum(estatus_cli) OVER ascending / nullif(sum(estatus_cli) OVER run, 0)
           - sum(1 - estatus_cli) OVER ascending / nullif(sum(1 - estatus_cli) OVER run, 0) AS gap
    FROM ({LABELLED_SCORES})
    WINDOW run AS (PARTITION BY fecha_corrida),
           ascending AS (PARTITION BY fecha_corrida ORDER BY probabilidad)
)
SELECT fecha_corrida, count(*) AS n_clients, sum(estatus_cli)::BIGINT AS n_delinquent,
       (avg(mean_rank) FILTER (estatus_cli = 1) - (n_delinquent + 1) / 2)
           / nullif(n_clients - n_delinquent, 0) AS auc,
       max(abs(gap)) AS ks, avg(pow(probabilidad - estatus_cli, 2)) AS brier
FROM ranked GROUP BY fecha_corrida
"""

SCORE_DECILE_GAINS = f"""
WITH placed AS (
    SELECT *, row_number() OVER (PARTITION BY fecha_corrida
                                 ORDER BY probabilidad DESC, id_cliente) - 1 AS place,
           count(*) OVER (PARTITION BY fecha_corrida) AS n
    FROM ({LABELLED_SCORES})
), deciles AS (
    SELECT fecha_corrida, (10 * place // n + 1)::INT AS decile, count(*) AS n_clients,
           sum(estatus_cli)::BIGINT AS n_delinquent, avg(probabilidad) AS mean_score
    FROM placed GROUP BY ALL
)
SELECT *, n_delinquent / n_clients AS observed_rate,
       sum(n_delinquent) OVER (PARTITION BY fecha_corrida ORDER BY decile)
           / nullif(sum(n_delinquent) OVER (PARTITION BY fecha_corrida), 0) AS captured_share
FROM deciles
"""

SCORE_DRIFT = f"""
WITH scores AS ({EXPORT_PREDICTIONS}),
runs AS (
    SELECT fecha_corrida, lag(fecha_corrida) OVER (ORDER BY fecha_corrida) AS previous_run,
           count(*) AS n_clients
    FROM scores GROUP BY fecha_corrida
), shares AS (
    SELECT fecha_corrida, bin,
           (count(*) FILTER (probabilidad >= bin / 10
                             AND (probabilidad < (bin + 1) / 10 OR bin = 9))
            + 0.5) / (count(*) + 5) AS share
    FROM (SELECT *, unnest(range(10)) AS bin FROM scores) GROUP BY fecha_corrida, bin
), moves AS (
    SELECT r.fecha_corrida, a.prediccion - b.prediccion AS move
    FROM runs r JOIN scores a ON a.fecha_corrida = r.fecha_corrida
    LEFT JOIN scores b ON b.fecha_corrida = r.previous_run AND b.id_cliente = a.id_cliente
), flags AS (
    SELECT fecha_corrida, count(*) FILTER (move = 1) AS n_newly_flagged,
           count(*) FILTER (move = -1) AS n_cleared
    FROM moves GROUP BY fecha_corrida
)
SELECT r.*, n_newly_flagged, n_cleared, sum((a.share - b.share) * ln(a.share / b.share)) AS psi
FROM runs r JOIN flags f ON f.fecha_corrida = r.fecha_corrida
JOIN shares a ON a.fecha_corrida = r.fecha_corrida
JOIN shares b ON b.fecha_corrida = r.previous_run AND b.bin = a.bin
GROUP BY ALL
"""

BRANCH_WATCHLIST = f"""
WITH scores AS ({EXPORT_PREDICTIONS})
SELECT id_cliente, sucursal,
       row_number() OVER (PARTITION BY sucursal ORDER BY probabilidad DESC,
                          limite_distribuidor DESC NULLS LAST, id_cliente)::INT AS rank,
       probabilidad, limite_distribuidor AS limite,
       probabilidad * limite_distribuidor::DOUBLE AS exposure
FROM scores JOIN ({CLIENT_MASTER}) USING (id_cliente)
WHERE prediccion = 1 AND fecha_corrida = (SELECT max(fecha_corrida) FROM scores)
QUALIFY rank <= 20
"""

WARNING_LEAD_TIME = f"""
WITH defaults AS (
    SELECT id_cliente, min(fecha) AS default_date FROM ({VALID_CHANGES})
    WHERE code IN {DELINQUENT_STATUSES} GROUP BY id_cliente),
counted AS (
    SELECT *, min(probabilidad) OVER (PARTITION BY id_cliente ORDER BY fecha_corrida DESC) AS lowest
    FROM ({EXPORT_PREDICTIONS}) JOIN defaults USING (id_cliente)
    WHERE fecha_corrida < default_date),
summary AS (
    SELECT id_cliente, count(*) AS n, arg_max(probabilidad, fecha_corrida) AS last_probabilidad,
           max(probabilidad) AS highest, min(fecha_corrida) FILTER (lowest >= 0.5) AS flagged_since
    FROM counted GROUP BY id_cliente)
SELECT id_cliente, default_date, coalesce(n, 0) AS n_runs, last_probabilidad,
       CASE WHEN n IS NULL THEN 'unscored' WHEN last_probabilidad >= 0.5 THEN 'warned'
            WHEN highest >= 0.5 THEN 'cleared' ELSE 'missed' END AS outcome,
       flagged_since, (default_date - flagged_since)::INT AS lead_days
FROM defaults LEFT JOIN summary USING (id_cliente)
"""

DEBT_AT_RISK = f"""
WITH scores AS ({EXPORT_PREDICTIONS}),
debts AS (
    SELECT fecha_corrida, id_cliente, sum(change) AS owed
    FROM ({DEBT_MOVEMENTS})
    JOIN (SELECT DISTINCT fecha_corrida FROM scores) ON fecha <= fecha_corrida
    GROUP BY ALL HAVING owed > 0)
SELECT fecha_corrida, sucursal,
       CASE WHEN default_date <= fecha_corrida THEN 'defaulted'
            ELSE coalesce(['unflagged', 'flagged'][prediccion + 1], 'unscored') END AS state,
       count(*) AS n_clients, sum(owed)::DECIMAL(28, 2) AS debt,
       sum(owed::DOUBLE * probabilidad) AS weighted_debt,
       coalesce(sum(owed) FILTER (default_date > fecha_corrida), 0)::DECIMAL(28, 2)
           AS later_defaulted_debt
FROM debts JOIN ({ACCOUNTS}) USING (id_cliente) LEFT JOIN scores USING (fecha_corrida, id_cliente)
GROUP BY ALL
"""
