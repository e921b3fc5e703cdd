"""The portfolio queries in DuckDB SQL."""

from riskledger.queries.ledger_sql import ACCOUNTS, DELINQUENCY_LABEL, POSTED_EVENTS
from riskledger.queries.sources_sql import (
    CLIENT_MASTER,
    DELINQUENT_STATUSES,
    VALID_CHANGES,
    VALID_FACTS,
)


def _status_as_of_sql(date_expr: str) -> str:
    return f"""
    coalesce((SELECT code FROM log WHERE log.id_cliente = months.id_cliente AND fecha <= {date_expr}
              ORDER BY fecha DESC, seq DESC LIMIT 1), 'ACTIVO')
    """


STATUS_ROLL_RATES = f"""
WITH log AS (SELECT * FROM ({VALID_CHANGES}) WHERE code IS NOT NULL),
months AS (SELECT *, make_date(2024, unnest(range(2, 13)), 1) AS month FROM ({CLIENT_MASTER})),
moves AS (
    SELECT last_day(month) AS month_end, {_status_as_of_sql("month - 1")} AS from_status,
           {_status_as_of_sql("last_day(month)")} AS to_status
    FROM months WHERE fecha_ingreso < month
)
SELECT month_end, from_status, to_status, count(*) AS n_clients,
       count(*) / sum(count(*)) OVER (PARTITION BY month_end, from_status) AS share
FROM moves GROUP BY month_end, from_status, to_status
"""

DELINQUENCY_PROJECTION = f"""
WITH RECURSIVE rates AS ({STATUS_ROLL_RATES}),
chances AS (
    SELECT from_status, to_status,
           sum(n_clients) / sum(sum(n_clients)) OVER (PARTITION BY from_status) AS chance
    FROM rates WHERE from_status NOT IN {DELINQUENT_STATUSES} GROUP BY from_status, to_status
), walk(status, months, reached, mass) AS (
    SELECT status, 0, status, 1::DOUBLE
    FROM (SELECT DISTINCT unnest([from_status, to_status]) AS status FROM rates)
    UNION ALL
    SELECT status, months + 1, coalesce(to_status, reached), sum(mass * coalesce(chance, 1))
    FROM walk LEFT JOIN chances ON from_status = reached WHERE months < 24 GROUP BY 1, 2, 3
)
SELECT status, months AS horizon_months,
       coalesce(sum(mass) FILTER (reached IN {DELINQUENT_STATUSES}), 0) AS probability
FROM walk WHERE months > 0 GROUP BY status, months
"""

VINTAGE_DELINQUENCY = f"""
WITH observed AS (
    SELECT *, last_day(cohort + to_months(months_on_book)) AS month_end
    FROM (SELECT date_trunc('month', fecha_ingreso)::DATE AS cohort, default_date,
                 unnest(range(13))::INT AS months_on_book
          FROM ({ACCOUNTS}))
)
SELECT cohort, months_on_book, count(*) AS n_clients,
       count(*) FILTER (default_date <= month_end) AS n_defaulted,
       n_defaulted / n_clients AS default_rate
FROM observed WHERE month_end <= DATE '2024-12-31' GROUP BY cohort, months_on_book
"""

TIME_TO_DELINQUENCY = f"""
WITH lives AS (
    SELECT sucursal, coalesce(year(default_date) <= 2024, false) AS defaulted,
           (CASE WHEN defaulted THEN default_date ELSE DATE '2024-12-31' END - fecha_ingreso)::INT
               AS duration
    FROM ({ACCOUNTS}) WHERE year(fecha_ingreso) <= 2024
), steps AS (
    SELECT d.sucursal, d.duration AS dias_desde_ingreso, count(*) AS n_at_risk,
           count(*) FILTER (l.defaulted AND l.duration = d.duration) AS n_defaulted
    FROM (SELECT DISTINCT sucursal, duration FROM lives WHERE defaulted) d
    JOIN lives l ON l.sucursal IS NOT DISTINCT FROM d.sucursal AND l.duration >= d.duration
    GROUP BY ALL
)
SELECT *, product(1 - n_defaulted / n_at_risk)
          OVER (PARTITION BY sucursal ORDER BY dias_desde_ingreso) AS survival
FROM steps
"""

BRANCH_PORTFOLIO_ROLLUP = f"""
SELECT CASE grouping(sucursal, month) WHEN 0 THEN 'month' WHEN 1 THEN 'branch' ELSE 'all' END
           AS level,
       sucursal, month, count(*) AS n_events, count(DISTINCT id_cliente) AS n_clients,
       count(DISTINCT id_cliente) FILTER (estatus_cli = 1) AS n_delinquent,
       coalesce(sum(monto) FILTER (evento = 'Canje Vale'), 0)::DECIMAL(28, 2) AS vouchers,
       coalesce(sum(monto) FILTER (evento = 'PAG'), 0)::DECIMAL(28, 2) AS payments,
       coalesce(sum(monto) FILTER (evento = 'BOD'), 0)::DECIMAL(28, 2) AS bonuses
FROM (SELECT *, date_trunc('month', fecha)::DATE AS month FROM ({POSTED_EVENTS}))
GROUP BY ROLLUP (sucursal, month) HAVING count(*) > 0
"""

VOUCHER_AGING = f"""
WITH used AS (
    SELECT *, sum(amount) OVER (PARTITION BY id_cliente, source ORDER BY fecha, seq) AS so_far
    FROM ({VALID_FACTS})
    WHERE amount > 0 AND fecha <= DATE '2024-12-31'
      AND (source = 'canje_vales' AND is_event OR source = 'pagos_bonos' AND code = 'PAG')),
payments AS (SELECT id_cliente, fecha, so_far FROM used WHERE source = 'pagos_bonos'),
totals AS (SELECT id_cliente, max(so_far) AS paid FROM payments GROUP BY id_cliente)
SELECT v.seq, v.id_cliente, v.fecha, v.amount AS total,
       least(v.amount, greatest(v.so_far - coalesce(t.paid, 0), 0))::DECIMAL(18, 2) AS outstanding,
       CASE WHEN p.fecha IS NOT NULL THEN greatest(v.fecha, p.fecha) END AS settled_on,
       (coalesce(settled_on, DATE '2024-12-31') - v.fecha)::INT AS days_open
FROM (FROM used WHERE source = 'canje_vales') v
ASOF LEFT JOIN payments p ON p.id_cliente = v.id_cliente AND v.so_far <= p.so_far
LEFT JOIN totals t ON t.id_cliente = v.id_cliente
"""

DEBT_MOVEMENTS = f"""
SELECT id_cliente, fecha, CASE source WHEN 'canje_vales' THEN amount ELSE -amount END AS change
FROM ({VALID_FACTS})
WHERE amount > 0
  AND (source = 'canje_vales' AND is_event OR source = 'pagos_bonos' AND code = 'PAG')
"""

DEFAULT_RECOVERY = f"""
WITH moves AS (FROM ({DEBT_MOVEMENTS}) WHERE fecha <= DATE '2024-12-31'),
debts AS (
    SELECT id_cliente, default_date,
           greatest(sum(change) FILTER (fecha <= default_date), 0)::DECIMAL(28, 2) AS debt
    FROM ({ACCOUNTS}) LEFT JOIN moves USING (id_cliente)
    WHERE default_date <= DATE '2024-12-31' GROUP BY ALL),
repayments AS (
    SELECT id_cliente, max(so_far) AS repaid, min(fecha) FILTER (so_far >= debt) AS reached_on
    FROM (SELECT *, sum(-change) OVER (PARTITION BY id_cliente ORDER BY fecha) AS so_far
          FROM moves JOIN debts USING (id_cliente)
          WHERE change < 0 AND fecha > default_date AND debt > 0)
    GROUP BY id_cliente),
cures AS (
    SELECT id_cliente, min(fecha) AS cured_on FROM ({VALID_CHANGES}) JOIN debts USING (id_cliente)
    WHERE code = 'ACTIVO' AND fecha > default_date AND fecha <= DATE '2024-12-31' GROUP BY ALL)
SELECT id_cliente, default_date, debt AS debt_at_default,
       least(coalesce(repaid, 0), debt)::DECIMAL(28, 2) AS recovered,
       recovered::DOUBLE / nullif(debt, 0)::DOUBLE AS recovery_rate,
       reached_on AS recovered_on, cured_on
FROM debts LEFT JOIN repayments USING (id_cliente) LEFT JOIN cures USING (id_cliente)
"""

MODEL_COVERAGE = f"""
WITH events AS (
    SELECT id_cliente, count(*) AS n, count(*) FILTER (is_usable) AS n_fit,
           max(dias_desde_ingreso) FILTER (is_usable) AS last_day,
           max(fecha) FILTER (is_usable) AS last_date
    FROM (SELECT *, evento != '' AND monto IS NOT NULL AND limite IS NOT NULL AS is_usable
          FROM ({POSTED_EVENTS}))
    GROUP BY id_cliente)
SELECT id_cliente, estatus_cli, coalesce(n, 0) AS n_events, coalesce(n_fit, 0) AS n_usable,
       last_day, last_date,
       CASE WHEN fecha_ingreso IS NULL THEN 'bad_enrolment_date' WHEN n IS NULL THEN 'no_events'
            WHEN last_day IS NULL THEN 'incomplete_events'
            WHEN estatus_cli = -1 THEN if(last_day < 30, 'short_history', 'scoring')
            WHEN sucursal IS NULL OR sucursal = '' THEN 'no_branch'
            ELSE if(last_day < 37, 'short_history', 'training') END AS outcome
FROM ({DELINQUENCY_LABEL}) JOIN ({CLIENT_MASTER}) USING (id_cliente)
LEFT JOIN events USING (id_cliente)
"""
