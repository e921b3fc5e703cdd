"""DuckDB reference SQL for the feature queries. Unlike the plans, it generates every idle day."""

from riskledger.queries.ledger_sql import ACCOUNTS, EVENT_LEDGER

_MEASURE_EVENT_TYPES = {
    "bod": "BOD",
    "cm": "CM",
    "canje_vale": "Canje Vale",
    "incremento_de_limite": "Incremento de Limite",
    "pag": "PAG",
}
_SUM_COLUMNS = ", ".join(_MEASURE_EVENT_TYPES)
FEATURES = [
    f"{measure}_gpo_{k}"
    for measure in (*_MEASURE_EVENT_TYPES, "limite")
    for k in range(5)
]

_REQUIRED_NOT_NULL = "COLUMNS('^(id_cliente|dias_desde_ingreso|evento|monto|limite|estatus_cli)$') IS NOT NULL"
_COMPLETE_ROWS = f"SELECT * FROM bitacora_historica WHERE {_REQUIRED_NOT_NULL}"
TRAINING_ROWS = f"{_COMPLETE_ROWS} AND sucursal IS NOT NULL AND estatus_cli IN (0, 1)"
SCORING_ROWS = f"{_COMPLETE_ROWS} AND estatus_cli NOT IN (0, 1)"
_SOURCE_ROWS = (
    f"SELECT * FROM ({EVENT_LEDGER}) WHERE {_REQUIRED_NOT_NULL} AND evento != ''"
)


def _filled_days_sql(ledger_query: str, calendar_query: str) -> str:
    """Build SQL for each calendar day's sums, limit and label.

    ``calendar_query`` may reference the ``active`` CTE.
    """
    sum_exprs = (
        f"sum(monto) FILTER (evento = '{event}') AS {name}"
        for name, event in _MEASURE_EVENT_TYPES.items()
    )
    zero_fill_exprs = (
        f"coalesce(own.{name}, 0)::DECIMAL(28, 2) AS {name}"
        for name in _MEASURE_EVENT_TYPES
    )
    return f"""
    WITH active AS (
        SELECT id_cliente, dias_desde_ingreso AS day, {", ".join(sum_exprs)},
               max(limite) AS limite, max(estatus_cli) AS estatus_cli
        FROM ({ledger_query}) WHERE dias_desde_ingreso >= 0 GROUP BY id_cliente, dias_desde_ingreso
    ), earliest AS (SELECT * FROM active QUALIFY day = min(day) OVER (PARTITION BY id_cliente))
    SELECT c.*, {", ".join(zero_fill_exprs)}, coalesce(carried.limite, earliest.limite) AS limite,
           coalesce(carried.estatus_cli, earliest.estatus_cli) AS estatus_cli,
           own.day IS NULL AS idle
    FROM ({calendar_query}) c
    ASOF LEFT JOIN active carried ON c.id_cliente = carried.id_cliente AND c.day >= carried.day
    LEFT JOIN active own ON c.id_cliente = own.id_cliente AND c.day = own.day
    JOIN earliest ON c.id_cliente = earliest.id_cliente
    """


def _window(ledger_query: str, window_days: int, blackout_days: int) -> str:
    calendar_query = f"""
    SELECT id_cliente, age::INT AS age, (last - {blackout_days} - age)::INT AS day
    FROM (SELECT id_cliente, max(day) AS last, unnest(range({window_days})) AS age
          FROM active GROUP BY id_cliente HAVING max(day) >= {window_days + blackout_days})
    """
    return _filled_days_sql(ledger_query, calendar_query)


_FEATURE_VALUES = ", ".join(
    f"(sum({measure}) FILTER (age // 6 = {k}))::DOUBLE / {divisor} AS {measure}_gpo_{k}"
    for measure, divisor in {
        **dict.fromkeys(_MEASURE_EVENT_TYPES, 1),
        "limite": 6,
    }.items()
    for k in range(5)
)


def _feature_matrix_sql(ledger_query: str, blackout_days: int) -> str:
    return f"""
    SELECT id_cliente, {_FEATURE_VALUES}, max(estatus_cli) AS estatus_cli
    FROM ({_window(ledger_query, 30, blackout_days)}) GROUP BY id_cliente
    """


def unpivot_sql(matrix_query: str, columns: list[str] = FEATURES) -> str:
    return f"""
    SELECT id_cliente, unnest(range({len(columns)}))::INT AS position, unnest({columns}) AS feature,
           unnest([{", ".join(columns)}])::DOUBLE AS value
    FROM ({matrix_query})
    """


_DAILY_CALENDAR = (
    "SELECT id_cliente, unnest(range(max(day) + 1))::INT AS day FROM active GROUP BY 1"
)
DAILY_SERIES = f"""
SELECT id_cliente, day AS dias_desde_ingreso, {_SUM_COLUMNS}, limite, estatus_cli, idle
FROM ({_filled_days_sql(_COMPLETE_ROWS, _DAILY_CALENDAR)})
"""

CLIENT_DAY_SPAN = f"""
SELECT id_cliente, min(dias_desde_ingreso) FILTER (NOT idle) AS first_day,
       max(dias_desde_ingreso) AS last_day, count(*) FILTER (NOT idle) AS active_days,
       count(*) FILTER (idle) AS idle_days, count(*) > 30 AS eligible
FROM ({DAILY_SERIES}) GROUP BY id_cliente
"""

TRAILING_WINDOW_DAYS = f"""
SELECT id_cliente, age AS dias_anteriores, {_SUM_COLUMNS}, limite, estatus_cli
FROM ({_window(_COMPLETE_ROWS, 30, 7)})
"""

BUCKET_AGGREGATES = f"""
SELECT id_cliente, min(age) AS dia_ini, max(age) AS dia_fin,
       {", ".join(f"sum({name})::DECIMAL(28, 2) AS {name}" for name in _MEASURE_EVENT_TYPES)},
       sum(limite)::DOUBLE / 7 AS limite, arg_min(estatus_cli, age) AS estatus_cli
FROM ({_window(_COMPLETE_ROWS, 90, 14)})
GROUP BY id_cliente, age // 7 HAVING count(*) = 7
"""

FEATURE_MATRIX = _feature_matrix_sql(_SOURCE_ROWS, 0)
TRAINING_FEATURES = _feature_matrix_sql(TRAINING_ROWS, 7)
SCORING_FEATURES = _feature_matrix_sql(SCORING_ROWS, 0)

_SNAPSHOT_DAYS = f"""
SELECT cutoff, id_cliente, age, (cutoff - fecha_ingreso - age)::INT AS day,
       coalesce(default_date - cutoff BETWEEN 1 AND 90, false)::INT AS defaulted
FROM (SELECT *, unnest(range(30)) AS age
      FROM (SELECT *, last_day(make_date(2024, unnest(range(1, 10)), 1)) AS cutoff
            FROM ({ACCOUNTS})))
JOIN (SELECT id_cliente, day AS first_day FROM earliest) USING (id_cliente)
WHERE cutoff - fecha_ingreso >= greatest(30, first_day)
  AND NOT coalesce(default_date <= cutoff, false)
"""
POINT_IN_TIME_FEATURES = f"""
SELECT cutoff, id_cliente, {_FEATURE_VALUES}, defaulted
FROM ({_filled_days_sql(_SOURCE_ROWS, _SNAPSHOT_DAYS)}) GROUP BY cutoff, id_cliente, defaulted
"""

LABEL_LEAKAGE_AUDIT = f"""
SELECT id_cliente, max(day) AS last_day, default_day,
       sum((day >= default_day)::INT)::INT AS leaked_days,
       CASE WHEN default_day IS NOT NULL THEN greatest(max(day) - default_day + 1, 0) END
           AS blackout_needed
FROM ({_window(_SOURCE_ROWS, 30, 0)})
JOIN (SELECT id_cliente, (default_date - fecha_ingreso)::INT AS default_day FROM ({ACCOUNTS}))
    USING (id_cliente)
GROUP BY id_cliente, default_day HAVING max(estatus_cli) = 1
"""

FIT_SCALER = f"""
SELECT feature, position, avg(value) AS mean,
       CASE WHEN count(DISTINCT value) = 1 THEN 1 ELSE stddev_pop(value) END AS scale
FROM ({unpivot_sql(TRAINING_FEATURES)}) GROUP BY feature, position
"""

STANDARDIZE_FEATURES = f"""
SELECT population, id_cliente,
       {", ".join(f"max((value - mean) / scale) FILTER (feature = '{f}') AS {f}" for f in FEATURES)}
FROM (SELECT 'training' AS population, * FROM ({unpivot_sql(TRAINING_FEATURES)})
      UNION ALL
      SELECT 'scoring', * FROM ({unpivot_sql(SCORING_FEATURES)}))
JOIN ({FIT_SCALER}) USING (feature)
GROUP BY population, id_cliente
"""

_OTHER_MODEL_FEATURES = [
    f"{measure}_gpo_{k}"
    for measure in ("bod", "canje_vale", "incremento_de_limite", "pag", "limite")
    for k in range(6)
]
ALIGN_FEATURES = f"""
WITH present AS ({unpivot_sql(SCORING_FEATURES)}),
wanted AS (
    SELECT id_cliente, unnest(range(30))::INT AS position, unnest({_OTHER_MODEL_FEATURES}) AS feature
    FROM (SELECT DISTINCT id_cliente FROM present)
)
SELECT id_cliente, wanted.position, feature, coalesce(value, 0) AS value
FROM wanted LEFT JOIN present USING (id_cliente, feature)
"""

FEATURE_DRIFT = f"""
WITH training AS (
    SELECT feature, list(value ORDER BY value) AS t
    FROM ({unpivot_sql(TRAINING_FEATURES)}) GROUP BY feature
), scoring AS (
    SELECT feature, list(value) AS s FROM ({unpivot_sql(SCORING_FEATURES)}) GROUP BY feature
), cut AS (
    SELECT *, list_distinct([t[(j * len(t) + 9) // 10] FOR j IN range(1, 10)]) AS cuts
    FROM training JOIN scoring USING (feature)
), binned AS (
    SELECT feature, list_avg(t) AS training_mean, list_avg(s) AS scoring_mean,
           (len(cuts) + 1)::INT AS n_bins, unnest(range(len(cuts) + 1)) AS bin,
           [len([c FOR c IN cuts IF c < v]) FOR v IN t] AS t_bins,
           [len([c FOR c IN cuts IF c < v]) FOR v IN s] AS s_bins
    FROM cut
), shares AS (
    SELECT *, (len([b FOR b IN t_bins IF b = bin]) + 0.5) / (len(t_bins) + 0.5 * n_bins) AS t,
              (len([b FOR b IN s_bins IF b = bin]) + 0.5) / (len(s_bins) + 0.5 * n_bins) AS s
    FROM binned
)
SELECT feature, training_mean, scoring_mean, n_bins, sum((s - t) * ln(s / t)) AS psi
FROM shares GROUP BY ALL
"""
