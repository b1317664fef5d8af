"""Reference SQL (DuckDB dialect) for run history and the refresh gate."""

from dialsense.operators.contacts_sql import VARIANT_COUNTS_SQL

RUN_COUNTS_SQL = """
WITH r AS (
  SELECT phone_number, id, count,
         count(*) OVER (PARTITION BY phone_number) AS n_runs,
         row_number() OVER (PARTITION BY phone_number ORDER BY id DESC) AS rn
  FROM conversion_log WHERE phone_number IS NOT NULL)
SELECT phone_number, n_runs, id AS last_id, count AS last_count FROM r WHERE rn = 1
"""

REFRESH_GATE_SQL = f"""
WITH v AS ({VARIANT_COUNTS_SQL}),
r AS (SELECT phone_number, count(*) AS n FROM conversion_log GROUP BY phone_number)
SELECT v.number, v.n_variants, coalesce(r.n, 0) AS n_runs,
       (coalesce(r.n, 0) = 0
        OR (coalesce(r.n, 0) * 1.0 / v.n_variants > 0.85 AND coalesce(r.n, 0) * 1.0 / v.n_variants < 1.15)) AS should_run
FROM v LEFT JOIN r ON v.number = r.phone_number
"""

BLOCKED_NUMBERS_REPORT_SQL = f"""
WITH g AS ({REFRESH_GATE_SQL}), rc AS ({RUN_COUNTS_SQL})
SELECT g.number, g.n_variants, g.n_runs,
       CASE WHEN 20 * g.n_runs <= 17 * g.n_variants THEN 'below_band' ELSE 'above_band' END AS reason,
       rc.last_count
FROM g LEFT JOIN rc ON g.number = rc.phone_number
WHERE NOT g.should_run
"""

VARIANT_DRIFT_REPORT_SQL = f"""
WITH v AS ({VARIANT_COUNTS_SQL}), rc AS ({RUN_COUNTS_SQL})
SELECT v.number, v.n_variants, rc.last_count,
       (v.n_variants - rc.last_count) * 1.0 / rc.last_count AS drift,
       abs((v.n_variants - rc.last_count) * 1.0 / rc.last_count) > 0.15 AS moved
FROM v JOIN rc ON v.number = rc.phone_number
WHERE rc.last_count > 0
"""
