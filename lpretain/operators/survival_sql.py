"""Plain DuckDB SQL for the survival tables over all LP mart subjects."""

from __future__ import annotations

from lpretain.operators.positions_sql import MART_CTES

# status_summary: all, exited and active subjects.
STATUS_SUMMARY_SQL = f"""WITH {MART_CTES}
SELECT count(*) AS n_lps, count(*) FILTER (WHERE status = 1) AS n_exited,
       count(*) FILTER (WHERE status = 0) AS n_active
FROM lp_mart"""

_RISK_CTES = f"""{MART_CTES},
at_time AS (
  SELECT duration_seconds, count(*) FILTER (WHERE status = 1) AS exits,
         count(*) FILTER (WHERE status = 0) AS censored, count(*) AS leaving
  FROM lp_mart GROUP BY duration_seconds),
risk AS (
  SELECT duration_seconds, duration_seconds / 86400.0 AS duration_days,
         sum(leaving) OVER (ORDER BY duration_seconds DESC) AS at_risk, exits, censored
  FROM at_time)"""

# risk_table: at risk, exits and censored at each observed holding time.
RISK_TABLE_SQL = f"""WITH {_RISK_CTES}
SELECT duration_seconds, duration_days, at_risk, exits, censored FROM risk"""

# km_curve: the Kaplan-Meier product over all subjects, with S(0) = 1.
KM_CURVE_SQL = f"""WITH {_RISK_CTES},
curve AS (
  SELECT duration_seconds, duration_days,
         product(1.0 - exits / at_risk) OVER (ORDER BY duration_seconds) AS survival
  FROM risk)
SELECT duration_seconds, duration_days, survival FROM curve
UNION ALL
SELECT 0, 0.0, 1.0 WHERE NOT EXISTS (SELECT 1 FROM lp_mart WHERE duration_seconds = 0)"""

# exit_histogram: exited subjects in 30 equal-width bins of holding time.
EXIT_HISTOGRAM_SQL = f"""WITH {MART_CTES},
exited AS (SELECT duration_seconds AS s FROM lp_mart WHERE status = 1),
span AS (
  SELECT CASE WHEN min(s) = max(s) THEN min(s) - 43200 ELSE min(s) END AS lo,
         CASE WHEN min(s) = max(s) THEN max(s) + 43200 ELSE max(s) END AS hi
  FROM exited HAVING count(*) > 0),
binned AS (
  SELECT CAST(least(29, (30 * (e.s - span.lo)) // (span.hi - span.lo)) AS INTEGER) AS bin
  FROM exited e CROSS JOIN span),
bins AS (SELECT CAST(range AS INTEGER) AS bin FROM range(30))
SELECT b.bin, (span.lo + b.bin * (span.hi - span.lo) / 30.0) / 86400.0 AS bin_start_days,
       (span.lo + (b.bin + 1) * (span.hi - span.lo) / 30.0) / 86400.0 AS bin_end_days,
       (SELECT count(*) FROM binned x WHERE x.bin = b.bin) AS n_exits
FROM bins b CROSS JOIN span"""

# Tolerance under which a survival estimate counts as at or below one half,
# so that products that equal 0.5 exactly are not lost to rounding.
MEDIAN_SLACK = 1e-12

# median_survival_by_pool: counts and the Kaplan-Meier median per pool address
# (all chains of that address together).
MEDIAN_SURVIVAL_BY_POOL_SQL = f"""WITH {MART_CTES},
per_time AS (
  SELECT pool_address, duration_seconds, count(*) FILTER (WHERE status = 1) AS exits, count(*) AS leaving
  FROM lp_mart GROUP BY pool_address, duration_seconds),
risk AS (
  SELECT pool_address, duration_seconds, exits,
         sum(leaving) OVER (PARTITION BY pool_address ORDER BY duration_seconds DESC) AS at_risk
  FROM per_time),
curve AS (
  SELECT pool_address, duration_seconds,
         product(1.0 - exits / at_risk) OVER (PARTITION BY pool_address ORDER BY duration_seconds) AS s
  FROM risk),
med AS (
  SELECT pool_address, min(duration_seconds) FILTER (WHERE s <= 0.5 + {MEDIAN_SLACK}) / 86400.0 AS km_median_days
  FROM curve GROUP BY pool_address),
counts AS (
  SELECT pool_address, count(*) AS n_lps, count(*) FILTER (WHERE status = 1) AS n_exited,
         count(*) FILTER (WHERE status = 0) AS n_active
  FROM lp_mart GROUP BY pool_address)
SELECT c.pool_address, c.n_lps, c.n_exited, c.n_active, m.km_median_days
FROM counts c JOIN med m ON c.pool_address = m.pool_address"""
