"""Plain DuckDB SQL for the cohort retention measures of the LP mart."""

from __future__ import annotations

from lpretain.operators.positions_sql import MART_CTES


def _share(days: int) -> str:
    secs = days * 86400
    return (f"CAST(round(100.0 * count(*) FILTER (WHERE duration_seconds >= {secs} OR status = 0) / count(*), 2)"
            f" AS DECIMAL(5,2))")


# cohort_retention: LP count and 7- and 30-day retained shares per pool cohort.
COHORT_RETENTION_SQL = f"""WITH {MART_CTES}
SELECT chain_name, pool_address, lp_cohort, count(*) AS n_lps,
       {_share(7)} AS retention_7d, {_share(30)} AS retention_30d
FROM lp_mart GROUP BY chain_name, pool_address, lp_cohort"""

# median_hold: interpolated median holding time of exited LPs per pool cohort.
MEDIAN_HOLD_SQL = f"""WITH {MART_CTES}
SELECT chain_name, pool_address, lp_cohort,
       CAST(quantile_cont(duration_seconds, 0.5) FILTER (WHERE status = 1) AS DOUBLE) AS median_hold_seconds
FROM lp_mart GROUP BY chain_name, pool_address, lp_cohort"""
