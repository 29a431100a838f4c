"""Plain DuckDB SQL for bursts of activity, and exact counts of active LPs to hold estimates against."""

from __future__ import annotations

from lpretain.operators.decode_sql import LOG_CTES, _signature_list
from lpretain.operators.positions_sql import LP_EVENT_CTES

# lp_activity_bursts: events numbered by the gaps of more than a day before them.
ACTIVITY_BURSTS_SQL = f"""WITH {LP_EVENT_CTES},
gaps AS (
  SELECT *, coalesce(block_timestamp - lag(block_timestamp) OVER lp > 86400, true) AS opens FROM lp_events
  WINDOW lp AS (PARTITION BY chain_name, pool_address, owner ORDER BY block_timestamp)),
numbered AS (
  SELECT *, count_if(opens) OVER (PARTITION BY chain_name, pool_address, owner ORDER BY block_timestamp) AS burst FROM gaps)
SELECT chain_name, pool_address, owner, min(block_timestamp) AS burst_start, max(block_timestamp) AS burst_end,
       count_if(event_type = 'Mint') AS n_mints, count_if(event_type = 'Burn') AS n_burns,
       count_if(event_type = 'Mint') > 0 AND count_if(event_type = 'Burn') > 0 AND count(DISTINCT position_key) > 1 AS moved
FROM numbered GROUP BY chain_name, pool_address, owner, burst"""

# Exact numbers of LPs active in the 7 and 30 days up to each day, which rolling_active_lps estimates.
EXACT_ACTIVE_LPS_SQL = f"""WITH {LOG_CTES},
active AS (
  SELECT DISTINCT chain_name, pool_address, DATE '1970-01-01' + CAST(timestamp // 86400 AS INTEGER) AS day, right(lower(topic1), 40) AS owner
  FROM timed WHERE topic0 IN ({_signature_list('Mint')}, {_signature_list('Burn')}) AND topic1 IS NOT NULL),
lives AS (SELECT chain_name, pool_address, min(day) AS first_day, max(day) AS last_day FROM active GROUP BY ALL),
days AS (
  SELECT chain_name, pool_address, CAST(unnest(generate_series(first_day, last_day, INTERVAL 1 DAY)) AS DATE) AS day FROM lives)
SELECT d.chain_name, d.pool_address, d.day, count(DISTINCT owner) FILTER (WHERE a.day > d.day - 7) AS active_7d, count(DISTINCT owner) AS active_30d
FROM days d JOIN active a ON a.chain_name = d.chain_name AND a.pool_address = d.pool_address AND a.day <= d.day AND a.day > d.day - 30
GROUP BY ALL"""
