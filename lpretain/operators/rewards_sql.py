"""Plain DuckDB SQL for the time that LPs held liquidity under rewards."""

from __future__ import annotations

from lpretain.operators.positions_sql import MART_CTES

# lp_reward_exposure: rewarded time by counting, between any two campaign edges of a pool, whether a campaign runs there.
REWARD_EXPOSURE_SQL = f"""WITH {MART_CTES},
spans AS (
  SELECT DISTINCT r.chain_name, lower(r.explorer_address) AS pool_address, s.starts, s.ends
  FROM (SELECT campaign_id, opportunity_id, min(start_timestamp) AS starts, max(end_timestamp) AS ends
        FROM staged GROUP BY campaign_id, opportunity_id) s
  JOIN opportunity_payloads r ON json_valid(r.body) AND json_extract_string(r.body, '$[0].id') = s.opportunity_id
  WHERE s.starts <= s.ends),
edges AS (SELECT chain_name, pool_address, starts AS edge FROM spans UNION SELECT chain_name, pool_address, ends FROM spans),
pieces AS (
  SELECT chain_name, pool_address, edge, lead(edge) OVER (PARTITION BY chain_name, pool_address ORDER BY edge) AS next_edge FROM edges),
running AS (
  SELECT * FROM pieces p WHERE EXISTS (
    SELECT 1 FROM spans s WHERE s.chain_name = p.chain_name AND s.pool_address = p.pool_address AND s.starts <= p.edge AND s.ends >= p.next_edge))
SELECT m.chain_name, m.pool_address, m.owner, m.duration_seconds, CAST(coalesce(c.seconds, 0) AS BIGINT) AS rewarded_seconds,
       if(m.duration_seconds = 0, NULL, coalesce(c.seconds, 0) / m.duration_seconds) AS rewarded_share,
       CASE WHEN s.first_start IS NULL THEN NULL WHEN s.inside THEN 'during_campaign'
            WHEN m.first_mint_timestamp < s.first_start THEN 'pre_campaign' ELSE 'post_campaign' END AS own_cohort
FROM lp_mart m,
LATERAL (SELECT sum(greatest(least(next_edge, m.exit_timestamp) - greatest(edge, m.first_mint_timestamp), 0)) AS seconds
         FROM running r WHERE r.chain_name = m.chain_name AND r.pool_address = m.pool_address) c,
LATERAL (SELECT min(starts) AS first_start, bool_or(m.first_mint_timestamp BETWEEN starts AND ends) AS inside
         FROM spans s WHERE s.chain_name = m.chain_name AND s.pool_address = m.pool_address) s"""
