"""Plain DuckDB SQL for the measures per pool."""

from __future__ import annotations

from lpretain.functions.sqltext import read_long
from lpretain.operators.decode_sql import BURN_COLUMNS, COLLECT_COLUMNS, EVENT_NAMES_SQL, LOG_CTES, _signature_list
from lpretain.operators.positions_sql import MART_CTES

# pool_activity_daily: events and distinct minting or burning owners per pool and UTC day.
POOL_ACTIVITY_SQL = f"""WITH {LOG_CTES},
events AS (
  SELECT chain_name, pool_address, DATE '1970-01-01' + CAST(timestamp // 86400 AS INTEGER) AS day, topic1,
         topic0 IN ({_signature_list('Mint')}) AS mint, topic0 IN ({_signature_list('Burn')}) AS burn,
         topic0 IN ({_signature_list('Swap')}) AS swap
  FROM timed)
SELECT chain_name, pool_address, day, count_if(mint) AS n_mints, count_if(burn) AS n_burns, count_if(swap) AS n_swaps,
       count(DISTINCT right(lower(topic1), 40)) FILTER (WHERE mint OR burn) AS n_active_lps
FROM events WHERE mint OR burn OR swap GROUP BY ALL"""

# lp_fee_income: exact sums of collected and withdrawn tokens per LP, and their difference.
FEE_INCOME_SQL = f"""WITH {LOG_CTES},
burns AS (SELECT {BURN_COLUMNS} FROM timed WHERE topic0 IN ({_signature_list('Burn')})),
collects AS (SELECT {COLLECT_COLUMNS} FROM timed WHERE topic0 IN ({_signature_list('Collect')})),
flows AS (
  SELECT chain_name, pool_address, owner, 0 AS c, amount0::BIGNUM AS w0, amount1::BIGNUM AS w1, 0::BIGNUM AS c0, 0::BIGNUM AS c1 FROM burns
  UNION ALL
  SELECT chain_name, pool_address, owner, 1, 0::BIGNUM, 0::BIGNUM, amount0::BIGNUM, amount1::BIGNUM FROM collects)
SELECT chain_name, pool_address, owner, CAST(sum(c) AS BIGINT) AS n_collects,
       CAST(sum(w0) AS VARCHAR) AS withdrawn0, CAST(sum(w1) AS VARCHAR) AS withdrawn1,
       CAST(sum(c0) AS VARCHAR) AS collected0, CAST(sum(c1) AS VARCHAR) AS collected1,
       CAST(sum(c0) - sum(w0) AS VARCHAR) AS fees0, CAST(sum(c1) - sum(w1) AS VARCHAR) AS fees1
FROM flows GROUP BY ALL"""

# load_freshness: lag of each pool's markers behind its chain, and its logs not decoded yet.
LOAD_FRESHNESS_SQL = f"""WITH pools AS (
  SELECT chain_name, lower(pool_address) AS pool_address FROM chain_logs
  UNION SELECT chain_name, lower(pool_address) FROM ingest_markers),
marked AS (
  SELECT p.*, coalesce(max(last_block) FILTER (WHERE pipeline = 'ingest'), -1) AS ingest_block,
         coalesce(max(last_block) FILTER (WHERE pipeline = 'decode'), -1) AS decode_block
  FROM pools p LEFT JOIN ingest_markers m ON m.chain_name = p.chain_name AND lower(m.pool_address) = p.pool_address
  GROUP BY ALL),
logs AS (
  SELECT DISTINCT chain_name, lower(pool_address) AS pool_address, {read_long('block_number')} AS block, {read_long('log_index')} AS place
  FROM chain_logs)
SELECT m.chain_name, m.pool_address, h.chain_height, m.ingest_block,
       if(h.chain_height IS NULL, NULL, greatest(h.chain_height - m.ingest_block, 0)) AS ingest_lag, m.decode_block,
       (SELECT count(*) FROM logs l WHERE l.chain_name = m.chain_name AND l.pool_address = m.pool_address
        AND l.block > m.decode_block AND l.place IS NOT NULL) AS undecoded_logs
FROM marked m LEFT JOIN (SELECT chain_name, max(height) AS chain_height FROM chain_heights GROUP BY ALL) h USING (chain_name)"""


def _left(group: str, days: int) -> str:
    return f"count_if({group} AND p.status = 1 AND p.exit_timestamp > s.ends AND p.exit_timestamp <= s.ends + {days * 86400})"


def _there(group: str) -> str:
    return f"count_if({group} AND (p.status = 0 OR p.exit_timestamp > s.ends))"


_NEW, _PRIOR = "p.first_mint_timestamp BETWEEN s.starts AND s.ends", "p.first_mint_timestamp < s.starts"
_COUNTS = {"n_new": f"count_if({_NEW})", "n_new_at_end": _there(_NEW), "n_new_left_7d": _left(_NEW, 7), "n_new_left_30d": _left(_NEW, 30),
           "n_prior_at_end": _there(_PRIOR), "n_prior_left_7d": _left(_PRIOR, 7), "n_prior_left_30d": _left(_PRIOR, 30)}

# campaign_effect: new and earlier LPs at the end of each campaign's rewards, and those who left soon after.
CAMPAIGN_EFFECT_SQL = f"""WITH {MART_CTES},
spans AS (
  SELECT campaign_id, opportunity_id, min(start_timestamp) AS starts, max(end_timestamp) AS ends
  FROM staged GROUP BY campaign_id, opportunity_id),
rewarded AS (
  SELECT DISTINCT chain_name, lower(explorer_address) AS pool_address, json_extract_string(body, '$[0].id') AS opportunity_id
  FROM opportunity_payloads WHERE json_valid(body))
SELECT s.campaign_id, s.opportunity_id, r.chain_name, r.pool_address,
       {', '.join(f'if(r.pool_address IS NULL OR s.starts IS NULL OR s.ends IS NULL, NULL, {c}) AS {n}' for n, c in _COUNTS.items())}
FROM spans s LEFT JOIN rewarded r ON r.opportunity_id = s.opportunity_id
LEFT JOIN lp_mart p ON p.chain_name = r.chain_name AND p.pool_address = r.pool_address
GROUP BY s.campaign_id, s.opportunity_id, r.chain_name, r.pool_address, s.starts, s.ends"""

# event_count_totals: logs at each of the eight levels of detail.
_LEVELS = [(chain, pool, event) for chain in (0, 1) for pool in (0, 1) for event in (0, 1)]
EVENT_TOTALS_SQL = f"WITH named AS ({EVENT_NAMES_SQL})\n" + "\nUNION ALL\n".join(
    f"""SELECT {'NULL' if chain else 'chain_name'} AS chain_name, {'NULL' if pool else 'pool_address'} AS pool_address,
  {'NULL' if event else 'event_name'} AS event_name, {chain} = 1 AS all_chains, {pool} = 1 AS all_pools, {event} = 1 AS all_events, count(*) AS n_logs
FROM named GROUP BY ALL HAVING count(*) > 0""" for chain, pool, event in _LEVELS)
