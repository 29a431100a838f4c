"""Plain DuckDB SQL for landed API payloads: resolving watched opportunity
URLs, flattening campaign lists, and choosing the campaigns not yet stored."""

from __future__ import annotations

# opportunity_resolve: each distinct watched URL, its last three path pieces,
# and the id of the first element of the latest matching search response.
RESOLVED_URLS_SQL = """WITH urls AS (
  SELECT DISTINCT url FROM watch_urls),
parts AS (
  SELECT url, string_split(url, '/') AS p FROM urls),
keyed AS (
  SELECT url,
         CASE WHEN len(p) >= 3 THEN p[-3] END AS chain_name,
         CASE WHEN len(p) >= 3 THEN p[-2] END AS opportunity_type,
         CASE WHEN len(p) >= 3 THEN p[-1] END AS explorer_address
  FROM parts),
latest AS (
  SELECT chain_name, opportunity_type, explorer_address, arg_max(body, fetched_at) AS body
  FROM opportunity_payloads GROUP BY chain_name, opportunity_type, explorer_address)
SELECT k.url, k.chain_name, k.opportunity_type, k.explorer_address,
       CASE WHEN json_valid(l.body) AND json_type(l.body) = 'ARRAY' AND json_array_length(l.body) > 0
                 AND json_type(json_extract(l.body, '$[0].id')) NOT IN ('NULL')
            THEN json_extract_string(l.body, '$[0].id') END AS opportunity_id
FROM keyed k
LEFT JOIN latest l ON k.chain_name = l.chain_name AND k.opportunity_type = l.opportunity_type
     AND k.explorer_address = l.explorer_address"""


_FIELDS = {
    "campaign_id": "$.id",
    "start_timestamp": "$.startTimestamp",
    "end_timestamp": "$.endTimestamp",
    "amount": "$.amount",
    "symbol_reward_token": "$.params.symbolRewardToken",
    "decimals_reward_token": "$.params.decimalsRewardToken",
    "daily_rewards_value": "$.dailyRewardsBreakdown[0].value",
    "daily_rewards_token_symbol": "$.dailyRewardsBreakdown[0].token.symbol",
}
_FIELD_LIST = ",\n         ".join(f"json_extract_string(e, '{path}') AS {name}" for name, path in _FIELDS.items())

FLAT_CTE = f"""latest AS (
  SELECT opportunity_id, arg_max(body, fetched_at) AS body FROM campaign_payloads GROUP BY opportunity_id),
lists AS (
  SELECT opportunity_id, body, unnest(range(CAST(json_array_length(body) AS BIGINT))) AS i
  FROM latest WHERE json_valid(body) AND json_type(body) = 'ARRAY'),
elements AS (
  SELECT opportunity_id, CAST(i AS INTEGER) AS position, json_extract(body, '$[' || i || ']') AS e FROM lists),
flat AS (
  SELECT opportunity_id, position,
         {_FIELD_LIST}
  FROM elements
  QUALIFY campaign_id IS NULL
       OR row_number() OVER (PARTITION BY opportunity_id, campaign_id ORDER BY position) = 1)"""

# campaign_flatten: one text row per campaign of each opportunity's latest list.
FLAT_CAMPAIGNS_SQL = f"""WITH {FLAT_CTE}
SELECT opportunity_id, position, {", ".join(_FIELDS)} FROM flat"""

# campaign_insert_new: flattened campaigns whose id (NULL equal to NULL, stored
# 'None' read as NULL) is not stored yet.
NEW_CAMPAIGNS_SQL = f"""WITH {FLAT_CTE},
stored_ids AS (
  SELECT DISTINCT CASE WHEN campaign_id = 'None' THEN NULL ELSE campaign_id END AS cid FROM stored_campaigns)
SELECT campaign_id, opportunity_id, start_timestamp, end_timestamp, amount, symbol_reward_token,
       decimals_reward_token, daily_rewards_value, daily_rewards_token_symbol
FROM flat f
WHERE NOT EXISTS (SELECT 1 FROM stored_ids s WHERE s.cid IS NOT DISTINCT FROM f.campaign_id)"""
