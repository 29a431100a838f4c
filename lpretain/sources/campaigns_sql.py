"""Plain DuckDB SQL for staged campaigns and the global campaign span."""

from __future__ import annotations

from lpretain.functions.sqltext import read_long


def _none(c: str) -> str:
    return f"(CASE WHEN {c} IN ('', 'None') THEN NULL ELSE {c} END)"


_AMOUNT = _none("amount")
_AMOUNT_RE = "'^([+-]?)0*([0-9]+)(\\.0*)?$'"

STAGED_CTE = f"""staged AS (
  SELECT {_none('campaign_id')} AS campaign_id, {_none('opportunity_id')} AS opportunity_id,
         {read_long(_none('start_timestamp'))} AS start_timestamp,
         {read_long(_none('end_timestamp'))} AS end_timestamp,
         CASE WHEN regexp_matches(trim({_AMOUNT}), {_AMOUNT_RE})
              THEN CASE WHEN regexp_extract(trim({_AMOUNT}), {_AMOUNT_RE}, 2) = '0' THEN '0'
                        ELSE (CASE WHEN regexp_extract(trim({_AMOUNT}), {_AMOUNT_RE}, 1) = '-' THEN '-' ELSE '' END)
                             || regexp_extract(trim({_AMOUNT}), {_AMOUNT_RE}, 2) END END AS total_reward_amount,
         {_none('symbol_reward_token')} AS symbol_reward_token,
         TRY_CAST({read_long(_none('decimals_reward_token'))} AS INTEGER) AS decimals_reward_token,
         TRY_CAST(TRY_CAST({_none('daily_rewards_value')} AS DECIMAL(38,10)) AS DECIMAL(20,6)) AS daily_rewards_usd,
         {_none('daily_rewards_token_symbol')} AS daily_rewards_token_symbol
  FROM stored_campaigns
  WHERE {_none('campaign_id')} IS NOT NULL)"""

# stage_campaigns: typed campaigns with an id and their length in whole days.
STAGED_CAMPAIGNS_SQL = f"""WITH {STAGED_CTE}
SELECT campaign_id, opportunity_id, start_timestamp, end_timestamp, total_reward_amount, symbol_reward_token,
       decimals_reward_token, daily_rewards_usd, daily_rewards_token_symbol,
       CAST(round((end_timestamp - start_timestamp) / 86400.0) AS INTEGER) AS campaign_duration_days
FROM staged"""

WINDOW_CTE = """campaign_span AS (
  SELECT min(start_timestamp) AS campaign_start, max(end_timestamp) AS campaign_end FROM staged)"""

# campaign_window: earliest start and latest end over all staged campaigns.
CAMPAIGN_WINDOW_SQL = f"""WITH {STAGED_CTE},
{WINDOW_CTE}
SELECT campaign_start, campaign_end FROM campaign_span"""
