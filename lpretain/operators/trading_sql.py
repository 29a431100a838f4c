"""Plain DuckDB SQL for prices before liquidity events and for trading volume."""

from __future__ import annotations

from lpretain.functions.sqltext import int_value, uint_text, word
from lpretain.operators.decode_sql import _signature_list
from lpretain.operators.positions_sql import LP_EVENT_CTES

_PLACE = "block_number, log_index"

# lp_event_value: the last swap before each liquidity event, and the event's value at that price.
EVENT_VALUE_SQL = f"""WITH {LP_EVENT_CTES},
swaps AS (
  SELECT chain_name, pool_address, {_PLACE}, CAST({uint_text(word('data', 2))} AS DOUBLE) / 79228162514264337593543950336.0 AS root
  FROM timed WHERE topic0 IN ({_signature_list('Swap')})),
both_kinds AS (
  SELECT chain_name, pool_address, {_PLACE}, event_type, owner, CAST(amount0_raw AS DOUBLE) AS a0, CAST(amount1_raw AS DOUBLE) AS a1, NULL AS swap
  FROM lp_events
  UNION ALL
  SELECT chain_name, pool_address, {_PLACE}, NULL, NULL, NULL, NULL, {{'b': block_number, 'i': log_index, 'p': root * root}} FROM swaps),
priced AS (
  SELECT *, last_value(swap IGNORE NULLS) OVER (PARTITION BY chain_name, pool_address ORDER BY {_PLACE}) AS latest FROM both_kinds)
SELECT chain_name, {_PLACE}, pool_address, event_type, owner, latest.b AS swap_block_number, latest.i AS swap_log_index,
       latest.p AS spot_price, a0 * latest.p + a1 AS value_token1
FROM priced WHERE event_type IS NOT NULL"""

# swap_volume_24h: swaps and exact volume of the 24 hours that end with each swap.
SWAP_VOLUME_SQL = f"""WITH {LP_EVENT_CTES},
swaps AS (
  SELECT chain_name, {_PLACE}, pool_address, timestamp, {int_value(word('data', 0))} AS a0, {int_value(word('data', 1))} AS a1
  FROM timed WHERE topic0 IN ({_signature_list('Swap')})),
unsigned AS (
  SELECT chain_name, {_PLACE}, pool_address, timestamp, if(a0 < 0::BIGNUM, -a0, a0) AS a0, if(a1 < 0::BIGNUM, -a1, a1) AS a1 FROM swaps)
SELECT chain_name, {_PLACE}, pool_address, timestamp, count(*) OVER day AS n_swaps_24h,
       CAST(sum(a0) OVER day AS VARCHAR) AS volume0_24h, CAST(sum(a1) OVER day AS VARCHAR) AS volume1_24h
FROM unsigned
WINDOW day AS (PARTITION BY chain_name, pool_address ORDER BY timestamp RANGE BETWEEN 86399 PRECEDING AND CURRENT ROW)"""
