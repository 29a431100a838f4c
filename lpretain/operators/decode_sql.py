"""Plain DuckDB SQL for naming and decoding pool logs.

Logs get their block time from the one header of their block (logs without
one are not read) and are collapsed to one row per log; each event type is
then decoded from its topics and ABI words, exact 256-bit values as
canonical decimal text.
"""

from __future__ import annotations

from lpretain.functions.sqltext import address, digits, int_long, int_text, uint_text, word
from lpretain.operators.decode import EVENT_SIGNATURES
from lpretain.sources.bronze_sql import BRONZE_CTE, HEADERS_CTE

TIMED_CTE = """timed AS (
  SELECT b.block_number, b.transaction_hash, b.transaction_index, b.log_index, h.timestamp,
         b.chain_name, b.pool_address, b.topic0, b.topic1, b.topic2, b.topic3, b.data
  FROM bronze b JOIN headers h ON b.chain_name = h.chain_name AND b.block_number = h.number
  WHERE b.log_index IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY b.chain_name, b.block_number, b.log_index
    ORDER BY b.transaction_index DESC NULLS LAST, b.transaction_hash, b.pool_address,
             b.topic0, b.topic1, b.topic2, b.topic3, b.data) = 1)"""

LOG_CTES = f"{BRONZE_CTE},\n{HEADERS_CTE},\n{TIMED_CTE}"


def _signature_list(name: str) -> str:
    return ", ".join(f"'{h}'" for h in EVENT_SIGNATURES[name])


def _tick(topic: str) -> str:
    return int_long(f"coalesce({digits(topic)}, '')")


_BASE = "block_number, transaction_hash, transaction_index, log_index, timestamp, chain_name, pool_address"

_NAME_CASE = "CASE " + " ".join(
    f"WHEN topic0 IN ({_signature_list(n)}) THEN '{n}'" for n in EVENT_SIGNATURES
) + " END"

# event_classify: one row per log identity, named by its signature hash.
EVENT_NAMES_SQL = f"""WITH {BRONZE_CTE}
SELECT chain_name, block_number, log_index, pool_address, topic0, {_NAME_CASE} AS event_name
FROM bronze
WHERE block_number IS NOT NULL AND log_index IS NOT NULL
QUALIFY row_number() OVER (
  PARTITION BY chain_name, block_number, log_index ORDER BY topic0, pool_address) = 1"""

MINT_COLUMNS = f"""{_BASE},
  {address(word('data', 0))} AS sender, {address(digits('topic1'))} AS owner,
  {_tick('topic2')} AS tick_lower, {_tick('topic3')} AS tick_upper,
  {uint_text(word('data', 1))} AS amount, {uint_text(word('data', 2))} AS amount0,
  {uint_text(word('data', 3))} AS amount1"""

BURN_COLUMNS = f"""{_BASE},
  {address(digits('topic1'))} AS owner, {_tick('topic2')} AS tick_lower, {_tick('topic3')} AS tick_upper,
  {uint_text(word('data', 0))} AS amount, {uint_text(word('data', 1))} AS amount0,
  {uint_text(word('data', 2))} AS amount1"""

# decode_mint: every Mint log with a header, decoded.
MINT_EVENTS_SQL = f"""WITH {LOG_CTES}
SELECT {MINT_COLUMNS} FROM timed WHERE topic0 IN ({_signature_list('Mint')})"""

# decode_burn: every Burn log with a header, decoded.
BURN_EVENTS_SQL = f"""WITH {LOG_CTES}
SELECT {BURN_COLUMNS} FROM timed WHERE topic0 IN ({_signature_list('Burn')})"""

# decode_swap: every Swap log with a header, decoded.
SWAP_EVENTS_SQL = f"""WITH {LOG_CTES}
SELECT {_BASE},
  {address(digits('topic1'))} AS sender, {address(digits('topic2'))} AS recipient,
  {int_text(word('data', 0))} AS amount0, {int_text(word('data', 1))} AS amount1,
  {uint_text(word('data', 2))} AS sqrt_price_x96, {uint_text(word('data', 3))} AS liquidity,
  {int_long(word('data', 4))} AS tick
FROM timed WHERE topic0 IN ({_signature_list('Swap')})"""

# decode_initialize: every Initialize log (either signature) with a header, decoded.
INITIALIZE_EVENTS_SQL = f"""WITH {LOG_CTES}
SELECT {_BASE}, {uint_text(word('data', 0))} AS sqrt_price_x96, {int_long(word('data', 1))} AS tick
FROM timed WHERE topic0 IN ({_signature_list('Initialize')})"""

# stage_swaps: decoded swaps with the block time named as in the event tables.
STAGED_SWAPS_SQL = f"""WITH {LOG_CTES}
SELECT block_number, transaction_hash, transaction_index, log_index, timestamp AS block_timestamp,
  chain_name, pool_address,
  {address(digits('topic1'))} AS sender, {address(digits('topic2'))} AS recipient,
  {int_text(word('data', 0))} AS amount0, {int_text(word('data', 1))} AS amount1,
  {uint_text(word('data', 2))} AS sqrt_price_x96, {uint_text(word('data', 3))} AS liquidity,
  {int_long(word('data', 4))} AS tick
FROM timed WHERE topic0 IN ({_signature_list('Swap')})"""

# log_block_join: timed logs above each pool's latest 'decode' marker (-1 when none).
LOGS_ABOVE_MARKER_SQL = f"""WITH {LOG_CTES},
floors AS (
  SELECT chain_name, lower(pool_address) AS pool_address, arg_max(last_block, (updated_at, last_block)) AS m
  FROM ingest_markers WHERE pipeline = 'decode' GROUP BY chain_name, lower(pool_address))
SELECT t.block_number, t.transaction_hash, t.transaction_index, t.log_index, t.timestamp, t.chain_name,
       t.pool_address, t.topic0, t.topic1, t.topic2, t.topic3, t.data
FROM timed t LEFT JOIN floors f ON t.chain_name = f.chain_name AND t.pool_address = f.pool_address
WHERE t.block_number > coalesce(f.m, -1)"""

COLLECT_COLUMNS = f"""{_BASE},
  {address(digits('topic1'))} AS owner, {address(word('data', 0))} AS recipient,
  {_tick('topic2')} AS tick_lower, {_tick('topic3')} AS tick_upper,
  {uint_text(word('data', 1))} AS amount0, {uint_text(word('data', 2))} AS amount1"""

# decode_collect: every Collect log with a header, decoded.
COLLECT_EVENTS_SQL = f"""WITH {LOG_CTES}
SELECT {COLLECT_COLUMNS} FROM timed WHERE topic0 IN ({_signature_list('Collect')})"""

# decode_declared_event, for its default: every Flash log with a header, decoded.
_FLASH_AMOUNTS = ", ".join(f"{uint_text(word('data', i))} AS {name}" for i, name in enumerate(["amount0", "amount1", "paid0", "paid1"]))
FLASH_EVENTS_SQL = f"""WITH {LOG_CTES}
SELECT {_BASE}, {address(digits('topic1'))} AS sender, {address(digits('topic2'))} AS recipient, {_FLASH_AMOUNTS}
FROM timed WHERE topic0 IN ({_signature_list('Flash')})"""
