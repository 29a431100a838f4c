"""Plain DuckDB SQL for the bronze layer: typed logs, one header per block,
one row per log.  Each ``*_SQL`` constant is one complete query over the
landed tables; the ``*_CTE`` fragments are shared by the other statements.
"""

from __future__ import annotations

from lpretain.functions.sqltext import absent, read_long

BRONZE_CTE = f"""bronze AS (
  SELECT {read_long('block_number')} AS block_number, transaction_hash,
         {read_long('transaction_index')} AS transaction_index, {read_long('log_index')} AS log_index,
         lower(address) AS address, {absent('topic0')} AS topic0, {absent('topic1')} AS topic1,
         {absent('topic2')} AS topic2, {absent('topic3')} AS topic3, {absent('data')} AS data,
         chain_name, lower(pool_address) AS pool_address
  FROM chain_logs)"""

HEADERS_CTE = f"""headers AS (
  SELECT chain_name, number, min(ts) AS timestamp
  FROM (SELECT chain_name, {read_long('number')} AS number, {read_long('timestamp')} AS ts FROM block_headers)
  WHERE number IS NOT NULL AND ts IS NOT NULL
  GROUP BY chain_name, number)"""

# header_dedupe: one typed header per chain and block, the smallest readable time.
DEDUPED_HEADERS_SQL = f"""WITH {HEADERS_CTE}
SELECT chain_name, number, timestamp FROM headers"""

# bronze_log_dedupe: one typed row per (chain, block, log index); a copy with
# a transaction index, then with more fields present, is kept.
DEDUPED_LOGS_SQL = f"""WITH {BRONZE_CTE}
SELECT block_number, transaction_hash, transaction_index, log_index, address,
       topic0, topic1, topic2, topic3, data, chain_name, pool_address
FROM bronze
WHERE block_number IS NOT NULL AND log_index IS NOT NULL
QUALIFY row_number() OVER (
  PARTITION BY chain_name, block_number, log_index
  ORDER BY transaction_index DESC NULLS LAST, transaction_hash, address, topic0, topic1, topic2, topic3,
           data, pool_address) = 1"""

# bronze_normalize: every landed row in typed form.
NORMALIZED_LOGS_SQL = f"""WITH {BRONZE_CTE}
SELECT block_number, transaction_hash, transaction_index, log_index, address,
       topic0, topic1, topic2, topic3, data, chain_name, pool_address
FROM bronze"""
