"""Plain DuckDB SQL for the processing markers of landed pools."""

from __future__ import annotations

# watermark_lookup: last processed block per pipeline and landed pool, -1 when unmarked.
WATERMARKS_SQL = """WITH pools AS (
  SELECT DISTINCT chain_name, lower(pool_address) AS pool_address FROM chain_logs),
pipelines AS (SELECT * FROM (VALUES ('ingest'), ('decode')) AS t(pipeline)),
matched AS (
  SELECT p.pipeline, o.chain_name, o.pool_address, m.last_block, m.updated_at
  FROM pools o CROSS JOIN pipelines p
  LEFT JOIN ingest_markers m
    ON m.pipeline = p.pipeline AND m.chain_name = o.chain_name AND lower(m.pool_address) = o.pool_address)
SELECT pipeline, chain_name, pool_address,
       coalesce(arg_max(last_block, (updated_at, last_block)), -1) AS last_block
FROM matched GROUP BY pipeline, chain_name, pool_address"""
