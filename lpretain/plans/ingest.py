"""Incremental, replay-safe load of landed logs into bronze.

For each pool, logs above its ingest marker and at or below the chain
height (the greatest landed header number) are typed, de-duplicated,
anti-joined against bronze and appended; their headers follow; the marker
is moved to the height last, even when no log was new.  Whole logs are
shuffled once, by log, so a busy pool spreads over tasks; everything else
reads their keys only.  Bronze is partitioned by chain, and only stored keys
at or above each chain's least new block reach the anti-join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lpretain.plans import state
from lpretain.sources.bronze import LOG_ID, collapse_copies, deal_logs, dedupe_headers, normalize_logs
from lpretain.sources.markers import latest_markers, upsert_markers
from lpretain.sources.tables import Store

PLANS = "ingest/plans"


def chain_heights(headers: DataFrame) -> DataFrame:
    """Greatest landed block per chain (one row per chain)."""
    return headers.groupBy("chain_name").agg(F.max("number").alias("height"))


def ingest_plan(bronze: DataFrame, headers: DataFrame, markers: DataFrame) -> DataFrame:
    """One row per landed pool: the marker above which its logs are loaded (``_floor``) and its chain's height."""
    floors = latest_markers(markers, "ingest").withColumnRenamed("last_block", "_floor")
    pools = bronze.select("chain_name", "pool_address").distinct()
    plan = pools.join(floors, ["chain_name", "pool_address"], "left").join(chain_heights(headers), "chain_name")
    return plan.select("chain_name", "pool_address", F.coalesce("_floor", F.lit(-1)).alias("_floor"), "height")


def pending_logs(bronze: DataFrame, plan: DataFrame) -> DataFrame:
    """The logs to load, copies included.  The plan is small and broadcast, so no pool's logs are gathered in one task."""
    return bronze.join(F.broadcast(plan), ["chain_name", "pool_address"]) \
        .where((F.col("block_number") > F.col("_floor")) & (F.col("block_number") <= F.col("height"))) \
        .select(*state.BRONZE_LOG_SCHEMA.names)


def incremental_ingest(store: Store, raw_logs: DataFrame, raw_headers: DataFrame,
                       write_markers: bool = True, write_headers: bool = True) -> str:
    """Load new logs and headers into the store's bronze; returns the load id.

    The headers are those of all logs above the markers, not only of the
    rows just written: after a crash between the two writes the logs are
    there already but their headers are not.  ``write_headers=False`` and
    ``write_markers=False`` stop before that write, as such a crash would.
    """
    load_id = state.new_load_id()
    headers = dedupe_headers(raw_headers)
    markers = state.read_markers(store)
    bronze = normalize_logs(raw_logs)
    plan = ingest_plan(bronze, headers, markers)
    plan_path = f"{store.path(PLANS)}/{state.LOAD}={load_id}"
    plan.write.parquet(plan_path)
    plan = store.spark.read.schema(plan.schema).parquet(plan_path)
    pending = pending_logs(bronze, plan)

    existing = state.read_loaded(store, state.BRONZE_LOGS, state.BRONZE_LOG_SCHEMA)
    fresh = collapse_copies(deal_logs(pending, LOG_ID, raw_logs)).join(state.overlapping_ids(existing, pending), LOG_ID, "left_anti")
    fresh.select(*state.BRONZE_LOG_SCHEMA.names, F.lit(load_id).alias(state.LOAD)).write.mode("append").option("compression", "zstd") \
        .partitionBy("chain_name", state.LOAD).parquet(store.path(state.BRONZE_LOGS))
    if not write_headers:
        return load_id

    blocks = pending.where("log_index is not null").select("chain_name", F.col("block_number").alias("number")).distinct()
    old_headers = state.read_loaded(store, state.BRONZE_HEADERS, state.BRONZE_HEADER_SCHEMA)
    new_headers = headers.join(blocks, ["chain_name", "number"], "left_semi") \
        .join(state.overlapping_ids(old_headers, blocks, ["chain_name", "number"], "number"),
              ["chain_name", "number"], "left_anti")
    new_headers.withColumn(state.LOAD, F.lit(load_id)).write.mode("append") \
        .partitionBy("chain_name", state.LOAD).parquet(store.path(state.BRONZE_HEADERS))

    moves = plan.where("height > _floor").select("chain_name", "pool_address", F.col("height").alias("last_block"))
    if write_markers and not moves.isEmpty():
        store.write_snapshot(state.MARKERS, upsert_markers(markers, moves, "ingest"))
    return load_id


def bronze_logs(store: Store) -> DataFrame:
    return state.read_loaded(store, state.BRONZE_LOGS, state.BRONZE_LOG_SCHEMA).select(
        *state.BRONZE_LOG_SCHEMA.names
    )


def bronze_headers(store: Store) -> DataFrame:
    return state.read_loaded(store, state.BRONZE_HEADERS, state.BRONZE_HEADER_SCHEMA).select(
        *state.BRONZE_HEADER_SCHEMA.names
    )
