"""Runnable jobs: each takes a Spark session and the folder of landed
tables, and returns the job's result as a DataFrame.

Many jobs that only read build a lazy plan; those that need one input in
several branches compute it first.  Jobs that load, decode or store write
their tables under a fresh folder inside the session's
``spark.checkpoint.dir`` (the shared folder the cluster names for durable
intermediate data) and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lpretain import schemas
from lpretain.operators import (
    declared_events, decode, exit_forecast, hazard, liquidity_value, lp_activity, pools, positions, quality,
    retention, rewards, staging, survival, trading,
)
from lpretain.pipeline import Pipeline
from lpretain.plans import decode as decode_plan
from lpretain.plans import ingest, marts, state
from lpretain.sources import bronze, campaigns
from lpretain.sources import markers as markers_mod
from lpretain.sources.landed import Landed, table_path
from lpretain.sources.markers import latest_markers
from lpretain.sources.tables import Store, checkpointed, write_text_table
from lpretain.streaming import campaign_stream, candles, decode_stream


# Sources and bronze ------------------------------------------------------

def bronze_normalize(spark: SparkSession, folder: str) -> DataFrame:
    return bronze.normalize_logs(Pipeline(spark, folder).landed.chain_logs)


def bronze_log_dedupe(spark: SparkSession, folder: str) -> DataFrame:
    """Write the logs without copies as a new table."""
    return Store.fresh(spark, "bronze").replace(state.BRONZE_LOGS, bronze.dedupe_logs(Landed(spark, folder).chain_logs))


def header_dedupe(spark: SparkSession, folder: str) -> DataFrame:
    return Pipeline(spark, folder).headers


# Decoding ----------------------------------------------------------------

def event_classify(spark: SparkSession, folder: str) -> DataFrame:
    return decode.event_classify(Pipeline(spark, folder).landed.chain_logs)


def log_block_join(spark: SparkSession, folder: str) -> DataFrame:
    p = Pipeline(spark, folder)
    floors = latest_markers(p.landed.ingest_markers, "decode")
    return decode.log_block_join(p.bronze, p.headers, floors)


def decode_mint(spark: SparkSession, folder: str) -> DataFrame:
    return Pipeline(spark, folder).decoded("Mint")


def decode_burn(spark: SparkSession, folder: str) -> DataFrame:
    return Pipeline(spark, folder).decoded("Burn")


def decode_swap(spark: SparkSession, folder: str) -> DataFrame:
    return Pipeline(spark, folder).decoded("Swap")


def decode_initialize(spark: SparkSession, folder: str) -> DataFrame:
    return Pipeline(spark, folder).decoded("Initialize")


def decode_collect(spark: SparkSession, folder: str) -> DataFrame:
    return Pipeline(spark, folder).decoded("Collect")


def decode_declared_event(spark: SparkSession, folder: str, declaration: str = declared_events.FLASH) -> DataFrame:
    """Decode the logs of any event from its declaration, such as ``Flash(address indexed sender, uint256 amount0)``."""
    return declared_events.decode_declared_event(Pipeline(spark, folder).timed, declaration)


def event_count_totals(spark: SparkSession, folder: str) -> DataFrame:
    return pools.event_count_totals(event_classify(spark, folder))


def log_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Set unusable logs aside in a table of their own and decode the others."""
    landed = Landed(spark, folder)
    store = Store.fresh(spark, "quarantine")
    state.seed(store, markers=landed.ingest_markers)
    return decode_plan.decode_with_quarantine(store, landed.chain_logs, landed.block_headers)


def quarantine_report(spark: SparkSession, folder: str) -> DataFrame:
    landed = Landed(spark, folder)
    return decode_plan.record_quarantine(Store.fresh(spark, "quarantine"), landed.chain_logs, landed.block_headers)


# Staging -----------------------------------------------------------------

def stage_mints(spark: SparkSession, folder: str) -> DataFrame:
    return staging.stage_mints(Pipeline(spark, folder).decoded("Mint"))


def stage_burns(spark: SparkSession, folder: str) -> DataFrame:
    return staging.stage_burns(Pipeline(spark, folder).decoded("Burn"))


def lp_event_union(spark: SparkSession, folder: str) -> DataFrame:
    p = Pipeline(spark, folder)
    return staging.lp_event_union(staging.stage_mints(p.decoded("Mint")), staging.stage_burns(p.decoded("Burn")))


def position_key(spark: SparkSession, folder: str) -> DataFrame:
    return Pipeline(spark, folder).lp_events


def stage_swaps(spark: SparkSession, folder: str) -> DataFrame:
    return Pipeline(spark, folder).swaps


def stage_campaigns(spark: SparkSession, folder: str) -> DataFrame:
    return Pipeline(spark, folder).campaigns


def campaign_window(spark: SparkSession, folder: str) -> DataFrame:
    return Pipeline(spark, folder).window


# Positions ---------------------------------------------------------------

def event_sequence(spark: SparkSession, folder: str) -> DataFrame:
    return positions.event_sequence(Pipeline(spark, folder).lp_events)


def running_liquidity(spark: SparkSession, folder: str) -> DataFrame:
    """Changes are decoded once: the running totals read them twice."""
    events = Pipeline(spark, folder).lp_events.select(*positions.POSITION, "block_number", "log_index", "liquidity_delta")
    return positions.running_liquidity(checkpointed(events))


def latest_position_state(spark: SparkSession, folder: str) -> DataFrame:
    return positions.latest_position_state(Pipeline(spark, folder).lp_events)


def owner_position_counts(spark: SparkSession, folder: str) -> DataFrame:
    return positions.owner_position_counts(Pipeline(spark, folder).lp_events)


def first_mint(spark: SparkSession, folder: str) -> DataFrame:
    return positions.first_mint(Pipeline(spark, folder).lp_events)


def last_event(spark: SparkSession, folder: str) -> DataFrame:
    return positions.last_event(Pipeline(spark, folder).lp_events)


def pool_censor_time(spark: SparkSession, folder: str) -> DataFrame:
    return positions.pool_censor_time(Pipeline(spark, folder).lp_events)


def lp_lifecycle(spark: SparkSession, folder: str) -> DataFrame:
    return positions.lp_lifecycle(Pipeline(spark, folder).lp_events)


def lp_positions(spark: SparkSession, folder: str) -> DataFrame:
    return Pipeline(spark, folder).lp_positions


# Retention ---------------------------------------------------------------

def _mart(spark: SparkSession, folder: str) -> DataFrame:
    """The LP mart, checkpointed for outputs that read it in several branches."""
    return checkpointed(Pipeline(spark, folder).lp_positions)


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    return retention.cohort_retention(Pipeline(spark, folder).lp_positions)


def median_hold(spark: SparkSession, folder: str) -> DataFrame:
    return retention.median_hold(_mart(spark, folder))


def median_hold_approx(spark: SparkSession, folder: str) -> DataFrame:
    return retention.median_hold_approx(_mart(spark, folder))


def campaign_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the stored retention mart."""
    return marts.retention_mart(Store.fresh(spark, "marts"), _mart(spark, folder))


# Survival ----------------------------------------------------------------

def _subjects(spark: SparkSession, folder: str, pool: str | None) -> DataFrame:
    """Survival subjects of all pools or of one, checkpointed: survival outputs
    read them several times (curves, bands, tests), and the decode beneath
    must run once, not once per branch."""
    return checkpointed(survival_input(spark, folder, pool).select("lp_cohort", "status", "duration_seconds"))


def survival_input(spark: SparkSession, folder: str, pool: str | None = None) -> DataFrame:
    """The LP mart with durations in days.  Here and below, ``pool`` keeps one pool address, on any chain."""
    return survival.survival_input(Pipeline(spark, folder).lp_positions, pool)


def status_summary(spark: SparkSession, folder: str, pool: str | None = None) -> DataFrame:
    return survival.status_summary(survival_input(spark, folder, pool))


def risk_table(spark: SparkSession, folder: str, pool: str | None = None) -> DataFrame:
    return survival.risk_table(_subjects(spark, folder, pool))


def km_curve(spark: SparkSession, folder: str, pool: str | None = None) -> DataFrame:
    return survival.km_curve(_subjects(spark, folder, pool))


def km_confidence(spark: SparkSession, folder: str, pool: str | None = None) -> DataFrame:
    return survival.km_confidence(_subjects(spark, folder, pool))


def km_median(spark: SparkSession, folder: str, pool: str | None = None) -> DataFrame:
    return survival.km_median(_subjects(spark, folder, pool))


def km_by_cohort(spark: SparkSession, folder: str, pool: str | None = None) -> DataFrame:
    return survival.km_by_cohort(_subjects(spark, folder, pool))


def logrank_test(spark: SparkSession, folder: str, pool: str | None = None) -> DataFrame:
    return survival.logrank_test(_subjects(spark, folder, pool))


def exit_histogram(spark: SparkSession, folder: str, pool: str | None = None) -> DataFrame:
    return survival.exit_histogram(_subjects(spark, folder, pool))


def survival_report(spark: SparkSession, folder: str, pool: str | None = None) -> DataFrame:
    return survival.survival_report(_subjects(spark, folder, pool))


def dashboard_summary(spark: SparkSession, folder: str, pool: str | None = None) -> DataFrame:
    return survival.dashboard_summary(_subjects(spark, folder, pool))


def km_by_pool(spark: SparkSession, folder: str) -> DataFrame:
    return survival.km_by_pool(_mart(spark, folder))


def logrank_by_pool(spark: SparkSession, folder: str) -> DataFrame:
    return survival.logrank_by_pool(_mart(spark, folder))


def median_survival_by_pool(spark: SparkSession, folder: str) -> DataFrame:
    return survival.median_survival_by_pool(_mart(spark, folder))


def km_by_pool_cohort(spark: SparkSession, folder: str) -> DataFrame:
    return survival.km_by_pool_cohort(_mart(spark, folder))


def cohort_hazard_ratio(spark: SparkSession, folder: str) -> DataFrame:
    return hazard.cohort_hazard_ratio(Pipeline(spark, folder).lp_positions)


# Pools -------------------------------------------------------------------

def pool_activity_daily(spark: SparkSession, folder: str) -> DataFrame:
    return pools.pool_activity_daily(Pipeline(spark, folder).timed)


def pool_tvl_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Logs with their block times are read in several branches, so they are joined once."""
    return liquidity_value.pool_tvl_daily(checkpointed(Pipeline(spark, folder).timed))


def lp_fee_income(spark: SparkSession, folder: str) -> DataFrame:
    return pools.lp_fee_income(Pipeline(spark, folder).timed)


def load_freshness(spark: SparkSession, folder: str) -> DataFrame:
    landed = Landed(spark, folder)
    return pools.load_freshness(landed.chain_logs, landed.ingest_markers, landed.chain_heights)


def campaign_effect(spark: SparkSession, folder: str) -> DataFrame:
    p = Pipeline(spark, folder)
    return pools.campaign_effect(p.campaigns, p.landed.opportunity_payloads, p.lp_positions)


def lp_event_value(spark: SparkSession, folder: str) -> DataFrame:
    return trading.lp_event_value(Pipeline(spark, folder).timed)


def swap_volume_24h(spark: SparkSession, folder: str) -> DataFrame:
    return trading.swap_volume(Pipeline(spark, folder).timed)


def largest_positions(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return positions.largest_positions(checkpointed(latest_position_state(spark, folder)), k)


def lp_reward_exposure(spark: SparkSession, folder: str) -> DataFrame:
    p = Pipeline(spark, folder)
    return rewards.lp_reward_exposure(p.lp_positions, _rewarded(p))


def _rewarded(p: Pipeline) -> DataFrame:
    return pools.rewarded_pools(p.campaigns, p.landed.opportunity_payloads)


def campaign_reward_split(spark: SparkSession, folder: str) -> DataFrame:
    p = Pipeline(spark, folder)
    return rewards.campaign_reward_split(p.campaigns, _rewarded(p), p.lp_events)


def campaign_liquidity_effect(spark: SparkSession, folder: str) -> DataFrame:
    return rewards.campaign_liquidity_effect(_rewarded(Pipeline(spark, folder)), pool_tvl_daily(spark, folder))


def position_profit(spark: SparkSession, folder: str) -> DataFrame:
    return liquidity_value.position_profit(checkpointed(Pipeline(spark, folder).timed))


def lp_exit_forecast(spark: SparkSession, folder: str, at: int | None = None) -> DataFrame:
    """Forecast as of ``at``, by default 30 days before the latest event, so that it can be checked."""
    events = Pipeline(spark, folder).lp_events
    latest = events.agg(F.max("block_timestamp")).first()[0]
    return exit_forecast.lp_exit_forecast(events, latest or 0, at)


def lp_activity_bursts(spark: SparkSession, folder: str, gap: int = lp_activity.DAY) -> DataFrame:
    """Bursts of each LP's activity; ``gap`` is the longest pause within one, in seconds."""
    return lp_activity.activity_bursts(Pipeline(spark, folder).lp_events, gap)


def rolling_active_lps(spark: SparkSession, folder: str) -> DataFrame:
    """Store one sketch per pool and day, and count the last 7 and 30 days from those."""
    stored = Store.fresh(spark, "active-lps").replace("lps/daily", lp_activity.daily_lp_sketches(Pipeline(spark, folder).timed))
    return lp_activity.rolling_active_lps(stored)


# Quality -----------------------------------------------------------------

def quality_models(p: Pipeline) -> dict[str, DataFrame]:
    """The checked models; events and the mart are checkpointed because
    every check reads them again."""
    events = checkpointed(p.lp_events)
    lps = checkpointed(positions.lp_positions(events, p.window))
    return {
        "lp_events": events,
        "swap_events": p.swaps,
        "campaigns": p.campaigns,
        "lp_positions": lps,
        "campaign_retention": retention.campaign_retention(lps),
    }


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_not_null(quality_models(Pipeline(spark, folder)))


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_unique(quality_models(Pipeline(spark, folder)))


def check_accepted_values(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_accepted_values(quality_models(Pipeline(spark, folder)))


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    store = Store.fresh(spark, "quality")
    return marts.quality_report(store, quality_models(Pipeline(spark, folder)))


# Campaign metadata -------------------------------------------------------

def opportunity_resolve(spark: SparkSession, folder: str) -> DataFrame:
    landed = Landed(spark, folder)
    return campaigns.opportunity_resolve(landed.watch_urls, landed.opportunity_payloads)


def campaign_flatten(spark: SparkSession, folder: str) -> DataFrame:
    return campaigns.campaign_flatten(Landed(spark, folder).campaign_payloads)


def _append_campaigns(store: Store, rows: DataFrame) -> DataFrame:
    load_id = state.new_load_id()
    rows.withColumn(state.LOAD, F.lit(load_id)).write.mode("append").partitionBy(state.LOAD) \
        .parquet(store.path(state.STORED_CAMPAIGNS))
    return state.rows_of_load(store, state.STORED_CAMPAIGNS, schemas.STORED_CAMPAIGNS, load_id)


def stored_campaigns(store: Store) -> DataFrame:
    df = store.read(state.STORED_CAMPAIGNS, state.with_load(schemas.STORED_CAMPAIGNS))
    if df is None:
        return store.spark.createDataFrame([], schemas.STORED_CAMPAIGNS)
    return df.select(*schemas.STORED_CAMPAIGN_COLUMNS)


def campaign_insert_new(spark: SparkSession, folder: str) -> DataFrame:
    """Append new flattened campaigns to a store seeded with the stored table."""
    landed = Landed(spark, folder)
    store = Store.fresh(spark, "campaigns")
    state.seed(store, stored_campaigns=landed.stored_campaigns)
    new = campaigns.campaign_insert_new(campaigns.campaign_flatten(landed.campaign_payloads), stored_campaigns(store))
    return _append_campaigns(store, new)


def run_campaign_ingest(store: Store, landed: Landed) -> DataFrame:
    """Resolve watched URLs, flatten their latest lists, append new campaigns.

    Unresolved URLs and non-array payloads are written as reports.
    """
    resolved = campaigns.opportunity_resolve(landed.watch_urls, landed.opportunity_payloads)
    campaigns.unresolved_urls(resolved).write.mode("overwrite").parquet(store.path("reports/unresolved_urls"))
    campaigns.bad_payloads(landed.campaign_payloads).write.mode("overwrite").parquet(store.path("reports/bad_payloads"))
    new = campaigns.campaign_ingest_rows(
        resolved, campaigns.campaign_flatten(landed.campaign_payloads), stored_campaigns(store)
    )
    return _append_campaigns(store, new)


def campaign_ingest(spark: SparkSession, folder: str) -> DataFrame:
    landed = Landed(spark, folder)
    store = Store.fresh(spark, "campaigns")
    state.seed(store, stored_campaigns=landed.stored_campaigns)
    return run_campaign_ingest(store, landed)


def stream_campaign_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the landed campaign payload file(s) into the stored campaigns."""
    landed = Landed(spark, folder)
    store = Store.fresh(spark, "campaign-stream")
    campaign_stream.run_campaign_stream(
        spark, table_path(folder, "campaign_payloads") + "*", landed.stored_campaigns, store,
        store.path("_checkpoint"), base_path=folder,
    )
    return campaign_stream.appended_campaigns(store)


# Sources, markers and incremental loads ----------------------------------

def log_range_scan(spark: SparkSession, folder: str, chain: str | None = None, pool: str | None = None,
                   from_block: int = 0, to_block: int = 2**63 - 1) -> DataFrame:
    """One pool's landed logs from ``from_block`` to ``to_block``.

    The logs and the headers of their blocks are written side by side, as
    ``scan/logs`` and ``scan/headers`` of a new store.  Without a chain or
    pool the first landed one by name is taken.
    """
    store = Store.fresh(spark, "range-scan")
    logs, _headers = write_range_scan(store, Landed(spark, folder), chain, pool, from_block, to_block)
    return logs


def write_range_scan(store: Store, landed: Landed, chain: str | None, pool: str | None,
                     from_block: int, to_block: int) -> tuple[DataFrame, DataFrame]:
    """Logs and headers of one pool and block range, as written to the store."""
    if chain is None or pool is None:
        asked = landed.chain_logs
        if chain is not None:
            asked = asked.where(F.col("chain_name") == chain)
        if pool is not None:
            asked = asked.where(F.lower("address") == pool.lower())
        first = asked.agg(F.min(F.struct("chain_name", F.lower("address").alias("pool"))).alias("first")).first()["first"]
        chain, pool = first or (chain or "", pool or "")
    logs, headers = bronze.log_range_scan(landed.chain_logs, landed.block_headers, chain, pool, from_block, to_block)
    return store.replace("scan/logs", logs), store.replace("scan/headers", headers)


def table_write(spark: SparkSession, folder: str) -> DataFrame:
    """Write the landed logs as a new text table and read it back."""
    store = Store.fresh(spark, "table-write")
    path = store.path("raw_logs")
    write_text_table(Landed(spark, folder).chain_logs, path, "append")
    return spark.read.schema(schemas.CHAIN_LOGS).parquet(path)


def watermark_lookup(spark: SparkSession, folder: str) -> DataFrame:
    p = Pipeline(spark, folder)
    return markers_mod.watermark_lookup(p.bronze, p.landed.ingest_markers)


def watermark_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Record every landed pool's highest block with a header as its decode marker."""
    p = Pipeline(spark, folder)
    store = Store.fresh(spark, "markers")
    state.seed(store, markers=p.landed.ingest_markers)
    reached = p.timed.groupBy("chain_name", "pool_address").agg(F.max("block_number").alias("last_block"))
    store.write_snapshot(state.MARKERS, markers_mod.upsert_markers(state.read_markers(store), reached, "decode"))
    return state.read_markers(store)


def incremental_ingest(spark: SparkSession, folder: str) -> DataFrame:
    landed = Landed(spark, folder)
    store = Store.fresh(spark, "ingest")
    state.seed(store, markers=landed.ingest_markers)
    load_id = ingest.incremental_ingest(store, landed.chain_logs, landed.block_headers)
    return state.rows_of_load(store, state.BRONZE_LOGS, state.BRONZE_LOG_SCHEMA, load_id)


def ingest_crash_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Load, stop before the markers, load again: bronze must hold each log once."""
    landed = Landed(spark, folder)
    store = Store.fresh(spark, "ingest-replay")
    state.seed(store, markers=landed.ingest_markers)
    ingest.incremental_ingest(store, landed.chain_logs, landed.block_headers, write_markers=False)
    ingest.incremental_ingest(store, landed.chain_logs, landed.block_headers)
    return ingest.bronze_logs(store)


def incremental_decode(spark: SparkSession, folder: str) -> DataFrame:
    p = Pipeline(spark, folder)
    store = Store.fresh(spark, "decode")
    state.seed(store, markers=p.landed.ingest_markers)
    load_id = decode_plan.incremental_decode(store, p.bronze, p.headers)
    return decode_plan.event_rows(store, load_id)


def decode_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Decode above the landed markers, then the logs that those markers had passed by."""
    p = Pipeline(spark, folder)
    store = Store.fresh(spark, "backfill")
    state.seed(store, markers=p.landed.ingest_markers)
    decode_plan.incremental_decode(store, p.bronze, p.headers)
    return decode_plan.event_rows(store, decode_plan.backfill(store, p.bronze, p.headers))


def decode_crash_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Decode, fail before the markers, decode again: each log written once."""
    p = Pipeline(spark, folder)
    store = Store.fresh(spark, "decode-replay")
    state.seed(store, markers=p.landed.ingest_markers)
    decode_plan.incremental_decode(store, p.bronze, p.headers, write_markers=False)
    decode_plan.incremental_decode(store, p.bronze, p.headers)
    return decode_plan.event_rows(store)


def full_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """The daily run: load logs, decode new logs, store new campaigns; the markers after."""
    p = Pipeline(spark, folder)
    store = Store.fresh(spark, "daily")
    state.seed(store, markers=p.landed.ingest_markers, stored_campaigns=p.landed.stored_campaigns)
    ingest.incremental_ingest(store, p.landed.chain_logs, p.landed.block_headers)
    decode_plan.incremental_decode(store, p.bronze, p.headers)
    run_campaign_ingest(store, p.landed)
    return latest_markers(state.read_markers(store)).select("pipeline", "chain_name", "pool_address", "last_block")


def mart_refresh(spark: SparkSession, folder: str) -> DataFrame:
    store = Store.fresh(spark, "marts")
    return marts.mart_refresh(store, Pipeline(spark, folder))


# Streams -----------------------------------------------------------------

def stream_ingest_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Decode the landed log file(s) as a stream into the event tables."""
    p = Pipeline(spark, folder)
    store = Store.fresh(spark, "decode-stream")
    decode_stream.run_decode_stream(
        spark, table_path(folder, "chain_logs") + "*", p.headers, store, store.path("_checkpoint"),
        base_path=folder,
    )
    return decode_stream.stream_event_rows(store)


def stream_price_candles(spark: SparkSession, folder: str, lateness: int = candles.HOUR) -> DataFrame:
    """Keep hourly prices up to date over the landed log file(s) as a stream.

    A swap counts as late when the stream had already passed its hour by more than ``lateness`` seconds.
    """
    store = Store.fresh(spark, "candles")
    decode_stream.run_decode_stream(
        spark, table_path(folder, "chain_logs") + "*", Pipeline(spark, folder).headers, store, store.path("_checkpoint"),
        base_path=folder, then=lambda own, batch_id: candles.update_candles(own, batch_id, lateness))
    return candles.read_candles(store)


def stream_activity_bursts(spark: SparkSession, folder: str, gap: int = lp_activity.DAY) -> DataFrame:
    """As ``lp_activity_bursts``, from event tables that a stream fills."""
    store = Store.fresh(spark, "burst-stream")
    decode_stream.run_decode_stream(
        spark, table_path(folder, "chain_logs") + "*", Pipeline(spark, folder).headers, store, store.path("_checkpoint"), base_path=folder)
    return lp_activity.activity_bursts(decode_stream.stream_lp_events(store), gap)


def decode_restart_after_stop(spark: SparkSession, folder: str) -> DataFrame:
    """Stop the decode stream during a batch's writes, restart from the checkpoint."""
    p = Pipeline(spark, folder)
    store = Store.fresh(spark, "decode-restart")
    checkpoint = store.path("_checkpoint")
    landing = table_path(folder, "chain_logs") + "*"

    def stop_once(batch_id: int, table: str) -> None:
        if table == "Burn" and not stopped:
            stopped.append(batch_id)
            raise decode_stream.StopRequested(f"stopped in batch {batch_id}")

    stopped: list[int] = []
    try:
        decode_stream.run_decode_stream(spark, landing, p.headers, store, checkpoint,
                                        stop_hook=stop_once, base_path=folder)
    except Exception:
        if not stopped:
            raise
    decode_stream.run_decode_stream(spark, landing, p.headers, store, checkpoint, base_path=folder)
    return decode_stream.stream_event_rows(store)
