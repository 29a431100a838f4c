"""Interrupted and streamed loads must leave exactly what one clean batch
run leaves: each log written once, whatever stopped or how files arrive."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from lpretain import jobs
from lpretain.pipeline import Pipeline
from lpretain.plans import decode as decode_plan
from lpretain.plans import ingest, state
from lpretain.schemas import BASE_EVENT_COLUMNS
from lpretain.sources.bronze import dedupe_headers, normalize_logs
from lpretain.sources.landed import Landed
from lpretain.sources.tables import Store, write_text_table
from lpretain.streaming import decode_stream


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "odd")


def _bag(df, cols):
    return Counter(tuple(r) for r in df.select(*cols).collect())


EVENT_COLS = [*BASE_EVENT_COLUMNS, "event_name"]


def test_decode_crash_replay_equals_one_run(spark, folder):
    replayed = _bag(jobs.decode_crash_replay(spark, folder), EVENT_COLS)
    clean = _bag(jobs.incremental_decode(spark, folder), EVENT_COLS)
    assert replayed == clean
    assert sum(clean.values()) > 0


def test_stream_equals_batch_decode(spark, folder):
    p = Pipeline(spark, folder)
    frames = [p.decoded(n).select(*BASE_EVENT_COLUMNS, F.lit(n).alias("event_name"))
              for n in ("Mint", "Burn", "Swap", "Initialize")]
    batch = frames[0]
    for f in frames[1:]:
        batch = batch.unionByName(f)
    streamed = _bag(jobs.stream_ingest_decode(spark, folder), EVENT_COLS)
    assert streamed == _bag(batch, EVENT_COLS)
    assert max(streamed.values()) == 1


def test_restart_after_stop_equals_uninterrupted_stream(spark, folder):
    restarted = _bag(jobs.decode_restart_after_stop(spark, folder), EVENT_COLS)
    assert restarted == _bag(jobs.stream_ingest_decode(spark, folder), EVENT_COLS)


def test_ingest_crash_replay_equals_one_run(spark, folder):
    landed = Landed(spark, folder)
    store = Store.fresh(spark, "ingest-once")
    state.seed(store, markers=landed.ingest_markers)
    ingest.incremental_ingest(store, landed.chain_logs, landed.block_headers)
    once = ingest.bronze_logs(store)
    replayed = jobs.ingest_crash_replay(spark, folder)
    cols = [c for c in once.columns if c != state.LOAD]
    assert _bag(replayed, cols) == _bag(once, cols)


def test_crash_between_logs_and_headers_loses_nothing(spark, folder):
    landed = Landed(spark, folder)
    stores = [Store.fresh(spark, label) for label in ("ingest-clean", "ingest-stopped")]
    for store in stores:
        state.seed(store, markers=landed.ingest_markers)
    clean, stopped = stores
    ingest.incremental_ingest(clean, landed.chain_logs, landed.block_headers)
    ingest.incremental_ingest(stopped, landed.chain_logs, landed.block_headers, write_headers=False)
    ingest.incremental_ingest(stopped, landed.chain_logs, landed.block_headers)
    marker = ["pipeline", "chain_name", "pool_address", "last_block"]
    for rows, cols in ((ingest.bronze_logs, state.BRONZE_LOG_SCHEMA.names), (ingest.bronze_headers, state.BRONZE_HEADER_SCHEMA.names),
                       (state.read_markers, marker)):
        found = _bag(rows(stopped), cols)
        assert found and found == _bag(rows(clean), cols)


def test_stream_does_not_depend_on_file_order(spark, folder, scratch):
    landed = Landed(spark, folder)
    headers = dedupe_headers(landed.block_headers)
    bare = F.coalesce(F.col("transaction_index").isin("", "None", "nan"), F.lit(True))
    parts = [landed.chain_logs.where(bare), landed.chain_logs.where(~bare)]
    results = []
    for label, batches in (("one", [landed.chain_logs]), ("forward", parts), ("backward", parts[::-1])):
        store = Store.fresh(spark, f"order-{label}")
        for number, batch in enumerate(batches):
            decode_stream.decode_batch(store, headers, batch, number)
        markers = state.read_markers(store)
        results.append((_bag(decode_stream.stream_event_rows(store), EVENT_COLS), _bag(markers, ["chain_name", "pool_address", "last_block"])))
    assert results[0][0] and results[0] == results[1] == results[2]


def test_snapshot_tables(spark):
    store = Store.fresh(spark, "snapshots")
    rows = spark.createDataFrame([(1,)], "n int")
    store.write_snapshot("t", rows)
    rows.write.parquet(store.path("t/versions/9999999999999999"))  # a write that stopped before its pointer
    assert store.read_snapshot("t", rows.schema).count() == 1
    store.write_snapshot("t", rows.limit(0))
    assert store.read_snapshot("t", rows.schema).count() == 0


def test_text_table_values(spark, scratch):
    write_text_table(spark.sql("select double('NaN') as A, 'nan' as b, 1.5D as c"), f"{scratch}/t", "append")
    assert [tuple(r) for r in spark.read.parquet(f"{scratch}/t").collect()] == [(None, "nan", "1.5")]


def test_logs_meet_the_load_plan_without_a_shuffle(spark, folder):
    landed = Landed(spark, folder)
    plan = spark.createDataFrame([("celo", "0x1", -1, 10**9)], "chain_name string, pool_address string, _floor long, height long")
    pending = ingest.pending_logs(normalize_logs(landed.chain_logs), plan)
    assert "hashpartitioning" not in pending._jdf.queryExecution().executedPlan().toString()


def test_a_rerun_does_not_decode_stored_logs_again(spark, folder):
    p, store = Pipeline(spark, folder), Store.fresh(spark, "decode-twice")
    staged = []
    for write_markers in (False, True):
        load_id = decode_plan.incremental_decode(store, p.bronze, p.headers, write_markers)
        staged.append(spark.read.parquet(f"{store.path(decode_plan.BATCHES)}/{state.LOAD}={load_id}").where("data is not null").count())
    assert staged[0] > 0 and staged[1] == 0
