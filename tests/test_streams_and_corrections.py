"""Streams that get their files in any order, late swaps and replaced blocks must all end where one clean batch run ends."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from lpretain import jobs
from lpretain.operators import decode
from lpretain.operators.positions import POSITION, latest_position_state
from lpretain.operators.staging import lp_events_from_logs
from lpretain.pipeline import Pipeline
from lpretain.plans import reorg, state
from lpretain.sources.bronze import dedupe_headers, normalize_logs
from lpretain.sources.landed import Landed
from lpretain.sources.tables import Store, checkpointed
from lpretain.streaming import candles, decode_stream

from tests.logbuilder import DAY, T0, Landing, addr


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "odd")


def _bag(df):
    return Counter(map(tuple, df.collect()))


def _splits(logs):
    """The same logs in one batch, by event type, and dealt out at random."""
    burn = F.coalesce(F.col("topic0").isin(*decode.EVENT_SIGNATURES["Burn"]), F.lit(False))
    dealt = F.pmod(F.xxhash64("*"), F.lit(3))
    return {"one": [logs], "burns-last": [logs.where(~burn), logs.where(burn)], "burns-first": [logs.where(burn), logs.where(~burn)],
            "dealt": [logs.where(dealt == k) for k in range(3)]}


def test_streamed_tables_do_not_depend_on_the_split(spark, folder):
    landed, p = Landed(spark, folder), Pipeline(spark, folder)
    headers = dedupe_headers(landed.block_headers)
    want = {name: _bag(p.decoded(name).select(*schema.names)) for name, schema in state.EVENT_SCHEMAS.items()}
    hours, bursts = None, _bag(jobs.lp_activity_bursts(spark, folder))
    for label, batches in _splits(landed.chain_logs).items():
        store = Store.fresh(spark, f"split-{label}")
        for number, batch in enumerate(batches):
            decode_stream.decode_batch(store, headers, batch, number)
            candles.update_candles(store, number)
        for name, rows in want.items():
            assert _bag(decode_stream.read_stream_events(store, name).select(*state.EVENT_SCHEMAS[name].names)) == rows, (label, name)
        own = _bag(candles.read_candles(store).drop("n_late"))
        hours = hours or own
        assert own == hours and own
        assert _bag(jobs.lp_activity.activity_bursts(decode_stream.stream_lp_events(store))) == bursts


def test_late_swaps_correct_their_hour_and_are_counted(spark):
    made = Landing()
    root = [2**96, 2**97, 2**95, 2**96 * 3]
    for block, (price, time) in enumerate(zip(root, (10, 3000, 20, 9000))):
        made.swap(block, 1, -1, price, 5, 0, time=T0 + time)
    logs, headers = made.frames(spark)
    headers = dedupe_headers(headers)
    store = Store.fresh(spark, "late")

    def take(number, *blocks):
        decode_stream.decode_batch(store, headers, logs.where(F.col("block_number").isin(*map(str, blocks))), number)
        candles.update_candles(store, number, lateness=1000)

    def found():
        return [tuple(r)[2:] for r in candles.read_candles(store).orderBy("hour_start").collect()]

    take(0, 0)
    assert found() == [(T0, 1.0, 1.0, 1.0, 1.0, 1, 0)]
    take(1, 3, 1)  # together with the swap that moves the stream on, so not late
    take(1, 3, 1)  # an interrupted batch is done again
    assert found() == [(T0, 1.0, 4.0, 1.0, 4.0, 2, 0), (T0 + 7200, 9.0, 9.0, 9.0, 9.0, 1, 0)]
    take(2, 2, 0)  # block 0 was landed before
    assert found() == [(T0, 1.0, 4.0, 0.25, 0.25, 3, 1), (T0 + 7200, 9.0, 9.0, 9.0, 9.0, 1, 0)]


def test_candles_of_the_stream_equal_swaps(spark, folder):
    swaps = jobs.decode_swap(spark, folder)
    rows = jobs.stream_price_candles(spark, folder)
    hour = (F.floor(F.col("timestamp") / 3600) * 3600).alias("hour_start")
    want = swaps.groupBy("chain_name", "pool_address", hour).count()
    assert _bag(rows.select("chain_name", "pool_address", "hour_start", "n_swaps")) == _bag(want)
    assert rows.where("n_late > 0 or low > open or low > close or high < open or high < close").isEmpty()


def _events(spark, made):
    logs, headers = made.frames(spark)
    return checkpointed(lp_events_from_logs(decode.timed_logs(normalize_logs(logs), dedupe_headers(headers))))


def test_replaced_blocks_leave_what_a_full_rebuild_gives(spark):
    """Block 2 loses its burn, block 3 gets another owner, block 4 stays as it was."""
    before, after = Landing(), Landing()
    for made, is_new in ((before, False), (after, True)):
        made.mint(1, owner=1, amount=2**255, log_index=1, time=T0)
        if not is_new:
            made.burn(2, owner=1, amount=2**255 - 7, log_index=2, time=T0 + DAY)
        made.mint(3, owner=9 if is_new else 2, amount=5, log_index=3, time=T0 + 2 * DAY)
        made.mint(4, owner=3, amount=6, log_index=4, time=T0 + 3 * DAY)
    old, new = _events(spark, before), _events(spark, after)
    blocks = spark.createDataFrame([("celo", b) for b in (2, 3, 4, 77)], "chain_name string, block_number long")
    store = Store.fresh(spark, "reorg-test")
    reorg.store_events(store, old)
    changed = {r.owner: (r.liquidity_before, r.liquidity_after) for r in reorg.replace_blocks(store, blocks, new).collect()}
    assert changed == {addr(1): ("7", str(2**255)), addr(2): ("5", "0"), addr(9): ("0", "5")}

    def matches(events):
        assert _bag(reorg.stored_events(store, events.schema)) == _bag(events)
        want = latest_position_state(events).select(*POSITION, *reorg.RANGE, "cumulative_liquidity")
        assert _bag(reorg.stored_balances(store)) == _bag(want)

    matches(new)
    log = spark.read.parquet(store.path(reorg.EVENTS)).where("version > 0")
    assert Counter(r.change for r in log.collect()) == {-1: 2, 1: 1}
    assert reorg.replace_blocks(store, blocks, new).isEmpty()  # received again
    matches(new)
    reorg.replace_blocks(store, blocks, old)  # and back
    matches(old)


def test_balances_of_an_interrupted_correction_are_made_up_for(spark, monkeypatch):
    made = Landing()
    made.mint(1, owner=1, amount=5)
    events = _events(spark, made)
    store = Store.fresh(spark, "reorg-stopped")
    settle = reorg._settle
    monkeypatch.setattr(reorg, "_settle", lambda *_: None)
    reorg.store_events(store, events)
    monkeypatch.setattr(reorg, "_settle", settle)
    assert reorg.stored_balances(store).isEmpty()
    reorg.replace_blocks(store, events.limit(0), events)
    assert reorg.stored_balances(store).first().liquidity == "5"
