"""Measures per pool, cohort hazards, quarantine, backfill and stored results, on small made-up logs with known answers."""

from __future__ import annotations

import math
import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from lpretain import jobs
from lpretain.operators import decode, survival
from lpretain.operators.decode import EVENT_SIGNATURES
from lpretain.operators.hazard import cohort_hazard_ratio
from lpretain.operators.liquidity_value import pool_tvl_daily
from lpretain.operators.positions import COHORTS, DURING, POST, PRE
from lpretain.pipeline import Pipeline
from lpretain.plans import decode as decode_plan
from lpretain.plans import state
from lpretain.sources.bronze import dedupe_headers, log_range_scan, normalize_logs
from lpretain.sources.landed import Landed
from lpretain.sources.tables import Store

from tests.logbuilder import DAY, T0, Landing, addr, topic, word

BIGGEST = 2**256 - 1


def _timed(spark, landing):
    logs, headers = landing.frames(spark)
    return decode.timed_logs(normalize_logs(logs), dedupe_headers(headers))


def _collect(landing, block, owner, amount0, amount1, **kw):
    data = "0x" + word(int(addr(owner), 16)) + word(amount0) + word(amount1)
    return landing._log(block, EVENT_SIGNATURES["Collect"][0], [topic(int(addr(owner), 16)), topic(-60), topic(60)], data, **kw)


def test_quarantine_sets_bad_logs_aside_and_decodes_the_rest(spark):
    made = Landing()
    made.mint(1, owner=1, amount=5)
    made.raw(2, None, "0x")  # an absent topic is no fault
    made.mint(3, owner=2, amount=5, header=False)
    made.raw(4, EVENT_SIGNATURES["Burn"][0], "0xnothex")
    made.raw(5, "nan", "0x")
    logs, headers = made.frames(spark)
    store = Store.fresh(spark, "quarantine-test")
    aside = decode_plan.decode_with_quarantine(store, logs, headers)
    assert Counter(r["reason"] for r in aside.collect()) == {"no_header": 1, "bad_hex": 2}
    assert [r["event_name"] for r in decode_plan.event_rows(store).collect()] == ["Mint"]
    # A type without rows still has a table that plain readers can open.
    assert spark.read.parquet(store.path(state.EVENT_TABLES["Initialize"])).count() == 0
    for _ in range(2):
        counts = decode_plan.record_quarantine(store, logs, headers)
    assert {(r["reason"], r["n_logs"]) for r in counts.collect()} == {("no_header", 1), ("bad_hex", 2)}
    assert spark.read.parquet(store.path(decode_plan.QUARANTINE_COUNTS)).count() == 4


def test_backfill_completes_the_event_tables_once(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    p = Pipeline(spark, folder)
    store = Store.fresh(spark, "backfill-test")
    state.seed(store, markers=p.landed.ingest_markers)
    decode_plan.incremental_decode(store, p.bronze, p.headers)
    before = Counter(map(tuple, state.read_markers(store).collect()))
    added = decode_plan.event_rows(store, decode_plan.backfill(store, p.bronze, p.headers)).count()
    assert added > 0
    for name, table in state.EVENT_TABLES.items():
        schema = state.EVENT_SCHEMAS[name]
        held = Counter(map(tuple, state.read_loaded(store, table, schema).select(*schema.names).collect()))
        assert held == Counter(map(tuple, p.decoded(name).select(*schema.names).collect()))
    assert Counter(map(tuple, state.read_markers(store).collect())) == before
    assert decode_plan.event_rows(store, decode_plan.backfill(store, p.bronze, p.headers)).count() == 0


def test_range_scan_returns_logs_as_landed_and_their_headers(spark):
    made = Landing()
    for block in (1, 2, 2, 3, 4):
        made.mint(block, owner=1, amount=5, header=block != 3)
    logs, headers = made.frames(spark)
    found, blocks = log_range_scan(logs, headers, made.chain, made.pool.upper().replace("X", "x"), 2, 3)
    assert sorted(r["block_number"] for r in found.collect()) == ["2", "2", "3"]
    assert [tuple(r) for r in blocks.collect()] == [(2, T0 + 2 * DAY)]


def test_range_scan_job_stores_both_tables(spark, data_dir):
    landed = Landed(spark, os.path.join(data_dir, "odd"))
    store = Store.fresh(spark, "scan-test")
    logs, headers = jobs.write_range_scan(store, landed, None, None, 0, 2**63 - 1)
    first = landed.chain_logs.agg(F.min(F.struct("chain_name", F.lower("address")))).first()[0]
    same = landed.chain_logs.where((F.col("chain_name") == first[0]) & (F.lower("address") == first[1]))
    assert logs.count() == same.count() > 0 and headers.count() > 0


LPS = "chain_name string, pool_address string, lp_cohort string, status int, duration_seconds long"


def _made_lps(seed: int, n: int, pool_count: int) -> list[tuple]:
    draw = random.Random(seed)
    return [("celo", addr(draw.randrange(pool_count)), draw.choice(COHORTS), draw.randrange(2), draw.randrange(12) * DAY) for _ in range(n)]


def _log_likelihood(rows, b: dict[str, float]) -> float:
    total = 0.0
    for chain, pool, cohort, status, t in rows:
        if status == 1:
            at_risk = sum(math.exp(b[r[2]]) for r in rows if r[:2] == (chain, pool) and r[4] >= t)
            total += b[cohort] - math.log(at_risk)
    return total


def test_hazard_ratios_maximise_the_likelihood(spark):
    rows = _made_lps(5, 120, 3)
    found = {r["lp_cohort"]: r for r in cohort_hazard_ratio(spark.createDataFrame(rows, LPS)).collect()}
    best = {PRE: 0.0, DURING: found[DURING]["coefficient"], POST: found[POST]["coefficient"]}
    step = 1e-3

    def at(i: float, j: float) -> float:
        return _log_likelihood(rows, {PRE: 0.0, DURING: best[DURING] + i * step, POST: best[POST] + j * step})

    middle = at(0, 0)
    assert all(at(i, j) < middle for i in (-1, 0, 1) for j in (-1, 0, 1) if (i, j) != (0, 0))
    mixed = -(at(1, 1) - at(1, -1) - at(-1, 1) + at(-1, -1)) / (4 * step**2)
    second = np.array([[-(at(1, 0) + at(-1, 0) - 2 * middle) / step**2, mixed], [mixed, -(at(0, 1) + at(0, -1) - 2 * middle) / step**2]])
    errors = np.sqrt(np.diag(np.linalg.inv(second)))
    assert np.allclose([found[DURING]["std_error"], found[POST]["std_error"]], errors, rtol=1e-3)
    assert found[POST]["n_lps"] == sum(r[2] == POST for r in rows)


@pytest.mark.parametrize("rows, cohorts", [
    ([], []),
    ([("celo", addr(1), PRE, 1, 5)], []),
    ([("celo", addr(1), DURING, 1, 5), ("celo", addr(1), DURING, 1, 6)], [DURING]),  # nobody to compare with
    ([("celo", addr(1), PRE, 0, 9), ("celo", addr(1), DURING, 1, 5)], [DURING]),  # no earlier LP ever left
    ([("celo", addr(1), PRE, 1, 5), ("celo", addr(2), POST, 1, 5)], [POST]),  # never in the same pool
])
def test_hazard_ratios_without_a_maximum_are_null(spark, rows, cohorts):
    found = cohort_hazard_ratio(spark.createDataFrame(rows, LPS)).collect()
    assert [r["lp_cohort"] for r in found] == cohorts
    assert all(r["coefficient"] is None and r["std_error"] is None and r["upper"] is None for r in found)


def test_curves_inside_pools_equal_those_of_one_pool(spark):
    lps = spark.createDataFrame(_made_lps(9, 80, 3), LPS)
    pool = addr(1)
    inside = survival.km_by_pool_cohort(lps).where(F.col("pool_address") == pool).drop("pool_address")
    one = survival.km_by_cohort(survival.survival_input(lps, pool.upper()))
    by_pool = survival.km_by_pool(lps).where(F.col("pool_address") == pool).drop("pool_address")
    alone = survival.km_confidence(survival.survival_input(lps, pool))

    def rounded(df):
        return Counter(tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.collect())

    assert rounded(inside) == rounded(one)
    assert rounded(by_pool.drop("n_group")) == rounded(alone)
    assert {r[0] for r in by_pool.select("n_group").collect()} == {lps.where(F.col("pool_address") == pool).count()}


def test_daily_value_equals_a_sum_over_positions(spark):
    made = Landing()
    price = {0: 2**96, 3: int(1.02 * 2**96), 6: 2**95}
    made.mint(10, owner=1, amount=10**30, lower=-60, upper=60, time=T0 - DAY)  # before the first swap
    made.swap(20, 1, -1, 5, 5, 0, time=T0)
    made.swap(21, 1, -1, price[0], 5, 0, time=T0 + 5)  # the day's last swap counts
    made.mint(22, owner=2, amount=2**127, lower=100, upper=900, time=T0 + DAY)
    made.burn(23, owner=2, amount=2**127 - 7, lower=100, upper=900, time=T0 + 2 * DAY)
    made.swap(24, 1, -1, price[3], 5, 0, time=T0 + 3 * DAY)
    made.mint(25, owner=3, amount=10**20, lower=60, upper=-60, time=T0 + 3 * DAY)  # no range
    made.mint(25, owner=5, amount=12345, lower=-60, upper=60, time=T0 + 3 * DAY)  # must outlast the far larger position of its range
    made.burn(26, owner=1, amount=10**30, lower=-60, upper=60, time=T0 + 5 * DAY)
    made.burn(27, owner=4, amount=10**9, lower=-60, upper=60, time=T0 + 5 * DAY)  # below zero: worth nothing
    made.swap(28, 1, -1, price[6], 5, 0, time=T0 + 6 * DAY)
    changes = [(-1, 1, 10**30, -60, 60), (1, 2, 2**127, 100, 900), (2, 2, 7 - 2**127, 100, 900), (3, 5, 12345, -60, 60), (5, 1, -(10**30), -60, 60)]
    rows = pool_tvl_daily(_timed(spark, made)).orderBy("day").collect()
    assert [(r["day"] - rows[0]["day"]).days for r in rows] == list(range(7)) and str(rows[0]["day"]) == "2024-01-01"
    for day, row in enumerate(rows):
        s = price[max(d for d in price if d <= day)] / 2**96
        held: dict[tuple, int] = {}
        for since, owner, change, low, high in changes:
            if since <= day:
                held[owner, low, high] = held.get((owner, low, high), 0) + change
        amount0 = amount1 = 0.0
        for (_, low, high), liquidity in held.items():
            a, b = 1.0001 ** (low / 2), 1.0001 ** (high / 2)
            c = min(max(s, a), b)
            amount0, amount1 = amount0 + liquidity * (1 / c - 1 / b), amount1 + liquidity * (c - a)
        assert row["open_positions"] == sum(v > 0 for v in held.values())
        assert np.allclose([row["spot_price"], row["amount0"], row["amount1"], row["tvl_token1"]],
                           [s * s, amount0, amount1, amount0 * s * s + amount1], rtol=1e-9)
