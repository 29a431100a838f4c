"""Prices before liquidity events, volume, rewards, bursts, largest positions and totals, on small made-up logs with known answers."""

from __future__ import annotations

import math
import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from lpretain import jobs
from lpretain.functions.keccak import keccak256
from lpretain.functions.wide import sort_key
from lpretain.operators import decode, lp_activity, positions, trading
from lpretain.operators.declared_events import decode_declared_event, parse_event
from lpretain.operators.hazard import cohort_hazard_ratio
from lpretain.operators.positions import DURING, PRE
from lpretain.operators.staging import lp_events_from_logs
from lpretain.sources.bronze import dedupe_headers, normalize_logs

from tests.logbuilder import DAY, T0, Landing, addr, topic, word
from tests.sqlcheck import duck_rows

BIGGEST = 2**256 - 1


def _timed(spark, landing):
    logs, headers = landing.frames(spark)
    return decode.timed_logs(normalize_logs(logs), dedupe_headers(headers))


def _busy_pools(seed: int) -> Landing:
    """Mints, burns and swaps of two pools on two chains, several in a block."""
    draw, made = random.Random(seed), Landing()
    for i in range(160):
        where = {"chain": draw.choice(["celo", "base"]), "pool": addr(draw.randrange(2)), "time": T0 + i // 4 * 7000}
        kind = draw.randrange(4)
        if kind == 0:
            made.mint(i // 4, owner=draw.randrange(5), amount=draw.randrange(1, 10**30), lower=-60 * draw.randrange(1, 3), **where)
        elif kind == 1:
            made.burn(i // 4, owner=draw.randrange(5), amount=draw.randrange(3), **where)
        else:
            made.swap(i // 4, draw.choice([-1, 1]) * draw.randrange(2**255), draw.randrange(-(2**255), 2**255), draw.randrange(2**160), 5, 0, **where)
    return made


def _signed(hex_word: str) -> int:
    value = int(hex_word, 16)
    return value - 2**256 if value >= 2**255 else value


def _plain_logs(made):
    """Logs in chain order: chain, pool, block, log index, time, topic0 and the words of the data."""
    for log in sorted(made.logs, key=lambda r: (int(r[0]), int(r[2]))):
        data = log[9][2:]
        yield log[10], log[11], int(log[0]), int(log[2]), made.headers[log[10], int(log[0])], log[5], [data[i : i + 64] for i in range(0, len(data), 64)]


def test_events_get_the_price_of_the_last_swap_before_them(spark):
    made, latest, want = _busy_pools(1), {}, {}
    for chain, pool, block, place, _, kind, words in _plain_logs(made):
        if kind == decode.EVENT_SIGNATURES["Swap"][0]:
            latest[chain, pool] = block, place, (int(words[2], 16) / 2**96) ** 2
        else:
            mint = kind == decode.EVENT_SIGNATURES["Mint"][0]
            amount, a0, a1 = (int(w, 16) for w in words[mint : mint + 3])
            if mint or amount:
                swap = latest.get((chain, pool), (None, None, None))
                want[chain, block, place] = (*swap, None if swap[2] is None else a0 * swap[2] + a1)
    for bucket in (3, 500_000):  # events and their swaps in different buckets, and in one
        rows = trading.lp_event_value(_timed(spark, made), block_bucket=bucket).collect()
        assert len(rows) == len(want) > 50
        for r in rows:
            swap_block, swap_place, price, value = want[r.chain_name, r.block_number, r.log_index]
            assert (r.swap_block_number, r.swap_log_index) == (swap_block, swap_place)
            assert r.spot_price == price or math.isclose(r.spot_price, price, rel_tol=1e-12)
            assert r.value_token1 == value or math.isclose(r.value_token1, value, rel_tol=1e-12)


def test_volume_is_the_exact_sum_over_a_day(spark):
    made = _busy_pools(2)
    for _ in range(12):  # sums of more than 78 digits
        made.swap(50, -(2**255), 2**255 - 1, 1, 1, 0, time=T0 + 500_000)
    swaps = [(c, p, b, i, t, abs(_signed(w[0])), abs(_signed(w[1]))) for c, p, b, i, t, kind, w in _plain_logs(made)
             if kind == decode.EVENT_SIGNATURES["Swap"][0]]
    want = Counter()
    for chain, pool, block, place, time, *_ in swaps:
        near = [s for s in swaps if s[:2] == (chain, pool) and time - DAY < s[4] <= time]
        want[chain, block, place, pool, time, len(near), str(sum(s[5] for s in near)), str(sum(s[6] for s in near))] += 1
    found = trading.swap_volume(_timed(spark, made)).collect()
    assert Counter(map(tuple, found)) == want and max(len(r.volume0_24h) for r in found) == 78


def test_hashes_of_known_declarations():
    declared = {
        "Mint": "Mint(address sender, address indexed owner, int24 indexed tickLower, int24 indexed tickUpper, uint128 amount, uint256 amount0, uint256 amount1)",
        "Burn": "Burn(address indexed owner, int24 indexed tickLower, int24 indexed tickUpper, uint128 amount, uint256 amount0, uint256 amount1)",
        "Swap": "event Swap(address indexed sender, address indexed recipient, int amount0, int256 amount1, uint160 price, uint128 liquidity, int24 tick);",
        "Initialize": "Initialize(uint160 sqrtPriceX96, int24 tick)",
        "Collect": "Collect(address indexed owner, address recipient, int24 indexed tickLower, int24 indexed tickUpper, uint128 amount0, uint128 amount1)",
        "Flash": "Flash(address indexed sender,address indexed recipient,uint amount0,uint amount1,uint paid0,uint paid1)",
        "IncreaseObservationCardinalityNext": "IncreaseObservationCardinalityNext(uint16 observationCardinalityNextOld, uint16 observationCardinalityNextNew)",
    }
    assert {name: parse_event(text).topic0 for name, text in declared.items()} == {n: h[0] for n, h in decode.EVENT_SIGNATURES.items()}
    assert keccak256(b"").hex() == "c5d2460186f7233c927e7db2dcc703c0e500b653ca82273b7bfad8045d85a470"
    assert len({keccak256(b"a" * n) for n in (135, 136, 137, 300)}) == 4


@pytest.mark.parametrize("text", ["Flash", "Flash(bytes data)", "Flash(uint7 a)", "Flash(uint8 a, int8 A)", "Flash(uint8 timestamp)", "Flash(uint8)",
                                  "F(uint8 indexed a, uint8 indexed b, uint8 indexed c, uint8 indexed d)"])
def test_declarations_that_cannot_be_decoded(text):
    with pytest.raises(ValueError):
        parse_event(text)


def test_a_new_event_is_decoded_from_its_declaration(spark):
    text = "Paid(uint256 big, address indexed who, int24 indexed tick, int128 change, address by, uint32 small)"
    made, hash_ = Landing(), parse_event(text).topic0
    made._log(1, hash_, [topic(7), topic(-5)], "0x" + word(BIGGEST) + word(-3) + word(9) + word(12))
    made._log(2, hash_, [], "0x")
    made.mint(3, owner=1, amount=5)
    rows = decode_declared_event(_timed(spark, made), text).orderBy("block_number").collect()
    assert [tuple(r)[7:] for r in rows] == [(str(BIGGEST), addr(7), -5, "-3", addr(9), 12), ("0", None, 0, "0", None, 0)]


def test_declared_collects_equal_decoded_ones(spark, data_dir):
    text = "Collect(address indexed owner, address recipient, int24 indexed tick_lower, int24 indexed tick_upper, uint128 amount0, uint128 amount1)"
    folder = os.path.join(data_dir, "odd")
    known = jobs.decode_collect(spark, folder)
    found = jobs.decode_declared_event(spark, folder, text).select(*known.columns)
    assert Counter(map(tuple, found.collect())) == Counter(map(tuple, known.collect()))


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_active_lps_are_close_to_exact_counts(spark, data_dir, scale):
    from lpretain.operators.lp_activity_sql import EXACT_ACTIVE_LPS_SQL

    folder = os.path.join(data_dir, scale)
    want = {r[:3]: r[3:] for r in duck_rows(folder, EXACT_ACTIVE_LPS_SQL)[1]}
    found = {tuple(r)[:3]: tuple(r)[3:] for r in jobs.rolling_active_lps(spark, folder).collect()}
    assert found.keys() == want.keys() and found
    assert all(abs(a - e) <= max(1, 0.05 * e) and (e or not a) for k in found for a, e in zip(found[k], want[k]))


def test_active_lps_of_a_large_pool(spark):
    """30 days with 3,000 LPs each, a third of whom come back every day."""
    days = spark.range(30).select(F.lit("celo").alias("chain_name"), F.lit(addr(1)).alias("pool_address"), F.col("id").alias("n"),
                                  F.explode(F.sequence(F.lit(0), F.lit(2999))).alias("lp"))
    owner = F.when(F.col("lp") < 1000, F.col("lp")).otherwise(F.col("lp") + F.col("n") * 3000).cast("string")
    sketches = days.groupBy("chain_name", "pool_address", F.date_add(F.lit("2024-01-01").cast("date"), F.col("n").cast("int")).alias("day")) \
        .agg(F.hll_sketch_agg(owner, lp_activity.SKETCH_SIZE).alias("lps"))
    last = lp_activity.rolling_active_lps(sketches).orderBy(F.desc("day")).first()
    assert math.isclose(last.active_7d, 15_000, rel_tol=0.05) and math.isclose(last.active_30d, 61_000, rel_tol=0.05)


def test_bursts_end_after_a_gap(spark):
    made = Landing()
    for i, (kind, lower, time) in enumerate([("mint", -60, 0), ("burn", -60, 10), ("mint", -120, 20), ("burn", -120, 31), ("mint", -60, 41), ("burn", -60, 41)]):
        getattr(made, kind)(i, owner=1, amount=5, lower=lower, time=T0 + time)
    made.mint(9, owner=2, amount=5, time=T0)
    rows = lp_activity.activity_bursts(lp_events_from_logs(_timed(spark, made)), gap=10).orderBy("owner", "burst_start").collect()
    assert [(r.burst_start - T0, r.burst_end - T0, r.n_mints, r.n_burns, r.moved) for r in rows] == [
        (0, 20, 2, 1, True), (31, 41, 1, 2, True), (0, 0, 1, 0, False)]


def test_wide_numbers_sort_by_value(spark):
    draw = random.Random(4)
    numbers = [0, 9, 10, -9, -10, BIGGEST, -BIGGEST, *(draw.choice([-1, 1]) * draw.randrange(10 ** draw.randrange(1, 90)) for _ in range(300))]
    rows = spark.createDataFrame([(str(n),) for n in numbers], "n string").orderBy(sort_key(F.col("n"))).collect()
    assert [int(r.n) for r in rows] == sorted(numbers)


def test_largest_positions_compare_as_integers(spark):
    sizes = ["9", "10", "100", "0", "-5", str(BIGGEST), "10"]
    states = spark.createDataFrame([("celo", addr(1), f"k{i}", addr(i), -60, 60, s) for i, s in enumerate(sizes)],
                                   "chain_name string, pool_address string, position_key string, owner string, tick_lower long, tick_upper long, cumulative_liquidity string")
    rows = positions.largest_positions(states, k=4).orderBy("size_rank").collect()
    assert [(r.size_rank, r.position_key) for r in rows] == [(1, "k5"), (2, "k2"), (3, "k1"), (4, "k6")]
    assert rows[0].pool_share == 1.0 and math.isclose(rows[1].pool_share, 100 / BIGGEST)


def test_hazard_ratio_of_one_campaign_lp_among_thousands(spark):
    rows = [("celo", addr(1), PRE, 1, 1000 + i) for i in range(3000)] + [("celo", addr(1), PRE, 1, 5), ("celo", addr(1), DURING, 1, 10)]
    lps = spark.createDataFrame(rows, "chain_name string, pool_address string, lp_cohort string, status int, duration_seconds long")
    found = cohort_hazard_ratio(lps).first()
    # At risk with it: 3,002 LPs at the first exit and 3,001 at its own, so exp(b)^2 = 3001 * 3000.
    assert math.isclose(found.coefficient, 0.5 * math.log(3001 * 3000), rel_tol=1e-9)
