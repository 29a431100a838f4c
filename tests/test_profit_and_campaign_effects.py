"""Profit of positions, split of rewards and growth of rewarded pools, against plain loops over small made-up rows."""

from __future__ import annotations

import math
import random
from statistics import median

import pytest
from pyspark.sql import functions as F

from lpretain.operators import decode
from lpretain.operators.decode import EVENT_SIGNATURES
from lpretain.operators.liquidity_value import position_profit
from lpretain.operators.staging import lp_events_from_logs, position_key_of
from lpretain.sources.bronze import dedupe_headers, normalize_logs
from tests.logbuilder import DAY, Landing, addr, topic, word

CAMPAIGNS = "campaign_id string, opportunity_id string, total_reward_amount string"
REWARDED = "campaign_id string, opportunity_id string, start long, end long, chain_name string, pool_address string"


def _timed(spark, landing):
    logs, headers = landing.frames(spark)
    return decode.timed_logs(normalize_logs(logs), dedupe_headers(headers))


def _collect(made, block, owner, amount0, amount1, lower=-60, upper=60):
    data = "0x" + word(int(addr(owner), 16)) + word(amount0) + word(amount1)
    made._log(block, EVENT_SIGNATURES["Collect"][0], [topic(int(addr(owner), 16)), topic(lower), topic(upper)], data)


def test_profit_of_positions(spark):
    made, away = Landing(), {"pool": addr(2)}
    made.swap(1, 1, -1, 2**97, 5, 0)
    made.mint(2, owner=1, amount=100, amount0=10, amount1=30)  # closed; collected more than it burned
    made.burn(3, owner=1, amount=100)  # sets 200 and 300 aside
    _collect(made, 4, 1, 150, 700)
    made.mint(2, owner=2, amount=10**6, lower=0, upper=100, amount0=0, amount1=0)  # still open, and nothing was put in
    made.mint(2, owner=3, amount=5, lower=60, upper=-60)  # no range
    made.burn(2, owner=4, amount=5)  # never minted
    made.mint(2, owner=5, amount=5)
    made.burn(3, owner=5, amount=6)  # below zero
    made.mint(2, owner=6, amount=5, **away)  # its pool has no price
    _collect(made, 4, 2, 7, 7, lower=1, upper=100)  # another range
    made.swap(9, 1, -1, 2**95, 5, 0)  # half the root: token 0 is worth a quarter
    rows = {r["owner"]: r for r in position_profit(_timed(spark, made)).collect()}
    assert set(rows) == {addr(1), addr(2)}
    closed, still_open = rows[addr(1)], rows[addr(2)]
    assert (closed["value_in"], closed["value_out"]) == (10 / 4 + 30, 200 / 4 + 700)
    assert closed["return_ratio"] == pytest.approx(750 / 32.5)
    held0 = 10**6 * (1 - 1.0001**-50)  # below its range a position holds token 0 only
    assert still_open["value_in"] == 0 and still_open["return_ratio"] is None
    assert still_open["value_out"] == pytest.approx(held0 / 4)
    key = spark.range(1).select(position_key_of(*[F.lit(v) for v in ("celo", addr(1), addr(1), -60, 60)])).first()[0]
    assert closed["position_key"] == key
