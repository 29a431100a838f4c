"""Forecasts of LPs leaving: fixed made-up rows, independence of later events, and skill on the given tables."""

from __future__ import annotations

import pytest

from lpretain.operators import decode
from lpretain.operators.exit_forecast import PRIOR, lp_exit_forecast
from lpretain.operators.staging import lp_events_from_logs
from lpretain.sources.bronze import dedupe_headers, normalize_logs
from tests.logbuilder import DAY, T0, Landing, addr


def _events(spark, made):
    logs, headers = made.frames(spark)
    return lp_events_from_logs(decode.timed_logs(normalize_logs(logs), dedupe_headers(headers)))


def _history() -> Landing:
    """Of 12 LPs that came 10 days before day 60, 3 left by day 90; two more came 10 days before day 90."""
    made = Landing()
    for owner in range(1, 13):
        made.mint(50, owner=owner, amount=5)
        if owner <= 3:
            made.burn(70, owner=owner, amount=5)
    made.mint(80, owner=20, amount=5)
    made.mint(80, owner=21, amount=5, lower=-120)
    made.burn(81, owner=22, amount=5)  # never minted
    return made


def test_chance_is_the_share_of_like_lps_that_left(spark):
    made, at = _history(), T0 + 90 * DAY
    soon = {r["owner"]: r for r in lp_exit_forecast(_events(spark, made), T0 + 81 * DAY, at).collect()}
    assert set(soon) == {addr(n) for n in (*range(4, 13), 20, 21)}
    everyone = (3 + 1) / (12 + 2)
    wide = (3 + PRIOR * everyone) / (12 + PRIOR)
    assert soon[addr(20)]["p_left"] == pytest.approx((3 + PRIOR * wide) / (12 + PRIOR))
    assert soon[addr(4)]["p_left"] == pytest.approx(everyone)  # nobody had held as long before
    assert {r["left_pool"] for r in soon.values()} == {None}

    made.burn(100, owner=20, amount=5)
    made.burn(100, owner=21, amount=4, lower=-120)
    made.burn(121, owner=4, amount=5)  # after the 30 days
    later = {r["owner"]: r for r in lp_exit_forecast(_events(spark, made), T0 + 121 * DAY, at).collect()}
    assert {o: r["p_left"] for o, r in later.items()} == {o: r["p_left"] for o, r in soon.items()}
    assert [o for o, r in later.items() if r["left_pool"]] == [addr(20)] and later[addr(4)]["left_pool"] is False


def test_no_events_and_no_history(spark):
    made = Landing()
    made.mint(1, owner=1, amount=5)
    events = _events(spark, made)
    assert [r["p_left"] for r in lp_exit_forecast(events, T0 + DAY, T0 + 2 * DAY).collect()] == [0.5]
    assert lp_exit_forecast(events.limit(0), 0).count() == 0
