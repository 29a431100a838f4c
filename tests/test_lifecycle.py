"""The single-pool lifecycle case: owners A to H, two campaigns.

Block numbers are days after 2024-01-01; campaigns cover days 10-20 and
30-40.  Every value below is invented for the test.
"""

import pytest
from pyspark.sql import functions as F

from lpretain.operators import decode, positions, staging, survival
from lpretain.schemas import STORED_CAMPAIGNS
from lpretain.sources.bronze import dedupe_headers, normalize_logs
from tests.logbuilder import DAY, T0, Landing

OWNERS = {"A": 11, "B": 12, "C": 13, "D": 14, "E": 15, "F": 16, "G": 17, "H": 18}


def landing() -> Landing:
    land = Landing()
    o = OWNERS
    land.mint(0, o["A"], 100); land.burn(7, o["A"], 100)
    land.mint(1, o["B"], 50); land.mint(2, o["B"], 70, lower=-120, upper=120); land.burn(3, o["B"], 50)
    land.mint(10, o["C"], 10); land.burn(12, o["C"], 10); land.burn(30, o["C"], 0)
    land.mint(25, o["D"], 40); land.burn(26, o["D"], 40); land.mint(50, o["D"], 5); land.burn(55, o["D"], 5)
    land.mint(40, o["E"], 20); land.burn(43, o["E"], 30)
    land.mint(41, o["F"], 9); land.burn(45, o["F"], 4)
    land.mint(58, o["G"], 1)
    land.burn(60, o["H"], 8)
    return land


def campaigns(spark, with_rows=True):
    rows = [("c1", "o1", str(T0 + 10 * DAY), str(T0 + 20 * DAY), "1000", "TOK", "18", "1.5", "TOK"),
            ("c2", "o1", str(T0 + 30 * DAY), str(T0 + 40 * DAY), "1000", "TOK", "18.0", "1.5", "TOK")]
    return spark.createDataFrame(rows if with_rows else [], STORED_CAMPAIGNS)


def mart(spark, with_campaigns=True, land=None):
    logs, headers = (land or landing()).frames(spark)
    timed = decode.timed_logs(normalize_logs(logs), dedupe_headers(headers))
    events = staging.lp_events_from_logs(timed)
    window = staging.campaign_window(staging.stage_campaigns(campaigns(spark, with_campaigns)))
    return events, positions.lp_positions(events, window)


@pytest.fixture(scope="module")
def lps(spark):
    return mart(spark)[1].cache()


def by_owner(rows):
    inv = {f"0x{v:040x}": k for k, v in OWNERS.items()}
    return {inv[r["owner"]]: r for r in rows}


def test_positions_table(lps):
    rows = by_owner(lps.collect())
    expected = {
        "A": (1, 0, 1, 0, 7, "pre_campaign"), "B": (2, 1, 0, 1, 60, "pre_campaign"),
        "C": (1, 0, 1, 10, 12, "during_campaign"), "D": (1, 0, 1, 25, 55, "during_campaign"),
        "E": (1, 0, 1, 40, 43, "during_campaign"), "F": (1, 1, 0, 41, 60, "post_campaign"),
        "G": (1, 1, 0, 58, 60, "post_campaign"),
    }
    assert set(rows) == set(expected)
    for owner, (total, active, status, entry, exit_day, cohort) in expected.items():
        r = rows[owner]
        assert r["total_positions"] == total and r["active_positions"] == active, owner
        assert r["closed_positions"] == total - active
        assert r["status"] == status, owner
        assert r["first_mint_timestamp"] == T0 + entry * DAY
        assert r["exit_timestamp"] == T0 + exit_day * DAY, owner
        assert r["duration_seconds"] == (exit_day - entry) * DAY
        assert r["lp_cohort"] == cohort, owner


def test_fused_events_equal_staged_union(spark):
    logs, headers = landing().frames(spark)
    timed = decode.timed_logs(normalize_logs(logs), dedupe_headers(headers))
    fused = staging.lp_events_from_logs(timed)
    union = staging.position_key(staging.lp_event_union(
        staging.stage_mints(decode.decode_mint(timed)), staging.stage_burns(decode.decode_burn(timed))))
    assert sorted(fused.collect()) == sorted(union.collect())
    assert fused.count() == 17


def test_lifecycle_from_steps_equals_mart(spark, lps):
    events, _ = mart(spark)
    counts = positions.owner_position_counts(events)
    fm = positions.first_mint(events)
    le = positions.last_event(events)
    pool = positions.pool_censor_time(events)
    key = ["chain_name", "pool_address", "owner"]
    step = counts.join(fm, key).join(le, key).join(pool, ["chain_name", "pool_address"]).select(
        *key, "total_positions", "active_positions",
        F.when(F.col("active_positions") == 0, 1).otherwise(0).alias("status"),
        "first_mint_timestamp",
        F.when(F.col("active_positions") == 0, F.col("last_event_timestamp")).otherwise(F.col("max_timestamp")).alias("exit_timestamp"),
    )
    life = positions.lp_lifecycle(events).select(*step.columns)
    assert sorted(step.collect()) == sorted(life.collect())
    assert pool.first()["max_timestamp"] == T0 + 60 * DAY


def test_survival(lps):
    subjects = survival.survival_input(lps)
    km = {r["duration_seconds"] // DAY: r["survival"] for r in survival.km_curve(subjects).collect()}
    assert km[0] == 1.0
    for day, s in [(2, 0.857143), (3, 0.685714), (7, 0.514286), (30, 0.257143)]:
        assert km[day] == pytest.approx(s, abs=1e-6)
    assert survival.km_median(subjects).first()["median_days"] == 30.0
    tests = {r["group_a"]: r for r in survival.logrank_test(subjects).collect()}
    assert tests["during_campaign"]["test_statistic"] == pytest.approx(1.182448, abs=1e-6)
    assert tests["during_campaign"]["p_value"] == pytest.approx(0.276858, abs=1e-6)
    assert tests["post_campaign"]["test_statistic"] == pytest.approx(0.5, abs=1e-6)
    assert tests["post_campaign"]["p_value"] == pytest.approx(0.479500, abs=1e-6)
    hist = {r["bin"]: r["n_exits"] for r in survival.exit_histogram(subjects).collect()}
    assert len(hist) == 30 and {b: n for b, n in hist.items() if n} == {0: 1, 1: 1, 5: 1, 29: 1}
    summary = survival.status_summary(subjects).first()
    assert (summary["n_lps"], summary["n_exited"], summary["n_active"]) == (7, 4, 3)


def test_no_campaigns_means_post(spark):
    _, lps = mart(spark, with_campaigns=False)
    assert {r["lp_cohort"] for r in lps.collect()} == {"post_campaign"}


def test_second_pool_doubles_subjects(spark):
    land = landing()
    other = "0x" + "9" * 40
    land.logs += [(r[0], r[1], str(1000 + int(r[2])), str(1000 + int(r[3])), other, *r[5:10], r[10], other)
                  for r in list(land.logs)]
    _, lps = mart(spark, land=land)
    subjects = survival.survival_input(lps)
    assert subjects.count() == 14
    one_pool = survival.survival_input(lps, pool="0X" + "9" * 40)
    assert one_pool.count() == 7
