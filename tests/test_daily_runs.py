"""The daily load and its campaign part over a small landed folder, and per-pool results against single-pool ones.

All logs, URLs and responses are made up for the tests.
"""

from datetime import datetime

import pytest

from lpretain import jobs, schemas
from lpretain.operators import survival
from lpretain.sources.landed import Landed
from lpretain.sources.tables import Store
from lpretain.plans import state
from tests.logbuilder import DAY, T0, Landing, addr

DAY_1, DAY_2 = datetime(2024, 1, 1), datetime(2024, 1, 2)
BASE = "https://rewards.example/"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    made = Landing()
    made.mint(5, owner=1, amount=5)
    made.burn(8, owner=1, amount=5)
    made.mint(30, owner=2, amount=5, header=False)  # its header has not come yet
    made.mint(12, owner=3, amount=5, pool=addr(2))
    made.mint(3, owner=3, amount=5, pool=addr(3))
    logs, headers = made.frames(spark)
    old = [("decode", "celo", addr(1), 6, DAY_1), ("ingest", "celo", addr(3), 99, DAY_1), ("decode", "celo", addr(3), 3, DAY_1), ("decode", "base", "0xother", 7, DAY_1)]
    tables = {
        "chain_logs": logs, "block_headers": headers, "ingest_markers": spark.createDataFrame(old, schemas.MARKERS),
        "watch_urls": spark.createDataFrame([(BASE + tail, DAY_1) for tail in ("celo/A/0x1", "celo/A/0x1", "celo/A/0x2", "celo/A/0x3")], schemas.WATCH_URLS),
        "opportunity_payloads": spark.createDataFrame(
            [{"chain_name": "celo", "opportunity_type": "A", "explorer_address": f"0x{n}", "fetched_at": DAY_1, "body": body}
             for n, body in ((1, '[{"id": 1}]'), (2, "[]"), (3, '[{"id": "3"}]'), (4, '[{"id": "4"}]'))], schemas.OPPORTUNITY_PAYLOADS),
        "campaign_payloads": spark.createDataFrame(
            [{"opportunity_id": o, "fetched_at": at, "body": body} for o, at, body in (
                ("1", DAY_1, '[{"id": "ended", "amount": 4}]'), ("1", DAY_2, '[{"id": "new", "amount": 1.0}, {"id": "known"}]'),
                ("3", DAY_2, '"busy"'), ("4", DAY_2, '[{"id": "unwatched"}, {"id": "new", "amount": 1.0}]'))], schemas.CAMPAIGN_PAYLOADS),
        "stored_campaigns": spark.createDataFrame([("known", "1", *[None] * 7)], schemas.STORED_CAMPAIGNS),
    }
    root = str(tmp_path_factory.mktemp("landed"))
    for name, df in tables.items():
        df.coalesce(1).write.parquet(f"{root}/{name}.parquet")
    return root


def test_new_campaigns_of_watched_urls_are_stored_once(spark, folder):
    landed, store = Landed(spark, folder), Store.fresh(spark, "test-campaigns")
    state.seed(store, stored_campaigns=landed.stored_campaigns)
    new = jobs.run_campaign_ingest(store, landed).collect()
    assert [(r["campaign_id"], r["opportunity_id"], r["amount"]) for r in new] == [("new", "1", "1.0")]
    assert jobs.run_campaign_ingest(store, landed).count() == 0
    assert sorted(r["campaign_id"] for r in jobs.stored_campaigns(store).collect()) == ["known", "new"]
    unresolved = spark.read.parquet(store.path("reports/unresolved_urls")).collect()
    assert [r["url"] for r in unresolved] == [BASE + "celo/A/0x2"]
    assert [r["opportunity_id"] for r in spark.read.parquet(store.path("reports/bad_payloads")).collect()] == ["3"]


def test_streamed_campaigns_come_from_every_fetch(spark, folder):
    found = jobs.stream_campaign_ingest(spark, folder).collect()
    assert sorted((r["campaign_id"], r["amount"]) for r in found) == [("ended", "4"), ("new", "1.0"), ("unwatched", None)]


def test_markers_after_the_daily_run(spark, folder):
    found = sorted(tuple(r) for r in jobs.full_ingest(spark, folder).collect())
    assert found == [
        ("decode", "base", "0xother", 7),  # no landed logs
        ("decode", "celo", addr(1), 8), ("decode", "celo", addr(2), 12), ("decode", "celo", addr(3), 3),
        ("ingest", "celo", addr(1), 12), ("ingest", "celo", addr(2), 12), ("ingest", "celo", addr(3), 99),
    ]


def _subjects(spark):
    """Pool p on two chains and pool q, with LPs that held for some days: (pool, chain, days, left, cohort)."""
    rows = [("p", "celo", d, s, c) for d, s, c in ((1, 1, "pre"), (4, 1, "pre"), (9, 0, "pre"), (2, 1, "during"), (3, 1, "during"))]
    rows += [("p", "base", d, s, c) for d, s, c in ((6, 1, "pre"), (2, 0, "during"), (8, 1, "post"))]
    rows += [("q", "celo", d, s, c) for d, s, c in ((5, 1, "pre"), (7, 0, "pre"))]
    return spark.createDataFrame(
        [(chain, pool, addr(i), 1, 1 - left, left, left, T0, T0 + days * DAY, days * DAY, f"{cohort}_campaign")
         for i, (pool, chain, days, left, cohort) in enumerate(rows)],
        "chain_name string, pool_address string, owner string, total_positions long, active_positions long, closed_positions long, "
        "status int, first_mint_timestamp long, exit_timestamp long, duration_seconds long, lp_cohort string")


def _rounded(df):
    return sorted((tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.collect()), key=repr)


def test_tests_of_every_pool_equal_those_of_one(spark):
    lps = _subjects(spark)
    everywhere = survival.logrank_by_pool(lps)
    assert {(r["pool_address"], r["group_a"], r["n_a"], r["n_b"]) for r in everywhere.collect()} == {
        ("p", "during_campaign", 3, 4), ("p", "post_campaign", 1, 4)}  # q has one cohort only
    alone = survival.logrank_test(survival.survival_input(lps, "P"))
    assert _rounded(everywhere.drop("pool_address")) == _rounded(alone.select(*everywhere.drop("pool_address").columns))


def test_headline_numbers(spark):
    subjects = survival.survival_input(_subjects(spark))
    row = survival.dashboard_summary(subjects).first()
    assert (row["n_lps"], row["n_exited"], row["n_active"]) == (10, 7, 3)
    alive, at_risk = 1.0, 10
    for days, left in ((1, 1), (2, 1), (2, 0), (3, 1), (4, 1), (5, 1), (6, 1)):
        alive, at_risk = alive * (1 - left / at_risk), at_risk - 1
        if alive <= 0.5:
            break
    assert row["km_median_days"] == days
    tests = {r["group_a"]: r["p_value"] for r in survival.logrank_test(subjects).collect()}
    assert row["p_during_vs_pre"] == pytest.approx(tests["during_campaign"]) and row["p_post_vs_pre"] == pytest.approx(tests["post_campaign"])
