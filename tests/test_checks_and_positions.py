"""Model checks with seeded violations, and the history of single positions, with expected rows written out.

All rows are made up for the tests.
"""

import pytest
from lpretain.operators import decode, positions, staging
from lpretain.sources.bronze import dedupe_headers, normalize_logs
from tests.logbuilder import DAY, T0, Landing, addr


@pytest.fixture(scope="module")
def models(spark):
    def table(rows, columns):
        return spark.createDataFrame(rows, columns)

    return {
        "lp_events": table(
            [("0x1", "c", 1, 1, 10, "Mint", "a", "k", "5"), ("0x2", "c", 1, 1, 10, "Burn", None, "k", None),
             ("0x3", "c", 1, 2, None, "mint", None, "k", "5"), ("0x4", "c", 2, None, 10, "mint", "a", "k", "5"),
             ("0x5", "c", 2, None, 10, None, "a", "k", "5")],
            "transaction_hash string, chain_name string, block_number long, log_index long, block_timestamp long, event_type string, "
            "owner string, position_key string, liquidity_delta string"),
        "swap_events": table([("0x1", None), (None, None)], "transaction_hash string, sqrt_price_x96 string"),
        "campaigns": table([("c1", 1, 2, 3), ("c1", 1, 2, 3), ("c1", 1, 2, 3), ("C1", None, 2, None)],
                           "campaign_id string, start_timestamp long, end_timestamp long, campaign_duration_days int"),
        "lp_positions": table(
            [("c", "p", "a", 1, 1, 1, 2, 1, "pre_campaign"), ("c", "q", "a", 0, 1, 1, 2, 1, "unknown"), ("c", "q", "b", 2, 1, 1, 2, 1, None)],
            "chain_name string, pool_address string, owner string, status int, total_positions long, first_mint_timestamp long, "
            "exit_timestamp long, duration_seconds long, lp_cohort string"),
        "campaign_retention": table([("c", "p", 1), ("d", "p", 1)], "chain_name string, pool_address string, n_lps_total long"),
    }


NULLS = {("lp_events", "log_index"): 2, ("lp_events", "block_timestamp"): 1, ("lp_events", "event_type"): 1, ("lp_events", "owner"): 2,
         ("lp_events", "liquidity_delta"): 1, ("swap_events", "transaction_hash"): 1, ("swap_events", "sqrt_price_x96"): 2,
         ("campaigns", "start_timestamp"): 1, ("campaigns", "campaign_duration_days"): 1, ("lp_positions", "lp_cohort"): 1}


def _events(spark, made):
    logs, headers = made.frames(spark)
    return staging.lp_events_from_logs(decode.timed_logs(normalize_logs(logs), dedupe_headers(headers)))


@pytest.fixture(scope="module")
def history(spark):
    """Two positions of one owner: block 100 comes after block 9, and log 10 after log 9, as numbers."""
    made = Landing()
    most = 2**128 - 1
    made.burn(100, owner=1, amount=most, log_index=9)
    made.mint(100, owner=1, amount=10**26, log_index=10)
    made.burn(100, owner=1, amount=1, log_index=11)
    made.mint(9, owner=1, amount=most, log_index=500)
    made.burn(101, owner=1, amount=0, log_index=1)  # only collects fees, so it is no event
    made.burn(7, owner=1, amount=3, lower=0, upper=60, log_index=1)
    return _events(spark, made).cache()


def test_positions_run_in_chain_order(history):
    places = {(9, 500): (1, str(2**128 - 1)), (100, 9): (2, "0"), (100, 10): (3, str(10**26)), (100, 11): (4, str(10**26 - 1)), (7, 1): (1, "-3")}
    for bucket in (1, 500_000):  # a position's events lie in several buckets, or in one
        ranks = positions.event_sequence(history, bucket).collect()
        balances = positions.running_liquidity(history, bucket).collect()
        assert {(r["block_number"], r["log_index"]): r["event_seq"] for r in ranks} == {k: v[0] for k, v in places.items()}
        assert {(r["block_number"], r["log_index"]): r["cumulative_liquidity"] for r in balances} == {k: v[1] for k, v in places.items()}
        assert len(ranks) == len(balances) == 5


def test_state_after_the_last_event(history):
    rows = positions.latest_position_state(history).orderBy("tick_lower").collect()
    assert [tuple(r)[3:] for r in rows] == [(addr(1), -60, 60, str(10**26 - 1), T0 + 100 * DAY), (addr(1), 0, 60, "-3", T0 + 7 * DAY)]
