"""Position lifecycle: sequences, exact balances and the LP mart.

A position is (chain, pool, position key); an LP is (chain, pool, owner).
The mart is built by aggregating events to positions, positions to owners
and owners to pools, so every step is a partially aggregated ``groupBy``
rather than a window over raw events, and a hot pool or a vault owner
spreads over many tasks.  Balances are exact: wide amounts are summed as
26-digit decimal limbs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lpretain.functions.running import COUNT, SUM, running_totals
from lpretain.functions.wide import is_positive_text, limbs_positive, limbs_to_text, sort_key, to_limbs

POSITION = ["chain_name", "pool_address", "position_key"]
LP = ["chain_name", "pool_address", "owner"]
POOL = ["chain_name", "pool_address"]

# Blocks per bucket when a position's events are split for running totals;
# about two weeks on a two-second chain.
BLOCK_BUCKET = 500_000

PRE, DURING, POST = "pre_campaign", "during_campaign", "post_campaign"
COHORTS = (PRE, DURING, POST)


def event_sequence(events: DataFrame, block_bucket: int = BLOCK_BUCKET) -> DataFrame:
    """1-based rank of each event within its position, in chain order."""
    seq = running_totals(
        events.select(*POSITION, "block_number", "log_index"),
        keys=POSITION,
        order=["block_number", "log_index"],
        bucket=F.floor(F.col("block_number") / F.lit(block_bucket)),
        totals=[("event_seq", None, COUNT)],
    )
    return seq.select(*POSITION, "block_number", "log_index", F.col("event_seq").cast("int"))


def running_liquidity(events: DataFrame, block_bucket: int = BLOCK_BUCKET) -> DataFrame:
    """Exact balance of each position after every event."""
    hi, mid, lo = to_limbs(F.col("liquidity_delta"))
    limbs = events.select(*POSITION, "block_number", "log_index",
                          hi.alias("_l2"), mid.alias("_l1"), lo.alias("_l0"))
    run = running_totals(
        limbs,
        keys=POSITION,
        order=["block_number", "log_index"],
        bucket=F.floor(F.col("block_number") / F.lit(block_bucket)),
        totals=[("_s2", F.col("_l2"), SUM), ("_s1", F.col("_l1"), SUM), ("_s0", F.col("_l0"), SUM)],
    )
    return run.select(
        *POSITION, "block_number", "log_index",
        limbs_to_text(F.col("_s2"), F.col("_s1"), F.col("_s0")).alias("cumulative_liquidity"),
    )


def _limb_sums(events: DataFrame) -> list:
    hi, mid, lo = to_limbs(F.col("liquidity_delta"))
    return [F.sum(hi).alias("_s2"), F.sum(mid).alias("_s1"), F.sum(lo).alias("_s0")]


def latest_position_state(events: DataFrame) -> DataFrame:
    """Each position after its last event: owner, range, final balance, time."""
    order_key = F.struct("block_number", "log_index")
    agg = events.groupBy(*POSITION).agg(
        F.first("owner", ignorenulls=True).alias("owner"),
        F.first("tick_lower", ignorenulls=True).alias("tick_lower"),
        F.first("tick_upper", ignorenulls=True).alias("tick_upper"),
        *_limb_sums(events),
        F.max_by("block_timestamp", order_key).alias("block_timestamp"),
    )
    return agg.select(
        *POSITION, "owner", "tick_lower", "tick_upper",
        limbs_to_text(F.col("_s2"), F.col("_s1"), F.col("_s0")).alias("cumulative_liquidity"),
        "block_timestamp",
    )


def largest_positions(states: DataFrame, k: int = 10) -> DataFrame:
    """The k largest open positions of each pool, and their share of all its open liquidity.

    ``states`` is one row per position with its final balance; it is read twice.
    Each task first keeps its own k largest of a pool, so no task sorts a whole pool.
    """
    still_open = states.where(is_positive_text(F.col("cumulative_liquidity")))
    sums = [F.sum(limb).alias(f"_s{place}") for place, limb in enumerate(to_limbs(F.col("cumulative_liquidity")))]
    totals = still_open.groupBy(*POOL).agg(*sums).select(*POOL, limbs_to_text(*[F.col(f"_s{k}") for k in range(3)]).cast("double").alias("_total"))
    order = Window.partitionBy(*POOL).orderBy(F.desc("_size"), "position_key")
    ranked = still_open.withColumn("_size", sort_key(F.col("cumulative_liquidity"))).withColumn("size_rank", F.row_number().over(order))
    return ranked.where(F.col("size_rank") <= k).join(totals, POOL).select(
        *POOL, "size_rank", "position_key", "owner", "tick_lower", "tick_upper", "cumulative_liquidity",
        (F.col("cumulative_liquidity").cast("double") / F.col("_total")).alias("pool_share"))


def owner_position_counts(events: DataFrame) -> DataFrame:
    """Positions per owner and pool, and those still holding liquidity."""
    pos = events.groupBy(*LP, "tick_lower", "tick_upper").agg(*_limb_sums(events))
    return pos.groupBy(*LP).agg(
        F.count(F.lit(1)).alias("total_positions"),
        F.count_if(limbs_positive(F.col("_s2"), F.col("_s1"), F.col("_s0"))).alias("active_positions"),
    )


def first_mint(events: DataFrame) -> DataFrame:
    """Earliest Mint time per owner and pool; burn-only owners have no row."""
    return (
        events.where(F.col("event_type") == "Mint")
        .groupBy(*LP)
        .agg(F.min("block_timestamp").alias("first_mint_timestamp"))
    )


def last_event(events: DataFrame) -> DataFrame:
    """Latest lifecycle event time per owner and pool."""
    return events.groupBy(*LP).agg(F.max("block_timestamp").alias("last_event_timestamp"))


def pool_censor_time(events: DataFrame) -> DataFrame:
    """Latest lifecycle event time per pool: the end of its observation."""
    return events.groupBy(*POOL).agg(F.max("block_timestamp").alias("max_timestamp"))


def _owner_rollup(events: DataFrame) -> DataFrame:
    """Events to positions to owners in two partially aggregated steps.

    Grouping on the five parts of the position key is the same as grouping
    on the key, and saves hashing every event.
    """
    positions = events.groupBy(*LP, "tick_lower", "tick_upper").agg(
        *_limb_sums(events),
        F.min(F.when(F.col("event_type") == "Mint", F.col("block_timestamp"))).alias("_first_mint"),
        F.max("block_timestamp").alias("_last"),
    )
    return positions.groupBy(*LP).agg(
        F.count(F.lit(1)).alias("total_positions"),
        F.count_if(limbs_positive(F.col("_s2"), F.col("_s1"), F.col("_s0"))).alias("active_positions"),
        F.min("_first_mint").alias("first_mint_timestamp"),
        F.max("_last").alias("last_event_timestamp"),
    )


def _lifecycle(owners: DataFrame) -> DataFrame:
    """Owner rows joined to their pool's end of observation.

    The pool table has one row per pool; adaptive execution broadcasts it
    when its measured size is under the broadcast threshold and otherwise
    falls back to a (skew-split) sort-merge join.
    """
    pool_end = owners.groupBy(*POOL).agg(F.max("last_event_timestamp").alias("_pool_end"))
    with_mint = owners.where(F.col("first_mint_timestamp").isNotNull())
    status = F.when(F.col("active_positions") == 0, F.lit(1)).otherwise(F.lit(0)).cast("int")
    joined = with_mint.join(pool_end, POOL, "inner")
    return joined.select(
        *LP, "total_positions", "active_positions",
        (F.col("total_positions") - F.col("active_positions")).alias("closed_positions"),
        status.alias("status"),
        "first_mint_timestamp",
        F.when(status == 1, F.col("last_event_timestamp")).otherwise(F.col("_pool_end")).alias("exit_timestamp"),
    )


def lp_lifecycle(events: DataFrame) -> DataFrame:
    """One lifecycle row per owner and pool with a Mint: status and exit time."""
    return _lifecycle(_owner_rollup(events))


def cohort_of(first_mint_ts, start, end):
    return (
        F.when(first_mint_ts < start, F.lit(PRE))
        .when(first_mint_ts.between(start, end), F.lit(DURING))
        .otherwise(F.lit(POST))
    )


LP_POSITION_COLUMNS = [
    "chain_name", "pool_address", "owner", "total_positions", "active_positions",
    "closed_positions", "status", "first_mint_timestamp", "exit_timestamp",
    "duration_seconds", "lp_cohort",
]


def lp_positions(events: DataFrame, window: DataFrame) -> DataFrame:
    """The LP mart: one right-censored holding spell per owner and pool.

    ``window`` is the one-row campaign span, so broadcasting it is bounded.
    """
    life = _lifecycle(_owner_rollup(events))
    spans = F.broadcast(window.select("campaign_start", "campaign_end"))
    return life.crossJoin(spans).select(
        *LP, "total_positions", "active_positions", "closed_positions", "status",
        "first_mint_timestamp", "exit_timestamp",
        (F.col("exit_timestamp") - F.col("first_mint_timestamp")).alias("duration_seconds"),
        cohort_of(F.col("first_mint_timestamp"), F.col("campaign_start"), F.col("campaign_end")).alias("lp_cohort"),
    )
