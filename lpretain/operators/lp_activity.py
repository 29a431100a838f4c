"""When LPs are active: bursts of deposits and withdrawals, and how many LPs a pool has had lately."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lpretain.functions.hexwords import topic_address
from lpretain.operators.decode import EVENT_SIGNATURES
from lpretain.operators.positions import LP, POOL

DAY = 86400

#: Size of the distinct-count sketches, as a power of two: a standard error of 0.8%, and exact for small counts.
SKETCH_SIZE = 14


def activity_bursts(events: DataFrame, gap: int = DAY) -> DataFrame:
    """Each LP's liquidity events in bursts: an event belongs to the burst of the one before if at most `gap` seconds lie between.

    ``events`` are keyed lifecycle events.  ``moved`` tells whether a burst burns
    one position and mints another, as an LP does who moves to another price
    range.  Events of one second are counted together before LPs are shuffled.
    """
    is_mint = F.col("event_type") == "Mint"
    keys = [F.min("position_key").alias("least"), F.max("position_key").alias("most")]
    seconds = events.groupBy(*LP, "block_timestamp").agg(F.count_if(is_mint).alias("mints"), F.count_if(~is_mint).alias("burns"), *keys)
    session = F.session_window(F.timestamp_seconds("block_timestamp"), f"{gap} seconds")
    return seconds.groupBy(*LP, session).agg(
        F.min("block_timestamp").alias("burst_start"), F.max("block_timestamp").alias("burst_end"),
        F.sum("mints").alias("n_mints"), F.sum("burns").alias("n_burns"), F.min("least").alias("least"), F.max("most").alias("most"),
    ).select(*LP, "burst_start", "burst_end", "n_mints", "n_burns",
             ((F.col("n_mints") > 0) & (F.col("n_burns") > 0) & (F.col("least") != F.col("most"))).alias("moved"))


def daily_lp_sketches(timed: DataFrame) -> DataFrame:
    """One mergeable sketch of the LPs that minted or burned, per pool and UTC day."""
    owner = topic_address("topic1")
    active = timed.where(F.col("topic0").isin(*EVENT_SIGNATURES["Mint"], *EVENT_SIGNATURES["Burn"]) & owner.isNotNull())
    day = F.date_from_unix_date(F.floor(F.col("timestamp") / DAY).cast("int")).alias("day")
    return active.groupBy(*POOL, day).agg(F.hll_sketch_agg(owner, SKETCH_SIZE).alias("lps"))


def rolling_active_lps(sketches: DataFrame, spans: tuple[int, ...] = (7, 30)) -> DataFrame:
    """Estimated distinct LPs of each pool over the last days, for every span of days, from daily sketches alone.

    Each sketch is handed on to the days whose longest span holds it, up to the
    pool's latest day.  The work so grows with pools and days, not with events.
    """
    last = sketches.groupBy(*POOL).agg(F.max("day").alias("last_day"))
    age = F.explode(F.sequence(F.lit(0), F.least(F.lit(max(spans) - 1), F.date_diff("last_day", "day")))).alias("age")
    spread = sketches.join(last, POOL).select(*POOL, "day", "lps", age).withColumn("day", F.date_add("day", F.col("age")))

    def estimate(span: int) -> Column:
        merged = F.hll_union_agg(F.when(F.col("age") < span, F.col("lps")))
        return F.when(F.min("age") < span, F.hll_sketch_estimate(merged)).otherwise(0).cast("bigint").alias(f"active_{span}d")

    return spread.groupBy(*POOL, "day").agg(*[estimate(span) for span in spans])
