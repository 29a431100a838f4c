"""The chance that an LP leaves its pool soon, learned from how often LPs like it left before."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lpretain.functions.wide import LIMB_TYPE, limbs_positive, to_limbs
from lpretain.operators.pools import DAY, MONTH
from lpretain.operators.positions import LP
from lpretain.sources.tables import checkpointed

PRIOR = 10  # a group's own rate weighs as much as the wider group's once it has this many LPs


def _active_at(events: DataFrame, times: list[int]) -> DataFrame:
    """Per LP: its first Mint and, for each time, the positions that hold liquidity and the latest event until then."""
    zero, limbs = F.lit(0).cast(LIMB_TYPE), to_limbs(F.col("liquidity_delta"))
    when = F.col("block_timestamp")
    states = [c for i, t in enumerate(times) for c in (
        *[F.sum(F.when(when <= t, limb).otherwise(zero)).alias(f"_s{i}_{k}") for k, limb in enumerate(limbs)],
        F.max(F.when(when <= t, when)).alias(f"last{i}"))]
    minted = F.min(F.when(F.col("event_type") == "Mint", when)).alias("first_mint")
    positions = events.where(when <= max(times)).groupBy(*LP, "tick_lower", "tick_upper").agg(minted, *states)
    return positions.groupBy(*LP).agg(F.min("first_mint").alias("first_mint"), *[c for i in range(len(times)) for c in (
        F.count_if(limbs_positive(*[F.col(f"_s{i}_{k}") for k in range(3)])).alias(f"active{i}"), F.max(f"last{i}").alias(f"last{i}"))])


def _cell(seconds: Column) -> Column:
    """A time on a doubling scale: under a day, under 3 days, under 7, under 15 and so on."""
    return F.floor(F.log2(1 + seconds / DAY)).cast("int")


def _rate(left: str, lps: str, wider: Column) -> Column:
    """Share that left, drawn towards that of the wider group while there are few."""
    return (F.coalesce(left, F.lit(0)) + PRIOR * wider) / (F.coalesce(lps, F.lit(0)) + PRIOR)


def lp_exit_forecast(events: DataFrame, latest: int, at: int | None = None, span: int = MONTH, history: int = 3) -> DataFrame:
    """For each LP active at a time, the chance that it leaves within ``span`` seconds, and whether it did.

    ``latest`` is the time of the last event; by default the forecast is made one
    span before it.  LPs are grouped by how long they have held and how long they have been
    idle, both on a doubling scale.  A group's chance is the share that left within
    a span in the ``history`` spans before, so it rests on nothing later than ``at``.
    Without any history it is one half.  What followed is NULL while the span isn't over.
    """
    at = latest - span if at is None else at
    times = [at + span - i * span for i in range(history + 2)]  # the outcome, the forecast, and the times to learn from
    lps = _active_at(events, times)
    views = F.explode(F.array(*[F.struct(
        F.lit(i).alias("view"), F.col(f"active{i}").alias("active"), (F.col(f"active{i - 1}") == 0).alias("left_pool"),
        _cell(t - F.col("first_mint")).alias("held"), _cell(t - F.col(f"last{i}")).alias("idle"),
        (F.col("first_mint") <= t).alias("minted")) for i, t in enumerate(times) if i > 0]))
    seen = checkpointed(lps.select(*LP, views.alias("v")).select(*LP, "v.*").where("minted and active > 0").drop("minted", "active"))

    def shares(*keys: str, name: str) -> DataFrame:
        return seen.where("view > 1").groupBy(*keys).agg(F.count_if("left_pool").alias(f"{name}_left"), F.count("*").alias(f"{name}_lps"))

    known = seen.where("view = 1").join(shares("held", "idle", name="near"), ["held", "idle"], "left").join(shares("held", name="wide"), "held", "left")
    everyone = (F.col("all_left") + 1) / (F.col("all_lps") + 2)
    chance = _rate("near_left", "near_lps", _rate("wide_left", "wide_lps", everyone))
    outcome = F.col("left_pool") if at + span <= latest else F.lit(None).cast("boolean")
    return known.crossJoin(F.broadcast(shares(name="all"))).select(*LP, chance.alias("p_left"), outcome.alias("left_pool"))
