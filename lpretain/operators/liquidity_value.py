"""Spot price of each pool and value of its open liquidity, day by day.

A position's balance only changes on days with an event, so balances are
first kept as spans of days.  Positions of the same tick range are worth the
same per unit of liquidity, so their spans are added up exactly before they are
spread over days and meet the day's price: there is a row per tick range and
day, however many positions a pool has.  Windows run over at most one row per
day, never over raw events; one hot pool spreads over its days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lpretain.functions.hexwords import data_word, uint_text
from lpretain.functions.wide import limbs_positive, limbs_to_text, negate_text, to_limbs
from lpretain.operators.decode import DECODERS, EVENT_SIGNATURES
from lpretain.operators.positions import LP, POOL
from lpretain.operators.staging import lp_events_from_logs, position_key

TICK_LIMIT = 887272  # prices outside these ticks don't exist
TICKS = ["tick_lower", "tick_upper"]
RANGE = [*LP, *TICKS]


def _day(timestamp: str) -> Column:
    return F.floor(F.col(timestamp) / 86400).cast("int")


def _next_day(*keys: str) -> Column:
    return F.lead("day").over(Window.partitionBy(*keys).orderBy("day")).alias("next_day")


def _until(keys: list[str]) -> Column:
    """The day before the next row's, or the pool's last day."""
    return F.coalesce(_next_day(*keys) - 1, F.col("last_day"))


def _spread(spans: DataFrame) -> DataFrame:
    """One row per day from `day` to `until`."""
    return spans.where("day <= until").withColumn("day", F.explode(F.sequence("day", "until"))).drop("until")


def _balances(events: DataFrame) -> DataFrame:
    """Spans of days with the liquidity of each tick range at their end, and how many positions hold it."""
    limbs = to_limbs(F.col("liquidity_delta"))
    daily = events.groupBy(*RANGE, _day("block_timestamp").alias("day")).agg(*[F.sum(x).alias(f"_l{k}") for k, x in enumerate(limbs)])

    def so_far(*keys: str) -> Window:
        return Window.partitionBy(*keys).orderBy("day").rowsBetween(Window.unboundedPreceding, 0)

    held = [F.sum(f"_l{k}").over(so_far(*RANGE)).alias(f"_s{k}") for k in range(3)]
    total = [F.col(f"_s{k}") for k in range(3)]
    spans = daily.select(*RANGE, "day", *held, _next_day(*RANGE)).where(limbs_positive(*total))

    # A position's balance joins its range's when its span begins and leaves it when that ends.
    comes = spans.select(*POOL, *TICKS, "day", F.lit(1).alias("n"), *total)
    goes = spans.where("next_day is not null").select(*POOL, *TICKS, "next_day", F.lit(-1), *[(0 - c).cast("decimal(38,0)") for c in total])
    changes = comes.union(goes).groupBy(*POOL, *TICKS, "day").agg(*[F.sum(c).alias(c) for c in ("n", "_s0", "_s1", "_s2")])
    ranges = changes.select(*POOL, *TICKS, "day", _next_day(*POOL, *TICKS), *[F.sum(c).over(so_far(*POOL, *TICKS)).alias(c) for c in ("n", "_s0", "_s1", "_s2")])
    return ranges.where("n > 0").select(*POOL, *TICKS, "day", "next_day", "n", limbs_to_text(*total).cast("double").alias("liquidity"))


def tokens_of(liquidity: Column, root: Column) -> tuple[Column, Column]:
    """Amounts of both tokens that liquidity between two ticks holds at a square root price."""
    low, high = (F.pow(F.lit(1.0001), F.col(tick) / 2) for tick in TICKS)
    within = F.least(F.greatest(root, low), high)
    return liquidity * (1 / within - 1 / high), liquidity * (within - low)


def has_range() -> Column:
    """True where both ticks exist and lie in order."""
    return (F.col("tick_lower") >= -TICK_LIMIT) & (F.col("tick_lower") < F.col("tick_upper")) & (F.col("tick_upper") <= TICK_LIMIT)


def root_price(word: Column) -> Column:
    return uint_text(word).cast("double") / F.lit(2.0**96)


def pool_tvl_daily(timed: DataFrame) -> DataFrame:
    """Spot price, open positions, token amounts and their value in token 1 at the end of each UTC day.

    Days run from a pool's first swap to its last event, idle ones included;
    a pool without a swap has no price and no rows.  Mints and burns without
    a proper tick range are left out.
    """
    swaps = timed.where(F.col("topic0").isin(*EVENT_SIGNATURES["Swap"])).select(
        *POOL, _day("timestamp").alias("day"), F.struct("block_number", "log_index", data_word("data", 2).alias("price")).alias("swap"))
    events = lp_events_from_logs(timed.where("topic2 is not null and topic3 is not null")).where(has_range())
    closing = swaps.groupBy(*POOL, "day").agg(F.max("swap").alias("swap"))
    last = closing.select(*POOL, "day").union(events.select(*POOL, _day("block_timestamp"))).groupBy(*POOL).agg(F.max("day").alias("last_day"))

    latest = F.max("swap").over(Window.partitionBy(*POOL).orderBy("day").rowsBetween(Window.unboundedPreceding, 0))
    root = root_price(F.col("latest.price")).alias("root")
    prices = _spread(closing.select(*POOL, "day", latest.alias("latest")).join(last, POOL)
                     .select(*POOL, "day", "latest", _until(POOL).alias("until")).select(*POOL, "day", "until", root))

    held = _spread(_balances(events).join(last, POOL).withColumn("until", F.coalesce(F.col("next_day") - 1, "last_day")).drop("next_day", "last_day"))
    amount0, amount1 = tokens_of(F.col("liquidity"), F.col("root"))
    worth = held.join(prices, [*POOL, "day"]).groupBy(*POOL, "day").agg(
        F.sum("n").alias("open_positions"), F.sum(amount0).alias("amount0"), F.sum(amount1).alias("amount1"))
    spot = F.col("root") * F.col("root")
    amounts = [F.coalesce(c, F.lit(0.0)) for c in ("amount0", "amount1")]
    return prices.join(worth, [*POOL, "day"], "left").select(
        *POOL, F.date_from_unix_date("day").alias("day"), spot.alias("spot_price"),
        F.coalesce("open_positions", F.lit(0)).cast("bigint").alias("open_positions"),
        amounts[0].alias("amount0"), amounts[1].alias("amount1"), (amounts[0] * spot + amounts[1]).alias("tvl_token1"))


def position_profit(timed: DataFrame) -> DataFrame:
    """What each position paid out and still holds against the tokens put in, both at its pool's last price.

    A ratio below 1 means that holding the tokens was better.  A Burn sets tokens
    aside and a Collect pays out such tokens and fees together, so the greater
    of both sums counts as returned.  Left out are positions without a Mint, with
    a balance below zero or without a proper tick range, and pools without a Swap.
    ``timed`` is read four times.
    """
    ranged = timed.where("topic2 is not null and topic3 is not null")
    flows = [DECODERS[kind](source).select(*RANGE, F.lit(kind).alias("kind"), amount.alias("amount"), "amount0", "amount1") for kind, source, amount in (
        ("Mint", ranged, F.col("amount")), ("Burn", ranged, negate_text(F.col("amount"))), ("Collect", timed, F.lit("0")))]
    kinds = {"Mint": "put", "Burn": "freed", "Collect": "paid"}
    sums = [F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col(f"amount{token}").cast("double"))), F.lit(0.0)).alias(f"{name}{token}")
            for kind, name in kinds.items() for token in (0, 1)]
    balance = [F.sum(limb).alias(f"_s{k}") for k, limb in enumerate(to_limbs(F.col("amount")))]
    held = flows[0].union(flows[1]).union(flows[2]).where(has_range()).groupBy(*RANGE).agg(F.count_if(F.col("kind") == "Mint").alias("mints"), *sums, *balance)
    held = held.where("mints > 0").withColumn("liquidity", limbs_to_text(*[F.col(f"_s{k}") for k in range(3)]).cast("double")).where("liquidity >= 0")

    swaps = timed.where(F.col("topic0").isin(*EVENT_SIGNATURES["Swap"]))
    last = swaps.groupBy(*POOL).agg(F.max(F.struct("block_number", "log_index", data_word("data", 2).alias("price"))).alias("swap"))
    priced = held.join(last.select(*POOL, root_price(F.col("swap.price")).alias("root")), POOL)
    spot = F.col("root") * F.col("root")
    # A closed position holds nothing, whatever the price.
    still = [F.when(F.col("liquidity") > 0, tokens).otherwise(0.0) for tokens in tokens_of(F.col("liquidity"), F.col("root"))]
    out = [F.greatest(f"freed{token}", f"paid{token}") + still[token] for token in (0, 1)]
    valued = priced.withColumn("value_in", F.col("put0") * spot + F.col("put1")).withColumn("value_out", out[0] * spot + out[1])
    return position_key(valued).select(*POOL, "position_key", "owner", "value_in", "value_out", F.try_divide("value_out", "value_in").alias("return_ratio"))
