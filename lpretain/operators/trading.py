"""What trading tells about a pool: the price before each deposit or withdrawal, and the volume of the last 24 hours.

Both look back over a pool's swaps.  They do so with running totals whose order
is cut into buckets, so the swaps of one busy pool spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lpretain.functions.hexwords import data_word, int_text, uint_text
from lpretain.functions.running import MAX, SUM, running_totals
from lpretain.functions.wide import limbs_to_text, to_limbs
from lpretain.operators.decode import EVENT_SIGNATURES
from lpretain.operators.positions import BLOCK_BUCKET, POOL
from lpretain.operators.staging import lp_events_from_logs
from lpretain.sources.tables import checkpointed

DAY = 86400


def _swaps(timed: DataFrame) -> DataFrame:
    return timed.where(F.col("topic0").isin(*EVENT_SIGNATURES["Swap"]))


def spot_price(sqrt_price: Column) -> Column:
    """Token 1 per token 0, in smallest units, from a decoded square root price."""
    root = sqrt_price.cast("double") / F.lit(2.0**96)
    return root * root


def lp_event_value(timed: DataFrame, block_bucket: int = BLOCK_BUCKET) -> DataFrame:
    """Each Mint and non-zero Burn with the last Swap of its pool before it, and its tokens valued at that price.

    Before means in chain order, so a later Swap of the same block doesn't
    count.  Events before a pool's first Swap stay, without a price.
    """
    place = ["block_number", "log_index"]
    events = lp_events_from_logs(timed).select(*POOL, *place, "event_type", "owner", "amount0_raw", "amount1_raw")
    swap = F.struct(*place, data_word("data", 2).alias("price")).alias("swap")
    rows = checkpointed(events.unionByName(_swaps(timed).select(*POOL, *place, swap), allowMissingColumns=True))
    latest = running_totals(rows, POOL, place, F.floor(F.col("block_number") / block_bucket), [("latest", F.col("swap"), MAX)])
    priced = latest.where(F.col("event_type").isNotNull()).withColumn("spot_price", spot_price(uint_text(F.col("latest.price"))))
    amount0, amount1 = (F.col(c).cast("double") for c in ("amount0_raw", "amount1_raw"))
    return priced.select(
        "chain_name", *place, "pool_address", "event_type", "owner",
        F.col("latest.block_number").alias("swap_block_number"), F.col("latest.log_index").alias("swap_log_index"),
        "spot_price", (amount0 * F.col("spot_price") + amount1).alias("value_token1"))


def swap_volume(timed: DataFrame, span: int = DAY) -> DataFrame:
    """For each Swap, the number of its pool's Swaps in the `span` seconds up to its own second, and both tokens' exact volume.

    Amounts count without their sign.  Every second's volume is added when it
    comes and taken away `span` seconds later, so a running total over these
    changes is the volume of the span, however many Swaps it holds.
    """
    swaps = checkpointed(_swaps(timed).select(
        *POOL, "block_number", "log_index", "timestamp",
        *[F.ltrim(int_text(data_word("data", token)), F.lit("-")).alias(f"amount{token}") for token in (0, 1)]))
    limbs = {f"v{token}_{k}": limb for token in (0, 1) for k, limb in enumerate(to_limbs(F.col(f"amount{token}")))}
    seconds = swaps.groupBy(*POOL, "timestamp").agg(F.count("*").alias("n"), *[F.sum(limb).alias(name) for name, limb in limbs.items()])
    parts = ["n", *limbs]
    leaving = seconds.select(*POOL, (F.col("timestamp") + span).alias("timestamp"), *[(0 - F.col(c)).alias(c) for c in parts])
    changes = checkpointed(seconds.union(leaving).groupBy(*POOL, "timestamp").agg(*[F.sum(c).alias(c) for c in parts]))
    totals = running_totals(changes, POOL, ["timestamp"], F.floor(F.col("timestamp") / DAY), [(f"t_{c}", F.col(c), SUM) for c in parts])
    volumes = [limbs_to_text(*[F.col(f"t_v{token}_{k}") for k in range(3)]).alias(f"volume{token}_24h") for token in (0, 1)]
    return swaps.join(totals.select(*POOL, "timestamp", F.col("t_n").alias("n_swaps_24h"), *volumes), [*POOL, "timestamp"]).select(
        "chain_name", "block_number", "log_index", "pool_address", "timestamp", "n_swaps_24h", "volume0_24h", "volume1_24h")
