"""Hourly price candles per pool, kept up to date while logs arrive as a stream.

An hour is worked out anew from its stored swaps whenever a batch brings or
corrects one, so late swaps change the hours they belong to instead of being
lost.  Swaps that came after the stream had moved on are also counted apart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lpretain.functions.hexwords import data_word, uint_text
from lpretain.operators import decode
from lpretain.operators.positions import POOL
from lpretain.operators.trading import spot_price
from lpretain.sources.bronze import LOG_ID
from lpretain.sources.tables import Store
from lpretain.streaming.decode_stream import BATCH, read_logs

HOUR = 3600
CANDLES, HOURS, REACHED = "stream/candles", "stream/candle_hours", "stream/reached"
_SCHEMA = """chain_name string, pool_address string, hour_start bigint, open double, high double, low double, close double,
             n_swaps bigint, n_late bigint"""


def _is_swap() -> Column:
    return F.coalesce(F.col("topic0").isin(*decode.EVENT_SIGNATURES["Swap"]), F.lit(False))


def _hour() -> Column:
    return (F.floor(F.col("timestamp") / HOUR) * HOUR).alias("hour_start")


def candles_of(swaps: DataFrame, lateness: int) -> DataFrame:
    """Candles of swaps with the undecoded ``price``; ``reached`` is the latest swap time of any batch before the one that brought the log."""
    place = F.struct("block_number", "log_index")
    priced = swaps.select(*POOL, _hour(), place.alias("place"), "reached", spot_price(uint_text(F.col("price"))).alias("price"))
    return priced.groupBy(*POOL, "hour_start").agg(
        F.min_by("price", "place").alias("open"), F.max("price").alias("high"), F.min("price").alias("low"), F.max_by("price", "place").alias("close"),
        F.count("*").alias("n_swaps"), F.count_if(F.col("reached") > F.col("hour_start") + HOUR + lateness).alias("n_late"))


def update_candles(store: Store, batch_id: int, lateness: int = HOUR) -> None:
    """Work out the hours anew that a stored batch touched; doing it again changes nothing."""

    def write(name: str, df: DataFrame) -> None:
        df.write.mode("overwrite").parquet(f"{store.path(name)}/{BATCH}={batch_id}")

    logs = read_logs(store).where(F.col(BATCH) <= batch_id)
    new = logs.where(F.col(BATCH) == batch_id)
    write(REACHED, new.where(_is_swap()).agg(F.max("timestamp").alias("reached")))
    # A better copy may say that a swap was none, or belongs to another pool.
    write(HOURS, new.where(_is_swap() | F.col("again")).select("chain_name", _hour()).distinct())
    touched = store.read(HOURS, f"chain_name string, hour_start bigint, {BATCH} bigint").where(F.col(BATCH) == batch_id).drop(BATCH)

    # One row per batch: the latest swap time before it.
    reached = store.read(REACHED, f"reached bigint, {BATCH} bigint")
    before = F.max("reached").over(Window.orderBy(BATCH).rowsBetween(Window.unboundedPreceding, -1))
    # The latest stored copy of a log is its best.  Only what candles need of the logs is shuffled.
    copies = Window.partitionBy(*LOG_ID)
    best = F.row_number().over(copies.orderBy(F.desc(BATCH)))
    hours = logs.withColumn("hour_start", _hour()).join(touched, ["chain_name", "hour_start"], "left_semi").select(
        *LOG_ID, "pool_address", "timestamp", BATCH, _is_swap().alias("_swap"), F.when(_is_swap(), data_word("data", 2)).alias("price"))
    chosen = hours.select("*", best.alias("_best"), F.min(BATCH).over(copies).alias("_came")).where("_best = 1 and _swap")
    swaps = chosen.drop(BATCH).join(F.broadcast(reached.select(F.col(BATCH).alias("_came"), before.alias("reached"))), "_came")
    write(CANDLES, candles_of(swaps, lateness))


def read_candles(store: Store) -> DataFrame:
    """The candles as they stand: of each chain's hour, those of the last batch that touched it."""
    hours = store.read_or_empty(HOURS, f"chain_name string, hour_start bigint, {BATCH} bigint") \
        .groupBy("chain_name", "hour_start").agg(F.max(BATCH).alias(BATCH))
    rows = store.read_or_empty(CANDLES, f"{_SCHEMA}, {BATCH} bigint")
    return rows.join(hours, ["chain_name", "hour_start", BATCH], "left_semi").select(
        *POOL, "hour_start", "open", "high", "low", "close", "n_swaps", "n_late")
