"""Correcting stored liquidity events and balances when a chain replaces blocks.

The events are a log of changes: rows that were added and rows that were
withdrawn, each under the version of the load that did so.  Balances are stored
as each version's changes and add up to the balance of every position.  Nothing
stored is ever rewritten, so a correction costs what it changes.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from lpretain.functions.wide import limbs_to_text, to_limbs
from lpretain.operators.positions import POSITION
from lpretain.plans.state import standing
from lpretain.sources.tables import Store

EVENTS, BALANCES, VERSION = "chain/events", "chain/balances", "version"
RANGE = ["owner", "tick_lower", "tick_upper"]
_LIMBS = ["high", "middle", "low"]
_BALANCES = f"""chain_name string, pool_address string, position_key string, owner string, tick_lower bigint, tick_upper bigint,
                n_events bigint, {", ".join(f"{limb} decimal(38,0)" for limb in _LIMBS)}, {VERSION} bigint"""


def _change_log(store: Store, events: StructType) -> DataFrame:
    return store.read_or_empty(EVENTS, StructType([*events.fields, StructField("change", IntegerType()), StructField(VERSION, LongType())]))


def stored_events(store: Store, schema: StructType) -> DataFrame:
    """The events that stand; ``schema`` is that of the events first stored."""
    log = _change_log(store, schema)
    return standing(log.where("change > 0"), log.where("change < 0"), VERSION).select(*schema.names)


def _write(store: Store, changes: DataFrame, version: int, schema: StructType) -> None:
    changes.write.parquet(f"{store.path(EVENTS)}/{VERSION}={version}")
    _settle(store, schema)


def _settle(store: Store, schema: StructType) -> None:
    """Store the balance changes of every version that has none yet, also of one that was interrupted."""
    log = _change_log(store, schema)
    done = store.read_or_empty(BALANCES, _BALANCES).select(VERSION).distinct()
    # One row per version that changed something.
    for row in log.select(VERSION).distinct().join(done, VERSION, "left_anti").collect():
        own = log.where(F.col(VERSION) == row[0])
        sums = [F.sum(limb * F.col("change")).cast("decimal(38,0)").alias(name) for name, limb in zip(_LIMBS, to_limbs(F.col("liquidity_delta")))]
        own.groupBy(*POSITION, *RANGE).agg(F.sum("change").alias("n_events"), *sums) \
            .write.mode("overwrite").parquet(f"{store.path(BALANCES)}/{VERSION}={row[0]}")


def stored_balances(store: Store) -> DataFrame:
    """The exact balance of every position with events, as decimal text."""
    sums = store.read_or_empty(BALANCES, _BALANCES).groupBy(*POSITION, *RANGE).agg(
        F.sum("n_events").alias("n_events"), *[F.sum(limb).alias(limb) for limb in _LIMBS])
    return sums.where("n_events > 0").select(*POSITION, *RANGE, limbs_to_text(*map(F.col, _LIMBS)).alias("liquidity"))


def store_events(store: Store, events: DataFrame) -> None:
    """Start a store with keyed liquidity events, one row per log."""
    _write(store, events.withColumn("change", F.lit(1)), 0, events.schema)


def replace_blocks(store: Store, blocks: DataFrame, events: DataFrame) -> DataFrame:
    """Put the events of new blocks in place of those stored for the same chain and number.

    ``blocks`` (chain_name, block_number) names all replaced blocks, also those
    without events now; ``events`` has the columns first stored.  Rows that stay the
    same are not touched, so receiving a replacement again changes nothing.
    Returns the positions whose balance differs, with liquidity_before and
    liquidity_after ('0' without events).
    """
    block = ["chain_name", "block_number"]
    blocks = blocks.select(*block).distinct()
    _settle(store, events.schema)
    old = stored_events(store, events.schema).join(blocks, block, "left_semi").select(*events.columns)
    new = events.join(blocks, block, "left_semi").select(*events.columns)
    version = time.time_ns() // 1000
    changes = old.exceptAll(new).withColumn("change", F.lit(-1)).union(new.exceptAll(old).withColumn("change", F.lit(1)))
    # An added row has a later version than what it replaces, which is withdrawn under the same one.
    _write(store, changes, version, events.schema)

    rows = store.read(BALANCES, _BALANCES)
    moved = rows.where(F.col(VERSION) == version).where(" or ".join(f"{limb} <> 0" for limb in _LIMBS)).select(*POSITION)
    before = [F.sum(F.when(F.col(VERSION) < version, F.col(limb)).otherwise(0)).alias(f"before_{limb}") for limb in _LIMBS]
    sums = rows.join(moved, POSITION, "left_semi").groupBy(*POSITION, *RANGE).agg(*before, *[F.sum(limb).alias(limb) for limb in _LIMBS])
    return sums.select(*POSITION, *RANGE, limbs_to_text(*[F.col(f"before_{limb}") for limb in _LIMBS]).alias("liquidity_before"),
                       limbs_to_text(*map(F.col, _LIMBS)).alias("liquidity_after")).where("liquidity_before <> liquidity_after")
