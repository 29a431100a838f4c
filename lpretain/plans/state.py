"""Tables a pipeline run keeps in its store, and their schemas."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from lpretain import schemas
from lpretain.sources.tables import Store

BRONZE_LOGS = "bronze/logs"
BRONZE_HEADERS = "bronze/headers"
MARKERS = "markers"
STORED_CAMPAIGNS = "campaigns/stored"
EVENT_TABLES = {
    "Mint": "events/mint",
    "Burn": "events/burn",
    "Swap": "events/swap",
    "Initialize": "events/initialize",
}

BRONZE_LOG_SCHEMA = StructType([
    StructField("block_number", LongType(), True),
    StructField("transaction_hash", StringType(), True),
    StructField("transaction_index", LongType(), True),
    StructField("log_index", LongType(), True),
    StructField("address", StringType(), True),
    StructField("topic0", StringType(), True),
    StructField("topic1", StringType(), True),
    StructField("topic2", StringType(), True),
    StructField("topic3", StringType(), True),
    StructField("data", StringType(), True),
    StructField("chain_name", StringType(), True),
    StructField("pool_address", StringType(), True),
])
BRONZE_HEADER_SCHEMA = StructType([
    StructField("chain_name", StringType(), True),
    StructField("number", LongType(), True),
    StructField("timestamp", LongType(), True),
])

_BASE = [
    StructField("block_number", LongType(), True),
    StructField("transaction_hash", StringType(), True),
    StructField("transaction_index", LongType(), True),
    StructField("log_index", LongType(), True),
    StructField("timestamp", LongType(), True),
    StructField("chain_name", StringType(), True),
    StructField("pool_address", StringType(), True),
]


def _s(*names: str) -> list[StructField]:
    return [StructField(n, StringType(), True) for n in names]


EVENT_SCHEMAS = {
    "Mint": StructType(_BASE + _s("sender", "owner") + [StructField("tick_lower", LongType(), True),
                       StructField("tick_upper", LongType(), True)] + _s("amount", "amount0", "amount1")),
    "Burn": StructType(_BASE + _s("owner") + [StructField("tick_lower", LongType(), True),
                       StructField("tick_upper", LongType(), True)] + _s("amount", "amount0", "amount1")),
    "Swap": StructType(_BASE + _s("sender", "recipient", "amount0", "amount1", "sqrt_price_x96", "liquidity")
                       + [StructField("tick", LongType(), True)]),
    "Initialize": StructType(_BASE + _s("sqrt_price_x96") + [StructField("tick", LongType(), True)]),
}

LOAD = "load_id"


def new_load_id() -> str:
    return uuid.uuid4().hex


def with_load(schema: StructType) -> StructType:
    return StructType(list(schema.fields) + [StructField(LOAD, StringType(), True)])


def read_loaded(store: Store, name: str, schema: StructType) -> DataFrame:
    """A load-partitioned table (empty when absent), with its load id."""
    return store.read_or_empty(name, with_load(schema))


def rows_of_load(store: Store, name: str, schema: StructType, load_id: str) -> DataFrame:
    return read_loaded(store, name, schema).where(F.col(LOAD) == load_id).select(*schema.names)


def read_markers(store: Store) -> DataFrame:
    m = store.read_snapshot(MARKERS, schemas.MARKERS)
    return m if m is not None else store.spark.createDataFrame([], schemas.MARKERS)


def seed(store: Store, markers: DataFrame | None = None, stored_campaigns: DataFrame | None = None) -> None:
    """Start a store from existing state: marker and stored-campaign tables."""
    if markers is not None:
        store.write_snapshot(MARKERS, markers.select(*schemas.MARKERS.names))
    if stored_campaigns is not None:
        stored_campaigns.select(*schemas.STORED_CAMPAIGN_COLUMNS).withColumn(LOAD, F.lit("seed")) \
            .write.mode("append").partitionBy(LOAD).parquet(store.path(STORED_CAMPAIGNS))


def overlapping_ids(existing: DataFrame, batch: DataFrame, keys: list[str] | None = None,
                    block: str = "block_number") -> DataFrame:
    """Keys of ``existing`` that can equal one in ``batch``: same chain,
    block at or above the batch's least block on that chain.

    The floor table has one row per chain and is broadcast, so stored history
    is filtered while it is scanned and only recent keys reach the anti-join's
    shuffle.
    """
    keys = keys or ["chain_name", "block_number", "log_index"]
    floors = F.broadcast(batch.groupBy("chain_name").agg(F.min(block).alias("_lo")))
    return existing.select(*keys).join(floors, "chain_name", "inner") \
        .where(F.col(block) >= F.col("_lo")).select(*keys)


def standing(rows: DataFrame, replaced: DataFrame, version: str) -> DataFrame:
    """The rows of logs that no greater version has replaced.

    ``rows`` and ``replaced`` both have a log's identity and a version.  What is
    replaced is normally little, so the rows themselves are not shuffled.
    """
    r, old = rows.alias("r"), replaced.select("chain_name", "block_number", "log_index", version).alias("old")
    same = [F.col(f"r.{c}") == F.col(f"old.{c}") for c in ("chain_name", "block_number", "log_index")]
    return r.join(old, [*same, F.col(f"old.{version}") > F.col(f"r.{version}")], "left_anti")
