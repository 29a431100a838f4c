"""Progress markers: the last processed block per pipeline, chain and pool.

Markers are a small snapshot table keyed by (pipeline, chain_name,
pool_address).  Lookups match pools ignoring case; when several markers
match, the latest ``updated_at`` wins, then the greatest block.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PIPELINES = ("ingest", "decode")
MARKER_KEY = ["pipeline", "chain_name", "pool_address"]


def latest_markers(markers: DataFrame, pipeline: str | None = None) -> DataFrame:
    """One marker per (pipeline, chain, lower-case pool)."""
    m = markers if pipeline is None else markers.where(F.col("pipeline") == pipeline)
    m = m.withColumn("pool_address", F.lower("pool_address"))
    agg = m.groupBy(*MARKER_KEY).agg(
        F.max_by("last_block", F.struct("updated_at", "last_block")).alias("last_block"),
        F.max("updated_at").alias("updated_at"),
    )
    if pipeline is not None:
        return agg.select("chain_name", "pool_address", "last_block")
    return agg


def landed_pools(bronze: DataFrame) -> DataFrame:
    return bronze.select("chain_name", F.lower("pool_address").alias("pool_address")).distinct()


def watermark_lookup(bronze: DataFrame, markers: DataFrame, pipelines=PIPELINES) -> DataFrame:
    """Last processed block of every landed pool per pipeline, -1 if none."""
    pools = landed_pools(bronze).withColumn("pipeline", F.explode(F.array(*[F.lit(p) for p in pipelines])))
    latest = latest_markers(markers)
    return pools.join(latest, MARKER_KEY, "left").select(
        "pipeline", "chain_name", "pool_address",
        F.coalesce(F.col("last_block"), F.lit(-1)).cast("bigint").alias("last_block"),
    )


def upsert_markers(markers: DataFrame, updates: DataFrame, pipeline: str) -> DataFrame:
    """Markers after writing ``updates`` (chain_name, pool_address, last_block)
    for ``pipeline``: a written marker replaces the old one even when lower,
    keeps a lower-case pool and takes the write time; others are untouched."""
    now = F.current_timestamp()
    new = updates.select(
        F.lit(pipeline).alias("pipeline"), "chain_name", F.lower("pool_address").alias("pool_address"),
        F.col("last_block").cast("bigint").alias("last_block"), now.alias("updated_at"),
    )
    old = markers.withColumn("_pool_lc", F.lower("pool_address"))
    kept = old.join(
        new.select("pipeline", "chain_name", F.col("pool_address").alias("_pool_lc")),
        ["pipeline", "chain_name", "_pool_lc"], "left_anti",
    ).drop("_pool_lc")
    return kept.select(*MARKER_KEY, "last_block", "updated_at").unionByName(new)
