"""Incremental, replay-safe decoding into the four event tables.

Logs above each pool's decode marker that have a header are read once and
written to a batch table (cutting the lineage, so the four event writes and
the marker update read one materialised input).  Logs that an event table
holds already are found by their keys and not decoded again; an empty typed
table is created for a type with no rows; then each pool's decode marker moves
to its highest block read, including logs of types that are not written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lpretain.operators import decode
from lpretain.plans import state
from lpretain.schemas import BASE_EVENT_COLUMNS
from lpretain.sources.bronze import LOG_ID, dedupe_headers, normalize_logs
from lpretain.sources.markers import latest_markers, upsert_markers
from lpretain.sources.tables import Store

BATCHES = "decode/batches"
QUARANTINE = "quarantine/logs"
QUARANTINE_COUNTS = "quarantine/counts"


# What the markers need of a log that is not decoded.
_PLACE = ["chain_name", "pool_address", "block_number"]


def _is_stored_type() -> Column:
    return F.coalesce(F.col("topic0").isin(*[h for name in state.EVENT_TABLES for h in decode.EVENT_SIGNATURES[name]]), F.lit(False))


def write_events(store: Store, timed: DataFrame, load_id: str) -> None:
    """Append the decoded rows of ``timed``, none of which an event table holds."""
    for name, table in state.EVENT_TABLES.items():
        rows = decode.DECODERS[name](timed).select(*state.EVENT_SCHEMAS[name].names)
        # One folder per load: even a type without rows gets a file that holds its columns.
        rows.write.option("compression", "zstd").parquet(f"{store.path(table)}/{state.LOAD}={load_id}")


def _staged_batch(store: Store, timed: DataFrame, load_id: str) -> DataFrame:
    path = f"{store.path(BATCHES)}/{state.LOAD}={load_id}"
    timed.write.option("compression", "zstd").parquet(path)
    return store.spark.read.schema(timed.schema).parquet(path)


def incremental_decode(store: Store, bronze: DataFrame, headers: DataFrame,
                       write_markers: bool = True) -> str:
    """Decode logs above the store's decode markers; returns the load id.

    ``bronze`` is typed logs (repeats allowed) and ``headers`` one row per
    chain and block.  ``write_markers=False`` stops after the event writes.
    """
    load_id = state.new_load_id()
    markers = state.read_markers(store)
    floors = latest_markers(markers, "decode")
    held = state.overlapping_ids(event_rows(store), decode.logs_above(bronze, floors))
    timed = decode.timed_logs(bronze, headers, floors, held).withColumn("_new", _is_stored_type() & ~F.col("held"))
    slim = [F.col(c) if c in _PLACE else F.when(F.col("_new"), F.col(c)).alias(c) for c in decode.TIMED_LOG_COLUMNS]
    batch = _staged_batch(store, timed.select(*slim), load_id)

    write_events(store, batch, load_id)
    if write_markers:
        reached = batch.groupBy("chain_name", "pool_address").agg(F.max("block_number").alias("last_block"))
        store.write_snapshot(state.MARKERS, upsert_markers(markers, reached, "decode"))
    return load_id


def backfill(store: Store, bronze: DataFrame, headers: DataFrame) -> str:
    """Decode the logs that markers passed by, because the log or its header
    came late; returns the load id.

    Every log with a header that no event table holds is added, wherever its
    pool's marker stands; markers stay, and a second run adds nothing.
    """
    load_id = state.new_load_id()
    missed = decode.timed_logs(bronze, headers, held=event_rows(store).select(*LOG_ID)).where(_is_stored_type() & ~F.col("held"))
    write_events(store, _staged_batch(store, missed.select(*decode.TIMED_LOG_COLUMNS), load_id), load_id)
    return load_id


def decode_with_quarantine(store: Store, raw_logs: DataFrame, raw_headers: DataFrame) -> DataFrame:
    """Set unusable landed logs aside in a table of their own, with the
    reason, and decode the others; returns the rows set aside.

    Decoding already passes over logs without a number or header, so only
    those with malformed hex have to be kept from it.
    """
    headers = dedupe_headers(raw_headers)
    aside = store.replace(QUARANTINE, decode.log_quarantine(raw_logs, headers))
    incremental_decode(store, normalize_logs(raw_logs.where(~decode.has_bad_hex())), headers)
    return aside


def record_quarantine(store: Store, raw_logs: DataFrame, raw_headers: DataFrame) -> DataFrame:
    """Add this load's quarantine counts to those of earlier loads; returns this load's."""
    counts = decode.quarantine_report(decode.log_quarantine(raw_logs, dedupe_headers(raw_headers)))
    path = f"{store.path(QUARANTINE_COUNTS)}/{state.LOAD}={state.new_load_id()}"
    counts.write.parquet(path)
    return store.spark.read.schema(counts.schema).parquet(path)


def event_rows(store: Store, load_id: str | None = None) -> DataFrame:
    """Base fields and event name of the rows in the four event tables."""
    frames = []
    for name, table in state.EVENT_TABLES.items():
        df = state.read_loaded(store, table, state.EVENT_SCHEMAS[name])
        if load_id is not None:
            df = df.where(F.col(state.LOAD) == load_id)
        frames.append(df.select(*BASE_EVENT_COLUMNS, F.lit(name).alias("event_name")))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
