"""Decode landed log files as a stream into the four event tables.

Each micro-batch is typed, joined to the block headers of its own block
range (a one-row-per-chain range table is broadcast to prune the header
scan) and reduced to one row per log.  Its logs are then held against the
undecoded copies that earlier batches brought, which are looked up by their keys
first: there are normally few, so whole logs are shuffled once.  Only logs that are new, or
better copies of known ones, are stored and decoded; a better copy replaces
what was decoded from the one before, whatever event that was.  The event
tables therefore don't depend on how the input is split or in which order
files arrive.  Decode markers advance after each batch's rows and never move
back.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

from lpretain import schemas
from lpretain.operators import decode
from lpretain.operators.staging import lp_events
from lpretain.plans import state
from lpretain.schemas import BASE_EVENT_COLUMNS
from lpretain.sources.bronze import LOG_ID, copy_rank, normalize_logs
from lpretain.sources.markers import latest_markers, upsert_markers
from lpretain.sources.tables import Store

BATCH = "batch_id"
LOGS, KNOWN, REPLACED = "stream/logs", "stream/known", "stream/replaced"
_NUMBERS = ("block_number", "transaction_index", "log_index", "timestamp")
LOGS_SCHEMA = StructType([*[StructField(c, LongType() if c in _NUMBERS else StringType()) for c in decode.TIMED_LOG_COLUMNS],
                          StructField("again", BooleanType()), StructField(BATCH, LongType())])
_REPLACED_SCHEMA = StructType([f for f in LOGS_SCHEMA if f.name in (*LOG_ID, BATCH)])


class StopRequested(RuntimeError):
    """Raised by a stop hook to end the stream part-way through a batch."""


def _headers_in_range(headers: DataFrame, logs: DataFrame) -> DataFrame:
    ranges = logs.groupBy("chain_name").agg(F.min("block_number").alias("_lo"), F.max("block_number").alias("_hi"))
    h = headers.join(F.broadcast(ranges), "chain_name", "inner")
    return h.where(F.col("number").between(F.col("_lo"), F.col("_hi"))).select("chain_name", "number", "timestamp")


def read_logs(store: Store) -> DataFrame:
    """Undecoded logs as each batch stored them; ``again`` marks better copies of a log from an earlier batch."""
    return store.read_or_empty(LOGS, LOGS_SCHEMA)


def read_stream_events(store: Store, name: str) -> DataFrame:
    """One row per log of an event table."""
    schema = state.EVENT_SCHEMAS[name]
    rows = store.read_or_empty(f"stream/{state.EVENT_TABLES[name]}", StructType([*schema.fields, StructField(BATCH, LongType())]))
    return state.standing(rows, store.read_or_empty(REPLACED, _REPLACED_SCHEMA), BATCH)


def _write_batch(store: Store, name: str, rows: DataFrame, batch_id: int) -> DataFrame:
    """Put ``rows`` in place of the batch's part of a table and return them as written."""
    path = f"{store.path(name)}/{BATCH}={batch_id}"
    rows.write.mode("overwrite").option("compression", "zstd").parquet(path)
    return store.spark.read.schema(rows.schema).parquet(path)


def _store_logs(store: Store, arrived: DataFrame, timed: DataFrame, batch_id: int) -> DataFrame:
    """Store the logs of a batch that are new or better copies than those of earlier batches, and return them.

    ``timed`` is one row per log of ``arrived``.  A stored copy is better than
    all that came before it, so the latest one stands for them.
    """
    ids = _write_batch(store, f"{KNOWN}/ids", arrived.select(*LOG_ID), batch_id)
    earlier = read_logs(store).where(F.col(BATCH) < batch_id)
    latest = F.row_number().over(Window.partitionBy(*LOG_ID).orderBy(F.desc(BATCH)))
    met = _write_batch(store, f"{KNOWN}/met", state.overlapping_ids(earlier, ids).join(ids, LOG_ID, "left_semi").distinct(), batch_id)
    copies = earlier.join(met, LOG_ID, "left_semi").withColumn("_latest", latest).where("_latest = 1")
    copies = copies.select(*LOG_ID, copy_rank(decode.TIMED_LOG_FIELDS).alias("_known"))
    known = _write_batch(store, f"{KNOWN}/copies", copies, batch_id)

    better = F.col("_known").isNull() | (copy_rank(decode.TIMED_LOG_FIELDS) < F.col("_known"))
    fresh = timed.join(known, LOG_ID, "left").where(better).select(*decode.TIMED_LOG_COLUMNS, F.col("_known").isNotNull().alias("again"))
    fresh = _write_batch(store, LOGS, fresh, batch_id)
    _write_batch(store, REPLACED, fresh.where("again").select(*LOG_ID), batch_id)
    return fresh


def decode_batch(store: Store, headers: DataFrame, batch: DataFrame, batch_id: int,
                 stop_hook: Callable[[int, str], None] | None = None) -> None:
    bronze = normalize_logs(batch)
    fresh = _store_logs(store, bronze, decode.timed_logs(bronze, _headers_in_range(headers, bronze)), batch_id)
    for name in state.EVENT_TABLES:
        _write_batch(store, f"stream/{state.EVENT_TABLES[name]}", decode.DECODERS[name](fresh).select(*state.EVENT_SCHEMAS[name].names), batch_id)
        if stop_hook is not None:
            stop_hook(batch_id, name)
    reached = fresh.groupBy("chain_name", "pool_address").agg(F.max("block_number").alias("last_block"))
    markers = state.read_markers(store)
    before = latest_markers(markers, "decode").withColumnRenamed("last_block", "_before")
    reached = reached.join(before, ["chain_name", "pool_address"], "left").select(
        "chain_name", "pool_address", F.greatest("last_block", "_before").alias("last_block"))
    store.write_snapshot(state.MARKERS, upsert_markers(markers, reached, "decode"))


def run_decode_stream(spark: SparkSession, landing: str, headers: DataFrame, store: Store,
                      checkpoint: str, max_files_per_trigger: int | None = None,
                      stop_hook: Callable[[int, str], None] | None = None, base_path: str | None = None,
                      then: Callable[[Store, int], None] | None = None) -> None:
    """Process every landed log file available now, then stop.

    ``landing`` is a folder or glob of Parquet log files with the landed
    text schema; ``headers`` is one typed row per chain and block.  ``then`` is
    called after each batch's rows are stored, to keep other tables up to date;
    it may be called again for a batch that was interrupted.
    """
    def process(batch: DataFrame, batch_id: int) -> None:
        decode_batch(store, headers, batch, batch_id, stop_hook)
        if then is not None:
            then(store, batch_id)

    reader = spark.readStream.schema(schemas.CHAIN_LOGS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if base_path:
        reader = reader.option("basePath", base_path)
    stream = reader.parquet(landing)
    query = (
        stream.writeStream.foreachBatch(process)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def stream_event_rows(store: Store) -> DataFrame:
    frames = [
        read_stream_events(store, name).select(*BASE_EVENT_COLUMNS, F.lit(name).alias("event_name"))
        for name in state.EVENT_TABLES
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def stream_lp_events(store: Store) -> DataFrame:
    """Keyed liquidity events from the streamed tables."""
    return lp_events(read_stream_events(store, "Mint"), read_stream_events(store, "Burn"))
