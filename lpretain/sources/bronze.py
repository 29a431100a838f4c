"""Bronze layer: typed, de-duplicated logs and block headers.

Landed rows keep the loader's text forms and can repeat when a run was
landed twice.  ``normalize_logs`` types one row per landed row;
``dedupe_logs`` keeps one row per log identity (chain, block, log index);
``dedupe_headers`` keeps one header per chain and block so that a join of
logs to headers can never double a log.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lpretain.functions.numbers import absent_to_null, read_long

LOG_ID = ["chain_name", "block_number", "log_index"]
_HEX_FIELDS = ("transaction_hash", "address", "topic0", "topic1", "topic2", "topic3", "data", "pool_address")
# What one task reads from compressed files is several times as large in memory, so it is dealt to this many.
_TASKS_PER_READ = 4


def normalize_logs(raw: DataFrame) -> DataFrame:
    """Typed bronze form of landed logs, one row per landed row."""
    return raw.select(
        read_long("block_number").alias("block_number"),
        F.col("transaction_hash"),
        read_long("transaction_index").alias("transaction_index"),
        read_long("log_index").alias("log_index"),
        F.lower("address").alias("address"),
        *[absent_to_null(c).alias(c) for c in ("topic0", "topic1", "topic2", "topic3", "data")],
        F.col("chain_name"),
        F.lower("pool_address").alias("pool_address"),
    )


def _hex_text(value: Column) -> Column:
    return F.concat(F.lit("0x"), F.lower(F.hex(value)))


def deal_logs(logs: DataFrame, keys: list[str], source: DataFrame) -> DataFrame:
    """``logs`` shuffled by ``keys``, with rows and columns unchanged.

    The more tasks it takes to read ``source``, the table that the logs come
    from, the more share them, so a task's part stays small enough to sort in
    memory however large the table is.  ``0x`` values travel as bytes, which
    take half the room of their digits; any other text travels as it is.
    """
    packed, restored = [], []
    for name in logs.columns:
        if name not in _HEX_FIELDS:
            packed.append(F.col(name))
            restored.append(F.col(name))
            continue
        value, digits = F.col(name), F.unhex(F.substr(F.col(name), F.lit(3)))
        same = _hex_text(digits) == value
        packed += [F.when(same, digits).alias(f"_{name}"), F.when(same, None).otherwise(value).alias(name)]
        restored.append(F.coalesce(_hex_text(F.col(f"_{name}")), F.col(name)).alias(name))
    tasks = _TASKS_PER_READ * source.rdd.getNumPartitions()
    # Up to the session's own number of tasks, adaptive execution may join small ones.
    number = [tasks] if tasks > int(logs.sparkSession.conf.get("spark.sql.shuffle.partitions")) else []
    return logs.select(*packed).repartition(*number, *keys).select(*restored)


def copy_order(keep: list[str]) -> list[Column]:
    """Which copy of a log comes first: the greatest transaction index, then fields that are present."""
    others = [F.col(c).asc_nulls_last() for c in keep if c != "transaction_index"]
    return ([F.col("transaction_index").desc_nulls_last()] if "transaction_index" in keep else []) + others


def copy_rank(keep: list[str]) -> Column:
    """``copy_order`` as one value: of two copies of a log, the one with the lesser rank comes first."""
    def part(c: str) -> list[Column]:
        return [F.col(c).isNull(), -F.col(c) if c == "transaction_index" else F.col(c)]

    first = [c for c in keep if c == "transaction_index"]
    parts = [p for c in [*first, *[c for c in keep if c not in first]] for p in part(c)]
    return F.struct(*[p.alias(f"_{k}") for k, p in enumerate(parts)])


def collapse_copies(bronze: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per log identity (chain, block, log index).

    Copies normally agree on every field once numbers are parsed, except
    that some lack the transaction index or a topic.  A top-1 window per
    identity keeps the copy with the greatest transaction index, then the
    one with fields present.  Whole logs should come from ``deal_logs``: the
    window then needs no exchange of its own.  Otherwise Spark drops repeated
    copies in each partition before the exchange.
    """
    keep = keep or [
        "transaction_hash", "transaction_index", "address", "topic0", "topic1",
        "topic2", "topic3", "data", "pool_address",
    ]
    present = bronze.where(F.col("block_number").isNotNull() & F.col("log_index").isNotNull())
    w = Window.partitionBy(*LOG_ID).orderBy(*copy_order(keep))
    ranked = present.select(*LOG_ID, *keep).withColumn("_copy", F.row_number().over(w))
    return ranked.where(F.col("_copy") == 1).select(*LOG_ID, *keep)


def dedupe_logs(raw: DataFrame) -> DataFrame:
    """bronze_log_dedupe: typed logs, one row per (chain, block, log index)."""
    return collapse_copies(deal_logs(normalize_logs(raw), LOG_ID, raw)).select(
        "block_number", "transaction_hash", "transaction_index", "log_index", "address",
        "topic0", "topic1", "topic2", "topic3", "data", "chain_name", "pool_address",
    )


def dedupe_headers(raw_headers: DataFrame) -> DataFrame:
    """header_dedupe: one typed header per chain and block.

    Hex and decimal spellings of one block collapse together; when copies
    disagree on the time the smallest readable value is kept.
    """
    typed = raw_headers.select(
        F.col("chain_name"),
        read_long("number").alias("number"),
        read_long("timestamp").alias("timestamp"),
    ).where(F.col("number").isNotNull() & F.col("timestamp").isNotNull())
    return typed.groupBy("chain_name", "number").agg(F.min("timestamp").alias("timestamp"))


def log_range_scan(
    logs: DataFrame, headers: DataFrame, chain: str, address: str, from_block: int, to_block: int
) -> tuple[DataFrame, DataFrame]:
    """One pool's landed logs in ``[from_block, to_block]`` and their headers.

    Logs are returned exactly as landed (text), repeats kept; headers are one
    typed row per selected block that has one.
    """
    block = read_long("block_number")
    selected = logs.where(
        (F.col("chain_name") == chain)
        & (F.lower("address") == address.lower())
        & block.between(from_block, to_block)
    )
    log_cols = [
        "block_number", "transaction_hash", "transaction_index", "log_index", "address",
        "topic0", "topic1", "topic2", "topic3", "data",
    ]
    blocks = selected.select(F.col("chain_name"), block.alias("number")).distinct()
    typed_headers = dedupe_headers(
        headers.where((F.col("chain_name") == chain) & read_long("number").between(from_block, to_block))
    )
    block_headers = typed_headers.join(blocks, ["chain_name", "number"], "left_semi").select(
        "number", "timestamp"
    )
    return selected.select(*log_cols), block_headers
