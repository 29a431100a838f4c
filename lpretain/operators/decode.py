"""Pool-log decoding as table operators.

Logs are typed and de-duplicated, given their block time by an inner join
with de-duplicated headers (a log without a header is not read), named by
their signature hash, and decoded into one table per event type.  Only the
exact 256-bit amounts leave the JVM, in Arrow batches; everything else is
built-in expressions inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lpretain.functions.hexwords import (
    address_of,
    data_word,
    hex_digits,
    int_text,
    signed_long,
    topic_address,
    uint_text,
)
from lpretain.functions.numbers import read_long
from lpretain.schemas import BASE_EVENT_COLUMNS
from lpretain.sources.bronze import LOG_ID, collapse_copies, deal_logs, normalize_logs

# Event signature hashes (topic0) of the pool contract, by event name.
# Initialize is listed under both the Keccak-256 of its signature and the
# value that earlier loaders used for it, so logs tagged either way decode.
EVENT_SIGNATURES = {
    "Mint": ["0x7a53080ba414158be7ec69b987b5fb7d07dee101fe85488f0853ae16239d0bde"],
    "Burn": ["0x0c396cd989a39f4459b5fa1aed6a9a8dcdbc45908acfd67e028cd568da98982c"],
    "Swap": ["0xc42079f94a6350d7e6235f29174924f928cc2ac818eb64fed8004e115fbcca67"],
    "Initialize": [
        "0x98636036cb66a9c19a37435efc1e90142190214e8abeb821bdba3f2990dd4c95",
        "0x98636036cb66a21942a7841a974033d1c7cda7e036c4f67c88c2bdfc2240d609",
    ],
    "Collect": ["0x70935338e69775456a85ddef226c395fb668b63fa0115f5f20610b388e6ca9c0"],
    "Flash": ["0xbdbdb71d7860376ba52b25a5028beea23581364a40522f6bcfb86bb1f2dca633"],
    "IncreaseObservationCardinalityNext": [
        "0xac49e518f90a358f652e4400164f05a5d8f7e35e7747279bc3a93dbf584e125a"
    ],
}

TIMED_LOG_COLUMNS = [
    "block_number", "transaction_hash", "transaction_index", "log_index", "timestamp",
    "chain_name", "pool_address", "topic0", "topic1", "topic2", "topic3", "data",
]
# What the copies of one timed log may differ in.
TIMED_LOG_FIELDS = ["transaction_hash", "transaction_index", "timestamp", "pool_address", "topic0", "topic1", "topic2", "topic3", "data"]


def event_name(topic0: Column | str) -> Column:
    """Event name for a signature hash; NULL for unknown hashes."""
    t = F.col(topic0) if isinstance(topic0, str) else topic0
    expr = None
    for name, hashes in EVENT_SIGNATURES.items():
        cond = t.isin(*hashes)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit(None).cast("string"))


def event_classify(raw_logs: DataFrame) -> DataFrame:
    """One row per log identity with its event name."""
    logs = collapse_copies(normalize_logs(raw_logs), keep=["topic0", "pool_address"])
    return logs.select(
        "chain_name", "block_number", "log_index", "pool_address", "topic0",
        event_name("topic0").alias("event_name"),
    )


def logs_above(bronze: DataFrame, floors: DataFrame) -> DataFrame:
    """Logs in blocks above their pool's marker; ``floors`` is (chain_name, pool_address, last_block), one row per pool."""
    f = F.broadcast(floors.select(
        F.col("chain_name").alias("_fc"), F.col("pool_address").alias("_fp"),
        F.col("last_block").alias("_floor"),
    ))
    return bronze.join(
        f, (bronze["chain_name"] == f["_fc"]) & (bronze["pool_address"] == f["_fp"]), "left"
    ).where(F.col("block_number") > F.coalesce(F.col("_floor"), F.lit(-1))).drop("_fc", "_fp", "_floor")


def timed_logs(bronze: DataFrame, headers: DataFrame, floors: DataFrame | None = None, held: DataFrame | None = None) -> DataFrame:
    """Logs with their block time, each log once, header required.

    ``bronze`` is typed logs (repeats allowed), ``headers`` one row per chain
    and block, ``floors`` optional (chain_name, pool_address, last_block)
    markers: only blocks above a pool's marker are read.  Logs are shuffled
    once, by (chain, block), for both the header join and the collapse of
    copies.  With ``held``,
    the identities of logs that are decoded already, a column of that name tells
    which logs those are; they come in with the headers, by block.
    """
    logs = bronze.where(F.col("block_number").isNotNull() & F.col("log_index").isNotNull())
    if floors is not None:
        logs = logs_above(logs, floors)
    logs = deal_logs(logs.drop("address"), ["chain_name", "block_number"], bronze)
    marks = []
    if held is not None:
        blocks = held.groupBy("chain_name", F.col("block_number").alias("number")).agg(F.collect_set("log_index").alias("_held"))
        headers = headers.join(blocks, ["chain_name", "number"], "left")
        marks = ["_held"]
    h = headers.select(
        F.col("chain_name").alias("_hc"), F.col("number").alias("_hn"), F.col("timestamp"), *marks
    )
    joined = logs.join(
        h, (logs["chain_name"] == h["_hc"]) & (logs["block_number"] == h["_hn"]), "inner"
    ).drop("_hc", "_hn")
    if held is None:
        return collapse_copies(joined, keep=TIMED_LOG_FIELDS).select(*TIMED_LOG_COLUMNS)
    marked = joined.withColumn("held", F.coalesce(F.array_contains("_held", F.col("log_index")), F.lit(False)))
    return collapse_copies(marked, keep=[*TIMED_LOG_FIELDS, "held"]).select(*TIMED_LOG_COLUMNS, "held")


def log_block_join(bronze: DataFrame, headers: DataFrame, floors: DataFrame | None) -> DataFrame:
    """Timed logs above each pool's marker, in numeric chain order.

    Within a block the log index is the chain's own order; the transaction
    index agrees with it where present but is missing from some landed
    copies, so it never decides the order.
    """
    return timed_logs(bronze, headers, floors).orderBy(
        "chain_name", "pool_address", "block_number", "log_index"
    )


def _base() -> list[Column]:
    return [F.col(c) for c in BASE_EVENT_COLUMNS]


def _of_type(timed: DataFrame, name: str) -> DataFrame:
    return timed.where(F.col("topic0").isin(*EVENT_SIGNATURES[name]))


def decode_mint(timed: DataFrame) -> DataFrame:
    """Mint: owner and ticks from topics; sender, amount, amount0, amount1 from words 0-3."""
    return _of_type(timed, "Mint").select(
        *_base(),
        address_of(data_word("data", 0)).alias("sender"),
        topic_address("topic1").alias("owner"),
        signed_long(hex_digits("topic2")).alias("tick_lower"),
        signed_long(hex_digits("topic3")).alias("tick_upper"),
        uint_text(data_word("data", 1)).alias("amount"),
        uint_text(data_word("data", 2)).alias("amount0"),
        uint_text(data_word("data", 3)).alias("amount1"),
    )


def decode_burn(timed: DataFrame) -> DataFrame:
    """Burn: owner and ticks from topics; amount, amount0, amount1 from words 0-2."""
    return _of_type(timed, "Burn").select(
        *_base(),
        topic_address("topic1").alias("owner"),
        signed_long(hex_digits("topic2")).alias("tick_lower"),
        signed_long(hex_digits("topic3")).alias("tick_upper"),
        uint_text(data_word("data", 0)).alias("amount"),
        uint_text(data_word("data", 1)).alias("amount0"),
        uint_text(data_word("data", 2)).alias("amount1"),
    )


def decode_swap(timed: DataFrame) -> DataFrame:
    """Swap: signed token amounts, unsigned price and liquidity, signed tick."""
    return _of_type(timed, "Swap").select(
        *_base(),
        topic_address("topic1").alias("sender"),
        topic_address("topic2").alias("recipient"),
        int_text(data_word("data", 0)).alias("amount0"),
        int_text(data_word("data", 1)).alias("amount1"),
        uint_text(data_word("data", 2)).alias("sqrt_price_x96"),
        uint_text(data_word("data", 3)).alias("liquidity"),
        signed_long(data_word("data", 4)).alias("tick"),
    )


def decode_initialize(timed: DataFrame) -> DataFrame:
    """Initialize: starting price (word 0) and tick (word 1)."""
    return _of_type(timed, "Initialize").select(
        *_base(),
        uint_text(data_word("data", 0)).alias("sqrt_price_x96"),
        signed_long(data_word("data", 1)).alias("tick"),
    )


def decode_collect(timed: DataFrame) -> DataFrame:
    """Collect: owner and ticks from topics; recipient, amount0, amount1 from words 0-2."""
    return _of_type(timed, "Collect").select(
        *_base(),
        topic_address("topic1").alias("owner"),
        address_of(data_word("data", 0)).alias("recipient"),
        signed_long(hex_digits("topic2")).alias("tick_lower"),
        signed_long(hex_digits("topic3")).alias("tick_upper"),
        uint_text(data_word("data", 1)).alias("amount0"),
        uint_text(data_word("data", 2)).alias("amount1"),
    )


DECODERS = {
    "Mint": decode_mint,
    "Burn": decode_burn,
    "Swap": decode_swap,
    "Initialize": decode_initialize,
    "Collect": decode_collect,
}


_HEX_VALUE = r"^0x[0-9a-fA-F]*$"


def has_bad_hex() -> Column:
    """Whether a topic or ``data`` of a landed log is not ``0x`` and hex digits; absent topics pass."""
    data = F.col("data")
    bad = ~data.rlike(_HEX_VALUE) | data.isNull()
    for name in ("topic0", "topic1", "topic2", "topic3"):
        topic = F.col(name)
        bad = bad | (~topic.rlike(_HEX_VALUE) & ~(topic.isNull() | topic.isin("", "None")))
    return bad


def log_quarantine(raw_logs: DataFrame, headers: DataFrame) -> DataFrame:
    """Landed rows that decoding cannot use, with the first failing reason.

    ``bad_number``: block or log index unreadable; ``bad_hex``: a topic or
    ``data`` that is not ``0x`` and hex digits (absent topics pass);
    ``no_header``: no header for the chain and block.  Repeats are kept.
    Hex is checked before the headers are joined, so that topics and ``data``
    need not be shuffled.
    """
    h = headers.select(F.col("chain_name").alias("_hc"), F.col("number").alias("_hn"),
                       F.lit(True).alias("_has_header"))
    landed = ["chain_name", "pool_address", "block_number", "log_index", "topic0"]
    block = read_long("block_number")
    unusable = F.when(block.isNull() | read_long("log_index").isNull(), F.lit("bad_number")).when(has_bad_hex(), F.lit("bad_hex"))
    checked = raw_logs.select(*landed, block.alias("_block"), unusable.alias("_unusable"))
    joined = checked.join(
        h, (checked["chain_name"] == h["_hc"]) & (checked["_block"] == h["_hn"]), "left"
    )
    reason = F.coalesce("_unusable", F.when(F.col("_has_header").isNull(), F.lit("no_header")))
    return joined.select(*landed, reason.alias("reason")).where(F.col("reason").isNotNull())


def quarantine_report(quarantined: DataFrame) -> DataFrame:
    """Quarantined rows per chain, pool and reason."""
    return quarantined.groupBy("chain_name", F.lower("pool_address").alias("pool_address"), "reason").agg(
        F.count(F.lit(1)).alias("n_logs"))
