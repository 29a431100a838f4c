"""Staging: typed lifecycle events, swaps and campaigns.

Mints and non-zero burns become signed liquidity changes (exact decimal
text), keyed by a position hash of chain, pool, owner and tick range.
Stored campaign rows are typed from the text forms older loads left.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lpretain.functions.numbers import read_int, read_long
from lpretain.functions.wide import is_positive_text, negate_text

LP_EVENT_COLUMNS = [
    "block_number", "transaction_hash", "transaction_index", "log_index", "block_timestamp",
    "chain_name", "pool_address", "event_type", "owner", "sender", "tick_lower", "tick_upper",
    "liquidity_raw", "liquidity_delta", "amount0_raw", "amount1_raw",
]

# Text that stands for a NULL part in the position hash, so that a NULL
# owner or tick still yields a stable key.
NULL_KEY_PART = "_dbt_utils_surrogate_key_null_"
POSITION_PARTS = ["chain_name", "pool_address", "owner", "tick_lower", "tick_upper"]


def stage_mints(mints: DataFrame) -> DataFrame:
    """Mint rows as lifecycle events; the liquidity change is the amount."""
    return mints.select(
        "block_number", "transaction_hash", "transaction_index", "log_index",
        F.col("timestamp").alias("block_timestamp"), "chain_name",
        F.lower("pool_address").alias("pool_address"),
        F.lit("Mint").alias("event_type"),
        F.lower("owner").alias("owner"), F.lower("sender").alias("sender"),
        "tick_lower", "tick_upper",
        F.col("amount").alias("liquidity_raw"), F.col("amount").alias("liquidity_delta"),
        F.col("amount0").alias("amount0_raw"), F.col("amount1").alias("amount1_raw"),
    )


def stage_burns(burns: DataFrame) -> DataFrame:
    """Non-zero burns as lifecycle events; the change is minus the amount."""
    return burns.where(is_positive_text(F.col("amount"))).select(
        "block_number", "transaction_hash", "transaction_index", "log_index",
        F.col("timestamp").alias("block_timestamp"), "chain_name",
        F.lower("pool_address").alias("pool_address"),
        F.lit("Burn").alias("event_type"),
        F.lower("owner").alias("owner"), F.lit(None).cast("string").alias("sender"),
        "tick_lower", "tick_upper",
        F.col("amount").alias("liquidity_raw"), negate_text(F.col("amount")).alias("liquidity_delta"),
        F.col("amount0").alias("amount0_raw"), F.col("amount1").alias("amount1_raw"),
    )


def lp_event_union(staged_mints: DataFrame, staged_burns: DataFrame) -> DataFrame:
    """All staged mints and burns, duplicates kept."""
    return staged_mints.select(*LP_EVENT_COLUMNS).unionByName(staged_burns.select(*LP_EVENT_COLUMNS))


def position_key_of(*parts: Column) -> Column:
    """MD5 of the parts as text joined by '-', NULL parts replaced."""
    texts = [F.coalesce(p.cast("string"), F.lit(NULL_KEY_PART)) for p in parts]
    return F.md5(F.concat_ws("-", *texts))


def position_key(events: DataFrame) -> DataFrame:
    """Lifecycle events with the key of their position."""
    return events.withColumn("position_key", position_key_of(*[F.col(c) for c in POSITION_PARTS]))


def lp_events(mints: DataFrame, burns: DataFrame) -> DataFrame:
    """Keyed lifecycle events from decoded mints and burns."""
    return position_key(lp_event_union(stage_mints(mints), stage_burns(burns)))


def stage_swaps(swaps: DataFrame) -> DataFrame:
    """Typed swaps with lower-case sender and recipient."""
    return swaps.select(
        "block_number", "transaction_hash", "transaction_index", "log_index",
        F.col("timestamp").alias("block_timestamp"), "chain_name",
        F.lower("pool_address").alias("pool_address"),
        F.lower("sender").alias("sender"), F.lower("recipient").alias("recipient"),
        "amount0", "amount1", "sqrt_price_x96", "liquidity", "tick",
    )


def canonical_integer_text(col: Column) -> Column:
    """Canonical decimal text of an integer written as text (leading zeros
    and a ``.0`` suffix dropped); NULL for anything else."""
    m = r"^([+-]?)0*([0-9]+)(\.0*)?$"
    trimmed = F.trim(col)
    sign = F.regexp_extract(trimmed, m, 1)
    digits = F.regexp_extract(trimmed, m, 2)
    return F.when(
        trimmed.rlike(m),
        F.when(digits == "0", F.lit("0")).otherwise(
            F.concat(F.when(sign == "-", F.lit("-")).otherwise(F.lit("")), digits)
        ),
    )


def stage_campaigns(stored: DataFrame) -> DataFrame:
    """Typed campaigns with an id, and their length in whole days."""
    t = stored.select(
        *[F.when(F.col(c).isin("", "None"), F.lit(None).cast("string")).otherwise(F.col(c)).alias(c)
          for c in stored.columns]
    )
    start = read_long("start_timestamp")
    end = read_long("end_timestamp")
    days = F.round((end - start).cast("decimal(20,0)") / F.lit(86400), 0).try_cast("int")
    return t.where(F.col("campaign_id").isNotNull()).select(
        "campaign_id", "opportunity_id",
        start.alias("start_timestamp"), end.alias("end_timestamp"),
        canonical_integer_text(F.col("amount")).alias("total_reward_amount"),
        "symbol_reward_token",
        read_int("decimals_reward_token").alias("decimals_reward_token"),
        F.col("daily_rewards_value").try_cast("decimal(20,6)").alias("daily_rewards_usd"),
        "daily_rewards_token_symbol",
        days.alias("campaign_duration_days"),
    )


def campaign_window(campaigns: DataFrame) -> DataFrame:
    """The single global campaign span over all staged campaigns (one row)."""
    return campaigns.agg(
        F.min("start_timestamp").alias("campaign_start"),
        F.max("end_timestamp").alias("campaign_end"),
    )


def lp_events_from_logs(timed: DataFrame) -> DataFrame:
    """Keyed lifecycle events decoded straight from timed logs in one pass.

    Same rows as ``position_key(lp_event_union(stage_mints(...),
    stage_burns(...)))`` but with a single scan and a single call of the
    wide-word decoder per amount: a Mint's amounts start one word later
    than a Burn's, so the word offset is an expression, not a branch.
    """
    from lpretain.functions.hexwords import address_of, hex_digits, signed_long, topic_address, uint_text
    from lpretain.operators.decode import EVENT_SIGNATURES

    mint_sig = EVENT_SIGNATURES["Mint"]
    burn_sig = EVENT_SIGNATURES["Burn"]
    logs = timed.where(F.col("topic0").isin(*mint_sig, *burn_sig))
    is_mint = F.col("topic0").isin(*mint_sig)
    digits = hex_digits("data")

    def word(offset: int) -> Column:
        start = F.lit(1 + 64 * offset) + F.when(is_mint, F.lit(64)).otherwise(F.lit(0))
        return F.coalesce(F.substring(digits, start, F.lit(64)), F.lit(""))

    amount = uint_text(word(0))
    decoded = logs.select(
        "block_number", "transaction_hash", "transaction_index", "log_index",
        F.col("timestamp").alias("block_timestamp"), "chain_name",
        F.lower("pool_address").alias("pool_address"),
        F.when(is_mint, F.lit("Mint")).otherwise(F.lit("Burn")).alias("event_type"),
        topic_address("topic1").alias("owner"),
        F.when(is_mint, address_of(F.coalesce(F.substring(digits, 1, 64), F.lit("")))).alias("sender"),
        signed_long(hex_digits("topic2")).alias("tick_lower"),
        signed_long(hex_digits("topic3")).alias("tick_upper"),
        amount.alias("liquidity_raw"),
        uint_text(word(1)).alias("amount0_raw"),
        uint_text(word(2)).alias("amount1_raw"),
    )
    # A Burn is kept when its amount word is hex with a non-zero digit.  The
    # test reads the digits, not the decoded text, so plans that only need
    # times and keys (pool end, last event) never call the decoder.
    nonzero_word = word(0).rlike("^[0-9a-f]*[1-9a-f][0-9a-f]*$")
    kept = decoded.where((F.col("event_type") == "Mint") | nonzero_word)
    events = kept.withColumn(
        "liquidity_delta",
        F.when(F.col("event_type") == "Mint", F.col("liquidity_raw")).otherwise(negate_text(F.col("liquidity_raw"))),
    ).select(*LP_EVENT_COLUMNS)
    return position_key(events)
