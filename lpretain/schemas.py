"""Declared schemas for every landed input and written table.

Inputs are never inferred: the landed tables keep the text forms that
older loaders wrote, so every column is read with an explicit type.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _text(*names: str) -> StructType:
    return StructType([StructField(n, StringType(), True) for n in names])


LOG_TEXT_COLUMNS = [
    "block_number", "transaction_hash", "transaction_index", "log_index", "address",
    "topic0", "topic1", "topic2", "topic3", "data", "chain_name", "pool_address",
]
CHAIN_LOGS = _text(*LOG_TEXT_COLUMNS)
BLOCK_HEADERS = _text("number", "timestamp", "chain_name")

CAMPAIGN_PAYLOADS = StructType([
    StructField("opportunity_id", StringType(), True),
    StructField("fetched_at", TimestampType(), True),
    StructField("body", StringType(), True),
])
OPPORTUNITY_PAYLOADS = StructType([
    StructField("chain_name", StringType(), True),
    StructField("opportunity_type", StringType(), True),
    StructField("explorer_address", StringType(), True),
    StructField("fetched_at", TimestampType(), True),
    StructField("body", StringType(), True),
])
WATCH_URLS = StructType([
    StructField("url", StringType(), True),
    StructField("added_at", TimestampType(), True),
])
STORED_CAMPAIGN_COLUMNS = [
    "campaign_id", "opportunity_id", "start_timestamp", "end_timestamp", "amount",
    "symbol_reward_token", "decimals_reward_token", "daily_rewards_value",
    "daily_rewards_token_symbol",
]
STORED_CAMPAIGNS = _text(*STORED_CAMPAIGN_COLUMNS)
MARKERS = StructType([
    StructField("pipeline", StringType(), True),
    StructField("chain_name", StringType(), True),
    StructField("pool_address", StringType(), True),
    StructField("last_block", LongType(), True),
    StructField("updated_at", TimestampType(), True),
])

CHAIN_HEIGHTS = StructType([
    StructField("chain_name", StringType(), True),
    StructField("polled_at", TimestampType(), True),
    StructField("height", LongType(), True),
])

# Campaign list response; amounts, timestamps and numbers are kept as text
# so that 78-digit amounts keep every digit.
CAMPAIGN_BODY = ArrayType(StructType([
    StructField("id", StringType(), True),
    StructField("startTimestamp", StringType(), True),
    StructField("endTimestamp", StringType(), True),
    StructField("amount", StringType(), True),
    StructField("params", StructType([
        StructField("symbolRewardToken", StringType(), True),
        StructField("decimalsRewardToken", StringType(), True),
    ]), True),
    StructField("dailyRewardsBreakdown", ArrayType(StructType([
        StructField("value", StringType(), True),
        StructField("token", StructType([StructField("symbol", StringType(), True)]), True),
    ])), True),
]))
OPPORTUNITY_BODY = ArrayType(StructType([StructField("id", StringType(), True)]))

# Typed bronze log: one row per landed log after number parsing.
BRONZE_LOG_COLUMNS = [
    "block_number", "transaction_hash", "transaction_index", "log_index", "address",
    "topic0", "topic1", "topic2", "topic3", "data", "chain_name", "pool_address",
]
BASE_EVENT_COLUMNS = [
    "block_number", "transaction_hash", "transaction_index", "log_index", "timestamp",
    "chain_name", "pool_address",
]
