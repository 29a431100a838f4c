"""Readers for the landed tables, always with declared schemas.

``folder`` is the directory that holds one Parquet table per name
(``chain_logs.parquet``, ``block_headers.parquet`` and so on).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lpretain import schemas

_SCHEMAS = {
    "chain_logs": schemas.CHAIN_LOGS,
    "block_headers": schemas.BLOCK_HEADERS,
    "campaign_payloads": schemas.CAMPAIGN_PAYLOADS,
    "opportunity_payloads": schemas.OPPORTUNITY_PAYLOADS,
    "watch_urls": schemas.WATCH_URLS,
    "stored_campaigns": schemas.STORED_CAMPAIGNS,
    "ingest_markers": schemas.MARKERS,
    "chain_heights": schemas.CHAIN_HEIGHTS,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_landed(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one landed table with its declared schema."""
    return spark.read.schema(_SCHEMAS[name]).parquet(table_path(folder, name))


class Landed:
    """The landed tables of one folder, read lazily and on demand."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name in _SCHEMAS:
            return read_landed(self.spark, self.folder, name)
        raise AttributeError(name)
