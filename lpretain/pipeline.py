"""The shared stages of every job, built lazily from one landed folder.

Each property is a DataFrame plan; nothing runs until a job acts on it.
Stages that several outputs share (typed headers, timed logs, lifecycle
events, the LP mart) are expressed once so that Spark can reuse their
shuffles within a plan.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from lpretain.operators import decode, positions, staging
from lpretain.sources.bronze import dedupe_headers, normalize_logs
from lpretain.sources.landed import Landed


class Pipeline:
    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.landed = Landed(spark, folder)

    @cached_property
    def bronze(self) -> DataFrame:
        return normalize_logs(self.landed.chain_logs)

    @cached_property
    def headers(self) -> DataFrame:
        return dedupe_headers(self.landed.block_headers)

    @cached_property
    def timed(self) -> DataFrame:
        return decode.timed_logs(self.bronze, self.headers)

    def decoded(self, name: str) -> DataFrame:
        return decode.DECODERS[name](self.timed)

    @cached_property
    def lp_events(self) -> DataFrame:
        return staging.lp_events_from_logs(self.timed)

    @cached_property
    def swaps(self) -> DataFrame:
        return staging.stage_swaps(self.decoded("Swap"))

    @cached_property
    def campaigns(self) -> DataFrame:
        return staging.stage_campaigns(self.landed.stored_campaigns)

    @cached_property
    def window(self) -> DataFrame:
        return staging.campaign_window(self.campaigns)

    @cached_property
    def lp_positions(self) -> DataFrame:
        return positions.lp_positions(self.lp_events, self.window)
