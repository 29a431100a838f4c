"""Parquet table folders for the stateful jobs.

A ``Store`` is a root folder (normally inside ``spark.checkpoint.dir``)
holding append-only tables and snapshot tables.  Snapshot tables are
written as numbered versions and read from the newest complete one, so a
job never overwrites the copy it is reading and a crash mid-write leaves
the previous version in force.
"""

from __future__ import annotations

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

_VERSION = StructType([StructField("version", LongType(), True)])


def checkpoint_root(spark: SparkSession) -> str:
    """The session's durable shared folder (``spark.checkpoint.dir``)."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; stateful jobs need a shared folder")
    return root.rstrip("/")


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and cut from its lineage, stored under the
    session's checkpoint folder (reliable storage, so a lost executor does
    not force the whole plan to rerun)."""
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_root(df.sparkSession))
    return df.checkpoint(eager=True)


def read_optional(spark: SparkSession, path: str, schema: StructType) -> DataFrame | None:
    """The table at ``path``, or None when it does not exist.

    Only a missing path counts as absent; any other read error propagates.
    """
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if e.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def write_text_table(df: DataFrame, path: str, mode: str) -> None:
    """Write every column as text, creating the table when absent.

    An empty frame still creates the table with its columns.  A floating NaN
    is an absent value, so it becomes NULL.
    """
    if mode not in ("append", "overwrite"):
        raise ValueError(mode)

    def as_text(name: str, kind: str) -> Column:
        value = F.nanvl(df[name], F.lit(None)) if kind in ("float", "double") else df[name]
        return value.cast("string").alias(name.lower())

    df.select(*[as_text(*c) for c in df.dtypes]).write.mode(mode).parquet(path)


class Store:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def fresh(cls, spark: SparkSession, label: str) -> "Store":
        """A new, empty store under the session's checkpoint folder."""
        return cls(spark, f"{checkpoint_root(spark)}/lpretain/{label}-{uuid.uuid4().hex}")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def read(self, name: str, schema: StructType) -> DataFrame | None:
        return read_optional(self.spark, self.path(name), schema)

    def read_or_empty(self, name: str, schema: StructType) -> DataFrame:
        df = self.read(name, schema)
        return df if df is not None else self.spark.createDataFrame([], schema)

    # Snapshot tables -----------------------------------------------------
    # Each write puts its rows in a version folder of its own and then adds
    # the version's number to a small pointer table.  Readers take the
    # greatest number there and read that folder only, so a write that stops
    # half-way changes nothing and an empty one leaves an empty table.

    def read_snapshot(self, name: str, schema: StructType) -> DataFrame | None:
        written = self.read(f"{name}/written", _VERSION)
        newest = written.agg(F.max("version")).first()[0] if written is not None else None
        return None if newest is None else self.read(f"{name}/versions/{newest}", schema)

    def write_snapshot(self, name: str, df: DataFrame) -> None:
        version = time.time_ns() // 1000
        df.write.parquet(self.path(f"{name}/versions/{version}"))
        self.spark.createDataFrame([(version,)], _VERSION).coalesce(1).write.mode("append").parquet(self.path(f"{name}/written"))

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Put ``df`` in place of the snapshot table's rows and return them as written."""
        self.write_snapshot(name, df)
        return self.read_snapshot(name, df.schema)
