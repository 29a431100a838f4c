"""From raw documents to packed training sequences, stage by stage.

Each stage is a function of (spark, docs, folder), where `docs` is what the
stage before it kept and `folder` holds the other tables.  All but the last
return the columns of `documents`, whatever they are called.

Each stage keeps rows without doc_id or text, because nothing can be held
against them, and rows that share a doc_id stay or go together.  Without rows,
a stage returns none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lpretain.llm.benchmark_leaks import leaked_items
from lpretain.llm.near_copies import near_copy_groups
from lpretain.llm.packing import pack_documents
from lpretain.llm.quality import score_quality
from lpretain.llm.repeated_passages import without_repeated_passages
from lpretain.llm.staging import staged
from lpretain.llm.tokenids import default_tokenizer
from lpretain.sources.landed import table_path


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """docs without the rejected ids; rows without doc_id stay."""
    return docs.join(rejected.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def drop_poor_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier, learned from `labels`, doesn't reject."""
    labels = spark.read.parquet(table_path(folder, "labels"))
    return _without(docs, score_quality(docs, labels).where("predicted = 0"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group that shares 80% of its five-word shingles: that of the least id."""
    return _without(docs, near_copy_groups(docs, percent=80, width=5).where("not kept"))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without passages of 50 words or more that one with a smaller id also has."""
    left = without_repeated_passages(docs)
    if "n_chars" in docs.columns:
        n_chars = F.when(F.col("n_removed") > 0, F.length("text")).otherwise(F.col("n_chars"))
        left = left.withColumn("n_chars", n_chars.cast(docs.schema["n_chars"].dataType))
    return left.select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that contain no item of `benchmark`."""
    return _without(docs, leaked_items(docs, spark.read.parquet(table_path(folder, "benchmark"))))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of all documents in sequences of at most 2048, one row per piece of a document."""
    return pack_documents(docs, default_tokenizer(), with_ids=True)


STAGES = [
    ("quality", drop_poor_texts),
    ("near_copies", drop_near_copies),
    ("repeated_passages", cut_repeated_passages),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to `documents`; each stage's result is written once and read by the next."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, folder), name)
    return docs
