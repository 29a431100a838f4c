"""Time spans: merging those that overlap, and measuring how much of one set another covers.

Spans are closed: both ends belong to them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def merge_spans(spans: DataFrame, keys: Sequence[str], start: str = "start", end: str = "end") -> DataFrame:
    """The spans of each key with those that overlap or touch made one: keys, start and end."""
    order = Window.partitionBy(*keys).orderBy(start, end)
    reached = F.max(end).over(order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(F.col(start) <= reached, 0).otherwise(1)
    numbered = spans.select(*keys, start, end, opens.alias("_opens")) \
        .withColumn("_number", F.sum("_opens").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(*keys, "_number").agg(F.min(start).alias(start), F.max(end).alias(end)).drop("_number")


def covered_time(rows: DataFrame, first: str, last: str, spans: DataFrame, keys: Sequence[str], width: int) -> DataFrame:
    """rows with `covered`, the length of the part of first..last that lies in the key's spans, and `starts_inside`.

    ``spans`` (keys, start, end) must not overlap; ``starts_inside`` tells
    whether one of them holds ``first``.  ``first`` is not after ``last``.  Time is
    cut into bins of ``width``, and rows meet only spans of their key and bin, so
    a key with many rows or spans is spread over its bins.  Equal rows must be
    told apart by a column.
    """

    def bins(low: str, high: str) -> Column:
        return F.explode(F.sequence(F.floor(F.col(low) / width), F.floor(F.col(high) / width)))

    asked = rows.withColumn("_bin", bins(first, last))
    held = spans.select(*[F.col(k).alias(f"_{k}") for k in keys], F.col("start").alias("_start"), F.col("end").alias("_end")) \
        .withColumn("_span_bin", bins("_start", "_end"))
    same = [F.col(k) == F.col(f"_{k}") for k in keys] + [F.col("_bin") == F.col("_span_bin")]
    begin = F.greatest(F.col(first), F.col("_start"), F.col("_bin") * width)
    stop = F.least(F.col(last), F.col("_end"), (F.col("_bin") + 1) * width)
    return asked.join(held, same, "left").groupBy(*rows.columns).agg(
        F.coalesce(F.sum(F.when(F.col("_start").isNotNull() & (stop > begin), stop - begin)), F.lit(0)).alias("covered"),
        F.coalesce(F.max(F.col(first).between(F.col("_start"), F.col("_end"))), F.lit(False)).alias("starts_inside"))
