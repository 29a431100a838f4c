"""Running totals that stay parallel when one key holds most of the rows.

A plain ``Window.partitionBy(key).orderBy(t)`` sends every row of a key to
one task.  Here the order column is cut into buckets: a small table of
per-bucket totals gets its own running total (the carry), and the rows of
each (key, bucket) pair are summed within their bucket and offset by the
carry.  Rows of one hot key then spread over as many tasks as it has
buckets.  With whole-second durations and day-wide buckets a bucket holds at
most 86,400 distinct times, so every window partition is bounded.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SUM = "sum"
PRODUCT = "product"
COUNT = "count"
MAX = "max"


def null_safe_join_condition(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    conds = [left[k].eqNullSafe(right[k]) for k in keys]
    return reduce(lambda a, b: a & b, conds)


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    bucket: Column,
    totals: Sequence[tuple[str, Column, str]],
    descending: bool = False,
) -> DataFrame:
    """Add running totals to ``df``.

    ``totals`` lists ``(name, value, kind)`` with kind ``sum``, ``product``,
    ``max`` or ``count`` (a 1-based row number).  The ``max`` of a struct that
    begins with ``order`` is the latest row that has one, NULL before the first.  Each total covers the rows of the
    same ``keys`` up to and including the current row in ``order`` (from
    the end when ``descending``).  ``bucket`` must be non-decreasing in
    ``order`` and ``order`` must identify a row within ``keys``.
    """
    keys = list(keys)
    base = df.withColumn("_bucket", bucket)
    for name, value, kind in totals:
        if kind != COUNT:
            base = base.withColumn(f"_v_{name}", value)

    per_bucket = []
    for name, _value, kind in totals:
        if kind == SUM:
            per_bucket.append(F.sum(f"_v_{name}").alias(f"_b_{name}"))
        elif kind == PRODUCT:
            per_bucket.append(F.product(f"_v_{name}").alias(f"_b_{name}"))
        elif kind == MAX:
            per_bucket.append(F.max(f"_v_{name}").alias(f"_b_{name}"))
        else:
            per_bucket.append(F.count(F.lit(1)).alias(f"_b_{name}"))
    bucket_totals = base.groupBy(*keys, "_bucket").agg(*per_bucket)

    bucket_order = F.col("_bucket").desc() if descending else F.col("_bucket").asc()
    w_prev = Window.partitionBy(*keys).orderBy(bucket_order).rowsBetween(Window.unboundedPreceding, -1)
    carry_cols = []
    for name, _value, kind in totals:
        if kind == PRODUCT:
            carry_cols.append(F.coalesce(F.product(f"_b_{name}").over(w_prev), F.lit(1.0)).alias(f"_c_{name}"))
        elif kind == MAX:
            carry_cols.append(F.max(f"_b_{name}").over(w_prev).alias(f"_c_{name}"))
        else:
            carry_cols.append(F.coalesce(F.sum(f"_b_{name}").over(w_prev), F.lit(0)).alias(f"_c_{name}"))
    carry = bucket_totals.select(*keys, "_bucket", *carry_cols)

    cond = null_safe_join_condition(base, carry, keys + ["_bucket"])
    joined = base.join(carry, cond, "inner").select(
        base["*"], *[carry[f"_c_{name}"] for name, _v, _k in totals]
    )
    row_order = [F.col(c).desc() if descending else F.col(c).asc() for c in order]
    w_in = (
        Window.partitionBy(*keys, "_bucket")
        .orderBy(*row_order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    out = joined
    for name, _value, kind in totals:
        if kind == SUM:
            expr = F.col(f"_c_{name}") + F.sum(f"_v_{name}").over(w_in)
        elif kind == PRODUCT:
            expr = F.col(f"_c_{name}") * F.product(f"_v_{name}").over(w_in)
        elif kind == MAX:
            expr = F.greatest(f"_c_{name}", F.max(f"_v_{name}").over(w_in))
        else:
            expr = F.col(f"_c_{name}") + F.row_number().over(w_in)
        out = out.withColumn(name, expr)
    drop = ["_bucket"] + [f"_c_{n}" for n, _v, _k in totals] + [
        f"_v_{n}" for n, _v, k in totals if k != COUNT
    ]
    return out.drop(*drop)
