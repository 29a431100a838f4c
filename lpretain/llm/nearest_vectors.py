"""Nearest neighbours by cross-polytope hashing.

A pseudo-rotation (random signs and a Hadamard transform, three times) turns a
vector; its cell in a table is the signed axis that it then lies nearest to.
A query probes the cells of its nearest axes in every table and is compared
exactly with all vectors there.  Cells with many vectors are split over tasks.
A query that finds too few vectors then probes all cells of one table.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lpretain.llm.staging import staged, whole_groups
from lpretain.llm.textwords import arrow_column, blobs
from lpretain.sources.landed import table_path


class Tables(NamedTuple):
    """About seven comparisons for every ten vectors.  Where a query looks depends on its own length only, never on how many vectors there are."""

    tables: int = 10
    #: Share of a table's cells that a query probes.
    probed: float = 1 / 14
    #: Vectors of one cell that one task compares at most.
    cell: int = 20_000

    def probes(self, length: int) -> int:
        return max(1, round((2 << max(length - 1, 0).bit_length()) * self.probed))


def rotate(vectors: np.ndarray, table: int) -> np.ndarray:
    """Pseudo-rotate rows, padded with zeros to a power of two."""
    size = 1 << max(vectors.shape[1] - 1, 0).bit_length()
    signs = np.random.Generator(np.random.PCG64([table, size])).choice([-1.0, 1.0], (3, size))
    out = np.zeros((size, len(vectors)))  # one row per dimension, so that each step runs over neighbouring numbers
    out[: vectors.shape[1]] = vectors.T
    for turn in signs:
        out *= turn[:, None]
        width = 1
        while width < size:
            pairs = out.reshape(size // (2 * width), 2, width, len(vectors))
            sums = pairs[:, 0] + pairs[:, 1]
            np.subtract(pairs[:, 0], pairs[:, 1], out=pairs[:, 1])
            pairs[:, 0] = sums
            width *= 2
        out /= size**0.5
    return out.T


def nearest_axes(vectors: np.ndarray, table: int, count: int) -> np.ndarray:
    """The `count` signed axes nearest to each rotated vector, nearest first."""
    turned = rotate(vectors, table)
    both = np.concatenate([turned, -turned], 1)
    return np.argmax(both, axis=1)[:, None] if count == 1 else np.argsort(-both, axis=1, kind="stable")[:, :count]


def _usable(vectors: DataFrame) -> DataFrame:
    """Vectors as doubles, without those that are null, zero or hold null or non-finite components."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    return rows.where(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))


def _by_length(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers and matrix of the vectors of each length."""
    cells = arrow_column(batch, "embedding")
    sizes = np.diff(cells.offsets.to_numpy())
    for size in np.unique(sizes).tolist():
        rows = np.flatnonzero(sizes == size)
        yield rows, cells.take(pa.array(rows)).flatten().to_numpy().reshape(len(rows), size)


def nearest_vectors(vectors: DataFrame, queries: str, k: int = 5, tables: Tables = Tables()) -> DataFrame:
    """For each of vectors (vec_id, embedding) that meets the SQL condition `queries`, the k others of greatest cosine.

    Returns query_id, rank (from 1), vec_id and score (the cosine in double
    precision), ties in favour of the smaller vec_id.  A query with fewer
    candidates gets them all.  Vectors that are null, zero or hold null or
    non-finite components take no part, and vectors of different lengths are
    never compared.  Rows that share a vec_id are one vector to each other; an
    empty table gives no rows.  Other columns only serve the condition.
    """
    rows = staged(_usable(vectors).withColumn("is_query", F.coalesce(F.expr(queries), F.lit(False))), "vectors")
    # One row per length of vectors.
    lengths = [r["length"] for r in rows.select(F.size("embedding").alias("length")).distinct().collect()]
    found = staged(_candidates(rows, k, tables, {n: tables.probes(n) for n in lengths}), "found")
    enough = found.groupBy("query_id").agg(F.count_distinct("vec_id").alias("n")).where(F.col("n") >= k).select(F.col("query_id").alias("vec_id"))
    lacking = staged(rows.where("is_query").select("vec_id").distinct().join(enough, "vec_id", "left_anti"), "lacking")
    if not lacking.isEmpty():
        again = rows.drop("is_query").join(lacking.withColumn("asks", F.lit(True)), "vec_id", "left") \
            .select("vec_id", "embedding", F.coalesce("asks", F.lit(False)).alias("is_query"))
        found = found.union(_candidates(again, k, tables._replace(tables=1), {n: 2 << max(n - 1, 0).bit_length() for n in lengths}))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score")).withColumn("rank", F.row_number().over(order)) \
        .where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _candidates(rows: DataFrame, k: int, tables: Tables, probes: dict[int, int]) -> DataFrame:
    """The k nearest in each probed cell for every query of rows (vec_id, embedding, is_query); probes: cells of a table by length of vector."""

    def key(length: int, table: int, axis: np.ndarray) -> np.ndarray:
        return (np.int64(length) * tables.tables + table) * (1 << 24) + axis

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, matrix in _by_length(batch):
                for t in range(tables.tables):
                    yield pa.record_batch([pa.array(key(matrix.shape[1], t, nearest_axes(matrix, t, 1)[:, 0]))], ["cell"])

    # At most two rows per table and dimension.
    cells = rows.select("embedding").mapInArrow(count, "cell long").groupBy("cell").count().collect()
    splits = {r["cell"]: -(-r["count"] // tables.cell) for r in cells}

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, asks = arrow_column(batch, "vec_id").to_numpy(), arrow_column(batch, "is_query").to_numpy(zero_copy_only=False)
            for at, matrix in _by_length(batch):
                length = matrix.shape[1]
                for t in range(tables.tables):
                    home = key(length, t, nearest_axes(matrix, t, 1)[:, 0])
                    own = np.array([splits[c] for c in home.tolist()])
                    yield send(home, ids[at] % own, ids[at], matrix, False)
                    asking = np.flatnonzero(asks[at])
                    cells = key(length, t, nearest_axes(matrix[asking], t, probes[length])).tolist()
                    targets = [(c, s, i) for i, probed in zip(asking.tolist(), cells) for c in probed for s in range(splits.get(c, 0))]
                    if targets:
                        cell, split, i = map(np.array, zip(*targets))
                        yield send(cell, split, ids[at][i], matrix[i], True)

    def send(cell, split, ids, matrix, asks) -> pa.RecordBatch:
        width = matrix.shape[1]
        return pa.record_batch([pa.array(cell * (1 << 20) + split), pa.array(ids), pa.array(np.full(len(ids), asks)),
                                blobs(matrix.ravel(), np.arange(len(ids) + 1) * width)], ["part", "vec_id", "is_query", "vector"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_groups(batches, "part"):
            ids, asks = table["vec_id"].to_numpy(), table["is_query"].to_numpy()
            cells = table["vector"].combine_chunks()
            out: list[tuple[np.ndarray, ...]] = []
            for lo, hi in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
                own = asks[lo:hi]
                if own.all() or not own.any():
                    continue
                matrix = np.frombuffer(b"".join(cells[lo:hi].to_pylist())).reshape(hi - lo, -1)
                out += _best(matrix[own], ids[lo:hi][own], matrix[~own], ids[lo:hi][~own], k)
            if out:
                yield pa.record_batch([pa.array(np.concatenate(x)) for x in zip(*out)], ["query_id", "vec_id", "score"])

    dealt = rows.mapInArrow(deal, "part long, vec_id long, is_query boolean, vector binary")
    return dealt.repartition("part").sortWithinPartitions("part").mapInArrow(compare, "query_id long, vec_id long, score double")


def _best(queries: np.ndarray, query_ids: np.ndarray, others: np.ndarray, ids: np.ndarray, k: int) -> list[tuple[np.ndarray, ...]]:
    """The k best of `others` for each query; a fast product finds them, an exact one settles order and ties."""
    norms, own_norms = (np.sqrt((x * x).sum(axis=1)) for x in (others, queries))
    out = []
    for start in range(0, len(queries), 64):
        block = slice(start, start + 64)
        rough = (queries[block] / own_norms[block, None]) @ (others / norms[:, None]).T
        for i, near in enumerate(rough, start):
            near[ids == query_ids[i]] = -np.inf
            floor = np.partition(near, -k)[-k] if len(near) > k else -2.0
            at = np.flatnonzero(near >= max(floor, -2.0) - 1e-9)
            score = (others[at] * queries[i]).sum(axis=1) / (norms[at] * own_norms[i])
            top = np.lexsort((ids[at], -score))[:k]
            out.append((np.full(len(top), query_ids[i]), ids[at][top], score[top]))
    return out


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 nearest `embeddings` of every one whose id is divisible by 50."""
    return nearest_vectors(spark.read.parquet(table_path(folder, "embeddings")), "vec_id % 50 = 0")
