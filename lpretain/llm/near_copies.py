"""Near-duplicate documents by an LSH forest over MinHash signatures.

A document is its set of distinct shingles.  Documents with equal sets are one
from the start.  Each tree of the forest sorts the signatures of the others by
hash functions of its own, and those that share a prefix form a region.  The
prefix is short where few signatures share it and grows where many do, so that
regions stay small; documents that a longer prefix may part get more trees.

In a region, neighbours in sorted order have the longest common prefix and are
compared first.  What they link is a family already, so few further comparisons
settle the rest of the region.  Members whose signatures agree well enough
become one family, and inside each family links are confirmed on the full
shingle sets.

Groups that stay large are dealt out over many tasks.  Their least member goes to
every task.  Whoever is linked with it needs no comparison elsewhere, and only the
others meet the whole group.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lpretain.llm.components import components, link_alike
from lpretain.llm.staging import staged, whole_groups
from lpretain.llm.textwords import Texts, arrow_column, mix, range_hashes, split_words, text_slices, window_hashes, word_hashes
from lpretain.sources.landed import table_path

_U = np.uint64


class Forest(NamedTuple):
    """Shape of the forest: a pair of similarity 0.85 shares a prefix in some tree with p > 0.99998, in short regions and in long ones."""

    trees: int = 12
    hashes: int = 6  # of each tree, and the longest prefix; all of them together make the signature
    prefix: int = 3  # the shortest
    more: int = 20  # trees that documents of crowded regions get besides
    #: Members from which a region's prefix grows.
    crowded: int = 5_000
    #: Standard deviations that the agreement of linked signatures may fall short.
    slack: float = 4.5
    #: Members of a group that one task compares; larger groups are dealt out.
    block: int = 10_000


def shingle_sets(texts: Texts, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each text, and where each text's set starts (one more than texts)."""
    words = split_words(texts)
    hashes = word_hashes(texts, words, fold_case=True)
    starts, found = window_hashes(hashes, words.bounds, width)
    counts = np.diff(words.bounds)
    short = np.flatnonzero((counts > 0) & (counts < width))  # fewer words are one shingle
    if len(short):
        at = words.bounds[short]
        starts = np.concatenate([starts, at])
        found = np.concatenate([found, range_hashes(hashes, at, words.bounds[short + 1])])
        order = np.argsort(starts, kind="stable")
        starts, found = starts[order], found[order]
    bounds = np.searchsorted(starts, words.bounds)
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        found[a:b].sort()
    fresh = np.ones(len(found), bool)
    fresh[1:] = found[1:] != found[:-1]
    firsts = bounds[:-1]
    fresh[firsts[firsts < len(found)]] = True
    return found[fresh], np.concatenate([[0], np.cumsum(fresh)])[bounds]


def _multipliers(n: int) -> np.ndarray:
    return np.random.Generator(np.random.PCG64(7)).integers(0, 2**63, n, dtype=np.uint64) * _U(2) + _U(1)


def minhash(sets: np.ndarray, bounds: np.ndarray, n: int) -> np.ndarray:
    """Signatures of non-empty sets: one row each, n columns."""
    return np.stack([np.minimum.reduceat(sets * m, bounds[:-1]) for m in _multipliers(n)], 1) >> _U(32)


SIGNATURE_SCHEMA = "doc_id long, n_shingles long, set_a long, set_b long, signature binary"


def signatures(docs: DataFrame, forest: Forest, width: int) -> DataFrame:
    """One row per document: the size of its shingle set, two digests of the set and its MinHash signature."""
    n = forest.trees * forest.hashes

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(arrow_column(batch, "text")):
                sets, bounds = shingle_sets(texts, width)
                sizes = np.diff(bounds)
                filled = np.flatnonzero(sizes)
                inner = np.append(bounds[:-1][filled], len(sets))
                cells: list[bytes | None] = [None] * len(texts)
                digests = np.zeros((2, len(texts)), np.int64)
                if len(filled):
                    for i, row in zip(filled.tolist(), minhash(sets, inner, n).astype("<u4")):
                        cells[i] = row.tobytes()
                    for k in range(2):
                        digests[k, filled] = np.add.reduceat(mix(sets + _U(k + 1)), inner[:-1]).view(np.int64)
                yield pa.record_batch(
                    [arrow_column(batch, "doc_id").slice(texts.first, len(texts)), pa.array(sizes), pa.array(digests[0]),
                     pa.array(digests[1]), pa.array(cells, pa.binary())],
                    ["doc_id", "n_shingles", "set_a", "set_b", "signature"])

    return docs.mapInArrow(sign, SIGNATURE_SCHEMA)


def _tree_rows(signed: DataFrame, forest: Forest, trees: range) -> DataFrame:
    """Each signature once per tree: the hashes that order it there, and the last byte of all hashes.

    The first trees have hashes of their own; further ones put all hashes in an order of their own.
    """
    n = forest.trees * forest.hashes

    def plant(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = np.frombuffer(b"".join(arrow_column(batch, "signature").to_pylist()), "<u4").reshape(batch.num_rows, -1)
            sketch = pa.array([r.tobytes() for r in (rows & 255).astype(np.uint8)], pa.binary())
            for tree in trees:
                own = np.arange(tree * forest.hashes, (tree + 1) * forest.hashes) if tree < forest.trees else \
                    np.random.Generator(np.random.PCG64(tree)).permutation(n)[: forest.hashes]
                order = pa.array([r.tobytes() for r in rows[:, own].astype(">u4")], pa.binary())
                yield pa.record_batch([pa.array(np.full(len(rows), tree, np.int32)), arrow_column(batch, "doc_id"), order, sketch],
                                      ["tree", "doc_id", "order", "sketch"])

    return signed.select("doc_id", "signature").mapInArrow(plant, "tree int, doc_id long, order binary, sketch binary")


def _regions(signed: DataFrame, forest: Forest) -> DataFrame:
    """Members of all regions (part, doc_id, order, sketch), each as long as its prefix must be."""

    def at_depth(rows: DataFrame, depth: int) -> DataFrame:
        return rows.withColumn("part", F.xxhash64("tree", F.expr(f"substring(order, 1, {4 * depth})")))

    def crowds(rows: DataFrame) -> DataFrame:
        return staged(rows.groupBy("part").count().where(F.col("count") > forest.crowded).select("part"), "crowds")

    rows = at_depth(staged(_tree_rows(signed, forest, range(forest.trees)), "forest"), forest.prefix)
    crowded = crowds(rows)
    if crowded.isEmpty():
        return rows.select("part", "doc_id", "order", "sketch")
    parted = rows.join(crowded, "part", "left_semi").select("doc_id").distinct()
    more = _tree_rows(signed.join(parted, "doc_id", "left_semi"), forest, range(forest.trees, forest.trees + forest.more))
    settled = at_depth(staged(more, "more-trees"), forest.hashes)
    for depth in range(forest.prefix + 1, forest.hashes + 1):
        settled = settled.unionByName(rows.join(crowded, "part", "left_anti"))
        rows = at_depth(rows.join(crowded, "part", "left_semi"), depth)
        if depth == forest.hashes or (crowded := crowds(rows)).isEmpty():
            break
    return settled.unionByName(rows).select("part", "doc_id", "order", "sketch")


def _linked(members: DataFrame, size: int, links_within: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Links (a, b) that hold together what is linked in each part of members (part, doc_id, ...).

    `links_within` compares the members of each part in one task and links all
    of a component with its least member.  A part of more than `size` members is
    dealt out in blocks, each with the part's least member.  Members that are not
    linked with it are then compared with all blocks, so no link is lost.
    """
    large = staged(members.groupBy("part").agg(F.count("*").alias("n"), F.min("doc_id").alias("hub")).where(F.col("n") > size)
                   .select("part", "hub", F.ceil(F.col("n") / size).alias("blocks")), "large-groups")
    if large.isEmpty():
        return links_within(members)
    rest = [c for c in members.columns if c not in ("part", "doc_id")]
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks"))
    dealt = members.join(large, "part").withColumn("own", own)

    def blocks(rows: DataFrame, everywhere: Column) -> DataFrame:
        places = F.when(everywhere, F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).otherwise(F.array("own"))
        return rows.withColumn("place", F.explode(places)).select(F.xxhash64("part", "place").alias("part"), "doc_id", *rest)

    first = staged(links_within(members.join(large, "part", "left_anti").unionByName(blocks(dealt, F.col("doc_id") == F.col("hub")))), "first-links")
    by_hub = first.select(F.col("a").alias("doc_id"), F.col("b").alias("hub")).distinct().withColumn("held", F.lit(True))
    outside = dealt.select("part", "doc_id", "hub").join(by_hub, ["doc_id", "hub"], "left_anti").where("doc_id <> hub")
    outside = staged(outside.select("part", "doc_id").withColumn("outside", F.lit(True)), "outside")
    if outside.isEmpty():
        return first
    open_parts = dealt.join(outside.select("part").distinct(), "part", "left_semi").join(outside, ["part", "doc_id"], "left")
    return first.union(links_within(blocks(open_parts, F.coalesce("outside", F.lit(False)))))


def _stars(ids: np.ndarray, label: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links of all members of each component with the least of them."""
    least = np.full(len(ids), np.iinfo(np.int64).max)
    np.minimum.at(least, label, ids)
    tied = np.flatnonzero(least[label] != ids)
    return ids[tied], least[label[tied]]


def _likely_links(regions: DataFrame, forest: Forest, similarity: float) -> DataFrame:
    """Link members of a region whose sketches agree about as often as linked sets would."""
    n = forest.trees * forest.hashes
    least = n * (similarity - forest.slack * (similarity * (1 - similarity) / n) ** 0.5)

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_groups(batches, "part"):
            found = []
            ids = table["doc_id"].to_numpy()
            sketches = table["sketch"].combine_chunks()
            for i in np.flatnonzero(np.diff(bounds) > 1):
                lo, hi = int(bounds[i]), int(bounds[i + 1])
                own = np.frombuffer(b"".join(sketches[lo:hi].to_pylist()), np.uint8).reshape(hi - lo, n)
                # Neighbours in sorted order share the longest prefixes; runs of linked ones are families from the start.
                apart = np.append(True, (own[1:] == own[:-1]).sum(axis=1) < least)
                runs = np.flatnonzero(apart)[np.cumsum(apart) - 1]
                label = link_alike(hi - lo, lambda x, others: (own[others] == own[x]).sum(axis=1) >= least, runs)
                found.append(_stars(ids[lo:hi], label))
            if found:
                yield pa.record_batch([pa.array(np.concatenate(x)) for x in zip(*found)], ["a", "b"])

    return regions.repartition("part").sortWithinPartitions("part", "order").mapInArrow(link, "a long, b long")


def _confirmed_links(members: DataFrame, width: int, percent: int) -> DataFrame:
    """Exact components on full shingle sets within each `part`; members: part, doc_id, text."""

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_groups(batches, "part"):
            ids = table["doc_id"].to_numpy()
            sets: list[np.ndarray] = []
            for texts in text_slices(table["text"]):
                found, cut = shingle_sets(texts, width)
                sets += np.split(found, cut[1:-1])
            found = []
            for lo, hi in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
                found.append(_stars(ids[lo:hi], link_alike(hi - lo, _overlap_test(sets[lo:hi], percent))))
            yield pa.record_batch([pa.array(np.concatenate(x)) for x in zip(*found)], ["a", "b"])

    return members.repartition("part").sortWithinPartitions("part").mapInArrow(confirm, "a long, b long")


def _overlap_test(sets: list[np.ndarray], percent: int):
    """alike(i, others) for `link_alike`: 100 * intersection >= percent * union, counted on whole sets."""
    sizes = np.array([len(s) for s in sets])
    shingles, slot = np.unique(np.concatenate(sets), return_inverse=True)
    held = np.zeros(len(shingles) + 1, np.int64)
    bounds = np.concatenate([[0], np.cumsum(sizes)])

    def alike(item: int, others: np.ndarray) -> np.ndarray:
        held[slot[bounds[item] : bounds[item + 1]]] = 1
        near = np.flatnonzero((100 * np.minimum(sizes[others], sizes[item]) >= percent * np.maximum(sizes[others], sizes[item])))
        linked = np.zeros(len(others), bool)
        if len(near) * 4 > len(sets):  # most of the group: one pass over everything
            shared = np.add.reduceat(held[slot], bounds[:-1])[others[near]]
        else:
            shared = np.array([held[slot[bounds[o] : bounds[o + 1]]].sum() for o in others[near].tolist()], np.int64)
        linked[near] = 100 * shared >= percent * (sizes[item] + sizes[others[near]] - shared)
        held[slot[bounds[item] : bounds[item + 1]]] = 0
        return linked

    return alike


def near_copy_groups(docs: DataFrame, percent: int = 85, width: int = 3, forest: Forest = Forest()) -> DataFrame:
    """Group docs (doc_id, text) linked by 100 * intersection >= percent * union of their shingle sets.

    Returns one row per document: doc_id, n_shingles (the size of its set),
    component_id (the least doc_id that links lead to, its own included) and
    kept (whether it is that document).  Null, empty and blank texts have an
    empty set and no links.  Equal texts are linked.  Rows that share a doc_id
    count as one document for links; a row without doc_id has none and is
    kept.  An empty table gives an empty result.  Other columns are not read.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    signed = staged(signatures(docs, forest, width), "signatures")
    same = ["n_shingles", "set_a", "set_b"]
    linkable = signed.where("n_shingles > 0 and doc_id is not null")
    leaders = staged(linkable.groupBy(*same).agg(F.min("doc_id").alias("leader")), "leaders")
    firsts = linkable.join(leaders.withColumnRenamed("leader", "doc_id"), ["doc_id", *same], "left_semi").dropDuplicates(["doc_id", *same])
    likely = _linked(_regions(firsts, forest), forest.block, lambda rows: _likely_links(rows, forest, percent / 100))
    families = staged(components(likely), "families")
    texts = docs.join(families, F.col("doc_id") == F.col("node")).select(F.col("component").alias("part"), "doc_id", "text")
    linked = components(_linked(texts, forest.block, lambda rows: _confirmed_links(rows, width, percent)))
    named = linked.select(F.col("node").alias("leader"), "component")
    groups = leaders.join(named, "leader", "left").select(*same, F.coalesce("component", "leader").alias("component"))
    return signed.select("doc_id", *same).join(groups, same, "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("doc_id").isNull() | (F.col("n_shingles") == 0), F.col("doc_id")).otherwise(F.col("component")).alias("component_id")) \
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def near_copies_of_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Near-copy groups of all `documents`: three-word shingles, similarity 0.85."""
    return near_copy_groups(spark.read.parquet(table_path(folder, "documents")))
