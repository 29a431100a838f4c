"""Connected components of a graph that lies in a DataFrame of links."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lpretain.llm.staging import staged


def _towards_least(links: DataFrame, downward: bool) -> DataFrame:
    """Link neighbours of each node to the least node around it: greater neighbours, or the others and the node itself."""
    if downward:
        around = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other"))
    else:
        around = links.select(F.col("a").alias("node"), F.col("b").alias("other")) \
            .union(links.select(F.col("b").alias("node"), F.col("a").alias("other")))
    least = around.groupBy("node").agg(F.min("other").alias("low")).select("node", F.least("node", "low").alias("low"))
    moved = around.join(least, "node")
    if downward:
        moved = moved.select(F.col("other").alias("a"), F.col("low").alias("b")) \
            .union(least.select(F.col("node").alias("a"), F.col("low").alias("b")))
    else:
        moved = moved.where("other > node").select(F.col("other").alias("a"), F.col("low").alias("b"))
    return moved.where("a <> b").distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, component) of every node with a link in links (a, b); a component is named by its least node.

    Links are replaced by links to ever smaller nodes, in turn from greater
    and from smaller neighbours, until only stars around the least nodes are
    left.  That takes a number of passes that grows with the logarithm of the
    number of nodes.  Links with a null end count for nothing.
    """
    links = staged(links.where("a <> b").select(F.col("a").cast("long").alias("a"), F.col("b").cast("long").alias("b")).distinct(), "links")
    before = None
    while True:
        size = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % (1 << 40))).first()
        if size == before or not size[0]:
            break
        before = size
        links = staged(_towards_least(_towards_least(links, downward=False), downward=True), "links")
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")) \
        .union(links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())


def link_alike(count: int, alike, known: np.ndarray | None = None, hubs: int = 8) -> np.ndarray:
    """Exact components of `count` items where alike(i, others) tells which others are linked with item i.

    `known` labels components found before; a label is the place of one of its items.

    Items of the largest component need no comparison of their own, because
    every item outside it is compared with all others.  So a group held
    together by a few hubs takes few comparisons, and no pair is missed.
    """
    label, done = np.arange(count) if known is None else known.copy(), np.zeros(count, bool)
    everyone = np.arange(count)
    for turn in range(count):
        sizes = np.bincount(label, minlength=count)
        largest = int(np.argmax(sizes))
        open_items = np.flatnonzero(~done & (label != largest)) if turn >= hubs or sizes[largest] == 1 else np.flatnonzero(~done)
        if not len(open_items):
            break
        item = int(open_items[0])
        done[item] = True
        others = everyone[label != label[item]]
        if len(others):
            joined = np.unique(np.append(label[others[alike(item, others)]], label[item]))
            label[np.isin(label, joined)] = joined[0]
    return label
