"""Ranked lexical search: the best documents of a large corpus for each of many items.

Every document is cut down to the terms that some item asks for.  These short
vectors, each with its most frequent terms first, go into a tree in which vectors
with equal beginnings share a path.  A node knows, for every term, the greatest
count in any document below it, and the smallest length measure.  What a
document with both would score is a bound for all of them, so the search for an
item goes down the most promising path first and leaves out each branch that
cannot reach the item's tenth-best document so far.

Each task builds trees of its own documents and gives its best ones for every
item.  The statistics that scores depend on are counted over all documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lpretain.llm.staging import staged
from lpretain.llm.textwords import FOLDED_CODES, Texts, arrow_column, blobs, range_hashes, runs, text_slices
from lpretain.sources.landed import table_path

_U = np.uint64
_TERM = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])

#: Items searched for in one pass over the documents, and those that share one tree.
PASS_ITEMS, TREE_ITEMS = 20_000, 400
#: Documents of one tree, and those that a node without branches may hold.
TREE_DOCS, LEAF_DOCS = 20_000, 48
SCALE = 1_000_000_000


def terms_of(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the terms (runs of letters, digits and characters beyond ASCII; A-Z as a-z) and each text's first term."""
    words = runs(_TERM[texts.data], texts)
    return range_hashes(FOLDED_CODES[texts.data], words.starts, words.ends), words.bounds


def _postings(texts: Texts, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Per text its number of terms and first posting; per posting the term's place in the sorted vocabulary, and its count."""
    hashes, bounds = terms_of(texts)
    slot = np.minimum(np.searchsorted(vocabulary, hashes), max(len(vocabulary) - 1, 0))
    known = np.flatnonzero(vocabulary[slot] == hashes) if len(vocabulary) else np.empty(0, np.int64)
    owner = np.searchsorted(bounds, known, "right") - 1
    keys, counts = np.unique(owner * max(len(vocabulary), 1) + slot[known], return_counts=True)
    owner, term = np.divmod(keys, max(len(vocabulary), 1))
    return np.diff(bounds), np.searchsorted(owner, np.arange(len(texts) + 1)), term, counts


VECTORS = "doc_id long, n long, terms binary, counts binary"


def _vectors(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """Each document's number of terms, and the counts of those in the vocabulary."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(arrow_column(batch, "text")):
                sizes, firsts, term, counts = _postings(texts, shared.value)
                yield pa.record_batch([arrow_column(batch, "doc_id").slice(texts.first, len(texts)), pa.array(sizes),
                                       blobs(term.astype("<i4"), firsts), blobs(counts.astype("<i4"), firsts)], ["doc_id", "n", "terms", "counts"])

    return docs.mapInArrow(count, VECTORS)


def _document_frequency(vectors: DataFrame, size: int) -> np.ndarray:
    """In how many documents each term of the vocabulary occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            total += np.bincount(np.frombuffer(b"".join(arrow_column(batch, "terms").to_pylist()), "<i4"), minlength=size)
        held = np.flatnonzero(total)
        yield pa.record_batch([pa.array(held), pa.array(total[held])], ["term", "df"])

    found = vectors.select("terms").mapInArrow(count, "term long, df long").groupBy("term").agg(F.sum("df").alias("df")).toArrow()
    df = np.zeros(size, np.int64)
    df[found["term"].to_numpy()] = found["df"].to_numpy()
    return df


class Items(NamedTuple):
    """What is searched for: each item's terms and their weights, times their number in the item."""

    ids: np.ndarray
    bounds: np.ndarray
    terms: np.ndarray
    weights: np.ndarray


def saturation(counts: np.ndarray, m: np.ndarray) -> np.ndarray:
    """What a term's weight is multiplied by; it grows with the count and falls with m, the length measure."""
    return SCALE * counts // (1000 * counts + 8 * m)


class DocumentTree:
    """Documents as paths of their terms, most frequent first.

    Node 0 is the root.  The children of a node lie next to each other, and a node
    without children holds at most LEAF_DOCS documents, or several with equal terms.
    """

    def __init__(self, ids: np.ndarray, m: np.ndarray, firsts: np.ndarray, terms: np.ndarray, counts: np.ndarray, size: int):
        """Document i has the postings firsts[i]:firsts[i + 1], in order of terms; term 0 is the most frequent of `size`."""
        # Documents in order of their paths, so that those below a node are neighbours.
        width = int(np.diff(firsts).max(initial=0))
        paths = np.full((len(ids), width + 1), size, np.int32)
        owner = np.repeat(np.arange(len(ids)), np.diff(firsts))
        paths[owner, np.arange(len(terms)) - firsts[owner]] = terms
        order = np.lexsort(paths.T[::-1]) if width else np.arange(len(ids))
        place = np.empty(len(ids), np.int64)
        place[order] = np.arange(len(ids))
        paths = paths[order]
        self.ids, self.m = ids[order], m[order]
        by_place = np.argsort(place[owner], kind="stable")
        self.terms, counts = terms[by_place], counts[by_place]
        self.firsts = np.concatenate([[0], np.cumsum(np.diff(firsts)[order])])
        self.gains = saturation(counts, np.repeat(self.m, np.diff(self.firsts)))
        self.children: list[tuple[int, int]] = [(0, 0)]
        self.spans = [(0, len(ids))]
        depth, node = [0], 0
        while node < len(self.spans):
            low, high = self.spans[node]
            level = depth[node]
            while high - low > LEAF_DOCS and level <= width and paths[low, level] == paths[high - 1, level]:
                level += 1  # a stretch without branches
            if high - low > LEAF_DOCS and level <= width:
                cuts = [low, *(low + 1 + np.flatnonzero(np.diff(paths[low:high, level]))).tolist(), high]
                cuts = _joined(cuts)
                self.children[node] = len(self.spans), len(self.spans) + len(cuts) - 1
                self.spans += zip(cuts, cuts[1:])
                depth += [level + (paths[a, level] == paths[b - 1, level]) for a, b in zip(cuts, cuts[1:])]
                self.children += [(0, 0)] * (len(cuts) - 1)
            node += 1
        # For each term and node, the gain of the greatest count with the smallest m below the node.
        self.bounds = np.zeros((size, len(self.spans)), np.int32)
        for node, (low, high) in enumerate(self.spans):
            if high > low:
                own = slice(self.firsts[low], self.firsts[high])
                most = np.zeros(size, np.int64)
                np.maximum.at(most, self.terms[own], counts[own])
                self.bounds[:, node] = saturation(most, self.m[low:high].min())

    def search(self, terms: np.ndarray, weights: np.ndarray, best: list[tuple[int, int]], k: int) -> list[tuple[int, int]]:
        """The k best of `best` and of this tree's documents, as (-score, doc_id) in ascending order."""
        of_term = np.zeros(len(self.bounds), np.int64)
        of_term[terms] = weights
        open_nodes = [(0, 0)]
        while open_nodes:
            bound, node = open_nodes.pop()
            if len(best) == k and node and bound < -best[-1][0]:
                continue
            begin, end = self.children[node]
            if begin < end:
                reach = weights @ self.bounds[terms, begin:end]
                order = np.argsort(reach, kind="stable")  # the most promising branch comes off the stack first
                order = order[reach[order] > 0]
                open_nodes += zip(reach[order].tolist(), (begin + order).tolist())
                continue
            low, high = self.spans[node]
            own = slice(self.firsts[low], self.firsts[high])
            sums = np.concatenate([[0], np.cumsum(of_term[self.terms[own]] * self.gains[own])])
            scores = np.diff(sums[self.firsts[low : high + 1] - self.firsts[low]])
            good = np.flatnonzero(scores >= (-best[-1][0] if len(best) == k else 1))
            if len(good):
                best = sorted([*best, *zip((-scores[good]).tolist(), self.ids[low + good].tolist())])[:k]
        return best


def _joined(cuts: list[int]) -> list[int]:
    """Neighbouring branches put together while they hold at most LEAF_DOCS documents."""
    kept = [cuts[0]]
    for cut, following in zip(cuts[1:], cuts[2:]):
        if following - kept[-1] > LEAF_DOCS:
            kept.append(cut)
    return [*kept, cuts[-1]]


def _searcher(shared, total_terms: int, documents: int, k: int):
    """Best documents of a task for each item; shared: the new number of each term, and the items in groups that share a tree."""

    def grow(rows: list[pa.RecordBatch], best: dict[int, list]) -> None:
        number, items = shared.value
        table = pa.Table.from_batches(rows)
        ids, n = table["doc_id"].to_numpy(), table["n"].to_numpy()
        m = 25 + 75 * n * documents // total_terms
        cells = table["terms"].to_pylist()
        firsts = np.concatenate([[0], np.cumsum([len(c) // 4 for c in cells])]).astype(np.int64)
        terms, counts = (np.frombuffer(b"".join(c), "<i4").astype(np.int64) for c in (cells, table["counts"].to_pylist()))
        owner, terms = np.repeat(np.arange(len(ids)), np.diff(firsts)), number[terms]
        order = np.lexsort((terms, owner))
        terms, counts = terms[order], counts[order]
        for group in items:
            used = np.unique(group.terms)
            own = np.minimum(np.searchsorted(used, terms), len(used) - 1)
            held = np.flatnonzero(used[own] == terms)
            docs, docs_of = np.unique(owner[held], return_inverse=True)
            if not len(docs):
                continue
            tree = DocumentTree(ids[docs], m[docs], np.searchsorted(docs_of, np.arange(len(docs) + 1)), own[held], counts[held], len(used))
            asked = np.searchsorted(used, group.terms)
            for i, item in enumerate(group.ids.tolist()):
                part = slice(group.bounds[i], group.bounds[i + 1])
                best[item] = tree.search(asked[part], group.weights[part], best.get(item, []), k)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[int, list[tuple[int, int]]] = {}
        rows: list[pa.RecordBatch] = []
        for batch in batches:
            for start in range(0, batch.num_rows, TREE_DOCS):
                part = batch.slice(start, TREE_DOCS)
                if sum(b.num_rows for b in rows) + part.num_rows > TREE_DOCS:
                    grow(rows, best)
                    rows = []
                rows.append(part)
        if rows:
            grow(rows, best)
        found = [(item, doc, -score) for item, own in best.items() for score, doc in own]
        if found:
            yield pa.record_batch([pa.array(c, pa.int64()) for c in zip(*found)], ["item_id", "doc_id", "score"])

    return search


def best_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The k documents (doc_id, text) that score highest for each item (item_id, text), whole texts on both sides.

    Terms are maximal runs of letters, digits and characters beyond ASCII, with
    A-Z as a-z.  N counts the documents with terms, L all their terms, n those of
    one document, df the documents with a term, tf its number in the document.  A
    term weighs w = floor(1000 ln((2 N + 2) / (2 df + 1))); with
    m = 25 + 75 n N div L, a document scores the sum, over the item's terms with
    their repeats, of w (10^9 tf div (1000 tf + 8 m)).

    Returns item_id, rank (from 1), doc_id and score for scores above 0, equal
    ones by ascending doc_id.  Null and empty texts have no terms.  Rows without
    an id take no part.  Repeated rows of a document each count and can each be
    found; of rows that share an item_id, the one with the least text counts.  An
    empty table on either side gives no rows, and other columns are not read.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).where("doc_id is not null")
    items = staged(items.where("item_id is not null and text is not null").groupBy(F.col("item_id").cast("long").alias("item_id"))
                   .agg(F.min(F.col("text").cast("string")).alias("text")), "items")
    passes = -(-items.count() // PASS_ITEMS)
    found = spark.createDataFrame([], "item_id long, doc_id long, score long")
    for turn in range(passes):
        asked = items.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == turn).orderBy("item_id").toArrow()
        hashes = [own for texts in text_slices(asked["text"]) for own in np.split(*_with_inner_bounds(terms_of(texts)))]
        vocabulary = np.unique(np.concatenate(hashes or [np.empty(0, _U)]))
        vectors = staged(_vectors(docs, vocabulary).where("n > 0"), "vectors")
        documents, total_terms = vectors.agg(F.count("*"), F.sum("n")).first()
        if not documents or not len(vocabulary):
            continue
        df = _document_frequency(vectors, len(vocabulary))
        # From here on, terms are numbered by falling frequency.
        order = np.argsort(-df, kind="stable")
        number = np.empty(len(order), np.int64)
        number[order] = np.arange(len(order))
        weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * d + 1))) for d in df[order].tolist()])
        groups = []
        for first in range(0, len(hashes), TREE_ITEMS):
            own = [np.unique(number[np.searchsorted(vocabulary, h)], return_counts=True) for h in hashes[first : first + TREE_ITEMS]]
            terms, repeats = (np.concatenate(x) for x in zip(*own))
            groups.append(Items(asked["item_id"].to_numpy()[first : first + TREE_ITEMS], np.cumsum([0, *(len(t) for t, _ in own)]), terms, weights[terms] * repeats))
        shared = spark.sparkContext.broadcast((number, [g for g in groups if len(g.terms)]))
        found = found.union(vectors.mapInArrow(_searcher(shared, total_terms, documents, k), found.schema))
    best = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def _with_inner_bounds(terms: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    return terms[0], terms[1][1:-1]


def best_documents_for_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best `documents` for each item of `benchmark`."""
    return best_documents(*(spark.read.parquet(table_path(folder, n)) for n in ("documents", "benchmark")))
