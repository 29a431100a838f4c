"""Benchmark items that leaked into training texts.

The items form a BM25 inverted index.  Every passage of every document is a
query, and all items that score at least a given share of what they would
score against themselves are found.  Items lie in blocks, and each term knows
its greatest score in each block.  As in block-max WAND, a block is only
opened for a passage whose terms could reach the threshold there.  What is
found must then reach the threshold, and share enough words with both the
question and the answer, within a span twice as long as the item.

Passages are two cells of words long and start at every cell, where a cell is
twice as long as the longest item, so each such span lies wholly in some
passage.  Items of very different lengths lie in different indexes.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lpretain.llm.textwords import FOLDED_CODES, Texts, arrow_column, range_hashes, runs, text_slices
from lpretain.sources.landed import table_path

_U = np.uint64
_WORD = np.zeros(256, bool)
_WORD[[b for b in range(256) if chr(b).isascii() and chr(b).isalnum() or b >= 128]] = True

#: Items in one index, and indexes searched in one pass over the documents, so what tasks hold stays bounded.
MAX_ITEMS = 2048
INDEXES = 8
BLOCK = 16
#: How many times as long as its shortest item the longest item of an index may be.
LENGTHS = 8
#: Words of the span in which an item is looked for, for each word of the item.
SPAN = 2


def terms_of(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the terms (runs of letters and digits, in lower case) and each text's first term."""
    words = runs(_WORD[texts.data], texts)
    return range_hashes(FOLDED_CODES[texts.data], words.starts, words.ends), words.bounds


class Index(NamedTuple):
    """BM25 scores of terms in items, as shares of each item's score against itself."""

    items: np.ndarray  # item ids
    terms: np.ndarray  # sorted term hashes
    filter: np.ndarray  # for each leading 20 bits, whether a term has them
    block_best: np.ndarray  # terms x blocks: greatest score of a term in a block
    blocks: list[tuple[np.ndarray, np.ndarray]]  # of each block, its terms and their scores (terms x items)
    bounds: np.ndarray  # each item's first posting
    postings: np.ndarray  # term numbers, item by item
    scores: np.ndarray
    in_question: np.ndarray
    in_answer: np.ndarray
    spans: np.ndarray  # words within which each item must be found
    cell: int


def build_index(items: np.ndarray, questions: pa.Array, answers: pa.Array, frequency: dict[int, int], total: int,
                average: float, k1: float = 1.2, b: float = 0.75) -> Index:
    """Index items by the terms of question and answer; frequency and average are over the whole benchmark."""
    parts = []
    for column in (questions, answers):
        found = [terms_of(t) for t in text_slices(column)]
        parts.append([x for hashes, bounds in found for x in np.split(hashes, bounds[1:-1])])
    terms = np.unique(np.concatenate([x for p in parts for x in p] or [np.empty(0, _U)]))
    idf = np.array([np.log(1 + (total - frequency[t] + 0.5) / (frequency[t] + 0.5)) for t in terms.tolist()])
    postings, scores, asked, answered, sizes, spans = [], [], [], [], [], []
    block_best = np.zeros((len(terms), max(-(-len(items) // BLOCK), 1)), np.float32)
    for i, (question, answer) in enumerate(zip(*parts)):
        length = len(question) + len(answer)
        spans.append(SPAN * max(length, 1))
        own, counts = np.unique(np.concatenate([question, answer]), return_counts=True)
        at = np.searchsorted(terms, own)
        score = idf[at] * counts * (k1 + 1) / (counts + k1 * (1 - b + b * length / average))
        score = score / score.sum() if len(score) else score
        postings.append(at)
        scores.append(score)
        asked.append(np.isin(own, question))
        answered.append(np.isin(own, answer))
        sizes.append(len(own))
        block_best[at, i // BLOCK] = np.maximum(block_best[at, i // BLOCK], score)
    leading = np.zeros(1 << 20, bool)
    leading[(terms >> _U(44)).astype(np.int64)] = True
    joined = [np.concatenate(x) if x else np.empty(0) for x in (postings, scores, asked, answered)]
    blocks = []
    for k in range(0, len(items), BLOCK):
        own = np.unique(np.concatenate(postings[k : k + BLOCK]))
        table = np.zeros((len(own), BLOCK), np.float32)
        for i in range(k, min(k + BLOCK, len(items))):
            table[np.searchsorted(own, postings[i]), i - k] = scores[i]
        blocks.append((own, table))
    return Index(items, terms, leading, block_best, blocks, np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64), joined[0].astype(np.int64),
                 joined[1], joined[2].astype(bool), joined[3].astype(bool), np.array(spans), max(spans, default=1))


def search(index: Index, hashes: np.ndarray, bounds: np.ndarray, threshold: float, overlap: float) -> list[tuple[int, int, float, float, float]]:
    """(text, item, score, question overlap, answer overlap) of every leaked item, by its best span, in texts given by `terms_of`."""
    at = np.flatnonzero(index.filter[(hashes >> _U(44)).astype(np.int64)])
    slot = np.minimum(np.searchsorted(index.terms, hashes[at]), len(index.terms) - 1)
    real = index.terms[slot] == hashes[at]
    at, slot = at[real], slot[real]
    if not len(at):
        return []
    owner = np.searchsorted(bounds, at, "right") - 1
    words = at, slot
    cells = np.diff(bounds) // index.cell + 1
    first = np.cumsum(cells) - cells
    cell = first[owner] + (at - bounds[owner]) // index.cell
    key = np.unique(cell * len(index.terms) + slot)  # a term counts once however often a cell repeats it
    cell, slot = np.divmod(key, len(index.terms))
    starts = np.flatnonzero(np.diff(cell, prepend=-1))
    reach = np.zeros((int(cells.sum()) + 1, index.block_best.shape[1]), np.float32)
    reach[cell[starts]] = np.add.reduceat(index.block_best[slot], starts, axis=0)
    text_of = np.repeat(np.arange(len(cells)), cells)
    more = np.append(text_of[1:] == text_of[:-1], False)  # the next cell belongs to the same text
    best: dict[tuple[int, int], tuple[float, float, float]] = {}
    cuts = np.searchsorted(cell, np.arange(len(text_of) + 2))
    present = np.zeros(len(index.terms), bool)
    for passage, item in _within_reach(index, cell, slot, reach, more, threshold - 1e-4):
        terms = slot[cuts[passage] : cuts[passage + 1 + int(more[passage])]]
        present[terms] = True
        own = slice(int(index.bounds[item]), int(index.bounds[item + 1]))
        found = present[index.postings[own]]
        present[terms] = False
        score = float(index.scores[own] @ found)
        shares = [float(found[part[own]].mean()) if part[own].any() else 1.0 for part in (index.in_question, index.in_answer)]
        if score >= threshold and min(shares) >= overlap:
            text = int(text_of[passage])
            start = bounds[text] + (passage - first[text]) * index.cell
            lo, hi = np.searchsorted(words[0], [start, min(start + 2 * index.cell, bounds[text + 1])])
            if values := _best_span(index, item, words[0][lo:hi], words[1][lo:hi], threshold, overlap):
                best[text, item] = max(best.get((text, item), values), values)
    return [(t, int(index.items[i]), *values) for (t, i), values in sorted(best.items())]


def _best_span(index: Index, item: int, places: np.ndarray, slots: np.ndarray, threshold: float, overlap: float) -> tuple[float, float, float] | None:
    """Score and overlaps of the best span that an item is found in, or None; places and slots are a passage's terms."""
    own = slice(int(index.bounds[item]), int(index.bounds[item + 1]))
    postings = index.postings[own]
    term = np.minimum(np.searchsorted(postings, slots), len(postings) - 1)
    mine = postings[term] == slots
    places, term = places[mine].tolist(), term[mine].tolist()
    gains = np.stack([index.scores[own], index.in_question[own], index.in_answer[own]], 1)
    asked, answered = int(gains[:, 1].sum()), int(gains[:, 2].sum())
    gains = gains.tolist()
    held, score, in_question, in_answer, begin, best = [0] * len(postings), 0.0, 0, 0, 0, None
    for place, t in zip(places, term):
        while places[begin] <= place - index.spans[item]:
            gone = term[begin]
            held[gone] -= 1
            if not held[gone]:
                score, in_question, in_answer = score - gains[gone][0], in_question - gains[gone][1], in_answer - gains[gone][2]
            begin += 1
        held[t] += 1
        if held[t] == 1:
            score, in_question, in_answer = score + gains[t][0], in_question + gains[t][1], in_answer + gains[t][2]
            shares = in_question / asked if asked else 1.0, in_answer / answered if answered else 1.0
            if score >= threshold - 1e-9 and min(shares) >= overlap:
                best = max(best or (0.0, 0.0, 0.0), (round(score, 12), *shares))
    return best


def _within_reach(index: Index, cell: np.ndarray, slot: np.ndarray, reach: np.ndarray, more: np.ndarray,
                  threshold: float) -> Iterator[tuple[int, int]]:
    """Passages and items whose terms could reach the threshold; only blocks that could are opened."""
    place = np.full(len(index.terms), -1)
    hopeful = reach[:-1] + reach[1:] * more[:, None] >= threshold
    for k in np.flatnonzero(hopeful.any(axis=0)).tolist():
        passages = np.flatnonzero(hopeful[:, k])
        wanted = np.zeros(len(reach), bool)
        wanted[passages] = True
        wanted[passages + 1] = True
        own, table = index.blocks[k]
        place[own] = np.arange(len(own))
        rows = np.flatnonzero(wanted[cell] & (place[slot] >= 0))
        starts = np.flatnonzero(np.diff(cell[rows], prepend=-1))
        items = np.zeros((len(reach), BLOCK), np.float32)
        items[cell[rows[starts]]] = np.add.reduceat(table[place[slot[rows]]], starts, axis=0)
        place[own] = -1
        passage, item = np.nonzero(items[passages] + items[passages + 1] * more[passages, None] >= threshold)
        yield from zip(passages[passage].tolist(), (item + k * BLOCK).tolist())


def _questions_and_answers(items: DataFrame) -> DataFrame:
    """Items with columns question and answer; of a plain text, the last sentence is the answer."""
    if {"question", "answer"} <= set(items.columns):
        question, answer = F.col("question"), F.col("answer")
    else:
        answer = F.regexp_extract("text", r"(?s)[.!?]\s+([^.!?]+[.!?]*\s*)$", 1)
        question = F.expr("substring(text, 1, length(text) - length(answer))")
        items = items.withColumn("answer", answer)
        answer = F.col("answer")
    parts = items.select(F.col("item_id").cast("long").alias("item_id"), F.coalesce(question, F.lit("")).alias("question"),
                         F.coalesce(answer, F.lit("")).alias("answer"))
    return parts.where("item_id is not null and length(question) + length(answer) > 0")


def leaked_items(docs: DataFrame, items: DataFrame, threshold: float = 0.5, overlap: float = 0.8) -> DataFrame:
    """Every pair of a document (doc_id, text) and an item (item_id, text or question and answer) that it contains.

    A pair needs `threshold` of the item's BM25 score against itself and the
    share `overlap` of the distinct words of both question and answer, within
    a span twice as long as the item.  Returns doc_id, item_id, score,
    question_overlap and answer_overlap of the best span.  Null and empty texts and items match
    nothing, nor do items without a letter or digit; repeated rows each give
    their pairs; without documents or items the result is empty.  Other columns
    are not read.
    """
    parts = _questions_and_answers(items)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            both = pa.compute.binary_join_element_wise(arrow_column(batch, "question"), arrow_column(batch, "answer"), " ")
            for texts in text_slices(both):
                hashes, bounds = terms_of(texts)
                for own in np.split(hashes, bounds[1:-1]):
                    own, counts = np.unique(own, return_counts=True)
                    yield pa.record_batch([pa.array(own.view(np.int64)), pa.array(counts)], ["term", "n"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).where("text is not null")
    schema = "doc_id long, item_id long, score double, question_overlap double, answer_overlap double"
    n_items = parts.count()
    if not n_items:
        return docs.sparkSession.createDataFrame([], schema)
    terms = parts.mapInArrow(count, "term long, n long").groupBy("term").agg(F.count("*").alias("items"), F.sum("n").alias("n"))
    total = terms.agg(F.sum("n")).first()[0]
    if not total:  # nothing but punctuation
        return docs.sparkSession.createDataFrame([], schema)
    average = total / n_items

    def index_of(own: DataFrame) -> Index:
        table = own.orderBy("item_id").toArrow()
        used = own.mapInArrow(count, "term long, n long").select("term").distinct()
        counts = terms.join(used, "term").select("term", "items").toArrow()
        frequency = dict(zip(counts["term"].to_numpy().view(_U).tolist(), counts["items"].to_pylist()))
        return build_index(table["item_id"].to_numpy(), table["question"].combine_chunks(), table["answer"].combine_chunks(),
                           frequency, n_items, average)

    found = None
    for shards in batched(_shards(parts), INDEXES):
        shared = [docs.sparkSession.sparkContext.broadcast(index_of(own)) for own in shards]
        hits = rows.mapInArrow(_searcher(shared, threshold, overlap), schema)
        found = hits if found is None else found.union(hits)
    return found


def _shards(parts: DataFrame) -> Iterator[DataFrame]:
    """The items of each index: of similar length, and about MAX_ITEMS at most."""
    size = F.octet_length("question") + F.octet_length("answer")
    classes: list[list[int]] = []  # shortest, longest, items
    # One row per power of the twelfth root of two, so only a few hundred however many items there are.
    sizes = parts.groupBy(F.floor(12 * F.log2(size)).alias("step")).agg(F.min(size).alias("low"), F.max(size).alias("high"), F.count("*").alias("n")) \
        .select("low", "high", "n")
    for low, high, count in sizes.orderBy("low").collect():
        if classes and high <= LENGTHS * classes[-1][0]:
            classes[-1][1:] = high, classes[-1][2] + count
        else:
            classes.append([low, high, count])
    for low, high, count in classes:
        shards = -(-count // MAX_ITEMS)
        for shard in range(shards):
            yield parts.where(size.between(low, high) & (F.pmod(F.xxhash64("item_id"), F.lit(shards)) == shard))


def _searcher(shared: list[Broadcast], threshold: float, overlap: float):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = arrow_column(batch, "doc_id")
            for texts in text_slices(arrow_column(batch, "text"), 1 << 19):
                hashes, bounds = terms_of(texts)
                for index in shared:
                    if hits := search(index.value, hashes, bounds, threshold, overlap):
                        text, *columns = zip(*hits)
                        yield pa.record_batch([ids.take(pa.array([texts.first + t for t in text])), *map(pa.array, columns)],
                                              ["doc_id", "item_id", "score", "question_overlap", "answer_overlap"])

    return find


def leaks_in_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Items of `benchmark` that `documents` contain."""
    return leaked_items(*(spark.read.parquet(table_path(folder, n)) for n in ("documents", "benchmark")))
