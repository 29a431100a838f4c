"""Toxicity by a chain of linear classifiers.

Categories are predicted one after another, each by a logistic model over the
words of a text and the probabilities of the categories before it.  While
learning, those probabilities come from models that did not see the row
(out-of-fold), so later models do not trust earlier ones more than they should.

Where labels only say that a text is toxic, the earlier categories are kinds of
abuse found among the flagged texts: groups that share their telling words.

Words are runs of letters in lower case, and their first letters are features
too, since many abusive words are compounds of one stem.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lpretain.llm.quality import bounded_sample
from lpretain.llm.staging import staged
from lpretain.llm.textwords import FOLDED_CODES, Texts, arrow_column, mix, range_hashes, runs, text_slices
from lpretain.sources.landed import table_path

_U = np.uint64
#: Labelled rows that the models are fitted on at most; more are thinned by a hash of their id.
MAX_LABELLED = 20_000
#: Word features kept, by how much they tell about any category.
VOCABULARY = 4096
#: Standard deviations that a feature's count in some category must be off to be kept.
LEAST_TELLING = 3.5
STEM_BYTES = 6
FOLDS = 5

_LETTERS = np.zeros(256, bool)
_LETTERS[[b for b in range(256) if chr(b).isascii() and chr(b).isalpha() or b >= 128]] = True


def word_features(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Text index and hash of every word and of every longer word's stem."""
    words = runs(_LETTERS[texts.data], texts)
    codes, owner = FOLDED_CODES[texts.data], words.owners()
    long_words = np.flatnonzero(words.ends - words.starts > STEM_BYTES)
    stems = range_hashes(codes, words.starts[long_words], words.starts[long_words] + STEM_BYTES)
    return np.concatenate([owner, owner[long_words]]), np.concatenate([range_hashes(codes, words.starts, words.ends), mix(stems)])


def _distinct(owner: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((values, owner))
    owner, values = owner[order], values[order]
    fresh = np.ones(len(owner), bool)
    fresh[1:] = (owner[1:] != owner[:-1]) | (values[1:] != values[:-1])
    return owner[fresh], values[fresh]


class Linear(NamedTuple):
    weights: np.ndarray
    bias: float

    def probability(self, rows: np.ndarray, columns: np.ndarray, n: int, earlier: np.ndarray) -> np.ndarray:
        """For n texts that have features (rows[i], columns[i]) and `earlier` probabilities."""
        words = len(self.weights) - earlier.shape[1]
        total = np.bincount(rows, self.weights[columns], n) + earlier @ self.weights[words:] + self.bias
        return 1 / (1 + np.exp(-np.clip(total, -40, 40)))


def fit_linear(rows: np.ndarray, columns: np.ndarray, width: int, earlier: np.ndarray, labels: np.ndarray,
               decay: float = 1e-4, tolerance: float = 1e-6) -> Linear:
    """Logistic regression on the words present and the earlier probabilities, fitted until its gradient is below `tolerance`.

    Newton's method, with each step solved by conjugate gradients, so the curvature is never written out.
    """
    n, size = len(labels), width + earlier.shape[1]
    share = (labels.sum() + 0.5) / (n + 1)
    theta = np.append(np.zeros(size), np.log(share / (1 - share)))
    shrink = np.append(np.full(size, decay), 1e-9)

    def product(v: np.ndarray) -> np.ndarray:
        return np.bincount(rows, v[columns], n) + earlier @ v[width:size] + v[size]

    def gathered(v: np.ndarray) -> np.ndarray:
        return np.concatenate([np.bincount(columns, v[rows], width), v @ earlier, [v.sum()]]) / n

    def loss(t: np.ndarray) -> float:
        z = product(t)
        return float((np.logaddexp(0, z) - labels * z).mean() + (shrink * t * t).sum() / 2)

    while n:
        p = 1 / (1 + np.exp(-np.clip(product(theta), -40, 40)))
        gradient = gathered(p - labels) + shrink * theta
        if np.abs(gradient).max() < tolerance:
            break
        curvature = p * (1 - p)
        step, rest = np.zeros(size + 1), -gradient
        towards, left = rest.copy(), rest @ rest
        goal = left * min(0.25, left**0.5)
        while left > goal:
            bent = gathered(curvature * product(towards)) + shrink * towards
            reach = left / (towards @ bent)
            step += reach * towards
            rest -= reach * bent
            left, before = rest @ rest, left
            towards = rest + left / before * towards
        scale, now = 1.0, loss(theta)
        while loss(theta + scale * step) > now + 1e-4 * scale * (gradient @ step) and scale > 1e-6:
            scale /= 2
        theta = theta + scale * step
        if scale <= 1e-6:  # as near as doubles allow
            break
    return Linear(theta[:-1], float(theta[-1]))


def kinds_of(rows: np.ndarray, columns: np.ndarray, width: int, flagged: np.ndarray, kinds: int) -> np.ndarray:
    """A 0/1 column for each of `kinds` groups of the flagged texts, by the words that tell them from others."""
    n = len(flagged)
    with_flag = np.bincount(columns, flagged[rows], width)
    every = np.bincount(columns, minlength=width)
    expected = every * flagged.sum() / max(n, 1)
    telling = np.flatnonzero(with_flag > expected + LEAST_TELLING * np.sqrt(expected + 1))
    marks = np.zeros((n, kinds))
    texts = np.flatnonzero(flagged > 0)
    if not len(telling) or not len(texts):
        return marks
    table = np.zeros((n, len(telling)), np.float32)
    place = np.full(width, -1)
    place[telling] = np.arange(len(telling))
    use = place[columns] >= 0
    table[rows[use], place[columns[use]]] = 1
    table = table[texts]
    table /= np.maximum(np.linalg.norm(table, axis=1, keepdims=True), 1)
    # Begin with the most common telling word and, for each further group, the text least like those before.
    centres = [np.eye(len(telling), dtype=np.float32)[np.argmax(with_flag[telling])]]
    while len(centres) < kinds:
        centres.append(table[np.argmin((table @ np.array(centres).T).max(axis=1) - 1e-3 * table.any(axis=1))])
    own = None
    for _ in range(50):
        new = np.argmax(table @ np.array(centres).T, axis=1)
        if own is not None and (new == own).all():
            break
        own = new
        sums = [table[own == k].sum(axis=0) for k in range(kinds)]
        centres = [c / max(np.linalg.norm(c), 1e-9) for c in sums]
    marks[texts, own] = 1
    return marks


def fit_chain(rows: np.ndarray, columns: np.ndarray, width: int, labels: np.ndarray, folds: int = FOLDS) -> list[Linear]:
    """One model per column of labels; each learns from out-of-fold probabilities of those before it."""
    n = len(labels)
    earlier, models, fold = np.zeros((n, 0)), [], np.arange(n) % folds
    for k in range(labels.shape[1]):
        models.append(fit_linear(rows, columns, width, earlier, labels[:, k]))
        if k + 1 == labels.shape[1]:
            break
        unseen = np.zeros(n)
        for f in range(folds):
            inside, place = fold != f, np.cumsum(fold != f) - 1
            use = inside[rows]
            model = fit_linear(place[rows[use]], columns[use], width, earlier[inside], labels[inside, k])
            unseen[~inside] = model.probability(rows, columns, n, earlier)[~inside]
        earlier = np.column_stack([earlier, unseen])
    return models


def flagged_texts(docs: DataFrame, labels: DataFrame, most: int = MAX_LABELLED) -> DataFrame:
    """doc_id, text and toxic (0 or 1) of about `most` of the docs that labels speak of; other columns are not read."""
    marks = labels.where("toxic in (0, 1)").select(F.col("doc_id").cast("long").alias("doc_id"), "toxic")
    # Labels are thinned before they meet the texts, so they fit in a broadcast and no text is shuffled.
    return docs.where("text is not null").select("doc_id", "text").join(F.broadcast(bounded_sample(marks, most)), "doc_id")


def score_toxicity(docs: DataFrame, labelled: DataFrame, categories: list[str], kinds: int = 2, most: int = MAX_LABELLED) -> DataFrame:
    """Probability of each category for every row of docs (doc_id, text), predicted in the order given.

    `labelled` has doc_id, text and a 0/1 column per category, of which about
    `most` rows are learned from.  With a single category, `kinds` groups of its
    texts are predicted before it, as columns kind_1, kind_2 and so on.  Returns
    doc_id, one double column per category and predicted (1 where the last is
    0.5 or more).  A null or empty text has no words and gets the base rates.
    Long texts are read whole.  Rows without doc_id and repeated rows each get a
    row; an empty table gives none.  Other columns of docs are not read.
    """

    def present(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(arrow_column(batch, "text")):
                owner, values = _distinct(*word_features(texts))
                rest = [arrow_column(batch, c).slice(texts.first, len(texts)).take(pa.array(owner)) for c in ("doc_id", *categories)]
                yield pa.record_batch([pa.array(values.view(np.int64)), *rest], ["feature", "doc_id", *categories])

    labelled = staged(labelled.select("doc_id", "text", *[F.col(c).cast("int").alias(c) for c in categories]), "labelled")
    sample = bounded_sample(labelled, most)
    marked = ", ".join(f"{c} int" for c in categories)
    words = sample.mapInArrow(present, f"feature long, doc_id long, {marked}")
    totals = sample.agg(F.count("*").alias("n"), *[F.sum(c).alias(c) for c in categories]).first()
    n = max(totals["n"], 1)
    # How far each feature's count in a category is from what its frequency lets expect, in standard deviations.
    off = [F.abs(F.sum(c) - F.count("*") * ((totals[c] or 0) / n)) / F.sqrt(F.count("*") * ((totals[c] or 0) / n) + 1) for c in categories]
    chosen = words.groupBy("feature").agg(F.count("*").alias("texts"), F.greatest(*off, F.lit(0.0)).alias("tells")) \
        .where((F.col("texts") >= 3) & (F.col("tells") >= LEAST_TELLING)).orderBy(F.desc("tells"), "feature").limit(VOCABULARY)
    vocabulary = np.sort(chosen.select("feature").toArrow()["feature"].to_numpy().view(_U))

    def known(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        owner, values = word_features(texts)
        if not len(vocabulary):
            return owner[:0], owner[:0]
        at = np.minimum(np.searchsorted(vocabulary, values), len(vocabulary) - 1)
        found = vocabulary[at] == values
        return _distinct(owner[found], at[found])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(arrow_column(batch, "text")):
                owner, columns = known(texts)
                cells = np.split(columns.astype(np.int32), np.searchsorted(owner, np.arange(1, len(texts))))
                marks = [arrow_column(batch, c).slice(texts.first, len(texts)) for c in categories]
                yield pa.record_batch([pa.array(cells, pa.list_(pa.int32())), *marks], ["columns", *categories])

    rows = sample.mapInArrow(encode, f"columns array<int>, {marked}").toArrow()
    cells = rows["columns"].combine_chunks()
    sizes = np.diff(cells.offsets.to_numpy()) if len(cells) else np.empty(0, np.int64)
    marks = np.column_stack([rows[c].to_numpy().astype(float) for c in categories])
    texts_of, columns_of = np.repeat(np.arange(len(sizes)), sizes), cells.flatten().to_numpy().astype(np.int64)
    if len(categories) == 1 and kinds:
        marks = np.column_stack([kinds_of(texts_of, columns_of, len(vocabulary), marks[:, 0], kinds), marks])
        categories = [*(f"kind_{k + 1}" for k in range(kinds)), *categories]
    models = fit_chain(texts_of, columns_of, len(vocabulary), marks)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(arrow_column(batch, "text")):
                owner, columns = known(texts)
                found = np.zeros((len(texts), 0))
                for model in models:
                    found = np.column_stack([found, model.probability(owner, columns, len(texts), found)])
                yield pa.record_batch([arrow_column(batch, "doc_id").slice(texts.first, len(texts)), *map(pa.array, found.T)],
                                      ["doc_id", *categories])

    schema = "doc_id long, " + ", ".join(f"{c} double" for c in categories)
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")) \
        .mapInArrow(score, schema).withColumn("predicted", (F.col(categories[-1]) >= 0.5).cast("int"))


def toxicity_of_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of all `documents`, and of which of two kinds it is, learned from `labels`."""
    docs, labels = (spark.read.parquet(table_path(folder, n)) for n in ("documents", "labels"))
    return score_toxicity(docs, flagged_texts(docs, labels), ["toxic"])
