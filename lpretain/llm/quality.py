"""Text quality scores from an additive model over features of the writing.

The features count kinds of characters, words and immediate repeats in whole
texts; ids, sources, languages and labels are never among them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lpretain.llm import additive_model
from lpretain.llm.staging import staged
from lpretain.llm.textwords import Texts, arrow_column, split_words, text_slices, word_hashes
from lpretain.sources.landed import table_path

#: Labelled rows that the model is fitted on at most; more are thinned by a hash of their id.
MAX_LABELLED = 50_000

# Kinds of bytes: the share of each in a text is a feature.
_GROUPS = ["abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t\v\f\r", "\n", ".,;:'\"-?()",
           "!", "|", "#$%&*@^~_+=<>/\\[]{}`"]
_KIND = np.full(256, len(_GROUPS), np.uint8)
for _i, _g in enumerate(_GROUPS):
    _KIND[[ord(_c) for _c in _g]] = _i
N_FEATURES = len(_GROUPS) + 1 + 5


def features_of(texts: Texts) -> np.ndarray:
    """One row of features per text; an empty text gets zeros."""
    n, kinds = len(texts), len(_GROUPS) + 1
    sizes = np.diff(texts.offsets)
    owner = np.repeat(np.arange(n) * kinds, sizes)
    shares = np.bincount(owner + _KIND[texts.data], minlength=n * kinds).reshape(n, kinds) / np.maximum(sizes, 1)[:, None]
    words = split_words(texts)
    hashes = word_hashes(texts, words, fold_case=True)
    counts = np.diff(words.bounds)
    again = np.zeros(len(hashes) + 1, np.int64)
    again[2:] = np.cumsum(hashes[1:] == hashes[:-1]) if len(hashes) > 1 else 0
    lengths = np.concatenate([[0], np.cumsum(words.ends - words.starts)])
    long_words = np.concatenate([[0], np.cumsum(words.ends - words.starts > 12)])
    per_word = [np.diff(x[words.bounds]) / np.maximum(counts, 1) for x in (again, lengths, long_words)]
    return np.column_stack([shares, np.log1p(sizes), np.log1p(counts), *per_word])


def text_features(docs: DataFrame) -> DataFrame:
    """(doc_id, features) of every row of docs (doc_id, text); a null text counts as an empty one."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(arrow_column(batch, "text")):
                rows = features_of(texts)
                cells = pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * N_FEATURES, rows.ravel())
                yield pa.record_batch([arrow_column(batch, "doc_id").slice(texts.first, len(texts)), cells], ["doc_id", "features"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")) \
        .mapInArrow(measure, "doc_id long, features array<double>")


def held_out(doc_id: str | Column = "doc_id") -> Column:
    """Whether a document is kept from learning, to test the model on: a third of all, by a checksum of the id."""
    doc_id = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def bounded_sample(labelled: DataFrame, most: int) -> DataFrame:
    """Rows thinned to about `most` by a hash of doc_id, or all if there are fewer."""
    count = labelled.count()
    if count <= most:
        return labelled
    return labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(1_000_000 * most / count))


def score_quality(docs: DataFrame, labels: DataFrame, most: int = MAX_LABELLED) -> DataFrame:
    """Score every row of docs (doc_id, text) as `labels` (doc_id, quality 0 or 1) marks it.

    Returns doc_id, held_out (not learned from), score (0 to 1, higher means
    label 1 is likelier) and predicted (1 from a score of 0.5).  Labels that
    are null or not 0 or 1 are left out.  Null and empty texts are scored as
    texts without words.  Without labels every score is one half.  Repeated
    rows each get a row.  At most about `most` labelled rows are learned from.
    """
    measured = staged(text_features(docs), "features")
    marks = labels.where("quality in (0, 1)").select(F.col("doc_id").cast("long").alias("doc_id"), "quality")
    learned = bounded_sample(measured.where(~held_out()).join(marks, "doc_id").select("doc_id", "features", "quality"), most)
    rows = learned.select("features", "quality").toArrow()
    x = rows["features"].combine_chunks().flatten().to_numpy().reshape(-1, N_FEATURES)
    model = additive_model.fit(x, rows["quality"].to_numpy().astype(float))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = arrow_column(batch, "features").flatten().to_numpy().reshape(-1, N_FEATURES)
            yield pa.record_batch([arrow_column(batch, "doc_id"), pa.array(model.probability(x))], ["doc_id", "score"])

    return measured.mapInArrow(score, "doc_id long, score double").select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def quality_of_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Quality scores of all `documents`, learned from `labels`."""
    docs, labels = (spark.read.parquet(table_path(folder, n)) for n in ("documents", "labels"))
    return score_quality(docs, labels)
