"""Removal of passages that an earlier document already has.

Every run of 50 consecutive words is hashed with a rolling (Rabin-Karp) hash.
Spark brings equal hashes together, and each run that also starts in a
document with a smaller id is marked.  Marked runs that touch or overlap form
the maximal intervals that are cut from the text.

Runs travel packed: a task sorts the runs of a few megabytes of text, settles
those that repeat among its own documents at once and sends each hash on for
its least document only.  So however often a passage occurs, no task gets more
than one entry of it from each of these chunks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from lpretain.llm.textwords import arrow_column, blobs, split_words, text_slices, window_hashes, word_hashes
from lpretain.sources.landed import table_path

_U = np.uint64
CHUNK_BYTES = 8 << 20
#: Text whose runs one task compares, in bytes, where the session has too few shuffle partitions.
TASK_BYTES = 32 << 20

#: Packed runs of one chunk: documents, runs per document, gaps between starts, hashes.  Settled runs have no hashes.
_PACKED = "part int, docs binary, counts binary, gaps binary, wide_gaps binary, hashes binary"
_NAMES = [f.split()[0] for f in _PACKED.split(", ")]


def _pack(parts: np.ndarray, doc: np.ndarray, start: np.ndarray, hashes: np.ndarray | None) -> pa.RecordBatch:
    """Rows of _PACKED, one for each value of `parts`; all arrays lie in order of part, document and start."""
    n = len(parts)
    new_part = np.ones(n, bool)
    new_part[1:] = parts[1:] != parts[:-1]
    new_doc = new_part.copy()
    # Rows that share a doc_id follow each other, and each begins with smaller starts again.
    new_doc[1:] |= (doc[1:] != doc[:-1]) | (start[1:] < start[:-1])
    gaps = start.copy()
    gaps[1:] -= np.where(new_doc[1:], 0, start[:-1])
    rows, docs = np.flatnonzero(new_part), np.flatnonzero(new_doc)
    cuts = np.append(rows, n)
    doc_cuts = np.searchsorted(docs, cuts)
    wide = np.flatnonzero(gaps >= 255)
    return pa.record_batch([
        pa.array(parts[rows].astype(np.int32)), blobs(doc[docs], doc_cuts),
        blobs(np.diff(np.append(docs, n)).astype("<u4"), doc_cuts),
        blobs(np.minimum(gaps, 255).astype(np.uint8), cuts), blobs(gaps[wide].astype("<u4"), np.searchsorted(wide, cuts)),
        blobs(hashes, cuts) if hashes is not None else pa.array([b""] * len(rows), pa.binary())], _NAMES)


def _unpack(batches: list[pa.RecordBatch]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document, start and hash of all runs in the batches."""

    def joined(name: str, kind) -> np.ndarray:
        return np.frombuffer(b"".join(x for b in batches for x in arrow_column(b, name).to_pylist()), kind)

    counts = joined("counts", "<u4").astype(np.int64)
    doc = np.repeat(joined("docs", "<i8"), counts)
    gaps = joined("gaps", np.uint8).astype(np.int64)
    gaps[gaps == 255] = joined("wide_gaps", "<u4")
    sums = np.cumsum(gaps)
    first = np.cumsum(counts) - counts
    before = sums[first] - gaps[first]
    return doc, sums - np.repeat(before, counts), joined("hashes", _U)


def _repeats(doc: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which runs also start in a smaller document of these."""
    order = np.argsort(hashes)
    ordered = hashes[order]
    firsts = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]])) if len(order) else order
    sizes = np.diff(np.append(firsts, len(order)))
    several = np.flatnonzero(sizes > 1)
    repeated = np.zeros(len(order), bool)
    if len(several):
        # Only the runs that have an equal need a look at their documents.
        sizes = sizes[several]
        stops = np.cumsum(sizes)
        at = order[np.repeat(firsts[several] - stops + sizes, sizes) + np.arange(stops[-1])]
        least = np.minimum.reduceat(doc[at], stops - sizes)
        repeated[at] = doc[at] > np.repeat(least, sizes)
    return repeated


def _marked_runs(docs: DataFrame, width: int, parts: int) -> DataFrame:
    """First words of the runs that also start in a smaller document, packed by the task that will cut them."""

    def hash_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.sort_by("doc_id")
            ids = arrow_column(batch, "doc_id").to_numpy()
            for chunk in text_slices(arrow_column(batch, "text"), CHUNK_BYTES):
                found: list[tuple[np.ndarray, ...]] = []
                for texts in text_slices(arrow_column(batch, "text").slice(chunk.first, len(chunk))):
                    words = split_words(texts)
                    start, hashes = window_hashes(word_hashes(texts, words), words.bounds, width)
                    owner = np.repeat(np.arange(len(texts)), np.maximum(np.diff(words.bounds) - width + 1, 0))
                    found.append((ids[chunk.first + texts.first + owner], start - words.bounds[owner], hashes))
                doc, start, hashes = (np.concatenate(x) for x in zip(*found))
                settled = _repeats(doc, hashes)
                part = ((hashes >> _U(32)) * _U(parts) >> _U(32)).astype(np.uint16 if parts <= 65536 else np.int64)
                if settled.any():
                    at = np.flatnonzero(settled)
                    # One row for all of them, to any task: it only passes them on.
                    yield _pack(np.full(len(at), part[at[0]]), doc[at], start[at], None)
                at = np.flatnonzero(~settled)
                at = at[np.argsort(part[at], kind="stable")]
                if len(at):
                    yield _pack(part[at], doc[at], start[at], hashes[at])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for batch in batches:
            open_rows = pa.compute.greater(pa.compute.binary_length(arrow_column(batch, "hashes")), 0)
            held.append(batch.filter(open_rows))
            settled = batch.filter(pa.compute.invert(open_rows))
            if settled.num_rows:
                yield marks(*_unpack([settled])[:2])
        if sum(b.num_rows for b in held):
            doc, start, hashes = _unpack(held)
            held.clear()
            at = np.flatnonzero(_repeats(doc, hashes))
            if len(at):
                yield marks(doc[at], start[at])

    def marks(doc: np.ndarray, start: np.ndarray) -> pa.RecordBatch:
        home = (doc ^ (doc >> 11) ^ (doc >> 23)) % parts
        order = np.lexsort((start, doc, home))
        return _pack(home[order], doc[order], start[order], None)

    return docs.mapInArrow(hash_runs, _PACKED).repartitionById(parts, "part").mapInArrow(compare, _PACKED)


def _home(parts: int) -> Column:
    """The task that cuts a document's text, as `marks` reckons it; rows without an id may go anywhere."""
    doc = F.col("doc_id")
    mixed = doc.bitwiseXOR(F.shiftright(doc, 11)).bitwiseXOR(F.shiftright(doc, 23))
    return F.coalesce(F.pmod(mixed, F.lit(parts)), F.pmod(F.xxhash64("text"), F.lit(parts))).cast("int")


def _cut(batches: Iterator[pa.RecordBatch], width: int, names: list[str]) -> Iterator[pa.RecordBatch]:
    """Cut marked runs from texts; all marks come before the first text."""
    packed: list[pa.RecordBatch] = []
    doc = start = np.empty(0, np.int64)
    for batch in batches:
        is_text = arrow_column(batch, "_docs").is_null()
        if is_text.true_count < batch.num_rows:
            own = batch.filter(pa.compute.invert(is_text)).select([f"_{n}" for n in _NAMES])
            packed.append(own.rename_columns(_NAMES))
        kept = batch.filter(is_text)
        if not kept.num_rows:
            continue
        if packed:
            doc, start, _ = _unpack(packed)
            order = np.argsort(doc, kind="stable")
            doc, start = doc[order], start[order]
            packed.clear()
        ids = arrow_column(kept, "doc_id")
        known = ids.is_valid().to_numpy(zero_copy_only=False)
        first, last = (np.searchsorted(doc, ids.fill_null(0).to_numpy(), side) for side in ("left", "right"))
        covered = {i: start[first[i] : last[i]] for i in np.flatnonzero(known & (last > first)).tolist()}
        texts_in = arrow_column(kept, "text")
        n_words, n_removed, out = np.zeros(kept.num_rows, np.int64), np.zeros(kept.num_rows, np.int64), {}
        for texts in text_slices(texts_in):
            words = split_words(texts)
            n_words[texts.first : texts.first + len(texts)] = np.diff(words.bounds)
            for i in range(len(texts)):
                at = covered.get(texts.first + i)
                lo, hi = words.bounds[i], words.bounds[i + 1]
                if at is None or hi - lo < width:
                    continue
                edge = np.zeros(hi - lo + 1, np.int64)
                at = at[at + width <= hi - lo]
                np.add.at(edge, at, 1)
                np.add.at(edge, at + width, -1)
                gone = np.cumsum(edge)[:-1] > 0
                n_removed[texts.first + i] = gone.sum()
                # Maximal intervals of removed words go with the white space behind them.
                turns = np.flatnonzero(np.diff(gone, prepend=False, append=False))
                begin = np.append(words.starts[lo:hi], texts.offsets[i + 1])
                cut = [int(texts.offsets[i]), *begin[turns].tolist(), int(texts.offsets[i + 1])]
                raw = texts.data.tobytes() if len(texts) == 1 else texts.data[cut[0] : cut[-1]].tobytes()
                out[texts.first + i] = b"".join(raw[a - cut[0] : b - cut[0]] for a, b in zip(cut[::2], cut[1::2])).decode("utf-8")
        if out:
            new = texts_in.to_pylist()
            for i, text in out.items():
                new[i] = text
            texts_in = pa.array(new, texts_in.type)
        columns = [texts_in if n == "text" else arrow_column(kept, n) for n in names]
        yield pa.record_batch([*columns, pa.array(n_words), pa.array(n_removed)], [*names, "n_words", "n_removed"])


def without_repeated_passages(docs: DataFrame, width: int = 50) -> DataFrame:
    """Cut from each text the words covered by a run of `width` words that also starts in a smaller doc_id.

    Returns all rows and columns of docs (doc_id, text and any others) with
    what is left of the text, n_words (words before) and n_removed; own
    columns of these two names are replaced.  Runs are judged on the given
    texts.  A null text stays null and has no words.  Rows without doc_id are
    left as they are and count for no other.  Rows that share a doc_id must be
    copies of each other.  An empty table gives an empty result.
    """
    docs = docs.drop("n_words", "n_removed")
    docs = docs.withColumns({"doc_id": F.col("doc_id").cast("long"), "text": F.col("text").cast("string")})
    spark = docs.sparkSession
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), size // TASK_BYTES + 1)
    marks = _marked_runs(docs.where("doc_id is not null and text is not null").select("doc_id", "text"), width, parts)
    # The caller's other columns travel under names that can't clash with those of the marks.
    given = docs.columns
    names = [c if c in ("doc_id", "text") else f"other{i}" for i, c in enumerate(given)]
    docs = docs.toDF(*names)
    marks = marks.select(F.col("part").alias("_home"), *[F.col(n).alias(f"_{n}") for n in _NAMES])
    together = docs.withColumn("_home", _home(parts)).unionByName(marks, allowMissingColumns=True) \
        .repartitionById(parts, "_home").sortWithinPartitions(F.col("_docs").isNull())
    schema = StructType([*docs.schema, StructField("n_words", LongType()), StructField("n_removed", LongType())])
    return together.mapInArrow(lambda batches: _cut(batches, width, names), schema).toDF(*given, "n_words", "n_removed")


def kept_passages_of_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Per document of `documents`: its words, those removed as repeats, and a digest of the words kept."""
    docs = spark.read.parquet(table_path(folder, "documents")).select("doc_id", "text")
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x09-\x0D\x20]+", " "))
    return without_repeated_passages(docs).select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))
