"""Token files: the ids of a corpus in document order, Simple-8b coded in Parquet.

Each row holds one document: its ids in blocks of 4096, packed into 64-bit
words, with the offset of every block, so a reader can decode single blocks or
whole batches of documents with array operations.  Rows lie in ascending id
order within and across files.  A row also tells how many ids its file holds
before it; the files' totals turn that into a position in the whole corpus.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lpretain.llm import simple8b
from lpretain.llm.staging import fresh_path
from lpretain.llm.textwords import arrow_column, blobs, text_slices
from lpretain.llm.tokenids import default_tokenizer, encoder, with_end
from lpretain.sources.landed import table_path

FILE_SCHEMA = ("doc_id long, file_number int, file_start long, n_tokens long, "
               "block_offsets binary, words binary, escaped binary")
_ENCODE_BYTES = 1 << 20


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int | None = 2) -> None:
    """Tokenise whole texts of docs (doc_id, text) and write them to `path`.

    A null text is an empty one.  ``end_id`` is appended to each document.
    Repeated ids are kept, ordered by text.  An empty table gives an empty
    set of files.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, total = TaskContext.get().partitionId(), 0
        for batch in batches:
            for texts in text_slices(arrow_column(batch, "text"), _ENCODE_BYTES):
                ids, bounds = encoder(tokenizer).encode(texts)
                if end_id is not None:
                    ids, bounds = with_end(ids, bounds, end_id)
                sizes = np.diff(bounds)
                blocks = -(-sizes // simple8b.BLOCK)
                owner = np.repeat(np.arange(len(texts)), blocks)
                first = np.concatenate([[0], np.cumsum(blocks)])
                starts = bounds[owner] + (np.arange(len(owner)) - first[owner]) * simple8b.BLOCK
                words, offsets, escaped = simple8b.encode(ids, np.append(starts, len(ids)))
                doc_words = offsets[first]
                local = (offsets[:-1] - doc_words[owner]).astype("<u4")
                n = len(texts)
                yield pa.record_batch(
                    [arrow_column(batch, "doc_id").slice(texts.first, n), pa.array(np.full(n, number, np.int32)),
                     pa.array(total + bounds[:-1]), pa.array(sizes), blobs(local, first),
                     blobs(words.astype("<u8"), doc_words), blobs(escaped, np.zeros(n + 1, np.int64))],
                    ["doc_id", "file_number", "file_start", "n_tokens", "block_offsets", "words", "escaped"])
                total += int(bounds[-1])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text").mapInArrow(encode, FILE_SCHEMA) \
        .write.parquet(path)


def decode_documents(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """The ids of a batch of token-file rows, and each document's first position among them."""
    sizes = arrow_column(batch, "n_tokens").to_numpy()

    def numbers(name: str, kind: str) -> tuple[np.ndarray, np.ndarray]:
        cells = arrow_column(batch, name).to_pylist()
        return np.frombuffer(b"".join(cells), kind), np.array([len(c) for c in cells], np.int64) // np.dtype(kind).itemsize

    words, n_words = numbers("words", "<u8")
    offsets, blocks = numbers("block_offsets", "<u4")
    before = np.cumsum(n_words) - n_words
    last = np.cumsum(blocks) - 1
    block_sizes = np.full(len(offsets), simple8b.BLOCK)
    held = blocks > 0
    block_sizes[last[held]] = (sizes - (blocks - 1) * simple8b.BLOCK)[held]
    starts = np.append(offsets + np.repeat(before, blocks), len(words))
    ids = simple8b.decode(words, starts, block_sizes, numbers("escaped", "<u8")[0])
    return ids.astype(np.uint32), np.concatenate([[0], np.cumsum(sizes)])


def id_checksums(ids: np.ndarray, starts, ends) -> np.ndarray:
    """Unsigned CRC-32 of ids[start:end] as little-endian 32-bit integers, for each pair."""
    raw = memoryview(np.ascontiguousarray(ids, "<u4")).cast("B")
    return np.array([zlib.crc32(raw[4 * a : 4 * b]) for a, b in zip(starts, ends)], np.int64)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Token-file rows with `start`: the ids of all documents before each."""
    files = spark.read.schema(FILE_SCHEMA).parquet(path)
    totals = files.groupBy("file_number").agg(F.max(F.col("file_start") + F.col("n_tokens")).alias("total"))
    # One row per file, so a single ordered pass over them is small.
    before = Window.orderBy("file_number").rowsBetween(Window.unboundedPreceding, -1)
    bases = totals.select("file_number", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("base"))
    # Their number is that of the files, so the words need not be shuffled for them.
    return files.join(F.broadcast(bases), "file_number").withColumn("start", F.col("base") + F.col("file_start")).drop("base")


def token_file_digest(spark: SparkSession, path: str) -> DataFrame:
    """Decode every document of the files: its place, length and the checksum of its ids."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, batch.num_rows, 512):
                part = batch.slice(k, 512)
                ids, bounds = decode_documents(part)
                yield pa.record_batch(
                    [arrow_column(part, "doc_id"), arrow_column(part, "start"), arrow_column(part, "n_tokens"),
                     pa.array(id_checksums(ids, bounds[:-1], bounds[1:]))],
                    ["doc_id", "start", "n_tokens", "ids_crc32"])

    rows = read_token_files(spark, path).select("doc_id", "start", "n_tokens", "block_offsets", "words", "escaped")
    return rows.mapInArrow(digest, "doc_id long, start long, n_tokens long, ids_crc32 long")


def corpus_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token files of all `documents` and return what reading them back gives, per document."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    path = fresh_path(docs, "tokens")
    write_token_files(docs, path, default_tokenizer())
    return token_file_digest(spark, path)
