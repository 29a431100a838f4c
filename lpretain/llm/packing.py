"""Vector bin packing of training examples into fixed-length sequences.

A sequence has room for so many tokens, so many segments (examples or parts
of them) and so many loss-bearing tokens.  Sequences are filled one by one.
The next example is the one whose demands, as shares of the limits, have the
greatest dot product with the room left, among those that fit.  Examples that
may be cut also fill the last gap of a sequence with a part of themselves.

Every task packs the rows it reads, in pools of bounded size, so nothing is
shuffled.  What is left over moves to the next pool and at the end of a task
becomes sequences whose lengths are powers of two, which need no padding.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from lpretain.llm.textwords import arrow_column, text_slices
from lpretain.llm.token_files import id_checksums
from lpretain.llm.tokenids import default_tokenizer, encoder, with_end
from lpretain.sources.landed import table_path

_ENCODE_BYTES = 1 << 20
#: Examples considered at once for the next place.
POOL = 2048


class Limits(NamedTuple):
    """What one sequence may hold."""

    tokens: int = 2048
    segments: int = 128
    loss_tokens: int = 2048


def best_fit(demands: np.ndarray, room: np.ndarray, limits: np.ndarray) -> int:
    """The fitting example with the greatest dot product of demand and room, both as shares; -1 if none fits."""
    score = demands @ (room / (limits * limits))
    score[(demands > room).any(axis=1)] = -1.0
    best = int(np.argmax(score))
    return best if score[best] >= 0 else -1


def pack_whole(tokens: np.ndarray, loss_tokens: np.ndarray, limits: Limits) -> tuple[np.ndarray, np.ndarray]:
    """Pack examples uncut; returns each one's sequence, from 0, and its offset there.

    An example beyond a limit gets sequence -1.
    """
    most = np.array(limits, float)
    demands = np.stack([tokens, np.ones(len(tokens)), loss_tokens], 1).astype(float)
    sequence, offset = np.full(len(tokens), -1), np.zeros(len(tokens), np.int64)
    open_rows = np.flatnonzero((demands <= most).all(axis=1))
    number = 0
    while len(open_rows):
        room, placed = most.copy(), np.zeros(len(open_rows), bool)
        left = demands[open_rows]
        while (k := best_fit(left, room, most)) >= 0:
            row = open_rows[k]
            sequence[row], offset[row] = number, limits.tokens - int(room[0])
            room -= left[k]
            left[k] = np.inf
            placed[k] = True
        open_rows = open_rows[~placed]
        number += 1
    return sequence, offset


class Pieces(NamedTuple):
    """Parts of documents in their places: row of the pool, start in the document, length, sequence, offset there."""

    row: list[int]
    start: list[int]
    length: list[int]
    sequence: list[int]
    offset: list[int]


def pack_cut(sizes: np.ndarray, done: np.ndarray, limits: Limits, first: int, last: bool) -> tuple[Pieces, np.ndarray, int]:
    """Pack documents that may be cut and bear loss in every token, from token `done` of each on.

    Returns the pieces, how much of each document is placed and the next
    free sequence number.  Only full sequences are made, unless this is the
    `last` pool: then everything is placed.
    """
    out, done, number = Pieces([], [], [], [], []), done.copy(), first
    most = np.array(limits, float)
    cap = min(limits.tokens, limits.loss_tokens)

    def place(row: int, length: int, at: int) -> None:
        for column, value in zip(out, (row, int(done[row]), length, number, at)):
            column.append(value)
        done[row] += length

    for row in np.flatnonzero(sizes - done >= cap).tolist():
        while sizes[row] - done[row] >= cap:
            place(row, cap, 0)
            number += 1
    rest = (sizes - done).astype(float)
    demands = np.stack([rest, np.ones(len(rest)), rest], 1)
    demands[rest == 0] = np.inf
    total = int(rest.sum())
    while total >= cap:
        room, used = most.copy(), 0
        while used < cap:
            row = best_fit(demands, room, most) if room[1] > 1 else -1
            if row < 0:  # the longest one left closes the gap with a part of itself
                lengths = np.where(np.isinf(demands[:, 0]), 0, demands[:, 0])
                row = int(np.argmax(lengths))
                if lengths[row] == 0:
                    break
            length = int(min(demands[row, 0], cap - used))
            place(row, length, used)
            used += length
            room -= (length, 1, length)
            left = demands[row, 0] - length
            demands[row] = (left, 1, left) if left else np.inf
            if room[1] < 1:
                break
        total -= used
        number += 1
    if last:
        at, goal, parts = 0, 0, 0
        for row in np.flatnonzero(sizes > done).tolist():
            while done[row] < sizes[row]:
                if at == goal or parts == limits.segments:
                    number += at > 0
                    at, parts, goal = 0, 0, 1 << (total.bit_length() - 1)
                length = int(min(sizes[row] - done[row], goal - at))
                place(row, length, at)
                at, total, parts = at + length, total - length, parts + 1
        number += at > 0
    return out, done, number


def pack_examples(examples: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """Place uncut examples (example_id, n_tokens, n_loss_tokens) under all three limits.

    Returns every row with sequence_id and offset, both null for an example
    that no sequence can hold or whose counts are null or negative.  Other
    columns are kept; own columns named sequence_id or offset are replaced.
    """
    kept = examples.drop("sequence_id", "offset")
    schema = StructType([*kept.schema, StructField("sequence_id", LongType()), StructField("offset", LongType())])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 40
        for batch in batches:
            for k in range(0, batch.num_rows, POOL):
                part = batch.slice(k, POOL)
                counts = [arrow_column(part, c).cast(pa.int64()).fill_null(-1).to_numpy() for c in ("n_tokens", "n_loss_tokens")]
                wrong = (counts[0] < 0) | (counts[1] < 0)
                sequence, offset = pack_whole(np.where(wrong, limits.tokens + 1, counts[0]), counts[1], limits)
                lost = sequence < 0
                yield pa.record_batch([*part.columns, pa.array(number + sequence, mask=lost), pa.array(offset, mask=lost)],
                                      [*part.schema.names, "sequence_id", "offset"])
                number += int(sequence.max(initial=-1)) + 1

    return kept.mapInArrow(pack, schema)


PIECE_SCHEMA = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
                "sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer: str, limits: Limits = Limits(), end_id: int = 1,
                   with_ids: bool = False) -> DataFrame:
    """Tokenise whole texts of docs (doc_id, text), end each with `end_id` and pack them, cut where needed.

    One row per piece.  A null or empty text is the end id alone; repeated
    rows are packed like any other; an empty table gives no rows.  With
    ``with_ids`` each row also carries its token ids.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 40
        names, ids, done = [], [], np.empty(0, np.int64)

        def emit(last: bool) -> Iterator[pa.RecordBatch]:
            nonlocal names, ids, done, number
            sizes = np.array([len(x) for x in ids], np.int64)
            pieces, done, number = pack_cut(sizes, done, limits, number, last)
            if pieces.row:
                rows = np.array(pieces.row)
                parts = [ids[r][a : a + n] for r, a, n in zip(pieces.row, pieces.start, pieces.length)]
                columns = [pa.array([names[r] for r in pieces.row], pa.int64()), pa.array(pieces.start), pa.array(pieces.length),
                           pa.array([int(id_checksums(p, [0], [len(p)])[0]) for p in parts]), pa.array(sizes[rows]),
                           pa.array(pieces.sequence), pa.array(pieces.offset)]
                if with_ids:
                    columns.append(pa.array(parts, pa.list_(pa.int32())))
                yield pa.record_batch(columns, fields)
            left = np.flatnonzero(done < sizes).tolist()
            names, ids, done = [names[i] for i in left], [ids[i] for i in left], done[left]

        for batch in batches:
            keys = arrow_column(batch, "doc_id").to_pylist()
            for texts in text_slices(arrow_column(batch, "text"), _ENCODE_BYTES):
                found, bounds = with_end(*encoder(tokenizer).encode(texts), end_id)
                names += keys[texts.first : texts.first + len(texts)]
                ids += np.split(found, bounds[1:-1])
                done = np.concatenate([done, np.zeros(len(texts), np.int64)])
                if len(ids) >= POOL:
                    yield from emit(last=False)
        yield from emit(last=True)

    schema = PIECE_SCHEMA + (", ids array<int>" if with_ids else "")
    fields = [f.split()[0] for f in schema.split(", ")]
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(pack, schema)


def packed_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all `documents` into sequences of at most 2048 tokens."""
    return pack_documents(spark.read.parquet(table_path(folder, "documents")), default_tokenizer())
