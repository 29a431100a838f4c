"""Byte-pair encoding of texts to token ids, and decoding of ids to texts.

A text is split into pieces (words with their leading space, numbers, signs,
white space), and pairs of neighbouring symbols of a piece are merged: always
the pair of the lowest rank, and of equal pairs the leftmost.  A segment tree
over the pairs keeps that one at its root, and each merge updates three leaves,
so a piece of n bytes takes n log n steps however long it is.  The trees of many
short pieces are kept side by side in numpy; a long piece has one of its own.

Ids agree with those of the ``tokenizers`` library for its byte-level files.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from lpretain.llm.textwords import arrow_column, text_slices
from lpretain.llm.tokenids import default_tokenizer
from lpretain.sources.landed import table_path

#: How byte-level tokenizers split a text into pieces.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Texts with other characters are split by the tokenizers library, which may class newer ones differently.
_FAMILIAR = re.compile("[\0-ԯ‐-⁠]*")
#: Distinct pieces whose ids a process remembers before it starts afresh.
MAX_PIECES = 400_000
#: Bytes from which a piece is merged alone.
LONG = 63
#: Bytes of text handled at once; a longer single text is handled alone.
SLICE_BYTES = 1 << 18


def _byte_characters() -> list[str]:
    """The character that stands for each byte in vocabulary files: itself if it is visible, else one from U+0100 on."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in visible else next(others)) for b in range(256)]


def _require_byte_level(spec: dict) -> None:
    split, model = spec.get("pre_tokenizer") or {}, spec["model"]
    plain = not any(model.get(k) for k in ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "byte_fallback", "ignore_merges"))
    marks = not any(t[k] for t in spec["added_tokens"] for k in ("single_word", "lstrip", "rstrip", "normalized"))
    if not (split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split.get("add_prefix_space")
            and model.get("type", "BPE") == "BPE" and not spec.get("normalizer") and plain and marks):
        raise ValueError("only byte-level BPE files without normalisation are supported")


class BytePairs:
    """The pairs of a byte-level BPE file, and the ids of pieces met before."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        _require_byte_level(spec)
        vocabulary = spec["model"]["vocab"]
        characters = _byte_characters()
        self.byte_ids = np.array([vocabulary[c] for c in characters])
        pairs = [p if isinstance(p, list) else p.split(" ") for p in spec["model"]["merges"]]
        #: For each pair of ids, its rank; for each rank, the id that the pair becomes.
        self.ranks = {(vocabulary[a], vocabulary[b]): rank for rank, (a, b) in enumerate(pairs)}
        self.merged = np.array([vocabulary[a + b] for a, b in pairs], np.int64)
        keys = np.array([a << 32 | b for a, b in self.ranks] or [-1], np.int64)
        self.sorted_ranks = np.argsort(keys)
        self.sorted_pairs = keys[self.sorted_ranks]
        added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.added = {text: np.array([i], "<i4").tobytes() for text, i in added.items()}
        self.marks = re.compile("(" + "|".join(map(re.escape, sorted(added, key=len, reverse=True))) + ")") if added else None
        byte_of = {c: b for b, c in enumerate(characters)}
        self.bytes_of = {i: bytes(byte_of[c] for c in text) for text, i in vocabulary.items()} | {i: text.encode() for text, i in added.items()}
        self.split = regex.compile(PIECES).findall
        self.careful_split = Split(Regex(PIECES), "isolated").pre_tokenize_str
        #: Ids of pieces, as little-endian 32-bit integers.
        self.known: dict[str, bytes] = {}

    def _ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Ranks of pairs, or the number of ranks where a pair has none; -1 stands for no symbol."""
        key = left << 32 | right
        at = np.minimum(np.searchsorted(self.sorted_pairs, key), len(self.sorted_pairs) - 1)
        return np.where((self.sorted_pairs[at] == key) & (left >= 0) & (right >= 0), self.sorted_ranks[at], len(self.merged))

    def merge_short(self, pieces: list[bytes]) -> list[bytes]:
        """Ids of pieces of fewer than LONG bytes, with one segment tree for each piece."""
        sizes = np.array([len(p) for p in pieces])
        levels = int(sizes.max() + 1).bit_length()
        leaves, everyone = 1 << levels, np.arange(len(pieces))
        # Symbols stand at places 1 to n of their column, with nothing at places 0 and n + 1.
        symbols = np.full((leaves + 1, len(pieces)), -1)
        inside = np.arange(leaves + 1)[:, None] - 1 < sizes
        inside[0] = False
        symbols.T[inside.T] = self.byte_ids[np.frombuffer(b"".join(pieces), np.uint8)]
        after, before = (np.repeat(np.arange(leaves + 1)[:, None] + step, len(pieces), 1) for step in (1, -1))
        # A leaf holds the rank and place of the pair that starts there, so the least value is the leftmost pair of the lowest rank.
        none = len(self.merged) << levels
        tree = np.full((2 * leaves, len(pieces)), none)
        tree[leaves:] = self._ranks_of(symbols[:-1], symbols[1:]) << levels | np.arange(leaves)[:, None]
        for level in reversed(range(levels)):
            tree[1 << level : 2 << level] = np.minimum(tree[2 << level : 4 << level : 2], tree[(2 << level) + 1 : 4 << level : 2])
        rows = everyone
        while len(rows := rows[tree[1, rows] < none]):
            rank, place = np.divmod(tree[1, rows], leaves)
            gone = after[place, rows]
            following, previous = after[gone, rows], before[place, rows]
            symbols[place, rows], symbols[gone, rows] = self.merged[rank], -1
            after[place, rows], before[following, rows] = following, place
            pairs = self._ranks_of(symbols[[place, previous], rows], symbols[[following, place], rows])
            node, column = np.concatenate([gone, place, previous]) + leaves, np.tile(rows, 3)
            tree[node, column] = np.concatenate([np.full(len(rows), none), *(pairs << levels | [place, previous])])
            for _ in range(levels):
                node >>= 1
                tree[node, column] = np.minimum(tree[2 * node, column], tree[2 * node + 1, column])
        left = symbols.T >= 0
        ids, stops = symbols.T[left].astype("<i4").tobytes(), np.cumsum(4 * left.sum(axis=1)).tolist()
        return [ids[a:b] for a, b in zip([0, *stops], stops)]

    def merge_long(self, piece: bytes) -> bytes:
        """Ids of one piece."""
        symbols = self.byte_ids[np.frombuffer(piece, np.uint8)].tolist()
        n, ranks, merged = len(symbols), self.ranks, self.merged.tolist()
        none, leaves = len(merged) * n, 1 << (n - 1).bit_length()
        tree = [none] * (2 * leaves)
        for i, pair in enumerate(zip(symbols, symbols[1:])):
            tree[leaves + i] = ranks[pair] * n + i if pair in ranks else none
        for node in range(leaves - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])

        def put(place: int, right: int) -> None:
            """Set the leaf of the pair of `place` and its right neighbour, and the nodes above it."""
            rank = ranks.get((symbols[place], symbols[right])) if right < n else None
            node = leaves + place
            tree[node] = none if rank is None else rank * n + place
            while node > 1:
                best = min(tree[node], tree[node ^ 1])
                node >>= 1
                if tree[node] == best:
                    break
                tree[node] = best

        after, before = list(range(1, n + 1)), list(range(-1, n))
        while tree[1] < none:
            rank, place = divmod(tree[1], n)
            gone = after[place]
            following = after[gone]
            symbols[place], symbols[gone] = merged[rank], -1
            after[place], before[following] = following, place
            put(gone, n)
            put(place, following)
            if place:
                put(before[place], place)
        return np.array([s for s in symbols if s >= 0], "<i4").tobytes()

    def _learn(self, pieces: set[str]) -> None:
        """Work out the ids of new pieces, those of about the same length together."""
        by_size: dict[int, list[str]] = {}
        for piece in pieces:
            by_size.setdefault(len(piece.encode()).bit_length() if len(piece) < LONG else 99, []).append(piece)
        for size, own in by_size.items():
            if 1 << size <= LONG + 1:
                self.known.update(zip(own, self.merge_short([p.encode() for p in own])))
            else:
                self.known.update((p, self.merge_long(p.encode())) for p in own)

    def _pieces(self, text: str) -> list[str]:
        return self.split(text) if _FAMILIAR.fullmatch(text) else [p for p, _ in self.careful_split(text)]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text, as little-endian 32-bit integers."""
        # Added tokens are found first and are never merged with what stands beside them.
        parts = [self.marks.split(t) if self.marks and self.marks.search(t) else [t] for t in texts]
        pieces = [[p for k, part in enumerate(own) for p in ([part] if k % 2 else self._pieces(part))] if len(own) > 1 else self._pieces(own[0])
                  for own in parts]
        if len(self.known) > MAX_PIECES:
            self.known.clear()
        self.known.update(self.added)
        known = self.known
        self._learn({p for own in pieces for p in own if p not in known})
        return [b"".join([known[p] for p in own]) for own in pieces]

    def decode(self, ids: list[int]) -> str:
        """Text of ids; unknown ids are left out, and bytes that are not UTF-8 become U+FFFD."""
        return b"".join([self.bytes_of.get(i, b"") for i in ids]).decode("utf-8", "replace")


@cache
def byte_pairs(path: str) -> BytePairs:
    """The process's encoder for a tokenizer file, so that its memory lasts over batches."""
    return BytePairs(path)


def encode_texts(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Token ids of every whole text of docs (doc_id, text): doc_id and ids, one row per row.

    `tokenizer` is the path of a byte-level BPE file.  Null and empty texts
    have no ids.  Repeated rows and rows without doc_id are encoded like any
    other, an empty table gives an empty result, and other columns are not read.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = byte_pairs(tokenizer)
        for batch in batches:
            for texts in text_slices(arrow_column(batch, "text"), SLICE_BYTES):
                part = batch.slice(texts.first, len(texts))
                found = pairs.encode([text or "" for text in arrow_column(part, "text").to_pylist()])
                stops = np.cumsum([0, *map(len, found)]) // 4
                ids = pa.ListArray.from_arrays(pa.array(stops, pa.int32()), pa.array(np.frombuffer(b"".join(found), "<i4")))
                yield pa.record_batch([arrow_column(part, "doc_id"), ids], ["doc_id", "ids"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(encode, "doc_id long, ids array<int>")


def decode_ids(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """The rows of encoded with their column `ids` replaced by the text that the ids stand for, as column `text`.

    Added tokens are written out.  Null ids, and null members of ids, give no
    text: null and nothing.  All other columns are kept; one that is already
    named text is replaced.
    """
    kept = [c for c in encoded.columns if c not in ("ids", "text")]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = byte_pairs(tokenizer)
        for batch in batches:
            for first in range(0, batch.num_rows, 100):
                part = batch.slice(first, 100)
                texts = [None if ids is None else pairs.decode(ids) for ids in arrow_column(part, "ids").to_pylist()]
                yield pa.record_batch([*[arrow_column(part, c) for c in kept], pa.array(texts, pa.string())], [*kept, "text"])

    schema = StructType([*[encoded.schema[c] for c in kept], StructField("text", StringType())])
    return encoded.select(*kept, "ids").mapInArrow(decode, schema)


def round_trip_of_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Per document of `documents`: its number of tokens, and digests of its ids and of the text decoded from them."""
    tokenizer = default_tokenizer("byte_bpe_50k.json")
    ids = F.concat_ws(",", F.col("ids").cast("array<string>"))
    encoded = encode_texts(spark.read.parquet(table_path(folder, "documents")), tokenizer) \
        .select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"), "ids")
    return decode_ids(encoded, tokenizer).select("doc_id", "n_tokens", "ids_sha256", F.sha2("text", 256).alias("decoded_sha256"))
