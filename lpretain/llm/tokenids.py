"""Token ids of whole Arrow batches, by the ``tokenizers`` library.

Some tokenizers drop white space and never join an ASCII letter, digit or
punctuation mark with a neighbour of another of these kinds.  For them a text
splits into segments whose ids are the same wherever they occur, so every
process asks the library once per distinct segment and looks up the rest.
All other tokenizers get whole texts.
"""

from __future__ import annotations

import json
import os
from functools import cache

import numpy as np
from tokenizers import Tokenizer

from lpretain.llm.textwords import FOLDED_CODES, Texts, runs, range_hashes

#: Distinct segments kept per process before the memory of them starts afresh.
MAX_SEGMENTS = 1_500_000

#: The split pattern and normalisation of tokenizers whose segments are independent.
_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_NORMALIZERS = ["NFC", "Replace", "Lowercase"]

# Byte kinds: 0 white space, 1 letter, 2 digit, 3 punctuation, 4 anything that must stay with its neighbours.
_KIND = np.full(256, 4, np.uint8)
_KIND[[9, 10, 11, 12, 13, 32]] = 0
for _b in range(33, 127):
    _KIND[_b] = 1 if chr(_b).isalpha() else 2 if chr(_b).isdigit() else 3
_KIND[ord("'")] = 4  # starts contractions
# A segment starts between two kinds (row: left, column: right) where this is set.
_CUT = np.zeros((5, 5), bool)
_CUT[1:4, 1:4] = [[False, True, True], [True, True, True], [True, True, False]]
_CUT[0, 1:] = True
_CUT = _CUT.ravel()


def default_tokenizer(name: str = "word_bpe_49k.json") -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _segments_are_independent(spec: dict) -> bool:
    steps = (spec.get("normalizer") or {}).get("normalizers", [])
    split = (spec.get("pre_tokenizer") or {}).get("pretokenizers", [{}])[0]
    return (
        [s["type"] for s in steps] == _NORMALIZERS
        and split.get("pattern") == {"Regex": _SPLIT}
        and split.get("behavior") == "Removed"
        and spec["model"].get("end_of_word_suffix") == "</w>"
        and all(t["content"].startswith("<|") for t in spec["added_tokens"])
    )


class TokenEncoder:
    """Encodes slices of texts; `encode` returns all ids and each text's first position among them."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        self.library = Tokenizer.from_file(path)
        self.by_segment = _segments_are_independent(spec)
        if self.by_segment:
            vocab = spec["model"]["vocab"]
            self.ends_word = np.zeros(max(vocab.values()) + 1, bool)
            self.ends_word[[i for t, i in vocab.items() if t.endswith("</w>")]] = True
            self._forget()

    def _forget(self) -> None:
        self.known: dict[int, int] = {}
        self.sizes = np.zeros(1 << 16, np.int64)
        self.firsts = np.zeros(1 << 16, np.int64)
        self.ids = np.zeros(1 << 18, np.uint32)
        self.used = 0

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        data = texts.data
        if not self.by_segment:
            return self._encode_whole(texts, range(len(texts)))
        # Marks such as <|endoftext|> are single tokens that segments would tear apart.
        marks = np.flatnonzero((data[:-1] == ord("<")) & (data[1:] == ord("|"))) if len(data) > 1 else []
        if len(marks):
            return self._encode_marked(texts, np.unique(np.searchsorted(texts.offsets, marks, "right") - 1))
        return self._encode_segments(texts)

    def _text(self, texts: Texts, i: int) -> str:
        return texts.data[texts.offsets[i] : texts.offsets[i + 1]].tobytes().decode("utf-8", "replace")

    def _encode_whole(self, texts: Texts, rows) -> tuple[np.ndarray, np.ndarray]:
        found = self.library.encode_batch_fast([self._text(texts, i) for i in rows], add_special_tokens=False)
        parts = [np.array(e.ids, np.uint32) for e in found]
        bounds = np.concatenate([[0], np.cumsum([len(p) for p in parts], dtype=np.int64)]).astype(np.int64)
        return (np.concatenate(parts) if parts else np.empty(0, np.uint32)), bounds

    def _encode_marked(self, texts: Texts, marked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        parts, marked = [], set(marked.tolist())
        for i in range(len(texts)):
            lo, hi = texts.offsets[i], texts.offsets[i + 1]
            one = Texts(0, texts.data[lo:hi], np.array([0, hi - lo]))
            parts.append((self._encode_whole(one, [0]) if i in marked else self._encode_segments(one))[0])
        return np.concatenate(parts), np.concatenate([[0], np.cumsum([len(p) for p in parts])]).astype(np.int64)

    def _encode_segments(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        data = texts.data
        kind = _KIND[data]
        lead = np.flatnonzero(data[:-1] == 0xC3) if len(data) else np.empty(0, np.int64)
        lead = lead[(data[lead + 1] != 0x97) & (data[lead + 1] != 0xB7)]  # all of U+00C0-U+00FF but two signs are letters
        kind[lead] = 1
        kind[lead + 1] = 1
        words = runs(kind > 0, texts)
        cuts = np.zeros(len(data), bool)
        if len(data):
            cuts[1:] = _CUT[kind[:-1] * np.uint8(5) + kind[1:]]
            cuts[words.starts] = True
        starts = np.flatnonzero(cuts)
        closing = np.searchsorted(starts, words.starts[1:]) - 1
        ends = np.concatenate([starts[1:], [0]]) if len(starts) else starts
        if len(starts):
            ends[closing] = words.ends[:-1]
            ends[-1] = words.ends[-1]
        hashes = range_hashes(FOLDED_CODES[data], starts, ends)
        distinct, first, slot = np.unique(hashes, return_index=True, return_inverse=True)
        places = np.fromiter(map(self.known.get, distinct.tolist(), [-1] * len(distinct)), np.int64, len(distinct))
        new = np.flatnonzero(places < 0)
        if len(new):
            if len(self.known) + len(new) > MAX_SEGMENTS and self.known:
                self._forget()
                new = np.arange(len(distinct))
            at = first[new]
            places[new] = self._learn(distinct[new], data, kind, starts[at], ends[at])
        place = places[slot]
        sizes = self.sizes[place]
        stops = np.cumsum(sizes)
        total = int(stops[-1]) if len(stops) else 0
        ids = self.ids[np.repeat(self.firsts[place] - stops + sizes, sizes) + np.arange(total)]
        return ids, np.concatenate([[0], stops])[np.searchsorted(starts, texts.offsets)].astype(np.int64)

    def _learn(self, hashes, data, kind, starts, ends) -> np.ndarray:
        """Ask the library for the ids of new segments; returns their places."""
        raw = data.tobytes()
        texts = [raw[a:b].decode("utf-8", "replace") for a, b in zip(starts.tolist(), ends.tolist())]
        glued = np.concatenate([[0], np.cumsum(kind == 4)])
        plain = np.flatnonzero(glued[ends] == glued[starts])
        flat, sizes, order, rest = [], [], [], [np.flatnonzero(glued[ends] != glued[starts])]
        for k in range(0, len(plain), 500):
            # A plain segment is one word to the tokenizer, so word ends tell the segments of one call apart.
            at = plain[k : k + 500]
            joined = " ".join([texts[i] for i in at.tolist()])
            got = np.array(self.library.encode_batch_fast([joined], add_special_tokens=False)[0].ids, np.uint32)
            stops = np.flatnonzero(self.ends_word[got]) + 1
            if len(stops) == len(at):
                flat.append(got)
                sizes.append(np.diff(stops, prepend=0))
                order.append(at)
            else:
                rest.append(at)
        at = np.concatenate(rest)
        single = self.library.encode_batch_fast([texts[i] for i in at.tolist()], add_special_tokens=False)
        flat += [np.array(e.ids, np.uint32) for e in single]
        sizes.append(np.array([len(e.ids) for e in single], np.int64))
        order.append(at)
        flat, sizes, order = np.concatenate(flat), np.concatenate(sizes), np.concatenate(order)
        places = np.empty(len(texts), np.int64)
        places[order] = np.arange(len(self.known), len(self.known) + len(texts))
        while len(self.known) + len(texts) > len(self.sizes):
            self.sizes, self.firsts = (np.concatenate([x, np.zeros_like(x)]) for x in (self.sizes, self.firsts))
        while self.used + len(flat) > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        self.sizes[places[order]] = sizes
        self.firsts[places[order]] = self.used + np.cumsum(sizes) - sizes
        self.ids[self.used : self.used + len(flat)] = flat
        self.used += len(flat)
        self.known.update(zip(hashes.tolist(), places.tolist()))
        return places


@cache
def encoder(path: str) -> TokenEncoder:
    """The process's encoder for a tokenizer file, so that its memory lasts over batches."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return TokenEncoder(path)


def with_end(ids: np.ndarray, bounds: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Append one id to every text."""
    out = np.insert(ids, bounds[1:], np.uint32(end_id))
    return out, bounds + np.arange(len(bounds))
