"""Byte-pair encoding against the tokenizers library, ranked search and periodic runs against plain versions.

All texts are made up for the tests.
"""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
import regex
from pyspark.sql import functions as F
from tokenizers import Regex, Tokenizer
from tokenizers.pre_tokenizers import Split

from lpretain.llm import byte_pairs, ranked_search
from lpretain.llm.byte_pairs import BytePairs, decode_ids, encode_texts
from lpretain.llm.periodic_runs import collapse_runs, find_runs, run_report
from lpretain.llm.ranked_search import best_documents
from lpretain.llm.tokenids import default_tokenizer

CLASHING = ["ids", "tokens", "runs", "start", "length", "period", "longest", "n", "terms", "counts", "score", "rank", "item_id", "term", "df"]


@pytest.fixture(scope="module")
def tokenizer():
    return default_tokenizer("byte_bpe_50k.json")


def _odd_texts(rng):
    letters = list("aabesstred \n\t'0123!?.,éñ") + ["漢字", "ひ", "🙂", "՘", " ", "́", "  ", "<|endoftext|>", "<|endof"]
    texts = ["".join(rng.choices(letters, k=rng.randrange(40))) for _ in range(3000)]
    return [*texts, "", " " * 5000, "ab" * 3000, "x" * 63, "y" * 62, "é" * 40, "".join(rng.choices("etaoinsh", k=20_000))]


def test_ids_and_texts_equal_those_of_the_library(tokenizer):
    texts = _odd_texts(random.Random(5))
    own, library = BytePairs(tokenizer), Tokenizer.from_file(tokenizer)
    ids = [np.frombuffer(x, "<i4").tolist() for x in own.encode(texts)]
    assert ids == [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]
    assert [own.decode(x) for x in ids] == texts
    rng = random.Random(6)
    for _ in range(2000):
        some = [rng.randrange(50257) for _ in range(6)]  # rarely proper UTF-8
        assert own.decode(some) == library.decode(some, skip_special_tokens=False)


def test_familiar_characters_are_split_as_the_library_does():
    split, library = regex.compile(byte_pairs.PIECES).findall, Split(Regex(byte_pairs.PIECES), "isolated")
    for c in filter(byte_pairs._FAMILIAR.fullmatch, map(chr, range(0x2100))):
        text = f"a{c}1{c}!{c} {c}"
        assert split(text) == [piece for piece, _ in library.pre_tokenize_str(text)], hex(ord(c))


def test_other_kinds_of_tokenizer_are_refused():
    with pytest.raises(ValueError):
        BytePairs(default_tokenizer("word_bpe_49k.json"))


def _odd_rows(spark):
    rows = [(1, "a b " * 6), (1, "a b " * 6), (None, "a b"), (None, None), (2, None), (3, ""), (4, " \n "), (5, "c " * 30_000)]
    return spark.createDataFrame(rows, "doc_id long, text string").withColumns({name: F.lit("clash") for name in CLASHING})


def test_encoding_of_odd_rows(spark, tokenizer):
    docs = _odd_rows(spark)
    encoded = encode_texts(docs, tokenizer)
    assert [len(r.ids) for r in encoded.where("doc_id = 1").collect()] == [13, 13]
    assert encoded.where("doc_id in (2, 3) and size(ids) > 0").isEmpty()
    decoded = decode_ids(encoded.withColumn("text", F.lit(1)), tokenizer)
    assert decoded.columns == ["doc_id", "text"]
    want = Counter((r.doc_id, r.text or "") for r in docs.collect())
    assert Counter(map(tuple, decoded.collect())) == want
    assert decode_ids(encoded.withColumn("ids", F.lit(None).cast("array<int>")), tokenizer).where("text is not null").isEmpty()
    assert decode_ids(encode_texts(docs.limit(0), tokenizer), tokenizer).isEmpty()


def _plain_runs(words, repeats=4, shortest=6):
    found = {}
    for p in range(1, len(words) // repeats + 1):
        i = 0
        while i + p < len(words):
            j = i
            while j + p < len(words) and words[j] == words[j + p]:
                j += 1
            if j > i and j + p - i >= max(repeats * p, shortest):
                found.setdefault((i, j + p), p)
            i = j + 1
    return [(a, b, p) for (a, b), p in found.items()]


def _repetitive(rng):
    words = [rng.randrange(rng.choice([1, 2, 5])) for _ in range(rng.choice([0, 1, 5, 8, 30, 120]))]
    for _ in range(rng.randrange(4) if words else 0):
        start, period = rng.randrange(len(words)), rng.randint(1, 12)
        for i in range(start + period, min(len(words), start + period * rng.randint(3, 9) + rng.randrange(5))):
            words[i] = words[i - period]
    return words


def test_runs_equal_those_of_a_plain_scan():
    rng = random.Random(3)
    for _ in range(600):
        texts = [_repetitive(rng) for _ in range(rng.randint(1, 6))]
        bounds = np.cumsum([0, *map(len, texts)])
        items = np.array([w for t in texts for w in t], np.uint64) + np.uint64(1 << 40)
        want = sorted((a + first, b + first, p) for t, first in zip(texts, bounds.tolist()) for a, b, p in _plain_runs(t))
        assert sorted(map(tuple, find_runs(items, bounds).tolist())) == want


def test_runs_of_odd_rows(spark):
    docs = _odd_rows(spark)
    rows = Counter((r.doc_id, tuple(map(tuple, r.runs)), r.text) for r in collapse_runs(docs).collect())
    assert rows == Counter({(1, ((0, 12, 2),), "a b"): 2, (None, (), "a b"): 1, (None, (), ""): 1, (2, (), ""): 1, (3, (), ""): 1,
                            (4, (), ""): 1, (5, ((0, 30_000, 1),), "c"): 1})
    assert collapse_runs(docs.limit(0)).isEmpty()
    with pytest.raises(ValueError):
        collapse_runs(docs, repeats=2)


def test_report_names_the_first_of_the_longest_runs(spark):
    docs = spark.createDataFrame([(1, "x a a a a a a y b b b b b b z")], "doc_id long, text string")
    row = run_report(docs).first()
    assert (row.n_runs, row.start, row.length, row.period, row.exponent_milli) == (2, 1, 6, 1, 6000)


def _plain_search(docs, items, k):
    def terms(text):
        return Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")))

    known = [(i, c, c.total()) for i, t in docs if i is not None and (c := terms(t))]
    df, total = Counter(t for _, c, _ in known for t in c), sum(n for *_, n in known)
    weight = {t: math.floor(1000 * math.log((2 * len(known) + 2) / (2 * d + 1))) for t, d in df.items()}
    for item, text in items:
        scores = []
        for i, own, n in known:
            m = 25 + 75 * n * len(known) // total
            score = sum(r * weight[t] * (10**9 * own[t] // (1000 * own[t] + 8 * m)) for t, r in terms(text).items() if t in own)
            scores += [(-score, i)] if score > 0 else []
        yield from ((item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k], 1))


def test_search_equals_scoring_every_document(spark, monkeypatch):
    rng = random.Random(11)
    common, rare = [f"w{i}" for i in range(30)], [f"Ré{i}" for i in range(300)]

    def text(n):
        return " ".join(rng.choices(common, k=n) + rng.choices(rare, k=n // 5))

    docs = [(i, text(rng.choice([1, 5, 40, 300]))) for i in range(700)]
    docs += [(1000 + i, docs[i % 3][1]) for i in range(120)]  # ties
    items = [(i, text(rng.choice([2, 30]))) for i in range(45)]
    # Small trees, so that there are several of them, with many branches.
    monkeypatch.setattr(ranked_search, "TREE_ITEMS", 20)
    monkeypatch.setattr(ranked_search, "PASS_ITEMS", 30)
    frames = [spark.createDataFrame(rows, f"{key} long, text string") for rows, key in ((docs, "doc_id"), (items, "item_id"))]
    for k in (1, 10):
        assert sorted(map(tuple, best_documents(*frames, k=k).collect())) == sorted(_plain_search(docs, items, k))


def test_tree_search_opens_few_leaves():
    """The bounds let the search leave out most documents."""
    rng = np.random.default_rng(4)
    rows = [np.unique(np.concatenate([rng.integers(0, 20, 8), rng.integers(20, 1000, 3)])) for _ in range(4000)]
    firsts = np.cumsum([0, *map(len, rows)])
    tree = ranked_search.DocumentTree(np.arange(4000), np.full(4000, 100), firsts, np.concatenate(rows), np.ones(firsts[-1], np.int64), 1000)
    opened = []

    class Watched(list):
        def __getitem__(self, node):
            opened.append(node)
            return super().__getitem__(node)

    tree.spans = Watched(tree.spans)
    target = rows[77]
    best = tree.search(target, np.where(target < 20, 1, 50), [], 1)
    assert best[0][1] == 77 and len(opened) < len(tree.spans) / 4


def test_search_of_odd_rows(spark):
    docs = _odd_rows(spark)
    items = spark.createDataFrame([(1, "B"), (1, "B"), (2, None), (3, "!"), (None, "a"), (4, "unseen"), (5, "c")], "item_id long, text string") \
        .withColumns({"doc_id": F.lit(1), "score": F.lit("clash")})
    rows = sorted((r.item_id, r["rank"], r.doc_id) for r in best_documents(docs, items).collect())
    assert rows == [(1, 1, 1), (1, 2, 1), (5, 1, 5)]
    assert best_documents(docs.limit(0), items).isEmpty() and best_documents(docs, items.limit(0)).isEmpty()
    assert best_documents(docs.where("doc_id = 3"), items).isEmpty()
