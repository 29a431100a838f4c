"""Operators on texts against brute-force versions, over small rows made up for the tests."""

from __future__ import annotations

import random
import re
import textwrap
import zlib
from itertools import combinations

import numpy as np
import pytest
from tokenizers import Tokenizer

from lpretain.llm import benchmark_leaks, packing, simple8b, token_files
from lpretain.llm.benchmark_leaks import leaked_items
from lpretain.llm.components import components
from lpretain.llm.licence_texts import FULL_TEXTS, long_texts
from lpretain.llm.licences import licences_of
from lpretain.llm.near_copies import Forest, _regions, near_copy_groups
from lpretain.llm.repeated_passages import _pack, _unpack, without_repeated_passages
from lpretain.llm.staging import fresh_path
from lpretain.llm.tokenids import default_tokenizer

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, part string"  # `part` is also a name that operators use inside


def _texts() -> list[tuple[int | None, str | None, str]]:
    r = random.Random(5)
    vocabulary = ["".join(r.choices("abcdeéß", k=r.randint(1, 6))) for _ in range(400)]
    base = [r.choices(vocabulary, k=n) for n in (130, 300, 70, 9, 2, 1)]
    shared = r.choices(vocabulary, k=60)
    rows = []
    for words in base:
        for edits in (0, 0, 1, 2, 6):
            copy = list(words)
            for _ in range(min(edits, len(copy) - 1)):
                copy[r.randrange(len(copy))] = r.choice(vocabulary)
            rows.append(r.choice([" ", "\n", " \t"]).join(copy))
    rows += [" ".join(r.choices(vocabulary, k=50) + shared + r.choices(vocabulary, k=k)) for k in (0, 5, 80)]
    rows += ["same " * 120, "", "   \n", None, "Don't <|endoftext|> STOP, l'été 12!", " ".join(r.choices(vocabulary, k=9000))]
    r.shuffle(rows)
    return [(7 * i, text, "x") for i, text in enumerate(rows)]


@pytest.fixture(scope="module")
def texts():
    return _texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame(texts, SCHEMA).repartition(3)


def _ids(text: str | None, end: int) -> np.ndarray:
    library = Tokenizer.from_file(default_tokenizer())
    return np.array([*library.encode(text or "", add_special_tokens=False).ids, end], "<u4")


def test_simple8b_round_trip():
    r = np.random.default_rng(1)
    for case in range(60):
        size = int(r.integers(0, 400))
        values = (2 ** r.uniform(0, r.choice([1, 8, 20, 63.9]), size)).astype(np.uint64)
        values[: size // 3] = case % 2
        bounds = np.unique(np.concatenate([[0, size], r.integers(0, size + 1, 3)]))
        words, offsets, escaped = simple8b.encode(values, bounds)
        assert (simple8b.decode(words, offsets, np.diff(bounds), escaped) == values).all()


def test_token_files_give_back_all_ids(spark, docs, texts):
    path = fresh_path(docs, "tokens-test")
    token_files.write_token_files(docs, path, default_tokenizer())
    found = {r["doc_id"]: r for r in token_files.token_file_digest(spark, path).collect()}
    start = 0
    for doc, text, _ in sorted(texts):
        ids = _ids(text, 2)
        assert (found[doc]["start"], found[doc]["n_tokens"], found[doc]["ids_crc32"]) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert len(found) == len(texts)


def test_packed_documents_hold_every_id_once(docs, texts):
    limits = packing.Limits(tokens=256, segments=4, loss_tokens=256)
    rows = packing.pack_documents(docs, default_tokenizer(), limits, with_ids=True).collect()
    for doc, text, _ in texts:
        pieces = sorted((r["start"], r["ids"]) for r in rows if r["doc_id"] == doc)
        assert [i for _, part in pieces for i in part] == _ids(text, 1).tolist()
    sequences: dict[int, list] = {}
    for r in rows:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for parts in sequences.values():
        parts.sort()
        assert len(parts) <= 4 and [a for a, _ in parts] == [sum(n for _, n in parts[:k]) for k in range(len(parts))]
        assert sum(n for _, n in parts) <= 256


def test_packed_examples_respect_all_limits(spark):
    r = random.Random(2)
    rows = [(i, r.randint(1, 120), r.randint(0, 60), 0) for i in range(300)] + [(900, 500, 1, 0), (901, None, 1, 0), (902, -4, 1, 0)]
    examples = spark.createDataFrame(rows, "example_id long, n_tokens int, n_loss_tokens int, offset int")
    limits = packing.Limits(tokens=128, segments=3, loss_tokens=64)
    found = packing.pack_examples(examples, limits).collect()
    assert {r["example_id"] for r in found if r["sequence_id"] is None} >= {900, 901, 902}
    sequences: dict[int, list] = {}
    for row in found:
        if row["sequence_id"] is not None:
            sequences.setdefault(row["sequence_id"], []).append(row)
    for own in sequences.values():
        assert len(own) <= 3 and sum(r["n_tokens"] for r in own) <= 128 and sum(r["n_loss_tokens"] for r in own) <= 64


def _sets(texts):
    low = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    for doc, text, _ in texts:
        w = WORDS.findall((text or "").translate(low))
        yield doc, {tuple(w[k : k + 3]) for k in range(max(len(w) - 2, 1))} if w else set()


@pytest.mark.parametrize("forest", [Forest(), Forest(crowded=3, block=4)], ids=["usual", "crowded"])
def test_near_copies_equal_brute_force(docs, texts, forest):
    sets = dict(_sets(texts))
    group = {d: d for d in sets}
    for a, b in combinations(sorted(sets), 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= 85 * len(sets[a] | sets[b]):
            group = {d: min(group[a], group[b]) if g in (group[a], group[b]) else g for d, g in group.items()}
    found = near_copy_groups(docs, forest=forest).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in found} == \
        {d: (len(s), group[d], group[d] == d) for d, s in sets.items()}


def test_prefixes_grow_where_regions_are_crowded(spark):
    # Signatures of one tree: all agree in the first three hashes, and ten each in the fourth.
    signed = [(i, np.array([1, 2, 3, i // 10, 60 + i, 110 + i], "<u4").tobytes()) for i in range(40)] + [(99, np.arange(6, dtype="<u4").tobytes())]
    forest = Forest(trees=1, crowded=10, more=0)
    regions: dict[int, set] = {}
    for r in _regions(spark.createDataFrame(signed, "doc_id long, signature binary"), forest).collect():
        regions.setdefault(r["part"], set()).add(r["doc_id"])
    assert sorted(map(sorted, regions.values())) == [[*range(k, k + 10)] for k in range(0, 40, 10)] + [[99]]


def test_copies_that_only_resemble_one_text_stay_together(spark):
    """Differing copies of one text are each alike to it and not to each other; some resemble only a copy."""
    r = random.Random(8)

    def changed(words):
        words = list(words)
        for k in r.sample(range(0, 300, 4), 7):
            words[k] = f"x{r.random()}"
        return words

    first = [f"w{i}" for i in range(300)]
    copies = [changed(first) for _ in range(500)]
    further = [changed(copies[k]) for k in range(0, 500, 25)]
    docs = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate([*copies, *further, first, [f"y{i}" for i in range(300)]])], "doc_id long, text string")
    for forest in (Forest(), Forest(crowded=60, block=50)):
        groups = {r["doc_id"]: r["component_id"] for r in near_copy_groups(docs, forest=forest).collect()}
        assert {groups[i] for i in range(521)} == {0} and groups[521] == 521


def test_components_of_a_long_chain(spark):
    links = spark.range(200).selectExpr("id + 1 as a", "id as b").union(spark.sql("select 500L, 400L")).union(spark.sql("select null, 3L"))
    assert {tuple(r) for r in components(links).collect()} == {(i, 0) for i in range(201)} | {(500, 400), (400, 400)}


def test_repeated_passages_equal_brute_force(docs, texts):
    found = {r["doc_id"]: r for r in without_repeated_passages(docs).collect()}
    first: dict[tuple, int] = {}
    for doc, text, _ in sorted(texts):
        w = WORDS.findall(text or "")
        gone = set()
        for k in range(len(w) - 49):
            if first.setdefault(tuple(w[k : k + 50]), doc) < doc:
                gone.update(range(k, k + 50))
        row = found[doc]
        assert (row["n_words"], row["n_removed"], row["part"]) == (len(w), len(gone), "x")
        assert WORDS.findall(row["text"] or "") == [x for i, x in enumerate(w) if i not in gone]
        assert gone or row["text"] == text
    assert sum(r["n_removed"] for r in found.values()) > 100


def test_packed_runs_of_repeated_rows():
    for distance in range(1, 600):
        start = np.concatenate([np.arange(distance + 1), np.arange(5)])
        doc = np.full(len(start), 7)
        found = _unpack([_pack(np.zeros(len(start), np.int64), doc, start, start.astype(np.uint64))])
        assert (found[0] == doc).all() and (found[1] == start).all()


def test_repeated_passages_of_long_repeated_rows(spark):
    word = iter(range(100_000))
    fill = lambda n: " ".join(f"w{next(word)}" for _ in range(n))
    shared, rows = fill(60), []
    for doc in range(1, 9):
        text = f"{fill(2000 + 37 * doc)} {shared} {fill(1500)}"
        rows += [(doc, text)] * 3
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "50")
    try:
        found = without_repeated_passages(docs).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    texts = dict(rows)
    assert len(found) == len(rows)
    assert all(r["text"] == (texts[r["doc_id"]] if r["doc_id"] == 1 else texts[r["doc_id"]].replace(shared + " ", "")) for r in found)


def test_licences(spark):
    mit = FULL_TEXTS[0][1].replace("\n\n", "\n\nCopyright (c) 2020 Somebody\n\n", 1).upper()
    rows = [(1, mit), (2, "Some text.\nReleased under the MIT Licence!\nlicensed under CC BY-NC 4.0"), (3, "MIT"), (4, None), (5, ""),
            (None, "Licensed under the Apache License, Version 2.0.")]
    found = {r["doc_id"]: (r["whole_text"], r["licences"]) for r in licences_of(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {1: ("MIT", ["MIT"]), 2: (None, ["CC-BY-NC-4.0", "MIT"]), 3: (None, []), 4: (None, []), 5: (None, []),
                     None: ("Apache-2.0", ["Apache-2.0"])}


def _wrapped(text: str, width: int | None) -> str:
    """The text with its paragraphs wrapped anew, or all on one line."""
    if width is None:
        return " ".join(text.split())
    return "\n\n".join(textwrap.fill(" ".join(p.split()), width) for p in re.split(r"\n\s*\n", text))


def _whole_texts(spark, texts: list[str]) -> list[str | None]:
    found = licences_of(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    return [r["whole_text"] for r in sorted(found)]


@pytest.mark.parametrize("notice", ["Copyright (c) 2020 Some Body and the other authors of this library", "Copyright Some Body"])
def test_short_licences_however_wrapped(spark, notice):
    cases = [(name, _wrapped(f"{notice}\n\n{text}" if "License" not in text[:30] else text.replace("\n\n", f"\n\n{notice}\n\n", 1), width))
             for name, text in FULL_TEXTS for width in (30, 60, 72, 80, 100, None)]
    assert _whole_texts(spark, [text for _, text in cases]) == [name for name, _ in cases]
    # A licence without one of its sentences is another text.
    mit = FULL_TEXTS[0][1]
    assert _whole_texts(spark, [mit[: mit.index("IN NO EVENT")]]) == [None]


def test_long_licences_however_wrapped(spark):
    cases = [(name, _wrapped(text, width)) for name, text in long_texts() for width in (50, 72, 100, None)]
    cases += [("Apache-2.0", text.replace("[yyyy] [name of copyright owner]", "2019 Some Body")) for name, text in long_texts() if name == "Apache-2.0"]
    assert {"Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0", "CC0-1.0"} <= {name for name, _ in cases}
    found = _whole_texts(spark, [text for _, text in cases])
    assert [(name, i) for i, (name, _) in enumerate(cases) if found[i] != name] == []


def test_benchmark_leaks(spark):
    r = random.Random(3)
    word = lambda: "".join(r.choices("abcdefgh", k=5))
    items = [(i, " ".join(word() for _ in range(r.randint(12, 40))) + ". " + " ".join(word() for _ in range(6)) + ".") for i in range(70)]
    fill = lambda n: " ".join(word() for _ in range(n))
    rows = [(i, fill(100)) for i in range(20)] + [(100 + i, f"{fill(37 * i)} {items[i][1].upper()} {fill(9)}") for i in range(20)]
    rows += [(200, items[3][1].split(". ")[0]), (201, None), (202, "")]
    items += [(90, None), (91, ""), (None, fill(20))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    found = leaked_items(docs, bench)
    assert {(r["doc_id"], r["item_id"]) for r in found.collect()} == {(100 + i, i) for i in range(20)}
    assert leaked_items(docs, bench.limit(0)).schema == found.schema


def test_short_items_beside_a_long_one(spark):
    r = random.Random(4)
    word = lambda: "".join(r.choices("abcdefgh", k=5))
    fill = lambda n: [word() for _ in range(n)]
    short = [fill(20) for _ in range(30)]
    items = [(i, " ".join(w[:14]) + ". " + " ".join(w[14:]) + ".") for i, w in enumerate(short)]
    long = " ".join(fill(3000)) + ". " + " ".join(fill(6)) + "."
    scattered = fill(4000)
    for i, w in enumerate(short[0]):
        scattered[150 * i + 75] = w
    rows = [(1, " ".join(scattered)), (2, " ".join([*fill(900), items[1][1], *fill(900)])), (3, " ".join([*fill(50), long, *fill(2000)]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for bench in (items, [*items, (99, long)]):
        found = leaked_items(docs, spark.createDataFrame(bench, "item_id long, text string")).collect()
        assert {(x["doc_id"], x["item_id"]) for x in found} == {(2, 1), *([(3, 99)] if len(bench) > 30 else [])}


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    assert near_copy_groups(none).count() == 0
    assert without_repeated_passages(none).count() == 0
    assert packing.pack_documents(none, default_tokenizer()).count() == 0
    assert licences_of(none).count() == 0
    path = fresh_path(docs, "tokens-empty")
    token_files.write_token_files(none, path, default_tokenizer())
    assert token_files.token_file_digest(spark, path).count() == 0


def test_benchmark_leaks_are_the_same_however_many_indexes(spark, monkeypatch):
    draw = random.Random(12)
    items = [(i, " ".join(f"w{draw.randrange(900)}" for _ in range(draw.choice([8, 20, 300]))) + ". " + f"answer{i}") for i in range(40)]
    docs = spark.createDataFrame([(i, f"some words before {text} and after") for i, text in items[::2]] + [(99, "nothing of the kind")], "doc_id long, text string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    whole = sorted(map(tuple, leaked_items(docs, bench).select("doc_id", "item_id").collect()))
    assert whole == [(i, i) for i, _ in items[::2]]
    monkeypatch.setattr(benchmark_leaks, "MAX_ITEMS", 7)
    monkeypatch.setattr(benchmark_leaks, "INDEXES", 3)
    assert sorted(map(tuple, leaked_items(docs, bench).select("doc_id", "item_id").collect())) == whole
