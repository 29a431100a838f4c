"""Every stage of the corpus pipeline on small made-up documents, with odd rows among them."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

WORDS = random.Random(1).choices("an ber con dal eri fol gan hum iso jul kan lor mun nel ost".split(), k=4000)
ODD = [(None, None), (None, "no id"), (900, None), (901, "")]


def _prose(seed: int, n: int = 120) -> str:
    r = random.Random(seed)
    return " ".join("".join(r.choices(WORDS, k=2)) + ("." if i % 12 == 11 else "") for i in range(n))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Labels and benchmark items for 60 documents, of which every fifth is shouted junk."""
    path = tmp_path_factory.mktemp("tables")
    labels = [(i, int(i % 5 != 0), 0) for i in range(60)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, _prose(5000, 30)), (2, None)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    texts = [(i, "!!! BUY NOW $$$ " * 30 if i % 5 == 0 else _prose(i)) for i in range(60)]
    _docs(spark, [*texts, *ODD, (1, _prose(1)), (100, _prose(7) + " more")]).write.parquet(f"{path}/documents.parquet")
    return str(path)


def _docs(spark, rows):
    """Documents with the columns of the real ones and some that stages use themselves."""
    table = spark.createDataFrame(rows, "doc_id long, text string")
    return table.withColumns({"lang": F.lit("en"), "source": F.lit("s"), "n_chars": F.length("text"), "_home": F.lit(1), "component": F.lit("c")})


def _run(spark, folder, stage, rows):
    docs = _docs(spark, rows)
    assert stage(spark, docs.limit(0), folder).isEmpty()
    left = stage(spark, docs, folder)
    assert left.columns == docs.columns
    return sorted(((r.doc_id, r.text) for r in left.collect()), key=str)


def test_poor_texts_go(spark, folder):
    rows = [(i, "!!! BUY NOW $$$ " * 30 if i % 5 == 0 else _prose(i)) for i in range(60)]
    good = [r for r in rows if r[0] % 5]
    found = _run(spark, folder, corpus_pipeline.drop_poor_texts, rows + [good[0], (None, "no id")])
    assert found == sorted([*good, good[0], (None, "no id")], key=str)


def test_one_of_each_group_of_copies_stays(spark, folder):
    text = _prose(1, 300)
    rows = [(3, text), (3, text), (5, text + " more"), (6, _prose(2)), *ODD]
    assert _run(spark, folder, corpus_pipeline.drop_near_copies, rows) == sorted([r for r in rows if r[0] != 5], key=str)


def test_repeated_passages_are_cut_once(spark, folder):
    shared = _prose(3, 60)
    rows = [(1, shared), (1, shared), (2, f"before {shared} after"), *ODD]
    assert _run(spark, folder, corpus_pipeline.cut_repeated_passages, rows) == sorted([(1, shared), (1, shared), (2, "before after"), *ODD], key=str)


def test_leaked_items_take_their_documents_along(spark, folder):
    rows = [(1, _prose(9) + " " + _prose(5000, 30)), (2, _prose(9)), *ODD]
    assert _run(spark, folder, corpus_pipeline.drop_benchmark_leaks, rows) == sorted(rows[1:], key=str)


def test_whole_pipeline_packs_what_stages_keep(spark, folder):
    pieces = corpus_pipeline.run(spark, folder)
    kept = {r.doc_id for r in pieces.select("doc_id").collect()}
    assert kept == {None, 900, 901, *(i for i in range(60) if i % 5)}
    assert pieces.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 2048").isEmpty()
