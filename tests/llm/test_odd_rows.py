"""Every text operator on rows without ids or texts, repeated rows, empty tables and columns named like its own.

All rows are made up for the tests.
"""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from lpretain.llm import packing, page_text, token_files
from lpretain.llm.benchmark_leaks import leaked_items
from lpretain.llm.licence_texts import FULL_TEXTS
from lpretain.llm.licences import licences_of
from lpretain.llm.near_copies import near_copy_groups
from lpretain.llm.nearest_vectors import nearest_vectors
from lpretain.llm.quality import score_quality
from lpretain.llm.repeated_passages import without_repeated_passages
from lpretain.llm.staging import fresh_path
from lpretain.llm.tokenids import default_tokenizer
from lpretain.llm.toxicity import flagged_texts, score_toxicity

CLASHING = ["score", "predicted", "held_out", "quality", "toxic", "features", "component", "component_id", "kept", "node", "leader",
            "n_shingles", "licences", "digest", "item_id", "start", "length", "sequence_id", "n_words", "n_removed", "signature", "region",
            "part", "order", "sketch", "hub", "_docs", "_home", "_hashes", "other0"]
LONG = " ".join(f"w{i}" for i in range(80))


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(1, LONG), (1, LONG), (2, LONG), (None, LONG), (None, None), (3, None), (4, ""), (5, "Released under the MIT License\nRest")]
    plain = spark.createDataFrame(rows, "doc_id long, text string")
    return plain.withColumns({name: F.lit("clash") for name in CLASHING})


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(1, 0, 0), (2, 1, 1), (3, None, None), (4, 0, 1), (9, 1, 0)], "doc_id long, quality int, toxic int") \
        .withColumns({"text": F.lit("clash"), "score": F.lit(1)})


def test_scores_of_odd_rows(docs, labels):
    for marks in (labels, labels.limit(0)):
        scored = score_quality(docs, marks).collect()
        assert len(scored) == 8 and all(0 <= r["score"] <= 1 for r in scored)
        scored = score_toxicity(docs, flagged_texts(docs, marks), ["toxic"]).collect()
        assert len(scored) == 8 and all(0 <= r["toxic"] <= 1 for r in scored)
    assert score_quality(docs.limit(0), labels).count() == 0
    assert score_toxicity(docs.limit(0), flagged_texts(docs.limit(0), labels), ["toxic"]).count() == 0


def test_groups_and_passages_of_odd_rows(docs):
    groups = near_copy_groups(docs).collect()
    assert len(groups) == 8
    assert {r["component_id"] for r in groups if r["doc_id"] in (1, 2)} == {1}
    assert all(r["kept"] for r in groups if r["doc_id"] not in (2,))
    left = without_repeated_passages(docs).collect()
    assert len(left) == 8
    assert {r["n_removed"] for r in left if r["doc_id"] == 2} == {80} and {r["n_removed"] for r in left if r["doc_id"] == 1} == {0}


def test_lookups_of_odd_rows(spark, docs):
    licences = licences_of(docs).collect()
    assert len(licences) == 8 and {r["doc_id"] for r in licences if r["licences"] == ["MIT"]} == {5}
    items = spark.createDataFrame([(1, "w1 w2 w3 w4 w5 w6. w7 w8 w9 w10."), (2, None)], "item_id long, text string").withColumn("doc_id", F.lit(7))
    found = leaked_items(docs, items).collect()
    assert sorted((r["doc_id"] or 0, r["item_id"]) for r in found) == [(0, 1), (1, 1), (1, 1), (2, 1)]
    assert leaked_items(docs.limit(0), items).count() == 0
    assert leaked_items(docs, items.withColumn("text", F.lit("?! ..."))).count() == 0


def test_licences_with_other_list_marks_and_many_names(spark):
    texts = dict(FULL_TEXTS)
    names = ", ".join(f"Person Number{i} Of Some Company" for i in range(60))
    starred = texts["BSD-3-Clause"].replace("\n1.", "\n *").replace("\n2.", "\n *").replace("\n3.", "\n *")
    lettered = texts["BSD-3-Clause"].replace("\n1.", "\n(a)").replace("\n2.", "\nb)").replace("\n3.", "\nc.")
    signed = f"MIT License\n\nCopyright (c) 2019-2024 {names}\n\n" + texts["MIT"]
    rows = [(1, starred), (2, " ".join(lettered.split())), (3, signed), (4, "copyright Someone " + "word " * 50_000)]
    found = {r["doc_id"]: r["whole_text"] for r in licences_of(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {1: "BSD-3-Clause", 2: "BSD-3-Clause", 3: "MIT", 4: None}


def test_repeated_rows_with_a_near_copy_each_give_one_row(spark):
    near = LONG.replace("w40", "other")
    docs = spark.createDataFrame([(1, LONG), (1, LONG), (2, near)], "doc_id long, text string")
    assert sorted((r["doc_id"], r["component_id"], r["kept"]) for r in near_copy_groups(docs).collect()) == [(1, 1, True), (1, 1, True), (2, 1, False)]


def test_token_outputs_of_odd_rows(spark, docs):
    pieces = packing.pack_documents(docs, default_tokenizer()).collect()
    assert sum(r["length"] for r in pieces if r["doc_id"] == 4) == 1  # the end id alone
    path = fresh_path(docs, "tokens-odd")
    token_files.write_token_files(docs, path, default_tokenizer())
    assert token_files.token_file_digest(spark, path).count() == 8


def test_vectors_and_pages_without_rows(spark):
    vectors = spark.createDataFrame([(0, [1.0, 0.0], "c"), (0, [1.0, 0.0], "c"), (None, [1.0, 0.0], "c"), (1, [0.0, 1.0], "c")],
                                    "vec_id long, embedding array<float>, score string")
    assert nearest_vectors(vectors.limit(0), "vec_id % 50 = 0").count() == 0
    assert np.isfinite([r["score"] for r in nearest_vectors(vectors, "vec_id % 50 = 0").collect()]).all()
    model = page_text.train([("<nav>menu</nav><p>one text.</p>", "one text.")])
    pages = spark.createDataFrame([(None, None, None, "c"), (1, None, "<p>one text.</p>", "c")], "page_id long, url string, html string, text string")
    assert page_text.extract_main_text(pages, model).count() == 2
    assert page_text.extract_main_text(pages.limit(0), model).count() == 0
