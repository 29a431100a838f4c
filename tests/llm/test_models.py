"""Learned operators and vector search, by held-out accuracy and brute force on rows made up for the tests."""

from __future__ import annotations

import random
import tracemalloc

import numpy as np
import pytest

from lpretain.llm import additive_model, page_text
from lpretain.llm.nearest_vectors import nearest_vectors
from lpretain.llm.quality import score_quality
from lpretain.llm.toxicity import fit_linear, flagged_texts, kinds_of, score_toxicity


def test_additive_model_learns_an_interaction():
    x = np.random.default_rng(0).uniform(-1, 1, (6000, 4))
    y = (x[:, 0] * x[:, 1] > 0).astype(float)
    model = additive_model.fit(x[:4000], y[:4000])
    assert ((model.probability(x[4000:]) >= 0.5) == y[4000:]).mean() > 0.93
    assert additive_model.fit(x[:0], y[:0]).probability(x[:2]).tolist() == [0.5, 0.5]


# Abuse for made-up toxic texts.
ABUSE = ["clown", "idiot", "loser", "moron", "stupid", "disgusting", "pathetic", "scum", "trash", "worthless"]


@pytest.fixture(scope="module")
def marked(spark):
    """Docs with clean, shouting and abusive texts, and their labels (abuse invented for the test)."""
    r, rows = random.Random(1), []
    words = ["".join(r.choices("abcdefgh", k=r.randint(2, 9))) for _ in range(300)]
    for i in range(900):
        text = r.choices(words, k=r.randint(5, 60))
        poor, toxic = i % 5 == 0, i % 4 == 0
        if toxic:
            text.insert(r.randrange(len(text)), r.choice(ABUSE))
        rows.append((i, " ".join(text).upper() + "!!" if poor else " ".join(text) + ".", int(not poor), int(toxic)))
    table = spark.createDataFrame(rows + [(1000, None, 1, 0), (1001, "", None, 3)], "doc_id long, text string, quality int, toxic int")
    return table.select("doc_id", "text"), table.select("doc_id", "quality", "toxic")


def test_quality_on_held_out_rows(marked):
    docs, labels = marked
    found = score_quality(docs, labels).join(labels, "doc_id").toPandas()
    assert len(found) == 902 and found.score.between(0, 1).all()
    held = found[found.held_out & found.quality.notna()]
    assert len(held) > 200 and (held.predicted == held.quality).mean() > 0.97
    assert set(score_quality(docs, labels.limit(0)).toPandas().score) == {0.5}


def test_toxicity_on_held_out_rows(marked):
    docs, labels = marked
    learned = flagged_texts(docs, labels.where("doc_id % 3 <> 0"))
    found = score_toxicity(docs, learned, ["toxic"]).withColumnRenamed("toxic", "p").join(labels, "doc_id").toPandas()
    held = found[(found.doc_id % 3 == 0) & (found.doc_id < 1000)]
    assert len(found) == 902 and (held.predicted == held.toxic).mean() > 0.97


def test_nearest_vectors(spark):
    r = np.random.default_rng(4)
    matrix = r.normal(size=(1500, 24)).astype(np.float32)
    matrix[100:140] = matrix[50]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(matrix)]
    odd = [(5000, None), (5050, [0.0] * 24), (5100, [float("nan")] * 24), (5150, [1.0, None]), (5200, [1.0, 2.0]), (5250, [2.0, 4.0])]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    found = nearest_vectors(vectors, "vec_id % 50 = 0").toPandas()
    unit = matrix.astype(float) / np.linalg.norm(matrix.astype(float), axis=1, keepdims=True)
    hits = total = 0
    for q in range(0, 1500, 50):
        score = unit @ unit[q]
        score[q] = -2
        best = np.lexsort((np.arange(1500), -score.round(12)))[:5]
        mine = found[found.query_id == q].sort_values("rank")
        hits, total = hits + len(set(best) & set(mine.vec_id)), total + 5
        assert np.allclose(mine.score, score[mine.vec_id])
    assert hits / total >= 0.9
    assert found[found.query_id == 50].sort_values("rank").vec_id.tolist() == [100, 101, 102, 103, 104]
    assert found[found.query_id == 5200].vec_id.tolist() == [5250]
    assert not set(found.query_id) & {5000, 5050, 5100, 5150}


def test_unrelated_vectors_do_not_change_what_is_found(spark):
    """Adding many vectors at right angles to all others leaves every neighbour in place."""
    r = np.random.default_rng(8)
    own = [(i, [*r.normal(size=12).tolist(), *[0.0] * 12]) for i in range(300)]
    others = [(1001 + 50 * i, [*[0.0] * 12, *r.normal(size=12).tolist()]) for i in range(12_000)]
    alone, among = ({(v.query_id, v.rank, v.vec_id) for v in nearest_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), "vec_id % 10 = 0").collect()}
                    for rows in (own, own + others))
    assert len(alone) == 150 and alone == among


def test_few_vectors_are_all_compared(spark):
    r = np.random.default_rng(6)
    rows = [(100 * n + i, r.normal(size=n).tolist()) for n in (16, 64) for i in range(5)]
    found = nearest_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), "true").toPandas()
    assert {(q, v) for q, v in zip(found.query_id, found.vec_id)} == {(a, b) for a, _ in rows for b, _ in rows if a != b and a // 100 == b // 100}


def _page(r: random.Random) -> tuple[str, str]:
    words = lambda n: " ".join("".join(r.choices("abcdefg", k=4)) for _ in range(n))
    parts = [words(r.randint(5, 40)) + "." for _ in range(r.randint(1, 6))]
    menu = "".join(f'<li><a href="/">{words(1)}</a></li>' for _ in range(5))
    html = (f"<html><head><title>x</title><script>if (a < b) {{}}</script></head><body><nav><ul>{menu}</ul></nav><div class='post'>"
            + "".join(f"<p>{p}\n" for p in parts) + f"</div><div class='comments'><p>{words(9)}.</p></div><footer>&copy; {words(3)}</footer>")
    return html, " ".join(parts)


def test_main_text_of_unseen_pages(spark):
    r = random.Random(8)
    model = page_text.train([_page(r) for _ in range(150)])
    pages = [_page(r) for _ in range(60)]
    rows = [(i, "u", html) for i, (html, _) in enumerate(pages)] + [(100, None, None), (101, "u", ""), (102, "u", "<p>"), (103, "u", "<b>a &amp; b")]
    found = {p["page_id"]: p for p in page_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string"), model).collect()}
    assert sum(found[i]["text"] == text for i, (_, text) in enumerate(pages)) >= 58
    assert all(p["n_chars"] == len(p["text"]) for p in found.values())
    assert [found[i]["text"] for i in (100, 101, 102)] == ["", "", ""]


@pytest.mark.parametrize("start", ["<body><p>", "<p>", "<img src=x>", "<b>", ""])
def test_blocks_after_an_open_head(start):
    blocks = page_text.leaf_blocks(f"<html><head><meta charset=utf-8><title>t</title>\n<style>s</style>\n{start}a<div>b</div></html>")
    assert [b.text for b in blocks] == ["a", "b"]


def test_blocks_of_broken_markup():
    blocks = page_text.leaf_blocks("<div>a<b>b</b>  c<br>d<p>e<p><i>f</div>g&amp;<style>x</style><!-- y -->")
    assert [b.text for b in blocks] == ["ab c d", "e", "f", "g&"]


def test_linear_model_is_fitted_to_its_maximum():
    r = np.random.default_rng(3)
    table = r.random((400, 12)) < 0.3
    labels = (r.random(400) < 1 / (1 + np.exp(1 - table @ r.normal(size=12) * 2))).astype(float)
    rows, columns = np.nonzero(table)
    earlier = r.random((400, 1))
    model = fit_linear(rows, columns, 12, earlier, labels)
    gap = model.probability(rows, columns, 400, earlier) - labels
    assert np.abs(np.append(gap @ table, gap @ earlier) / 400 + 1e-4 * model.weights).max() < 1e-6 and abs(gap.mean()) < 1e-6


def test_kinds_of_flagged_texts_share_their_telling_words():
    r = np.random.default_rng(5)
    kind = np.arange(600) % 3  # the third is harmless
    table = np.column_stack([r.random((600, 30)) < 0.3, *[(kind == k)[:, None] & (r.random((600, 4)) < 0.6) for k in (0, 1)]])
    rows, columns = np.nonzero(table)
    marks = kinds_of(rows, columns, table.shape[1], (kind < 2).astype(float), 2)
    assert (marks[kind == 2] == 0).all()
    share = np.array([marks[kind == k].mean(axis=0) for k in (0, 1)])
    assert sorted(share.argmax(axis=1)) == [0, 1] and share.max(axis=1).min() > 0.95
    assert kinds_of(rows, columns, table.shape[1], np.zeros(600), 2).sum() == 0


def test_deeply_nested_pages_take_little_memory():
    sizes = []
    for depth in (500, 4000):
        page = "".join(f'<div class="a b{chr(97 + i % 26)}{chr(97 + i // 26 % 26)}{chr(97 + i // 676)}">t' for i in range(depth))
        tracemalloc.start()
        blocks = page_text.leaf_blocks(page)
        sizes.append(tracemalloc.get_traced_memory()[1])
        tracemalloc.stop()
        assert len(blocks) == depth and {"tag:div", "is:a", "is:baaa"} <= blocks[-1].path()
    assert sizes[1] < 16 * sizes[0]  # 64 times as much if every block held its ancestors
