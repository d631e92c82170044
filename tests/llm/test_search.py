"""Exact top-k products, ranked search and spelling variants against brute-force versions."""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from dataclasses import replace

import pytest

from tallyspark.llm.components import connected_components
from tallyspark.llm.ranking import Ranking, search
from tallyspark.llm.spelling import spelling_variants, word_counts
from tallyspark.llm.topk import Search, top_products

VECTORS = "vec_id long, embedding array<float>, vector string"


def vectors() -> list[tuple]:
    r = random.Random(2)
    rows = [(i, [r.gauss(0, 0.3) for _ in range(9)], "clash") for i in range(300)]
    rows += [(300 + i, [0.25] * 9, None) for i in range(80)]  # equal vectors: ties everywhere
    rows += [(400, [0.0] * 9, None), (401, None, None), (402, [], None), (403, [0.1, None] + [0.0] * 7, None), (404, [float("nan")] * 9, None)]
    rows += [(405, [float("inf")] * 9, None), (None, [0.1] * 9, None), (406, [0.5, 0.5], None), (407, [-0.5, 1.0], None), (408, [1e30] * 9, None)]
    return rows + rows[:3]


@pytest.mark.parametrize("how", [Search(top=5), Search(top=5, segments=3, block=64, queries=16, cells=100), Search(top=500, block=100)])
def test_top_products_equal_all_products(spark, how):
    rows = vectors()
    df = spark.createDataFrame(rows, VECTORS).repartition(3)
    stored = {r["vec_id"]: r["embedding"] for r in df.collect()}  # single precision
    whole = {i: [math.floor(64 * v) for v in x] for i, x in stored.items() if i is not None and i != 408 and x and all(v is not None and math.isfinite(v) for v in x)}
    want = []
    for q in (i for i in whole if i % 7 == 0):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], x)), i) for i, x in whole.items() if i != q and len(x) == len(whole[q]))
        want += [(q, rank, i, -score) for rank, (score, i) in enumerate(scores[: how.top], 1)]
    got = top_products(df, df.where("vec_id % 7 = 0"), how)
    assert sorted(tuple(r) for r in got.collect()) == sorted(want)
    assert top_products(df.limit(0), df, how).count() == top_products(df, df.limit(0), how).count() == 0


def lowered(found: list[str]) -> list[str]:
    return [re.sub("[A-Z]", lambda c: c[0].lower(), w) for w in found]


def test_search_equals_scoring_every_document(spark, docs, rows, no_docs):
    items = [(1, rows[0][1][:200]), (2, "ONE two, é!"), (3, None), (4, "nowhere-found 0"), (5, rows[40][1]), (5, "word"), (None, "word"), (6, "Ünd word")]
    asked = spark.createDataFrame(items, "item_id long, text string")
    terms = lambda text: lowered(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or ""))
    held = [(doc_id, Counter(terms(text))) for doc_id, text, *_ in rows if terms(text)]
    n, total, df = len(held), sum(sum(c.values()) for _, c in held), Counter(t for _, c in held for t in c)
    want = []
    for item in {i for i, _ in items if i}:
        own, scores = {t for i, text in items if i == item for t in terms(text)}, []
        for doc_id, c in held:
            m = 10 + 90 * sum(c.values()) * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in own & c.keys())
            scores += [(-score, doc_id)] * (score > 0)
        want += [(item, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:10], 1)]
    assert len({i for i, *_ in want}) == 4
    for how in (Ranking(), replace(Ranking(), item_bytes=300, docs_each=7)):
        assert sorted(tuple(r) for r in search(docs, asked, how).collect()) == sorted(want)
    assert search(no_docs, asked).count() == search(docs, asked.limit(0)).count() == 0


def near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_spelling_variants_equal_comparing_all_words(spark):
    r = random.Random(7)
    words = {"".join(r.choices("aabé", k=r.randint(1, 6))): r.choice((1, 2, 9, 50, 260, 1400)) for _ in range(250)}
    rows = [*words.items(), ("aab", 3), ("", 7), (None, 7), ("aaa", None)]
    words = Counter(words) + Counter({"aab": 3})
    want = []
    forms = {w: min((v for v in words if near(w, v)), key=lambda v: (-words[v], v), default=None) for w in words}
    forms = {w: f if f and words[f] >= 5 * words[w] else None for w, f in forms.items()}
    for w, n in words.items():
        root = w
        while forms[root]:
            root = forms[root]
        want.append((w, forms[w], root, n, sum(near(w, v) for v in words), words[forms[w]] if forms[w] else None))
    assert any(forms[f] for f in forms.values() if f)  # some chains
    df = spark.createDataFrame([(*x, 1) for x in rows], "word string, n long, near int")
    assert sorted(spelling_variants(df).collect()) == sorted(want)
    assert spelling_variants(df.limit(0)).count() == 0


def test_word_counts(spark, docs, rows, no_docs):
    counted = Counter(w for _, text, *_ in rows for w in lowered(re.findall("[A-Za-zÀ-ÿ]+", text or "")))
    assert dict(word_counts(docs, 3, 4).collect()) == {w: n for w, n in counted.items() if n >= 3 and len(w) >= 4}
    assert word_counts(no_docs).count() == 0


def test_connected_components_of_chains_stars_and_pairs(spark):
    r = random.Random(5)
    chain = r.sample(range(1000), 300)
    links = [*zip(chain, chain[1:]), *[(2000, 2000 + i) for i in range(1, 50)], *[(3000 + i, 3049) for i in range(49)], (4001, 4000), (4001, 4000), (5000, 5000)]
    r.shuffle(links)
    want = {n: min(chain) for n in chain} | {2000 + i: 2000 for i in range(50)} | {3000 + i: 3000 for i in range(50)} | {4000: 4000, 4001: 4000}
    df = spark.createDataFrame(links, "id_a long, id_b long").repartition(5)
    assert sorted(connected_components(df).collect()) == sorted(want.items())
    assert connected_components(df.limit(0)).count() == 0
