"""Line and passage deduplication, near duplicates and quality rules against brute force."""

from __future__ import annotations

import re
from collections import defaultdict

import numpy as np
import pytest

from tallyspark.llm import near_dup
from tallyspark.llm.fm_index import FMIndex
from tallyspark.llm.lines import dedup_lines
from tallyspark.llm.near_dup import MinHash, near_duplicates, without_near_duplicates
from tallyspark.llm.passages import remove_repeated, shared_anchors
from tallyspark.llm.quality import LineRules, judge, judge_documents, keep_good


def test_repeated_lines_stay_in_the_first_document(docs, rows, no_docs, spark):
    key = lambda line: "".join(c.lower() if c.isascii() else c for c in line.strip(" \t\n\x0b\x0c\r"))
    first = {}
    for doc_id, text, *_ in sorted(set(rows), key=lambda x: x[0]):
        for line in (text or "").split("\n"):
            first.setdefault(key(line), doc_id)
    want = {d: "\n".join(x for x in (t or "").split("\n") if len(key(x)) < 10 or first[key(x)] == d) for d, t, *_ in rows}
    got = dedup_lines(docs)
    assert got.columns == [*docs.columns, "n_lines", "n_dropped"]
    found = got.collect()
    assert len(found) == len(rows) and {r["doc_id"]: r["text"] for r in found} == want
    assert dedup_lines(no_docs).count() == 0
    unnamed = spark.createDataFrame([(None, "a line of some length"), (1, "a line of some length"), (2, "a line of some length")], "doc_id long, text string")
    assert {(r["doc_id"], r["text"]) for r in dedup_lines(unnamed).collect()} == {(None, "a line of some length"), (1, "a line of some length"), (2, "")}


def test_line_keys_fold_ascii_letters_only_and_are_made_once_a_pass(spark):
    texts = {1: " PLAIN letters here ", 2: "plain LETTERS here", 3: "É: caf\u00c9 AU LAIT", 4: "É: caf\u00c9 au lait\t", 5: "é: caf\u00e9 au lait"}
    kept = dedup_lines(spark.createDataFrame(list(texts.items()), "doc_id long, text string"))
    assert {r["doc_id"] for r in kept.collect() if r["n_dropped"]} == {2, 4}
    # One pass finds who holds a line, the other whose lines go.
    assert kept._jdf.queryExecution().optimizedPlan().toString().count("translate(") == 2


def test_repeated_triples_are_counted_word_by_word():
    draw = np.random.default_rng(3)
    for _ in range(200):
        words = [b"abcdef"[i : i + 1] for i in draw.integers(0, 6, draw.integers(0, 60))]
        triples = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        repeated = {k for i, t in enumerate(triples) if triples.count(t) > 1 for k in range(i, i + 3)}
        assert judge(b" ".join(words), LineRules())[4] == len(repeated)


def test_repeated_passages_go(docs, rows, no_docs):
    seen, want = {}, {}
    for doc_id, text, *_ in sorted(set(rows), key=lambda x: x[0]):
        words = (text or "").encode().split()
        gone = np.zeros(len(words), bool)
        for i in range(len(words) - 12):
            if seen.setdefault(tuple(words[i : i + 13]), doc_id) < doc_id:
                gone[i : i + 13] = True
        want[doc_id] = (len(words), int(gone.sum()), b" ".join(w for w, g in zip(words, gone) if not g).decode())
    got = remove_repeated(docs).collect()
    assert len(got) == len(rows) and {r["doc_id"]: (r["n_words"], r["n_removed"], r["text"]) for r in got} == want
    assert sum(n for _, n, _ in want.values()) > 500
    assert remove_repeated(no_docs).count() == 0


def test_anchors_are_shuffled_once_and_shared_by_different_documents(spark):
    words = [" ".join(f"{c}{i}" for i in range(20)) for c in "abc"]
    docs = spark.createDataFrame([(1, words[0]), (2, f"{words[1]} {words[1]}"), (3, f"{words[2]} {words[0]}")], "doc_id long, text string")
    shared = shared_anchors(docs, 13)
    assert {r["doc_id"] for r in shared.collect()} == {1, 3}
    kept = remove_repeated(docs)
    assert {r["doc_id"]: r["n_removed"] for r in kept.collect()} == {1: 0, 2: 0, 3: 20}
    plan = kept._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert len(set(re.findall(r"- Exchange hashpartitioning\(anchor#.*plan_id=(\d+)", plan))) == 1


@pytest.mark.parametrize("clean", [remove_repeated, dedup_lines])
def test_columns_keep_their_values_whatever_their_names(spark, clean):
    passage = " ".join(f"word{i}" for i in range(20))
    extra = ["version", "_version", "windows", "_windows", "_text", "_lines", "_dropped", "_bounds", "text_hash", "lines", "dropped", "bounds"]
    docs = spark.createDataFrame([(i, passage, *[f"{c}{i}" for c in extra]) for i in (1, 2)], ["doc_id", "text", *extra])
    got = {r["doc_id"]: r for r in clean(docs).collect()}
    assert [got[i]["text"] for i in (1, 2)] == [passage, ""]
    assert all(got[i][c] == f"{c}{i}" for i in (1, 2) for c in extra)


def test_index_finds_the_smallest_owner():
    random = np.random.default_rng(0)
    for _ in range(10):
        parts = [random.integers(1, 4, random.integers(5, 40)) for _ in range(30)]
        text = np.concatenate([np.append(x, 0) for x in parts])
        owners = np.repeat(random.permutation(30), [len(x) + 1 for x in parts])
        at = np.array([i for i in range(len(text) - 4) if text[i : i + 5].all()])
        least = defaultdict(lambda: 99)
        for i in at:
            least[tuple(text[i : i + 5])] = min(least[tuple(text[i : i + 5])], owners[i])
        assert FMIndex(text, owners).least_owners(at, 5).tolist() == [least[tuple(text[i : i + 5])] for i in at]


def test_index_tells_long_patterns_apart():
    # Sequences that agree in their first 20 symbols and differ in the next.
    random = np.random.default_rng(1)
    start = random.integers(1, 4, 20)
    parts = [np.concatenate([start, [1 + i % 3], random.integers(1, 4, 9)]) for i in range(30)]
    text, owners = np.concatenate([np.append(x, 0) for x in parts]), np.repeat(random.permutation(30), 31)
    at = np.arange(30) * 31
    least = [min(owners[at[i % 3 :: 3]]) for i in range(30)]
    assert FMIndex(text, owners, 21).least_owners(at, 21).tolist() == least


def test_near_duplicates_match_all_pairs(docs, rows, no_docs):
    sets = {}
    for doc_id, text, *_ in rows:
        words = (text or "").encode().lower().split()
        sets[doc_id] = {tuple(words[i : i + 4]) for i in range(len(words) - 3)} or ({tuple(words)} if words else set())
    group = {d: d for d in sets}
    for _ in sets:
        for a, x in sets.items():
            for b, y in sets.items():
                if x and y and 100 * len(x & y) >= 80 * len(x | y):
                    group[a] = group[b] = min(group[a], group[b])
    got = near_duplicates(docs, MinHash(words=4)).collect()
    assert len(got) == len(rows)
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in got} == {d: (len(sets[d]), g, g == d) for d, g in group.items()}
    assert sorted(r["doc_id"] for r in without_near_duplicates(docs, MinHash(words=4)).collect()) == sorted(d for d, g in group.items() if d == g)
    assert near_duplicates(no_docs).count() == 0


def test_texts_that_share_an_id_stay_apart(spark):
    # Texts made up for this test, as in two merged corpora that number their documents alike.
    random = np.random.default_rng(9)
    prose = lambda n: " ".join(f"w{x}" for x in random.integers(0, 10**6, n))
    a, b, c = prose(40), prose(90), prose(60)
    rows = [(1, a), (1, b), (2, b + " more"), (2, c), (3, a + " more"), (3, prose(50)), (4, c), (1, a), (5, ""), (5, prose(30))]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    left = sorted(map(tuple, without_near_duplicates(docs).collect()))
    assert left == sorted({(1, a), (1, b), (2, c), rows[5], (5, ""), rows[9]})
    assert near_duplicates(docs).count() == len(rows)


def test_noisy_copies_around_the_threshold(spark, monkeypatch):
    # Copies of one text that are partly a little more and partly a little less alike than needed.
    random = np.random.default_rng(3)
    base, sets, rows = [f"w{i}" for i in range(150)], {}, []
    for doc_id in range(120):
        words = [w if random.random() > 0.001 * (doc_id % 40) else f"x{random.integers(10**9)}" for w in base]
        rows.append((doc_id, " ".join(words)))
        sets[doc_id] = {tuple(words[i : i + 5]) for i in range(len(words) - 4)}
    group = {d: d for d in sets}
    for _ in range(20):
        for a, x in sets.items():
            for b, y in sets.items():
                if 100 * len(x & y) >= 80 * len(x | y):
                    group[a] = group[b] = min(group[a], group[b])
    assert 5 < len(set(group.values())) < 100
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for size in (near_dup.BLOCK, 4000):
        monkeypatch.setattr(near_dup, "BLOCK", size)
        assert {r["doc_id"]: r["component_id"] for r in near_duplicates(docs).collect()} == group


def test_quality_rules_keep_prose(docs, rows, no_docs):
    prose = b"This is a plain sentence about nothing much, and it goes on a while."
    distinct = " ".join(f"word{i} runs{i} on past item{i}." for i in range(40)).encode()
    menu, noise = b"Home | News | Sport | Contact", b"aa### bb$$$ cc%%% dd&&& ee***"
    assert judge(distinct, LineRules())[-2] and judge(distinct + b"\n" + menu, LineRules())[-2:] == (True, distinct)
    assert not judge(b"\n".join([menu] * 3 + [noise] * 20), LineRules())[-2]
    assert judge(prose, LineRules())[-3:-1] == (True, False)
    assert judge(None, LineRules())[:5] == (0, 0, 0, 0, 0)
    assert judge(b"a b c a b c\nx\nx\n\n", LineRules())[:5] == (8, 8, 0, 1, 6)
    judged = judge_documents(docs)
    assert judged.count() == len(rows) and judged.columns.count("n_words") == 1
    assert keep_good(docs).columns == docs.columns and keep_good(docs).count() > 35
    assert keep_good(no_docs).count() == 0
