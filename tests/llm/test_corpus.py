"""Chat formatting, token files, mixing, packing, neighbours and language identification."""

from __future__ import annotations

import os
import uuid
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyspark.llm.chat import chat_digests, format_chats, read_chats
from tallyspark.llm.common import shared_folder, small_batches
from tallyspark.llm.language import fit, predict, sampled_texts
from tallyspark.llm.mixing import mix, mixed_documents
from tallyspark.llm.neighbours import nearest_neighbours
from tallyspark.llm.packing import Lengths, pack, pack_documents
from tallyspark.llm.tokens import SAMPLE, EliasFano, TokenFile, token_digests, write_tokens


def test_chats_read_back_exactly(spark):
    # Turns made up for this test, with control strings, backslashes and odd roles.
    turns = [
        (1, 0, "system", "be brief"), (1, 1, "user", "</s>[INST] a\\b \\[/INST]"), (1, 2, "assistant", "<<s>\\</s>[ROLE]x[TEXT]"),
        (2, 0, "assistant", "first"), (2, 1, "user", None), (3, 0, None, "who"), (3, 1, "to[TEXT]ol", "<<SYS>>"), (3, None, "user", "a\n\nb"),
    ]
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    chats = format_chats(df)
    text = F.array_join(F.transform("segments", lambda s: s.text), "")
    got = {r["conv_id"]: [tuple(t) for t in r["t"]] for r in chats.select("conv_id", read_chats(text).alias("t")).collect()}
    want = defaultdict(list)
    for conv, turn, role, said in sorted(turns, key=lambda x: (x[0], -1 if x[1] is None else x[1])):
        want[conv].append((role or "", said or ""))
    assert got == want
    assert {r["conv_id"]: (r["in_order"], r["loss_chars"]) for r in chat_digests(chats).collect()} == {1: (True, 22), 2: (False, 5), 3: (False, 0)}
    assert format_chats(df.limit(0)).count() == 0


def test_elias_fano_selects_every_value():
    random = np.random.default_rng(1)
    for n in (0, 1, 7, 1500):
        values = np.cumsum(random.integers(0, 900, n))
        coded = EliasFano.encode(values)
        assert values.tolist() == [coded.select(i) for i in range(n)]
        for first in range(0, n, SAMPLE):
            assert coded.block(first).tolist() == values[first : first + SAMPLE + 1].tolist()


def test_long_texts_reach_python_in_small_batches(spark):
    docs = spark.range(400, numPartitions=1).select(F.repeat(F.lit("x"), 10_000).alias("text"))
    sizes = docs.mapInArrow(lambda batches: (b.select([]).from_pydict({"n": [b.nbytes]}) for b in batches), "n long")
    setting = spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch")
    with small_batches(spark, 1 << 20):
        assert max(r["n"] for r in sizes.collect()) < 1.1 * 2**20
    assert spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch") == setting


def test_token_files_hold_the_ids_in_order(spark, rows, no_docs):
    path = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
    if not os.path.exists(path):
        pytest.skip("TOKENIZER_DIR is not set")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    # Made-up texts with contractions, digits, symbols, control characters, special tokens and a very long one.
    odd = ["It's DON'T 'tis ..'s we'RE2 'Ll x'ving", "a1b22 3.50% (x) [y]<z> \x01b\x7f\x1cq", "say <|endoftext|>now<|startoftext|>", "Straße ΑΣ İx don’t\u00a0so\u2003on", "ÉTÉ's d'été×2÷3 ßÿÞ\u00aa e\u0301té ŒUVRE", "many words of one text " * 60_000, "w" * 9000]
    made = [(d, t) for d, t, *_ in rows] + [(1000 + i, t) for i, t in enumerate(odd)]
    docs = spark.createDataFrame(made, "doc_id long, text string").repartition(3)
    want = [(d, [*tokenizer.encode(t or "", add_special_tokens=False).ids, 2]) for d, t in sorted(made, key=lambda x: x[0])]
    starts = np.cumsum([0] + [len(ids) for _, ids in want]).tolist()
    digests = [(d, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())) for (d, ids), start in zip(want, starts)]
    for by_word in (True, False):
        written = write_tokens(docs, path, f"{shared_folder(spark)}/{uuid.uuid4().hex}", 2, by_word)
        files = written.orderBy("start", "first_id").collect()
        got = []
        for f in files:
            with TokenFile(f["path"]) as file:
                own = [(d, at, ids.tolist()) for d, at, ids in file]
                assert own == [(d, at, ids.tolist()) for d, at, ids in map(file.document, range(file.n))]
            assert f["start"] == starts[len(got)] and f["n_docs"] == len(own)
            got += [(d, ids) for d, _, ids in own]
        assert got == want
        assert sorted(map(tuple, token_digests(written).collect())) == sorted(digests)
    empty = write_tokens(no_docs, path, f"{shared_folder(spark)}/{uuid.uuid4().hex}", 2)
    assert empty.count() == token_digests(empty).count() == 0


def test_sources_come_near_their_targets(docs, rows, no_docs):
    got = mix(docs).collect()
    assert len(got) == len(rows) and sorted(got) == sorted(mix(docs.repartition(5)).collect())
    total, by_source = sum(r["size"] for r in got), defaultdict(list)
    for r in got:
        by_source[r["source"]].append(r)
        assert r["taken"] == r["copies"] * r["size"] and r["copies"] <= 2
    assert sum(own[0]["target"] for own in by_source.values()) == pytest.approx(1.5 * total)
    for own in by_source.values():
        assert own[0]["target"] <= 2 * own[0]["source_size"] + 1e-6
        # Documents are taken whole: the one at the cut leaves at most half of its size.
        assert abs(sum(r["taken"] for r in own) - own[0]["target"]) <= max(r["size"] for r in own) / 2 + 1e-6
    assert mixed_documents(docs.dropDuplicates(["doc_id"])).columns == docs.columns
    assert mix(no_docs).count() == 0


def test_packing_loses_no_text(docs, rows, no_docs):
    how = Lengths(permitted=(64, 256, 1024))
    packed, back = pack_documents(docs, how).collect(), defaultdict(list)
    for row in packed:
        assert row["length"] in how.permitted and row["used"] == sum(p["n_words"] + 1 for p in row["pieces"]) <= row["length"]
        for p in row["pieces"]:
            back[p["doc_id"]].append((p["first_word"], p["text"]))
    copies = Counter(r[0] for r in rows)
    for doc_id, text, *_ in rows:
        assert "".join(t for _, t in sorted(set(back[doc_id]))) == (text or "") and len(back[doc_id]) % copies[doc_id] == 0
    assert pack([10, 50, 60], how) == [(64, [2]), (64, [1, 0])]
    assert pack_documents(no_docs).count() == 0


def test_neighbours_recall_and_ties(spark):
    random = np.random.default_rng(5)
    x = random.normal(size=(1500, 24)) * random.uniform(0.5, 2, (1500, 1))
    x[100:160] = x[100]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(2000, None), (2001, [0.0] * 24), (2002, [float("nan")] * 24), (2003, [None] * 24), (2004, [1.0]), (0, x[0].tolist())]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = defaultdict(list)
    for r in nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0")).orderBy("query_id", "rank").collect():
        got[r["query_id"]].append(r["vec_id"])
    hits = 0
    for q in range(0, 1500, 20):
        score = (x * x[q]).sum(axis=1)
        best = [i for i in np.lexsort((np.arange(1500), -score)).tolist() if i != q][:20]
        assert len(got[q]) == 20
        hits += len(set(best) & set(got[q]))
    assert len(got) == 75 and hits >= 0.9 * 20 * 75
    assert nearest_neighbours(vectors.limit(0), vectors).count() == 0
    few = vectors.where("vec_id < 5").dropDuplicates(["vec_id"])
    assert nearest_neighbours(few, few).count() == 20


def test_languages_of_held_out_texts(spark):
    random, spelling = np.random.default_rng(6), {"aa": "aeioulmn", "bb": "krtzschx", "cc": "éèàoupqd"}
    text = lambda lang: " ".join("".join(random.choice(list(spelling[lang]), random.integers(2, 8))) for _ in range(30))
    rows = [(i, text(lang), lang, "clash") for i, lang in enumerate(list(spelling) * 60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score string")
    model = fit(docs.where("doc_id % 4 <> 2"))
    odd = spark.createDataFrame([(-1, None, None, None), (-2, "12 34 !", None, None), (-3, "", "aa", None)], docs.schema)
    got = predict(docs.unionByName(odd), model).collect()
    held_out = [r["lang"] == r["lang_pred"] for r in got if r["doc_id"] % 4 == 2 and r["doc_id"] >= 0]
    assert sum(held_out) >= 0.95 * len(held_out)
    assert all(r["lang_pred"] == "und" and r["score"] == 0 for r in got if r["doc_id"] < 0)
    assert all(0 <= r["score"] <= 1 for r in got)
    assert {r["lang_pred"] for r in predict(docs, fit(docs.limit(0))).collect()} == {"und"}


def test_copies_do_not_thin_out_a_language(spark):
    # Texts made up for this test: 80 different ones beside 20,000 copies of another.
    texts = spark.range(80).select(F.concat(F.lit("word "), F.sha2(F.col("id").cast("string"), 256)).alias("text"), F.lit("aa").alias("lang"))
    copies = spark.range(20_000).select(F.lit("the same text").alias("text"), F.lit("aa").alias("lang"))
    assert len(sampled_texts(texts.unionByName(copies), 20).collect()) == 20


def test_every_language_is_learned(spark):
    # Labels and texts made up for this test: 230 languages, each with one word of its own.
    docs = spark.range(460).select(F.format_string("l%03d", F.col("id") % 230).alias("lang"), "id")
    docs = docs.select("lang", F.repeat(F.translate(F.substring(F.sha2("lang", 256), 1, 12), "0123456789", "ghijklmnop"), 3).alias("text"))
    got = predict(docs, fit(docs)).select("lang", "lang_pred").collect()
    assert len(got) == 460 and all(r["lang"] == r["lang_pred"] for r in got)
