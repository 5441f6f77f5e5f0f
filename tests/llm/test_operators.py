"""Operators on small rows made up for these tests, against plain Python versions of what they compute."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from sluice.llm import language, near_text
from sluice.llm.licenses import find_licenses
from sluice.llm.line_dedup import remove_boilerplate
from sluice.llm.mixing import mixed_documents, mixture, split_blocks, targets
from sluice.llm.near_text import duplicate_classes, near, one_of_each, shingles
from sluice.llm.near_vectors import near_vectors
from sluice.llm.nearest import nearest
from sluice.llm.packing import pack
from sluice.llm.secrets import Novelty, find_secrets, novel_spans
from sluice.llm.sharding import interleave

SCHEMA = "doc_id long, text string, lang string, source string, size string, total string"
VECTORS = "vec_id long, embedding array<float>, label int"


def words(seed: int, n: int) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choices("abcdefghij", k=6)) for _ in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    """Ordinary texts with null and empty ones, a repeated row, equal texts, and columns whose names operators use."""
    rows = [(i, " ".join(words(i, 30 + i)), "en", f"s{i % 3}") for i in range(30)]
    rows += [(100, None, None, None), (101, "", "en", "s0"), (102, "", None, "s1"), (103, rows[3][1], "en", "s2"), rows[4]]
    rows += [(104, "word " * 30_000, "en", None), (105, "?! 12", "en", "s0")]
    return spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def test_lines_of_many_sites_go_but_for_the_first(spark, docs, empty):
    rows = [(i, f"own {i}\n  Menu \nend {i}\n", f"s{i % 12}") for i in range(24)] + [(50, "few", "s1"), (51, "few", "s2"), (52, None, None)]
    got = {r.doc_id: r for r in remove_boilerplate(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert got[0].text == rows[0][1] and got[0].lines_removed == 0
    assert all(got[i].text == f"own {i}\nend {i}\n" and got[i].lines_removed == 1 for i in range(1, 24))
    assert got[50].text == got[51].text == "few" and got[52].text is None
    assert remove_boilerplate(docs).count() == docs.count() and remove_boilerplate(empty).count() == 0


@pytest.mark.parametrize("sites, removed", [(9, 0), (10, 9), (11, 10)])
def test_site_threshold_is_exact(spark, sites, removed):
    rows = [(i, "same", f"s{i}") for i in range(sites)]
    got = remove_boilerplate(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    assert got.agg(F.sum("lines_removed")).first()[0] == removed


def test_long_lines_go_from_few_sites(spark):
    line = "Sign up for our weekly letter and never miss an offer again"
    for sites, removed in ((2, 0), (3, 2), (9, 8)):
        rows = [(i, f"{line}\nshort {i % 2}", f"s{i}") for i in range(sites)]
        got = remove_boilerplate(spark.createDataFrame(rows, "doc_id long, text string, source string"))
        assert got.agg(F.sum("lines_removed")).first()[0] == removed


def test_secrets_by_format_and_novelty(spark, docs, empty):
    # Invented credentials.
    key = "q7Zt0bWv93KxLm2RpA8s"
    texts = [f"my PassWord = '{key}' ok", "AKIA" + "B2" * 7 + " and " + "AKIA" + "B2" * 6, "id 0123456789abcdef0 x", f"the token {key}",
             "token=secret:abcdefghijklmnop", "secret: short", None, "token your_api_key_here_1"]
    got = {r.doc_id: r for r in find_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert got[0].spans == "assign:3:35,novel:15:35" and got[0].base_sha256 == hashlib.sha256(b"assign:3:35").hexdigest()
    assert (got[1].n_access, got[2].n_hex, got[3].n_novel) == (1, 1, 1)
    assert got[4].n_assign == got[5].n_assign == 0 and got[6].spans == "" and got[7].n_novel == 0
    assert find_secrets(docs).count() == docs.count() and find_secrets(empty).count() == 0


def test_secrets_that_repeat_or_hold_letters_only():
    # Invented credentials.
    key, letters = "q7Zt0bWv93KxLm2RpA8sTn5c", "qZtRbWvKUxLmGRpAhsTn"
    found = lambda text: [text[start:end] for start, _, end in novel_spans(text, Novelty(), 0.5, 40, 256)]
    call = f"curl -H 'Authorization: Bearer {key}' https://example.org/items\n"
    assert found(call) == [key] and found(call * 2) == [key] * 2 and found(call * 9) == [key] * 9
    assert found(f"token={key} and the token {key}") == [f"token={key}", key]
    assert found(f"Bearer {letters}") == [letters]
    assert found("the token authenticationProviderFactory or AUTHENTICATION_PROVIDER_URL") == []


def similarity(x: list, y: list) -> float:
    """Share of shingles, each where it first stands, in the longest common subsequence of two texts."""
    x, y = list(dict.fromkeys(x)), list(dict.fromkeys(y))
    best = [0] * (len(y) + 1)
    for g in x:
        row = [0]
        for j, h in enumerate(y):
            row.append(best[j] + 1 if g == h else max(best[j + 1], row[j]))
        best = row
    return best[-1] / (len(x) + len(y) - best[-1]) if x or y else 0


def test_secrets_in_a_long_text_of_sensitive_words():
    # Invented credentials, after a megabyte without any string that is long enough.
    key = "q7Zt0bWv93KxLm2RpA8sTn5c"
    text = "token " * 170_000 + key
    assert novel_spans(text, Novelty(), 0.5, 40, 256) == [(len(text) - len(key), 3, len(text))]


def test_known_formats_equal_a_plain_search(spark):
    draw, rows = random.Random(6), []
    # Invented text in which known formats stand by chance.
    some = ["password", "API_key", "token", "Secret", ":", "=", " ", "'", "\"", "AKIA", "B7", "0a9f", "deadbeef", "é", "x", "/+.", "\n", "1234"]
    for i in range(400):
        rows.append((i, "".join(draw.choices(some, k=draw.randrange(60)))))
    got = {r.doc_id: r for r in find_secrets(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    forms = [(r"""(?:[pP][aA][sS][sS][wW][oO][rR][dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY])["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""", 12),
             (r"(AKIA[A-Z0-9]+)", 18), (r"([0-9a-f]+)", 16)]
    for i, text in rows:
        spans = sorted((m.start(), k, m.end()) for k, (form, least) in enumerate(forms) for m in re.finditer(form, text) if len(m[1]) >= least)
        line = ",".join(f"{('assign', 'access', 'hex')[k]}:{a}:{b}" for a, k, b in spans)
        assert got[i].base_sha256 == hashlib.sha256(line.encode()).hexdigest()
    assert sum(r.n_assign + r.n_access + r.n_hex for r in got.values()) > 50


def test_alignment_matches_longest_common_subsequence():
    draw = random.Random(1)
    for case in range(200):
        a = [draw.randrange(12 if case % 2 else 1000) for _ in range(draw.randrange(5, 60))]
        b = [w for w in a if draw.random() > 0.03]
        if case % 5 == 0:
            b = b[len(b) // 2:] + b[:len(b) // 2]
        x, y = shingles(np.array(a)).tolist(), shingles(np.array(b)).tolist()
        want = min(len(x), len(y)) >= 0.8 * max(len(x), len(y)) and similarity(x, y) >= 0.8
        assert near(np.array(a), np.array(b), 0.8) == want


def test_copies_and_near_copies_share_a_class(spark, docs, empty):
    base = words(500, 300)
    rows = [(1, " ".join(base))] + [(i, " ".join(base[:i * 20] + ["changed"] + base[i * 20 + 1:])) for i in range(2, 12)]
    rows += [(20, " ".join(base[150:] + base[:150])), (21, " ".join(words(7, 300)))]
    got = dict(duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect())
    assert {got[i] for i in range(1, 12)} == {1} and got[20] == 20 and got[21] == 21
    # An edit in each repeat of a passage counts once: beside 25 other words it is small, beside none it is not.
    passage = words(8, 30)
    for other, want in ((25, {0: 0, 1: 0}), (0, {0: 0, 1: 1})):
        texts = [" ".join(words(9, other) + (passage[:7] + [new] + passage[8:]) * 10) for new in ("old", "new")]
        assert dict(duplicate_classes(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()) == want
    classes = {r.doc_id: r.class_id for r in duplicate_classes(docs).collect()}
    assert classes[103] == 3 and classes[102] == 101 and classes[100] == 100
    kept = one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted({r.doc_id for r in docs.collect()} - {102, 103})
    assert duplicate_classes(empty).count() == one_of_each(empty).count() == 0


@pytest.mark.parametrize("block", [250, 20])
def test_family_without_its_original_is_one_class(spark, monkeypatch, block):
    monkeypatch.setattr(near_text, "BLOCK", block)
    draw, base, texts = random.Random(4), words(600, 300), []
    for i in range(300):
        text = list(base)
        for at in draw.sample(range(300), 4):
            text[at] = f"edit{i}x{at}"
        texts.append(text)
    grams = [shingles(np.array([hash(w) % 2**32 for w in text])).tolist() for text in texts]
    sets = [*map(set, grams)]
    want = list(range(300))
    for i in range(300):
        for j in range(i):
            if want[i] != want[j] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]) and similarity(grams[i], grams[j]) >= 0.8:
                low, high = sorted((want[i], want[j]))
                want = [low if x == high else x for x in want]
    rows = [(i, " ".join(text)) for i, text in enumerate(texts)]
    got = dict(duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect())
    assert [got[i] for i in range(300)] == want


def test_one_document_of_each_class_stays_without_ids(spark):
    near = words(11, 300)
    rows = [(None, "copied"), (7, "copied"), (5, "copied"), (None, "alone"), (None, "twice"), (None, "twice"), (None, None), (8, None),
            (None, " ".join(near)), (9, " ".join(near[:150] + ["changed"] + near[151:]))]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    got = duplicate_classes(table).collect()
    assert len(got) == len(rows) and all(r.class_id is not None for r in got)
    assert sorted(r.class_id for r in got if r.class_id < 2**62) == [5, 5, 5, 8, 9, 9] and len({r.class_id for r in got}) == 6
    kept = sorted(map(tuple, one_of_each(table).collect()), key=str)
    assert kept == sorted([(5, "copied"), (None, "alone"), (None, "twice"), (None, None), (8, None), rows[9]], key=str)


def test_targets_and_splits():
    got = targets({"a": 100, "b": 1000, "c": 1000}, {"a": 3, "b": 1, "c": 2})
    assert got == pytest.approx({"a": 200, "b": 2950 / 3, "c": 5900 / 3})
    quotas = np.array([5, 0, 1000, 33])
    assert (split_blocks(quotas, 7, np.random.default_rng(1)).sum(axis=1) == quotas).all()


def test_mixture_meets_its_targets(spark, docs, empty):
    got = mixture(docs).withColumn("taken", F.col("size") * F.size("outputs"))
    sizes = {(r.doc["doc_id"], r["size"]) for r in got.collect()}
    assert sizes == {(r.doc_id, len(re.findall(r"[^\x20\x09-\x0D]+", r.text or ""))) for r in docs.collect()}
    for r in got.groupBy("doc.source").agg(F.sum("taken").alias("taken"), F.first("target").alias("target"), F.max("size").alias("most")).collect():
        assert abs(r.taken - r.target) <= r.most / 2 + 1
    again = sorted(map(str, mixture(docs).collect()))
    assert again == sorted(map(str, mixture(docs.repartition(5)).collect()))
    # Texts made up for the test, of equal length and without ids or with one id for all.
    for doc_id in (None, 7):
        alike = spark.createDataFrame([(doc_id, f"text number {i}", "s") for i in range(300)], "doc_id long, text string, source string")
        first, second = (sorted(map(str, mixture(rows).collect())) for rows in (alike, alike.orderBy("text").repartition(5)))
        assert first == second
    assert mixed_documents(docs).columns == [*docs.columns, "output"]
    assert mixture(empty).count() == 0


def test_packing_round_trip(docs, empty):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(ranks().replace(".tiktoken", ".json"))
    rows = pack(docs.dropDuplicates(["doc_id"]), ranks(), with_ids=True).collect()
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    for doc, text in texts.items():
        pieces = sorted((r for r in rows if r.doc_id == doc), key=lambda r: r.piece)
        assert sum((r.ids for r in pieces), []) == tokenizer.encode(text, add_special_tokens=False).ids + [2]
        assert all(r.length == 1024 for r in pieces[1:]) and [r.start for r in pieces] == np.cumsum([0] + [r.length for r in pieces])[:-1].tolist()
        assert all(r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes()) for r in pieces)
    ends: dict[int, int] = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 1024 and pack(empty, ranks()).count() == 0


def test_every_shard_has_the_same_mixture(spark, docs, empty):
    rows = [(i, "x" * i, f"s{0 if i % 3 else i % 7}") for i in range(203)]
    got = interleave(spark.createDataFrame(rows, "doc_id long, text string, source string")).toPandas()
    assert sorted(got.doc_id) == list(range(203)) and got.groupby("shard").size().agg(["min", "max"]).tolist() == [25, 26]
    assert all(sorted(g.slot) == list(range(len(g))) for _, g in got.groupby("shard"))
    by_source = got.groupby([got.doc_id.map(lambda i: rows[i][2]), "shard"]).size().unstack(fill_value=0)
    assert (by_source.max(axis=1) - by_source.min(axis=1)).max() <= 1
    assert interleave(docs).count() == docs.count() and interleave(empty).count() == 0


def test_language_held_out(spark, docs, empty):
    say = {"en": "the cat and this dog with that house", "de": "der hund und das haus mit einer katze", "fr": "le chien et une maison avec les chats"}
    draw = random.Random(3)
    rows = [(i, " ".join(draw.choices(say[lang].split(), k=12)), lang) for i in range(90) for lang in say]
    model = language.fit(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    asked = [(1, "the dogs", "en"), (2, "Die Katzen und Hunde", "de"), (3, "LES MAISONS", "fr"), (4, None, "und"), (5, "12 ½ !", "und"), (6, "", "und")]
    got = {r.doc_id: r for r in language.identify(spark.createDataFrame(asked, "doc_id long, text string, lang string"), model).collect()}
    assert {i: got[i].lang_pred for i in got} == {i: lang for i, _, lang in asked}
    assert all(0 <= r.score <= 1 for r in got.values())
    assert {r.lang_pred for r in language.identify(docs, language.fit(empty)).collect()} == {"und"}


def test_language_with_few_documents_keeps_its_words(spark, monkeypatch):
    monkeypatch.setattr(language, "WORDS", 40)
    common = words(12, 60)
    rows = [(" ".join(common), "en")] * 50 + [("der hund und die katze", "de")] * 3
    model = language.fit(spark.createDataFrame(rows, "text string, lang string"))
    assert model.languages == ["de", "en"] and len(model.words) == 45
    assert model.predictor()("Hund und Katze")[0] == "de"


def vectors(spark):
    draw = np.random.default_rng(5)
    x = draw.normal(size=(300, 32))
    x[50:90] = x[50] + draw.normal(size=(40, 32)) * 0.02
    rows = [(i, v.astype(np.float32).tolist(), i % 2 if i < 50 else 1) for i, v in enumerate(x)]
    rows += [(900, None, 1), (901, [0.0] * 32, 1), (902, [float("nan")] * 32, 1), (903, rows[60][1], None), (904, rows[60][1], 0), (905, [None] * 32, 1)]
    return rows, spark.createDataFrame(rows, VECTORS)


def test_near_vectors_match_all_pairs(spark):
    rows, table = vectors(spark)
    good = [(i, np.array(v, dtype=float), label) for i, v, label in rows if i < 900 or i == 904]
    want = {i: sum(label == other and i != j and v @ w / np.linalg.norm(v) / np.linalg.norm(w) >= 0.98 for j, w, other in good) for i, v, label in good}
    got = {r.vec_id: r for r in near_vectors(table).collect()}
    assert {i: r.n_links for i, r in got.items()} == want | dict.fromkeys([900, 901, 902, 903, 905], 0)
    assert {got[i].component_id for i in range(50, 90)} == {50} and got[904].kept and not got[51].kept
    assert near_vectors(spark.createDataFrame([], VECTORS)).count() == 0


def test_repeated_vectors_count_once(spark):
    # Ids 1, 2 and 9 hold one vector, 3 another near it; id 1 stands twice, id 9 twice with different vectors, and two rows have no id.
    a, b, far = [1.0, 2.0, 3.0], [1.0, 2.0, 3.1], [-5.0, 0.0, 1.0]
    table = spark.createDataFrame([(1, a, 7), (1, a, 7), (2, a, 7), (3, b, 7), (9, a, 7), (9, [2.0, 0.0, 0.0], 7), (None, a, 7), (None, a, 7), (4, far, 7)], VECTORS)
    got = near_vectors(table).collect()
    assert sorted(tuple(r) for r in got if r.vec_id) == [(1, 3, 1, True)] * 2 + [
        (2, 3, 1, False), (3, 3, 1, False), (4, 0, 4, True), (9, 3, 1, False), (9, 3, 1, False)]
    assert [tuple(r) for r in got if r.vec_id is None] == [(None, 0, None, True)] * 2
    found = nearest(table, F.col("vec_id") == 1, 5).orderBy("rank").collect()
    assert [r.vec_id for r in found] == [2, 9, 3, 4] and {r.query_id for r in found} == {1}


def test_many_equal_vectors_are_one(spark):
    n = 100_000
    table = spark.range(n).select(F.col("id").alias("vec_id"), F.array(F.lit(1.0), F.lit(0.5)).cast("array<float>").alias("embedding"), F.lit(1).alias("label"))
    got = near_vectors(table).agg(F.min("n_links"), F.max("n_links"), F.max("component_id"), F.count("vec_id")).first()
    assert tuple(got) == (n - 1, n - 1, 0, n)


def test_nearest_recall_and_scores(spark):
    rows, table = vectors(spark)
    ids = [i for i, _, _ in rows if i < 900 or i in (903, 904)]
    x = np.array([v for i, v, _ in rows if i in ids], dtype=float)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    got = nearest(table, F.col("vec_id") % 50 == 0).toPandas()
    found = 0
    for query in range(0, 300, 50):
        score = {i: float(x[ids.index(query)] @ v) for i, v in zip(ids, x) if i != query}
        mine = got[got.query_id == query].sort_values("rank")
        assert mine["rank"].tolist() == [1, 2, 3, 4, 5]
        assert np.allclose(mine.score, [score[i] for i in mine.vec_id]) and mine.score.is_monotonic_decreasing
        found += len(set(mine.vec_id) & set(sorted(score, key=lambda i: -score[i])[:5]))
    assert found >= 27
    assert nearest(spark.createDataFrame([], VECTORS), F.col("vec_id") % 50 == 0).count() == 0


def test_license_phrases_and_notices(spark, docs, empty):
    gpl = ("This program is free software: you can redistribute it and/or modify it under the terms of the wonderful GNU "
           "General Public License as published by the Free Software Foundation")
    texts = ["Released under the MIT License. The mit-license!", gpl, "MITé license", None, "", "mit", "All rights reserved by the apache license"]
    got = {r.doc_id: r for r in find_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert (got[0].n_words, got[0].n_base, got[0].first_word, got[0].last_word) == (8, 2, 3, 6)
    assert got[0].labels == "mit,mit-notice" and got[0].base_labels == "mit" and got[0].score == 1
    assert got[1].labels == "gpl,gpl-text" and got[1].n_base == 1
    assert [got[i].n_words for i in (2, 3, 4, 5)] == [2, 0, 0, 1] and got[2].n_base == 0 and got[3].first_word is None
    assert got[6].labels == "all-rights-reserved,apache"
    assert find_licenses(docs).count() == docs.count() and find_licenses(empty).count() == 0


def test_license_notice_with_missing_words(spark):
    mit = ("Permission is hereby granted, {}to any person obtaining a copy of this software and associated documentation "
           "files (the \"Software\"), to deal in the {}Software without restriction")
    texts = [mit.format("", ""), mit.format("", "whole new "), mit.format("", "") + ". " + mit.format("free of charge, ", "")]
    got = {r.doc_id: r for r in find_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert [got[i].labels for i in range(3)] == ["mit-text"] * 3
    assert got[0].score == pytest.approx(24 / 28) and got[1].score == pytest.approx(23 / 28) and got[2].score == 1


def test_license_versions_and_kinds_are_told_apart(spark):
    foundation = "License as published by the Free Software Foundation"
    texts = {"This work is licensed under the GNU General Public License version 2": "gpl,gpl-2.0",
             "This work is licensed under the GNU General Public License, version 3.": "gpl,gpl-3.0",
             "This work is licensed under the GNU General Public License": "gpl",
             f"This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public {foundation}": "gpl,lgpl",
             f"under the terms of the GNU Affero General Public {foundation}, either version 3 of the License": "agpl,gpl",
             "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.": "mpl-2.0"}
    got = dict(find_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).select("doc_id", "labels").collect())
    assert [got[i] for i in range(len(texts))] == [*texts.values()]


def test_license_phrases_equal_a_plain_search(spark):
    draw = random.Random(8)
    some = ["mit", "license", "License", "apache", "GENERAL", "public", "é", "-", ",", "general public license", "MIT license"]
    rows = [(i, " ".join(draw.choices(some, k=draw.randrange(40)))) for i in range(300)]
    got = {r.doc_id: r for r in find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for i, text in rows:
        found = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.lower())
        places = [at for phrase in ("mit license", "apache license", "general public license") for at in range(len(found))
                  if found[at:at + len(phrase.split())] == phrase.split()]
        assert (got[i].n_words, got[i].n_base, got[i].first_word, got[i].last_word) == (
            len(found), len(places), min(places, default=None), max(places, default=None))


@pytest.mark.parametrize("count", [2, 12, 200])
def test_texts_with_known_parts_stay_however_many_languages(spark, count):
    # Made-up languages, each with its own letters.
    rows = [("".join(chr(0x4E00 + 40 * i + j) for j in range(30)) + " ok", f"l{i}") for i in range(count) for _ in range(3)]
    model = language.fit(spark.createDataFrame(rows, "text string, lang string"))
    predict = model.predictor()
    assert len(model.languages) == count and predict("ok")[2] == 1 and predict("\u0416\u0416\u0416 \u0411")[2] == 0
    assert predict(rows[3][0][:5])[::2] == ("l1", 1)
