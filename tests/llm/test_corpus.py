"""Copies, grades, languages and contamination against brute force and held-out accuracy."""

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from arrears.llm import jobs, language_id, quality
from arrears.llm import near_duplicates as near
from arrears.llm.decontamination import common_in_order, find_contamination, without_contaminated
from arrears.llm.exact_duplicates import exact_duplicates, without_exact_duplicates
from arrears.llm.near_duplicates import bag_signatures, near_duplicates, without_near_duplicates
from tests.conftest import data_dir
from tests.llm.corpora import passages

SCHEMA = "doc_id bigint, text string, id string, digest int, n bigint, label string"


def frame(spark, texts):
    """With columns named like those that the operators use inside."""
    return spark.createDataFrame([(i, t, None, 3, 4, "x") for i, t in enumerate(texts)], SCHEMA).repartition(4)


def near_copies(seed):
    """Made-up texts with chains of edits, repeated lines, short and empty ones."""
    rng = random.Random(seed)
    texts = [t for t in passages(seed, 25)]
    for _ in range(5):
        words = [f"w{rng.randrange(500)}" for _ in range(rng.choice([30, 120, 400]))]
        for _ in range(8):
            texts.append(" ".join(words))
            words = list(words)
            for _ in range(rng.randrange(1, 3)):
                words[rng.randrange(len(words))] = f"e{rng.randrange(999)}"
    texts += ["same line here now again " * 40 + "tail", "same line here now again " * 44 + "tail", "One, two!", "one two", "..."]
    return texts


def runs(text):
    words = re.findall(r"[a-z0-9\x80-\U0010ffff]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return Counter(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else Counter()


def components(texts):
    bags = [runs(t) for t in texts]
    label = list(range(len(texts)))
    for i, a in enumerate(bags):
        for j in range(i):
            b = bags[j]
            common = (a & b).total()
            if a == b or common >= 0.8 * (a.total() + b.total() - common):
                old, new = max(label[i], label[j]), min(label[i], label[j])
                label = [new if x == old else x for x in label]
    return label


@pytest.mark.parametrize(("seed", "paired"), [(1, 12), (2, 2)])
def test_near_duplicate_groups_are_the_components_of_similar_texts(spark, monkeypatch, seed, paired):
    monkeypatch.setattr(near, "PAIRED_MEMBERS", paired)
    monkeypatch.setattr(near, "BLOCK_MEMBERS", 3)
    texts = near_copies(seed)
    rows = near_duplicates(frame(spark, texts)).collect()
    label = components(texts)
    assert {r.doc_id: r.group_id for r in rows} == dict(enumerate(label))
    assert all(r.group_size == label.count(r.group_id) and r.kept == (r.doc_id == r.group_id) for r in rows)


def test_signatures_agree_as_often_as_bags_are_similar():
    rng = np.random.default_rng(3)
    for low in (0, 1, 6):
        a, b = rng.integers(low, 9, (2, 60)) + 1
        a[rng.random(60) < 0.3] += 40
        hashes = rng.integers(0, 1 << 63, 60).astype(np.uint64)
        texts = np.repeat([0, 1], 60)
        signature = bag_signatures(texts, np.tile(hashes, 2), np.concatenate([a, b]), 2, 4096)
        similarity = np.minimum(a, b).sum() / np.maximum(a, b).sum()
        assert abs((signature[0] == signature[1]).mean() - similarity) < 0.035


@pytest.mark.parametrize("digest_bytes", [32, 1])
def test_exact_duplicates(spark, digest_bytes):
    texts = [*passages(7, 40), "Äb", "äb", "ÄB", "ab", "AB", None, ""] * 2
    normal = [re.sub("[A-Z]", lambda m: m[0].lower(), t or "") for t in texts]
    last, size = {t: i for i, t in enumerate(normal)}, Counter(normal)
    rows = exact_duplicates(frame(spark, texts), digest_bytes=digest_bytes).collect()
    assert len(rows) == len(texts)
    for r in rows:
        t = normal[r.doc_id]
        assert (r.keep_id, r.group_size, r.kept, r.text_sha256) == (last[t], size[t], last[t] == r.doc_id, hashlib.sha256(t.encode()).hexdigest())


def test_copies_leave_the_table_with_its_columns(spark):
    rows = frame(spark, ["a b", "A b", "c", None, ""])
    for keep, ids in ((without_exact_duplicates, [1, 2, 4]), (without_near_duplicates, [0, 2, 3])):
        kept = keep(rows)
        assert kept.columns == rows.columns
        assert sorted(r.doc_id for r in kept.collect()) == ids
        assert keep(rows.where("false")).collect() == []


def test_copies_among_rows_that_share_an_id_or_have_none(spark):
    rows = spark.createDataFrame(
        [(1, "a b", 1), (1, "c d", 2), (1, "C d", 3), (2, "e", 4), (2, "e", 5), (None, "e", 6), (None, "f", 7), (None, "f", 8), (None, "a b", 9), (3, None, 10)],
        "doc_id int, text string, row int",
    ).repartition(3)
    found = {(r.doc_id, r.text_sha256[:4], r.group_size, r.keep_id) for r in exact_duplicates(rows).collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()[:4]
    assert found == {(1, sha("a b"), 2, 1), (None, sha("a b"), 2, 1), (1, sha("c d"), 2, 1), (2, sha("e"), 3, 2), (None, sha("e"), 3, 2), (None, sha("f"), 2, None), (3, sha(""), 1, 3)}
    kept = without_exact_duplicates(rows)
    assert kept.columns == rows.columns
    assert sorted((r.text or "").lower() for r in kept.collect()) == ["", "a b", "c d", "e", "f"]
    assert {r.row for r in kept.collect()} & {1, 4, 5, 10} >= {1, 10}
    near = without_near_duplicates(rows.where("row IN (1, 2, 7, 9, 10)"))
    assert sorted((r.text or "") for r in near.collect()) == ["", "a b", "c d", "f"]


def test_filters_judge_rows_that_share_an_id_or_have_none(spark):
    """Made-up texts: one word marks all toxic ones, and one item stands in every second text."""
    rng = random.Random(8)
    words = lambda n: " ".join("w" + str(rng.randrange(200)) for _ in range(n))
    rated = [(i, words(12) + (" grobax" if i % 3 == 0 else "")) for i in range(150)]
    item = " ".join(f"item{i}" for i in range(12))
    odd = [(i, words(12) + tail) for i in (None, 500) for tail in (" grobax", "", "", " " + item)]
    docs = spark.createDataFrame([*rated, *odd, odd[0], odd[1]], "doc_id int, text string").withColumn("key", F.lit("k"))
    labels = spark.createDataFrame([(i, 1, int(i % 3 == 0)) for i, _ in rated], "doc_id bigint, quality int, toxic int")
    accepted = quality.accepted_documents(docs, labels)
    assert accepted.columns == docs.columns
    assert Counter(r.doc_id for r in accepted.collect() if r.doc_id in (None, 500)) == {None: 4, 500: 3}
    benchmark = spark.createDataFrame([(1, item), (2, None)], "item_id bigint, text string")
    clean = without_contaminated(docs, benchmark)
    assert clean.columns == docs.columns
    assert Counter(r.doc_id for r in clean.collect() if r.doc_id in (None, 500)) == {None: 5, 500: 3}
    assert without_contaminated(docs.where("false"), benchmark).collect() == quality.accepted_documents(docs.where("false"), labels).collect() == []


def test_language_of_held_out_documents(spark):
    folder = data_dir("sf0.01")
    found = jobs.identify_languages(spark, folder).join(spark.read.parquet(f"{folder}/documents.parquet"), "doc_id").where("held_out")
    right, total = found.agg(F.sum(F.expr("CAST(lang_pred = lang AS INT)")), F.count("lang")).first()
    assert total > 100 and right >= 0.98 * total
    texts = frame(spark, [None, "", "12 !", "The and of"])
    model = language_id.train(texts.withColumn("lang", F.lit("en")))
    assert [(r.lang_pred, r.score) for r in language_id.predict(texts, model).orderBy("doc_id").collect()] == [("und", 0.0)] * 3 + [("en", 1.0)]
    nothing = language_id.train(texts.withColumn("lang", F.lit(None).cast("string")))
    assert {r.lang_pred for r in language_id.predict(texts, nothing).collect()} == {"und"}


def test_grades_of_held_out_documents(spark):
    folder = data_dir("sf0.1")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    held_out = F.expr("doc_id % 5 = 0")
    model = quality.fit_grades(quality.rated_sample(docs, labels.where(~held_out)))
    assert (np.diff(model.thresholds) > 0).all()
    grades = quality.grade(docs, model, quality.GOOD).join(labels.where(held_out), "doc_id").withColumn("ok", F.expr("CAST(chance >= 0.5 AS INT)"))
    toxic, good = (grades.where(w).agg(F.avg("ok")).first()[0] for w in ("toxic = 1", "toxic = 0 AND quality = 1"))
    assert toxic <= 0.05 and good >= 0.98
    clean = grades.where("toxic = 0 AND quality = 1").join(docs.select("doc_id", "lang"), "doc_id").groupBy("lang").agg(F.avg("ok").alias("ok"))
    assert all(r.ok >= 0.95 for r in clean.collect())


def test_insults_of_few_rated_texts_count(spark):
    """Made-up texts: one word marks most toxic ones, another only two in a language of its own."""
    rng = random.Random(5)
    words = lambda kind, n=12: [kind + str(rng.randrange(40)) for _ in range(n)]
    rated = [(" ".join([*words("en"), "grobax"]), 0) for _ in range(20)] + [(" ".join(words("en")), 2) for _ in range(200)]
    rated += [(" ".join([*words("xy"), "zulbid"]), 0) for _ in range(2)] + [(" ".join(words("xy")), 2) for _ in range(60)]
    model = quality.fit_grades(spark.createDataFrame(rated, "text string, grade int"))
    texts = [" ".join([*words("xy"), "zulbid"]) for _ in range(10)] + [" ".join(words(kind)) for kind in ("en", "xy") for _ in range(20)]
    chance = {r.doc_id: r.chance for r in quality.grade(frame(spark, texts), model, quality.GOOD).collect()}
    assert [chance[i] >= 0.5 for i in range(50)] == [False] * 10 + [True] * 40


def test_grades_without_ratings(spark):
    docs = frame(spark, ["a", None])
    labels = spark.createDataFrame([(0, None, None)], "doc_id bigint, quality int, toxic int")
    assert [(r.expected_grade, r.accepted) for r in quality.graded_documents(docs, labels).collect()] == [(0.0, True)] * 2
    assert quality.accepted_documents(docs, labels.where("false")).count() == 2


def test_common_subsequence():
    rng = random.Random(1)
    for _ in range(200):
        a, b = ([rng.randrange(6) for _ in range(rng.randrange(1, 30))] for _ in range(2))
        best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                best[i + 1][j + 1] = best[i][j] + 1 if x == y else max(best[i][j + 1], best[i + 1][j])
        assert common_in_order(a, b)[0] == best[-1][-1]


def test_benchmark_items_and_paraphrases_are_found(spark):
    rng = random.Random(2)
    word = lambda: rng.choice("bcdfgklmn") + rng.choice("aeiou") + str(rng.randrange(400))
    items = [[word() for _ in range(rng.randrange(14, 60))] for _ in range(30)]
    texts, expected = [], set()
    for i in range(300):
        words = [word() for _ in range(rng.randrange(0, 300))]
        if i % 3 == 0:
            item = rng.randrange(len(items))
            inside = [w if i % 2 or rng.random() > 0.12 else word() for w in items[item]]
            at = rng.randrange(len(words) + 1)
            words[at:at] = inside
            expected.add((i, item))
        texts.append(" ".join(words))
    benchmark = spark.createDataFrame([*((i, " ".join(w).upper()) for i, w in enumerate(items)), (98, None), (99, "")], "item_id bigint, text string")
    docs = frame(spark, [*texts, None, ""])
    found = {(r.doc_id, r.item_id) for r in find_contamination(docs, benchmark).collect()}
    assert not found - expected
    assert len(found) >= 0.95 * len(expected)
    assert find_contamination(docs, benchmark.where("false")).collect() == []
    assert find_contamination(docs.where("false"), benchmark).collect() == []


def test_no_short_item_is_missed_where_it_stands_word_for_word(spark):
    rng = random.Random(4)
    word = lambda: rng.choice("bcdfgklmn") + rng.choice("aeiou") + str(rng.randrange(400))
    items = [[word() for _ in range(size)] for size in range(3, 16) for _ in range(12)]
    texts = []
    for item in items:
        words = [word() for _ in range(rng.randrange(40, 300))]
        at = rng.randrange(len(words) + 1)
        texts.append(" ".join(words[:at] + item + words[at:]))
    benchmark = spark.createDataFrame([(i, " ".join(w).upper()) for i, w in enumerate(items)], "item_id bigint, text string")
    whole = {(r.doc_id, r.item_id) for r in find_contamination(frame(spark, texts), benchmark).collect() if r.overlap == 1 and r.answer_found}
    assert whole >= {(i, i) for i in range(len(items))}


def test_pipeline_keeps_good_documents_once(spark):
    folder = data_dir("sf0.01")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, folder)
        assert kept.columns == docs.columns
    ids = {r.doc_id for r in kept.select("doc_id").collect()}
    packed = {r.doc_id for r in corpus_pipeline.packing(spark, kept, folder).select("doc_id").collect()}
    assert packed == ids
    assert kept.groupBy(F.lower("text")).count().where("count > 1").count() == 0
    toxic = {r.doc_id for r in labels.where("toxic = 1").collect()}
    assert len(ids & toxic) <= 0.02 * len(toxic)
    assert len(ids) > 0.6 * docs.count()
