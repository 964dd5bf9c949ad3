"""Removal of repeated passages and substrings against brute force over whole corpora."""

import hashlib
import re
from collections import Counter

import numpy as np
import pytest

from arrears.llm.byte_substrings import deep_shallow_order, remove_repeated_substrings
from arrears.llm.word_windows import remove_repeated_passages
from tests.llm.corpora import passages

SCHEMA = "doc_id bigint, text string, id int, ranges string, key string"


def frame(spark, texts):
    """With columns named like those that the operators use inside."""
    return spark.createDataFrame([(i, t, 7, None, "k") for i, t in enumerate(texts)], SCHEMA).repartition(5)


def words_left(texts):
    seen, result = set(), {}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = set()
        for s in range(len(words) - 19):
            window = tuple(words[s : s + 20])
            if window in seen:
                gone.update(range(s, s + 20))
            seen.add(window)
        left = " ".join(w for j, w in enumerate(words) if j not in gone)
        result[i] = (len(words), len(gone), hashlib.sha256(left.encode()).hexdigest())
    return result


def bytes_left(texts):
    data = [(t or "").encode() for t in texts]
    count = Counter(d[s : s + 200] for d in data for s in range(len(d) - 199))
    result = {}
    for i, d in enumerate(data):
        gone = np.zeros(len(d) + 1, bool)
        for s in range(len(d) - 199):
            if count[d[s : s + 200]] > 1:
                gone[s : s + 200] = True
        left = bytes(b for b, g in zip(d, gone) if not g)
        result[i] = (len(d), int(gone.sum()), int((np.diff(gone.astype(int), prepend=0) == 1).sum()), hashlib.sha256(left).hexdigest())
    return result


@pytest.mark.parametrize("split_bytes", [1 << 30, 2000])
def test_repeated_passages(spark, split_bytes):
    texts = passages(1)
    got = remove_repeated_passages(frame(spark, texts), split_bytes=split_bytes).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in got} == words_left(texts)
    assert all(hashlib.sha256(r.kept_text.encode()).hexdigest() == r.kept_sha256 for r in got)


@pytest.mark.parametrize("tasks", [1, 4])
@pytest.mark.parametrize("split_bytes", [1 << 30, 1])
def test_rows_that_repeat_a_document_keep_its_passages(spark, split_bytes, tasks):
    one, other = (" ".join(f"{kind}{i}" for i in range(30)) for kind in "ab")
    rows = spark.createDataFrame([(3, one), (3, one), (None, other), (None, other), (5, one), (6, other)], "doc_id bigint, text string")
    got = remove_repeated_passages(rows.repartition(tasks), split_bytes=split_bytes).collect()
    assert sorted((str(r.doc_id), r.n_removed) for r in got) == [("3", 0), ("3", 0), ("5", 30), ("6", 30), ("None", 0), ("None", 0)]


@pytest.mark.parametrize("split_bytes", [1 << 30, 2000])
def test_repeated_substrings(spark, split_bytes):
    texts = passages(2)
    got = remove_repeated_substrings(frame(spark, texts), split_bytes=split_bytes).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in got} == bytes_left(texts)


@pytest.mark.parametrize("remove", [remove_repeated_passages, remove_repeated_substrings])
def test_empty_table_and_null_ids(spark, remove):
    assert remove(frame(spark, []).where("false")).collect() == []
    rows = spark.createDataFrame([(None, "a b"), (None, None), (3, "a b"), (3, "a b")], "doc_id bigint, text string")
    got = remove(rows).collect()
    assert sorted(str(r.doc_id) for r in got) == ["3", "3", "None", "None"]
    assert all(r.n_removed == 0 for r in got)


@pytest.mark.parametrize("split_bytes", [1 << 30, 2000])
@pytest.mark.parametrize(("remove", "expected"), [(remove_repeated_passages, words_left), (remove_repeated_substrings, bytes_left)])
def test_different_texts_that_share_an_id_or_have_none(spark, remove, expected, split_bytes):
    texts = list(dict.fromkeys(t for t in passages(3, 40) if t))
    # Ids that rise with the place, but stand for up to four texts; equal ids are ordered by a digest.
    ids = [None] * 4 + [i // 4 for i in range(len(texts) - 4)]
    rows = spark.createDataFrame(list(zip(ids, texts)), "doc_id bigint, text string").repartition(3)
    got = remove(rows, split_bytes=split_bytes).collect()
    assert sorted(str(r.doc_id) for r in got) == sorted(map(str, ids))
    order = {t: h for t, h in rows.selectExpr("text", "xxhash64(text)").collect()}
    known = {i: [t for t, j in zip(texts, ids) if i == j] for i in ids}
    in_order = [t for i in [None, *sorted(set(ids) - {None})] for t in sorted(known[i], key=order.get)]
    assert sorted(r.kept_sha256 for r in got) == sorted(e[-1] for e in expected(in_order).values())


@pytest.mark.parametrize("length", [200, 203, 24, 9])
def test_deep_shallow_order_is_the_lexicographic_order(length):
    rng = np.random.default_rng(length)
    base = rng.integers(97, 99, 400, dtype=np.uint8)
    data = np.concatenate([base, base, base[:300], np.full(500, 97, np.uint8), rng.integers(0, 256, 300, dtype=np.uint8), base])
    starts = rng.permutation(len(data) - length)[:900]
    order, same = deep_shallow_order(data, starts, length)
    strings = [data[s : s + length].tobytes() for s in starts]
    assert order.tolist() == sorted(range(len(starts)), key=lambda i: (strings[i], i))
    assert same.tolist() == [False] + [strings[a] == strings[b] for a, b in zip(order, order[1:])]
