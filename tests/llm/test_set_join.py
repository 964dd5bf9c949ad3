"""Groups of similar sets against a comparison of all pairs."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from arrears.llm import jobs, set_join
from arrears.llm.set_join import allocate, index_keys, run_sets, set_groups, size_bands, word_digests
from tests.conftest import data_dir
from tests.llm.corpora import passages

SCHEMA = "doc_id bigint, text string, id string, key int, label bigint, parent string"


def runs(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 3]) for i in range(len(words) - 2)} or ({tuple(words)} if words else set())


def components(sets, percent=90):
    """Of each set the first one that links lead to. Only sets with a run in common are compared."""
    label, holders = list(range(len(sets))), {}
    root = lambda i: i if label[i] == i else root(label[i])
    for i, a in enumerate(sets):
        near = {j for r in a for j in holders.setdefault(r, [])}
        for j in near:
            if root(i) != root(j) and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                x, y = sorted((root(i), root(j)))
                label[y] = x
        for r in a:
            holders[r].append(i)
    return [root(i) for i in range(len(sets))]


def edited(seed, lengths=(4, 11, 25, 60, 150), versions=14):
    """Made-up texts in many versions of 0 to 5 changed words each, all from one original."""
    rng = random.Random(seed)
    texts = []
    for n in lengths:
        original = [f"w{rng.randrange(400)}" for _ in range(n)]
        for _ in range(versions):
            words = list(original)
            for _ in range(rng.randrange(0, 6)):
                words[rng.randrange(n)] = f"E{rng.randrange(9)}"
            texts.append(rng.choice([" ", "  ", "\n"]).join(words))
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(("seed", "paired", "members", "blocks"), [(1, 16, 500, 8), (2, 2, 3, 8), (3, 2, 3, 1)])
def test_groups_are_the_components_of_similar_sets(spark, monkeypatch, seed, paired, members, blocks):
    monkeypatch.setattr(set_join, "PAIRED_MEMBERS", paired)
    monkeypatch.setattr(set_join, "BLOCK_MEMBERS", members)
    monkeypatch.setattr(set_join, "MOST_BLOCKS", blocks)
    texts = passages(seed, 30) + edited(seed) + ["one", "One ", "one two", "one two three", "two one", "a b a b a", "b a b a b"]
    rows = set_groups(spark.createDataFrame([(i, t, "x", 1, 2, "p") for i, t in enumerate(texts)], SCHEMA).repartition(5)).collect()
    sets = [runs(t) for t in texts]
    label = components(sets)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == {i: (len(s), label[i]) for i, s in enumerate(sets)}
    assert len(rows) == len(texts)


def test_repeated_rows_and_rows_without_id(spark):
    long = " ".join(map(str, range(40)))
    docs = [(5, long), (5, long), (7, long + " x"), (7, "other words here"), (9, "other  words HERE"), (None, long), (None, None), (3, None), (4, "")]
    rows = set_groups(spark.createDataFrame(docs, "doc_id int, text string")).collect()
    assert sorted(map(tuple, rows), key=repr) == sorted(
        [(5, 38, 5), (5, 38, 5), (7, 39, 5), (7, 1, 5), (9, 1, 5), (None, 38, None), (None, 0, None), (3, 0, 3), (4, 0, 4)], key=repr
    )
    assert set_groups(spark.createDataFrame([], SCHEMA)).collect() == []


@pytest.mark.parametrize("percent", [60, 80, 90])
@pytest.mark.parametrize("many", [1.0, 1e5, 1e14])
def test_similar_sets_share_a_key_of_the_index(percent, many):
    rng = np.random.default_rng(percent)
    text, hashes, sets = [], [], []
    for size in [1, 2, 5, 9, 10, 12, 18, 19, 40, 90, 333]:
        base = rng.integers(0, 1 << 63, 2 * size)
        for _ in range(12):
            sets.append(set(np.concatenate([base[: size - rng.integers(0, size // 4 + 1)], base[size : size + rng.integers(0, size // 4 + 1)]]).tolist()))
    for i, s in enumerate(sets):
        text += [i] * len(s)
        hashes += list(s)
    of, keys = index_keys(np.array(text), np.array(hashes, np.uint64), len(sets), percent, many)
    held = [set(keys[of == i].tolist()) for i in range(len(sets))]
    for i, a in enumerate(sets):
        for j in range(i):
            if 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                assert held[i] & held[j]


def test_index_uses_both_kinds_of_parts_and_covers_all_differences():
    found = {(size, many): allocate(size, 90, many) for size in (5, 10, 14, 50, 150, 1000, 20000) for many in (1e3, 1e9)}
    for (size, _), (exact, loose) in found.items():
        assert exact + 2 * loose >= 2 * size * 10 // 190 + 1
    assert any(loose for _, loose in found.values()) and any(not loose for _, loose in found.values())


def test_bands_hold_all_partners():
    for percent in (60, 90):
        bands = size_bands(percent, 3000)
        band = np.searchsorted(bands, np.arange(3000), "right")
        for size in range(1, 3000):
            assert band[size] - band[-(-percent * size // 100)] <= 1


def test_long_words_with_alike_hashes_are_told_apart():
    texts = ["a" * 2048 + " x y", "b" * 2048 + " x y", "A" * 2048 + "\n x y"]
    _, run, _ = run_sets(pa.array(texts))
    assert run[0] != run[1] and run[0] == run[2]
    digests = word_digests(pa.array([*texts, " x", "x ", None, ""]))
    assert digests[0] == digests[2] != digests[1] and digests[3] == digests[4] and digests[5] == digests[6]


def test_documents_of_a_folder(spark):
    for sf in ("sf0.01", "odd"):
        docs = spark.read.parquet(f"{data_dir(sf)}/documents.parquet").orderBy("doc_id").collect()
        sets = [runs(r.text) for r in docs]
        label = components(sets)
        rows = {r.doc_id: (r.n_shingles, r.component_id) for r in jobs.similar_set_groups(spark, data_dir(sf)).collect()}
        assert rows == {r.doc_id: (len(s), docs[label[i]].doc_id) for i, (r, s) in enumerate(zip(docs, sets))}
