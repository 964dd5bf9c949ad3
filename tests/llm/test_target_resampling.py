"""Importance resampling against plain Python."""

import hashlib
import math
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from arrears.llm import jobs
from arrears.llm.target_resampling import least_reaching, resample
from tests.conftest import data_dir
from tests.llm.corpora import passages

SCHEMA = "doc_id bigint, text string, id string, score int, bucket int, rank string"


def features(text, longest=1):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall("[^\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+", lower)
    runs = [" ".join(words[i : i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1)]
    return len(words), [zlib.crc32(r.encode()) % 10000 for r in runs]


def expected(docs, target, percent=10, longest=1, least_words=20):
    """(id, n_features, weight, score, rank) of every row."""
    found = [(i, *features(t, longest)) for i, t in docs]
    source = Counter(b for _, _, bs in found for b in bs)
    wanted = Counter(b for t in target for b in features(t, longest)[1])
    s_all, t_all = source.total() + 10000, wanted.total() + 10000
    rows, ready = [], []
    for i, n_words, bs in found:
        gains = [math.floor(1000 * math.log((wanted[b] + 1) * s_all / ((source[b] + 1) * t_all))) for b in bs]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"2024:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows.append([i, len(bs), weight, score, None])
        if n_words >= least_words:
            ready.append(rows[-1])
    ready.sort(key=lambda r: (-r[3], math.inf if r[0] is None else r[0]))
    for rank, row in enumerate(ready[: len(ready) * percent // 100], 1):
        row[4] = rank
    return sorted(map(tuple, rows), key=repr)


@pytest.mark.parametrize(("percent", "longest"), [(10, 1), (50, 1), (100, 2), (0, 1), (33, 3)])
def test_made_up_texts(spark, percent, longest):
    texts = passages(8, 70)
    # Repeated rows, one id with two texts, rows without id, and scores that tie.
    docs = [*enumerate(texts), (3, texts[3]), (3, texts[4]), (None, texts[5]), (None, texts[5]), *[(7, texts[0])] * 9]
    target = [texts[1], "gh12 Ab1 läm3 " * 9, None, ""]
    frame = spark.createDataFrame([(i, t, "x", 1, 2, "r") for i, t in docs], SCHEMA).repartition(5)
    rows = resample(frame, spark.createDataFrame([(t,) for t in target], "text string"), percent=percent, longest=longest)
    assert sorted(map(tuple, rows.collect()), key=repr) == expected(docs, target, percent, longest)


def test_empty_tables_and_texts_without_words(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert resample(empty, empty).collect() == []
    docs = [(1, None), (2, "... !"), (3, "a " * 25), (4, "b " * 25)]
    rows = resample(spark.createDataFrame(docs, "doc_id int, text string"), empty, percent=50).collect()
    assert sorted(map(tuple, rows), key=repr) == expected(docs, [], 50)


def test_cut_of_values_far_apart(spark):
    values = [-(1 << 63), -5, -5, -5, 0, 7, (1 << 63) - 1]
    rows = spark.createDataFrame([(v,) for v in values], "v bigint")
    for wanted in range(1, 8):
        assert least_reaching(rows, F.col("v"), wanted, values[0], values[-1]) == values[wanted - 1]


def test_documents_of_a_folder(spark):
    for sf in ("sf0.01", "odd"):
        folder = data_dir(sf)
        docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{folder}/documents.parquet").collect()]
        target = [r.text for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect()]
        assert sorted(map(tuple, jobs.resample_documents(spark, folder).collect()), key=repr) == expected(docs, target)
