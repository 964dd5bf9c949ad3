"""Quality grades of documents by ordinal regression on hashed text.

Ratings are ordered grades 0, 1, ..., K - 1. One set of weights scores a text, and
K - 1 ordered thresholds cut the scores into grades (a cumulative logit model):

    P(grade > k) = sigmoid(score - threshold[k])

which gives an expected grade and the chance of at least a wanted grade. Features
are hashed: which words and beginnings of words occur (case and punctuation don't
count), which runs of punctuation stand how often, and how much of a text is upper
case or repetition.
A word counts by its presence, however long the text, so one insult among
thousands of words weighs as much as in a short text.

The model is fitted on a bounded sample of the rated texts. Every feature in it
takes part, even one of a single text. The ridge holds a weight the closer to zero,
the weaker the link of the feature to the grade is attested, which keeps chance
weights of rare words from adding up in long texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrears.llm.store import row_key, without_rows
from arrears.llm.textkit import BASE, FOLDED, byte_codes, find_words, mix64, text_buffer, text_chunks
from arrears.session import stored

BUCKETS = 1 << 20
#: Rated texts that the model is fitted on at most.
SAMPLE = 20_000
#: Standard errors of a feature's link to the grade from which the ridge doesn't grow, and the ridge of such a feature.
EVIDENCE, RIDGE = 5.0, 0.1
TOXIC, POOR, GOOD = 0, 1, 2
#: Bytes at the beginning of a longer word that make a feature.
STEMS = (5, 6, 7, 8)
PUNCTUATION = byte_codes(np.array([32 < b < 127 and not chr(b).isalnum() for b in range(256)]), fold_case=False)


def _levels(kind: int, share: np.ndarray) -> np.ndarray:
    """A feature for each share: its power of two, under the name ``kind``."""
    level = np.round(np.log2(np.maximum(share, 2.0**-12)) + 12).astype(np.uint64)
    return mix64(level * np.uint64(64) + np.uint64(kind))


def text_features(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct buckets of every text: (text, bucket), ordered."""
    data, offsets = text_buffer(column)
    n = len(column)
    words = find_words(data, offsets, FOLDED)
    marks = find_words(data, offsets, PUNCTUATION)
    count = np.maximum(np.diff(words.bounds), 1)

    def distinct(texts: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """One place of each text and hash, and how often both occur."""
        order = np.lexsort((hashes, texts))
        sorted_texts, sorted_hashes = texts[order], hashes[order]
        new = np.ones(len(order), bool)
        new[1:] = (sorted_hashes[1:] != sorted_hashes[:-1]) | (sorted_texts[1:] != sorted_texts[:-1])
        new = np.flatnonzero(new)
        return order[new], np.diff(np.append(new, len(order)))

    at, _ = distinct(words.text_of, words.hashes)
    word_text, word = words.text_of[at], words.hashes[at]
    # Beginnings of longer words stand for all words built on them.
    stem_texts, stems = [], []
    begin, size, total = words.starts[at], (words.ends - words.starts)[at], np.zeros(len(at), np.uint64)
    for i in range(max(STEMS)):
        longer = size > i + 1
        begin, size, total, text = begin[longer], size[longer], total[longer], (stem_text if i else word_text)[longer]
        total, stem_text = total * np.uint64(BASE) + FOLDED[data[begin + i]], text
        if i + 1 in STEMS:
            stem_texts.append(text)
            stems.append(mix64(total + np.uint64(i)))
    at, times = distinct(marks.text_of, marks.hashes)
    mark_text = marks.text_of[at]
    mark = marks.hashes[at] ^ _levels(1, times / count[mark_text])
    repeated = _levels(2, np.bincount(word_text, minlength=n) / count)
    capitals = np.concatenate([[0], np.cumsum((data >= 65) & (data <= 90))])[offsets]
    upper = _levels(3, np.diff(capitals) / np.maximum(np.diff(offsets), 1))
    texts = np.concatenate([word_text, mark_text, np.arange(n), np.arange(n), *stem_texts])
    buckets = mix64(np.concatenate([word, mark, repeated, upper, *stems]) + np.uint64(BASE)) % np.uint64(BUCKETS)
    at, _ = distinct(texts, buckets)
    return texts[at], buckets[at].astype(np.int64)


@dataclass
class GradeModel:
    """Weight of each bucket, the ordered thresholds between the grades, and the number of texts it was learnt from."""

    weights: np.ndarray
    thresholds: np.ndarray
    texts: int


def evidence(counts: np.ndarray, sums: np.ndarray, grades: np.ndarray) -> np.ndarray:
    """How well the link of each feature to the grade is attested, from 0 to 1.

    ``counts`` and ``sums`` are the number of texts with the feature and the sum of their grades. With and without the
    feature, the mean grades differ by some standard errors; their square counts.
    """
    n = len(grades)
    errors = (sums - counts * grades.mean()) ** 2 / (counts * (1 - counts / (n + 1)) * max(grades.var(), 1e-9))
    return np.minimum(1, errors / EVIDENCE**2)


#: Features that are worked on at once while fitting.
PIECE = 1 << 20


def _pieces(begins: np.ndarray, total: int) -> list[tuple[int, int, int, int]]:
    """Cuts groups that start at ``begins`` into pieces: (first group, end, first feature, end)."""
    cuts = np.unique(np.searchsorted(begins, np.arange(0, total, PIECE), "right") - 1).tolist() if len(begins) else []
    ends = [*cuts[1:], len(begins)]
    return [(a, b, int(begins[a]), int(begins[b]) if b < len(begins) else total) for a, b in zip(cuts, ends)]


def _sums(values: np.ndarray, index: np.ndarray, begins: np.ndarray, pieces: list[tuple[int, int, int, int]]) -> np.ndarray:
    """Sums of ``values[index]`` over each group."""
    return np.concatenate([np.add.reduceat(values[index[low:high]], begins[a:b] - low) for a, b, low, high in pieces])


def fit_thresholds(features: np.ndarray, bounds: np.ndarray, grades: np.ndarray, n_grades: int, steps: int = 400) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features, their weights, and thresholds of largest likelihood with a ridge, by gradient steps of adapted size.

    Text i has ``features[bounds[i] : bounds[i + 1]]``, at least one. Features are small numbers. Per feature of a text
    this takes some 16 bytes of memory, because places are 32-bit and all else is done in pieces.
    """
    n = len(grades)
    there = np.bincount(features) > 0
    chosen = np.flatnonzero(there)
    features = (np.cumsum(there, dtype=np.int32) - np.int32(1))[features]
    text = np.repeat(np.arange(n, dtype=np.int32), np.diff(bounds))
    # Features of the same texts share one weight, so one of them stands for all.
    marks, mark_of = np.zeros(len(chosen), np.uint64), mix64(np.arange(n, dtype=np.uint64) + np.uint64(BASE))
    for i in range(0, len(text), PIECE):
        np.add.at(marks, features[i : i + PIECE], mark_of[text[i : i + PIECE]])
    _, first, group, alike = np.unique(marks, return_index=True, return_inverse=True, return_counts=True)
    # Frequent ones lie together in memory, which makes each step faster.
    frequent = np.argsort(-np.bincount(features)[first], kind="stable")
    first, alike, group = first[frequent], alike[frequent], np.argsort(frequent)[group]
    stands = (first[group] == np.arange(len(chosen)))[features]
    features, text = features[stands], text[stands]
    del stands
    features = group.astype(np.int32)[features]
    n_features = len(first)
    counts = np.bincount(features, minlength=n_features)
    begins, text_begins = np.cumsum(counts) - counts, np.searchsorted(text, np.arange(n, dtype=np.int32))
    # Texts by feature: both in one number, sorted in place.
    having = features.astype(np.int64)
    having <<= 32
    having |= text
    del text
    having.sort()
    having = having.astype(np.int32)
    by_text, by_feature = _pieces(text_begins, len(features)), _pieces(begins, len(having))
    # A weight is the product of what is fitted and the evidence, so the ridge weighs more where that is weak.
    attested = evidence(counts, _sums(grades.astype(float), having, begins, by_feature), grades)
    shrink = attested * np.sqrt(alike)
    share = np.cumsum(np.bincount(grades, minlength=n_grades))[:-1] / n
    start = np.log((share + 1e-3) / (1 - share + 1e-3))
    # Thresholds are the first one and the logarithms of the gaps, which keeps their order.
    x = np.concatenate([np.zeros(n_features), start[:1], np.log(np.maximum(np.diff(start), 1e-2))])
    mean, spread = np.zeros_like(x), np.zeros_like(x)
    sigmoid = lambda z: 0.5 * (1 + np.tanh(z / 2))

    def thresholds(x: np.ndarray) -> np.ndarray:
        return np.cumsum(np.concatenate([x[n_features : n_features + 1], np.exp(x[n_features + 1 :])]))

    for step in range(1, steps + 1):
        cuts = thresholds(x)
        score = _sums(x[:n_features] * shrink, features, text_begins, by_text)
        edges = np.concatenate([[-np.inf], cuts, [np.inf]])
        low, high = sigmoid(edges[grades] - score), sigmoid(edges[grades + 1] - score)
        chance = np.maximum(high - low, 1e-12)
        slope_low, slope_high = low * (1 - low) / chance, high * (1 - high) / chance
        by_score = (slope_high - slope_low) / n
        by_cut = np.bincount(grades, -slope_high / n, n_grades)[:-1] + np.bincount(grades, slope_low / n, n_grades)[1:]
        later = np.cumsum(by_cut[::-1])[::-1]
        by_weight = _sums(by_score, having, begins, by_feature) * shrink + RIDGE / n * x[:n_features]
        gradient = np.concatenate([by_weight, later[:1], later[1:] * np.exp(x[n_features + 1 :])])
        mean = 0.9 * mean + 0.1 * gradient
        spread = 0.99 * spread + 0.01 * gradient**2
        x = x - 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
    return chosen, (x[:n_features] * attested / np.sqrt(alike))[group], thresholds(x)


def rated_sample(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """Texts and grades of at most ``sample`` rated documents, drawn by a hash of their ids.

    ``labels`` has doc_id, quality (0 or 1) and toxic (0 or 1). Toxic documents have grade TOXIC, others POOR or GOOD.
    """
    grades = F.when(F.col("toxic") == 1, TOXIC).when(F.col("quality") == 0, POOR).when(F.col("quality") == 1, GOOD)
    drawn = labels.select("doc_id", grades.alias("grade")).where("doc_id IS NOT NULL AND grade IS NOT NULL")
    drawn = stored(drawn.dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample), "ratings")
    return docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select("text", "grade")


def fit_grades(rated: DataFrame, text_col: str = "text", grade_col: str = "grade") -> GradeModel:
    """Fits the model on rated texts, which should come from ``rated_sample``. Rows without a grade don't count.

    Without any, the model knows nothing.
    """

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches):
            texts, buckets = text_features(batch.column("text"))
            ends = np.searchsorted(texts, np.arange(batch.num_rows + 1)).astype(np.int32)
            yield pa.record_batch({"grade": batch.column("grade"), "features": pa.ListArray.from_arrays(ends, buckets.astype(np.int32))})

    rows = rated.select(F.col(text_col).alias("text"), F.col(grade_col).cast("int").alias("grade")).where("grade IS NOT NULL")
    # As many rows as the sample has, with the distinct features of each text.
    table = rows.mapInArrow(features, "grade int, features array<int>").toArrow()
    if not table.num_rows:
        return GradeModel(np.zeros(BUCKETS, np.float32), np.zeros(0), 0)
    grades = table["grade"].to_numpy()
    bounds = np.concatenate([[0], np.cumsum(pc.list_value_length(table["features"]).to_numpy())])
    flat = np.concatenate([each.flatten().to_numpy() for each in table["features"].chunks])
    del table
    chosen, weights, thresholds = fit_thresholds(flat, bounds, grades, grades.max() + 1)
    dense = np.zeros(BUCKETS, np.float32)
    dense[chosen] = weights
    return GradeModel(dense, thresholds, len(grades))


def grade(docs: DataFrame, model: GradeModel, wanted: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: id, expected_grade, and chance, the probability of at least the ``wanted`` grade.

    A NULL text is graded as an empty one. A model that was learnt from no texts gives no chance (NULL).
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in text_chunks(batches):
            texts, buckets = text_features(batch.column("text"))
            scores = np.bincount(texts, model.weights[buckets], batch.num_rows)
            above = 0.5 * (1 + np.tanh((scores[:, None] - model.thresholds) / 2))
            chance = above[:, wanted - 1] if 0 < wanted <= above.shape[1] else np.full(len(scores), float(wanted <= 0))
            chance = pa.array(chance, mask=np.full(len(scores), not model.texts))
            yield pa.record_batch({"id": batch.column("id"), "expected_grade": above.sum(1), "chance": chance})

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(score, f"id {kind}, expected_grade double, chance double").withColumnRenamed("id", id_col)


def graded_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Grades ``docs`` with a model learnt from those that ``labels`` rates.

    Per row: doc_id, expected_grade, chance of a good document, and accepted: whether good is the likelier case.
    Without any rating nothing speaks against a document, so all are accepted.
    """
    model = fit_grades(rated_sample(docs, labels))
    return grade(docs, model, GOOD).withColumn("accepted", F.coalesce(F.col("chance") >= 0.5, F.lit(True)))


def accepted_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The good ones of ``docs``, with their columns; the model is learnt from those that ``labels`` rates.

    Each row is judged by its own text, whether or not it has an id, or shares it.
    """
    model = fit_grades(rated_sample(docs, labels))
    rows = docs.select(row_key("doc_id", "text").alias("key"), "text")
    rejected = stored(grade(rows, model, GOOD, "key").where("chance < 0.5").select("key").distinct(), "rejected")
    return without_rows(docs, rejected, "doc_id", "text")
