"""Language identification: multinomial naive Bayes over hashed character n-grams.

Texts are lower-cased, and everything that isn't a letter counts as one space.
Every run of 1, 2 and 3 characters is hashed to a bucket. Training counts the
buckets per language in one pass over the labelled texts; each task sends one
row of counts per language. The matrix of log-probabilities has a fixed number
of buckets, so its size depends on the number of languages alone; it is
broadcast, and texts are scored in batches with numpy.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrears.llm.textkit import mix64, text_chunks

BUCKETS = 1 << 15
UNDETERMINED = "und"


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For each code point: its lower-case letter, or a space."""
    return np.array([ord(c.lower()[0]) if (c := chr(i)).isalpha() else 32 for i in range(0x110000)], np.uint32)


def ngram_buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of all n-grams, the offset of each text in them, and whether each text has letters."""
    joined = [(t or "") + " " for t in texts.to_pylist()]
    offsets = np.cumsum([0, *map(len, joined)])
    chars = _letters()[np.frombuffer("".join(joined).encode("utf-32-le", "surrogatepass"), np.uint32)].astype(np.uint64)
    has_letters = np.add.reduceat(chars != 32, offsets[:-1]) > 0
    before = np.concatenate([[np.uint64(32)], chars[:-1]])
    before[offsets[:-1]] = 32
    first = np.concatenate([[np.uint64(32)], before[:-1]])
    first[offsets[:-1]] = 32
    grams = np.stack([chars, chars | before << np.uint64(21), chars | before << np.uint64(21) | first << np.uint64(42)], 1)
    # A gram that ends in a second space in a row says nothing; it goes to bucket 0, which no language has counts for.
    buckets = np.where(((chars != 32) | (before != 32))[:, None], mix64(grams) % np.uint64(BUCKETS - 1) + np.uint64(1), 0)
    return buckets.astype(np.int32), offsets, has_letters


def train(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang") -> tuple[list[str], np.ndarray]:
    """Languages in order, and the log-probability of each bucket under each: an array of BUCKETS x languages."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in text_chunks(batches):
            buckets, offsets, _ = ngram_buckets(batch.column("text"))
            codes = batch.column("lang").dictionary_encode()
            owner = np.repeat(codes.indices.to_numpy(), np.diff(offsets))
            for i, lang in enumerate(codes.dictionary.to_pylist()):
                found = np.bincount(buckets[owner == i].ravel(), minlength=BUCKETS)
                totals[lang] = totals.get(lang, 0) + found
        for lang, found in totals.items():
            yield pa.record_batch({"lang": [lang], "counts": pa.array([found], pa.list_(pa.int64()))})

    rows = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where("lang IS NOT NULL")
    per_task = rows.mapInArrow(count, "lang string, counts array<bigint>")
    summed = (
        per_task.select("lang", F.posexplode("counts").alias("bucket", "n"))
        .groupBy("lang", "bucket")
        .agg(F.sum("n").alias("n"))
        .groupBy("lang")
        .agg(F.expr("transform(array_sort(collect_list(struct(bucket, n))), x -> x.n)").alias("counts"))
    )
    model = {r["lang"]: np.array(r["counts"], np.float64) for r in summed.collect()}
    langs = sorted(model)
    if not langs:
        return [], np.zeros((BUCKETS, 0), np.float32)
    smoothed = np.stack([model[x] for x in langs], 1) + 0.5
    logs = np.log(smoothed / smoothed[1:].sum(0))
    logs[0] = 0
    return langs, logs.astype(np.float32)


def predict(docs: DataFrame, model: tuple[list[str], np.ndarray], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: id, lang_pred and score, the posterior probability of the language given even priors.

    A text that is NULL or has no letters is ``und`` with score 0; so is every text if nothing was learnt.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        langs, logs = shared.value
        for batch in text_chunks(batches):
            buckets, offsets, has_letters = ngram_buckets(batch.column("text"))
            if langs:
                sums = np.stack([np.add.reduceat(logs[:, i][buckets].sum(1, dtype=np.float64), offsets[:-1]) for i in range(len(langs))], 1)
                best = sums.argmax(1)
                chance = 1 / np.exp(sums - sums.max(1, keepdims=True)).sum(1)
                found = pa.array(langs).take(pa.array(best))
            else:
                found, chance, has_letters = pa.nulls(batch.num_rows, pa.string()), np.zeros(batch.num_rows), has_letters & False
            known = pa.array(has_letters)
            yield pa.record_batch(
                {
                    "id": batch.column("id"),
                    "lang_pred": pc.if_else(known, found, UNDETERMINED),
                    "score": pc.if_else(known, pa.array(chance), 0.0),
                }
            )

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(score, f"id {kind}, lang_pred string, score double").withColumnRenamed("id", id_col)
