"""Draws documents so that their words resemble those of a target collection.

Importance resampling: every run of words falls into one of a fixed number of
buckets. A bucket's gain is the logarithm of how much more frequent it is in the
target than in the documents, and a document's weight is the mean gain of its
runs. Gumbel noise on top of the weights turns the highest scores into a random
draw without replacement, in proportion to the weights' exponentials.

Only the counts of the buckets and their gains pass through Spark's driver. The
cut between drawn and other documents is found by bisection: jobs over the stored
scores count exactly how many rows lie above a few thresholds, first of the
score, then of the ids that share the last score. No sort of all rows is needed;
only the drawn ones are put in order, in ranges over many tasks.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arrears.llm.textkit import FOLDED, LOWER, distinct_words, find_words, text_buffer, text_chunks
from arrears.operators.ranking import global_row_number
from arrears.session import stored

#: Buckets of runs of words.
BUCKETS = 10_000
#: Thresholds that one job counts at: it halves the range of the cut four times.
THRESHOLDS = 15
LAST_ID = (1 << 63) - 1


def bucketed_runs(column: pa.Array, longest: int, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All runs of 1 to ``longest`` words of every text: (text, bucket), and the number of words of each text.

    Words are runs of letters and digits with A-Z in lower case; all characters beyond ASCII are letters.
    """
    data, offsets = text_buffer(column)
    data = LOWER[data]
    words = find_words(data, offsets, FOLDED)
    text = words.text_of
    distinct, which = distinct_words(data, words, FOLDED)
    found_texts, found = [], []
    for size in range(1, longest + 1):
        if size > 1:
            whole = np.flatnonzero(text[: 1 - size] == text[size - 1 :])
            parts = [distinct.take(pa.array(which[whole + j])) for j in range(size)]
            coded = pc.binary_join_element_wise(*parts, pa.scalar(b" ", pa.large_binary())).dictionary_encode()
            runs, of_run, run_text = coded.dictionary, coded.indices.to_numpy(), text[whole]
        else:
            runs, of_run, run_text = distinct, which, text
        bucket = np.fromiter(map(zlib.crc32, runs.to_pylist()), np.int64, len(runs)) % buckets
        found_texts.append(run_text)
        found.append(bucket[of_run])
    return np.concatenate(found_texts), np.concatenate(found), np.diff(words.bounds)


def bucket_counts(texts: DataFrame, text_col: str, longest: int, buckets: int) -> np.ndarray:
    """How many runs of all texts fall into each bucket. Every task sends one row for each bucket at most."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in text_chunks(batches):
            total += np.bincount(bucketed_runs(batch.column("text"), longest, buckets)[1], minlength=buckets)
        there = np.flatnonzero(total)
        yield pa.record_batch({"bucket": there.astype(np.int32), "n": total[there]})

    parts = texts.select(F.col(text_col).alias("text")).mapInArrow(count, "bucket int, n bigint")
    counts = np.zeros(buckets, np.int64)
    for row in parts.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row.bucket] = row.n
    return counts


def gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """For each bucket a thousand times the logarithm of its frequency in the target over that in the source, rounded down.

    Every bucket counts once more than it occurs.
    """
    in_source, in_target = int(source.sum()) + len(source), int(target.sum()) + len(target)
    ratios = ((int(t) + 1) * in_source / ((int(s) + 1) * in_target) for s, t in zip(source, target))
    return np.array([math.floor(1000 * math.log(r)) for r in ratios], np.int64)


def least_reaching(rows: DataFrame, value: Column, wanted: int, low: int, high: int) -> int:
    """The smallest number with at least ``wanted`` values up to it; it lies between ``low`` and ``high``."""
    while low < high:
        points = sorted({low + (high - low) * i // (THRESHOLDS + 1) for i in range(1, THRESHOLDS + 1)})
        counts = rows.agg(*[F.count_if(value <= F.lit(p)) for p in points]).first()
        below = sum(n < wanted for n in counts)
        low, high = (points[below - 1] + 1 if below else low), (points[below] if below < len(points) else high)
    return low


def resample(
    docs: DataFrame, target: DataFrame, id_col: str = "doc_id", text_col: str = "text", target_text_col: str = "text",
    percent: int = 10, seed: int = 2024, longest: int = 1, least_words: int = 20, buckets: int = BUCKETS,
) -> DataFrame:
    """Per row of ``docs``: id, n_features, weight, score, rank; all bigint.

    ``percent`` of the rows with at least ``least_words`` words are drawn, those of the highest scores. ``rank`` numbers
    them from 1 and is NULL for all others. Ties go to the smaller id, rows without id last.

    A NULL text has no words, and a text without words weighs 0. Noise depends on seed and id alone, so rows that repeat
    an id are drawn each by itself with the same noise. If ``target`` has no words, all buckets count as equally frequent there.
    """
    gain = gains(*(bucket_counts(table, col, longest, buckets) for table, col in ((docs, text_col), (target, target_text_col))))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches):
            texts, found, words = bucketed_runs(batch.column("text"), longest, buckets)
            n = np.bincount(texts, minlength=batch.num_rows)
            # Sums of whole numbers below 2**53 are exact.
            weight = np.bincount(texts, gain[found], batch.num_rows).astype(np.int64) // np.maximum(n, 1)
            yield pa.record_batch({"id": batch.column("id"), "n_features": n, "weight": weight, "n_words": words})

    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    weighed = rows.mapInArrow(weigh, "id bigint, n_features bigint, weight bigint, n_words bigint")
    drawn_by = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))).cast("binary"), 256)
    uniform = (F.conv(F.substring(drawn_by, 1, 8), 16, 10).cast("bigint") + 0.5) / float(1 << 32)
    noise = F.floor(-1000 * F.log(-F.log(uniform)))
    scored = stored(weighed.withColumn("score", F.col("weight") + noise), "scores")

    ready = scored.where(F.col("n_words") >= least_words)
    n, lowest, highest = ready.agg(F.count(F.lit(1)), F.min("score"), F.max("score")).first()
    wanted = n * percent // 100
    columns = [F.col("id").alias(id_col), "n_features", "weight", "score"]
    if not wanted:
        return scored.select(*columns, F.lit(None).cast("bigint").alias("rank"))
    cut = -least_reaching(ready, -F.col("score"), wanted, -highest, -lowest)
    above, first, last = ready.where(F.col("score") >= cut).agg(
        F.count_if(F.col("score") > cut), *[f(F.when(F.col("score") == cut, F.coalesce("id", F.lit(LAST_ID)))) for f in (F.min, F.max)]
    ).first()
    known_id = F.coalesce("id", F.lit(LAST_ID))
    last_id = least_reaching(ready.where(F.col("score") == cut), known_id, wanted - above, first, last)
    drawn = (F.col("n_words") >= least_words) & ((F.col("score") > cut) | ((F.col("score") == cut) & (known_id <= last_id)))
    ranked = global_row_number(scored.where(drawn), [F.col("score").desc(), known_id.asc()], "rank", single_task_max_rows=0)
    # Equal rows at the cut may be more than there is room for.
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= wanted, F.col("rank")))
    rest = scored.where(~drawn).withColumn("rank", F.lit(None).cast("bigint"))
    return ranked.unionByName(rest).select(*columns, "rank")
