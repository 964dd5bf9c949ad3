"""Removal of passages of 20 words that stand earlier in the corpus.

Words are what stands between spaces, tabs and line breaks, unchanged. A window
of 20 consecutive words is a repeat if the same words also start earlier: in a
document with a smaller id, or further up in the same one. Every word that a
repeat covers goes. Windows travel in super-k-mers of words, and each bucket
sorts them by the exact sequence of words.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrears.llm.repeated_windows import SPLIT_BYTES, Units, WindowKind, covered, span_hashes, with_ranges
from arrears.llm.textkit import BASE, PLAIN, find_words, mix64, text_buffer, text_chunks

WINDOW_WORDS = 20
SPACE = 32


def _cut(column: pa.Array) -> Units:
    """Words with one space after each, whatever separated them."""
    data, offsets = text_buffer(column)
    words = find_words(data, offsets, PLAIN)
    length = words.ends - words.starts + 1
    starts = np.concatenate([[0], np.cumsum(length)])
    at = np.arange(starts[-1]) + np.repeat(words.starts - starts[:-1], length)
    joined = np.append(data, np.uint8(SPACE))[at]
    joined[starts[1:] - 1] = SPACE
    return Units(joined, words.hashes, starts, words.bounds)


def _unit_starts(text: bytes) -> np.ndarray:
    return np.concatenate([[0], np.flatnonzero(np.frombuffer(text, np.uint8) == SPACE) + 1])


def _sort(strings: pa.Array, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorts windows by a hash of their words, then compares neighbours word by word."""
    data, _ = text_buffer(strings)
    starts = np.concatenate([[0], np.flatnonzero(data == SPACE) + 1])
    words = pa.Array.from_buffers(pa.large_binary(), len(starts) - 1, [None, pa.py_buffer(starts.astype(np.int64)), pa.py_buffer(data)])
    ids = words.dictionary_encode().indices.to_numpy()
    n_words = windows + WINDOW_WORDS - 1
    string = np.repeat(np.arange(len(windows)), windows)
    first = np.arange(len(string)) - np.repeat(np.cumsum(windows) - windows, windows) + (np.cumsum(n_words) - n_words)[string]
    hashes = span_hashes(mix64(ids.astype(np.uint64) + np.uint64(BASE)), first, first + WINDOW_WORDS)
    order = np.argsort(hashes, kind="stable")
    hashes, first = hashes[order], first[order]
    alike = np.flatnonzero(hashes[1:] == hashes[:-1]) + 1
    for j in range(WINDOW_WORDS):
        alike = alike[ids[first[alike] + j] == ids[first[alike - 1] + j]]
    same = np.zeros(len(order), bool)
    same[alike] = True
    return order, same


WORD_WINDOWS = WindowKind(WINDOW_WORDS, 4, _cut, _unit_starts, _sort, keep_first=True)


def remove_repeated_passages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Per row of ``docs``: id, n_words, n_removed, kept_text (the words left, joined by a space), kept_sha256.

    A NULL text has no words. Ids are integers; a row without id counts as earlier than all others.
    Rows that repeat an id with the same text are one document.
    """

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches):
            units = _cut(batch.column("text"))
            kept = ~covered(batch.column("ranges"), units.bounds)
            running = np.concatenate([[0], np.cumsum(kept)])[units.bounds]
            left = units.data[np.repeat(kept, np.diff(units.starts))]
            size = np.concatenate([[0], np.cumsum(np.where(kept, np.diff(units.starts), 0))])[units.bounds]
            buffer = left.tobytes()
            texts = [buffer[a : b - 1] if b > a else b"" for a, b in zip(size[:-1].tolist(), size[1:].tolist())]
            words = np.diff(units.bounds)
            yield pa.record_batch(
                {
                    "id": batch.column("id"),
                    "n_words": words,
                    "n_removed": words - np.diff(running),
                    "kept_text": pa.array(texts, pa.binary()),
                    "kept_sha256": [hashlib.sha256(t).hexdigest() for t in texts],
                }
            )

    joined = with_ranges(docs, id_col, text_col, WORD_WINDOWS, split_bytes)
    done = joined.mapInArrow(rewrite, "id bigint, n_words bigint, n_removed bigint, kept_text binary, kept_sha256 string")
    return done.withColumn("kept_text", F.expr("decode(kept_text, 'UTF-8')")).withColumnRenamed("id", id_col)
