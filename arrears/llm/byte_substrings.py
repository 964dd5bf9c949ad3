"""Removal of every byte that a 200-byte string occurring elsewhere in the corpus covers.

Texts are UTF-8 bytes, and strings don't cross documents. The suffixes that can
start such a string are sorted bucket by bucket in the manner of deep-shallow
suffix sorting, down to the length that counts:

* shallow: multikey quicksort, eight bytes to a character, orders all suffixes
  by their first 24 bytes and parts those that differ there;
* deep: the groups left have long common prefixes. A blind trie orders each. Its
  members are held against one of them, only the place where each branches off is
  kept, and members that branch at one place by one character form the next group.

All groups of a bucket take each step together, as arrays.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrears.llm.repeated_windows import SPLIT_BYTES, Units, WindowKind, covered, with_ranges
from arrears.llm.textkit import BASE, mix64, text_buffer, text_chunks

STRING_BYTES = 200
CHARACTER = 8
SHALLOW = 24
_CODES = mix64(np.arange(256, dtype=np.uint64) + np.uint64(BASE))


def _cut(column: pa.Array) -> Units:
    data, offsets = text_buffer(column)
    return Units(data, _CODES[data], np.arange(len(data) + 1), offsets)


def _new_groups(*keys: np.ndarray) -> np.ndarray:
    """For sorted keys, whether each row differs from the one before it."""
    new = np.ones(len(keys[0]), bool)
    new[1:] = np.logical_or.reduce([k[1:] != k[:-1] for k in keys])
    return new


def deep_shallow_order(data: np.ndarray, starts: np.ndarray, length: int = STRING_BYTES) -> tuple[np.ndarray, np.ndarray]:
    """Orders the strings data[s : s + length] by content, equal ones by their index in ``starts``.

    Returns the order and, for each place in it, whether the string equals the one before.
    """
    padded = np.append(data, np.zeros(CHARACTER, np.uint8))
    characters = np.ndarray(len(data) + 1, ">u8", padded, strides=(1,))
    depths = list(range(0, length - length % CHARACTER, CHARACTER))
    if length % CHARACTER:
        depths.append(length - CHARACTER)

    def character(rows: np.ndarray, depth: int) -> np.ndarray:
        return characters[starts[rows] + depth].astype(np.uint64)

    order = np.arange(len(starts))
    new = np.zeros(len(starts), bool)
    new[:1] = True
    at = np.arange(len(starts))  # Places in the order whose group isn't settled.
    for depth in [d for d in depths if d < SHALLOW]:
        group, rows = np.cumsum(new)[at], order[at]
        key = character(rows, depth)
        by = np.lexsort((key, group))
        order[at] = rows[by]
        new[at] = _new_groups(group, key[by])
        alone = new & np.append(new[1:], True)
        at = np.flatnonzero(~alone)

    deep = [d for d in depths if d >= SHALLOW]
    while len(at):
        group, rows = np.cumsum(new[at]), order[at]
        leader = rows[np.flatnonzero(_new_groups(group))][group - 1]
        # Where each string branches off its group's leader; ``deep`` has no such place for equal ones.
        branch = np.full(len(at), len(deep))
        key = np.zeros(len(at), np.uint64)
        less = np.zeros(len(at), bool)
        along = np.flatnonzero(rows != leader)
        for i, depth in enumerate(deep):
            own, led = character(rows[along], depth), character(leader[along], depth)
            off = own != led
            branch[along[off]], key[along[off]], less[along[off]] = i, own[off], own[off] < led[off]
            along = along[~off]
            if not len(along):
                break
        # Smaller strings come first, the sooner they branch; larger ones come last, the later they branch.
        side = np.where(less, branch, 2 * len(deep) - branch)
        by = np.lexsort((rows, key, side, group))
        order[at] = rows[by]
        new[at] = _new_groups(group, side[by], key[by])
        settled = branch[by] == len(deep)
        alone = new[at] & np.append(new[at][1:], True)
        at = at[~(settled | alone)]
    return order, ~new


def _sort(strings: pa.Array, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = text_buffer(strings)
    return deep_shallow_order(data, np.arange(windows.sum()) + np.repeat(offsets[:-1] - np.cumsum(windows) + windows, windows))


BYTE_STRINGS = WindowKind(STRING_BYTES, 24, _cut, lambda text: np.arange(len(text) + 1), _sort, keep_first=False)


def remove_repeated_substrings(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Per row of ``docs``: id, n_bytes, n_removed, n_spans (runs removed), kept (the bytes left), kept_sha256.

    A NULL text is empty. Ids are integers. Rows that repeat an id are copies of each other's text like any others.
    """

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches):
            data, offsets = text_buffer(batch.column("text"))
            gone = covered(batch.column("ranges"), offsets)
            begins = gone.copy()
            begins[1:] &= ~gone[:-1]
            at = offsets[:-1][offsets[:-1] < len(data)]
            begins[at] = gone[at]
            removed, spans = (np.diff(np.concatenate([[0], np.cumsum(x)])[offsets]) for x in (gone, begins))
            buffer = data[~gone].tobytes()
            ends = np.cumsum(np.diff(offsets) - removed)
            kept = [buffer[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist())]
            yield pa.record_batch(
                {
                    "id": batch.column("id"),
                    "n_bytes": np.diff(offsets),
                    "n_removed": removed,
                    "n_spans": spans,
                    "kept": pa.array(kept, pa.binary()),
                    "kept_sha256": [hashlib.sha256(t).hexdigest() for t in kept],
                }
            )

    joined = with_ranges(docs, id_col, text_col, BYTE_STRINGS, split_bytes)
    done = joined.mapInArrow(
        rewrite, "id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary, kept_sha256 string"
    )
    return done.withColumnRenamed("id", id_col)
