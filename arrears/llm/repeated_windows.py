"""Windows of text that occur more than once in a corpus, found in buckets of super-k-mers.

A window is a fixed number of consecutive units (words or bytes) of one text.
Its minimiser is the run of a few units with the smallest hash in it. Windows
that follow one another mostly share their minimiser, so they travel as one
packed string to the bucket of that minimiser. Equal windows have the same
minimiser and thus meet in one bucket, where sorting tells them apart.

Groups of copies stay small on the way: equal strings of one task travel once.
A minimiser with too many different strings for one task's memory has its
windows dealt out again, each by a digest of its own content.

What is found are ranges of units covered by repeated windows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrears.llm.store import with_number
from arrears.llm.textkit import mix64, powers, text_chunks
from arrears.session import stored

#: Packed bytes that a bucket holds on average.
BUCKET_BYTES = 4 << 20
#: Most tasks that buckets are dealt to.
MAX_PARTITIONS = 20_000
#: Text whose strings are packed together.
FLUSH_BYTES = 12 << 20
ZSTD_LEVEL = 6
#: Packed bytes of a bucket in memory beyond which frequent minimisers leave it.
SPLIT_BYTES = 48 << 20
PACKED = pa.schema(
    {"key": pa.uint32(), "doc": pa.int64(), "start": pa.int32(), "windows": pa.int32(), "copies": pa.int32(), "text": pa.large_binary()}
)
#: Bits that hold a place in a chunk; the rest of 64 bits hold a hash.
PLACE_BITS = np.uint64(31)


@dataclass
class Units:
    """Texts cut into units: a hash of each, the byte at which each starts (and the end), units of text i from bounds[i]."""

    data: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    bounds: np.ndarray


@dataclass
class WindowKind:
    """What a window is, and how a bucket sorts them.

    cut: texts of a batch to units. sort: (strings, windows of each string) to the order of all windows by content,
    equal ones by place, and whether each equals the one before it.
    """

    size: int
    minimiser: int
    cut: Callable[[pa.Array], Units]
    unit_starts: Callable[[bytes], np.ndarray]
    sort: Callable[[pa.Array, np.ndarray], tuple[np.ndarray, np.ndarray]]
    keep_first: bool


def span_hashes(values: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """A hash of values[first:last] for each pair, from running sums."""
    up, down = powers(len(values) + 1)
    running = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[: len(values)], out=running[1:])
    return mix64((running[last] - running[first]) * down[first])


def sliding_minimum(x: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each ``width`` consecutive numbers, in three passes for any width."""
    n = len(x) - width + 1
    blocks = np.full((-(-len(x) // width), width), np.iinfo(np.uint64).max, np.uint64)
    blocks.ravel()[: len(x)] = x
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()[width - 1 : width - 1 + n]
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()[:n]
    return np.minimum(ahead, behind)


def super_kmers(units: Units, size: int, minimiser: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows with one minimiser: (first unit, number of windows, hash of the minimiser)."""
    n = len(units.hashes) - size + 1
    none = np.zeros(0, np.int64)
    if n <= 0:
        return none, none, none.astype(np.uint64)
    at = np.arange(len(units.hashes) - minimiser + 1)
    kmers = span_hashes(units.hashes, at, at + minimiser)
    placed = (kmers >> PLACE_BITS << PLACE_BITS) | at.astype(np.uint64)
    least = (sliding_minimum(placed, size - minimiser + 1) & ((np.uint64(1) << PLACE_BITS) - np.uint64(1))).astype(np.int64)
    room = np.maximum(np.diff(units.bounds) - size + 1, 0)
    text = np.repeat(np.arange(len(room)), room)
    window = np.arange(len(text)) - np.repeat(np.cumsum(room) - room, room) + units.bounds[text]
    least = least[window]
    if not len(window):
        return none, none, none.astype(np.uint64)
    new = np.flatnonzero(np.concatenate([[True], (least[1:] != least[:-1]) | (text[1:] != text[:-1])]))
    return window[new], np.diff(np.append(new, len(window))), kmers[least[new]]


def _pack(kind: WindowKind, buckets: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def strings(batch: pa.RecordBatch) -> pa.Table:
        units = kind.cut(batch.column("text"))
        first, windows, minimiser = super_kmers(units, kind.size, kind.minimiser)
        last = first + windows + kind.size - 1
        text = np.searchsorted(units.bounds, first, "right") - 1
        doc = batch.column("id").to_numpy(zero_copy_only=False)[text]
        start = first - units.bounds[text]
        # Equal strings: the first by document and place travels with its text, the others only as known repeats.
        content = span_hashes(units.hashes, first, last) ^ mix64(windows.astype(np.uint64)) if len(first) else minimiser
        order = np.lexsort((start, doc, content))
        new = np.flatnonzero(np.concatenate([[True], content[order][1:] != content[order][:-1]])) if len(order) else order
        copies = np.zeros(len(order), np.int64)
        copies[order[new]] = np.diff(np.append(new, len(order)))
        buffer = units.data.tobytes()
        packed = [buffer[a:b] if c else b"" for a, b, c in zip(units.starts[first].tolist(), units.starts[last].tolist(), copies.tolist())]
        columns = [(minimiser >> np.uint64(32)).astype(np.uint32), doc, start.astype(np.int32), windows.astype(np.int32), copies.astype(np.int32)]
        table = pa.Table.from_arrays([*map(pa.array, columns), pa.array(packed, pa.large_binary())], schema=PACKED)
        if kind.keep_first:
            # A row that repeats a document has its strings at the same places; those aren't repeats.
            first_of = np.repeat(order[new], np.diff(np.append(new, len(order))))
            own = (doc[order] == doc[first_of]) & (start[order] == start[first_of]) & (copies[order] == 0)
            if own.any():
                table = table.take(np.sort(order[~own]))
        return table

    def flush(tables: list[pa.Table]) -> pa.RecordBatch:
        table = pa.concat_tables(tables).combine_chunks()
        bucket = table["key"].to_numpy() % np.uint32(buckets)
        order = np.argsort(bucket, kind="stable")
        found, start = np.unique(bucket[order], return_index=True)
        table = table.take(order)
        blobs = []
        for a, b in zip(start, np.append(start[1:], len(order))):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, PACKED, options=pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", compression_level=ZSTD_LEVEL))) as out:
                out.write_table(table.slice(a, b - a))
            blobs.append(sink.getvalue().to_pybytes())
        return pa.record_batch({"bucket": pa.array(found.astype(np.int32)), "strings": pa.array(blobs, pa.binary())})

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0
        for batch in text_chunks(batches):
            waiting.append(strings(batch))
            size += batch.column("text").nbytes
            if size >= FLUSH_BYTES:
                yield flush(waiting)
                waiting, size = [], 0
        if waiting:
            yield flush(waiting)

    return pack


def _ranges(doc: np.ndarray, start: np.ndarray, stop: np.ndarray) -> pa.RecordBatch:
    none = pa.nulls(len(doc), pa.binary())
    return pa.record_batch({"id": doc.astype(np.int64), "start": start.astype(np.int32), "stop": stop.astype(np.int32), "digest": none})


def _sorted_bucket(table: pa.Table, kind: WindowKind) -> pa.RecordBatch | None:
    """Ranges covered by repeated windows, of strings that came with their text."""
    table = table.take(np.lexsort((table["start"].to_numpy(), table["doc"].to_numpy())))
    code = table["text"].combine_chunks().dictionary_encode()
    code = (code.combine_chunks() if isinstance(code, pa.ChunkedArray) else code).indices.to_numpy()
    doc, start, windows, copies, key = (table[c].to_numpy() for c in ("doc", "start", "windows", "copies", "key"))
    first = np.unique(code, return_index=True)[1]
    total = np.bincount(code, copies)
    # A string that isn't the first of its kind repeats in every window; so does the first, if no copy is to stay.
    whole = np.ones(len(code), bool)
    whole[first] = False
    if kind.keep_first:
        whole &= (doc != doc[first[code]]) | (start != start[first[code]])
    whole |= (total[code] > 1) & (not kind.keep_first)

    # Only different strings with one minimiser can share a window.
    _, which, strings_of = np.unique(key[first], return_inverse=True, return_counts=True)
    rows = np.sort(first[strings_of[which] > 1])
    found = [(doc[whole], start[whole], start[whole] + windows[whole] + kind.size - 1)]
    if len(rows):
        n = windows[rows].astype(np.int64)
        order, same = kind.sort(table["text"].take(rows).combine_chunks(), n)
        group = np.cumsum(~same) - 1
        string = np.repeat(np.arange(len(rows)), n)
        place = np.arange(len(string)) - np.repeat(np.cumsum(n) - n, n)
        if kind.keep_first:
            head = order[~same][group]
            row, first_row = rows[string[order]], rows[string[head]]
            again = same & ((doc[row] != doc[first_row]) | (start[row] + place[order] != start[first_row] + place[head]))
        else:
            again = np.bincount(group, total[code[rows[string[order]]]])[group] > 1
        repeated = np.zeros(len(string), bool)
        repeated[order] = again
        repeated &= ~whole[rows[string]]
        run = np.flatnonzero(repeated)
        if len(run):
            head = np.concatenate([[True], (np.diff(run) > 1) | (string[run[1:]] != string[run[:-1]])])
            tail = np.append(head[1:], True)
            row = rows[string[run[head]]]
            found.append((doc[row], start[row] + place[run[head]], start[row] + place[run[tail]] + kind.size))
    doc, begin, end = (np.concatenate(x) for x in zip(*found))
    return _ranges(doc, begin, end) if len(doc) else None


def _spread(table: pa.Table, kind: WindowKind) -> Iterator[pa.RecordBatch]:
    """One row for each window, with a digest of its content."""
    for part in table.to_batches(max_chunksize=4096):
        doc, start, digests, copies = [], [], [], []
        for row in part.to_pylist():
            at = kind.unit_starts(row["text"]).tolist()
            doc += [row["doc"]] * row["windows"]
            start += range(row["start"], row["start"] + row["windows"])
            copies += [row["copies"]] * row["windows"]
            digests += [hashlib.blake2b(row["text"][at[i] : at[i + kind.size]], digest_size=16).digest() for i in range(row["windows"])]
        # ``stop`` holds the number of copies here.
        yield pa.record_batch({"id": pa.array(doc, pa.int64()), "start": pa.array(start, pa.int32()), "stop": pa.array(copies, pa.int32()), "digest": pa.array(digests, pa.binary())})


def _search(kind: WindowKind, split_bytes: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, waiting, size, frequent = None, [], 0, np.zeros(0, np.uint32)

        def finish() -> Iterator[pa.RecordBatch]:
            if waiting and (found := _sorted_bucket(pa.concat_tables(waiting), kind)):
                yield found

        for batch in batches:
            for bucket, blob in zip(batch.column("bucket").to_pylist(), batch.column("strings")):
                if bucket != now:
                    yield from finish()
                    now, waiting, size, frequent = bucket, [], 0, np.zeros(0, np.uint32)
                table = pa.ipc.open_stream(blob.as_buffer()).read_all()
                known = table.filter(pc.equal(table["copies"], 0))
                if len(known):
                    begin = known["start"].to_numpy()
                    yield _ranges(known["doc"].to_numpy(), begin, begin + known["windows"].to_numpy() + kind.size - 1)
                table = table.filter(pc.greater(table["copies"], 0))
                if len(frequent):
                    leaves = np.isin(table["key"].to_numpy(), frequent)
                    yield from _spread(table.filter(pa.array(leaves)), kind)
                    table = table.filter(pa.array(~leaves))
                waiting.append(table)
                size += table.nbytes
                if size > split_bytes:
                    table = pa.concat_tables(waiting)
                    keys, counts = np.unique(table["key"].to_numpy(), return_counts=True)
                    found = keys[counts * 8 > len(table)]
                    leaves = np.isin(table["key"].to_numpy(), found)
                    yield from _spread(table.filter(pa.array(leaves)), kind)
                    frequent = np.append(frequent, found)
                    waiting, size = [table.filter(pa.array(~leaves))], 0
        yield from finish()

    return search


def repeated_ranges(texts: DataFrame, kind: WindowKind, total: int, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """Ranges of units covered by repeated windows: (id, ranges), one row for each text that has any.

    ``texts`` has the columns id (bigint, not NULL) and text, ``total`` bytes in all. No id stands for two texts.
    The ranges of one text may touch or overlap.
    """
    buckets = min(max(64, 3 * total // BUCKET_BYTES), (1 << 31) - 1)
    packed = texts.mapInArrow(_pack(kind, buckets), "bucket int, strings binary")
    # A task takes its buckets one by one, so that it needs no more memory for many than for one.
    dealt = packed.repartition(min(buckets, MAX_PARTITIONS), "bucket").sortWithinPartitions("bucket")
    found = stored(dealt.mapInArrow(_search(kind, split_bytes), "id bigint, start int, stop int, digest binary"), "window-ranges")
    ranges = found.where("digest IS NULL").drop("digest")
    windows = found.where("digest IS NOT NULL")
    if windows.take(1):
        groups = windows.groupBy("digest").agg(F.min(F.struct("id", "start")).alias("first"), F.sum("stop").alias("copies"))
        again = windows.join(stored(groups.where("copies > 1"), "spread-windows"), "digest")
        if kind.keep_first:
            again = again.where("struct(id, start) <> first")
        ranges = ranges.unionByName(again.select("id", "start", (F.col("start") + kind.size).alias("stop")))
    return ranges.groupBy("id").agg(F.collect_list(F.struct("start", "stop")).alias("ranges"))


def with_ranges(docs: DataFrame, id_col: str, text_col: str, kind: WindowKind, split_bytes: int) -> DataFrame:
    """Per row of ``docs``: id, text, and the ranges covered by repeated windows, NULL if there are none."""
    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).cast("binary").alias("text"))
    rows, total = with_number(texts, "id", "text")
    ranges = repeated_ranges(rows.select(F.col("number").alias("id"), "text"), kind, total, split_bytes)
    return rows.join(ranges.withColumnRenamed("id", "number"), "number", "left").select("id", "text", "ranges")


def covered(ranges: pa.Array, bounds: np.ndarray) -> np.ndarray:
    """For each unit whether a range covers it. ``ranges``: a list of (start, stop) per text, or NULL."""
    edges = np.zeros(bounds[-1] + 1, np.int64)
    text = np.repeat(np.arange(len(ranges)), pc.fill_null(pc.list_value_length(ranges), 0).to_numpy(zero_copy_only=False))
    flat = ranges.flatten()
    np.add.at(edges, bounds[text] + flat.field("start").to_numpy(), 1)
    np.add.at(edges, bounds[text] + flat.field("stop").to_numpy(), -1)
    return np.cumsum(edges)[:-1] > 0
