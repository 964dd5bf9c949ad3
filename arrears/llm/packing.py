"""Packing of tokenized documents into sequences of bounded length.

A document is its tokens and an end mark. Longer ones are cut into full pieces
and a rest. Pieces are dealt at random into groups of bounded size, and each
group is packed by itself: at most a bin or so per group is lost against packing
all at once, whatever the size of the corpus. A group starts with best-fit
decreasing. A local search then exchanges one piece for one, two for one, or
moves pieces between underfull bins wherever this increases the sum of squared
fills, which drains the emptiest bins until they vanish.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrears.llm.textkit import text_buffer, text_chunks
from arrears.llm.word_memo import WordMemo
from arrears.session import stored

CAPACITY = 2048
END_MARK = 0
#: Pieces that are packed together.
GROUP_PIECES = 20_000


class Encoder:
    """Token ids of texts for a tokenizer that drops white space and never joins words."""

    #: Stands between words that are encoded in one call; a word that contains it is encoded alone.
    MARK = "\x01"

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.whole = Tokenizer.from_file(path)
        self.mark = self.whole.encode(self.MARK, add_special_tokens=False).ids
        self.ids = np.zeros(1 << 20, np.uint32)
        self.used = 0
        self.memo = WordMemo(self._encode, self._forget)

    def _forget(self) -> None:
        self.used = 0

    def _encode(self, words: list[bytes]) -> np.ndarray:
        """Place and number of each word's ids, in one number."""
        texts = [w.decode("utf-8", "replace") for w in words]
        plain = [i for i, t in enumerate(texts) if self.MARK not in t] if len(self.mark) == 1 else []
        found: list[list[int]] = [[]] * len(texts)
        joined = [plain[i : i + 256] for i in range(0, len(plain), 256)]
        odd = sorted(set(range(len(texts))) - set(plain))
        for group, coded in zip(joined, self._batch([f" {self.MARK} ".join(texts[i] for i in g) for g in joined])):
            cuts = [-1, *np.flatnonzero(np.array(coded) == self.mark[0]).tolist(), len(coded)]
            if len(cuts) != len(group) + 1:
                odd += group
                continue
            for i, a, b in zip(group, cuts, cuts[1:]):
                found[i] = coded[a + 1 : b]
        for i, coded in zip(odd, self._batch([texts[i] for i in odd])):
            found[i] = coded
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        if self.used + sizes.sum() > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros(max(len(self.ids), int(sizes.sum())), np.uint32)])
        place = self.used + np.cumsum(sizes) - sizes
        self.ids[self.used : self.used + sizes.sum()] = [x for ids in found for x in ids]
        self.used += int(sizes.sum())
        return place << 31 | sizes

    def _batch(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.whole.encode_batch_fast(texts, add_special_tokens=False)]

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids, an end mark after each text, and the offsets of the texts in them."""
        words, values = self.memo.look_up(*text_buffer(column))
        n = len(words.bounds) - 1
        place, sizes = values >> 31, values & 0x7FFFFFFF
        running = np.concatenate([[0], np.cumsum(sizes)])
        offsets = running[words.bounds] + np.arange(n + 1)
        ids = np.full(offsets[-1], END_MARK, np.uint32)
        to = running[:-1] + words.text_of
        step = np.arange(running[-1])
        ids[step + np.repeat(to - running[:-1], sizes)] = self.ids[step + np.repeat(place - running[:-1], sizes)]
        return ids, offsets


@lru_cache(maxsize=1)
def encoder(path: str) -> Encoder:
    """One for each worker, which remembers words across tasks."""
    return Encoder(path)


class _Bins:
    """Pieces of one group in bins; ``lengths`` of all pieces, ``inside`` lists the pieces of each bin."""

    def __init__(self, lengths: list[int], capacity: int):
        self.lengths, self.capacity = lengths, capacity
        self.inside: list[list[int]] = []
        self.fill: list[int] = []
        self._place(sorted(range(len(lengths)), key=lambda i: (-lengths[i], i)))

    def _place(self, pieces: list[int]) -> None:
        """Best fit: each piece goes to the fullest bin that has room for it."""
        by_room: list[list[int]] = [[] for _ in range(self.capacity + 1)]
        rooms = 0  # Bit r is set if a bin has room r.
        for piece in pieces:
            size = self.lengths[piece]
            fitting = rooms >> size
            if fitting:
                room = size + (fitting & -fitting).bit_length() - 1
                b = by_room[room].pop()
                if not by_room[room]:
                    rooms ^= 1 << room
                self.inside[b].append(piece)
                self.fill[b] += size
            else:
                b = len(self.inside)
                self.inside.append([piece])
                self.fill.append(size)
            if room := self.capacity - self.fill[b]:
                by_room[room].append(b)
                rooms |= 1 << room

    def improve(self) -> None:
        """Fuller bins take from emptier ones until a pass changes too little to empty a bin."""
        while self._one_pass():
            order = sorted((b for b in range(len(self.inside)) if self.fill[b] < self.capacity), key=lambda b: self.fill[b])
            # The emptiest bins are packed anew, which closes those that have become superfluous.
            loose = order[: max(2, len(order) // 4)]
            pieces = [p for b in loose for p in self.inside[b]]
            gone = set(loose)
            keep = [b for b in range(len(self.inside)) if b not in gone]
            inside, fill = [self.inside[b] for b in keep], [self.fill[b] for b in keep]
            self.inside, self.fill = [], []
            self._place(sorted(pieces, key=lambda i: (-self.lengths[i], i)))
            fewer = len(self.inside) < len(loose)
            self.inside, self.fill = inside + self.inside, fill + self.fill
            if not fewer:
                break

    def _one_pass(self) -> int:
        lengths = self.lengths
        order = sorted((b for b in range(len(self.inside)) if 0 < self.fill[b] < self.capacity), key=lambda b: -self.fill[b])
        where = {p: b for b in order for p in self.inside[b]}
        by_length: list[set[int]] = [set() for _ in range(self.capacity + 1)]
        for p in where:
            by_length[lengths[p]].add(p)
        there = sum(1 << n for n in range(1, self.capacity + 1) if by_length[n])

        def take(piece: int) -> None:
            nonlocal there
            by_length[lengths[piece]].discard(piece)
            if not by_length[lengths[piece]]:
                there &= ~(1 << lengths[piece])

        def give(piece: int) -> None:
            nonlocal there
            by_length[lengths[piece]].add(piece)
            there |= 1 << lengths[piece]

        def largest(most: int) -> int:
            return (there & ((1 << (most + 1)) - 1)).bit_length() - 1 if most > 0 else -1

        def shift(piece: int, to: int) -> None:
            b = where[piece]
            self.inside[b].remove(piece)
            self.fill[b] -= lengths[piece]
            self.inside[to].append(piece)
            self.fill[to] += lengths[piece]
            where[piece] = to

        changes = 0
        for b in order:
            for p in self.inside[b]:
                take(p)  # What is left belongs to bins that were emptier at the start.
            while (gap := self.capacity - self.fill[b]) > 0:
                # Move one piece over.
                if (n := largest(gap)) > 0:
                    piece = next(iter(by_length[n]))
                    take(piece)
                    shift(piece, b)
                    changes += 1
                    continue
                best = max(((largest(lengths[p] + gap) - lengths[p], p) for p in self.inside[b]), default=(0, -1))
                if best[0] > 0:
                    # One for one: a larger piece comes, a smaller one goes.
                    gain, p = best
                    piece = next(iter(by_length[lengths[p] + gain]))
                    if self.fill[where[piece]] - gain <= self.fill[b]:
                        other = where[piece]
                        take(piece)
                        shift(piece, b)
                        shift(p, other)
                        give(p)
                        changes += 1
                        continue
                # Two for one, both from the bin that holds the larger of them.
                if not self._two_for_one(b, gap, where, by_length, largest, take, give, shift):
                    break
                changes += 1
        kept = [i for i in range(len(self.inside)) if self.inside[i]]
        emptied = len(self.inside) - len(kept)
        self.inside, self.fill = [self.inside[i] for i in kept], [self.fill[i] for i in kept]
        return changes + emptied

    def _two_for_one(self, b, gap, where, by_length, largest, take, give, shift) -> bool:
        lengths = self.lengths
        for p in self.inside[b]:
            n = largest(lengths[p])
            if n <= 0:
                continue
            piece = next(iter(by_length[n]))
            rest = lengths[p] + gap - n
            second = max((q for q in self.inside[where[piece]] if q != piece and lengths[q] <= rest), key=lambda q: lengths[q], default=None)
            if second is not None and n + lengths[second] > lengths[p]:
                other = where[piece]
                for q in (piece, second):
                    take(q)
                    shift(q, b)
                shift(p, other)
                give(p)
                return True
        return False


def pack_lengths(lengths: list[int], capacity: int = CAPACITY) -> list[list[int]]:
    """Indices of the pieces in each bin."""
    bins = _Bins(lengths, capacity)
    bins.improve()
    return bins.inside


def tokenized_pieces(docs: DataFrame, tokenizer: str, id_col: str, text_col: str, capacity: int = CAPACITY) -> DataFrame:
    """Pieces of every document: id, piece, start, length, ids_crc32. A NULL text has the end mark alone."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches):
            ids, offsets = encoder(tokenizer).encode(batch.column("text"))
            pieces = -(-np.diff(offsets) // capacity)
            text = np.repeat(np.arange(len(pieces)), pieces)
            piece = np.arange(len(text)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            start = piece * capacity
            length = np.minimum(np.diff(offsets)[text] - start, capacity)
            buffer, begin = memoryview(ids.astype("<u4").tobytes()), (offsets[text] + start) * 4
            crc = [zlib.crc32(buffer[a:b]) for a, b in zip(begin.tolist(), (begin + length * 4).tolist())]
            yield pa.record_batch(
                {"id": batch.column("id").take(pa.array(text)), "piece": piece.astype(np.int32), "start": start, "length": length, "ids_crc32": pa.array(crc, pa.int64())}
            )

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(cut, f"id {kind}, piece int, start bigint, length bigint, ids_crc32 bigint")


def pack_documents(
    docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text", capacity: int = CAPACITY
) -> DataFrame:
    """Where every piece of every document goes: id, piece, start, length, ids_crc32, sequence_id, offset.

    ``tokenizer`` is the path of a tokenizer file that every worker can read. Its token ids are not kept; ``start``
    and ``length`` say which ones a piece holds. Rows that repeat an id are packed each by itself.
    """

    def pack(group: pa.Table) -> pa.Table:
        # The order of arrival doesn't count, so that a repeated task packs alike.
        group = group.sort_by([("id", "ascending"), ("piece", "ascending"), ("ids_crc32", "ascending")])
        lengths = group["length"].to_pylist()
        sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
        first = group["part"][0].as_py() << 32
        for i, inside in enumerate(pack_lengths(lengths, capacity)):
            at = 0
            for piece in inside:
                sequence[piece], offset[piece] = first + i, at
                at += lengths[piece]
        return group.drop(["part"]).append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(offset))

    pieces = stored(tokenized_pieces(docs, tokenizer, id_col, text_col, capacity), "pieces")
    groups = -(-pieces.count() // GROUP_PIECES) or 1
    dealt = pieces.withColumn("part", F.expr(f"pmod(xxhash64(id, piece, ids_crc32), {groups})"))
    kind = pieces.schema["id"].dataType.simpleString()
    packed = dealt.groupBy("part").applyInArrow(
        pack, f"id {kind}, piece int, start bigint, length bigint, ids_crc32 bigint, sequence_id bigint, offset bigint"
    )
    return packed.withColumnRenamed("id", id_col)
