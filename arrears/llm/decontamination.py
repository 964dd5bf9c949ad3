"""Documents that contain benchmark items, found by latent semantic retrieval.

1. Words are hashed to buckets, and one pass counts the passages each is in.
2. A second pass multiplies the matrix of TF-IDF passages by its transpose and a
   random matrix. From that sketch alone the driver gets the leading singular
   vectors (a randomised SVD of the Nystrom kind). Words that go together get
   close directions, so that a paraphrase lies near its original.
3. Overlapping passages of all documents are compared with all items by cosine.
   Where they are close, the longest common subsequence of words decides, along
   with whether the end of the item, which holds its answer, is there too.
   Items shorter than a passage are also compared with shorter ones, in which the
   words around them weigh less.
4. Items that stand in a document word for word are looked up by hashes of their
   words, so that none is missed, however short.

Only sums of fixed size leave a task in the first two steps, whatever the size of
the corpus. Items are broadcast in parts of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrears.llm.repeated_windows import span_hashes
from arrears.llm.store import row_key, without_rows
from arrears.llm.textkit import BASE, CHUNK_BYTES, FOLDED, Words, find_words, mix64, text_buffer, text_chunks
from arrears.session import SMALL_BATCHES, settings, stored

BUCKETS = 1 << 13
RANK = 48
#: A passage is three blocks of eight words; the next one starts a block later.
BLOCK, BLOCKS = 8, 3
#: Least cosine of a passage and an item that are compared word by word.
CLOSE = 0.45
#: Part of an item's words that a document must have in order, and the part that will do along with the answer.
OVERLAP, OVERLAP_WITH_ANSWER = 0.65, 0.5
#: Part of an item, at its end, that counts as its answer.
ANSWER = 0.2
ITEMS_AT_ONCE = 20_000


def _buckets(words: Words) -> np.ndarray:
    return (mix64(words.hashes + np.uint64(BASE)) % np.uint64(BUCKETS)).astype(np.int64)


def _blocks(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """First word of each block, and its text. Blocks don't cross texts; the last of a text may be shorter."""
    n = -(-np.diff(words.bounds) // BLOCK)
    text = np.repeat(np.arange(len(n)), n)
    return words.bounds[text] + (np.arange(len(text)) - np.repeat(np.cumsum(n) - n, n)) * BLOCK, text


def _block_sums(rows: np.ndarray, buckets: np.ndarray, starts: np.ndarray, text: np.ndarray, words: Words) -> np.ndarray:
    """Sum over the words of each block of their buckets' ``rows``."""
    rows = np.concatenate([rows, np.zeros((1, rows.shape[1]), rows.dtype)])
    buckets = np.append(buckets, BUCKETS)
    total = rows.take(buckets[starts], 0)
    for j in range(1, BLOCK):
        total += rows.take(buckets[np.where(starts + j < words.bounds[text + 1], starts + j, -1)], 0)
    return total


def _summed(docs: DataFrame, partial, size: int) -> np.ndarray:
    """Sum of the arrays that ``partial`` makes of each chunk of texts: one row per task, added up by Spark."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        for batch in text_chunks(batches, size=CHUNK_BYTES // 2):
            words = find_words(*text_buffer(batch.column("text")), FOLDED)
            if len(words.hashes):
                total += partial(words).ravel()
        rows = total.reshape(-1, min(size, 1024)).astype(np.float32)
        yield pa.record_batch({"part": np.arange(len(rows), dtype=np.int32), "sums": pa.array(list(rows), pa.list_(pa.float32()))})

    def add(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in tables:
            for part, sums in zip(batch.column("part").to_pylist(), batch.column("sums")):
                totals[part] = totals.get(part, 0) + sums.values.to_numpy().astype(np.float64)
        if totals:
            yield pa.record_batch({"part": pa.array(list(totals), pa.int32()), "sums": pa.array(list(totals.values()), pa.list_(pa.float64()))})

    partials = docs.select("text").mapInArrow(run, "part int, sums array<float>")
    result = np.zeros((max(1, size // 1024), min(size, 1024)))
    with settings(docs.sparkSession, SMALL_BATCHES):
        rows = partials.repartition("part").mapInArrow(add, "part int, sums array<double>").collect()
    for row in rows:
        result[row.part] = row.sums
    return result.ravel()


def word_directions(docs: DataFrame) -> np.ndarray:
    """A vector for each bucket of words: its direction in the latent space, as long as the bucket is rare."""

    def occurrences(words: Words) -> np.ndarray:
        starts, _ = _blocks(words)
        block = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(words.hashes))))
        distinct = np.sort(block * BUCKETS + _buckets(words))
        distinct = distinct[np.append(True, distinct[1:] != distinct[:-1])]
        return np.append(np.bincount(distinct % BUCKETS, minlength=BUCKETS), np.append(len(starts), np.zeros(1023)))

    counted = _summed(docs, occurrences, BUCKETS + 1024)
    rarity = np.log((counted[BUCKETS] + 1) / (counted[:BUCKETS] + 1)).astype(np.float32)
    random = np.random.default_rng(0).standard_normal((BUCKETS, RANK)).astype(np.float32)
    weighted = random * rarity[:, None]

    def sketch(words: Words) -> np.ndarray:
        bucket = _buckets(words)
        starts, text = _blocks(words)
        passages = _block_sums(weighted, bucket, starts, text, words).T.astype(np.float64)
        of = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(bucket))))
        return np.stack([np.bincount(bucket, column[of], BUCKETS) for column in passages], 1) * rarity[:, None]

    y = _summed(docs, sketch, BUCKETS * RANK).reshape(BUCKETS, RANK)
    # y = (A'A) random, so A'A is close to y (random' y)^-1 y': its eigenvectors are A's right singular vectors.
    core = random.T.astype(np.float64) @ y
    values, vectors = np.linalg.eigh((core + core.T) / 2)
    solid = values > max(values.max(), 0) * 1e-9
    if not solid.any():
        return np.zeros((BUCKETS, RANK), np.float32)
    left, _, _ = np.linalg.svd(y @ (vectors[:, solid] / np.sqrt(values[solid])), full_matrices=False)
    length = np.linalg.norm(left, axis=1, keepdims=True)
    return (left / np.where(length > 0, length, 1) * rarity[:, None]).astype(np.float32)


def common_in_order(item: list[int], text: list[int]) -> tuple[int, int]:
    """Length of the longest common subsequence of words, for all of ``item``, and for its last part, the answer.

    Bit i of a number stands for word i, so that a word of the text takes one step.
    """
    result = []
    for part in (item, item[-max(1, round(len(item) * ANSWER)) :]):
        places: dict[int, int] = {}
        for i, word in enumerate(part):
            places[word] = places.get(word, 0) | 1 << i
        every = (1 << len(part)) - 1
        row = every
        for word in text:
            if match := places.get(word, 0) & row:
                row = (row + match | row - match) & every
        result.append(len(part) - row.bit_count())
    return result[0], result[1]


#: Passages that are compared with all items at once.
COMPARED = 1024


@dataclass
class Items:
    """Benchmark items: ids, words of each, unit vectors, and a hashed set of all pairs of an item and a word in it.

    ``reach`` is the largest power of two that an item has words for. ``head`` and ``tail`` are hashes of so many
    words at its start and at its end, which together are all of it.
    """

    ids: list[int]
    words: list[list[int]]
    vectors: np.ndarray
    pairs: np.ndarray
    reach: np.ndarray
    head: np.ndarray
    tail: np.ndarray


def _pair_places(item: np.ndarray, word: np.ndarray, size: int) -> np.ndarray:
    """Where pairs of an item's number and a word's hash stand in a set of ``size`` places, a power of two."""
    mixed = (mix64(item.astype(np.uint64) + np.uint64(1)) ^ word) * np.uint64(BASE)
    return (mixed >> np.uint64(65 - size.bit_length())).astype(np.int64)


def _unit(x: np.ndarray) -> np.ndarray:
    length = np.linalg.norm(x, axis=1, keepdims=True)
    return x / np.where(length > 0, length, 1)


def _make_items(table: pa.Table, directions: np.ndarray) -> Items:
    words = find_words(*text_buffer(table["text"].combine_chunks()), FOLDED)
    filled = np.flatnonzero(np.diff(words.bounds))
    vectors = np.add.reduceat(directions[_buckets(words)], words.bounds[filled]) if len(filled) else np.zeros((0, directions.shape[1]))
    ids = table["item_id"].to_pylist()
    # With so much room, one in 16 other pairs at most seems to be there. They only cost a closer look.
    pairs = np.zeros(1 << (16 * len(words.hashes) + 1).bit_length(), bool)
    pairs[_pair_places(np.searchsorted(filled, words.text_of), words.hashes, len(pairs))] = True
    each = [words.hashes[words.bounds[i] : words.bounds[i + 1]].tolist() for i in filled]
    first, last = words.bounds[filled], words.bounds[filled + 1]
    reach = 1 << np.log2(np.maximum(last - first, 1)).astype(np.int64)
    head, tail = span_hashes(words.hashes, first, first + reach), span_hashes(words.hashes, last - reach, last)
    return Items([ids[i] for i in filled], each, _unit(vectors), pairs, reach, head, tail)


def _verbatim(words: Words, items: Items) -> set[tuple[int, int]]:
    """(text, item) where all words of an item stand in a row."""
    found = set()
    sizes = np.array([len(w) for w in items.words])
    text_of = words.text_of
    for reach in np.unique(items.reach):
        which = np.flatnonzero(items.reach == reach)
        which = which[np.argsort(items.head[which], kind="stable")]
        heads = items.head[which]
        at = np.arange(max(0, len(words.hashes) - reach + 1))
        runs = span_hashes(words.hashes, at, at + reach)
        begins = np.zeros(1 << 16, bool)
        begins[heads >> np.uint64(48)] = True
        at = np.flatnonzero(begins[runs >> np.uint64(48)])
        low = np.searchsorted(heads, runs[at])
        n = np.searchsorted(heads, runs[at], "right") - low
        item = which[np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())]
        at = np.repeat(at, n)
        inside = at + sizes[item] <= words.bounds[text_of[at] + 1]
        at, item = at[inside], item[inside]
        whole = runs[at + sizes[item] - reach] == items.tail[item]
        found.update(zip(text_of[at[whole]].tolist(), item[whole].tolist()))
    return found


def _matches(batch: pa.RecordBatch, items: Items, directions: np.ndarray) -> Iterator[tuple[int, int, float, bool]]:
    """(row, item, overlap, answer found) for the texts of a chunk."""
    words = find_words(*text_buffer(batch.column("text")), FOLDED)
    if not len(words.hashes) or not items.ids:
        return
    starts, text = _blocks(words)
    sums = _block_sums(directions, _buckets(words), starts, text, words)
    hashes = words.hashes
    sizes = np.array([len(w) for w in items.words])
    padded = np.append(hashes, np.zeros(BLOCK * BLOCKS, np.uint64))
    # Half an item's words within a quarter more than its length make up two fifths of some passage, or half the item.
    wanted = np.minimum(BLOCK * BLOCKS * 2 // 5, sizes // 2 - 1)
    near = []
    passages = np.zeros_like(sums)
    for j in range(BLOCKS):
        same = np.flatnonzero(text[j:] == text[: len(text) - j])
        passages[same] += sums[same + j]
        # Passages of one and two blocks are for items no longer than they are, whole passages for all.
        which = np.flatnonzero((sizes <= BLOCK * (j + 1)) | (j == BLOCKS - 1))
        for a in range(0, len(passages) if len(which) else 0, COMPARED):
            passage, item = np.nonzero(_unit(passages[a : a + COMPARED]) @ items.vectors[which].T >= CLOSE)
            first, item = starts[passage + a], which[item]
            common = np.zeros(len(item), np.int64)
            for k in range(BLOCK * BLOCKS):
                common += items.pairs[_pair_places(item, padded[first + k], len(items.pairs))]
            enough = common >= wanted[item]
            near.append(np.stack([text[passage + a], item, first, common], 1)[enough])
    best: dict[tuple[int, int], tuple[float, bool]] = dict.fromkeys(_verbatim(words, items), (1.0, True))
    known = [set(w) for w in items.words]
    found = np.unique(np.concatenate(near), axis=0)
    for row, item, start, _ in found[np.argsort(-found[:, 3], kind="stable")].tolist():
        size = int(sizes[item])
        if best.get((row, item), (0.0, False))[0] >= 0.95:
            continue
        low, high = max(words.bounds[row], start - size), min(words.bounds[row + 1], start + BLOCK * BLOCKS + size)
        around = hashes[low:high].tolist()
        # A common subsequence has no more words of an item than those that occur nearby at all.
        if len(known[item].intersection(around)) + size - len(known[item]) < OVERLAP_WITH_ANSWER * size:
            continue
        # Words that stray over more than the item's own length and a quarter of it don't count as one passage.
        reach = size + size // 4
        for begin in range(0, max(1, len(around) - reach + size // 4), max(1, size // 4)):
            length, answer = common_in_order(items.words[item], around[begin : begin + reach])
            result = length / size, answer >= 0.75 * max(1, round(size * ANSWER))
            if result > best.get((row, item), (0.0, False)):
                best[row, item] = result
    for (row, item), (overlap, answer) in best.items():
        if overlap >= OVERLAP or answer and overlap >= OVERLAP_WITH_ANSWER:
            yield row, item, overlap, answer


def find_contamination(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document and benchmark item in it: id, item_id, overlap (part of the item's words found in order), answer_found.

    ``benchmark`` has item_id and text. Texts and items without words match nothing. Rows that repeat an id are
    searched each by itself.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    schema = f"id {kind}, item_id bigint, overlap double, answer_found boolean"
    context = docs.sparkSession.sparkContext
    directions = word_directions(texts)
    asked = benchmark.select(F.col("item_id").cast("bigint"), "text")
    parts = -(-asked.count() // ITEMS_AT_ONCE)
    result = docs.sparkSession.createDataFrame([], schema)
    for part in range(parts):
        table = asked.where(F.expr(f"pmod(xxhash64(item_id, text), {parts}) = {part}")).toArrow()
        shared = context.broadcast((_make_items(table, directions), directions))

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in text_chunks(batches, size=CHUNK_BYTES // 2):
                found = list(_matches(batch, *shared.value))
                if found:
                    row, item, overlap, answer = zip(*found)
                    ids = [shared.value[0].ids[i] for i in item]
                    yield pa.record_batch(
                        {"id": batch.column("id").take(pa.array(row)), "item_id": pa.array(ids, pa.int64()), "overlap": pa.array(overlap), "answer_found": pa.array(answer)}
                    )

        result = result.unionByName(texts.mapInArrow(search, schema))
    return result.withColumnRenamed("id", id_col)


def without_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that contain no benchmark item, with their columns. Ids may be shared or missing."""
    rows = docs.select(row_key(id_col, text_col).alias("key"), F.col(text_col).alias("text"))
    found = stored(find_contamination(rows, benchmark, "key").select("key").distinct(), "contaminated")
    return without_rows(docs, found, id_col, text_col)
