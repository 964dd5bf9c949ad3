"""Groups of documents whose sets of word runs overlap, found exactly.

A document is the set of its runs of three words. Two documents are linked when
their sets' Jaccard similarity reaches a threshold, and a group is a connected
component of links. No link between groups is missed:

1. Similar sets differ in few runs: in at most ``h``, which follows from their sizes.
   The universe of runs is dealt by a hash into segments, so each set falls into
   parts. If two sets agree in too few parts, they differ too much. A part of the
   index either holds a hash of the whole part, which finds equal parts and counts
   1, or also a hash for every run left out, which finds parts that differ in one
   run and counts 2. Counts that add up to ``h + 1`` miss nothing. Sets of similar
   size form a band with one number of segments, and the mixture with the lowest
   expected cost is chosen for each band.
2. Those that share a part are first compared with one centre each, the document
   with the most shared parts. This joins copies without comparing them in pairs.
3. Where members of a part still belong to several groups, a few members are
   compared in pairs, and some thousands in blocks, as products of matrices within a
   task. More are dealt again: similar ones that aren't both similar to the centre
   must differ from it in a common run, and that is among the rarest few in which
   each differs. The centre itself drops out, so this ends.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arrears.llm.store import only_ids
from arrears.llm.textkit import BASE, LOWER, PLAIN, as_long, distinct_words, find_words, mix64, text_buffer, text_chunks
from arrears.operators.graph import connected_components
from arrears.session import broadcast_if_small, stored

RUN_WORDS = 3
#: Least Jaccard similarity of linked documents, in percent.
PERCENT = 90
#: Cost of comparing two texts against that of one row of the index: a constant, and a part for each run.
COMPARE, COMPARE_RUN = 30.0, 0.05
#: Share of a text's runs that no other text has by chance. The rest is what many texts have in common.
OWN = 0.5
#: Members of a part that are compared in pairs at most.
PAIRED_MEMBERS = 16
#: Members and runs of a part of a larger group, and the number of parts up to which all parts are compared with each other.
BLOCK_MEMBERS, BLOCK_RUNS, MOST_BLOCKS = 500, 1_000_000, 8


def run_sets(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct runs of every text: (text, run, hash), ordered by text.

    ``run`` is a number that two runs of this call share only if all their words are equal; ``hash`` is the same in every
    call. Case of A-Z doesn't count. A text of fewer than three words is one run.
    """
    data, offsets = text_buffer(column)
    data = LOWER[data]
    words = find_words(data, offsets, PLAIN)
    text, (distinct, ids) = words.text_of, distinct_words(data, words, PLAIN)
    count, many = np.diff(words.bounds), len(distinct) + 1
    ids += 1
    # A text of one or two words is filled up with number 0, which no word has.
    short = np.flatnonzero((count > 0) & (count < RUN_WORDS))
    whole = np.flatnonzero(text[: 1 - RUN_WORDS] == text[RUN_WORDS - 1 :]) if len(text) >= RUN_WORDS else np.zeros(0, np.int64)
    first = np.concatenate([whole, words.bounds[short]])
    length = np.concatenate([np.full(len(whole), RUN_WORDS), count[short]])
    run, hashes = np.zeros(len(first), np.int64), np.zeros(len(first), np.uint64)
    for j in range(RUN_WORDS):
        at = np.minimum(first + j, max(len(ids) - 1, 0))
        if j > 1 and many > 1 << 20:
            run = np.unique(run, return_inverse=True)[1]  # Keeps the numbers below 2**63.
        run = run * many + np.where(j < length, ids[at], 0)
        hashes = hashes * np.uint64(BASE) + np.where(j < length, words.hashes[at], np.uint64(0))
    of = text[first]
    order = np.lexsort((run, of))
    new = np.ones(len(order), bool)
    new[1:] = (run[order][1:] != run[order][:-1]) | (of[order][1:] != of[order][:-1])
    kept = order[new]
    return of[kept], run[kept], mix64(hashes[kept])


def size_bands(percent: int, largest: int) -> np.ndarray:
    """Smallest size of each band up to ``largest``. Similar sets lie in one band or in two that follow each other."""
    starts = [1]
    while starts[-1] <= largest:
        starts.append(max(starts[-1] + 1, 100 * (starts[-1] - 1) // percent + 1))
    return np.array(starts, np.int64)


@lru_cache(maxsize=4096)
def allocate(size: int, percent: int, texts: float) -> tuple[int, int]:
    """How many segments a band's index compares whole, and how many with up to one run left out.

    ``size`` is the largest of the band, which holds about ``texts`` texts. The expected cost of a text is the number of
    its rows, plus the comparisons with unrelated texts whose own runs all lie in other segments.
    """
    most = 2 * size * (100 - percent) // (100 + percent)
    compare = COMPARE + COMPARE_RUN * size
    best, least = (most + 1, 0), np.inf
    for loose in range((most + 1) // 2 + 1):
        exact = most + 1 - 2 * loose
        own = OWN * size / (exact + loose)
        empty, nearly = np.exp(-own), np.exp(-own) * (1 + own)
        cost = exact + loose * (1 + size / (exact + loose))
        cost += compare * (exact * empty * min(1, texts * empty) + loose * nearly * min(1, texts * nearly))
        if cost < least:
            best, least = (exact, loose), cost
        elif cost > 2 * least:
            break
    return best


def index_keys(text: np.ndarray, hashes: np.ndarray, n_texts: int, percent: int, texts: float) -> tuple[np.ndarray, np.ndarray]:
    """Keys under which sets must meet if they are similar: (text, key), ordered by text."""
    size = np.bincount(text, minlength=n_texts)
    bands = size_bands(percent, int(size.max(initial=1)) * 100 // percent + 1)
    own = np.searchsorted(bands, size, "right") - 1
    found_text, found, found_band = [], [], []
    # A set meets those of its own band, and as the smaller one those of the next.
    for band_of in (own, own + 1):
        takes_part = (size > 0) & (100 * size >= percent * bands[band_of])
        shares = {b: allocate(int(bands[b + 1]) - 1, percent, texts) for b in np.unique(band_of[takes_part]).tolist()}
        exact, loose = (np.array([shares.get(b, (1, 0))[i] for b in range(band_of.max(initial=0) + 1)])[band_of] for i in (0, 1))
        segments = np.where(takes_part, exact + loose, 0)
        begin = np.cumsum(segments) - segments
        row = np.flatnonzero(takes_part[text])
        of, h = text[row], hashes[row]
        salt = mix64(band_of.astype(np.uint64) + np.uint64(BASE))
        number = (mix64(h ^ salt[of]) % segments[of].astype(np.uint64)).astype(np.int64)
        segment = begin[of] + number
        # Sums of halves stay exact in floating point, and a run leaves a sum by subtraction.
        total = segments.sum()
        low, high = (np.bincount(segment, x, total).astype(np.uint64) for x in (h & np.uint64(0xFFFFFFFF), h >> np.uint64(32)))
        sums = low + (high << np.uint64(32))
        segment_text = np.repeat(np.arange(n_texts), segments)
        place = np.arange(total) - begin[segment_text]
        name = mix64(salt[segment_text] + place.astype(np.uint64))
        left_out = number >= exact[of]
        found_text += [segment_text, of[left_out]]
        found += [mix64(sums ^ name), mix64((sums[segment] - h)[left_out] ^ name[segment[left_out]])]
        # The last byte tells bands apart.
        band = band_of.astype(np.uint64) & np.uint64(0xFF)
        found_band += [band[segment_text], band[of[left_out]]]
    text, key = np.concatenate(found_text), np.concatenate(found) & ~np.uint64(0xFF) | np.concatenate(found_band)
    order = np.argsort(text, kind="stable")
    return text[order], key[order]


def word_digests(column: pa.Array) -> list[bytes]:
    """A digest of every text's words, whatever separates them. Case of A-Z doesn't count."""
    data, offsets = text_buffer(column)
    inside = PLAIN[data] != 0
    kept = inside.copy()
    kept[1:] |= inside[:-1]  # One separator after each word.
    joined = np.where(inside, LOWER[data], np.uint8(32))[kept].tobytes()
    ends = np.concatenate([[0], np.cumsum(kept)])[offsets].tolist()
    return [hashlib.blake2b(joined[a:b].strip(b" "), digest_size=16).digest() for a, b in zip(ends, ends[1:])]


def _signed(texts: DataFrame, percent: int) -> DataFrame:
    """id, the number of runs, a digest of the words, and the keys of the index."""
    many = float(texts.count())

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches):
            text, _, hashes = run_sets(batch.column("text"))
            of, keys = index_keys(text, hashes, batch.num_rows, percent, many)
            ends = np.searchsorted(of, np.arange(batch.num_rows + 1)).astype(np.int32)
            yield pa.record_batch(
                {
                    "id": batch.column("id"),
                    "n": np.bincount(text, minlength=batch.num_rows),
                    "words": pa.array(word_digests(batch.column("text")), pa.binary()),
                    "keys": pa.ListArray.from_arrays(ends, as_long(keys)),
                }
            )

    return stored(texts.mapInArrow(sign, "id bigint, n bigint, words binary, keys array<bigint>"), "set-index")


def compared(left: pa.Array, right: pa.Array, percent: int) -> tuple[np.ndarray, pa.ListArray]:
    """For each pair of texts whether it is similar, and hashes of the runs that only one of the two has."""
    n = len(left)
    text, run, hashes = run_sets(pa.concat_arrays([left, right]))
    order = np.lexsort((run, text % n))
    pair, run, hashes = text[order] % n, run[order], hashes[order]
    again = np.zeros(len(pair) + 1, bool)
    again[1:-1] = (pair[1:] == pair[:-1]) & (run[1:] == run[:-1])
    common = np.bincount(pair[again[:-1]], minlength=n)
    similar = (100 * common >= percent * (np.bincount(pair, minlength=n) - common)) & (common > 0)
    alone = ~(again[:-1] | again[1:])
    ends = np.searchsorted(pair[alone], np.arange(n + 1)).astype(np.int32)
    return similar, pa.ListArray.from_arrays(ends, as_long(hashes[alone]))


def _compared(pairs: DataFrame, texts: DataFrame, percent: int, differences: bool) -> DataFrame:
    """The similar ones of the pairs (a, b), or (``differences``) all of them with the runs that only one text has."""
    pairs = stored(pairs, "text-pairs")
    ids = stored(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct(), "compared-ids")
    found = stored(only_ids(texts, ids, "id"), "compared-texts")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches, "left"):
            for part in text_chunks([batch], "right"):
                similar, runs = compared(part.column("left"), part.column("right"), percent)
                part = part.select(["a", "b"])
                yield part.append_column("runs", runs) if differences else part.filter(pa.array(similar))

    a, b = (found.select(F.col("id").alias(x), F.col("text").alias(side)) for x, side in (("a", "left"), ("b", "right")))
    kind = "a bigint, b bigint" + ", runs array<bigint>" * differences
    return stored(pairs.join(a, "a").join(b, "b").select("a", "b", "left", "right").mapInArrow(compare, kind), "compared")


def _mixed(members: DataFrame, labels: DataFrame | None) -> DataFrame:
    """The members of keys that still hold several groups, with their label and the key's number of members."""
    label = F.col("id").alias("label") if labels is None else F.coalesce("label", "id").alias("label")
    if labels is not None:
        members = members.join(labels.withColumnRenamed("node", "id"), "id", "left")
    members = members.select("key", "id", "n", "parent", label)
    keys = members.groupBy("key").agg(F.min("label").alias("low"), F.max("label").alias("high"), F.count(F.lit(1)).alias("size"))
    keys = stored(keys.where("low < high").select("key", "size"), "mixed-keys")
    return stored(members.join(broadcast_if_small(keys), "key"), "mixed-members")


def _with_centres(members: DataFrame) -> DataFrame:
    """Members with the centre of each key: the one that shares the most keys with others."""
    shared = members.groupBy("id").agg(F.count(F.lit(1)).alias("shared"))
    ranked = members.join(broadcast_if_small(stored(shared, "shared-keys")), "id")
    centres = ranked.groupBy("key").agg(F.max(F.struct("shared", "id", "n")).alias("most"))
    centres = stored(centres.select("key", F.col("most.id").alias("centre"), F.col("most.n").alias("centre_n")), "centres")
    return members.join(broadcast_if_small(centres), "key").where("id <> centre")


def linked_sets(texts: pa.Array, percent: int) -> np.ndarray:
    """For each text the first one that a chain of similar texts leads to."""
    n = len(texts)
    text, run, _ = run_sets(texts)
    size = np.bincount(text, minlength=n)
    _, run, times = np.unique(run, return_inverse=True, return_counts=True)
    shared = times > 1
    text, run = text[shared[run]], (np.cumsum(shared) - 1)[run[shared[run]]]
    order = np.argsort(run, kind="stable")
    text, run = text[order], run[order]
    common = np.zeros((n, n), np.float32)
    for first in range(0, int(shared.sum()), 4096):
        part = slice(*np.searchsorted(run, [first, first + 4096]))
        has = np.zeros((n, 4096), np.float32)
        has[text[part], run[part] - first] = 1
        common += has @ has.T
    common = common.astype(np.int64)
    similar = (100 * common >= percent * (size[:, None] + size - common)) & (common > 0)
    root = np.full(n, -1)
    for i in range(n):
        if root[i] < 0:
            reached = np.arange(n) == i
            while reached.any():
                root[reached] = i
                reached = similar[reached].any(0) & (root < 0)
    return root


def _compared_in_blocks(groups: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that connect the similar members of each group (parent, id, parts).

    A group is dealt into parts, and each two parts form a block. Only what connects the texts of a block comes back.
    """

    def compare(block: pa.Table) -> pa.Table:
        block = block.sort_by("id").combine_chunks()
        ids = block["id"].to_numpy()
        root = linked_sets(block["text"].chunk(0), percent)
        joined = np.flatnonzero(root != np.arange(len(ids)))
        return pa.table({"a": ids[joined], "b": ids[root[joined]]})

    dealt = groups.withColumn("own", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int"))
    others = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda i: F.struct(F.least(i, F.col("own")), F.greatest(i, F.col("own"))))
    dealt = stored(dealt.select("id", "parent", F.explode(others).alias("block")), "blocks")
    found = stored(only_ids(texts, stored(dealt.select("id").distinct(), "block-ids"), "id"), "block-texts")
    return stored(dealt.join(found, "id").groupBy("parent", "block").applyInArrow(compare, "a bigint, b bigint"), "block-links")


def _dealt_again(groups: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Members of large groups (id, n, centre, parent) under new keys: the rarest runs in which they differ from the centre.

    Of two similar texts, each has few runs that the other lacks. So among the runs in which a text differs from the
    centre, the first that both have comes after few others, in any order that is the same for all. A run in which no
    other member differs takes its place in the order, but needs no key.
    """
    differ = _compared(groups.select(F.col("id").alias("a"), F.col("centre").alias("b")).distinct(), texts, percent, True)
    rows = groups.join(differ, (F.col("id") == F.col("a")) & (F.col("centre") == F.col("b")))
    rows = stored(rows.select("id", "n", "parent", F.explode("runs").alias("run")), "differing-runs")
    often = stored(rows.groupBy("parent", "run").agg(F.count(F.lit(1)).alias("times")).where("times > 1"), "common-differences")
    ordered = rows.join(often, ["parent", "run"], "left").withColumn("times", F.coalesce("times", F.lit(1)))
    place = F.row_number().over(Window.partitionBy("parent", "id").orderBy("times", "run"))
    first = ordered.withColumn("place", place).where(F.col("place") <= F.floor(F.col("n") * (100 - percent) / percent) + 1)
    return first.where("times > 1").select("id", "n", F.xxhash64("parent", "run").alias("key"), "parent")


def set_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = PERCENT) -> DataFrame:
    """One row per row of ``docs``: id, n_shingles, component_id (the smallest id that links lead to, its own included).

    Ids are integers. A text without words, NULL among them, has an empty set and no links. Rows that share an id are one
    member with the links of all its texts; a row without id has no links and component NULL.
    """
    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    signed = _signed(texts, percent)
    # Of texts with the same words one stands for all.
    named = signed.where("n > 0 AND id IS NOT NULL").select("id", "words")
    first = stored(named.groupBy("words").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("copies")).where("copies > 1"), "same-words")
    copies = stored(named.join(broadcast_if_small(first), "words").where("id <> first").select("id", "words", "first").distinct(), "copies")
    links = copies.select(F.col("id").alias("a"), F.col("first").alias("b"))
    one_each = signed.where("n > 0 AND id IS NOT NULL").join(broadcast_if_small(copies.select("id", "words")), ["id", "words"], "left_anti")

    alike = f"100 * least(n, other_n) >= {percent} * greatest(n, other_n)"
    members = one_each.select("id", "n", F.explode("keys").alias("key")).withColumn("parent", F.expr("key & 255"))
    labels, mixed = None, _mixed(members, None)
    while mixed.take(1):
        near = _with_centres(mixed).withColumnRenamed("centre_n", "other_n").where(alike)
        links = links.unionByName(_compared(near.select(F.col("id").alias("a"), F.col("centre").alias("b")).distinct(), texts, percent, False))
        labels = stored(connected_components(links, "a", "b"), "set-groups")
        mixed = _mixed(mixed.select("key", "id", "n", "parent"), labels)

        few = mixed.where(F.col("size") <= PAIRED_MEMBERS)
        others = few.select("key", F.col("id").alias("b"), F.col("n").alias("other_n"), F.col("label").alias("other_label"))
        pairs = few.withColumnRenamed("id", "a").join(others, "key").where(f"a < b AND label <> other_label AND {alike}")
        links = links.unionByName(_compared(pairs.select("a", "b").distinct(), texts, percent, False))

        # Keys of one origin with the same centre are one group.
        many = _with_centres(mixed.where(F.col("size") > PAIRED_MEMBERS))
        many = stored(many.select("id", "n", "centre", F.xxhash64("parent", "centre").alias("parent")).distinct(), "centre-groups")
        parts = F.greatest(F.ceil(F.count(F.lit(1)) / BLOCK_MEMBERS), F.ceil(F.sum("n") / BLOCK_RUNS)).cast("int")
        many = many.join(broadcast_if_small(stored(many.groupBy("parent").agg(parts.alias("parts")), "group-parts")), "parent")
        links = links.unionByName(_compared_in_blocks(many.where(F.col("parts") <= MOST_BLOCKS), texts, percent))
        larger = many.where(F.col("parts") > MOST_BLOCKS)
        if not larger.take(1):
            break
        labels = stored(connected_components(links, "a", "b"), "set-groups")
        mixed = _mixed(_dealt_again(larger, texts, percent), labels)
    labels = stored(connected_components(links, "a", "b"), "set-groups").select(F.col("node").alias("id"), "label")
    return signed.select("id", "n").join(broadcast_if_small(labels), "id", "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("label", "id").alias("component_id")
    )
