"""Near-duplicate documents by weighted MinHash signatures.

A document is the multiset of its runs of five words (case and punctuation
don't count; a shorter text is one run). Two documents are linked when the
weighted Jaccard similarity of their multisets is at least 0.8, and a group is
a connected component of links.

Signatures follow BagMinHash. Each distinct run owns Poisson processes over
ranges of weight (0, 1], (1, 2], (2, 4], (4, 8]...; a run that occurs w times
sees the points whose weight is at most w. A component of the signature is the
earliest point dealt to it, so two documents agree in it with the probability of
their weighted similarity. Processes stop at the latest point that any component
still waits for, which takes few more points than there are runs.

Candidates share a band of the signature. To lose no link without comparing all
pairs of a large group:

1. documents with the same words are represented by one of them;
2. each member of a bucket is compared with one centre; centres differ by band;
3. buckets whose members are still in different groups are compared in full: small
   ones pair by pair, large ones in blocks, as products of matrices within a task,
   which return no more rows than they have texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrears.llm.store import only_ids, row_key, with_number, without_rows
from arrears.llm.textkit import BASE, FOLDED, Words, as_long, find_words, mix64, run_hashes, text_buffer, text_chunks
from arrears.operators.graph import connected_components
from arrears.session import broadcast_if_small, stored

RUN_WORDS = 5
SIMILARITY = 0.8
BANDS, ROWS = 32, 6
#: Members of a bucket that is compared pair by pair at most; texts and runs of a part of a larger one.
PAIRED_MEMBERS = 12
BLOCK_MEMBERS, BLOCK_RUNS = 500, 2_000_000
#: Bytes of text whose signatures are made at once. The points of their processes take much memory.
SIGNED_BYTES = 1 << 19
#: XORed with ids, these give four orders, each with another smallest member.
CENTRE_ORDERS = (0, 0x2B5A6F1D3C49, 0x5A17C3E2D0B4, 0x74E9185B6A2F)


def weighted_runs(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct runs of every text: (text, hash, number of occurrences), in this order."""
    hashes, texts, _ = run_hashes(words, RUN_WORDS)
    count = np.diff(words.bounds)
    short = np.flatnonzero((count > 0) & (count < RUN_WORDS))
    if len(short):
        total = np.zeros(len(short), np.uint64)
        for j in range(RUN_WORDS - 1):
            there = count[short] > j
            total[there] = total[there] * np.uint64(BASE) + words.hashes[words.bounds[short[there]] + j]
        hashes, texts = np.concatenate([hashes, mix64(total + np.uint64(1))]), np.concatenate([texts, short])
    order = np.lexsort((hashes, texts))
    hashes, texts = hashes[order], texts[order]
    new = np.flatnonzero(np.concatenate([[True], (hashes[1:] != hashes[:-1]) | (texts[1:] != texts[:-1])])) if len(hashes) else order
    return texts[new], hashes[new], np.diff(np.append(new, len(hashes)))


def bag_signatures(texts: np.ndarray, hashes: np.ndarray, weights: np.ndarray, n_texts: int, size: int) -> np.ndarray:
    """A signature of ``size`` numbers for each text; texts without runs have zeros."""
    earliest = np.full(n_texts * size, np.inf)
    signature = np.zeros(n_texts * size, np.uint64)
    total = np.bincount(texts, weights, n_texts)

    # One process for each range of weight that a run reaches into.
    levels = np.ceil(np.log2(weights)).astype(np.int64) + 1
    run = np.repeat(np.arange(len(hashes)), levels)
    level = np.arange(len(run)) - np.repeat(np.cumsum(levels) - levels, levels)
    text, most = texts[run], weights[run]
    low = np.where(level, 2 ** np.maximum(level - 1, 0), 0)
    width = np.where(level, low, 1)
    seed = mix64(hashes[run] + level.astype(np.uint64) * np.uint64(BASE))
    time, made = np.zeros(len(run)), np.zeros(len(run), np.int64)
    wait = size * np.log(size) / np.maximum(total, 1)
    until = wait.copy()
    while len(text):
        # The next points of each process: as many as are expected before the text's signature is complete.
        block = np.clip(np.ceil((until[text] - time) * width), 1, 1 << 12).astype(np.int64)
        p = np.repeat(np.arange(len(text)), block)
        first = np.cumsum(block) - block
        number = np.arange(len(p)) - first[p] + made[p]
        drawn = mix64(seed[p] + (number.astype(np.uint64) + np.uint64(1)) * np.uint64(BASE))
        gaps = -np.log(((drawn >> np.uint64(12)).astype(np.float64) + 0.5) / 2**52) / width[p]
        gone = np.cumsum(gaps)
        at = gone - (gone[first] - gaps[first])[p] + time[p]
        again = mix64(drawn)
        slot = text[p] * size + ((again & np.uint64(0xFFFFFFFF)) % np.uint64(size)).astype(np.int64)
        seen = low[p] + ((again >> np.uint64(32)) % width[p].astype(np.uint64)).astype(np.int64) < most[p]
        seen &= at < earliest[slot]
        slot, times, drawn = slot[seen], at[seen], drawn[seen]
        np.minimum.at(earliest, slot, times)
        won = earliest[slot] == times
        signature[slot[won]] = drawn[won]
        time, made = at[first + block - 1], made + block
        latest = earliest.reshape(n_texts, size).max(1)
        until = np.where(np.isinf(latest), until + wait / 4, latest)
        left = time < latest[text]
        text, most, low, width, seed, time, made = (x[left] for x in (text, most, low, width, seed, time, made))
    return signature.reshape(n_texts, size)


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_chunks(batches, size=SIGNED_BYTES):
        words = find_words(*text_buffer(batch.column("text")), FOLDED)
        texts, hashes, weights = weighted_runs(words)
        signature = bag_signatures(texts, hashes, weights, batch.num_rows, BANDS * ROWS).reshape(-1, BANDS, ROWS)
        band = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), signature.shape[:2]).copy()
        for j in range(ROWS):
            band = mix64(band * np.uint64(BASE) + signature[:, :, j])
        # Two sums over words and their places name the sequence of words.
        place = np.arange(len(words.hashes)) - words.bounds[words.text_of]
        sums = []
        for salt in (1, 2):
            terms = np.append(mix64(words.hashes + mix64(place.astype(np.uint64) * np.uint64(4) + np.uint64(salt))), np.uint64(0))
            running = np.concatenate([[np.uint64(0)], np.cumsum(terms, dtype=np.uint64)])
            sums.append(pa.array(as_long(running[words.bounds[1:]] - running[words.bounds[:-1]])))
        yield pa.record_batch(
            {
                "id": batch.column("id"),
                "same_1": sums[0],
                "same_2": sums[1],
                "runs": np.bincount(texts, weights, batch.num_rows).astype(np.int64),
                "bands": pa.ListArray.from_arrays(np.arange(batch.num_rows + 1, dtype=np.int32) * BANDS, as_long(band.ravel())),
            }
        )


def overlap(left: pa.Array, right: pa.Array) -> np.ndarray:
    """Weighted Jaccard similarity of the runs of each pair of texts."""
    sides = [weighted_runs(find_words(*text_buffer(column), FOLDED)) for column in (left, right)]
    pair, hashes = (np.concatenate([s[i] for s in sides]) for i in (0, 1))
    weight = np.concatenate([sides[0][2], sides[1][2]])
    order = np.lexsort((hashes, pair))
    pair, hashes, weight = pair[order], hashes[order], weight[order]
    both = np.flatnonzero((pair[1:] == pair[:-1]) & (hashes[1:] == hashes[:-1]))
    common = np.bincount(pair[both], np.minimum(weight[both], weight[both + 1]), len(left))
    return common / np.maximum(np.bincount(pair, weight, len(left)) - common, 1)


def _verified(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (a, b) that are similar enough."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches, "text_a", SIGNED_BYTES):
            yield batch.select(["a", "b"]).filter(pa.array(overlap(batch.column("text_a"), batch.column("text_b")) >= SIMILARITY))

    pairs = stored(pairs, "candidate-pairs")
    ids = stored(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct(), "candidates")
    found = stored(only_ids(texts, ids, "id"), "candidate-texts")
    a, b = (found.select(F.col("id").alias(x), F.col("text").alias(f"text_{x}")) for x in "ab")
    return stored(pairs.join(a, "a").join(b, "b").mapInArrow(check, "a bigint, b bigint"), "links")


def _compared_in_pairs(members: DataFrame, texts: DataFrame) -> DataFrame:
    """Links between members of small buckets that have different labels."""
    rows = members.where("id <> centre")
    a = rows.select("bucket", *[F.col(c).alias(f"{c}_a") for c in ("id", "label", "runs")])
    pairs = a.join(rows, "bucket").where(
        f"id_a < id AND label_a <> label AND least(runs_a, runs) >= {SIMILARITY} * greatest(runs_a, runs)"
    )
    return _verified(pairs.select(F.col("id_a").alias("a"), F.col("id").alias("b")).distinct(), texts)


def linked_texts(texts: pa.Array) -> np.ndarray:
    """For each text the first one that a chain of similar texts leads to.

    The k-th occurrence of a run counts as a feature of its own, so that products of 0 and 1 add up to overlaps.
    """
    n = len(texts)
    text, hashes, weights = weighted_runs(find_words(*text_buffer(texts), FOLDED))
    size = np.bincount(text, weights, n)
    copy = np.arange(weights.sum()) - np.repeat(np.cumsum(weights) - weights, weights)
    text, feature = np.repeat(text, weights), mix64(np.repeat(hashes, weights) + copy.astype(np.uint64) * np.uint64(BASE))
    _, feature, times = np.unique(feature, return_inverse=True, return_counts=True)
    shared = times > 1
    text, feature = text[shared[feature]], (np.cumsum(shared) - 1)[feature[shared[feature]]]
    order = np.argsort(feature, kind="stable")
    text, feature = text[order], feature[order]
    overlap = np.zeros((n, n), np.float32)
    for first in range(0, int(shared.sum()), 4096):
        part = slice(*np.searchsorted(feature, [first, first + 4096]))
        has = np.zeros((n, 4096), np.float32)
        has[text[part], feature[part] - first] = 1
        overlap += has @ has.T
    similar = overlap >= SIMILARITY * (size[:, None] + size - overlap)
    root = np.full(n, -1)
    for i in range(n):
        if root[i] < 0:
            reached = similar[i] & (root < 0)
            reached[i] = True
            while reached.any():
                root[reached] = i
                reached = similar[reached].any(0) & (root < 0)
    return root


def _compared_in_blocks(members: DataFrame, texts: DataFrame) -> DataFrame:
    """Links within large buckets. All texts of a block are compared at once, and only what connects them comes back.

    A bucket beyond one task's size is dealt into parts, and each two parts form a block.
    """

    def compare(block: pa.Table) -> pa.Table:
        block = block.sort_by("id").combine_chunks()
        ids = block["id"].to_numpy()
        root = linked_texts(block["text"].chunk(0))
        joined = np.flatnonzero(root != np.arange(len(ids)))
        return pa.table({"a": ids[joined], "b": ids[root[joined]]})

    parts = F.greatest(F.ceil(F.col("n") / BLOCK_MEMBERS), F.ceil(F.col("all_runs") / BLOCK_RUNS)).cast("int")
    own = F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")
    others = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda i: F.struct(F.least(i, F.col("own")), F.greatest(i, F.col("own"))))
    dealt = members.select("bucket", "id", parts.alias("parts")).withColumn("own", own)
    dealt = stored(dealt.select("id", "bucket", F.explode(others).alias("block")), "blocks")
    found = only_ids(texts, stored(dealt.select("id").distinct(), "block-ids"), "id").dropDuplicates(["id"])
    return stored(dealt.join(found, "id").groupBy("bucket", "block").applyInArrow(compare, "a bigint, b bigint"), "block-links")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: id, group_id (the smallest id of the group), group_size, kept.

    Ids are integers. Texts without any word, NULL among them, form one group.
    Rows that repeat an id are one document; a row without id is no member of a group.
    """
    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    signed = stored(
        texts.mapInArrow(_signatures, "id bigint, same_1 bigint, same_2 bigint, runs bigint, bands array<bigint>"), "signatures"
    )
    same = ["same_1", "same_2"]
    classes = stored(signed.groupBy(same).agg(F.min("id").alias("first")), "same-words")
    member_of = signed.select("id", *same).join(classes, same).select("id", "first")

    one_each = signed.join(classes, same).where("id = first AND runs > 0")
    in_bands = one_each.select("id", "runs", F.posexplode("bands").alias("band", "bucket"))
    orders = F.array(*[F.lit(x).cast("bigint") for x in CENTRE_ORDERS])
    order = F.get(orders, F.col("band") % len(CENTRE_ORDERS))
    shared = stored(
        in_bands.groupBy("bucket")
        .agg(F.min(F.col("id").bitwiseXOR(order)).alias("least"), F.min(order).alias("order"), F.count(F.lit(1)).alias("n"))
        .where("n > 1")
        .select("bucket", F.col("least").bitwiseXOR(F.col("order")).alias("centre")),
        "buckets",
    )
    members = stored(in_bands.drop("band").join(broadcast_if_small(shared), "bucket"), "bucket-members")
    links = _verified(members.where("id <> centre").select(F.col("id").alias("a"), F.col("centre").alias("b")).distinct(), texts)

    # Buckets that still hold several groups.
    labels = stored(connected_components(links, "a", "b"), "groups")
    labelled = members.join(labels.withColumnRenamed("node", "id"), "id", "left").withColumn("label", F.coalesce("label", "id"))
    labelled = stored(labelled, "labelled-members")
    sizes = labelled.groupBy("bucket").agg(
        F.count(F.lit(1)).alias("n"), F.sum("runs").alias("all_runs"), F.min("label").alias("low"), F.max("label").alias("high")
    )
    mixed = stored(sizes.where("low < high").select("bucket", "n", "all_runs"), "mixed-buckets")
    if mixed.take(1):
        still = stored(labelled.join(broadcast_if_small(mixed), "bucket"), "mixed-members")
        more = _compared_in_pairs(still.where(F.col("n") <= PAIRED_MEMBERS), texts).unionByName(
            _compared_in_blocks(still.where(F.col("n") > PAIRED_MEMBERS), texts)
        )
        labels = stored(connected_components(links.unionByName(more), "a", "b"), "groups")
    groups = labels.withColumnRenamed("node", "first")

    found = stored(
        member_of.join(groups, "first", "left").select("id", F.coalesce("label", "first").alias("group_id")), "grouped"
    )
    sizes = stored(found.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size")), "group-sizes")
    return found.join(sizes, "group_id").select(
        F.col("id").alias(id_col), "group_id", "group_size", F.expr("id = group_id").alias("kept")
    )


def without_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay, with their columns: one document of each group.

    Different texts are different documents, also where they share an id or have none. A missing id is the smallest.
    """
    rows, _ = with_number(docs, id_col, text_col)
    dropped = stored(near_duplicates(rows, "number", "text").where("not kept").select("number"), "dropped")
    keys = only_ids(rows, dropped, "number").select(row_key("id", "text"))
    return without_rows(docs, stored(keys.toDF("key").distinct(), "dropped-rows"), id_col, text_col)
