"""Packing and token counts against the tokenizer itself and plain longest match."""

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from arrears.llm.packing import CAPACITY, pack_documents, pack_lengths
from arrears.llm.token_counts import LongestMatchCounter, count_tokens, vocabulary
from tests.llm.corpora import passages

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
# Made-up texts with marks of the tokenizer, marks that this library uses itself, accents apart from their letters, odd spaces.
ODD = ["<|endoftext|> a<|endoftext|>b", "a\x01b \x01", "é Å x y z", "İΣΑΣ ΣΑΣ.", "it's 123 ### don't", "퟿ 🙂🙂 漢字", "word " * 3000, "a" * 2048, "b" * 2048]


def frame(spark, texts):
    return spark.createDataFrame([(i, t, 1, None) for i, t in enumerate(texts)], "doc_id bigint, text string, piece int, start string").repartition(4)


def test_pieces_hold_the_tokenizers_ids_and_sequences_have_no_gaps(spark):
    texts = passages(3) + ODD
    rows = pack_documents(frame(spark, texts), PATH).collect()
    tokenizer = Tokenizer.from_file(PATH)
    ids = {i: np.array(tokenizer.encode(t or "", add_special_tokens=False).ids + [0], "<u4") for i, t in enumerate(texts)}
    expected = {
        (i, p, p * CAPACITY, len(x[p * CAPACITY : (p + 1) * CAPACITY]), zlib.crc32(x[p * CAPACITY : (p + 1) * CAPACITY].tobytes()))
        for i, x in ids.items()
        for p in range(-(-len(x) // CAPACITY))
    }
    assert {(r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in rows} == expected
    assert len(rows) == len(expected)
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= CAPACITY
    assert len(sequences) <= -(-sum(map(len, ids.values())) // CAPACITY) + 2


@pytest.mark.parametrize("seed", range(4))
def test_search_packs_close_to_the_bound(seed):
    rng = random.Random(seed)
    lengths = [min(2048, max(1, int(rng.lognormvariate(6.3, 1)))) for _ in range(3000)]
    bins = pack_lengths(lengths)
    assert sorted(p for b in bins for p in b) == list(range(len(lengths)))
    assert all(b and sum(lengths[p] for p in b) <= CAPACITY for b in bins)
    forced = sum(n > CAPACITY // 2 for n in lengths)
    assert len(bins) <= max(forced, -(-sum(lengths) // CAPACITY)) * 1.005 + 1


def test_search_empties_a_bin_that_best_fit_leaves():
    # Best-fit decreasing needs three bins for these.
    assert len(pack_lengths([6, 5, 5, 4, 3, 3, 2, 2], 10)) == 3
    assert len(pack_lengths([4, 4, 3, 3, 3, 3], 10)) == 2


def longest_match(word, pieces, end):
    """Plain greedy matching of a sequence of byte values."""
    left, n = [*word, end], 0
    while left:
        size = max((k for k in range(1, len(left) + 1) if tuple(left[:k]) in pieces), default=1)
        n += left[:size] != [end] or size > 1
        left = left[size:]
    return n


def test_automaton_equals_plain_longest_match():
    rng = random.Random(5)
    for _ in range(30):
        pieces = [[rng.choice(b"abc") for _ in range(rng.randrange(1, 6))] + [256] * rng.randrange(2) for _ in range(25)]
        counter, known = LongestMatchCounter(pieces), {tuple(p) for p in pieces}
        for _ in range(100):
            word = bytes(rng.choice(b"abcd") for _ in range(rng.randrange(0, 12)))
            assert counter.count(word) == longest_match(word, known, 256), (pieces, word)


def test_token_counts_of_texts(spark):
    texts = passages(4) + ODD
    known = {tuple(p) for p in vocabulary(PATH)}
    memo = {}
    for r in count_tokens(frame(spark, texts), PATH).collect():
        words = (texts[r.doc_id] or "").encode().lower().split()
        for w in words:
            memo.setdefault(w, longest_match(w, known, 256))
        assert (r.n_words, r.n_tokens) == (len(words), sum(memo[w] for w in words))


def test_empty_tables(spark):
    none = frame(spark, ["a"]).where("false")
    assert pack_documents(none, PATH).collect() == []
    assert count_tokens(none, PATH).collect() == []
