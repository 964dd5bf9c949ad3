"""Token counts by greedy longest match in linear time.

A word is cut from the left, each time taking the longest piece of the
vocabulary. The automaton is a trie of the pieces. Each node knows where to go on
when the next byte leads nowhere (its failure link) and how many pieces are
complete by then, so counting a word takes one step per byte, never goes back and
never builds the pieces.
"""

from __future__ import annotations

import json
from collections import deque
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrears.llm.textkit import text_buffer, text_chunks
from arrears.llm.word_memo import WordMemo

#: Follows the last byte of a word.
END = 256


class LongestMatchCounter:
    """Counts the pieces of words. ``pieces`` are sequences of byte values, END last in those that end a word.

    A byte that no piece starts with counts as a piece of its own; an END that no piece covers counts nothing.
    """

    def __init__(self, pieces: Iterable[Iterable[int]]):
        self.next: list[dict[int, int]] = [{}]
        whole = {0}
        for piece in [*([b] for b in range(END + 1)), *pieces]:
            node = 0
            for byte in piece:
                if byte not in self.next[node]:
                    self.next[node][byte] = len(self.next)
                    self.next.append({})
                node = self.next[node][byte]
            whole.add(node)
        self.fail, self.popped = [-1] * len(self.next), [0] * len(self.next)
        self.bare_end = self.next[0][END]
        waiting = deque([0])
        while waiting:
            parent = waiting.popleft()
            for byte, node in self.next[parent].items():
                waiting.append(node)
                if node in whole:
                    self.fail[node], self.popped[node] = 0, int(node != self.bare_end)
                    continue
                at, popped = self.fail[parent], self.popped[parent]
                while at >= 0 and byte not in self.next[at]:
                    popped += self.popped[at]
                    at = self.fail[at]
                self.fail[node], self.popped[node] = self.next[at][byte], popped

    def count(self, word: bytes) -> int:
        following, fail, popped = self.next, self.fail, self.popped
        node = total = 0
        for byte in (*word, END):
            while byte not in following[node]:
                total += popped[node]
                node = fail[node]
            node = following[node][byte]
        while node:
            total += popped[node]
            node = fail[node]
        return total


def vocabulary(path: str, end: str = "</w>") -> list[list[int]]:
    """Pieces of a tokenizer file with a byte-level vocabulary whose word-final pieces carry ``end``."""
    with open(path, encoding="utf-8") as file:
        vocab = json.load(file)["model"]["vocab"]
    # Such files write printable Latin-1 bytes as themselves and the others as the characters from 256 on.
    printable = [b for b in range(256) if chr(b).isprintable() and b != 32 and b != 173]
    others = [b for b in range(256) if b not in set(printable)]
    byte = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    pieces = []
    for token in vocab:
        final = token.endswith(end) and token != end
        text = token[: -len(end)] if final else token
        if all(c in byte for c in text):
            pieces.append([byte[c] for c in text] + [END] * final)
    return pieces


@lru_cache(maxsize=1)
def _memo(path: str) -> WordMemo:
    counter = LongestMatchCounter(vocabulary(path))
    return WordMemo(lambda words: np.array([counter.count(w.lower()) for w in words], np.int64))


def count_tokens(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: id, n_words and n_tokens. Words stand between white space; A-Z count as lower case.

    A NULL text has no tokens. ``tokenizer`` is the path of a tokenizer file that every worker can read.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches):
            words, values = _memo(tokenizer).look_up(*text_buffer(batch.column("text")))
            running = np.concatenate([[0], np.cumsum(values)])
            yield pa.record_batch(
                {"id": batch.column("id"), "n_words": np.diff(words.bounds), "n_tokens": np.diff(running[words.bounds])}
            )

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(count, f"id {kind}, n_words bigint, n_tokens bigint").withColumnRenamed("id", id_col)
