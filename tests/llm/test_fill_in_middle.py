"""Rearranged texts against plain Python, and their exact way back."""

import hashlib

from pyspark.sql import functions as F

from arrears.llm import jobs
from arrears.llm.fill_in_middle import BLOCK, Marks, code_points, fill_in_middle, restored
from tests.conftest import data_dir

SCHEMA = "doc_id bigint, text string, id string, n int, a string, form int"
#: Made up: code points of one to four bytes, marks and half marks, patterns and replacements, line breaks.
ODD = [
    None, "", "x", "añ€😀" * 7, "\n\r\n ", "<P>", "end <M> here", "<", "<<S", "a<P", "$1 \\E \\Q $2 {3}+", "\x00\x01",
    "é" * 50, "x" * BLOCK, "😀" * (BLOCK + 1), "ab c\n" * 40_000,
]


def draws(doc_id, seed=1):
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    return [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]


def expected(doc_id, text, percent=90, suffix_first=20, seed=1):
    text = text or ""
    h, n = draws(doc_id, seed), len(text)
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= percent:
        return n, "plain", None, None, text
    if h[3] % 100 < suffix_first:
        return n, "spm", a, b - a, f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"
    return n, "psm", a, b - a, f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}"


def test_odd_texts_come_out_as_cut_by_hand_and_back(spark):
    rows = [(i, t) for i in range(6) for t in ODD] + [(None, "no id"), (None, None), (3, "x")]
    docs = spark.createDataFrame([(i, t, "id", 5, "a", 7) for i, t in rows], SCHEMA)
    made = fill_in_middle(docs).withColumn("back", restored(F.col("output"), F.col("form"))).collect()
    got = sorted(((r.doc_id, r.n, r.form, r.prefix_chars, r.middle_chars, r.output) for r in made), key=repr)
    assert got == sorted(((i, *expected(i, t)) for i, t in rows), key=repr)
    assert all(r.back == r.text for r in made)


def test_own_marks_and_shares(spark):
    docs = spark.createDataFrame([(i, f"text {i} <P> $") for i in range(60)], "doc_id int, text string")
    marks = Marks("$pre\\", "(suf)", "[mid]+")
    made = fill_in_middle(docs, seed=5, percent=100, suffix_first=50, marks=marks)
    rows = made.withColumn("back", restored(F.col("output"), F.col("form"), marks)).collect()
    assert {r.form for r in rows} == {"psm", "spm"}
    assert all(r.back == r.text and all(m in r.output for m in marks.all) for r in rows)


def test_empty_table(spark):
    assert fill_in_middle(spark.createDataFrame([], SCHEMA)).collect() == []


def test_lengths_of_blocks(spark):
    texts = ["é" * k for k in (0, 1, BLOCK - 1, BLOCK, BLOCK + 1, 3 * BLOCK + 7)]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select("text", code_points(F.col("text")).alias("n")).collect()
    assert all(r.n == len(r.text) for r in rows)


def test_documents_of_a_folder(spark):
    for sf in ("sf0.01", "odd"):
        folder = data_dir(sf)
        texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
        digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
        rows = jobs.fill_in_middle(spark, folder).collect()
        assert len(rows) == len(texts)
        for r in rows:
            n, form, a, b, output = expected(r.doc_id, texts[r.doc_id])
            assert tuple(r) == (r.doc_id, n, form, a, b, digest(output), digest(texts[r.doc_id] or ""))
