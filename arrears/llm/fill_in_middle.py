"""Rearranges texts so that a model learns to fill in a missing middle.

A text is cut at two places into prefix, middle and suffix. Written as
suffix-prefix-middle or prefix-suffix-middle, with a mark before each part, the
middle comes last, where a model that reads from left to right has seen both
sides of the gap.

Lengths and places count code points. They are counted with a regular expression,
and one match of a pattern made for each row cuts the text: possessive groups
take exactly as many code points as their part has, without stepping back, so the
time grows with the length of the text alone.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Code points that are counted at once, so that a long text doesn't become as many pieces as it has characters.
BLOCK = 1024


@dataclass(frozen=True)
class Marks:
    """What stands before each part. None may contain another."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    @property
    def all(self) -> tuple[str, str, str]:
        return self.prefix, self.suffix, self.middle


def code_points(text: Column) -> Column:
    """Number of code points of ``text``."""
    blocks = F.regexp_count(text, F.lit(f"(?s).{{{BLOCK}}}+"))
    blocks_and_rest = F.regexp_count(text, F.lit(f"(?s).{{{BLOCK}}}+|."))
    return (blocks_and_rest + blocks * (BLOCK - 1)).cast("bigint")


def _draws(id_text: Column, seed: int) -> list[Column]:
    """Four unsigned 32-bit numbers that depend on the seed and the id alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), id_text).cast("binary"), 256)
    return [F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("bigint") for i in range(4)]


def _quoted(mark: str) -> str:
    """``mark`` as a pattern that matches just itself."""
    return "".join(f"\\x{{{ord(c):x}}}" for c in mark)


def _literal(mark: str) -> str:
    """``mark`` as a replacement that stands for just itself."""
    return mark.replace("\\", "\\\\").replace("$", "\\$")


def fill_in_middle(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: int = 1, percent: int = 90, suffix_first: int = 20, marks: Marks = Marks()
) -> DataFrame:
    """Per row of ``docs``: id, text, n, form, prefix_chars, middle_chars, output.

    ``percent`` of the texts are rearranged, and of these ``suffix_first`` percent begin with the suffix (form ``spm``),
    the others with the prefix (``psm``). Form ``plain`` leaves a text as it is: the texts not drawn, empty ones, and
    those that contain a mark. A NULL text is empty. ``n`` is the text's number of code points; the parts' numbers are
    NULL if the form is plain.

    What is drawn depends on the seed and the id alone, so repeated rows come out alike, and all rows without id are
    drawn as one. Other columns of ``docs`` don't matter.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    cut_1, cut_2, drawn, order = _draws(F.coalesce(F.col("id").cast("string"), F.lit("")), seed)
    counted = rows.withColumn("n", code_points(F.col("text")))
    marked = F.lit(False)
    for mark in marks.all:
        marked = marked | F.contains("text", F.lit(mark))
    first, second = cut_1 % (F.col("n") + 1), cut_2 % (F.col("n") + 1)
    formed = counted.select(
        "*",
        F.when((F.col("n") == 0) | marked | (drawn % 100 >= percent), "plain").when(order % 100 < suffix_first, "spm").otherwise("psm").alias("form"),
        F.least(first, second).alias("a"),
        F.greatest(first, second).alias("b"),
    )
    plain = F.col("form") == "plain"
    # Whole text in one match: the first a code points, the next b - a, and the rest.
    pattern = F.format_string("(?s)\\A(.{%d}+)(.{%d}+)(.*+)", "a", F.col("b") - F.col("a"))
    p, s, m = map(_literal, marks.all)
    arranged = F.when(F.col("form") == "spm", f"{s}$3{p}$1{m}$2").otherwise(f"{p}$1{s}$3{m}$2")
    return formed.select(
        F.col("id").alias(id_col),
        F.col("text").alias(text_col),
        "n",
        "form",
        F.when(~plain, F.col("a")).alias("prefix_chars"),
        F.when(~plain, F.col("b") - F.col("a")).alias("middle_chars"),
        F.when(plain, F.col("text")).otherwise(F.regexp_replace("text", pattern, arranged)).alias("output"),
    )


def restored(output: Column, form: Column, marks: Marks = Marks()) -> Column:
    """The text that ``fill_in_middle`` wrote as ``output`` in this ``form``."""
    p, s, m = map(_quoted, marks.all)
    prefix_first = F.regexp_replace(output, F.lit(f"(?s)\\A{p}(.*?){s}(.*?){m}(.*+)"), F.lit("$1$3$2"))
    suffix_first = F.regexp_replace(output, F.lit(f"(?s)\\A{s}(.*?){p}(.*?){m}(.*+)"), F.lit("$2$3$1"))
    return F.when(form == "psm", prefix_first).when(form == "spm", suffix_first).otherwise(output)


def fill_in_middle_digests(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``fill_in_middle`` with SHA-256 digests of the output and of the text restored from it in place of the texts."""
    made = fill_in_middle(docs, id_col, text_col)
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    return made.select(
        id_col, "n", "form", "prefix_chars", "middle_chars",
        digest(F.col("output")).alias("output_sha256"),
        digest(restored(F.col("output"), F.col("form"))).alias("restored_sha256"),
    )
