"""Chat records of any known layout as one marked text per conversation, with a loss mask.

Each record is reduced to the paths of its nested fields. A hash of them selects
a declarative mapping from the record to turns, so that files with prompts,
instructions or lists of messages may be mixed row by row. Turns are then written
between control marks:

    <|im_start|>role
    text<|im_end|>

A text may itself contain such marks. Every ``<|`` in it gets one backslash more
between its two characters, which reading back removes.

Everything here is built from DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, STOP = "<|im_start|>", "<|im_end|>"


@dataclass(frozen=True)
class Layout:
    """``shape``: the nested fields of a record, in alphabetical order. ``turns``: SQL from ``record`` to its turns."""

    shape: str
    turns: str


def _pair(shape: str, asked: str, answered: str) -> Layout:
    """A record that holds one question and its answer; both may be built from several fields."""
    return Layout(shape, f"array(struct('user' AS role, {asked} AS text), struct('assistant' AS role, {answered} AS text))")


def _field(name: str) -> str:
    return f"variant_get(record, '$.{name}', 'string')"


_INSTRUCTION = f"concat_ws('\\n\\n', {_field('instruction')}, nullif({_field('input')}, ''))"
LAYOUTS = (
    Layout("OBJECT<role, text>", f"array(struct({_field('role')} AS role, {_field('text')} AS text))"),
    Layout("OBJECT<content, role>", f"array(struct({_field('role')} AS role, {_field('content')} AS text))"),
    Layout(
        "OBJECT<messages: ARRAY<OBJECT<content, role>>>",
        "transform(variant_get(record, '$.messages', 'array<struct<role: string, content: string>>'), m -> struct(m.role AS role, m.content AS text))",
    ),
    Layout(
        "OBJECT<conversations: ARRAY<OBJECT<from, value>>>",
        "transform(variant_get(record, '$.conversations', 'array<struct<from: string, value: string>>'),"
        " m -> struct(CASE m.from WHEN 'human' THEN 'user' WHEN 'gpt' THEN 'assistant' ELSE m.from END AS role, m.value AS text))",
    ),
    _pair("OBJECT<completion, prompt>", _field("prompt"), _field("completion")),
    _pair("OBJECT<prompt, response>", _field("prompt"), _field("response")),
    _pair("OBJECT<answer, question>", _field("question"), _field("answer")),
    _pair("OBJECT<instruction, output>", _field("instruction"), _field("output")),
    _pair("OBJECT<input, instruction, output>", _INSTRUCTION, _field("output")),
)


def fingerprint(record: Column) -> Column:
    """Hash of the paths of a record's fields; the types of single values don't count."""
    return F.xxhash64(F.regexp_replace(F.schema_of_variant(record), r": [A-Z_]+(\(\d+,\d+\))?(?=[,>])", ""))


def canonical_turns(records: DataFrame, keys: Sequence[str], record: str | None = None) -> DataFrame:
    """One row per turn: the ``keys``, position in its record, role, text.

    ``record`` names a VARIANT column; without it all columns but the keys form the record. NULL roles and texts are
    empty. A record of no known layout has no turns.
    """
    whole = F.col(record) if record else F.to_variant_object(F.struct(*[c for c in records.columns if c not in keys]))
    turns = F.lit(None).cast("array<struct<role: string, text: string>>")
    for layout in LAYOUTS:
        turns = F.when(F.col("fingerprint") == F.xxhash64(F.lit(layout.shape)), F.expr(layout.turns)).otherwise(turns)
    rows = records.select(*keys, whole.alias("record")).withColumn("fingerprint", fingerprint(F.col("record")))
    each = rows.select(*keys, F.posexplode(turns).alias("position", "_turn"))
    return each.select(*keys, "position", *[F.coalesce(f"_turn.{c}", F.lit("")).alias(c) for c in ("role", "text")])


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def _escape_role(role: Column) -> Column:
    return escape(F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A")))


def _unescape_role(role: Column) -> Column:
    return F.replace(F.replace(unescape(role), F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))


def format_conversations(turns: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """One row per conversation: the key and ``segments``, a list of (text, loss).

    The segments' texts in a row are the formatted conversation; ``loss`` marks what a model is trained to write: the
    assistant's texts. Turns stand by ``order``, equal ones by role and text.
    """
    head = F.concat(F.lit(START), _escape_role(F.col("role")), F.lit("\n"))
    segments = F.array(
        F.struct(head.alias("text"), F.lit(False).alias("loss")),
        F.struct(escape(F.col("text")).alias("text"), (F.col("role") == "assistant").alias("loss")),
        F.struct(F.lit(f"{STOP}\n").alias("text"), F.lit(False).alias("loss")),
    )
    written = turns.select(key, F.struct(*order, "role", "text").alias("place"), segments.alias("segments"))
    gathered = written.groupBy(key).agg(F.array_sort(F.collect_list(F.struct("place", "segments"))).alias("turns"))
    return gathered.select(key, F.flatten("turns.segments").alias("segments"))


def read_back(formatted: DataFrame, key: str) -> DataFrame:
    """What the formatted conversations say: key, formatted text, turns (role, text) and loss_text, without escapes."""
    text = F.array_join("segments.text", "")
    parts = F.slice(F.split(F.col("formatted"), r"<\|im_start\|>"), 2, 1 << 30)
    turn = lambda part: F.struct(
        _unescape_role(F.substring_index(part, "\n", 1)).alias("role"),
        unescape(F.regexp_extract(part, r"(?s)^[^\n]*\n(.*)<\|im_end\|>\n$", 1)).alias("text"),
    )
    loss = F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"]))
    return formatted.withColumn("formatted", text).select(
        key, "formatted", F.transform(parts, turn).alias("turns"), F.array_join(loss, "").alias("loss_text")
    )


def conversation_digests(conversations: DataFrame, key: str = "conv_id", turn: str = "turn") -> DataFrame:
    """Formats conversations given row by row and reads the output back.

    Per conversation: key, n_turns, turns_sha256 (of role, line break, text, line break for each turn), loss_chars,
    loss_sha256 (of all text under the loss mask), formatted_chars.
    """
    formatted = format_conversations(canonical_turns(conversations.select(key, turn, "role", "text"), [key, turn]), key, [turn, "position"])
    back = read_back(formatted, key)
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return back.select(
        key,
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.length("loss_text").cast("bigint").alias("loss_chars"),
        F.sha2("loss_text", 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"),
    )
