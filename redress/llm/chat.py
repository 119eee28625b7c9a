"""Chat formatting: turn records of many layouts into one marked-up training text each.

A table's nested field paths are hashed. The hash of a known layout selects its
mapping, a plain SQL expression that gives canonical turns (role and text); in a
table of several layouts, each row takes the mapping whose fields it fills.
The turns are then written in one template, with the parts to learn from
listed as spans. Everything runs as built-in Spark expressions.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

START, END = "<|im_start|>", "<|im_end|>\n"
#: The first character of a control string, backslashes that escape it, and the rest. Marks of other chat templates count, too.
CONTROL = r"([<\[])(\\*)(\|im_start\|>|\|im_end\|>|/?s>|/?INST\]|</?SYS>>)"
ESCAPED = CONTROL.replace(r"(\\*)", r"\\(\\*)")
CUT_BITS = 10

#: Field paths of each known layout and the expression that gives its turns.
LAYOUTS: dict[tuple[str, ...], str] = {
    ("messages[].content", "messages[].role"): "transform(messages, m -> struct(m.role AS role, m.content AS text))",
    ("conversations[].from", "conversations[].value"): """transform(conversations, m -> struct(
        CASE m.from WHEN 'human' THEN 'user' WHEN 'gpt' THEN 'assistant' ELSE m.from END AS role, m.value AS text))""",
    ("turns[].role", "turns[].text", "turns[].turn"): """transform(
        array_sort(transform(turns, m -> struct(m.turn AS turn, m.role AS role, m.text AS text))), m -> struct(m.role AS role, m.text AS text))""",
    ("completion", "prompt"): "array(struct('user' AS role, prompt AS text), struct('assistant' AS role, completion AS text))",
    ("prompt", "response"): "array(struct('user' AS role, prompt AS text), struct('assistant' AS role, response AS text))",
    ("answer", "question"): "array(struct('user' AS role, question AS text), struct('assistant' AS role, answer AS text))",
    ("instruction", "output"): "array(struct('user' AS role, instruction AS text), struct('assistant' AS role, output AS text))",
    ("input", "instruction", "output"): """array(
        struct('user' AS role, concat_ws('\\n\\n', instruction, nullif(input, '')) AS text), struct('assistant' AS role, output AS text))""",
}


def field_paths(kind: DataType, path: str = "") -> list[str]:
    """Paths of all leaf fields, such as ``messages[].role``."""
    if isinstance(kind, ArrayType):
        return field_paths(kind.elementType, f"{path}[]")
    if isinstance(kind, StructType):
        return [p for f in kind.fields for p in field_paths(f.dataType, f"{path}.{f.name}" if path else f.name)]
    return [path]


def fingerprint(paths: Iterable[str]) -> str:
    """Hash of a set of field paths, whatever their order."""
    return hashlib.sha256("\n".join(sorted(set(paths))).encode()).hexdigest()


MAPPINGS = {fingerprint(paths): mapping for paths, mapping in LAYOUTS.items()}


def canonical_turns(schema: StructType) -> Column:
    """The turns of every row of a table with ``schema``, as a column of ``array<struct<role, text>>``.

    Fields that no layout knows are left aside. Where a table holds the fields
    of several layouts, the hash of the paths that a row fills selects its
    mapping. A row whose hash is none of theirs has the first layout whose
    fields it fills, or else the first one of which it fills any; layouts with
    more fields come first.
    """
    present = set(field_paths(schema))
    known = [paths for paths in sorted(LAYOUTS, key=len, reverse=True) if present.issuperset(paths)]
    if not known:
        raise ValueError(f"no chat layout for the fields {sorted(present)}")
    if len(known) == 1:
        return F.expr(MAPPINGS[fingerprint(known[0])])
    turns = {fingerprint(paths): F.expr(MAPPINGS[fingerprint(paths)]).cast("array<struct<role: string, text: string>>") for paths in known}
    filled = {path: _filled((path.split("[")[0], "[" in path)) for paths in known for path in paths}
    layout = F.sha2(F.array_join(F.array(*[F.when(filled[path], path) for path in sorted(filled)]), "\n"), 256)
    mapped = [F.when(layout == name, t) for name, t in turns.items()]
    # Rows that fill the fields of several layouts, or only some of one, have a hash that no layout has.
    whole = [F.when(reduce(and_, [filled[p] for p in paths]), t) for paths, t in zip(known, turns.values())]
    partly = [F.when(reduce(or_, [filled[p] for p in paths]), t) for paths, t in zip(known, turns.values())]
    return F.coalesce(*mapped, *whole, *partly, *list(turns.values())[:1])


def _filled(column: tuple[str, bool]) -> Column:
    """Whether a column, given by its name and whether it is a list, is neither null nor empty."""
    name, is_list = column
    return F.coalesce(F.size(name) > 0 if is_list else F.col(name).cast("string") != "", F.lit(False))


def escape(text: Column) -> Column:
    """Put a backslash into every control string, and one more where there are some, so that ``unescape`` gives back any text."""
    return F.regexp_replace(text, CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return F.regexp_replace(text, ESCAPED, "$1$2$3")


def _role(role: Column) -> Column:
    """A role on one line; ``%`` escapes."""
    return escape(F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A")))


def format_chats(records: DataFrame, key: str) -> DataFrame:
    """One training text per record: ``key``, ``formatted`` and ``loss_spans``.

    ``records`` may have any layout of ``LAYOUTS``; other columns are not read.
    ``loss_spans`` lists start (from 0) and length, in code points, of each
    assistant text inside ``formatted``. Null texts and roles are empty; a null
    or empty list of turns gives an empty text; repeated records are formatted
    each; an empty table gives no rows.
    """
    no_turns = F.expr("CAST(array() AS array<struct<role: string, text: string>>)")
    turns = F.transform(F.coalesce(canonical_turns(records.schema), no_turns), lambda m: F.struct(
        F.coalesce(m["role"], F.lit("")).alias("role"),
        F.concat(F.lit(START), _role(F.coalesce(m["role"], F.lit(""))), F.lit("\n")).alias("head"),
        escape(F.coalesce(m["text"], F.lit(""))).alias("body")))
    marked = records.select(F.col(key).alias("key"), turns.alias("turns"))

    def advance(done: Column, turn: Column) -> Column:
        start = done["at"] + F.char_length(turn["head"])
        span = F.struct(start.alias("start"), F.char_length(turn["body"]).alias("length"))
        return F.struct(
            (start + F.char_length(turn["body"]) + F.lit(len(END))).alias("at"),
            F.when(turn["role"] == "assistant", F.array_append(done["spans"], span)).otherwise(done["spans"]).alias("spans"))

    begin = F.expr("named_struct('at', 0, 'spans', CAST(array() AS array<struct<start: int, length: int>>))")
    text = F.array_join(F.transform("turns", lambda t: F.concat(t["head"], t["body"], F.lit(END))), "")
    return marked.select(F.col("key").alias(key), text.alias("formatted"), F.aggregate("turns", begin, advance)["spans"].alias("loss_spans"))


def texts_under(spans: Column, text: Column) -> Column:
    """The parts of ``text`` under ``spans``, as a list of strings.

    Finding a place in a string takes a walk from its start, so the text is
    cut into short strings first and each span reads only those it touches.
    """
    def part(cuts: Column, span: Column) -> Column:
        touched = F.slice(cuts, F.shiftright(span["start"], CUT_BITS) + 1, F.shiftright(span["length"], CUT_BITS) + 2)
        return F.substr(F.array_join(touched, ""), span["start"].bitwiseAND((1 << CUT_BITS) - 1) + 1, span["length"])

    cuts = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{1 << CUT_BITS}}}"), F.lit(0))
    return F.transform(F.array(cuts), lambda c: F.transform(spans, lambda s: part(c, s)))[0]  # binds the cuts once


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text, as ``array<struct<role, text>>``."""
    pieces = F.filter(F.split(formatted, r"<\|im_end\|>\n"), lambda p: p != "")

    def turn(piece: Column) -> Column:
        head = F.substring_index(piece, "\n", 1)
        role = unescape(F.substr(head, F.lit(len(START) + 1)))
        return F.struct(
            F.replace(F.replace(role, F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%")).alias("role"),
            unescape(F.substr(piece, F.char_length(head) + 2)).alias("text"))

    return F.transform(pieces, turn)


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Format a table of single turns (``conv_id``, ``turn``, ``role``, ``text``) and digest what the result says.

    One row per conversation, all read back from the formatted text:
    ``n_turns``; ``turns_sha256`` over role, line feed, text, line feed of each
    turn; ``loss_chars`` and ``loss_sha256`` over the assistant texts under the
    loss spans; ``formatted_chars``. Turns with the same number are ordered by
    role and text.
    """
    records = conversations.groupBy("conv_id").agg(F.collect_list(F.struct("turn", "role", "text")).alias("turns"))
    chats = format_chats(records, "conv_id").select("*", read_turns(F.col("formatted")).alias("back"))
    said = F.array_join(F.transform("back", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = F.array_join(F.transform(texts_under(F.col("loss_spans"), F.col("formatted")), unescape), "")
    return chats.select("conv_id", "formatted", "back", said.alias("said"), learned.alias("learned")).select(
        "conv_id", F.size("back").cast("long").alias("n_turns"), F.sha2("said", 256).alias("turns_sha256"),
        F.char_length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"))
