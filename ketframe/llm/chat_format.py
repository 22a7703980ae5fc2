r"""Conversations as training text, with turns that can be read back exactly.

A conversation is its turns in a row, each written as::

    <|im_start|>ROLE
    TEXT<|im_end|>

Control strings begin with ``<|``, which neither a role nor a text may hold. :func:`format_conversations` writes every turn as
it is, parses the result and compares it with the source. Turns that don't come back get escaped: ``<|`` becomes ``<\|`` (one
more backslash where some are there already), and a line end inside a role becomes ``</``. Then the whole is parsed again; a
conversation that still differs raises an error instead of being written.

Everything is made of SQL functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"
TURNS = "array<struct<role:string,text:string>>"


def escape_text(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape_text(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def escape_role(role: Column) -> Column:
    return F.replace(F.regexp_replace(role, r"<(\\*)([|/])", r"<\\$1$2"), F.lit("\n"), F.lit("</"))


def unescape_role(role: Column) -> Column:
    return F.regexp_replace(F.replace(role, F.lit("</"), F.lit("\n")), r"<\\(\\*)([|/])", r"<$1$2")


def with_value(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def render_turn(turn: Column) -> Column:
    return F.concat(F.lit(START), turn["role"], F.lit("\n"), turn["text"], F.lit(END))


def parse_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation; NULL if it doesn't follow the grammar."""
    pieces = F.split(formatted, r"<\|im_end\|>\n")  # the last one is what follows the last turn: nothing

    def turn(piece: Column) -> Column:
        role = F.substring_index(F.substr(piece, F.lit(len(START) + 1)), "\n", 1)
        text = F.substr(piece, F.length(role) + len(START) + 2)
        right = F.startswith(piece, F.lit(START)) & F.contains(piece, F.lit("\n")) & ~F.contains(role, F.lit("<|")) & ~F.contains(text, F.lit("<|"))
        return F.when(right, F.struct(unescape_role(role).alias("role"), unescape_text(text).alias("text")))

    return with_value(pieces, lambda p: with_value(
        F.transform(F.slice(p, F.lit(1), F.size(p) - 1), turn),
        lambda turns: F.when((F.element_at(p, -1) == "") & ~F.exists(turns, lambda t: t.isNull()), turns)))


def escape_conflicts(turns: Column) -> Column:
    """``turns`` with those escaped that don't come back when they are written as they are."""
    def written(turn: Column) -> Column:
        comes_back = parse_turns(render_turn(turn)).eqNullSafe(F.array(turn))
        return F.when(comes_back, turn).otherwise(F.struct(escape_role(turn["role"]).alias("role"), escape_text(turn["text"]).alias("text")))

    return F.transform(turns, written)


def loss_spans(written: Column) -> Column:
    """Where the texts of assistants lie in the formatted conversation: first byte (from 0) and length in UTF-8."""
    around = len(START) + 1
    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<struct<start:bigint,length:bigint>>").alias("spans"))

    def add(state: Column, turn: Column) -> Column:
        first = state["at"] + around + F.octet_length(turn["role"])
        length = F.octet_length(turn["text"]).cast("long")
        span = F.array(F.struct(first.alias("start"), length.alias("length")))
        return F.struct((first + length + len(END)).alias("at"),
                        F.when(turn["role"] == "assistant", F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    return F.aggregate(written, start, add, lambda state: state["spans"])


def format_conversations(rows: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id``, ``formatted`` and ``loss_spans``, the byte spans from which a model learns.

    ``rows`` has ``conv_id, turn, role, text``; other columns are ignored. Turns are put in order of ``turn``, then role, then
    text, so repeated rows stay and stand side by side. A NULL role or text counts as empty, a NULL ``turn`` comes first, and
    rows without ``conv_id`` form one conversation. A conversation becomes one value, so it has to fit the memory of a task.
    """
    text = lambda name: F.coalesce(F.col(name), F.lit("")).alias(name)
    turns = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", text("role"), text("text")))).alias("turns"))
    turns = turns.select("conv_id", F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns"))
    whole = lambda written: F.array_join(F.transform(written, render_turn), "")
    made = turns.withColumn("formatted", whole(F.col("turns")))
    same = parse_turns(F.col("formatted")).eqNullSafe(F.col("turns"))
    made = made.withColumn("written", F.when(same, F.col("turns")).otherwise(escape_conflicts(F.col("turns"))))
    made = made.select("conv_id", "turns", "written", whole(F.col("written")).alias("formatted"))
    checked = F.when(parse_turns(F.col("formatted")).eqNullSafe(F.col("turns")), F.col("formatted")).otherwise(
        F.raise_error(F.concat(F.lit("conversation can't be read back: "), F.coalesce(F.col("conv_id").cast("string"), F.lit("NULL")))))
    return made.select("conv_id", checked.alias("formatted"), loss_spans(F.col("written")).alias("loss_spans"))


def read_conversations(formatted: DataFrame) -> DataFrame:
    """``formatted`` with its ``turns`` and with ``loss_text``, the text under the loss spans without escapes."""
    under = with_value(F.encode("formatted", "UTF-8"), lambda data: F.transform(
        "loss_spans", lambda s: unescape_text(F.decode(F.substring(data, s["start"].cast("int") + 1, s["length"].cast("int")), "UTF-8"))))
    return formatted.withColumns({"turns": parse_turns(F.col("formatted")), "loss_text": F.array_join(under, "")})


def conversation_digests(rows: DataFrame) -> DataFrame:
    """Lengths and checksums of every formatted conversation, all taken from the formatted text."""
    read = read_conversations(format_conversations(rows))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
                       F.length("loss_text").cast("long").alias("loss_chars"), F.sha2("loss_text", 256).alias("loss_sha256"),
                       F.length("formatted").cast("long").alias("formatted_chars"))
