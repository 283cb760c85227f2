"""Chat formatting with a grammar that is proven by reading the result back.

A conversation is rendered as turns of the form ``<s>role`` newline ``text</s>``.  The same
module holds the parser of that grammar.  Every turn is rendered plainly and parsed again;
where the parser does not return the turn as it was (its text holds a control string, or
looks escaped), its ``&`` and ``<`` are escaped.  The whole conversation is then parsed, and
if it still differs from its source, all its turns are escaped.  Everything is done by
DataFrame expressions.

Defined results: null roles and texts count as empty; rows are ordered by turn, then role
and text; repeated rows are repeated turns; a null conversation id is a conversation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BEGIN, END = "<s>", "</s>"
TRAINED_ROLE = "assistant"


def escape(text: Column) -> Column:
    for plain, written in (("&", "&amp;"), ("<", "&lt;"), ("\n", "&#10;")):
        text = F.replace(text, F.lit(plain), F.lit(written))
    return text


def unescape(text: Column) -> Column:
    for plain, written in (("\n", "&#10;"), ("<", "&lt;"), ("&", "&amp;")):
        text = F.replace(text, F.lit(written), F.lit(plain))
    return text


def render(turns: Column) -> Column:
    """The text of an array of turns with fields ``role`` and ``text``."""
    return F.array_join(F.transform(turns, lambda t: F.concat(F.lit(BEGIN), t["role"], F.lit("\n"), t["text"], F.lit(END))), "")


def parse(formatted: Column) -> Column:
    """The turns that a formatted conversation holds, with their escapes undone.

    A turn that does not begin as the grammar asks has a null role and text.
    """
    parts = F.split(formatted, END)

    def turn(part: Column) -> Column:
        line = F.instr(part, "\n")
        valid = part.startswith(BEGIN) & (line > 0)
        role = F.when(valid, unescape(F.substring(part, F.lit(len(BEGIN) + 1), line - len(BEGIN) - 1)))
        text = F.when(valid, unescape(F.substring(part, line + 1, F.length(part))))
        return F.struct(role.alias("role"), text.alias("text"))

    return F.transform(F.slice(parts, F.lit(1), F.size(parts) - 1), turn)


def format_conversations(rows: DataFrame) -> DataFrame:
    """One row per ``conv_id`` from rows of ``conv_id, turn, role, text``.

    ``formatted`` is the rendered conversation.  ``segments`` cuts it into pieces, in order,
    each with ``loss``: true for the texts a model is trained on, those of the assistant.
    """
    source = F.struct(F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    escaped = F.struct(escape(F.col("source.role")).alias("role"), escape(F.col("source.text")).alias("text"))
    turns = rows.select("conv_id", "turn", source.alias("source")).withColumn(
        "written",
        F.when(parse(render(F.array("source"))) == F.array("source"), F.col("source")).otherwise(escaped),
    )
    conversations = turns.groupBy("conv_id").agg(
        F.array_sort(F.collect_list(F.struct("turn", "source", "written"))).alias("turns")
    )
    conversations = conversations.select(
        "conv_id", F.col("turns.source").alias("source"), F.col("turns.written").alias("written")
    )
    all_escaped = F.transform(
        "source", lambda t: F.struct(escape(t["role"]).alias("role"), escape(t["text"]).alias("text"))
    )
    same = parse(render(F.col("written"))) == F.col("source")
    conversations = conversations.withColumn("written", F.when(same, F.col("written")).otherwise(all_escaped))

    def pieces(turn: Column, source_turn: Column) -> Column:
        piece = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
        trained = source_turn["role"] == TRAINED_ROLE
        return F.array(
            piece(F.concat(F.lit(BEGIN), turn["role"], F.lit("\n")), F.lit(False)),
            piece(turn["text"], trained),
            piece(F.lit(END), F.lit(False)),
        )

    return conversations.select(
        "conv_id",
        render(F.col("written")).alias("formatted"),
        F.flatten(F.zip_with("written", "source", pieces)).alias("segments"),
    )
