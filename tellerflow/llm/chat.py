"""Training examples from conversations, by prefix-target expansion.

Each assistant turn becomes an example of its own: all turns before it are the
context, and only the reply is trainable. The examples of a conversation are
prefixes of one formatted text, so turns are formatted once.

A turn reads `<|role: NAME|>`, a line break, its text, `<|end|>`, a line break. Control
strings inside texts (those of this template and the common `<s>` and `[INST]`
ones) get a backslash after their first character, which reading takes out again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_END = "<|end|>\n"
#: What makes a control string of `<` or `[`.
_CONTROL_REST = r"(?=\||/?s>|/?INST\])"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*)" + _CONTROL_REST, r"$1\\$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _CONTROL_REST, r"$1$2")


def format_examples(turns: DataFrame) -> DataFrame:
    """Examples of every conversation, from rows of conv_id, turn, role and text.

    Returns conv_id, example (from 0), text, loss_start and loss_length (in
    characters; the span of the reply). Turns after the last reply, and
    conversations without any, give a last example with an empty span, so no turn
    is lost. Null texts and roles count as empty. Rows of one conversation that
    share a turn number are all kept, ordered by role and text; those without a
    turn number come last.
    """
    role = F.regexp_replace(F.coalesce("role", F.lit("")), r"([|\\])", r"\\$1")
    head, text = F.concat(F.lit("<|role: "), role, F.lit("|>\n")), escape(F.coalesce("text", F.lit("")))
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), head.alias("head"), text.alias("text"))
    whole = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct(F.isnull("turn").alias("unplaced"), "turn", "role", "text", "head"))).alias("turns"))

    start = F.struct(F.lit(0).alias("end"), F.lit(0).alias("example"), F.array().cast("array<struct<example:int,stop:int,loss_start:int,loss_length:int>>").alias("spans"))

    def step(done: Column, t: Column) -> Column:
        begin, size = done["end"] + F.length(t["head"]), F.length(t["text"])
        end = begin + size + len(TURN_END)
        span = F.struct(done["example"].alias("example"), end.alias("stop"), begin.alias("loss_start"), size.alias("loss_length"))
        reply = t["role"] == "assistant"
        return F.struct(end.alias("end"), (done["example"] + reply.cast("int")).alias("example"), F.when(reply, F.concat(done["spans"], F.array(span))).otherwise(done["spans"]).alias("spans"))

    text = F.array_join(F.transform("turns", lambda t: F.concat(t["head"], t["text"], F.lit(TURN_END))), "")
    laid = whole.select("conv_id", text.alias("whole"), F.aggregate("turns", start, step).alias("done"))
    rest = F.struct(F.col("done.example").alias("example"), F.col("done.end").alias("stop"), F.col("done.end").alias("loss_start"), F.lit(0).alias("loss_length"))
    complete = F.coalesce(F.element_at("done.spans", F.when(F.size("done.spans") > 0, -1))["stop"] == F.col("done.end"), F.lit(False))
    spans = F.when(complete, F.col("done.spans")).otherwise(F.concat("done.spans", F.array(rest)))
    return laid.select("conv_id", "whole", F.explode(spans).alias("s")).select("conv_id", "s.example", F.expr("left(whole, s.stop)").alias("text"), "s.loss_start", "s.loss_length")


def read_turns(text: Column) -> Column:
    """The turns of a formatted text, as an array of role and text."""
    parts = F.split(text, r"<\|end\|>\n")

    def turn(part: Column) -> Column:
        role = F.regexp_extract(part, r"^<\|role: ((?:[^|\\]|\\.)*+)\|>\n", 1)
        body = F.substring(part, F.length(role) + F.lit(len("<|role: |>\n") + 1), F.length(part))
        return F.struct(F.regexp_replace(role, r"\\(.)", "$1").alias("role"), unescape(body).alias("text"))

    return F.transform(F.slice(parts, 1, F.size(parts) - 1), turn)


def reply_text(text: Column, start: Column, length: Column) -> Column:
    """The trainable reply of an example, as the conversation had it."""
    return unescape(F.substring(text, start + 1, length))
