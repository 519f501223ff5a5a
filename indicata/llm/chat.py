"""Training examples from conversations: one for each reply, with all turns before it as context.

Only the reply itself is trainable. A turn is written as ``<turn>``, its role, a
line feed, its text and ``</turn>`` with a line feed. Where a text holds such a
control string, or one that was escaped before, it gets one more backslash after
the ``<``; reading takes it off again. So no text can open or close a turn.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = "<turn>", "</turn>\n"


def escape(text: Column) -> Column:
    """The text without any control string of the template."""
    return F.regexp_replace(text, r"<(\\*)(/?turn>)", r"<\\$1$2")


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.regexp_replace(text, r"<\\(\\*)(/?turn>)", r"<$1$2")


def _role_line(role: Column) -> Column:
    return escape(F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A")))


def _role(line: Column) -> Column:
    return F.replace(F.replace(unescape(line), F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))


def read_turns(text: Column) -> Column:
    """The (role, text) of every turn in a formatted text."""
    def turn(part: Column) -> Column:
        line = F.substring_index(part, "\n", 1)
        return F.struct(_role(F.substr(line, F.lit(len(OPEN) + 1))).alias("role"), unescape(F.substr(part, F.length(line) + 2)).alias("text"))

    return F.transform(F.filter(F.split(text, CLOSE), lambda part: part != ""), turn)


def reply_examples(turns: DataFrame, conversation_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                   text_col: str = "text", reply_role: str = "assistant") -> DataFrame:
    """(conversation, n_turns, text, loss_start, loss_chars, whole): one example for each reply.

    ``text`` holds the first ``n_turns`` turns, and the model learns
    ``loss_chars`` characters from ``loss_start`` (counted from 0) on. ``whole``
    marks the example that holds the whole conversation. If that doesn't end
    with a reply, it comes as one more example with nothing to learn.

    Null roles and texts count as empty. Turns without a number come last, and
    turns of the same number in the order of role and text, repeated ones
    included. Rows without a conversation are left out. Every example is one
    row, so a conversation has to fit into one. The input may have further columns.
    """
    role, text = F.coalesce(role_col, F.lit("")), escape(F.coalesce(text_col, F.lit("")))
    row = F.struct(F.col(turn_col).isNull().alias("late"), F.col(turn_col).alias("turn"), role.alias("role"), text.alias("text"))
    whole = (turns.where(F.col(conversation_col).isNotNull()).select(F.col(conversation_col).alias("conversation"), row.alias("turn"))
             .groupBy("conversation").agg(F.sort_array(F.collect_list("turn")).alias("turns")))
    ends = F.filter(F.sequence(F.lit(1), F.size("turns")), lambda n: (F.get("turns", n - 1)["role"] == reply_role) | (n == F.size("turns")))
    formatted = F.transform(F.slice("turns", 1, F.col("n_turns")), lambda t: F.concat(F.lit(OPEN), _role_line(t["role"]), F.lit("\n"), t["text"], F.lit(CLOSE)))
    last = F.get("turns", F.col("n_turns") - 1)
    examples = whole.select("conversation", "turns", F.explode(ends).alias("n_turns")).select(
        "conversation", "n_turns", F.array_join(formatted, "").alias("text"), (last["role"] == reply_role).alias("reply"),
        F.length(last["text"]).alias("chars"), (F.col("n_turns") == F.size("turns")).alias("whole"))
    return examples.select("conversation", "n_turns", "text",
                           (F.length("text") - F.when(F.col("reply"), F.col("chars") + len(CLOSE)).otherwise(0)).alias("loss_start"),
                           F.when(F.col("reply"), F.col("chars")).otherwise(0).alias("loss_chars"), "whole")


def trained_text(text: str = "text") -> Column:
    """What an example teaches: the text under its loss mask, as it was before formatting."""
    return unescape(F.substr(F.col(text), F.col("loss_start") + 1, F.col("loss_chars")))
