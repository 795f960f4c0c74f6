"""Format conversations as training examples, with DataFrame functions only.

A turn is written as ``<|turn|>role<|says|>text<|end|>``.  Control strings of
this and other common templates that occur inside a role or text get a
backslash, and lose it again on reading.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, SAYS, END = "<|turn|>", "<|says|>", "<|end|>"
#: What follows the first character of a control string.
_REST = r"(\||/?s>|/?INST\])"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*)" + _REST, r"$1\\$2$3")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _REST, "$1$2$3")


def prefix_examples(conversations: DataFrame) -> DataFrame:
    """One example per assistant turn, with all turns before it as context and only that reply to be learned.

    Returns conv_id, example (from 0), text, and loss_start and loss_end: the
    characters of the reply.  Turns after the last reply make an
    example with nothing to learn, so that no turn is lost.  Rows are ordered by
    turn, then role and text; repeated rows are turns of their own; a null role or text is
    empty.  A conversation must fit into one row, as its longest example holds all of it.
    """
    clean = lambda c: F.coalesce(F.col(c), F.lit(""))
    turns = conversations.select("conv_id", F.struct("turn", clean("role").alias("role"), clean("text").alias("text")).alias("t"))
    turns = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list("t")).alias("turns"))
    turns = turns.withColumn("replies", F.transform("turns", lambda t: escaped(t["text"]))).withColumn(
        "written",
        F.transform("turns", lambda t, i: F.concat(F.lit(TURN), escaped(t["role"]), F.lit(SAYS), F.get("replies", i), F.lit(END))),
    )
    ends = F.filter(
        F.sequence(F.lit(1), F.size("turns")), lambda i: (F.get("turns", i - 1)["role"] == "assistant") | (i == F.size("turns"))
    )
    examples = turns.select("*", F.posexplode(ends).alias("example", "upto"))
    reply = F.when(F.get("turns", F.col("upto") - 1)["role"] == "assistant", F.length(F.get("replies", F.col("upto") - 1))).otherwise(0)
    examples = examples.select(
        "conv_id", "example", F.array_join(F.slice("written", F.lit(1), F.col("upto")), "").alias("text"), reply.alias("size")
    )
    end = F.length("text") - len(END)
    return examples.select("conv_id", "example", "text", (end - F.col("size")).alias("loss_start"), end.alias("loss_end"))


def read_back(examples: DataFrame) -> DataFrame:
    """What the examples of each conversation hold: its turns, and all text under the loss mask.

    Returns conv_id, n_turns, turns_sha256 (over role, line feed, text, line
    feed of every turn), loss_chars, loss_sha256 and formatted_chars (of all its examples).
    """
    learned = unescaped(F.substr("text", F.col("loss_start") + 1, F.col("loss_end") - F.col("loss_start")))
    parts = examples.select("conv_id", "example", "text", F.length("text").alias("chars"), learned.alias("learned"))
    whole = parts.groupBy("conv_id").agg(
        F.max(F.struct("example", "text"))["text"].alias("text"),
        F.array_sort(F.collect_list(F.struct("example", "learned"))).alias("learned"),
        F.sum("chars").alias("formatted_chars"),
    )
    plain = F.replace(F.replace(F.replace("text", F.lit(TURN), F.lit("")), F.lit(SAYS), F.lit("\n")), F.lit(END), F.lit("\n"))
    learned = F.array_join(F.transform("learned", lambda x: x["learned"]), "")
    whole = whole.select("conv_id", "text", unescaped(plain).alias("turns"), learned.alias("learned"), "formatted_chars")
    return whole.select(
        "conv_id", F.regexp_count("text", F.lit(r"<\|end\|>")).cast("long").alias("n_turns"), F.sha2("turns", 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"), "formatted_chars",
    )
