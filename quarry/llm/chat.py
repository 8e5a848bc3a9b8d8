"""Chat formatting: every assistant turn becomes a training example of its own, with all earlier
turns as context and only that reply under the loss."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, ROLE_END, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
# Control strings of this and other chat templates (</s>, [INST], <|im_end|>) start with < or [.
# A backslash after each of these breaks them; backslashes get one too, so it can be undone.
OPENERS = r"([<\[\\])"


def escaped(text: Column) -> Column:
    """Text in which no control string is left; ``unescaped`` gives the text back."""
    return F.regexp_replace(text, OPENERS, r"$1\\")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, OPENERS + r"\\", "$1")


def chat_examples(turns: DataFrame) -> DataFrame:
    """Training examples from ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    Returns ``conv_id``, ``example`` (position of its last turn, from 1), ``formatted``, and the
    code points under the loss, ``loss_chars`` from ``loss_start`` (from 0).  A conversation that
    does not end with an assistant turn gets one more example without loss, so that no turn is
    lost.  Turns are ordered by ``turn`` (null first), ties by role and text; repeated rows are
    turns of their own.  A null role or text is empty, a null ``conv_id`` is a conversation, other
    columns are ignored.  One conversation is formatted in one task, as each example holds all
    of its earlier turns.
    """
    conversations = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct(
        "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")))).alias("turns"))
    formatted = F.transform("turns", lambda t: F.concat(
        F.lit(START), escaped(t.role), F.lit(ROLE_END), escaped(t.text), F.lit(END)))
    one_each = conversations.withColumn("parts", formatted).select(
        "conv_id", "parts", F.size("parts").alias("n"), F.posexplode("turns").alias("at", "last"))
    trained = F.col("last.role") == "assistant"
    examples = one_each.where(trained | (F.col("at") == F.col("n") - 1)).select(
        "conv_id", (F.col("at") + 1).alias("example"),
        F.array_join(F.slice("parts", F.lit(1), F.col("at") + 1), "").alias("formatted"),
        F.when(trained, F.length(escaped(F.col("last.text")))).otherwise(0).alias("loss_chars"))
    return examples.select(
        "conv_id", "example", "formatted",
        (F.length("formatted") - len(END) - F.col("loss_chars")).alias("loss_start"), "loss_chars")


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted example, as an array of (role, text)."""
    parts = F.filter(F.split(formatted, r"<\|im_start\|>"), lambda p: p != "")
    return F.transform(parts, lambda p: F.struct(
        unescaped(F.substring_index(p, ROLE_END, 1)).alias("role"),
        unescaped(F.substring_index(F.substring_index(p, ROLE_END, -1), END, 1)).alias("text")))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Digests of the formatted examples of ``turns``, read back from the examples alone.

    Per conversation: ``conv_id``, ``n_turns``, ``turns_sha256`` (role, newline, text, newline for
    each turn), ``loss_chars`` and ``loss_sha256`` of all text under the loss in order, and
    ``formatted_chars`` over all examples.
    """
    examples = chat_examples(turns).withColumn("loss", unescaped(
        F.substring(F.col("formatted"), F.col("loss_start") + 1, F.col("loss_chars"))))
    read = examples.groupBy("conv_id").agg(
        F.max_by("formatted", "example").alias("whole"),
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("example", "loss"))), lambda e: e.loss), "").alias("loss"),
        F.sum(F.length("formatted")).alias("formatted_chars")).withColumn("turns", read_turns(F.col("whole")))
    lines = F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n")))
    return read.select(
        "conv_id", F.size("turns").cast("bigint").alias("n_turns"), F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("bigint").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars")
