"""Chat examples for training: every assistant turn after all that precedes it.

Each turn is written between control strings.  Every assistant turn ends an
example of its own, which holds in full everything written before the reply, then
the reply, and only the reply is trained on.  The examples of a conversation grow
with the square of its length; they are made one at a time, as they are read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: A turn reads <|role|>text<|end|>.  A "<|" inside a text gets a backslash
#: between its two characters, and one more where there are some already.
OPEN, CLOSE, END = "<|", "|>", "<|end|>\n"
CONTROL, ESCAPED = r"<(\\*)\|", r"<\\(\\*)\|"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, CONTROL, r"<\\$1|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, ESCAPED, "<$1|")


def chat_examples(turns: DataFrame) -> DataFrame:
    """Every turn as written, and for assistant turns the example that it ends.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; null roles and
    texts are empty.  Turns are read by ``turn``, nulls first, ties by what is
    written.  Returns ``conv_id``, ``place`` (from 1), ``written``, ``example``,
    ``context_chars``, ``reply_chars`` and ``last``.  An example is all that is
    written up to its reply and the reply's end mark: its first ``context_chars``
    characters are the context, the next ``reply_chars`` are the reply, the only
    part to train on.  These are null for other turns, except that the ``last``
    turn of a conversation always has an example; without a reply nothing in it
    is trained on.
    """
    role, text = F.url_encode(F.coalesce("role", F.lit(""))), escaped(F.coalesce("text", F.lit("")))
    head = F.concat(F.lit(OPEN), role, F.lit(CLOSE))
    written = turns.select(F.col("conv_id").cast("long").alias("conv_id"), "turn", F.concat(head, text, F.lit(END)).alias("written"),
                           F.when(F.col("role") == "assistant", F.length(head)).alias("head_chars"))
    order = Window.partitionBy("conv_id").orderBy("turn", "written")
    placed = written.select("conv_id", F.row_number().over(order).alias("place"), "written", "head_chars",
                            F.collect_list("written").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("upto"),
                            F.lead("written").over(order).isNull().alias("last"))
    reply_chars = F.length("written") - F.col("head_chars") - len(END)
    return (placed.withColumn("example", F.when(F.col("head_chars").isNotNull() | F.col("last"), F.array_join("upto", "")))
            .select("conv_id", "place", "written", "example", (F.length("example") - len(END) - reply_chars).cast("long").alias("context_chars"),
                    reply_chars.alias("reply_chars"), "last"))


def reply_of(examples: DataFrame) -> Column:
    """The part of each example that is trained on, as written."""
    return F.substring(examples["example"], examples["context_chars"].cast("int") + 1, examples["reply_chars"])


def written_out(examples: DataFrame) -> DataFrame:
    """Examples to train on: ``conv_id``, ``place``, ``context`` and ``reply``, as written."""
    return examples.where("reply_chars is not null").select(
        "conv_id", "place", F.substring("example", F.lit(1), F.col("context_chars").cast("int")).alias("context"), reply_of(examples).alias("reply"))


def role_of(written: Column) -> Column:
    return F.url_decode(F.substring(written, F.lit(len(OPEN) + 1), F.instr(written, F.lit(CLOSE)) - 1 - len(OPEN)))


def text_of(written: Column) -> Column:
    head = F.instr(written, F.lit(CLOSE)) + len(CLOSE)
    return unescaped(F.substring(written, head, F.length(written) - head + 1 - len(END)))


def read_turns(examples: DataFrame) -> DataFrame:
    """Read ``role``, ``text`` and ``reply`` (what is trained on, else null) back from written turns."""
    return examples.withColumns({"role": role_of(F.col("written")), "text": text_of(F.col("written")), "reply": unescaped(reply_of(examples))})


def chat_report(turns: DataFrame) -> DataFrame:
    """What the written examples hold, read back: one row per conversation.

    ``n_turns`` and ``turns_sha256`` cover all turns (role, line end, text,
    line end), read from the conversation's last example; ``loss_chars`` and
    ``loss_sha256`` the text that is trained on, from every example's reply;
    ``n_examples`` those with a reply, and ``formatted_chars`` the characters of
    all examples.
    """
    # Dealt out by conversation here, the turns stay so through the windows.
    examples = chat_examples(turns.withColumn("conv_id", F.col("conv_id").cast("long")).repartition("conv_id")).where("example is not null")
    # No text holds an end mark, so these are the turns, each without its own.
    said = F.when(F.col("last"), F.array_remove(F.split("example", END.replace("|", r"\|")), ""))
    read = examples.select("conv_id", "place", F.length("example").cast("long").alias("chars"), unescaped(reply_of(examples)).alias("reply"),
                           F.transform(said, lambda turn: F.concat(turn, F.lit(END))).alias("said"))
    lines = F.transform("said", lambda turn: F.concat(role_of(turn), F.lit("\n"), text_of(turn), F.lit("\n")))
    replies = F.sort_array(F.collect_list(F.when(F.col("reply").isNotNull(), F.struct("place", "reply"))))
    whole = (read.select("conv_id", "place", "chars", "reply", F.when(F.col("said").isNotNull(), F.size("said")).cast("long").alias("turns"),
                         F.sha2(F.array_join(lines, ""), 256).alias("sha256"))
             .groupBy("conv_id").agg(F.max("turns").alias("n_turns"), F.max("sha256").alias("turns_sha256"), F.count("reply").alias("n_examples"),
                                     F.sum("chars").alias("formatted_chars"), F.array_join(F.transform(replies, lambda x: x["reply"]), "").alias("loss")))
    return whole.select("conv_id", "n_turns", "turns_sha256", F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
                        "n_examples", "formatted_chars")
