"""Chat formatting: one training example per assistant turn, with all earlier turns as context.

A turn is written as ``<|im_start|>role\\ntext<|im_end|>\\n``. Control strings
inside roles and texts are escaped by adding a backslash (``<|`` becomes
``<\\|``, ``<\\|`` becomes ``<\\\\|``), so no text can open or close a turn and
every text can be read back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_START, TURN_END, ROLE_NEWLINE = "<|im_start|>", "<|im_end|>", "<|nl|>"


def escape(text: Column) -> Column:
    """``text`` without ``<|``: every ``<`` with backslashes and a bar gets one backslash more."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def prefix_target_examples(turns: DataFrame) -> DataFrame:
    """One example per assistant turn of ``turns`` (``conv_id, turn, role, text``).

    Returns ``conv_id, example`` (the turn's position in its conversation,
    from 0), ``n_turns`` (turns in ``text``), ``text`` (all turns up to and
    including the reply), and ``loss_start, loss_chars``: the code points of
    ``text`` that are trained on, which are the reply's text alone. A
    conversation that does not end with an assistant turn has one more row
    with all its turns and nothing to train on (``loss_chars`` is null).

    Turns are taken in order of ``turn`` (null first), then role and text;
    repeated rows are turns of their own. Null roles and texts count as empty,
    rows with a null ``conv_id`` form one conversation. Other columns are
    ignored. A conversation is one row of the result at its longest, so it has
    to fit in memory; no other group is gathered.
    """
    role = F.regexp_replace(escape(F.coalesce("role", F.lit(""))), "\n", ROLE_NEWLINE)
    text = escape(F.coalesce("text", F.lit("")))
    head = F.concat(F.lit(TURN_START), role, F.lit("\n"))
    turn = F.struct(F.col("turn"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("raw"),
                    head.alias("head"), text.alias("text"))
    conversations = (turns.select("conv_id", turn.alias("turn")).groupBy("conv_id")
                     .agg(F.sort_array(F.collect_list("turn")).alias("turns"))
                     .withColumn("written", F.transform("turns", lambda t: F.concat(t["head"], t["text"], F.lit(TURN_END + "\n")))))
    each = conversations.select("conv_id", "written", F.size("turns").alias("total"), F.posexplode("turns").alias("example", "last"))
    is_reply = F.col("last.role") == "assistant"
    before = F.array_join(F.slice("written", F.lit(1), F.col("example")), "")
    return (each.where(is_reply | (F.col("example") == F.col("total") - 1))
            .withColumn("before", before)
            .select("conv_id", "example", (F.col("example") + 1).alias("n_turns"),
                    F.concat("before", F.element_at("written", F.col("example") + 1)).alias("text"),
                    (F.char_length("before") + F.char_length("last.head")).alias("loss_start"),
                    F.when(is_reply, F.char_length("last.text")).alias("loss_chars")))


def read_turns(text: Column) -> Column:
    """The turns of a formatted text as an array of ``role, text``, unescaped."""
    marked = F.filter(F.split(text, r"<\|im_start\|>"), lambda t: t != "")

    def parse(turn: Column) -> Column:
        role = F.substring_index(turn, "\n", 1)
        said = F.substring(turn, F.char_length(role) + 2,
                           F.char_length(turn) - F.char_length(role) - len(TURN_END) - 2)
        return F.struct(unescape(F.replace(role, F.lit(ROLE_NEWLINE), F.lit("\n"))).alias("role"), unescape(said).alias("text"))

    return F.transform(marked, parse)


def conversation_digests(examples: DataFrame) -> DataFrame:
    """Per conversation, what its examples say, read back from their text.

    ``n_turns``; ``turns_sha256`` over role, line feed, text, line feed of
    every turn; ``loss_chars`` and ``loss_sha256`` over the trained texts in
    order; ``formatted_chars``, the length of the longest example.
    """
    trained = unescape(F.substring("text", F.col("loss_start") + 1, F.col("loss_chars")))
    per_conv = examples.groupBy("conv_id").agg(
        F.max_by("text", "example").alias("whole"),
        F.sort_array(F.collect_list(F.when(F.col("loss_chars").isNotNull(), F.struct("example", trained.alias("text"))))).alias("losses"))
    loss = F.array_join(F.transform("losses", lambda x: x["text"]), "")
    said = F.array_join(F.transform("read", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return (per_conv.withColumn("read", read_turns(F.col("whole"))).withColumn("loss", loss)
            .select("conv_id", F.size("read").cast("long").alias("n_turns"),
                    F.sha2(said, 256).alias("turns_sha256"),
                    F.char_length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
                    F.char_length("whole").cast("long").alias("formatted_chars")))
