"""Chat formatting: conversations as one training text with a loss mask.

Every conversation becomes ``<|start|>ROLE<|body|>TEXT<|end|>`` messages, one per
line.  Neighbouring turns of one role are merged into one message and parted by
``<|more|>``.  Inside roles and texts a backslash after ``<`` defuses anything that
looks like a mark, which can be undone exactly, so no text can fake a turn.

Everything here is made of Spark's own expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, BODY, MORE, END = "<|start|>", "<|body|>", "<|more|>", "<|end|>\n"

#: Roles whose texts are learned.
TRAINED_ROLES = ("assistant",)


def escaped(text: Column) -> Column:
    r"""``<|`` becomes ``<\|``, ``<\|`` becomes ``<\\|`` and so on: no ``<|`` is left."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescaped(text: Column) -> Column:
    """The exact inverse of ``escaped``."""
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def format_conversations(turns: DataFrame, trained_roles: tuple[str, ...] = TRAINED_ROLES
                         ) -> DataFrame:
    """(conv_id, formatted, segments) per conversation.

    ``turns`` has conv_id, turn, role and text; other columns are ignored.  Turns are
    sorted by (turn, role, text), a null turn first; repeated rows stay.  A null role or
    text counts as empty; rows with a null conv_id form one conversation.

    ``segments`` cuts ``formatted`` into pieces (text, trained): joined they are the
    formatted text, and those marked ``trained`` hold the texts to learn and nothing else.

    A conversation is one row of the result, so its turns meet in one task; work and
    memory there grow in proportion to its length.
    """
    clean = lambda c: escaped(F.coalesce(F.col(c), F.lit("")))
    collected = (turns.select("conv_id", "turn", clean("role").alias("role"),
                              clean("text").alias("text"))
                 .groupBy("conv_id")
                 .agg(F.array_sort(F.collect_list(F.struct("turn", "role", "text"))).alias("t")))
    t, count = F.col("t"), F.size("t")
    # Positions where a message starts: its role differs from the one before.
    firsts = F.filter(F.sequence(F.lit(1), count), lambda i: (i == 1) | (
        F.element_at(t, i)["role"] != F.element_at(t, F.greatest(i - 1, F.lit(1)))["role"]))
    placed = collected.withColumn("first", firsts)
    first = F.col("first")
    messages = F.transform(first, lambda i, k: F.struct(
        F.element_at(t, i)["role"].alias("role"),
        F.slice(t, i, F.coalesce(F.get(first, k + 1), count + 1) - i).alias("turns")))
    trained = F.array(*map(F.lit, trained_roles)) if trained_roles else F.array().cast("array<string>")
    segment = lambda text, learn: F.struct(text.alias("text"), learn.alias("trained"))
    no = F.lit(False)
    pieces = F.flatten(F.transform(F.col("m"), lambda m: F.concat(
        F.array(segment(F.concat(F.lit(START), m["role"], F.lit(BODY)), no)),
        F.flatten(F.transform(m["turns"], lambda x, j: F.array(
            segment(F.when(j > 0, MORE).otherwise(""), no),
            segment(x["text"], F.array_contains(trained, unescaped(m["role"])))))),
        F.array(segment(F.lit(END), no)))))
    return (placed.select("conv_id", messages.alias("m"))
            .select("conv_id", pieces.alias("segments"))
            .select("conv_id", F.array_join("segments.text", "").alias("formatted"), "segments"))


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) of a formatted conversation, as they were before."""
    literal = lambda mark: mark.replace("|", r"\|")
    blocks = F.filter(F.split(formatted, literal(END)), lambda b: b != "")
    return F.flatten(F.transform(blocks, lambda b: F.transform(
        F.split(F.substring_index(b, BODY, -1), literal(MORE)),
        lambda text: F.struct(
            unescaped(F.substring_index(F.substring_index(b, BODY, 1), START, -1)).alias("role"),
            unescaped(text).alias("text")))))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Fingerprints of the formatted conversations, read back from the formatted text.

    Two versions of a chat set hold the same turns and the same learned texts exactly when
    turns_sha256 (role, newline, text, newline per turn) and loss_sha256 (the learned
    texts in order) agree.
    """
    made = format_conversations(turns)
    learned = F.array_join(F.transform(F.filter("segments", lambda s: s["trained"]),
                                       lambda s: unescaped(s["text"])), "")
    return (made.select("conv_id", read_turns(F.col("formatted")).alias("turns"),
                        learned.alias("learned"), F.length("formatted").alias("chars"))
            .select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                    F.sha2(F.array_join(F.transform("turns", lambda t: F.concat(
                        t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""), 256)
                    .alias("turns_sha256"),
                    F.length("learned").cast("long").alias("loss_chars"),
                    F.sha2("learned", 256).alias("loss_sha256"),
                    F.col("chars").cast("long").alias("formatted_chars")))
