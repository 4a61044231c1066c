r"""Chat training examples: one per assistant turn, with all earlier turns as context and only that reply trained.

A turn is written as ``<turn><role>user</role>``, a line break, its text, ``</turn>`` and a line break. Where a
role or text holds one of the four tags, a backslash is put after the ``<``; one that has backslashes there gets
one more, so escaping can be undone. Everything is built-in DataFrame functions, with one shuffle of the turns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN_START = "<turn><role>"
TEXT_START = "</role>\n"
TURN_END = "</turn>\n"
TRAINED_ROLE = "assistant"

_BEFORE_TAG_NAME = r"(?=\\*+/?(?:turn|role)>)"


def escape(text: Column) -> Column:
    """A text in which no tag of the template occurs."""
    return F.regexp_replace(text, f"<{_BEFORE_TAG_NAME}", r"<\\")


def unescape(text: Column) -> Column:
    """The inverse of :func:`escape`."""
    return F.regexp_replace(text, rf"<\\{_BEFORE_TAG_NAME}", "<")


def parse_turns(example: Column) -> Column:
    """The turns of a formatted text, as an array of structs of the original ``role`` and ``text``."""

    def parse(turn: Column) -> Column:
        role = F.substr(
            F.substring_index(turn, TEXT_START, 1), F.lit(len(TURN_START) + 1)
        )
        return F.struct(
            unescape(role).alias("role"),
            unescape(F.substring_index(turn, TEXT_START, -1)).alias("text"),
        )

    return F.transform(F.array_remove(F.split(example, TURN_END), ""), parse)


def extract_trained_text() -> Column:
    """The original of the text under an example's loss mask."""
    return unescape(F.substr("text", F.col("loss_start") + 1, F.col("loss_length")))


def build_prefix_examples(turns: DataFrame, keep_unanswered: bool = True) -> DataFrame:
    """Expand ``turns (conv_id, turn, role, text)`` into ``conv_id, n_turns, text, loss_start, loss_length, is_whole``.

    An example holds the first ``n_turns`` turns and ends with an assistant's. Its loss mask is that reply's
    escaped text: ``loss_length`` code points from ``loss_start``, counted from 0. ``is_whole`` marks the example
    with every turn. With ``keep_unanswered``, a conversation that ends otherwise gets such an example too, with an
    empty mask, so that no turn is lost.

    Turns are ordered by ``turn``, nulls last, and ties by role and text. Repeated rows are repeated turns. A null
    role or text is empty, and rows without a ``conv_id`` form one conversation. Other columns are ignored, and no
    rows give no rows. An example is one value, so a conversation must fit in a task; its examples are cut from one
    transcript, one at a time, and are never held together or shuffled.
    """
    role, text = (F.coalesce(name, F.lit("")) for name in ("role", "text"))
    rendered = turns.select(
        "conv_id",
        "turn",
        (role == TRAINED_ROLE).alias("is_trained"),
        F.concat(F.lit(TURN_START), escape(role), F.lit(TEXT_START)).alias("head"),
        escape(text).alias("body"),
    )
    so_far = Window.partitionBy("conv_id").orderBy(
        F.asc_nulls_last("turn"), "head", "body"
    )
    so_far = so_far.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = rendered.withColumn(
        "piece", F.concat("head", "body", F.lit(TURN_END))
    ).select(
        "conv_id",
        "is_trained",
        "piece",
        F.when(F.col("is_trained"), F.length("body")).otherwise(0).alias("loss_length"),
        F.row_number().over(so_far).alias("n_turns"),
        F.sum(F.length("piece")).over(so_far).cast("int").alias("end"),
    )
    cut = F.struct("n_turns", "end", "loss_length", "is_trained")
    conversations = placed.groupBy("conv_id").agg(
        F.array_join(
            F.sort_array(F.collect_list(F.struct("n_turns", "piece")))["piece"], ""
        ).alias("transcript"),
        F.max("n_turns").alias("all_turns"),
        F.collect_list(cut).alias("cuts"),
    )

    def makes_example(cut: Column) -> Column:
        return cut["is_trained"] | (
            (cut["n_turns"] == F.col("all_turns")) & keep_unanswered
        )

    return conversations.select("*", F.inline(F.filter("cuts", makes_example))).select(
        "conv_id",
        "n_turns",
        F.left("transcript", "end").alias("text"),
        (F.col("end") - len(TURN_END) - F.col("loss_length")).alias("loss_start"),
        "loss_length",
        (F.col("n_turns") == F.col("all_turns")).alias("is_whole"),
    )


def audit_examples(examples: DataFrame) -> DataFrame:
    """Audit examples from their texts and masks alone: one row per conversation, to compare with its source.

    ``n_turns`` and ``turns_sha256`` (of role, line break, text, line break per turn) describe the whole example.
    ``loss_chars`` and ``loss_sha256`` describe all trained text in order, and ``formatted_chars`` all examples.
    """
    line_break, turns = F.lit("\n"), F.col("turns")
    listing = F.array_join(
        F.transform(
            turns, lambda turn: F.concat(turn.role, line_break, turn.text, line_break)
        ),
        "",
    )
    summary = F.struct(
        F.array_size(turns).alias("parsed_turns"),
        F.sha2(listing, 256).alias("turns_sha256"),
        extract_trained_text().alias("reply"),
        F.length("text").alias("length"),
    )
    return (
        examples.withColumn(
            "turns", F.when(F.col("is_whole"), parse_turns(F.col("text")))
        )
        # As a generator, the summary is not merged into the aggregate, which would then buffer whole examples.
        .select("conv_id", "n_turns", F.inline(F.array(summary)))
        .groupBy("conv_id")
        .agg(
            F.max("parsed_turns").cast("bigint").alias("parsed_turns"),
            F.max("turns_sha256").alias("turns_sha256"),
            F.array_join(
                F.sort_array(F.collect_list(F.struct("n_turns", "reply")))["reply"], ""
            ).alias("trained"),
            F.sum("length").alias("formatted_chars"),
        )
        .selectExpr(
            "conv_id",
            "parsed_turns AS n_turns",
            "turns_sha256",
            "bigint(length(trained)) AS loss_chars",
            "sha2(trained, 256) AS loss_sha256",
            "formatted_chars",
        )
    )
