"""Chat transcripts as training text, from turns made of typed content parts.

A turn is written as ``<|start|>role``, its parts and ``<|end|>``.  A text part
is ``<|text|>`` and the text; an image, audio or document part is one
placeholder such as ``<|image|>``.  In roles and texts every ``<|`` becomes
``<||``.  No control string begins so, hence the transcript can be read back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ATTACHMENTS = ["image", "audio", "document"]
PARTS = "array<struct<type:string,text:string,reference:string,tokens:bigint>>"
CONTROL = r"<\|(?:text|image|audio|document|end)\|>"


def _escaped(text: Column) -> Column:
    return F.replace(F.coalesce(text, F.lit("")), F.lit("<|"), F.lit("<||"))


def _plain(text: Column) -> Column:
    return F.replace(text, F.lit("<||"), F.lit("<|"))


def text_parts(text: Column) -> Column:
    """A turn's text as its only content part."""
    part = F.struct(
        F.lit("text").alias("type"), text.alias("text"), F.lit(None).alias("reference"), F.lit(None).alias("tokens")
    )
    return F.array(part).cast(PARTS)


def _segments(turn: Column) -> Column:
    """A turn as pieces of transcript, each with whether the loss covers it."""

    def piece(text: Column, loss: Column | bool = False) -> Column:
        return F.struct(text.alias("text"), (loss if isinstance(loss, Column) else F.lit(loss)).alias("loss"))

    def visit(part: Column) -> Column:
        is_text = ~F.coalesce(part["type"].isin(ATTACHMENTS), F.lit(False))
        mark = F.when(is_text, F.lit("text")).otherwise(part["type"])
        return F.array(
            piece(F.concat(F.lit("<|"), mark, F.lit("|>"))),
            piece(F.when(is_text, _escaped(part["text"])).otherwise(""), is_text & (F.coalesce(turn["role"], F.lit("")) == "assistant")),
        )

    return F.concat(
        F.array(piece(F.concat(F.lit("<|start|>"), _escaped(turn["role"])))),
        F.flatten(F.transform(F.coalesce(turn["parts"], F.array().cast(PARTS)), visit)),
        F.array(piece(F.lit("<|end|>"))),
    )


def format_conversations(turns: DataFrame) -> DataFrame:
    """Write each conversation of ``turns`` (``conv_id``, ``turn``, ``role``, ``parts``) as one transcript.

    Returns, per ``conv_id``:

    * ``formatted``: the transcript, turns in order of ``turn``; equal turn
      numbers go by role and content, a null number comes first, and repeated
      rows stay;
    * ``loss``: start and length, in code points, of each stretch that an
      assistant wrote;
    * ``attachments``: turn, type, reference and token count of each
      placeholder, in order;
    * ``attachment_tokens``: how many tokens the placeholders expand to.

    A null role or text counts as empty; a part of unknown type is text.
    """
    gathered = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("turn", "role", "parts"))).alias("turns"))
    attachments = F.flatten(
        F.transform(
            "turns",
            lambda t: F.transform(
                F.filter(F.coalesce(t["parts"], F.array().cast(PARTS)), lambda p: p["type"].isin(ATTACHMENTS)),
                lambda p: F.struct(t["turn"], p["type"], p["reference"], F.coalesce(p["tokens"], F.lit(0)).alias("tokens")),
            ),
        )
    )
    empty = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("loss"))

    def advance(state: Column, segment: Column) -> Column:
        size = F.length(segment["text"])
        covered = F.struct(state["at"].alias("start"), size.alias("length"))
        return F.struct(
            (state["at"] + size).alias("at"),
            F.when(segment["loss"], F.concat(state["loss"], F.array(covered))).otherwise(state["loss"]).alias("loss"),
        )

    return (
        gathered.select("conv_id", F.flatten(F.transform("turns", _segments)).alias("segments"), attachments.alias("attachments"))
        .select(
            "conv_id",
            F.array_join(F.transform("segments", lambda s: s["text"]), "").alias("formatted"),
            F.aggregate("segments", empty, advance)["loss"].alias("loss"),
            "attachments",
            F.aggregate("attachments", F.lit(0).cast("long"), lambda n, a: n + a["tokens"]).alias("attachment_tokens"),
        )
    )


def read_turns(formatted: Column) -> Column:
    """Role and text of each turn of a transcript, texts of a turn joined."""

    def read(turn: Column) -> Column:
        found = F.split(turn, CONTROL, -1)
        texts = F.transform(F.slice(found, 2, F.greatest(F.size(found) - 1, F.lit(0))), _plain)
        return F.struct(_plain(found[0]).alias("role"), F.array_join(texts, "").alias("text"))

    starts = F.split(formatted, r"<\|start\|>", -1)
    return F.transform(F.slice(starts, 2, F.size(starts) - 1), read)


def read_loss(formatted: Column, loss: Column) -> Column:
    """The text that the loss mask covers, as the assistant wrote it."""
    return F.array_join(F.transform(loss, lambda s: _plain(F.substring(formatted, s["start"] + 1, s["length"]))), "")


def transcript_digests(turns: DataFrame) -> DataFrame:
    """Format plain-text turns (``conv_id``, ``turn``, ``role``, ``text``) and digest what is read back from the transcripts."""
    parts = turns.select("conv_id", "turn", "role", text_parts(F.col("text")).alias("parts"))
    read = format_conversations(parts).select(
        "conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"),
        read_loss(F.col("formatted"), F.col("loss")).alias("learned"),
    )
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(lines, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
