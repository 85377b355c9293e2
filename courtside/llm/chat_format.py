"""Dialogues as training texts, once from the view of each speaker.

In each rendering one speaker is the assistant and all others are users known by
name; only the assistant's turns are to be learned, and their places are listed.
Long dialogues are rendered in parts that follow each other without a gap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

TURNS_PER_PART = 256
UNNAMED = "unknown"
SYSTEM = "system"


def _name(name: Column) -> Column:
    """A name that cannot end the mark it stands in."""
    return F.replace(_plain(name), F.lit("|>"), F.lit("|\\>"))


def _plain(text: Column) -> Column:
    """Text in which no turn mark can be mistaken for a real one."""
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def render_perspectives(conversations: DataFrame, conversation_column: str = "conv_id", turn_column: str = "turn",
                        speaker_column: str = "role", text_column: str = "text") -> DataFrame:
    """One row per conversation, speaker and part of at most 256 turns:
    ``conv_id, speaker, part, start, text, learned``.

    A turn reads ``<|assistant|>text<|end|>`` or ``<|user:name|>text<|end|>``.
    ``system`` speaks as itself and gets no view of its own.  ``start`` is the
    part's place in the whole rendering; ``learned`` lists begin and end, within
    the part, of the assistant's texts with their end marks.  Backslashes and
    ``<|`` inside texts and names, and ``|>`` inside names, are escaped by a backslash.  A null speaker is
    ``unknown``, a null text is empty, turns without a number come last and rows
    delivered twice count once.  A conversation in which only ``system`` speaks
    has no rendering, an empty table an empty result."""
    turns = conversations.select(
        F.col(conversation_column).alias("conv_id"), F.col(turn_column).alias("turn"),
        F.coalesce(F.col(speaker_column), F.lit(UNNAMED)).alias("by"),
        _plain(F.coalesce(F.col(text_column), F.lit(""))).alias("said")).distinct()
    part = F.coalesce(F.floor(F.col("turn") / TURNS_PER_PART), F.lit((1 << 62)))
    within = Window.partitionBy("conv_id", part).orderBy("turn", "by", "said")  # splits turns that share a number or have none
    turns = turns.withColumn("part", F.struct(part.alias("turns"), F.floor((F.row_number().over(within) - 1) / TURNS_PER_PART).alias("rows")))
    parts = turns.groupBy("conv_id", "part").agg(F.sort_array(F.collect_list(
        F.struct(F.col("turn").isNull().alias("last"), "turn", "by", "said"))).alias("turns"))
    speakers = turns.where(F.col("by") != SYSTEM).select(F.col("conv_id").alias("of"), F.col("by").alias("speaker")).distinct()

    def mark(turn: Column) -> Column:
        return (F.when(turn["by"] == F.col("speaker"), F.lit("<|assistant|>")).when(turn["by"] == SYSTEM, F.lit("<|system|>"))
                .otherwise(F.concat(F.lit("<|user:"), _name(turn["by"]), F.lit("|>"))))

    end = F.lit("<|end|>")
    seen = parts.join(speakers, F.col("conv_id").eqNullSafe(F.col("of"))).withColumn("turns", F.transform("turns", lambda t: F.struct(
        mark(t).alias("mark"), F.concat(t["said"], end).alias("said"), (t["by"] == F.col("speaker")).alias("own"))))
    places = F.aggregate("turns", F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<begin:int,end:int>>").alias("own")), lambda so_far, t: F.struct(
        (so_far["at"] + F.length(t["mark"]) + F.length(t["said"])).alias("at"),
        F.when(t["own"], F.array_append(so_far["own"], F.struct(
            (so_far["at"] + F.length(t["mark"])).alias("begin"),
            (so_far["at"] + F.length(t["mark"]) + F.length(t["said"])).alias("end")))).otherwise(so_far["own"]).alias("own")))
    rendered = seen.select("conv_id", "speaker", "part", places["own"].alias("learned"), F.array_join(
        F.transform("turns", lambda t: F.concat(t["mark"], t["said"])), "").alias("text"))
    before = Window.partitionBy("conv_id", "speaker").orderBy("part")
    return rendered.select("conv_id", "speaker", (F.row_number().over(before) - 1).alias("part"),
                           (F.sum(F.length("text").cast("long")).over(before) - F.length("text")).alias("start"), "text", "learned")
