"""Dialogues rendered once from the point of view of every participant.

For each speaker of a conversation the whole dialogue is written out with that speaker as the
assistant and everyone else as users under their names. Only the assistant's words are to be
learned; their places are given as character spans, so one conversation trains a model to play
each of its parts. System turns are instructions: they open every rendering as they are and no
perspective is made for them.

A turn is written as ``<|role name|>`` (the name only for users), a line break, the text,
``<|end|>`` and a line break. The learned span of an assistant's turn is its text and the end
mark. Marks that a text itself contains are broken up, so a text cannot open or close a turn.

Long conversations come in parts of ``part_turns`` turns, whatever their turn numbers; the parts of
a perspective, in order of ``part``, are its dialogue, and no row grows with the conversation.

Nulls, ties and repeats: a null or empty speaker is called ``unknown``; a null text is empty; a
null turn number comes before all others; rows with the same turn number follow each other in
the order of speaker and text; a conversation of system turns alone has no rendering; rows with
a null conversation id form one conversation; an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hashtide.session import materialize

PART_TURNS = 256
# Characters of a text that decide which task sorts it; the driver sees a sample of them.
SORTED_CHARACTERS = 250
END = "<|end|>"


def _message(role: Column, name: Column | None, text: Column) -> tuple[Column, Column]:
    """A turn's opening mark and its text with the end mark."""
    opening = F.concat(F.lit("<|"), role, *([F.lit(" "), name] if name is not None else []), F.lit("|>\n"))
    return opening, F.concat(text, F.lit(END))


def _plain(text: Column) -> Column:
    return F.replace(text, F.lit("<|"), F.lit("< |"))


def _numbered(turns: DataFrame) -> DataFrame:
    """Each distinct turn once, with its ``copies`` and how many turns of its conversation come
    before it (``first``).

    Tasks sort ranges of turns, so a conversation of any length is shared among them, and what
    earlier tasks hold of it is added.
    """
    distinct = turns.groupBy(*turns.columns).agg(F.count("*").alias("copies"))
    dealt = distinct.repartitionByRange(
        "conv_id", "turn", "speaker", F.substring("text", 1, SORTED_CHARACTERS)
    ).withColumn("task", F.spark_partition_id())
    within = Window.partitionBy("task", "conv_id").orderBy("turn", "speaker", "text").rowsBetween(Window.unboundedPreceding, 0)
    sorted_turns = materialize(dealt.withColumn("first", F.sum("copies").over(within) - F.col("copies")))
    before = Window.partitionBy("conv_id").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    # Only the first conversation of a task can have begun in an earlier one.
    begun = (
        sorted_turns.groupBy("task", "conv_id").agg(F.sum("copies").alias("turns"))
        .select(F.struct("task", "conv_id").alias("at"), F.sum("turns").over(before).alias("earlier"))
        .where("earlier > 0")
    )
    return (
        sorted_turns.join(F.broadcast(begun), F.struct("task", "conv_id") == F.col("at"), "left")
        .withColumn("first", F.col("first") + F.coalesce("earlier", F.lit(0)))
        .drop("task", "at", "earlier")
    )


def render_perspectives(
    conversations: DataFrame,
    conversation: str = "conv_id",
    turn: str = "turn",
    speaker: str = "role",
    text: str = "text",
    part_turns: int = PART_TURNS,
) -> DataFrame:
    """One row per conversation, perspective and part: ``conv_id, perspective, part`` (from 0),
    ``turns, text`` and ``learned``, an array of (start, end) in characters."""
    name = F.coalesce(F.nullif(F.trim(F.col(f"`{speaker}`")), F.lit("")), F.lit("unknown"))
    turns = conversations.select(
        F.col(f"`{conversation}`").alias("conv_id"),
        F.coalesce(F.col(f"`{turn}`").cast("long"), F.lit(-1)).alias("turn"),
        _plain(name).alias("speaker"),
        _plain(F.coalesce(F.col(f"`{text}`"), F.lit(""))).alias("text"),
    )
    numbered = _numbered(turns)
    end = F.col("first") + F.col("copies")
    held_by = F.sequence(F.floor(F.col("first") / part_turns), F.floor((end - 1) / part_turns))
    start = F.col("part") * part_turns
    copies = F.least(end, start + part_turns) - F.greatest("first", start)
    parts = (
        numbered.withColumn("part", F.explode(held_by))
        .groupBy("conv_id", "part")
        .agg(F.sort_array(F.collect_list(F.struct("turn", "speaker", "text", copies.cast("int").alias("copies")))).alias("said"))
        .withColumn("said", F.flatten(F.transform("said", lambda s: F.array_repeat(s, s["copies"]))))
    )
    people = (
        numbered.where(F.col("speaker") != "system").select("conv_id", F.col("speaker").alias("perspective")).distinct()
        .withColumnRenamed("conv_id", "of")
    )
    views = parts.join(people, F.col("conv_id").eqNullSafe(F.col("of"))).drop("of")

    def rendered(said: Column) -> Column:
        system = _message(F.lit("system"), None, said["text"])
        own = _message(F.lit("assistant"), None, said["text"])
        other = _message(F.lit("user"), said["speaker"], said["text"])
        is_system, is_own = said["speaker"] == "system", said["speaker"] == F.col("perspective")
        return F.struct(
            F.when(is_system, system[0]).when(is_own, own[0]).otherwise(other[0]).alias("opening"),
            own[1].alias("body"),
            is_own.alias("own"),
        )

    def place(state: Column, message: Column) -> Column:
        start = state["at"] + F.length(message["opening"])
        end = start + F.length(message["body"])
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        return F.struct(
            (end + 1).alias("at"),
            F.when(message["own"], F.concat(state["learned"], span)).otherwise(state["learned"]).alias("learned"),
        )

    empty = F.struct(F.lit(0).alias("at"), F.expr("cast(array() as array<struct<start:int,end:int>>)").alias("learned"))
    return views.withColumn("messages", F.transform("said", rendered)).select(
        "conv_id",
        "perspective",
        "part",
        F.size("said").alias("turns"),
        F.array_join(F.transform("messages", lambda m: F.concat(m["opening"], m["body"], F.lit("\n"))), "").alias("text"),
        F.aggregate("messages", empty, place, lambda end: end["learned"]).alias("learned"),
    )
