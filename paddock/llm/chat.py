"""Dialogues of several parties, rendered once from each participant's side."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
#: Speakers that take no side and keep their role in every rendering.
NEUTRAL = ("system",)


def escape_marks(text: Column) -> Column:
    """Text in which nothing looks like a mark: a backslash is put between ``<`` and
    ``|``, also where some stand already, so taking one away gives the text back."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def rotate_perspectives(turns: DataFrame, part_turns: int = 1000, conversation_col: str = "conv_id",
                        turn_col: str = "turn", speaker_col: str = "role",
                        text_col: str = "text") -> DataFrame:
    """Renders every dialogue once for each participant: that speaker's turns are
    the assistant's, those of others are turns of users with their names.

    Returns one row per conversation, participant and part: conv_id,
    ``perspective`` (the speaker), ``part``, ``text`` and ``mask``, an array of
    (start, end) in code points of the text: what the assistant says, with the end
    mark, is to be learnt, the rest is context.  A part holds the turns numbered
    from ``part * part_turns`` on, so a dialogue of any length is no single group.
    The texts of a dialogue's parts, joined, are the whole dialogue.

    Equal turn numbers are ordered by speaker and text, and repeated rows stay.
    Turns without a number come first, as part -1.  A null text is empty; a null
    speaker is a user without a name and has no side of its own.  Text and names
    can't forge a turn: marks in them are escaped (see ``escape_marks``), and line
    breaks in names become spaces.
    """
    turns = turns.select(F.col(conversation_col).alias("conv_id"), F.col(turn_col).alias("turn"),
                         F.col(speaker_col).alias("speaker"),
                         escape_marks(F.coalesce(F.col(text_col), F.lit(""))).alias("said"))
    sides = (turns.where(F.col("speaker").isNotNull() & ~F.col("speaker").isin(*NEUTRAL))
             .select(F.col("conv_id").alias("of"), F.col("speaker").alias("perspective")).distinct())
    parts = (turns.groupBy("conv_id", F.coalesce(F.floor(F.col("turn") / part_turns), F.lit(-1)).alias("part"))
             .agg(F.sort_array(F.collect_list(F.struct("turn", "speaker", "said"))).alias("turns")))

    own = F.col("perspective")
    heads = F.transform("turns", lambda t: F.concat(
        F.lit(START), F.when(t["speaker"] == own, "assistant")
        .when(t["speaker"].isin(*NEUTRAL), t["speaker"])
        .when(t["speaker"].isNull(), "user")
        .otherwise(F.concat(F.lit("user name="), F.translate(escape_marks(t["speaker"]), "\n\r", "  "))), F.lit("\n")))
    bodies = F.transform("turns", lambda t: F.concat(t["said"], F.lit(END)))
    lengths = F.zip_with("heads", "turns", lambda head, t: F.struct(
        F.length(head).alias("head"), (F.length(t["said"]) + len(END)).alias("body"),
        F.coalesce(t["speaker"] == own, F.lit(False)).alias("own")))
    none = F.array().cast("array<struct<start:int,end:int>>")
    start = F.struct(F.lit(0).alias("at"), none.alias("mask"))
    spans = F.aggregate(lengths, start, lambda a, n: F.struct(
        (a["at"] + n["head"] + n["body"] + 1).alias("at"),
        F.when(n["own"], F.concat(a["mask"], F.array(F.struct(
            (a["at"] + n["head"]).alias("start"), (a["at"] + n["head"] + n["body"]).alias("end")))))
        .otherwise(a["mask"]).alias("mask")))
    text = F.array_join(F.zip_with("heads", bodies, lambda head, body: F.concat(head, body, F.lit("\n"))), "")
    return (parts.join(sides, F.col("conv_id").eqNullSafe(F.col("of"))).withColumn("heads", heads)
            .select("conv_id", "perspective", "part", text.alias("text"), spans["mask"].alias("mask")))
