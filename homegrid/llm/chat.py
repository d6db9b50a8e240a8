"""Training dialogues from the view of every participant.

A dialogue is rendered once per participant: that speaker's turns become the assistant's, all
others are users with their names, and only the assistant's words are to be learned. Narrators
(system turns) keep their role in every view.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NARRATORS = ("system",)
START, END = "<|im_start|>", "<|im_end|>"
#: A longer dialogue is rendered in parts of so many turn numbers, so that no task holds it whole.
PART_TURNS = 200


def _plain(text: Column) -> Column:
    """Text in which no control marker can be mistaken for one of ours."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"<\|(im_start|im_end)\|>", "< |$1| >")


def _render(turn: Column, speaker: Column) -> Column:
    """The segments of one turn as ``speaker`` sees it: its header, its words and its end."""
    role, own = turn["role"], turn["role"].eqNullSafe(speaker)
    name = F.regexp_replace(_plain(role), r"\s+", "_")
    label = (
        F.when(own, F.lit("assistant"))
        .when(role.isin(*NARRATORS), role)
        .when(role.isNull() | name.isin("", "user"), F.lit("user"))
        .otherwise(F.concat(F.lit("user name="), name))
    )
    segment = lambda text, learned: F.struct(text.alias("text"), learned.alias("learned"))
    return F.array(
        segment(F.concat(F.lit(START), label, F.lit("\n")), F.lit(False)),
        segment(F.concat(_plain(turn["text"]), F.lit(END)), own),
        segment(F.lit("\n"), F.lit(False)),
    )


def rotate_perspectives(turns: DataFrame, part_turns: int = PART_TURNS) -> DataFrame:
    """Render every dialogue of ``turns`` (conv_id, turn, role, text) for each of its participants.

    Returns conv_id, speaker, part, n_turns and ``segments``: pieces of text whose concatenation is
    the rendered dialogue, each with a flag that says whether to learn it. ``part`` numbers the
    pieces of a long dialogue, in order of turns. Turns with equal numbers are ordered by role and text, a
    null turn comes in a part of its own, without a number, and rows repeated as a whole count once.
    A null role is an unnamed user and no participant; a dialogue of narrators alone gives no row.
    """
    turns = turns.select("conv_id", "turn", "role", "text").distinct()
    part = F.floor(F.col("turn") / part_turns).alias("part")
    parts = turns.groupBy("conv_id", part).agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))
    speakers = turns.where(F.col("role").isNotNull() & ~F.col("role").isin(*NARRATORS))
    speakers = speakers.select(F.col("conv_id").alias("_conv_id"), F.col("role").alias("speaker")).distinct()
    views = parts.join(speakers, F.col("conv_id").eqNullSafe(F.col("_conv_id")))
    return views.select(
        "conv_id",
        "speaker",
        "part",
        F.size("turns").alias("n_turns"),
        F.flatten(F.transform("turns", lambda turn: _render(turn, F.col("speaker")))).alias("segments"),
    )
