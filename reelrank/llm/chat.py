"""Chat training examples from dialogues between several speakers.

Every dialogue is rendered once per participant: that participant speaks as the assistant and is learned
from, all others appear as named users, and system turns stay system turns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.llm.pii import running_total
from reelrank.llm.text import let, text_or_empty
from reelrank.operators.ranking import rank_within_groups

PART = 64  # turns of a dialogue in one example


def escape_markers(text: Column) -> Column:
    """``text`` in which no turn can begin or end: ``<|`` becomes ``<\\|``, and one more backslash is added to any there.

    Taking one backslash out of every ``<\\|`` gives the text back.
    """
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def _turn_start(role: Column, name: Column) -> Column:
    return F.concat(F.lit("<|"), role, F.coalesce(F.concat(F.lit(" name="), name), F.lit("")), F.lit("|>\n"))


def rotate_perspectives(turns: DataFrame, part: int = PART) -> DataFrame:
    """Training examples (conv_id, perspective, part, text, masks, n_turns) for all participants.

    ``turns`` has conv_id, turn, role (the speaker's name, or ``system``) and text.  ``masks`` lists the
    [start, end) ranges of ``text``, in code points, that the perspective's speaker said, end marker
    included: these are to be learned.  Long dialogues go on in further parts, ``part`` turns each.
    Every participant gets every part, also those in which they are silent, and each part begins with the
    system turns of the parts before it; ``n_turns`` leaves these repetitions out.

    Markers inside texts are escaped (``escape_markers``), and ``<``, ``|``, ``>`` and line breaks in speakers' names
    become ``_``, so nothing a speaker says or is called can pass for another turn.

    Repeated rows count once.  A null role is a speaker named ``unknown``, a null text an empty turn, and
    turns without a number come first.  Turns with equal numbers are ordered by speaker and text.  Turns without
    a conv_id are taken as one dialogue.  Dialogues with system turns only, and empty tables, give no rows.
    """
    said = turns.select(
        F.struct("conv_id").alias("dialogue"), F.col("turn").cast("long").alias("turn"),
        F.translate(F.coalesce("role", F.lit("unknown")), "<|>\r\n", "_____").alias("speaker"), escape_markers(text_or_empty()).alias("text")).distinct()
    # a struct, as a null key would match nothing
    ranked = rank_within_groups(said, "dialogue", [F.col("turn"), F.col("speaker"), F.col("text")], "place")
    placed = ranked.withColumn("part", F.floor((F.col("place") - 1) / part).cast("long"))
    turn, system = F.struct("place", "part", "speaker", "text"), F.col("speaker") == "system"
    parts = placed.groupBy("dialogue", "part").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    shared = placed.groupBy("dialogue").agg(
        F.collect_set(F.when(~system, F.col("speaker"))).alias("speakers"), F.array_sort(F.collect_list(F.when(system, turn))).alias("system"))
    dialogues = parts.join(shared, "dialogue")

    def segment(turn: Column, who: Column) -> Column:
        own, system = turn["speaker"] == who, turn["speaker"] == "system"
        head = F.when(system, _turn_start(F.lit("system"), F.lit(None).cast("string"))).when(
            own, _turn_start(F.lit("assistant"), F.lit(None).cast("string"))).otherwise(_turn_start(F.lit("user"), turn["speaker"]))
        return F.struct(own.alias("own"), F.length(head).alias("head"), F.concat(head, turn["text"], F.lit("<|end|>\n")).alias("text"))

    def render(segments: Column) -> Column:
        ends = running_total(F.transform(segments, lambda s: F.length(s["text"])))
        ranges = F.zip_with(segments, ends, lambda s, end: F.struct(
            s["own"].alias("own"), (end - F.length(s["text"]) + s["head"]).alias("start"), (end - 1).alias("end")))
        return F.struct(F.array_join(F.transform(segments, lambda s: s["text"]), "").alias("text"),
                        F.transform(F.filter(ranges, lambda r: r["own"]), lambda r: F.struct(r["start"].alias("start"), r["end"].alias("end"))).alias("masks"))

    views = dialogues.withColumn("perspective", F.explode("speakers"))
    shown = F.concat(F.filter("system", lambda t: t["part"] < F.col("part")), "turns")
    rendered = let(F.transform(shown, lambda t: segment(t, F.col("perspective"))), render)
    return (views.select("dialogue.conv_id", "perspective", "part", rendered.alias("r"), F.size("turns").cast("long").alias("n_turns"))
            .select("conv_id", "perspective", "part", "r.text", "r.masks", "n_turns"))
