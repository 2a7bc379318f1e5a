"""Turn pairs of a preferred and a rejected conversation into examples for preference training.

The turns that both conversations begin with are rendered once, as the prompt.  What follows is
rendered for each of the two, with a mask that tells which characters the assistant wrote and so
which ones count in training.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A turn as text: its role, then what was said and an end mark.
ROLE_FORM = "<|{role}|>\n"
TURN_END = "<|end|>\n"


def preference_examples(chosen: DataFrame, rejected: DataFrame, learned_role: str = "assistant") -> DataFrame:
    """An example for every conv_id found in both tables of turns (conv_id, turn, role, text).

    Returns conv_id, shared_turns, prompt, chosen, rejected, chosen_mask and rejected_mask.  A mask is
    a list of spans (start, end) of its completion: the texts of ``learned_role`` with their end
    marks.  The prompt is the longest common beginning in whole turns.  Where one conversation ends
    there, its completion is empty.

    Turns are taken in order of ``turn``, a null one first; rows that repeat a turn exactly count once,
    and different rows of one turn follow each other by role and text.  Null roles and texts are empty.
    Turns without a conv_id belong to no conversation.  Other columns are ignored.
    """
    both = _conversations(chosen, "a").join(_conversations(rejected, "b"), "conv_id")
    shorter = F.least(F.size("a"), F.size("b"))
    places = F.when(shorter > 0, F.sequence(F.lit(1), shorter))
    differing = F.filter(places, lambda n: ~(_said(F.element_at("a", n)).eqNullSafe(_said(F.element_at("b", n)))))
    shared = F.when(F.size(differing) > 0, F.element_at(differing, 1) - 1).otherwise(shorter)

    def completion(turns: str) -> Column:
        return _rendered(F.slice(turns, F.col("shared_turns") + 1, F.size(turns)), learned_role)

    return (both.withColumn("shared_turns", shared)
            .withColumns({"prompt": _rendered(F.slice("a", F.lit(1), F.col("shared_turns")), learned_role).text,
                          "a": completion("a"), "b": completion("b")})
            .select("conv_id", "shared_turns", "prompt",
                    F.col("a.text").alias("chosen"), F.col("b.text").alias("rejected"),
                    F.col("a.spans").alias("chosen_mask"), F.col("b.spans").alias("rejected_mask")))


def _conversations(turns: DataFrame, name: str) -> DataFrame:
    """A row for each conversation with its turns in order."""
    text = {c: F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")}
    return (turns.where("conv_id IS NOT NULL").select("conv_id", "turn", *text.values()).distinct()
            .groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("turn", "role", "text"))).alias(name)))


def _said(turn: Column) -> Column:
    return F.struct(turn.role, turn.text)


def _rendered(turns: Column, learned_role: str) -> Column:
    """The turns as one text, and the spans of it that ``learned_role`` wrote."""
    before, after = ROLE_FORM.split("{role}")
    nothing = F.struct(F.lit("").alias("text"),
                       F.array().cast("array<struct<start:int,end:int>>").alias("spans"))

    def add(done: Column, turn: Column) -> Column:
        head = F.concat(done.text, F.lit(before), turn.role, F.lit(after))
        whole = F.concat(head, turn.text, F.lit(TURN_END))
        span = F.struct(F.length(head).alias("start"), (F.length(whole) - 1).alias("end"))
        return F.struct(whole.alias("text"), F.when(turn.role == learned_role, F.concat(
            done.spans, F.array(span))).otherwise(done.spans).alias("spans"))

    return F.aggregate(turns, nothing, add)
