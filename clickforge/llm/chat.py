"""Chat formatting for preference training.

A pair holds a chosen and a rejected conversation. The turns that both start
with are rendered once, as the prompt; what follows becomes two completions. A
completion's mask lists its stretches in order, each with its length in
characters and whether a model should learn it: only what the assistant says
counts, not the turn's header or other speakers.

Turns are ordered by number, then role and text. Null texts and roles are
rendered as empty ones. If both sides are equal, the last turn is the
completion of both; a side that ends where the other goes on has an empty
completion, and a missing side counts as empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HEADER, FOOTER = "<|{}|>\n", "<|end|>\n"
LEARNT_ROLE = "assistant"


def _header(turn: Column) -> Column:
    before, after = HEADER.split("{}")
    return F.concat(F.lit(before), turn["role"], F.lit(after))


def _rendered(turns: Column) -> Column:
    return F.array_join(F.transform(turns, lambda t: F.concat(_header(t), t["text"], F.lit(FOOTER))), "")


def _mask(turns: Column) -> Column:
    stretch = lambda length, learn: F.struct(length.cast("int").alias("length"), learn.alias("learn"))
    return F.flatten(F.transform(turns, lambda t: F.array(
        stretch(F.length(_header(t)), F.lit(False)), stretch(F.length(t["text"]) + len(FOOTER), t["role"] == LEARNT_ROLE))))


def format_preferences(turns: DataFrame) -> DataFrame:
    """Render pairs given as rows of ``pair_id``, ``chosen`` (boolean), ``turn``, ``role`` and ``text``.

    Returns ``pair_id``, ``prompt_turns``, ``prompt``, ``chosen``, ``rejected``, ``chosen_mask`` and ``rejected_mask``.
    """
    turn = F.struct("turn", *(F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text")))
    said = lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))
    side = lambda flag: F.transform(F.array_sort(F.collect_list(F.when(F.col("chosen") == flag, turn))), said)
    pairs = turns.groupBy("pair_id").agg(side(True).alias("chosen"), side(False).alias("rejected"))
    differs = F.array_position(F.zip_with("chosen", "rejected", lambda a, b: a.eqNullSafe(b)), False).cast("int")
    equal = F.greatest(F.size("chosen") - 1, F.lit(0))
    pairs = pairs.withColumn("prompt_turns", F.when(differs > 0, differs - 1).otherwise(equal))
    rest = lambda c: F.slice(c, F.col("prompt_turns") + 1, F.greatest(F.size(c), F.lit(1)))
    return pairs.select("pair_id", "prompt_turns", _rendered(F.slice("chosen", 1, F.col("prompt_turns"))).alias("prompt"),
                        *(_rendered(rest(c)).alias(c) for c in ("chosen", "rejected")), *(_mask(rest(c)).alias(f"{c}_mask") for c in ("chosen", "rejected")))
