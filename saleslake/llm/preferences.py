"""Turn pairs of conversations into preference examples for training.

The turns that a chosen and a rejected conversation share from the start are rendered once, as
the prompt; what follows in each is its completion.  A completion comes with a mask: the spans
of characters, in the completion, that the assistant wrote and that count for the loss.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _header(turn: Column) -> Column:
    return F.concat(F.lit("<|"), turn["role"], F.lit("|>\n"))


def _render(turns: Column) -> Column:
    """Role header, text and an end mark for each turn."""
    return F.array_join(F.transform(turns, lambda t: F.concat(_header(t), t["text"], F.lit("<|end|>\n"))), "")


def _mask(turns: Column) -> Column:
    """The assistant's spans in `_render(turns)`: text and end mark, ends exclusive."""
    span = lambda start, end: F.struct(start.cast("long").alias("start"), end.cast("long").alias("end"))
    no_spans = F.array().cast("array<struct<start: bigint, end: bigint>>")

    def step(so_far: Column, turn: Column) -> Column:
        start = so_far["at"] + F.length(_header(turn))
        end = start + F.length(turn["text"]) + len("<|end|>")
        spans = F.when(turn["role"] == "assistant", F.concat(so_far["spans"], F.array(span(start, end)))).otherwise(so_far["spans"])
        return F.struct((end + 1).cast("long").alias("at"), spans.alias("spans"))

    return F.aggregate(turns, F.struct(F.lit(0).cast("long").alias("at"), no_spans.alias("spans")), step, lambda so_far: so_far["spans"])


def format_preferences(turns: DataFrame) -> DataFrame:
    """One row per pair from rows of (pair_id, side, turn, role, text); side: chosen or rejected.

    Returns pair_id, n_shared (turns in the prompt), prompt, chosen, rejected, chosen_mask and
    rejected_mask.  Turns stand in order of `turn`, null first.  Repeated rows count once; of
    different rows for one turn all stay, by role and text.  A null role or text is rendered as
    an empty one.  A side without turns, or two equal sides, give empty completions.  Rows with
    another side are ignored; other columns are not carried.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    side = lambda name: F.array_sort(F.collect_set(F.when(F.col("side") == name, turn))).alias(name)
    pairs = turns.where(F.col("side").isin("chosen", "rejected")).groupBy("pair_id").agg(side("chosen"), side("rejected"))
    shorter = F.least(F.size("chosen"), F.size("rejected"))
    unequal = lambda x, i: F.when((i < shorter) & (x != F.get("rejected", i)), i)
    first = F.array_min(F.filter(F.transform("chosen", unequal), lambda i: i.isNotNull()))
    pairs = pairs.withColumn("n_shared", F.coalesce(first, shorter))
    rest = lambda name: F.slice(F.col(name), F.col("n_shared") + 1, F.greatest(F.size(name) - F.col("n_shared"), F.lit(0)))
    pairs = pairs.select("pair_id", "n_shared", F.slice("chosen", F.lit(1), F.col("n_shared")).alias("shared"), rest("chosen").alias("c"), rest("rejected").alias("r"))
    return pairs.select(
        "pair_id", "n_shared", _render(F.col("shared")).alias("prompt"), _render(F.col("c")).alias("chosen"), _render(F.col("r")).alias("rejected"),
        _mask(F.col("c")).alias("chosen_mask"), _mask(F.col("r")).alias("rejected_mask"),
    )
