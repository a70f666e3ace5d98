"""Mix text sources to target weights with a cap on repetition.

Every source has a weight.  Its target number of words is its share of all words by weight,
but never more than `max_epochs` times the words it has; what a capped source cannot take goes
to the others by weight, until none is above its cap (water-filling).

The documents of a source are then repeated `target / size` times: whole repetitions for every
document, and one more for a seeded fraction of them.  That fraction is drawn evenly along the
documents sorted by size, so the words taken stay close to the target even where a few long
documents hold most of a source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from saleslake.llm.text import count_words

SALTS = 64
WORKING = ["_order", "_class", "_salt", "_rank", "_before", "_rate", "_s", "_s2", "_c2", "_t2"]  # columns used on the way


def cyclic_weights(sources: DataFrame, cycle: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """Give the sources, in code-point order with null last, the weights of `cycle` in turn."""
    order = Window.orderBy(F.col("source").asc_nulls_last())
    place = (F.row_number().over(order) - 1) % len(cycle) + 1
    return sources.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in cycle]), place))


def water_fill(sources: DataFrame, max_epochs: float = 3.0) -> DataFrame:
    """Add `target` to rows of (source, source_size, weight); one row per source.

    With the sources in order of cap per weight, the first k are at their cap and the rest share
    what is left by weight.  The right k is the first at which the next source stays below its
    cap.  No words at all, or weights that are all zero, give targets of 0.
    """
    capped = sources.withColumn("cap", F.col("source_size") * F.lit(float(max_epochs)))
    order = Window.orderBy(F.expr("cap / weight").asc_nulls_last(), F.col("source").asc_nulls_last())
    before, rest = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    level = capped.withColumn("left_over", left).withColumn("weight_left", F.sum("weight").over(rest))
    level = level.withColumn("level", F.try_divide("left_over", "weight_left"))
    fits = F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.struct(F.row_number().over(order).alias("place"), "level"))
    shared = level.withColumn("fits", fits).withColumn("level", F.min("fits").over(everything)["level"]).drop("fits")
    target = F.least(F.coalesce(F.col("level") * F.col("weight"), F.col("cap")), F.col("cap"))
    return shared.withColumn("target", target).drop("cap", "left_over", "weight_left", "level")


def sized(docs: DataFrame) -> DataFrame:
    """Add `size`, the number of words of `text`."""
    return docs.withColumn("size", count_words(F.col("text")))


def mix(docs: DataFrame, key: Column | None = None, max_epochs: float = 3.0, seed: int = 17) -> DataFrame:
    """Add `source_size`, `target` and `repeats` to rows that have `doc_id`, `source` and `size`.

    `repeats` is how often the mixture takes the document, 0 for one that it leaves out.  All
    rows stay.  Null sources form one source of their own; repeated rows are rows like any other;
    documents without words are taken 0 times or more without adding words.  The same rows and
    seed give the same choice however they are partitioned.  `key` is what the seeded order of
    equally long documents hangs on (`doc_id` unless given).  Columns that already have the names
    of added ones are replaced; other columns stay, but for those named in `WORKING`.
    """
    docs = docs.drop("source_size", "target", "repeats", *WORKING)
    key = F.col("doc_id") if key is None else key
    sources = docs.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("_n"))
    targets = water_fill(cyclic_weights(sources), max_epochs).select(
        F.col("source").alias("_s"), "source_size", "target",
        F.least(F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0)), F.lit(float(max_epochs))).alias("_rate"),
    )

    # Rank a source's documents by size without gathering the source: count the documents of each
    # (size class, salt), place those counts one after the other, and rank within them.
    drawn = docs.withColumn("_order", F.xxhash64(F.lit(seed), key)).withColumns({
        "_class": F.floor(F.log2(F.col("size") + 1) * 8).cast("int"), "_salt": F.pmod("_order", F.lit(SALTS)).cast("int"),
    })
    strata = drawn.groupBy("source", "_class", "_salt").agg(F.count(F.lit(1)).alias("_n"))
    along = Window.partitionBy("source").orderBy("_class", "_salt").rowsBetween(Window.unboundedPreceding, -1)
    strata = strata.select(
        F.col("source").alias("_s2"), F.col("_class").alias("_c2"), F.col("_salt").alias("_t2"),
        F.coalesce(F.sum("_n").over(along), F.lit(0)).alias("_before"),
    )
    within = Window.partitionBy("source", "_class", "_salt").orderBy("size", "_order", "doc_id")
    ranked = drawn.withColumn("_rank", F.row_number().over(within))
    placed = ranked.join(strata, F.col("source").eqNullSafe(F.col("_s2")) & (F.col("_class") == F.col("_c2")) & (F.col("_salt") == F.col("_t2")))
    placed = placed.join(targets, F.col("source").eqNullSafe(F.col("_s")))

    whole = F.floor("_rate")
    part = F.col("_rate") - whole
    start = F.pmod(F.xxhash64(F.lit(seed), F.col("source")), F.lit(1_000_003)) / F.lit(1_000_003.0)
    place = F.col("_before") + F.col("_rank")
    extra = F.floor(place * part + start) - F.floor((place - 1) * part + start)
    return placed.withColumn("repeats", (whole + extra).cast("long")).drop(*WORKING)


def repeat(mixed: DataFrame) -> DataFrame:
    """Turn `repeats` into that many rows each; documents taken 0 times go."""
    taken = mixed.where("repeats > 0")
    return taken.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("repeats").cast("int")))).drop("_copy", "repeats")
