"""Judge text quality by rules that are evaluated once and combined later.

`ledger` measures every document once and stores the measurements and one bit per failed rule.
A policy is a set of rules; applying one, changing it or asking what a rule costs reads only
the stored bits (`apply_policy`, `ablations`), never the texts.

A null text has no words.  Extra columns are not carried; repeated rows give repeated rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saleslake.llm.text import BLANKS, words_of

WINDOW = 5
SYMBOLS = "[#*$%&|<>]"

#: Each rule names a condition over the measurements under which a document fails it.  A rule
#: keeps its bit for good: new rules go to the end.
RULES: dict[str, str] = {
    "few_words": "n_words < 10",
    "repeated_passages": "100 * n_repeat_words > 20 * n_words",
    "symbols": "100 * n_symbols > 5 * word_chars",
    "repeated_lines": "2 * n_dup_lines > n_lines",
    "capitals": "100 * n_upper > 30 * word_chars",
    "long_words": "word_chars > 40 * n_words",
}

#: Rules by policy version.
POLICIES: dict[str, tuple[str, ...]] = {
    "minimal": ("few_words", "repeated_passages"),
    "standard": tuple(RULES),
}


def mask(rules: tuple[str, ...]) -> int:
    """The bits of some rules."""
    names = list(RULES)
    return sum(1 << names.index(rule) for rule in rules)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body(value)` with `value` computed once per row, however often the body uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _windows(words: Column) -> Column:
    """A hash of the words from each position to the fourth after it."""
    starts = F.slice(words, 1, F.greatest(F.size(words) - (WINDOW - 1), F.lit(0)))
    return F.transform(starts, lambda word, i: F.xxhash64(word, *[F.get(words, i + k) for k in range(1, WINDOW)]))


def _covered(hashes: Column) -> Column:
    """How many words lie in windows whose hash occurs twice or more."""

    def of_sorted(pairs: Column) -> Column:
        twice = F.filter(
            F.transform(pairs, lambda p, i: F.when((p["h"] == F.get(pairs, i - 1)["h"]) | (p["h"] == F.get(pairs, i + 1)["h"]), p["i"])),
            lambda at: at.isNotNull(),
        )
        start = F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).alias("total"))
        step = lambda so_far, at: F.struct(at.alias("last"), (so_far["total"] + F.least(F.lit(WINDOW), at - so_far["last"])).alias("total"))
        return F.aggregate(F.array_sort(twice), start, step, lambda so_far: so_far["total"])

    pairs = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0)).otherwise(_let(pairs, of_sorted))


def _count(text: Column, characters: str) -> Column:
    return F.length(text) - F.length(F.regexp_replace(text, characters, ""))


def measure(docs: DataFrame) -> DataFrame:
    """One row of measurements per document: doc_id and long columns."""
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.btrim(line, F.lit(BLANKS))) > 0)
    counted = _let(words_of(text), lambda words: F.struct(
        F.size(words).alias("n_words"), F.length(F.array_join(words, "")).alias("word_chars"), _let(_windows(words), _covered).alias("n_repeat_words"),
    ))
    by_line = _let(lines, lambda own: F.struct(F.size(own).alias("n_lines"), (F.size(own) - F.size(F.array_distinct(own))).alias("n_dup_lines")))
    found = docs.select(
        "doc_id", counted.alias("w"), by_line.alias("l"), _count(text, SYMBOLS).alias("n_symbols"), _count(text, "[A-Z]").alias("n_upper"),
    )
    columns = ["w.n_words", "w.word_chars", "n_symbols", "l.n_dup_lines", "w.n_repeat_words", "l.n_lines", "n_upper"]
    return found.select("doc_id", *[F.col(c).cast("long").alias(c.split(".")[-1]) for c in columns])


def ledger(docs: DataFrame) -> DataFrame:
    """The measurements of every document and `failed`, the bits of the rules that it fails."""
    measured = measure(docs)
    bits = [F.when(F.expr(condition), F.lit(1 << bit)).otherwise(F.lit(0)) for bit, condition in enumerate(RULES.values())]
    failed = bits[0]
    for bit in bits[1:]:
        failed = failed.bitwiseOR(bit)
    return measured.withColumn("failed", failed.cast("long"))


def apply_policy(entries: DataFrame, version: str = "standard") -> DataFrame:
    """Add `base_failed` (a rule of the minimal policy fails) and `kept` (none of this policy's rules does)."""
    fails = lambda policy: F.col("failed").bitwiseAND(F.lit(mask(POLICIES[policy]))) != 0
    return entries.withColumns({"base_failed": fails("minimal"), "kept": ~(fails("minimal") | fails(version))})


def ablations(entries: DataFrame, version: str = "standard") -> DataFrame:
    """Per rule of a policy: documents that fail it, and those that only this rule drops.

    The bits are first counted by their combination, of which there are few whatever the number
    of documents.
    """
    own = POLICIES[version]
    combined = entries.groupBy(F.col("failed").bitwiseAND(F.lit(mask(own))).alias("bits")).agg(F.count(F.lit(1)).alias("n"))
    rules = F.explode(F.array(*[F.struct(F.lit(rule).alias("rule"), F.lit(mask((rule,))).alias("bit")) for rule in own])).alias("r")
    split = combined.select("bits", "n", rules).select("bits", "n", "r.rule", "r.bit")
    hit = F.col("bits").bitwiseAND(F.col("bit")) != 0
    total = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0))
    return split.groupBy("rule").agg(total(hit).alias("n_failed"), total(F.col("bits") == F.col("bit")).alias("n_failed_alone"))
