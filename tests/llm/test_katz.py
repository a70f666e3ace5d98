"""The Katz model against a direct calculation with dictionaries, and its sums."""

from __future__ import annotations

import math
import random
import tracemalloc
from collections import Counter
from pathlib import Path
from unittest.mock import MagicMock

import numpy as np
import pyarrow as pa
import pytest

from saleslake.llm import katz, queries

START = "<start>"


def direct_scores(rows, order):
    """Scores by the definition: (log10 probabilities of all texts, probability function)."""
    texts = [((text or "").encode().lower().split() + [None], held) for _, held, text in rows]
    counts = [Counter() for _ in range(order + 1)]
    histories = Counter()
    for words, held in texts:
        if not held:
            line = [*[START] * order, *words]
            for i in range(order, len(line)):
                for m in range(1, order + 1):
                    gram = tuple(line[i - m + 1 : i + 1])
                    counts[m][gram] += 1
                    histories[m, gram[:-1]] += 1
    discounts = [None] + [katz.good_turing([list(c.values()).count(r) for r in range(1, katz.DISCOUNTED + 2)]) for c in counts[1:]]

    def factor(m, c):
        return discounts[m][c] if c <= katz.DISCOUNTED else 1 - katz.KEPT_BACK / c

    total = sum(counts[1].values())
    unknown = 1 - sum(factor(1, c) * c for c in counts[1].values()) / total

    def probability(m, history, word):
        history = history[len(history) - (m - 1) :] if m > 1 else ()
        c = counts[m][(*history, word)]
        if m == 1:
            return factor(1, c) * c / total if c else unknown
        if c:
            return factor(m, c) * c / histories[m, history]
        if not histories[m, history]:
            return probability(m - 1, history, word)
        seen = [g[-1] for g in counts[m] if g[:-1] == history]
        left = 1 - sum(factor(m, counts[m][(*history, w)]) * counts[m][(*history, w)] for w in seen) / histories[m, history]
        return left / (1 - sum(probability(m - 1, history, w) for w in seen)) * probability(m - 1, history, word)

    def log_probability(words):
        line = [*[START] * order, *words]
        return sum(math.log10(probability(order, tuple(line[i - order + 1 : i]), line[i])) for i in range(order, len(line)))

    vocabulary = [g[0] for g in counts[1]] + ["never seen"]
    return [log_probability(words) for words, _ in texts], probability, vocabulary


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    texts = [" ".join(rng.choices("a B c dd e f g hh i".split(), [9, 7, 5, 4, 3, 2, 1, 1, 1], k=rng.randint(1, 30))) for _ in range(60)]
    texts += ["", None, "new words only", "a\u00a0b A\tb", texts[0], texts[0]]
    return [(i, i % 5 == 0, text) for i, text in enumerate(texts)]


@pytest.mark.parametrize("order", [1, 2, 3])
def test_scores_match_direct_calculation(spark, rows, order):
    expected, probability, vocabulary = direct_scores(rows, order)
    docs = spark.createDataFrame(rows, "doc_id bigint, held_out boolean, text string").withColumn("n_tokens", katz.F.lit("another column"))
    got = {r.doc_id: r for r in katz.score_texts(docs, order).collect()}
    assert len(got) == len(rows)
    for (doc_id, held, text), score in zip(rows, expected):
        assert got[doc_id].score == pytest.approx(score, abs=1e-6)
        assert got[doc_id].n_tokens == len((text or "").encode().split()) + 1
        assert got[doc_id].held_out == held
    assert sum(probability(order, (b"a", b"b")[: order - 1], word) for word in vocabulary) == pytest.approx(1)


def test_empty_table(spark):
    assert katz.score_texts(spark.createDataFrame([], "doc_id bigint, held_out boolean, text string")).count() == 0


def test_the_query_uses_two_words_of_context(spark, scratch):
    rows = [(i, ("a b c " if i % 2 else "d b e ") * 20) for i in range(60)]  # what follows b depends on the word before it
    spark.createDataFrame(rows, "doc_id bigint, text string").write.parquet(f"{scratch}/documents.parquet")
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").select("doc_id", (queries._fold(10) == 0).alias("held_out"), "text")
    scores = lambda found: {r.doc_id: round(r.score, 9) for r in found.collect()}
    got = scores(queries.katz_scores(spark, scratch))
    assert got == scores(katz.score_texts(docs, order=3)) != scores(katz.score_texts(docs, order=2))


def test_only_the_model_stays_on_disk(spark, rows, scratch, monkeypatch):
    """Blocks and the counts sent back to them are emptied once scored; the tables of n-grams are kept."""
    monkeypatch.setattr(katz, "work_dir", lambda spark, name: f"{scratch}/{name}")
    scores = katz.score_texts(spark.createDataFrame(rows, "doc_id bigint, held_out boolean, text string").repartition(6), 2)
    assert scores.count() == len(rows)
    stored = lambda pattern: sum(spark.read.parquet(str(path)).count() for path in Path(scratch).glob(pattern))
    assert stored("katz-blocks/**/*.parquet") == stored("katz-counts-*/kind=answer/**/*.parquet") == 0
    assert stored("katz-counts-*/kind=table/**/*.parquet") == 2


def test_a_block_is_scored_in_little_memory():
    """A block of the usual size, made up of random words; two or more are scored on a machine at once."""
    rng, lengths = np.random.default_rng(1), [katz.BLOCK_TOKENS // 1000] * 1000
    words, codes = rng.integers(3, 1 << 63, 50_000).astype(np.uint64), rng.zipf(1.3, sum(lengths)) % 50_000
    block = {
        "block": "0-0", "tokens": len(codes), "doc_ids": [*range(1000)], "held_out": [i % 10 == 0 for i in range(1000)], "lengths": lengths,
        "dictionary": katz.packed(words), "codes": katz.packed(codes.astype(np.uint32)),
    }
    answers = [katz.packed(np.full(len(np.unique(grams)), 5)) for grams in katz._grams(block, 3)[0]]  # each was seen twice, and is held out too
    answers = pa.table({"gram_order": [1, 2, 3], "range": [0, 0, 0], "counts": answers})
    blocks, known = MagicMock(), [katz.Statistics(10**6, 10**5, np.full(katz.DISCOUNTED + 1, 0.5), 0.1)] * 3
    katz.evaluate(blocks, MagicMock(), known, 0)
    score = blocks.groupBy.return_value.cogroup.return_value.applyInArrow.call_args[0][0]
    own = pa.Table.from_pylist([block])
    tracemalloc.start()
    try:
        assert score(own, answers).num_rows == 3
        assert tracemalloc.get_traced_memory()[1] < 120e6
    finally:
        tracemalloc.stop()
