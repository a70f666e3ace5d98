"""The similarity join against a comparison of all pairs."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from saleslake.llm import jaccard
from saleslake.llm.text import lower_words, word_hashes


def direct(rows):
    """doc_id -> (size of its set, smallest id reachable), by comparing all pairs."""
    sets = {}
    for doc_id, text in rows:
        words = (text or "").encode().lower().split()
        sets[doc_id] = {tuple(words[i : i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(sets)
    for k, a in enumerate(ids):
        for b in ids[:k]:
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {i: (len(sets[i]), find(i)) for i in ids}


@pytest.fixture(scope="module")
def rows():
    """Random texts, copies with a few changed words, and a passage that many texts share."""
    rng = random.Random(7)
    word = lambda: f"w{rng.randint(0, 400)}"
    shared = [word() for _ in range(40)]
    texts = []
    for size in [5, 6, 9, 14, 22, 30, 45, 60, 90, 130, 200, 320, 600] * 3:
        base = [word() for _ in range(size)]
        for changes in (0, 1, 1, 2, 3, size // 40, size // 25, size // 20):
            copy = list(base)
            for _ in range(changes):
                at = rng.randrange(len(copy))
                copy[at : at + 1] = rng.choice([[word()], [], [word(), copy[at]]])
            texts.append(" ".join(copy + (shared if size > 100 and changes == 1 else [])))
    texts += [" ".join([word() for _ in range(60)] + shared) for _ in range(40)]
    texts += ["", None, " \n\t", "one two", "One  TWO", "one two three", "a b c d e", "a b c d e"]
    rng.shuffle(texts)
    return [(i * 3 + 1, text) for i, text in enumerate(texts)]


def test_groups_match_comparison_of_all_pairs(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").withColumn("block", jaccard.F.lit(1)).repartition(3)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard.link(docs).collect()}
    expected = direct(rows)
    assert got == expected
    assert len({component for _, component in expected.values()}) < len(rows) * 0.8


@pytest.mark.parametrize("block_sets", [3, 512])
def test_links_match_comparison_of_all_pairs(spark, rows, monkeypatch, block_sets):
    monkeypatch.setattr(jaccard, "BLOCK_SETS", block_sets)
    rng = random.Random(8)
    base = [f"v{i}" for i in range(150)]
    near = [" ".join(base[:at] + ["other"] + base[at + 1 :]) for at in rng.choices(range(150), k=40)]  # many texts, each similar to all others
    docs = rows + [(10_000 + i, text) for i, text in enumerate(near)]
    sets = {}
    for doc_id, text in docs:
        words = (text or "").lower().split()
        sets[doc_id] = {tuple(words[i : i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())
    expected = {a: sum(a != b and len(x) > 0 and 100 * len(x & y) >= 80 * len(x | y) for b, y in sets.items()) for a, x in sets.items()}
    got = {r.doc_id: r.n_links for r in jaccard.link(spark.createDataFrame(docs, "doc_id bigint, text string"), count_links=True).collect()}
    assert got == expected and min(got[10_000 + i] for i in range(40)) >= 39


def test_different_short_texts_share_no_key():
    sets = [np.array([n], dtype=np.uint64) for n in np.random.default_rng(9).integers(1, 1 << 62, 500)]
    keys, filings, _ = jaccard.file_keys(sets)
    assert len(np.unique(keys)) == len(np.unique(np.stack([keys.view(np.int64), filings // 2]), axis=1).T)


def test_repeated_rows_and_empty_table(spark):
    text = "a passage of more than five words"
    got = jaccard.link(spark.createDataFrame([(4, text), (4, text), (2, text.upper()), (None, text), (None, None)], "doc_id bigint, text string")).collect()
    assert sorted(map(str, map(tuple, got))) == sorted(["(4, 3, 2)", "(4, 3, 2)", "(2, 3, 2)", "(None, 3, 2)", "(None, 0, None)"])
    assert jaccard.link(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0


def test_pairs_of_near_copies_are_tried_few_times(spark):
    """Texts that share most of their keys, but are not similar enough to be in one group."""
    rng = random.Random(10)
    base = [f"v{i}" for i in range(600)]
    texts = []
    for _ in range(30):
        copy = list(base)
        for at in rng.sample(range(600), 16):
            copy[at] = f"w{rng.random()}"
        texts.append(" ".join(copy))
    words = [np.array(word_hashes(lower_words(t))) for t in texts]
    sets = []
    for own in words:
        longer = own
        for k in range(1, 5):
            longer = jaccard.mixed_hash(longer[:-1], own[k:])
        sets.append(np.unique(longer))
    keys, filings, _ = jaccard.file_keys(sets)
    rows = sorted({(int(k), int(f) // 2) for k, f in zip(keys.view(np.int64), filings)})
    held = Counter(k for k, _ in rows)
    shared = {k for k, n in held.items() if n > 1}
    open_ = [(k, i, i, 0, len(sets[i]), [0, 0, 0, 0]) for k, i in rows if k in shared]
    rest = spark.createDataFrame(open_, "key bigint, set_key bigint, component bigint, largest bigint, size bigint, parity array<bigint>")
    pairs = jaccard.pairs_apart(rest).collect()
    assert len(set(pairs)) == 30 * 29 // 2 and len(pairs) < 4 * len(set(pairs))
    assert len(pairs) < sum(n * (n - 1) // 2 for n in held.values()) / 8


def test_sketches_never_rule_out_similar_sets():
    rng = np.random.default_rng(11)
    for size in (3, 40, 500, 511, 513, 3000):
        own = np.unique(rng.integers(0, 1 << 63, size, dtype=np.uint64) * np.uint64(2))
        for changed in (0, size // 10, size // 2):
            other = np.unique(np.concatenate([own[changed:], rng.integers(0, 1 << 63, changed, dtype=np.uint64)]))
            packed = [np.packbits(jaccard.sketch(s)).tobytes() for s in (own, other)]
            possible = jaccard.may_be_similar(*packed, len(own) + len(other))
            assert possible >= jaccard.similar(own, other)
            assert not possible or changed <= size // 10 or size < 10


def test_crowds_of_near_copies_need_few_comparisons(spark, monkeypatch):
    """Copies of one text, a third of them changed too much to be similar to any other."""
    rng = random.Random(12)
    base = [f"v{i}" for i in range(400)]
    texts = []
    for i in range(90):
        copy = list(base)
        for at in rng.sample(range(400), rng.randint(11, 14) if i % 3 == 0 else rng.randint(0, 3)):
            copy[at] = f"w{rng.random()}"
        texts.append((i, " ".join(copy)))
    tried, verify = [], jaccard.verify
    monkeypatch.setattr(jaccard, "verify", lambda pairs, sets: tried.append(pairs.count()) or verify(pairs, sets))
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard.link(spark.createDataFrame(texts, "doc_id bigint, text string")).collect()}
    assert got == direct(texts)
    assert sum(tried) < 2 * len(texts)


def test_sets_with_rare_elements_are_settled_by_them(spark):
    """Of sets with a common part, those with much of their own leave the keys, and only similar ones are paired."""
    rng = np.random.default_rng(13)
    draw = lambda n: rng.integers(0, 1 << 62, n, dtype=np.uint64)
    common = draw(60)
    sets = [np.concatenate([common, draw(40)]) for _ in range(20)]
    sets.append(np.concatenate([sets[0][:95], draw(5)]))
    rows = [(i, bytearray(s.tobytes()), len(s)) for i, s in enumerate(sets)]
    keys = spark.createDataFrame([(1, i) for i in range(len(sets))], "key bigint, set_key bigint")
    pairs, rare = jaccard.pairs_by_rare_elements(keys, spark.createDataFrame(rows, "set_key bigint, elements binary, size bigint"))
    assert [tuple(p) for p in pairs.collect()] == [(0, 20)]
    assert rare.where("settled").count() == len(sets)
