"""The text operators on odd rows, against plain versions of the same work."""

from __future__ import annotations

import os
import random
import re
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from saleslake.llm import bpe, mixture, preferences, quality_model, queries, rule_ledger, secret_scan, token_attribution, vector_search

TEXT = "doc_id bigint, text string"
ODD = [None, "", " \t\n ", "one", "é 'll  two three\r\n\r\n", "a b c d e " * 4000, "x" * 30_000, "same text", "same text"]


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Null, empty, blank, very long and repeated texts, with columns named like those that operators add."""
    rows = [(i if i < 8 else 7, text, "own", "own") for i, text in enumerate(ODD)]
    return spark.createDataFrame(rows, TEXT + ", token_ids string, secrets string")


def test_tokens_match_the_tokenizer_library(spark, odd_docs):
    encoder = bpe.encoder(bpe.rank_file())
    library = tiktoken.Encoding("t", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks={t: i for i, t in enumerate(encoder.tokens)}, special_tokens={})
    rng = random.Random(2)
    texts = ["".join(rng.choices("aab thein \n\t\x1c\x85éß日😀'sll01٣#*<|endoftext|>", k=rng.randint(0, 80))) for _ in range(3000)]
    assert encoder.encode(texts) == [library.encode_ordinary(text) for text in texts]
    for row in bpe.decode(bpe.encode(odd_docs)).collect():
        assert row.token_ids == library.encode_ordinary(row.text or "")
        assert bytes(row.decoded) == (row.text or "").encode()
    assert bpe.decode(bpe.encode(odd_docs.limit(0))).count() == 0


@pytest.mark.parametrize("at_once", [1, 24, 10**9])
def test_merges_done_at_once_give_the_same_tokens(monkeypatch, at_once):
    monkeypatch.setattr(bpe, "AT_ONCE", at_once)
    encoder = bpe.BytePairEncoder(bpe.rank_file())
    library = tiktoken.Encoding("t", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks={t: i for i, t in enumerate(encoder.tokens)}, special_tokens={})
    rng = random.Random(5)
    texts = ["".join(rng.choices("aeinrst", k=rng.randint(0, 3000))) for _ in range(60)]
    texts += ["a" * 5001, "ab" * 4000, " " * 3001 + "x", "=" * 999, " ", " a", "a ", None]
    assert encoder.encode(texts) == [library.encode_ordinary(text or "") for text in texts]


@pytest.mark.parametrize("rule", token_attribution.RULES)
def test_section_tokens_add_up(odd_docs, rule):
    whole = {(r.doc_id, r.n): None for r in bpe.encode(odd_docs).select("doc_id", F.size("token_ids").alias("n")).distinct().collect()}
    parts = token_attribution.tokens_by_section(odd_docs, rule=rule).dropDuplicates().groupBy("doc_id").agg(F.sum("n_tokens").alias("n")).collect()
    assert {(r.doc_id, r.n) for r in parts} == set(whole)


def test_crossing_tokens_follow_the_rule():
    tokens, sections = np.array([2, 6, 9]), np.array([3, 5, 9])  # the second token covers bytes 2 to 5 of sections 0, 1 and 2
    assert [token_attribution.allocate(tokens, sections, rule)[0].tolist() for rule in token_attribution.RULES] == [[0, 0, 2], [0, 2, 2], [0, 1, 2]]


def test_rules_match_direct_counts(spark, odd_docs):
    rng = random.Random(4)
    texts = [*ODD, *[" ".join(rng.choices(["a", "b", "C#", "é", "\n", "dd\ndd"], k=rng.randint(1, 60))) for _ in range(200)]]
    docs = spark.createDataFrame(list(enumerate(texts)), TEXT)
    for row in rule_ledger.ledger(docs).collect():
        text = texts[row.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        seen, twice = set(), set()
        for window in windows:
            (twice if window in seen else seen).add(window)
        repeated = {i + k for i, window in enumerate(windows) if window in twice for k in range(5)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == expected
    entries = rule_ledger.ledger(docs)
    few = {r["rule"]: r.n_failed for r in rule_ledger.ablations(entries).collect()}["few_words"]
    assert few == entries.where("n_words < 10").count()


def test_secrets():
    # all values are made up for the test
    key, random_value = "AKIA" + "Q7" * 8, "f9Kx2LmQ8vZr4TnW7bYc"
    text = f'é password = "abcdefghijkl" {key} 0123456789abcdef0 token: short; the api key is {random_value} now'
    found = [(kind, text[start:end]) for kind, start, end in secret_scan.find_secrets(text)]
    assert found == [("assign", "abcdefghijkl"), ("access", key), ("hex", "0123456789abcdef0"), ("novel", random_value)]
    assert secret_scan.find_secrets("secret configuration_value_1 " * 3 + "plain words follow a password here") == []
    assert "Q7" not in secret_scan.redacted(text, secret_scan.find_secrets(text))


@pytest.mark.parametrize("before, after", [
    ("AWS_SECRET_ACCESS_KEY=", "\nREGION=north"), ("private_key=", ""), ("GET /file?signature=", "&part=2"), ("auth=", ";"),
    ("token_", " "), ("https://example.com/credentials/", "?part=2"), ("bearer-", "."), ("the secret is in\nLONG_NAME_OF_A_SETTING=", "\n"),
])
def test_secrets_joined_to_their_names(before, after):
    value = "f9Kx2LmQ8vZr4TnW7bYc"  # made up for the test
    text = before + value + after
    assert [(kind, text[start:end]) for kind, start, end in secret_scan.find_secrets(text)] == [("novel", value)]


def test_repeated_secrets_are_found_at_every_place():
    value = "f9Kx2LmQ8vZr4TnW7bYc"  # made up for the test
    lines = f"the api key is {value} here\n" * 3
    for text in (f"auth_key is {value}\nconnect({value})", lines, lines * 100, f"AUTH={value}\n" + "plain words " * 500 + value, f'secret="{value}" then {value}'):
        found = secret_scan.find_secrets(text)
        assert [start for _, start, _ in found] == [m.start() for m in re.finditer(value, text)]
        assert value not in secret_scan.redacted(text, found)


def test_secret_columns(odd_docs):
    assert all(r.secrets == [] for r in secret_scan.scan(odd_docs).collect())
    assert secret_scan.redact(odd_docs).exceptAll(odd_docs).count() == 0


def test_secret_places_are_whole_matches(spark, scratch):
    # all values are made up for the test
    texts = ['é Password = "0123456789abcdef0" x', "token:AKIA" + "Q7" * 8, "secret=short", "", None]
    spark.createDataFrame(list(enumerate(texts)), TEXT).write.parquet(f"{scratch}/documents.parquet")
    got = {r.doc_id: (r.n_assign, r.n_access, r.n_hex, r.base_sha256, r.spans) for r in queries.secret_spans(spark, scratch).collect()}
    places = ["assign:2:31,hex:14:31", "assign:0:26,access:6:26", "", "", ""]
    counts = [(1, 0, 1), (1, 1, 0), (0, 0, 0), (0, 0, 0), (0, 0, 0)]
    assert got == {i: (*n, sha256(p.encode()).hexdigest(), p) for i, (n, p) in enumerate(zip(counts, places))}


def test_mixture_reaches_targets(spark):
    rng = random.Random(6)
    rows = [(i, rng.choice("aaaaaabcd") if i % 11 else None, rng.choice([0, 5, 50, 400])) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id bigint, source string, size bigint")
    got = mixture.mix(docs).collect()
    assert len(got) == len(rows) and max(r.repeats for r in got) <= 3 and min(r.repeats for r in got) >= 0
    sizes = {s: sum(size for _, source, size in rows if source == s) for s in ("a", "b", "c", "d", None)}
    weights, targets, left = dict(zip(sizes, (1, 2, 3, 1, 2))), {}, sum(sizes.values())
    while True:  # clamp and share the rest again
        free = [s for s in sizes if s not in targets]
        level = left / sum(weights[s] for s in free)
        above = [s for s in free if level * weights[s] > 3 * sizes[s]]
        if not above:
            targets |= {s: level * weights[s] for s in free}
            break
        for s in above:
            targets[s] = 3 * sizes[s]
            left -= targets[s]
    for source, target in targets.items():
        own = [r for r in got if r.source == source]
        assert own[0].target == pytest.approx(target)
        assert sum(r.size * r.repeats for r in own) == pytest.approx(target, rel=0.02)
    assert sorted((r.doc_id, r.repeats) for r in mixture.mix(docs.repartition(7)).collect()) == sorted((r.doc_id, r.repeats) for r in got)
    assert mixture.mix(docs.limit(0)).count() == 0


def test_vectors(spark):
    rng = np.random.default_rng(1)
    rows = [(i, rng.normal(size=64).tolist()) for i in range(1500)]
    rows += [(2000, rows[0][1]), (1999, rows[0][1]), (3000, None), (3001, [0.0] * 64), (3002, [None] * 64), (3003, [float("nan")] * 64)]
    vectors = vector_search.usable(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>"))
    got = {}
    for r in vector_search.search(vectors, vectors.where("vec_id % 50 = 0")).collect():
        got.setdefault(r.query_id, {})[r["rank"]] = r.vec_id
    ids, matrix = np.array([i for i, _ in rows[:1502]]), np.array([v for _, v in rows[:1502]])
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    hits = 0
    for query, found in got.items():
        order = ids[np.argsort(-(matrix @ matrix[ids == query][0]), kind="stable")]
        hits += len(set(order[order != query][:5]) & set(found.values()))
    assert len(got) == 31 and hits >= 0.9 * 5 * len(got)
    assert (got[0][1], got[0][2]) == (1999, 2000)  # a tie


def test_repeated_vectors_leave_room_for_others():
    table = lambda rows: pa.table({"vec_id": [i for i, _ in rows], "embedding": [v for _, v in rows]})
    candidates = [(7, [1.0, 0.1])] * 9 + [(7, [0.0, 1.0]), (3, [1.0, 0.2]), (4, [1.0, 0.3]), (5, [1.0, 0.4])]
    found = vector_search.best(table([(1, [1.0, 0.0])]), table(candidates), 3)
    assert found["vec_id"].to_pylist() == [7, 3, 4]


def test_queries_far_from_all_vectors_find_enough(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "BLOCK", 100)
    rng = np.random.default_rng(3)
    crowd = rng.normal(size=64)
    rows = [(i, (crowd + 0.01 * rng.normal(size=64)).tolist()) for i in range(1, 400)] + [(1000 + i, rng.normal(size=64).tolist()) for i in range(20)]
    for some, asked in ((rows, "vec_id >= 1000"), (rows[-4:], "true")):
        vectors = vector_search.usable(spark.createDataFrame(some, "vec_id bigint, embedding array<double>"))
        got = {}
        for r in vector_search.search(vectors, vectors.where(asked)).collect():
            got.setdefault(r.query_id, []).append(r.vec_id)
        assert set(got) == {i for i, _ in some if i >= 1000}
        assert all(len(set(found)) == min(5, len(some) - 1) for found in got.values())


def test_quality_model_on_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    docs, labels = spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet")
    held = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    scored = quality_model.score(docs, quality_model.train(docs, labels.where(~held)), keep_text=False)
    right = scored.join(labels.where(held), "doc_id").select(((F.col("score") >= 0.5).cast("int") == F.col("quality")).cast("double").alias("right"))
    assert right.agg(F.avg("right")).first()[0] > 0.95
    assert quality_model.fit([], np.array([])).forward(*quality_model.passages([b""]))["score"].tolist() == [0.5]


def test_preferences(spark):
    # turns made up for the test
    rows = [(1, s, 0, "user", "Hi") for s in ("chosen", "rejected")] + [(1, "chosen", 1, "assistant", "Good"), (1, "rejected", 1, "assistant", None), (1, "chosen", 0, "user", "Hi")]
    rows += [(2, "chosen", 0, "user", "Only"), (3, "other", 0, "user", "Skipped")]
    got = {r.pair_id: r for r in preferences.format_preferences(spark.createDataFrame(rows, "pair_id bigint, side string, turn bigint, role string, text string")).collect()}
    assert set(got) == {1, 2}
    pair = got[1]
    assert (pair.n_shared, pair.prompt) == (1, "<|user|>\nHi<|end|>\n")
    assert [pair.chosen[m.start : m.end] for m in pair.chosen_mask] == ["Good<|end|>"]
    assert [pair.rejected[m.start : m.end] for m in pair.rejected_mask] == ["<|end|>"]
    assert (got[2].prompt, got[2].rejected) == ("", "")
