"""License notices against a direct search for phrases, and changed copies of a longer notice."""

from __future__ import annotations

import random
import re

from saleslake.llm import license_scan, queries

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SCHEMA = "doc_id bigint, text string, notices int"


def direct(text):
    """(number of words, [(start, label)] of the three phrases)."""
    words = WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    places = []
    for phrase, label in license_scan.PHRASES.items():
        n = len(phrase.split())
        places += [(i, label) for i in range(len(words) - n + 1) if " ".join(words[i : i + n]) == phrase]
    return len(words), sorted(places)


def check(rows, got):
    expected = []
    for doc_id, text in rows:
        n_words, places = direct(text)
        starts = [start for start, _ in places]
        expected.append((doc_id, n_words, len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({label for _, label in places}))))
    key = lambda row: tuple((v is not None, v) for v in row)
    assert sorted((tuple(r)[:6] for r in got), key=key) == sorted(expected, key=key)
    for r in got:
        assert set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) and (r.score == 1 if r.n_base else 0 <= r.score <= 1)


def test_phrases_match_direct_search(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(license_scan, "PIECE", 7)  # many pieces a text
    rng = random.Random(3)
    words = "under the MIT license Apache License, Version 2 2.0 cc-by-nc CC BY NC été Ünder\tmit. [cc] by_nc".split(" ")
    rows = [(i % 250, " ".join(rng.choices(words, k=rng.randrange(40)))) for i in range(300)]
    rows += [(1, "cc by nc " * 5000), (2, "under the mit license"), (2, "under the mit license"), (3, None), (None, "CC BY-NC"), (None, ""), (4, "cc by")]
    folder = str(tmp_path)
    spark.createDataFrame([(*row, 0) for row in rows], SCHEMA).repartition(3).write.parquet(f"{folder}/documents.parquet")
    check(rows, queries.license_notices(spark, folder).collect())


def test_table_of_documents(spark, small_dir, tmp_path):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()]
    got = queries.license_notices(spark, small_dir).collect()
    check(rows, got)
    assert {r.doc_id for r in got if "gpl-3" in r.labels} == {i for i, text in rows if text and "GNU General Public License, version 3" in text}
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    assert queries.license_notices(spark, str(tmp_path)).count() == 0


def test_changed_copies_of_a_notice(spark):
    notice = next(text for text, label in license_scan.NOTICES.items() if label == "bsd").split()
    before = ["word"] * 30
    copies = {
        1: notice,
        2: notice[:6] + ["kindly"] + notice[6:14] + notice[15:],  # a word added, another left out
        3: notice[:8],  # too little of it
        4: notice[:7] + before + before + notice[7:],  # torn apart
        5: list(reversed(notice)),
    }
    docs = spark.createDataFrame([(i, " ".join(before + copy + before), 0) for i, copy in copies.items()], SCHEMA)
    got = {r.doc_id: [(n.label, n.start, n.end, n.share == 1) for n in r.notices] for r in license_scan.scan(docs).collect()}
    assert got == {1: [("bsd", 30, 51, True)], 2: [("bsd", 30, 51, False)], 3: [], 4: [], 5: []}


def test_scan_joins_without_moving_texts(spark):
    docs = spark.createDataFrame([(1, "cc by nc", 0)], SCHEMA)
    plan = license_scan.matches(docs, license_scan.PHRASES)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "Exchange hash" not in plan and "SortMergeJoin" not in plan
