"""Every stage of the corpus pipeline on odd rows: null, empty, repeated and very long texts, clashing columns, no rows."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from saleslake.llm import bpe, mixture

COLUMNS = "doc_id bigint, text string, lang string, source string, n_chars bigint"
CLASHING = ["score", "row", "component_id", "target", "source_size", "size", "taken", "secrets", "spans"]
LONG = " ".join(f"word{i} of a long text" for i in range(20_000))
# the password is made up for the test
SECRET = "the settings say password = hunter2hunter2xyz and nothing else of note"
TEXTS = [None, "", " \n\t", "one", LONG, LONG + " end", SECRET, "some words that stand in two rows", "some words that stand in two rows"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(min(i, 7), text, None, "web" if i % 2 else None, len(text or "")) for i, text in enumerate(TEXTS)]
    rows.append((None, "a text without an id", "en", "", 20))
    made = spark.createDataFrame(rows, COLUMNS)
    return made.select("*", *[F.lit("own").alias(name) for name in CLASHING])


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([(3, 1, 0), (6, 0, 0), (7, 1, 0), (7, None, 0), (99, 1, 0)], "doc_id bigint, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def _run(spark, docs, tables, name):
    return dict(corpus_pipeline.STAGES)[name](spark, docs, tables)


@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES])
def test_no_rows(spark, docs, tables, name):
    assert _run(spark, docs.limit(0), tables, name).count() == 0


@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES[:-1]])
def test_other_columns_stay(spark, docs, tables, name):
    kept = _run(spark, docs, tables, name)
    assert kept.columns == docs.columns
    assert {tuple(r) for r in kept.select(*CLASHING).distinct().collect()} <= {("own",) * len(CLASHING)}


def test_good_documents_keep_their_texts(spark, docs, tables):
    kept = Counter((r.doc_id, r.text) for r in _run(spark, docs, tables, "quality").collect())
    assert kept <= Counter((r.doc_id, r.text) for r in docs.collect())
    assert kept[7, TEXTS[7]] == 2  # labelled good


def test_one_of_each_group_stays(spark, docs, tables):
    kept = [(r.doc_id, r.text) for r in _run(spark, docs, tables, "near duplicates").collect()]
    assert Counter(kept) == Counter([(None, "a text without an id"), *[(i, TEXTS[i]) for i in (0, 1, 2, 3, 4, 6, 7)]])


def test_secrets_go_and_other_texts_stay(spark, docs, tables):
    given, kept = docs.collect(), _run(spark, docs, tables, "secrets").collect()
    assert len(kept) == len(given)
    assert not any("hunter2" in (r.text or "") for r in kept)
    plain = lambda rows: Counter((r.doc_id, r.text or "") for r in rows if r.doc_id != 6)
    assert plain(kept) == plain(given)


def test_mixture_repeats_whole_documents(spark, docs, tables):
    times = Counter((r.doc_id, r.text) for r in _run(spark, docs, tables, "mixture").collect())
    given = Counter((r.doc_id, r.text) for r in docs.collect())
    assert all(n <= 3 * given[row] for row, n in times.items())


def test_tokens_give_the_texts_back(spark, docs, tables):
    tokens = bpe.encoder(bpe.rank_file()).tokens
    found = _run(spark, docs, tables, "tokens").collect()
    decoded = Counter(b"".join(tokens[i] for i in r.token_ids).decode() for r in found)
    assert decoded == Counter(text or "" for text in [*TEXTS, "a text without an id"])
    assert all(r.n_tokens == len(r.token_ids) for r in found)


def test_mixing_replaces_columns_of_the_same_names(docs):
    mixed = mixture.mix(mixture.sized(docs.drop("size"))).cache()
    assert dict(mixed.select("target", "source_size").dtypes) == {"target": "double", "source_size": "bigint"}
    assert mixed.count() == docs.count()
    assert mixed.select("score").distinct().collect() == [("own",)]
