"""What Python processes hold while tables are written, and after a task."""

from __future__ import annotations

import pyarrow as pa

from saleslake.llm import bpe
from saleslake.llm.text import written


def test_long_rows_come_in_small_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"bytes": [batch.nbytes]})

    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(key, None)
    rows = spark.range(0, 4000, 1, 1).selectExpr("repeat('x', 5000) AS text")
    found = [r["bytes"] for r in written(rows.mapInArrow(sizes, "bytes bigint"), "batch-sizes").collect()]
    assert sum(found) >= 20e6 and max(found) < 6e6
    assert spark.conf.get(key, None) == before


def test_no_words_are_remembered_after_a_task(spark):
    path = bpe.rank_file()

    def remembered(batches):
        for _ in batches:
            yield pa.RecordBatch.from_pydict({"n": [len(bpe.encoder(path).known)]})

    docs = spark.range(0, 200, 1, 1).selectExpr("id AS doc_id", "concat('some words and ', id) AS text")
    assert bpe.encode(docs).count() == 200 and bpe.encode(docs).selectExpr("sum(size(token_ids)) AS n").first().n > 200
    assert [r.n for r in docs.mapInArrow(remembered, "n bigint").collect()] == [0]
