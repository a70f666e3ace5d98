"""Corrections of stored sales, and SQL from a caller's model."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from saleslake.operators.baskets import first_loaded
from saleslake.plans import corrections, generation
from tests.helpers import assert_matches_sql


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_resends_match_sql(spark, request, folder):
    tables = request.getfixturevalue(folder)
    assert_matches_sql(corrections.apply_resends(spark, tables), corrections.APPLY_RESENDS_SQL, tables)


def test_each_prompt_is_asked_once_and_fails_alone(spark, small_dir, scratch):
    # made-up requests for the test
    rows = [(1, " Total sales ", "a@b.co"), (1, " Total sales ", "a@b.co"), (2, "Total sales", "c@d.co"), (3, "Why so low?", "a@b.co"), (4, " ", "a@b.co"), (5, "By day", "nobody")]
    requests = spark.createDataFrame(rows, "request_id bigint, request_text string, stakeholder_email string")
    zone = spark.read.parquet(f"{small_dir}/sales_history.parquet")
    asked = spark.sparkContext.accumulator(0)

    def model(prompt):
        asked.add(1)
        return generation.digest_model(prompt)

    for times in (2, 3):  # only the failed prompt is asked again
        got = {r.request_id: r for r in generation.generate_sql(spark, requests, zone, f"{scratch}/log", model).collect()}
        assert asked.value == times and set(got) == {1, 2, 3}
        assert got[1].prompt == got[2].prompt and got[1].reply == hashlib.sha256(got[1].prompt.encode()).hexdigest()
        assert got[3].reply is None and got[3].error and got[1].error is None
    assert all(f"{name} {kind}" in got[3].prompt for name, kind in zone.dtypes) and "processed_zone" in got[3].prompt
    wider = generation.generate_sql(spark, requests, zone.withColumn("channel", F.lit("x")), f"{scratch}/log").collect()
    assert all("channel string" in r.prompt for r in wider)


def test_requests_of_the_table(spark, odd_dir):
    got = generation.generate_request_sql(spark, odd_dir).collect()
    assert got and len({r.request_id for r in got}) == len(got)
    assert all((r.error is None) == ("?" not in r.prompt) == (r.reply is not None) for r in got)
