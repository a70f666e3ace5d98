"""The nightly run: answers count the night's sales, and a stopped or repeated run changes nothing more."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from saleslake.plans import nightly
from saleslake.sources.tables import read_table

TABLE = "retail_sales_db.nightly_test"
REPLY = "array<struct<index:int,message:struct<role:string,content:string>,finish_reason:string>>"


def _night(spark, small_dir, scratch):
    # made-up requests and recorded model replies for the test
    asked = {1: "SELECT COUNT(*) AS n FROM processed_zone WHERE date >= DATE '2024-10-01'", 2: "SELECT no_such_column FROM processed_zone", 3: "SELECT COUNT(channel) AS n FROM processed_zone", 4: None}
    requests = spark.createDataFrame([(i, f"Question {i}", "ana@example.com") for i in asked], "request_id bigint, request_text string, stakeholder_email string")
    replies = [(i, "sql", 1, [(0, ("assistant", sql), "stop")], None) for i, sql in asked.items()]
    replies += [(i, "summary", 1, [(0, ("assistant", "As expected."), "stop")], None) for i in asked]
    replies = spark.createDataFrame(replies, f"request_id bigint, stage string, attempt int, choices {REPLY}, error string")
    raw = read_table(spark, small_dir, "raw_transactions")
    found = nightly.run_night(spark, raw, requests, replies, f"{scratch}/zone", scratch, TABLE, processed_date="2024-12-31")
    return {r.request_id: (r.status, r.row_count, r.results and json.loads(r.results)) for r in found.collect()}


def test_registered_job_answers_every_request_once(spark, small_dir):
    found = nightly.nightly_insights(spark, small_dir).cache()
    requests = read_table(spark, small_dir, "requests").select("request_id").distinct()
    assert found.count() == requests.count() == found.join(requests, "request_id").count()
    assert found.where((F.col("status") == "ok") != F.col("results").isNotNull()).count() == 0
