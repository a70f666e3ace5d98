"""Requests to reports: validation, generated-SQL safety, outcomes, escaping; topic routing."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from saleslake.operators import requests as rq
from saleslake.operators import topics as t
from saleslake.plans.sql import NotAQuery, check_read_only
from saleslake.plans import requests_jobs, topic_jobs
from saleslake.schema import PROCESSED_SCHEMA

REPLY = "array<struct<index:int,message:struct<role:string,content:string>,finish_reason:string>>"


def _choice(text):
    return [(0, ("assistant", text), "stop")]


@pytest.fixture()
def request_tables(spark):
    # made-up requests and recorded model replies for the test
    requests = spark.createDataFrame(
        [
            (1, "Show me sales by product category for this year", "ana@example.com"),
            (1, "Show me sales by product category for this year", "ana@example.com"),
            (2, "   ", "bo@example.com"),
            (3, "Gender-based purchasing patterns", "no-at-sign.example.com"),
            (4, "Numbers <b>now</b> & fast", " Eli@Example.COM "),
            (5, "Drop everything", "dan@example.com"),
            (6, "Total sales for this month", "fay@example.com"),
            (7, "Unknown request", "gus@example.com"),
            (8, "Wrong table please", "hal@example.com"),
        ],
        "request_id bigint, request_text string, stakeholder_email string",
    )
    replies = spark.createDataFrame(
        [
            (1, "sql", 1, _choice("```sql\nSELECT product_category, SUM(total_amount) AS total_sales FROM processed_zone WHERE year = 2024 GROUP BY product_category;\n```"), None),
            (1, "summary", 1, _choice("All good."), None),
            (3, "sql", 1, _choice("SELECT gender, COUNT(*) FROM processed_zone GROUP BY gender"), None),
            (4, "sql", 1, None, "timeout"),
            (4, "sql", 2, _choice("SELECT COUNT(*) AS n FROM processed_zone;"), None),
            (4, "summary", 1, _choice("<script>alert(1)</script> & 'quotes' \"too\""), None),
            (5, "sql", 1, _choice("DROP TABLE processed_zone"), None),
            (6, "sql", 1, _choice("SELECT SUM(total_amount) AS total_sales FROM processed_zone WHERE year = 2024 AND month = 9"), None),
            (6, "summary", 1, _choice(None), None),
            (7, "sql", 1, [], None),
            (8, "sql", 1, _choice("SELECT SUM(sales_amount) FROM sales_data"), None),
        ],
        f"request_id bigint, stage string, attempt int, choices {REPLY}, error string",
    )
    return requests, replies


def test_outcomes_and_outbox(spark, small_dir, scratch, request_tables):
    requests, replies = request_tables
    zone = spark.read.parquet(f"{small_dir}/sales_history.parquet")
    outcome, outbox = requests_jobs.answer(spark, requests, replies, zone, scratch, dt.datetime(2024, 12, 1, 9, 0))
    status = {r["request_id"]: r for r in outcome.collect()}
    assert {k: v["status"] for k, v in status.items()} == {
        1: "ok", 2: "invalid", 3: "invalid", 4: "ok", 5: "failed", 6: "ok", 7: "no_sql", 8: "failed"
    }
    assert status[4]["row_count"] == 1 and status[1]["row_count"] > 0
    assert all((v["error"] is None) == (v["status"] == "ok") for v in status.values())
    # the DROP never ran
    assert spark.catalog.tableExists("processed_zone")
    mail = {r["request_id"]: r for r in outbox.collect()}
    assert sorted(mail) == [1, 4]
    assert mail[4]["send_to"] == "Eli@Example.COM"
    assert mail[4]["subject"] == "Data Insights: Numbers <b>now</b> & fast"
    html = mail[4]["html"]
    assert "<script" not in html and "&lt;script&gt;" in html and "Numbers &lt;b&gt;now&lt;/b&gt; &amp; fast" in html
    assert "&#x27;quotes&#x27; &quot;too&quot;" in html and "2024-12-01T09:00:00" in html
    written = spark.read.parquet(f"{scratch}/completions")
    assert written.filter("request_id = 4 AND stage = 'sql'").first()["attempt"] == 2


def test_each_request_has_one_prompt_with_its_whole_result(spark, small_dir, scratch, monkeypatch):
    # a made-up request whose SQL returns raw rows
    requests = spark.createDataFrame([(1, "All sales", "ana@example.com"), (2, "None", "bo@example.com"), (3, "One", "cy@example.com")], "request_id bigint, request_text string, stakeholder_email string")
    sql = "SELECT transaction_id FROM processed_zone"
    texts = {1: f"{sql} ORDER BY transaction_id", 2: f"{sql} WHERE false", 3: f"{sql} LIMIT 1"}
    replies = spark.createDataFrame([(i, "sql", 1, _choice(text), None) for i, text in texts.items()], f"request_id bigint, stage string, attempt int, choices {REPLY}, error string")
    zone = spark.read.parquet(f"{small_dir}/sales_history.parquet")
    ids = sorted(r[0] for r in zone.select("transaction_id").collect())
    for limit in (requests_jobs.VALUE_CHARS, 5000):
        monkeypatch.setattr(requests_jobs, "VALUE_CHARS", limit)
        outcome, _ = requests_jobs.answer(spark, requests, replies, zone, f"{scratch}/{limit}", dt.datetime(2024, 12, 1), prompts=True)
        assert {r.request_id: r.row_count for r in outcome.collect()} == {1: len(ids), 2: 0, 3: 1}
        prompts = spark.read.parquet(f"{scratch}/{limit}/summary_prompts").collect()
        assert {r.request_id: r.row_count for r in prompts} == {1: len(ids), 2: 0, 3: 1} and len(prompts) == 3
        held = {r.request_id: r for r in prompts}
        if limit == 5000:  # too large a result leaves the others alone
            assert held[1].results is None and held[1].prompt is None
        else:
            assert [row["transaction_id"] for row in json.loads(held[1].results)] == ids and held[1].results in held[1].prompt
        assert held[2].results == "[]" and len(json.loads(held[3].results)) == 1 and held[3].results in held[3].prompt


def test_fences_and_semicolons_are_stripped(spark):
    from saleslake.functions import strip_code_fences

    cases = {
        "```sql\nSELECT 1;\n```": "SELECT 1", "SELECT 2 ;;": "SELECT 2", "```\nSELECT 3\n```": "SELECT 3", "```SELECT 4```": "SELECT 4",
        "```sql SELECT 5```": "SELECT 5", "```SELECT\n6```": "SELECT\n6", "```spark-sql\r\nSELECT 7\r\n```": "SELECT 7", "```with\nq AS (SELECT 8) TABLE q```": "with\nq AS (SELECT 8) TABLE q",
    }
    df = spark.createDataFrame([(k,) for k in cases], "c string")
    assert {r[0]: r[1] for r in df.select("c", strip_code_fences("c")).collect()} == cases


@pytest.mark.parametrize("query", [
    "SELECT reflect('java.lang.Math', 'abs', 1)", "SELECT `java_method`('java.lang.Math', 'abs', 1)", "SELECT 1 WHERE Try_Reflect /* x */ ('a', 'b') = 1",
    "SELECT TRANSFORM (1) USING 'cat' AS (x)", 'SELECT "reflect"(1)', "WITH q AS (SELECT system.builtin.reflect('a', 'b')) SELECT * FROM q",
])
def test_queries_cannot_leave_spark(query):
    with pytest.raises(NotAQuery):
        check_read_only(query)


def test_harmless_queries_with_such_words_run():
    for query in ("SELECT 'reflect(x)' AS reflect", "SELECT transform(a, x -> x + 1) FROM t JOIN u USING (id)", "SELECT reflect FROM t -- java_method('x')"):
        assert check_read_only(query) == query


def test_email_rule(spark):
    from saleslake.functions import valid_email

    cases = {"a@b.co": True, " A@B.CO ": True, "a@b": False, "a@b.co\n": False, "a.b.c": False, "a@b.co; c@d.co": False, "a@b.co,c@d.co": False, None: False}
    df = spark.createDataFrame([(k,) for k in cases], "e string")
    assert {r[0]: r[1] for r in df.select("e", valid_email("e")).collect()} == cases


def test_complete_batch_with_stub_model(spark):
    def stub(prompts):
        if any("boom" in p for p in prompts):
            raise RuntimeError("service unavailable")
        return [json.dumps({"choices": [{"message": {"content": "SELECT 1"}}]}) for _ in prompts]

    reqs = spark.createDataFrame([(1, "total sales"), (2, "by gender")], "request_id bigint, request_text string")
    prompts = rq.build_sql_prompts(reqs, PROCESSED_SCHEMA)
    assert "total_amount decimal(10,2)" in prompts.first()["prompt"]
    out = rq.complete_batch(prompts, stub).withColumn("content", rq.completion_json_text())
    assert sorted(r["content"] for r in out.collect()) == ["SELECT 1", "SELECT 1"]
    bad = rq.complete_batch(prompts.withColumn("prompt", F.lit("boom")), stub)
    assert all(r["error"] and r["completion"] is None for r in bad.collect())


def test_request_jobs_run_on_tables(spark, small_dir):
    outcomes = requests_jobs.request_outcomes(spark, small_dir)
    ids = spark.read.parquet(f"{small_dir}/requests.parquet").select("request_id").distinct().count()
    assert outcomes.count() == ids
    outbox = requests_jobs.answer_requests(spark, small_dir)
    assert outbox.filter(F.col("html").contains("<script")).count() == 0


def test_topic_routing_accuracy(spark, data_root, scratch):
    requests = spark.read.parquet(f"{data_root}/sf0.1/requests.parquet")
    predictions, metrics = topic_jobs.train_and_route(spark, requests, scratch)
    assert metrics["test_accuracy"] >= 0.7 and metrics["test_accuracy"] > metrics["majority_rate"]
    untagged = t.labelled_split(requests)[2].count()
    assert predictions.count() == untagged
    labels = set(spark.read.parquet(f"{data_root}/sf0.1/requests.parquet").select("topic").distinct().dropna().toPandas()["topic"])
    assert {r["predicted_topic"] for r in predictions.collect()} <= labels
    assert predictions.filter((F.col("probability") < 0) | (F.col("probability") > 1)).count() == 0


def test_summary_prompts_carry_results(spark, small_dir):
    from saleslake.operators import reports as r
    from saleslake.operators.shaping import result_json

    sales = spark.read.parquet(f"{small_dir}/sales_history.parquet")
    results = result_json(r.gender_patterns(sales, 2024), "g").withColumn("request_id", F.lit(1).cast("bigint"))
    reqs = spark.createDataFrame([(1, " Gender patterns "), (2, "no results")], "request_id bigint, request_text string")
    prompts = {x["request_id"]: x["prompt"] for x in rq.build_summary_prompts(reqs, results).collect()}
    assert "Request: Gender patterns" in prompts[1] and '"gender"' in prompts[1]
    assert prompts[2].endswith("Results: []")
