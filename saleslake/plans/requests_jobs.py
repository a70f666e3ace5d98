"""Answering the request table: outcomes per request and an outbox of rendered reports.

Generated SQL can only be planned on the driver, so the distinct SQL texts of
valid requests (one per request at most, never data rows) are gathered there
and each runs as its own distributed Spark job, several at a time.  Every step
writes its table (completions, outcomes, outbox) before the next one reads it.
Summary prompts hold whole results, so they are made last and only on request.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from saleslake.operators import requests as rq
from saleslake.plans.sql import run_all
from saleslake.schema import PROCESSED_TABLE
from saleslake.session import work_dir
from saleslake.sources.tables import read_table


#: A result of more characters than this does not go into one value of a table; only its request fails.
VALUE_CHARS = 500_000_000


def run_generated_sql(spark: SparkSession, with_sql: DataFrame, root: str, parallelism: int = 16) -> tuple[DataFrame, DataFrame]:
    """Run each distinct SQL text of valid requests and store its rows under `root`.

    Returns one row per text (sql_text, query, row_count, error) and the stored
    rows of all that ran (query, position, record).
    """
    texts = [r["sql_text"] for r in with_sql.filter(F.col("valid") & F.col("sql_text").isNotNull()).select("sql_text").distinct().collect()]
    outcome, rows = run_all(spark, texts, root, parallelism)
    ran = spark.createDataFrame([(text, number, reason) for text, (number, reason) in outcome.items()], "sql_text string, query int, error string")
    counts = ran.join(rows.groupBy("query").agg(F.count(F.lit(1)).alias("n")), "query", "left")
    return counts.select("sql_text", "query", F.when(F.col("error").isNull(), F.coalesce("n", F.lit(0))).alias("row_count"), "error"), rows


def result_texts(rows: DataFrame) -> DataFrame:
    """The rows of each query in order as one JSON array: query, n_rows, json.

    json is null if it would exceed `VALUE_CHARS`.
    """
    sizes = rows.groupBy("query").agg(F.count(F.lit(1)).alias("n_rows"), F.sum(F.length("record") + F.lit(4)).alias("chars"))
    fitting = rows.join(sizes.where(F.col("chars") <= VALUE_CHARS), "query", "left_semi")
    in_order = F.transform(F.array_sort(F.collect_list(F.struct("position", "record"))), lambda r: r["record"])
    texts = fitting.groupBy("query").agg(F.concat(F.lit("[\n  "), F.array_join(in_order, ",\n  "), F.lit("\n]")).alias("json"))
    return sizes.join(texts, "query", "left").select("query", "n_rows", "json")


def answer(
    spark: SparkSession,
    requests: DataFrame,
    replies: DataFrame,
    zone: DataFrame,
    root: str,
    run_at: dt.datetime,
    prompts: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Write completions, outcomes and outbox under `root`; return (outcomes, outbox) read back.

    With `prompts`, summary prompts are written after them.
    """
    zone.createOrReplaceTempView(PROCESSED_TABLE)
    rq.latest_completions(replies).write.mode("errorifexists").parquet(f"{root}/completions")
    completions = spark.read.parquet(f"{root}/completions")
    checked = rq.validate_requests(rq.distinct_requests(requests))
    with_sql = rq.sql_requests(checked, completions).cache()
    results, rows = run_generated_sql(spark, with_sql, f"{root}/query-results")
    rq.outcomes(with_sql, results).write.mode("errorifexists").parquet(f"{root}/outcomes")
    outcome = spark.read.parquet(f"{root}/outcomes")
    rq.render_outbox(checked, outcome, completions, run_at).write.mode("errorifexists").parquet(f"{root}/outbox")
    if prompts:
        ran = with_sql.join(outcome.filter("status = 'ok'").select("request_id"), "request_id")
        texts = ran.join(results.select("sql_text", "query"), "sql_text").join(result_texts(rows), "query").select("request_id", "n_rows", "json")
        results_text = F.when(F.col("n_rows").isNull(), "[]").otherwise(F.col("json"))
        asked = rq.build_summary_prompts(ran, texts).select("request_id", F.coalesce("n_rows", F.lit(0)).alias("row_count"), results_text.alias("results"), "prompt")
        asked.withColumn("prompt", F.when(F.col("results").isNotNull(), F.col("prompt"))).write.mode("errorifexists").parquet(f"{root}/summary_prompts")
    with_sql.unpersist()
    return outcome, spark.read.parquet(f"{root}/outbox")


def _run(spark: SparkSession, tables_dir: str, root: str | None = None, prompts: bool = False) -> tuple[DataFrame, DataFrame]:
    return answer(
        spark,
        read_table(spark, tables_dir, "requests"),
        read_table(spark, tables_dir, "model_replies"),
        read_table(spark, tables_dir, "sales_history"),
        root or work_dir(spark, "requests"),
        dt.datetime.now(dt.timezone.utc).replace(microsecond=0),
        prompts,
    )


def request_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per request: valid or not, usable SQL or not, and whether that SQL ran, with its row count."""
    return _run(spark, tables_dir)[0].select("request_id", "status", "row_count", "error")


def answer_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The outbox of rendered reports for every answered request."""
    return _run(spark, tables_dir)[1].select("request_id", "send_to", "subject", "html")


def summary_prompts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every request whose SQL ran: its rows as JSON and the prompt for the stakeholder summary.

    One row per request.  A result too large for one value leaves both null; its rows are stored all the same.
    """
    root = work_dir(spark, "requests")
    _run(spark, tables_dir, root, prompts=True)
    return spark.read.parquet(f"{root}/summary_prompts")
