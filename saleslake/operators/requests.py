"""Turning stakeholder requests into rendered reports.

A table of requests goes through: validation, SQL from a language model,
execution of that SQL, a summary from the model, and an outbox row.  Model
completions come either from a recorded replies table or from a caller-supplied
function applied in Arrow batches (`complete_batch`); either way they are
written to a table before use, so a task retry never asks the model twice for
a different answer.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from saleslake.functions import html_escape, strip_code_fences, valid_email
from saleslake.schema import DATABASE, PARTITION_KEYS, PROCESSED_TABLE

SUBJECT_PREFIX = "Data Insights: "

SQL_INSTRUCTION = (
    "You are a data analyst. Write one Spark SQL SELECT statement that answers the request. "
    "Use only the table and columns listed. Return only the SQL."
)
SUMMARY_INSTRUCTION = (
    "Write a business-friendly summary of these query results for a stakeholder, under the headings "
    "'Executive Summary', 'Key Findings', 'Actionable Insights' and 'Data Quality Notes'."
)


def distinct_requests(requests: DataFrame) -> DataFrame:
    """One row per request id (a double-submitted form repeats the whole row)."""
    return requests.dropDuplicates(["request_id"])


def validate_requests(requests: DataFrame) -> DataFrame:
    """Add `valid` and `reject_reason`: the text must be non-blank and the address one local@domain.tld."""
    text = F.trim(F.col("request_text"))
    reason = (
        F.when(text.isNull() | (text == ""), F.lit("request text is blank"))
        .when(~valid_email("stakeholder_email"), F.lit("stakeholder email is not a single valid address"))
    )
    return requests.withColumn("reject_reason", reason).withColumn("valid", F.col("reject_reason").isNull())


def completion_text(col: str | Column) -> Column:
    """The first choice's message text of a completion given as an array of choice structs."""
    c = F.col(col) if isinstance(col, str) else col
    return c[0]["message"]["content"]


def latest_completions(replies: DataFrame) -> DataFrame:
    """Per request and stage, the text of the highest attempt whose choices are non-empty."""
    usable = replies.filter(F.size("choices") > 0)
    return usable.groupBy("request_id", "stage").agg(
        F.max_by(completion_text("choices"), "attempt").alias("content"),
        F.max("attempt").alias("attempt"),
    )


def completion_json_text(col: str = "completion") -> Column:
    """The first choice's text of a completion given as JSON text."""
    return F.get_json_object(F.col(col), "$.choices[0].message.content")


def sql_requests(requests: DataFrame, completions: DataFrame) -> DataFrame:
    """Valid requests with the cleaned SQL text of their latest SQL completion (NULL if none)."""
    sql = completions.filter(F.col("stage") == "sql").select(
        "request_id",
        F.col("content").alias("sql_content"),
        strip_code_fences("content").alias("sql_text"),
    )
    return requests.join(sql, "request_id", "left")


def outcomes(requests_with_sql: DataFrame, results: DataFrame) -> DataFrame:
    """Per request: status invalid / no_sql / failed / ok, row count when ok, and a reason otherwise.

    `results` has one row per distinct SQL text: sql_text, row_count, error.
    """
    joined = requests_with_sql.join(results, "sql_text", "left")
    content = F.trim(F.col("sql_content"))
    no_sql = content.isNull() | (content == "")
    status = (
        F.when(~F.col("valid"), "invalid")
        .when(no_sql, "no_sql")
        .when(F.col("error").isNotNull() | F.col("row_count").isNull(), "failed")
        .otherwise("ok")
    )
    error = (
        F.when(~F.col("valid"), F.col("reject_reason"))
        .when(no_sql, F.lit("no usable SQL reply"))
        .when(F.col("error").isNotNull(), F.col("error"))
        .when(F.col("row_count").isNull(), F.lit("query did not run"))
    )
    return joined.select(
        "request_id",
        status.alias("status"),
        F.when(status == "ok", F.col("row_count")).cast("bigint").alias("row_count"),
        error.alias("error"),
    )


def render_outbox(requests: DataFrame, outcome: DataFrame, completions: DataFrame, run_at: dt.datetime) -> DataFrame:
    """One message per answered, valid request that has a summary: recipient, subject, escaped HTML."""
    summary = completions.filter(F.col("stage") == "summary").select("request_id", F.col("content").alias("summary"))
    answered = outcome.filter(F.col("status") == "ok").select("request_id")
    rows = requests.join(answered, "request_id", "inner").join(summary, "request_id", "inner").filter(F.col("summary").isNotNull())
    text = F.trim(F.col("request_text"))
    page = """<!doctype html>
<title>Sales report</title>
<h1>Your sales report</h1>
<blockquote>%s</blockquote>
<div style="white-space: pre-wrap">%s</div>
<footer>Prepared %s</footer>"""
    html = F.format_string(page, html_escape(text), html_escape(F.col("summary")), F.lit(run_at.isoformat()))
    return rows.select(
        "request_id",
        F.trim(F.col("stakeholder_email")).alias("send_to"),
        F.concat(F.lit(SUBJECT_PREFIX), text).alias("subject"),
        html.alias("html"),
    )


# --- prompts and live completions -------------------------------------------------------------


def table_description(schema: T.StructType, table: str = PROCESSED_TABLE, database: str = DATABASE) -> str:
    cols = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema.fields)
    return f"Database {database}, table {table}: {cols}. Partition keys: {', '.join(PARTITION_KEYS)}."


def build_sql_prompts(requests: DataFrame, schema: T.StructType, table: str = PROCESSED_TABLE) -> DataFrame:
    """Add `prompt`: the instruction, the live table description and the request text."""
    return requests.withColumn(
        "prompt",
        F.format_string("%s\n%s\nRequest: %s", F.lit(SQL_INSTRUCTION), F.lit(table_description(schema, table)), F.trim("request_text")),
    )


def build_summary_prompts(requests: DataFrame, results: DataFrame) -> DataFrame:
    """Add `prompt`: the request and its results as JSON, asking for a stakeholder summary."""
    joined = requests.join(results, "request_id", "left")
    return joined.withColumn(
        "prompt",
        F.format_string("%s\nRequest: %s\nResults: %s", F.lit(SUMMARY_INSTRUCTION), F.trim("request_text"), F.coalesce("json", F.lit("[]"))),
    )


def complete_batch(df: DataFrame, model: Callable[[list[str]], list[str]], prompt_col: str = "prompt", key: str = "request_id") -> DataFrame:
    """Call a caller-supplied model on each prompt, in Arrow batches on the executors.

    `model` takes a list of prompts and returns one completion JSON text per
    prompt.  If a batch fails or brings another number of answers, its prompts
    are sent one by one; a prompt that fails then yields an error in its row.
    Write the result to a table before using it.
    """
    schema = T.StructType(
        [
            T.StructField(key, df.schema[key].dataType, True),
            T.StructField("completion", T.StringType(), True),
            T.StructField("error", T.StringType(), True),
        ]
    )

    def ask(prompts: list[str]) -> tuple[list[str] | None, str | None]:
        try:
            out = list(model(prompts))
        except Exception as e:  # the model service failed for these prompts
            return None, f"{type(e).__name__}: {e}"
        return (out, None) if len(out) == len(prompts) else (None, f"{len(out)} answers to {len(prompts)} prompts")

    def call(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            prompts = pdf[prompt_col].fillna("").tolist()
            out, err = ask(prompts)
            if out is None:
                singly = [ask([prompt]) for prompt in prompts]
                out, err = [o[0] if o else None for o, _ in singly], [e for _, e in singly]
            else:
                err = [None] * len(out)
            yield pd.DataFrame({key: pdf[key], "completion": out, "error": err})

    return df.select(key, prompt_col).mapInPandas(call, schema)
