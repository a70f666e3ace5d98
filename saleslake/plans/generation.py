"""Letting a caller's model write the SQL for stakeholder requests.

Each different prompt is sent once.  Replies go to a log before anything uses them, and a later run
asks only for what the log lacks, so neither a rerun nor a repeated request pays for an answer twice.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import sha256

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saleslake.operators import requests as rq
from saleslake.session import work_dir
from saleslake.sources.tables import read_if_present, read_table

REPLIES = "prompt string, reply string, error string"


def digest_model(prompt: str) -> str:
    """Stands in for a model: a digest of the prompt, and a failure on any question mark."""
    if "?" in prompt:
        raise ValueError("no answer to questions")
    return sha256(prompt.encode()).hexdigest()


def ask_each(prompts: DataFrame, model: Callable[[str], str]) -> DataFrame:
    """(prompt, reply, error) with the model's reply to each prompt, or the reason why it has none."""

    def answer(prompt: str) -> tuple[str, str | None, str | None]:
        try:
            reply = model(prompt)
            return (prompt, reply, None) if isinstance(reply, str) else (prompt, None, "the model gave no text")
        except Exception as e:  # whatever a model raises concerns this prompt alone
            return prompt, None, f"{type(e).__name__}: {e}"

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame([answer(prompt) for prompt in batch["prompt"]], columns=["prompt", "reply", "error"])

    return prompts.select("prompt").mapInPandas(run, REPLIES)


def generate_sql(spark: SparkSession, requests: DataFrame, zone: DataFrame, log: str, model: Callable[[str], str] = digest_model) -> DataFrame:
    """One row per valid request: request_id, prompt, reply, error.

    The prompt holds the table's columns as they are now.  `log` is the folder of stored replies;
    prompts that failed before are asked again.
    """
    valid = rq.validate_requests(rq.distinct_requests(requests)).where("valid")
    prompts = rq.build_sql_prompts(valid, zone.schema).select("request_id", "prompt")
    known = read_if_present(spark, log)
    asked = prompts.select("prompt").distinct()
    if known is not None:
        asked = asked.join(known.where("error is null"), "prompt", "left_anti")
    ask_each(asked, model).write.mode("append").parquet(log)
    replies = spark.read.schema(REPLIES).parquet(log)
    latest = replies.groupBy("prompt").agg(F.max("reply").alias("reply"), F.max("error").alias("error"))
    return prompts.join(latest, "prompt").select("request_id", "prompt", "reply", F.when(F.col("reply").isNull(), F.col("error")).alias("error"))


def generate_request_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prompts and replies for all valid requests, with the stand-in model."""
    log = f"{work_dir(spark, 'generated-sql')}/replies"
    return generate_sql(spark, read_table(spark, tables_dir, "requests"), read_table(spark, tables_dir, "sales_history"), log)
