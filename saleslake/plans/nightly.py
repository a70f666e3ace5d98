"""The nightly run: load new sales, bring the table in line, answer the requests from it.

Every step can be repeated.  The load skips ids that the zone holds, the catalog follows the files,
answers are worked out in a fresh folder for each attempt, and the outbox takes only messages that
it lacks.  A run that stopped anywhere is therefore mended by starting it again.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession

from saleslake.plans import load
from saleslake.plans.load_jobs import INCREMENTAL_RUN_DATE, PROCESSED
from saleslake.plans.requests_jobs import answer
from saleslake.session import work_dir
from saleslake.sources.catalog import add_columns_table, crawl_table
from saleslake.sources.partitioned import append_partitioned
from saleslake.sources.tables import read_if_present, read_table, scan_table


def send_new(spark: SparkSession, messages: DataFrame, outbox: str) -> None:
    """Append the messages of requests that the outbox has no message for."""
    sent = read_if_present(spark, outbox)
    new = messages if sent is None else messages.join(sent.select("request_id"), "request_id", "left_anti")
    new.write.mode("append").parquet(outbox)


def run_night(
    spark: SparkSession,
    raw: DataFrame,
    requests: DataFrame,
    replies: DataFrame,
    zone: str,
    root: str,
    table: str = PROCESSED,
    checkpoint: dt.datetime | str = load.DEFAULT_CHECKPOINT,
    processed_date: dt.date | str | None = None,
) -> DataFrame:
    """Load what arrived since `checkpoint` into the files at `zone`, then answer all requests from `table`.

    Returns request_id, status, row_count and results, the query's rows as a JSON array (null unless
    the status is 'ok').  The load's state, the answers and the outbox are kept under `root`.
    """
    now = dt.datetime.now(dt.timezone.utc).replace(microsecond=0)
    load.incremental_load(spark, raw, zone, f"{root}/state", checkpoint=checkpoint, processed_date=processed_date or now.date(), keep=("channel",))
    crawl_table(spark, table, zone)
    add_columns_table(spark, table, {"channel": "string"})  # also when no loaded row has brought the column yet
    attempt = f"{root}/answers/{uuid.uuid4().hex}"
    outcome, messages = answer(spark, requests, replies, scan_table(spark, table), attempt, now, prompts=True)
    send_new(spark, messages, f"{root}/outbox")
    results = spark.read.parquet(f"{attempt}/summary_prompts").select("request_id", "results")
    return outcome.join(results, "request_id", "left").select("request_id", "status", "row_count", "results")


def nightly_insights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One night over the stored sales history: the answer to every request, new sales included."""
    root = work_dir(spark, "nightly")
    zone = f"{root}/processed-zone"
    append_partitioned(read_table(spark, tables_dir, "sales_history"), zone)
    tables = [read_table(spark, tables_dir, name) for name in ("raw_transactions", "requests", "model_replies")]
    return run_night(spark, *tables, zone, root, processed_date=INCREMENTAL_RUN_DATE)
