"""Streaming over a landing folder where raw files arrive.

The file source keeps, in its checkpoint, which files it has already read, and
hands new files to each micro-batch oldest first, so micro-batches follow the
order in which files landed.  Every query here is restartable from its
checkpoint folder and can run continuously or, with `available_now`, process
what has landed and stop.

* `stream_load` cleans each micro-batch and appends only transaction ids the
  processed zone lacks.  The anti-join reads *all* zone keys (a repeat may carry
  another date), which also makes a replayed micro-batch harmless.
* `hourly_arrivals` and `file_quality` are native streaming aggregations; their
  state has one entry per (hour, file) or per file, never per row, and each
  trigger writes the complete current result.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from saleslake.functions import plain_decimal, strict_date
from saleslake.operators.clean import add_lineage, clean_sales, skip_unfinished_files
from saleslake.operators.quality import with_vocabulary_flag
from saleslake.plans.load import arrivals_since, without_known, zone_keys
from saleslake.schema import CLEAN_COLUMNS, RAW_SCHEMA, REQUIRED_COLUMNS
from saleslake.sources.keys import KeyIndex
from saleslake.sources.partitioned import append_partitioned
from saleslake.sources.raw_files import data_files, parse_csv_files


def raw_stream(spark: SparkSession, landing: str, fmt: str = "parquet", files_per_trigger: int = 50) -> DataFrame:
    """Raw rows as a stream of newly landed files (any depth), oldest files first.

    Parquet landing files carry `file_name` and `arrived_at`.  CSV files, whose
    headers may differ, get them from the file itself: its path and its modification time.
    """
    reader = spark.readStream.option("maxFilesPerTrigger", files_per_trigger).option("recursiveFileLookup", "true")
    if fmt != "csv":
        return reader.schema(RAW_SCHEMA).format(fmt).load(landing)
    files = reader.option("pathGlobFilter", "*.csv").text(landing, wholetext=True)
    named = files.select(
        F.col("value").alias("content"), F.col("_metadata.file_path").alias("file_name"), F.col("_metadata.file_modification_time").alias("arrived_at")
    )
    return parse_csv_files(named)


def _start(df: DataFrame, sink, checkpoint: str, mode: str, available_now: bool, name: str) -> StreamingQuery:
    writer = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).queryName(name).foreachBatch(sink)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def load_micro_batch(
    batch: DataFrame,
    target: str,
    known: DataFrame | None,
    since: dt.datetime | str,
    processed_date: dt.date | str,
    source: str = "raw_zone",
    index: KeyIndex | None = None,
    index_roots: Sequence[str] = (),
) -> None:
    """Clean one micro-batch (earliest arrival wins per id) and append ids the zone lacks.

    With `index`, earlier micro-batches' files are indexed first and the batch is
    checked against the bucketed id index instead of every zone file.
    """
    spark = batch.sparkSession
    fresh = arrivals_since(batch, since)
    cleaned = clean_sales(fresh, first=("arrived_at",))
    if index is not None:
        index.sync([*index_roots, target])
        new = without_known(cleaned, index)
    else:
        new = without_known(cleaned, zone_keys(spark, target, known))
    append_partitioned(add_lineage(new, processed_date, source), target)


def stream_load(
    spark: SparkSession,
    stream: DataFrame,
    target: str,
    checkpoint: str,
    known: DataFrame | None = None,
    since: dt.datetime | str = "2024-10-01 00:00:00",
    processed_date: dt.date | str = "2024-12-31",
    available_now: bool = True,
    index: KeyIndex | None = None,
    index_roots: Sequence[str] = (),
) -> StreamingQuery:
    """Start the streaming load of raw rows into the day-partitioned zone at `target`.

    `known` holds zone rows stored outside `target`; no watermark is used, so a
    late row simply goes to its own date's partition.
    """

    def sink(batch: DataFrame, batch_id: int) -> None:
        load_micro_batch(batch, target, known, since, processed_date, index=index, index_roots=index_roots)

    return _start(stream, sink, checkpoint, "append", available_now, "stream_load")


def upload_rows(uploads: DataFrame) -> DataFrame:
    """Cleaned transactions of uploaded files (file_name, modified_at, content), with channel and data_source.

    Of rows with the same id the one from the earliest file stays, ties by the file's name.
    """
    raw = parse_csv_files(data_files(uploads).select("file_name", "modified_at", "content"))
    raw = raw.withColumn("channel", F.nullif(F.trim("channel"), F.lit("")))  # before rows are compared by it
    cleaned = clean_sales(raw, first=("modified_at", "file_name"), keep=("channel", "file_name"))
    return cleaned.select(*CLEAN_COLUMNS, "channel", F.col("file_name").alias("data_source"))


def load_uploads(spark: SparkSession, uploads: DataFrame, target: str, checkpoint: str, known: DataFrame | None = None, available_now: bool = True) -> StreamingQuery:
    """Start the streaming load of uploaded files with differing headers into the day-partitioned zone at `target`.

    `uploads` is a stream of (file_name, modified_at, content) in order of upload.  Only ids that
    neither `known` nor the zone holds are appended, so a batch that is done again adds no row twice.
    """

    def sink(batch: DataFrame, batch_id: int) -> None:
        append_partitioned(without_known(upload_rows(batch), zone_keys(spark, target, known)), target)

    return _start(uploads, sink, checkpoint, "append", available_now, "load_uploads")


def _overwrite_sink(path: str):
    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)

    return sink


def hourly_arrivals_state(stream: DataFrame) -> DataFrame:
    """Per arrival hour and file: rows and the sum of plain-number amounts."""
    rows = skip_unfinished_files(stream)
    return rows.groupBy(F.window("arrived_at", "1 hour").start.alias("window_start"), "file_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(plain_decimal(F.trim("total_amount"))).alias("amount"),
    )


def hourly_arrivals(spark: SparkSession, stream: DataFrame, state_out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep the per-(hour, file) counts current in `state_out` as files land."""
    return _start(hourly_arrivals_state(stream), _overwrite_sink(state_out), checkpoint, "complete", available_now, "hourly_arrivals")


def hourly_totals(state: DataFrame) -> DataFrame:
    """Per arrival hour: rows, distinct files and amount, from the streaming state table."""
    return state.groupBy("window_start").agg(
        F.sum("rows").alias("rows"),
        F.count("file_name").alias("files"),
        F.sum("amount").cast("decimal(20,2)").alias("amount"),
    )


def file_quality_counts(stream: DataFrame, categories: DataFrame) -> DataFrame:
    """Per landed file: rows, rule violations and first arrival (a stream-static join with the vocabulary)."""
    rows = with_vocabulary_flag(skip_unfinished_files(stream), categories)
    t = {c: F.trim(F.col(c)) for c in ("date", "gender", "product_category", *REQUIRED_COLUMNS)}

    def blank(c):
        return c.isNull() | (c == "")

    missing = F.lit(False)
    for c in REQUIRED_COLUMNS:
        missing = missing | blank(t[c])
    return rows.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(~blank(t["date"]) & strict_date(t["date"]).isNull()).alias("bad_date"),
        F.count_if(~blank(t["gender"]) & ~t["gender"].isin("Male", "Female")).alias("bad_gender"),
        F.count_if(~blank(t["product_category"]) & ~F.col("_in_vocab")).alias("bad_category"),
        F.count_if(missing).alias("missing_key"),
        F.min("arrived_at").alias("first_arrival"),
    )


def file_quality(
    spark: SparkSession,
    stream: DataFrame,
    categories: DataFrame,
    out: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep per-file quality counts current in `out` as files land."""
    return _start(file_quality_counts(stream, categories), _overwrite_sink(out), checkpoint, "complete", available_now, "file_quality")


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now query to finish, raising its error if it failed."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def ingest_new_files(
    spark: SparkSession,
    landing: str,
    target: str,
    checkpoint: str,
    fmt: str = "csv",
    since: dt.datetime | str = "1970-01-01 00:00:00",
    index: KeyIndex | None = None,
) -> StreamingQuery:
    """Process only files that landed since the last run: clean them and append new ids.

    The stream's checkpoint remembers which files were read, so each run (for
    example a daily scheduled one) picks up exactly the new files and stops.
    """
    return stream_load(spark, raw_stream(spark, landing, fmt), target, checkpoint, since=since, index=index)
