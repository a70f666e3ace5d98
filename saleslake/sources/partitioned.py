"""The day-partitioned Parquet processed zone: appending, reading back, compacting, exporting.

Writes ask adaptive execution to *rebalance* rows by the partition keys before
the write: every day's rows go to as few tasks as possible (few files per day),
but a hot day (Black Friday, December) is split across several tasks instead of
landing in one, and many tiny days are coalesced.  `maxRecordsPerFile` caps a
single file.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from saleslake.schema import PARTITION_KEYS, PROCESSED_SCHEMA


TARGET_FILE_BYTES = 256 * 1024 * 1024


def append_partitioned(
    df: DataFrame,
    path: str,
    keys: Sequence[str] = PARTITION_KEYS,
    max_records_per_file: int = 5_000_000,
    mode: str = "append",
    target_file_bytes: int = TARGET_FILE_BYTES,
) -> None:
    """Append Snappy Parquet under key=value directories, aiming at `target_file_bytes` per file.

    Adaptive execution sizes rebalanced partitions by its advisory partition
    size, so that setting is raised to the target for the duration of the write
    (and restored); a day larger than the target is split into several files.
    """
    spark = df.sparkSession
    key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(key, None)
    spark.conf.set(key, str(target_file_bytes))
    try:
        (
            df.hint("rebalance", *keys)
            .write.mode(mode)
            .option("compression", "snappy")
            .option("maxRecordsPerFile", max_records_per_file)
            .partitionBy(*keys)
            .parquet(path)
        )
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


def scan_partitioned(spark: SparkSession, root: str, schema: T.StructType | None = PROCESSED_SCHEMA, merge_schema: bool = False) -> DataFrame:
    """Read a partitioned zone; year/month/day come from directory names as integers.

    With the schema given, both `month=01` and `month=1` read as 1, and files
    such as `_SUCCESS` and `.crc` are ignored.  `merge_schema` unions the
    columns of all files, so columns added later read as NULL in older files.
    """
    reader = spark.read.option("mergeSchema", str(merge_schema).lower())
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(root)
    return df.select(*schema.fieldNames()) if schema is not None else df


def day_file_counts(df: DataFrame, rows_per_file: int, keys: Sequence[str] = PARTITION_KEYS) -> DataFrame:
    """Per day: how many files the compacted day needs, ceil(rows / rows_per_file)."""
    return df.groupBy(*keys).agg(F.ceil(F.count(F.lit(1)) / F.lit(rows_per_file)).cast("int").alias("_files"))


def compact_partitions(
    df: DataFrame,
    dst: str,
    rows_per_file: int = 1_000_000,
    keys: Sequence[str] = PARTITION_KEYS,
) -> None:
    """Rewrite a zone into few large files per day at a new location, rows unchanged.

    Each day needs n = ceil(rows / rows_per_file) files.  Rows get a salt in
    [0, n) from a hash of their values, and the data is shuffled on (day, salt):
    a day is written by at most n tasks, one file each, so no day exceeds n files
    while a big day is still written in parallel.  The per-day file counts are a
    table with one row per day (bounded by the calendar, not by the data).
    """
    counts = day_file_counts(df, rows_per_file, keys)
    salted = df.join(counts, list(keys), "inner").withColumn(
        "_salt", F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.col("_files"))
    )
    spark = df.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    (
        salted.repartition(parts, *keys, "_salt")
        .drop("_salt", "_files")
        .write.mode("errorifexists")
        .option("compression", "snappy")
        .partitionBy(*keys)
        .parquet(dst)
    )


def write_results(df: DataFrame, output: str, run_id: str, fmt: str = "csv") -> str:
    """Save one query result under `<output>/<run_id>/` (CSV with a header, or Parquet)."""
    path = f"{output.rstrip('/')}/{run_id}"
    writer = df.write.mode("errorifexists")
    if fmt == "csv":
        writer.option("header", "true").csv(path)
    else:
        writer.format(fmt).save(path)
    return path
