"""Merging small files of a registered table, day by day, guided by their stored size."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from saleslake.schema import PARTITION_KEYS
from saleslake.sources.catalog import move_partitions_table
from saleslake.sources.tables import scan_table

SMALL_FILE_BYTES = 128 << 20
TARGET_BYTES = 512 << 20


def packed_files(zone: DataFrame, small_bytes: int = SMALL_FILE_BYTES, target_bytes: int = TARGET_BYTES) -> DataFrame:
    """The files of each day that has small files to merge, with the number of the new file that each goes to.

    Whole files are packed one after the other up to `target_bytes`, so a new file has at most that
    and the size of one old file.  Days whose files would not become fewer are left out.
    """
    files = zone.select(*PARTITION_KEYS, "_metadata.file_path", "_metadata.file_size").groupBy(*PARTITION_KEYS, "file_path").agg(F.max("file_size").alias("bytes"))
    day = Window.partitionBy(*PARTITION_KEYS)
    so_far = F.sum("bytes").over(day.orderBy("file_path")) - F.col("bytes")
    packed = files.withColumn("piece", F.floor(so_far / target_bytes))
    worth = (F.min("bytes").over(day) < small_bytes) & (F.size(F.collect_set("piece").over(day)) < F.count("piece").over(day))
    return packed.withColumn("_worth", worth).where("_worth").drop("_worth")


def compact_small_days(spark: SparkSession, table: str, root: str, small_bytes: int = SMALL_FILE_BYTES, target_bytes: int = TARGET_BYTES) -> int:
    """Rewrite the days of a partitioned table that have small files to merge; returns how many.

    Other days stay untouched.  New files go to a folder of their own under `root`, and the table
    is pointed at them once they are complete, so a stop at any time loses and repeats nothing.
    """
    zone = scan_table(spark, table)
    folder = f"{root}/compacted-{uuid.uuid4().hex[:12]}"
    files = packed_files(zone, small_bytes, target_bytes)
    files.write.parquet(f"{folder}/files")
    files = spark.read.parquet(f"{folder}/files")
    days = files.select(*PARTITION_KEYS).distinct().collect()  # bounded by the calendar
    if not days:
        return 0
    pieces = files.select(*PARTITION_KEYS, "piece").distinct().count()
    label = F.concat_ws("-", *PARTITION_KEYS)
    rows = zone.where(label.isin(["-".join(str(v) for v in day) for day in days])).withColumn("file_path", F.col("_metadata.file_path"))
    placed = rows.join(files.select("file_path", "piece"), "file_path").drop("file_path")
    placed.repartition(pieces, *PARTITION_KEYS, "piece").drop("piece").write.partitionBy(*PARTITION_KEYS).parquet(f"{folder}/days")
    move_partitions_table(spark, table, days, f"{folder}/days")
    return len(days)
