"""Crawling uploaded branch files into the raw table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from saleslake.schema import CLEAN_COLUMNS, DATABASE, RAW_TABLE
from saleslake.session import work_dir
from saleslake.sources.raw_files import crawl_raw_files as parse_uploads
from saleslake.sources.tables import read_if_present, read_table, table_path
from saleslake.streaming.loads import load_uploads, run_to_end, upload_rows


def crawl_raw_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse the uploaded CSV files, store them as the raw table and register it in the catalog."""
    path = f"{work_dir(spark, 'raw_zone')}/raw"
    parse_uploads(read_table(spark, tables_dir, "raw_files")).write.mode("errorifexists").parquet(path)
    table = f"{DATABASE}.{RAW_TABLE}_files"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {DATABASE}")
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    spark.sql(f"CREATE TABLE {table} USING parquet LOCATION '{path}'")
    return spark.table(table)


def stream_branch_uploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the table of uploaded files as a stream and return the transactions that the zone lacked."""
    root, history = work_dir(spark, "branch_uploads"), read_table(spark, tables_dir, "sales_history")
    files, path = read_table(spark, tables_dir, "raw_files"), table_path(tables_dir, "raw_files")
    stream = spark.readStream.schema(files.schema).parquet(f"{path[:-1]}[{path[-1]}]")  # as a pattern, it may also be a single file
    run_to_end(load_uploads(spark, stream, f"{root}/processed", f"{root}/checkpoint", known=history))
    empty = upload_rows(files.limit(0))
    loaded = read_if_present(spark, f"{root}/processed")
    return empty if loaded is None else loaded.select(empty.columns)
