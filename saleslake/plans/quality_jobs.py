"""Raw-zone audits as jobs over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from saleslake.operators import quality as q
from saleslake.schema import DATABASE, RAW_TABLE
from saleslake.sources.tables import read_table, table_path


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "raw_transactions")


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return q.quality_report(_raw(spark, tables_dir), read_table(spark, tables_dir, "categories"))


def vocabulary_conformance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return q.vocabulary_conformance(_raw(spark, tables_dir), read_table(spark, tables_dir, "categories"))


def duplicate_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return q.duplicate_conflicts(_raw(spark, tables_dir))


def late_arrival_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return q.late_arrival_report(_raw(spark, tables_dir))


def heavy_hitter_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return q.heavy_hitter_customers(_raw(spark, tables_dir))


def infer_raw_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Infer a type per raw text column and register the raw table with it.

    The table is a view in the catalog that types the stored text as it is read, so no file is
    written again.
    """
    raw = _raw(spark, tables_dir)
    inferred = q.infer_column_types(raw).cache()
    types = {r["column_name"]: r["inferred_type"] for r in inferred.collect()}
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {DATABASE}")
    source = table_path(tables_dir, "raw_transactions")
    spark.sql(f"CREATE OR REPLACE VIEW {DATABASE}.{RAW_TABLE} AS SELECT {q.typed_columns(raw.columns, types)} FROM parquet.`{source}`")
    return inferred


def resend_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    return q.resend_corrections(_raw(spark, tables_dir))
