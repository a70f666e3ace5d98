"""The conformed and the rebuilt processed zone, and what the sales history tells, over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saleslake.operators import conform, repurchase
from saleslake.operators.baskets import first_loaded
from saleslake.operators.clean import add_lineage, clean_sales, drop_null_keys, skip_unfinished_files, trim_values, parse_date
from saleslake.plans.corrections import PROCESSED, latest_resends, with_corrections
from saleslake.schema import PROCESSED_COLUMNS
from saleslake.session import work_dir
from saleslake.sources.catalog import register_table
from saleslake.sources.partitioned import append_partitioned
from saleslake.sources.raw_files import crawl_raw_files
from saleslake.sources.tables import read_table, scan_table


def conform_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the repaired zone with one vocabulary, so that reports no longer split groups, and read it back."""
    sales = first_loaded(read_table(spark, tables_dir, "sales_history"))
    conformed = conform.conform_sales(sales, read_table(spark, tables_dir, "categories"))
    path = f"{work_dir(spark, 'conformed_zone')}/conformed"
    append_partitioned(conformed, path)
    return spark.read.schema(conformed.schema).parquet(path).select(conformed.columns)


def revenue_restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Why a month's revenue moved after it was reported."""
    return conform.revenue_restatements(read_table(spark, tables_dir, "raw_transactions"))


def repeat_purchase_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whom to win back: the probability that a customer buys within 90 days of 2024-07-01."""
    return repurchase.repeat_purchase_scores(read_table(spark, tables_dir, "sales_history"))


def rebuilt_sales(raw: DataFrame, uploads: DataFrame, history: DataFrame, processed_date: str = "2024-10-01") -> DataFrame:
    """One row per transaction from all sources: both raw feeds, then stored rows whose files are gone.

    Both feeds are cleaned as one, so a transaction that both hold counts once.  Corrected
    re-deliveries then replace quantity, price and total.
    """
    daily = skip_unfinished_files(raw)
    feeds = daily.drop("arrived_at").unionByName(uploads, allowMissingColumns=True)
    in_daily = drop_null_keys(parse_date(trim_values(daily))).select("transaction_id", F.lit("raw_zone").alias("_feed")).distinct()
    cleaned = add_lineage(clean_sales(feeds), processed_date).join(in_daily, "transaction_id", "left")
    cleaned = cleaned.withColumn("data_source", F.coalesce("_feed", F.lit("branch_uploads"))).select(PROCESSED_COLUMNS)
    kept = first_loaded(history).join(cleaned.select("transaction_id"), "transaction_id", "left_anti")
    zone = cleaned.unionByName(kept.select(PROCESSED_COLUMNS)).withColumn("corrected", F.lit(False))
    return with_corrections(zone, latest_resends(raw)).select(PROCESSED_COLUMNS)


def rebuild_processed_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the zone at a new location; the catalog's table moves there once it is complete.

    The rows are stored before they are dealt to days.  Writing days raises the size of all shuffle
    partitions in its plan, and the joins would sort several such large partitions at once.
    """
    raw, files, history = (read_table(spark, tables_dir, name) for name in ("raw_transactions", "raw_files", "sales_history"))
    root = work_dir(spark, "rebuilt_zone")
    path = f"{root}/processed-zone"
    rows = rebuilt_sales(raw, crawl_raw_files(files), history)
    rows.write.parquet(f"{root}/rows")
    append_partitioned(spark.read.schema(rows.schema).parquet(f"{root}/rows"), path)
    register_table(spark, PROCESSED, path)
    return scan_table(spark, PROCESSED).select(PROCESSED_COLUMNS)
