"""Correcting stored sales in place, day by day.

Only days that hold a changed row are written again, to a folder of their own.  The table is
pointed at them once that write is complete, so a stop at any time leaves every day either as it
was or corrected, and a rerun finishes the rest.  Old files stay until someone removes them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saleslake.operators.baskets import first_loaded
from saleslake.operators.clean import clean_sales
from saleslake.schema import DATABASE, PARTITION_KEYS, POSITIVE_COLUMNS, PROCESSED_COLUMNS, PROCESSED_TABLE
from saleslake.session import work_dir
from saleslake.sources.catalog import add_columns_table, register_table, set_partition_table
from saleslake.sources.partitioned import append_partitioned
from saleslake.sources.tables import read_table, scan_table

PROCESSED = f"{DATABASE}.{PROCESSED_TABLE}"
RESEND_SUFFIX = "_resend.csv"


def latest_resends(raw: DataFrame) -> DataFrame:
    """The valid row of each id that arrived last in a corrected re-delivery."""
    resends = raw.where(F.col("file_name").endswith(RESEND_SUFFIX)).withColumn("recency", -F.unix_micros("arrived_at"))
    return clean_sales(resends, first=("recency",)).select("transaction_id", *POSITIVE_COLUMNS)


def with_corrections(zone: DataFrame, corrections: DataFrame) -> DataFrame:
    """The zone's rows with corrected quantity, price and total, and `changed` where one of them differs.

    A missing value in a correction leaves the stored one.  `corrected` stays true once it is.
    """
    fixes = corrections.select("transaction_id", *[F.col(c).alias(f"new_{c}") for c in POSITIVE_COLUMNS])
    joined = zone.join(fixes, "transaction_id", "left")
    value = {c: F.coalesce(f"new_{c}", c) for c in POSITIVE_COLUMNS}
    changed = F.lit(False)
    for c in POSITIVE_COLUMNS:
        changed = changed | ~value[c].eqNullSafe(F.col(c))
    joined = joined.withColumn("changed", changed).withColumn("corrected", F.coalesce("corrected", F.lit(False)) | F.col("changed"))
    return joined.withColumns(value).select(*zone.columns, "changed")


def apply_corrections(spark: SparkSession, table: str, corrections: DataFrame, root: str) -> int:
    """Correct a registered zone with one row per transaction; returns the number of days written again.

    The table gets a column `corrected`.  New files go under `root`.  Corrections of unknown ids add
    nothing, and applying the same ones again changes nothing.
    """
    add_columns_table(spark, table, {"corrected": "boolean"})
    zone = scan_table(spark, table)
    days = with_corrections(zone, corrections).where("changed").select(*PARTITION_KEYS).distinct().collect()  # bounded by the calendar
    if not days:
        return 0
    label = F.concat_ws("-", *PARTITION_KEYS)
    touched = zone.where(label.isin(["-".join(str(v) for v in day) for day in days]))
    folder = f"{root}/corrected-{uuid.uuid4().hex[:12]}"
    append_partitioned(with_corrections(touched, corrections).drop("changed"), folder)
    for day in days:
        place = "/".join(f"{k}={day[k]}" for k in PARTITION_KEYS)
        set_partition_table(spark, table, day.asDict(), f"{folder}/{place}")
    spark.catalog.refreshTable(table)
    return len(days)


def apply_resends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bring corrected re-deliveries into the repaired zone and read it by name."""
    root = work_dir(spark, "corrected_zone")
    append_partitioned(first_loaded(read_table(spark, tables_dir, "sales_history")), f"{root}/processed-zone")
    register_table(spark, PROCESSED, f"{root}/processed-zone")
    apply_corrections(spark, PROCESSED, latest_resends(read_table(spark, tables_dir, "raw_transactions")), root)
    return scan_table(spark, PROCESSED).select(*PROCESSED_COLUMNS, F.coalesce("corrected", F.lit(False)).alias("corrected"))


APPLY_RESENDS_SQL = """
WITH start AS (
  SELECT * FROM sales_history
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY processed_date, date, customer_id, product_category, total_amount NULLS LAST,
    quantity NULLS LAST, price_per_unit NULLS LAST, gender NULLS LAST, age NULLS LAST, data_source) = 1
), texts AS (
  SELECT trim(transaction_id, ' ') AS id, trim(date, ' ') AS day, trim(customer_id, ' ') AS customer, trim(gender, ' ') AS gender, trim(age, ' ') AS age,
         trim(product_category, ' ') AS category, trim(quantity, ' ') AS q, trim(price_per_unit, ' ') AS p, trim(total_amount, ' ') AS t, arrived_at
  FROM raw_transactions WHERE file_name LIKE '%\\_resend.csv' ESCAPE '\\'
), typed AS (
  SELECT id, customer, gender, category, arrived_at, t IS NULL AS no_total,
         CASE WHEN regexp_full_match(day, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(day AS DATE) END AS day,
         CASE WHEN regexp_full_match(age, '-?[0-9]+') THEN TRY_CAST(age AS INTEGER) END AS age,
         CASE WHEN regexp_full_match(q, '-?[0-9]+') THEN TRY_CAST(q AS INTEGER) END AS q,
         CASE WHEN regexp_full_match(p, '-?[0-9]+([.][0-9]+)?') THEN TRY_CAST(p AS DECIMAL(10,2)) END AS p,
         CASE WHEN regexp_full_match(t, '-?[0-9]+([.][0-9]+)?') THEN TRY_CAST(t AS DECIMAL(10,2)) END AS t
  FROM texts
), fixes AS (
  SELECT id, q, p, t FROM (
    SELECT id, day, customer, category, arrived_at, gender, age, CASE WHEN q > 0 THEN q END AS q, CASE WHEN p > 0 THEN p END AS p, CASE WHEN t > 0 THEN t END AS t
    FROM typed WHERE id IS NOT NULL AND day IS NOT NULL AND customer IS NOT NULL AND category IS NOT NULL AND NOT no_total)
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY arrived_at DESC, day, customer, category, t NULLS LAST, q NULLS LAST, p NULLS LAST, gender NULLS LAST, age NULLS LAST) = 1
)
SELECT s.* REPLACE (COALESCE(q, quantity) AS quantity, COALESCE(p, price_per_unit) AS price_per_unit, COALESCE(t, total_amount) AS total_amount),
       COALESCE(q <> quantity OR (q IS NOT NULL AND quantity IS NULL), false) OR COALESCE(p <> price_per_unit OR (p IS NOT NULL AND price_per_unit IS NULL), false)
       OR COALESCE(t <> total_amount OR (t IS NOT NULL AND total_amount IS NULL), false) AS corrected
FROM start s LEFT JOIN fixes ON id = transaction_id
"""
