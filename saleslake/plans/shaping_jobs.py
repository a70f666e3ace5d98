"""Result shaping, saved and ad-hoc SQL, and table description as jobs over a folder of tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saleslake.operators import reports as r
from saleslake.operators.shaping import ReportCache, mask_columns as mask, page_results as page, results_to_json as to_json
from saleslake.plans.sql import export_records, run_template as run_saved
from saleslake.schema import PROCESSED_TABLE
from saleslake.session import work_dir
from saleslake.sources.catalog import describe_columns
from saleslake.sources.tables import read_table, table_path

# The saved monthly demographics query; :year and :month are bound at run time.
MONTHLY_DEMOGRAPHICS_TEMPLATE = """
SELECT year, month, gender, product_category,
       SUM(total_amount) AS revenue, COUNT(*) AS transaction_count, AVG(age) AS avg_customer_age
FROM processed_zone
WHERE year = :year AND month = :month
GROUP BY year, month, gender, product_category
ORDER BY revenue DESC
"""

# An example ad-hoc request: sales per category and month of 2024.
CATEGORY_MONTH_SALES_QUERY = """
SELECT product_category, month, SUM(total_amount) AS total_sales, COUNT(*) AS transactions
FROM processed_zone WHERE year = 2024 GROUP BY product_category, month
"""

CACHED_REPORTS = {
    "category_sales_year": lambda zone: r.category_sales_year(zone, 2024),
    "gender_patterns": lambda zone: r.gender_patterns(zone, 2024),
    "age_group_revenue": lambda zone: r.age_group_revenue(zone, 2024),
}


def _sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "sales_history")


def _register_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    zone = _sales(spark, tables_dir)
    zone.createOrReplaceTempView(PROCESSED_TABLE)
    return zone


def results_to_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two report results serialised as JSON arrays, one row each."""
    sales = _sales(spark, tables_dir)
    return to_json(
        {
            "category_sales_year": r.category_sales_year(sales, 2024),
            "gender_patterns": r.gender_patterns(sales, 2024),
        }
    )


def cache_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fill the report cache from the zone and read the category report back from it."""
    cache = ReportCache(spark, work_dir(spark, "report_cache"), CACHED_REPORTS, table_path(tables_dir, "sales_history"))
    cache.refresh()
    return cache.read("category_sales_year").select("product_category", "total_sales")


def mask_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zone rows with customer ids hashed and age and gender dropped."""
    keep = ["transaction_id", "date", "customer_key", "product_category", "quantity", "price_per_unit",
            "total_amount", "year", "month", "day"]
    return mask(_sales(spark, tables_dir), {"customer_id": "customer_key"}, drop=["age", "gender"], keep=keep)


def page_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positions 21 to 30 of the 2024 customer-value ranking."""
    sales = _sales(spark, tables_dir)
    base = sales.filter(F.col("year") == 2024).groupBy("customer_id").agg(F.sum("total_amount").alias("customer_value"))
    order = [F.col("customer_value").desc_nulls_last(), F.col("customer_id").asc_nulls_last()]
    return page(base, order, offset=20, size=10)


def run_template(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The saved monthly demographics query for March 2024, parameters bound as values."""
    _register_zone(spark, tables_dir)
    return run_saved(spark, MONTHLY_DEMOGRAPHICS_TEMPLATE, {"year": 2024, "month": 3})


def adhoc_query_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run an ad-hoc query and export its rows as string records to a per-run folder."""
    _register_zone(spark, tables_dir)
    return export_records(spark, CATEGORY_MONTH_SALES_QUERY, work_dir(spark, "query_results"), uuid.uuid4().hex)


def describe_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return describe_columns(spark, _sales(spark, tables_dir), view="processed_zone_described")


CACHE_REPORT_SQL = r.CATEGORY_SALES_YEAR_SQL

MASK_COLUMNS_SQL = """
SELECT transaction_id, date, sha256(customer_id) AS customer_key, product_category, quantity,
       price_per_unit, total_amount, year, month, day
FROM sales_history
"""

PAGE_RESULTS_SQL = """
SELECT position, customer_id, customer_value FROM (
  SELECT customer_id, customer_value,
         row_number() OVER (ORDER BY customer_value DESC NULLS LAST, customer_id ASC NULLS LAST) AS position
  FROM (SELECT customer_id, SUM(total_amount) AS customer_value FROM sales_history WHERE year = 2024 GROUP BY customer_id))
WHERE position BETWEEN 21 AND 30
"""

RUN_TEMPLATE_SQL = r.MONTHLY_DEMOGRAPHICS_SQL.replace("month = 6", "month = 3")

DESCRIBE_TABLE_SQL = """
SELECT column_name AS col_name,
       CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'DATE' THEN 'date' WHEN 'INTEGER' THEN 'int'
            ELSE lower(column_type) END AS data_type
FROM (DESCRIBE sales_history)
"""
