"""Basket pairs, the dashboard cube and the repair of repeated loads over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from saleslake.operators import baskets
from saleslake.plans.load import read_zone
from saleslake.session import work_dir
from saleslake.sources.partitioned import append_partitioned
from saleslake.sources.tables import read_table


def category_basket_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which product categories sell together, to plan cross-promotions."""
    return baskets.category_pairs(read_table(spark, tables_dir, "sales_history"))


def dashboard_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One table with all subtotals that a sales dashboard shows."""
    return baskets.sales_cube(read_table(spark, tables_dir, "sales_history"), read_table(spark, tables_dir, "categories"))


def repair_duplicate_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the zone anew with one row per transaction; the old zone stays until it is complete."""
    target = f"{work_dir(spark, 'repaired_zone')}/processed"
    append_partitioned(baskets.first_loaded(read_table(spark, tables_dir, "sales_history")), target)
    return read_zone(spark, target)
