"""What customers buy together, and sales precomputed at every level of detail."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from saleslake.schema import GUEST_CUSTOMER


def category_pairs(sales: DataFrame) -> DataFrame:
    """Pairs of categories that one customer bought on one day, with their lift.

    A basket holds each category once, so it is at most as large as the list of
    categories.  Guests are left out, as many people share that id.
    """
    bought = sales.select("customer_id", "date", F.trim("product_category").alias("category"))
    bought = bought.filter((F.col("customer_id") != "") & (F.col("customer_id") != GUEST_CUSTOMER) & (F.col("category") != ""))
    baskets = bought.groupBy("customer_id", "date").agg(F.array_sort(F.collect_set("category")).alias("held"))
    later = lambda a, i: F.transform(F.slice("held", i + 2, F.size("held")), lambda b: F.struct(a.alias("a"), b.alias("b")))
    pairs = baskets.select(F.explode(F.flatten(F.transform("held", later))).alias("p")).groupBy("p.a", "p.b").agg(F.count(F.lit(1)).alias("baskets"))
    single = baskets.select(F.explode("held").alias("category")).groupBy("category").agg(F.count(F.lit(1)).alias("n"))
    of = lambda side: single.select(F.col("category").alias(f"category_{side}"), F.col("n").alias(f"baskets_{side}"))
    named = pairs.select(F.col("a").alias("category_a"), F.col("b").alias("category_b"), "baskets")
    joined = named.join(of("a"), "category_a").join(of("b"), "category_b")
    every = baskets.agg(F.count(F.lit(1)).cast("double")).scalar()
    lift = F.col("baskets") * every / (F.col("baskets_a") * F.col("baskets_b"))
    return joined.select("category_a", "category_b", "baskets", "baskets_a", "baskets_b", lift.alias("lift"))


def sales_cube(sales: DataFrame, categories: DataFrame) -> DataFrame:
    """Transactions, customers and revenue by month, department and gender, with every subtotal."""
    columns = ["month", "department", "gender"]
    departments = categories.select(F.col("category").alias("_category"), "department")
    placed = sales.select(
        F.date_format("date", "yyyy-MM").alias("month"), "gender", "total_amount", F.trim("product_category").alias("_category"),
        F.when(~F.col("customer_id").isin("", GUEST_CUSTOMER), F.col("customer_id")).alias("_customer"),
    ).join(departments, "_category", "left").withColumn("department", F.coalesce("department", F.lit("unknown")))
    level = F.concat_ws("+", *[F.when(F.grouping(c) == 0, F.lit(c)) for c in columns])
    cube = placed.cube(*columns).agg(
        level.alias("level"), F.count(F.lit(1)).alias("transactions"), F.count_distinct("_customer").alias("customers"),
        F.sum("total_amount").cast("decimal(20,2)").alias("revenue"),
    )
    return cube.select(F.when(F.col("level") == "", "total").otherwise(F.col("level")).alias("level"), *columns, "transactions", "customers", "revenue")


def first_loaded(zone: DataFrame) -> DataFrame:
    """One row per transaction id: the copy loaded first, unchanged; other copies go."""
    order = ["processed_date", "date", "customer_id", "product_category", "total_amount", "quantity", "price_per_unit", "gender", "age", "data_source"]
    copies = Window.partitionBy("transaction_id").orderBy(*[F.col(c).asc_nulls_last() for c in order])
    return zone.withColumn("_copy", F.row_number().over(copies)).filter("_copy = 1").drop("_copy")
