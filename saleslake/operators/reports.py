"""The ready-made sales reports over the processed zone.

Each report takes the processed-zone DataFrame first and returns a small
DataFrame.  Filters are on the partition keys (year, month), so a scan of the
day-partitioned zone reads only the needed directories, and only the columns a
report uses are read.  Aggregations run as partial (map-side) then final hash
aggregates, so a hot key such as the guest customer never gathers raw rows in
one task.  Top-k reports end in Spark's TakeOrderedAndProject.

Conventions: rows are counted as stored (repeats included); text keys group
exactly as stored; sums skip NULLs and are NULL when nothing is summed; means
are doubles computed as exact decimal sum / count.

The `*_SQL` constants state each report's result in plain SQL over a table named
`sales_history`, with the default parameters; the tests compare with them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def as_date(value: dt.date | str) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def mean(col: str) -> Column:
    """Mean of the non-NULL values as a double: exact decimal sum divided once by the count."""
    return F.try_divide(F.sum(col).cast("double"), F.count(col))


def revenue(col: str = "total_amount") -> Column:
    return F.sum(col)


def rows() -> Column:
    return F.count(F.lit(1))


def _in_year(sales: DataFrame, year: int) -> DataFrame:
    return sales.filter(F.col("year") == year)


def _in_month(sales: DataFrame, year: int, month: int) -> DataFrame:
    return sales.filter((F.col("year") == year) & (F.col("month") == month))


def top_k(df: DataFrame, value: str, key: str | list[str], k: int) -> DataFrame:
    """The k rows with the highest value; ties by key ascending; NULL values last."""
    keys = [key] if isinstance(key, str) else key
    return df.orderBy(F.col(value).desc_nulls_last(), *[F.col(c).asc_nulls_last() for c in keys]).limit(k)


def by_revenue(df: DataFrame, value: str, key: str | list[str]) -> DataFrame:
    keys = [key] if isinstance(key, str) else key
    return df.orderBy(F.col(value).desc_nulls_last(), *[F.col(c).asc_nulls_last() for c in keys])


def category_sales_from_month(sales: DataFrame, year: int = 2024, month: int = 7) -> DataFrame:
    """Sales per product category for a year from a given month onward."""
    return (
        sales.filter((F.col("year") == year) & (F.col("month") >= month))
        .groupBy("product_category")
        .agg(revenue().alias("total_sales"))
    )


CATEGORY_SALES_FROM_MONTH_SQL = """
SELECT product_category, SUM(total_amount) AS total_sales
FROM sales_history WHERE year = 2024 AND month >= 7
GROUP BY product_category
"""


def gender_summary(sales: DataFrame, year: int = 2024) -> DataFrame:
    """Transactions, revenue and mean transaction value per gender for a year."""
    return (
        _in_year(sales, year)
        .groupBy("gender")
        .agg(rows().alias("transaction_count"), revenue().alias("revenue"), mean("total_amount").alias("avg_transaction"))
    )


GENDER_SUMMARY_SQL = """
SELECT gender, COUNT(*) AS transaction_count, SUM(total_amount) AS revenue,
       CAST(SUM(total_amount) AS DOUBLE) / COUNT(total_amount) AS avg_transaction
FROM sales_history WHERE year = 2024 GROUP BY gender
"""


def age_band(age: str = "age") -> Column:
    """Age bands of the demographic reports; younger ages fall in '18-24', unknown ages in '55+'."""
    a = F.col(age)
    return (
        F.when(a < 25, "18-24")
        .when(a < 35, "25-34")
        .when(a < 45, "35-44")
        .when(a < 55, "45-54")
        .otherwise("55+")
    )


def age_group_revenue(sales: DataFrame, year: int = 2024) -> DataFrame:
    """Transactions and revenue per age band, highest revenue first."""
    agg = (
        _in_year(sales, year)
        .groupBy(age_band().alias("age_group"))
        .agg(rows().alias("transactions"), revenue().alias("revenue"))
    )
    return by_revenue(agg, "revenue", "age_group")


AGE_GROUP_REVENUE_SQL = """
SELECT CASE WHEN age < 25 THEN '18-24' WHEN age < 35 THEN '25-34' WHEN age < 45 THEN '35-44'
            WHEN age < 55 THEN '45-54' ELSE '55+' END AS age_group,
       COUNT(*) AS transactions, SUM(total_amount) AS revenue
FROM sales_history WHERE year = 2024 GROUP BY 1 ORDER BY revenue DESC NULLS LAST, age_group
"""


def category_performance(sales: DataFrame, year: int = 2024) -> DataFrame:
    """Per category: transactions, units, revenue and the plain mean unit price."""
    agg = (
        _in_year(sales, year)
        .groupBy("product_category")
        .agg(
            rows().alias("transaction_count"),
            F.sum("quantity").alias("total_quantity"),
            revenue().alias("revenue"),
            mean("price_per_unit").alias("avg_price"),
        )
    )
    return by_revenue(agg, "revenue", "product_category")


CATEGORY_PERFORMANCE_SQL = """
SELECT product_category, COUNT(*) AS transaction_count, CAST(SUM(quantity) AS BIGINT) AS total_quantity,
       SUM(total_amount) AS revenue, CAST(SUM(price_per_unit) AS DOUBLE) / COUNT(price_per_unit) AS avg_price
FROM sales_history WHERE year = 2024 GROUP BY product_category
ORDER BY revenue DESC NULLS LAST, product_category
"""


def top_customers(sales: DataFrame, year: int = 2024, k: int = 10) -> DataFrame:
    """The k customers with the highest spend in a year.

    Spark plans the distinct count by first shuffling on (customer, transaction),
    so even the guest-checkout customer's transactions are spread over tasks
    before they are counted.
    """
    agg = (
        _in_year(sales, year)
        .groupBy("customer_id")
        .agg(
            F.count_distinct("transaction_id").alias("total_transactions"),
            revenue().alias("customer_value"),
            mean("total_amount").alias("avg_transaction"),
        )
    )
    return top_k(agg, "customer_value", "customer_id", k)


TOP_CUSTOMERS_SQL = """
SELECT customer_id, COUNT(DISTINCT transaction_id) AS total_transactions, SUM(total_amount) AS customer_value,
       CAST(SUM(total_amount) AS DOUBLE) / COUNT(total_amount) AS avg_transaction
FROM sales_history WHERE year = 2024 GROUP BY customer_id
ORDER BY customer_value DESC NULLS LAST, customer_id LIMIT 10
"""


def category_sales_year(sales: DataFrame, year: int = 2024) -> DataFrame:
    """Sales per product category for a year."""
    return _in_year(sales, year).groupBy("product_category").agg(revenue().alias("total_sales"))


CATEGORY_SALES_YEAR_SQL = """
SELECT product_category, SUM(total_amount) AS total_sales
FROM sales_history WHERE year = 2024 GROUP BY product_category
"""


def top_spenders_month(sales: DataFrame, year: int = 2024, month: int = 9, k: int = 5) -> DataFrame:
    """The k customers who spent most in one month."""
    agg = _in_month(sales, year, month).groupBy("customer_id").agg(revenue().alias("spending"))
    return top_k(agg, "spending", "customer_id", k)


TOP_SPENDERS_MONTH_SQL = """
SELECT customer_id, SUM(total_amount) AS spending
FROM sales_history WHERE year = 2024 AND month = 9 GROUP BY customer_id
ORDER BY spending DESC NULLS LAST, customer_id LIMIT 5
"""


def gender_patterns(sales: DataFrame, year: int = 2024) -> DataFrame:
    """Transaction count and mean spend per gender."""
    return (
        _in_year(sales, year)
        .groupBy("gender")
        .agg(rows().alias("transactions"), mean("total_amount").alias("avg_spend"))
    )


GENDER_PATTERNS_SQL = """
SELECT gender, COUNT(*) AS transactions, CAST(SUM(total_amount) AS DOUBLE) / COUNT(total_amount) AS avg_spend
FROM sales_history WHERE year = 2024 GROUP BY gender
"""


def avg_age_by_category(sales: DataFrame, year: int = 2024) -> DataFrame:
    """Mean age per product category, over transactions (a customer counts once per row)."""
    return _in_year(sales, year).groupBy("product_category").agg(F.avg("age").alias("avg_age"))


AVG_AGE_BY_CATEGORY_SQL = """
SELECT product_category, AVG(age) AS avg_age
FROM sales_history WHERE year = 2024 GROUP BY product_category
"""


def category_sales_month(sales: DataFrame, year: int = 2024, month: int = 1) -> DataFrame:
    """Sales per product category for one month."""
    return _in_month(sales, year, month).groupBy("product_category").agg(revenue().alias("total_sales"))


CATEGORY_SALES_MONTH_SQL = """
SELECT product_category, SUM(total_amount) AS total_sales
FROM sales_history WHERE year = 2024 AND month = 1 GROUP BY product_category
"""


def gender_month_range(sales: DataFrame, year: int = 2024, first_month: int = 1, last_month: int = 3) -> DataFrame:
    """Transactions and revenue per gender over an inclusive range of months."""
    return (
        sales.filter((F.col("year") == year) & F.col("month").between(first_month, last_month))
        .groupBy("gender")
        .agg(rows().alias("transactions"), revenue().alias("revenue"))
    )


GENDER_MONTH_RANGE_SQL = """
SELECT gender, COUNT(*) AS transactions, SUM(total_amount) AS revenue
FROM sales_history WHERE year = 2024 AND month BETWEEN 1 AND 3 GROUP BY gender
"""


def monthly_demographics(sales: DataFrame, year: int = 2024, month: int = 6) -> DataFrame:
    """Revenue, transactions and mean age per gender and category for one month."""
    agg = (
        _in_month(sales, year, month)
        .groupBy("year", "month", "gender", "product_category")
        .agg(
            revenue().alias("revenue"),
            rows().alias("transaction_count"),
            F.avg("age").alias("avg_customer_age"),
        )
    )
    return by_revenue(agg, "revenue", ["gender", "product_category"])


MONTHLY_DEMOGRAPHICS_SQL = """
SELECT year, month, gender, product_category, SUM(total_amount) AS revenue,
       COUNT(*) AS transaction_count, AVG(age) AS avg_customer_age
FROM sales_history WHERE year = 2024 AND month = 6
GROUP BY year, month, gender, product_category
ORDER BY revenue DESC NULLS LAST, gender, product_category
"""


def record_count(sales: DataFrame, year: int = 2024) -> DataFrame:
    """One row: the number of stored records for a year (0 if none)."""
    return _in_year(sales, year).agg(rows().alias("total_records"))


RECORD_COUNT_SQL = "SELECT COUNT(*) AS total_records FROM sales_history WHERE year = 2024"


def month_of(as_of: dt.date | str) -> tuple[int, int]:
    d = as_date(as_of)
    return d.year, d.month


def previous_month(as_of: dt.date | str) -> tuple[int, int]:
    d = as_date(as_of)
    return (d.year - 1, 12) if d.month == 1 else (d.year, d.month - 1)


def quarter_months(as_of: dt.date | str) -> tuple[int, int, int]:
    d = as_date(as_of)
    first = 3 * ((d.month - 1) // 3) + 1
    return d.year, first, first + 2


def gender_sales_this_month(sales: DataFrame, as_of: dt.date | str = "2024-09-15") -> DataFrame:
    """Sales per gender for the calendar month containing `as_of` (never the clock)."""
    year, month = month_of(as_of)
    return _in_month(sales, year, month).groupBy("gender").agg(revenue().alias("total_sales"))


GENDER_SALES_THIS_MONTH_SQL = """
SELECT gender, SUM(total_amount) AS total_sales
FROM sales_history WHERE year = 2024 AND month = 9 GROUP BY gender
"""


def top_categories_quarter(sales: DataFrame, as_of: dt.date | str = "2024-08-20", k: int = 5) -> DataFrame:
    """The k categories with the most revenue in the calendar quarter containing `as_of`."""
    year, lo, hi = quarter_months(as_of)
    agg = (
        sales.filter((F.col("year") == year) & F.col("month").between(lo, hi))
        .groupBy("product_category")
        .agg(revenue().alias("revenue"))
    )
    return top_k(agg, "revenue", "product_category", k)


TOP_CATEGORIES_QUARTER_SQL = """
SELECT product_category, SUM(total_amount) AS revenue
FROM sales_history WHERE year = 2024 AND month BETWEEN 7 AND 9 GROUP BY product_category
ORDER BY revenue DESC NULLS LAST, product_category LIMIT 5
"""


def total_sales_this_month(sales: DataFrame, as_of: dt.date | str = "2024-09-15") -> DataFrame:
    """One row: total sales in the calendar month containing `as_of`; NULL if none."""
    year, month = month_of(as_of)
    return _in_month(sales, year, month).agg(revenue().alias("total_sales"))


TOTAL_SALES_THIS_MONTH_SQL = """
SELECT SUM(total_amount) AS total_sales FROM sales_history WHERE year = 2024 AND month = 9
"""


def gender_by_category(sales: DataFrame, year: int = 2024) -> DataFrame:
    """Transactions, revenue and mean spend per gender and category."""
    return (
        _in_year(sales, year)
        .groupBy("gender", "product_category")
        .agg(rows().alias("transactions"), revenue().alias("revenue"), mean("total_amount").alias("avg_spend"))
    )


GENDER_BY_CATEGORY_SQL = """
SELECT gender, product_category, COUNT(*) AS transactions, SUM(total_amount) AS revenue,
       CAST(SUM(total_amount) AS DOUBLE) / COUNT(total_amount) AS avg_spend
FROM sales_history WHERE year = 2024 GROUP BY gender, product_category
"""


def category_sales_last_month(sales: DataFrame, as_of: dt.date | str = "2024-01-15") -> DataFrame:
    """Sales per category for the calendar month before `as_of`, across year ends."""
    year, month = previous_month(as_of)
    return _in_month(sales, year, month).groupBy("product_category").agg(revenue().alias("total_sales"))


CATEGORY_SALES_LAST_MONTH_SQL = """
SELECT product_category, SUM(total_amount) AS total_sales
FROM sales_history WHERE year = 2023 AND month = 12 GROUP BY product_category
"""
