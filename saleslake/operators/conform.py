"""Stored sales brought to the documented standards, and how reported revenue changed later."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from saleslake.functions import utc_date
from saleslake.operators.clean import (
    CLEANED_RAW_SQL,
    conform_types,
    dedup_by_key,
    drop_null_keys,
    normalize_columns,
    nullify_non_positive,
    parse_date,
    skip_unfinished_files,
    trim_values,
)
from saleslake.operators.quality import folded
from saleslake.schema import GUEST_CUSTOMER


def conform_sales(sales: DataFrame, categories: DataFrame) -> DataFrame:
    """Sales, one row per transaction, with one spelling per category and one gender per customer.

    A category becomes the vocabulary's name for it and brings its department; unknown ones are
    only trimmed.  A customer's gender is the one recorded most often, on a tie the latest.  Guests
    share an id, so their rows keep their own.  What is not recognised as a gender and ages that
    are not positive become NULL.  Conforming the result again changes nothing.
    """
    names = categories.groupBy(folded(F.col("category")).alias("_key")).agg(F.min(F.struct("category", "department")).alias("_known"))
    spellings = sales.select("product_category").distinct().withColumn("_key", folded(F.col("product_category")))
    known = spellings.join(names, "_key").select("product_category", "_known")

    said = F.lower(F.trim("gender"))
    gender = F.when(said.isin("male", "m"), "Male").when(said.isin("female", "f"), "Female")
    guest = F.coalesce(F.col("customer_id").isin("", GUEST_CUSTOMER), F.lit(True))
    # guests find no profile, so their many rows may be spread over all tasks of the join
    rows = sales.withColumns({"_gender": gender, "_spread": F.when(guest, F.xxhash64("transaction_id")).otherwise(F.lit(0))})
    male, female = F.count_if(F.col("_gender") == "Male"), F.count_if(F.col("_gender") == "Female")
    latest = F.max_by("_gender", F.struct("date", "transaction_id"))
    profiles = rows.where(~guest & F.col("_gender").isNotNull()).groupBy("customer_id").agg(
        F.when(male > female, "Male").when(female > male, "Female").otherwise(latest).alias("_usual"), F.lit(0).cast("bigint").alias("_spread")
    )
    joined = rows.join(profiles, ["customer_id", "_spread"], "left").join(known, "product_category", "left")
    values = {
        "product_category": F.coalesce("_known.category", F.trim("product_category")),
        "gender": F.when(guest, F.col("_gender")).otherwise(F.col("_usual")),
        "age": F.when(F.col("age") > 0, F.col("age")),
    }
    columns = [c for c in sales.columns if c != "department"]
    return joined.select(*[values.get(c, F.col(c)).alias(c) for c in columns], F.col("_known.department").alias("department"))


def revenue_restatements(raw: DataFrame) -> DataFrame:
    """Each month's revenue as it was known at the end of that and every later month.

    Of the rows of a transaction that had arrived by then, the last one to arrive counts.  Per
    transaction and month of arrival one row is left; where it replaces an earlier one, it takes
    back what that one had added, so every row is counted once and the months are added up.
    """
    landed = skip_unfinished_files(normalize_columns(raw))
    valid = nullify_non_positive(conform_types(drop_null_keys(parse_date(trim_values(landed)))))
    month = lambda date: F.trunc(date, "month")
    arrived = valid.withColumns({"known": month(utc_date("arrived_at")), "recency": -F.unix_micros("arrived_at")})
    last = dedup_by_key(arrived, keys=("transaction_id", "known"), first=("recency",)).select(
        "transaction_id", "known", month(F.col("date")).alias("sales"), F.coalesce("total_amount", F.lit(0)).cast("decimal(20,2)").alias("amount")
    )
    before = F.lag(F.struct("sales", "amount")).over(Window.partitionBy("transaction_id").orderBy("known"))
    added = F.struct("sales", "amount", F.lit(1).alias("n"))
    taken = F.struct("before.sales", (-F.col("before.amount")).cast("decimal(20,2)").alias("amount"), F.lit(-1).alias("n"))
    steps = last.withColumn("before", before).select("known", F.explode(F.when(F.col("before").isNull(), F.array(added)).otherwise(F.array(added, taken))).alias("step"))
    changes = steps.groupBy("step.sales", "known").agg(F.sum("step.n").alias("n"), F.sum("step.amount").alias("amount"))

    # from here on there is a row per pair of months
    end = landed.agg(month(F.max(utc_date("arrived_at"))).alias("end"))
    months = changes.groupBy("sales").agg(F.min("known").alias("start")).join(F.broadcast(end), F.col("start") <= F.col("end"))
    filled = months.select("sales", F.explode(F.sequence("start", "end", F.expr("INTERVAL 1 MONTH"))).alias("known")).join(changes, ["sales", "known"], "left")
    so_far = Window.partitionBy("sales").orderBy("known")
    return filled.select(
        F.date_format("sales", "yyyy-MM").alias("sales_month"), F.date_format("known", "yyyy-MM").alias("known_month"),
        F.coalesce(F.sum("n").over(so_far), F.lit(0)).cast("bigint").alias("transactions"),
        F.coalesce(F.sum("amount").over(so_far), F.lit(0)).cast("decimal(20,2)").alias("revenue"),
        F.when(F.row_number().over(so_far) > 1, F.coalesce("amount", F.lit(0))).cast("decimal(21,2)").alias("change"),
    )


# Every month is worked out from all rows that had arrived by its end.
REVENUE_RESTATEMENTS_SQL = CLEANED_RAW_SQL.split(", ranked AS (")[0].replace("{since}", "TIMESTAMP '1900-01-01 00:00:00'") + """
, ends AS (
  SELECT strftime(m, '%Y-%m') AS known_month FROM (
    SELECT unnest(generate_series(date_trunc('month', min(CAST(arrived_at AS TIMESTAMP))), max(CAST(arrived_at AS TIMESTAMP)), INTERVAL 1 MONTH)) AS m
    FROM raw_transactions WHERE file_name NOT LIKE '%.tmp')
), versions AS (
  SELECT known_month, strftime(date, '%Y-%m') AS sales_month, total_amount,
         row_number() OVER (PARTITION BY known_month, transaction_id ORDER BY arrived_at DESC, date NULLS LAST, customer_id NULLS LAST,
           product_category NULLS LAST, total_amount NULLS LAST, quantity NULLS LAST, price_per_unit NULLS LAST, gender NULLS LAST, age NULLS LAST) AS rn
  FROM typed JOIN ends ON strftime(CAST(arrived_at AS TIMESTAMP), '%Y-%m') <= known_month
), known AS (
  SELECT sales_month, known_month, COUNT(*) AS n, SUM(total_amount) AS revenue FROM versions WHERE rn = 1 GROUP BY ALL
), filled AS (
  SELECT f.sales_month, e.known_month, COALESCE(n, 0) AS transactions, COALESCE(revenue, 0) AS revenue
  FROM (SELECT sales_month, MIN(known_month) AS first_known FROM known GROUP BY sales_month) f
  JOIN ends e ON e.known_month >= f.first_known LEFT JOIN known k ON k.sales_month = f.sales_month AND k.known_month = e.known_month
)
SELECT *, revenue - lag(revenue) OVER (PARTITION BY sales_month ORDER BY known_month) AS change FROM filled
"""

CONFORM_SALES_SQL = f"""
WITH first_copy AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY processed_date NULLS LAST, date NULLS LAST, customer_id NULLS LAST, product_category NULLS LAST,
      total_amount NULLS LAST, quantity NULLS LAST, price_per_unit NULLS LAST, gender NULLS LAST, age NULLS LAST, data_source NULLS LAST) AS rn FROM sales_history)
  WHERE rn = 1
), read AS (
  SELECT *, CASE WHEN lower(trim(gender)) IN ('male', 'm') THEN 'Male' WHEN lower(trim(gender)) IN ('female', 'f') THEN 'Female' END AS g,
         customer_id IN ('', '{GUEST_CUSTOMER}') AS guest
  FROM first_copy
), votes AS (
  SELECT customer_id, g, COUNT(*) AS n, MAX((date, transaction_id)) AS latest FROM read WHERE g IS NOT NULL GROUP BY customer_id, g
), usual AS (
  SELECT customer_id, g AS u FROM votes QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY n DESC, latest DESC) = 1
), names AS (
  SELECT lower(nfc_normalize(trim(category))) AS k, MIN(category) AS category, arg_min(department, category) AS department FROM categories GROUP BY 1
)
SELECT transaction_id, date, r.customer_id, CASE WHEN guest THEN g ELSE u END AS gender, CASE WHEN age > 0 THEN age END AS age,
       COALESCE(n.category, trim(product_category)) AS product_category, quantity, price_per_unit, total_amount, year, month, day, processed_date, data_source, department
FROM read r LEFT JOIN usual USING (customer_id) LEFT JOIN names n ON n.k = lower(nfc_normalize(trim(product_category)))
"""
