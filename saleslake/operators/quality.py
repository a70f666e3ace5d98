"""Data-quality audits of the raw zone.

All of these are single-pass aggregations over the raw rows: rule checks are
boolean columns summed with `count_if`, so the whole raw zone is read once and
each task ships only partial counts to the shuffle.  The controlled vocabulary
is a small dimension table; it is broadcast only after its size is checked.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saleslake.functions import strict_date, utc_date
from saleslake.operators.clean import skip_unfinished_files
from saleslake.schema import RAW_TEXT_COLUMNS, RAW_VALUE_COLUMNS

GENDERS = ("Male", "Female")


def _blank(c: Column) -> Column:
    return c.isNull() | (c == "")


def active_vocabulary(categories: DataFrame) -> DataFrame:
    return categories.filter(F.col("active")).select(F.col("category").alias("_vocab")).distinct()


def with_vocabulary_flag(raw: DataFrame, categories: DataFrame, col: str = "product_category") -> DataFrame:
    """Add `_in_vocab`: the trimmed category equals an active vocabulary entry (case-sensitive)."""
    vocab = active_vocabulary(categories)
    joined = raw.join(vocab, F.trim(F.col(col)) == F.col("_vocab"), "left")
    return joined.withColumn("_in_vocab", F.col("_vocab").isNotNull()).drop("_vocab")


def rule_flags(df: DataFrame) -> dict[str, Column]:
    """Per-row violations of the documented rules (values trimmed of spaces)."""
    t = {c: F.trim(F.col(c)) for c in RAW_VALUE_COLUMNS}
    flags = {
        "date_format": ~_blank(t["date"]) & strict_date(t["date"]).isNull(),
        "gender_domain": ~_blank(t["gender"]) & ~t["gender"].isin(*GENDERS),
        "category_vocabulary": ~_blank(t["product_category"]) & ~F.col("_in_vocab"),
        "age_positive": ~_blank(t["age"]) & ~t["age"].rlike(r"^0*[1-9][0-9]*$"),
    }
    for c in RAW_VALUE_COLUMNS:
        flags[f"missing_{c}"] = _blank(t[c])
    return flags


def quality_report(raw: DataFrame, categories: DataFrame) -> DataFrame:
    """One row per rule with the number of raw rows (unfinished uploads excluded) breaking it."""
    rows = with_vocabulary_flag(skip_unfinished_files(raw), categories)
    flags = rule_flags(rows)
    counts = rows.agg(*[F.count_if(v).alias(k) for k, v in flags.items()])
    return counts.unpivot([], list(flags), "rule", "violations")


QUALITY_REPORT_SQL = r"""
WITH r AS (
  SELECT trim(transaction_id) AS transaction_id, trim(date) AS date, trim(customer_id) AS customer_id,
         trim(gender) AS gender, trim(age) AS age, trim(product_category) AS product_category,
         trim(quantity) AS quantity, trim(price_per_unit) AS price_per_unit, trim(total_amount) AS total_amount
  FROM raw_transactions WHERE file_name NOT LIKE '%.tmp'
), f AS (
  SELECT r.*, (v.category IS NOT NULL) AS in_vocab FROM r
  LEFT JOIN (SELECT DISTINCT category FROM categories WHERE active) v ON r.product_category = v.category
)
SELECT 'date_format' AS rule, COUNT(*) FILTER (WHERE coalesce(date, '') <> '' AND NOT (regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(date AS DATE) IS NOT NULL)) AS violations FROM f
UNION ALL SELECT 'gender_domain', COUNT(*) FILTER (WHERE coalesce(gender, '') <> '' AND gender NOT IN ('Male', 'Female')) FROM f
UNION ALL SELECT 'category_vocabulary', COUNT(*) FILTER (WHERE coalesce(product_category, '') <> '' AND NOT in_vocab) FROM f
UNION ALL SELECT 'age_positive', COUNT(*) FILTER (WHERE coalesce(age, '') <> '' AND NOT regexp_full_match(age, '0*[1-9][0-9]*')) FROM f
UNION ALL SELECT 'missing_transaction_id', COUNT(*) FILTER (WHERE coalesce(transaction_id, '') = '') FROM f
UNION ALL SELECT 'missing_date', COUNT(*) FILTER (WHERE coalesce(date, '') = '') FROM f
UNION ALL SELECT 'missing_customer_id', COUNT(*) FILTER (WHERE coalesce(customer_id, '') = '') FROM f
UNION ALL SELECT 'missing_gender', COUNT(*) FILTER (WHERE coalesce(gender, '') = '') FROM f
UNION ALL SELECT 'missing_age', COUNT(*) FILTER (WHERE coalesce(age, '') = '') FROM f
UNION ALL SELECT 'missing_product_category', COUNT(*) FILTER (WHERE coalesce(product_category, '') = '') FROM f
UNION ALL SELECT 'missing_quantity', COUNT(*) FILTER (WHERE coalesce(quantity, '') = '') FROM f
UNION ALL SELECT 'missing_price_per_unit', COUNT(*) FILTER (WHERE coalesce(price_per_unit, '') = '') FROM f
UNION ALL SELECT 'missing_total_amount', COUNT(*) FILTER (WHERE coalesce(total_amount, '') = '') FROM f
"""


def fold_text(s: str | None) -> str | None:
    """Comparison key of a category spelling: trimmed, Unicode NFC, case-folded."""
    if s is None:
        return None
    return unicodedata.normalize("NFC", s.strip(" ")).casefold()


def _fold_series(s: pd.Series) -> pd.Series:
    return s.map(fold_text)


def folded(c: Column) -> Column:
    """Arrow-batched `fold_text` over a string column."""
    return F.pandas_udf(_fold_series, "string")(c)


def vocabulary_conformance(raw: DataFrame, categories: DataFrame) -> DataFrame:
    """Rows per stored category spelling, with the vocabulary entry it matches (or NULL).

    Spellings are counted first; the Unicode folding then runs once per distinct
    spelling (Arrow-batched), not once per row.
    """
    spellings = skip_unfinished_files(raw).groupBy("product_category").agg(F.count(F.lit(1)).alias("rows"))
    vocab = categories.select(folded(F.col("category")).alias("_key"), F.col("category").alias("matched"))
    keyed = spellings.withColumn("_key", folded(F.col("product_category")))
    return keyed.join(vocab, "_key", "left").select("product_category", "rows", "matched")


def duplicate_conflicts(raw: DataFrame) -> DataFrame:
    """Ids (trimmed) delivered more than once: copies, distinct versions, first and last arrival."""
    rows = skip_unfinished_files(raw).withColumn("_id", F.trim("transaction_id")).filter(F.col("_id") != "")
    version = F.struct(*[F.trim(F.col(c)).alias(c) for c in RAW_VALUE_COLUMNS])
    return (
        rows.groupBy("_id")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct(version).alias("versions"),
            F.min("arrived_at").alias("first_arrival"),
            F.max("arrived_at").alias("last_arrival"),
        )
        .filter(F.col("copies") >= 2)
        .withColumnRenamed("_id", "transaction_id")
    )


DUPLICATE_CONFLICTS_SQL = """
SELECT trim(transaction_id) AS transaction_id, COUNT(*) AS copies,
       COUNT(DISTINCT (trim(transaction_id), trim(date), trim(customer_id), trim(gender), trim(age),
                       trim(product_category), trim(quantity), trim(price_per_unit), trim(total_amount))) AS versions,
       MIN(arrived_at) AS first_arrival, MAX(arrived_at) AS last_arrival
FROM raw_transactions
WHERE file_name NOT LIKE '%.tmp' AND trim(transaction_id) <> ''
GROUP BY 1 HAVING COUNT(*) >= 2
"""


def late_arrival_report(raw: DataFrame) -> DataFrame:
    """Per month of the transaction date: rows, rows arriving after their day's file, worst lateness."""
    rows = skip_unfinished_files(raw).withColumn("_date", strict_date(F.trim("date"))).filter(F.col("_date").isNotNull())
    late = F.datediff(utc_date("arrived_at"), F.col("_date")) - 1
    return (
        rows.withColumn("_late", late)
        .groupBy(F.year("_date").alias("year"), F.month("_date").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("_late") > 0).alias("late_rows"),
            F.max("_late").cast("int").alias("max_lateness_days"),
        )
    )


LATE_ARRIVAL_REPORT_SQL = """
WITH r AS (
  SELECT TRY_CAST(trim(date) AS DATE) AS d, arrived_at FROM raw_transactions
  WHERE file_name NOT LIKE '%.tmp' AND regexp_full_match(trim(date), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
)
SELECT CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month, COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE CAST(arrived_at AS DATE) - d - 1 > 0) AS late_rows,
       CAST(MAX(CAST(arrived_at AS DATE) - d - 1) AS INTEGER) AS max_lateness_days
FROM r WHERE d IS NOT NULL GROUP BY 1, 2
"""


def heavy_hitter_customers(raw: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Customers (trimmed id) holding at least `min_share` of all raw rows; exact counts.

    Counting is a partial-then-final aggregate, so the hot key itself is never
    gathered in one task; the total is a scalar subquery over the same scan.
    """
    total = raw.agg(F.count(F.lit(1)).alias("n"))
    per = raw.groupBy(F.trim("customer_id").alias("customer_id")).agg(F.count(F.lit(1)).alias("rows"))
    return (
        per.filter(F.col("customer_id").isNotNull())
        .withColumn("share", F.col("rows") / total.scalar())
        .filter(F.col("share") >= min_share)
    )


HEAVY_HITTER_CUSTOMERS_SQL = """
SELECT trim(customer_id) AS customer_id, COUNT(*) AS rows,
       COUNT(*) / (SELECT COUNT(*) FROM raw_transactions) AS share
FROM raw_transactions WHERE customer_id IS NOT NULL
GROUP BY 1 HAVING COUNT(*) / (SELECT COUNT(*) FROM raw_transactions) >= 0.01
"""


def infer_column_types(raw: DataFrame, cols: Sequence[str] = RAW_TEXT_COLUMNS) -> DataFrame:
    """Per text column: the narrowest of int, double, date, string that fits every non-empty value.

    One aggregation pass counts, per column, the values that are not int-like,
    not number-like and not date-like; the type follows from which counts are 0.
    """
    rows = skip_unfinished_files(raw)
    aggs = []
    for c in cols:
        v = F.col(c)
        present = v.isNotNull() & (v != "")
        is_int = v.rlike(r"^-?[0-9]+$") & v.try_cast("int").isNotNull()
        is_num = is_int | v.rlike(r"^-?[0-9]+\.[0-9]+$")
        is_date = strict_date(v).isNotNull()
        aggs += [
            F.count_if(present).alias(f"{c}__n"),
            F.count_if(present & ~is_int).alias(f"{c}__not_int"),
            F.count_if(present & ~is_num).alias(f"{c}__not_num"),
            F.count_if(present & ~is_date).alias(f"{c}__not_date"),
        ]
    counts = rows.agg(*aggs)
    per_col = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"{c}__n").alias("n"),
            F.col(f"{c}__not_int").alias("not_int"),
            F.col(f"{c}__not_num").alias("not_num"),
            F.col(f"{c}__not_date").alias("not_date"),
        )
        for c in cols
    ]
    s = counts.select(F.explode(F.array(*per_col)).alias("s")).select("s.*")
    inferred = (
        F.when(F.col("n") == 0, "string")
        .when(F.col("not_int") == 0, "int")
        .when(F.col("not_num") == 0, "double")
        .when(F.col("not_date") == 0, "date")
        .otherwise("string")
    )
    return s.select("column_name", inferred.alias("inferred_type"), F.col("n").alias("non_empty"))


def typed_columns(columns: list[str], types: dict[str, str]) -> str:
    """A select list that casts each column to its inferred type; values that do not fit become NULL."""
    return ", ".join(f"try_cast(`{c}` AS {types[c]}) AS `{c}`" if types.get(c, "string") != "string" else f"`{c}`" for c in columns)


VOCABULARY_CONFORMANCE_SQL = """
SELECT r.product_category, r.rows, c.category AS matched
FROM (SELECT product_category, COUNT(*) AS rows FROM raw_transactions
      WHERE file_name NOT LIKE '%.tmp' GROUP BY product_category) r
LEFT JOIN categories c ON lower(nfc_normalize(trim(r.product_category))) = lower(nfc_normalize(c.category))
"""

INFER_RAW_TABLE_SQL = r"""
WITH v AS (
  UNPIVOT (SELECT transaction_id, date, customer_id, gender, age, product_category, quantity,
                  price_per_unit, total_amount, channel
           FROM raw_transactions WHERE file_name NOT LIKE '%.tmp')
  ON COLUMNS(*) INTO NAME column_name VALUE v
), f AS (
  SELECT column_name, v,
         regexp_full_match(v, '-?[0-9]+') AND TRY_CAST(v AS INTEGER) IS NOT NULL AS is_int,
         regexp_full_match(v, '-?[0-9]+\.[0-9]+') AS is_dec,
         regexp_full_match(v, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(v AS DATE) IS NOT NULL AS is_date
  FROM v WHERE v <> ''
)
SELECT column_name,
       CASE WHEN bool_and(is_int) THEN 'int' WHEN bool_and(is_int OR is_dec) THEN 'double'
            WHEN bool_and(is_date) THEN 'date' ELSE 'string' END AS inferred_type,
       COUNT(*) AS non_empty
FROM f GROUP BY column_name
"""


def resend_corrections(raw: DataFrame, resend_suffix: str = "_resend.csv") -> DataFrame:
    """What each corrected re-delivery changed: per resent row, the first original delivery of its id.

    The original is the earliest-arriving row of the same trimmed id from a
    finished, non-resend file (NULL columns if there is none).  Values are the
    trimmed texts as delivered.
    """
    rows = skip_unfinished_files(raw).withColumn("_id", F.trim("transaction_id")).filter(F.col("_id") != "")
    is_resend = F.col("file_name").endswith(resend_suffix)
    resent = rows.filter(is_resend).select(
        "_id",
        F.col("file_name").alias("resend_file"),
        F.col("arrived_at").alias("resent_at"),
        F.trim("quantity").alias("quantity_after"),
        F.trim("total_amount").alias("total_after"),
    )
    first = (
        rows.filter(~is_resend)
        .groupBy("_id")
        .agg(F.min_by(F.struct(F.col("file_name"), F.trim("quantity").alias("q"), F.trim("total_amount").alias("t")),
                      F.struct("arrived_at", "file_name")).alias("_o"))
    )
    return resent.join(first, "_id", "left").select(
        F.col("_id").alias("transaction_id"),
        F.col("_o.file_name").alias("original_file"),
        "resend_file",
        "resent_at",
        F.col("_o.q").alias("quantity_before"),
        "quantity_after",
        F.col("_o.t").alias("total_before"),
        "total_after",
    )


RESEND_CORRECTIONS_SQL = """
WITH r AS (SELECT trim(transaction_id) AS id, file_name, arrived_at, trim(quantity) AS q, trim(total_amount) AS t
           FROM raw_transactions WHERE file_name NOT LIKE '%.tmp' AND trim(transaction_id) <> ''),
o AS (SELECT id, file_name, q, t FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY arrived_at, file_name) AS rn
        FROM r WHERE file_name NOT LIKE '%\\_resend.csv' ESCAPE '\\') WHERE rn = 1)
SELECT r.id AS transaction_id, o.file_name AS original_file, r.file_name AS resend_file, r.arrived_at AS resent_at,
       o.q AS quantity_before, r.q AS quantity_after, o.t AS total_before, r.t AS total_after
FROM r LEFT JOIN o USING (id) WHERE r.file_name LIKE '%\\_resend.csv' ESCAPE '\\'
"""
