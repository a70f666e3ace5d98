"""Cleaning raw transactions into typed, deduplicated processed rows.

The steps, in order, are: normalise column names, skip unfinished uploads,
trim every text value, parse the date strictly, drop rows missing a key value
(checked on the text, so empty text survives), cast the numbers strictly, turn
non-positive quantities and amounts into NULL, keep one row per transaction id,
and add the year/month/day partition keys.

Everything is one lazy plan: a projection, a filter and a single shuffle on
transaction_id for the deduplication (`row_number() = 1`, which Spark turns
into a partial per-task top-1 before the shuffle).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from saleslake.functions import plain_decimal, plain_int, strict_date
from saleslake.schema import (
    CLEAN_COLUMNS,
    DEDUP_ORDER,
    POSITIVE_COLUMNS,
    RAW_TEXT_COLUMNS,
    RAW_VALUE_COLUMNS,
    REQUIRED_COLUMNS,
)

# Objects in a landing folder that are not finished data files.
UNFINISHED_SUFFIXES = (".tmp", ".log", "_$folder$")

# Later tie-breakers, used only when the survivor order leaves rows tied, so reruns agree.
_TIE_BREAKERS = ("channel", "arrived_at", "file_name")

REJECT_REASONS = [
    "missing_transaction_id",
    "bad_date",
    "missing_customer_id",
    "missing_product_category",
    "missing_total_amount",
    "duplicate",
]


def normalize_columns(df: DataFrame) -> DataFrame:
    """Strip and lower-case column names, spaces becoming '_'; refuse names that collide."""
    names = [c.strip().lower().replace(" ", "_") for c in df.columns]
    if len(set(names)) != len(names):
        raise ValueError(f"column names collide after normalisation: {df.columns}")
    return df.toDF(*names)


def skip_unfinished_files(df: DataFrame, file_col: str = "file_name", suffixes: Sequence[str] = UNFINISHED_SUFFIXES) -> DataFrame:
    """Drop rows that came from unfinished uploads, logs or folder markers."""
    cond = F.lit(True)
    for suffix in suffixes:
        cond = cond & ~F.col(file_col).endswith(suffix)
    return df.filter(cond)


def trim_values(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Trim surrounding spaces from text columns (tabs are kept, as SQL TRIM does)."""
    cols = [c for c in (cols or RAW_TEXT_COLUMNS) if c in df.columns]
    return df.withColumns({c: F.trim(F.col(c)) for c in cols})


def parse_date(df: DataFrame, col: str = "date") -> DataFrame:
    """Parse yyyy-MM-dd text strictly; other shapes and impossible days become NULL."""
    return df.withColumn(col, strict_date(col))


def drop_null_keys(df: DataFrame, cols: Sequence[str] = REQUIRED_COLUMNS) -> DataFrame:
    return df.dropna(how="any", subset=list(cols))


def conform_types(df: DataFrame) -> DataFrame:
    """Cast age and quantity to int and money to decimal(10,2); non-plain numbers become NULL."""
    return df.withColumns(
        {
            "age": plain_int("age"),
            "quantity": plain_int("quantity"),
            "price_per_unit": plain_decimal("price_per_unit"),
            "total_amount": plain_decimal("total_amount"),
        }
    )


def nullify_non_positive(df: DataFrame, cols: Sequence[str] = POSITIVE_COLUMNS) -> DataFrame:
    """Values at or below zero become NULL; the row is kept."""
    return df.withColumns({c: F.when(F.col(c) > 0, F.col(c)) for c in cols})


def survivor_columns(df: DataFrame, first: Sequence[str] = (), order: Sequence[str] = DEDUP_ORDER) -> list[str]:
    return list(first) + list(order) + [c for c in _TIE_BREAKERS if c in df.columns and c not in first]


def survivor_order(df: DataFrame, first: Sequence[str] = (), order: Sequence[str] = DEDUP_ORDER) -> list[Column]:
    return [F.col(c).asc_nulls_last() for c in survivor_columns(df, first, order)]


def survivor_key(cols: Sequence[str]) -> Column:
    """A struct that sorts like the survivor order (ascending, NULLs last) under min()."""
    fields = []
    for i, c in enumerate(cols):
        fields += [F.col(c).isNull().alias(f"_n{i}"), F.col(c).alias(f"_v{i}")]
    return F.struct(*fields)


def dedup_by_key(df: DataFrame, keys: Sequence[str] = ("transaction_id",), first: Sequence[str] = (), order: Sequence[str] = DEDUP_ORDER) -> DataFrame:
    """Keep the first row per key under the survivor order (ascending, NULLs last)."""
    w = Window.partitionBy(*keys).orderBy(*survivor_order(df, first, order))
    return df.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") == 1).drop("_rank")


def add_date_parts(df: DataFrame, col: str = "date") -> DataFrame:
    return df.withColumns({"year": F.year(col), "month": F.month(col), "day": F.dayofmonth(col)})


def add_lineage(df: DataFrame, processed_date: dt.date | str, source: str = "raw_zone") -> DataFrame:
    """Add the run date and the zone the rows came from."""
    return df.withColumns(
        {
            "processed_date": F.lit(processed_date).cast("date") if isinstance(processed_date, str) else F.lit(processed_date),
            "data_source": F.lit(source),
        }
    )


def _standardized(raw: DataFrame) -> DataFrame:
    """Trim, parse the date and keep the key columns as text for the NULL check."""
    df = normalize_columns(raw)
    missing = [c for c in RAW_VALUE_COLUMNS if c not in df.columns]
    if missing:
        raise ValueError(f"raw rows lack required columns: {missing}")
    df = trim_values(df)
    return parse_date(df)


def clean_sales(raw: DataFrame, first: Sequence[str] = (), keep: Sequence[str] = ()) -> DataFrame:
    """The whole cleaning rule over raw text rows (unfinished uploads must already be skipped).

    `first` puts columns ahead of the survivor order (a stream uses arrival time);
    `keep` carries extra columns of the surviving raw row (for example `channel`,
    trimmed, with empty text as NULL).
    """
    df = _standardized(raw)
    df = drop_null_keys(df)
    df = conform_types(df)
    df = nullify_non_positive(df)
    df = dedup_by_key(df, first=first)
    df = add_date_parts(df)
    if "channel" in keep:
        df = df.withColumn("channel", F.nullif(F.col("channel"), F.lit("")))
    return df.select(*CLEAN_COLUMNS, *[c for c in keep if c not in CLEAN_COLUMNS])


def _reject_reason(raw: DataFrame) -> Column:
    """The first reason to reject a raw row for its own values, NULL for none; trimming leaves no text NULL."""
    reason = F.lit(None).cast("string")
    checks = [
        ("missing_transaction_id", raw["transaction_id"]),
        ("bad_date", strict_date(F.trim(raw["date"]))),
        ("missing_customer_id", raw["customer_id"]),
        ("missing_product_category", raw["product_category"]),
        ("missing_total_amount", raw["total_amount"]),
    ]
    for label, value in reversed(checks):
        reason = F.when(value.isNull(), F.lit(label)).otherwise(reason)
    return reason


def quarantine_rejects(raw: DataFrame, salts: int = 16) -> DataFrame:
    """Every raw row the cleaning rule rejects, values as landed, with the first reason that applies.

    The rule is the one `clean_sales` applies, so rejected rows plus cleaned rows
    are exactly the raw rows.  Rows that lack a key value go straight out.  Of the
    others only those whose id occurs again can be duplicates; counting hashes of
    the ids finds them, so single rows are not ranked.  Every copy of an id must be
    reported, so a hot id cannot be cut down before the shuffle; instead its rows
    are split into `salts` sub-groups, ranked within each, and only the sub-group
    heads (at most `salts` per id) compete for survival in a partial aggregate and
    a join.
    """
    raw = normalize_columns(raw)
    raw_cols = raw.columns
    reasoned = raw.withColumn("reason", _reject_reason(raw))
    passing = reasoned.filter(F.col("reason").isNull() & F.trim("transaction_id").isNotNull()).select(*raw_cols, F.xxhash64(F.trim("transaction_id")).alias("_id"))
    repeated = passing.groupBy("_id").agg(F.count(F.lit(1)).alias("_rows")).filter(F.col("_rows") > 1)
    copies = passing.join(repeated.hint("merge"), "_id", "left_semi")  # merged at every size: the list of ids grows with the rows

    # The typed values are derived after that join, so only the raw ones are shuffled.
    marked = copies.select(*[F.col(c).alias(f"_raw_{i}") for i, c in enumerate(raw_cols)], *raw_cols)
    marked = nullify_non_positive(conform_types(parse_date(trim_values(marked))))
    out = [*[F.col(f"_raw_{i}").alias(c) for i, c in enumerate(raw_cols)], F.lit("duplicate").alias("reason")]
    # Identical rows share a sub-group.
    marked = marked.withColumn("_salt", F.pmod(F.xxhash64(*[F.col(f"_raw_{i}") for i in range(len(raw_cols))]), F.lit(salts)))
    w = Window.partitionBy("transaction_id", "_salt").orderBy(*survivor_order(marked))
    ranked = marked.withColumn("_rank", F.row_number().over(w))
    cols = survivor_columns(marked)
    heads = ranked.filter(F.col("_rank") == 1).withColumn("_key", F.struct(survivor_key(cols).alias("k"), F.col("_salt").alias("s")))
    best = heads.groupBy("transaction_id").agg(F.min("_key").alias("_best"))
    lost_heads = heads.join(best, "transaction_id").filter(~F.col("_salt").eqNullSafe(F.col("_best.s")))  # adds no filter below, so all branches share one shuffle
    rejected = reasoned.filter(F.col("reason").isNotNull())
    return rejected.unionByName(ranked.filter(F.col("_rank") > 1).select(*out)).unionByName(lost_heads.select(*out))


# The cleaning rule stated in SQL over `raw_transactions`: one row per surviving
# transaction, the clean columns plus the trimmed channel and arrival time.
CLEANED_RAW_SQL = r"""
WITH trimmed AS (
  SELECT trim(transaction_id) AS transaction_id,
         CASE WHEN regexp_full_match(trim(date), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN TRY_CAST(trim(date) AS DATE) END AS date,
         trim(customer_id) AS customer_id, trim(gender) AS gender,
         CASE WHEN regexp_full_match(trim(age), '-?[0-9]+') THEN TRY_CAST(trim(age) AS INTEGER) END AS age,
         trim(product_category) AS product_category,
         CASE WHEN regexp_full_match(trim(quantity), '-?[0-9]+')
              THEN TRY_CAST(trim(quantity) AS INTEGER) END AS quantity,
         CASE WHEN regexp_full_match(trim(price_per_unit), '-?[0-9]+(\.[0-9]+)?')
              THEN TRY_CAST(trim(price_per_unit) AS DECIMAL(10,2)) END AS price_per_unit,
         trim(total_amount) AS total_text,
         trim(channel) AS channel, arrived_at, file_name
  FROM raw_transactions
  WHERE NOT (file_name LIKE '%.tmp' OR file_name LIKE '%.log' OR file_name LIKE '%$folder$')
    AND arrived_at > {since}
), kept AS (
  SELECT * FROM trimmed
  WHERE transaction_id IS NOT NULL AND date IS NOT NULL AND customer_id IS NOT NULL
    AND product_category IS NOT NULL AND total_text IS NOT NULL
), typed AS (
  SELECT transaction_id, date, customer_id, gender, age, product_category,
         CASE WHEN quantity > 0 THEN quantity END AS quantity,
         CASE WHEN price_per_unit > 0 THEN price_per_unit END AS price_per_unit,
         CASE WHEN t > 0 THEN t END AS total_amount,
         channel, arrived_at, file_name
  FROM (SELECT *, CASE WHEN regexp_full_match(total_text, '-?[0-9]+(\.[0-9]+)?')
                       THEN TRY_CAST(total_text AS DECIMAL(10,2)) END AS t FROM kept)
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY {first}
           date NULLS LAST, customer_id NULLS LAST, product_category NULLS LAST,
           total_amount NULLS LAST, quantity NULLS LAST, price_per_unit NULLS LAST,
           gender NULLS LAST, age NULLS LAST, channel NULLS LAST, arrived_at NULLS LAST,
           file_name NULLS LAST) AS rn
  FROM typed
)
SELECT transaction_id, date, customer_id, gender, age, product_category, quantity,
       price_per_unit, total_amount, CAST(year(date) AS INTEGER) AS year,
       CAST(month(date) AS INTEGER) AS month, CAST(day(date) AS INTEGER) AS day,
       nullif(channel, '') AS channel, arrived_at
FROM ranked WHERE rn = 1
"""


def cleaned_raw_sql(since: str = "TIMESTAMP '1900-01-01 00:00:00'", first: str = "") -> str:
    """The cleaning rule's SQL for rows arrived after `since`, `first` prefixing the survivor order."""
    return CLEANED_RAW_SQL.replace("{since}", since).replace("{first}", first)
