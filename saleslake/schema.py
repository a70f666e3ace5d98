"""Column names and types of the raw and processed zones."""

from __future__ import annotations

from pyspark.sql import types as T

# Value columns of a raw transaction file, in file order.
RAW_VALUE_COLUMNS = [
    "transaction_id",
    "date",
    "customer_id",
    "gender",
    "age",
    "product_category",
    "quantity",
    "price_per_unit",
    "total_amount",
]

# Raw rows as landed: every value is text; `channel` appears in newer files.
RAW_TEXT_COLUMNS = RAW_VALUE_COLUMNS + ["channel"]

RAW_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType(), True) for c in RAW_TEXT_COLUMNS]
    + [
        T.StructField("file_name", T.StringType(), False),
        T.StructField("arrived_at", T.TimestampType(), False),
    ]
)

MONEY = T.DecimalType(10, 2)

# Cleaned transaction columns (no lineage), in table order.
CLEAN_SCHEMA = T.StructType(
    [
        T.StructField("transaction_id", T.StringType(), False),
        T.StructField("date", T.DateType(), False),
        T.StructField("customer_id", T.StringType(), False),
        T.StructField("gender", T.StringType(), True),
        T.StructField("age", T.IntegerType(), True),
        T.StructField("product_category", T.StringType(), False),
        T.StructField("quantity", T.IntegerType(), True),
        T.StructField("price_per_unit", MONEY, True),
        T.StructField("total_amount", MONEY, True),
        T.StructField("year", T.IntegerType(), False),
        T.StructField("month", T.IntegerType(), False),
        T.StructField("day", T.IntegerType(), False),
    ]
)
CLEAN_COLUMNS = CLEAN_SCHEMA.fieldNames()

# The processed zone adds two lineage columns.
PROCESSED_SCHEMA = T.StructType(
    CLEAN_SCHEMA.fields
    + [
        T.StructField("processed_date", T.DateType(), False),
        T.StructField("data_source", T.StringType(), False),
    ]
)
PROCESSED_COLUMNS = PROCESSED_SCHEMA.fieldNames()

PARTITION_KEYS = ["year", "month", "day"]

# A row is unusable when any of these is missing.
REQUIRED_COLUMNS = ["transaction_id", "date", "customer_id", "product_category", "total_amount"]

# Money and count columns where zero or a negative value means "unknown".
POSITIVE_COLUMNS = ["quantity", "price_per_unit", "total_amount"]

# Survivor order among rows sharing a transaction id (ascending, nulls last).
DEDUP_ORDER = [
    "date",
    "customer_id",
    "product_category",
    "total_amount",
    "quantity",
    "price_per_unit",
    "gender",
    "age",
]

# The guest-checkout customer: real transactions with no customer behind them.
GUEST_CUSTOMER = "CUST-00000000"

DATABASE = "retail_sales_db"
PROCESSED_TABLE = "processed_zone"
RAW_TABLE = "raw_zone"
