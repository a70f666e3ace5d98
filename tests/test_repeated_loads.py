"""Loads that run again: late files, nothing new, a stop before the refresh, another session's settings."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from saleslake.plans.sql import NotAQuery, check_read_only, run_all
from saleslake.schema import RAW_SCHEMA


def raw_rows(spark, *rows):
    """Rows of (id, file name, arrival), made up for the test."""
    values = {"date": "2024-11-05", "customer_id": "CUST-1", "product_category": "Toys", "quantity": "1", "price_per_unit": "2.00", "total_amount": "2.00"}
    df = spark.createDataFrame(rows, "transaction_id string, file_name string, arrived text".replace("text", "string"))
    df = df.withColumn("arrived_at", F.col("arrived").cast("timestamp"))
    for field in RAW_SCHEMA:
        if field.name not in df.columns:
            df = df.withColumn(field.name, F.lit(values.get(field.name)).cast(field.dataType))
    return df.select(*RAW_SCHEMA.fieldNames())


def test_query_check_ignores_comments_and_quotes(spark, scratch):
    good = ["-- first; a note\nSELECT 1 AS a", "SELECT ';' AS a -- last", "/* ; */ WITH t AS (SELECT 2 AS a) SELECT * FROM t"]
    bad = "SELECT CAST(word AS INT) AS a FROM VALUES ('x') AS t(word)"
    outcome, rows = run_all(spark, [*good, bad, "DROP TABLE t", "SELECT 1; DROP TABLE t"], f"{scratch}/results")
    assert [outcome[q][1] for q in good] == [None] * 3
    assert outcome[bad][1].startswith("failed: ")
    assert outcome["DROP TABLE t"][1].startswith("rejected: ")
    assert sorted(r["record"] for r in rows.collect()) == ['{"a":"1"}', '{"a":"2"}', '{"a":";"}']
    with pytest.raises(NotAQuery):
        check_read_only("SELECT 1 -- ;\n; DROP TABLE t")
