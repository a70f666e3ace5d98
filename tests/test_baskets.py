"""Basket pairs, the sales cube and the repair on hand-worked rows."""

from __future__ import annotations

import datetime as dt

from saleslake.operators import baskets

DAY, NEXT = dt.date(2024, 1, 1), dt.date(2024, 2, 1)


def test_pairs(spark):
    rows = [("C1", DAY, "Toys"), ("C1", DAY, "Toys "), ("C1", DAY, "Books"), ("C2", DAY, "Toys"), ("C2", NEXT, "Books"), ("", DAY, "Toys"), ("CUST-00000000", DAY, "Books"), ("CUST-00000000", DAY, "Toys")]
    got = baskets.category_pairs(spark.createDataFrame(rows, "customer_id string, date date, product_category string")).collect()
    assert [tuple(r) for r in got] == [("Books", "Toys", 1, 2, 2, 0.75)]


def test_cube(spark):
    rows = [(DAY, "Toys ", None, "C1", 2.0), (DAY, "Toys", "Male", "C1", None), (NEXT, "Odd", "Male", "CUST-00000000", 1.5)]
    sales = spark.createDataFrame(rows, "date date, product_category string, gender string, customer_id string, total_amount double")
    cube = baskets.sales_cube(sales, spark.createDataFrame([("Toys", "Play")], "category string, department string")).collect()
    got = {tuple(r)[:4]: (r.transactions, r.customers, r.revenue and float(r.revenue)) for r in cube}
    assert got["total", None, None, None] == (3, 1, 3.5)
    assert got["department", None, "unknown", None] == (1, 0, 1.5)
    assert got["gender", None, None, None] == (1, 1, 2.0)
    assert got["month+department+gender", "2024-01", "Play", "Male"] == (1, 1, None)
    assert len(got) == len(cube) == 1 + 2 + 2 + 2 + 2 + 3 + 3 + 3
