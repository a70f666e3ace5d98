"""Raw-zone audits and analytics against their SQL statements; approximate answers against exact ones."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F
from saleslake.operators import quality as q
from saleslake.plans import quality_jobs


def test_quality_report_has_thirteen_rules(spark, small_dir):
    assert quality_jobs.quality_report(spark, small_dir).count() == 13


def test_vocabulary_matching_ignores_case_space_and_composition(spark):
    # made-up spellings of one category: decomposed accent, upper case, trailing space
    raw = spark.createDataFrame(
        [("Café Supplies", "a.csv"), ("CAFÉ SUPPLIES ", "a.csv"), ("Cafe Supplies", "a.csv"), (None, "a.csv")],
        "product_category string, file_name string",
    )
    cats = spark.createDataFrame([("Café Supplies", True)], "category string, active boolean")
    got = {r["product_category"]: r["matched"] for r in q.vocabulary_conformance(raw, cats).collect()}
    assert got["Café Supplies"] == "Café Supplies"
    assert got["CAFÉ SUPPLIES "] == "Café Supplies"
    assert got["Cafe Supplies"] is None and got[None] is None


def test_heavy_hitters_include_guest(spark, small_dir):
    rows = {r["customer_id"]: r for r in quality_jobs.heavy_hitter_customers(spark, small_dir).collect()}
    assert "CUST-00000000" in rows and rows["CUST-00000000"]["share"] >= 0.01
