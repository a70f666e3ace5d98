"""Result shaping: string records, JSON arrays, pages, masking, the cache, saved and ad-hoc SQL."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from saleslake.operators import reports as r
from saleslake.operators.shaping import ReportCache, page_results, read_page, result_json, store_pages, to_string_records
from saleslake.plans import shaping_jobs
from saleslake.plans.sql import NotAQuery, check_read_only, run_template
from tests.helpers import assert_matches_sql


def test_string_records_blank_nulls_and_last_label_wins(spark):
    df = spark.createDataFrame([(1, None, "x")], "a int, b string, c string").toDF("a", "b", "a")
    rec = to_string_records(df).first()["record"]
    assert rec == {"a": "x", "b": ""}


def test_json_array_round_trip(spark, small_dir):
    sales = spark.read.parquet(f"{small_dir}/sales_history.parquet")
    result = r.gender_patterns(sales, 2024)
    row = result_json(result, "gender_patterns").first()
    parsed = json.loads(row["json"])
    assert row["rows"] == len(parsed) == result.count()
    expected = sorted(([x["gender"], x["transactions"], x["avg_spend"]] for x in result.collect()), key=lambda v: (v[0] is not None, v[0] or ""))
    assert [[p["gender"], p["transactions"], p["avg_spend"]] for p in parsed] == expected
    assert list(parsed[0]) == ["gender", "transactions", "avg_spend"]


def test_results_to_json_job(spark, small_dir):
    rows = {x["result"]: x for x in shaping_jobs.results_to_json(spark, small_dir).collect()}
    assert set(rows) == {"category_sales_year", "gender_patterns"}
    for x in rows.values():
        assert len(json.loads(x["json"])) == x["rows"]


def test_page_matches_brute_force(spark):
    # made-up values with ties and a NULL
    data = [(f"c{i:02d}", None if i == 7 else float(i % 5)) for i in range(40)]
    df = spark.createDataFrame(data, "customer_id string, customer_value double")
    order = [F.col("customer_value").desc_nulls_last(), F.col("customer_id").asc_nulls_last()]
    brute = sorted(data, key=lambda t: (t[1] is None, -(t[1] or 0), t[0]))
    for limit in (100_000, 0):  # the top-k path and the distributed path
        got = sorted((x["position"], x["customer_id"]) for x in page_results(df.repartition(5), order, 20, 10).collect())
        assert got == [(i + 21, c) for i, (c, _) in enumerate(brute[20:30])]
    deep = sorted((x["position"], x["customer_id"]) for x in page_results(df, order, 35, 10).collect())
    assert deep == [(i + 36, c) for i, (c, _) in enumerate(brute[35:40])]


@pytest.mark.parametrize(
    "name,sql",
    [
        ("mask_columns", shaping_jobs.MASK_COLUMNS_SQL),
        ("page_results", shaping_jobs.PAGE_RESULTS_SQL),
        ("run_template", shaping_jobs.RUN_TEMPLATE_SQL),
        ("cache_report", shaping_jobs.CACHE_REPORT_SQL),
        ("describe_table", shaping_jobs.DESCRIBE_TABLE_SQL),
    ],
)
def test_jobs_match_sql(spark, odd_dir, name, sql):
    assert_matches_sql(getattr(shaping_jobs, name)(spark, odd_dir), sql, odd_dir)


def test_masked_output_never_holds_a_customer_id(spark, small_dir):
    masked = shaping_jobs.mask_columns(spark, small_dir)
    ids = spark.read.parquet(f"{small_dir}/sales_history.parquet").select(F.col("customer_id").alias("customer_key"))
    assert masked.join(ids, "customer_key", "left_semi").count() == 0
    assert "age" not in masked.columns and "gender" not in masked.columns


def test_cache_never_serves_figures_older_than_the_zone(spark, small_dir, scratch):
    sales, zone = spark.read.parquet(f"{small_dir}/sales_history.parquet"), f"{scratch}/zone"
    rows = lambda df: sorted(tuple(x) for x in df.collect())
    runs = []

    def report(z, year=2024):
        runs.append(year)
        return r.category_sales_year(z, year)

    sales.where("month <= 6").write.parquet(zone)
    cache = ReportCache(spark, f"{scratch}/cache", {"cat": report}, zone)
    stored = lambda: spark.read.parquet(f"{scratch}/cache/_stored").count()
    first = rows(cache.read("cat"))
    assert first == rows(cache.read("cat")) == rows(r.category_sales_year(sales.where("month <= 6"), 2024)) and stored() == 1
    # a stream adds the rest, and nobody refreshes the cache
    stream = spark.readStream.schema(sales.schema).parquet(f"{small_dir}/sales_history.parque[t]").where("month > 6")
    stream.writeStream.trigger(availableNow=True).option("checkpointLocation", f"{scratch}/state").foreachBatch(
        lambda batch, _: batch.write.mode("append").parquet(zone)).start().awaitTermination()
    assert rows(cache.read("cat")) == rows(r.category_sales_year(sales, 2024)) != first and stored() == 2
    # a later session finds the stored result; another parameter is another query
    later = ReportCache(spark, f"{scratch}/cache", {"cat": report}, zone)
    assert rows(later.read("cat")) == rows(r.category_sales_year(sales, 2024)) and stored() == 2
    other = ReportCache(spark, f"{scratch}/cache", {"cat": lambda z: report(z, 2023)}, zone)
    assert rows(other.read("cat")) == rows(r.category_sales_year(sales, 2023)) and stored() == 3


def test_a_stopped_write_is_never_read(spark, scratch):
    spark.range(5).write.parquet(f"{scratch}/zone")
    cache = ReportCache(spark, f"{scratch}/cache", {"n": lambda z: z.groupBy().count()}, f"{scratch}/zone")
    assert cache.read("n").first()[0] == 5
    spark.range(3).write.mode("append").parquet(f"{scratch}/zone")
    broken = ReportCache(spark, f"{scratch}/cache", {"n": lambda z: z.select(F.raise_error(F.lit("stopped")).cast("bigint").alias("count"))}, f"{scratch}/zone")
    with pytest.raises(Exception, match="stopped"):
        broken.read("n")
    assert cache.read("n").first()[0] == 8


def test_stored_pages_read_only_their_ranges(spark, scratch, capsys):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # so that a small result has several ranges
    try:
        _check_stored_pages(spark, scratch, capsys)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def _check_stored_pages(spark, scratch, capsys):
    df = spark.range(1000).select(F.col("id").alias("v"), F.lit("x").alias("label")).repartition(7)
    store_pages(df, [F.col("v").desc()], f"{scratch}/pages")
    ranges = spark.read.parquet(f"{scratch}/pages/ranges").count()
    assert ranges > 1
    for offset, size in [(0, 10), (245, 12), (995, 50), (0, 1000)]:
        got = sorted(tuple(x) for x in read_page(spark, f"{scratch}/pages", offset, size).collect())
        assert got == [(i + 1, 999 - i, "x") for i in range(offset, min(offset + size, 1000))]
    read_page(spark, f"{scratch}/pages", 0, 10).explain("formatted")
    assert "PartitionFilters: [isnotnull(_range" in capsys.readouterr().out
    assert read_page(spark, f"{scratch}/pages", 1000, 10).count() == 0
    store_pages(df.limit(0), [F.col("v")], f"{scratch}/none")
    assert read_page(spark, f"{scratch}/none", 0, 10).count() == 0


def test_template_parameters_are_bound_never_pasted(spark, small_dir):
    spark.read.parquet(f"{small_dir}/sales_history.parquet").createOrReplaceTempView("processed_zone")
    with pytest.raises(KeyError):
        run_template(spark, shaping_jobs.MONTHLY_DEMOGRAPHICS_TEMPLATE, {"year": 2024})
    # a value that would change the query if pasted is just a value
    assert run_template(spark, "SELECT COUNT(*) AS n FROM processed_zone WHERE gender = :g", {"g": "x' OR '1'='1"}).first()["n"] == 0


@pytest.mark.parametrize("text", ["DROP TABLE processed_zone", "SELECT 1; DROP TABLE t", "", "  INSERT INTO t SELECT 1", "SELECT * FROM t WHERE year = ${year}"])
def test_only_single_selects_pass(text):
    with pytest.raises(NotAQuery):
        check_read_only(text)


def test_export_writes_string_records(spark, small_dir):
    df = shaping_jobs.adhoc_query_export(spark, small_dir)
    assert df.schema.simpleString() == "struct<record:map<string,string>>"
    assert df.count() > 0


def test_generated_sql_cannot_read_files(spark, small_dir):
    from saleslake.plans.sql import row_counts

    spark.read.parquet(f"{small_dir}/sales_history.parquet").createOrReplaceTempView("processed_zone")
    path_query = f"SELECT COUNT(*) FROM parquet.`{small_dir}/requests.parquet`"
    got = row_counts(spark, [path_query, "SELECT COUNT(*) FROM processed_zone"])
    assert got[path_query][0] is None and got[path_query][1].startswith("failed")
    assert got["SELECT COUNT(*) FROM processed_zone"] == (1, None)
    assert spark.conf.get("spark.sql.runSQLOnFiles") == "true"
