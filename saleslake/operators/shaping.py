"""Shaping query results for hand-off: string records, JSON arrays, pages, masking, caching."""

from __future__ import annotations

import contextlib
import hashlib
import io
import re
import uuid
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from saleslake.session import work_dir
from saleslake.sources.tables import read_if_present


def to_string_records(df: DataFrame, col: str = "record") -> DataFrame:
    """Each row as a label-to-text map; NULL becomes ''.  Of repeated labels the last one wins."""
    last = {name: i for i, name in enumerate(df.columns)}
    renamed = df.toDF(*[f"_c{i}" for i in range(len(df.columns))])
    pairs = []
    for name, i in last.items():
        pairs += [F.lit(name), F.coalesce(F.col(f"_c{i}").cast("string"), F.lit(""))]
    return renamed.select(F.create_map(*pairs).alias(col))


def result_json(df: DataFrame, name: str) -> DataFrame:
    """One row (result, rows, json): the result as a JSON array of objects, keys in column order,
    rows sorted by the first column ascending with NULLs first, NULL values kept as null.

    The array is one text value, so this is meant for report-sized results (the
    input of a summary prompt); it is built by Spark's aggregate, not on the driver.
    """
    first = df.columns[0]
    row = F.struct(*[F.col(c) for c in df.columns])
    keyed = F.struct(F.col(first).alias("_k"), row.alias("_r"))
    agg = df.agg(F.count(F.lit(1)).alias("rows"), F.sort_array(F.collect_list(keyed), asc=True).alias("_a"))
    return agg.select(
        F.lit(name).alias("result"),
        "rows",
        F.to_json(F.transform("_a", lambda x: x["_r"]), {"ignoreNullFields": "false"}).alias("json"),
    )


def results_to_json(results: Mapping[str, DataFrame]) -> DataFrame:
    """Serialise several result sets, one row each, tagged by name."""
    parts = [result_json(df, name) for name, df in results.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def store_pages(df: DataFrame, order: Sequence[Column], path: str) -> None:
    """Sort a result once and store it so that any of its pages can be read on its own.

    The sorted rows lie in one folder per range of the order, beside a small table that says at
    which position each range starts.  That table comes last, so a stopped run leaves no index.
    """
    sorted_rows = df.orderBy(*order).withColumns({"_range": F.spark_partition_id(), "_id": F.monotonically_increasing_id()})
    sorted_rows.write.partitionBy("_range").parquet(f"{path}/rows")
    stored = df.sparkSession.read.schema(sorted_rows.schema).parquet(f"{path}/rows")
    ranges = stored.groupBy("_range").agg(F.count(F.lit(1)).alias("_rows"), F.min("_id").alias("_first"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranges.withColumn("_start", F.coalesce(F.sum("_rows").over(before), F.lit(0)))
    df.limit(0).write.parquet(f"{path}/columns")
    starts.write.parquet(f"{path}/ranges")


def read_page(spark: SparkSession, path: str, offset: int, size: int) -> DataFrame:
    """Rows offset+1 .. offset+size of a stored result with their 1-based position, reading only the ranges that hold them."""
    end = F.col("_start") + F.col("_rows")
    starts = spark.read.parquet(f"{path}/ranges").where((F.col("_start") < offset + size) & (end > offset))
    held = starts.agg(F.min("_range"), F.max("_range")).first()
    schema = spark.read.parquet(f"{path}/columns").schema
    columns = list(schema.names)
    stored = spark.read.schema(schema.add("_id", T.LongType()).add("_range", T.IntegerType())).parquet(f"{path}/rows")
    rows = stored.where(F.col("_range").between(held[0], held[1])) if held[0] is not None else stored.limit(0)
    placed = rows.join(F.broadcast(starts.select("_range", "_start", "_first")), "_range")  # a row per range of the page
    position = (F.col("_start") + F.col("_id") - F.col("_first") + 1).cast("bigint")
    return placed.withColumn("position", position).where(F.col("position").between(offset + 1, offset + size)).select("position", *columns)


def page_results(df: DataFrame, order: Sequence[Column], offset: int, size: int) -> DataFrame:
    """Rows offset+1 .. offset+size of a total order, with their 1-based position.

    To read several pages, store the result once with `store_pages`.
    """
    path = work_dir(df.sparkSession, "pages")
    store_pages(df, order, path)
    return read_page(df.sparkSession, path, offset, size)


def mask_columns(df: DataFrame, hashed: Mapping[str, str], drop: Sequence[str] = (), keep: Sequence[str] | None = None) -> DataFrame:
    """Replace sensitive columns by a lower-case hex SHA-256 of their UTF-8 text and drop others.

    `hashed` maps each sensitive column to the name of its hashed replacement;
    NULL stays NULL; equal inputs give equal keys.
    """
    cols = []
    for c in df.columns:
        if c in drop:
            continue
        if c in hashed:
            cols.append(F.sha2(F.col(c).cast("string"), 256).alias(hashed[c]))
        else:
            cols.append(F.col(c))
    out = df.select(*cols)
    return out.select(*keep) if keep is not None else out


def files_state(spark: SparkSession, path: str) -> str:
    """A short text that changes whenever Parquet files under `path` are added, replaced or removed."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet").load(path)
    state = files.agg(F.count(F.lit(1)), F.coalesce(F.bit_xor(F.xxhash64("path", "length", "modificationTime")), F.lit(0))).first()
    return f"{state[0]}-{state[1] & (1 << 64) - 1:016x}"


def plan_key(query: DataFrame) -> str:
    """A hash of what a query computes, the same in every session."""
    conf, name, text = query.sparkSession.conf, "spark.sql.debug.maxToStringFields", io.StringIO()
    before = conf.get(name)
    conf.set(name, "100000")
    try:
        with contextlib.redirect_stdout(text):
            query.explain("extended")
    finally:
        conf.set(name, before)
    plan = text.getvalue().split("== Optimized Logical Plan ==")[1].split("== Physical Plan ==")[0]
    return hashlib.sha256(re.sub(r"#\d+L?", "", plan).encode()).hexdigest()[:24]


class ReportCache:
    """Reports kept as Parquet tables that never serve figures older than the data.

    A result is stored under its query's plan and the state of the zone's files.  After any load,
    by whatever job or stream, that state is another one, and the next `read` runs the report
    again.  A changed report or parameter is another plan.  `refresh` does this for all reports
    after a load, so that readers need not wait.  A stored result counts once it is recorded,
    which happens after it has been written whole.
    """

    def __init__(self, spark: SparkSession, root: str, reports: Mapping[str, Callable[[DataFrame], DataFrame]], zone_path: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.reports = dict(reports)
        self.zone_path = zone_path

    def refresh(self) -> None:
        for name in self.reports:
            self.read(name)

    def read(self, name: str) -> DataFrame:
        state = files_state(self.spark, self.zone_path)  # before the files are listed for the query: it may see newer data, never older
        query = self.reports[name](self.spark.read.parquet(self.zone_path))
        key = f"{name}-{plan_key(query)}-{state}"
        records = read_if_present(self.spark, f"{self.root}/_stored")
        stored = None if records is None else records.where(F.col("key") == key).select("path").first()
        if stored is None:
            path = f"{self.root}/{key}/{uuid.uuid4().hex[:12]}"
            query.write.parquet(path)
            self.spark.createDataFrame([(key, path)], "key string, path string").coalesce(1).write.mode("append").parquet(f"{self.root}/_stored")
        else:
            path = stored["path"]
        return self.spark.read.schema(query.schema).parquet(path)
