"""Raw CSV files whose headers differ: uploaded files held as text, and landing folders.

Files from different branches do not agree on their header: names differ in case and spacing,
columns are reordered, newer files have further columns.  Spark's CSV reader maps columns by
position, so a file is read as one text and taken apart by column expressions instead: into
records, and those into fields, with quotes as RFC 4180 has them.  Each file's own header says
where a column stands.  The same expressions serve tables and streams, and files of every size.
A file has to fit into one value of a table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from saleslake.schema import RAW_TEXT_COLUMNS

# A field in quotes, where two quotes stand for one, or anything up to the next comma or line end.
_QUOTED = r'"(?:[^"]++|"")*+"'
_FIELD = rf"(?:{_QUOTED}[^,\r\n]*+|[^,\r\n]*+)"
_RECORD = rf"{_FIELD}(?:,{_FIELD})*+"


def csv_records(text: Column) -> Column:
    """The records of a CSV text, header first, without blank lines and byte order mark."""
    found = F.regexp_extract_all(F.regexp_replace(text, "^\ufeff", ""), F.lit(_RECORD), F.lit(0))
    return F.filter(found, lambda record: record != "")


def csv_fields(record: Column) -> Column:
    """The fields of one record, without their quotes."""
    found = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(f",({_FIELD})"), F.lit(1))
    unquoted = lambda field: F.replace(F.regexp_replace(field, f"^(?={_QUOTED}).((?:[^\"]++|\"\")*+).", "$1"), F.lit('""'), F.lit('"'))
    return F.transform(found, lambda field: F.when(field.startswith('"'), unquoted(field)).otherwise(field))


def parse_csv_files(files: DataFrame, content_col: str = "content", columns: Sequence[str] = RAW_TEXT_COLUMNS) -> DataFrame:
    """One row per data line of each file's text: `columns` by header name, values untouched, then the other columns of `files`.

    Header names are matched without surrounding blanks, in lower case and with underscores for
    spaces; of equal names the first counts.  Empty fields and absent columns are NULL.  Null and
    empty texts have no rows.
    """
    others = [c for c in files.columns if c != content_col]
    name = lambda field: F.replace(F.lower(F.regexp_replace(field, r"^\s+|\s+$", "")), F.lit(" "), F.lit("_"))
    cut = files.select(*others, csv_records(F.col(content_col)).alias("_records")).where(F.size("_records") > 1)
    header = F.transform(csv_fields(F.get("_records", F.lit(0))), name)
    places = F.transform(F.array(*[F.lit(c) for c in columns]), lambda c: F.array_position(F.col("_header"), c).cast("int") - 1)
    cut = cut.withColumn("_header", header).select(*others, places.alias("_places"), F.slice("_records", F.lit(2), F.size("_records")).alias("_records"))
    rows = cut.select(*others, "_places", F.explode("_records").alias("_record")).withColumn("_fields", csv_fields(F.col("_record")))
    value = lambda i: F.nullif(F.get("_fields", F.get("_places", F.lit(i))), F.lit(""))
    return rows.select(*[value(i).alias(c) for i, c in enumerate(columns)], *others)


def data_files(files: DataFrame, name_col: str = "file_name") -> DataFrame:
    """Keep only objects whose name ends in .csv (skips .tmp, .log and folder markers)."""
    return files.filter(F.col(name_col).endswith(".csv"))


def crawl_raw_files(files: DataFrame) -> DataFrame:
    """Parse uploaded CSV files (name, content) into raw rows with the raw text columns and file name."""
    return parse_csv_files(data_files(files).select("file_name", "content"))


def read_raw_csv_files(spark: SparkSession, path: str, columns: Sequence[str] = RAW_TEXT_COLUMNS) -> DataFrame:
    """Read a landing folder of CSV files with differing headers (any depth), aligned by name."""
    files = spark.read.text(path, wholetext=True, recursiveFileLookup=True, pathGlobFilter="*.csv")
    return parse_csv_files(files.select(F.col("value").alias("content"), F.col("_metadata.file_path").alias("file_name")), columns=columns)


def read_raw_csv(spark: SparkSession, path: str, columns: Sequence[str] = RAW_TEXT_COLUMNS) -> DataFrame:
    """Read a landing folder whose files share one header layout, with the JVM CSV reader.

    Every value is read as text; a file whose header does not match fails the
    read instead of being misread by position.
    """
    schema = T.StructType([T.StructField(c, T.StringType(), True) for c in columns])
    df = (
        spark.read.schema(schema)
        .option("header", "true")
        .option("enforceSchema", "false")
        .option("multiLine", "true")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.csv")
        .csv(path)
    )
    return df.withColumn("file_name", F.col("_metadata.file_path"))


def combine_layouts(frames: Sequence[DataFrame]) -> DataFrame:
    """Union frames read from different header layouts by column name; absent columns read NULL."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out
