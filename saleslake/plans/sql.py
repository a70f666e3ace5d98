"""Running SQL against the sales database: ad-hoc queries, saved templates, batches of generated SQL.

Only single read-only queries are run.  A text is first checked to start with
SELECT or WITH and to hold no statement separator, and is then run only as a
subquery (`SELECT ... FROM (<text>) AS q`), which Spark cannot parse unless the
text is a query, so DDL and DML never execute.  Functions that call Java methods and
TRANSFORM ... USING, which starts a program, are refused.  While a batch of generated
queries runs, SQL directly on files (parquet.`/path`) is switched off, so a
query reaches only registered tables; storage permissions remain the real guard.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saleslake.operators.shaping import to_string_records
from saleslake.session import work_dir
from saleslake.sources.partitioned import write_results

# quoted text and names, and comments
_QUOTED = re.compile(r"""'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*"|`[^`]*`|--[^\n]*|/\*.*?\*/""", re.DOTALL)
_QUERY_START = re.compile(r"^\s*(select|with)\b", re.IGNORECASE | re.DOTALL)
# functions that call any Java method, also with a quoted name
_JAVA_CALL = re.compile(r"""\b(reflect|try_reflect|java_method)[`"]?\s*\(""", re.IGNORECASE)
# a program named after USING; a join has a bracket there
_PROGRAM = re.compile(r"\busing\s*r?''", re.IGNORECASE)
_PARAM = re.compile(r"(?<![:\w]):([A-Za-z_]\w*)")


class NotAQuery(ValueError):
    """The text is not a single read-only SELECT."""


def _without_texts(sql: str) -> str:
    """The SQL with comments as blanks and text as ''; quoted names stay."""

    def shown(quoted: re.Match) -> str:
        text = quoted[0]
        if text[0] == "`" or text[0] == '"' and text[1:-1].isidentifier():
            return text
        return " " if text[0] in "-/" else "''"

    return _QUOTED.sub(shown, sql)


def check_read_only(sql: str) -> str:
    """Return the text if it is one SELECT (or WITH ... SELECT); raise NotAQuery otherwise."""
    text = (sql or "").strip()
    if not text:
        raise NotAQuery("empty query")
    plain = _QUOTED.sub(" ", text)
    if not _QUERY_START.match(plain):
        raise NotAQuery("only a single SELECT query may run")
    if ";" in plain:
        raise NotAQuery("more than one statement")
    named = _without_texts(text)
    if _JAVA_CALL.search(named):
        raise NotAQuery("functions that call Java methods may not run")
    if _PROGRAM.search(named):
        raise NotAQuery("a query may not start programs")
    if "${" in text:
        raise NotAQuery("${...} would be rewritten by variable substitution; bind :parameters instead")
    return text


def run_sql(spark: SparkSession, query: str, database: str | None = None, args: Mapping[str, object] | None = None) -> DataFrame:
    """Run one read-only query, optionally in a default database, returning its rows lazily."""
    text = check_read_only(query)
    if database:
        spark.catalog.setCurrentDatabase(database)
    # the bracket stands on its own line, as the text may end in a comment
    return spark.sql(f"SELECT * FROM (\n{text}\n) AS q", args=dict(args) if args else None)


def template_parameters(sql: str) -> set[str]:
    return set(_PARAM.findall(re.sub(r"'(?:[^']|'')*'", "''", sql)))


def run_template(spark: SparkSession, sql: str, params: Mapping[str, object]) -> DataFrame:
    """Run a saved query with named `:markers` bound as values, never pasted into the text.

    A marker without a value is an error.
    """
    missing = template_parameters(sql) - set(params)
    if missing:
        raise KeyError(f"missing query parameters: {sorted(missing)}")
    return run_sql(spark, sql, args=params)


RESULT_SCHEMA = "position bigint, record string, query int"


def run_all(spark: SparkSession, queries: Iterable[str], root: str, parallelism: int = 16) -> tuple[dict[str, tuple[int | None, str | None]], DataFrame]:
    """Run each distinct query as its own Spark job (several at once) and store its rows.

    Returns query -> (number, None) or (None, reason), and the rows of all
    queries: query (its number), position and record, a JSON object of texts.  A
    query counts as run once all its rows are written.  A failing one never
    stops the others.
    """

    def one(numbered: tuple[int, str]) -> tuple[str, tuple[int | None, str | None]]:
        number, query = numbered
        try:
            records = to_string_records(run_sql(spark, query)).toDF("record")
            rows = records.select(F.monotonically_increasing_id().alias("position"), F.to_json("record").alias("record"))
            rows.write.parquet(f"{root}/query={number}")
            return query, (number, None)
        except NotAQuery as e:
            return query, (None, f"rejected: {e}")
        except Exception as e:  # a query that does not analyse or fails at run time
            return query, (None, f"failed: {str(e).strip() or type(e).__name__}")

    distinct = list(dict.fromkeys(queries))
    key = "spark.sql.runSQLOnFiles"
    before = spark.conf.get(key, "true")
    spark.conf.set(key, "false")
    try:
        with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
            outcome = dict(pool.map(one, enumerate(distinct)))
    finally:
        spark.conf.set(key, before)
    done = [f"{root}/query={number}" for number, _ in outcome.values() if number is not None]
    rows = spark.read.schema(RESULT_SCHEMA).option("basePath", root).parquet(*done) if done else spark.createDataFrame([], RESULT_SCHEMA)
    return outcome, rows


def row_counts(spark: SparkSession, queries: Iterable[str], parallelism: int = 16) -> dict[str, tuple[int | None, str | None]]:
    """Run the queries as `run_all` does; query -> (row_count, None) or (None, reason)."""
    outcome, rows = run_all(spark, queries, work_dir(spark, "query-results"), parallelism)
    counts = {r["query"]: r["count"] for r in rows.groupBy("query").count().collect()}
    return {query: (None if number is None else counts.get(number, 0), reason) for query, (number, reason) in outcome.items()}


def export_records(spark: SparkSession, query: str, output: str, run_id: str, database: str | None = None) -> DataFrame:
    """Run a query and save its rows as label-to-text records (JSON lines) under `<output>/<run_id>/`."""
    records = to_string_records(run_sql(spark, query, database))
    path = write_results(records, output, run_id, fmt="json")
    return spark.read.schema("record map<string,string>").json(path)
