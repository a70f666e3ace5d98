"""Words and tables shared by the text operators.

A word is a run of characters other than the ASCII white space characters: space, tab, line
feed, vertical tab, form feed and carriage return.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from saleslake.session import work_dir

ROW_GROUP_BYTES = 16 << 20  # a task that writes long texts holds one row group
WHILE_WRITING = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(4 << 20),  # rows may be long, and both Spark and Python hold a batch
}
BLANKS = " \t\n\x0b\f\r"


def words_of(text: Column) -> Column:
    """The words of a text in order; null and blank texts have none."""
    spaced = F.coalesce(text, F.lit(""))
    for blank in BLANKS[1:]:
        spaced = F.replace(spaced, F.lit(blank), F.lit(" "))
    return F.array_remove(F.split(spaced, " "), "")  # a split at one plain character needs no pattern matching


def count_words(text: Column) -> Column:
    """The number of words of a text, 0 for null."""
    return F.size(words_of(text)).cast("long")


def written(df: DataFrame, name: str, *partition_by: str) -> DataFrame:
    """Write `df` to a new folder under the shared checkpoint folder and read it back.

    What reads the result does not compute `df` again, also after the loss of an executor.  The
    write's shuffle files are removed as soon as it is done.
    """
    return stored(df, work_dir(df.sparkSession, name), *partition_by)


def stored(df: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """The same for a folder that the caller has taken from `work_dir`, to empty it later."""
    spark: SparkSession = df.sparkSession
    before = {key: spark.conf.get(key, None) for key in WHILE_WRITING}
    for key, value in WHILE_WRITING.items():
        spark.conf.set(key, value)
    try:
        df.write.partitionBy(*partition_by).option("parquet.block.size", ROW_GROUP_BYTES).parquet(path)
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
    return spark.read.schema(df.schema).parquet(path)


def free_space(spark: SparkSession, path: str) -> None:
    """Free the disk space of a table, or a part of one, that this run stored and does not read again."""
    spark.range(0).write.mode("overwrite").parquet(path)


def lower_words(text: str | None) -> list[bytes]:
    """The words of a text as UTF-8, with A-Z in lower case."""
    return text.encode().lower().split() if text else []


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), dtype=np.uint64, count=len(words))


def mixed_hash(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """One 64-bit hash for each pair of hashes; the order of the two matters."""
    x = (left ^ (right >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15) + right
    x ^= x >> np.uint64(29)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def text_groups(batches: Iterator[pa.RecordBatch], most_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches with a `text` column so that each piece has about `most_bytes` of text.

    A single longer text stays whole, in a piece of its own.
    """
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False)
        group = np.cumsum(sizes, dtype=np.int64) // most_bytes
        starts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), batch.num_rows]
        for a, b in zip(starts, starts[1:]):
            if b > a:
                yield batch.slice(a, b - a)


def per_text_group(docs: DataFrame, function: Callable[[pa.RecordBatch], pa.RecordBatch | None], schema: str) -> DataFrame:
    """Apply `function` to pieces of `docs` of a few megabytes of text each."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in text_groups(batches):
            out = function(piece)
            if out is not None:
                yield out

    return docs.mapInArrow(run, schema)


def packed(values: np.ndarray) -> bytes:
    """Compress an array of integers; sorted 64-bit hashes should come as differences.

    Bytes of the same significance are put together first, as the high ones are mostly zero.
    """
    return zstandard.compress(np.ascontiguousarray(values).view(np.uint8).reshape(len(values), values.itemsize).T.tobytes(), 1)


def unpacked(data: bytes, kind: type) -> np.ndarray:
    width = np.dtype(kind).itemsize
    raw = np.frombuffer(zstandard.decompress(data), dtype=np.uint8)
    return np.ascontiguousarray(raw.reshape(width, -1).T).view(kind).ravel()
