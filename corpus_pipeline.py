"""Prepare a training corpus from a table of documents, stage by stage.

Every stage gets what the one before it kept, and its result is written before the next begins,
so a later failure never repeats earlier work.  The stages drop documents of low quality, keep
one of each group of near duplicates, blank out secrets, repeat or leave out documents to bring
the sources to their target weights, and turn the texts into tokens.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saleslake.llm import bpe, jaccard, mixture, quality_model, secret_scan
from saleslake.llm.text import written

DOCUMENT = ["doc_id", "text", "lang", "source", "n_chars"]
Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keeps_columns(stage: Stage) -> Stage:
    """Keep further columns of the documents out of a stage's way, which may use the same names."""

    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        further = [c for c in docs.columns if c not in DOCUMENT]
        if not further:
            return stage(spark, docs, sf_dir)
        held = docs.select(*[c for c in docs.columns if c in DOCUMENT], F.struct(*further).alias("further"))
        return stage(spark, held, sf_dir).select(*[F.col("further")[c].alias(c) if c in further else c for c in docs.columns])

    return run_stage


@keeps_columns
def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose quality score is at least 0.5, by a model learned from the labels."""
    model = quality_model.train(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return quality_model.score(docs, model).where("score >= 0.5").select(docs.columns)


@keeps_columns
def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id."""
    rows = docs.withColumn("row", F.xxhash64("doc_id", "text"))  # ids may repeat; equal rows are one document
    groups = jaccard.link(rows.select(F.col("row").alias("doc_id"), "text")).select(F.col("doc_id").alias("row"), "component_id")
    first = rows.select("row", "doc_id").distinct().join(groups.distinct(), "row").groupBy("component_id").agg(F.min_by("row", F.struct("doc_id", "row")).alias("row"))
    return rows.join(first.select("row"), "row", "left_semi").dropDuplicates(["row"]).select(docs.columns)


@keeps_columns
def blank_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with the secrets in their texts replaced."""
    return secret_scan.redact(docs).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


@keeps_columns
def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or left out so that the sources come to their target weights."""
    return mixture.repeat(mixture.mix(mixture.sized(docs))).select(docs.columns)


def to_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids in place of texts."""
    return bpe.encode(docs, keep_text=False).withColumn("n_tokens", F.size("token_ids").cast("long"))


STAGES = [
    ("quality", keep_good),
    ("near duplicates", keep_one_of_each),
    ("secrets", blank_secrets),
    ("mixture", mix_sources),
    ("tokens", to_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table `documents` of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
