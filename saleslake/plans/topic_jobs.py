"""Learning request topics from analyst tags and routing untagged requests."""

from __future__ import annotations

import json
import logging

from pyspark.sql import DataFrame, SparkSession

from saleslake.operators import topics as t
from saleslake.session import work_dir
from saleslake.sources.tables import read_table

log = logging.getLogger(__name__)


def train_and_route(spark: SparkSession, requests: DataFrame, model_dir: str) -> tuple[DataFrame, dict]:
    """Fit on tagged requests, measure held-out accuracy, save the model and predict untagged ones."""
    train, test, unlabelled = t.labelled_split(requests)
    model = t.fit_topics(train)
    metrics = {"test_accuracy": t.accuracy(model, test), "majority_rate": t.majority_rate(train, test)}
    model.write().overwrite().save(f"{model_dir}/model")
    spark.createDataFrame([(json.dumps(metrics),)], "metrics string").write.mode("overwrite").text(f"{model_dir}/metrics")
    log.info("request topic model: %s", metrics)
    return t.predict_topics(model, unlabelled), metrics


def request_topic_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    predictions, _ = train_and_route(spark, read_table(spark, tables_dir, "requests"), work_dir(spark, "topic_model"))
    return predictions
