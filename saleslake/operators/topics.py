"""Routing requests to a report topic without the language model.

A Spark ML pipeline learns from analyst-tagged requests: word and word-pair
counts of the request text (lower-cased, split on non-letters), hashed and
weighted by inverse document frequency, plus shared terms for words naming the
same business concept, feed a multinomial naive Bayes classifier, which holds
up when only a few dozen requests are tagged.
Training and scoring are distributed; the fitted pipeline is saved so a router
can load it without retraining.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import IDF, HashingTF, IndexToString, NGram, RegexTokenizer, SQLTransformer, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_split(requests: DataFrame, folds: int = 5) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(train, test, unlabelled): one row per request id with non-blank text; ids divisible by `folds` test."""
    rows = requests.dropDuplicates(["request_id"]).filter(F.trim(F.coalesce("request_text", F.lit(""))) != "")
    tagged = rows.filter(F.col("topic").isNotNull())
    held_out = F.col("request_id") % folds == 0
    return tagged.filter(~held_out), tagged.filter(held_out), rows.filter(F.col("topic").isNull())


# Words that name the same business concept; each adds a shared concept term, so a
# request about "shoppers" and one about "customers" look alike to the model.
CONCEPT_WORDS = {
    "customer": ["customer", "customers", "client", "clients", "shopper", "shoppers", "buyer", "buyers", "spender", "spenders"],
    "category": ["category", "categories", "product", "products", "department", "departments"],
    "gender": ["gender", "genders", "men", "women", "male", "female", "males", "females"],
    "age": ["age", "ages", "aged", "old", "older", "young", "younger", "band", "bands"],
    "rank": ["top", "best", "leading", "highest", "most", "biggest", "largest"],
    "total": ["total", "overall", "takings", "sell", "sold", "turnover"],
    "month": ["month", "monthly", "january", "february", "march", "april", "may", "june", "july", "august",
              "september", "october", "november", "december", "yesterday"],
    "quarter": ["quarter", "quarterly", "q1", "q2", "q3", "q4"],
}


def _concept_sql() -> str:
    cases = " ".join(
        f"WHEN w IN ({', '.join(repr(x) for x in words)}) THEN '__{name}'" for name, words in CONCEPT_WORDS.items()
    )
    return (
        "SELECT *, concat(_words, _pairs, filter(transform(_words, w -> CASE "
        + cases
        + " END), x -> x IS NOT NULL)) AS _terms FROM __THIS__"
    )


def topic_pipeline(features: int = 1 << 14, smoothing: float = 1.0) -> Pipeline:
    return Pipeline(
        stages=[
            StringIndexer(inputCol="topic", outputCol="label", handleInvalid="keep"),
            SQLTransformer(statement="SELECT *, lower(trim(coalesce(request_text, ''))) AS _text FROM __THIS__"),
            RegexTokenizer(inputCol="_text", outputCol="_words", pattern=r"[^\p{L}\p{N}]+", minTokenLength=1),
            NGram(n=2, inputCol="_words", outputCol="_pairs"),
            SQLTransformer(statement=_concept_sql()),
            HashingTF(inputCol="_terms", outputCol="_tf", numFeatures=features),
            IDF(inputCol="_tf", outputCol="_features"),
            NaiveBayes(featuresCol="_features", labelCol="label", smoothing=smoothing, modelType="multinomial"),
        ]
    )


def fit_topics(train: DataFrame) -> PipelineModel:
    return topic_pipeline().fit(train)


def predict_topics(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """request_id, predicted_topic and the predicted topic's probability."""
    labels = model.stages[0].labels
    scored = model.transform(rows)
    scored = IndexToString(inputCol="prediction", outputCol="predicted_topic", labels=labels).transform(scored)
    return scored.select(
        "request_id",
        "predicted_topic",
        F.array_max(vector_to_array("probability")).alias("probability"),
    )


def accuracy(model: PipelineModel, test: DataFrame) -> float:
    scored = model.transform(test)
    return MulticlassClassificationEvaluator(labelCol="label", predictionCol="prediction", metricName="accuracy").evaluate(scored)


def majority_rate(train: DataFrame, test: DataFrame) -> float:
    """Accuracy of always answering the most frequent training label."""
    top = train.groupBy("topic").count().orderBy(F.desc("count"), "topic").first()
    n = test.count()
    return test.filter(F.col("topic") == top["topic"]).count() / n if (top and n) else 0.0
