"""How likely each customer is to buy again soon, learned from what customers did before.

The model looks at the days on which a customer bought: how many, how recent, over how long.  It
learns from earlier dates, for which the following weeks are known, and is applied to the date
asked for.  Repeated rows add no day and so change nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saleslake.schema import GUEST_CUSTOMER
from saleslake.session import checkpoint_root

FEATURES = ["days_bought", "days_since_last", "days_since_first", "recent", "half_year", "year"]


def buying_days(sales: DataFrame) -> DataFrame:
    """One row per customer and day of purchase; guests are left out."""
    return sales.where(~F.col("customer_id").isin("", GUEST_CUSTOMER)).select("customer_id", "date").distinct()


def habits(days: DataFrame, as_of: dt.date, horizon: int) -> DataFrame:
    """Features of every customer who bought before `as_of`, and whether they did in the `horizon` days from then."""
    ago = F.datediff(F.lit(as_of), "date")
    within = lambda n: F.log1p(F.count_if((ago > 0) & (ago <= n)).cast("double"))
    past = F.when(ago > 0, ago)
    return days.where(ago > -horizon).groupBy("customer_id").agg(
        F.log1p(F.count(past).cast("double")).alias("days_bought"), F.log1p(F.min(past).cast("double")).alias("days_since_last"),
        F.log1p(F.max(past).cast("double")).alias("days_since_first"), within(horizon).alias("recent"), within(182).alias("half_year"), within(365).alias("year"),
        F.max(F.when(ago <= 0, 1.0).otherwise(0.0)).alias("label"),
    ).where("days_bought > 0")


def repeat_purchase_scores(sales: DataFrame, as_of: dt.date = dt.date(2024, 7, 1), horizon: int = 90, lessons: int = 3) -> DataFrame:
    """customer_id and the probability of a purchase in the `horizon` days from `as_of`.

    Only rows dated before `as_of` count.  The `lessons` are the dates one, two, ... months before
    the last one whose following `horizon` days are over.  Without any customer to learn from, the
    probability is 0.5.
    """
    days = buying_days(sales.where(F.col("date") < F.lit(as_of)))
    known = None
    for lesson in range(lessons):
        past = habits(days, as_of - dt.timedelta(days=horizon + 30 * lesson), horizon)
        known = past if known is None else known.unionByName(past)
    checkpoint_root(sales.sparkSession)
    known = known.checkpoint()  # a row per customer and lesson, which the training reads many times
    asked = habits(days, as_of, horizon)
    outcomes = {row["label"] for row in known.select("label").distinct().collect()}
    if len(outcomes) < 2:  # nobody to learn from, or all did the same
        return asked.select("customer_id", F.lit(outcomes.pop() if outcomes else 0.5).alias("probability"))
    model = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="raw"), StandardScaler(inputCol="raw", outputCol="features", withMean=True),
        LogisticRegression(regParam=0.001, maxIter=50),
    ]).fit(known)
    # As plain columns: the fitted model refers to the session by its training summary and cannot always be sent to tasks.
    _, scaler, classifier = model.stages
    log_odds = F.lit(float(classifier.intercept))
    for name, mean, spread, weight in zip(FEATURES, scaler.mean, scaler.std, classifier.coefficients):
        if spread:
            log_odds = log_odds + (F.col(name) - float(mean)) * float(weight / spread)
    return asked.select("customer_id", (1 / (1 + F.exp(-log_odds))).alias("probability"))
