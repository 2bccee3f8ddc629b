"""Which subscriptions are likely to end soon, learned from how earlier ones went."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.timestamps import parse_timestamp
from reelhouse.plans.refresh import day_key
from reelhouse.plans.subscriptions import KEY, subscription_spans

HORIZON_DAYS = 30
#: Earlier days to learn from, one horizon apart.
SNAPSHOTS = 4
FEATURES = ["age", "first_month", "end_near", "end_known", "ended_before", "paid", "failed", "viewed", "silent"]


def _known(rows: DataFrame, day: dt.date) -> DataFrame:
    return rows.where(F.col("daydate") <= day_key(day))


def _recent(rows: DataFrame, time: str, day: dt.date, **counts: str) -> DataFrame:
    """Counts per household over the 30 days up to `day`, by rows known then."""
    age = F.date_diff(F.lit(day), F.to_date(parse_timestamp(time)))
    return _known(rows, day).where("household_id is not null").where(age.between(0, 29)).groupBy("household_id").agg(
        *(F.count_if(F.expr(condition)).alias(name) for name, condition in counts.items()))


def _snapshot(history: DataFrame, transactions: DataFrame, sessions: DataFrame, day: dt.date) -> DataFrame:
    """Subscriptions active on `day` and what was known of them on that day."""
    spans, at = subscription_spans(_known(history, day)), F.lit(day)
    before = spans.where(F.col("end_day") <= at).groupBy("household_id").agg(F.count(F.lit(1)).alias("ended"))
    paid = _recent(transactions, "create_date", day, paid="billing_state = 'SUCCESS'", failed="billing_state = 'FAILED'")
    viewed = _recent(sessions, "start_timestamp", day, viewed="true")
    active = spans.where((F.col("start_day") <= at) & (F.col("end_day").isNull() | (F.col("end_day") > at)))
    for other in (before, paid, viewed):
        active = active.join(other, "household_id", "left")
    age, left = F.date_diff(at, "start_day"), F.date_diff("end_day", at)
    count = lambda name: F.log1p(F.coalesce(name, F.lit(0)))
    return active.select(
        *KEY, F.log1p(age).alias("age"), (age < 31).cast("double").alias("first_month"),
        F.coalesce((left <= HORIZON_DAYS).cast("double"), F.lit(0.0)).alias("end_near"), F.col("end_day").isNotNull().cast("double").alias("end_known"),
        count("ended").alias("ended_before"), count("paid").alias("paid"), count("failed").alias("failed"), count("viewed").alias("viewed"),
        F.col("viewed").isNull().cast("double").alias("silent"))


def _with_outcome(snapshot: DataFrame, history: DataFrame, day: dt.date) -> DataFrame:
    """Add `ended`: whether `history` knows an end at most 30 days after `day`."""
    ended = subscription_spans(history).where(F.col("end_day") <= F.lit(day + dt.timedelta(days=HORIZON_DAYS)))
    ended = ended.select(*(F.col(k).alias(f"__{k}") for k in KEY), F.lit(True).alias("__ended"))
    same = [F.col(k).eqNullSafe(F.col(f"__{k}")) for k in KEY]
    return snapshot.join(ended, same, "left").select(*snapshot.columns, F.coalesce("__ended", F.lit(False)).alias("ended"))


def churn_risk_scores(history: DataFrame, transactions: DataFrame, sessions: DataFrame, day: dt.date) -> DataFrame:
    """The probability that each subscription active on `day` ends within 30 days.

    A logistic regression learns from subscriptions active one to four horizons earlier, as they
    were known then, and from what became of them by `day`; nothing exported later has any
    influence.  `ended` tells what did happen, by all rows.
    """
    learned = []
    for i in range(1, SNAPSHOTS + 1):
        then = day - dt.timedelta(days=i * HORIZON_DAYS)
        learned.append(_with_outcome(_snapshot(history, transactions, sessions, then), _known(history, day), then))
    examples = reduce(DataFrame.unionByName, learned).withColumn("label", F.col("ended").cast("double"))
    now = _with_outcome(_snapshot(history, transactions, sessions, day), history, day)
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features")
    size = examples.agg(F.count(F.lit(1)), F.sum("label")).first()
    if not size[1] or size[1] == size[0]:  # one outcome only, or none: nothing to tell apart
        return now.select(*KEY, F.lit(((size[1] or 0) + 1) / (size[0] + 2)).alias("churn_probability"), "ended")
    model = LogisticRegression(regParam=0.001, maxIter=50).fit(vectors.transform(examples))
    scored = model.transform(vectors.transform(now))
    return scored.select(*KEY, vector_to_array("probability")[1].alias("churn_probability"), "ended")
