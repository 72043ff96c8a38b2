"""How likely new users are to subscribe after their first day, learned from earlier signups."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from prodlens.config import DEFAULT_CONFIG, AnalyticsConfig
from prodlens.functions.columns import count_where
from prodlens.operators.quarantine import KNOWN_EVENTS

TRAITS = ("country", "device", "acquisition_channel", "age_group", "experiment_group")
HASHED = 512


def median_signup(users: DataFrame) -> dt.datetime | None:
    """The middle signup time, the lower one of two. Only a count per day comes to the driver, and then one time of the middle day."""
    days = sorted((r.day, r.n) for r in users.groupBy(F.to_date("signup_date").alias("day")).agg(F.count("*").alias("n")).collect())
    rank = (sum(n for _, n in days) + 1) // 2
    for day, n in days:
        if rank <= n:
            times = users.where(F.to_date("signup_date") == F.lit(day)).groupBy("signup_date").agg(F.count("*").alias("n"))
            so_far = times.withColumn("upto", F.sum("n").over(Window.orderBy("signup_date")))
            return so_far.where(F.col("upto") >= rank).agg(F.min("signup_date")).first()[0]
        rank -= n
    return None


def first_day_features(users: DataFrame, clean: DataFrame, config: AnalyticsConfig = DEFAULT_CONFIG) -> DataFrame:
    """(user_id, signup_date, converts, features) of every user.

    Features are the user's traits and how often each kind of event happened within 24 hours of signup. converts tells whether a
    subscription started later than that.
    """
    day = F.col("signup_date") + F.make_dt_interval(hours=F.lit(24))
    name = F.col("event_name")
    did = clean.select("user_id", "ts", "event_name").join(users.select("user_id", "signup_date"), "user_id").groupBy("user_id").agg(
        *[F.log1p(count_where((name == e) & (F.col("ts") < day))).alias(f"n_{e}") for e in KNOWN_EVENTS],
        F.max(((name == config.subscription_event) & (F.col("ts") >= day)).cast("int")).alias("converts"))
    rows = users.select("user_id", "signup_date", *[F.coalesce(F.col(t), F.lit("unknown")).alias(t) for t in TRAITS]).join(did, "user_id", "left").fillna(0)
    hasher = FeatureHasher(numFeatures=HASHED, inputCols=[*TRAITS, *[f"n_{e}" for e in KNOWN_EVENTS]], outputCol="features")
    return hasher.transform(rows).select("user_id", "signup_date", F.col("converts").cast("double").alias("converts"), "features")


def subscription_propensity(users: DataFrame, clean: DataFrame, cutoff: dt.datetime | None = None, config: AnalyticsConfig = DEFAULT_CONFIG) -> DataFrame:
    """(user_id, probability) of each user who signed up after ``cutoff``, by default the median signup; others teach the model.

    What the scored users did after their first day plays no part.
    """
    cutoff = cutoff or median_signup(users)
    rows = first_day_features(users, clean, config).withColumn("_known", F.col("signup_date") <= F.lit(cutoff)).checkpoint()
    known, new = rows.where("_known"), rows.where("NOT _known")
    if known.isEmpty():
        return new.select("user_id", F.lit(0.5).alias("probability"))
    model = LogisticRegression(labelCol="converts", regParam=0.01, maxIter=50).fit(known)
    return model.transform(new).select("user_id", vector_to_array("probability")[1].alias("probability"))
