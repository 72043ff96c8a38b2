"""Alerts for load batches with far more faulty rows than their hour of the week usually has.

What is usual comes from all earlier batches of the same weekday and hour. A running sum weighs the evidence that faults have become ten times as
frequent, so both one bad batch and a slow leak are noticed, while chance adds up to nothing.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from prodlens.config import DEFAULT_CONFIG, AnalyticsConfig
from prodlens.functions.columns import count_where
from prodlens.operators.prepare import valid_time

MEASURES = ("n_repeated", "n_missing_user", "n_null_time", "n_invalid_time", "n_late")
RISE = 10  # times the usual rate
ALERT_SCORE = 15.0
LEARNING_DAYS = 28


def quality_by_load(events: DataFrame, config: AnalyticsConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per load batch: rows, repeated events, missing users, missing and invalid times, and late rows."""
    ts = F.col("timestamp")
    late = valid_time(ts, config) & (ts < F.col("loaded_at") - F.make_dt_interval(hours=F.lit(config.late_after_hours)))
    counts = events.groupBy("loaded_at").agg(
        F.count("*").alias("n_rows"), count_where(F.col("user_id").isNull()).alias("n_missing_user"), count_where(ts.isNull()).alias("n_null_time"),
        count_where(ts.isNotNull() & ~valid_time(ts, config)).alias("n_invalid_time"), count_where(late).alias("n_late"))
    firsts = events.groupBy("event_id").agg(F.min("loaded_at").alias("loaded_at")).groupBy("loaded_at").agg(F.count("*").alias("_new"))
    return counts.join(firsts, "loaded_at", "left").withColumn("n_repeated", F.col("n_rows") - F.coalesce("_new", F.lit(0))).drop("_new")


def expected_faults(batches: DataFrame) -> DataFrame:
    """(measure, loaded_at, n_rows, n_faulty, expected, counts): a row per measure and batch; ``counts`` once there is enough history."""
    rows = batches.select("loaded_at", "n_rows", F.inline(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).alias("n_faulty")) for m in MEASURES])))
    before = Window.partitionBy("measure", F.weekday("loaded_at"), F.hour("loaded_at")).orderBy("loaded_at").rowsBetween(Window.unboundedPreceding, -1)
    past = lambda c: F.coalesce(F.sum(c).over(before), F.lit(0))
    first = batches.agg(F.min("loaded_at").alias("first")).scalar()
    return rows.select("measure", "loaded_at", "n_rows", "n_faulty", (F.col("n_rows") * (past("n_faulty") + 1) / (past("n_rows") + 100)).alias("expected"),
                       (F.col("loaded_at") >= first + F.make_dt_interval(days=F.lit(LEARNING_DAYS))).alias("counts"))


def _alerts(batches: pd.DataFrame) -> pd.DataFrame:
    score, scores = 0.0, []
    rows = batches.sort_values("loaded_at")
    for faulty, expected, counts in zip(rows["n_faulty"], rows["expected"], rows["counts"]):
        score = max(0.0, score + faulty * math.log(RISE) - (RISE - 1) * expected) if counts else 0.0
        scores.append(score)
        score = 0.0 if score >= ALERT_SCORE else score
    rows = rows.assign(score=scores)
    return rows[rows["score"] >= ALERT_SCORE][["measure", "loaded_at", "n_rows", "n_faulty", "expected", "score"]]


def quality_alerts(batches: DataFrame) -> DataFrame:
    """One row per alert over ``quality_by_load`` rows. A measure's batches, one an hour, are scanned in order; the measures run side by side."""
    kind = "measure string, loaded_at timestamp_ntz, n_rows bigint, n_faulty bigint, expected double, score double"
    return expected_faults(batches).groupBy("measure").applyInPandas(_alerts, kind).orderBy("measure", "loaded_at")
