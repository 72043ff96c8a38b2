"""The onboarding funnel with its stages counted in time order.

A user moves from stage to stage like a small state machine that reads events by time. What an hour of events does
to it is a list: the stage after the hour for each stage before it. Lists of hours are small and combine in
order, so the events of one very active user are dealt to many tasks.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prodlens.config import DEFAULT_CONFIG, AnalyticsConfig
from prodlens.functions.columns import count_where
from prodlens.operators.funnel import stage_table, with_conversions


def _bit(stage: str) -> Column:
    return F.call_function("shiftleft", F.lit(1), F.col(stage) - 1)


def furthest_stages(users: DataFrame, clean: DataFrame, stages: Sequence[str]) -> DataFrame:
    """(user_id, reached, seen) of users with an event named like a stage after signup.

    ``reached`` is the number of the last stage reached in order, signup being 1. ``seen`` has a bit for each stage that
    the user has an event of at any time, the lowest for the first stage.
    """
    number = F.coalesce(*[F.when(F.col("event_name") == s, i) for i, s in enumerate(stages, 1) if i > 1])
    steps = (clean.where(F.col("event_name").isin(list(stages[1:]))).select("user_id", "ts", number.alias("stage"))
             .join(users.select("user_id", "signup_date"), "user_id"))
    counts = F.col("ts") >= F.col("signup_date")
    hours = steps.groupBy("user_id", F.date_trunc("hour", F.col("ts")).alias("hour")).agg(
        F.array_sort(F.collect_set(F.when(counts, F.struct("ts", "stage")))).alias("steps"),
        F.bit_or(_bit("stage")).alias("seen"))
    before = F.array(*[F.lit(i) for i in range(1, len(stages) + 1)])
    moved = F.aggregate("steps", before, lambda at, step: F.transform(at, lambda x: F.when(x == step["stage"] - 1, step["stage"]).otherwise(x)))
    by_user = hours.select("user_id", "hour", "seen", moved.alias("after")).groupBy("user_id").agg(
        F.array_sort(F.collect_list(F.struct("hour", "after"))).alias("hours"), F.bit_or("seen").alias("seen"))
    return by_user.select("user_id", F.aggregate("hours", F.lit(1), lambda at, hour: F.element_at(hour["after"], at)).alias("reached"), "seen")


def ordered_funnel(users: DataFrame, clean: DataFrame, stages: Sequence[str] | None = None,
                   config: AnalyticsConfig = DEFAULT_CONFIG) -> DataFrame:
    """The funnel of users who reach every stage at or after the one before it.

    Each user of the user table reaches the first stage at signup. ``out_of_order_users`` have an event of the stage but
    never reach it in order. No stage has more users than the one before.
    """
    stages = list(stages or config.funnel_stages)
    if stages[0] != config.signup_event or len(set(stages)) < len(stages):
        raise ValueError("an ordered funnel starts with signup and names each stage once")
    later = F.array(*[F.lit(i) for i in range(2, len(stages) + 1)]).cast("array<int>")
    order = F.col("stage_order")
    found = furthest_stages(users, clean, stages).select(F.explode(later).alias("stage_order"), "reached", "seen").groupBy("stage_order").agg(
        count_where(F.col("reached") >= order).alias("users_reached"),
        count_where((F.col("reached") < order) & (F.col("seen").bitwiseAND(_bit("stage_order")) != 0)).alias("out_of_order_users"))
    signups = users.agg(F.count("*").alias("users_reached")).select(F.lit(1).alias("stage_order"), "users_reached", F.lit(0).cast("bigint").alias("out_of_order_users"))
    rows = stage_table(clean.sparkSession, stages).join(F.broadcast(signups.unionByName(found)), "stage_order", "left").fillna(0)
    # The count beside each stage travels with its name, so that the funnel is worked out once.
    done = with_conversions(rows.withColumn("stage", F.struct("stage", "out_of_order_users")))
    return done.select("stage_order", "stage.stage", *done.columns[2:], "stage.out_of_order_users").orderBy("stage_order")
