"""Onboarding funnels: users reaching each stage, overall and per segment.

Stages are counted independently, with no time order: a stage's count is the distinct users with
an event of that name. The event log is first reduced to distinct (user, stage) pairs, which
collapses hot accounts and makes every later join user-sized.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from prodlens.config import DEFAULT_CONFIG, AnalyticsConfig
from prodlens.functions.columns import count_where, round_half_up
from prodlens.functions.literals import literal_array, literal_table

FUNNEL_COLUMNS = ["stage_order", "stage", "users_reached", "conversion_from_previous_pct", "conversion_from_start_pct"]


def stage_table(spark: SparkSession, stages: Sequence[str]) -> DataFrame:
    """The stage list as a small (stage_order, stage) table, numbered from 1."""
    if len(stages) == 0:
        raise ValueError("a funnel needs at least one stage")
    return literal_table(spark, [(i + 1, s) for i, s in enumerate(stages)], "stage_order int, stage string")


def stage_users(clean: DataFrame, stages: Sequence[str], extra: Sequence[str] = ()) -> DataFrame:
    """Distinct (user_id, stage, *extra) for clean events named like a stage."""
    return (
        clean.filter(F.col("event_name").isin(list(stages)))
        .select("user_id", F.col("event_name").alias("stage"), *extra)
        .distinct()
    )


def with_conversions(counts: DataFrame, partition: Sequence[str] = ()) -> DataFrame:
    """Add the two conversion columns to (…, stage_order, stage, users_reached) rows.

    From the previous stage: 100.0 for the first stage and after a stage with 0 users.
    From the start: 0.0 when the first stage has 0 users. Both rounded half up to 2 decimals.
    The window runs over stage rows only, never over user or event rows.
    """
    w = Window.partitionBy(*partition).orderBy("stage_order")
    prev = F.lag("users_reached").over(w)
    first = F.first("users_reached").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    reached = F.col("users_reached").cast("double")
    from_prev = F.when(prev.isNull() | (prev == 0), F.lit(100.0)).otherwise(
        round_half_up(F.lit(100.0) * reached / prev.cast("double"), 2))
    from_start = F.when(first == 0, F.lit(0.0)).otherwise(
        round_half_up(F.lit(100.0) * reached / first.cast("double"), 2))
    return counts.select(
        *partition, "stage_order", "stage", "users_reached",
        from_prev.alias("conversion_from_previous_pct"), from_start.alias("conversion_from_start_pct"),
    )


def funnel_counts(users: DataFrame | None, clean: DataFrame,
                  stages: Sequence[str] | None = None, config: AnalyticsConfig = DEFAULT_CONFIG) -> DataFrame:
    """(stage_order, stage, users_reached); the signup stage counts the user table when given."""
    stages = list(stages or config.funnel_stages)
    spark = clean.sparkSession
    event_stages = [s for s in stages if users is None or s != config.signup_event]
    counts = stage_users(clean, event_stages).groupBy("stage").agg(F.count(F.lit(1)).alias("n"))
    if users is not None and config.signup_event in stages:
        signups = users.agg(F.count(F.lit(1)).alias("n")).select(F.lit(config.signup_event).alias("stage"), "n")
        counts = counts.unionByName(signups)
    grid = stage_table(spark, stages)
    return grid.join(F.broadcast(counts), "stage", "left").select(
        "stage_order", "stage", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("users_reached"))


def funnel(users: DataFrame | None, clean: DataFrame, stages: Sequence[str] | None = None,
           config: AnalyticsConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per stage: users reached, conversion from the previous stage and from the start."""
    return with_conversions(funnel_counts(users, clean, stages, config)).orderBy("stage_order")


def _segment_grid(spark: SparkSession, segments: DataFrame, stages: Sequence[str]) -> DataFrame:
    # segments are the distinct values of one attribute; every segment gets one row per stage,
    # generated in place, so the grid is exactly the output rows
    if len(stages) == 0:
        raise ValueError("a funnel needs at least one stage")
    return segments.select("*", F.inline(literal_array(
        [(i + 1, s) for i, s in enumerate(stages)], "stage_order int, stage string")))


def funnel_by_user_segment(users: DataFrame, clean: DataFrame, segment: str = "device",
                           stages: Sequence[str] | None = None,
                           config: AnalyticsConfig = DEFAULT_CONFIG) -> DataFrame:
    """The funnel within each non-null value of a user attribute; signup counts the segment's users.

    Events of users absent from the user table are ignored, and a segment without events shows
    zeros.
    """
    if segment not in users.columns:
        raise ValueError(f"unknown user column {segment!r}")
    stages = list(stages or config.funnel_stages)
    spark = clean.sparkSession
    seg_users = users.filter(F.col(segment).isNotNull()).select("user_id", F.col(segment).cast("string").alias("segment"))
    event_stages = [s for s in stages if s != config.signup_event]
    reached = (
        stage_users(clean, event_stages).join(seg_users, "user_id")
        .groupBy("segment", "stage").agg(F.count(F.lit(1)).alias("n"))
    )
    if config.signup_event in stages:
        signups = seg_users.groupBy("segment").agg(F.count(F.lit(1)).alias("n")).withColumn(
            "stage", F.lit(config.signup_event))
        reached = reached.unionByName(signups)
    grid = _segment_grid(spark, seg_users.select("segment").distinct(), stages)
    counts = grid.join(reached, ["segment", "stage"], "left").select(
        "segment", "stage_order", "stage", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("users_reached"))
    return with_conversions(counts, ["segment"]).orderBy("segment", "stage_order")


def funnel_by_event_segment(clean: DataFrame, segment: str = "platform", stages: Sequence[str] | None = None,
                            config: AnalyticsConfig = DEFAULT_CONFIG) -> DataFrame:
    """The funnel within each non-null value of an event attribute; signup comes from events.

    A user counts in every segment where the user has the stage's event.
    """
    if segment not in clean.columns:
        raise ValueError(f"unknown event column {segment!r}")
    stages = list(stages or config.funnel_stages)
    # Events of other names keep their segment in the result, but not their user.
    stage = F.when(F.col("event_name").isin(stages), F.col("event_name"))
    reached = clean.filter(F.col(segment).isNotNull()).select(
        F.col(segment).cast("string").alias("segment"), stage.alias("stage"),
        F.when(stage.isNotNull(), F.col("user_id")).alias("user_id")).distinct()
    wide = reached.groupBy("segment").agg(*[count_where(F.col("stage") == s).alias(f"n{i}") for i, s in enumerate(stages)])
    counts = wide.select("segment", F.inline(F.array(*[
        F.struct(F.lit(i + 1).alias("stage_order"), F.lit(s).alias("stage"), F.col(f"n{i}").alias("users_reached"))
        for i, s in enumerate(stages)])))
    return with_conversions(counts, ["segment"]).orderBy("segment", "stage_order")


def funnel_bottleneck(funnel_rows: DataFrame) -> DataFrame:
    """The stage with the lowest conversion from the previous stage; the earliest wins a tie."""
    return funnel_rows.orderBy(F.col("conversion_from_previous_pct").asc(), F.col("stage_order").asc()).limit(1).select(
        "stage_order", "stage", "users_reached", "conversion_from_previous_pct")
