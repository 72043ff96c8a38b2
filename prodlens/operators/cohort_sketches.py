"""Retention by signup month and calendar week from stored sketches of their users.

Theta sketches summarise distinct users in bounded space and can be intersected, so any month can be compared with any week later without
reading the log again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LG_K = 16  # 65,536 values a sketch; an intersection is off by 0.4 % of the users in either set, as one standard deviation


def signup_month_sketches(users: DataFrame, lg_k: int = LG_K) -> DataFrame:
    """(cohort_month, users_sketch)"""
    return users.groupBy(F.date_format("signup_date", "yyyy-MM").alias("cohort_month")).agg(F.theta_sketch_agg("user_id", lg_k).alias("users_sketch"))


def active_week_sketches(clean: DataFrame, lg_k: int = LG_K) -> DataFrame:
    """(week_start, active_sketch), weeks starting on Monday"""
    return clean.groupBy(F.trunc(F.to_date("ts"), "week").alias("week_start")).agg(F.theta_sketch_agg("user_id", lg_k).alias("active_sketch"))


def retention_from_sketches(months: DataFrame, weeks: DataFrame) -> DataFrame:
    """One row per stored month and week: the month's users, and those of them active in the week, both estimated."""
    span = weeks.agg(F.min("week_start").alias("first"), F.max("week_start").alias("last")).select(F.struct("first", "last")).scalar()
    # Cells are paired by their keys alone: a sketch is half a megabyte, too much to repeat for every week there could be.
    cells = months.select("cohort_month", span.alias("_span")).where("_span.first is not null").select("cohort_month", F.explode(F.expr("sequence(_span.first, _span.last, interval 7 days)")).alias("week_start"))
    estimate = lambda sketch: F.theta_sketch_estimate(sketch).cast("bigint")
    rows = cells.join(weeks, "week_start").join(months, "cohort_month").select("cohort_month", "week_start", estimate("users_sketch").alias("cohort_size_estimate"),
                                                  estimate(F.theta_intersection("users_sketch", "active_sketch")).alias("active_users_estimate"))
    return rows.withColumn("retention_pct", F.try_divide(100.0 * F.col("active_users_estimate"), F.col("cohort_size_estimate")))
