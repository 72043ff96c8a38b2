"""Retention, cohorts and activity series.

Before anything is joined to the user table, clean events are reduced to one row per user and
calendar day (with that day's first and last event time). Day-N and week-N questions only need
that much, so the join works on user-days instead of raw events and a hot account shrinks to one
row per day.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prodlens.config import DEFAULT_CONFIG, AnalyticsConfig
from prodlens.functions.columns import count_where, pct, round_half_up, with_row
from prodlens.functions.literals import literal_table

ASSOCIATION_NOTE = (
    "Association only: users who adopt or activate differ in many ways, so the gap is not a causal effect."
)


def user_days(clean: DataFrame) -> DataFrame:
    """(user_id, date, first_ts, last_ts): one row per user and calendar date of ts."""
    return clean.groupBy("user_id", F.to_date("ts").alias("date")).agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))


def day_offsets(users: DataFrame, clean: DataFrame) -> DataFrame:
    """(user_id, day): calendar days from the signup day to each active day, known users only."""
    signups = users.select("user_id", F.to_date("signup_date").alias("_signup_day"))
    days = clean.select("user_id", F.to_date("ts").alias("date")).distinct()
    return days.join(signups, "user_id").select("user_id", F.datediff("date", "_signup_day").alias("day"))


def day_n_retention(users: DataFrame, clean: DataFrame, day: int = 30) -> DataFrame:
    """Share of all registered users active exactly ``day`` calendar days after their signup day."""
    retained = day_offsets(users, clean).filter(F.col("day") == day).agg(
        F.count(F.lit(1)).alias("retained_users"))
    total = users.agg(F.count(F.lit(1)).alias("total_users"))
    return with_row(retained, total).select(
        F.lit(day).cast("int").alias("day"), "retained_users", "total_users",
        pct("retained_users", "total_users", 2).alias("retention_pct"))


def retention_curve(users: DataFrame, clean: DataFrame, days: Sequence[int] | None = None,
                    config: AnalyticsConfig = DEFAULT_CONFIG) -> DataFrame:
    """Day-N retention for each listed day, from a single pass over the user-days."""
    days = [int(d) for d in (days or config.retention_days)]
    spark = clean.sparkSession
    wanted = literal_table(spark, [(d,) for d in days], "day int")
    active = day_offsets(users, clean).filter(F.col("day").isin(days)).groupBy("day").agg(
        F.count(F.lit(1)).alias("retained"))
    total = users.agg(F.count(F.lit(1)).alias("total_users"))
    return (
        with_row(wanted.join(F.broadcast(active), "day", "left"), total)
        .select("day", pct(F.coalesce(F.col("retained"), F.lit(0)), F.col("total_users"), 2).alias("retention_pct"))
        .orderBy("day")
    )


def _elapsed_days(start: str, end) -> F.Column:
    return F.timestamp_diff("DAY", F.col(start), end if not isinstance(end, str) else F.col(end))


def cohort_retention(users: DataFrame, clean: DataFrame) -> DataFrame:
    """Signup-month cohorts by whole weeks since signup (floor of elapsed days / 7), uncapped.

    Events before signup and of unknown users are left out. On one calendar day the elapsed
    whole days take at most two neighbouring values, reached by the first and last event at or
    after signup, so the day's first and last times decide which weeks the user is active in.
    """
    signups = users.select("user_id", "signup_date")
    spans = user_days(clean).join(signups, "user_id").filter(F.col("last_ts") >= F.col("signup_date"))
    low = F.floor(_elapsed_days("signup_date", F.greatest("first_ts", "signup_date")) / 7)
    high = F.floor(_elapsed_days("signup_date", "last_ts") / 7)
    cells = spans.select(
        "user_id", F.date_format("signup_date", "yyyy-MM").alias("cohort_month"),
        F.explode(F.array_distinct(F.array(low.cast("bigint"), high.cast("bigint")))).alias("weeks_since_signup"),
    ).distinct()
    active = cells.groupBy("cohort_month", "weeks_since_signup").agg(F.count(F.lit(1)).alias("active_users"))
    sizes = users.groupBy(F.date_format("signup_date", "yyyy-MM").alias("cohort_month")).agg(
        F.count(F.lit(1)).alias("cohort_size"))
    return active.join(sizes, "cohort_month").select(
        "cohort_month", "weeks_since_signup", "active_users", "cohort_size",
        pct("active_users", "cohort_size", 2).alias("retention_pct"),
    ).orderBy("cohort_month", "weeks_since_signup")


def behavioural_retention(features: DataFrame, clean: DataFrame, day: int = 30) -> DataFrame:
    """Day-N retention of adopters against non-adopters and activated against not activated.

    Up to four cohorts; empty ones are omitted. An association, not a causal effect.
    """
    retained = day_offsets(features, clean).filter(F.col("day") == day).select("user_id").distinct().withColumn(
        "_retained", F.lit(True))
    flagged = features.select("user_id", "ai_adopter", "activated").join(retained, "user_id", "left")
    ret = F.coalesce(F.col("_retained"), F.lit(False))
    cohorts = [
        ("ai_adopter=True", F.col("ai_adopter")),
        ("ai_adopter=False", ~F.col("ai_adopter")),
        ("activated=True", F.col("activated")),
        ("activated=False", ~F.col("activated")),
    ]
    aggs = []
    for i, (_, cond) in enumerate(cohorts):
        aggs += [count_where(cond).alias(f"n{i}"), count_where(cond & ret).alias(f"r{i}")]
    counts = flagged.agg(*aggs)
    stacked = counts.select(F.explode(F.array(*[
        F.struct(F.lit(name).alias("cohort"), F.col(f"n{i}").alias("n_users"), F.col(f"r{i}").alias("retained"))
        for i, (name, _) in enumerate(cohorts)
    ])).alias("c")).select("c.*")
    return stacked.filter(F.col("n_users") > 0).select(
        "cohort", "n_users", pct("retained", "n_users", 2).alias(f"retention_day_{day}_pct"),
        F.lit(ASSOCIATION_NOTE).alias("note"))


def week_label(week_start: F.Column) -> F.Column:
    """'YYYY-MM-DD/YYYY-MM-DD' for the Monday-to-Sunday week starting at week_start."""
    return F.concat(F.date_format(week_start, "yyyy-MM-dd"), F.lit("/"),
                    F.date_format(F.date_add(week_start, 6), "yyyy-MM-dd"))


def north_star(clean: DataFrame, config: AnalyticsConfig = DEFAULT_CONFIG) -> DataFrame:
    """Distinct users with an assistant response per Monday-to-Sunday week."""
    weekly = (
        clean.filter(F.col("event_name") == config.response_event)
        .select("user_id", F.trunc(F.to_date("ts"), "week").alias("week_start"))
        .distinct()
        .groupBy("week_start").agg(F.count(F.lit(1)).alias("north_star_wau"))
    )
    return weekly.select(week_label(F.col("week_start")).alias("week"), "week_start", "north_star_wau").orderBy(
        "week_start")


def daily_active_users(clean: DataFrame) -> DataFrame:
    """Distinct active users per calendar date of ts; dates without events do not appear."""
    return (
        clean.select("user_id", F.to_date("ts").alias("date")).distinct()
        .groupBy("date").agg(F.count(F.lit(1)).alias("dau")).orderBy("date")
    )


def dau_average(clean: DataFrame) -> DataFrame:
    """Mean daily active users over dates with events, rounded half up to 1 decimal."""
    return daily_active_users(clean).agg(round_half_up(F.avg("dau"), 1).alias("dau_avg"))
