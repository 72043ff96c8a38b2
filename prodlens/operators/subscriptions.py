"""Subscribers by month, from subscription starts and cancellations."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from prodlens.config import DEFAULT_CONFIG, AnalyticsConfig
from prodlens.functions.columns import count_where, pct

CANCELLATION = "subscription_cancelled"


def subscription_churn(users: DataFrame, clean: DataFrame, config: AnalyticsConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per month from the first to the last with a start or cancellation by a known user.

    A user's latest event decides; at equal times the cancellation does. Each user's events shrink to
    the last of each month before anything is compared between months.
    """
    changes = clean.filter(F.col("event_name").isin(config.subscription_event, CANCELLATION))
    last = changes.groupBy("user_id", F.trunc(F.to_date("ts"), "month").alias("month")).agg(
        F.max(F.struct("ts", (F.col("event_name") == CANCELLATION).alias("cancelled"))).alias("last"))
    by_month = Window.partitionBy("user_id").orderBy("month")
    active = ~F.col("last.cancelled")
    moves = last.join(users.select("user_id"), "user_id", "left_semi").select(
        "month", active.alias("now"), F.coalesce(F.lag(active).over(by_month), F.lit(False)).alias("before"))
    moved = moves.groupBy("month").agg(
        count_where(F.col("now") & ~F.col("before")).alias("new_subscribers"),
        count_where(~F.col("now") & F.col("before")).alias("churned_subscribers"))
    # From here on there is one row a month.
    months = moved.agg(F.min("month").alias("a"), F.max("month").alias("b")).filter(F.col("a").isNotNull()).select(
        F.explode(F.sequence("a", "b", F.expr("interval 1 month"))).alias("month"))
    rows = months.join(moved, "month", "left").fillna(0)
    change = F.col("new_subscribers") - F.col("churned_subscribers")
    rows = rows.withColumn("active_subscribers", F.sum(change).over(Window.orderBy("month")))
    return rows.select(
        "month", "new_subscribers", "churned_subscribers", "active_subscribers",
        pct("churned_subscribers", F.col("active_subscribers") - change, 2).alias("churn_rate_pct"),
        (F.col("active_subscribers") * F.lit(float(config.monthly_price_usd))).alias("monthly_revenue_usd"))


def channel_lifetime_value(users: DataFrame, clean: DataFrame, config: AnalyticsConfig = DEFAULT_CONFIG) -> DataFrame:
    """What each channel's users have been worth so far: months paid at the monthly price less the cost of their assistant queries.

    A month is paid by who is subscribed at its end, up to the last month with a start or cancellation by a known user. Null is a channel of its
    own.
    """
    known = clean.join(users.select("user_id"), "user_id", "left_semi")
    cancelled = F.col("event_name") == CANCELLATION
    changes = known.where(F.col("event_name").isin(config.subscription_event, CANCELLATION)).groupBy("user_id", F.trunc(F.to_date("ts"), "month").alias("month")).agg(
        (~F.max(F.struct("ts", cancelled.alias("cancelled")))["cancelled"]).alias("active"))
    end = F.add_months(changes.agg(F.max("month")).scalar(), 1)
    until = F.coalesce(F.lead("month").over(Window.partitionBy("user_id").orderBy("month")), end)
    paid = changes.select("user_id", F.when(F.col("active"), F.months_between(until, "month")).otherwise(0).cast("bigint").alias("paid")).groupBy("user_id").agg(F.sum("paid").alias("paid"))
    queries = known.where(F.col("event_name") == config.query_event).groupBy("user_id").agg(F.count("*").alias("queries"))
    people = users.select("user_id", "acquisition_channel").join(paid, "user_id", "left").join(queries, "user_id", "left").fillna(0, ["paid", "queries"])
    rows = people.groupBy("acquisition_channel").agg(
        F.count("*").alias("n_users"), count_where(F.col("paid") > 0).alias("n_paying_users"), F.sum("paid").alias("paid_months"), F.sum("queries").alias("queries"))
    revenue, cost = F.col("paid_months") * float(config.monthly_price_usd), F.col("queries") * float(config.cost_per_query_usd)
    return rows.select("acquisition_channel", "n_users", "n_paying_users", "paid_months", revenue.alias("revenue_usd"), cost.alias("assistant_cost_usd"),
                       (revenue - cost).alias("margin_usd"), ((revenue - cost) / F.col("n_users")).alias("value_per_user_usd"))
