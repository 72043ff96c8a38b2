"""What came before each event of a user, found without ever putting a whole user into one task.

Events are ordered within a user's days. What a day hands on to the next is one row for each user and day, and only
these rows are ordered over the whole history. A user with a large share of the log is spread over as many tasks as there are days.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from prodlens.config import DEFAULT_CONFIG, AnalyticsConfig
from prodlens.operators.subscriptions import CANCELLATION

DAY = ["user_id", "_day"]


def microseconds(ts: Column) -> Column:
    """Exact number of microseconds since 1970, for windows over ranges of time."""
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), ts)


def with_previous(events: DataFrame, order: Sequence[str]) -> DataFrame:
    """``events`` with previous: a struct of the ``order`` columns of the same user's event before, null for the first.

    ``order`` starts with ts. Events alike in all of ``order`` follow each other.
    """
    events = events.withColumn("_day", F.to_date("ts"))
    here = F.struct(*order)
    days = events.groupBy(*DAY).agg(F.max(here).alias("_last"))
    carried = days.select(*DAY, F.lag("_last").over(Window.partitionBy("user_id").orderBy("_day")).alias("_carried"))
    within = events.withColumn("_before", F.lag(here).over(Window.partitionBy(*DAY).orderBy(*order)))
    return within.join(carried, DAY).withColumn("previous", F.coalesce("_before", "_carried")).drop("_day", "_before", "_carried")


def events_with_subscription_state(clean: DataFrame, config: AnalyticsConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every event with the user's subscription state just before it: subscribed, cancelled or never.

    The latest start or cancellation with an earlier time decides, the cancellation if both have that time. Events of the same time do not affect
    each other.
    """
    change = F.when(F.col("event_name").isin(config.subscription_event, CANCELLATION), F.struct("ts", (F.col("event_name") == CANCELLATION).alias("cancelled")))
    events = clean.withColumns({"_day": F.to_date("ts"), "_change": change})
    days = events.groupBy(*DAY).agg(F.max("_change").alias("_last"))
    earlier_days = Window.partitionBy("user_id").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    carried = days.select(*DAY, F.max("_last").over(earlier_days).alias("_carried"))
    earlier = Window.partitionBy(*DAY).orderBy(microseconds(F.col("ts"))).rangeBetween(Window.unboundedPreceding, -1)
    found = events.withColumn("_before", F.max("_change").over(earlier)).join(carried, DAY)
    state = F.coalesce("_before", "_carried")
    return found.select(
        *[F.col(c) for c in clean.columns],
        F.when(state.isNull(), "never").when(state["cancelled"], "cancelled").otherwise("subscribed").alias("subscription_state"),
        state["ts"].alias("state_event_ts"))


def sessions_by_gap(clean: DataFrame, gap: str = "30 minutes", config: AnalyticsConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per user and session: a stretch of events without a pause longer than ``gap``.

    First each day's events form parts of sessions. Most parts are whole sessions; only those that begin or end within ``gap`` of midnight can go on
    in another day's, and only these are compared with the user's other parts.
    """
    longest = F.expr(f"interval {gap}")
    begins = lambda before: before.isNull() | (F.col("ts") > before + longest)
    day = Window.partitionBy(*DAY).orderBy("ts")
    events = clean.select("user_id", "ts", "session_id", (F.col("event_name") == config.query_event).cast("int").alias("query"), F.to_date("ts").alias("_day"))
    events = events.withColumn("_part", F.max(F.when(begins(F.lag("ts").over(day)), F.col("ts"))).over(day))
    # What is left of a part is a row for each client session in it.
    parts = events.groupBy(*DAY, "_part", "session_id").agg(F.max("ts").alias("last"), F.count("*").alias("n_events"), F.sum("query").alias("n_ai_queries"))
    parts = parts.withColumn("_end", F.max("last").over(Window.partitionBy(*DAY, "_part")))
    midnight = lambda days: F.date_add("_day", days).cast("timestamp_ntz")
    # Never null, so that Spark adds no null checks to one of the two uses below and both read the same shuffled events.
    parts = parts.withColumn("_open", F.coalesce((F.col("_part") <= midnight(0) + longest) | (F.col("_end") + longest >= midnight(1)), F.lit(True)))

    ends = parts.where("_open").groupBy("user_id", F.col("_part").alias("ts")).agg(F.max("last").alias("last"))
    user = Window.partitionBy("user_id").orderBy("ts")
    starts = ends.select("user_id", F.col("ts").alias("_part"), F.max(F.when(begins(F.lag("last").over(user)), F.col("ts"))).over(user).alias("session_start"))
    joined = parts.where("_open").join(starts, ["user_id", "_part"]).groupBy("user_id", "session_start", "session_id").agg(
        F.max("last").alias("last"), F.sum("n_events").alias("n_events"), F.sum("n_ai_queries").alias("n_ai_queries"))
    totals = [F.max("last").alias("session_end"), F.sum("n_events").alias("n_events"), F.sum("n_ai_queries").cast("bigint").alias("n_ai_queries"),
              F.count("*").alias("n_client_sessions")]
    whole = parts.where("not _open").groupBy(*DAY, F.col("_part").alias("session_start")).agg(*totals).drop("_day")
    return whole.unionByName(joined.groupBy("user_id", "session_start").agg(*totals))
