"""How long users take until something happens, when for many of them it may still happen.

Kaplan-Meier estimates: users whose observation ends before the event count as at risk until then and as nothing
afterwards, so recent signups are neither lost nor won.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from prodlens.config import DEFAULT_CONFIG, AnalyticsConfig
from prodlens.functions.columns import with_row
from prodlens.operators.subscriptions import CANCELLATION


def survival_curve(spells: DataFrame, keys: list[str]) -> DataFrame:
    """(*keys, hour, at_risk, n_events, share_without) for every hour with an event.

    ``spells`` has the keys, ``start``, ``happened`` (null if the event was not seen) and ``observed_until``. Spells that start after the end
    of observation are left out, and events after it count as not seen. Spells shrink to a count per hour before anything is
    put in order.
    """
    seen = F.col("happened") <= F.col("observed_until")
    end = F.when(seen, F.col("happened")).otherwise(F.col("observed_until"))
    hours = (spells.where(F.col("start") <= F.col("observed_until"))
             .select(*keys, F.timestamp_diff("HOUR", F.col("start"), end).alias("hour"), F.coalesce(seen, F.lit(False)).cast("int").alias("seen"))
             .groupBy(*keys, "hour").agg(F.count("*").alias("n"), F.sum("seen").alias("n_events")))
    later = Window.partitionBy(*keys).orderBy(F.desc("hour"))
    rows = hours.withColumn("at_risk", F.sum("n").over(later)).where("n_events > 0")
    so_far = Window.partitionBy(*keys).orderBy("hour").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return rows.select(*keys, "hour", "at_risk", "n_events", F.product(1 - F.col("n_events") / F.col("at_risk")).over(so_far).alias("share_without"))


def outcome_spells(users: DataFrame, clean: DataFrame, config: AnalyticsConfig = DEFAULT_CONFIG) -> DataFrame:
    """(outcome, start, happened) of each known user: signup to activation and to subscription, and subscription to cancellation.

    The first event at or after the start decides. Only users with a subscription can cancel it.
    """
    named = clean.where(F.col("event_name").isin(config.activation_event, config.subscription_event, CANCELLATION)).select("user_id", "event_name", "ts")
    first = lambda name, since: F.min(F.when((F.col("event_name") == name) & since, F.col("ts")))
    after_signup = F.col("ts") >= F.col("signup_date")
    found = named.join(users.select("user_id", "signup_date"), "user_id").groupBy("user_id").agg(
        first(config.activation_event, after_signup).alias("activated"), first(config.subscription_event, after_signup).alias("subscribed"),
        first(config.subscription_event, F.lit(True)).alias("first_subscribed"))
    signups = users.select("user_id", "signup_date").join(found, "user_id", "left")
    from_signup = signups.select(F.inline(F.array(
        F.struct(F.lit("activation").alias("outcome"), F.col("signup_date").alias("start"), F.col("activated").alias("happened")),
        F.struct(F.lit("subscription").alias("outcome"), F.col("signup_date").alias("start"), F.col("subscribed").alias("happened")))))
    subscribers = found.where("first_subscribed is not null").select("user_id", F.col("first_subscribed").alias("start"))
    ended = (named.where(F.col("event_name") == CANCELLATION).join(subscribers, "user_id").where(F.col("ts") >= F.col("start"))
             .groupBy("user_id").agg(F.min("ts").alias("happened")))
    cancelled = subscribers.join(ended, "user_id", "left").select(F.lit("cancellation").alias("outcome"), "start", "happened")
    return from_signup.unionByName(cancelled)


def activation_survival(users: DataFrame, raw_events: DataFrame, clean: DataFrame, config: AnalyticsConfig = DEFAULT_CONFIG) -> DataFrame:
    """Survival curves of activation, subscription and cancellation, observed until the log's last load."""
    last_load = raw_events.agg(F.max("loaded_at").alias("observed_until"))
    return survival_curve(with_row(outcome_spells(users, clean, config), last_load), ["outcome"]).orderBy("outcome", "hour")
