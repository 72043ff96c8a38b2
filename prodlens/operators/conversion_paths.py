"""Which features lead users to subscribe, by a Markov chain over their paths.

Every user takes one path: start, the features used in order, then subscribed or lost. The moves between neighbours
give the chain, a table of at most (features + 2) squared counts. A feature matters as much as the chance to subscribe falls when all moves into it
lead to lost instead. That is an association, not an effect.
"""

from __future__ import annotations

from typing import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prodlens.config import DEFAULT_CONFIG, AnalyticsConfig
from prodlens.functions.literals import literal_table
from prodlens.operators.timelines import with_previous

FEATURES = ("project_created", "document_uploaded", "ai_assistant_opened", "output_saved", "collaboration_invited")
START, SUBSCRIBED, LOST = "start", "subscribed", "lost"


def path_moves(users: DataFrame, clean: DataFrame, features: Sequence[str], config: AnalyticsConfig = DEFAULT_CONFIG) -> DataFrame:
    """(state, next_state, n): how often each state leads to the next over all users' paths.

    A subscriber's path ends at the first subscription, and only events strictly before it count.
    """
    subscribed = clean.where(F.col("event_name") == config.subscription_event).groupBy("user_id").agg(F.min("ts").alias("subscribed_at"))
    people = users.select("user_id").join(subscribed, "user_id", "left")
    used = clean.where(F.col("event_name").isin(list(features))).select("user_id", "ts", "event_name").join(people, "user_id")
    steps = with_previous(used.where(F.col("subscribed_at").isNull() | (F.col("ts") < F.col("subscribed_at"))), ["ts", "event_name"])
    inner = steps.groupBy(F.coalesce("previous.event_name", F.lit(START)).alias("state"), F.col("event_name").alias("next_state")).agg(F.count("*").alias("n"))
    last = steps.groupBy("user_id").agg(F.max(F.struct("ts", "event_name")).alias("last"))
    ends = people.join(last, "user_id", "left").groupBy(
        F.coalesce("last.event_name", F.lit(START)).alias("state"), F.when(F.col("subscribed_at").isNull(), LOST).otherwise(SUBSCRIBED).alias("next_state")).agg(F.count("*").alias("n"))
    return inner.unionByName(ends)


def subscription_chances(moves: dict[tuple[str, str], int], features: Sequence[str]) -> tuple[float, list[float]]:
    """The chance to get from start to subscribed, and that chance with each feature removed."""
    states = [START, *features]
    share = np.array([[moves.get((a, b), 0) for b in [*states, SUBSCRIBED, LOST]] for a in states], float)
    share /= np.maximum(share.sum(axis=1, keepdims=True), 1)

    def chance(removed: int | None) -> float:
        between = share[:, : len(states)].copy()
        if removed is not None:
            between[:, removed] = 0
        return float(np.linalg.solve(np.eye(len(states)) - between, share[:, len(states)])[0])

    return chance(None), [chance(i) for i in range(1, len(states))]


def conversion_paths(users: DataFrame, clean: DataFrame, features: Sequence[str] = FEATURES, config: AnalyticsConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per feature: users with it on their path, and the chance to subscribe with and without it."""
    moves = path_moves(users, clean, features, config)
    counts = {(r.state, r.next_state): r.n for r in moves.groupBy("state", "next_state").agg(F.sum("n").alias("n")).collect()}
    chance, without = subscription_chances(counts, features)
    rows = [(f, chance, w, 100 * (1 - w / chance) if chance else None) for f, w in zip(features, without)]
    table = literal_table(clean.sparkSession, rows, "feature string, chance double, chance_without double, removal_effect_pct double")
    subscribed = clean.where(F.col("event_name") == config.subscription_event).groupBy("user_id").agg(F.min("ts").alias("until"))
    first = clean.where(F.col("event_name").isin(list(features))).groupBy("user_id", F.col("event_name").alias("feature")).agg(F.min("ts").alias("first"))
    on_path = (first.join(users.select("user_id"), "user_id", "left_semi").join(subscribed, "user_id", "left")
               .where(F.col("until").isNull() | (F.col("first") < F.col("until"))).groupBy("feature").agg(F.count("*").alias("n_users")))
    return table.join(F.broadcast(on_path), "feature", "left").select("feature", F.coalesce("n_users", F.lit(0)).cast("bigint").alias("n_users"), "chance", "chance_without", "removal_effect_pct")
