"""Guardrails of the onboarding experiment: what the assistant does to each arm while it runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from prodlens.config import DEFAULT_CONFIG, AnalyticsConfig
from prodlens.functions.columns import pct, ratio, round_half_up
from prodlens.functions.literals import literal_table

SECOND = 1_000_000


def exact_median(rows: DataFrame, key: str, value: str) -> DataFrame:
    """(key, median) of the non-null microseconds in ``value``; the mean of the middle two for an even count.

    Counts per second find the seconds that hold the middle values, and only those are looked at
    more closely, so no task orders all values of a key.
    """
    rows = rows.filter(F.col(value).isNotNull()).select(key, F.col(value).alias("_v"), F.floor(F.col(value) / SECOND).alias("_second"))
    upto = Window.partitionBy(key).orderBy("_second")
    seconds = rows.groupBy(key, "_second").agg(F.count(F.lit(1)).alias("_n")).select(
        key, "_second", (F.sum("_n").over(upto) - F.col("_n")).alias("_before"), F.sum("_n").over(upto).alias("_upto"),
        F.sum("_n").over(Window.partitionBy(key)).alias("_all"))
    low, high = F.floor((F.col("_all") + 1) / 2), F.floor(F.col("_all") / 2) + 1
    middle = seconds.filter((F.col("_before") < high) & (F.col("_upto") >= low)).drop("_upto")
    within = Window.partitionBy(key, "_second").orderBy("_v")
    exact = rows.join(middle, [key, "_second"]).groupBy(key, "_second", "_v", "_before", "_all").agg(F.count(F.lit(1)).alias("_n"))
    exact = exact.withColumn("_upto", F.col("_before") + F.sum("_n").over(within))
    chosen = exact.filter((F.col("_upto") - F.col("_n") < high) & (F.col("_upto") >= low))
    return chosen.groupBy(key).agg(((F.min("_v") + F.max("_v")) / 2).alias("median"))


def experiment_guardrails(users: DataFrame, clean: DataFrame, config: AnalyticsConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per arm: assistant queries, how many got an answer, the median latency and the cost per user.

    A query is answered when the next query or response of its session is a response.
    """
    arms = literal_table(users.sparkSession, [(config.control_arm,), (config.treatment_arm,)], "experiment_group string")
    members = users.filter(F.col("experiment_group").isin(config.control_arm, config.treatment_arm)).select("user_id", "experiment_group")
    is_response = F.col("event_name") == config.response_event
    in_session = Window.partitionBy("user_id", "session_id").orderBy("ts", "response")
    turns = clean.filter(F.col("event_name").isin(config.query_event, config.response_event)).select("user_id", "session_id", "ts", is_response.alias("response"))
    queries = turns.select(
        "user_id", "response",
        F.when(F.lead("response").over(in_session), F.timestamp_diff("MICROSECOND", F.col("ts"), F.lead("ts").over(in_session))).alias("latency"),
    ).filter(~F.col("response")).join(members, "user_id")
    totals = queries.groupBy("experiment_group").agg(F.count(F.lit(1)).alias("n_queries"), F.count("latency").alias("n_answered"))
    sizes = members.groupBy("experiment_group").agg(F.count(F.lit(1)).alias("n_users"))
    rows = arms
    for part in (sizes, totals, exact_median(queries, "experiment_group", "latency")):
        rows = rows.join(part, "experiment_group", "left")
    rows = rows.fillna(0, ["n_users", "n_queries", "n_answered"])
    return rows.select(
        "experiment_group", "n_users", "n_queries", "n_answered",
        pct(F.col("n_queries") - F.col("n_answered"), "n_queries", 2).alias("unanswered_pct"),
        (F.col("median") / SECOND).alias("median_latency_seconds"),
        round_half_up(ratio(F.col("n_queries") * F.lit(config.cost_per_query_usd), "n_users"), 4).alias("cost_per_user_usd"))
