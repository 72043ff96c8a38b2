"""Faulty raw events with every fault they have, so that bad data can be traced.

What cleaning drops is a part of it: the rows without the first three faults are the clean log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from prodlens.config import DEFAULT_CONFIG, AnalyticsConfig
from prodlens.operators.prepare import COPY_ORDER, valid_time

KNOWN_EVENTS = (
    "signup", "onboarding_started", "onboarding_completed", "project_created", "document_uploaded", "ai_assistant_opened",
    "ai_query_submitted", "ai_response_received", "ai_response_rated", "output_saved", "collaboration_invited",
    "subscription_started", "subscription_cancelled", "app_opened",
)
# An event, and the event that the same user must have had by then.
REQUIRED_BEFORE = {
    "onboarding_completed": "onboarding_started",
    "ai_response_received": "ai_query_submitted",
    "ai_response_rated": "ai_response_received",
    "subscription_cancelled": "subscription_started",
}


def faulty_events(users: DataFrame, events: DataFrame, config: AnalyticsConfig = DEFAULT_CONFIG) -> DataFrame:
    """Raw rows with at least one fault, unchanged, plus ``reasons``: all their faults.

    duplicate (not the first copy of its event_id), missing_user, invalid_time, before_signup,
    unknown_event, arm_mismatch (another experiment arm than the user's) and impossible_sequence (the
    user had no clean event yet that this one follows from).
    """
    name, time = F.col("event_name"), F.col("timestamp")
    # The log moves once to bring the copies of an event together. Identical ones shrink to one row with their number, so that only different ones are sorted.
    alike = events.repartition("event_id").groupBy(*events.columns).agg(F.count("*").alias("_n"))
    copies = Window.partitionBy("event_id").orderBy(*[F.col(c).asc_nulls_last() for c in COPY_ORDER])
    ranked = alike.withColumn("_rank", F.row_number().over(copies)).withColumn("_again", F.explode(F.sequence(F.lit(1), F.col("_n").cast("int"))))
    ranked = ranked.withColumn("_duplicate", (F.col("_rank") > 1) | (F.col("_again") > 1))
    sound_time = F.coalesce(valid_time(time, config), F.lit(False))
    clean = ranked.filter(~F.col("_duplicate") & F.col("user_id").isNotNull() & sound_time)
    firsts = clean.filter(name.isin(list(REQUIRED_BEFORE.values()))).groupBy("user_id").agg(
        *[F.min(F.when(name == needed, time)).alias(f"_{needed}") for needed in REQUIRED_BEFORE.values()])
    known = users.select("user_id", F.col("signup_date").alias("_signup"), F.col("experiment_group").alias("_arm"))
    rows = ranked.join(known.join(firsts, "user_id", "full"), "user_id", "left")
    too_early = F.lit(False)
    for later, needed in REQUIRED_BEFORE.items():
        too_early = F.when(name == later, F.col(f"_{needed}").isNull() | (F.col(f"_{needed}") > time)).otherwise(too_early)
    faults = {
        "duplicate": F.col("_duplicate"),
        "missing_user": F.col("user_id").isNull(),
        "invalid_time": ~sound_time,
        "before_signup": time < F.col("_signup"),
        "unknown_event": ~name.isin(list(KNOWN_EVENTS)),
        "arm_mismatch": F.col("experiment_group") != F.col("_arm"),
        "impossible_sequence": F.col("user_id").isNotNull() & time.isNotNull() & too_early,
    }
    reasons = F.array_compact(F.array(*[F.when(fault, F.lit(reason)) for reason, fault in faults.items()]))
    return rows.select(*events.columns, reasons.alias("reasons")).filter(F.size("reasons") > 0)
