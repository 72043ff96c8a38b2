"""Cleaning, quality checks and the derived per-user and per-day tables.

The raw log has client resends (repeated event_id), rows without a user and clock faults. Cleaning
keeps the first copy of every event (by load time, then event time and the other fields) before it
applies the validity filters, so an event whose first copy is faulty stays out even when a later
copy looks good. Everything else is derived from the cleaned log.
"""

from __future__ import annotations

from typing import NamedTuple, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from prodlens.config import DEFAULT_CONFIG, AnalyticsConfig
from prodlens.functions.columns import any_where, count_where, events_in_row, round_half_up, with_row

# Tie-breaking order among copies of one event_id: load time first, then the event's own fields.
COPY_ORDER = ("loaded_at", "timestamp", "event_name", "user_id", "session_id", "platform", "feature", "experiment_group")


def _time_col(df: DataFrame) -> str:
    return "timestamp" if "timestamp" in df.columns else "ts"


def valid_time(c: Column, config: AnalyticsConfig = DEFAULT_CONFIG) -> Column:
    """True for event times inside the valid window; NULL times are not valid."""
    return (c >= F.lit(config.valid_from).cast("timestamp_ntz")) & (c < F.lit(config.valid_until).cast("timestamp_ntz"))


def first_copies(events: DataFrame, order: Sequence[str] = COPY_ORDER) -> DataFrame:
    """One row per event_id: the first copy in ``order`` (ascending, nulls last).

    ``row_number() == 1`` lets Spark insert a partial group limit before the shuffle, so a hot
    event_id with many copies is cut to one row per map task before it is exchanged.
    """
    time_col = _time_col(events)
    keys = [time_col if c == "timestamp" else c for c in order if (time_col if c == "timestamp" else c) in events.columns]
    w = Window.partitionBy("event_id").orderBy(*[F.col(c).asc_nulls_last() for c in keys])
    return events.withColumn("_copy_rank", F.row_number().over(w)).filter(F.col("_copy_rank") == 1).drop("_copy_rank")


def clean_events(events: DataFrame, config: AnalyticsConfig = DEFAULT_CONFIG) -> DataFrame:
    """Deduplicate by event_id, then drop rows with no user or an out-of-range time.

    Output has the raw columns with ``timestamp`` renamed ``ts``; users unknown to the user table
    and events before signup are kept. Running it on its own output changes nothing.
    """
    if "timestamp" in events.columns:
        events = events.withColumnRenamed("timestamp", "ts")
    first = first_copies(events)
    return first.filter(F.col("user_id").isNotNull() & valid_time(F.col("ts"), config))


def cleaning_audit(events: DataFrame, config: AnalyticsConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row: raw_events, clean_events and removed_events."""
    raw = events.agg(F.count(F.lit(1)).alias("raw_events"))
    clean = clean_events(events, config).agg(F.count(F.lit(1)).alias("clean_events"))
    return with_row(raw, clean).select(
        "raw_events", "clean_events", (F.col("raw_events") - F.col("clean_events")).alias("removed_events")
    )


def quality_report(users: DataFrame, events: DataFrame, config: AnalyticsConfig = DEFAULT_CONFIG) -> DataFrame:
    """Duplicates, missing users, invalid times and events before signup in the raw log.

    Every raw row counts. Duplicates are rows minus distinct event_id (NULL counted as one id).
    Invalid times exclude NULL times; events before signup only count known users.
    """
    ts = F.col("timestamp")
    invalid = ts.isNotNull() & ~valid_time(ts, config)
    totals = events.agg(
        F.count(F.lit(1)).alias("total_events"),
        (F.countDistinct("event_id") + F.max(F.when(F.col("event_id").isNull(), 1).otherwise(0))).alias("_ids"),
        count_where(F.col("user_id").isNull()).alias("missing_user_ids"),
        count_where(invalid).alias("invalid_timestamps"),
    )
    signups = users.select("user_id", "signup_date")
    before = (
        events.select("user_id", "timestamp")
        .filter(F.col("user_id").isNotNull() & ts.isNotNull())
        .join(signups, "user_id")
        .agg(count_where(F.col("timestamp") < F.col("signup_date")).alias("events_before_signup"))
    )
    out = with_row(totals, before).withColumn(
        "duplicate_events", (F.col("total_events") - F.coalesce(F.col("_ids"), F.lit(0))).cast("bigint")
    )
    cols = [F.col("total_events")]
    for name in ("duplicate_events", "missing_user_ids", "invalid_timestamps", "events_before_signup"):
        share = F.try_divide(F.lit(100.0) * F.col(name), F.col("total_events").cast("double"))
        cols += [F.col(name).cast("bigint").alias(name), round_half_up(share, 3).alias(f"{name}_pct")]
    return out.select(*cols)


def user_daily_activity(clean: DataFrame, config: AnalyticsConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per user and calendar date of ts: clean events, distinct sessions, assistant queries."""
    return clean.groupBy("user_id", F.to_date("ts").alias("date")).agg(
        F.count(F.lit(1)).alias("n_events"),
        F.countDistinct("session_id").alias("n_sessions"),
        count_where(F.col("event_name") == config.query_event).alias("ai_events"),
    )


def user_event_counts(clean: DataFrame) -> DataFrame:
    """(user_id, event_name, n_events): how often each user did what.

    The operators that ask whether or how often users did something take this table in place of the
    clean log. It has a few short rows per user, however long the log is.
    """
    return clean.groupBy("user_id", "event_name").agg(F.count(F.lit(1)).alias("n_events"))


def user_event_flags(clean: DataFrame, config: AnalyticsConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per user id seen in the clean log: the three ever-did flags and two usage counts.

    Only the five relevant event names are read, and the partial aggregate collapses a hot
    account to one row per task before the shuffle.
    """
    times = events_in_row(clean)
    names = [config.activation_event, config.adoption_event, config.subscription_event,
             config.query_event, config.rating_event]
    name = F.col("event_name")
    return (
        clean.filter(name.isin(names))
        .groupBy("user_id")
        .agg(
            any_where(name == config.activation_event).alias("activated"),
            any_where(name == config.adoption_event).alias("ai_adopter"),
            any_where(name == config.subscription_event).alias("subscribed"),
            count_where(name == config.query_event, times).alias("ai_query_count"),
            count_where(name == config.rating_event, times).alias("ai_rating_count"),
        )
    )


def user_features(users: DataFrame, clean: DataFrame, config: AnalyticsConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every user row with activated, ai_adopter, subscribed, ai_query_count and ai_rating_count.

    Users without events get false and 0; events of ids absent from the user table are ignored.
    """
    flags = user_event_flags(clean, config)
    joined = users.join(flags, "user_id", "left")
    return joined.select(
        *[F.col(c) for c in users.columns],
        *[F.coalesce(F.col(c), F.lit(False)).alias(c) for c in ("activated", "ai_adopter", "subscribed")],
        *[F.coalesce(F.col(c), F.lit(0).cast("bigint")).alias(c) for c in ("ai_query_count", "ai_rating_count")],
    )


def user_plan(users: DataFrame, events: DataFrame, config: AnalyticsConfig = DEFAULT_CONFIG) -> DataFrame:
    """pro when the raw log has any subscription start for the user, else free."""
    subscribers = (
        events.filter((F.col("event_name") == config.subscription_event) & F.col("user_id").isNotNull())
        .select("user_id").distinct().withColumn("_pro", F.lit(True))
    )
    return users.select("user_id").join(subscribers, "user_id", "left").select(
        "user_id", F.when(F.col("_pro"), F.lit("pro")).otherwise(F.lit("free")).alias("plan")
    )


class Scope(NamedTuple):
    events: DataFrame
    users: DataFrame
    features: DataFrame


def _check_column(df: DataFrame, column: str, what: str) -> None:
    if column not in df.columns:
        raise ValueError(f"unknown {what} column {column!r}; expected one of {sorted(df.columns)}")


def scope_filter(users: DataFrame, clean: DataFrame, devices: Sequence[str] | None = None,
                 config: AnalyticsConfig = DEFAULT_CONFIG, column: str = "device") -> Scope:
    """Cut users, clean events and user features down to users whose device is listed.

    ``devices=None`` means every non-null device. An empty list is an error. The scoped users are
    a semi-join key set, so events are filtered without being multiplied or collected.
    """
    _check_column(users, column, "user")
    if devices is not None and len(list(devices)) == 0:
        raise ValueError("scope needs at least one device value")
    cond = F.col(column).isNotNull() if devices is None else F.col(column).isin(list(devices))
    scoped_users = users.filter(cond)
    scoped_events = clean.join(scoped_users.select("user_id"), "user_id", "left_semi").select(*clean.columns)
    return Scope(scoped_events, scoped_users, user_features(scoped_users, scoped_events, config))


def scope_options(users: DataFrame, column: str = "device") -> DataFrame:
    """Distinct non-null values of a user attribute with the number of users holding each."""
    _check_column(users, column, "user")
    return (
        users.filter(F.col(column).isNotNull())
        .groupBy(F.col(column).cast("string").alias("value"))
        .agg(F.count(F.lit(1)).alias("n_users"))
    )


def assign_arms(users: DataFrame, salt: str = "onboarding-v1", config: AnalyticsConfig = DEFAULT_CONFIG) -> DataFrame:
    """control or treatment with probability one half, a fixed function of (salt, user_id)."""
    bucket = F.pmod(F.xxhash64(F.lit(salt), F.col("user_id")), F.lit(2))
    return users.select(
        "user_id", F.when(bucket == 0, F.lit(config.control_arm)).otherwise(F.lit(config.treatment_arm)).alias("arm")
    )


def _fault_draw(salt: str, tag: str, copy_no: Column) -> Column:
    """Uniform draw in [0, 1) from event_id, copy number, salt and the fault's tag."""
    return F.pmod(F.xxhash64(F.col("event_id"), copy_no, F.lit(salt), F.lit(tag)), F.lit(1_000_000)) / F.lit(1_000_000.0)


def inject_defects(events: DataFrame, salt: str = "defects", duplicate_rate: float = 0.003,
                   null_user_rate: float = 0.0008, bad_time_rate: float = 0.0002,
                   bad_time: str = "2099-01-01 00:00:00") -> DataFrame:
    """Plant resent copies, missing users and far-future times into a clean event table.

    Choices are hashes of (event_id, copy number, salt), so reruns and repartitioning choose the
    same rows and a copy is faulted independently of its original. The row with the smallest
    draw always gets each fault, so a non-empty input shows both faults at least once.
    """
    if "ts" in events.columns:
        events = events.withColumnRenamed("ts", "timestamp")
    cols = events.columns
    resent = _fault_draw(salt, "dup", F.lit(0)) < duplicate_rate
    rows = events.withColumn("_copy", F.explode(F.when(resent, F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))))
    rows = rows.withColumn("_u", _fault_draw(salt, "user", F.col("_copy"))).withColumn(
        "_t", _fault_draw(salt, "time", F.col("_copy")))
    lowest = rows.agg(F.min("_u").alias("_min_u"), F.min("_t").alias("_min_t"))
    rows = with_row(rows, lowest)
    null_user = (F.col("_u") < null_user_rate) | (F.col("_u") == F.col("_min_u"))
    far_time = (F.col("_t") < bad_time_rate) | (F.col("_t") == F.col("_min_t"))
    out = rows.withColumn("user_id", F.when(null_user, F.lit(None).cast("string")).otherwise(F.col("user_id")))
    out = out.withColumn("timestamp", F.when(far_time, F.lit(bad_time).cast("timestamp_ntz")).otherwise(F.col("timestamp")))
    return out.select(*cols)
