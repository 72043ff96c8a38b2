"""Declared schemas of the raw and derived tables, used wherever text formats are read."""

from __future__ import annotations

from pyspark.sql import types as T

USERS_SCHEMA = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("signup_date", T.TimestampNTZType()),
    T.StructField("country", T.StringType()),
    T.StructField("device", T.StringType()),
    T.StructField("acquisition_channel", T.StringType()),
    T.StructField("age_group", T.StringType()),
    T.StructField("experiment_group", T.StringType()),
    T.StructField("plan", T.StringType()),
])

RAW_EVENTS_SCHEMA = T.StructType([
    T.StructField("event_id", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("timestamp", T.TimestampNTZType()),
    T.StructField("event_name", T.StringType()),
    T.StructField("session_id", T.StringType()),
    T.StructField("platform", T.StringType()),
    T.StructField("feature", T.StringType()),
    T.StructField("experiment_group", T.StringType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
])

CLEAN_EVENTS_SCHEMA = T.StructType(
    [T.StructField("ts" if f.name == "timestamp" else f.name, f.dataType) for f in RAW_EVENTS_SCHEMA.fields]
)

USER_DAILY_ACTIVITY_SCHEMA = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("n_events", T.LongType()),
    T.StructField("n_sessions", T.LongType()),
    T.StructField("ai_events", T.LongType()),
])

USER_FEATURES_SCHEMA = T.StructType(USERS_SCHEMA.fields + [
    T.StructField("activated", T.BooleanType()),
    T.StructField("ai_adopter", T.BooleanType()),
    T.StructField("subscribed", T.BooleanType()),
    T.StructField("ai_query_count", T.LongType()),
    T.StructField("ai_rating_count", T.LongType()),
])
