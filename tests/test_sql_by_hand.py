"""Results of the labelled SQL queries worked out by hand. A changed week limit, tile size or rank rule makes one of them fail."""

from __future__ import annotations

import datetime as dt

from prodlens.sql.catalog import run_query
from prodlens.sql.views import ViewNames

START = dt.datetime(2025, 1, 31, 12)


def at(days=0, hours=0):
    return START + dt.timedelta(days=days, hours=hours)


def run(spark, label, users, events):
    spark.createDataFrame(users, "user_id string, signup_date timestamp_ntz").createOrReplaceTempView("hand_users")
    spark.createDataFrame(events, "user_id string, timestamp timestamp_ntz, event_name string").createOrReplaceTempView("hand_events")
    return [tuple(r) for r in run_query(spark, label, ViewNames("hand_")).collect()]


def test_cohort_retention_ends_after_week_eight(spark):
    users = [("a", START), ("b", START), ("c", at(1)), ("d", START)]  # c signs up in February
    events = [("a", at(hours=-1), "x"), ("a", at(0), "x"), ("a", at(6, 23), "x"), ("a", at(7), "x"), ("b", at(6), "x"), ("a", at(62, 23), "x"), ("b", at(63), "x"), ("c", at(8), "x"), ("unknown", at(1), "x")]
    assert run(spark, "sql_cohort_retention", users, events) == [
        ("2025-01", 0, 2, 3, 66.67), ("2025-01", 1, 1, 3, 33.33), ("2025-01", 8, 1, 3, 33.33), ("2025-02", 1, 1, 1, 100.0)]


def test_engagement_tiles_take_the_extra_users_first(spark):
    queries = {"a": 1, "b": 2, "c": 2, "d": 3, "e": 5, "f": 9}
    events = [(user, at(i), "ai_query_submitted") for user, n in queries.items() for i in range(n)] + [("g", at(1), "other")]
    assert run(spark, "sql_engagement_quartiles", [], events) == [
        ("Low engagement", 2, 1.5, 1, 2), ("Medium engagement", 2, 2.5, 2, 3), ("High engagement", 1, 5.0, 5, 5), ("Power users", 1, 9.0, 9, 9)]
    assert [r[0] for r in run(spark, "sql_engagement_quartiles", [], events[:3])] == ["Low engagement", "Medium engagement"]


def test_time_to_activation_takes_the_lower_middle(spark):
    users = [("a", START), ("b", START)]
    done = lambda *hours: [("ab"[i % 2], at(hours=h), "onboarding_completed") for i, h in enumerate(hours)]
    assert run(spark, "sql_time_to_activation", users, [*done(10, 1, -2, 4), ("x", at(9), "onboarding_completed"), ("a", at(9), "other")]) == [(3.25, 1.0)]
    assert run(spark, "sql_time_to_activation", users, done(8, 2, 5)) == [(5.0, 2.0)]
    assert run(spark, "sql_time_to_activation", users, done(8)) == [(8.0, None)]
    assert run(spark, "sql_time_to_activation", users, []) == [(None, None)]
