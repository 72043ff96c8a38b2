"""The experiment's scorecard, subscription propensity and combined documents. All users and events are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import random

import pytest
from pyspark.sql import functions as F

from prodlens.operators import experiments, prepare, propensity, scorecard
from prodlens.operators.quarantine import faulty_events
from prodlens.plans.inputs import Inputs

START = dt.datetime(2025, 1, 1)


def test_scorecard_agrees_with_the_single_test(spark, sf0001):
    i = Inputs(spark, sf0001)
    rows = {r.outcome: r for r in scorecard.experiment_scorecard(i.features, i.clean).collect()}
    single = experiments.ab_test(i.users, i.clean).first()
    assert rows["activated"].p_value == pytest.approx(single.p_value)
    assert 100 * rows["activated"].difference == pytest.approx(single.absolute_lift_pp, abs=0.006)
    p = sorted(r.p_value for r in rows.values() if r.p_value is not None)
    for r in rows.values():
        if r.p_value is not None:
            assert r.p_adjusted == pytest.approx(max(min(1, (len(p) - j) * q) for j, q in enumerate(p) if q <= r.p_value))


def test_scorecard_without_a_control_arm(spark, sf0001):
    i = Inputs(spark, sf0001)
    rows = scorecard.experiment_scorecard(i.features.where("experiment_group = 'treatment'"), i.clean).collect()
    assert len(rows) == 5 and all(r.difference is None and r.ci_low is None and r.p_value is None and r.p_adjusted is None for r in rows)


def test_propensity_learns_from_the_first_day_only(spark):
    rng, users, events = random.Random(1), [], []
    for n in range(2000):
        user, signup = f"u{n:04}", START + dt.timedelta(hours=n)
        keen = rng.random() < 0.3
        users.append((user, signup, rng.choice(["US", None]) if n < 1000 else f"unseen{n}", "mobile", "organic", "18-24", "control"))
        events += [(user, signup + dt.timedelta(hours=1 + k), "project_created") for k in range(4 * keen)]
        if rng.random() < (0.6 if keen else 0.05):
            events.append((user, signup + dt.timedelta(hours=24), "subscription_started"))
    people = spark.createDataFrame(users, "user_id string, signup_date timestamp_ntz, country string, device string, acquisition_channel string, age_group string, experiment_group string")
    kind = "user_id string, ts timestamp_ntz, event_name string"
    clean = spark.createDataFrame(events, kind)
    assert propensity.median_signup(people) == START + dt.timedelta(hours=999)
    found = {r.user_id: r.probability for r in propensity.subscription_propensity(people, clean).collect()}
    assert sorted(found) == [u[0] for u in users[1000:]]
    keen = {u for u, _, name in events if name == "project_created"}
    assert min(p for u, p in found.items() if u in keen) > max(p for u, p in found.items() if u not in keen)
    later = spark.createDataFrame([(u, s + dt.timedelta(hours=30), "project_created") for u, s, *_ in users[1000:]], kind)
    again = {r.user_id: r.probability for r in propensity.subscription_propensity(people, clean.union(later)).collect()}
    assert again == pytest.approx(found)
    assert propensity.subscription_propensity(people.limit(0), clean).count() == 0


def test_scope_keeps_users_features_and_events_together(spark, sf0001):
    i = Inputs(spark, sf0001)
    scope = prepare.scope_filter(i.users, i.clean, ["mobile"])
    ids = {r.user_id for r in i.users.where("device = 'mobile'").collect()}
    assert {r.user_id for r in scope.users.collect()} == {r.user_id for r in scope.features.collect()} == ids
    assert scope.events.count() == i.clean.where(F.col("user_id").isin(list(ids))).count()


def test_identical_copies_of_an_event_are_counted_once(spark):
    row = ("e", "u", START, "signup", "s", None, None, None, START)
    kind = "event_id string, user_id string, timestamp timestamp_ntz, event_name string, session_id string, platform string, feature string, experiment_group string, loaded_at timestamp_ntz"
    log = spark.createDataFrame([row] * 5 + [(*row[:8], START + dt.timedelta(hours=1))] * 3, kind)
    users = spark.createDataFrame([("u", START, None)], "user_id string, signup_date timestamp_ntz, experiment_group string")
    assert [r.reasons for r in faulty_events(users, log).collect()] == [["duplicate"]] * 7


def test_the_log_moves_once_to_find_repeated_events(spark):
    kind = "event_id string, user_id string, timestamp timestamp_ntz, event_name string, session_id string, platform string, feature string, experiment_group string, loaded_at timestamp_ntz"
    log = spark.createDataFrame([("e", "u", START, "signup", "s", None, None, None, START)], kind)
    users = spark.createDataFrame([("u", START, None)], "user_id string, signup_date timestamp_ntz, experiment_group string")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = faulty_events(users, log)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    by_event = [x for x in plan.splitlines() if "Exchange hashpartitioning(event_id" in x]
    assert sum("ReusedExchange" not in x for x in by_event) == 1
