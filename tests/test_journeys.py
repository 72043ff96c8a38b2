"""Operators over users' histories against plain loops and cases worked out by hand. All users and events are made up for the tests."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from prodlens.operators import alerts, bootstrap, cohort_sketches, conversion_paths, sequential, subgroups, survival, timelines
from prodlens.operators.ordered_funnel import ordered_funnel

DAY0 = dt.datetime(2025, 1, 1)
STAGES = ["signup", "a", "b", "c"]


def event_frame(spark, rows):
    """(user, time, name[, session]) rows as a clean log."""
    full = [(f"e{i}", u, ts, name, (rest or ["s"])[0]) for i, (u, ts, name, *rest) in enumerate(rows)]
    return spark.createDataFrame(full, "event_id string, user_id string, ts timestamp_ntz, event_name string, session_id string")


def user_frame(spark, signups):
    return spark.createDataFrame(list(signups.items()), "user_id string, signup_date timestamp_ntz")


def random_log(seed, names, users=40, minutes=6000):
    """Histories with many equal times; one user has as many events as all others."""
    rng = random.Random(seed)
    people = [f"u{i}" for i in range(users)]
    return [(rng.choice(people), DAY0 + dt.timedelta(minutes=10 * rng.randrange(minutes // 10)), rng.choice(names)) for _ in range(600)] + [
        ("hot", DAY0 + dt.timedelta(minutes=rng.randrange(minutes)), rng.choice(names)) for _ in range(600)]


def test_ordered_funnel_equals_a_loop_over_sorted_events(spark):
    log = random_log(1, ["a", "b", "c", "other"])
    signups = {u: DAY0 + dt.timedelta(minutes=30 * i) for i, u in enumerate(sorted({r[0] for r in log} - {"u0"}) + ["silent"])}
    reached, seen = defaultdict(int), defaultdict(set)
    for u, start in signups.items():
        events = sorted((ts, STAGES.index(name)) for who, ts, name in log if who == u and name in STAGES)
        seen[u], at = {s for _, s in events}, 0
        for ts, stage in events:
            at += ts >= start and stage == at + 1
        reached[u] = at
    rows = ordered_funnel(user_frame(spark, signups), event_frame(spark, log), STAGES).collect()
    assert [r.users_reached for r in rows] == [sum(at >= i for at in reached.values()) for i in range(4)]
    assert [r.out_of_order_users for r in rows] == [0] + [sum(at < i and i in seen[u] for u, at in reached.items()) for i in (1, 2, 3)]
    assert all(a.users_reached >= b.users_reached for a, b in zip(rows, rows[1:]))
    more = event_frame(spark, log + [(u, ts + dt.timedelta(days=40), "a") for u, ts, name in log if name == "a"])
    assert ordered_funnel(user_frame(spark, signups), more, ["signup", "a"]).collect()[1].users_reached == sum(1 in seen[u] for u in signups)
    with pytest.raises(ValueError):
        ordered_funnel(user_frame(spark, signups), more, ["a", "b"])


def test_survival_of_a_hand_computed_table(spark):
    hour = lambda h: DAY0 + dt.timedelta(hours=h)
    # Observed until hour 10: events at 1, 3, 3 and 5; censored at 3 (starts at 7) and 10; one event comes after the end, one user starts after it.
    spells = [(hour(0), hour(1.5)), (hour(0), hour(3)), (hour(2), hour(5.9)), (hour(7), None), (hour(4), hour(9)), (hour(0), None), (hour(0), hour(11)), (hour(11), hour(12))]
    frame = spark.createDataFrame([("x", a, b, hour(10)) for a, b in spells], "outcome string, start timestamp_ntz, happened timestamp_ntz, observed_until timestamp_ntz")
    rows = [(r.hour, r.at_risk, r.n_events, r.share_without) for r in survival.survival_curve(frame, ["outcome"]).orderBy("hour").collect()]
    assert [r[:3] for r in rows] == [(1, 7, 1), (3, 6, 2), (5, 3, 1)]
    assert [r[3] for r in rows] == pytest.approx([6 / 7, 6 / 7 * 4 / 6, 6 / 7 * 4 / 6 * 2 / 3])


def test_subscription_state_equals_a_lookup(spark):
    names = ["subscription_started", "subscription_cancelled", "x", "y", "z"]
    log = random_log(2, names)
    found = timelines.events_with_subscription_state(event_frame(spark, log)).collect()
    assert len(found) == len(log)
    for r in found:
        earlier = [(ts, name == names[1]) for u, ts, name in log if u == r.user_id and ts < r.ts and name in names[:2]]
        ts, cancelled = max(earlier, default=(None, None))
        assert (r.state_event_ts, r.subscription_state) == (ts, "never" if ts is None else "cancelled" if cancelled else "subscribed")


def test_a_very_active_user_is_spread_over_tasks(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        log = [("hot", DAY0 + dt.timedelta(hours=i), "x") for i in range(600)]
        found = timelines.events_with_subscription_state(event_frame(spark, log)).groupBy(F.spark_partition_id()).count().collect()
        assert len(found) > 3 and max(r["count"] for r in found) < 400
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.mark.parametrize("minutes", [10, 45, 1500])
def test_sessions_equal_a_loop(spark, minutes):
    rng = random.Random(minutes)
    log = [(u, ts, name, rng.choice(["s1", "s2", "x" * 500])) for u, ts, name in random_log(3, ["x", "ai_query_submitted"])]
    log += [("edge", DAY0 + dt.timedelta(days=1, minutes=m), "x", "s") for m in (-minutes, 0, minutes, 2 * minutes + 1)]
    expected = []
    for user in {r[0] for r in log}:
        now = []
        for row in sorted(r[1:] for r in log if r[0] == user) + [(dt.datetime.max, "", "")]:
            if now and row[0] - now[-1][0] > dt.timedelta(minutes=minutes):
                expected.append((user, now[0][0], now[-1][0], len(now), sum(r[1] == "ai_query_submitted" for r in now), len({r[2] for r in now})))
                now = []
            now.append(row)
    found = timelines.sessions_by_gap(event_frame(spark, log), f"{minutes} minutes").collect()
    assert sorted(tuple(r) for r in found) == sorted(expected)


def test_only_sessions_near_midnight_leave_their_day(spark):
    log = [("u", DAY0 + dt.timedelta(hours=h), "x", "s") for h in (5, 12, 23.9, 24.1)]
    plan = timelines.sessions_by_gap(event_frame(spark, log))._jdf.queryExecution().optimizedPlan()
    assert plan.nodeName() == "Union" and "Join" not in plan.children().apply(0).treeString()


def test_removal_effects_of_a_hand_solved_chain(spark):
    # Paths: a-b-won, a-lost, b-lost, won; so start goes to a 2/4, b 1/4, won 1/4; a to b and lost 1/2 each; b to won and lost 1/2 each.
    at = lambda h: DAY0 + dt.timedelta(hours=h)
    log = [("1", at(1), "a"), ("1", at(2), "b"), ("1", at(3), "subscription_started"), ("1", at(3), "a"), ("2", at(1), "a"), ("3", at(1), "b"), ("4", at(1), "subscription_started"), ("4", at(9), "a"), ("unknown", at(1), "a")]
    users = user_frame(spark, {str(i): DAY0 for i in range(1, 5)})
    found = {r.feature: r for r in conversion_paths.conversion_paths(users, event_frame(spark, log), ["a", "b", "c"]).collect()}
    assert [found[f].n_users for f in "abc"] == [2, 2, 0]
    assert found["a"].chance == pytest.approx(0.5)
    assert [found[f].chance_without for f in "abc"] == pytest.approx([1 / 4 + 1 / 8, 1 / 4, 1 / 2])
    again = conversion_paths.conversion_paths(users, event_frame(spark, [*log, ("2", at(1.5), "a")]), ["a", "b", "c"]).collect()
    assert {r.feature: r.chance_without for r in again} == pytest.approx({f: found[f].chance_without for f in "abc"})


def test_daily_looks_raise_few_false_alarms(spark):
    rng = random.Random(4)
    rows = []
    for experiment in range(1000):
        counts = [0, 0, 0, 0]
        for day in range(1, 31):
            for arm in (0, 1):
                new = rng.randint(5, 15)
                counts[arm] += new
                counts[2 + arm] += sum(rng.random() < 0.4 for _ in range(new))
            rows.append((experiment, DAY0.date() + dt.timedelta(days=day), *counts))
    days = spark.createDataFrame(rows, "experiment int, day date, n_control bigint, n_treatment bigint, control_activated bigint, treatment_activated bigint")
    found = sequential.with_valid_p_values(days, experiment=["experiment"])
    assert found.groupBy("experiment").agg(F.min("p_value").alias("p")).where("p < 0.05").count() <= 50
    effect = days.withColumn("treatment_activated", F.least("n_treatment", F.ceil(F.col("treatment_activated") * 1.6)))
    assert sequential.with_valid_p_values(effect, experiment=["experiment"]).where("p_value < 0.05").select("experiment").distinct().count() > 500


def test_sketched_cohorts_stay_within_their_error(spark):
    users = spark.range(300_000).select(F.format_string("u%d", "id").alias("user_id"), F.expr("timestamp_ntz'2025-01-01' + make_dt_interval(id % 59)").alias("signup_date"))
    clean = users.where("hash(user_id) % 3 = 0").select("user_id", F.expr("timestamp_ntz'2025-03-03' + make_dt_interval(hash(user_id, 1) % 7)").alias("ts"))
    found = cohort_sketches.retention_from_sketches(cohort_sketches.signup_month_sketches(users), cohort_sketches.active_week_sketches(clean)).collect()
    exact = {(r.m, r.w): r.n for r in clean.join(users, "user_id").groupBy(F.date_format("signup_date", "yyyy-MM").alias("m"), F.trunc(F.to_date("ts"), "week").alias("w")).agg(F.count("*").alias("n")).collect()}
    assert len(found) == 2 * len({w for _, w in exact})
    for r in found:
        assert abs(r.active_users_estimate - exact.get((r.cohort_month, r.week_start), 0)) < 0.03 * 200_000
        assert r.cohort_size_estimate == pytest.approx(150_000, rel=0.06)


def test_sketches_are_not_repeated_for_weeks_without_events(spark):
    users = spark.createDataFrame([("u", DAY0)], "user_id string, signup_date timestamp_ntz")
    clean = spark.createDataFrame([("u", DAY0), ("u", DAY0 + dt.timedelta(days=3000))], "user_id string, ts timestamp_ntz")
    found = cohort_sketches.retention_from_sketches(cohort_sketches.signup_month_sketches(users), cohort_sketches.active_week_sketches(clean))
    assert [r.active_users_estimate for r in found.collect()] == [1, 1]
    plan = found._jdf.queryExecution().optimizedPlan()
    repeated = [plan.apply(i) for i in range(plan.treeString().count("\n")) if plan.apply(i).nodeName() == "Generate"]
    assert repeated and all("users_sketch" not in node.output().toString() for node in repeated)


def test_a_planted_subgroup_is_found_and_none_in_shuffled_arms(spark):
    rng, users, log = random.Random(6), [], []
    for i in range(8000):
        arm, device, country = rng.choice(["control", "treatment"]), rng.choice(["mobile", "desktop", None]), rng.choice(["US", "IN", "DE"])
        users.append((str(i), arm, rng.choice(["control", "treatment"]), device, country))
        if rng.random() < 0.4 + 0.3 * ((arm, device, country) == ("treatment", "mobile", "IN")):
            log.append((str(i), DAY0, "onboarding_completed"))
    frame = spark.createDataFrame(users, "user_id string, experiment_group string, shuffled string, device string, country string")
    clean = event_frame(spark, log)
    rows = subgroups.subgroup_discovery(frame, clean, ["device", "country"]).collect()
    best = min(rows, key=lambda r: r.p_value)
    assert (best.device, best.country, best.differs) == ("mobile", "IN", True) and len(rows) == 2 + 3 + 6
    shuffled = frame.withColumn("experiment_group", F.col("shuffled"))
    assert not any(r.differs for r in subgroups.subgroup_discovery(shuffled, clean, ["device", "country"]).collect())
    ordered = sorted(r.p_value for r in rows)
    m, h = len(ordered), sum(1 / i for i in range(1, len(ordered) + 1))
    for r in rows:
        assert r.p_adjusted == pytest.approx(min(min(1, m * h * p / j) for j, p in enumerate(ordered, 1) if p >= r.p_value))


def test_planted_faults_raise_alerts_and_clean_weeks_none(spark):
    rng, rows = random.Random(7), []
    for hour in range(24 * 70):
        n = rng.randint(150, 250)
        bad = 1500 <= hour < 1504
        faults = [sum(rng.random() < (0.05 if bad and m == 1 else 0.002) for _ in range(n)) for m in range(5)]
        rows.append((DAY0 + dt.timedelta(hours=hour), n, *faults))
    batches = spark.createDataFrame(rows, "loaded_at timestamp_ntz, n_rows bigint, " + ", ".join(f"{m} bigint" for m in alerts.MEASURES))
    found = alerts.quality_alerts(batches).collect()
    assert {r.measure for r in found} == {"n_missing_user"}
    assert DAY0 + dt.timedelta(hours=1500) <= found[0].loaded_at <= DAY0 + dt.timedelta(hours=1501)
    expected, score = [], 0.0
    for i, row in enumerate(rows):
        past = rows[i % 168 : i : 168]
        usual = row[1] * (sum(r[3] for r in past) + 1) / (sum(r[1] for r in past) + 100)
        score = max(0.0, score + row[3] * math.log(10) - 9 * usual) if i >= 28 * 24 else 0.0
        if score >= 15:
            expected.append((row[0], score))
            score = 0.0
    assert [(r.loaded_at, r.score) for r in found] == [(at, pytest.approx(s)) for at, s in expected]


def test_bootstrap_intervals_cover_the_truth(spark):
    rng, rows = random.Random(8), []
    for study in range(500):
        for _ in range(250):
            tries = int(rng.paretovariate(2.5) * 2)  # very unequal users
            rows.append((f"m{study}", 100.0, sum(rng.random() < 0.3 for _ in range(tries)), tries))
    parts = spark.createDataFrame(rows, "metric string, scale double, num bigint, den bigint")
    found = bootstrap.ratio_intervals(parts, replicates=1000).collect()
    assert 0.93 <= sum(r.ci_low <= 30 <= r.ci_high for r in found) / 500 <= 0.97
    assert sorted(map(tuple, found)) == sorted(map(tuple, bootstrap.ratio_intervals(parts.orderBy(F.rand(1)).repartition(5), replicates=1000).collect()))
    empty = bootstrap.ratio_intervals(spark.createDataFrame([("m", 1.0, 3, 0)], "metric string, scale double, num bigint, den bigint")).first()
    assert tuple(empty) == ("m", None, None, None)
