"""Laws of the operators that have no SQL statement: each is checked against a brute-force
Python computation, an exact round trip, or an invariant of its method."""

from __future__ import annotations

import datetime as dt
import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from prodlens.functions.columns import with_row
from prodlens.operators import approx, economics, experiments, funnel, prepare, retention
from prodlens.plans import jobs
from prodlens.plans.inputs import Inputs


def _half_up(x: float, d: int) -> float:
    return math.floor(x * 10 ** d + 0.5) / 10 ** d


def _z_test(s_a: int, n_a: int, s_b: int, n_b: int) -> dict:
    """The two-proportion z-test written out with the standard library."""
    p1, p2 = s_a / n_a, s_b / n_b
    diff = p2 - p1
    pooled = (s_a + s_b) / (n_a + n_b)
    z = diff / math.sqrt(pooled * (1 - pooled) * (1 / n_a + 1 / n_b))
    se = math.sqrt(p1 * (1 - p1) / n_a + p2 * (1 - p2) / n_b)
    return {
        "control_rate_pct": _half_up(100 * p1, 2),
        "treatment_rate_pct": _half_up(100 * p2, 2),
        "absolute_lift_pp": _half_up(100 * diff, 2),
        "relative_lift_pct": _half_up(100 * diff / p1, 2),
        "ci_low_pp": _half_up(100 * (diff - 1.96 * se), 2),
        "ci_high_pp": _half_up(100 * (diff + 1.96 * se), 2),
        "z_stat": _half_up(z, 3),
        "p_value": math.erfc(abs(z) / math.sqrt(2)),
        "cohens_h": _half_up(2 * math.asin(math.sqrt(p2)) - 2 * math.asin(math.sqrt(p1)), 3),
    }


COUNT_CASES = [(782, 1512, 907, 1488), (50, 100, 50, 100), (3, 40, 30, 41), (5320, 9906, 6049, 10094)]


@pytest.mark.parametrize("s_a,n_a,s_b,n_b", COUNT_CASES)
def test_z_test_matches_brute_force(spark, s_a, n_a, s_b, n_b):
    counts = spark.createDataFrame(
        [("control", n_a, s_a), ("treatment", n_b, s_b), ("other", 7, 7)],
        "experiment_group string, n_users bigint, n_activated bigint")
    row = experiments.ab_test_from_counts(counts).first().asDict()
    want = _z_test(s_a, n_a, s_b, n_b)
    assert row["n_control"] == n_a and row["n_treatment"] == n_b
    for k, v in want.items():
        assert row[k] == pytest.approx(v, rel=1e-9, abs=1e-12), k


def test_z_test_undefined_without_variance(spark):
    # Every user activated in both arms: the pooled deviation is 0, so z and p are undefined.
    counts = spark.createDataFrame([("control", 10, 10), ("treatment", 12, 12)],
                                   "experiment_group string, n_users bigint, n_activated bigint")
    row = experiments.ab_test_from_counts(counts).first()
    assert row["z_stat"] is None and row["p_value"] is None
    assert row["absolute_lift_pp"] == 0.0


def test_ab_test_on_sample_matches_brute_force(spark, sf001):
    arms = {r["experiment_group"]: r for r in jobs.arm_counts(spark, sf001).collect()}
    row = jobs.ab_test(spark, sf001).first().asDict()
    want = _z_test(arms["control"]["n_activated"], arms["control"]["n_users"],
                   arms["treatment"]["n_activated"], arms["treatment"]["n_users"])
    for k, v in want.items():
        assert row[k] == pytest.approx(v, rel=1e-9, abs=1e-12), k


def test_segmented_ab_small_segments_have_no_stats(spark, sf001):
    rows = jobs.segmented_ab(spark, sf001).collect()
    assert rows
    for r in rows:
        if min(r["n_control"], r["n_treatment"]) < 30:
            assert r["p_value"] is None
        else:
            assert r["p_value"] is not None


def test_assign_arms_is_reproducible_and_balanced(spark, sf001):
    users = Inputs(spark, sf001).users
    first = {r["user_id"]: r["arm"] for r in prepare.assign_arms(users).collect()}
    shuffled = {r["user_id"]: r["arm"] for r in prepare.assign_arms(users.repartition(7)).collect()}
    assert first == shuffled
    assert set(first.values()) == {"control", "treatment"}
    n = len(first)
    treated = sum(1 for a in first.values() if a == "treatment")
    assert abs(treated - n / 2) < 5 * math.sqrt(n) / 2
    other_salt = {r["user_id"]: r["arm"] for r in prepare.assign_arms(users, salt="another").collect()}
    assert other_salt != first


def test_planted_defects_are_found_by_the_quality_report(spark, sf001):
    i = Inputs(spark, sf001)
    clean = i.clean
    planted = prepare.inject_defects(clean).cache()
    try:
        n_in, n_out = clean.count(), planted.count()
        report = prepare.quality_report(i.users, planted).first()
        assert report["duplicate_events"] == n_out - n_in > 0
        assert report["missing_user_ids"] == planted.filter(F.col("user_id").isNull()).count() > 0
        far = planted.filter(F.col("timestamp") == F.lit("2099-01-01 00:00:00").cast("timestamp_ntz")).count()
        assert report["invalid_timestamps"] == far > 0
        # Cleaning again removes every planted fault: what survives is a subset of the clean log.
        again = prepare.clean_events(planted)
        assert again.select("event_id").subtract(clean.select("event_id")).count() == 0
        assert again.count() <= n_in
        # Same input, same faults.
        assert prepare.inject_defects(clean).exceptAll(planted).count() == 0
    finally:
        planted.unpersist()


def test_sketch_counts_stay_inside_their_error_budget(spark, sf001):
    i = Inputs(spark, sf001)
    exact = {r["date"]: r["dau"] for r in retention.daily_active_users(i.clean).collect()}
    est = {r["date"]: r["dau_estimate"] for r in approx.approx_daily_active_users(i.clean).collect()}
    assert est.keys() == exact.keys()
    for d, n in exact.items():
        assert abs(est[d] - n) <= max(1, 0.05 * n), d
    exact_f = {r["stage"]: r["users_reached"] for r in funnel.funnel(i.users, i.clean).collect()}
    est_f = {r["stage"]: r["users_reached_estimate"] for r in approx.approx_funnel(i.users, i.clean).collect()}
    for s, n in exact_f.items():
        assert abs(est_f[s] - n) <= max(1, 0.03 * n), s


def test_approximate_quantiles_are_within_their_rank_error(spark, sf001):
    i = Inputs(spark, sf001)
    hours = sorted(r["hours"] for r in approx.activation_hours(i.users, i.clean).collect())
    n = len(hours)
    out = approx.approx_time_to_activation(i.users, i.clean).collect()
    assert {r["quantile"] for r in out} == set(approx.QUANTILES)
    slack = math.ceil(n / approx.QUANTILE_ACCURACY) + 1
    for r in out:
        assert r["n_values"] == n
        target = math.ceil(r["quantile"] * n)
        lo, hi = hours[max(0, target - 1 - slack)], hours[min(n - 1, target - 1 + slack)]
        assert lo - 1e-9 <= r["hours"] <= hi + 1e-9, r


def test_daily_user_sketches_merge_to_the_whole_range(spark, sf001):
    i = Inputs(spark, sf001)
    sketches = approx.daily_user_sketches(i.clean)
    merged = sketches.agg(F.hll_sketch_estimate(F.hll_union_agg("users_sketch")).alias("n")).first()["n"]
    exact = i.clean.select("user_id").distinct().count()
    assert abs(merged - exact) <= 0.05 * exact


def test_with_row_refuses_more_than_one_row(spark):
    left = spark.range(3)
    two = spark.range(2).select(F.col("id").alias("v"))
    with pytest.raises(Exception):
        with_row(left, two).collect()
    one = spark.range(5).agg(F.max("id").alias("m"))
    assert [r["m"] for r in with_row(left, one).collect()] == [4, 4, 4]


def test_feature_cost_matches_brute_force(spark, sf001):
    i = Inputs(spark, sf001)
    f = i.features.select("ai_adopter", "subscribed").collect()
    q = i.clean.filter(F.col("event_name") == "ai_query_submitted").count()
    row = economics.feature_cost(i.clean, i.features).first()
    cost = q * 0.012
    assert row["total_ai_cost_usd"] == _half_up(cost, 2)
    assert row["cost_per_user_usd"] == pytest.approx(_half_up(cost / len(f), 4))
    adopters = sum(1 for r in f if r["ai_adopter"])
    assert row["cost_per_adopter_usd"] == pytest.approx(_half_up(cost / adopters, 4))


def test_scope_filter_rejects_an_empty_scope(spark, sf0001):
    i = Inputs(spark, sf0001)
    with pytest.raises(ValueError):
        prepare.scope_filter(i.users, i.clean, [])


def test_all_sample_folders_exist(data_root):
    for folder in ("sf0.001", "sf0.01", "odd"):
        assert os.path.isdir(os.path.join(data_root, folder)), folder
