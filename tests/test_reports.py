"""Report rules and derived tables on small tables made up for the tests, with results worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from prodlens.functions.literals import literal_table
from prodlens.operators import experiments, recommend
from prodlens.operators.quarantine import faulty_events
from prodlens.operators.retention import north_star
from prodlens.plans import jobs
from prodlens.plans.inputs import Inputs
from prodlens.sql.catalog import QUERY_FILES, result_rows
from prodlens.sql.views import ViewNames
from tests.frames import duckdb_rows
from prodlens.expected import compose

DAY = dt.datetime(2025, 1, 10)
EVENTS = "event_id string, user_id string, timestamp timestamp_ntz, event_name string, session_id string, platform string, feature string, experiment_group string, loaded_at timestamp_ntz"
AB = "control_rate_pct double, treatment_rate_pct double, absolute_lift_pp double, ci_low_pp double, ci_high_pp double, p_value double, cohens_h double"


def test_every_fault_of_an_event_is_named(spark):
    users = spark.createDataFrame([("u", DAY, "control"), ("v", DAY, None)], "user_id string, signup_date timestamp_ntz, experiment_group string")
    hour = dt.timedelta(hours=1)
    rows = [
        ("a", "u", DAY + hour, "onboarding_started", None, 0), ("a", "u", DAY + hour, "onboarding_started", None, 1),
        ("b", "u", DAY + hour, "onboarding_completed", "control", 0), ("c", "v", DAY + hour, "onboarding_completed", "control", 0),
        ("d", None, None, "app_opened", None, 0), ("e", "u", DAY - hour, "page_viewed", "treatment", 0),
        ("f", "x", dt.datetime(2030, 1, 1), "ai_response_rated", None, 0), ("g", "u", dt.datetime(2020, 1, 1), "subscription_cancelled", None, 0),
    ]
    log = spark.createDataFrame([(e, u, t, n, "s", None, None, g, DAY + load * hour) for e, u, t, n, g, load in rows], EVENTS)
    found = sorted((r.event_id, r.reasons) for r in faulty_events(users, log).collect())
    assert found == [
        ("a", ["duplicate"]), ("c", ["impossible_sequence"]), ("d", ["missing_user", "invalid_time"]),
        ("e", ["before_signup", "unknown_event", "arm_mismatch"]), ("f", ["invalid_time", "impossible_sequence"]),
        ("g", ["before_signup", "impossible_sequence"])]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_quarantine_holds_all_that_cleaning_drops(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    dropped = F.arrays_overlap("reasons", F.array(*map(F.lit, ("duplicate", "missing_user", "invalid_time"))))
    i = Inputs(spark, data_dir)
    kept = i.raw_events.exceptAll(jobs.quarantine_events(spark, data_dir).filter(dropped).drop("reasons"))
    clean = i.clean.withColumnRenamed("ts", "timestamp").select(kept.columns)
    assert kept.exceptAll(clean).count() == 0 == clean.exceptAll(kept).count()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_weeks_and_months_from_sketches_are_close(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    _, exact = duckdb_rows(compose("""SELECT p, CAST(date_trunc(p, ts) AS DATE), count(DISTINCT user_id)
        FROM clean_events, (VALUES ('week'), ('month')) x(p) GROUP BY 1, 2"""), data_dir)
    found = {(r.period, r.period_start): r.active_users_estimate for r in jobs.weekly_active_users_from_sketches(spark, data_dir).collect()}
    assert found.keys() == {(p, d) for p, d, _ in exact}
    assert all(abs(found[p, d] - n) <= max(2, 0.05 * n) for p, d, n in exact)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_hours_between_stages_are_within_their_rank_error(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    rows = jobs.funnel_time_between_stages(spark, data_dir).orderBy("pair_order").collect()
    assert [r.pair_order for r in rows] == [1, 2, 3, 4, 5]
    for r in rows[1:]:
        _, values = duckdb_rows(compose(f"""SELECT (epoch_us(b.t) - epoch_us(a.t)) / 3.6e9 FROM app_users
            JOIN (SELECT user_id, min(ts) t FROM clean_events WHERE event_name = '{r.from_stage}' GROUP BY 1) a USING (user_id)
            JOIN (SELECT user_id, min(ts) t FROM clean_events WHERE event_name = '{r.to_stage}' GROUP BY 1) b USING (user_id)"""), data_dir)
        values = [v for v, in values]
        assert r.n_users == len(values)
        for q, v in ((0.25, r.p25_hours), (0.5, r.median_hours), (0.75, r.p75_hours)):
            if values:
                below, upto = sum(x < v - 1e-9 for x in values), sum(x <= v + 1e-9 for x in values)
                assert below < upto and below - 0.01 * len(values) - 1 <= q * len(values) <= upto + 0.01 * len(values) + 1


def test_result_rows_are_all_there_and_survive_a_failing_query(spark, sf0001):
    totals = {r.label: r.total_rows for r in jobs.sql_catalog(spark, sf0001).collect()}
    rows = jobs.sql_catalog_previews(spark, sf0001).collect()
    assert totals == {label: sum(r.label == label for r in rows) for label, _ in QUERY_FILES}
    stages = [r.fields for r in sorted(rows, key=lambda r: r.row_position) if r.label == "sql_funnel"]
    assert any(f.text_value == "signup" for f in stages[0]) and any(f.text_value == "output_saved" for f in stages[-1])
    spark.createDataFrame([("u", DAY, None)], "user_id string, signup_date timestamp_ntz, experiment_group string").createOrReplaceTempView("lonely_users")
    assert result_rows(spark, ViewNames("lonely_")).count() == 0


def test_reports_leave_no_copy_of_the_log(spark, sf0001, tmp_path):
    i = Inputs(spark, sf0001)
    per_user = i.event_counts
    assert set(per_user.columns) == {"user_id", "event_name", "n_events"}
    folder = i._counts_dir
    assert i.report(per_user.agg(F.sum("n_events").alias("n"))).first().n == Inputs(spark, sf0001).clean.count()
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        spark.read.parquet(folder)


def test_experiment_rules(spark):
    def judge(row, verdict="consistent"):
        ab = literal_table(spark, [row], AB)
        rule = recommend.recommend_experiment(ab, literal_table(spark, [(verdict,)], "verdict string")).collect()
        text = experiments.ab_interpretation(ab).first()
        return [(r.action, r.confidence, r.caveat) for r in rule], text.verdict, text.message

    assert judge((50.0, 60.0, 10.0, 5.0, 15.0, 0.049, 0.2))[:2] == ([("roll_out", "High", False)], "significant")
    assert judge((50.0, 60.0, 10.0, 5.0, 15.0, 0.049, 0.2), "reversed")[0] == [("roll_out", "Medium", True)]
    assert judge((50.0, 60.0, 10.0, 0.0, 15.0, 0.049, 0.2))[:2] == ([("roll_out", "Medium", False)], "not_significant")
    assert judge((50.0, 60.0, 10.0, 5.0, 15.0, 0.05, 0.2))[:2] == ([("hold", "Medium", False)], "not_significant")
    assert judge((60.0, 50.0, -10.0, -15.0, -5.0, 0.01, -0.2))[:2] == ([], "significant")
    rule, verdict, message = judge((0.0, 0.0, 0.0, None, None, None, 0.0))
    assert rule == [] and verdict == "not_significant" and "the test is undefined" in message


@pytest.mark.parametrize("adoption, roi, action", [
    (20.1, 0.1, ["keep_investing"]), (20.1, 0.0, []), (20.1, None, []), (20.0, 500.0, ["improve_discoverability"]), (None, None, ["improve_discoverability"])])
def test_adoption_rules(spark, adoption, roi, action):
    rows = recommend.recommend_adoption(literal_table(spark, [(adoption,)], "ai_adoption_pct double"), literal_table(spark, [(roi,)], "roi_pct double"))
    assert [r.action for r in rows.collect()] == action


def test_recommendations_keep_rule_order_and_evidence(spark):
    stage = recommend.recommend_funnel(literal_table(spark, [(4, "project_created", 10, 49.9)], "stage_order int, stage string, users_reached bigint, conversion_from_previous_pct double"))
    experiment = recommend.recommend_experiment(literal_table(spark, [(50.0, 51.0, 1.0, -5.0, 7.0, 0.7, 0.02)], AB))
    adoption = recommend.recommend_adoption(literal_table(spark, [(30.0,)], "ai_adoption_pct double"), literal_table(spark, [(12.5,)], "roi_pct double"))
    rows = recommend.recommendations(stage, experiment, adoption)
    assert [(r.rule, r.action, r.confidence, r.conversion_from_previous_pct, r.absolute_lift_pp, r.control_rate_pct, r.roi_pct) for r in rows.collect()] == [
        ("funnel", "fix_stage", "High", 49.9, None, None, None), ("experiment", "hold", "Medium", None, 1.0, None, None), ("adoption", "keep_investing", "Medium", None, None, None, 12.5)]
    assert recommend.recommendations_document(rows).first().evidence.stage == "project_created"


def test_metrics_report_joins_its_parts(spark, sf0001):
    report = jobs.metrics_report(spark, sf0001).first()
    kpis = jobs.kpi_summary(spark, sf0001).first()
    assert tuple(report)[:-1] == tuple(kpis)
    assert [tuple(r) for r in report.north_star] == [tuple(r) for r in north_star(Inputs(spark, sf0001).clean).collect()]


def test_effort_must_be_positive(spark):
    row = literal_table(spark, [(10, 1.0, 0.5, 0.0)], "reach bigint, impact double, confidence double, effort double")
    with pytest.raises(Exception, match="effort"):
        row.select(recommend.rice_value(*[F.col(c) for c in row.columns])).collect()
