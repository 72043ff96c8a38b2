"""End-to-end jobs: each reads the raw tables from a folder and returns one result DataFrame.

Every job takes ``(spark, data_dir)`` where ``data_dir`` holds ``app_users.parquet``,
``app_events.parquet`` and ``initiatives.parquet``. Results are lazy; nothing is collected except
where a job must run Spark actions itself (k-means fits, writers, SQL catalog).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prodlens.functions.columns import with_row
from prodlens.operators import economics, experiments, funnel as funnels, prepare, recommend, retention, segments
from prodlens.plans.inputs import Inputs
from prodlens.sources.workspace import remove_run_dir, run_dir, shared_dir


# Cleaning and derived tables

def clean_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw log deduplicated by event_id, without missing users or out-of-range times."""
    return Inputs(spark, data_dir).clean


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw, clean and removed row counts."""
    return prepare.cleaning_audit(Inputs(spark, data_dir).raw_events)


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duplicates, missing users, invalid times and events before signup in the raw log."""
    i = Inputs(spark, data_dir)
    return prepare.quality_report(i.users, i.raw_events)


def user_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean events, sessions and assistant queries per user and day."""
    return prepare.user_daily_activity(Inputs(spark, data_dir).clean)


def user_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per user with activation, adoption and subscription flags and assistant usage."""
    return Inputs(spark, data_dir).features


def user_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """pro or free from the raw log's subscription starts."""
    i = Inputs(spark, data_dir)
    return prepare.user_plan(i.users, i.raw_events)


def scope_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean events of users in the default device scope (every non-null device)."""
    i = Inputs(spark, data_dir)
    return prepare.scope_filter(i.users, i.clean).events


def scope_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Device values a scope can be built from, with user counts."""
    return prepare.scope_options(Inputs(spark, data_dir).users, "device")


def assign_arms(spark: SparkSession, data_dir: str) -> DataFrame:
    """A reproducible 50/50 control/treatment split of all users."""
    return prepare.assign_arms(Inputs(spark, data_dir).users)


def inject_defects(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean log with planted resends, missing users and far-future times."""
    return prepare.inject_defects(Inputs(spark, data_dir).clean)


# Funnels

def funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The onboarding funnel with conversion from the previous stage and from the start."""
    i = Inputs(spark, data_dir)
    return funnels.funnel(i.users, i.clean)


def funnel_by_user_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """The funnel per device."""
    i = Inputs(spark, data_dir)
    return funnels.funnel_by_user_segment(i.users, i.clean, "device")


def funnel_by_event_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """The funnel per event platform, signup counted from events."""
    return funnels.funnel_by_event_segment(Inputs(spark, data_dir).clean, "platform")


def funnel_bottleneck(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stage with the lowest conversion from the previous stage."""
    return funnels.funnel_bottleneck(funnel(spark, data_dir))


def scoped_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The funnel over the default device scope."""
    i = Inputs(spark, data_dir)
    # One row per user and stage goes into the join, so a very active user is no heavier than others.
    reached = i.clean.where(F.col("event_name").isin(list(i.config.funnel_stages))).select("user_id", "event_name").distinct()
    scope = prepare.scope_filter(i.users, reached)
    return funnels.funnel(scope.users, scope.events)


def ordered_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The funnel with stages counted only in time order."""
    from prodlens.operators.ordered_funnel import ordered_funnel as in_order

    i = Inputs(spark, data_dir)
    return in_order(i.users, i.clean)


# Retention and KPIs

def day_n_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day-30 retention of all registered users."""
    i = Inputs(spark, data_dir)
    return retention.day_n_retention(i.users, i.clean, 30)


def retention_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retention on days 1, 7, 14 and 30."""
    i = Inputs(spark, data_dir)
    return retention.retention_curve(i.users, i.clean)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signup-month cohorts by weeks since signup."""
    i = Inputs(spark, data_dir)
    return retention.cohort_retention(i.users, i.clean)


def behavioural_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day-30 retention by adoption and by activation."""
    i = Inputs(spark, data_dir)
    return retention.behavioural_retention(i.features, i.clean, 30)


def north_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly users receiving assistant responses."""
    return retention.north_star(Inputs(spark, data_dir).clean)


def daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct active users per day."""
    return retention.daily_active_users(Inputs(spark, data_dir).clean)


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The one-row KPI summary."""
    i = Inputs(spark, data_dir)
    return i.report(economics.kpi_summary(i.users, i.clean, i.counted_features, i.event_counts))


def metrics_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The KPI summary with the weekly north-star series nested as an array."""
    i = Inputs(spark, data_dir)
    kpis = economics.kpi_summary(i.users, i.clean, i.counted_features, i.event_counts)
    series = retention.north_star(i.clean).agg(F.sort_array(F.collect_list(F.struct(
        "week_start", "week", "north_star_wau"))).alias("_s"))
    ordered = F.transform(F.col("_s"), lambda e: F.struct(e["week"].alias("week"), e["week_start"].alias("week_start"),
                                                          e["north_star_wau"].alias("north_star_wau")))
    return i.report(with_row(kpis, series).select(*kpis.columns, ordered.alias("north_star")))


# Assistant economics

def feature_adoption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assistant adoption and queries per adopter."""
    return economics.feature_adoption(Inputs(spark, data_dir).features)


def feature_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assistant response and rating rates."""
    return economics.feature_quality(Inputs(spark, data_dir).clean)


def feature_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assistant running cost."""
    i = Inputs(spark, data_dir)
    return i.report(economics.feature_cost(i.event_counts, i.counted_features))


def business_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscription revenue against assistant cost."""
    i = Inputs(spark, data_dir)
    cost = economics.feature_cost(i.event_counts, i.counted_features)
    return i.report(economics.business_impact(i.counted_features, cost))


def ai_feature_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adoption, reliability proxies and cost in one row."""
    i = Inputs(spark, data_dir)
    report = with_row(economics.feature_adoption(i.counted_features), economics.feature_quality(i.event_counts).drop("note"))
    return i.report(with_row(report, economics.feature_cost(i.event_counts, i.counted_features)))


# Experiment

def arm_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users and activated users per experiment arm."""
    i = Inputs(spark, data_dir)
    return experiments.arm_counts(i.users, i.clean)


def ab_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """The onboarding experiment's z-test."""
    i = Inputs(spark, data_dir)
    return experiments.ab_test(i.users, i.clean)


def sample_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users per arm needed to detect 1, 2, 5 and 10 point lifts per device."""
    i = Inputs(spark, data_dir)
    return experiments.sample_size(i.users, i.clean, "device")


def ab_interpretation(spark: SparkSession, data_dir: str) -> DataFrame:
    """The experiment result with a verdict and explanation."""
    return experiments.ab_interpretation(ab_test(spark, data_dir))


def segmented_ab(spark: SparkSession, data_dir: str) -> DataFrame:
    """The experiment within each device."""
    i = Inputs(spark, data_dir)
    return experiments.segmented_ab(i.users, i.clean, "device")


def heterogeneity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the lift is consistent across devices."""
    return experiments.heterogeneity(segmented_ab(spark, data_dir))


def subgroup_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lift heterogeneity across device, channel, country and age group."""
    i = Inputs(spark, data_dir)
    return experiments.subgroup_scan(i.users, i.clean)


# Segmentation

def segmentation_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """User features plus behavioural counts."""
    i = Inputs(spark, data_dir)
    return segments.user_segmentation_features(i.users, i.clean)


def _stored_segmentation_features(spark: SparkSession, data_dir: str) -> DataFrame:
    # For jobs that read the features more than once (a median or z-score pass, then the rows).
    shared_dir(spark)
    return segmentation_features(spark, data_dir).checkpoint()


def rule_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five rule-based behavioural tiers."""
    return segments.rule_segments(_stored_segmentation_features(spark, data_dir))


def segment_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users per tier."""
    return segments.segment_sizes(rule_segments(spark, data_dir))


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Z-scored clustering features."""
    return segments.standardize_features(_stored_segmentation_features(spark, data_dir))


def kmeans_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """k-means clusters (k = 4, ten starts)."""
    return segments.kmeans_segments(standardize_features(spark, data_dir), 4)


def cluster_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster profiles of the k-means clusters."""
    seg = _stored_segmentation_features(spark, data_dir)
    labels = segments.kmeans_segments(segments.standardize_features(seg), 4)
    return segments.cluster_profile(seg, labels)


def cluster_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggested action per cluster."""
    return segments.cluster_actions(cluster_profile(spark, data_dir))


def compare_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether clusters separate subscription rates more than the rule tiers."""
    seg = _stored_segmentation_features(spark, data_dir)
    labels = segments.kmeans_segments(segments.standardize_features(seg), 4)
    return segments.compare_segmentations(segments.rule_segments(seg), segments.cluster_profile(seg, labels))


def kmeans_k_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Within-cluster cost for k = 2..8."""
    return segments.kmeans_k_sweep(standardize_features(spark, data_dir))


# Recommendations

def _bottleneck_rec(i: Inputs) -> DataFrame:
    return recommend.recommend_funnel(funnels.funnel_bottleneck(funnels.funnel(i.users, i.event_counts)))


def _experiment_rec(i: Inputs) -> DataFrame:
    het = experiments.heterogeneity(experiments.segmented_ab(i.users, i.event_counts, "device"))
    return recommend.recommend_experiment(experiments.ab_test(i.users, i.event_counts), het)


def _adoption_rec(i: Inputs) -> DataFrame:
    cost = economics.feature_cost(i.event_counts, i.counted_features)
    return recommend.recommend_adoption(economics.feature_adoption(i.counted_features),
                                        economics.business_impact(i.counted_features, cost))


def recommend_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fix the worst funnel step if it converts below 60%."""
    return recommend.recommend_funnel(funnel_bottleneck(spark, data_dir))


def recommend_experiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll out or hold the onboarding treatment."""
    i = Inputs(spark, data_dir)
    return i.report(_experiment_rec(i))


def recommend_adoption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep investing in the assistant or improve its discoverability."""
    i = Inputs(spark, data_dir)
    return i.report(_adoption_rec(i))


def recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """All recommendations in rule order, also exported as JSON with their evidence nested."""
    from prodlens.sources.json_export import write_json_records

    i = Inputs(spark, data_dir)
    rows = i.report(recommend.recommendations(_bottleneck_rec(i), _experiment_rec(i), _adoption_rec(i)))
    write_json_records(recommend.recommendations_document(rows).coalesce(1), run_dir(spark, "recommendations_json"))
    return rows.orderBy("rule_order")


def rice_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """RICE scores of the initiatives backlog."""
    i = Inputs(spark, data_dir)
    return recommend.rice_score(i.initiatives, i.users, i.clean, experiments.ab_test(i.users, i.clean))


def rice_roadmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """RICE ranking of the five standard initiatives."""
    i = Inputs(spark, data_dir)
    return recommend.rice_roadmap(funnels.funnel(i.users, i.clean), experiments.ab_test(i.users, i.clean), i.users)


# Sources, sinks and the ETL

def csv_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write user_daily_activity as CSV to a fresh folder and read it back with declared types."""
    from prodlens.sources import text
    from prodlens.sources.schemas import USER_DAILY_ACTIVITY_SCHEMA

    target = run_dir(spark, "user_daily_activity_csv")
    text.write_csv(prepare.user_daily_activity(Inputs(spark, data_dir).clean), target)
    return text.read_csv(spark, target, USER_DAILY_ACTIVITY_SCHEMA)


def etl_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the batch ETL into a fresh folder; one row per written table with its row count."""
    from prodlens.plans.etl import run_etl

    i = Inputs(spark, data_dir)
    return run_etl(spark, i.users, i.raw_events, run_dir(spark, "etl")).tables


def json_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the funnel as JSON records, and with the overall figures as one nested report; read the records back."""
    from prodlens.sources.json_export import read_json_records, write_json_records, write_report

    rows = funnel(spark, data_dir)
    target = run_dir(spark, "funnel_json")
    write_json_records(rows, target)
    write_report(spark, run_dir(spark, "funnel_report"), funnel=rows, bottleneck=funnel_bottleneck(spark, data_dir))
    return read_json_records(spark, target, rows.schema)


# SQL

def _register(spark: SparkSession, data_dir: str, prefix: str = ""):
    from prodlens.sql.views import register_views

    i = Inputs(spark, data_dir)
    return register_views(spark, i.users, i.clean, i.features, prepare.user_daily_activity(i.clean), prefix)


def sql_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the four SQL views and count the rows of each."""
    from prodlens.sql.views import view_counts

    return view_counts(spark, _register(spark, data_dir))


def _over_etl_tables(spark: SparkSession, data_dir: str, run):
    """What ``run(spark, view_names)`` returns over views of tables that the batch ETL wrote.

    The six queries so share one cleaning of the raw log. The tables are removed afterwards.
    """
    from prodlens.plans.etl import read_etl_table, run_etl
    from prodlens.sql.views import register_views

    i = Inputs(spark, data_dir)
    out = run_dir(spark, "sql_catalog")
    run_etl(spark, i.users, i.raw_events, out)
    names = register_views(spark, i.users, read_etl_table(spark, out, "clean_events"),
                           read_etl_table(spark, out, "user_features"),
                           read_etl_table(spark, out, "user_daily_activity"))
    result = run(spark, names)
    remove_run_dir(spark, out)
    return result


def sql_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the six labelled SQL queries over the views and report each outcome."""
    from prodlens.sql.catalog import run_catalog

    return _over_etl_tables(spark, data_dir, run_catalog).outcomes


def sql_catalog_previews(spark: SparkSession, data_dir: str) -> DataFrame:
    """All result rows of the six labelled SQL queries in one table."""
    from prodlens.sql.catalog import result_rows

    return _over_etl_tables(spark, data_dir, result_rows)


def _sql(label: str, spark: SparkSession, data_dir: str) -> DataFrame:
    from prodlens.sql.catalog import run_query

    return run_query(spark, label, _register(spark, data_dir))


def sql_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The funnel in SQL (NULL conversion where undefined)."""
    return _sql("sql_funnel", spark, data_dir)


def sql_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort retention in SQL, weeks 0 to 8."""
    return _sql("sql_cohort_retention", spark, data_dir)


def sql_ab_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activation per arm value with lift over the lowest arm, in SQL."""
    return _sql("sql_ab_lift", spark, data_dir)


def sql_adoption_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day-30 retention of adopters and non-adopters by elapsed days, in SQL."""
    return _sql("sql_adoption_retention", spark, data_dir)


def sql_engagement_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four equal-count tiers of assistant users by query count, in SQL."""
    return _sql("sql_engagement_quartiles", spark, data_dir)


def sql_time_to_activation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and lower-middle hours from signup to onboarding completion, in SQL."""
    return _sql("sql_time_to_activation", spark, data_dir)


# Faulty rows, experiment guardrails and subscriptions

def quarantine_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the faulty raw events with all their faults to a quarantine table and read it back."""
    from prodlens.operators.quarantine import faulty_events

    i = Inputs(spark, data_dir)
    target = run_dir(spark, "quarantine")
    faulty_events(i.users, i.raw_events).write.parquet(target)
    return spark.read.parquet(target)


def experiment_guardrails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unanswered assistant queries, response latency and assistant cost per experiment arm."""
    from prodlens.operators.guardrails import experiment_guardrails as guardrails

    i = Inputs(spark, data_dir)
    return guardrails(i.users, i.clean)


def subscription_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscribers gained, lost and active per month, with revenue."""
    from prodlens.operators.subscriptions import subscription_churn as churn

    i = Inputs(spark, data_dir)
    return churn(i.users, i.clean)


def activation_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long users take to activate, subscribe and cancel."""
    from prodlens.operators.survival import activation_survival as survival

    i = Inputs(spark, data_dir)
    return survival(i.users, i.raw_events, i.clean)


def events_with_subscription_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean log with each user's subscription state at every event."""
    from prodlens.operators.timelines import events_with_subscription_state as with_state

    return with_state(Inputs(spark, data_dir).clean)


def sessions_by_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """User sessions rebuilt from pauses of more than 30 minutes."""
    from prodlens.operators.timelines import sessions_by_gap as by_gap

    return by_gap(Inputs(spark, data_dir).clean)


def conversion_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the chance to subscribe falls without each feature."""
    from prodlens.operators.conversion_paths import conversion_paths as paths

    i = Inputs(spark, data_dir)
    return paths(i.users, i.clean)


def sequential_ab_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """The onboarding experiment day by day, with always-valid p-values."""
    from prodlens.operators.sequential import sequential_ab_test as by_day

    shared_dir(spark)
    i = Inputs(spark, data_dir)
    return by_day(i.users, i.clean)


def subgroup_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subgroups of users in which the experiment's lift differs."""
    from prodlens.operators.subgroups import subgroup_discovery as discovery

    shared_dir(spark)
    i = Inputs(spark, data_dir)
    return discovery(i.users, i.clean)


def quality_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load batches that bring far more faulty rows than usual."""
    from prodlens.operators import alerts

    return alerts.quality_alerts(alerts.quality_by_load(Inputs(spark, data_dir).raw_events))


def bootstrap_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Intervals of the assistant's response rate, rating rate and queries per adopter."""
    from prodlens.operators.bootstrap import bootstrap_intervals as intervals

    i = Inputs(spark, data_dir)
    return i.report(intervals(i.counted_features, i.event_counts))


def experiment_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """The experiment judged on five outcomes together."""
    from prodlens.operators.scorecard import experiment_scorecard as scorecard

    i = Inputs(spark, data_dir)
    return scorecard(i.features, i.clean)


def channel_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue less assistant cost of each acquisition channel's users."""
    from prodlens.operators.subscriptions import channel_lifetime_value as lifetime_value

    i = Inputs(spark, data_dir)
    return lifetime_value(i.users, i.clean)


def subscription_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely the later half of all users is to subscribe, from their first day."""
    from prodlens.operators.propensity import subscription_propensity as propensity

    shared_dir(spark)
    i = Inputs(spark, data_dir)
    return propensity(i.users, i.clean)


# Combined documents

def _document(spark: SparkSession, name: str, **results: DataFrame) -> DataFrame:
    from prodlens.sources.json_export import nested_report, read_json_records, write_report

    target = run_dir(spark, name)
    stored = {part: rows.checkpoint() for part, rows in results.items()}
    write_report(spark, target, **stored)
    return read_json_records(spark, target, nested_report(spark, **stored).schema)


def segments_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tier sizes, cluster profiles with suggested actions, and which segmentation separates subscribers better, as one JSON document."""
    seg = _stored_segmentation_features(spark, data_dir)
    tiers = segments.rule_segments(seg)
    profile = segments.cluster_profile(seg, segments.kmeans_segments(segments.standardize_features(seg), 4)).checkpoint()
    return _document(spark, "segments_report", tiers=segments.segment_sizes(tiers), clusters=profile,
                     actions=segments.cluster_actions(profile), comparison=segments.compare_segmentations(tiers, profile))


def experiment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arm counts, the test with its interpretation, and the result per device, as one JSON document."""
    i = Inputs(spark, data_dir)
    shared_dir(spark)
    counts = experiments.arm_counts(i.users, i.clean).checkpoint()
    test = experiments.ab_test_from_counts(counts)
    by_device = experiments.segmented_ab(i.users, i.clean, "device").checkpoint()
    return _document(spark, "experiment_report", arms=counts, test=test, interpretation=experiments.ab_interpretation(test),
                     devices=by_device, heterogeneity=experiments.heterogeneity(by_device))


# Bounded-error counts

def retention_from_sketches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly cohorts by calendar week, from two stored tables of user sketches."""
    from prodlens.operators import cohort_sketches as sketches

    i = Inputs(spark, data_dir)
    months, weeks = run_dir(spark, "signup_month_sketches"), run_dir(spark, "active_week_sketches")
    sketches.signup_month_sketches(i.users).write.parquet(months)
    sketches.active_week_sketches(i.clean).write.parquet(weeks)
    return sketches.retention_from_sketches(spark.read.parquet(months), spark.read.parquet(weeks))


def weekly_active_users_from_sketches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly and monthly active users from a stored table of daily user sketches."""
    from prodlens.operators import approx

    target = run_dir(spark, "daily_user_sketches")
    approx.daily_user_sketches(Inputs(spark, data_dir).clean).write.parquet(target)
    return approx.active_users_by_period(spark.read.parquet(target))


def funnel_time_between_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles of the hours from each onboarding stage to the next."""
    from prodlens.operators import approx

    i = Inputs(spark, data_dir)
    return approx.hours_between_stages(i.users, i.clean)


def approx_daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily active users from HyperLogLog sketches."""
    from prodlens.operators import approx

    return approx.approx_daily_active_users(Inputs(spark, data_dir).clean)


def approx_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The funnel with sketch-estimated stage users."""
    from prodlens.operators import approx

    i = Inputs(spark, data_dir)
    return approx.approx_funnel(i.users, i.clean)


def approx_time_to_activation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles and 90th percentile of hours to activation."""
    from prodlens.operators import approx

    i = Inputs(spark, data_dir)
    return approx.approx_time_to_activation(i.users, i.clean)
