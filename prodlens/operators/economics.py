"""KPIs and assistant economics: adoption, reliability proxies, running cost and ROI.

Each result is a one-row DataFrame built from global aggregates, which are attached to each other as
scalar subqueries. Event counts come from the clean log or from the smaller table of events per user
and name (``prepare.user_event_counts``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prodlens.config import DEFAULT_CONFIG, AnalyticsConfig
from prodlens.functions.columns import count_where, events_in_row, pct, ratio, round_half_up, with_row
from prodlens.operators.retention import dau_average

SIGNUP_NOTE = "Signup conversion is not measured: visits before signup are not in the event log."
QUALITY_NOTE = "Response and rating rates are reliability and feedback proxies, not satisfaction scores."
IMPACT_NOTE = "Revenue is all subscription revenue; it is not attributed to the assistant."


def _event_count(clean: DataFrame, name: str, alias: str) -> DataFrame:
    return clean.agg(count_where(F.col("event_name") == name, events_in_row(clean)).alias(alias))


def feature_adoption(features: DataFrame) -> DataFrame:
    """ai_adoption_pct, n_adopters and avg_queries_per_adopter (adopters only)."""
    return features.agg(
        F.count(F.lit(1)).alias("_n"),
        count_where(F.col("ai_adopter")).alias("n_adopters"),
        F.avg(F.when(F.col("ai_adopter"), F.col("ai_query_count"))).alias("_avg_q"),
    ).select(
        pct("n_adopters", "_n", 2).alias("ai_adoption_pct"), "n_adopters",
        round_half_up("_avg_q", 2).alias("avg_queries_per_adopter"),
    )


def feature_quality(clean: DataFrame, config: AnalyticsConfig = DEFAULT_CONFIG) -> DataFrame:
    """Queries, responses, response rate and rating rate over all clean events."""
    name, times = F.col("event_name"), events_in_row(clean)
    return clean.filter(name.isin(config.query_event, config.response_event, config.rating_event)).agg(
        count_where(name == config.query_event, times).alias("ai_queries_total"),
        count_where(name == config.response_event, times).alias("ai_responses_total"),
        count_where(name == config.rating_event, times).alias("_ratings"),
    ).select(
        "ai_queries_total", "ai_responses_total",
        pct("ai_responses_total", "ai_queries_total", 2).alias("response_rate_pct"),
        pct("_ratings", "ai_responses_total", 2).alias("rating_rate_pct"),
        F.lit(QUALITY_NOTE).alias("note"),
    )


def feature_cost(clean: DataFrame, features: DataFrame, config: AnalyticsConfig = DEFAULT_CONFIG) -> DataFrame:
    """Assistant cost at an assumed price per query, in total and per user, adopter and subscriber."""
    price = float(config.cost_per_query_usd)
    queries = _event_count(clean.filter(F.col("event_name") == config.query_event), config.query_event, "_q")
    users = features.agg(
        F.count(F.lit(1)).alias("_users"),
        count_where(F.col("ai_adopter")).alias("_adopters"),
        count_where(F.col("ai_adopter") & F.col("subscribed")).alias("_paying_adopters"),
    )
    cost = F.col("_q").cast("double") * F.lit(price)
    return with_row(queries, users).select(
        round_half_up(cost, 2).alias("total_ai_cost_usd"),
        round_half_up(ratio(cost, "_users"), 4).alias("cost_per_user_usd"),
        round_half_up(ratio(cost, "_adopters"), 4).alias("cost_per_adopter_usd"),
        round_half_up(ratio(cost, "_paying_adopters"), 4).alias("cost_per_subscribed_ai_adopter_usd"),
        F.lit(price).alias("cost_per_query_usd_assumption"),
    )


def business_impact(features: DataFrame, cost_row: DataFrame, config: AnalyticsConfig = DEFAULT_CONFIG) -> DataFrame:
    """Subscription revenue against the rounded assistant cost: cost share and ROI."""
    subs = features.agg(
        count_where(F.col("subscribed")).alias("total_pro_users"),
        count_where(F.col("subscribed") & F.col("ai_adopter")).alias("subscribed_ai_adopters"),
        count_where(F.col("subscribed") & ~F.col("ai_adopter")).alias("subscribed_non_ai_adopters"),
    )
    revenue = round_half_up(F.col("total_pro_users").cast("double") * F.lit(float(config.monthly_price_usd)), 2)
    cost = F.col("total_ai_cost_usd")
    out = with_row(subs, cost_row.select("total_ai_cost_usd")).withColumn("total_monthly_revenue_usd", revenue)
    return out.select(
        "total_pro_users", "total_monthly_revenue_usd", "total_ai_cost_usd",
        pct(cost, F.col("total_monthly_revenue_usd"), 2).alias("ai_cost_as_pct_of_revenue"),
        pct(F.col("total_monthly_revenue_usd") - cost, cost, 1).alias("roi_pct"),
        "subscribed_ai_adopters", "subscribed_non_ai_adopters",
        F.lit(IMPACT_NOTE).alias("note"),
    )


def kpi_summary(users: DataFrame, clean: DataFrame, features: DataFrame, counts: DataFrame | None = None,
                config: AnalyticsConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row of acquisition, activation, engagement, monetisation and assistant KPIs.

    With ``counts`` (events per user and name) the clean log is only read for the daily users.
    """
    new_users = users.agg(F.count(F.lit(1)).alias("new_users"))
    flags = features.agg(
        F.count(F.lit(1)).alias("_n"),
        count_where(F.col("activated")).alias("_activated"),
        count_where(F.col("ai_adopter")).alias("_adopters"),
        count_where(F.col("subscribed")).alias("_subscribed"),
        F.avg(F.when(F.col("ai_adopter"), F.col("ai_query_count"))).alias("_avg_q"),
    )
    queries = _event_count(clean if counts is None else counts, config.query_event, "_queries")
    row = with_row(with_row(with_row(new_users, flags), queries), dau_average(clean))
    adoption = pct("_adopters", "_n", 2)
    return row.select(
        "new_users",
        pct("_activated", "_n", 2).alias("onboarding_completion_rate_pct"),
        "dau_avg",
        round_half_up(ratio("_queries", "new_users"), 2).alias("ai_interactions_per_user"),
        adoption.alias("ai_feature_penetration_pct"),
        pct("_subscribed", "_n", 2).alias("free_to_paid_conversion_pct"),
        adoption.alias("ai_adoption_pct"),
        round_half_up("_avg_q", 2).alias("avg_ai_queries_per_adopter"),
        F.lit(SIGNUP_NOTE).alias("signup_conversion_note"),
    )
