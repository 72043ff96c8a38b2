"""Analysis settings: event roles, the valid time window, arm names, prices and thresholds.

Every operator takes an optional ``AnalyticsConfig``; the defaults describe the writing app's
event log and the business assumptions of the standard reports.
"""

from __future__ import annotations

from dataclasses import dataclass


# The onboarding funnel, in the order users normally move through it.
DEFAULT_FUNNEL_STAGES = (
    "signup",
    "onboarding_started",
    "onboarding_completed",
    "project_created",
    "ai_assistant_opened",
    "output_saved",
)


@dataclass(frozen=True)
class AnalyticsConfig:
    # Event roles.
    signup_event: str = "signup"
    activation_event: str = "onboarding_completed"
    adoption_event: str = "ai_assistant_opened"
    subscription_event: str = "subscription_started"
    query_event: str = "ai_query_submitted"
    response_event: str = "ai_response_received"
    rating_event: str = "ai_response_rated"
    project_event: str = "project_created"
    document_event: str = "document_uploaded"
    funnel_stages: tuple[str, ...] = DEFAULT_FUNNEL_STAGES

    # Event times outside [valid_from, valid_until) are clock faults.
    valid_from: str = "2020-01-01 00:00:00"
    valid_until: str = "2030-01-01 00:00:00"

    # Onboarding experiment.
    control_arm: str = "control"
    treatment_arm: str = "treatment"
    significance_level: float = 0.05
    ci_z: float = 1.96
    min_arm_size: int = 30

    # Business assumptions, in USD.
    cost_per_query_usd: float = 0.012
    monthly_price_usd: float = 29.0

    # Retention.
    retention_days: tuple[int, ...] = (1, 7, 14, 30)
    behavioural_day: int = 30

    # Recommendation thresholds.
    bottleneck_trigger_pct: float = 60.0
    bottleneck_high_pct: float = 50.0
    adoption_trigger_pct: float = 20.0
    consistent_spread_pp: float = 10.0
    clustering_spread_pp: float = 30.0

    # Streaming and incremental loads.
    late_after_hours: int = 2


DEFAULT_CONFIG = AnalyticsConfig()
