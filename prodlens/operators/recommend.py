"""Rule-based product recommendations and RICE prioritisation.

Each rule reads one-row results (funnel bottleneck, experiment, adoption and ROI) and yields zero
or one recommendation row with its evidence. RICE scores rank roadmap proposals, grounding reach in
funnel counts and missing confidence in the experiment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prodlens.config import DEFAULT_CONFIG, AnalyticsConfig
from prodlens.functions.columns import round_half_up, with_row
from prodlens.functions.literals import literal_table

RECOMMENDATION_COLUMNS = [
    "rule_order", "rule", "action", "confidence", "stage", "conversion_from_previous_pct", "control_rate_pct",
    "treatment_rate_pct", "absolute_lift_pp", "p_value", "cohens_h", "ai_adoption_pct", "roi_pct", "trigger",
    "recommendation",
]
EVIDENCE_COLUMNS = RECOMMENDATION_COLUMNS[4:13]


def _num(c: str) -> F.Column:
    return F.col(c).cast("string")


def recommend_funnel(bottleneck: DataFrame, config: AnalyticsConfig = DEFAULT_CONFIG) -> DataFrame:
    """Fix the worst step when its conversion from the previous stage is below the trigger."""
    conv = F.col("conversion_from_previous_pct")
    return bottleneck.filter(conv < config.bottleneck_trigger_pct).select(
        "stage", "conversion_from_previous_pct",
        F.when(conv < config.bottleneck_high_pct, F.lit("High")).otherwise(F.lit("Medium")).alias("confidence"),
        F.format_string("Only %s%% of users reach %s from the previous stage, the largest drop in the funnel.",
                        _num("conversion_from_previous_pct"), F.col("stage")).alias("trigger"),
        F.format_string("Investigate and redesign the step into %s: user research, friction audit and an A/B test "
                        "of a simpler flow.", F.col("stage")).alias("recommendation"),
    )


def recommend_experiment(ab_row: DataFrame, heterogeneity_row: DataFrame | None = None,
                         config: AnalyticsConfig = DEFAULT_CONFIG) -> DataFrame:
    """Roll out a significant positive treatment, hold a non-significant one; otherwise no row."""
    alpha = float(config.significance_level)
    het = heterogeneity_row.select(F.col("verdict").alias("_het")) if heterogeneity_row is not None else None
    rows = with_row(ab_row, het) if het is not None else ab_row.withColumn("_het", F.lit(None).cast("string"))
    p, lift = F.col("p_value"), F.col("absolute_lift_pp")
    roll_out = (p < alpha) & (lift > 0)
    hold = p >= alpha
    excludes_zero = (F.col("ci_low_pp") > 0) | (F.col("ci_high_pp") < 0)
    reversed_ = F.coalesce(F.col("_het") == "reversed", F.lit(False))
    confidence = F.when(roll_out & excludes_zero & ~reversed_, F.lit("High")).otherwise(F.lit("Medium"))
    trigger = F.when(roll_out, F.format_string(
        "Treatment activation %s%% against control %s%%: +%s pp, p = %s, Cohen's h = %s.",
        _num("treatment_rate_pct"), _num("control_rate_pct"), _num("absolute_lift_pp"), _num("p_value"), _num("cohens_h"),
    )).otherwise(F.format_string(
        "The onboarding experiment shows %s pp lift with p = %s, not significant.", _num("absolute_lift_pp"), _num("p_value")))
    recommendation = F.when(roll_out & reversed_, F.lit(
        "Roll out the new onboarding, but check the segments where the lift reverses before a full launch.")).when(
        roll_out, F.lit("Roll out the new onboarding flow to all users.")).otherwise(F.lit(
            "Hold the rollout: extend the experiment or test a bolder change."))
    null_double = F.lit(None).cast("double")
    return rows.filter(roll_out | hold).select(
        F.when(roll_out, F.lit("roll_out")).otherwise(F.lit("hold")).alias("action"),
        confidence.alias("confidence"),
        (roll_out & reversed_).alias("caveat"),
        F.when(roll_out, F.col("control_rate_pct")).otherwise(null_double).alias("control_rate_pct"),
        F.when(roll_out, F.col("treatment_rate_pct")).otherwise(null_double).alias("treatment_rate_pct"),
        "absolute_lift_pp", "p_value",
        F.when(roll_out, F.col("cohens_h")).otherwise(null_double).alias("cohens_h"),
        trigger.alias("trigger"), recommendation.alias("recommendation"),
    )


def recommend_adoption(adoption_row: DataFrame, impact_row: DataFrame, config: AnalyticsConfig = DEFAULT_CONFIG) -> DataFrame:
    """Keep investing when adoption and ROI are healthy; work on discoverability when adoption is low."""
    rows = with_row(adoption_row.select(F.coalesce(F.col("ai_adoption_pct"), F.lit(0.0)).alias("ai_adoption_pct")),
                    impact_row.select("roi_pct"))
    adoption, roi = F.col("ai_adoption_pct"), F.col("roi_pct")
    keep = (adoption > config.adoption_trigger_pct) & roi.isNotNull() & (roi > 0)
    low = adoption <= config.adoption_trigger_pct
    return rows.filter(keep | low).select(
        F.when(keep, F.lit("keep_investing")).otherwise(F.lit("improve_discoverability")).alias("action"),
        F.lit("Medium").alias("confidence"),
        "ai_adoption_pct",
        F.when(keep, roi).otherwise(F.lit(None).cast("double")).alias("roi_pct"),
        F.when(keep, F.format_string("%s%% of users adopted the assistant and ROI is %s%%.", _num("ai_adoption_pct"),
                                     _num("roi_pct"))).otherwise(
            F.format_string("Only %s%% of users adopted the assistant.", _num("ai_adoption_pct"))).alias("trigger"),
        F.when(keep, F.lit("Keep investing in the assistant: quality, latency and deeper workflows.")).otherwise(
            F.lit("Make the assistant easier to discover: entry points, prompts and onboarding.")).alias("recommendation"),
    )


def recommendations(funnel_rec: DataFrame, experiment_rec: DataFrame, adoption_rec: DataFrame) -> DataFrame:
    """The three rules' rows in order, evidence flattened into columns (NULL where absent)."""
    null_double = F.lit(None).cast("double")

    def shaped(df: DataFrame, order: int, rule: str, action) -> DataFrame:
        cols = set(df.columns)
        ev = [F.col(c) if c in cols else (F.lit(None).cast("string") if c == "stage" else null_double) for c in
              EVIDENCE_COLUMNS]
        return df.select(F.lit(order).alias("rule_order"), F.lit(rule).alias("rule"), action.alias("action"),
                         "confidence", *[e.alias(n) for e, n in zip(ev, EVIDENCE_COLUMNS)], "trigger", "recommendation")

    return (
        shaped(funnel_rec, 1, "funnel", F.lit("fix_stage"))
        .unionByName(shaped(experiment_rec, 2, "experiment", F.col("action")))
        .unionByName(shaped(adoption_rec, 3, "adoption", F.col("action")))
        .orderBy("rule_order")
    )


def recommendations_document(recs: DataFrame) -> DataFrame:
    """The recommendation rows with their evidence nested, ready for JSON export."""
    return recs.select(
        "rule_order", "rule", "action", "confidence", "trigger", "recommendation",
        F.struct(*EVIDENCE_COLUMNS).alias("evidence"),
    )


def rice_value(reach, impact, confidence, effort) -> F.Column:
    """reach * impact * confidence / effort, rounded half up to 1 decimal; fails on effort <= 0 or NULL."""
    bad = effort.isNull() | (effort <= 0)
    score = round_half_up(reach.cast("double") * impact * confidence / effort, 1)
    return F.when(bad, F.raise_error(F.lit("RICE effort must be a positive number"))).otherwise(score)


def rice_score(initiatives: DataFrame, users: DataFrame, clean: DataFrame, ab_row: DataFrame,
               config: AnalyticsConfig = DEFAULT_CONFIG) -> DataFrame:
    """Score every initiative: reach from the funnel (or a share of users), confidence from the
    row or, when missing, from the experiment's significance."""
    stage_reach = (
        clean.select("user_id", F.col("event_name").alias("reach_stage")).distinct()
        .join(initiatives.select("reach_stage").distinct(), "reach_stage", "left_semi")
        .groupBy("reach_stage").agg(F.count(F.lit(1)).alias("_stage_users"))
    )
    total = users.agg(F.count(F.lit(1)).alias("_u"))
    p = ab_row.select(F.col("p_value").alias("_p"))
    rows = with_row(with_row(initiatives.join(stage_reach, "reach_stage", "left"), total), p)
    reach = (
        F.when(F.col("reach_stage") == config.signup_event, F.col("_u"))
        .when(F.col("reach_stage").isNotNull(), F.coalesce(F.col("_stage_users"), F.lit(0)))
        .otherwise(F.coalesce(F.floor(F.col("reach_share") * F.col("_u")), F.lit(0)))
    ).cast("bigint")
    experiment_conf = F.when(F.col("_p") < config.significance_level, F.lit(0.9)).otherwise(F.lit(0.4))
    confidence = F.coalesce(F.col("confidence"), experiment_conf)
    basis = F.when(F.col("confidence").isNull(), F.lit("experiment")).otherwise(F.lit("estimate"))
    scored = rows.select(
        "initiative_id", "name", reach.alias("reach"), "impact", confidence.alias("confidence"), "effort",
        basis.alias("confidence_basis"),
    )
    return scored.withColumn("rice_score", rice_value(F.col("reach"), F.col("impact"), F.col("confidence"),
                                                      F.col("effort"))).orderBy(F.col("rice_score").desc(),
                                                                               "initiative_id")


# The five standard roadmap initiatives: name, funnel stage for reach (None: share of all users),
# share of users, impact, fixed confidence (None: from the experiment), effort in person-months.
ROADMAP_INITIATIVES = [
    ("onboarding", "onboarding_started", None, 2.0, None, 2.0),
    ("assistant_capabilities", "ai_assistant_opened", None, 2.0, 0.6, 4.0),
    ("response_latency", "ai_assistant_opened", None, 1.0, 0.5, 3.0),
    ("collaboration", None, 0.08, 0.5, 0.5, 3.0),
    ("pricing_page", None, 1.0, 1.0, 0.4, 2.0),
]


def rice_roadmap(funnel_rows: DataFrame, ab_row: DataFrame, users: DataFrame,
                 config: AnalyticsConfig = DEFAULT_CONFIG) -> DataFrame:
    """Rank the five standard initiatives by RICE score (ties keep the listed order)."""
    spark = users.sparkSession
    table = literal_table(
        spark,
        [(i, *row) for i, row in enumerate(ROADMAP_INITIATIVES)],
        "_o int, initiative string, _stage string, _share double, impact double, _conf double, effort double")
    reached = funnel_rows.select(F.col("stage").alias("_stage"), "users_reached")
    total = users.agg(F.count(F.lit(1)).alias("_u"))
    p = ab_row.select(F.col("p_value").alias("_p"))
    rows = with_row(with_row(table.join(F.broadcast(reached), "_stage", "left"), total), p)
    reach = F.when(F.col("_stage").isNotNull(), F.coalesce(F.col("users_reached"), F.col("_u"))).otherwise(
        F.floor(F.col("_u") * F.col("_share"))).cast("bigint")
    confidence = F.coalesce(F.col("_conf"), F.when(F.col("_p") < config.significance_level, F.lit(0.9)).otherwise(
        F.lit(0.4)))
    out = rows.select("_o", "initiative", reach.alias("reach"), "impact", confidence.alias("confidence"), "effort",
                      F.when(F.col("_conf").isNull(), F.lit("experiment")).otherwise(F.lit("estimate")).alias(
                          "confidence_basis"))
    return out.withColumn("rice_score", rice_value(F.col("reach"), F.col("impact"), F.col("confidence"),
                                                   F.col("effort"))).orderBy(F.col("rice_score").desc(), "_o").drop("_o")
