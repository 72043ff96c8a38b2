"""The onboarding experiment: arm counts, the two-proportion z-test, sample sizes, subgroups.

Statistics are column expressions over a counts table, so one test and a test per segment (or per
segment of several attributes at once) are the same code. Undefined values (empty arms, a zero
control rate, zero variance) are NULL rather than NaN or an error.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prodlens.config import DEFAULT_CONFIG, AnalyticsConfig
from prodlens.functions.columns import count_where, round_half_up
from prodlens.functions.stats import normal_quantile, two_sided_p_value
from prodlens.functions.literals import literal_array, literal_table

AB_STAT_COLUMNS = ["control_rate_pct", "treatment_rate_pct", "absolute_lift_pp", "relative_lift_pct",
                   "ci_low_pp", "ci_high_pp", "z_stat", "p_value", "cohens_h"]


def activated_users(clean: DataFrame, config: AnalyticsConfig = DEFAULT_CONFIG) -> DataFrame:
    """Distinct user ids with an activation event, flagged ``_activated``."""
    return (clean.filter(F.col("event_name") == config.activation_event).select("user_id").distinct()
            .withColumn("_activated", F.lit(True)))


def with_activation(users: DataFrame, clean: DataFrame, config: AnalyticsConfig = DEFAULT_CONFIG) -> DataFrame:
    """The user table with a boolean ``activated`` column."""
    return users.join(activated_users(clean, config), "user_id", "left").withColumn(
        "activated", F.coalesce(F.col("_activated"), F.lit(False))).drop("_activated")


def arm_counts(users: DataFrame, clean: DataFrame, config: AnalyticsConfig = DEFAULT_CONFIG) -> DataFrame:
    """Users and activated users of the control and treatment arms (arms from the user table)."""
    arms = [config.control_arm, config.treatment_arm]
    flagged = with_activation(users.filter(F.col("experiment_group").isin(arms)).select("user_id", "experiment_group"),
                              clean, config)
    counts = flagged.groupBy("experiment_group").agg(
        F.count(F.lit(1)).alias("_n"), count_where(F.col("activated")).alias("_a"))
    grid = literal_table(users.sparkSession, [(a,) for a in arms], "experiment_group string")
    return grid.join(F.broadcast(counts), "experiment_group", "left").select(
        "experiment_group",
        F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("n_users"),
        F.coalesce(F.col("_a"), F.lit(0)).cast("bigint").alias("n_activated"),
    ).orderBy("experiment_group")


def ab_stats(n_a: Column, s_a: Column, n_b: Column, s_b: Column, config: AnalyticsConfig = DEFAULT_CONFIG) -> list[Column]:
    """The z-test columns for control (s_a of n_a) against treatment (s_b of n_b)."""
    p1 = F.try_divide(s_a.cast("double"), n_a.cast("double"))
    p2 = F.try_divide(s_b.cast("double"), n_b.cast("double"))
    diff = p2 - p1
    na, nb = n_a.cast("double"), n_b.cast("double")
    se = F.sqrt(F.try_divide(p1 * (F.lit(1.0) - p1), na) + F.try_divide(p2 * (F.lit(1.0) - p2), nb))
    pooled = F.try_divide((s_a + s_b).cast("double"), na + nb)
    pooled_se = F.sqrt(pooled * (F.lit(1.0) - pooled) * (F.try_divide(F.lit(1.0), na) + F.try_divide(F.lit(1.0), nb)))
    z = F.try_divide(diff, F.when(pooled_se > 0, pooled_se))
    h = F.lit(2.0) * F.asin(F.sqrt(p2)) - F.lit(2.0) * F.asin(F.sqrt(p1))
    return [
        round_half_up(F.lit(100.0) * p1, 2).alias("control_rate_pct"),
        round_half_up(F.lit(100.0) * p2, 2).alias("treatment_rate_pct"),
        round_half_up(F.lit(100.0) * diff, 2).alias("absolute_lift_pp"),
        round_half_up(F.lit(100.0) * F.try_divide(diff, F.when(p1 != 0, p1)), 2).alias("relative_lift_pct"),
        round_half_up(F.lit(100.0) * (diff - F.lit(config.ci_z) * se), 2).alias("ci_low_pp"),
        round_half_up(F.lit(100.0) * (diff + F.lit(config.ci_z) * se), 2).alias("ci_high_pp"),
        round_half_up(z, 3).alias("z_stat"),
        two_sided_p_value(z).alias("p_value"),
        round_half_up(h, 3).alias("cohens_h"),
    ]


def ab_test_from_counts(counts: DataFrame, config: AnalyticsConfig = DEFAULT_CONFIG) -> DataFrame:
    """One z-test row from arm_counts rows (experiment_group, n_users, n_activated)."""
    g = F.col("experiment_group")
    wide = counts.agg(
        F.coalesce(F.sum(F.when(g == config.control_arm, F.col("n_users"))), F.lit(0)).cast("bigint").alias("n_control"),
        F.coalesce(F.sum(F.when(g == config.control_arm, F.col("n_activated"))), F.lit(0)).alias("_a_control"),
        F.coalesce(F.sum(F.when(g == config.treatment_arm, F.col("n_users"))), F.lit(0)).cast("bigint").alias("n_treatment"),
        F.coalesce(F.sum(F.when(g == config.treatment_arm, F.col("n_activated"))), F.lit(0)).alias("_a_treatment"),
    )
    stats = ab_stats(F.col("n_control"), F.col("_a_control"), F.col("n_treatment"), F.col("_a_treatment"), config)
    return wide.select("n_control", "n_treatment", *stats)


def ab_test(users: DataFrame, clean: DataFrame, config: AnalyticsConfig = DEFAULT_CONFIG) -> DataFrame:
    """Two-proportion z-test of activation, treatment against control."""
    return ab_test_from_counts(arm_counts(users, clean, config), config)


def ab_interpretation(ab_row: DataFrame, config: AnalyticsConfig = DEFAULT_CONFIG) -> DataFrame:
    """Verdict: significant when p < alpha and the rounded interval excludes zero."""
    alpha = float(config.significance_level)
    significant = (F.col("p_value") < alpha) & ((F.col("ci_low_pp") > 0) | (F.col("ci_high_pp") < 0))
    verdict = F.when(significant, F.lit("significant")).otherwise(F.lit("not_significant"))
    numbers = F.format_string(
        "a lift of %s pp (95%% CI %s to %s pp, p = %s)",
        F.col("absolute_lift_pp").cast("string"), F.col("ci_low_pp").cast("string"),
        F.col("ci_high_pp").cast("string"), F.col("p_value").cast("string"))
    caveat = F.lit(" Weigh the effect size (Cohen's h) before acting, and note that no guardrail metric was measured.")
    message = F.when(
        significant,
        F.concat(F.lit("Treatment changes activation: "), numbers, F.lit(", a statistically significant result."), caveat),
    ).otherwise(
        F.concat(F.lit("No reliable difference in activation: "), F.when(F.col("p_value").isNotNull(), numbers).otherwise(F.lit("the test is undefined")),
                 F.lit(", not statistically significant."), caveat))
    return ab_row.select("absolute_lift_pp", "ci_low_pp", "ci_high_pp", "p_value", "cohens_h",
                         verdict.alias("verdict"), message.alias("message"))


def _segment_counts(users: DataFrame, clean: DataFrame, attributes: Sequence[str],
                    config: AnalyticsConfig) -> DataFrame:
    """(attribute, segment, n_control, a_control, n_treatment, a_treatment) for every non-null segment.

    Attributes are unpivoted so every attribute is counted in the same single aggregation.
    """
    for a in attributes:
        if a not in users.columns:
            raise ValueError(f"unknown user column {a!r}")
    flagged = with_activation(users.select("user_id", "experiment_group", *attributes), clean, config)
    long = flagged.select(
        "experiment_group", "activated",
        F.explode(F.array(*[F.struct(F.lit(a).alias("attribute"), F.col(a).cast("string").alias("segment"))
                            for a in attributes])).alias("_s"),
    ).select("experiment_group", "activated", "_s.attribute", "_s.segment").filter(F.col("segment").isNotNull())
    g = F.col("experiment_group")
    ctrl, treat = g == config.control_arm, g == config.treatment_arm
    return long.groupBy("attribute", "segment").agg(
        count_where(ctrl).alias("n_control"), count_where(ctrl & F.col("activated")).alias("_a_control"),
        count_where(treat).alias("n_treatment"), count_where(treat & F.col("activated")).alias("_a_treatment"),
    )


def segmented_ab_multi(users: DataFrame, clean: DataFrame, attributes: Sequence[str],
                       config: AnalyticsConfig = DEFAULT_CONFIG) -> DataFrame:
    """The z-test within every segment of several user attributes at once."""
    counts = _segment_counts(users, clean, attributes, config)
    testable = (F.col("n_control") >= config.min_arm_size) & (F.col("n_treatment") >= config.min_arm_size)
    stats = ab_stats(F.col("n_control"), F.col("_a_control"), F.col("n_treatment"), F.col("_a_treatment"), config)
    return counts.select(
        "attribute", "segment", "n_control", "n_treatment", testable.alias("testable"),
        *[F.when(testable, s).alias(name) for s, name in zip(stats, AB_STAT_COLUMNS)],
    )


def segmented_ab(users: DataFrame, clean: DataFrame, segment: str = "device",
                 config: AnalyticsConfig = DEFAULT_CONFIG) -> DataFrame:
    """The z-test within each non-null value of one user attribute; small segments get NULL stats."""
    return segmented_ab_multi(users, clean, [segment], config).drop("attribute").orderBy("segment")


def _heterogeneity_aggs(config: AnalyticsConfig) -> list[Column]:
    considered = F.col("testable") & F.col("absolute_lift_pp").isNotNull()
    lift = F.when(considered, F.col("absolute_lift_pp"))
    significant = F.coalesce(F.col("p_value") < config.significance_level, F.lit(False))
    return [
        count_where(considered).alias("n_segments"),
        F.min(lift).alias("min_lift_pp"), F.max(lift).alias("max_lift_pp"),
        F.max(F.when(considered, F.col("absolute_lift_pp") <= 0)).alias("_reversed"),
        F.min(F.when(considered, significant)).alias("all_significant"),
    ]


def _verdict(agg: DataFrame, config: AnalyticsConfig) -> DataFrame:
    spread = F.col("max_lift_pp") - F.col("min_lift_pp")
    verdict = (
        F.when(F.col("n_segments") == 0, F.lit("insufficient"))
        .when(F.col("_reversed"), F.lit("reversed"))
        .when(spread < config.consistent_spread_pp, F.lit("consistent"))
        .otherwise(F.lit("varies"))
    )
    keys = [c for c in agg.columns if c == "attribute"]
    return agg.select(*keys, "n_segments", "min_lift_pp", "max_lift_pp", spread.alias("spread_pp"),
                      verdict.alias("verdict"), "all_significant")


def heterogeneity_by_attribute(seg_rows: DataFrame, config: AnalyticsConfig = DEFAULT_CONFIG) -> DataFrame:
    """Consistency verdict of the lift per attribute of segmented_ab_multi rows.

    Testable segments with a lift are considered. Verdicts: insufficient without any, reversed
    when a lift is <= 0, consistent when the spread is below the threshold, else varies.
    """
    return _verdict(seg_rows.groupBy("attribute").agg(*_heterogeneity_aggs(config)), config)


def heterogeneity(seg_rows: DataFrame, config: AnalyticsConfig = DEFAULT_CONFIG) -> DataFrame:
    """One-row verdict over segmented_ab rows of a single attribute (a global aggregate, so
    there is a row even without any segment)."""
    return _verdict(seg_rows.agg(*_heterogeneity_aggs(config)), config)


SUBGROUP_ATTRIBUTES = ("device", "acquisition_channel", "country", "age_group")


def subgroup_scan(users: DataFrame, clean: DataFrame, attributes: Sequence[str] = SUBGROUP_ATTRIBUTES,
                  config: AnalyticsConfig = DEFAULT_CONFIG) -> DataFrame:
    """Heterogeneity of the lift for several attributes from one pass over the users."""
    per_attr = heterogeneity_by_attribute(segmented_ab_multi(users, clean, attributes, config), config)
    grid = literal_table(users.sparkSession, [(a, i) for i, a in enumerate(attributes)], "attribute string, _o int")
    return grid.join(per_attr, "attribute", "left").select(
        "attribute", F.coalesce(F.col("n_segments"), F.lit(0)).cast("bigint").alias("n_segments"),
        "min_lift_pp", "max_lift_pp", "spread_pp",
        F.coalesce(F.col("verdict"), F.lit("insufficient")).alias("verdict"), "all_significant", "_o",
    ).orderBy("_o").drop("_o")


DEFAULT_EFFECTS = (0.01, 0.02, 0.05, 0.10)


def sample_size(users: DataFrame, clean: DataFrame, segment: str = "device",
                effects: Sequence[float] = DEFAULT_EFFECTS, alpha: float = 0.05, power: float = 0.8,
                config: AnalyticsConfig = DEFAULT_CONFIG) -> DataFrame:
    """Users needed per arm to detect each absolute lift, from each segment's control baseline."""
    if segment not in users.columns:
        raise ValueError(f"unknown user column {segment!r}")
    flagged = with_activation(users.select("user_id", "experiment_group", segment), clean, config)
    ctrl = F.col("experiment_group") == config.control_arm
    base = flagged.filter(F.col(segment).isNotNull()).groupBy(F.col(segment).cast("string").alias("segment")).agg(
        count_where(ctrl).alias("_n"), count_where(ctrl & F.col("activated")).alias("_a"))
    grid = F.inline(literal_array([(float(e),) for e in effects], "effect double"))
    z_a, z_b = normal_quantile(1 - alpha / 2), normal_quantile(power)
    p1 = F.col("baseline_rate")
    p2 = p1 + F.col("effect")
    m = (p1 + p2) / 2
    num = F.pow(F.lit(z_a) * F.sqrt(F.lit(2.0) * m * (F.lit(1.0) - m))
                + F.lit(z_b) * F.sqrt(p1 * (F.lit(1.0) - p1) + p2 * (F.lit(1.0) - p2)), 2)
    defined = p1.isNotNull() & (F.col("effect") != 0) & (p2 >= 0) & (p2 <= 1)
    n = F.when(defined, F.ceil(num / F.pow(p2 - p1, 2))).cast("bigint")
    return (base.select("segment", F.try_divide(F.col("_a").cast("double"), F.col("_n").cast("double")).alias(
        "baseline_rate"), grid)
            .select("segment", "effect", "baseline_rate", n.alias("n_per_arm")).orderBy("segment", "effect"))
