"""The onboarding experiment judged on several outcomes at once, corrected for testing them all."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from prodlens.config import DEFAULT_CONFIG, AnalyticsConfig
from prodlens.functions.stats import two_sided_p_value
from prodlens.operators.retention import day_offsets


def outcomes_per_user(features: DataFrame, clean: DataFrame, config: AnalyticsConfig = DEFAULT_CONFIG) -> DataFrame:
    """(treated, outcome, value) of every user in the arms: five outcomes each, yes counting one."""
    retained = day_offsets(features, clean).where(F.col("day") == config.behavioural_day).select("user_id", F.lit(True).alias("retained"))
    users = features.where(F.col("experiment_group").isin(config.control_arm, config.treatment_arm)).join(retained, "user_id", "left")
    margin = F.when(F.col("subscribed"), config.monthly_price_usd).otherwise(0.0) - config.cost_per_query_usd * F.col("ai_query_count")
    yes = lambda c: F.coalesce(F.col(c), F.lit(False)).cast("double")
    values = {"activated": yes("activated"), "ai_adopter": yes("ai_adopter"), "subscribed": yes("subscribed"), f"retained_day_{config.behavioural_day}": yes("retained"), "margin_usd": margin}
    return users.select((F.col("experiment_group") == config.treatment_arm).alias("treated"), F.inline(F.array(*[
        F.struct(F.lit(name).alias("outcome"), value.alias("value")) for name, value in values.items()])))


def experiment_scorecard(features: DataFrame, clean: DataFrame, config: AnalyticsConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per outcome: mean of each arm, difference with its interval, p-value, and the p-value adjusted by Holm's method.

    What an empty arm or equal values leave undefined is null.
    """
    treated, control = F.when(F.col("treated"), F.col("value")), F.when(~F.col("treated"), F.col("value"))
    rows = outcomes_per_user(features, clean, config).groupBy("outcome").agg(
        F.avg(control).alias("control_mean"), F.avg(treated).alias("treatment_mean"), F.count(control).alias("n1"), F.count(treated).alias("n2"),
        F.var_pop(control).alias("v1"), F.var_pop(treated).alias("v2"), F.var_pop("value").alias("v"))
    difference = F.col("treatment_mean") - F.col("control_mean")
    one = lambda n: F.try_divide(F.lit(1.0), F.col(n))
    spread = config.ci_z * F.sqrt(F.col("v1") * one("n1") + F.col("v2") * one("n2"))
    z = F.when(F.col("v") > 0, difference / F.sqrt(F.col("v") * (one("n1") + one("n2"))))
    tested = rows.select("outcome", "control_mean", "treatment_mean", difference.alias("difference"), (difference - spread).alias("ci_low"), (difference + spread).alias("ci_high"), two_sided_p_value(z).alias("p_value"))
    ascending = Window.orderBy(F.col("p_value").asc_nulls_last())  # a handful of outcomes
    left = F.count("p_value").over(Window.partitionBy()) - F.row_number().over(ascending) + 1
    ranked = tested.withColumn("_p", F.least(F.lit(1.0), left * F.col("p_value")))
    up_to_here = ascending.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return ranked.withColumn("p_adjusted", F.when(F.col("p_value").isNotNull(), F.max("_p").over(up_to_here))).drop("_p")
