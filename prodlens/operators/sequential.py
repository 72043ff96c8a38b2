"""The onboarding experiment followed day by day, with p-values that stay valid however often one looks.

Each day weighs the lift so far against none by a likelihood ratio, averaged over a normal mixture of possible lifts.
Under no effect this evidence exceeds 1 / p on any day with a probability of at most p, so the best day so far gives an always-valid p-value.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from prodlens.config import DEFAULT_CONFIG, AnalyticsConfig
from prodlens.functions.columns import count_where

TYPICAL_LIFT = 0.05  # standard deviation of the lifts that the mixture expects


def with_valid_p_values(days: DataFrame, typical_lift: float = TYPICAL_LIFT, experiment: Sequence[str] = ()) -> DataFrame:
    """``days`` (day and the users and activated users of both arms so far) with lift and always-valid p-value.

    The columns in ``experiment`` tell several experiments apart.
    """
    a, b = F.col("n_control"), F.col("n_treatment")
    lift = F.try_divide(F.col("treatment_activated"), b) - F.try_divide(F.col("control_activated"), a)
    pooled = F.try_divide(F.col("control_activated") + F.col("treatment_activated"), a + b)
    v, t = pooled * (1 - pooled) * (F.try_divide(F.lit(1.0), a) + F.try_divide(F.lit(1.0), b)), F.lit(typical_lift ** 2)
    evidence = F.when(v > 0, F.sqrt(v / (v + t)) * F.exp(t * lift * lift / (2 * v * (v + t))))
    best = F.max(evidence).over(Window.partitionBy(*experiment).orderBy("day"))  # one row a day
    return days.select(*days.columns, (100 * lift).alias("absolute_lift_pp"), F.coalesce(F.least(F.lit(1.0), 1 / best), F.lit(1.0)).alias("p_value"))


def sequential_ab_test(users: DataFrame, clean: DataFrame, config: AnalyticsConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per day of the experiment: users and activations of each arm up to then, lift and always-valid p-value.

    A user counts from signup on, and as activated from the first activation on, or from signup if that is later.
    """
    activated = clean.where(F.col("event_name") == config.activation_event).groupBy("user_id").agg(F.to_date(F.min("ts")).alias("activation"))
    arms = users.where(F.col("experiment_group").isin(config.control_arm, config.treatment_arm))
    people = arms.select("user_id", (F.col("experiment_group") == config.treatment_arm).alias("treated"), F.to_date("signup_date").alias("signup")).join(activated, "user_id", "left")
    steps = people.select("treated", F.inline(F.array(
        F.struct(F.col("signup").alias("day"), F.lit(False).alias("active")),
        F.struct(F.greatest("signup", "activation").alias("day"), F.lit(True).alias("active")))), "activation")
    steps = steps.where(~F.col("active") | F.col("activation").isNotNull())
    names = {"n_control": (False, False), "n_treatment": (True, False), "control_activated": (False, True), "treatment_activated": (True, True)}
    daily = steps.groupBy("day").agg(*[count_where((F.col("treated") == t) & (F.col("active") == a)).alias(name) for name, (t, a) in names.items()]).checkpoint()
    days = daily.agg(F.min("day").alias("first"), F.max("day").alias("last")).where("first is not null").select(F.explode(F.sequence("first", "last")).alias("day"))
    so_far = Window.orderBy("day")
    filled = days.join(daily, "day", "left").fillna(0)
    return with_valid_p_values(filled.select("day", *[F.sum(name).over(so_far).alias(name) for name in names])).orderBy("day")
