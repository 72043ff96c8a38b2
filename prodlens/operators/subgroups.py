"""Subgroups of users in which the onboarding experiment works differently from everywhere else.

All combinations of one to four attributes are compared with the users outside them. The search starts from one count per combination of values, so
its cost does not grow with the users, and the p-values are corrected for the number of subgroups, which overlap.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from prodlens.config import DEFAULT_CONFIG, AnalyticsConfig
from prodlens.functions.columns import count_where, with_row
from prodlens.functions.stats import two_sided_p_value
from prodlens.operators.experiments import with_activation

ATTRIBUTES = ("device", "acquisition_channel", "country", "age_group")
COUNTS = ("n_control", "n_treatment", "a_control", "a_treatment")


def adjusted_for_many(rows: DataFrame, p: str = "p_value") -> DataFrame:
    """``rows`` with p_adjusted, controlling the false discovery rate under any dependence (Benjamini and Yekutieli); null stays null."""
    tested = F.col(p).isNotNull()
    ranked = rows.withColumns({"_i": F.row_number().over(Window.orderBy(F.col(p).asc_nulls_last())), "_m": F.count(p).over(Window.partitionBy())})
    share = F.when(tested, 1.0 / F.col("_i"))
    ranked = ranked.withColumn("_h", F.sum(share).over(Window.partitionBy()))
    from_here = Window.orderBy("_i").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    least = F.min(F.least(F.lit(1.0), F.col("_m") * F.col("_h") * F.col(p) / F.col("_i"))).over(from_here)
    return ranked.withColumn("p_adjusted", F.when(tested, least)).drop("_i", "_m", "_h")


def subgroup_discovery(users: DataFrame, clean: DataFrame, attributes: Sequence[str] = ATTRIBUTES, config: AnalyticsConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per subgroup with enough users in each arm inside and outside: lift there and elsewhere, p-value and whether they differ."""
    arms = users.where(F.col("experiment_group").isin(config.control_arm, config.treatment_arm)).select("user_id", "experiment_group", *attributes)
    treated, active = F.col("experiment_group") == config.treatment_arm, F.col("activated")
    cells = with_activation(arms, clean, config).groupBy(*attributes).agg(
        count_where(~treated).alias("n_control"), count_where(treated).alias("n_treatment"),
        count_where(~treated & active).alias("a_control"), count_where(treated & active).alias("a_treatment")).checkpoint()
    free = [F.grouping(a).alias(f"_free_{a}") for a in attributes]
    groups = cells.cube(*attributes).agg(*free, *[F.sum(c).alias(c) for c in COUNTS])
    fixed = F.lit(True)
    for a in attributes:
        fixed = fixed & ((F.col(f"_free_{a}") == 1) | F.col(a).isNotNull())
    some = F.least(*[F.col(f"_free_{a}") for a in attributes], F.lit(1)) == 0
    both = with_row(groups.where(fixed & some), cells.agg(*[F.sum(c).alias(f"all_{c}") for c in COUNTS]))
    both = both.withColumns({f"o_{c}": F.col(f"all_{c}") - F.col(c) for c in COUNTS})
    large = F.least("n_control", "n_treatment", "o_n_control", "o_n_treatment") >= config.min_arm_size
    rate = {(k, arm): F.col(f"{k}a_{arm}") / F.col(f"{k}n_{arm}") for k in ("", "o_") for arm in ("control", "treatment")}
    lift, other = (rate[k, "treatment"] - rate[k, "control"] for k in ("", "o_"))
    s = sum((r * (1 - r) / F.col(f"{k}n_{arm}") for (k, arm), r in rate.items()), F.lit(0.0))
    tested = both.where(large).select(*attributes, "n_control", "n_treatment", lift.alias("lift"), other.alias("other_lift"),
                                      two_sided_p_value(F.when(s > 0, (lift - other) / F.sqrt(s))).alias("p_value"))
    return adjusted_for_many(tested).withColumn("differs", F.coalesce(F.col("p_adjusted") < config.significance_level, F.lit(False)))
