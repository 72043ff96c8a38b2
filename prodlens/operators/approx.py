"""Bounded-error versions of the distinct counts and order statistics, for very large logs.

Distinct users come from HyperLogLog sketches (``hll_sketch_agg``, Apache DataSketches): bounded,
mergeable state per group that starts sparse for small groups, independent of row order and
partitioning, so a hot account or a huge day costs no more memory than any other. The sketches
are binary values that can be stored and unioned later (``hll_union_agg``), e.g. daily into weekly. Quantiles come from ``percentile_approx`` summaries, which also
merge across partitions and return values present in the data.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prodlens.config import DEFAULT_CONFIG, AnalyticsConfig
from prodlens.operators.funnel import stage_table, with_conversions

# log2 of the sketch sizes; relative standard error is about 1.04 / sqrt(2 ** lg_k): 0.8% at 14
# and 0.4% at 16, so the 5% (daily users) and 3% (funnel) error budgets are over six deviations wide.
DAU_LG_K = 14
FUNNEL_LG_K = 16
QUANTILES = (0.25, 0.5, 0.75, 0.9)
# percentile_approx accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def distinct_estimate(c: str, lg_k: int) -> F.Column:
    """Estimated distinct count of column ``c`` in the group, from a DataSketches HLL sketch."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(c, lg_k)).cast("bigint")


def daily_user_sketches(clean: DataFrame, lg_k: int = DAU_LG_K) -> DataFrame:
    """(date, users_sketch): one mergeable sketch of the day's users, for storing and re-aggregating."""
    return clean.groupBy(F.to_date("ts").alias("date")).agg(F.hll_sketch_agg("user_id", lg_k).alias("users_sketch"))


def approx_daily_active_users(clean: DataFrame, error: float = 0.01) -> DataFrame:
    """(date, dau_estimate) for every date with a clean event, within about ``error`` of the true count.

    Registers merge by maximum, so row order and partitioning do not change the estimate.
    """
    return clean.groupBy(F.to_date("ts").alias("date")).agg(
        F.approx_count_distinct("user_id", error).alias("dau_estimate")).orderBy("date")


def approx_funnel(users: DataFrame | None, clean: DataFrame, stages: Sequence[str] | None = None,
                  lg_k: int = FUNNEL_LG_K, config: AnalyticsConfig = DEFAULT_CONFIG) -> DataFrame:
    """The funnel with stage users estimated by sketches; signup counts the user table exactly."""
    stages = list(stages or config.funnel_stages)
    event_stages = [s for s in stages if users is None or s != config.signup_event]
    est = clean.filter(F.col("event_name").isin(event_stages)).groupBy(F.col("event_name").alias("stage")).agg(
        distinct_estimate("user_id", lg_k).alias("n"))
    if users is not None and config.signup_event in stages:
        est = est.unionByName(users.agg(F.count(F.lit(1)).alias("n")).select(
            F.lit(config.signup_event).alias("stage"), "n"))
    grid = stage_table(clean.sparkSession, stages)
    counts = grid.join(F.broadcast(est), "stage", "left").select(
        "stage_order", "stage", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("users_reached"))
    return with_conversions(counts).withColumnRenamed("users_reached", "users_reached_estimate").orderBy("stage_order")


def activation_hours(users: DataFrame, clean: DataFrame, config: AnalyticsConfig = DEFAULT_CONFIG) -> DataFrame:
    """Fractional hours from signup to every clean activation event of a known user."""
    done = clean.filter(F.col("event_name") == config.activation_event).select("user_id", "ts")
    return done.join(users.select("user_id", "signup_date"), "user_id").select(
        (F.timestamp_diff("MICROSECOND", F.col("signup_date"), F.col("ts")) / F.lit(3_600_000_000.0)).alias("hours"))


def approx_time_to_activation(users: DataFrame, clean: DataFrame, quantiles: Sequence[float] = QUANTILES,
                              accuracy: int = QUANTILE_ACCURACY, config: AnalyticsConfig = DEFAULT_CONFIG) -> DataFrame:
    """(quantile, hours, n_values): approximate quantiles of hours to activation, exact count."""
    qs = [float(q) for q in quantiles]
    summary = activation_hours(users, clean, config).agg(
        F.percentile_approx("hours", qs, accuracy).alias("_h"), F.count(F.lit(1)).alias("n_values"))
    rows = summary.filter(F.col("n_values") > 0).select(
        F.posexplode("_h").alias("_i", "hours"), "n_values")
    qmap = F.element_at(F.array(*[F.lit(q) for q in qs]), F.col("_i") + 1)
    return rows.select(qmap.alias("quantile"), "hours", "n_values").orderBy("quantile")


def active_users_by_period(sketches: DataFrame) -> DataFrame:
    """(period, period_start, active_users_estimate) per week and month with an active day.

    Reads only the stored daily sketches; a user active on several days counts once.
    """
    parts = [
        sketches.groupBy(F.trunc("date", unit).alias("period_start")).agg(
            F.hll_sketch_estimate(F.hll_union_agg("users_sketch")).cast("bigint").alias("active_users_estimate"))
        .select(F.lit(unit).alias("period"), "period_start", "active_users_estimate")
        for unit in ("week", "month")
    ]
    return parts[0].unionByName(parts[1])


def hours_between_stages(users: DataFrame, clean: DataFrame, stages: Sequence[str] | None = None,
                         accuracy: int = QUANTILE_ACCURACY, config: AnalyticsConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per pair of neighbouring stages: users with both, and quartiles of the hours between their first times.

    Signup happens at signup_date. Hours are negative where the later stage came first.
    """
    stages = list(stages or config.funnel_stages)
    name = F.col("event_name")
    firsts = clean.filter(name.isin(stages)).groupBy("user_id").agg(
        *[F.min(F.when(name == s, F.col("ts"))).alias(f"t{i}") for i, s in enumerate(stages)])
    times = users.select("user_id", "signup_date").join(firsts, "user_id", "left")
    at = [F.col("signup_date") if s == config.signup_event else F.col(f"t{i}") for i, s in enumerate(stages)]
    pairs = range(1, len(stages))
    hours = times.select(*[(F.timestamp_diff("MICROSECOND", at[i - 1], at[i]) / F.lit(3_600_000_000.0)).alias(f"h{i}") for i in pairs])
    summary = hours.agg(*[F.count(f"h{i}").alias(f"n{i}") for i in pairs],
                        *[F.percentile_approx(f"h{i}", [0.25, 0.5, 0.75], accuracy).alias(f"q{i}") for i in pairs])
    return summary.select(F.inline(F.array(*[
        F.struct(F.lit(i).alias("pair_order"), F.lit(stages[i - 1]).alias("from_stage"), F.lit(stages[i]).alias("to_stage"),
                 F.col(f"n{i}").alias("n_users"), F.col(f"q{i}")[0].alias("p25_hours"),
                 F.col(f"q{i}")[1].alias("median_hours"), F.col(f"q{i}")[2].alias("p75_hours"))
        for i in pairs])))
