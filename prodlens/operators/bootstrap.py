"""Intervals for ratios of sums over very unequal users, by a Poisson bootstrap.

In each of many replicates every user counts a random number of times, Poisson with mean one. Users who add the same to the ratio are
interchangeable, so together they count Poisson times with their number as the mean. One draw for each distinct contribution
replaces one for each user, and the draws depend on nothing but the contribution.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prodlens.config import DEFAULT_CONFIG, AnalyticsConfig
from prodlens.functions.columns import count_where
from prodlens.functions.literals import literal_table

REPLICATES = 4000


def _replicates(size: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for metric, num, den, n in batch.itertuples(index=False):
                times = np.random.default_rng([num, den, *metric.encode()]).poisson(n, size)
                sums[metric] = sums.get(metric, 0) + np.stack([num * times, den * times])
        for metric, (num, den) in sums.items():
            yield pd.DataFrame({"metric": metric, "replicate": np.arange(size), "num": num, "den": den})

    return run


def ratio_intervals(parts: DataFrame, replicates: int = REPLICATES) -> DataFrame:
    """(metric, estimate, ci_low, ci_high) of sum(num) / sum(den), scaled, for each metric of ``parts`` (metric, scale, num, den: a row per user).

    Whole numbers only. Replicates with a zero denominator are left out. Without a denominator all three are null. Row order changes nothing.
    """
    alike = parts.where("num <> 0 OR den <> 0").groupBy("metric", "num", "den").agg(F.count("*").alias("n"))
    draws = alike.select("metric", "num", "den", "n").mapInPandas(_replicates(replicates), "metric string, replicate int, num bigint, den bigint")
    ratios = draws.groupBy("metric", "replicate").agg(F.try_divide(F.sum("num"), F.sum("den")).alias("ratio"))
    bounds = ratios.groupBy("metric").agg(F.percentile("ratio", F.array(F.lit(0.025), F.lit(0.975))).alias("ci"))
    exact = parts.groupBy("metric", "scale").agg(F.try_divide(F.sum("num"), F.sum("den")).alias("ratio"))
    shown = lambda c: F.when(F.col("ratio").isNotNull(), F.col("scale") * c)
    return exact.join(bounds, "metric", "left").select("metric", shown(F.col("ratio")).alias("estimate"), shown(F.col("ci")[0]).alias("ci_low"), shown(F.col("ci")[1]).alias("ci_high"))


def bootstrap_intervals(features: DataFrame, counts: DataFrame, config: AnalyticsConfig = DEFAULT_CONFIG) -> DataFrame:
    """95% intervals of the assistant's response rate, rating rate and queries per adopter.

    ``counts`` has the events per user and name, ``features`` the user features.
    """
    times = lambda name: count_where(F.col("event_name") == name, F.col("n_events"))
    users = counts.groupBy("user_id").agg(times(config.query_event).alias("queries"), times(config.response_event).alias("responses"), times(config.rating_event).alias("ratings"))
    part = lambda metric, scale, num, den: F.struct(F.lit(metric).alias("metric"), F.lit(scale).alias("scale"), F.col(num).alias("num"), den.alias("den"))
    rates = users.select(F.inline(F.array(part("response_rate_pct", 100.0, "responses", F.col("queries")), part("rating_rate_pct", 100.0, "ratings", F.col("responses")))))
    adopters = features.where("ai_adopter").select(F.lit("avg_queries_per_adopter").alias("metric"), F.lit(1.0).alias("scale"), F.col("ai_query_count").alias("num"), F.lit(1).cast("bigint").alias("den"))
    names = literal_table(counts.sparkSession, [("response_rate_pct",), ("rating_rate_pct",), ("avg_queries_per_adopter",)], "metric string")
    return names.join(ratio_intervals(rates.unionByName(adopters)), "metric", "left")
