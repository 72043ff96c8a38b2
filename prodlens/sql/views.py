"""Expose the raw users and the derived tables to SQL as temporary views.

The SQL name ``events`` means the clean events (time column named ``timestamp``), not the raw
log. An optional prefix keeps the views from shadowing tables of the same name.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VIEW_NAMES = ("users", "events", "user_features", "user_daily_activity")


@dataclass(frozen=True)
class ViewNames:
    prefix: str = ""

    def __getitem__(self, name: str) -> str:
        return f"{self.prefix}{name}"

    def mapping(self) -> dict[str, str]:
        return {n: self[n] for n in VIEW_NAMES}


def register_views(spark: SparkSession, users: DataFrame, clean: DataFrame, features: DataFrame,
                   daily: DataFrame, prefix: str = "") -> ViewNames:
    """Create or replace the four views and return their names."""
    names = ViewNames(prefix)
    events = clean.withColumnRenamed("ts", "timestamp") if "ts" in clean.columns else clean
    for name, df in (("users", users), ("events", events), ("user_features", features),
                     ("user_daily_activity", daily)):
        df.createOrReplaceTempView(names[name])
    return names


def view_counts(spark: SparkSession, names: ViewNames) -> DataFrame:
    """(view, n_rows): the rows a count over each registered view returns."""
    parts = [spark.table(names[n]).agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(n).alias("view"), "n_rows")
             for n in VIEW_NAMES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
