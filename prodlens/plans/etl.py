"""The batch ETL: clean the raw log once, write it, and derive both rollups from what was written.

Writing the clean events first cuts the lineage: the dedup shuffle runs once, and a lost executor
re-reads the written files instead of recomputing the cleaning.
"""

from __future__ import annotations

import logging
import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from prodlens.config import DEFAULT_CONFIG, AnalyticsConfig
from prodlens.operators import prepare
from prodlens.functions.literals import literal_table

log = logging.getLogger(__name__)

ETL_TABLES = ("clean_events", "user_daily_activity", "user_features")


@dataclass
class EtlResult:
    tables: DataFrame  # (table, n_rows) per written table
    raw_events: int
    clean_events: int

    @property
    def removed_events(self) -> int:
        return self.raw_events - self.clean_events


def table_dir(out_dir: str, name: str) -> str:
    return os.path.join(out_dir, name)


def run_etl(spark: SparkSession, users: DataFrame, events: DataFrame, out_dir: str,
            config: AnalyticsConfig = DEFAULT_CONFIG) -> EtlResult:
    """Write clean_events, user_daily_activity and user_features under ``out_dir`` (replacing them)."""
    prepare.clean_events(events, config).write.mode("overwrite").parquet(table_dir(out_dir, "clean_events"))
    clean = spark.read.parquet(table_dir(out_dir, "clean_events"))
    prepare.user_daily_activity(clean, config).write.mode("overwrite").parquet(
        table_dir(out_dir, "user_daily_activity"))
    prepare.user_features(users, clean, config).write.mode("overwrite").parquet(table_dir(out_dir, "user_features"))
    counts = {name: spark.read.parquet(table_dir(out_dir, name)).count() for name in ETL_TABLES}
    raw = events.count()
    log.info("etl: %d raw events, %d clean, %d removed", raw, counts["clean_events"], raw - counts["clean_events"])
    tables = literal_table(spark, [(n, counts[n]) for n in ETL_TABLES], "table string, n_rows bigint")
    return EtlResult(tables, raw, counts["clean_events"])


def read_etl_table(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_dir(out_dir, name))
