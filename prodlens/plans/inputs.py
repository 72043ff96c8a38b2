"""Shared first steps of the jobs: read the raw tables and derive the cleaned log and user features."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from prodlens.config import DEFAULT_CONFIG, AnalyticsConfig
from prodlens.operators import prepare
from prodlens.sources import tables
from prodlens.sources.workspace import remove_run_dir, run_dir


@dataclass
class Inputs:
    """Lazily derived inputs of one job over a folder of raw tables.

    A report that asks several questions about what users did reads ``event_counts``, a small table
    written once per job, and ends with ``report``, which removes it.
    """

    spark: SparkSession
    data_dir: str
    config: AnalyticsConfig = DEFAULT_CONFIG

    @cached_property
    def users(self) -> DataFrame:
        return tables.read_users(self.spark, self.data_dir)

    @cached_property
    def raw_events(self) -> DataFrame:
        return tables.read_events(self.spark, self.data_dir)

    @cached_property
    def initiatives(self) -> DataFrame:
        return tables.read_initiatives(self.spark, self.data_dir)

    @cached_property
    def clean(self) -> DataFrame:
        return prepare.clean_events(self.raw_events, self.config)

    @cached_property
    def features(self) -> DataFrame:
        return prepare.user_features(self.users, self.clean, self.config)

    @cached_property
    def _counts_dir(self) -> str:
        return run_dir(self.spark, "user_event_counts")

    @cached_property
    def event_counts(self) -> DataFrame:
        """Events per user and name, written once."""
        prepare.user_event_counts(self.clean).write.parquet(self._counts_dir)
        return self.spark.read.parquet(self._counts_dir)

    @cached_property
    def counted_features(self) -> DataFrame:
        """The user features, derived from ``event_counts``."""
        return prepare.user_features(self.users, self.event_counts, self.config)

    def report(self, rows: DataFrame) -> DataFrame:
        """The few ``rows`` of a report, computed now; the counts behind them are removed."""
        rows = rows.checkpoint()
        remove_run_dir(self.spark, self._counts_dir)
        return rows
