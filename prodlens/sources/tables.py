"""Readers for the raw inputs: the user export, the product event log and the initiatives backlog.

Tables are read from a folder holding ``app_users.parquet``, ``app_events.parquet`` and
``initiatives.parquet``. Reads are lazy; Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

USERS_TABLE = "app_users"
EVENTS_TABLE = "app_events"
INITIATIVES_TABLE = "initiatives"


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, USERS_TABLE)


def read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, EVENTS_TABLE)


def read_initiatives(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, INITIATIVES_TABLE)


@dataclass(frozen=True)
class RawInputs:
    users: DataFrame
    events: DataFrame


def read_raw(spark: SparkSession, data_dir: str) -> RawInputs:
    return RawInputs(read_users(spark, data_dir), read_events(spark, data_dir))
