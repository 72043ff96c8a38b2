"""Streaming sources of raw events.

A landing folder receives the raw log as Parquet files, each holding whole load batches, in
load-time order; the file source picks files up oldest first, a bounded number per micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from prodlens.sources.schemas import RAW_EVENTS_SCHEMA


def landed_events(spark: SparkSession, landing_dir: str, files_per_batch: int = 4) -> DataFrame:
    """Raw events arriving as Parquet files under ``landing_dir`` (subfolders included)."""
    return (spark.readStream.schema(RAW_EVENTS_SCHEMA)
            .option("maxFilesPerTrigger", files_per_batch)
            .option("recursiveFileLookup", "true")
            .parquet(landing_dir))
