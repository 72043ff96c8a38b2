"""Incremental cleaning of the event log as load batches arrive, with restart-safe state.

A Structured Streaming query reads the raw log (any source whose micro-batches hold whole load
batches in load-time order) and hands every micro-batch to ``process_batch`` through
``foreachBatch``. Per micro-batch it:

1. takes the first copy of each event_id inside the micro-batch, by the same order as the batch
   cleaning (load time, then event time and the other fields);
2. drops event_ids already decided by an earlier micro-batch, looked up in the *seen* table,
   which forgets nothing, so a copy is rejected however late it comes;
3. writes the new first copies that pass the validity filters to the *clean* sink, and each
   enabled rollup's contribution (quality counts, daily-user pairs, weekly responder pairs,
   per-user-day and per-user deltas);
4. records every newly decided event_id, kept or rejected, in the *seen* table.

Every write goes to a folder keyed by the micro-batch id and replaces it, and lookups only read
earlier batch ids. When a stopped query restarts, Structured Streaming replays the unfinished
batch id with the same input, so the replay rewrites the same folders: no row is lost or written
twice. Rollup tables are stored as mergeable per-batch deltas. Every few batches the deltas of daily
activity and user features are merged by key into a new version of a stored table, so reading them
costs one version and the few batches after it, not the whole history.
"""

from __future__ import annotations

import os
from dataclasses import dataclass
from typing import Iterable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from prodlens.config import DEFAULT_CONFIG, AnalyticsConfig
from prodlens.functions.columns import any_where, count_where
from prodlens.operators.prepare import COPY_ORDER, first_copies, valid_time
from prodlens.operators.retention import week_label
from prodlens.sources.schemas import CLEAN_EVENTS_SCHEMA
from prodlens.functions.literals import literal_table

OUTPUTS = ("clean", "quality", "dau", "north_star", "user_days", "user_flags")
BATCH = "batch_id"
MERGE_EVERY = 16  # batches between two versions of the merged tables

# Keys and values of the merged tables, and how the values of one key add up.
MERGED = {
    "user_days": ("user_id string, date date, session_id string", {"n_events bigint": F.sum, "ai_events bigint": F.sum}),
    "user_flags": ("user_id string", {
        "activated boolean": F.max, "ai_adopter boolean": F.max, "subscribed boolean": F.max,
        "ai_query_count bigint": F.sum, "ai_rating_count bigint": F.sum}),
}


@dataclass(frozen=True)
class StreamLayout:
    """Folders of one incremental pipeline under a shared root."""

    root: str

    def path(self, name: str) -> str:
        return os.path.join(self.root, name)

    @property
    def checkpoint(self) -> str:
        return self.path("_checkpoint")


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def _write(df: DataFrame, path: str, partitions: Iterable[str]) -> None:
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("compression", "zstd")
     .partitionBy(*partitions).parquet(path))


class IncrementalEvents:
    """Cleans a stream of raw events batch by batch and maintains the enabled rollups."""

    def __init__(self, spark: SparkSession, root: str, outputs: Iterable[str] = ("clean",),
                 config: AnalyticsConfig = DEFAULT_CONFIG, merge_every: int = MERGE_EVERY):
        unknown = set(outputs) - set(OUTPUTS)
        if unknown:
            raise ValueError(f"unknown outputs {sorted(unknown)}; choose from {OUTPUTS}")
        self.spark = spark
        self.layout = StreamLayout(root)
        self.outputs = tuple(outputs)
        self.config = config
        self.merge_every = merge_every
        self._own_versions: dict[str, list[str]] = {name: [] for name in MERGED}

    # ---- state lookups -------------------------------------------------------------------

    def _earlier(self, name: str, batch_id: int) -> DataFrame | None:
        path = self.layout.path(name)
        if not _exists(self.spark, path):
            return None
        return self.spark.read.parquet(path).filter(F.col(BATCH) < batch_id)

    def _check_order(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Record this micro-batch's load-time range and fail loudly if it reaches into rows
        an earlier micro-batch already processed."""
        span = batch.agg(F.min("loaded_at").alias("min_loaded_at"), F.max("loaded_at").alias("max_loaded_at"),
                         F.count(F.lit(1)).alias("n_rows")).first()
        earlier = self._earlier("progress", batch_id)
        if earlier is not None and span["min_loaded_at"] is not None:
            prev_max = earlier.agg(F.max("max_loaded_at")).first()[0]
            if prev_max is not None and span["min_loaded_at"] <= prev_max:
                raise ValueError(
                    f"micro-batch {batch_id} starts at load time {span['min_loaded_at']}, not after {prev_max}, already "
                    "processed; the source must deliver whole load batches in load-time order")
        return literal_table(
            self.spark,
            [(span["min_loaded_at"], span["max_loaded_at"], span["n_rows"], batch_id)],
            "min_loaded_at timestamp_ntz, max_loaded_at timestamp_ntz, n_rows bigint, batch_id bigint")

    # ---- one micro-batch -----------------------------------------------------------------

    def _unused_columns(self) -> tuple[str, ...]:
        """Columns that no enabled output depends on.

        The first copy is found by the columns of COPY_ORDER in turn, so those after the last one in use
        only tell apart copies that give the same output.
        """
        last = "experiment_group" if "clean" in self.outputs else "session_id" if "user_days" in self.outputs else "user_id"
        return COPY_ORDER[COPY_ORDER.index(last) + 1 :]

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        cfg = self.config
        batch = batch.withColumnRenamed("timestamp", "ts") if "timestamp" in batch.columns else batch
        batch = batch.drop(*self._unused_columns()).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            progress = self._check_order(batch, batch_id)
            firsts = first_copies(batch)
            firsts = firsts.join(self._decided(batch_id), "event_id", "left_anti")
            new = firsts.withColumn(BATCH, F.lit(batch_id)).persist(StorageLevel.MEMORY_AND_DISK)
            try:
                kept = new.filter(F.col("user_id").isNotNull() & valid_time(F.col("ts"), cfg))
                if "clean" in self.outputs:
                    _write(kept.select(*CLEAN_EVENTS_SCHEMA.fieldNames(), BATCH), self.layout.path("clean"), [BATCH])
                if "quality" in self.outputs:
                    self._write_quality(batch, new, batch_id)
                if "dau" in self.outputs:
                    pairs = kept.select(F.to_date("ts").alias("date"), "user_id").distinct()
                    _write(pairs.withColumn(BATCH, F.lit(batch_id)), self.layout.path("dau_pairs"), [BATCH])
                if "north_star" in self.outputs:
                    pairs = kept.filter(F.col("event_name") == cfg.response_event).select(
                        F.trunc(F.to_date("ts"), "week").alias("week_start"), "user_id").distinct()
                    _write(pairs.withColumn(BATCH, F.lit(batch_id)), self.layout.path("north_star_pairs"), [BATCH])
                if "user_days" in self.outputs:
                    delta = kept.groupBy("user_id", F.to_date("ts").alias("date"), "session_id").agg(
                        F.count(F.lit(1)).alias("n_events"),
                        count_where(F.col("event_name") == cfg.query_event).alias("ai_events"))
                    _write(delta.withColumn(BATCH, F.lit(batch_id)), self.layout.path("user_days"), [BATCH])
                if "user_flags" in self.outputs:
                    name = F.col("event_name")
                    used = kept.filter(name.isin(
                        cfg.activation_event, cfg.adoption_event, cfg.subscription_event, cfg.query_event, cfg.rating_event))
                    delta = used.groupBy("user_id").agg(
                        any_where(name == cfg.activation_event).alias("activated"),
                        any_where(name == cfg.adoption_event).alias("ai_adopter"),
                        any_where(name == cfg.subscription_event).alias("subscribed"),
                        count_where(name == cfg.query_event).alias("ai_query_count"),
                        count_where(name == cfg.rating_event).alias("ai_rating_count"))
                    _write(delta.withColumn(BATCH, F.lit(batch_id)), self.layout.path("user_flags"), [BATCH])
                # Last, as Spark drops cached rows that were found with the help of a folder once that folder is written to.
                _write(new.select("event_id", BATCH), self.layout.path("seen"), [BATCH])
                _write(progress, self.layout.path("progress"), [BATCH])
                if (batch_id + 1) % self.merge_every == 0:
                    for name in MERGED:
                        if name in self.outputs:
                            self._merge(name, batch_id)
            finally:
                new.unpersist()
        finally:
            batch.unpersist()

    def _decided(self, batch_id: int) -> DataFrame:
        """Every event_id that an earlier batch decided, however long ago.

        The schema is given, as batches of nothing but resends leave no file to infer it from.
        """
        path = self.layout.path("seen")
        if not _exists(self.spark, path):
            return literal_table(self.spark, [], "event_id string")
        return self.spark.read.schema(f"event_id string, {BATCH} bigint").parquet(path).filter(F.col(BATCH) < batch_id).select("event_id")

    def _write_quality(self, batch: DataFrame, new: DataFrame, batch_id: int) -> None:
        cfg = self.config
        ts = F.col("ts")
        late = valid_time(ts, cfg) & (ts < F.col("loaded_at") - F.make_dt_interval(hours=F.lit(cfg.late_after_hours)))
        counts = batch.groupBy("loaded_at").agg(
            F.count(F.lit(1)).alias("n_rows"),
            count_where(F.col("user_id").isNull()).alias("n_missing_user"),
            count_where(ts.isNull()).alias("n_null_time"),
            count_where(ts.isNotNull() & ~valid_time(ts, cfg)).alias("n_invalid_time"),
            count_where(late).alias("n_late"),
        )
        fresh = new.groupBy("loaded_at").agg(F.count(F.lit(1)).alias("_new_ids"))
        rows = counts.join(fresh, "loaded_at", "left").select(
            "loaded_at", "n_rows",
            (F.col("n_rows") - F.coalesce(F.col("_new_ids"), F.lit(0))).cast("bigint").alias("n_repeated"),
            "n_missing_user", "n_null_time", "n_invalid_time", "n_late", F.lit(batch_id).alias(BATCH))
        _write(rows, self.layout.path("quality"), [BATCH])

    # ---- merged tables ---------------------------------------------------------------------

    def _version(self, name: str, before: int | None) -> int:
        """The newest completely written version, named for the last batch in it; -1 without any."""
        folder = self.spark._jvm.org.apache.hadoop.fs.Path(self.layout.path(f"{name}_merged"))
        fs = folder.getFileSystem(self.spark._jsc.hadoopConfiguration())
        found = [int(x.getPath().getName()) for x in fs.listStatus(folder)] if fs.exists(folder) else []
        whole = [v for v in found if (before is None or v < before) and _exists(self.spark, self.layout.path(f"{name}_merged/{v}/_SUCCESS"))]
        return max(whole, default=-1)

    def _current(self, name: str, upto: int | None = None) -> DataFrame:
        """One row per key: the newest version (older than ``upto``) and the batches after it, up to ``upto``."""
        keys, values = MERGED[name]
        schema = ", ".join([keys, *values])
        version = self._version(name, upto)
        rows = self.spark.read.schema(f"{schema}, {BATCH} bigint").parquet(self.layout.path(name)).filter(F.col(BATCH) > version)
        if upto is not None:
            rows = rows.filter(F.col(BATCH) <= upto)
        rows = rows.drop(BATCH)
        if version >= 0:
            rows = rows.unionByName(self.spark.read.schema(schema).parquet(self.layout.path(f"{name}_merged/{version}")))
        return rows.groupBy(*[k.split()[0] for k in keys.split(", ")]).agg(
            *[add(v.split()[0]).alias(v.split()[0]) for v, add in values.items()])

    def _merge(self, name: str, batch_id: int) -> None:
        """Write the version that ends with this batch; a replayed batch writes the same one again."""
        path = self.layout.path(f"{name}_merged/{batch_id}")
        self._current(name, batch_id).write.mode("overwrite").option("compression", "zstd").parquet(path)
        own = self._own_versions[name]
        if path not in own:
            own.append(path)
        if len(own) > 2:  # the one before stays for readers that have just begun
            old = self.spark._jvm.org.apache.hadoop.fs.Path(own.pop(0))
            old.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(old, True)

    # ---- running the stream --------------------------------------------------------------

    def start(self, events: DataFrame, available_now: bool = True, query_name: str | None = None) -> StreamingQuery:
        """Start the streaming query; with ``available_now`` it stops once the source is drained."""
        writer = events.writeStream.foreachBatch(self.process_batch).option(
            "checkpointLocation", self.layout.checkpoint)
        if query_name:
            writer = writer.queryName(query_name)
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
        return writer.start()

    def run_available(self, events: DataFrame) -> None:
        """Process everything the source holds now, then return."""
        query = self.start(events, available_now=True)
        query.awaitTermination()
        if query.exception() is not None:
            raise RuntimeError(str(query.exception()))

    # ---- current results -----------------------------------------------------------------

    def _read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.layout.path(name))

    def clean_events(self) -> DataFrame:
        stored = StructType([*CLEAN_EVENTS_SCHEMA.fields, StructField(BATCH, LongType())])
        return self.spark.read.schema(stored).parquet(self.layout.path("clean")).drop(BATCH)

    def quality_by_batch(self) -> DataFrame:
        return self._read("quality").drop(BATCH).orderBy("loaded_at")

    def daily_active_users(self) -> DataFrame:
        """Distinct users per date over every batch's (date, user) pairs."""
        return self._read("dau_pairs").groupBy("date").agg(F.countDistinct("user_id").alias("dau")).orderBy("date")

    def north_star(self) -> DataFrame:
        """Distinct responders per week over every batch's (week, user) pairs."""
        weekly = self._read("north_star_pairs").groupBy("week_start").agg(
            F.countDistinct("user_id").alias("north_star_wau"))
        return weekly.select(week_label(F.col("week_start")).alias("week"), "week_start",
                             "north_star_wau").orderBy("week_start")

    def user_daily_activity(self) -> DataFrame:
        return self._current("user_days").groupBy("user_id", "date").agg(
            F.sum("n_events").cast("bigint").alias("n_events"),
            F.countDistinct("session_id").alias("n_sessions"),
            F.sum("ai_events").cast("bigint").alias("ai_events"))

    def user_features(self, users: DataFrame) -> DataFrame:
        flags = self._current("user_flags")
        joined = users.join(flags, "user_id", "left")
        return joined.select(
            *[F.col(c) for c in users.columns],
            *[F.coalesce(F.col(c), F.lit(False)).alias(c) for c in ("activated", "ai_adopter", "subscribed")],
            *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("ai_query_count", "ai_rating_count")])
