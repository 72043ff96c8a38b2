"""Load batches one at a time: batches of resends only, late copies, and files the jobs export."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from prodlens.operators import prepare
from prodlens.operators.approx import approx_daily_active_users
from prodlens.sql.catalog import run_query
from prodlens.sql.views import ViewNames
from prodlens.streaming import incremental
from prodlens.streaming.incremental import IncrementalEvents

START = dt.datetime(2025, 1, 10)
EVENT = "event_id string, user_id string, timestamp timestamp_ntz, event_name string, session_id string, platform string, feature string, experiment_group string, loaded_at timestamp_ntz"


def events(spark, rows):
    """Made-up events from (event_id, user_id, hours until loaded)."""
    return spark.createDataFrame([(e, u, START, "app_opened", "s", None, None, None, START + dt.timedelta(hours=h)) for e, u, h in rows], EVENT)


def test_copies_are_rejected_however_late(spark, tmp_path):
    pipeline = IncrementalEvents(spark, str(tmp_path / "state"), ["clean", "quality"])
    batches = [[("a", "u", 0), ("b", "u", 0)], [("a", "u", 48)], [("b", "u", 80)], [("a", "u", 96), ("c", None, 96)], [("c", "u", 97), ("d", "v", 97)]]
    for number, rows in enumerate(batches):
        pipeline.process_batch(events(spark, rows), number)
    assert sorted(r.event_id for r in pipeline.clean_events().collect()) == ["a", "b", "d"]
    assert [r.n_repeated for r in pipeline.quality_by_batch().collect()] == [0, 1, 1, 1, 1]


def test_each_batch_is_deduplicated_once(spark, tmp_path, monkeypatch):
    rows = spark.sparkContext.accumulator(0)

    def counted(row):
        rows.add(1)
        return row

    monkeypatch.setattr(incremental, "first_copies", lambda batch: spark.createDataFrame(prepare.first_copies(batch).rdd.map(counted), batch.schema))
    pipeline = IncrementalEvents(spark, str(tmp_path / "state"), ["clean", "dau", "user_days"])
    for number in range(2):
        pipeline.process_batch(events(spark, [(f"{number}-{i}", "u", number) for i in range(10)]), number)
    assert rows.value == 20


def test_only_columns_in_use_are_deduplicated(spark, tmp_path, monkeypatch):
    moved = []
    monkeypatch.setattr(incremental, "first_copies", lambda batch: moved.append(set(batch.columns)) or prepare.first_copies(batch))
    # Made-up copies that differ in every column behind the load time.
    copies = [(f"e{i % 9}", [None, "u", "v", "w"][i % 4], START + dt.timedelta(days=i % 3), f"n{i % 2}", f"s{i % 5}", f"p{i % 7}", None, None, START) for i in range(200)]
    log = spark.createDataFrame(copies, EVENT)
    for outputs in (["dau"], ["user_days"], ["clean"]):
        pipeline = IncrementalEvents(spark, str(tmp_path / outputs[0]), outputs)
        pipeline.process_batch(log, 0)
        clean = prepare.clean_events(log)
        found, whole = {"dau": lambda: (pipeline.daily_active_users(), clean.groupBy(F.to_date("ts").alias("date")).agg(F.countDistinct("user_id").alias("dau"))),
                        "user_days": lambda: (pipeline.user_daily_activity(), prepare.user_daily_activity(clean)),
                        "clean": lambda: (pipeline.clean_events(), clean)}[outputs[0]]()
        assert sorted(map(str, found.select(whole.columns).collect())) == sorted(map(str, whole.collect()))
    few = {"event_id", "loaded_at", "ts", "event_name", "user_id"}
    assert moved == [few, few | {"session_id"}, few | {"session_id", "platform", "feature", "experiment_group"}]


def test_a_load_batch_may_not_be_split(spark, tmp_path):
    pipeline = IncrementalEvents(spark, str(tmp_path / "state"))
    pipeline.process_batch(events(spark, [("a", "u", 0)]), 0)
    with pytest.raises(ValueError):
        pipeline.process_batch(events(spark, [("b", "u", 0)]), 1)


def test_daily_estimate_ignores_order_and_partitions(spark):
    clean = spark.range(20_000).select(F.col("id").cast("string").alias("user_id"), F.lit(START).alias("ts"))
    found = {approx_daily_active_users(x).first().dau_estimate for x in (clean.orderBy("user_id"), clean.orderBy(F.desc("user_id")), clean.repartition(1), clean.repartition(3), clean.repartition(8))}
    assert len(found) == 1 and abs(found.pop() - 20_000) < 600


def test_adoption_retention_by_hand(spark):
    users = spark.createDataFrame([(u, START) for u in "abcd"], "user_id string, signup_date timestamp_ntz")
    at = lambda days, hours=0: START + dt.timedelta(days=days, hours=hours)
    log = spark.createDataFrame(
        [("a", at(1), "ai_assistant_opened"), ("a", at(30, 23), "app_opened"), ("b", at(2), "ai_assistant_opened"), ("b", at(31), "app_opened"), ("c", at(30), "app_opened"), ("x", at(30), "app_opened")],
        "user_id string, timestamp timestamp_ntz, event_name string")
    users.createOrReplaceTempView("hand_users")
    log.createOrReplaceTempView("hand_events")
    rows = run_query(spark, "sql_adoption_retention", ViewNames("hand_")).collect()
    assert [tuple(r) for r in rows] == [("AI adopter", 2, 1, 50.0), ("Non-adopter", 2, 1, 50.0)]


def test_merged_tables_equal_the_batch_tables_after_a_stop_and_a_replay(spark, tmp_path):
    rng = random.Random(3)
    names = ["onboarding_completed", "ai_assistant_opened", "ai_query_submitted", "app_opened"]
    log = [(f"e{rng.randint(0, 150)}", rng.choice(["u", "v", "w", None]), START + dt.timedelta(hours=rng.randint(0, 90)), rng.choice(names),
            f"s{rng.randint(0, 5)}", None, None, None, START + dt.timedelta(hours=100 + load)) for load in range(7) for _ in range(30)]
    outputs = ["clean", "user_days", "user_flags"]
    for run in (range(0, 4), range(3, 7)):  # stopped after batch 3, which comes again
        pipeline = IncrementalEvents(spark, str(tmp_path / "state"), outputs, merge_every=2)
        for number in run:
            pipeline.process_batch(spark.createDataFrame([x for x in log if x[-1] == START + dt.timedelta(hours=100 + number)], EVENT), number)
    assert pipeline._version("user_days", None) == 5
    users = spark.createDataFrame([(u,) for u in "uvwx"], "user_id string")
    clean = prepare.clean_events(spark.createDataFrame(log, EVENT))
    for stored, whole in ((pipeline.clean_events(), clean), (pipeline.user_daily_activity(), prepare.user_daily_activity(clean)),
                          (pipeline.user_features(users), prepare.user_features(users, clean))):
        assert sorted(map(str, stored.select(whole.columns).collect())) == sorted(map(str, whole.collect()))
