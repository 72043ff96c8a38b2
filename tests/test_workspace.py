"""Operators of many steps leave nothing on the disks that no step reads again."""

from __future__ import annotations

import time
from pathlib import Path

from prodlens.llm.near_duplicates import near_duplicate_classes
from prodlens.sources.workspace import CLEANUP_KEY


def test_shuffle_files_go_with_their_step(spark):
    folders = [Path(str(x)) for x in spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirs()]
    shuffled = lambda: {file for folder in folders for file in folder.glob("*/shuffle_*.data")}
    before, setting = shuffled(), spark.conf.get(CLEANUP_KEY)
    # Made-up texts.
    docs = spark.createDataFrame([(i, f"the same long text but for its last word {i // 2}") for i in range(20)], "doc_id bigint, text string")
    classes = near_duplicate_classes(docs)
    until = time.time() + 20
    while shuffled() - before and time.time() < until:
        time.sleep(0.2)
    assert not shuffled() - before
    assert spark.conf.get(CLEANUP_KEY) == setting
    assert classes.count() == classes.count() == 20
