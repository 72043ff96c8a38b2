"""The chain that turns documents into packed sequences: each stage alone, then all of them.

All texts, insults and addresses here are made up for the tests.
"""

from __future__ import annotations

import random
from collections import Counter

import pytest

import corpus_pipeline

COLUMNS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 7))) for _ in range(words))


def documents(spark, rows):
    return spark.createDataFrame([(i, text, "en", source, len(text or "")) for i, text, source in rows], COLUMNS)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """300 documents, a quarter with an insult, some near copies, odd rows, and labels for most."""
    path = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, prose(i, 40 + i % 50) + (" dreckhead" + "xyz"[i % 3] if i % 4 == 0 else ""), "ab"[i % 2]) for i in range(300)]
    rows += [(1000 + i, text + " more", source) for i, text, source in rows[1:40]] + [(1, rows[1][1], rows[1][2]), (5000, None, None), (5001, "", "a"), (None, "no id", "b")]
    documents(spark, rows).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)], "doc_id bigint, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def test_toxic_documents_go_and_clean_ones_stay(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    left = corpus_pipeline.reject_toxic(spark, docs, folder)
    assert left.columns == docs.columns
    assert Counter(map(tuple, left.collect())) == Counter(tuple(r) for r in docs.collect() if "dreckhead" not in (r.text or ""))


def test_one_of_each_group_stays(spark, folder):
    text = prose(1, 100)
    docs = documents(spark, [(3, text, "a"), (2, text + " more", "b"), (2, text + " more", "b"), (4, prose(2, 100), "a"), (5, None, "a"), (6, "", "a")])
    left = corpus_pipeline.keep_one_of_each_group(spark, docs, folder)
    assert left.columns == docs.columns and sorted(r.doc_id for r in left.collect()) == [2, 4, 5]


def test_personal_data_is_masked_and_the_rest_stays(spark, folder):
    docs = documents(spark, [(1, "write to anna@example.org now", "a"), (2, "nothing here", "a"), (3, None, None)])
    left = {r.doc_id: r for r in corpus_pipeline.mask_personal_data(spark, docs, folder).collect()}
    assert "anna" not in left[1].text and left[1].text.startswith("write to ") and left[1].text.endswith(" now")
    assert left[2].text == "nothing here" and len(left) == 3 and left[1].n_chars == len(left[1].text)


def test_sources_are_mixed_by_whole_documents(spark, folder):
    docs = documents(spark, [(i, "w " * (1 + i % 7), "ab"[i % 2]) for i in range(600)] + [(9, "v " * 5, "a")] * 400)
    taken, known = Counter(), {(r.doc_id, r.text) for r in docs.collect()}
    left = corpus_pipeline.mix_to_targets(spark, docs, folder).collect()
    for r in left:
        taken[r.source] += len(r.text.split())
    total = sum(len(r.text.split()) for r in docs.collect())
    assert {(r.doc_id, r.text) for r in left} <= known
    assert abs(taken["a"] - total / 3) < 0.05 * total and abs(taken["b"] - 2 * total / 3) < 0.05 * total


def test_all_stages_in_order(spark, folder):
    packed = corpus_pipeline.run(spark, folder).collect()
    clean = {i for i in range(300) if i % 4} | {5000, 5001, None}
    assert {r.doc_id for r in packed} <= clean and len({r.doc_id for r in packed}) > 100
    ends = Counter()
    for r in packed:
        ends[r.sequence_id] += r.length
    assert max(ends.values()) <= 1024
    assert all(r.offset + r.length <= ends[r.sequence_id] for r in packed)


def test_empty_tables_pass_all_stages(spark, tmp_path):
    spark.createDataFrame([], COLUMNS).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id bigint, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
