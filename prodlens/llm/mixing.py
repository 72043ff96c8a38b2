"""Mixes sources to target shares of words by pivotal rounding of the copies of each document.

A source with size s and target t gives each of its documents t/s copies on average: the whole part for
certain and the fraction by rounding. Rounding meets documents in pairs. It moves expected words from one
to the other, in a random direction, until one fraction is 0 or 1; the other goes on to the next pair. So
the words of a group never change but for the one document left over. Groups leave one document each, and
these meet in the next, smaller level of a reduction tree until every source has one left.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from prodlens.sources.workspace import shared_dir

WEIGHTS = (1.0, 2.0, 3.0)
MOST_COPIES = 3
GROUP_ROWS = 2_000
_ITEM = "source string, key bigint, words double, fraction double, up int"


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: float = MOST_COPIES) -> DataFrame:
    """sizes (source, source_size) with target: weights in turn by source name, null last.

    The targets share the sum of all sizes by weight. None exceeds ``most`` times its source; what it
    leaves goes to the others by weight. All figures come from one row per source.
    """
    named = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(named) - 1) % len(weights) + 1
    weighed = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), turn.cast("int"))).withColumn("most", F.col("source_size") * float(most))
    full = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy(F.lit(1))
    after = F.sum("weight").over(full.rowsBetween(0, Window.unboundedFollowing))
    before = F.coalesce(F.sum("most").over(full.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    capped = weighed.withColumn("capped", F.col("most") / F.col("weight") * after <= F.sum("source_size").over(everything) - before)
    rest = F.sum("source_size").over(everything) - F.coalesce(F.sum(F.when(F.col("capped"), F.col("most"))).over(everything), F.lit(0.0))
    open_ = F.sum(F.when(~F.col("capped"), F.col("weight"))).over(everything)
    return capped.select("source", "source_size", F.when(F.col("capped"), F.col("most")).otherwise(rest * F.col("weight") / open_).alias("target"))


def pivotal_round(words: np.ndarray, fraction: np.ndarray, random: np.random.Generator) -> tuple[np.ndarray, int]:
    """Rounded fractions (0 or 1) and the index of the one item left with its fraction, else -1.

    Each fraction is kept on average, and the sum of words * fraction exactly, but for the item left.
    """
    out, held = fraction.copy(), -1
    draws = random.random(len(out))
    for i in np.flatnonzero((out > 0) & (out < 1)):
        if held < 0:
            held = i
            continue
        a, b = words[held], words[i]
        up = min((1 - out[held]) * a, out[i] * b)  # words that may move from i to held, or back
        down = min(out[held] * a, (1 - out[i]) * b)
        moved = up if draws[i] * (up + down) < down else -down
        out[held], out[i] = out[held] + moved / a, out[i] - moved / b
        for j in (held, i):
            if min(out[j], 1 - out[j]) < 1e-12:
                out[j] = round(out[j])
        held = next((j for j in (held, i) if 0 < out[j] < 1), -1)
    return out, int(held)


def _round_group(seed: int):
    def run(key: tuple, group: pa.Table) -> pa.Table:
        # Long documents first, so that the one left over is short.
        group = group.sort_by([("words", "descending"), ("key", "ascending")])
        keys = group["key"].to_numpy()
        fraction, left = pivotal_round(group["words"].to_numpy(), group["fraction"].to_numpy(), np.random.default_rng([seed, int(keys[0]) & (2**63 - 1), len(keys)]))
        up = pa.array([None if i == left else int(x) for i, x in enumerate(fraction)], pa.int32())
        return pa.table([group["source"], group["key"], group["words"], pa.array(fraction), up], names=["source", "key", "words", "fraction", "up"])

    return run


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", seed: int = 17) -> DataFrame:
    """One row per row of ``docs``: id, source, text_hash, size, source_size, target and copies.

    Size counts words parted by ASCII white space; a null text has none. Of equal rows (id, source and
    text) as many get a further copy as their number asks for, and only the rest is rounded. Documents without words take the whole part of their
    copies, at least one where the source has no words at all. Reruns on the same rows give the same
    mix. A null source is a source of its own. Other columns are not read.
    """
    shared_dir(docs.sparkSession)
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), F.col(source_col).cast("string").alias("source"), F.xxhash64(text).alias("text_hash"),
                       F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("bigint").alias("size"))
    rows = rows.withColumn("key", F.xxhash64("id", "source", "text_hash")).withColumn("block", F.floor(F.monotonically_increasing_id() / GROUP_ROWS)).checkpoint()
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("rows"))
    targets = source_targets(sizes.select("source", "source_size"))
    plan = targets.join(sizes.select(F.col("source").alias("s"), "rows"), F.col("source").eqNullSafe(F.col("s"))).drop("s")
    plan = plan.withColumn("mean", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(1.0)).checkpoint()
    most = plan.agg(F.max("rows")).first()[0] or 0
    items = rows.groupBy("source", "key").agg(F.max("size").cast("double").alias("words"), F.count("*").alias("equal")).where("words > 0")
    further = F.col("equal") * (F.col("mean") - F.floor("mean"))  # copies of equal rows beyond the whole part of each
    named = plan.select(F.col("source").alias("s"), "rows", "mean")
    level = items.join(named, F.col("source").eqNullSafe(F.col("s"))).select("source", "key", "words", (further - F.floor(further)).alias("fraction"), "rows")
    settled, groups = [], 0
    while True:
        # Groups hold about GROUP_ROWS rows whatever the source's size; the last level has one a source.
        most = -(-most // GROUP_ROWS)
        level = level.withColumn("rows", F.ceil(F.col("rows") / GROUP_ROWS)).withColumn("part", F.pmod(F.xxhash64("key", F.lit(groups)), F.col("rows")))
        done = level.select("source", "part", "key", "words", "fraction").groupBy("source", "part").applyInArrow(_round_group(seed + groups), _ITEM).checkpoint()
        settled.append(done.where("up is not null").select("key", "up"))
        level = done.where("up is null").select("source", "key", "words", "fraction")
        if most <= 1:
            break
        counts = level.groupBy("source").agg(F.count("*").alias("rows")).withColumnRenamed("source", "s")
        level = level.join(counts, F.col("source").eqNullSafe(F.col("s"))).drop("s")
        groups += 1
    coin = F.pmod(F.xxhash64("key", F.lit(seed)), F.lit(1 << 30)) / float(1 << 30)
    settled.append(level.select("key", (coin < F.col("fraction")).cast("int").alias("up")))
    plan = plan.select(F.col("source").alias("s"), "source_size", "target", "mean")
    # Equal rows are counted by blocks of the table, and the blocks numbered, so that no task handles all of them.
    blocks = rows.groupBy("key", "id", "source", "text_hash", "size", "block").agg(F.count("*").alias("here"))
    equal = Window.partitionBy("key")
    blocks = blocks.withColumn("equal", F.sum("here").over(equal)).withColumn("before", F.sum("here").over(equal.orderBy("block").rowsBetween(Window.unboundedPreceding, 0)) - F.col("here"))
    placed = blocks.join(plan, F.col("source").eqNullSafe(F.col("s"))).join(reduce(DataFrame.unionByName, settled), "key", "left")
    more = F.when(F.col("size") > 0, F.floor(further) + F.coalesce("up", F.lit(0))).otherwise(0)
    placed = placed.withColumn("more", more - F.col("before")).withColumn("turn", F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("here"))))
    return placed.select(F.col("id").alias(id_col), F.col("source").alias(source_col), "text_hash", "size", "source_size", "target",
                         (F.floor("mean") + (F.col("turn") <= F.col("more")).cast("int")).alias("copies"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the mix of all sources takes from every document."""
    mix = mix_sources(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies")
