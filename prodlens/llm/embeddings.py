"""Near-duplicate vectors by a pivot-permutation index.

Reference points are spread over the sphere, and every vector is described by the few nearest to it.
Similar vectors share several of them. The inverted lists hold the vectors by each pair of their pivots,
so two vectors meet wherever they share two; a met pair is verified by its exact cosine. A pair may meet in
several lists and counts in the list of its first shared pivots only. A long list is split into blocks, each
compared with each other block by a task of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prodlens.llm.graph import connected_components
from prodlens.sources.workspace import shared_dir

COSINE = 0.9
PIVOTS, NEAREST = 256, 7  # two vectors at cosine 0.9 share two of seven pivots with probability 0.99
LIST_ROWS = 32  # expected length of a list of unrelated vectors; more rows get more pivots
BLOCK_ROWS = 1500


def pivot_plan(rows: int) -> tuple[int, int]:
    """Number of pivots, and how many of them describe a vector. More pivots keep the lists short, and
    one more nearest pivot for each fourfold number keeps the recall."""
    pivots, nearest = PIVOTS, NEAREST
    while rows * nearest * (nearest - 1) > LIST_ROWS * pivots * pivots:
        pivots, nearest = pivots * 2, NEAREST + (pivots * 2 // PIVOTS).bit_length() // 2
    return pivots, nearest


def unit_rows(vectors: pa.Array) -> np.ndarray:
    """Vectors scaled to length 1, in double precision."""
    width = len(vectors[0]) if len(vectors) else 0
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), width)
    values = values / np.abs(values).max(axis=1, keepdims=True)
    return values / np.sqrt((values * values).sum(axis=1, keepdims=True))


def pivot_points(width: int, pivots: int) -> np.ndarray:
    """Reference points in all directions, the same for every run; no group of vectors can hold them all."""
    points = np.random.default_rng([width, pivots]).normal(size=(pivots, width))
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def nearest_pivots(vectors: np.ndarray, points: np.ndarray, nearest: int) -> np.ndarray:
    """Numbers of the nearest points of each vector, in rising order."""
    nearest = min(nearest, len(points))
    return np.sort(np.argpartition(-(vectors @ points.T), nearest - 1, axis=1)[:, :nearest], axis=1)


def _listed(pivots: int, nearest: int):
    first, second = np.triu_indices(nearest, 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 2000):
                batch = whole.slice(at, 2000)
                widths = batch.column(1).value_lengths().to_numpy(zero_copy_only=False)
                for width in np.unique(widths):
                    some = batch.filter(pa.array(widths == width))
                    near = nearest_pivots(unit_rows(some.column(1)), pivot_points(int(width), pivots), nearest)
                    lists = (int(width) * pivots + near[:, first].astype(np.int64)) * pivots + near[:, second]
                    again = pa.array(np.repeat(np.arange(len(near)), len(first)))
                    flat = pa.array(near.ravel().astype(np.int32))
                    at_ = pa.array(np.arange(0, near.size + 1, near.shape[1]), pa.int32())
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(lists.ravel()), *(x.take(again) for x in (some.column(0), some.column(1), some.column(2), pa.ListArray.from_arrays(at_, flat)))],
                        names=["list", "node", "vector", "copies", "near"])

    return run


def _first_shared(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The two lowest pivots that each pair of rows shares."""
    shared = (left[:, :, None] == right[:, None, :]).any(axis=2)
    order = np.argsort(~shared, axis=1, kind="stable")[:, :2]
    return np.take_along_axis(left, order, axis=1)


def join_groups(lowest: np.ndarray, i: np.ndarray, j: np.ndarray) -> None:
    """Joins the groups of the linked rows i and j; ``lowest`` holds the lowest row of each row's group."""
    while True:
        a, b = lowest[i], lowest[j]
        apart = a != b
        if not apart.any():
            return
        i, j, a, b = i[apart], j[apart], a[apart], b[apart]
        np.minimum.at(lowest, np.maximum(a, b), np.minimum(a, b))
        while (lowest[lowest] != lowest).any():
            lowest[:] = lowest[lowest]


def _links(key: tuple, table: pa.Table) -> pa.Table:
    """Per vector of a list: the vectors it links with for the first time here, and the lowest it reaches."""
    number, one, other = (x.as_py() for x in key)
    table = table.sort_by("node").combine_chunks()
    unit = unit_rows(table["vector"].combine_chunks())
    near = table["near"].combine_chunks().flatten().to_numpy().reshape(len(unit), -1)
    copies, block = table["copies"].to_numpy(), table["block"].to_numpy()
    links, lowest = np.zeros(len(unit), np.int64), np.arange(len(unit))
    left, right = np.flatnonzero(block == one), np.flatnonzero(block == other)
    pivots = near.max() + 1 if len(near) else 1
    for at in range(0, len(left), 256):
        rows = left[at : at + 256]
        i, j = np.nonzero(unit[rows] @ unit[right].T >= COSINE)
        i, j = rows[i], right[j]
        if one == other:
            i, j = i[i < j], j[i < j]
        join_groups(lowest, i, j)
        first = _first_shared(near[i], near[j])
        here = (table["low"].to_numpy()[0] == first[:, 0]) & (table["high"].to_numpy()[0] == first[:, 1])
        np.add.at(links, i[here], copies[j[here]])
        np.add.at(links, j[here], copies[i[here]])
    met = pa.array((links > 0) | (lowest < np.arange(len(unit))))
    return pa.table([table["node"], pa.array(links), table["node"].take(pa.array(lowest))], names=["node", "links", "lowest"]).filter(met)


def vector_links(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """One row per row of ``vectors``: id, n_links, component_id and kept.

    Two rows are linked if the cosine of their vectors is at least 0.9. n_links counts the other rows
    linked directly, component_id is the smallest id reachable by links, and ``kept`` marks the row that
    has it. Equal vectors are indexed once and counted as often as they occur. A vector that is null,
    empty or zero or holds a null, infinite or undefined value links with nothing. Vectors of different
    lengths do not link. Other columns are not read.
    """
    shared_dir(vectors.sparkSession)
    vector = F.col("vector")
    sound = F.coalesce(F.size(vector) > 0, F.lit(False)) & F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0), F.lit(False))
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))
    # Adding 0 turns -0 into 0, so that equal vectors have equal text.
    rows = rows.withColumn("node", F.when(sound, F.sha2(F.to_json(F.struct(F.transform("vector", lambda x: x + F.lit(0).cast("float")).alias("v"))), 256)))
    nodes = rows.where("node is not null").groupBy("node").agg(F.first("vector").alias("vector"), F.count("*").alias("copies"), F.min("id").alias("lowest_id")).checkpoint()
    pivots, nearest = pivot_plan(nodes.count())
    kind = nodes.schema["vector"].dataType.simpleString()
    listed = nodes.select("node", "vector", "copies").mapInArrow(_listed(pivots, nearest), f"list bigint, node string, vector {kind}, copies bigint, near array<int>")
    sizes = listed.groupBy("list").count().where("count > 1").select("list", F.ceil(F.col("count") / BLOCK_ROWS).alias("blocks"))
    blocked = listed.join(sizes, "list").withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")))
    met = blocked.select(
        "list", "node", "vector", "copies", "near", "block", F.expr(f"cast(list div {pivots} % {pivots} as int)").alias("low"), F.expr(f"cast(list % {pivots} as int)").alias("high"),
        F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)).alias("against"))
    met = met.withColumn("one", F.least("block", "against")).withColumn("other", F.greatest("block", "against")).drop("against")
    linked = met.groupBy("list", "one", "other").applyInArrow(_links, "node string, links bigint, lowest string").checkpoint()
    links = linked.groupBy("node").agg(F.sum("links").alias("links"))
    classes = connected_components(linked, "node", "lowest")
    members = nodes.select("node", "copies", "lowest_id").join(links, "node", "left").join(classes, "node", "left").withColumn("component", F.coalesce("component", "node"))
    lowest = members.groupBy("component").agg(F.min("lowest_id").alias("component_id"))
    members = members.join(lowest, "component").select("node", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    component = F.coalesce("component_id", "id")
    return rows.select("id", "node").join(members, "node", "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"), component.alias("component_id"), F.col("id").eqNullSafe(component).alias("kept"))


def embedding_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and component of every embedding."""
    return vector_links(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
