"""Near-duplicate documents by BagMinHash signatures over weighted five-word shingles.

A document is the multiset of its shingles. For every shingle, Poisson processes over dyadic weight
intervals throw points (time, weight, component); component k of the signature is the earliest point
that lies below the shingle's weight. Two documents agree on a component with probability equal to
their weighted Jaccard similarity. Bands of components propose pairs, the whole signatures dismiss
those far from alike, and the exact weighted Jaccard of the whole texts decides the rest.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from prodlens.llm.graph import connected_components
from prodlens.llm.hashing import mix, powers, segment_hashes, word_chunks
from prodlens.sources.workspace import drops_shuffles, shared_dir

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS, BAND_ROWS = 32, 6  # a pair at similarity 0.8 meets in a band with probability 0.9999
MOST_UNEQUAL = 56  # of 192 four-bit digits; a pair at similarity 0.8 has 36 on average, and more than 56 with probability 0.0001
FINE_CELLS = 1024
FINE_SIMILARITY = 0.75  # a pair at similarity 0.8 looks less alike with a probability under 0.0001
CHUNK_BYTES = 512 << 10
_STEP, _POINT = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD1B54A32D192ED03)


def weighted_shingles(hashes: np.ndarray, bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(document, shingle, weight) of every distinct shingle; a shorter document is one shingle."""
    counts = np.diff(bounds)
    per_doc = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    doc = np.repeat(np.arange(len(counts)), per_doc)
    start = np.arange(len(doc)) - np.repeat(np.cumsum(per_doc) - per_doc, per_doc) + bounds[doc]
    end = np.minimum(start + width, bounds[doc + 1])
    # The document's number in the high bits keeps its shingles together in one plain sort.
    both = (doc.astype(np.uint64) << np.uint64(44)) | (segment_hashes(hashes, start, end) >> np.uint64(20))
    both.sort()
    new = np.flatnonzero(np.diff(both, prepend=~both[:1])) if len(both) else np.zeros(0, int)
    weight = np.diff(new, append=len(both))
    return (both[new] >> np.uint64(44)).astype(np.int64), both[new] & np.uint64((1 << 44) - 1), weight


def bag_signatures(doc: np.ndarray, element: np.ndarray, weight: np.ndarray, n_docs: int, size: int) -> np.ndarray:
    """n_docs x size earliest accepted point times; infinite for a document without elements."""
    levels = np.ceil(np.log2(weight)).astype(np.int64) + 1  # weights (0,1], (1,2], (2,4], ...
    row = np.repeat(np.arange(len(doc)), levels)
    level = np.arange(len(row)) - np.repeat(np.cumsum(levels) - levels, levels)
    low = np.where(level == 0, 0, 2.0 ** (level - 1))
    width = np.maximum(low, 1.0)
    state = mix(element[row] ^ mix(level.astype(np.uint64) + _POINT))
    doc, top = doc[row], weight[row].astype(float)
    time = np.zeros(len(row))
    earliest = np.full(n_docs * size, np.inf)
    limit = np.full(n_docs, np.inf)
    while len(doc):
        state = state + _STEP
        drawn = mix(state)
        time = time - np.log(((drawn >> np.uint64(11)).astype(float) + 0.5) * 2.0**-53) / width
        live = time < limit[doc]
        doc, top, low, width, state, time, drawn = (x[live] for x in (doc, top, low, width, state, time, drawn))
        place = mix(drawn ^ _POINT)
        part = ((place & np.uint64(0xFFFFFFFF)) * np.uint64(size)) >> np.uint64(32)
        under = low + width * ((place >> np.uint64(32)).astype(float) * 2.0**-32) < top
        np.minimum.at(earliest, doc[under] * size + part[under].astype(np.int64), time[under])
        limit = earliest.reshape(n_docs, size).max(axis=1)
    return earliest.reshape(n_docs, size)


def _lists(parts: list[np.ndarray], width: int) -> pa.ListArray:
    flat = np.concatenate(parts).ravel() if parts else np.zeros(0, np.int64)
    return pa.ListArray.from_arrays(pa.array(np.arange(0, len(flat) + 1, width), pa.int32()), pa.array(flat))


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Columns of the input but the last (the text), then the text's key, band keys, number of shingles and digits.

    The digits are the low four bits of each component's hash, sixteen to an integer.
    """
    for batch in batches:
        keys, bands, digits, sizes = [], [], [], [np.zeros(0, np.int64)]
        for part in word_chunks(batch.column(batch.num_columns - 1), CHUNK_BYTES):
            hashes = part.hashes()
            halves = [segment_hashes(hashes, part.bounds[:-1], part.bounds[1:], base) for base in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)]
            lengths = np.diff(part.bounds).astype(np.uint64)
            sizes.append(np.maximum(np.diff(part.bounds) - SHINGLE_WORDS + 1, 1))
            keys.append(np.stack([mix(x + lengths) for x in halves], axis=1))
            found = bag_signatures(*weighted_shingles(hashes, part.bounds, SHINGLE_WORDS), part.n_docs, BANDS * BAND_ROWS)
            rows = mix(found.view(np.uint64)).reshape(part.n_docs, BANDS, BAND_ROWS)
            low = (rows & np.uint64(15)).reshape(part.n_docs, -1, 16) << np.arange(0, 64, 4, dtype=np.uint64)
            digits.append(np.bitwise_or.reduce(low, axis=2).view(np.int64))
            bands.append(mix((rows * powers(0xC2B2AE3D27D4EB4F, BAND_ROWS)).sum(axis=2) + np.arange(BANDS, dtype=np.uint64)).view(np.int64))
        lists = [_lists(x, width) for x, width in ((bands, BANDS), (digits, BANDS * BAND_ROWS // 16))]
        raw = np.concatenate(keys).tobytes() if keys else b""
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[:-1],
             pa.FixedSizeBinaryArray.from_buffers(pa.binary(16), batch.num_rows, [None, pa.py_buffer(raw)]).cast(pa.binary()),
             lists[0], pa.array(np.concatenate(sizes)), lists[1]],
            names=[*batch.schema.names[:-1], "text_key", "bands", "shingles", "digits"])


def weighted_jaccard(left: pa.Array, right: pa.Array) -> np.ndarray:
    """Exact weighted Jaccard similarity of the five-word shingles of each pair of whole texts."""
    out = []
    pairs = pa.concat_arrays([left, right]).take(pa.array(np.arange(2 * len(left)).reshape(2, -1).T.ravel()))
    carried = None
    for part in word_chunks(pairs, CHUNK_BYTES):
        doc, element, weight = weighted_shingles(part.hashes(), part.bounds, SHINGLE_WORDS)
        doc = doc + part.first
        if carried is not None:
            doc, element, weight = (np.concatenate(x) for x in zip(carried, (doc, element, weight)))
        last = part.first + part.n_docs
        whole = doc < last - last % 2  # a pair may be cut between two chunks
        carried = (doc[~whole], element[~whole], weight[~whole])
        doc, element, weight = doc[whole], element[whole], weight[whole]
        first = len(out)
        n = (last - last % 2) // 2 - first
        pair = doc // 2 - first
        both = (pair.astype(np.uint64) << np.uint64(44)) | element
        order = np.argsort(both, kind="stable")
        both, w, pair = both[order], weight[order], pair[order]
        twice = np.flatnonzero(both[1:] == both[:-1])
        shared = np.bincount(pair[twice], np.minimum(w[twice], w[twice + 1]), n)
        total = np.bincount(pair, w, n)
        out.extend(shared / np.maximum(total - shared, 1))
    return np.array(out)


def _verified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        alike = pa.array(weighted_jaccard(batch.column(2), batch.column(3)) >= SIMILARITY, pa.bool_())
        yield batch.select([0, 1]).filter(alike)


def _may_be_alike(a: Column, b: Column) -> Column:
    """Whether sizes and signatures leave room for the similarity; texts of too different sizes cannot have it."""
    unequal = F.lit(0)
    for i in range(BANDS * BAND_ROWS // 16):
        x = a["digits"][i].bitwiseXOR(b["digits"][i])
        any_bit = x.bitwiseOR(F.shiftright(x, 1)).bitwiseOR(F.shiftright(x, 2)).bitwiseOR(F.shiftright(x, 3))
        unequal = unequal + F.bit_count(any_bit.bitwiseAND(F.lit(0x1111111111111111)))
    return (F.least(a["shingles"], b["shingles"]) >= SIMILARITY * F.greatest(a["shingles"], b["shingles"])) & (unequal <= MOST_UNEQUAL)


def fine_cells(doc: np.ndarray, shingle: np.ndarray, weight: np.ndarray, n_docs: int) -> np.ndarray:
    """FINE_CELLS four-bit cells a document, sixteen to an integer: the smallest hash that falls into each cell, or 0 for none.

    A shingle of weight w counts as w different elements, so the share of equal cells among those in use estimates the weighted similarity.
    """
    element = np.repeat(shingle, weight)
    turn = (np.arange(len(element)) - np.repeat(np.cumsum(weight) - weight, weight)).astype(np.uint64)
    drawn = mix(element + turn * _STEP)
    cell = np.repeat(doc, weight) * FINE_CELLS + (drawn >> np.uint64(54)).astype(np.int64)
    least = np.full(n_docs * FINE_CELLS, np.iinfo(np.uint64).max, np.uint64)
    np.minimum.at(least, cell, drawn << np.uint64(10))
    digit = np.where(least == np.iinfo(np.uint64).max, np.uint64(0), mix(least) % np.uint64(15) + np.uint64(1)).reshape(n_docs, -1, 16)
    return np.bitwise_or.reduce(digit << np.arange(0, 64, 4, dtype=np.uint64), axis=2).view(np.int64)


def _finer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        cells = [fine_cells(*weighted_shingles(part.hashes(), part.bounds, SHINGLE_WORDS), part.n_docs) for part in word_chunks(batch.column(1), CHUNK_BYTES)]
        yield pa.RecordBatch.from_arrays([batch.column(0), _lists(cells, FINE_CELLS // 16)], names=["text_key", "fine"])


def _look_alike(a: Column, b: Column) -> Column:
    """Whether the fine cells of two texts leave room for the similarity."""
    ones = F.lit(0x1111111111111111)
    used = lambda x: x.bitwiseOR(F.shiftright(x, 1)).bitwiseOR(F.shiftright(x, 2)).bitwiseOR(F.shiftright(x, 3)).bitwiseAND(ones)
    count = lambda cells: F.aggregate(F.zip_with(a, b, cells), F.lit(0), lambda n, x: n + F.bit_count(x))
    return count(lambda x, y: used(x.bitwiseOR(y))) * (1 - FINE_SIMILARITY) >= count(lambda x, y: used(x.bitwiseXOR(y)))


def _smallest(row: Column) -> Column:
    """The smallest (id, text_hash) with an id, else the smallest without."""
    return F.coalesce(F.min(F.when(row["id"].isNotNull(), row)), F.min(row))


def _alike(pairs: DataFrame, whole: DataFrame) -> DataFrame:
    """Those of ``pairs`` (leader, text_key) whose whole texts are similar enough."""
    return (pairs.distinct().join(whole, "text_key")
            .join(whole.select(F.col("text_key").alias("leader"), F.col("text").alias("leader_text")), "leader")
            .select("leader", "text_key", "text", "leader_text")
            .mapInArrow(_verified, "leader binary, text_key binary").checkpoint())


def _with_fine_cells(rows: DataFrame, whole: DataFrame) -> DataFrame:
    """``rows`` with fine, the fine cells of the text of each row's node."""
    rows = rows.withColumn("text_key", F.col("node.text_key"))
    fine = whole.join(rows.select("text_key").distinct(), "text_key", "left_semi").select("text_key", "text").mapInArrow(_finer, "text_key binary, fine array<bigint>")
    return rows.join(fine, "text_key").drop("text_key")


def links_between_classes(entries: DataFrame, classes: DataFrame, checked: DataFrame, whole: DataFrame) -> DataFrame:
    """Pairs of texts that are alike and share a bucket, but lie in different ``classes``.

    ``checked`` pairs are known already. Buckets whose texts are all in one class need no comparison. Many texts of a large bucket can be
    nearly similar enough, so finer signatures of these texts dismiss most of their pairs inside the join.
    """
    placed = (entries.withColumn("text_key", F.col("node.text_key")).join(classes, "text_key", "left")
              .select("bucket", "node", F.coalesce("component", "text_key").alias("component")).checkpoint())
    mixed = placed.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("bucket")
    placed = placed.join(mixed, "bucket")
    placed = _with_fine_cells(placed, whole).checkpoint()
    other = placed.select("bucket", F.col("node").alias("first"), F.col("component").alias("first_component"), F.col("fine").alias("first_fine"))
    ordered = lambda a, b: (F.least(a, b).alias("leader"), F.greatest(a, b).alias("text_key"))
    pairs = (placed.join(other, "bucket").where((F.col("first_component") < F.col("component")) & _may_be_alike(F.col("first"), F.col("node")) & _look_alike(F.col("first_fine"), F.col("fine")))
             .select(*ordered("first.text_key", "node.text_key")).distinct())
    return _alike(pairs.join(checked.select(*ordered("leader", "text_key")).distinct(), ["leader", "text_key"], "left_anti"), whole)


@drops_shuffles
def near_duplicate_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: id, text_hash, class_id and kept.

    Documents linked by chains of pairs with similarity of at least 0.8 share a class; class_id is its
    smallest id. ``kept`` marks one (id, text_hash) of each class: the smallest. White space and the
    case of A-Z do not tell texts apart. Null and empty texts form one class. Rows with a null id join
    classes like others and give class_id only where no other member has an id. Equal texts meet once,
    as one node. Other columns of ``docs`` are not read.

    In every bucket all texts are checked against the one that met most others, the leader, which in a
    group of edited copies is the original. Those alike leave the bucket. The rest is checked against the
    32 first of the whole bucket, then against the 1024, 32768, ... first of those still left, until none
    is. So a bucket of n copies costs about n checks. At last, texts of a bucket that are still in different
    classes are checked against each other, so that no link is lost to a text that left early.
    """
    shared_dir(docs.sparkSession)
    narrow = docs.select(F.col(id_col).alias("id"), F.xxhash64(F.coalesce(F.col(text_col), F.lit(""))).alias("text_hash"), F.col(text_col).alias("text"))
    kind = docs.schema[id_col].dataType.simpleString()
    rows = narrow.mapInArrow(_sketch, f"id {kind}, text_hash bigint, text_key binary, bands array<bigint>, shingles bigint, digits array<bigint>").checkpoint()
    texts = rows.groupBy("text_key").agg(_smallest(F.struct("id", "text_hash")).alias("first"), *(F.min(x).alias(x) for x in ("bands", "shingles", "digits")))
    entries = texts.select("text_key", F.explode("bands").alias("bucket"))
    crowded = entries.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    # A text has at most one entry for each band.
    central = entries.join(crowded, "bucket").groupBy("text_key").agg((-F.sum("n")).alias("turn"), F.collect_list("bucket").alias("buckets"))
    central = central.join(texts.drop("bands"), "text_key").checkpoint()
    whole = (narrow.join(central.select("text_key", F.col("first.id").alias("first_id"), F.col("first.text_hash").alias("first_hash")),
                         F.col("id").eqNullSafe(F.col("first_id")) & (F.col("text_hash") == F.col("first_hash")))
             .groupBy("text_key").agg(F.first("text").alias("text")).checkpoint())
    everyone = entries = central.select(F.explode("buckets").alias("bucket"), F.struct("turn", "text_key", "shingles", "digits").alias("node"))
    found, checked, leaders = [], [], 1
    while not entries.isEmpty():
        rank = F.row_number().over(Window.partitionBy("bucket").orderBy("node"))
        pool, done = (everyone, 1) if leaders == 32 else (entries, 0)
        lead = pool.withColumn("rank", rank).where((F.col("rank") <= leaders) & (F.col("rank") > done)).select("bucket", "node")
        asked, may_be_alike = entries, _may_be_alike(F.col("first"), F.col("node"))
        if leaders > 1:  # what is left after the first round is often nearly similar enough
            lead, asked = _with_fine_cells(lead, whole).checkpoint(), _with_fine_cells(entries, whole)
            may_be_alike = may_be_alike & _look_alike(F.col("first_fine"), F.col("fine"))
        lead = lead.withColumnsRenamed({"node": "first", "fine": "first_fine"})
        met = (asked.join(lead, "bucket").where((F.col("first.text_key") != F.col("node.text_key")) & may_be_alike)
               .select("bucket", F.col("first.text_key").alias("leader"), F.col("node.text_key").alias("text_key")).checkpoint())
        alike = _alike(met.select("leader", "text_key"), whole)
        checked.append(met.select("leader", "text_key"))
        found.append(alike)
        settled = met.join(alike, ["leader", "text_key"]).select("bucket", "text_key").union(lead.select("bucket", "first.text_key"))
        entries = entries.withColumn("text_key", F.col("node.text_key")).join(settled, ["bucket", "text_key"], "left_anti").select("bucket", "node").checkpoint()
        leaders *= 32
    links = reduce(DataFrame.unionByName, found) if found else texts.limit(0).select(F.col("text_key").alias("leader"), "text_key")
    classes = connected_components(links, "leader", "text_key").withColumnRenamed("node", "text_key")
    if checked:
        late = links_between_classes(everyone, classes, reduce(DataFrame.unionByName, checked), whole)
        if not late.isEmpty():
            classes = connected_components(links.unionByName(late), "leader", "text_key").withColumnRenamed("node", "text_key")
    member = texts.select("text_key", "first").join(classes, "text_key", "left").select("text_key", "first", F.coalesce("component", "text_key").alias("component"))
    named = member.groupBy("component").agg(_smallest(F.col("first")).alias("best"))
    return (rows.select("id", "text_hash", "text_key").join(member.join(named, "component").select("text_key", "best"), "text_key")
            .select(F.col("id").alias(id_col), "text_hash", F.col("best.id").alias("class_id"),
                    F.struct("id", "text_hash").eqNullSafe(F.col("best")).alias("kept")))


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicate_classes(spark.read.parquet(f"{data_dir}/documents.parquet"))
