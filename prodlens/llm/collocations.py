"""Phrases whose words stand together far more often than apart, with exact counts over all texts.

Each shard of text turns its sorted phrases into a small weighted automaton: equal beginnings share their states, and so do equal
endings with equal counts. Automata travel by prefix range; those of one range are united and their weights added up.
The frequent phrases then find the counts of their parts in the united table.

A phrase can only be frequent if its words and word pairs are. So words are counted first, then pairs, then longer phrases, and a
filter of fixed size tells each shard what to leave out. A crowded filter costs time but never loses a phrase.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from prodlens.llm.hashing import mix, string_buffers
from prodlens.sources.workspace import drops_shuffles, shared_dir

LEAST = 30  # occurrences of a candidate
CONTAINED = 80  # percent of its occurrences within a longer candidate that make a phrase redundant
LONGEST = 4
TOP = 2000
SHARD_BYTES = 4 << 20
FILTER_BITS = 27  # 16 MB
_STEP = np.uint64(0x9E3779B97F4A7C15)

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BREAK = np.zeros(256, bool)
_BREAK[[*b".,;:!?", 10, 11, 12, 13]] = True
_GAP = _BREAK.copy()
_GAP[[9, 32]] = True


def _strings(starts_and_end: np.ndarray, data: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(pa.large_binary(), len(starts_and_end) - 1, [None, pa.py_buffer(starts_and_end.astype(np.int64)), pa.py_buffer(data)])


def _hashes(words: pa.Array) -> np.ndarray:
    return mix(np.fromiter(map(zlib.crc32, words.to_numpy(zero_copy_only=False)), np.uint64, len(words)))


def _longer(hashes: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Hashes of phrases that have one more word."""
    return mix(hashes * _STEP + words)


def _cells(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - FILTER_BITS)).astype(np.int64)


def _numbered(columns: list[np.ndarray], top: int) -> tuple[np.ndarray, np.ndarray]:
    """The first row with each combination of values under ``top``, in sorted order, and the number of the combination in every row."""
    number, first = np.zeros(len(columns[0]), np.int64), np.zeros(min(1, len(columns[0])), np.int64)
    for column in columns:
        _, first, number = np.unique(number * top + column, return_index=True, return_inverse=True)
    return first, number


def automaton(paths: np.ndarray, counts: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """The smallest automaton with a weight for each of the sorted, distinct ``paths`` (a row of labels each).

    Layer by layer from the root: where each state's arcs end, and the arcs as pairs of label and target. Targets of the last layer are the weights.
    States with the same arcs are one.
    """
    layers, target = [], counts.astype(np.int64)
    for depth in reversed(range(paths.shape[1])):
        arcs = np.stack([paths[:, depth], target], axis=1).astype(np.int64)
        new = np.append(True, (paths[1:, :depth] != paths[:-1, :depth]).any(axis=1)) if len(paths) else np.zeros(0, bool)
        first = np.flatnonzero(new)
        states = _strings(16 * np.append(first, len(paths)), arcs).dictionary_encode()
        _, ends, data = states.dictionary.buffers()
        ends = np.frombuffer(ends, np.int64)[: len(states.dictionary) + 1] // 16 if len(first) else np.zeros(1, np.int64)
        layers.append((ends, np.frombuffer(data or b"", np.int64).reshape(-1, 2)[: ends[-1]]))
        paths, target = paths[first], states.indices.to_numpy()
    return layers[::-1]


def spelled_out(layers: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """The paths and weights of an automaton, sorted."""
    labels, state = [], np.zeros(min(1, len(layers[0][1])), np.int64)
    for ends, arcs in layers:
        sizes = ends[state + 1] - ends[state]
        row = np.repeat(np.arange(len(state)), sizes)
        arc = arcs[np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + ends[state][row]]
        labels, state = [column[row] for column in labels] + [arc[:, 0]], arc[:, 1]
    return np.stack(labels, axis=1), state


def packed(words: pa.Array, layers: list[tuple[np.ndarray, np.ndarray]]) -> dict:
    """An automaton and the words its labels stand for, compressed for the way to other machines.

    Most numbers are small. Their bytes are sorted by place, so that the zeros lie side by side.
    """
    _, offsets, letters = words.buffers()
    offsets = np.frombuffer(offsets, np.int64)[: len(words) + 1]
    columns = [np.diff(offsets), *(column for ends, arcs in layers for column in (ends, *arcs.T))]
    places = np.concatenate(columns).astype("<u4").view(np.uint8).reshape(-1, 4).T
    return {"counts": [len(column) for column in columns], "numbers": pa.compress(places.tobytes(), "zstd", asbytes=True),
            "letters": pa.compress(letters[: offsets[-1]], "zstd", asbytes=True)}


def unpacked(counts: list[int], numbers: bytes, letters: bytes) -> tuple[pa.Array, list[tuple[np.ndarray, np.ndarray]]]:
    """The words and the automaton from ``packed``."""
    places = np.frombuffer(pa.decompress(numbers, 4 * sum(counts), "zstd", asbytes=True), np.uint8).reshape(4, -1)
    flat = np.ascontiguousarray(places.T).view("<u4").ravel().astype(np.int64)
    lengths, *columns = np.split(flat, np.cumsum(counts)[:-1])
    data = np.frombuffer(pa.decompress(letters, int(lengths.sum()), "zstd", asbytes=True), np.uint8)
    layers = [(ends, np.stack(arcs, axis=1)) for ends, *arcs in zip(columns[::3], columns[1::3], columns[2::3])]
    return _strings(np.append(0, np.cumsum(lengths)), data), layers


def _known(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    cells = _cells(hashes)
    return (bits[cells >> 3] >> (cells & 7).astype(np.uint8)) & 1 > 0


def _shards(languages: pa.Array, texts: pa.Array) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]]:
    """(distinct words, their numbers as the words stand, the word number of each word's language, whether the next word follows in its piece)."""
    data, offsets = string_buffers(texts)
    codes = languages.dictionary_encode()
    first, n = 0, len(offsets) - 1
    while first < n:
        last = min(n, max(first + 1, int(np.searchsorted(offsets, offsets[first] + SHARD_BYTES, "right")) - 1))
        part, at = _LOWER[data[offsets[first] : offsets[last]]], offsets[first : last + 1] - offsets[first]
        inside = np.append(~_GAP[part], False)
        before = np.append(False, inside[:-1])
        before[at] = False  # texts do not run into each other
        starts = np.flatnonzero(inside & ~before)
        after = np.append(inside[1:], False)
        after[at[1:][at[1:] > 0] - 1] = False
        ends = np.flatnonzero(inside & ~after) + 1
        document = np.searchsorted(at, starts, "right") - 1
        breaks = np.cumsum(_BREAK[part])[starts] if len(part) else starts
        follows = np.append((breaks[1:] == breaks[:-1]) & (document[1:] == document[:-1]), False)[: len(starts)]
        words = _strings(np.append(0, np.cumsum(ends - starts)), part[inside[:-1]]).dictionary_encode()
        language = codes.indices.to_numpy()[first:last][document]
        yield pa.concat_arrays([words.dictionary, codes.dictionary.cast(pa.large_binary())]), words.indices.to_numpy().astype(np.int64), language + len(words.dictionary), follows
        first = last


def _count(sizes: tuple[int, ...], ranges: int, known: list, common: dict[tuple[bytes, bytes], int]):
    """Counts phrases of the given ``sizes`` in each shard and sends an automaton to every prefix range.

    ``known`` are filters of frequent words and pairs. The first words in ``common`` stand before very many others, so the word after them
    also takes part in choosing the range, which deals each of them to as many ranges as it says.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words, word, language, follows in _shards(batch.column(0), batch.column(1)):
                hashed = _hashes(words)
                one = _longer(hashed[language], hashed[word])
                alive = [np.ones(len(word), bool)]
                if known:
                    alive[0] = _known(known[0].value, one)
                    pair = follows & alive[0] & np.append(alive[0][1:], False)[: len(word)]
                    if len(known) > 1:
                        at = np.flatnonzero(pair)
                        pair[at] = _known(known[1].value, _longer(one[at], hashed[word[at + 1]]))
                    while len(alive) < max(sizes):  # a phrase with one word more starts with a pair, and so does its rest
                        alive.append(pair & np.append(alive[-1][1:], False)[: len(word)] if len(alive) > 1 else pair)
                spread = np.ones(len(words), np.int64)
                if common and len(word):
                    spread_of = {w: k for (_, w), k in common.items()}
                    spread = np.fromiter((spread_of.get(w, 1) for w in words.to_numpy(zero_copy_only=False)), np.int64, len(words))
                for size in sizes:
                    at = np.flatnonzero(alive[size - 1])
                    columns = [language[at], *(word[at + i] for i in range(size))]
                    row, number = _numbered(columns, len(words))
                    paths, counts = np.stack([column[row] for column in columns], axis=1), np.bincount(number, minlength=len(row))
                    place = one[at[row]] % np.uint64(ranges)
                    if size > 1:
                        place = (place + hashed[paths[:, 2]] % spread[paths[:, 1]].astype(np.uint64)) % np.uint64(ranges)
                    order = np.argsort(place, kind="stable")
                    borders = np.flatnonzero(np.diff(place[order], prepend=-1.0)) if len(order) else order
                    for part in np.split(order, borders[1:]) if len(order) else []:
                        used, local = np.unique(paths[part], return_inverse=True)
                        layers = automaton(local.reshape(len(part), -1), counts[part])
                        yield pa.RecordBatch.from_pylist([{"size": size, "range": int(place[part[0]]), **packed(words.take(pa.array(used)), layers)}], _SENT)

    return run


_SENT = pa.schema([("size", pa.int32()), ("range", pa.int32()), ("counts", pa.list_(pa.int32())), ("numbers", pa.binary()), ("letters", pa.binary())])


def _united(least: int):
    """Adds up the automata of one size and range, and returns the phrases with at least so many occurrences."""
    def run(table: pa.Table) -> pa.Table:
        size, paths, counts, first = table["size"][0].as_py(), [], [], 0
        sent = [unpacked(*(column.as_py() for column in row)) for row in zip(table["counts"], table["numbers"], table["letters"])]
        words = pa.concat_arrays([own for own, _ in sent]).dictionary_encode()
        codes = words.indices.to_numpy().astype(np.int64)
        for own, layers in sent:
            labels, count = spelled_out(layers)
            paths.append(codes[first : first + len(own)][labels])
            counts.append(count)
            first += len(own)
        paths, counts = np.concatenate(paths), np.concatenate(counts)
        row, number = _numbered(list(paths.T), len(words.dictionary))
        total = np.zeros(len(row), np.int64)
        np.add.at(total, number, counts)
        row, total = row[total >= least], total[total >= least]
        hashed = _hashes(words.dictionary)
        cell = _cells(reduce(_longer, (hashed[column] for column in paths[row].T)))
        text = words.dictionary.cast(pa.large_string()).cast(pa.string())
        columns = [text.take(pa.array(column)) for column in paths[row].T]
        phrase = pa.compute.binary_join_element_wise(*columns[1:], " ") if size > 1 else columns[1]
        return pa.table({"lang": columns[0], "size": pa.array(np.full(len(row), size, np.int32)), "phrase": phrase, "f": total, "cell": cell})

    return run


def _filter(spark: SparkSession, phrases: DataFrame):
    """A bit for each cell that a phrase falls into; at most 4096 rows of 4 KB come to the driver."""
    cell = F.col("cell") + 1
    rows = phrases.groupBy(F.bitmap_bucket_number(cell).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(cell)).alias("bits")).collect()
    bits = np.zeros(1 << (FILTER_BITS - 3), np.uint8)
    for row in rows:
        bits[4096 * (row.bucket - 1) : 4096 * row.bucket] = np.frombuffer(row.bits, np.uint8)
    return spark.sparkContext.broadcast(bits)


@drops_shuffles
def phrase_counts(docs: DataFrame, least: int = LEAST, longest: int = LONGEST, text_col: str = "text", lang_col: str = "lang") -> tuple[DataFrame, DataFrame]:
    """(lang, size, phrase, f) of every phrase of up to ``longest`` words with at least ``least`` occurrences, and (lang, n), the number of all words.

    A-Z count as a-z. Words are separated by spaces and tabs; phrases do not go beyond one of ``.,;:!?`` or the end of a line. The language of
    rows without one is ``und``. Null and empty texts have no words.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    rows = docs.select(F.coalesce(lang_col, F.lit("und")).alias("lang"), F.coalesce(text_col, F.lit("")).alias("text"))
    ranges = 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    sent = "size int, range int, counts array<int>, numbers binary, letters binary"
    found = "lang string, size int, phrase string, f bigint, cell bigint"

    def counted(sizes: tuple[int, ...], least: int, known: list, common: dict) -> DataFrame:
        return rows.mapInArrow(_count(sizes, ranges, known, common), sent).groupBy("size", "range").applyInArrow(_united(least), found).checkpoint()

    words = counted((1,), 1, [], {})
    totals = words.groupBy("lang").agg(F.sum("f").alias("n"))
    all_words = words.agg(F.sum("f")).first()[0] or 0
    levels = [words.where(F.col("f") >= least)]
    # At most ``ranges`` words can be that common.
    common = {(r.lang.encode(), r.phrase.encode()): -(-r.f * ranges // all_words) for r in levels[0].where(F.col("f") * ranges > all_words).collect()}
    known = [_filter(spark, levels[0])]
    if longest > 1:
        levels.append(counted((2,), least, known, common))
    if longest > 2:
        levels.append(counted(tuple(range(3, longest + 1)), least, [*known, _filter(spark, levels[1])], common))
    return reduce(DataFrame.unionByName, levels).drop("cell"), totals


def collocations(docs: DataFrame, top: int = TOP, least: int = LEAST, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The ``top`` phrases of two to four words of each language: lang, rank, phrase, a, l, r, n and score.

    a, l and r count the phrase, its first part and the rest; the cut between them is the one with the lowest score, two million times a / (l + r)
    rounded down. Phrases that mostly stand within a longer candidate are left out. n counts the language's words. Ties go by a, then by phrase.
    An empty table and texts without frequent phrases give no rows.
    """
    counts, totals = phrase_counts(docs, least, text_col=text_col, lang_col=lang_col)
    long = counts.where("size > 1").withColumn("words", F.split("phrase", " "))
    part = lambda start, size: F.array_join(F.slice("words", start, size), " ")
    cuts = long.select("lang", "phrase", F.col("f").alias("a"), "size", "words", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("head"), part(F.col("k") + 1, F.col("size") - F.col("k")).alias("tail"))
    known = lambda phrase, f: counts.select("lang", F.col("phrase").alias(phrase), F.col("f").alias(f))
    cuts = cuts.join(known("head", "l"), ["lang", "head"]).join(known("tail", "r"), ["lang", "tail"])
    wide = lambda x: F.col(x).cast("decimal(20,0)")
    score = F.call_function("div", wide("a") * F.lit(2_000_000).cast("decimal(8,0)"), wide("l") + wide("r"))
    best = cuts.withColumn("score", score).groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    inner = long.where("size > 2").select("lang", "f", "size", "words", F.explode(F.sequence(F.lit(2), F.col("size") - 1)).alias("m"))
    inner = inner.select("lang", "f", "m", "words", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("m") + 1)).alias("i"))
    inner = inner.groupBy("lang", part(F.col("i"), F.col("m")).alias("phrase")).agg(F.max("f").alias("longer"))
    kept = best.join(inner, ["lang", "phrase"], "left").where(F.col("longer").isNull() | (wide("longer") * 100 < wide("a") * CONTAINED))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase"))
    return (kept.withColumn("rank", rank).where(F.col("rank") <= top).join(totals, "lang")
            .select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", F.col("cut.score").cast("bigint").alias("score")))


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest collocations of each language in all documents."""
    return collocations(spark.read.parquet(f"{data_dir}/documents.parquet"))
