"""Packs tokenized documents into as few fixed-length sequences as possible, best fit first.

Each step takes the longest documents left and places them in the sequences with the smallest gap
that still holds them; ranks settle which document goes to which sequence, and the gaps shrink.
Documents of one length are interchangeable, so a step matches whole runs: a length with its number of
documents against a gap with its run of sequences. The table of runs is bounded by the sequence length,
not by the number of documents. Spark counts the lengths, ranks the documents within each length and
deals them to the runs.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from prodlens.sources.workspace import shared_dir

CAPACITY = 1024
END_OF_DOCUMENT = 2
#: Word splits of the byte-level vocabulary: contractions, then letters, digits, signs and white space.
SPLITS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
WORDS_KEPT = 250_000
SHARES = 64  # so at most CAPACITY * SHARES counts are broadcast, some 5 MB
_SPACE_RUN = re.compile(r" \s")


class WordIds(dict):
    """Token ids, as little-endian 32-bit bytes, of a word with a space before it; filled on demand."""

    def __init__(self, tokenizer_file: str) -> None:
        import tiktoken
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        self._added = re.compile("|".join(re.escape(t.content) for t in self._tokenizer.get_added_tokens_decoder().values()) or r"(?!)")
        with open(os.path.splitext(tokenizer_file)[0] + ".tiktoken", "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self._encode = tiktoken.Encoding("ranks", pat_str=SPLITS, mergeable_ranks=ranks, special_tokens={}).encode_ordinary

    def plain(self, text: str) -> bytes:
        return np.array(self._encode(text), "<u4").tobytes()

    def __missing__(self, word: str) -> bytes:
        ids = self.plain(" " + word)
        if len(self) >= WORDS_KEPT:
            self.clear()
        self[word] = ids
        return ids

    def text(self, text: str) -> bytes:
        """Ids of a whole text. A space before a word always starts a token, so words stand alone.

        The ranks do not hold the tokens added to the vocabulary, so texts with one go to the tokenizer itself.
        """
        if self._added.search(text):
            return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        if _SPACE_RUN.search(text):
            return self.plain(text)
        first, *words = text.split(" ")
        if words and not words[-1]:  # a last space is a token of its own
            words[-1:] = []
            return self.plain(first) + b"".join(map(self.__getitem__, words)) + self.plain(" ")
        return self.plain(first) + b"".join(map(self.__getitem__, words))


def _pieces(tokenizer_file: str, capacity: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordIds(tokenizer_file)
        end = np.array([END_OF_DOCUMENT], "<u4").tobytes()
        for batch in batches:
            row, piece, start, length, crc = [], [], [], [], []
            for i, text in enumerate(batch.column(1)):
                ids = memoryview(words.text(text.as_py() or "") + end)
                total = len(ids) // 4
                at, size = 0, total % capacity or capacity
                n = 0
                while at < total:
                    row.append(i), piece.append(n), start.append(at), length.append(size), crc.append(zlib.crc32(ids[4 * at : 4 * (at + size)]))
                    at, size, n = at + size, capacity, n + 1
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(row, pa.int64())), pa.array(piece, pa.int32()), *(pa.array(x, pa.int64()) for x in (start, length, crc))],
                names=["id", "piece", "start", "length", "ids_crc32"])

    return run


def best_fit_runs(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """(length, first_rank, documents, each, sequence, used): documents of a length, by rank from
    first_rank on, fill ``each`` places in successive sequences from ``sequence`` on, after ``used``."""
    runs, gaps, opened = [], [], 0  # gaps: sorted (gap, first sequence, number of sequences)
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect_left(gaps, (length,))
            gap, first, number = gaps.pop(at) if at < len(gaps) else (capacity, opened, -(-left // (capacity // length)))
            opened = max(opened, first + number)
            each = gap // length
            full = min(number, left // each)
            for sequences, fill in ((full, each), (int(full < number and left > full * each), left - full * each)):
                if sequences:
                    runs.append((length, rank, sequences * fill, fill, first, capacity - gap))
                    if gap - fill * length:
                        insort(gaps, (gap - fill * length, first, sequences))
                    rank, left, first, number = rank + sequences * fill, left - sequences * fill, first + sequences, number - sequences
            if number:
                insort(gaps, (gap, first, number))
    return runs


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece of a document: id, piece, start, length, ids_crc32, sequence_id and offset.

    A null or empty text is the end token alone. Only documents longer than ``capacity`` are cut: into
    full pieces after a first one that holds the remainder. Every row is packed, repeated rows and null
    ids too. Sequences are filled from 0 without gaps between pieces. An empty table packs to none.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    kind = docs.schema[id_col].dataType.simpleString()
    pieces = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        _pieces(tokenizer_file, capacity), f"id {kind}, piece int, start bigint, length bigint, ids_crc32 bigint")
    # Ranks within a length are dealt by shares, so that a length held by very many documents is split.
    pieces = pieces.withColumn("share", F.pmod(F.xxhash64("id", "piece", "ids_crc32"), F.lit(SHARES))).checkpoint()
    shares = pieces.groupBy("length", "share").agg(F.count("*").alias("n"))
    before = shares.select("length", "share", (F.sum("n").over(Window.partitionBy("length").orderBy("share")) - F.col("n")).alias("before"))
    counts = {r.length: r.n for r in shares.groupBy("length").agg(F.sum("n").alias("n")).collect()}  # capacity rows at most
    runs = best_fit_runs(counts, capacity)
    table = spark.createDataFrame(runs or [(0,) * 6], "length bigint, first_rank bigint, documents bigint, each bigint, first_sequence bigint, used bigint")
    by_length = table.groupBy("length").agg(F.array_sort(F.collect_list(F.struct("first_rank", "each", "first_sequence", "used"))).alias("runs"))
    within = F.row_number().over(Window.partitionBy("length", "share").orderBy("id", "piece", "ids_crc32"))
    ranked = pieces.withColumn("within", within).join(F.broadcast(before), ["length", "share"]).withColumn("rank", F.col("before") + F.col("within") - 1)
    placed = ranked.join(F.broadcast(by_length), "length").withColumn("run", F.expr("element_at(filter(runs, r -> r.first_rank <= rank), -1)"))
    step = F.col("rank") - F.col("run.first_rank")
    return placed.select(
        F.col("id").alias(id_col), "piece", "start", "length", "ids_crc32",
        (F.col("run.first_sequence") + F.floor(step / F.col("run.each"))).alias("sequence_id"),
        (F.col("run.used") + step % F.col("run.each") * F.col("length")).alias("offset"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in sequences of 1024 tokens, with the vocabulary in the folder TOKENIZER_DIR."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), tokenizer)
