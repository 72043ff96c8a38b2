"""Byte-level BPE encoding and decoding of whole texts, as recursive DuckDB queries inside each partition.

A vocabulary is a table of merges: two neighbouring tokens and the token that they make. Every word starts as one
row for each byte. A recursive query joins neighbours to the merges, picks each word's leftmost pair of lowest rank,
contracts it and goes on until no pair of the word can be merged. Ids are turned back into text by joining
the tokens to the vocabulary and gluing them together in order.

Texts repeat their words, so each distinct word of a few megabytes of text goes through the queries once. A text is cut
into words before every space that something visible follows; the split pattern never looks across such a place.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from prodlens.llm.hashing import string_buffers

#: Where words are split before merging: contractions, then letters, digits, signs and white space.
SPLITS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"""
CHUNK_BYTES = 4 << 20
WORDS_KEPT = 200_000  # some 40 MB
LETTERS_AT_ONCE = 150_000
LONG_WORD = 256

# A byte that can follow a space as the first of a word; the first bytes of signs that may be white space are left out.
_VISIBLE = np.ones(256, bool)
_VISIBLE[[9, 10, 11, 12, 13, 28, 29, 30, 31, 32, 0xC2, 0xE1, 0xE2, 0xE3]] = False

MERGES = """
CREATE TABLE merges AS
WITH hexed AS MATERIALIZED (SELECT id, hex(token) AS token FROM vocabulary)
SELECT l.id AS id, r.id AS next_id, whole.id AS merged
FROM (SELECT id, token, unnest(range(2, length(token), 2)) AS cut FROM hexed) whole
JOIN hexed l ON l.token = whole.token[:cut]
JOIN hexed r ON r.token = whole.token[cut + 1:]
"""

# A row of tokens is a token of a word, with the place and id of the one after it. The second token of a merged pair
# becomes the new token and the first one goes. A word is done when none of its pairs can be merged.
ENCODE = """
WITH RECURSIVE tokens AS (
  SELECT word, place, id, lead(place) OVER following AS next_place, lead(id) OVER following AS next_id, false AS done
  FROM letters JOIN alphabet USING (letter)
  WINDOW following AS (PARTITION BY word ORDER BY place)
  UNION ALL ({step})
)
SELECT word, id FROM tokens WHERE done ORDER BY word, place
"""

ONE_PAIR = """
WITH best AS (
  SELECT word, min(merged::BIGINT << 32 | place) AS pair, arg_min(next_place, merged::BIGINT << 32 | place) AS right_place
  FROM tokens JOIN merges USING (id, next_id) WHERE NOT done GROUP BY word),
chosen AS (SELECT word, (pair & 4294967295)::INT AS left_place, right_place, (pair >> 32)::INT AS merged FROM best)
SELECT word, place, CASE WHEN place = right_place THEN merged ELSE id END,
       CASE WHEN next_place = left_place THEN right_place ELSE next_place END,
       CASE WHEN next_place = left_place THEN merged ELSE next_id END, right_place IS NULL
FROM tokens LEFT JOIN chosen USING (word) WHERE NOT done AND place IS DISTINCT FROM left_place
"""

# The same for long words, with all places of a word's lowest pair in one step. A pair of equal tokens can overlap the
# next one; of such a chain every other pair is taken, from the left.
ALL_PLACES = """
WITH pairs AS MATERIALIZED (
  SELECT word, place AS left_place, next_place AS right_place, merged, id = next_id AS twins
  FROM tokens JOIN merges USING (id, next_id) WHERE NOT done),
lowest AS MATERIALIZED (SELECT * FROM pairs JOIN (SELECT word, min(merged) AS merged FROM pairs GROUP BY word) USING (word, merged)),
numbered AS (
  SELECT *, row_number() OVER following AS nth, lag(right_place) OVER following IS DISTINCT FROM left_place AS starts
  FROM lowest WHERE twins WINDOW following AS (PARTITION BY word ORDER BY left_place)),
chained AS (SELECT *, nth - max(CASE WHEN starts THEN nth END) OVER (PARTITION BY word ORDER BY left_place) AS after_start FROM numbered),
chosen AS MATERIALIZED (
  SELECT word, left_place, right_place, merged FROM lowest WHERE NOT twins
  UNION ALL SELECT word, left_place, right_place, merged FROM chained WHERE after_start % 2 = 0)
SELECT t.word, t.place, coalesce(r.merged, t.id), coalesce(n.right_place, t.next_place), coalesce(n.merged, t.next_id), c.word IS NULL
FROM tokens t LEFT JOIN (SELECT DISTINCT word FROM chosen) c ON t.word = c.word
LEFT JOIN chosen r ON t.word = r.word AND t.place = r.right_place
LEFT JOIN chosen n ON t.word = n.word AND t.next_place = n.left_place
WHERE NOT t.done AND NOT EXISTS (SELECT 1 FROM chosen l WHERE t.word = l.word AND t.place = l.left_place)
"""

# One text for each block of tokens; where its words begin follows from the lengths of the tokens.
DECODE = """
SELECT unhex(string_agg(hex(token), '' ORDER BY place)) AS text
FROM ids LEFT JOIN vocabulary USING (id) GROUP BY place // 65536 ORDER BY place // 65536
"""


def _slices(offsets: np.ndarray, data: np.ndarray | bytes, kind: pa.DataType) -> pa.Array:
    """The slices of ``data`` between successive ``offsets``, without a copy."""
    return pa.Array.from_buffers(kind, len(offsets) - 1, [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)])


def _cuts(ends: np.ndarray, inside: np.ndarray) -> np.ndarray:
    """All positions in ``ends`` and those where ``inside`` is true, sorted."""
    marked = np.append(inside, False)
    marked[ends] = True
    return np.flatnonzero(marked)


def _glued(parts: pa.Array, ends: np.ndarray) -> pa.Array:
    """Successive parts glued together up to each of the ``ends``."""
    _, offsets, data = parts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[: len(parts) + 1] if len(parts) else np.zeros(1, np.int64)
    return _slices(offsets[ends], data or b"", pa.large_binary()).cast(pa.binary())


class BytePairs:
    """One vocabulary: token ids of texts, and texts of token ids.

    ``ranks_file`` has a line for each token: the token in base64 and its rank, which is its id. It must hold all single
    bytes, and each longer token must arise from merges of lower rank, as in every trained vocabulary.
    """

    def __init__(self, ranks_file: str, splits: str = SPLITS) -> None:
        with open(ranks_file, "rb") as lines:
            self._whole = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}
        self._split = regex.compile(splits).findall
        self._known, self._older = {}, {}
        self._db = duckdb.connect(config={"threads": 1})
        vocabulary = pa.table({"id": pa.array(self._whole.values(), pa.int32()), "token": pa.array(self._whole, pa.binary())})
        self._db.register("given", vocabulary)
        self._db.execute("CREATE TABLE vocabulary AS SELECT * FROM given")
        self._db.execute("CREATE TABLE alphabet AS SELECT id, ('0x' || hex(token))::INT AS letter FROM vocabulary WHERE octet_length(token) = 1")
        self._db.execute(MERGES)
        self._spaced, self._sizes = np.zeros(top := max(self._whole.values()) + 2, bool), np.zeros(top, np.int64)
        for token, rank in self._whole.items():
            self._spaced[rank], self._sizes[rank] = token[:1] == b" ", len(token)

    def _merge(self, words: list[str], step: str) -> None:
        """Adds the ids of ``words`` to those known."""
        raw = [word.encode() for word in words]
        sizes = np.fromiter(map(len, raw), np.int64, len(raw))
        place = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        self._db.register("letters", pa.table({"word": np.repeat(np.arange(len(raw), dtype=np.int32), sizes), "place": place.astype(np.int32), "letter": np.frombuffer(b"".join(raw), np.uint8).astype(np.int32)}))
        found = self._db.sql(ENCODE.format(step=step)).to_arrow_table()
        ends = 4 * np.searchsorted(found["word"].to_numpy(), np.arange(1, len(raw) + 1))
        flat, first = found["id"].to_numpy().astype("<u4").tobytes(), 0
        for word, end in zip(words, ends.tolist()):
            self._known[word] = flat[first:end]
            first = end

    def _learn(self, words: set[str]) -> None:
        """Makes the ids of all ``words`` known. Those not used for long are forgotten."""
        if len(self._known) > WORDS_KEPT // 2:
            self._known, self._older = {}, self._known
        short, letters = [], 0
        for word in words - self._known.keys():
            ids = self._older.get(word)
            if ids is None and (rank := self._whole.get(word.encode())) is not None:
                ids = rank.to_bytes(4, "little")
            if ids is not None:
                self._known[word] = ids
            elif len(word) > LONG_WORD:
                self._merge([word], ALL_PLACES)
            else:
                short.append(word)
                letters += len(word)
                if letters > LETTERS_AT_ONCE:
                    self._merge(short, ONE_PAIR)
                    short, letters = [], 0
        if short:
            self._merge(short, ONE_PAIR)

    def _run_ids(self, runs: pa.Array) -> pa.Array:
        """Ids of each run of text."""
        words, ends = [], np.zeros(len(runs) + 1, np.int64)
        for i, run in enumerate(runs.to_numpy(zero_copy_only=False), 1):
            if run.isalpha() or run[:1] == " " and run[1:].isalpha():
                words.append(run)
            else:
                words += self._split(run)
            ends[i] = len(words)
        self._learn(set(words))
        ids = list(map(self._known.__getitem__, words))
        sizes = np.cumsum(np.fromiter(map(len, ids), np.int64, len(ids)))
        return _slices(np.append(0, sizes)[ends], b"".join(ids), pa.large_binary())

    def encode(self, texts: pa.Array) -> Iterator[pa.Array]:
        """Ids of each text as little-endian unsigned 32-bit integers, some megabytes of text at a time; null is empty."""
        data, offsets = string_buffers(texts)
        first, n = 0, len(offsets) - 1
        while first < n:
            last = min(n, max(first + 1, int(np.searchsorted(offsets, offsets[first] + CHUNK_BYTES, "right")) - 1))
            part, at = data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
            visible = np.append(_VISIBLE[part], False)
            visible[at] = False  # what follows the last space of a text is another text
            cuts = _cuts(at, (part == 32) & visible[1:])
            runs = _slices(cuts, part, pa.large_string()).dictionary_encode()
            yield _glued(self._run_ids(runs.dictionary).take(runs.indices), np.searchsorted(cuts, at))
            first = last

    def decode(self, ids: pa.Array) -> pa.Array:
        """Bytes of each list of ids in the form that ``encode`` gives; null is empty, and ids without a token give nothing."""
        ids = ids.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = ids.buffers()
        at = np.frombuffer(offsets, np.int64)[ids.offset : ids.offset + len(ids) + 1] if len(ids) else np.zeros(1, np.int64)
        flat = np.minimum(np.frombuffer(data or b"", "<u4", (at[-1] - at[0]) // 4, at[0]), len(self._sizes) - 1)
        at = (at - at[0]) // 4
        cuts = _cuts(at, self._spaced[flat])
        runs = _slices(4 * cuts, flat, pa.large_binary()).dictionary_encode()
        _, ends, data = runs.dictionary.buffers()
        distinct = np.frombuffer(data or b"", "<u4")
        self._db.register("ids", pa.table({"place": np.arange(len(distinct), dtype=np.int32), "id": distinct.astype(np.int32)}))
        text = b"".join(self._db.sql(DECODE).to_arrow_table()["text"].to_pylist())
        starts = np.append(0, np.cumsum(self._sizes[distinct]))[np.frombuffer(ends, np.int64)[: len(runs.dictionary) + 1] // 4]
        return _glued(_slices(starts, text, pa.large_binary()).take(runs.indices), np.searchsorted(cuts, at))


@lru_cache(maxsize=1)
def _loaded(ranks_file: str) -> BytePairs:
    """One vocabulary a worker, kept from task to task with the words it knows."""
    return BytePairs(ranks_file)


def encode_texts(docs: DataFrame, ranks_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: id and ids, the token ids of the whole text as little-endian unsigned 32-bit integers.

    Special tokens are ordinary text. Null and empty texts have no ids. Repeated rows and rows with a null id stay as they are;
    other columns are not read. An empty table gives an empty table. Executors read ``ranks_file`` themselves.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for ids in _loaded(ranks_file).encode(batch.column(1)):
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(done, len(ids)), ids], names=["id", "ids"])
                done += len(ids)

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(run, f"id {kind}, ids binary").withColumnRenamed("id", id_col)


def decode_ids(rows: DataFrame, ranks_file: str, ids_col: str = "ids", decoded_col: str = "decoded") -> DataFrame:
    """``rows`` with decoded, the bytes that the tokens in ``ids_col`` stand for; a column of that name is replaced.

    Bytes need not be valid UTF-8, as tokens can end inside a character. Null ids decode to no bytes.
    """
    rows = rows.drop(decoded_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            step = max(1, batch.num_rows * CHUNK_BYTES // max(1, batch.nbytes))
            for part in (batch.slice(at, step) for at in range(0, batch.num_rows, step)):
                decoded = _loaded(ranks_file).decode(part.column(part.schema.names.index(ids_col)))
                yield pa.RecordBatch.from_arrays([*part.columns, decoded], names=[*part.schema.names, decoded_col])

    return rows.mapInArrow(run, StructType([*rows.schema, StructField(decoded_col, BinaryType())]))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and digest of every document's token ids, and the digest of the text that the ids decode to.

    The vocabulary for many languages lies in the folder that TOKENIZER_DIR names.
    """
    ranks_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    encoded = encode_texts(spark.read.parquet(f"{data_dir}/documents.parquet"), ranks_file)
    return decode_ids(encoded, ranks_file).select(
        "doc_id", F.expr("octet_length(ids) div 4").cast("bigint").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
