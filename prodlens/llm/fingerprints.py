"""Document fingerprints that tell how much two versions differ: invertible Bloom lookup tables.

A text is cut into paragraphs, and long paragraphs further at places that their own words choose, so an
edit changes only the pieces it touches. Each piece's digest goes into three cells of a table of counts and
sums, whose size follows the number of pieces. Subtracting two tables cancels what both texts hold, and peeling
the cells that keep a single digest recovers the pieces that differ. Where two stored tables are too small for
that, their counts still give an estimate, and larger tables are built while the texts are at hand.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prodlens.llm.hashing import Words, mix, segment_hashes, word_chunks

LEAST, MOST = 8, 64  # cells in each of the three parts of a stored table
_CELL = [("count", "<i4"), ("total", "<u8"), ("check", "<u4")]
_PLACE = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)]


def piece_digests(part: Words) -> tuple[np.ndarray, np.ndarray]:
    """(document, digest) of all pieces; the nth copy of a piece in a document has a digest of its own."""
    lines = np.zeros(len(part.data) + 1, np.int64)
    np.cumsum(part.data == 10, out=lines[1:])
    cut = np.zeros(len(part.starts), bool)
    cut[1:] = (part.hashes()[:-1] % np.uint64(8) == 0) | (lines[part.starts[1:]] > lines[part.ends[:-1]])
    at = np.union1d(part.offsets[:-1][np.diff(part.offsets) > 0], part.starts[cut])
    doc = np.searchsorted(part.offsets, at, "right") - 1
    digest = segment_hashes(part.data.astype(np.uint64) + np.uint64(1), at, np.append(at[1:], len(part.data)))
    order = np.lexsort((digest, doc))
    doc, digest = doc[order], digest[order]
    first = np.ones(len(doc), bool)
    first[1:] = (doc[1:] != doc[:-1]) | (digest[1:] != digest[:-1])
    heads = np.flatnonzero(first)
    copy = np.arange(len(doc)) - np.repeat(heads, np.diff(np.append(heads, len(doc))))
    return doc, mix(digest + copy.astype(np.uint64) * _PLACE[0])


@dataclass
class Tables:
    """A table for each text, one after the other; ``thirds`` has the cells in each part of each table."""

    thirds: np.ndarray
    count: np.ndarray
    total: np.ndarray
    check: np.ndarray

    @classmethod
    def empty(cls, thirds: np.ndarray) -> Tables:
        n = int(3 * thirds.sum())
        return cls(thirds, np.zeros(n, np.int64), np.zeros(n, np.uint64), np.zeros(n, np.uint32))

    @property
    def starts(self) -> np.ndarray:
        return np.cumsum(3 * self.thirds) - 3 * self.thirds

    @property
    def owner(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.thirds)), 3 * self.thirds)

    def add(self, doc: np.ndarray, digest: np.ndarray, sign: np.ndarray) -> np.ndarray:
        """Adds digests to the tables of their texts, or takes them off; returns the cells touched."""
        size, start = self.thirds[doc], self.starts[doc]
        check = mix(digest ^ _PLACE[1]).astype(np.uint32) * sign.astype(np.uint32)
        cells = [start + i * size + (mix(digest ^ p) % size.astype(np.uint64)).astype(np.int64) for i, p in enumerate(_PLACE)]
        for at in cells:
            np.add.at(self.count, at, sign)
            np.add.at(self.total, at, digest * sign.view(np.uint64))
            np.add.at(self.check, at, check)
        return np.unique(np.concatenate(cells))

    def folded(self, thirds: np.ndarray) -> Tables:
        """The same tables with fewer cells; each size must divide the one before."""
        if np.array_equal(thirds, self.thirds):
            return self
        out, owner = Tables.empty(thirds), self.owner
        place = np.arange(len(owner)) - self.starts[owner]
        at = out.starts[owner] + place // self.thirds[owner] * thirds[owner] + place % thirds[owner]
        for mine, sums in ((self.count, out.count), (self.total, out.total), (self.check, out.check)):
            np.add.at(sums, at, mine)
        return out

    def peel(self) -> tuple[np.ndarray, np.ndarray]:
        """Takes out all digests that can be recovered: their number by text, and whether these were all."""
        found, owner, look = np.zeros(len(self.thirds), np.int64), self.owner, np.arange(len(self.count))
        while len(look):
            single = look[np.abs(self.count[look]) == 1]
            sign = self.count[single]
            key = self.total[single] * sign.view(np.uint64)
            pure = mix(key ^ _PLACE[1]).astype(np.uint32) * sign.astype(np.uint32) == self.check[single]
            single, sign, key = single[pure], sign[pure], key[pure]
            _, once = np.unique(key + owner[single].astype(np.uint64) * _PLACE[2], return_index=True)  # a digest can be alone in several cells
            who, sign, key = owner[single[once]], sign[once], key[once]
            found += np.bincount(who, minlength=len(found))
            look = self.add(who, key, -sign)
        return found, np.bincount(owner[(self.count != 0) | (self.total != 0)], minlength=len(found)) == 0

    def texts(self) -> list[str]:
        """Each table in base64."""
        cells = np.zeros(len(self.count), _CELL)
        cells["count"], cells["total"], cells["check"] = self.count, self.total, self.check
        return [base64.b64encode(cells[a : a + 3 * n].tobytes()).decode() for a, n in zip(self.starts.tolist(), self.thirds.tolist())]

    @classmethod
    def read(cls, texts: list[str]) -> Tables:
        raw = [base64.b64decode(x) for x in texts]
        cells = np.frombuffer(b"".join(raw), _CELL)
        thirds = np.array([len(x) for x in raw], np.int64) // (3 * cells.itemsize)
        return cls(thirds, cells["count"].astype(np.int64), cells["total"].copy(), cells["check"].copy())


def all_pieces(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(row, digest) of all pieces of a column of texts."""
    parts = [(part.first + doc, digest) for part in word_chunks(texts) for doc, digest in [piece_digests(part)]]
    return tuple(map(np.concatenate, zip(*parts))) if parts else (np.zeros(0, np.int64), np.zeros(0, np.uint64))


def stored_tables(doc: np.ndarray, digest: np.ndarray, n: int) -> Tables:
    """The tables to store for ``n`` texts: powers of two of cells, so that two of them can be compared."""
    wanted = np.clip(np.bincount(doc, minlength=n) * 0.4, LEAST, MOST)
    tables = Tables.empty(2 ** np.ceil(np.log2(wanted)).astype(np.int64))
    tables.add(doc, digest, np.ones(len(doc), np.int64))
    return tables


def table_likeness(left: Tables, right: Tables) -> tuple[np.ndarray, np.ndarray]:
    """Share of pieces that two texts have in common, by their tables alone, and whether it is exact.

    Tables that can't be peeled give an estimate: each piece on one side only adds about one to the squared
    counts of each part.
    """
    thirds = np.minimum(left.thirds, right.thirds)
    left, right = left.folded(thirds), right.folded(thirds)
    apart = Tables(thirds, left.count - right.count, left.total - right.total, left.check - right.check)
    by_text = lambda values: np.bincount(apart.owner, values, len(thirds)) / 3
    pieces, net, squares = by_text(left.count + right.count), by_text(apart.count), by_text(apart.count**2)
    estimate = np.clip((squares - net**2 / thirds) * thirds / (thirds - 1), np.abs(net), pieces)
    found, exact = apart.peel()
    return 1 - np.where(exact, found, estimate) / np.maximum(pieces, 1), exact


def piece_likeness(left: tuple[np.ndarray, np.ndarray], right: tuple[np.ndarray, np.ndarray], rows: np.ndarray, n: int) -> np.ndarray:
    """Exact likeness of the texts in ``rows`` by tables as large as their pieces need, doubled until they can be peeled."""
    doc, digest = (np.concatenate(x) for x in zip(left, right))
    sign = np.repeat([1, -1], [len(left[0]), len(right[0])])
    pieces, differ = np.bincount(doc, minlength=n), np.zeros(n, np.int64)
    open_, thirds = rows, pieces // 2 + LEAST
    while len(open_):
        number = np.full(n, -1)
        number[open_] = np.arange(len(open_))
        mine = number[doc] >= 0
        doc, digest, sign = doc[mine], digest[mine], sign[mine]
        apart = Tables.empty(thirds[open_])
        apart.add(number[doc], digest, sign)
        found, whole = apart.peel()
        differ[open_[whole]] = found[whole]
        open_ = open_[~whole]
        thirds[open_] *= 2
    return 1 - differ[rows] / np.maximum(pieces[rows], 1)


def fingerprint_likeness(left: str | Column, right: str | Column) -> Column:
    """Likeness (0 to 1) of two texts of which only the fingerprints are left; null if one is null.

    Exact where the tables can be peeled, else an estimate from their counts.
    """
    def run(a: pd.Series, b: pd.Series) -> pd.Series:
        known = a.notna() & b.notna()
        out = pd.Series(np.nan, a.index).astype(object).where(known, None)
        if known.any():
            out[known] = table_likeness(Tables.read(a[known].tolist()), Tables.read(b[known].tolist()))[0]
        return out

    return F.pandas_udf(run, "double")(left, right)


def _versions(names: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, n = batch.num_columns - 1 - len(names), batch.num_rows
            pieces = all_pieces(batch.column(kept))
            tables = stored_tables(*pieces, n)
            columns = {"fingerprint": pa.array(tables.texts(), pa.string())}
            for name, other in zip(names, batch.columns[kept + 1 :]):
                theirs = all_pieces(other)
                other_tables = stored_tables(*theirs, n)
                near, exact = table_likeness(tables, other_tables)
                near[~exact] = piece_likeness(pieces, theirs, np.flatnonzero(~exact), n)
                columns[f"{name}_fingerprint"] = pa.array(other_tables.texts(), pa.string())
                columns[f"near_{name}"] = pa.array(near, pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns[:kept], *columns.values()], names=[*batch.schema.names[:kept], *columns])

    return run


def compare_versions(rows: DataFrame, text_col: str, others: dict[str, str]) -> DataFrame:
    """Fingerprints of a text and of other versions of it, with the exact likeness of each to the text.

    ``others`` maps a name to the column with that version. The text columns give way to fingerprint,
    <name>_fingerprint and near_<name>; all other columns stay, unless they have such a name. Null counts
    as an empty text. Two empty texts are alike (1), an empty and another one are not (0).
    """
    made = {"fingerprint", *(f"{x}_fingerprint" for x in others), *(f"near_{x}" for x in others)}
    kept = [c for c in rows.columns if c not in {text_col, *others.values()} | made]
    schema = [f"`{c}` {rows.schema[c].dataType.simpleString()}" for c in kept] + ["fingerprint string"] + [f"`{x}_fingerprint` string, `near_{x}` double" for x in others]
    return rows.select(*kept, text_col, *others.values()).mapInArrow(_versions(list(others)), ", ".join(schema))
