"""Finds personal data by exact patterns, and by a character tagger for what the patterns miss.

The patterns find e-mail and IP addresses, card numbers and phone numbers with a country code. The tagger is
a bidirectional LSTM with CRF transitions. It reads overlapping windows, and each character takes its tag from
the window that has it nearest the middle. It adds phone numbers without a country code, cards beside other digits and
spelled-out addresses such as "name [at] site.org". Every such form holds a digit or an "@" or "[at]"-like sign, so
only windows around those are read. An address that runs out of them is followed to its ends.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
WINDOW, STRIDE = 64, 32
HIDDEN, EXAMPLES, PASSES = 16, 2000, 10
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_AT = r"(?:@|[\[(][Aa][Tt][\])])"
_SIGN, _SIGNS = re.compile(_AT), re.compile(rf"[0-9]|{_AT}")
_SITE = re.compile(r"\s?[\w-]+(?:\.[\w-]+)+")
_CLASSES = {c: i for i, c in enumerate("@.-+()[]_%:/=,#\n ", 4)}  # 0: letter, 1: capital, 2: digit, 3: any other
N_CLASSES = 4 + len(_CLASSES)


def luhn(digits: str) -> bool:
    """The check sum of card numbers."""
    twice = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(twice) + sum(map(int, digits[::-2]))) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def valid(kind: str, text: str) -> bool:
    digits = _digits(text)
    if kind == "ip":
        return all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in text.split("."))
    if kind == "card":
        return 13 <= len(digits) <= 19 and luhn(digits)
    return kind == "email" or 9 <= len(digits) <= 15


def _emails(text: str) -> Iterator[tuple[int, int]]:
    end = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        found = _DOMAIN.match(text, at + 1) if start < at else None
        if found:
            end = found.end()
            yield start, end
        at = text.find("@", max(at + 1, end))


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) in code points of what the patterns find, leftmost first within a kind."""
    spans = [(0, *span) for span in _emails(text)]
    for kind, pattern in ((1, _IP), (2, _CARD), (3, _PHONE)):
        spans += [(kind, *m.span()) for m in pattern.finditer(text) if valid(KINDS[kind], m[0])]
    return spans


def char_classes(text: str) -> np.ndarray:
    return np.array([_CLASSES[c] if c in _CLASSES else 2 if "0" <= c <= "9" else 1 if c.isupper() else 0 if c.isalpha() else 3 for c in text], np.int8)


def made_up_examples(number: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Character classes and tags (0: none, else kind + 1) of windows with invented data and look-alikes."""
    rng = np.random.default_rng(seed)
    pick = lambda options: options[rng.integers(len(options))]
    some = lambda n: "".join(map(str, rng.integers(0, 10, n)))
    word = lambda: "".join(pick("aeionrstlhdéüñ") for _ in range(rng.integers(1, 11)))

    def card() -> str:
        body = "4" + some(14)
        body += next(d for d in "0123456789" if luhn(body + d))
        return pick([" ", "-", ""]).join(body[i : i + 4] for i in range(0, 16, 4))

    site = lambda: f"{word()}{pick(['', some(1)])}.{pick(['example.com', 'org', 'net', 'co.uk'])}"
    name = lambda: f"{word()}{pick(['.', '_', '', '-'])}{pick([word(), some(2)])}"
    data = [
        (1, lambda: f"{name()}@{site()}"), (1, lambda: f"{name()}{pick([' [at] ', ' (at) ', '[at]', '(at)'])}{site()}"), (2, lambda: ".".join(str(x) for x in rng.integers(0, 256, 4))), (3, card),
        (4, lambda: f"+{rng.integers(1, 99)}{pick([' ', '-', ' (', ' '])}{some(3)}{pick([') ', ' ', '-'])}{some(3)}{pick(['-', ' '])}{some(4)}"),
        (4, lambda: f"{pick(['({}) ', '{}-', '{} '])}".format(some(3)) + f"{some(3)}-{some(4)}"),
        (0, lambda: f"{pick(['password', 'token', 'id', 'key'])}{pick(['=', ' = ', ': '])}{''.join(pick('0123456789abcdef') for _ in range(rng.integers(12, 28)))}"),
        (0, lambda: f"20{some(2)}-{some(2)}-{some(2)}"), (0, lambda: some(rng.integers(1, 9))), (0, lambda: f"{some(2)}.{some(2)}"), (0, lambda: f"{some(2)}:{some(2)}"), (0, lambda: f"@{word()}"),
        (0, lambda: "".join(pick("ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789") for _ in range(20))), (0, lambda: f"v{some(1)}.{some(1)}.{some(2)}"), (0, lambda: f"{some(1)},{some(3)}.{some(2)}"),
    ]
    classes, tags = np.zeros((number, WINDOW), np.int8), np.zeros((number, WINDOW), np.int8)
    for row in range(number):
        text, tag = "", []
        while len(text) < 2 * WINDOW:
            kind, make = pick(data) if rng.random() < 0.25 else (0, word)
            part = make()
            text, tag = text + part, tag + [kind] * len(part)
            gap = pick([" ", " ", " ", ", ", ". ", "\n"])
            text, tag = text + gap, tag + [0] * len(gap)
        cut = rng.integers(0, WINDOW)
        classes[row], tags[row] = char_classes(text[cut : cut + WINDOW]), tag[cut : cut + WINDOW]
    return classes, tags


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class Tagger:
    """Bidirectional LSTM over character classes with CRF transitions between tags."""

    def __init__(self, hidden: int = HIDDEN, tags: int = len(KINDS) + 1, seed: int = 3) -> None:
        rng = np.random.default_rng(seed)
        normal = lambda *shape: (rng.normal(size=shape) * 0.2).astype(np.float32)
        self.hidden = hidden
        self.weights = {"in0": normal(N_CLASSES, 4 * hidden), "in1": normal(N_CLASSES, 4 * hidden), "back0": normal(hidden, 4 * hidden), "back1": normal(hidden, 4 * hidden),
                        "out": normal(2 * hidden, tags), "level": np.zeros(tags, np.float32), "next": np.zeros((tags, tags), np.float32)}

    def _run(self, classes: np.ndarray, way: int) -> tuple[np.ndarray, list]:
        """Outputs (time, row, hidden) in reading order, and what the backward pass needs."""
        given, back, h = self.weights[f"in{way}"], self.weights[f"back{way}"], self.hidden
        out = cell = np.zeros((len(classes), h), np.float32)
        outs, kept = [], []
        for t in range(classes.shape[1]):
            gates = given[classes[:, t]] + out @ back
            gates[:, : 3 * h] = _sigmoid(gates[:, : 3 * h])
            gates[:, 3 * h :] = np.tanh(gates[:, 3 * h :])
            before, last = cell, out
            cell = gates[:, h : 2 * h] * cell + gates[:, :h] * gates[:, 3 * h :]
            bent = np.tanh(cell)
            out = gates[:, 2 * h : 3 * h] * bent
            outs.append(out)
            kept.append((gates, before, last, bent))
        return np.stack(outs), kept

    def emissions(self, classes: np.ndarray) -> tuple[np.ndarray, tuple]:
        """Tag scores (time, row, tag)."""
        (ahead, one), (behind, two) = self._run(classes, 0), self._run(classes[:, ::-1], 1)
        both = np.concatenate([ahead, behind[::-1]], axis=2)
        return both @ self.weights["out"] + self.weights["level"], (both, one, two)

    def decode(self, classes: np.ndarray) -> np.ndarray:
        """The best tag sequence of every window."""
        scores, _ = self.emissions(classes)
        best, came = scores[0], []
        for now in scores[1:]:
            paths = best[:, :, None] + self.weights["next"]
            came.append(paths.argmax(axis=1))
            best = paths.max(axis=1) + now
        tags = [best.argmax(axis=1)]
        for step in reversed(came):
            tags.append(step[np.arange(len(step)), tags[-1]])
        return np.stack(tags[::-1], axis=1)

    def gradients(self, classes: np.ndarray, tags: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean negative log-likelihood of the tag sequences."""
        scores, (both, one, two) = self.emissions(classes)
        steps, rows, n = scores.shape
        trans, logsum = self.weights["next"], lambda x, axis: np.log(np.exp(x - (m := x.max(axis=axis, keepdims=True))).sum(axis=axis)) + m.squeeze(axis)
        ahead, behind = [scores[0]], [np.zeros((rows, n), np.float32)]
        for now in scores[1:]:
            ahead.append(logsum(ahead[-1][:, :, None] + trans, 1) + now)
        for now in scores[:0:-1]:
            behind.append(logsum(trans + (now + behind[-1])[:, None, :], 2))
        ahead, behind = np.stack(ahead), np.stack(behind[::-1])
        whole = logsum(ahead[-1], 1)[:, None]
        error = np.exp(ahead + behind - whole)
        pairs = np.exp(ahead[:-1, :, :, None] + trans + (scores[1:] + behind[1:])[:, :, None, :] - whole[:, :, None]).sum(axis=(0, 1))
        np.subtract.at(pairs, (tags[:, :-1].ravel(), tags[:, 1:].ravel()), 1)
        error[np.arange(steps)[:, None], np.arange(rows), tags.T] -= 1
        error /= rows
        out = {"next": pairs / rows, "level": error.sum(axis=(0, 1)), "out": np.tensordot(both, error, ((0, 1), (0, 1)))}
        down, h = error @ self.weights["out"].T, self.hidden
        for way, kept, part, read in ((0, one, down[:, :, :h], classes), (1, two, down[::-1, :, h:], classes[:, ::-1])):
            given, back = np.zeros_like(self.weights[f"in{way}"]), np.zeros_like(self.weights[f"back{way}"])
            d_out = d_cell = np.zeros((rows, h), np.float32)
            for t in range(steps - 1, -1, -1):
                gates, before, last, bent = kept[t]
                let, keep, show, new = (gates[:, i * h : (i + 1) * h] for i in range(4))
                d_out = d_out + part[t]
                d_cell = d_cell + d_out * show * (1 - bent * bent)
                slope = np.concatenate([d_cell * new * let * (1 - let), d_cell * before * keep * (1 - keep), d_out * bent * show * (1 - show), d_cell * let * (1 - new * new)], axis=1)
                back += last.T @ slope
                np.add.at(given, read[:, t], slope)
                d_out, d_cell = slope @ self.weights[f"back{way}"].T, d_cell * keep
            out[f"in{way}"], out[f"back{way}"] = given, back
        return out

    def train(self, classes: np.ndarray, tags: np.ndarray, passes: int, batch: int = 100, rate: float = 0.015, seed: int = 5) -> Tagger:
        """Adam over shuffled batches, with a falling rate."""
        rng, step = np.random.default_rng(seed), 0
        mean, square = ({k: np.zeros_like(w) for k, w in self.weights.items()} for _ in range(2))
        for turn in range(passes):
            for rows in np.split(order := rng.permutation(len(classes)), range(batch, len(order), batch)):
                step += 1
                for k, g in self.gradients(classes[rows], tags[rows]).items():
                    g = np.clip(g, -5, 5)
                    mean[k] = 0.9 * mean[k] + 0.1 * g
                    square[k] = 0.99 * square[k] + 0.01 * g * g
                    self.weights[k] = (self.weights[k] - rate * (1 - turn / passes) * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-6)).astype(np.float32)
        return self


@cache
def trained_tagger() -> Tagger:
    """The tagger fitted on invented windows; the same on every machine and for every input."""
    return Tagger().train(*made_up_examples(EXAMPLES, 11), PASSES)


def _windows(text: str) -> list[int]:
    """Starts of the windows around all signs of personal data, and of their neighbours."""
    near = {(m.start() - STRIDE // 2) // STRIDE for m in _SIGNS.finditer(text)}
    return sorted({max(0, n + d) * STRIDE for n in near for d in (-1, 0, 1) if (n + d) * STRIDE < len(text)})


def _whole_address(text: str, start: int, end: int) -> tuple[int, int]:
    """The span, widened to the whole name and site on both sides of the "@" or "[at]" in it."""
    sign = _SIGN.search(text, start, end)
    if not sign:
        return start, end
    first = sign.start() - (sign.start() > 0 and text[sign.start() - 1].isspace())
    while first > 0 and (text[first - 1].isalnum() or text[first - 1] in "_.%+-"):
        first -= 1
    site = _SITE.match(text, sign.end())
    return min(start, first), max(end, site.end() if site else end)


def tagged_spans(texts: list[str], tagger: Tagger) -> list[list[tuple[int, int, int]]]:
    """(kind, start, end) that the tagger finds in each text, checked like the patterns' own."""
    starts = [(i, s) for i, text in enumerate(texts) for s in _windows(text)]
    plain = [_SIGN.sub(lambda sign: sign[0].lower(), text) for text in texts]  # the tagger knows "[at]", not "[AT]"
    out: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    middle: dict[int, list[tuple[int, np.ndarray]]] = {}
    for at in range(0, len(starts), 2048):
        some = starts[at : at + 2048]
        classes = np.stack([char_classes(plain[i][s : s + WINDOW].ljust(WINDOW)) for i, s in some])
        for (i, s), tags in zip(some, tagger.decode(classes)):
            low = 0 if s == 0 else (WINDOW - STRIDE) // 2
            middle.setdefault(i, []).append((s + low, tags[low : WINDOW if s + WINDOW >= len(texts[i]) else (WINDOW + STRIDE) // 2]))
    for i, parts in middle.items():
        place = np.concatenate([np.arange(s, s + len(tags)) for s, tags in parts])
        tags = np.concatenate([tags for _, tags in parts])
        place, first = np.unique(place, return_index=True)
        tags = tags[first]
        cuts = np.flatnonzero((np.diff(tags) != 0) | (np.diff(place) != 1)) + 1
        for run in np.split(np.arange(len(tags)), cuts):
            if len(run) and tags[run[0]]:
                start, end = int(place[run[0]]), min(int(place[run[-1]]) + 1, len(texts[i]))
                if tags[run[0]] == 1:
                    start, end = _whole_address(texts[i], start, end)
                while start < end and texts[i][start] in " ,.;:\n-":
                    start += 1
                while start < end and texts[i][end - 1] in " ,.;:\n-(":
                    end -= 1
                if _plausible(int(tags[run[0]]) - 1, texts[i], start, end):
                    out[i].append((int(tags[run[0]]) - 1, start, end))
    return out


_SHAPES = (re.compile(rf"[\w.%+-]+\s?{_AT}{_SITE.pattern}"), re.compile(r"[0-9]+(?:\.[0-9]+){3}"), _CARD, re.compile(r"\+?\(?[0-9][\x20().0-9-]+[0-9]"))


def _plausible(kind: int, text: str, start: int, end: int) -> bool:
    """Whole tokens of the right shape; tags that stop within a word or number are no finding."""
    edge = lambda i: 0 <= i < len(text) and text[i].isalnum()
    return bool(_SHAPES[kind].fullmatch(text, start, end)) and valid(KINDS[kind], text[start:end]) and not edge(start - 1) and not edge(end)


def personal_spans(texts: list[str], tagger: Tagger) -> list[tuple[list[tuple[int, int, int]], list[tuple[int, int, int]]]]:
    """Per text: the patterns' spans, and these with the tagger's spans that touch none of them."""
    marked = [i for i, text in enumerate(texts) if _SIGNS.search(text)]
    out = [([], []) for _ in texts]
    for i, added in zip(marked, tagged_spans([texts[i] for i in marked], tagger)):
        base = pattern_spans(texts[i])
        taken = sorted((s, e) for _, s, e in base)
        free = [x for x in added if not _touches(taken, x[1], x[2])]
        out[i] = (base, sorted(base + free))
    return out


def _touches(taken: list[tuple[int, int]], start: int, end: int) -> bool:
    at = bisect_left(taken, (end,))
    return any(e > start for _, e in taken[max(0, at - len(KINDS)) : at])


def redacted(text: str, spans: list[tuple[int, int, int]]) -> str:
    """The text with <kind> in place of each span; of overlapping spans the first names the whole."""
    out, at = [], 0
    for start, end, kind in sorted((s, e, k) for k, s, e in spans):
        if start >= at:
            out += [text[at:start], f"<{KINDS[kind]}>"]
        at = max(at, end)
    return "".join([*out, text[at:]])


_SPAN = "array<struct<kind:string,start:int,end:int>>"


def _found(tagger: Tagger, redact: bool):
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
    named = lambda spans: [{"kind": KINDS[k], "start": s, "end": e} for k, s, e in spans]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                batch = whole.slice(at, 500)
                column = batch.column(batch.num_columns - 1)
                texts = [x or "" for x in column.to_pylist()]
                spans = personal_spans(texts, tagger)
                if redact:
                    made = {"text": pa.array([None if x is None else redacted(x, both) if both else x for x, (_, both) in zip(column.to_pylist(), spans)], pa.string())}
                else:
                    made = {"patterns": pa.array([named(x) for x, _ in spans], kind), "spans": pa.array([named(x) for _, x in spans], kind)}
                yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *made.values()], names=[*batch.schema.names[:-1], *made])

    return run


def _columns(docs: DataFrame, names: list[str]) -> str:
    return "".join(f"`{c}` {docs.schema[c].dataType.simpleString()}, " for c in names)


def find_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` without the text, with ``patterns`` and ``spans``: arrays of kind, start and end.

    Positions count code points from 0, and end is exclusive. ``spans`` holds all findings, ``patterns``
    those of the exact patterns. A null or empty text has none. Columns named patterns or spans are replaced.
    """
    kept = [c for c in docs.columns if c not in (text_col, "patterns", "spans")]
    return docs.select(*kept, text_col).mapInArrow(_found(trained_tagger(), False), _columns(docs, kept) + f"patterns {_SPAN}, spans {_SPAN}")


def redact_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with <email>, <ip>, <card> or <phone> in place of each finding; null texts stay null."""
    kept = [c for c in docs.columns if c != text_col]
    done = docs.select(*kept, text_col).mapInArrow(_found(trained_tagger(), True), _columns(docs, kept) + "text string")
    return done.withColumnRenamed("text", text_col).select(docs.columns)


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind, all spans, and a digest of the patterns' spans."""
    found = find_personal_data(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))
    joined = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    number = lambda kind: F.size(F.filter("patterns", lambda x: x["kind"] == kind)).cast("bigint")
    return found.select("doc_id", *[number(k).alias(f"n_{k}") for k in KINDS], F.sha2(joined("patterns"), 256).alias("base_sha256"), joined("spans").alias("spans"))
