"""Toxic passages as maximum-scoring segments of token log-odds.

Each word has log-odds of standing in a toxic text. Dirichlet priors shrink them towards those of
other words with the same first letters, and those towards the share of toxic texts, so an unseen form of a
known insult still counts. Only log-odds that are significant count. A linear scan finds all segments whose
score no longer or shorter one exceeds; these are the passages. An extreme-value law for those of clean texts says
how likely a text of that length shows such a passage by chance, and a logistic curve turns that into a probability.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

FIT_ROWS = 50_000  # labelled documents that a model is fitted on, at most
STEMS = (6, 5, 4)
PRIOR = 10.0
SURE = 3.5  # standard deviations by which log-odds must exceed those of any text
DRIFT = 0.5  # taken off for every word, so that a passage ends where nothing toxic follows
BY_CHANCE = 0.05  # a passage is toxic if fewer clean texts of that length have one like it
CACHED = 100_000
_WORD = re.compile(r"[^\W_]+")  # letters and digits of any script; texts are split in this way only


class _Scores(dict):
    """Score of each word as it is spelled, worked out once."""

    def __init__(self, lexicon: dict[str, float]) -> None:
        self.lexicon = lexicon

    def __missing__(self, word: str) -> float:
        bare = word.lower()
        score = next((self.lexicon[x] for x in (bare + "$", *(bare[:n] for n in STEMS)) if x in self.lexicon), 0.0) - DRIFT
        if len(self) >= CACHED:
            self.clear()
        self[word] = score
        return score


def passages(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """(first word, end, score) of all maximal scoring segments, in linear time (Ruzzo and Tompa)."""
    total = np.concatenate([[0.0], np.cumsum(scores)])
    found: list[tuple[int, int, float, float, int]] = []  # first, end, sums before and after, nearest earlier one that starts lower
    for at in np.flatnonzero(scores > 0).tolist():
        first, low, high, lower = at, float(total[at]), float(total[at + 1]), len(found) - 1
        while True:
            while lower >= 0 and found[lower][2] >= low:
                lower = found[lower][4]
            if lower < 0 or found[lower][3] >= high:
                break
            first, _, low, _, before = found[lower]
            del found[lower:]
            lower = before
        found.append((first, at + 1, low, high, lower))
    return [(first, end, high - low) for first, end, low, high, _ in found]


@dataclass
class ToxicityModel:
    """lexicon: log-odds by word (ending in $) or stem; chance: clean passages per word at score 0."""

    lexicon: dict[str, float]
    chance: float = 0.0
    curve: tuple[float, float] = (0.0, 0.0)
    _scores: _Scores | None = field(default=None, repr=False)

    def passages(self, text: str | None) -> tuple[int, list[tuple[int, int, float]]]:
        """Number of words, and all passages that score above zero."""
        self._scores = self._scores or _Scores(self.lexicon)
        words = _WORD.findall(text or "")
        return len(words), passages(np.fromiter(map(self._scores.__getitem__, words), float, len(words)))

    def surprise(self, words: int, best: float) -> float:
        """-log of the probability that a clean text has a passage of this score; 0 without one."""
        return -math.log(-math.expm1(-max(words * self.chance * math.exp(-best), 1e-20))) if best > 0 else 0.0

    def score(self, text: str | None) -> tuple[float, list[tuple[int, int, float]]]:
        """Probability that the text is toxic, and the passages (start, end, score) that a clean text would hardly have."""
        words, found = self.passages(text)
        slope, level = self.curve
        score = 1 / (1 + math.exp(-level - slope * self.surprise(words, max((x[2] for x in found), default=0.0))))
        toxic = [x for x in found if self.surprise(words, x[2]) > -math.log(BY_CHANCE)]
        places = [x.span() for x in _WORD.finditer(text)] if toxic else []
        return score, [(places[first][0], places[end - 1][1], best) for first, end, best in toxic]


def _logistic(x: np.ndarray, y: np.ndarray, n: np.ndarray) -> tuple[float, float]:
    """Slope and level fitted by Newton steps with a weak normal prior."""
    beta, design = np.zeros(2), np.stack([x, np.ones_like(x)], axis=1)
    for _ in range(50):
        p = 1 / (1 + np.exp(-design @ beta))
        step = np.linalg.solve(design.T @ (design * (n * p * (1 - p))[:, None]) + 0.01 * np.eye(2), design.T @ (n * (y - p)) - 0.01 * beta)
        beta = beta + np.clip(step, -2, 2)
    return float(beta[0]), float(beta[1])


def _telling(counts: DataFrame, share: float) -> DataFrame:
    """(node, odds) of the words (ending in $) and stems that surely stand in toxic texts more often than any text.

    ``counts`` has the toxic texts and all texts of each word. The prior of a word comes from the other words of
    its stems, longest stem first, and at last from ``share``. So no text counts twice for one word.
    """
    sizes = sorted(STEMS)
    for i, size in enumerate(sizes):  # the shortest stem deals out the words for all windows
        stem = Window.partitionBy(*[f"stem{x}" for x in sizes[: i + 1]])
        counts = counts.withColumn(f"stem{size}", F.substring("word", 1, size))
        counts = counts.withColumn(f"toxic{size}", F.sum("toxic").over(stem)).withColumn(f"n{size}", F.sum("n").over(stem))
    # A word shorter than a stem is alone in it, and leaves the prior as it is.
    levels = [(F.when(F.length("word") >= x, F.col(f"stem{x}")), F.col(f"toxic{x}"), F.col(f"n{x}")) for x in sizes]
    levels.append((F.concat("word", F.lit("$")), F.col("toxic"), F.col("n")))
    above, nodes = F.lit(share), []
    for i, (name, k, m) in enumerate(levels):
        likely = (k + PRIOR * above) / (m + PRIOR)
        odds = F.log(likely / (1 - likely)) - math.log(share / (1 - share))
        spread = F.sqrt(1 / (k + PRIOR * above) + 1 / (m - k + PRIOR * (1 - above)))
        nodes.append(F.struct(name.alias("node"), odds.alias("odds"), (odds - SURE * spread > DRIFT).alias("sure")))
        if name is not levels[-1][0]:
            _, inner_k, inner_m = levels[i + 1]
            counts = counts.withColumn(f"above{i}", (k - inner_k + PRIOR * above) / (m - inner_m + PRIOR))
            above = F.col(f"above{i}")
    return counts.select(F.explode(F.array(*nodes)).alias("found")).where("found.sure and found.node is not null").select("found.node", "found.odds").distinct()


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic", rows: int = FIT_ROWS) -> ToxicityModel:
    """A model of ``labels`` (id, 0 or 1) on at most ``rows`` labelled documents, chosen by a hash of the id.

    Rows without id or label teach nothing; of several labels for an id the largest holds. Without any
    toxic or any clean example the model gives every text the share of toxic labels (1/2 with no labels).
    """
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("toxic")).where("id is not null and toxic is not null").groupBy("id").agg(F.max("toxic").alias("toxic"))
    known = known.orderBy(F.xxhash64("id"), "id").limit(rows)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(known), "id")
    words = texts.select("toxic", "text").mapInArrow(_word_counts, "word string, toxic bigint, n bigint")
    total = texts.agg(F.sum("toxic").alias("toxic"), F.count("*").alias("n")).first()
    toxic, n = total.toxic or 0, total.n
    share = (toxic + 0.5) / (n + 1)
    model = ToxicityModel({}, curve=(0.0, math.log(share / (1 - share))))
    if not 0 < toxic < n:
        return model
    counts = words.groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("n").alias("n"))
    model.lexicon = {r.node: r.odds for r in _telling(counts, share).collect()}
    seen = texts.select("toxic", "text").mapInArrow(_peaks(model), "toxic int, words bigint, best double")
    level = seen.groupBy("toxic", F.round("best", 1).alias("best"), F.floor(F.log2(F.col("words") + 1)).alias("size")).agg(F.count("*").alias("n"), F.sum("words").alias("words"), F.sum(F.exp("best") * (F.col("best") > 0).cast("int")).alias("rate")).collect()
    clean = [r for r in level if not r.toxic]
    model.chance = (1 + sum(r.n for r in clean if r.best > 0)) / max(1, sum(r.words for r in clean))
    x = np.array([model.surprise(r.words / r.n, r.best) for r in level])
    model.curve = _logistic(x, np.array([float(r.toxic) for r in level]), np.array([float(r.n) for r in level]))
    return model


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Toxic texts and all texts of each word, added up within a batch."""
    for batch in batches:
        toxic, every = Counter(), Counter()
        for label, text in zip(*batch.columns):
            words = {x.lower() for x in _WORD.findall(text.as_py() or "")}
            every.update(words)
            if label.as_py():
                toxic.update(words)
        yield pa.RecordBatch.from_arrays([pa.array(every, pa.string()), pa.array([toxic[x] for x in every], pa.int64()), pa.array(every.values(), pa.int64())], names=["word", "toxic", "n"])


def _peaks(model: ToxicityModel):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.passages(x.as_py()) for x in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([n for n, _ in found], pa.int64()), pa.array([max((x[2] for x in p), default=0.0) for _, p in found], pa.float64())], names=["toxic", "words", "best"])

    return run


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """``docs`` with toxicity: struct of score (0 to 1), n_passages and passages, replacing a column of that name.

    Passages have start, end (exclusive) and score; positions count code points from 0.
    Null and empty texts get the score of a text without toxic passages. Every row is scored by itself.
    """
    def run(text: pd.Series) -> pd.DataFrame:
        scored = [model.score(x) for x in text]
        return pd.DataFrame({"score": [x for x, _ in scored], "n_passages": [len(p) for _, p in scored],
                             "passages": [[{"start": a, "end": b, "score": s} for a, b, s in p] for _, p in scored]})

    return docs.withColumn("toxicity", F.pandas_udf(run, "score double, n_passages int, passages array<struct<start:int,end:int,score:double>>")(text_col))


def held_out(id_col: str = "doc_id"):
    """Rows whose labels no model learns from, for measuring it: a fifth of all ids."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 5 == 0, F.lit(False))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score, verdict and toxic passages of every document."""
    docs, labels = (spark.read.parquet(f"{data_dir}/{t}.parquet") for t in ("documents", "labels"))
    model = fit_toxicity(docs, labels.where(~held_out()))
    scored = score_toxicity(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out().alias("held_out"), F.col("toxicity.score").alias("score"), (F.col("toxicity.score") >= 0.5).cast("int").alias("predicted"), "toxicity.n_passages", "toxicity.passages")
