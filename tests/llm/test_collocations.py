"""Collocations against plain counting. All texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa

from prodlens.llm import collocations


def plain(docs, least, top):
    f, n = Counter(), Counter()
    for lang, text in docs:
        lang = lang or "und"
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(words)
            f.update((lang, *words[i : i + size]) for size in range(1, 5) for i in range(len(words) - size + 1))
    long = {p: a for p, a in f.items() if len(p) > 2 and a >= least}
    inside = lambda p, q: any(q[i : i + len(p) - 1] == p[1:] for i in range(1, len(q) - len(p) + 2))
    rows = []
    for p, a in long.items():
        if any(q[0] == p[0] and len(q) > len(p) and inside(p, q) and 100 * b >= 80 * a for q, b in long.items()):
            continue
        cuts = [(2000000 * a // (f[p[: k + 1]] + f[(p[0], *p[k + 1 :])]), k, f[p[: k + 1]], f[(p[0], *p[k + 1 :])]) for k in range(1, len(p) - 1)]
        score, _, left, right = min(cuts)
        rows.append((p[0], -score, -a, " ".join(p[1:]).encode(), left, right))
    out = {}
    for lang, score, a, phrase, left, right in sorted(rows):
        rank = sum(key[0] == lang for key in out) + 1
        if rank <= top:
            out[lang, rank] = (phrase.decode(), -a, left, right, n[lang], -score)
    return out


def test_collocations_equal_plain_counts(spark, monkeypatch):
    monkeypatch.setattr(collocations, "SHARD_BYTES", 3000)
    rng = random.Random(5)
    words = ["New", "york", "city", "of", "THE", "the", "é", "x\x1cy", "a-b", "\xa0", "rare", *(f"w{i}" for i in range(30))]
    texts = []
    for _ in range(300):
        text = "".join(rng.choice([rng.choice(words), "new york city", "of the", "in spite of this"]) + rng.choice([" ", " ", " ", "  ", "\t", ", ", ".", "\n"]) for _ in range(rng.randint(0, 40)))
        texts.append((rng.choice(["en", "de", None]), text))
    texts += [("en", None), ("en", ""), (None, "the"), ("fr", "the the the the the the the the"), ("en", "of the"), ("en", "of the")]
    docs = spark.createDataFrame(texts, "lang string, text string").withColumn("phrase", collocations.F.lit(1))
    rows = collocations.collocations(docs, top=60, least=4).collect()
    assert {(r.lang, r.rank): (r.phrase, r.a, r.l, r.r, r.n, r.score) for r in rows} == plain(texts, 4, 60)
    assert len(rows) > 100
    assert collocations.collocations(docs.limit(0)).count() == 0


def test_automata_keep_paths_and_share_states():
    rng = np.random.default_rng(1)
    paths, counts = np.unique(rng.integers(0, 6, (500, 3)), axis=0, return_counts=True)
    found = collocations.spelled_out(collocations.automaton(paths, counts))
    assert (found[0] == paths).all() and (found[1] == counts).all()
    square = np.array([[a, b] for a in range(5) for b in range(5)])
    layers = collocations.automaton(square, np.full(25, 7))
    assert [len(arcs) for _, arcs in layers] == [5, 5]


def test_packed_automata_are_whole_and_small():
    rng = np.random.default_rng(2)
    paths, counts = np.unique(rng.integers(0, 300, (5000, 3)), axis=0, return_counts=True)
    counts[0] = 3_000_000_000
    words = pa.array([b"", *(b"w%d" % i for i in range(299))], pa.large_binary())
    layers = collocations.automaton(paths, counts)
    sent = collocations.packed(words, layers)
    own, found = collocations.unpacked(**sent)
    assert own.equals(words)
    assert all((a == c).all() and (b == d).all() for (a, b), (c, d) in zip(found, layers, strict=True))
    assert len(sent["numbers"]) < sum(arcs.nbytes for _, arcs in layers) / 4
