"""Each operator against a brute-force version, an exact round trip or cases worked out by hand.

All texts, addresses and numbers here are made up for the tests, as are the damaged archive bytes.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from prodlens.functions.literals import literal_table
from prodlens.llm import embeddings, fingerprints, html_text, mixing, near_duplicates, packing, personal_data, toxicity, url_rules, warc


def prose(seed: int, words: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 7))) for _ in range(words)]


def test_page_text_layout():
    page = "<title>no</title><h1>A  b</h1><p>one<p>two<br>three<ul><li>x<li>y</ul><table><tr><td>long cell<td>1<tr><td>s<td>22</table><div hidden>no</div><script>no</script>"
    assert html_text.page_text(page) == "A b\n\none\n\ntwo\nthree\n\n- x\n- y\n\nlong cell  1\ns          22"
    assert html_text.page_text(None) == html_text.page_text("") == ""
    assert html_text.page_text("<div>" * 3000 + "deep") == "deep"


def test_page_text_shows_forms_formulas_and_drawings():
    page = """<p>In <select><option>one<option selected>two<option>three</select> of <select multiple><option>a</option><option>b</option></select>
    or <select><option disabled>pick</option><option>first</select> so <math><mi>x</mi><mo>=</mo><mn>2</mn><annotation>no</annotation></math> end
    <p><svg><title>no</title><desc>no</desc><defs><text>no</text></defs><text>up</text><text>down</text></svg><p><textarea>my  note</textarea>"""
    assert html_text.page_text(page) == "In two of a b or first so x=2 end\n\nup\ndown\n\nmy  note"


def test_cells_keep_their_columns():
    page = """<table><tr><th colspan=2>both<th>third<tr><td rowspan=2>tall<td>b<td>c<tr><td>bb<td>cc<tr><td>a<td style="visibility:hidden">no<td>c
    <tr><td>x<td hidden>no<td>y<td>z</table>"""
    assert html_text.page_text(page).split("\n") == ["both      third", "tall  b   c", "      bb  cc", "a         c", "x     y   z"]
    assert html_text.page_text("<table><tr><td colspan=2>a long heading<td>c<tr><td>1<td>2<td>3</table>") == "a long heading  c\n1  2            3"


def test_list_numbers_dialogs_and_visibility():
    assert html_text.page_text("<ol><li>a<li hidden>no<li>c</ol>") == "1. a\n2. c"
    assert html_text.page_text("<ol start=5><li>a<li value=9>b<li>c</ol>") == "5. a\n9. b\n10. c"
    assert html_text.page_text("a<dialog>no</dialog><dialog open>yes</dialog>") == "a\nyes"
    assert html_text.page_text('<div style="visibility:hidden">no <b style="visibility:visible">yes</b> no</div>') == "yes"
    assert html_text.page_text('<div style="display:none">no <b style="visibility:visible">no</b></div>') == ""
    assert html_text.page_text('one <div style="display: none">no<p>no</p></div>line') == "one line"


def test_pages_as_a_table(spark):
    pages = spark.createDataFrame([(1, "<p>a", "old"), (1, "<p>a", "old"), (None, None, "old"), (2, "<div>" * 20_000 + "deep", None)], "page_id bigint, html string, text string")
    assert sorted(r.text for r in html_text.extract_text(pages).collect()) == ["", "a", "a", "deep"]
    assert html_text.extract_text(pages.limit(0)).count() == 0


def test_url_rules_match_a_plain_loop(spark):
    rules = [("org/", "allow"), ("a.org/x", "block"), ("a.org/xy/", "allow"), ("com/de/", "block"), ("b.a.org/", "block")]
    urls = [f"{s}://{h}{p}" for s in ("http", "x") for h in ("a.org", "B.A.org", "org", "nota.org", "c.com", "") for p in ("", "/", "/x", "/xy/z?q=/de/", "/de/#x")] + [None, "nothing", "http://a.org/x"]

    def judge(url):
        rest = (url or "").partition("://")[2]
        host = rest[: next((i for i, c in enumerate(rest) if c in "/?#"), len(rest))]
        path = rest[len(host) :].partition("?")[0].partition("#")[0]
        fits = [(len(r), r, v) for r, v in rules if ("." + host.lower()).endswith("." + r.partition("/")[0]) and path.startswith("/" + r.partition("/")[2])]
        return (url, host.lower(), path, *(max(fits)[1:] if fits else (None, "allow")))

    found = url_rules.judge_urls(spark.createDataFrame([(u, "old") for u in urls], "url string, host string"), literal_table(spark, rules, "rule string, verdict string"))
    assert Counter(map(tuple, found.collect())) == Counter(map(judge, urls))


def test_personal_data_patterns_and_tagger():
    text = "Öl a.b@c.de 10.2.3.4 300.1.1.1, 4111 1111 1111 1111, +1 (988) 555-2485 x@y"
    assert [text[s:e] for _, s, e in personal_data.pattern_spans(text)] == ["a.b@c.de", "10.2.3.4", "4111 1111 1111 1111", "+1 (988) 555-2485"]
    classes, tags = personal_data.made_up_examples(300, seed=99)
    found = personal_data.trained_tagger().decode(classes)
    assert (found == tags)[tags > 0].mean() > 0.9 and (found == tags)[found > 0].mean() > 0.9


def test_long_spelled_out_addresses_are_found_whole():
    # Made-up addresses, at every place relative to the tagger's windows.
    for address in ("anna.berg [at] " + "long-domain-of-a-made-up-firm." * 3 + "example.org", "anna.berg [AT] site.example.org"):
        texts = ["la " * 20 + "x" * n + " " + address + " la la" for n in range(1, 33)]
        found = [[t[s:e] for _, s, e in both] for t, (_, both) in zip(texts, personal_data.personal_spans(texts, personal_data.trained_tagger()))]
        assert found == [[address]] * 32


def test_near_duplicates_match_brute_force(spark):
    base = [prose(i, 120) for i in range(6)]
    texts = [" ".join(b) for b in base] + [" ".join([*b[:60], "edited", *b[61:]]) for b in base] + [" ".join(b[:60] + prose(90 + i, 60)) for i, b in enumerate(base)] + [None, "", "short", "short"]
    rows = near_duplicates.near_duplicate_classes(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).collect()
    assert {r.doc_id: r.class_id for r in rows} == {i: i % 6 if i < 12 else i for i in range(18)} | {18: 18, 19: 18, 20: 20, 21: 20}
    assert sum(r.kept for r in rows) == 14
    assert near_duplicates.near_duplicate_classes(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0


def test_edited_copies_share_a_class_exactly_where_links_join_them(spark):
    base, rng = prose(7, 300), random.Random(7)
    texts = [" ".join(base)]
    for i in range(120):  # 0 to 29 changed words, so similarities to the original lie on both sides of 0.8
        copy = list(base)
        for at in rng.sample(range(300), i % 30):
            copy[at] = f"edit{i}"
        texts.append(" ".join(copy))
    left, right = np.triu_indices(len(texts), 1)
    column = pa.array(texts)
    alike = near_duplicates.weighted_jaccard(column.take(pa.array(left)), column.take(pa.array(right))) >= 0.8
    lowest = np.arange(len(texts))
    for _ in texts:
        for i, j in zip(left[alike], right[alike]):
            lowest[i] = lowest[j] = min(lowest[i], lowest[j])
    assert 1 < len(set(lowest)) < len(texts)
    rows = near_duplicates.near_duplicate_classes(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).collect()
    assert {r.doc_id: r.class_id for r in rows} == dict(enumerate(lowest.tolist()))


def test_texts_that_left_a_bucket_are_still_linked(spark):
    words = prose(8, 100)
    texts = {b"a": words, b"b": [*words[:50], "edited", *words[51:]], b"c": prose(9, 100)}
    whole = spark.createDataFrame([(bytearray(k), " ".join(v)) for k, v in texts.items()], "text_key binary, text string")
    node = "struct(0L as turn, text_key, 96L as shingles, array_repeat(0L, 12) as digits) as node"
    classes = spark.createDataFrame([(bytearray(k), bytearray(k)) for k in texts], "text_key binary, component binary")
    checked = whole.limit(0).selectExpr("text_key as leader", "text_key")
    links = near_duplicates.links_between_classes(whole.selectExpr("1L as bucket", node), classes, checked, whole).collect()
    assert [(bytes(r.leader), bytes(r.text_key)) for r in links] == [(b"a", b"b")]


def test_fine_cells_estimate_the_weighted_similarity():
    rng = random.Random(11)
    for words, changed in ((60, 2), (60, 12), (3000, 30), (3000, 300)):
        text = [rng.choice("abcdefghijklmnop") + rng.choice("xyz") * 2 for _ in range(words)]
        other = [f"new{i}" if i in set(rng.sample(range(words), changed)) else w for i, w in enumerate(text)]
        pair = pa.array([" ".join(text), " ".join(other)])
        exact = near_duplicates.weighted_jaccard(pair[:1], pair[1:])[0]
        cells = next(near_duplicates._finer(iter([pa.RecordBatch.from_arrays([pa.array([b"a", b"b"]), pair], names=["k", "t"])]))).column(1).to_pylist()
        digits = [[(x >> s) & 15 for x in row for s in range(0, 64, 4)] for row in cells]
        used = [(a, b) for a, b in zip(*digits) if a or b]
        assert abs(sum(a == b for a, b in used) / len(used) - exact) < 0.07


def test_mix_reaches_targets(spark):
    docs = [(i, " ".join(["w"] * (1 + i % 9)), "abc"[i % 3] if i % 10 else None) for i in range(3000)]
    rows = mixing.mix_sources(spark.createDataFrame(docs, "doc_id bigint, text string, source string"))
    for r in rows.groupBy("source").agg(F.sum(F.col("size") * F.col("copies")).alias("taken"), F.first("target").alias("target"), F.max("copies").alias("most")).collect():
        assert abs(r.taken - r.target) <= 9 and r.most <= 3
    assert rows.exceptAll(mixing.mix_sources(spark.createDataFrame(docs, "doc_id bigint, text string, source string"))).count() == 0


def test_repeated_rows_reach_the_target_too(spark):
    texts = ["w " * 10] * 500 + [f"w{i} " * 10 for i in range(500)]
    docs = [(7 if i < 500 else i, t, "a") for i, t in enumerate(texts)] + [(i, "w " * 10, "b") for i in range(1000)] + [(1, None, "a"), (1, None, "a"), (None, "", None)]
    rows = mixing.mix_sources(spark.createDataFrame(docs, "doc_id bigint, text string, source string").repartition(5)).collect()
    taken = Counter()
    for r in rows:
        taken[r.source] += r.size * r.copies
    assert len(rows) == len(docs) and all(abs(taken[r.source] - r.target) <= 10 for r in rows)
    assert {r.copies for r in rows if r.doc_id == 7} == {0, 1}
    assert mixing.mix_sources(spark.createDataFrame([], "doc_id bigint, text string, source string")).count() == 0


def test_token_ids_are_those_of_the_tokenizer():
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    whole = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    words = packing.WordIds(os.path.join(folder, "byte_bpe_50k.json"))
    for text in ["", " ", "a", " a b ", "a  b", "x \n\n y", "it's é ñ 12,5\t z", "end \n", "end  ", "\n a", "a  b", "<|x|> 日本 語", "a <|endoftext|> b", "a<|endoftext|>"]:
        assert np.frombuffer(words.text(text), "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids, repr(text)


def test_runs_pack_every_length_without_overlap():
    rng = random.Random(1)
    counts = Counter(rng.randint(1, 100) for _ in range(2000))
    used = Counter()
    for length, rank, documents, each, sequence, start in packing.best_fit_runs(counts, 100):
        for i in range(documents):
            assert start + (i % each + 1) * length <= 100
            used[sequence + i // each] += length
    assert sum(used.values()) == sum(k * n for k, n in counts.items()) and max(used.values()) <= 100
    assert len(used) <= 1.02 * sum(used.values()) / 100 + 1


def test_vector_links_match_brute_force(spark):
    rng = np.random.default_rng(2)
    base = rng.normal(size=(40, 16))
    vectors = np.concatenate([base, base + 0.1 * rng.normal(size=base.shape), base[:1]]).astype(np.float32)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16)]
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.9).sum(axis=1) - 1
    found = {r.vec_id: r for r in embeddings.vector_links(spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")).collect()}
    assert [found[i].n_links for i in range(len(vectors))] == links.tolist()
    assert found[80].component_id == 0 and all(found[i].n_links == 0 and found[i].kept for i in (900, 901, 902))


def test_chains_of_linked_vectors_are_one_component(spark):
    rng = np.random.default_rng(4)
    angles = np.concatenate([np.arange(12) * 0.4, 100 + np.arange(9) * 0.3])  # neighbours are linked, others are not
    planes = np.linalg.qr(rng.normal(size=(16, 4)))[0].T
    vectors = [np.cos(a) * planes[2 * (a > 50)] + np.sin(a) * planes[2 * (a > 50) + 1] for a in angles]
    order = rng.permutation(len(vectors))
    rows = [(int(order[i]), v.tolist()) for i, v in enumerate(vectors)]
    found = {r.vec_id: r.component_id for r in embeddings.vector_links(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")).collect()}
    first, second = min(order[:12]), min(order[12:])
    assert found == {int(v): int(first if i < 12 else second) for i, v in enumerate(order)}


def test_toxic_passages(spark):
    docs = [(i, " ".join(prose(i, 30) + (["dreckhead" + "xyz"[i % 3]] if i % 4 == 0 else []))) for i in range(400)]
    frame = spark.createDataFrame(docs, "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)], "doc_id bigint, toxic int")
    model = toxicity.fit_toxicity(frame, labels)
    assert {r.doc_id for r in toxicity.score_toxicity(frame, model).where("toxicity.score >= 0.5").collect()} == {i for i in range(400) if i % 4 == 0}
    assert toxicity.passages(np.array([-1, 2, 1, -1, -5, 3.0])) == [(1, 3, 3.0), (5, 6, 3.0)]
    assert toxicity.passages(np.array([5.5] * 3 + [-0.5] * 24 + [5.5] * 2)) == [(0, 3, 16.5), (27, 29, 11.0)]
    long = spark.createDataFrame([("dreckheadx " * 3 + "a " * 24 + "dreckheady",)], "text string")
    assert [(p.start, p.end) for p in toxicity.score_toxicity(long, model).first().toxicity.passages] == [(0, 32), (81, 91)]
    for text in ("a #dreckheadx b", "a “dreckheadx” b", "a dreckheadx/other b", "a dreckheadx,you b", "a_DRECKHEADX_b"):
        score, found = model.score(text)
        assert score > 0.5 and [text[start:end].lower() for start, end, _ in found] == ["dreckheadx"]


def test_toxicity_without_texts_or_both_labels(spark):
    docs, labels = "doc_id bigint, text string, toxicity string", "doc_id bigint, toxic int"
    odd = spark.createDataFrame([(1, None, "old"), (1, None, "old"), (None, "", "old"), (2, "fine " * 50_000, "old")], docs)
    for known, share in (([], 0.5), ([(1, 1), (2, 1)], 3.5 / 4), ([(1, 0), (None, 1)], 0.5 / 3)):
        model = toxicity.fit_toxicity(odd, spark.createDataFrame(known, labels))
        scored = toxicity.score_toxicity(odd, model).collect()
        assert len(scored) == 4 and all(r.toxicity.score == pytest.approx(share) and not r.toxicity.passages for r in scored)
    assert toxicity.score_toxicity(spark.createDataFrame([], docs), model).count() == 0


def test_short_and_rare_toxic_words_count(spark):
    # Made-up insults: "zok" has three letters; "quimble" stands in 150 texts, of which 15 % are toxic, against 1 % of all.
    docs = [(i, " ".join(prose(i, 12) + ["zok"] * (i < 20) + ["quimble"] * (20 <= i < 43 or 1000 <= i < 1127)), int(i < 43)) for i in range(4300)]
    frame = spark.createDataFrame(docs, "doc_id bigint, text string, toxic int")
    model = toxicity.fit_toxicity(frame.drop("toxic"), frame.drop("text"))
    assert {"zok$", "quimble$"} <= set(model.lexicon)
    assert model.score("a zok b")[0] > 0.5 > model.score("a b")[0]


@pytest.mark.parametrize("damage", [lambda b, cut: b[:cut] + b"#" * 40 + b[cut + 40 :], lambda b, cut: b[:cut] + b[cut + 25 :]])
def test_archives_survive_damage(spark, tmp_path, damage):
    pages = [(i, f"http://x/{i}", "same page " * 20 if i % 5 == 0 else f"page {i} é") for i in range(30)] + [(31, None, None)]
    warc.write_warc(spark.createDataFrame(pages, "page_id bigint, url string, html string").coalesce(1), str(tmp_path / "w"))
    data = b"".join(p.read_bytes() for p in sorted((tmp_path / "w").glob("part-*")))
    whole = list(warc.salvage(data))
    assert len(whole) == 31 and Counter(r[3]["warc-type"] for r in whole) == {"response": 26, "revisit": 5}
    assert {r[5].decode() for r in whole if r[3]["warc-type"] == "response"} == {h or "" for _, _, h in pages}
    rest = list(warc.salvage(damage(data, whole[3][0] + 30)))
    assert [r[3].get("warc-record-id") for r in rest if r[2] is None] == [r[3]["warc-record-id"] for i, r in enumerate(whole) if i != 3]
    assert sum(r[2] is not None for r in rest) == 1


def test_fingerprints_find_the_shared_part(spark):
    words = prose(5, 900)
    rows = [(1, " ".join(words), " ".join(words[:600] + prose(6, 300))), (2, " ".join(words), " ".join(words)), (3, "a b", None), (4, None, "")]
    found = {r.k: r for r in fingerprints.compare_versions(spark.createDataFrame(rows, "k int, text string, other string"), "text", {"other": "other"}).collect()}
    assert 0.55 < found[1].near_other < 0.78 and found[2].near_other == found[4].near_other == 1 and found[3].near_other == 0
    assert found[1].fingerprint == found[2].fingerprint == found[2].other_fingerprint != found[1].other_fingerprint


def test_stored_fingerprints_tell_the_likeness_alone(spark):
    rng, rows = random.Random(3), []
    for i, (size, changed) in enumerate([(200, 0), (200, 8), (400, 130), (3000, 20), (3000, 1500), (200, 200), (0, 0), (0, 50), (20000, 9000)]):
        words = prose(20 + i, size)
        rows.append((i, " ".join(words), " ".join(words[: size - changed] + prose(60 + i, changed))))
    compared = fingerprints.compare_versions(spark.createDataFrame(rows, "k int, text string, other string"), "text", {"other": "other"})
    stored = {r.k: r for r in compared.withColumn("alone", fingerprints.fingerprint_likeness("fingerprint", "other_fingerprint")).collect()}
    for k, text, other in rows:
        pieces = [Counter(fingerprints.all_pieces(pa.array([x]))[1].tolist()) for x in (text, other)]
        both = sum(map(len, pieces))
        shared = 2 * (pieces[0] & pieces[1]).total() / both if both else 1.0
        assert stored[k].near_other == pytest.approx(shared) and abs(stored[k].alone - shared) < 0.2
    assert [stored[k].alone for k in (0, 1, 3, 6)] == [stored[k].near_other for k in (0, 1, 3, 6)]
    gone = spark.createDataFrame([(None, "x")], "a string, b string").select(fingerprints.fingerprint_likeness("a", "b")).first()[0]
    assert gone is None and fingerprints.compare_versions(spark.createDataFrame([], "text string, other string"), "text", {"other": "other"}).count() == 0


def test_sound_records_of_a_damaged_member_are_kept():
    # Made-up records, several to a gzip member, which is then damaged on purpose.
    def record(i, digest=True):
        body = random.Random(i).randbytes(3000)
        named = f"WARC-Block-Digest: sha1:{base64.b32encode(hashlib.sha1(body).digest()).decode()}\r\n" if digest else ""
        return f"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: {i}\r\n{named}Content-Length: 3000\r\n\r\n".encode() + body + b"\r\n\r\n"

    kept = lambda data: [r[3]["warc-record-id"] for r in warc.salvage(data) if r[2] is None]
    gaps = lambda data: [(r[0], r[1]) for r in warc.salvage(data) if r[2]]
    first, second = (gzip.compress(b"".join(record(i) for i in ids)) for ids in (range(5), range(5, 8)))
    assert kept(first + second) == list("01234567") and gaps(first + second) == []
    cut = len(first) // 2  # in record 2
    assert kept(first[:cut] + second) == list("01567") and gaps(first[:cut] + second) == [(0, cut)]
    assert kept(second + first[:cut]) == list("56701") and gaps(second + first[:cut]) == [(len(second), cut)]
    plain = bytearray(b"".join(record(i) for i in range(5)))
    plain[len(plain) // 2] ^= 1
    inner = gzip.compress(bytes(plain))
    assert kept(inner + second) == list("0134567") and gaps(inner + second) == [(0, len(inner))]
    unproven = gzip.compress(b"".join(record(i, digest=False) for i in range(5)))
    assert kept(unproven[:cut]) == ["0", "1"]  # only cut off
    assert list(warc.salvage(b"")) == [] and gaps(b"no archive") == [(0, 10)]
