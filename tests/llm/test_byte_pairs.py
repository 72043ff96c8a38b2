"""Token ids against those of the tokenizer library, and texts that come back whole. All texts are made up for the tests."""

from __future__ import annotations

import base64
import os
import random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken

from prodlens.llm import byte_pairs

SPLITS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def ranks_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def expected(ranks_file):
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, open(ranks_file, "rb"))}
    encode = tiktoken.Encoding("expected", pat_str=SPLITS, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
    return lambda text: np.array(encode(text or ""), "<u4").tobytes()


def test_ids_equal_those_of_the_library(ranks_file, expected):
    rng = random.Random(3)
    signs = " \n\t\r\x1c\x85\xa0 　​'sdrellvmt12½é日本語ß-=.,!?a  "
    texts = ["".join(rng.choice(signs) for _ in range(rng.randint(0, 40))) for _ in range(3000)]
    texts += [None, "", "<|endoftext|>", "a" * 5001, "ab" * 700 + "a", "= " * 10 + "=" * 3001, "日本" * 900, " " * 1000 + "x", "x" + " " * 1000]
    texts += ["".join(rng.choice("abcdefghij") for _ in range(3000))]
    pairs = byte_pairs.BytePairs(ranks_file)
    ids = pa.concat_arrays(list(pairs.encode(pa.array(texts, pa.string()))))
    assert ids.to_pylist() == [expected(text) for text in texts]
    assert pairs.decode(ids).to_pylist() == [(text or "").encode() for text in texts]
    assert pairs.decode(ids.slice(2990)).to_pylist() == [(text or "").encode() for text in texts[2990:]]


def test_words_are_relearned_after_they_were_forgotten(ranks_file, expected, monkeypatch):
    monkeypatch.setattr(byte_pairs, "WORDS_KEPT", 20)
    monkeypatch.setattr(byte_pairs, "CHUNK_BYTES", 50)
    monkeypatch.setattr(byte_pairs, "LETTERS_AT_ONCE", 30)
    texts = [f"some words qu{i % 7}x zorb{i % 31}" for i in range(200)]
    ids = pa.concat_arrays(list(byte_pairs.BytePairs(ranks_file).encode(pa.array(texts))))
    assert ids.to_pylist() == [expected(text) for text in texts]


def test_tables_of_texts(spark, ranks_file, expected):
    texts = ["two words", None, "", "two words", "é " * 3000]
    docs = spark.createDataFrame([(i if i else None, text, b"x") for i, text in enumerate(texts)], "doc_id bigint, text string, ids binary")
    rows = byte_pairs.decode_ids(byte_pairs.encode_texts(docs, ranks_file), ranks_file).collect()
    assert sorted((r.doc_id or 0, bytes(r.ids), bytes(r.decoded)) for r in rows) == [(i, expected(t), (t or "").encode()) for i, t in enumerate(texts)]
    assert byte_pairs.decode_ids(byte_pairs.encode_texts(docs.limit(0), ranks_file), ranks_file).count() == 0
    # The first token of a three-byte sign ends inside it; an id beyond the vocabulary has no token.
    part = np.array([np.frombuffer(expected("ࠀ"), "<u4")[0], 4_000_000], "<u4").tobytes()
    odd = spark.createDataFrame([(part, "kept"), (None, "null")], "ids binary, decoded string")
    assert [bytes(r.decoded) for r in byte_pairs.decode_ids(odd, ranks_file).collect()] == [b"\xe0", b""]
