"""Encoding and decoding against the tokenizers library itself."""

import os
import sys
from hashlib import sha256

import numpy as np
import pytest
from tokenizers import Tokenizer

from clicklens.llm import bpe

FILE = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


@pytest.fixture(scope="module")
def library():
    tokenizer = Tokenizer.from_file(FILE)
    tokenizer.no_padding()
    tokenizer.no_truncation()
    return tokenizer


@pytest.fixture(scope="module")
def own():
    with open(FILE, encoding="utf-8") as file:
        return bpe.WordBPE(file.read())


ODD_TEXTS = [
    "", " \n\t ", "Hello world's I'LL don't 'sword", "ΟΔΥΣΣΕΥΣ ΣΑΣ Σ", "İstanbul ǅ ß ﬁ", "é Å", "àͅ",
    "x<|endoftext|>Y <|startoftext|>", "<|endoftext|", "12345 ½ ٣", "\x00\x1c\x85\xa0​﻿", "👩‍👩‍👧 漢字かな", "a" * 1500, "ab" * 50_000,
]


def same(own, library, text):
    ids = library.encode(text, add_special_tokens=False).ids
    packed = own.encode(text)
    assert np.frombuffer(packed, "<u4").tolist() == ids, repr(text[:80])
    assert own.decode(packed) == library.decode(ids, skip_special_tokens=False)


@pytest.mark.parametrize("text", ODD_TEXTS)
def test_odd_texts(own, library, text):
    same(own, library, text)


def test_every_code_point(own, library):
    points = [chr(c) for c in range(sys.maxunicode + 1) if not 0xD800 <= c < 0xE000]
    wrong = []
    for start in range(0, len(points), 64):
        text = "a".join(points[start : start + 64])
        if own.encode(text) != np.array(library.encode(text, add_special_tokens=False).ids, "<u4").tobytes():
            wrong.append(hex(ord(points[start])))
    assert not wrong


def test_documents(spark, data_dir, own, library):
    rows = {r.doc_id: r for r in bpe.token_digests(spark, os.path.join(data_dir, "sf0.001")).collect()}
    docs = spark.read.parquet(os.path.join(data_dir, "sf0.001", "documents.parquet")).collect()
    assert len(rows) == len(docs)
    for doc in docs:
        ids = library.encode(doc.text or "", add_special_tokens=False).ids
        text = library.decode(ids, skip_special_tokens=False)
        assert rows[doc.doc_id][1:] == (
            len(ids), sha256(np.array(ids, "<u4").tobytes()).hexdigest(), sha256(text.encode()).hexdigest()
        )


def test_columns_and_nulls(spark):
    vocabulary = bpe.load_vocabulary(spark)
    docs = spark.createDataFrame([(1, "a cat", "x"), (1, "a cat", "x"), (2, None, None), (3, "", "y")], "doc_id long, text string, ids string")
    out = bpe.decode(bpe.encode(docs, vocabulary), vocabulary)
    assert out.columns == ["doc_id", "text", "ids", "decoded"]
    assert sorted((r.doc_id, r.decoded) for r in out.collect()) == [(1, "a</w> cat</w>")] * 2 + [(2, ""), (3, "")]
    assert bpe.encode(docs.limit(0), vocabulary).count() == 0
