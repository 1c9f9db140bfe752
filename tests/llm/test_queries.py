"""The corpus queries over whole tables with nulls and repeated rows."""

from __future__ import annotations

import zlib
from hashlib import sha256

import numpy as np
from tokenizers import Tokenizer

from tillsift.llm import queries
from tillsift.llm.shared import table


def test_texts_survive_encoding_and_rearranging(spark, odd):
    digests = {r["doc_id"]: sha256((r["text"] or "").encode()).hexdigest() for r in table(spark, odd, "documents", "doc_id", "text").collect()}
    assert {r["doc_id"]: r["decoded_sha256"] for r in queries.encoded_documents(spark, odd).collect()} == digests
    assert {r["doc_id"]: r["restored_sha256"] for r in queries.middle_last_documents(spark, odd).collect()} == digests


def test_packed_pieces_hold_the_tokenizer_ids(spark, odd):
    plain = Tokenizer.from_file(queries.tokenizer_file())
    expected = set()
    for doc, text in table(spark, odd, "documents", "doc_id", "text").collect():
        ids = np.array(plain.encode(text or "", add_special_tokens=False).ids + [0], "<u4")
        for piece, start in enumerate(range(0, len(ids), 2048)):
            part = ids[start : start + 2048]
            expected.add((doc, piece, start, len(part), zlib.crc32(part.tobytes())))
    assert {tuple(r)[:5] for r in queries.packed_documents(spark, odd).collect()} == expected


def test_label_errors_add_up(spark, odd):
    labels = {r["vec_id"]: r["label"] for r in table(spark, odd, "embeddings").collect() if r["embedding"]}
    got = {r["vec_id"]: r for r in queries.compressed_embeddings(spark, odd).collect()}
    sums: dict = {}
    for i, r in got.items():
        sums[labels[i]] = sums.get(labels[i], 0) + r["error"]
    assert set(got) == set(labels) and len({r["codebooks_sha256"] for r in got.values()}) == 1
    assert all(r["label_error"] == sums[labels[i]] for i, r in got.items())
