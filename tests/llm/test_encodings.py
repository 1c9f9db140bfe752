"""Vector codes, rearranged documents and byte-level tokens against plain versions of the same rules."""

from __future__ import annotations

import base64
import hashlib
import os
import random
import re
from pathlib import Path

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from tests.llm.test_corpus import ODD, docs, words
from tillsift.llm import byte_bpe, fill_in_middle, vector_codes

MIXED = ["abc", "straße", "日本語の文", "हिन्दी", "😀🏳️‍🌈", "don't", "3.14", "  ", "\n", "\r\n", "\t", "é", "é", "<|endoftext|>", "----", "\x1c", " "]


def test_transform_keeps_scaled_distances():
    rng = np.random.default_rng(0)
    for width in (1, 2, 5, 16):
        left, right = rng.integers(-1000, 1000, (2, 7, width))
        changed = vector_codes.walsh(left) - vector_codes.walsh(right)
        assert ((changed**2).sum(axis=1) == changed.shape[1] * ((left - right) ** 2).sum(axis=1)).all()
    changes = (np.diff(np.sign(vector_codes.walsh(np.eye(16, dtype=np.int64)).T)) != 0).sum(axis=1)
    assert changes.tolist() == list(range(16))


@pytest.mark.parametrize("size", [50, 2**40])
def test_nearest_entries_equal_a_full_search(size):
    rng = np.random.default_rng(1)
    parts, entries = rng.integers(-size, size, (300, 3)), rng.integers(-size, size, (40, 3))
    entries[30:] = entries[:10]  # ties go to the first
    chosen, distances = vector_codes.nearest_entries(parts, entries)
    full = ((parts.astype(object)[:, None] - entries.astype(object)) ** 2).sum(axis=2)
    assert chosen.tolist() == [row.index(min(row)) for row in full.tolist()]
    assert distances.tolist() == full.min(axis=1).tolist()


def plain_codes(rows: dict[int, list[float]], entries: int, rounds: int):
    """The same codebooks and codes with Python's integers and no shortcut."""
    whole = {i: [int(np.floor(1024 * float(x))) for x in v] for i, v in sorted(rows.items())}
    width = len(next(iter(whole.values()))) // 4
    codes, errors, books = dict.fromkeys(whole, ""), dict.fromkeys(whole, 0), []
    for part in range(4):
        cut = {i: v[part * width : (part + 1) * width] for i, v in whole.items()}
        book = list(cut.values())[:entries]
        near = lambda v: min((sum((a - b) ** 2 for a, b in zip(v, e)), k) for k, e in enumerate(book))
        for _ in range(rounds):
            groups: dict[int, list] = {}
            for v in cut.values():
                groups.setdefault(near(v)[1], []).append(v)
            book = [[sum(c) // len(c) for c in zip(*groups[k])] if k in groups else e for k, e in enumerate(book)]
        for i, v in cut.items():
            error, k = near(v)
            codes[i] += f"{k:02x}"
            errors[i] += error
        books.append(book)
    return books, codes, errors


def test_vector_codes(spark):
    rng = np.random.default_rng(2)
    rows = {i: v for i, v in enumerate(rng.normal(size=(200, 12)).astype(np.float32).tolist())}
    rows[150] = rows[3]
    labels = {i: None if i % 3 else f"l{i % 2}" for i in rows}
    odd = [(900, None, "l0"), (901, [float("nan")] * 12, "l0"), (902, [None] * 12, None), (903, [float("inf")] + [0.0] * 11, "l1")]
    table = spark.createDataFrame([(i, v, labels[i]) for i, v in rows.items()] + odd, "vec_id bigint, embedding array<float>, label string").withColumn("code", F.lit("x"))
    books = vector_codes.fit(table, entries=20, rounds=3)
    expected_books, codes, errors = plain_codes(rows, 20, 3)
    assert books.entries.tolist() == expected_books
    got = {r["vec_id"]: r for r in vector_codes.with_label_errors(vector_codes.encode(table, books)).collect()}
    assert {i: r["code"] for i, r in got.items()} == codes
    assert {i: r["error"] for i, r in got.items()} == errors
    assert {i: r["label_error"] for i, r in got.items()} == {i: sum(e for j, e in errors.items() if labels[j] == labels[i]) for i in rows}


def test_vector_codes_of_few_short_and_huge_vectors(spark):
    schema = "vec_id bigint, embedding array<float>, label int"
    empty = spark.createDataFrame([], schema)
    assert vector_codes.with_label_errors(vector_codes.encode(empty, vector_codes.fit(empty))).count() == 0
    table = spark.createDataFrame([(1, [1.0, 2.0, 3.0, 4.0, 5.0], None), (2, [], None), (3, [3e38] * 5, 1), (4, [1.0], 1)], schema)
    books = vector_codes.fit(table)
    assert books.entries.shape == (4, 4, 2)  # five components fill four parts of two
    got = vector_codes.with_label_errors(vector_codes.encode(table, books)).collect()
    assert {r["vec_id"]: (r["code"], r["error"], r["label_error"]) for r in got} == {1: ("00000000", 0, 0), 2: ("01010100", 0, 0), 3: ("02020200", 0, 0), 4: ("03010100", 0, 0)}


def test_places_in_characters_and_bytes():
    text = "aé日😀b" * 3 + "plain"
    index = fill_in_middle.CharacterIndex(text.encode())
    assert index.length == len(text)
    for at in range(len(text) + 1):
        assert index.to_bytes(at) == len(text[:at].encode()) and index.to_characters(len(text[:at].encode())) == at


@pytest.mark.parametrize("unit,pattern", [("line", r"[^\n]*\n|[^\n]+"), ("character", r"(?s).")])
def test_fill_in_middle(spark, unit, pattern):
    rng = random.Random(3)
    text = {i: "".join(rng.choices(MIXED, k=rng.randint(1, 40))) for i in range(300)}
    text |= ODD | {400: "has <S> in it", 401: "<P", 402: "\n\n\n", 403: "<\nS>\n<\nM>"}
    found = fill_in_middle.fill_in_middle(docs(spark, text), unit, percent=90)
    got = {r["doc_id"]: r for r in found.withColumn("restored", fill_in_middle.restored(F.col("output"), F.col("form"))).collect()}
    assert set(got) == set(text) and {r["form"] for r in got.values()} == {"plain", "psm", "spm"}
    for i, t in text.items():
        t = t or ""
        digest = hashlib.sha256(f"7:{i}".encode()).hexdigest()
        h = [int(digest[at : at + 8], 16) for at in range(0, 32, 8)]
        parts = re.findall(pattern, t)
        n = len(parts)
        first, second = sorted(x % (n + 1) for x in h[:2])
        prefix, middle, suffix = "".join(parts[:first]), "".join(parts[first:second]), "".join(parts[second:])
        if not t or re.search("<[PSM]>", t) or h[2] % 100 >= 90:
            expected = (n, "plain", None, None, t)
        elif h[3] % 100 < 50:
            expected = (n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}")
        else:
            expected = (n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}")
        assert tuple(got[i])[1:] == (*expected, t)
    assert fill_in_middle.fill_in_middle(docs(spark, {})).count() == 0


RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def test_neighbours_stay_apart_as_merging_says():
    # The first ranks are a vocabulary too, one in which long pieces take many small tokens.
    every = byte_bpe.read_ranks(RANKS)
    for size in (300, 1000, 5000):
        ranks = {token: rank for token, rank in every.items() if rank < size}
        encoder = byte_bpe.BytePairEncoder(ranks)
        plain = tiktoken.Encoding("small", pat_str=r"[a-z]+", mergeable_ranks=ranks, special_tokens={})
        rng = random.Random(size)
        for _ in range(3000):
            text = "".join(rng.choices("etaoinshr", k=rng.randint(1, 60)))
            assert np.frombuffer(encoder.encode_piece(text.encode()), "<u4").tolist() == plain.encode_ordinary(text)


def test_byte_tokens(spark):
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, Path(RANKS).read_bytes().splitlines())}
    plain = tiktoken.Encoding("plain", pat_str=byte_bpe.PIECES.pattern, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(6)
    text = {i: "".join(rng.choices(MIXED + words(i, 20), k=rng.randint(1, 60))) for i in range(300)} | ODD | {400: "a" * 30_000, 401: " " * 30_000 + "x"}
    got = {r["doc_id"]: r for r in byte_bpe.decode(byte_bpe.encode(docs(spark, text), RANKS), RANKS).collect()}
    for i, t in text.items():
        assert np.frombuffer(got[i]["ids"], "<u4").tolist() == plain.encode_ordinary(t or "")
        assert got[i]["text"] == (t or "").encode()
    assert byte_bpe.encode(docs(spark, {}), RANKS).count() == 0
