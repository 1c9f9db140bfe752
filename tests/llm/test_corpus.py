"""Corpus operators on small made-up tables, against brute force, round trips and known answers."""

from __future__ import annotations

import base64
import hashlib
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tillsift.llm import candidates, chunk_dedup, credentials, language_id, mixing, order_minhash, packing, shared, vector_links, vector_search, warc
from tillsift.llm.components import connected_components

DOCS = "doc_id bigint, text string, lang string, source string, size string, id string, bucket string"


def words(seed: int, count: int) -> list[str]:
    pick = random.Random(seed)
    return ["".join(pick.choices("abcdefghiklmnoprstu", k=pick.randint(2, 9))) for _ in range(count)]


def docs(spark, texts: dict[int, str | None]):
    """Made-up documents; the last columns have names that the operators use themselves."""
    rows = [(i, t, None, None if i % 3 == 0 else f"s{i % 3}", "x", "y", "z") for i, t in texts.items()]
    return spark.createDataFrame(rows, DOCS)


ODD = {90: None, 91: "", 92: "   \n\t ", 93: "!!! ...", 94: "a", 95: "a" * 5000}


def test_components_of_chains_hubs_and_loops(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 140)] + [(7, 7), (-5, -9), (3, None)]
    got = {r["id"]: r["component_id"] for r in connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert got == {i: 0 for i in range(21)} | {i: 100 for i in range(100, 140)} | {-5: -9, -9: -9}
    assert connected_components(spark.createDataFrame([], "a bigint, b bigint")).count() == 0


def test_language_identification(spark):
    # Two made-up languages with letters of their own frequency.
    rng = random.Random(1)
    say = lambda letters: " ".join("".join(rng.choices(letters, k=5)) for _ in range(40))
    rows = [(i, say("aeioulmn") if i % 2 else say("krtzäöpx"), "soft" if i % 2 else "hard") for i in range(80)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    model = language_id.fit(table.filter("doc_id < 60"))
    got = {r["doc_id"]: r for r in language_id.identify(table.select("doc_id", "text"), model).collect()}
    assert all(got[i]["lang_pred"] == lang and 0.5 < got[i]["score"] <= 1 for i, _, lang in rows)
    odd = {r["doc_id"]: tuple(r)[1:] for r in language_id.identify(docs(spark, ODD), model).collect()}
    assert [odd[i] for i in (90, 91, 92, 93)] == [("und", 0.0)] * 4 and odd[95][0] in ("soft", "hard")
    nothing = language_id.fit(table.limit(0))
    assert {r["lang_pred"] for r in language_id.identify(table, nothing).collect()} == {"und"}


def test_a_worker_keeps_one_cache():
    first = shared.kept_in_worker("first", dict)
    assert shared.kept_in_worker("first", dict) is first
    shared.kept_in_worker("second", dict)
    assert shared.kept_in_worker("first", dict) is not first


def test_gradients_match_differences():
    rng = np.random.default_rng(0)
    codes = rng.integers(97, 100, (5, 3)).astype(np.uint8)
    weights = (rng.normal(size=(6, 256)).astype(np.float32), rng.normal(size=(6, 2)).astype(np.float32))
    goal = rng.normal(size=(5, 2, 3)).astype(np.float32)
    kept = []
    language_id._gru(codes, weights, kept)
    found = language_id._gru_gradients(codes, weights, kept, goal)
    for k, place in ((0, (1, 98)), (0, (4, 97)), (1, (0, 1)), (1, (5, 0))):
        moved = [w.copy() for w in weights]
        moved[k][place] += 1e-2
        up = (language_id._gru(codes, tuple(moved)) * goal).sum()
        moved[k][place] -= 2e-2
        assert found[k][place] == pytest.approx((up - (language_id._gru(codes, tuple(moved)) * goal).sum()) / 2e-2, rel=0.02, abs=0.01)


def test_packing(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = {i: " ".join(words(i, 5 * i)) + " Don't, 3.14 É <|endoftext|>!!" for i in range(40)} | ODD
    got = packing.pack(docs(spark, texts), path, max_length=256).collect()
    plain = Tokenizer.from_file(path)
    for i, text in texts.items():
        pieces = sorted((r for r in got if r["doc_id"] == i), key=lambda r: r["piece"])
        ids = np.concatenate([np.frombuffer(r["ids"], "<u4") for r in pieces]).tolist()
        assert ids == plain.encode(text or "", add_special_tokens=False).ids + [0]
        assert [r["start"] for r in pieces] == list(range(0, len(ids), 256))
    by_sequence: dict[int, list] = {}
    for r in got:
        by_sequence.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for parts in by_sequence.values():
        ends = 0
        for offset, length in sorted(parts):
            assert offset == ends
            ends += length
        assert ends <= 256
    assert len(by_sequence) <= sum(r["length"] for r in got) / 256 + 2
    assert packing.pack(docs(spark, {}), path).count() == 0


def test_credentials(spark):
    # All keys and passwords here are made up for the test.
    key = "AKIA" + "Z" * 16
    opaque = "Ab1+" * 10
    text = {
        1: f'é😀 password = "hunter22" token: abc {key}',
        2: f"{key} then {opaque}",
        3: f"only {opaque} here",
        4: "see https://example.org/page",
        5: "secret=token: abcdefgh and " + "0f" * 12,
        6: f"{key} " + "x " * 400 + opaque,
        7: f"token={'q' * 1000} https://example.org/{'p' * 700} login=someone",
    }
    got = {r["doc_id"]: [[(s["kind"], s["start"], s["end"]) for s in r[c]] for c in ("strong", "linked")] for r in credentials.find_credentials(docs(spark, text | ODD)).collect()}
    assert got[1] == [[("assign", 3, 23), ("access", 36, 56)], []]
    assert got[2] == [[("access", 0, 20)], [("opaque", 26, 66)]]
    assert got[3] == got[4] == [[], []] and got[6][1] == []
    assert got[5] == [[("hex", 27, 51)], []]
    assert got[7] == [[("assign", 0, 1006)], [("endpoint", 1007, 1727)]]
    assert got.pop(95) == [[("hex", 0, 5000)], []]
    assert all(got[i] == [[], []] for i in ODD if i != 95)


def test_near_duplicates(spark):
    base = [words(i, 200) for i in range(4)]
    near = base[0][:100] + ["changed"] + base[0][101:]
    far = [w if i % 8 else "new" for i, w in enumerate(base[0])]
    moved = base[1][100:] + base[1][:100]
    text = {5: base[0], 6: near, 7: far, 8: base[1], 9: moved, 10: base[2], 11: base[2], 12: base[3]}
    table = docs(spark, {i: " ".join(w) for i, w in text.items()} | {13: " ".join(base[2]).upper() + "!"} | ODD)
    got = {r["doc_id"]: r["component_id"] for r in order_minhash.near_duplicates(table).collect()}
    assert got == {5: 5, 6: 5, 7: 7, 8: 8, 9: 9, 10: 10, 11: 10, 12: 12, 13: 10} | {i: i for i in ODD}


def test_near_duplicates_that_only_one_document_joins(spark):
    # Each copy has two changed words of its own: 0.82 like the first document, but 0.67 like each other.
    base = words(1, 104)
    text = {0: base}
    for i in range(1, 201):
        text[i] = list(base)
        for at in random.Random(i).sample(range(6, 98, 6), 2):
            text[i][at] = f"own{i}x{at}"
    got = order_minhash.near_duplicates(docs(spark, {i: " ".join(w) for i, w in text.items()})).collect()
    assert {r["component_id"] for r in got} == {0}


def _vectors(spark, matrix: np.ndarray):
    rows = [(i, v.tolist()) for i, v in enumerate(matrix)]
    odd = [(9000, None), (9020, [0.0] * 16), (9040, [float("nan")] * 16), (9060, [None] * 16), (9080, [])]
    return spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<float>"), [i for i, _ in odd]


def test_vector_links(spark):
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(600, 16))
    matrix[300:400] = matrix[0] + 0.1 * rng.normal(size=(100, 16))
    matrix[400:450] = 3 * matrix[50:100]
    table, odd = _vectors(spark, matrix.astype(np.float32))
    unit = matrix.astype(np.float32).astype(float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.95).sum(axis=1) - 1
    got = {r["vec_id"]: r for r in vector_links.similar_vectors(table).collect()}
    assert [got[i]["n_links"] for i in range(600)] == links.tolist()
    assert all(got[i]["n_links"] == 0 and got[i]["kept"] for i in odd)
    assert all(got[400 + i]["component_id"] == got[50 + i]["component_id"] for i in range(50))


def test_dense_groups_of_vectors_are_linked(spark):
    # Two groups, 0.99 alike inside and 0.96 between: each vector's nearest ones are all of its own group.
    rng = np.random.default_rng(3)
    matrix = 0.015 * rng.normal(size=(600, 16))
    matrix[:, 0] += 1
    matrix[300:, 1] += 0.25
    unit = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    links = (unit.astype(np.float32).astype(float) @ unit.T >= 0.95).sum(axis=1) - 1
    assert links.min() > 400
    got = {r["vec_id"]: r for r in vector_links.similar_vectors(_vectors(spark, unit)[0]).collect()}
    assert {got[i]["component_id"] for i in range(600)} == {0}
    assert np.abs(np.array([got[i]["n_links"] for i in range(600)]) - links).max() <= 1


def test_vector_search(spark):
    matrix = np.random.default_rng(2).normal(size=(900, 16)).astype(np.float32).astype(float)
    matrix[7] = matrix[3]
    table, _ = _vectors(spark, matrix)
    got: dict[int, list] = {}
    for r in vector_search.nearest(table.filter("vec_id % 20 = 0"), table, 10).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append(r["vec_id"])
    hits = 0
    for query in range(0, 900, 20):
        scores = matrix @ matrix[query]
        scores[query] = -np.inf
        hits += len(set(np.argsort(-scores, kind="stable")[:10]) & set(got[query]))
    assert len(got) == 45 and hits >= 0.9 * 450


def test_archives(spark, tmp_path):
    # The fifth page holds the bytes that start a gzip member.
    html = [None, "", "<p>é</p>", "<p>é</p>", "\x1f\x8b\x08 WARC/1.1 \r\n\r\n", "long " * 60_000]
    pages = spark.createDataFrame([(i, None if i == 2 else f"http://example.org/{i}\n", h) for i, h in enumerate(html)], "page_id bigint, url string, html string")
    files = warc.write_archives(pages, str(tmp_path / "warc"))
    for split in (100, 1 << 20):
        got = {r["record_id"]: r for r in warc.read_archives(spark, files, split).collect()}
        assert len(got) == len(html)
        for i, text in enumerate(html):
            data, row = (text or "").encode(), got[f"<urn:page:{i}>"]
            first = [(h or "").encode() for h in html].index(data)
            assert (row["payload_bytes"], row["payload_digest"]) == (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode())
            assert (row["record_type"], row["refers_to"]) == (("response", None) if first == i else ("revisit", f"<urn:page:{first}>"))
            assert row["payload"] == (data if first == i else None)


def test_repeated_passages(spark):
    passage = " ".join(words(50, 60))
    table = docs(spark, {i: " ".join(words(i, 30 + i)) + (f" {passage} " if i < 4 else " ") + "end " + " ".join(words(-i, 40)) for i in range(1, 8)} | ODD)
    got = chunk_dedup.repeated_passages(table).collect()
    assert {(r["doc_id"], r["removed"]) for r in got} == {(1, False), (2, True), (3, True)}
    text = {r["doc_id"]: r["text"].encode() for r in table.filter("doc_id < 8").collect()}
    assert all(text[r["doc_id"]][r["start"] : r["end"]] in text[r["other_doc_id"]] for r in got)


def test_passages_whose_chunks_stand_elsewhere(spark):
    # The first document holds every other chunk of the passage, each apart from the rest.
    passage = " ".join(words(55, 60))
    ends = [0, *chunk_dedup.chunk_ends(passage.encode()).tolist()]
    pieces = [passage[max(0, a - 16) : b] for a, b in zip(ends, ends[1:])][1::2]
    text = {1: " ".join(p + " ".join(words(100 + i, 9)) for i, p in enumerate(pieces))}
    text |= {i: f"{' '.join(words(i, 30))} {passage} {' '.join(words(-i, 30))}" for i in (2, 3)}
    got = chunk_dedup.repeated_passages(docs(spark, text)).collect()
    assert {(r["doc_id"], r["other_doc_id"], r["removed"]) for r in got} == {(2, 3, False), (3, 2, True)}


def test_every_passage_of_fifty_words_is_found(spark):
    text = {}
    for i in range(0, 1000, 2):
        passage = " ".join(words(5000 + i, 50))
        text |= {j: f"{' '.join(words(10_000 + j, 20))} {passage} {' '.join(words(20_000 + j, 20))}" for j in (i, i + 1)}
    got = {(r["doc_id"], r["other_doc_id"]) for r in chunk_dedup.repeated_passages(docs(spark, text)).collect()}
    assert got == {(i, i ^ 1) for i in range(1000)}


def test_mixing(spark):
    text = {i: " ".join(words(i, 50 + i)) for i in range(60)} | ODD
    got = mixing.mix(docs(spark, text)).collect()
    assert {r["doc_id"]: r["size"] for r in got} == {i: len((t or "").split()) for i, t in text.items()}
    for name in {r["source"] for r in got}:
        rows = [r for r in got if r["source"] == name]
        assert rows[0]["source_size"] == sum(r["size"] for r in rows)
        assert abs(sum(r["taken"] for r in rows) - rows[0]["target"]) <= 16
    assert sum({r["source"]: r["target"] for r in got}.values()) == pytest.approx(sum(r["size"] for r in got))
    assert all(r["taken"] <= 3 * r["size"] for r in got)
    again = mixing.mix(docs(spark, text).repartition(7)).collect()
    assert {r["doc_id"]: r["taken"] for r in again} == {r["doc_id"]: r["taken"] for r in got}
    mixed = mixing.mixed_documents(docs(spark, text)).collect()
    assert {r["doc_id"]: len(r["text"].split()) for r in mixed} == {r["doc_id"]: r["taken"] for r in got if r["taken"]}
    assert mixing.mix(docs(spark, {})).count() == 0


def test_targets_stop_at_the_cap(spark):
    sizes = spark.createDataFrame([("a", 1000), ("b", 10), ("c", 20), (None, 100)], "source string, size bigint")
    got = {r["source"]: r["target"] for r in mixing.source_targets(sizes).collect()}
    # b and c stop at 30 and 60; the rest is shared by a and null, which both weigh 1, until null stops at 300.
    assert got == pytest.approx({"b": 30, "c": 60, None: 300, "a": 740})


def test_apportionment_is_by_highest_quotients(spark):
    votes = {1: 530, 2: 240, 3: 230, 4: 9}
    table = spark.createDataFrame([("g", k, v, 13) for k, v in votes.items()], "g string, k bigint, votes bigint, seats bigint")
    seats = dict.fromkeys(votes, 0)
    for _ in range(13):
        seats[max(votes, key=lambda k: (votes[k] / (2 * seats[k] + 1), -k))] += 1
    assert {r["k"]: r["quota"] for r in mixing.apportion(table, ["g"], "k", "votes", "seats").collect()} == seats


def test_shared_buckets_read_their_keys_once(spark):
    read = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            read.add(len(batch))
            yield batch

    rows = [(1, 10), (1, 10), (2, 10), (3, 20), (3, 20), (4, 30), (5, 30), (1, 30)]
    keys = spark.createDataFrame(rows, "id bigint, bucket bigint").mapInArrow(count, "id bigint, bucket bigint")
    got = sorted((r["bucket"], r["id"], r["leader"]) for r in candidates.shared_buckets(keys).collect())
    assert got == [(10, 1, 1), (10, 2, 1), (30, 1, 1), (30, 4, 1), (30, 5, 1)]
    assert read.value == len(rows)


def test_tokens_shared_by_chance_make_no_pair(spark):
    pick = random.Random(3)
    known = [pick.getrandbits(63) for _ in range(500)]
    sets = [pick.sample(known, 50) for _ in range(80)]
    sets.append(sets[0][:47] + [1, 2, 3])
    table = spark.createDataFrame([(i, i, s) for i, s in enumerate(sets)], "id bigint, component bigint, tokens array<bigint>")
    assert {tuple(sorted(r)) for r in candidates.rare_pairs(table, 0.8).collect()} == {(0, 80)}


def test_variants_of_one_text_do_not_become_a_row_per_pair(spark):
    pick = random.Random(5)
    base = [pick.getrandbits(63) for _ in range(400)]
    sets = []
    for _ in range(700):  # about 0.7 alike
        sets.append(list(base))
        for at in pick.sample(range(400), 37):
            sets[-1][at] = pick.getrandbits(63)
    sets.append(sets[0][:380] + [pick.getrandbits(63) for _ in range(20)])
    table = spark.createDataFrame([(i, i, s) for i, s in enumerate(sets)], "id bigint, component bigint, tokens array<bigint>")
    got = [tuple(sorted(r)) for r in candidates.rare_pairs(table, 0.8).collect()]
    assert (0, 700) in got and len(got) < len(sets)
