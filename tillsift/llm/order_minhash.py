"""Near-duplicate documents by order MinHash and banded alignment.

A sketch holds the few smallest k-mers of a text under a random order, in the
order in which they stand in the text, so that moved passages change it as
edits do.  Repeated k-mers are told apart by their occurrence.  Documents that
agree in a band of sketches are candidates, and an alignment of their k-mers
inside a diagonal band decides.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsift.llm.candidates import link_members, shared_buckets
from tillsift.llm.components import connected_components
from tillsift.llm.shared import kept_in_worker, only_ids, stored

WORD = re.compile(r"\w+")
KMER = 5
SIMILARITY = 0.8
PER_SKETCH = 3
SKETCHES_PER_BAND = 2
BANDS = 16
ODD = np.uint64(0x9E3779B97F4A7C15)


class _WordHashes(dict):
    def __missing__(self, word: str) -> int:
        if len(self) > 800_000:
            self.clear()
        self[word] = value = int.from_bytes(blake2b(word.encode("utf-8", "surrogatepass"), digest_size=8).digest(), "little")
        return value


def _mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(29))


def kmers(text: str) -> np.ndarray:
    """Hashes of a text's k-mers of words, each labelled by its occurrence.

    Letter case and punctuation do not count.  A text of one to four words is
    a single k-mer; one without words has none.
    """
    hashes = kept_in_worker("word hashes", _WordHashes)
    words = np.array([hashes[w] for w in WORD.findall(text.lower())], np.uint64)
    if not len(words):
        return words
    width = min(KMER, len(words))
    found = np.zeros(len(words) - width + 1, np.uint64)
    for i in range(width):
        found = found * ODD + words[i : i + len(found)]
    found = _mix(found)
    order = np.argsort(found, kind="stable")
    ranked = found[order]
    first = np.concatenate([[True], ranked[1:] != ranked[:-1]])
    if not first.all():
        starts = np.flatnonzero(first)
        occurrence = np.arange(len(ranked)) - np.repeat(starts, np.diff(np.append(starts, len(ranked))))
        found[order] = _mix(ranked + occurrence.astype(np.uint64) * ODD)
    return found


def sketch(found: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """One hash per seed of the smallest k-mers in text order."""
    taken = min(PER_SKETCH, len(found))
    result = np.zeros(len(seeds), np.uint64)
    rows = max(1, 1_000_000 // len(found))
    for at in range(0, len(seeds), rows):
        ranks = found * seeds[at : at + rows, None]
        least = np.sort(np.argpartition(ranks, taken - 1, axis=1)[:, :taken], axis=1)
        for i in range(taken):
            result[at : at + rows] = result[at : at + rows] * ODD + found[least[:, i]]
    return result


def signatures(docs: DataFrame) -> DataFrame:
    """``id``, ``digest`` (of all k-mers in order), ``size`` (k-mers) and ``bands`` of every text; null counts as empty."""
    seeds = np.random.default_rng(5).integers(1, 2**63, BANDS * SKETCHES_PER_BAND, np.uint64) * np.uint64(2) + np.uint64(1)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests, sizes, bands = [], [], []
            for text in batch.column("text"):
                found = kmers(text.as_py())
                digests.append(blake2b(found.tobytes(), digest_size=16).digest())
                sizes.append(len(found))
                keys = np.zeros(0, np.uint64)
                if len(found):
                    keys = np.arange(BANDS, dtype=np.uint64)
                    for part in sketch(found, seeds).reshape(SKETCHES_PER_BAND, BANDS):
                        keys = _mix(keys * ODD + part)
                bands.append(keys.view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(digests, pa.binary()), pa.array(sizes, pa.int64()), pa.array(bands, pa.list_(pa.int64()))], ["id", "digest", "size", "bands"])

    texts = docs.select(F.col("doc_id").alias("id"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(sign, "id bigint, digest binary, size bigint, bands array<bigint>")


def alignment_similarity(left: np.ndarray, right: np.ndarray) -> float:
    """Aligned k-mers over all k-mers of two labelled k-mer lists.

    Labelled k-mers are unique in a text, so the longest common subsequence is
    the longest rising run of matched places.  Places further apart than the
    similarity threshold leaves room for lie outside the band.
    """
    both = len(left) + len(right)
    _, at_left, at_right = np.intersect1d(left, right, assume_unique=True, return_indices=True)
    order = np.argsort(at_left)
    places = at_right[order][np.abs(at_left - at_right)[order] <= (1 - SIMILARITY) * both]
    if len(places) < SIMILARITY * (both - len(places)):
        return len(places) / max(1, both - len(places))
    if (np.diff(places) < 0).any():
        ends: list[int] = []
        for place in places.tolist():
            at = bisect_left(ends, place)
            ends[at : at + 1] = [place]
        places = ends
    return len(places) / (both - len(places))


def _verified(texts: DataFrame, pairs: DataFrame) -> DataFrame:
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            last, left, keep = None, None, []
            for a, x, y in zip(batch.column("a").to_pylist(), batch.column("text_a"), batch.column("text_b")):
                if a != last:
                    last, left = a, kmers(x.as_py())
                keep.append(alignment_similarity(left, kmers(y.as_py())) >= SIMILARITY)
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    left = texts.select(F.col("id").alias("a"), F.col("text").alias("text_a"))
    right = texts.select(F.col("id").alias("b"), F.col("text").alias("text_b"))
    return pairs.join(right, "b").join(left, "a").select("a", "b", "text_a", "text_b").mapInArrow(check, "a bigint, b bigint")


def _all_kmers(texts: DataFrame) -> DataFrame:
    """``id`` and ``tokens``, the labelled k-mers of every text."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, text in enumerate(batch.column("text")):
                tokens = pa.array([kmers(text.as_py()).view(np.int64)], pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([batch.column("id").slice(at, 1), tokens], ["id", "tokens"])

    return texts.select("id", "text").mapInArrow(sets, "id bigint, tokens array<bigint>")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Group documents whose five-word shingles align to 0.8 or more.

    Reads ``doc_id`` and ``text``, whatever other columns there are.  Returns
    one row per document: ``doc_id``, ``component_id`` (the smallest doc_id
    that near copies lead to) and ``kept`` (true for that document).  Texts
    that are null, empty or without words match nothing, not even each other.
    """
    signed = stored(signatures(docs), "signatures")
    classes = signed.filter("size > 0").groupBy("digest").agg(F.min("id").alias("first"))
    same = signed.filter("size > 0").select("id", "digest").join(classes, "digest").select("id", "first")
    same = stored(same, "same")
    members = shared_buckets(
        signed.join(same.filter("id = first").select("id"), "id").select("id", F.explode("bands").alias("bucket"))
    )
    ids = stored(members.select("id").distinct(), "ids")
    texts = stored(only_ids(docs.select(F.col("doc_id").alias("id"), "text"), ids), "texts")
    sizes = signed.select("id", "size")

    def verify(pairs: DataFrame) -> DataFrame:
        sized = pairs.join(sizes.toDF("a", "x"), "a").join(sizes.toDF("b", "y"), "b")
        return _verified(texts, sized.filter(F.least("x", "y") >= SIMILARITY * F.greatest("x", "y")).select("a", "b"))

    links = link_members(members, lambda some: _all_kmers(only_ids(texts, some)), verify, SIMILARITY)
    groups = connected_components(links)
    found = same.join(groups.withColumnRenamed("id", "first"), "first", "left").select("id", F.coalesce("component_id", "first").alias("component_id"))
    return (
        signed.select("id").join(found, "id", "left")
        .select(F.col("id").alias("doc_id"), F.coalesce("component_id", "id").alias("component_id"))
        .withColumn("kept", F.col("doc_id") == F.col("component_id"))
    )
