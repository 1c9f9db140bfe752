"""Repeated passages by content-defined chunking.

A gear rolling hash cuts texts where their own bytes say so, hence a passage
is cut alike wherever it stands, whatever was inserted before it.  Chunks too
short to tell a true repeat from chance are joined with the next ones.  They
meet by digest, and those that other documents repeat form passages where they
touch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from xxhash import xxh3_64_digest

from tillsift.llm.shared import stored

GEAR = np.random.default_rng(3).integers(0, 2**16, 256, np.uint16)
HASHED_BYTES = 16  # that the rolling hash depends on
LONGEST = 64
# A joined chunk is this long at least.  Two documents that share a passage of
# HASHED_BYTES + 2 * LONGEST + MIN_BYTES = 254 bytes share a joined chunk for
# certain; 50 words have some 300.
MIN_BYTES = 110


def chunk_ends(data: bytes) -> np.ndarray:
    """Ends of a text's chunks, 32 bytes long on average and ``LONGEST`` at most.

    A text is cut where the gear hash is the least of any ``LONGEST`` places
    in a row.  Of neighbouring cuts only the first counts, so that a text of
    one repeated character is not cut at every byte but left whole.
    """
    if not data:
        return np.zeros(0, np.int64)
    rolling = GEAR[np.frombuffer(data, np.uint8)]
    for shift in (1, 2, 4, 8):
        rolling[shift:] += rolling[:-shift] << np.uint16(shift)
    least = rolling[HASHED_BYTES - 1 :].copy()
    places = len(least) - LONGEST + 1
    if places <= 0:
        return np.array([len(data)])
    for shift in (1, 2, 4, 8, 16, 32):
        np.minimum(least[:-shift], least[shift:], out=least[:-shift])
    # A place is the least of some row if it is as small as the largest minimum of the rows around it.
    highest = np.zeros(places + LONGEST - 1, np.uint16)
    highest[:places] = least[:places]
    for shift in (1, 2, 4, 8, 16, 32):
        highest[shift:] = np.maximum(highest[shift:], highest[:-shift])
    cut = rolling[HASHED_BYTES - 1 :] == highest
    cut[1:] &= ~cut[:-1]
    return np.union1d(np.flatnonzero(cut) + HASHED_BYTES, [len(data)])


def _joined(ends: np.ndarray, length: int) -> np.ndarray:
    """Start and end of the fewest chunks in a row, from each chunk on, that have ``length`` bytes together."""
    cuts = np.concatenate([[0], ends])
    upto = np.searchsorted(cuts, cuts + length)
    whole = upto < len(cuts)
    return np.stack([cuts[whole], cuts[upto[whole]]], axis=1)


def spans(docs: DataFrame, length: int) -> DataFrame:
    """``doc_id``, ``digest``, ``start`` and ``end`` (bytes of the UTF-8 text) of all joined chunks."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch.slice(at, 1000)
                found = []
                digests = bytearray()
                for text in part.column("text"):
                    data = text.as_buffer().to_pybytes()
                    found.append(_joined(chunk_ends(data), length))
                    for start, end in found[-1].tolist():
                        digests += xxh3_64_digest(data[start:end])
                owners = np.repeat(part.column("doc_id").to_numpy(zero_copy_only=False), [len(f) for f in found])
                places = np.concatenate(found)
                yield pa.RecordBatch.from_arrays([pa.array(owners, pa.int64()), pa.array(np.frombuffer(digests, np.int64)), pa.array(places[:, 0], pa.int64()), pa.array(places[:, 1], pa.int64())], ["doc_id", "digest", "start", "end"])

    texts = docs.filter("length(text) > 0").select("doc_id", F.col("text").cast("binary").alias("text"))
    return texts.mapInArrow(cut, "doc_id bigint, digest bigint, start bigint, end bigint")


def repeated_passages(docs: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """Passages that stand in more than one document.

    Reads ``doc_id`` and ``text`` only.  Returns one row per passage and
    document: ``doc_id``, ``start`` and ``end`` (bytes of the UTF-8 text),
    ``other_doc_id`` (the document that holds most of it, of those that come
    first or last with a part of ``min_bytes``) and ``removed``, false in the document with the smallest doc_id, which keeps
    the passage.  Texts that are null, empty or without repeats have no row.
    """
    cut = stored(spans(docs, min_bytes), "spans")
    repeated = cut.groupBy("digest").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).filter("first < last")
    removed = F.col("doc_id") != F.col("first")
    found = cut.join(repeated, "digest").select("doc_id", "start", "end", removed.alias("removed"), F.when(removed, F.col("first")).otherwise(F.col("last")).alias("other"))
    in_text = Window.partitionBy("doc_id", "removed").orderBy("start", "end")
    reached = F.max("end").over(in_text.rowsBetween(Window.unboundedPreceding, -1))
    runs = found.withColumn("breaks", F.coalesce(F.col("start") > reached, F.lit(True)).cast("int")).withColumn("run", F.sum("breaks").over(in_text))
    shares = runs.groupBy("doc_id", "removed", "run", "other").agg(F.min("start").alias("start"), F.max("end").alias("end"), F.count("*").alias("spans"))
    passages = shares.groupBy("doc_id", "removed", "run").agg(F.min("start").alias("start"), F.max("end").alias("end"), F.max_by("other", F.struct("spans", -F.col("other"))).alias("other_doc_id"))
    # Where a removed passage ends, a few more bytes may by chance agree with yet another document.
    removed_ends, removed_starts = (F.when(F.col("removed"), F.col(c)) for c in ("end", "start"))
    by_start = Window.partitionBy("doc_id").orderBy("start", "end", "removed")
    free_from = F.greatest("start", F.max(removed_ends).over(by_start.rowsBetween(Window.unboundedPreceding, -1)))
    free_upto = F.least("end", F.min(removed_starts).over(by_start.rowsBetween(1, Window.unboundedFollowing)))
    own = passages.withColumn("free", free_upto - free_from).filter(F.col("removed") | (F.col("free") >= min_bytes))
    return own.select("doc_id", "start", "end", "other_doc_id", "removed")
