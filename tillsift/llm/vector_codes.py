"""Vector compression to a few bytes, by product quantization in whole numbers.

Vectors are scaled to integers and cut into parts; each part is replaced by
the number of the nearest entry in its position's codebook.  A Walsh-Hadamard
transform of parts and entries keeps squared distances, scaled by its length,
and puts the slow changes first, so that a few of its terms rule most entries
out.  All arithmetic is exact, hence the codes do not depend on the machine or
on how the table is partitioned.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsift.llm.shared import stored

SCALE = 1024
LARGEST = 2**36  # larger components count as this, so that sums stay whole numbers of 64 bits
ROWS_PER_BLOCK = 256


@dataclass
class Codebooks:
    """``entries[part, entry, position]`` of the integers that stand for vectors of ``length`` components."""

    entries: np.ndarray
    length: int


@cache
def _by_sequency(size: int) -> np.ndarray:
    """The rows of the transform, ordered by how often their signs change."""
    signs = np.ones((1, 1), np.int64)
    while len(signs) < size:
        signs = np.block([[signs, signs], [signs, -signs]])
    return np.argsort((np.diff(signs) != 0).sum(axis=1))


def walsh(rows: np.ndarray) -> np.ndarray:
    """The Walsh-Hadamard transform of each row, padded with zeros to a power of two, slowest changes first."""
    size = 1 << max(0, rows.shape[1] - 1).bit_length()
    values = np.zeros((len(rows), size), rows.dtype)
    values[:, : rows.shape[1]] = rows
    half = 1
    while half < size:
        pairs = values.reshape(len(rows), -1, 2, half)
        values = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(rows), size)
        half *= 2
    return values[:, _by_sequency(size)]


def _still_near(rows: np.ndarray, entries: np.ndarray, sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row's distance to the entry that leads so far, and which entries are not beyond it yet."""
    bound = ((rows - entries[sums.argmin(axis=1)]) ** 2).sum(axis=1)
    return bound, sums <= bound[:, None]


def nearest_entries(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each part and its squared distance; of equally near entries the first.

    The squared differences are summed term by term.  The entry that leads by
    the first terms sets a bound, and every further term drops the entries
    beyond it.  All entries are summed as long as, by a look at a few rows,
    most are still within the bound, because dropping single ones costs more.
    """
    size = 1 << max(0, parts.shape[1] - 1).bit_length()
    largest = max(np.abs(parts).max(initial=0), np.abs(entries).max(initial=0))
    if int(largest) ** 2 * 4 * size**3 >= 2**63:
        parts, entries = parts.astype(object), entries.astype(object)  # Python's integers do not overflow
    entries = walsh(entries)
    by_term = np.ascontiguousarray(entries.T)
    chosen, distances = np.zeros(len(parts), np.int64), np.zeros(len(parts), parts.dtype)
    for at in range(0, len(parts), ROWS_PER_BLOCK):
        rows = walsh(parts[at : at + ROWS_PER_BLOCK])
        sums = np.zeros((len(rows), len(entries)), rows.dtype)
        step = np.empty_like(sums)
        done = 0
        while done < size:
            np.subtract(rows[:, done, None], by_term[done], out=step)
            np.multiply(step, step, out=step)
            np.add(sums, step, out=sums)
            done += 1
            if done % max(1, size // 8) == 0 and _still_near(rows[:8], entries, sums[:8])[1].mean() < 0.1:
                break
        bound, near = _still_near(rows, entries, sums)
        row, entry = np.nonzero(near)
        left = sums[row, entry]
        for term in range(done, size):
            left += (rows[row, term] - by_term[term][entry]) ** 2
            near = left <= bound[row]
            row, entry, left = row[near], entry[near], left[near]
        # Entries are left in ascending order within each row, and never none.
        least = np.minimum.reduceat(left, np.searchsorted(row, np.arange(len(rows))))
        best = np.flatnonzero(left == least[row])
        best = best[np.unique(row[best], return_index=True)[1]]
        chosen[at : at + len(rows)], distances[at : at + len(rows)] = entry[best], least // size
    return chosen, distances


def _usable(vector: str) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    return F.col(vector).isNotNull() & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))


def _integers(vectors: pa.Array, shape: tuple[int, int]) -> np.ndarray:
    """Scaled components by part, vector and position; short vectors end in zeros."""
    parts, width = shape
    whole = np.zeros((len(vectors), parts * width), np.int64)
    lengths = np.diff(vectors.offsets.to_numpy())
    values = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * SCALE)
    whole[np.arange(parts * width) < lengths[:, None]] = np.clip(values, -LARGEST, LARGEST).astype(np.int64)
    return whole.reshape(len(vectors), parts, width).transpose(1, 0, 2)


def fit(vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4) -> Codebooks:
    """Learn codebooks from all of ``vectors`` (vec_id, embedding).

    Each starts as the parts of the vectors with the smallest ids; every round
    assigns all parts and moves each entry to the floor of its parts' mean.
    Entries without parts stay.  Only sums reach the driver, one per number in
    the codebooks.  The table is read once a round.
    """
    usable = vectors.filter(_usable("embedding")).select("vec_id", "embedding")
    length = usable.agg(F.max(F.size("embedding"))).first()[0] or 0
    shape = (parts, -(-length // parts))
    first = usable.orderBy(F.col("vec_id").asc_nulls_last(), "embedding").limit(entries).collect()
    books = _integers(pa.array([r["embedding"] for r in first], pa.list_(pa.float64())), shape).copy()

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((parts, books.shape[1], shape[1] + 1), np.int64)  # with a count behind each sum
        for batch in batches:
            for part, rows in enumerate(_integers(batch.column("embedding"), shape)):
                chosen, _ = nearest_entries(rows, books[part])
                np.add.at(totals[part], chosen, np.pad(rows, ((0, 0), (0, 1)), constant_values=1))
        slots = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(totals.ravel()[slots])], ["slot", "total"])

    for _ in range(rounds if first else 0):
        found = usable.select("embedding").mapInArrow(sums, "slot bigint, total bigint")
        totals = np.zeros((parts, len(first), shape[1] + 1), object)
        for slot, total in found.groupBy("slot").agg(F.sum(F.col("total").cast("decimal(38,0)"))).collect():
            totals.flat[slot] = int(total)
        used = totals[:, :, -1] > 0
        books[used] = totals[used][:, :-1] // totals[used][:, -1:]
    return Codebooks(books, length)


def encode(vectors: DataFrame, books: Codebooks) -> DataFrame:
    """Codes of ``vectors`` (vec_id, embedding, label).

    Returns ``vec_id``, ``label``, ``code`` (one byte per part, in hex) and
    ``error``, the squared distance to what the code stands for, in scaled
    units; an error beyond 64 bits counts as the largest number of 64 bits.
    Vectors that are null or hold null or non-finite components are dropped.
    """
    parts, _, width = books.entries.shape

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [nearest_entries(rows, books.entries[part]) for part, rows in enumerate(_integers(batch.column("embedding"), (parts, width)))]
            codes = np.stack([chosen for chosen, _ in found], axis=1).astype(np.uint8)
            errors = np.minimum(sum(distances for _, distances in found), 2**63 - 1).astype(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("label"), pa.array([c.tobytes().hex() for c in codes], pa.string()), pa.array(errors)], ["vec_id", "label", "code", "error"])

    usable = vectors.filter(_usable("embedding")).select(F.col("vec_id").cast("long"), "embedding", F.col("label").cast("string"))
    return usable.mapInArrow(assign, "vec_id bigint, label string, code string, error bigint")


def with_label_errors(codes: DataFrame, copies: int = 32) -> DataFrame:
    """Add ``label_error``, the error summed over all vectors of the label; null is a label too.

    The sums are joined in ``copies`` of which each row meets one, so that a
    label with a large share of the rows is dealt out over as many tasks.
    """
    codes = stored(codes, "codes").withColumn("origin", F.struct("label"))
    largest = F.lit(2**63 - 1).cast("decimal(38,0)")
    sums = codes.groupBy("origin").agg(F.least(F.sum(F.col("error").cast("decimal(38,0)")), largest).cast("long").alias("label_error"))
    dealt = sums.withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(copies - 1))))
    return codes.withColumn("copy", F.pmod(F.hash("vec_id"), F.lit(copies))).join(dealt, ["origin", "copy"]).drop("origin", "copy")
