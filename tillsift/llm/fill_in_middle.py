"""Documents rearranged so that a model learns to fill in their middle.

Texts stay UTF-8 bytes.  The only thing kept about their characters is where
the few longer than a byte stand and how many extra bytes they bring, so that
places in characters and in bytes convert by a search in that short list, and
by none at all in plain ASCII.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
BATCH_BYTES = 16_000_000


class CharacterIndex:
    """Converts places in a UTF-8 text between code points and bytes."""

    def __init__(self, text: bytes):
        self.in_bytes = np.zeros(0, np.int64)
        self.extra = np.zeros(1, np.int64)  # extra bytes of the first n longer characters
        if not text.isascii():
            data = np.frombuffer(text, np.uint8)
            self.in_bytes = np.flatnonzero(data >= 0xC0)  # their first bytes
            first = data[self.in_bytes]
            self.extra = np.append(0, np.cumsum(1 + (first >= 0xE0) + (first >= 0xF0)))
        self.in_characters = self.in_bytes - self.extra[:-1]
        self.length = len(text) - int(self.extra[-1])

    def to_bytes(self, place: int) -> int:
        return place + int(self.extra[np.searchsorted(self.in_characters, place)])

    def to_characters(self, place: int) -> int:
        return place - int(self.extra[np.searchsorted(self.in_bytes, place)])


def line_ends(text: bytes) -> np.ndarray:
    """Where lines end, in bytes; text behind the last line break is a line as well."""
    ends = np.flatnonzero(np.frombuffer(text, np.uint8) == 0x0A) + 1
    return ends if not text or text.endswith(b"\n") else np.append(ends, len(text))


def _rearranged(text: bytes, draws: tuple[int, ...], unit: str, plain_from: int, spm_below: int) -> tuple:
    """Units, form, characters before and in the middle, and the output of one text."""
    if unit == "line":
        ends = line_ends(text)
        units = len(ends)
    else:
        index = CharacterIndex(text)
        units = index.length
    if not text or any(m.encode() in text for m in (PREFIX, SUFFIX, MIDDLE)) or draws[2] % 100 >= plain_from:
        return units, "plain", None, None, text
    cuts = sorted(draw % (units + 1) for draw in draws[:2])
    if unit == "line":
        index = CharacterIndex(text)
        first, second = (int(ends[cut - 1]) if cut else 0 for cut in cuts)
        cuts = [index.to_characters(first), index.to_characters(second)]
    else:
        first, second = map(index.to_bytes, cuts)
    prefix, middle, suffix = text[:first], text[first:second], text[second:]
    p, s, m = PREFIX.encode(), SUFFIX.encode(), MIDDLE.encode()
    if draws[3] % 100 < spm_below:
        return units, "spm", cuts[0], cuts[1] - cuts[0], b"".join([s, suffix, p, prefix, m, middle])
    return units, "psm", cuts[0], cuts[1] - cuts[0], b"".join([p, prefix, s, suffix, m, middle])


def fill_in_middle(docs: DataFrame, unit: str = "line", percent: int = 100, spm_percent: int = 50, seed: int = 7) -> DataFrame:
    """Move the middle of each text to its end, behind markers.

    Reads ``doc_id`` and ``text``, whatever other columns there are; a null
    text counts as empty.  Two cuts between units, lines or characters, are
    drawn from a digest of ``seed`` and doc_id, so equal ids give equal draws
    in every run.  Returns ``doc_id``, ``n`` (units), ``form``,
    ``prefix_chars``, ``middle_chars`` (code points) and ``output``.  The form
    is ``psm`` (prefix, suffix, middle), ``spm`` (suffix first) or ``plain``,
    the text as it is: for empty texts, texts that hold a marker themselves
    and all but ``percent`` of the rest.
    """
    if unit not in ("line", "character"):
        raise ValueError(f"unit must be 'line' or 'character', not {unit!r}")
    names = ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"]
    types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.binary()]

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    def rearrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, size = [], 0
            for doc, value in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                text = value.as_py()
                draws = struct.unpack(">4I", sha256(f"{seed}:{'' if doc is None else doc}".encode()).digest()[:16])
                rows.append((doc, *_rearranged(text, draws, unit, percent, spm_percent)))
                size += len(text)
                if size > BATCH_BYTES:
                    yield batch_of(rows)
                    rows, size = [], 0
            if rows:
                yield batch_of(rows)

    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    found = texts.mapInArrow(rearrange, "doc_id bigint, n bigint, form string, prefix_chars bigint, middle_chars bigint, output binary")
    return found.withColumn("output", F.col("output").cast("string"))


def restored(output: Column, form: Column) -> Column:
    """The text that an output was made from."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    return (
        F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
        .when(form == "spm", F.concat(parts[2], parts[3], parts[1]))
        .otherwise(output)
    )
