"""Byte-level BPE encoding and decoding by vocabulary lookup instead of merging.

Merging pair by pair takes time that grows faster than a piece's length.  But
a row of tokens is what the merges give exactly if every two neighbours stay
apart when merged on their own.  So the longest token that matches is taken at
each place, and exchanged for a shorter one where it does not go with its
neighbour.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Callable, Iterator
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from tillsift.llm.shared import Remembered

# Contractions, then words, numbers and other signs with a space before them, then white space.
PIECES = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
# The same for plain ASCII, which takes half the time.
ASCII_PIECES = re.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?[A-Za-z]+| ?[0-9]+| ?[^\t-\r A-Za-z0-9]+|[\t-\r ]+(?![^\t-\r ])|[\t-\r ]+""")
REMEMBERED = 300_000
LONGEST_REMEMBERED = 64
BATCH_BYTES = 16_000_000


def read_ranks(file: str) -> dict[bytes, int]:
    """Tokens and their ids, which are also the order of the merges, from a rank file."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, Path(file).read_bytes().splitlines())}


class BytePairEncoder:
    """Token ids of texts under a vocabulary of ranked byte strings.

    The vocabulary holds every single byte, and no token outranks the two that
    merge into it, as in every vocabulary learned by merging.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.packed = {token: rank.to_bytes(4, "little") for token, rank in ranks.items()}
        self.automaton = ahocorasick.Automaton()
        for token in ranks:
            self.automaton.add_word(token.decode("latin-1"), token)  # as Latin-1 every byte is one character
        self.automaton.make_automaton()
        self.halves = Remembered(self.last_merge, len(ranks))
        self.shorter = Remembered(self.next_shorter, len(ranks))
        self.edges = Remembered(self.edge, 2 * len(ranks))
        self.apart = Remembered(self.stay_apart, REMEMBERED)
        self.pieces = Remembered(lambda piece: self.encode_piece(piece.encode()), REMEMBERED)

    def last_merge(self, token: bytes) -> tuple[bytes, ...]:
        """The two tokens that merging a token's bytes joins last; empty if merging does not lead to the token."""
        parts = [token[i : i + 1] for i in range(len(token))]
        while len(parts) > 2:
            joined = [a + b for a, b in zip(parts, parts[1:])]
            at = min(range(len(joined)), key=lambda i: self.ranks.get(joined[i], len(self.ranks) + 1))
            if joined[at] not in self.ranks:
                return ()
            parts[at : at + 2] = [joined[at]]
        return tuple(parts)

    def next_shorter(self, token: bytes) -> bytes:
        """The longest token that merging makes and that ``token`` starts with; empty if there is none."""
        return next((token[:n] for n in range(len(token) - 1, 0, -1) if token[:n] in self.ranks and self.halves[token[:n]]), b"")

    def edge(self, side: tuple[bytes, int]) -> list[tuple[bytes, int]]:
        """What stands at a token's start (0) or end (-1) as it is merged, last first, each with the rank of its next merge."""
        token, end = side
        found = [(token, len(self.ranks) + 1)]
        while len(token) > 1:
            found.append((self.halves[token][end], self.ranks[token]))
            token = found[-1][0]
        return found

    def stay_apart(self, pair: tuple[bytes, bytes]) -> bool:
        """Whether merging the bytes of two tokens in a row gives these two again.

        Goes back through all that ever met at their border: none of it may
        have a merge that comes before the next one on either side.  Of equal
        ranks the merge further left comes first.
        """
        left, right = self.edges[pair[0], -1], self.edges[pair[1], 0]
        i = j = 0
        while True:
            (a, a_until), (b, b_until) = left[i], right[j]
            rank = self.ranks.get(a + b)
            if rank is not None and rank < a_until and rank <= b_until:
                return False
            # The later of the two merges is undone first.
            a_made, b_made = (self.ranks[x] if len(x) > 1 else -1 for x in (a, b))
            if a_made == b_made == -1:
                return True
            if a_made > b_made:
                i += 1
            else:
                j += 1

    def longest(self, piece: str, at: int) -> bytes:
        token = next(self.automaton.iter_long(piece, at))[1]
        return token if self.halves[token] else self.shorter[token]

    def encode_piece(self, piece: bytes) -> bytes:
        """Ids of one piece, as little-endian unsigned 32-bit numbers."""
        if piece in self.ranks:
            return self.packed[piece]
        letters = piece.decode("latin-1")
        taken: list[bytes] = []
        # Only one row of tokens leads to each place, so a place that was left once need not be tried again.
        left = bytearray(len(piece) + 1)
        at, token = 0, self.longest(letters, 0)
        while True:
            while token and (left[at + len(token)] or (taken and not self.apart[taken[-1], token])):
                token = self.shorter[token]
            if token:
                taken.append(token)
                at += len(token)
                if at == len(piece):
                    return b"".join(map(self.packed.__getitem__, taken))
                token = self.longest(letters, at)
            else:
                left[at] = True
                last = taken.pop()
                at -= len(last)
                token = self.shorter[last]

    def encode(self, text: str) -> bytes:
        """Ids of a whole text, as little-endian unsigned 32-bit numbers."""
        known, encode_piece = self.pieces, self.encode_piece
        pieces = (ASCII_PIECES if text.isascii() else PIECES).findall(text)
        return b"".join([known[p] if len(p) <= LONGEST_REMEMBERED else encode_piece(p.encode()) for p in pieces])

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


_READY: dict[str, BytePairEncoder] = {}


def _encoder(ranks: Broadcast, name: str) -> BytePairEncoder:
    """One encoder per worker process and vocabulary, so that what it remembers lasts over tasks."""
    if name not in _READY:
        _READY.clear()
        _READY[name] = BytePairEncoder(ranks.value)
    return _READY[name]


def _converted(rows: DataFrame, ranks_file: str, column: str, result: str, kept: list[str], change: Callable[[BytePairEncoder, bytes], bytes]) -> DataFrame:
    """The columns ``kept`` and the binary ``result``, made from the binary ``column``, in batches of bounded size."""
    ranks = rows.sparkSession.sparkContext.broadcast(read_ranks(ranks_file))

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(ranks, ranks_file)
        for batch in batches:
            start, size, done = 0, 0, []
            for at, value in enumerate(batch.column(column), 1):
                done.append(change(encoder, value.as_py()))
                size += len(done[-1])
                if size > BATCH_BYTES or at == len(batch):
                    part = batch.slice(start, at - start)
                    yield pa.RecordBatch.from_arrays([*(part.column(c) for c in kept), pa.array(done, pa.binary())], [*kept, result])
                    start, size, done = at, 0, []

    return rows.mapInArrow(convert, StructType([*rows.select(kept).schema, StructField(result, BinaryType())]))


def encode(docs: DataFrame, ranks_file: str) -> DataFrame:
    """``doc_id`` and ``ids`` of every text, as little-endian unsigned 32-bit numbers.

    Reads ``doc_id`` and ``text``, whatever other columns there are.  A null or
    empty text has no ids.  Special tokens' names in a text are ordinary text;
    bytes that are not valid UTF-8 count as U+FFFD.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    return _converted(texts, ranks_file, "text", "ids", ["doc_id"], lambda encoder, text: encoder.encode(text.decode("utf-8", "replace")))


def decode(encoded: DataFrame, ranks_file: str) -> DataFrame:
    """``doc_id``, ``ids`` and the ``text`` that they stand for, in UTF-8 bytes; null ids stand for an empty one."""
    ids = encoded.select("doc_id", F.coalesce("ids", F.lit(b"")).alias("ids"))
    return _converted(ids, ranks_file, "ids", "text", ["doc_id", "ids"], BytePairEncoder.decode)
