"""Best-fit packing of tokenized documents into fixed-length sequences.

The plan works on a histogram of piece lengths instead of on pieces: best-fit
decreasing places whole counts at once, which gives runs of slots.  Pieces
then take their slots by a join on their rank within their length, so only the
histogram, of at most one row per length, ever reaches the driver.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tillsift.llm.shared import kept_in_worker, stored

RANKS_PER_BLOCK = 1024
RANKS_PER_BUCKET = 50_000
CHUNK_BYTES = 1_000_000
CACHE_BYTES = 100_000_000  # of each half of the words, counting WORD_BYTES for what keeping one takes
WORD_BYTES = 150
# How the vocabulary divides a word in lower case: each part ends in a token that ends a word.
WORD_PARTS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")


class WordTokenizer:
    """Token ids of texts through a cache of words.

    White space always separates tokens, so a text's ids are those of its
    words in a row.  ASCII letters are put in lower case first, as the
    vocabulary has no upper case.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.ends_word = np.zeros(self.tokenizer.get_vocab_size(), bool)
        for token, number in self.tokenizer.get_vocab().items():
            self.ends_word[number] = token.endswith("</w>")
        # When the newer words have filled their room they become the older ones, and those in use move back.
        self.words: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}
        self.room = CACHE_BYTES

    def encode(self, parts: list[list[bytes]]) -> list[bytes]:
        """The ids of each list of words in a row, as little-endian unsigned 32-bit numbers."""
        if self.room < 0:
            self.words, self.older, self.room = {}, self.words, CACHE_BYTES
        found = [list(map(self.words.get, part)) for part in parts]
        gaps = [(part, ids, _gaps(ids)) for part, ids in zip(parts, found)]
        new = {part[at] for part, _, places in gaps for at in places}
        known = {word: self.older[word] for word in new if word in self.older}
        self.words.update(known)
        self.learn([word for word in new if word not in known])
        self.room -= sum(map(len, new)) + WORD_BYTES * len(new)
        for part, ids, places in gaps:
            for at in places:
                ids[at] = self.words[part[at]]
        return list(map(b"".join, found))

    def learn(self, words: list[bytes]) -> None:
        """Encode new words, many at a time where each can be cut out again at its last word end."""
        texts = [word.decode("utf-8", "replace") for word in words]
        plain = [text.isprintable() and "<|" not in text for text in texts]  # no white space and no special token
        single = [(word, text) for word, text, p in zip(words, texts, plain) if not p]
        grouped = [(word, text) for word, text, p in zip(words, texts, plain) if p]
        for at in range(0, len(grouped), 1000):
            group = grouped[at : at + 1000]
            text = " ".join(text for _, text in group)
            ids = np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")
            parts = np.cumsum([len(WORD_PARTS.findall(t)) for t in self.tokenizer.normalizer.normalize_str(text).split(" ")])
            ends = np.flatnonzero(self.ends_word[ids])
            if len(parts) != len(group) or parts[-1] != len(ends):
                single += group
                continue
            data, start = ids.tobytes(), 0
            for (word, _), end in zip(group, (4 * ends[parts - 1] + 4).tolist()):
                self.words[word] = data[start:end]
                start = end
        for word, text in single:
            self.words[word] = np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4").tobytes()


def _gaps(values: list) -> list[int]:
    """The places of None in a list."""
    places = [-1]
    for _ in range(values.count(None)):
        places.append(values.index(None, places[-1] + 1))
    return places[1:]


def _chunks(text: bytes) -> Iterator[bytes]:
    """A long text in parts of bounded size, cut at white space."""
    at = 0
    while len(text) - at > CHUNK_BYTES:
        cut = re.compile(rb"[ \t\n\r\x0b\x0c]").search(text, at + CHUNK_BYTES)
        if cut is None:
            break
        yield text[at : cut.start()]
        at = cut.start()
    yield text[at:]


def encode_texts(texts: Iterable[bytes], tokenizer: WordTokenizer) -> Iterator[bytes]:
    """Ids of each text; short texts are encoded together, long ones in parts."""
    waiting: list[list[bytes]] = []
    size = 0
    for text in texts:
        if len(text) > CHUNK_BYTES:
            yield from tokenizer.encode(waiting)
            yield b"".join(tokenizer.encode([chunk.lower().split()])[0] for chunk in _chunks(text))
            waiting, size = [], 0
            continue
        waiting.append(text.lower().split())
        size += len(text)
        if size > CHUNK_BYTES:
            yield from tokenizer.encode(waiting)
            waiting, size = [], 0
    yield from tokenizer.encode(waiting)


def token_pieces(docs: DataFrame, tokenizer_file: str, max_length: int = 2048, end_id: int = 0) -> DataFrame:
    """Tokenize every text and cut it into pieces of at most ``max_length`` ids.

    A document is its text's ids followed by ``end_id``; a null or empty text
    is that one id.  Returns ``doc_id``, ``piece`` (from 0), ``start`` (ids of
    the document before it), ``length`` and ``ids`` (little-endian unsigned
    32-bit).  Other columns of ``docs`` are ignored.
    """
    definition = docs.sparkSession.sparkContext.broadcast(Path(tokenizer_file).read_text())

    width, end = 4 * max_length, end_id.to_bytes(4, "little")
    types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()]

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], ["doc_id", "piece", "start", "length", "ids"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(definition)
        for batch in batches:
            rows, size = [], 0
            texts = (text.as_buffer().to_pybytes() for text in batch.column("text"))
            for doc, ids in zip(batch.column("doc_id").to_pylist(), encode_texts(texts, tokenizer)):
                ids += end
                rows += [(doc, n, n * max_length, len(piece) // 4, piece) for n, piece in enumerate(ids[at : at + width] for at in range(0, len(ids), width))]
                size += len(ids)
                if size > CHUNK_BYTES:
                    yield batch_of(rows)
                    rows, size = [], 0
            if rows:
                yield batch_of(rows)

    texts = docs.select("doc_id", F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text"))
    return texts.mapInArrow(cut, "doc_id bigint, piece int, start bigint, length bigint, ids binary")


def _tokenizer(definition) -> WordTokenizer:
    """One tokenizer per worker process, so that its word cache lasts over tasks."""
    return kept_in_worker(definition.value, lambda: WordTokenizer(definition.value))


def plan_slots(histogram: dict[int, int], max_length: int) -> list[tuple[int, int, int, int, int, int]]:
    """Best-fit decreasing over counts.

    Returns runs (length, first_rank, pieces, first_sequence, per_sequence,
    offset): pieces of that length with ranks from ``first_rank`` fill
    consecutive sequences, ``per_sequence`` in each, from ``offset`` on.
    """
    free: dict[int, list[tuple[int, int]]] = defaultdict(list)  # room left: (first sequence, sequences)
    runs, sequences = [], 0
    for length in sorted(histogram, reverse=True):
        rank, left = 0, histogram[length]
        rooms = iter(sorted(r for r in free if r >= length and free[r]))
        room = next(rooms, None)
        while left:
            if room is None:
                room, opened = max_length, max(1, left // (max_length // length))
                free[room].append((sequences, opened))
                sequences += opened
            first, count = free[room].pop()
            each = min(room // length, left)
            used = min(count, left // each)
            runs.append((length, rank, used * each, first, each, max_length - room))
            free[room - each * length].append((first, used))
            if used < count:
                free[room].append((first + used, count - used))
            rank, left = rank + used * each, left - used * each
            if not free[room]:
                room = next((r for r in rooms if free[r]), None)
    return runs


def place(pieces: DataFrame, max_length: int = 2048) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces (doc_id, piece, length, ...).

    ``pieces`` should be a stored table, as it is read twice.  An empty table
    gives an empty table.
    """
    spark = pieces.sparkSession
    buckets = 1 + pieces.count() // RANKS_PER_BUCKET
    pieces = pieces.withColumn("bucket", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(buckets)))
    counts = pieces.groupBy("length", "bucket").count()
    earlier = Window.partitionBy("length").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn("before", F.coalesce(F.sum("count").over(earlier), F.lit(0)))
    histogram = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    runs = spark.createDataFrame(plan_slots(histogram, max_length), "length bigint, first_rank bigint, pieces bigint, first_sequence bigint, each bigint, room_before bigint")
    blocks = F.sequence(F.expr(f"first_rank div {RANKS_PER_BLOCK}"), F.expr(f"(first_rank + pieces - 1) div {RANKS_PER_BLOCK}"))
    slots = runs.withColumn("block", F.explode(blocks)).withColumnRenamed("length", "slot_length")
    within = Window.partitionBy("length", "bucket").orderBy("doc_id", "piece")
    ranked = (
        pieces.withColumn("nth", F.row_number().over(within) - 1)
        .join(counts.drop("count"), ["length", "bucket"])
        .withColumn("rank", F.col("nth") + F.col("before"))
    )
    step = F.col("rank") - F.col("first_rank")
    return (
        ranked.join(slots, (F.col("length") == F.col("slot_length")) & (F.expr(f"rank div {RANKS_PER_BLOCK}") == F.col("block")) & step.between(F.lit(0), F.col("pieces") - 1))
        .withColumn("sequence_id", F.col("first_sequence") + F.floor(step / F.col("each")))
        .withColumn("offset", F.col("room_before") + F.pmod(step, F.col("each")) * F.col("length"))
        .drop("bucket", "before", "nth", "rank", "slot_length", "first_rank", "pieces", "first_sequence", "each", "room_before", "block")
    )


def pack(docs: DataFrame, tokenizer_file: str, max_length: int = 2048, end_id: int = 0) -> DataFrame:
    """Documents as token pieces with their place in packed sequences, ids included."""
    return place(stored(token_pieces(docs, tokenizer_file, max_length, end_id), "pieces"), max_length)
