"""Language identification with a small recurrent network over bytes.

A bidirectional gated recurrent network reads UTF-8 bytes, gives every
position a probability per language, and a document's probabilities are the
mean over all of its positions.  Training runs in numpy by backpropagation
through time on a bounded sample; prediction covers every byte of every text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from tillsift.llm.shared import forget_kept

WINDOW = 128
ROWS_RETURNED = 1000  # at once, as kept texts may be long
UNKNOWN = "und"


@dataclass
class LanguageModel:
    """``forward`` and ``backward`` hold (input, recurrent) weights; ``out`` and ``bias`` give the logits."""

    labels: list[str]
    forward: tuple[np.ndarray, np.ndarray]
    backward: tuple[np.ndarray, np.ndarray]
    out: np.ndarray
    bias: np.ndarray


NOTHING_LEARNED = LanguageModel([], (np.zeros(0), np.zeros(0)), (np.zeros(0), np.zeros(0)), np.zeros(0), np.zeros(0))


def _gru(codes: np.ndarray, weights: tuple[np.ndarray, np.ndarray], keep: list | None = None) -> np.ndarray:
    """States (time, hidden, windows) for byte codes (time, windows), features first so that gates are contiguous."""
    inputs, recurrent = weights
    size = recurrent.shape[1]
    state = np.zeros((size, codes.shape[1]), np.float32)
    states = np.empty((len(codes), *state.shape), np.float32)
    for t, row in enumerate(codes.astype(np.intp)):
        x = np.take(inputs, row, axis=1, mode="clip")
        u = recurrent @ state
        gates = np.tanh((x[: 2 * size] + u[: 2 * size]) * np.float32(0.5)) * np.float32(0.5) + np.float32(0.5)
        new = np.tanh(x[2 * size :] + gates[size:] * u[2 * size :])
        if keep is not None:
            keep.append((state, gates, new, u[2 * size :]))
        state = new + gates[:size] * (state - new)
        states[t] = state
    return states


def _gru_gradients(codes, weights, kept, grad_states):
    """Gradients of the input and recurrent weights, walking back through time."""
    inputs, recurrent = weights
    size = recurrent.shape[1]
    grad_in, grad_rec = np.zeros_like(inputs), np.zeros_like(recurrent)
    carry = np.zeros_like(grad_states[0])
    for t in range(len(codes) - 1, -1, -1):
        before, gates, new, inner = kept[t]
        update, reset = gates[:size], gates[size:]
        carry = carry + grad_states[t]
        d_new = carry * (1 - update) * (1 - new * new)
        d_update = carry * (before - new) * update * (1 - update)
        d_reset = d_new * inner * reset * (1 - reset)
        through = np.concatenate([d_update, d_reset, d_new * reset])
        into = np.concatenate([d_update, d_reset, d_new])
        grad_rec += through @ before.T
        one_hot = np.zeros((codes.shape[1], 256), np.float32)
        one_hot[np.arange(codes.shape[1]), codes[t]] = 1
        grad_in += into @ one_hot
        carry = carry * update + recurrent.T @ through
    return grad_in, grad_rec


def _window_probabilities(codes: np.ndarray, inside: np.ndarray, model: LanguageModel) -> np.ndarray:
    """Label every position of the windows and sum its language probabilities over each window."""
    ahead, back = _gru(codes, model.forward), _gru(codes[::-1], model.backward)
    size = ahead.shape[1]
    out_ahead, out_back = np.ascontiguousarray(model.out[:, :size]), np.ascontiguousarray(model.out[:, size:])
    total = np.zeros((len(model.labels), codes.shape[1]), np.float32)
    for t, real in enumerate(inside):
        share = out_ahead @ ahead[t]
        share += out_back @ back[-1 - t]
        share += model.bias[:, None]
        np.exp(share, out=share)  # states lie in -1 to 1, so the weights bound the logits
        share *= real / share.sum(axis=0)
        total += share
    return total


def train(texts: list[bytes], labels: list[str], hidden: int = 8, steps: int = 400, batch: int = 256, seed: int = 7) -> LanguageModel:
    """Fit the network on random windows of the texts with Adam; languages are drawn equally often."""
    rng = np.random.default_rng(seed)
    names = sorted(set(labels))
    by_name = [[t for t, n in zip(texts, labels) if n == name] for name in names]
    draw = lambda *shape: rng.normal(0, 0.3, shape).astype(np.float32)
    params = [draw(3 * hidden, 256), draw(3 * hidden, hidden), draw(3 * hidden, 256), draw(3 * hidden, hidden), draw(len(names), 2 * hidden), np.zeros(len(names), np.float32)]
    first, second = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params]
    for step in range(1, steps + 1):
        truth = rng.integers(0, len(names), batch)
        codes = np.zeros((WINDOW // 2, batch), np.uint8)
        for column, label in enumerate(truth):
            text = by_name[label][rng.integers(len(by_name[label]))]
            start = rng.integers(0, max(1, len(text) - len(codes) + 1))
            piece = np.frombuffer(text[start : start + len(codes)], np.uint8)
            codes[: len(piece), column] = piece
        kept_ahead, kept_back = [], []
        ahead = _gru(codes, (params[0], params[1]), kept_ahead)
        back = _gru(codes[::-1], (params[2], params[3]), kept_back)[::-1]
        both = np.concatenate([ahead, back], axis=1)
        logits = np.matmul(params[4], both) + params[5][:, None]
        share = np.exp(logits - logits.max(axis=1, keepdims=True))
        share /= share.sum(axis=1, keepdims=True)
        share[:, truth, np.arange(batch)] -= 1
        share *= (codes != 0)[:, None, :] / np.float32(codes.size)
        grad_both = np.matmul(params[4].T, share)
        grads = [
            *_gru_gradients(codes, (params[0], params[1]), kept_ahead, grad_both[:, :hidden]),
            *_gru_gradients(codes[::-1], (params[2], params[3]), kept_back, grad_both[::-1, hidden:]),
            np.einsum("tlb,thb->lh", share, both, optimize=True),
            share.sum(axis=(0, 2)),
        ]
        rate = 0.02 * min(1, 2 * (1 - step / (steps + 1)))
        for p, g, m, v in zip(params, grads, first, second):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            p -= (rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)).astype(np.float32)
    return LanguageModel(names, (params[0], params[1]), (params[2], params[3]), params[4], params[5])


def fit(labelled: DataFrame, sample_per_language: int = 300, sample_chars: int = 4000) -> LanguageModel:
    """Train on a bounded sample of ``labelled`` (text, lang).

    About ``sample_per_language`` texts of each language are chosen by a hash
    of the text, and at most ``sample_chars`` characters of each are used, so
    what reaches the driver does not grow with the table.  Rows without a
    language or a letter are ignored.  Without any labelled text the model
    knows no language.
    """
    rows = labelled.select("text", "lang").filter("lang is not null")
    counts = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not counts:
        return NOTHING_LEARNED
    share = F.create_map(*[F.lit(x) for n, c in counts.items() for x in (n, min(1.0, sample_per_language / c))])
    place = F.pmod(F.xxhash64("text"), F.lit(1_000_003))
    sample = (
        rows.filter(place < share[F.col("lang")] * 1_000_003)
        .filter(F.col("text").rlike(r"\p{L}"))
        .select("lang", F.substr("text", (F.lit(1) + F.pmod(place, F.greatest(F.length("text") - sample_chars, F.lit(1)))).cast("int"), F.lit(sample_chars)).alias("text"))
        .limit(4 * sample_per_language * len(counts))
        .collect()
    )
    if not sample:
        return NOTHING_LEARNED
    sample = sorted((r["lang"], r["text"].encode()) for r in sample)
    return train([t for _, t in sample], [n for n, _ in sample])


def document_probabilities(lengths: np.ndarray, data: np.ndarray, starts: np.ndarray, model: LanguageModel, block: int = 4096) -> np.ndarray:
    """Mean position probabilities (documents, languages) of texts lying in one byte buffer."""
    windows = -(-lengths // WINDOW)
    owner = np.repeat(np.arange(len(lengths)), windows)
    nth = np.arange(len(owner)) - np.repeat(np.cumsum(windows) - windows, windows)
    begin = starts[owner] + nth * WINDOW
    size = np.minimum(WINDOW, lengths[owner] - nth * WINDOW)
    total = np.zeros((len(lengths), len(model.labels)))
    steps = np.arange(WINDOW)[:, None]
    for at in range(0, len(owner), block):
        part = slice(at, at + block)
        inside = steps < size[part]
        codes = np.where(inside, data[np.minimum(begin[part] + steps, len(data) - 1)], 0).astype(np.uint8)
        np.add.at(total, owner[part], _window_probabilities(codes, inside.astype(np.float32), model).T)
    return total / np.maximum(lengths, 1)[:, None]


def identify(docs: DataFrame, model: LanguageModel, *kept: str) -> DataFrame:
    """Label every text: returns ``doc_id``, the columns ``kept``, ``lang_pred`` and ``score``.

    Reads only ``doc_id`` and ``text``; other columns are ignored whatever
    their names, unless they are to be kept.  ``lang_pred`` is the language with the highest pooled
    probability and ``score`` that probability.  A text that is null, empty or
    without a letter gets ``und`` and 0.0, as does every text if the model
    knows no language.  Texts of any length are read whole, window by window.
    """
    if not model.labels:
        return docs.select("doc_id", *kept, F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget_kept()
        net = shared.value
        for batch in batches:
            texts = batch.column("text").cast(pa.large_binary())
            offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
            data = np.frombuffer(texts.buffers()[2] or b"\0", np.uint8)
            known = batch.column("known").to_numpy(zero_copy_only=False)
            share = document_probabilities(np.where(known, np.diff(offsets), 0), data, offsets[:-1], net)
            best = share.argmax(axis=1)
            names = [net.labels[b] if k else UNKNOWN for b, k in zip(best, known)]
            scores = np.where(known, np.clip(share[np.arange(len(best)), best], 0, 1), 0.0)
            columns = [batch.column("doc_id"), *[batch.column(c) for c in kept], pa.array(names, pa.string()), pa.array(scores)]
            found = pa.RecordBatch.from_arrays(columns, ["doc_id", *kept, "lang_pred", "score"])
            for start in range(0, len(found), ROWS_RETURNED):
                yield found.slice(start, ROWS_RETURNED)

    known = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    text = F.col("text") if "text" in kept else F.when(known, F.col("text")).otherwise("").alias("text")
    rows = docs.select("doc_id", text, known.alias("known"), *[c for c in kept if c != "text"])
    types = [StructField("doc_id", LongType()), *docs.select(*kept).schema, StructField("lang_pred", StringType()), StructField("score", DoubleType())]
    return rows.mapInArrow(label, StructType(types))
