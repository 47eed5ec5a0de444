"""Quality scores of whole texts from labels of documents.

A text is a bag of passages, and only the bag has a label: one good page may hold a few
lines of rubbish, and rubbish a few good lines. Every passage is encoded, a gated
attention network learns from the labels how much each passage matters, and the score
is read from the passages weighted by it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spreadledger.llm.words import text_column, text_slices

#: Labelled documents of each kind that the model is fitted on, and how many passages of each.
SAMPLE, PASSAGES = 1500, 8

PASSAGE_BYTES = 512

# How a passage looks: lower-case letters, capitals, digits, other scripts and the rest, and these signs.
_SIGNS = b" \n.,;:!?'\"-()|#$%&*/<"
_KINDS = 5 + len(_SIGNS)
_BYTES = np.arange(256)
_KIND = np.select([(_BYTES >= 97) & (_BYTES <= 122), (_BYTES >= 65) & (_BYTES <= 90), (_BYTES >= 48) & (_BYTES <= 57), _BYTES >= 128], range(4), 4)
_KIND[list(_SIGNS)] = np.arange(5, _KINDS)
_LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint32)

_TRIPLES = 256
FEATURES = _KINDS * _KINDS + _TRIPLES + 3
_ENCODED, _GATES = 24, 12
_AT_ONCE = 2048


def encode(data: np.ndarray, passage: np.ndarray, n: int) -> np.ndarray:
    """A row of features for each of ``n`` passages, given all their bytes and the number of
    the passage of each byte: which kinds of characters follow each other, which letters do,
    how much of the passage repeats itself, and how full it is."""
    size = np.maximum(np.bincount(passage, minlength=n), 1)[:, None]
    same = passage[1:] == passage[:-1]
    kind, letter = _KIND[data], _LOWER[data]
    pairs = (passage[:-1] * _KINDS**2 + kind[:-1] * _KINDS + kind[1:])[same]
    triples = letter[:-2] * np.uint32(0x9E3779B1) + letter[1:-1] * np.uint32(0x85EBCA77) + letter[2:] * np.uint32(0xC2B2AE3D)
    triples = (passage[:-2] * _TRIPLES + (triples >> np.uint32(24)))[same[1:] & same[:-1]]
    pairs = np.bincount(pairs, minlength=n * _KINDS**2).reshape(n, -1) / size
    triples = np.bincount(triples, minlength=n * _TRIPLES).reshape(n, -1) / size
    repeated = np.sqrt((triples**2).sum(axis=1, keepdims=True))
    return np.hstack([np.sqrt(pairs), np.sqrt(triples), repeated, np.sqrt(repeated), size / PASSAGE_BYTES]).astype(np.float32)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class QualityModel:
    """Weights of the encoder, of the two sides of the gate, and of the answer."""

    encoder: np.ndarray
    what: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    answer: np.ndarray
    bias: np.ndarray

    def encoded(self, features: np.ndarray) -> np.ndarray:
        return np.tanh(features @ self.encoder)

    def weighted(self, encoded: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, ...]:
        """The weight of every passage within its text, the weighted passages of every
        text, and both sides of the gate. ``begins`` holds each text's first passage."""
        what, gate = np.tanh(encoded @ self.what), _sigmoid(encoded @ self.gate)
        text = np.repeat(np.arange(len(begins)), np.diff(np.append(begins, len(encoded))))
        urge = (what * gate) @ self.attention
        weight = np.exp(urge - np.maximum.reduceat(urge, begins)[text])
        weight /= np.add.reduceat(weight, begins)[text]
        return weight, np.add.reduceat(weight[:, None] * encoded, begins), what, gate

    def scores(self, encoded: np.ndarray, begins: np.ndarray) -> np.ndarray:
        return _sigmoid(self.weighted(encoded, begins)[1] @ self.answer + self.bias)


def _slopes(model: QualityModel, x: np.ndarray, begins: np.ndarray, labels: np.ndarray, shares: np.ndarray) -> list[np.ndarray]:
    """How the loss changes with each of the model's weights."""
    h = model.encoded(x)
    weight, summary, what, gate = model.weighted(h, begins)
    text = np.repeat(np.arange(len(begins)), np.diff(np.append(begins, len(x))))
    error = shares * (_sigmoid(summary @ model.answer + model.bias) - labels)
    pull = (error[:, None] * model.answer)[text]
    gain = (h * pull).sum(axis=1)
    urge = weight * (gain - np.add.reduceat(weight * gain, begins)[text])
    gated = urge[:, None] * model.attention
    to_what, to_gate = gated * gate * (1 - what**2), gated * what * gate * (1 - gate)
    to_h = weight[:, None] * pull + to_what @ model.what.T + to_gate @ model.gate.T
    return [x.T @ (to_h * (1 - h**2)), h.T @ to_what, h.T @ to_gate, (what * gate).T @ urge, summary.T @ error, error.sum(keepdims=True)]


def fit_quality(examples: list[tuple[list[bytes], int]], ratio: float = 1.0, steps: int = 120, ridge: float = 1e-4) -> QualityModel | None:
    """A model from (passages, label) pairs; label 1 is good. ``ratio`` is how many times
    more frequent good documents are than the examples show, so that scores are probabilities
    in the whole corpus. The same examples give the same model. None without examples."""
    if not examples:
        return None
    examples = sorted(examples)
    passages = [passage for own, _ in examples for passage in own]
    data = np.frombuffer(b"".join(passages), np.uint8)
    x = encode(data, np.repeat(np.arange(len(passages)), [len(p) for p in passages]), len(passages))
    begins = np.cumsum([0] + [len(own) for own, _ in examples])[:-1]
    labels = np.array([label for _, label in examples], np.float32)
    shares = np.where(labels == 1, ratio, 1.0).astype(np.float32)
    shares /= shares.sum()

    random = np.random.default_rng(1)
    start = lambda *shape: (random.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)
    weights = [start(FEATURES, _ENCODED), start(_ENCODED, _GATES), start(_ENCODED, _GATES), start(_GATES), start(_ENCODED), np.zeros(1, np.float32)]
    mean, square = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, steps + 1):
        for w, m, v, slope in zip(weights, mean, square, _slopes(QualityModel(*weights), x, begins, labels, shares)):
            slope = slope + ridge * w
            m += 0.1 * (slope - m)
            v += 0.01 * (slope**2 - v)
            w -= 0.02 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return QualityModel(*weights)


def spread_passages(text: bytes, most: int = PASSAGES) -> list[bytes]:
    """Up to ``most`` passages from all over a text, its first and last among them."""
    n = max(1, -(-len(text) // PASSAGE_BYTES))
    return [text[i * PASSAGE_BYTES : (i + 1) * PASSAGE_BYTES] for i in sorted({round(k * (n - 1) / max(1, most - 1)) for k in range(most)})]


def _spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = text_column(batch.column(0)).cast(pa.binary()).to_pylist()
        yield pa.RecordBatch.from_arrays([pa.array([spread_passages(text) for text in texts], pa.list_(pa.binary())), batch.column(1)], names=["passages", "label"])


def learn_quality(documents: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> QualityModel | None:
    """A model from ``doc_id`` and ``text`` of documents and ``doc_id`` and ``quality`` of labels.

    It is fitted on up to ``sample`` documents of each label, chosen by a hash of doc_id,
    and up to ``PASSAGES`` passages of each; the driver gets these only. Labels other than
    0 and 1 do not count."""
    known = labels.where("quality IN (0, 1) AND doc_id IS NOT NULL").select(F.col("doc_id").alias("labelled"), F.col("quality").cast("int").alias("label")).distinct()
    counts = {row["label"]: row["count"] for row in known.groupBy("label").count().collect()}
    first = [known.where(F.col("label") == label).orderBy(F.xxhash64("labelled"), "labelled").limit(sample) for label in (0, 1)]
    chosen = F.broadcast(first[0].union(first[1]))
    found = documents.select("doc_id", F.col("text").cast("string").alias("text")).join(chosen, F.col("doc_id") == F.col("labelled"))
    examples = found.select("text", "label").mapInArrow(_spread, "passages array<binary>, label int").toArrow().to_pylist()
    kept = [max(1, min(sample, counts.get(label, 0))) for label in (0, 1)]
    ratio = max(1, counts.get(1, 0)) / kept[1] * kept[0] / max(1, counts.get(0, 0))
    return fit_quality([(row["passages"], row["label"]) for row in examples], ratio)


def score_quality(texts, model: QualityModel | None):
    """The probability, from 0 to 1, that the whole text of a column is good. Null and empty
    texts count as one empty passage. Without a model all texts score 0.5."""

    def scores(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            column, parts = text_column(batch), []
            if model is None:
                yield pa.array(np.full(len(batch), 0.5))
                continue
            for at, end in text_slices(column, 1 << 20):
                ends = np.frombuffer(column.buffers()[1], np.int32)[column.offset + at : column.offset + end + 1].astype(np.int64)
                data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[ends[0] : ends[-1]]
                passages = np.maximum(1, -(-np.diff(ends) // PASSAGE_BYTES))
                begins = np.cumsum(passages) - passages
                number = np.arange(passages.sum()) - np.repeat(begins, passages)
                cuts = np.append(np.repeat(ends[:-1] - ends[0], passages) + number * PASSAGE_BYTES, len(data))
                encoded = []
                for low in range(0, len(number), _AT_ONCE):
                    own = cuts[low : low + _AT_ONCE + 1]
                    encoded.append(model.encoded(encode(data[own[0] : own[-1]], np.repeat(np.arange(len(own) - 1), np.diff(own)), len(own) - 1)))
                parts.append(model.scores(np.concatenate(encoded), begins))
            yield pa.array(np.concatenate([*parts, np.zeros(0)]).astype(np.float64))

    return F.arrow_udf(scores, "double")(texts)
