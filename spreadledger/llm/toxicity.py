"""Toxicity scores from compression distances.

Two zstandard dictionaries are built from running text, one of toxic and one of
ordinary texts. A window of several words that compresses shorter with the first
than with the second is evidence of toxicity, also where each of its words is
common. Two more dictionaries hold the words that mark toxic texts and ordinary
words. They show single words, also new forms of a known word, since compression
matches any common part.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spreadledger.llm.words import text_column, text_slices

#: Labelled documents of each kind that the dictionaries and thresholds are fitted on.
SAMPLE = 2000

_FRAGMENT = 5
_DICTIONARY_BYTES = 32768
_CACHED = 400_000
_RUNNING_BYTES = 65536
_WINDOW = 64
_STRIDE = 48
# The last bytes of a window are never matched, so each window ends with bytes that both dictionaries hold.
_PADDING = bytes(range(128, 152))


def _window(word: str) -> bytes:
    """A word between marks long enough to start a match. A known word or beginning
    then joins the match of the mark, while one inside a word needs another."""
    return b"\x01\x02\x03\x04" + word.encode() + b"\x05"


def _words(text: str) -> list[str]:
    return text.lower().split()


def _fragments(word: str) -> set[str]:
    word = f" {word} "
    return {word[i : i + _FRAGMENT] for i in range(max(1, len(word) - _FRAGMENT + 1))}


def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    """A compressor with ``content`` as its dictionary."""
    settings = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_LAZY, min_match=4, window_log=17, hash_log=15, chain_log=16, search_log=5,
        write_content_size=0, write_checksum=0, write_dict_id=0, format=zstandard.FORMAT_ZSTD1_MAGICLESS,
    )
    dictionary = zstandard.ZstdCompressionDict(content + _PADDING, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(compression_params=settings)
    return zstandard.ZstdCompressor(compression_params=settings, dict_data=dictionary)


def _common(words: Counter) -> bytes:
    """The most common of ``words``, the first of them last."""
    return b"".join(_window(word) for word, _ in reversed(words.most_common(_DICTIONARY_BYTES // 4)))[-_DICTIONARY_BYTES:]


def _running(texts: list[str]) -> bytes:
    """Running text from all over ``texts``, an equal share of each one used."""
    share = max(2 * _WINDOW, _RUNNING_BYTES // max(1, len(texts)))
    parts = []
    for i, text in enumerate(texts[:: max(1, len(texts) * share // _RUNNING_BYTES)]):
        data = " ".join(_words(text)).encode()
        at = i * 7919 % max(1, len(data) - share + 1)
        parts.append(data[at : at + share])
    return b"\x05".join(parts)[:_RUNNING_BYTES]


class _Passages:
    """Evidence from windows over whole texts."""

    def __init__(self, toxic: bytes, ordinary: bytes):
        self.toxic, self.ordinary = _compressor(toxic), _compressor(ordinary)

    def of(self, texts: Iterable[bytes]) -> np.ndarray:
        """Per text, in lower case with single blanks: the mean and the largest
        number of bytes that a window saves with the toxic dictionary over the
        ordinary one, and how many windows save 8 bytes or more."""
        toxic, ordinary, rows = self.toxic.compress, self.ordinary.compress, []
        for text in texts:
            windows = [text[at : at + _WINDOW] + _PADDING for at in range(0, max(1, len(text) - _WINDOW + _STRIDE), _STRIDE)] if text else []
            savings = [len(ordinary(window)) - len(toxic(window)) for window in windows] or [0]
            rows.append((sum(savings) / len(savings), max(savings), sum(saved >= 8 for saved in savings)))
        found = np.array(rows, float).reshape(-1, 3)
        found[:, 2] = np.log1p(found[:, 2])
        return found


class _Distances:
    """Bytes that each word saves with the toxic dictionary over the ordinary one."""

    def __init__(self, toxic: Counter, ordinary: Counter):
        self.toxic, self.ordinary, self.known = _compressor(_common(toxic)), _compressor(_common(ordinary)), {}

    def of(self, words: list[str]) -> np.ndarray:
        if len(self.known) > _CACHED:
            self.known.clear()
        for word in words:
            if word not in self.known:
                window = _window(word) + _PADDING
                self.known[word] = len(self.ordinary.compress(window)) - len(self.toxic.compress(window))
        return np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))


def _evidence(savings: np.ndarray, text: np.ndarray, texts: int) -> np.ndarray:
    """Per text: the largest saving, and how many words save 3 bytes, 4 bytes or
    more, also as a share of the text."""
    most = np.zeros(texts)
    np.maximum.at(most, text, savings)
    some, many = (np.bincount(text, savings >= least, texts) for least in (3, 4))
    length = np.maximum(np.bincount(text, minlength=texts), 1)
    return np.stack([np.ones(texts), most, np.log1p(some), np.log1p(many), np.log1p(100 * some / length)], axis=1)


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Weights of a logistic regression, by Newton's method."""
    weights = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (y - p) - ridge * weights
        weights += np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + ridge * np.eye(len(weights)), slope)
    return weights


@dataclass
class ToxicityModel:
    toxic: Counter
    ordinary: Counter
    weights: np.ndarray
    toxic_text: bytes
    ordinary_text: bytes
    passage_weights: np.ndarray


@dataclass
class _Counts:
    """Words of texts of one kind, and the fragments of their words. Each pair of
    neighbours counts once for a word, so that near copies of a text do not make
    its words look typical."""

    words: Counter
    fragments: Counter
    contexts: int

    @classmethod
    def of(cls, texts: list[str]) -> _Counts:
        words: Counter = Counter()
        contexts: set[tuple[str, str, str]] = set()
        for text in texts:
            own = _words(text)
            words.update(own)
            contexts.update(zip(["", *own], own, [*own[1:], ""]))
        fragments: Counter = Counter()
        for word, n in Counter(word for _, word, _ in contexts).items():
            for fragment in _fragments(word):
                fragments[fragment] += n
        return cls(words, fragments, len(contexts))

    def __add__(self, other: _Counts) -> _Counts:
        return _Counts(self.words + other.words, self.fragments + other.fragments, self.contexts + other.contexts)


def _vocabularies(toxic: _Counts, ordinary: _Counts) -> tuple[Counter, Counter]:
    """The words of toxic texts that mark them, and those of ordinary texts. A word
    marks them when one of its fragments is at least 20 times as frequent there."""
    ratio = (ordinary.contexts + 1) / (toxic.contexts + 1)
    marks = {f for f, n in toxic.fragments.items() if n >= 4 and (n + 0.5) / (ordinary.fragments[f] + 0.5) * ratio >= 20}
    marked = Counter({word: n for word, n in toxic.words.items() if n >= 3 and not marks.isdisjoint(_fragments(word))})
    return marked, Counter(dict(ordinary.words.most_common(_DICTIONARY_BYTES)))


def fit_toxicity(examples: list[tuple[str, int]]) -> ToxicityModel:
    """A model from (text, label) pairs; label 1 is toxic. Equal texts count once.

    The evidence is calibrated on texts that the dictionaries have not seen: each
    half is scored with dictionaries of the other. The model's own are made from
    all texts. With no labels, all texts score 0.5."""
    examples = sorted(dict(examples).items())
    halves = [examples[::2], examples[1::2]]
    texts = {label: [[text for text, own in half if own == label] for half in halves] for label in (1, 0)}
    toxic, ordinary = ([_Counts.of(half) for half in texts[label]] for label in (1, 0))
    evidence = []
    for half, other in ((0, 1), (1, 0)):
        distances = _Distances(*_vocabularies(toxic[other], ordinary[other]))
        savings = [distances.of(_words(text)) for text, _ in halves[half]]
        text = np.repeat(np.arange(len(savings)), [len(s) for s in savings])
        passages = _Passages(_running(texts[1][other]), _running(texts[0][other])).of(" ".join(_words(text)).encode() for text, _ in halves[half])
        evidence.append(np.hstack([_evidence(np.concatenate([*savings, np.zeros(0, np.int64)]), text, len(savings)), passages]))
    answers = np.array([label for half in halves for _, label in half], float)
    weights = _logistic(np.concatenate(evidence), answers)
    return ToxicityModel(*_vocabularies(toxic[0] + toxic[1], ordinary[0] + ordinary[1]), weights[:-3], _running(texts[1][0] + texts[1][1]), _running(texts[0][0] + texts[0][1]), weights[-3:])


def labelled_sample(documents: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> list[tuple[str, int]]:
    """(text, toxic) of up to ``sample`` toxic and as many other labelled documents,
    chosen by a hash of doc_id. Labels other than 0 and 1 do not count."""
    chosen = None
    for label in (0, 1):
        part = labels.where(F.col("toxic") == label).select(F.col("doc_id").alias("labelled"), F.col("toxic").cast("int").alias("label")).distinct()
        part = part.orderBy(F.xxhash64("labelled"), "labelled").limit(sample)
        chosen = part if chosen is None else chosen.union(part)
    found = documents.select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(chosen), F.col("doc_id") == F.col("labelled"))
    return [(row.text or "", row.label) for row in found.select("text", "label").toLocalIterator()]


def score_toxicity(texts, model: ToxicityModel):
    """The probability, from 0 to 1, that the whole text of a column is toxic.
    Null and empty texts get the score of a text without evidence."""

    def scores(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        distances, passages = _Distances(model.toxic, model.ordinary), _Passages(model.toxic_text, model.ordinary_text)
        for batch in batches:
            column, parts = text_column(batch), []
            for at, end in text_slices(column):
                words = pc.utf8_split_whitespace(pc.utf8_lower(column.slice(at, end - at)))
                coded = words.flatten().dictionary_encode()
                savings = distances.of(coded.dictionary.to_pylist())
                text = np.repeat(np.arange(end - at), pc.list_value_length(words).to_numpy())
                x = _evidence(savings[coded.indices.to_numpy()] if len(text) else np.zeros(0, np.int64), text, end - at)
                running = pc.binary_join(words, " ").cast(pa.binary()).to_pylist()
                parts.append(1 / (1 + np.exp(-np.clip(x @ model.weights + passages.of(running) @ model.passage_weights, -30, 30))))
            yield pa.array(np.concatenate([*parts, np.zeros(0)]))

    return F.arrow_udf(scores, "double")(texts)
