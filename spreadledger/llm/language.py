"""Language identification with hyperdimensional profiles.

Every character has a random vector of +1 and -1. Three characters in a row are
bound into one vector by multiplying theirs, shifted by position, and a text or a
language is the sum of such vectors. Different trigrams have nearly orthogonal
vectors, so the cosine of two sums tells how alike their trigrams are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spreadledger.llm.words import mixed, text_column, text_slices

DIMENSIONS = 1024
# Vectors of trigrams that are kept, and most that are added at once; each takes 4 KB.
_CACHED = 30_000
_AT_ONCE = 8192


def _letters(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The code points of all texts, lower-cased, one blank in place of each run
    of characters that are no letters, and the text of each."""
    lowered = [f" {text.lower()} " for text in texts]
    points = np.frombuffer("".join(lowered).encode("utf-32-le", "replace"), np.uint32)
    text = np.repeat(np.arange(len(texts)), [len(x) for x in lowered])
    kinds, which = np.unique(points, return_inverse=True)
    letter = np.array([chr(x).isalpha() for x in kinds.tolist()], bool)[which]
    points = np.where(letter, points, 32)
    kept = letter | np.concatenate([[True], letter[:-1] | (text[1:] != text[:-1])])
    return points[kept], text[kept]


def _trigrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The trigrams of all texts, 21 bits a character, and the text of each. Those
    of blanks and of two texts are left out."""
    points, text = _letters(texts)
    if len(points) < 3:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    p = points.astype(np.uint64)
    codes = (p[:-2] << np.uint64(42)) | (p[1:-1] << np.uint64(21)) | p[2:]
    whole = (text[:-2] == text[2:]) & (p[1:-1] != 32)
    return codes[whole], text[:-2][whole]


class _Vectors:
    """The vectors of trigrams, kept for those met before."""

    def __init__(self):
        self.characters: dict[int, np.ndarray] = {}
        self.rows: dict[int, int] = {}
        self.table = np.zeros((1024, DIMENSIONS), np.float32)

    def _character(self, point: int) -> np.ndarray:
        if point not in self.characters:
            seeds = np.arange(DIMENSIONS, dtype=np.uint64) + np.uint64(point << 20)
            self.characters[point] = (mixed(mixed(seeds)) & np.uint64(1)).astype(np.float32) * 2 - 1
        return self.characters[point]

    def rows_of(self, codes: np.ndarray) -> np.ndarray:
        if len(self.rows) > _CACHED:
            self.rows.clear()
        for code in codes.tolist():
            if code not in self.rows:
                a, b, c = (self._character((code >> shift) & 0x1FFFFF) for shift in (42, 21, 0))
                if len(self.rows) == len(self.table):
                    self.table = np.concatenate([self.table, np.zeros_like(self.table)])
                self.table[len(self.rows)] = np.roll(a, 2) * np.roll(b, 1) * c
                self.rows[code] = len(self.rows)
        return np.fromiter(map(self.rows.__getitem__, codes.tolist()), np.int64, len(codes))


@dataclass
class LanguageProfiles:
    languages: list[str]
    profiles: np.ndarray


def learn_languages(documents: DataFrame) -> LanguageProfiles:
    """One profile for each non-null ``lang`` of ``documents``, the sum of the
    trigram vectors of all its texts.

    Tasks send one vector for each language, and Spark sums them by dimension, so
    the driver receives languages times dimensions numbers."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, dict[int, int]] = {}
        vectors = _Vectors()
        totals: dict[str, np.ndarray] = {}

        def settle(language: str) -> None:
            found = counts.pop(language, {})
            codes = np.fromiter(found, np.uint64, len(found))
            total = totals.setdefault(language, np.zeros(DIMENSIONS))
            for at in range(0, len(codes), 4096):
                rows = vectors.rows_of(codes[at : at + 4096])
                total += np.fromiter(map(found.get, codes[at : at + 4096].tolist()), np.float64) @ vectors.table[rows]

        for batch in batches:
            texts, languages = text_column(batch.column(0)), batch.column(1).to_pylist()
            for at, end in text_slices(texts):
                part = texts.slice(at, end - at).to_pylist()
                for language in set(languages[at:end]):
                    codes, _ = _trigrams([text for text, own in zip(part, languages[at:end]) if own == language])
                    own = counts.setdefault(language, {})
                    for code, n in zip(*(x.tolist() for x in np.unique(codes, return_counts=True))):
                        own[code] = own.get(code, 0) + n
                    if len(own) > _CACHED:
                        settle(language)
        for language in {*counts, *totals}:
            settle(language)
            yield pa.RecordBatch.from_arrays([pa.array([language] * DIMENSIONS), pa.array(range(DIMENSIONS), pa.int32()), pa.array(totals[language])], names=["lang", "dimension", "total"])

    known = documents.where(F.col("lang").isNotNull()).select(F.col("text").cast("string"), "lang")
    rows = known.mapInArrow(sums, "lang string, dimension int, total double").groupBy("lang", "dimension").agg(F.sum("total").alias("total")).collect()
    languages = sorted({row.lang for row in rows})
    profiles = np.zeros((len(languages), DIMENSIONS))
    for row in rows:
        profiles[languages.index(row.lang), row.dimension] = row.total
    profiles /= np.maximum(np.linalg.norm(profiles, axis=1, keepdims=True), 1e-9)
    return LanguageProfiles(languages, profiles)


def identify_language(texts, learned: LanguageProfiles):
    """The language of the whole text of a column: ``lang_pred``, the profile with
    the largest cosine, and ``score`` from 0 to 1, its share of the evidence.

    Texts that are null or have no letter, and all texts if nothing was learned,
    are ``und`` with score 0. Equal cosines go to the first language in order.

    What all languages have in common is taken out of every profile first, since
    it says nothing about which of them a text is in."""
    common = learned.profiles.mean(axis=0) if len(learned.languages) > 1 else np.zeros(DIMENSIONS)
    profiles = learned.profiles - common
    profiles = (profiles / np.maximum(np.linalg.norm(profiles, axis=1, keepdims=True), 1e-9)).astype(np.float32)

    def identified(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vectors = _Vectors()
        for batch in batches:
            texts, names, scores = text_column(batch), [], []
            for at, end in text_slices(texts, 1 << 20):
                codes, text = _trigrams(texts.slice(at, end - at).to_pylist())
                distinct, which = np.unique(codes, return_inverse=True)
                pairs, n = np.unique(text * len(distinct) + which, return_counts=True)
                rows = vectors.rows_of(distinct) if len(distinct) <= _CACHED else None
                ends = np.searchsorted(pairs, np.arange(end - at + 1) * max(len(distinct), 1))
                for low, high in zip(ends[:-1].tolist(), ends[1:].tolist()):
                    if low == high or not learned.languages:
                        names.append("und")
                        scores.append(0.0)
                        continue
                    own, times = pairs[low:high] % len(distinct), n[low:high].astype(np.float32)
                    bundle = np.zeros(DIMENSIONS, np.float32)
                    for at_once in range(0, len(own), _AT_ONCE):
                        some = own[at_once : at_once + _AT_ONCE]
                        chosen = vectors.rows_of(distinct[some]) if rows is None else rows[some]
                        bundle += times[at_once : at_once + _AT_ONCE] @ vectors.table[chosen]
                    cosines = profiles @ bundle / max(float(np.linalg.norm(bundle)), 1e-9)
                    weights = np.exp(20 * (cosines - cosines.max()))
                    names.append(learned.languages[int(cosines.argmax())])
                    scores.append(float(1 / weights.sum()))
            yield pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["lang_pred", "score"])

    return F.arrow_udf(identified, "lang_pred string, score double")(texts)
