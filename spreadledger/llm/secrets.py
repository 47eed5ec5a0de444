"""Secrets in texts: known shapes, and strings too random to be ordinary text."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spreadledger.llm.storage import stored

#: Kinds of known shape, in the order in which spans with equal start are listed:
#: the pattern, the group whose length counts, and its least length.
SHAPES = {
    "assign": (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}

#: Strings that are tested for randomness.
STRING = r"[A-Za-z0-9+/_-]{20,}"

#: The share of random strings accepted among those dismissed as ordinary.
FALSE_DISCOVERIES = 0.05

# Letters from common to rare, so that ordinary text keeps to one end of an alphabet.
_LETTERS = "etaoinsrhldcumfpgwybvkxjqz"

# The first alphabet whose pattern fits is a string's own. Those of one case are lower-case here.
_ALPHABETS = [
    (r"^[0-9a-fA-F]+\z", "0123456789abcdef"),
    (r"^([a-z]+|[A-Z]+)\z", _LETTERS),
    (r"^([a-z2-7]+|[A-Z2-7]+)\z", _LETTERS + "234567"),
    (r"^([a-z0-9]+|[A-Z0-9]+)\z", _LETTERS + "0123456789"),
    ("", _LETTERS + _LETTERS.upper() + "0123456789+/"),
]
_STEPS = 400
_SIMULATED = 5000


def _let(value: Column, then) -> Column:
    """``then(value)`` with the value computed once for each row."""
    return F.transform(F.array(value), then)[0]


def _matches(text: Column, pattern: str, group: int = 0) -> Column:
    """All matches from left to right with their places in code points: an array
    of (start, end, size of ``group``, string). Texts without a match are scanned once."""

    def located(found: Column) -> Column:
        between = F.split(text, pattern, -1)
        measured = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else found
        steps = F.arrays_zip(found.alias("string"), between.alias("before"), measured.alias("measured"))
        start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int,size:int,string:string>>").alias("found"))

        def step(state: Column, one: Column) -> Column:
            begin = state["at"] + F.length(one["before"])
            end = begin + F.length(one["string"])
            entry = F.struct(begin.alias("start"), end.alias("end"), F.length(one["measured"]).alias("size"), one["string"].alias("string"))
            return F.struct(end.alias("at"), F.concat(state["found"], F.array(entry)).alias("found"))

        return F.aggregate(F.slice(steps, 1, F.size(found)), start, step)["found"]

    none = F.array().cast("array<struct<start:int,end:int,size:int,string:string>>")
    return _let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda found: F.when(F.size(found) > 0, located(found)).otherwise(none))


def _alphabet(string: Column) -> Column:
    """The number of the alphabet that a string is written in."""
    chosen = F.lit(len(_ALPHABETS) - 1)
    for number, (shape, _) in reversed(list(enumerate(_ALPHABETS[:-1]))):
        chosen = F.when(string.rlike(shape), F.lit(number)).otherwise(chosen)
    return chosen


def _randomness(string: Column, alphabet: Column) -> Column:
    """How far a string is from a random one of its alphabet: the squared
    deviations of four tests, summed. Random strings give small values."""

    def tests(symbols: str, digits: Column) -> Column:
        k = len(symbols)
        n = F.size(digits).cast("double")
        values = F.transform(digits, lambda c: F.instr(F.lit(symbols), c).cast("double"))

        def measured(v: Column) -> Column:
            counts = F.transform(F.sequence(F.lit(1), F.lit(k)), lambda digit: F.size(F.filter(v, lambda x: x == digit)).cast("double"))
            squares = F.aggregate(counts, F.lit(0.0), lambda total, count: total + count * count)
            pairs = F.zip_with(F.slice(v, 1, F.size(v) - 1), F.slice(v, 2, F.size(v) - 1), lambda a, b: F.struct(a.alias("a"), b.alias("b")))
            half = (k + 1) / 2
            high = F.size(F.filter(v, lambda x: x > half)).cast("double")
            changes = F.size(F.filter(pairs, lambda p: (p["a"] > half) != (p["b"] > half)))
            total = F.aggregate(v, F.lit(0.0), lambda total, x: total + x - half)
            product = F.aggregate(pairs, F.lit(0.0), lambda total, p: total + (p["a"] - half) * (p["b"] - half))
            return _deviation(k, n, squares, high, changes, total, product, F.sqrt, F.greatest, F.lit)

        return _let(values, measured)

    distance = tests(_ALPHABETS[-1][1], F.split(F.translate(string, "-_", "+/"), ""))
    for number, (_, symbols) in enumerate(_ALPHABETS[:-1]):
        distance = F.when(alphabet == number, tests(symbols, F.split(F.lower(string), ""))).otherwise(distance)
    return distance


def _deviation(k, n, squares, high, changes, total, product, sqrt, greatest, constant):
    """The summed squares of the tests of uniformity, of level, of runs and of
    serial correlation, for ``n`` symbols of ``k``. Works on columns and on arrays."""
    uniformity = (squares * k / n - n - (k - 1)) / sqrt(2.0 * (k - 1) * (n - 1) / n)
    expected = 2 * high * (n - high) / n
    runs = (changes - expected) / sqrt(greatest(expected * (expected - 1) / (n - 1), constant(0.25)))
    variance = (k * k - 1) / 12
    level = total / sqrt(n * variance)
    correlation = product / variance / sqrt(n - 1)
    return uniformity * uniformity + level * level + runs * runs + correlation * correlation


def _length_class(length: Column) -> Column:
    """Strings of similar length: two classes for each doubling, up to 256 characters."""
    return F.least(F.floor(2 * F.log2(length.cast("double"))), F.lit(16)).cast("int")


@lru_cache(maxsize=None)
def _random_distances(k: int, length_class: int) -> np.ndarray:
    """Distances of simulated random strings of ``k`` symbols, in order."""
    n = max(20, round(2 ** ((length_class + 0.5) / 2)))
    v = np.random.default_rng(k * 100 + length_class).integers(1, k + 1, (_SIMULATED, n))
    counts = np.bincount((np.arange(_SIMULATED)[:, None] * k + v - 1).ravel(), minlength=_SIMULATED * k).reshape(_SIMULATED, k)
    above, centred = v > (k + 1) / 2, v - (k + 1) / 2
    changes = (above[:, 1:] != above[:, :-1]).sum(axis=1)
    product = (centred[:, 1:] * centred[:, :-1]).sum(axis=1)
    return np.sort(_deviation(k, float(n), (counts**2).sum(axis=1), above.sum(axis=1), changes, centred.sum(axis=1), product, np.sqrt, np.maximum, float))


def _limits(strings: DataFrame, false_discoveries: float) -> dict[tuple[int, int], float]:
    """For each alphabet and length class the distance from which a string counts
    as ordinary, by Benjamini and Hochberg's rule over all strings.

    The p-value of a string is the share of random strings of its alphabet and
    length that are at least as far from randomness. It needs no other string, so
    the rule holds for any number of them. Strings are counted in a bounded number
    of steps for each class, so only those counts are sorted.
    """
    step = F.least(F.floor(10 * F.sqrt("distance")), F.lit(_STEPS)).cast("int")
    rows = strings.groupBy("alphabet", "length_class", step.alias("step")).agg(F.count("*").alias("n")).collect()
    steps = (np.arange(_STEPS + 1) / 10) ** 2
    share = {}
    for kind in {(row.alphabet, row.length_class) for row in rows}:
        simulated = _random_distances(len(_ALPHABETS[kind[0]][1]), kind[1])
        share[kind] = (1 + _SIMULATED - np.searchsorted(simulated, steps)) / (1 + _SIMULATED)
    tested, found, most = sum(row.n for row in rows), 0, 0.0
    for p, n in sorted((share[row.alphabet, row.length_class][row.step], row.n) for row in rows):
        found += n
        if p * tested / found <= false_discoveries:
            most = p
    return {kind: float(steps[np.argmax(p <= most)]) if (p <= most).any() else float("inf") for kind, p in share.items()}


def find_secrets(documents: DataFrame, false_discoveries: float = FALSE_DISCOVERIES) -> DataFrame:
    """The secrets of every whole text: ``doc_id``, ``known`` and ``spans``, arrays of
    (start, rank, end, kind) in order, in code points with the end left out.

    ``known`` holds matches of the three known shapes; ``spans`` has the kind
    ``random`` besides: strings of 20 or more characters of a code alphabet that
    pass as random under tests of uniformity, of level, of runs and of serial
    correlation. Each is held against random strings of its own length and
    alphabet, so a single string in a corpus is judged too. At most a share of
    ``false_discoveries`` of the strings left out as ordinary is expected to be random.

    A null text counts as empty. Each row gives one row, also where doc_id is null
    or repeated. All of it is built-in expressions; texts are scanned once.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    span = lambda kind, rank: lambda m: F.struct(m["start"].alias("start"), F.lit(rank).alias("rank"), m["end"].alias("end"), F.lit(kind).alias("kind"))
    at_least = lambda least: lambda m: m["size"] >= least
    known = [F.transform(F.filter(_matches(text, pattern, group), at_least(least)), span(kind, rank)) for rank, (kind, (pattern, group, least)) in enumerate(SHAPES.items())]
    tested = lambda m: lambda alphabet: F.struct(m["start"].alias("start"), m["end"].alias("end"), alphabet.alias("alphabet"), _length_class(m["size"]).alias("length_class"), _randomness(m["string"], alphabet).alias("distance"))
    strings = F.transform(_matches(text, STRING), lambda m: _let(_alphabet(m["string"]), tested(m)))
    found = stored(documents.select("doc_id", F.array_sort(F.concat(*known)).alias("known"), strings.alias("strings")), "secret-candidates")

    limits = _limits(found.select(F.explode("strings").alias("one")).select("one.*"), false_discoveries)
    allowed = lambda m: F.coalesce(*[F.when((m["alphabet"] == alphabet) & (m["length_class"] == length_class), m["distance"] < least) for (alphabet, length_class), least in limits.items()], F.lit(False))
    random = F.transform(F.filter("strings", allowed), span("random", len(SHAPES)))
    return found.select("doc_id", "known", F.array_sort(F.concat("known", random)).alias("spans"))
