"""Packing of tokenised documents into sequences of a fixed capacity."""

from __future__ import annotations

import math
import os
from array import array
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spreadledger.llm.storage import stored
from spreadledger.llm.words import text_column, text_slices

CAPACITY = 4096

#: Texts' own tokens are followed by this id.
END_OF_TEXT = 1

# The tokenizer encodes runs of letters, single digits and runs of other characters, each alone.
# Blanks around the last two part all three; an English ending then rejoins an apostrophe that
# stood alone right before it.
_PARTED = ((r"(\pN|[^\s\pL\pN]+)", r" \1 "), (r" ' (s|t|re|ve|m|ll|d)", r" '\1 "))

# Texts with any other character, or with the mark of special tokens, are left to the tokenizer as they are:
# only in these does normalisation do no more than lower-case each character.
_UNUSUAL = r"[^\n\x20-\x7e\x{a1}-\x{12f}\x{131}-\x{17f}\x{2010}-\x{2027}\x{20ac}]|<\|"

# Byte-level vocabularies write a byte that is no printable Latin-1 character as one of the characters from 256 on.
_UNPRINTABLE = [byte for byte in range(256) if not (33 <= byte <= 126 or 161 <= byte <= 172 or byte >= 174)]
_BYTE_CHARACTERS = {byte: 256 + i for i, byte in enumerate(_UNPRINTABLE)}
_CACHED = 250_000


class _Encoder:
    """Token ids of whole texts, encoding each distinct word once."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.words: dict[str, bytes] = {"": b""}

    def _ids(self, words: list[str]) -> list[bytes]:
        if len(self.words) > _CACHED:
            self.words = {"": b""}
        known, tokenize = self.words, self.tokenizer.model.tokenize
        for word in words:
            if word not in known:
                spelled = word.lower().encode().decode("latin-1").translate(_BYTE_CHARACTERS)
                known[word] = array("I", [token.id for token in tokenize(spelled)]).tobytes()
        return [known[word] for word in words]

    def _encode_usual(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        texts = pc.ascii_lower(pc.replace_substring(texts, "\n", " "))
        for pattern, parted in _PARTED:
            texts = pc.replace_substring_regex(texts, pattern, parted)
        words = pc.split_pattern(texts, " ")
        coded = words.flatten().dictionary_encode()
        known = self._ids(coded.dictionary.to_pylist())
        sizes = np.array([len(ids) // 4 for ids in known], np.int64)
        begins = np.cumsum(sizes) - sizes
        codes = coded.indices.to_numpy()
        lengths = sizes[codes]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        source = np.repeat(begins[codes] - ends[:-1], lengths) + np.arange(ends[-1])
        tokens = np.frombuffer(b"".join(known), np.uint32)[source]
        text_ends = ends[np.cumsum(pc.list_value_length(words).to_numpy())]
        return np.insert(tokens, text_ends, END_OF_TEXT), np.diff(np.concatenate([[0], text_ends])) + 1

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, each text's followed by ``END_OF_TEXT``, and the
        number of ids of each."""
        unusual = pc.match_substring_regex(texts, _UNUSUAL).to_numpy(zero_copy_only=False)
        if not unusual.any():
            return self._encode_usual(texts)
        parts: list = [None] * len(texts)
        if not unusual.all():
            tokens, lengths = self._encode_usual(texts.filter(pa.array(~unusual)))
            for i, ids in zip(np.flatnonzero(~unusual).tolist(), np.split(tokens, np.cumsum(lengths)[:-1])):
                parts[i] = ids
        rows = np.flatnonzero(unusual).tolist()
        for i, encoding in zip(rows, self.tokenizer.encode_batch_fast([texts[i].as_py() for i in rows], add_special_tokens=False)):
            parts[i] = np.array([*encoding.ids, END_OF_TEXT], np.uint32)
        return np.concatenate(parts), np.array([len(part) for part in parts], np.int64)


def tokenized_pieces(documents: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """The token ids of every whole text, cut only where a document is longer
    than ``capacity``: ``doc_id``, ``piece`` from 0, ``start`` (ids of the
    document before it), ``length`` and ``ids`` (little-endian unsigned 32-bit).

    ``tokenizer`` is the path of a ``tokenizers`` file that lower-cases, splits
    at white space and encodes words alone, readable on every executor. Each text
    ends with the id 1. A null or empty text is that id alone. Every row counts
    as a document, also where doc_id is null or repeated.
    """

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _Encoder(tokenizer)
        for batch in batches:
            texts = text_column(batch.column(1))
            for at, end in text_slices(texts, 2 << 20):
                tokens, lengths = encoder.encode(texts.slice(at, end - at))
                count = -(-lengths // capacity)
                row = np.repeat(np.arange(end - at), count)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
                length = np.minimum(lengths[row] - piece * capacity, capacity)
                ends = np.concatenate([[0], np.cumsum(length)]).astype(np.int32) * 4
                ids = pa.Array.from_buffers(pa.binary(), len(row), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(tokens)])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, end - at).take(pa.array(row)), pa.array(piece, pa.int32()), pa.array(piece * capacity, pa.int64()), pa.array(length, pa.int64()), ids],
                    names=["doc_id", "piece", "start", "length", "ids"],
                )

    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(pieces, "doc_id long, piece int, start long, length long, ids binary")


def _best_pattern(sizes: np.ndarray, prices: np.ndarray, counts: np.ndarray, capacity: int) -> np.ndarray:
    """How many of each size to put together to be worth most within ``capacity``, by
    dynamic programming over the room used. No more of a size than there are."""
    bundles = []
    for i, size in enumerate(sizes.tolist()):
        left, n = min(capacity // size, int(counts[i])), 1
        while left > 0:
            bundles.append((i, min(n, left)))
            left, n = left - n, 2 * n
    worth, taken = np.zeros(capacity + 1), np.zeros((len(bundles), capacity + 1), bool)
    for row, (i, n) in zip(taken, bundles):
        room = n * int(sizes[i])
        offers = worth[:-room] + n * prices[i]
        np.greater(offers, worth[room:], out=row[room:])
        worth[room:] = np.maximum(offers, worth[room:])
    pattern, room = np.zeros(len(sizes), np.int64), capacity
    for row, (i, n) in zip(taken[::-1], bundles[::-1]):
        if row[room]:
            pattern[i] += n
            room -= n * int(sizes[i])
    return pattern


def _configurations(sizes: np.ndarray, counts: np.ndarray, capacity: int, rate: float = 20, step: float = 0.05) -> list[tuple[np.ndarray, float]]:
    """Patterns and how often to use each, from the configuration program by
    multiplicative weights: a size's price falls exponentially as patterns cover it, and
    each step uses the pattern worth most at the present prices. Patterns that are worth
    clearly less than the best at the average prices have no place in a good solution
    and are left out."""
    cover, average, used = np.zeros(len(sizes)), np.zeros(len(sizes)), Counter()
    while (covered := cover / counts).min() < 1:
        prices = np.exp(-rate * (covered - covered.min())) / counts
        pattern = _best_pattern(sizes, prices, counts, capacity)
        share = step * (counts[pattern > 0] / pattern[pattern > 0]).min()
        cover += share * pattern
        average += share * prices / (pattern @ prices)
        used[tuple(pattern.tolist())] += share
    average /= max(float(np.dot(pattern, average)) for pattern in used)
    return [(np.array(pattern), share) for pattern, share in used.most_common() if np.dot(pattern, average) >= 0.8]


def _classes(pieces: dict[int, int], most: int = 64) -> list[list[list[int]]]:
    """The lengths with their numbers, longest first, in up to ``most`` classes of about
    as many pieces each; a length is never split."""
    ordered = sorted(pieces.items(), reverse=True)
    total, seen, classes = sum(pieces.values()), 0, defaultdict(list)
    for length, n in ordered:
        classes[length if len(ordered) <= most else seen * most // total].append([length, n])
        seen += n
    return list(classes.values())


def _filled(pattern: np.ndarray, times: int, classes: list[list[list[int]]]) -> Counter:
    """``times`` sequences of a pattern of classes, filled with pieces that are taken from
    the classes; equal sequences are counted together."""
    places, filled = [i for i, n in enumerate(pattern.tolist()) for _ in range(n)], Counter()
    while times:
        wanted = Counter((i, classes[i][-1][0]) for i in places)
        n = min([times, *[classes[i][-1][1] // each for (i, _), each in wanted.items()]])
        if n:
            filled[tuple((length, each) for (_, length), each in wanted.items())] += n
            for (i, _), each in wanted.items():
                classes[i][-1][1] -= n * each
        else:  # The last pieces of a length share a sequence with the next length of their class.
            n, lengths = 1, Counter()
            for i in places:
                lengths[classes[i][-1][0]] += 1
                classes[i][-1][1] -= 1
                if not classes[i][-1][1]:
                    classes[i].pop()
            filled[tuple(lengths.items())] += 1
        times -= n
        for i in set(places):
            if classes[i] and not classes[i][-1][1]:
                classes[i].pop()
    return filled


def _best_fit(pieces: dict[int, int], begun: Counter, capacity: int) -> dict[tuple[tuple[int, int], ...], int]:
    """Patterns and their numbers for the sequences ``begun`` and pieces that are placed
    longest first, each into the fullest sequence that still has room.

    Equal sequences are kept as one entry and filled together, so the cost depends
    on how many lengths there are and not on how many pieces."""
    rooms: dict[int, Counter] = defaultdict(Counter)
    free = 1 << capacity  # bit r is set when there are sequences with room r; empty ones never run out
    for pattern, n in begun.items():
        room = capacity - sum(length * each for length, each in pattern)
        rooms[room][pattern] += n
        free |= 1 << room
    for length in sorted(pieces, reverse=True):
        left = pieces[length]
        while left:
            fitting = free >> length
            room = length + (fitting & -fitting).bit_length() - 1
            each = min(room // length, left)
            if room == capacity:
                pattern, ready = (), left // each
            else:
                pattern, ready = rooms[room].popitem()
            used = min(ready, left // each)
            if ready > used:
                if room < capacity:
                    rooms[room][pattern] = ready - used
            elif room < capacity and not rooms[room]:
                free ^= 1 << room
            rooms[room - each * length][(*pattern, (length, each))] += used
            free |= 1 << (room - each * length)
            left -= used * each
    return {pattern: n for group in rooms.values() for pattern, n in group.items()}


def packing_plan(histogram: dict[int, int], capacity: int = CAPACITY) -> list[tuple[list[tuple[int, int]], int]]:
    """Patterns for all pieces of a length histogram: lists of (length, how many)
    and the number of sequences that use each.

    Pieces from a sixteenth of the capacity on are put in classes of similar length, and
    the configuration program is solved for the classes, each taken as long as its longest
    piece. Its patterns are used as often as whole pieces allow. Best fit then places what
    rounding leaves, and the short pieces, in the room that is left. Sequences that are
    still not quite full are taken apart and their pieces placed by best fit
    alone. The cost depends on the capacity, not on the number of documents.
    """
    left = {length: n for length, n in histogram.items() if n}
    classes = _classes({length: n for length, n in left.items() if length >= capacity / 16})
    begun: Counter = Counter()
    if classes:
        sizes = np.array([lengths[0][0] for lengths in classes], np.int64)
        counts = np.array([sum(n for _, n in lengths) for lengths in classes], np.int64)
        for pattern, share in _configurations(sizes, counts, capacity):
            times = min(math.ceil(share), int((counts[pattern > 0] // pattern[pattern > 0]).min()))
            counts -= times * pattern
            begun.update(_filled(pattern, times, classes))
        for pattern, times in begun.items():
            for length, n in pattern:
                left[length] -= n * times
    plan = Counter(_best_fit({length: n for length, n in left.items() if n}, begun, capacity))
    loose: Counter = Counter()
    for pattern in [pattern for pattern in plan if sum(length * n for length, n in pattern) < capacity]:
        times = plan.pop(pattern)
        for length, n in pattern:
            loose[length] += n * times
    plan.update(_best_fit(loose, Counter(), capacity))
    return [(list(pattern), n) for pattern, n in plan.items()]


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with the sequence that each goes to and its place there:
    ``sequence_id`` from 0 and ``offset``, gapless from 0, as few sequences as the
    plan finds. They replace columns of these names.

    Needs a column ``length`` from 1 to ``capacity``; all other columns pass
    through. Pieces of equal length are interchangeable, so a plan for the length
    histogram is enough: every piece is numbered within its length, and the
    number tells its pattern, sequence and offset. No group is gathered anywhere.
    """
    spark = pieces.sparkSession
    names = [name for name in pieces.columns if name not in ("sequence_id", "offset")]
    rows = pieces.select(F.struct(*[F.col(f"`{name}`") for name in names]).alias("row"), F.col("length").cast("long").alias("length"))

    def numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, task = np.zeros(capacity + 1, np.int64), TaskContext.get().partitionId()
        for batch in batches:
            lengths = batch.column(1).to_numpy()
            order = np.argsort(lengths, kind="stable")
            ordered = lengths[order]
            first = np.searchsorted(ordered, ordered)
            nth = np.empty(len(lengths), np.int64)
            nth[order] = np.arange(len(lengths)) - first + seen[ordered]
            seen += np.bincount(lengths, minlength=capacity + 1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.full(len(lengths), task)), pa.array(nth)], names=["row", "length", "task", "nth"])

    schema = T.StructType([*rows.schema.fields, T.StructField("task", T.LongType()), T.StructField("nth", T.LongType())])
    own = stored(rows.mapInArrow(numbered, schema), "pieces")
    counts = stored(own.groupBy("length", "task").agg(F.count("*").alias("n")), "lengths")
    histogram = {row.length: row.n for row in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}

    slots, sequence = defaultdict(list), 0
    taken: dict[int, int] = defaultdict(int)
    for pattern, times in packing_plan(histogram, capacity):
        offset = 0
        for length, n in pattern:
            slots[length].append((taken[length], n, sequence, offset))
            taken[length] += n * times
            offset += n * length
        sequence += times
    slots = spark.sparkContext.broadcast({length: np.array(rows, np.int64).T for length, rows in slots.items()})

    def placed(lengths: pa.Array, numbers: pa.Array) -> pa.Array:
        lengths, numbers = lengths.to_numpy(), numbers.to_numpy()
        sequences, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
        for length in np.unique(lengths):
            rows = np.flatnonzero(lengths == length)
            first, per_sequence, sequence, offset = slots.value[int(length)]
            at = np.searchsorted(first, numbers[rows], side="right") - 1
            turn = numbers[rows] - first[at]
            sequences[rows] = sequence[at] + turn // per_sequence[at]
            offsets[rows] = offset[at] + turn % per_sequence[at] * length
        return pa.StructArray.from_arrays([pa.array(sequences), pa.array(offsets)], ["sequence_id", "offset"])

    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    begins = counts.select("length", "task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    place = F.arrow_udf(placed, "sequence_id long, offset long")
    found = own.join(begins, ["length", "task"]).select("row", place("length", F.col("before") + F.col("nth")).alias("place"))
    return found.select("row.*", "place.sequence_id", "place.offset")
