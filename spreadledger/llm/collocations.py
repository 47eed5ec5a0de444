"""Phrases whose words stand together more often than chance explains, per language.

Every task indexes its texts in shards: the places of a shard sorted by the words that
follow them, with the word before each place beside it (a Burrows-Wheeler transform over
word numbers, as in an FM-index). A phrase is an interval of places. Its extensions by a
word to either side are smaller intervals, so all phrases up to a length are listed with
their counts, without comparing texts. Counts of shards are then added up.

Most phrases of a corpus are rare, and only frequent ones matter. So all phrases are
counted first by a short hash, many in one row, and texts of phrases are written only
where the count of the hash is high enough.

A frequent phrase stands in most parts of a corpus, and every task that meets it passes on
a count of its own. So texts of phrases are counted by a few long tasks for each core, however
large the corpus is, and a task keeps adding to the counts of the phrases it has met.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spreadledger.llm.storage import stored
from spreadledger.llm.words import mixed, text_slices

#: Bytes of text that are indexed together.
SHARD_BYTES = 2 << 20

#: Phrases are counted by the first 34 bits of a hash: 10 choose a group, 24 a number in it.
GROUP_BITS, NUMBER_BITS, COUNT_BITS = 10, 24, 8

#: Hashes that a task counts before it passes them on.
HELD_HASHES = 1 << 22

#: Rows of phrases that a task holds before it adds them up. Sums that fill less than half of
#: that stay in the task.
HELD_PHRASES = 1 << 20

#: Tasks for each core that count texts of phrases: enough to even out slow ones.
TASKS_PER_CORE = 2

#: Places of the filter that marks frequent phrases: 8 MB, however large the corpus.
#: Where it fills up it lets rare phrases pass, which costs time but changes no result.
FILTER_BITS = 26

_BYTES = np.arange(256)
_BREAK = np.isin(_BYTES, list(b".,;:!?\n\x0b\x0c\r"))
_INSIDE = ~_BREAK & ~np.isin(_BYTES, list(b" \t"))


class Shard:
    """The words of some texts: ``places``, their numbers in ``words`` from 1 on in the
    order of the texts, with a 0 after each piece of text, and the language of each word number."""

    def __init__(self, texts: pa.Array, languages: pa.Array):
        lowered = pc.ascii_lower(texts)
        ends = np.frombuffer(lowered.buffers()[1], np.int32)[lowered.offset : lowered.offset + len(lowered) + 1].astype(np.int64)
        data = np.frombuffer(lowered.buffers()[2] or b"", np.uint8)[ends[0] : ends[-1]]
        ends = ends - ends[0]
        inside, cut = np.zeros(len(data) + 2, bool), np.zeros(len(data) + 1, bool)
        inside[1:-1], cut[ends] = _INSIDE[data], True
        begins = np.flatnonzero(inside[1:-1] & (~inside[:-2] | cut[:-1]))
        offsets = np.append(np.cumsum(inside[1:-1], dtype=np.int32)[begins] - 1, inside.sum()).astype(np.int32)
        words = pa.StringArray.from_buffers(len(begins), pa.py_buffer(offsets), pa.py_buffer(data[inside[1:-1]])).dictionary_encode()

        coded = languages.dictionary_encode()
        self.languages = coded.dictionary
        language = coded.indices.to_numpy()[np.searchsorted(ends, begins, side="right") - 1].astype(np.int64)
        own, numbers = np.unique(words.indices.to_numpy() * np.int64(max(1, len(self.languages))) + language, return_inverse=True)
        self.words = words.dictionary.take(pa.array(own // max(1, len(self.languages))))
        self.language = own % max(1, len(self.languages))

        piece = np.cumsum(_BREAK[data], dtype=np.int32)[begins] + np.searchsorted(ends, begins, side="right")
        last = np.append(piece[1:] != piece[:-1], True)[: len(piece)]
        self.places = np.zeros(len(numbers) + int(last.sum()), np.int64)
        self.places[np.arange(len(numbers)) + np.cumsum(last) - last] = numbers + 1

    def word_keys(self) -> np.ndarray:
        """A hash of each word and its language, the same in every shard; 0 for the number 0."""
        hashed = lambda texts: pd.util.hash_array(texts.to_numpy(zero_copy_only=False), categorize=False)
        if not len(self.words):
            return np.zeros(1, np.uint64)
        return np.concatenate([[np.uint64(0)], mixed(hashed(self.words) + mixed(hashed(self.languages))[self.language])])


def phrase_keys(words: np.ndarray, longest: int) -> Iterator[np.ndarray]:
    """For each length from one word to ``longest``, a hash of the phrase that begins at every
    place of a sequence of word hashes; 0 where it would go on past a 0, which ends a piece."""
    keys = words
    for length in range(1, longest + 1):
        yield keys
        following = np.zeros_like(words)
        following[: max(0, len(words) - length)] = words[length:]
        keys = np.where((keys > 0) & (following > 0), mixed(keys * np.uint64(0x9E3779B97F4A7C15) + following), np.uint64(0))


def phrase_intervals(places: np.ndarray, longest: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Every phrase of two to ``longest`` words in a sequence of word numbers, in which 0
    ends a piece: its length, and for all phrases of that length one place each and the count."""
    n = len(places)
    following = np.concatenate([places, np.zeros(longest, np.int64)])
    rank, known = places, 1
    while known < longest:
        step = min(known, longest - known)
        later = np.concatenate([rank, np.zeros(step, np.int64)])[step : step + n]
        rank = rank * (int(rank.max(initial=0)) + 1) + later
        known += step
        if known < longest:
            rank = np.unique(rank, return_inverse=True)[1]
    order = np.argsort(rank, kind="stable")
    before = np.concatenate([[0], places])[order]
    if longest > 2:
        # Row i is the text from the place order[i]; with the word before it, it is row extended[i].
        # Texts that begin at place 0 or after a break have no such word and come first.
        extended = np.empty(n, np.int64)
        extended[np.argsort(before, kind="stable")] = np.arange(n)
        extended += int((places == 0).sum()) - int((before == 0).sum())

    rows = np.flatnonzero(places[order] > 0)
    phrase, length = places[order[rows]], 1
    while length < longest and len(rows):
        if length % 2:
            beyond = following[order[rows] + length]
            rows, phrase, beyond = rows[beyond > 0], phrase[beyond > 0], beyond[beyond > 0]
        else:
            beyond = before[rows]
            rows, phrase, beyond = extended[rows[beyond > 0]], phrase[beyond > 0], beyond[beyond > 0]
            along = np.argsort(rows)
            rows, phrase, beyond = rows[along], phrase[along], beyond[along]
        if not len(rows):
            return
        length += 1
        new = np.append(True, (phrase[1:] != phrase[:-1]) | (beyond[1:] != beyond[:-1]))
        starts = np.flatnonzero(new)
        yield length, order[rows[starts]], np.diff(np.append(starts, len(rows)))
        phrase = np.cumsum(new)


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Shard]:
    """The texts of a task in shards of about the same size; a longer text is one of its own."""
    parts, size = [], 0
    for batch in batches:
        for at, end in text_slices(batch.column(1), SHARD_BYTES // 8):
            parts.append(batch.slice(at, end - at))
            size += parts[-1].column(1).nbytes
            if size >= SHARD_BYTES:
                yield _shard(parts)
                parts, size = [], 0
    if parts:
        yield _shard(parts)


def _shard(parts: list[pa.RecordBatch]) -> Shard:
    return Shard(*(pa.concat_arrays([part.column(k) for part in parts]) for k in (1, 0)))


def added_up(counts: np.ndarray) -> np.ndarray:
    """One entry for each number, in order. An entry is a number followed by ``COUNT_BITS``
    bits of its count; a higher count stays at the highest that fits. Sorts its argument."""
    if not len(counts):
        return counts
    counts.sort()
    highest = counts.dtype.type((1 << COUNT_BITS) - 1)
    numbers = counts >> COUNT_BITS
    starts = np.flatnonzero(np.append(True, numbers[1:] != numbers[:-1]))
    sums = np.add.reduceat(counts & highest, starts, dtype=counts.dtype)
    return numbers[starts] << COUNT_BITS | np.minimum(sums, highest)


def _hash_counts(longest: int):
    """Counts of the hashes of all words and phrases, one row for each group."""

    def grouped(held: list[np.ndarray]) -> pa.RecordBatch:
        counts = added_up(np.concatenate(held))
        bounds = np.searchsorted(counts, np.arange((1 << GROUP_BITS) + 1, dtype=np.uint64) << np.uint64(NUMBER_BITS + COUNT_BITS))
        groups = np.flatnonzero(np.diff(bounds))
        offsets = (np.append(bounds[groups], len(counts)) * 4).astype(np.int32)
        packed = pa.Array.from_buffers(pa.binary(), len(groups), [None, pa.py_buffer(offsets), pa.py_buffer(counts.astype(np.uint32))])
        return pa.RecordBatch.from_arrays([pa.array(groups.astype(np.int32)), packed], names=["part", "counts"])

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for shard in _shards(batches):
            for keys in phrase_keys(shard.word_keys()[shard.places], longest):
                held.append(keys[keys > 0] >> np.uint64(64 - GROUP_BITS - NUMBER_BITS) << np.uint64(COUNT_BITS) | np.uint64(1))
                size += len(held[-1])
                if size >= HELD_HASHES:
                    yield grouped(held)
                    held, size = [], 0
        if size:
            yield grouped(held)

    return counted


def _frequent_places(least: int):
    """The part of the filter that belongs to one group of hashes."""
    enough = min(least, (1 << COUNT_BITS) - 1)

    def marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for part, counts in zip(*batch.columns):
                held.append(np.frombuffer(counts.as_buffer(), np.uint32))
                size += len(held[-1])
                if size >= HELD_HASHES + 2 * len(held[0]):
                    held = [added_up(np.concatenate(held))]
                    size = len(held[0])
        counts = added_up(np.concatenate(held))
        frequent = counts[counts & np.uint32((1 << COUNT_BITS) - 1) >= enough]
        marks = np.zeros(1 << (FILTER_BITS - GROUP_BITS), bool)
        marks[frequent >> np.uint32(COUNT_BITS + GROUP_BITS + NUMBER_BITS - FILTER_BITS)] = True
        yield pa.RecordBatch.from_arrays([pa.array([part.as_py()], pa.int32()), pa.array([np.packbits(marks).tobytes()])], names=["part", "marks"])

    return marked


def _frequent_filter(texts: DataFrame, least: int, longest: int) -> np.ndarray:
    """Bits set for the hash of every word and phrase that occurs ``least`` times or more.
    The driver gets no more than the filter."""
    counts = texts.mapInArrow(_hash_counts(longest), "part int, counts binary")
    marks = counts.groupBy("part").applyInArrow(_frequent_places(least), "part int, marks binary").toArrow()
    bits = np.zeros((1 << GROUP_BITS, 1 << (FILTER_BITS - GROUP_BITS - 3)), np.uint8)
    for part, own in zip(marks.column("part").to_pylist(), marks.column("marks").to_pylist()):
        bits[part] = np.frombuffer(own, np.uint8)
    return bits.reshape(-1)


def _phrase_counts(frequent, longest: int):
    """Texts and counts of the words and phrases that pass the filter, and the number of all words."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = frequent.value

        def marked(keys: np.ndarray) -> np.ndarray:
            bit = keys >> np.uint64(64 - FILTER_BITS)
            return (keys > 0) & ((bits[bit >> np.uint64(3)] >> (np.uint64(7) - (bit & np.uint64(7))).astype(np.uint8)) & 1 == 1)

        def rows(shard, language, phrases, counts):
            return pa.RecordBatch.from_arrays([shard.languages.take(pa.array(language)), phrases, pa.array(counts.astype(np.int64))], names=["lang", "phrase", "n"])

        def found(shard) -> Iterator[pa.RecordBatch]:
            keys, places = shard.word_keys(), shard.places
            counts = np.bincount(places, minlength=len(keys))[1:]
            totals = np.bincount(shard.language, counts, len(shard.languages))
            yield rows(shard, np.arange(len(totals)), pa.nulls(len(totals), pa.string()), totals)
            own = np.flatnonzero(marked(keys[1:]))
            yield rows(shard, shard.language[own], shard.words.take(pa.array(own)), counts[own])

            # Phrases hold frequent pairs only: cut between all other neighbours, and leave single words out.
            joined = np.zeros(len(places) + 1, bool)
            if longest > 1 and len(places):
                joined[1:] = marked(list(phrase_keys(keys[places], 2))[1])
            kept = np.flatnonzero(joined[:-1] | joined[1:])
            ends = ~joined[1:][kept]
            cut = np.zeros(len(kept) + int(ends.sum()), np.int64)
            cut[np.arange(len(kept)) + np.cumsum(ends) - ends] = places[kept]
            hashes = phrase_keys(keys[cut], longest)
            next(hashes)
            for (length, place, count), own in zip(phrase_intervals(cut, longest), hashes):
                passing = marked(own[place])
                place, count = place[passing], count[passing]
                words = [shard.words.take(pa.array(cut[place + k] - 1)) for k in range(length)]
                yield rows(shard, shard.language[cut[place] - 1], pc.binary_join_element_wise(*words, " "), count)

        def added(held: list[pa.RecordBatch]) -> pa.Table:
            sums = pa.Table.from_batches(held).group_by(["lang", "phrase"], use_threads=False).aggregate([("n", "sum")])
            return sums.select(["lang", "phrase", "n_sum"]).rename_columns(["lang", "phrase", "n"])

        held, size = [], 0
        for shard in _shards(batches):
            for part in found(shard):
                held.append(part)
                size += len(part)
            if size >= HELD_PHRASES:
                sums = added(held)
                if len(sums) > HELD_PHRASES // 2:
                    # The phrases met most often are the likeliest to come again, so the rarer half leaves.
                    counts = sums.column("n").to_numpy()
                    rarer = counts <= np.median(counts)
                    yield from sums.filter(pa.array(rarer)).to_batches(max_chunksize=1 << 16)
                    sums = sums.filter(pa.array(~rarer))
                held, size = sums.to_batches(), len(sums)
        if held:
            yield from added(held).to_batches(max_chunksize=1 << 16)

    return counted


def _frequent_phrases(texts: DataFrame, least: int, longest: int) -> DataFrame:
    """Counts by task of all words and phrases that may occur ``least`` times or more, and
    of all words of each language, where the phrase is null."""
    context = texts.sparkSession.sparkContext
    frequent = context.broadcast(_frequent_filter(texts, least, longest))
    # Cores are counted only now, as a cluster may have grown while the filter was made.
    tasks = texts.coalesce(TASKS_PER_CORE * context.defaultParallelism)
    return tasks.mapInArrow(_phrase_counts(frequent, longest), "lang string, phrase string, n long")


def collocations(documents: DataFrame, least: int = 100, longest: int = 5, per_language: int = 2000) -> DataFrame:
    """The first ``per_language`` phrases of each language by score: ``lang``, ``rank``,
    ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``.

    Takes the columns ``lang`` and ``text``; others are ignored. A-Z count as a-z. Texts are
    cut at ``.,;:!?`` and line breaks, and words at blanks. A null text has no words, and a
    null language is ``und``. Repeated rows all count. No documents, no rows.

    A phrase has two to ``longest`` words and occurs ``a`` times, ``least`` or more. Cut in
    two, its parts occur ``l`` and ``r`` times, and all words of the language ``n`` times.
    The score is floor(1000 a n / (l r)) for the cut where that is lowest (the first such).
    A phrase is left out where a longer one that holds it occurs as often. Ties in score
    go to the more frequent phrase, then by the bytes of the phrase.
    """
    texts = documents.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    counted = _frequent_phrases(texts, least, longest)
    known = stored(counted.groupBy("lang", "phrase").agg(F.sum("n").alias("n")).where(F.col("phrase").isNull() | (F.col("n") >= least)), "phrases")

    words = F.split("phrase", " ")
    totals = known.where("phrase IS NULL").select("lang", "n")
    phrases = known.where("phrase IS NOT NULL").withColumnRenamed("n", "a")
    candidates = phrases.withColumn("words", words).where(F.size("words") > 1)

    # If any longer phrase occurs as often, so does one with a single word more.
    size = F.size("words")
    shorter = F.explode(F.array(F.slice("words", F.lit(1), size - 1), F.slice("words", F.lit(2), size - 1)))
    covered = candidates.where(size > 2).select("lang", "a", shorter.alias("part")).select("lang", F.array_join("part", " ").alias("phrase"), "a")
    candidates = candidates.join(covered, ["lang", "phrase", "a"], "left_anti")

    cuts = candidates.select("lang", "phrase", "a", "words", F.explode(F.sequence(F.lit(1), size - 1)).alias("cut")).select(
        "lang", "phrase", "a", "cut", F.array_join(F.slice("words", F.lit(1), F.col("cut")), " ").alias("first"), F.array_join(F.slice("words", F.col("cut") + 1, size), " ").alias("rest")
    )
    part = lambda name, count: phrases.select("lang", F.col("phrase").alias(name), F.col("a").alias(count))
    measured = cuts.join(part("first", "l"), ["lang", "first"]).join(part("rest", "r"), ["lang", "rest"]).join(totals, "lang")
    score = F.expr("(CAST(1000 AS DECIMAL(4,0)) * CAST(a AS DECIMAL(17,0)) * CAST(n AS DECIMAL(17,0))) DIV (CAST(l AS DECIMAL(19,0)) * CAST(r AS DECIMAL(19,0)))")
    lowest = measured.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("lowest"))
    scored = lowest.select("lang", "phrase", "a", "lowest.l", "lowest.r", "n", "lowest.score")

    # Each part of a language keeps its own first phrases before they meet in one task.
    best = [F.col("score").desc(), F.col("a").desc(), F.col("phrase")]
    part_rank = F.row_number().over(Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(64))).orderBy(*best))
    first = scored.withColumn("rank", part_rank).where(F.col("rank") <= per_language)
    ranked = first.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best))).where(F.col("rank") <= per_language)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
