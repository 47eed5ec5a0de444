"""What each of several quality filters removes from a corpus, in every order of
applying them.

A document survives a set of filters when it fails none of them. Five filters have
32 sets, so a document's answers to all of them fit in one 32-bit word. Counting the
ones at each bit position over many documents gives the survivors of every set at
once, and any order of filters only reads differences between these counts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spreadledger.llm.storage import stored
from spreadledger.llm.words import BETWEEN_BLANKS, text_column, text_slices, word_hashes

#: The filters, by the bit they have in a set: short, repetitive, shouting, symbols, copy.
FILTERS = "ABCDE"
SETS = 1 << len(FILTERS)

# The filter that compares texts with each other; the others look at one text alone.
_COPY = 1 << FILTERS.index("E")

_SYMBOL = np.isin(np.arange(256), list(b"#$%&*|"))

#: Every set that a document with these failures survives, as bits of one word.
_SURVIVED = np.array([sum(1 << chosen for chosen in range(SETS) if not chosen & failures) for failures in range(SETS)], np.uint32)


def positional_popcounts(words: np.ndarray, groups: np.ndarray, n: int) -> np.ndarray:
    """For each of ``n`` groups, how many of its 32-bit words have each bit set.

    Carry-save adders turn three words of equal weight into a sum word and a carry word of
    twice the weight, for all 32 positions at once, until each group has one word per weight."""
    totals, weight = np.zeros((n, 32), np.int64), 1
    order = np.argsort(groups, kind="stable")
    words, groups = words[order], groups[order]
    while len(words):
        carried = []
        while (sizes := np.bincount(groups, minlength=n)).max() > 1:
            place = np.arange(len(words)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            adders = -(-sizes // 3)
            inputs = np.zeros((adders.sum(), 3), np.uint32)
            inputs[np.repeat(np.cumsum(adders) - adders, sizes) + place // 3, place % 3] = words
            a, b, c = inputs.T
            groups = np.repeat(np.arange(n), adders)
            carried.append(((a & b) | (c & (a ^ b)), groups))
            words = a ^ b ^ c
        totals[groups] += weight * ((words[:, None] >> np.arange(32, dtype=np.uint32)) & 1).astype(np.int64)
        weight *= 2
        if not carried:
            break
        words, groups = (np.concatenate(parts) for parts in zip(*carried))
        words, groups = words[words > 0], groups[words > 0]
        order = np.argsort(groups, kind="stable")
        words, groups = words[order], groups[order]
    return totals


def _survivors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Survivors of every set of filters, per part and batch: all, good and toxic ones."""
    for batch in batches:
        if not batch.num_rows:
            continue
        part = batch.column(0).dictionary_encode()
        own, parts = part.indices.to_numpy(), len(part.dictionary)
        words = _SURVIVED[batch.column(1).to_numpy()]
        marked = [np.arange(len(words)), *(np.flatnonzero(batch.column(k).to_numpy(zero_copy_only=False)) for k in (2, 3))]
        rows = np.concatenate(marked)
        groups = np.concatenate([own[of_label] + label * parts for label, of_label in enumerate(marked)])
        counts = positional_popcounts(words[rows], groups, 3 * parts).reshape(3, parts * SETS)
        yield pa.RecordBatch.from_arrays(
            [part.dictionary.take(pa.array(np.repeat(np.arange(parts), SETS))), pa.array(np.tile(np.arange(SETS, dtype=np.int32), parts)), *map(pa.array, counts)],
            names=["part", "chosen", "all", "good", "toxic"],
        )


def text_failures(texts: pa.Array) -> np.ndarray:
    """The filters that each text of a string column fails by itself, as a set: under 50
    words, under 65% distinct words, over 5% capitals A-Z, or any of ``#$%&*|``."""
    hashes, begins = word_hashes(texts, BETWEEN_BLANKS)
    n_words = np.diff(begins)
    text = np.repeat(np.arange(len(texts)), n_words)
    order = np.lexsort((hashes, text))
    hashes, text = hashes[order], text[order]
    new = np.ones(len(text), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    distinct = np.bincount(text[new], minlength=len(texts))

    ends = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[ends[0] : ends[-1]]
    within = lambda marked: np.diff(np.searchsorted(np.flatnonzero(marked), ends - ends[0]))
    characters = within((data & 0xC0) != 0x80)
    failures = (
        n_words < 50,
        100 * distinct < 65 * n_words,
        100 * within((data >= 65) & (data <= 90)) > 5 * characters,
        within(_SYMBOL[data]) > 0,
    )
    return sum(failed.astype(np.int32) << bit for bit, failed in enumerate(failures))


def _judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        column = text_column(batch.column(2))
        for at, end in text_slices(column, 1 << 20):
            texts = column.slice(at, end - at)
            digests = [hashlib.sha256(text).digest() for text in texts.cast(pa.binary()).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(at, end - at), batch.column(1).slice(at, end - at), pa.array(text_failures(texts)), pa.array(digests, pa.binary())],
                names=["doc_id", "part", "failures", "digest"],
            )


def document_failures(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``part`` (the source) and ``failures``, the set of filters that each
    whole text fails, the copy filter included: an equal text has a smaller doc_id.

    Texts are compared by digest. The smallest doc_id of each digest is found with a
    map-side minimum and joined back by doc_id, so a text with very many copies is never one group."""
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("source").cast("string"), F.lit("")).alias("part"), F.col("text").cast("string").alias("text"))
    rows = texts.mapInArrow(_judged, "doc_id long, part string, failures int, digest binary")
    rows = stored(rows.withColumn("place", F.coalesce("doc_id", F.lit((1 << 63) - 1))), "filter-failures")
    first = rows.groupBy("digest").agg(F.min("place").alias("place")).withColumn("first", F.lit(True))
    return rows.join(first, ["place", "digest"], "left").select("doc_id", "part", F.when(F.col("first"), F.col("failures")).otherwise(F.col("failures") + _COPY).alias("failures"))


def audit_filters(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The effect of every filter at every step of every order, per source: ``part``,
    ``filter_order``, ``step`` and the counts ``kept``, ``removed``, ``redundant`` (fails it,
    but was removed earlier), ``unique_fails`` (fails nothing else), ``good_lost``,
    ``toxic_lost`` and ``shapley``, what the filter removes summed over all orders.

    Takes ``doc_id``, ``text`` and ``source`` of ``documents`` and ``doc_id``, ``quality``
    and ``toxic`` of ``labels``; other columns are ignored. A null text counts as empty
    and a null source as ''. Repeated rows all count, and are not copies of each other.
    Rows without doc_id have no labels; they are copies where a row with one has their text.
    Several labels of a document count as one that is good or toxic if any is. No documents, no rows.
    """
    marked = labels.groupBy("doc_id").agg(F.bool_or(F.col("quality") == 1).alias("good"), F.bool_or(F.col("toxic") == 1).alias("toxic"))
    known = lambda name: F.coalesce(F.col(name), F.lit(False)).alias(name)
    rows = document_failures(documents).join(marked, "doc_id", "left").select("part", "failures", known("good"), known("toxic"))
    counted = rows.mapInArrow(_survivors, "part string, chosen int, all long, good long, toxic long")
    sums = counted.groupBy("part", "chosen").agg(*[F.sum(name).alias(name) for name in ("all", "good", "toxic")])
    tables = sums.groupBy("part").agg(F.array_sort(F.collect_list(F.struct("chosen", "all", "good", "toxic"))).alias("survivors"))

    orders = F.lit(["".join(order) for order in permutations(FILTERS)])
    steps = tables.withColumn("filter_order", F.explode(orders)).withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))))
    place = lambda letter: F.instr("filter_order", letter)
    earlier = sum((F.when(place(letter) < F.col("step"), 1 << bit).otherwise(0) for bit, letter in enumerate(FILTERS)), F.lit(0))
    own = sum((F.when(place(letter) == F.col("step"), 1 << bit).otherwise(0) for bit, letter in enumerate(FILTERS)), F.lit(0))
    steps = steps.withColumns({"earlier": earlier, "own": own})
    of = lambda chosen, count="all": F.get("survivors", chosen)[count]
    before, after, every = F.col("earlier"), F.col("earlier") + F.col("own"), F.lit(SETS - 1)
    lost = lambda count: of(before, count) - of(after, count)
    result = steps.select(
        "part",
        "filter_order",
        "step",
        "own",
        of(after).alias("kept"),
        lost("all").alias("removed"),
        (of(F.lit(0)) - of(F.col("own")) - lost("all")).alias("redundant"),
        (of(every - F.col("own")) - of(every)).alias("unique_fails"),
        lost("good").alias("good_lost"),
        lost("toxic").alias("toxic_lost"),
    )
    return result.withColumn("shapley", F.sum("removed").over(Window.partitionBy("part", "own"))).drop("own")
