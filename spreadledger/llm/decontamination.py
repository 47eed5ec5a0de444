"""Benchmark passages in documents, by SimHash fingerprints of item-sized windows."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spreadledger.llm.storage import stored

SIMILARITY = 0.8
SHINGLE_WORDS = 5

#: Fingerprints of a window and an item of similarity 0.8 differ in 10 of 64 bits
#: on average, and in more than 20 about once in 5,000 times.
RADIUS = 20

#: Seven blocks with up to two differing bits each: 21 differing bits would leave
#: at least one block with three, so every pair within the radius meets in a block.
BLOCK_WIDTHS = (9, 9, 9, 9, 9, 9, 10)
BLOCK_FLIPS = RADIUS // len(BLOCK_WIDTHS)

#: Benchmarks of up to so many shingles are sent to all executors (16 bytes each).
BROADCAST_SHINGLES = 1_000_000


def _let(value: Column, then) -> Column:
    """``then(value)`` with the value computed once for each row."""
    return F.transform(F.array(value), then)[0]


def _shingles(text: Column) -> Column:
    """Hashes of all runs of five words. Words are ASCII letters, digits and
    non-ASCII characters, in lower case; null counts as empty."""
    words = F.array_remove(F.split(F.lower(F.coalesce(text.cast("string"), F.lit(""))), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")

    def runs(found: Column) -> Column:
        following = lambda word, i: F.xxhash64(word, *[F.get(found, i + k) for k in range(1, SHINGLE_WORDS)])
        return F.slice(F.transform(found, following), 1, F.greatest(F.size(found) - (SHINGLE_WORDS - 1), F.lit(0)))

    return _let(words, runs)


def _fingerprint(shingles: Column) -> Column:
    """The 64-bit SimHash: each bit as most shingles have it, repeats counted."""
    majority = lambda bit: 2 * F.size(F.filter(shingles, lambda x: F.getbit(x, bit) == 1)) > F.size(shingles)
    ones = F.filter(F.sequence(F.lit(0), F.lit(63)), majority)
    return F.aggregate(ones, F.lit(0).cast("long"), lambda found, bit: found.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), bit)))


def _counted(shingles: Column) -> Column:
    """The shingles told apart by their repeats, so that common elements of two
    such arrays are the overlap of the weighted sets."""
    repeat = lambda x, i: F.xxhash64(x, F.size(F.filter(F.slice(shingles, 1, i), lambda y: y == x)))
    return F.transform(shingles, repeat)


def _blocks(fingerprint: Column, flips: int) -> Column:
    """(block, value) of every block of a fingerprint, with all values that up to
    ``flips`` flipped bits give."""

    def values(number: int, low: int, width: int) -> Column:
        value = F.shiftrightunsigned(fingerprint, low).bitwiseAND(F.lit((1 << width) - 1).cast("long"))
        masks = [sum(1 << bit for bit in bits) for n in range(flips + 1) for bits in combinations(range(width), n)]
        return F.transform(F.array([F.lit(mask).cast("long") for mask in masks]), lambda mask: F.struct(F.lit(number).alias("block"), value.bitwiseXOR(mask).alias("value")))

    found = [values(number, sum(BLOCK_WIDTHS[:number]), width) for number, width in enumerate(BLOCK_WIDTHS)]
    return F.concat(*found)


def benchmark_passages(documents: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The benchmark items that documents contain: ``doc_id``, ``item_id``,
    ``first_word`` (where the most similar window begins, from 0) and
    ``similarity``, one row for each pair.

    An item is contained when some window with as many words as the item (fewer at
    the end of the text) has a weighted Jaccard similarity of at least
    ``similarity`` with it, over five-word shingles. Items of fewer than five words
    have no shingle and are never found. Null texts count as empty, rows without
    doc_id or item_id are left out, and rows that repeat an id are versions of one
    text.

    Windows are formed only where enough of an item's shingles stand close
    together, which every similar window needs. Their fingerprints meet those of
    items of the same length in at least one block when they are within the
    radius. Candidates are then compared by their shingles. All of it is built-in
    expressions.
    """
    items = benchmark.where("item_id IS NOT NULL").select("item_id", _shingles(F.col("text")).alias("item")).where(F.size("item") > 0)
    items = stored(items.withColumn("n", F.size("item")).withColumn("fingerprint", _fingerprint(F.col("item"))), "benchmark-items")
    wanted = stored(items.select(F.explode("item").alias("shingle"), "n").distinct(), "benchmark-shingles")
    if wanted.count() <= BROADCAST_SHINGLES:
        wanted = F.broadcast(wanted)

    texts = documents.where("doc_id IS NOT NULL").select("doc_id", "text")
    places = texts.select("doc_id", F.posexplode(_shingles(F.col("text"))).alias("at", "shingle"))
    hits = places.join(wanted, "shingle").groupBy("doc_id", "n").agg(F.sort_array(F.collect_set("at")).alias("hits"))
    least = F.ceil(F.col("n") * similarity).cast("int")
    # The i-th to the (i + least - 1)-th hit lie in a window of n shingles from any start between these.
    begins = F.transform(
        F.sequence(F.lit(0), F.size("hits") - least),
        lambda i: _let(
            F.greatest(F.get(F.col("hits"), i + least - 1) - F.col("n") + 1, F.lit(0)),
            lambda low: F.when(low <= F.get(F.col("hits"), i), F.sequence(low, F.get(F.col("hits"), i))).otherwise(F.array().cast("array<int>")),
        ),
    )
    spots = hits.where(F.size("hits") >= least).select("doc_id", F.struct("n", F.array_distinct(F.flatten(begins)).alias("begins")).alias("spot"))
    spots = stored(spots.where(F.size("spot.begins") > 0).groupBy("doc_id").agg(F.collect_list("spot").alias("spots")), "passage-spots")

    cut = lambda shingles: F.flatten(
        F.transform("spots", lambda spot: F.transform(spot["begins"], lambda at: F.struct(spot["n"].alias("n"), at.alias("at"), F.slice(shingles, at + 1, spot["n"]).alias("window"))))
    )
    found = texts.join(spots, "doc_id").select("doc_id", F.explode(_let(_shingles(F.col("text")), cut)).alias("found")).select("doc_id", "found.*")
    windows = stored(found.where(F.size("window") > 0).withColumn("seen", _fingerprint(F.col("window"))), "windows")

    index = items.select("item_id", "n", "item", "fingerprint", F.explode(_blocks(F.col("fingerprint"), BLOCK_FLIPS)).alias("key")).select("item_id", "n", "item", "fingerprint", "key.*")
    probes = windows.select("doc_id", "n", "at", "window", "seen", F.explode(_blocks(F.col("seen"), 0)).alias("key")).select("doc_id", "n", "at", "window", "seen", "key.*")
    near = probes.join(index, ["n", "block", "value"]).where(F.bit_count(F.col("seen").bitwiseXOR(F.col("fingerprint"))) <= RADIUS)
    near = near.groupBy("doc_id", "item_id", "at", "n").agg(F.first("window").alias("window"), F.first("item").alias("item"))
    shared = F.size(F.array_intersect(_counted(F.col("window")), _counted(F.col("item"))))
    measured = near.select("doc_id", "item_id", "at", (_let(shared, lambda n: n / (F.size("window") + F.size("item") - n))).alias("similarity")).where(F.col("similarity") >= similarity)
    best = F.max_by(F.struct("at", "similarity"), F.struct("similarity", -F.col("at"))).alias("best")
    return measured.groupBy("doc_id", "item_id").agg(best).select("doc_id", "item_id", F.col("best.at").alias("first_word"), "best.similarity")
