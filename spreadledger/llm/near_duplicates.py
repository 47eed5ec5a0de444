"""Near-duplicate documents by weighted MinHash signatures.

A document is the weighted set of its five-word shingles. Two documents are
linked when the weighted Jaccard similarity of those sets is at least 0.8, and
a class is a connected group of linked documents.

Signatures follow BagMinHash: the weight axis of each shingle is cut into the
ranges (0,1], (1,2], (2,4], (4,8] ..., each with a Poisson process of its own
whose points fall on one signature position and one whole weight. A point
counts when its weight is within the shingle's count, and the earliest point of
each position is kept. Two documents then agree in a position with a
probability equal to their weighted Jaccard similarity, without bias.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spreadledger.llm.components import connected_components
from spreadledger.llm.storage import stored
from spreadledger.llm.words import KEY_BITS, bags, mixed, text_column, text_slices, word_hashes

SIMILARITY = 0.8

#: 28 bands of 5 positions miss a pair of similarity 0.8 once in 60,000 times.
BANDS, ROWS = 28, 5
POSITIONS = BANDS * ROWS

#: Of 128 positions' lowest bits, pairs of similarity 0.8 agree in 115 on average;
#: fewer than 99 happens less than once in 100,000 times.
LEAST_EQUAL_BITS = 99

#: Buckets up to this size are compared pair by pair, larger ones in blocks.
SMALL_BUCKET = 8
BLOCK_TEXTS, BLOCK_BYTES = 400, 4 << 20


def signatures(keys: np.ndarray, counts: np.ndarray, texts: int) -> np.ndarray:
    """The earliest point of every signature position, a row for each text;
    infinite for texts without shingles."""
    found = np.full((texts, POSITIONS), np.inf)
    flat = found.reshape(-1)
    text = (keys >> np.uint64(KEY_BITS)).astype(np.int64)
    shingle = mixed(keys & np.uint64((1 << KEY_BITS) - 1))
    parts, low = [(text, shingle, counts, np.zeros(len(keys), np.int64), np.ones(len(keys), np.int64))], 1
    while len(more := np.flatnonzero(counts > low)):
        width = np.full(len(more), low)
        parts.append((text[more], mixed(shingle[more] + np.uint64(low)), counts[more], width, width))
        low *= 2
    text, seed, count, floor, width = (np.concatenate(x) for x in zip(*parts))
    weight = np.bincount(text, np.minimum(count - floor, width), texts)
    until = POSITIONS * (np.log(POSITIONS) + 4) / np.maximum(weight, 1)
    times, state = np.zeros(len(text)), seed

    def following(state, width):
        state = mixed(state + np.uint64(0x9E3779B97F4A7C15))
        return state, -np.log(((state >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53) / width

    state, step = following(state, width)
    times = step
    while len(text):
        live = np.flatnonzero(times <= until[text])
        while len(live):
            point = mixed(state[live] ^ np.uint64(0xD6E8FEB86659FD93))
            position = (point >> np.uint64(40)) % np.uint64(POSITIONS)
            level = floor[live] + 1 + ((point & np.uint64(0xFFFFFFFF)) % width[live].astype(np.uint64)).astype(np.int64)
            kept = level <= count[live]
            np.minimum.at(flat, text[live][kept] * POSITIONS + position[kept].astype(np.int64), times[live][kept])
            state[live], step = following(state[live], width[live])
            times[live] += step
            live = live[times[live] <= until[text[live]]]
        open_texts = np.isinf(found).any(axis=1)
        until = until * 1.5
        left = open_texts[text]
        text, state, count, floor, width, times = (x[left] for x in (text, state, count, floor, width, times))
    return found


def _signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    band_numbers = np.arange(BANDS, dtype=np.uint64)
    for batch in batches:
        column = text_column(batch.column(1))
        for at, end in text_slices(column):
            part = column.slice(at, end - at)
            hashes, begins = word_hashes(part)
            keys, counts = bags(hashes, begins)
            points = signatures(keys, counts, len(part)).view(np.uint64)
            copies = [
                xxhash.xxh3_128_digest(hashes[a:b].tobytes()) if b > a else xxhash.xxh3_128_digest(part[i].as_py().encode(), 1)
                for i, (a, b) in enumerate(zip(begins[:-1].tolist(), begins[1:].tolist()))
            ]
            rows = points.reshape(len(part), BANDS, ROWS)
            bands = np.zeros((len(part), BANDS), np.uint64)
            for k in range(ROWS):
                bands = mixed(bands * np.uint64(31) + rows[:, :, k] + band_numbers)
            bits = np.packbits((mixed(points[:, :128]) & np.uint64(1)).astype(np.uint8), axis=1).view(np.int64)
            filled = begins[1:] > begins[:-1]
            ends = np.concatenate([[0], np.cumsum(np.where(filled, BANDS, 0))]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).slice(at, end - at),
                    pa.array(copies, pa.binary()),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(bands[filled].reshape(-1).view(np.int64))),
                    pa.array(bits[:, 0]),
                    pa.array(bits[:, 1]),
                ],
                names=["doc_id", "copy_key", "bands", "bits_a", "bits_b"],
            )


def _similarities(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        left, right = text_column(batch.column(2)), text_column(batch.column(3))
        for at, end in text_slices(left, 2 << 20):
            (a, n), (b, m) = (bags(*word_hashes(side.slice(at, end - at))) for side in (left, right))
            _, i, j = np.intersect1d(a, b, assume_unique=True, return_indices=True)
            text = lambda keys: (keys >> np.uint64(KEY_BITS)).astype(np.int64)
            shared = np.bincount(text(a[i]), np.minimum(n[i], m[j]), end - at)
            total = np.bincount(text(a), n, end - at) + np.bincount(text(b), m, end - at) - shared
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(at, end - at), batch.column(1).slice(at, end - at), pa.array(shared / np.maximum(total, 1))],
                names=["a", "b", "similarity"],
            )


def _verified(pairs: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """The pairs ``a``, ``b`` whose texts are similar enough. Texts are shuffled
    once by id and serve both sides; a text wanted by very many pairs is an
    ordinary skewed join key, which Spark splits."""
    first = pairs.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
    both = first.join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b")
    measured = both.select("a", "b", "text_a", "text_b").mapInArrow(_similarities, "a long, b long, similarity double")
    return measured.where(F.col("similarity") >= similarity).select("a", "b")


def _linked_in_block(block: pa.Table, similarity: float) -> pa.Table:
    """Links between classes that hold similar documents of one block: every pair is
    measured by a product of shingle matrices, and a spanning forest is kept."""
    ids, own = np.unique(block.column("class_id").to_numpy(), return_inverse=True)
    texts = text_column(block.column("text").combine_chunks())
    keys, counts = bags(*word_hashes(texts))
    again = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    keys = np.repeat(keys, counts)
    text = (keys >> np.uint64(KEY_BITS)).astype(np.int64)
    features = mixed((keys & np.uint64((1 << KEY_BITS) - 1)) + (again.astype(np.uint64) << np.uint64(KEY_BITS)))
    weight = np.bincount(text, minlength=len(own)).astype(np.float32)
    order = np.argsort(features)
    features, text = features[order], text[order]
    number = np.cumsum(np.concatenate([[0], features[1:] != features[:-1]])) if len(features) else np.zeros(0, np.int64)
    common = np.bincount(number)[number] > 1 if len(number) else np.zeros(0, bool)
    number, text = np.unique(number[common], return_inverse=True)[1], text[common]
    shared = np.zeros((len(own), len(own)), np.float32)
    for low in range(0, int(number.max(initial=-1)) + 1, 4096):
        a, b = np.searchsorted(number, [low, low + 4096])
        present = np.zeros((len(own), 4096), np.float32)
        present[text[a:b], number[a:b] - low] = 1
        shared += present @ present.T
    near = shared >= similarity * np.maximum(weight[:, None] + weight[None, :] - shared, 1)
    order = np.argsort(own)
    first = np.searchsorted(own[order], np.arange(len(ids)))
    near = np.logical_or.reduceat(np.logical_or.reduceat(near[order][:, order], first, axis=0), first, axis=1)
    waiting, links = np.ones(len(ids), bool), []
    for root in range(len(ids)):
        stack = [root] if waiting[root] else []
        waiting[root] = False
        while stack:
            at = stack.pop()
            found = np.flatnonzero(near[at] & waiting)
            waiting[found] = False
            stack.extend(found.tolist())
            links.extend((ids[at], ids[x]) for x in found)
    a, b = zip(*links) if links else ((), ())
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def _rest_linked(buckets: DataFrame, classes: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """Links between documents that share a bucket but not yet a class.

    Pairs of small buckets are listed and compared singly. Large buckets are cut
    into blocks of bounded size, and each pair of blocks is compared in a task of
    its own, which returns links only where texts are similar.
    """
    labelled = buckets.join(classes, "id", "left").withColumn("class_id", F.coalesce("class_id", "id"))
    sizes = labelled.groupBy("bucket").agg(F.count("*").alias("n"), F.min("class_id").alias("low"), F.max("class_id").alias("high")).where("low < high")
    rows = stored(labelled.join(sizes.select("bucket", "n"), "bucket"), "open-buckets")

    small, large = rows.where(F.col("n") <= SMALL_BUCKET), rows.where(F.col("n") > SMALL_BUCKET)
    x, y = small.alias("x"), small.alias("y")
    agreeing = 128 - sum(F.bit_count(F.col(f"x.{bits}").bitwiseXOR(F.col(f"y.{bits}"))) for bits in ("bits_a", "bits_b"))
    together = (F.col("x.bucket") == F.col("y.bucket")) & (F.col("x.id") < F.col("y.id")) & (F.col("x.class_id") != F.col("y.class_id"))
    pairs = x.join(y, together & (agreeing >= LEAST_EQUAL_BITS)).select(F.col("x.id").alias("a"), F.col("y.id").alias("b")).distinct()
    singly = _verified(pairs, texts, similarity)

    filled = large.select("bucket", "id", "class_id").join(texts.withColumnRenamed("doc_id", "id"), "id")
    parts = filled.groupBy("bucket").agg(F.ceil(F.greatest(F.count("*") / BLOCK_TEXTS, F.sum(F.octet_length("text")) / BLOCK_BYTES)).alias("parts"))
    own, other = F.pmod(F.xxhash64("id"), F.col("parts")), F.col("other")
    blocks = (
        filled.join(parts, "bucket")
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
        .where((F.col("parts") == 1) | (own != other))
        .select("bucket", F.least(own, other).alias("low"), F.greatest(own, other).alias("high"), "class_id", "text")
    )
    in_blocks = blocks.groupBy("bucket", "low", "high").applyInArrow(lambda table: _linked_in_block(table, similarity), "a long, b long")
    return singly.union(in_blocks)


def near_duplicate_classes(documents: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The class of every document: ``doc_id`` and ``class_id``, the smallest
    doc_id of its class (its own if it has no near duplicate).

    Takes the columns ``doc_id`` and ``text``; others are ignored. A null text
    counts as empty. Texts with the same words in the same order are copies, and
    texts without any word only if they are equal. Rows that share a doc_id are
    versions of one document. A row without doc_id has no class (null).

    Copies are first reduced to their smallest doc_id. Documents with an equal
    signature band share a bucket. Every document is compared with the smallest
    doc_id of each of its buckets, which joins most groups of near copies with
    few comparisons. Where a bucket then still holds several classes, all its
    documents are compared. No comparison is capped or sampled.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signed = stored(texts.mapInArrow(_signed, "doc_id long, copy_key binary, bands array<long>, bits_a long, bits_b long"), "signatures")
    known = signed.where("doc_id IS NOT NULL")
    leads = known.groupBy("copy_key").agg(F.min("doc_id").alias("lead"))
    membership = stored(known.select("doc_id", "copy_key").join(leads, "copy_key").select("doc_id", "lead"), "copies")
    originals = known.join(membership.where("doc_id = lead").select("doc_id").distinct(), "doc_id", "left_semi")
    bands = originals.select(F.col("doc_id").alias("id"), "bits_a", "bits_b", F.explode("bands").alias("bucket"))
    shared = bands.groupBy("bucket").agg(F.min("id").alias("lead"), F.max("id").alias("last")).where("lead < last").select("bucket", "lead")
    buckets = stored(bands.join(shared, "bucket"), "buckets")
    wanted = stored(texts.join(buckets.select(F.col("id").alias("doc_id")).distinct(), "doc_id", "left_semi"), "texts")

    copies = membership.where("lead < doc_id").select(F.col("lead").alias("a"), F.col("doc_id").alias("b"))
    stars = buckets.where("lead < id").select(F.col("lead").alias("a"), F.col("id").alias("b")).distinct()
    links = stored(_verified(stars, wanted, similarity), "links")
    rest = stored(_rest_linked(buckets.drop("lead"), connected_components(links), wanted, similarity), "links")
    classes = connected_components(copies.union(links).union(rest)).withColumnRenamed("id", "doc_id")
    return texts.select("doc_id").join(classes, "doc_id", "left").select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"))
