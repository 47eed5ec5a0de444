"""Nearest neighbours by largest inner product, in blocks of a matrix."""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spreadledger.llm.storage import stored

#: Vectors in a block: queries and candidates meet block by block.
BLOCK = 4096

_BLOCKS = "part long, dims int, ids binary, vectors binary"


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of up to ``BLOCK`` usable vectors of one length, as doubles."""
    waiting: dict[int, list[tuple[int, np.ndarray]]] = {}

    def block(dims: int) -> pa.RecordBatch:
        ids, vectors = zip(*waiting.pop(dims))
        return pa.RecordBatch.from_pylist([{"part": int(ids[0]), "dims": dims, "ids": np.array(ids, np.int64).tobytes(), "vectors": np.stack(vectors).tobytes()}], pa.schema([("part", pa.int64()), ("dims", pa.int32()), ("ids", pa.binary()), ("vectors", pa.binary())]))

    for batch in batches:
        vectors = batch.column(1)
        ends = vectors.offsets.to_numpy()
        values = vectors.values.cast(pa.float64()).to_numpy(zero_copy_only=False)
        known = batch.column(0).is_valid().to_numpy(zero_copy_only=False) & vectors.is_valid().to_numpy(zero_copy_only=False)
        ids = batch.column(0).fill_null(0).to_numpy()
        for row in np.flatnonzero(known):
            vector = values[ends[row] : ends[row + 1]]
            if np.isfinite(vector).all() and vector.any():
                group = waiting.setdefault(len(vector), [])
                group.append((ids[row], vector))
                if len(group) == BLOCK:
                    yield block(len(vector))
    for dims in list(waiting):
        yield block(dims)


def _coded(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """int8 codes of each row, its step, and the length of what rounding lost."""
    step = np.abs(vectors).max(axis=1) / 127
    step = np.where(step > 0, step, 1)
    codes = np.rint(vectors / step[:, None])
    return codes.astype(np.int8), step, np.linalg.norm(vectors - codes * step[:, None], axis=1)


def _nearest_in_tile(query_ids, queries, ids, vectors, k: int, coded_queries, coded_vectors) -> Iterator[tuple[int, list[tuple[float, int]]]]:
    """For each query the ``k`` nearest vectors of one tile, exactly.

    The product of int8 codes gives every inner product within a bound: what
    rounding lost of either vector times the length of the other. Vectors whose
    upper bound reaches the k-th best lower bound are computed again in doubles.
    """
    (a, step_a, lost_a), (b, step_b, lost_b) = coded_queries, coded_vectors
    length_a, length_b = np.linalg.norm(queries, axis=1), np.linalg.norm(vectors, axis=1)
    codes = b.astype(np.float32).T
    for low in range(0, len(queries), 256):
        rows = slice(low, low + 256)
        # Sums of up to 1000 products of int8 codes are whole numbers that float32 holds exactly.
        near = np.zeros((len(queries[rows]), len(vectors)))
        for d in range(0, codes.shape[0], 1000):
            near += a[rows, d : d + 1000].astype(np.float32) @ codes[d : d + 1000]
        near *= step_a[rows, None] * step_b[None, :]
        slack = lost_a[rows, None] * length_b[None, :] + (length_a[rows] + lost_a[rows])[:, None] * lost_b[None, :]
        slack += 1e-9 * length_a[rows, None] * length_b[None, :]
        lower = near - slack
        other = query_ids[rows, None] != ids[None, :]
        lower[~other] = -np.inf
        limit = np.partition(lower, -k, axis=1)[:, -k] if k < len(ids) else np.full(len(lower), -np.inf)
        survivors = (near + slack >= limit[:, None]) & other
        for row in range(len(near)):
            at = np.flatnonzero(survivors[row])
            exact = (vectors[at] * queries[low + row]).sum(axis=1)
            best = np.lexsort((ids[at], -exact))[:k]
            yield int(query_ids[low + row]), list(zip((-exact[best]).tolist(), ids[at][best].tolist()))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner product with each row
    of ``queries``: ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the
    inner product in double precision. Ties go to the smaller vec_id.

    Both take ``vec_id`` and ``embedding``. A query never finds its own vec_id,
    and only vectors of its own number of components. Vectors that are null,
    empty, all zero or hold a null, NaN or infinite component take no part, nor
    do rows without vec_id. Repeated rows are found as often as they occur. With
    fewer than ``k`` candidates, all are returned.

    Vectors are packed into blocks, and each block of queries meets each block of
    candidates in one tile, so no task holds more than two blocks. A task merges
    the tiles it has computed by heaps before anything is shuffled.
    """

    def tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[int, list[tuple[float, int]]] = {}

        def flush() -> pa.RecordBatch:
            rows = [(query, -score, vec) for query, found in best.items() for score, vec in found]
            best.clear()
            columns = zip(*rows) if rows else ((), (), ())
            return pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(columns, (pa.int64(), pa.float64(), pa.int64()))], names=["query_id", "score", "vec_id"])

        for batch in batches:
            for tile in batch.to_pylist():
                array = lambda name, kind: np.frombuffer(tile[name], kind)
                query_ids, ids = array("query_ids", np.int64), array("ids", np.int64)
                asked, known = (array(name, np.float64).reshape(-1, tile["dims"]) for name in ("queries", "vectors"))
                for query, found in _nearest_in_tile(query_ids, asked, ids, known, k, _coded(asked), _coded(known)):
                    best[query] = heapq.nsmallest(k, heapq.merge(best.get(query, []), found))
                if len(best) > 4 * BLOCK:
                    yield flush()
        yield flush()

    columns = lambda frame: frame.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    packed = stored(columns(vectors).mapInArrow(_packed, _BLOCKS), "vector-blocks")
    asked = columns(queries).dropDuplicates(["vec_id"]).mapInArrow(_packed, _BLOCKS)
    asked = stored(asked.select("dims", F.col("ids").alias("query_ids"), F.col("vectors").alias("queries")), "query-blocks")
    met = packed.join(asked, "dims").repartition("part", F.xxhash64("query_ids"))
    found = met.select("dims", "query_ids", "queries", "ids", "vectors").mapInArrow(tiles, "query_id long, score double, vec_id long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
