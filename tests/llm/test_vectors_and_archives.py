"""Nearest neighbours against a full product, and archives against a round trip."""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import functions as F

from spreadledger.llm.neighbours import nearest_neighbours
from spreadledger.llm.warc import payload_digest, read_archives, write_archives


def test_neighbours_equal_a_full_product(spark):
    r = np.random.default_rng(4)
    vectors = [(i, r.normal(size=16).astype(np.float32).astype(float).tolist()) for i in range(300)]
    vectors += [(400 + i, vectors[7][1]) for i in range(30)]
    odd = [(600, None), (620, [0.0] * 16), (640, [float("nan")] * 16), (660, [None] * 16), (680, []), (None, [1.0] * 16), (700, [1.0, 2.0])]
    frame = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<double>")
    got = nearest_neighbours(frame, frame.where("vec_id % 20 = 0"), k=5).orderBy("query_id", "rank").collect()
    ids, matrix = np.array([i for i, _ in vectors]), np.array([v for _, v in vectors])
    want = []
    for row in np.flatnonzero(ids % 20 == 0):
        scores = (matrix * matrix[row]).sum(axis=1)
        order = [x for x in np.lexsort((ids, -scores)) if x != row][:5]
        want += [(int(ids[row]), rank, int(ids[x]), float(scores[x])) for rank, x in enumerate(order, 1)]
    assert [tuple(row) for row in got] == want


def test_few_candidates_are_all_returned(spark):
    frame = spark.createDataFrame([(20, [1.0, 0.0]), (21, [0.5, 1.0]), (22, [-1.0, 0.0])], "vec_id long, embedding array<float>")
    got = nearest_neighbours(frame, frame.where("vec_id = 20")).collect()
    assert sorted((row.rank, row.vec_id, row.score) for row in got) == [(1, 21, 0.5), (2, 22, -1.0)]
    assert nearest_neighbours(frame.limit(0), frame).count() == 0


def test_archives_round_trip(spark, scratch):
    pages = [(i, f"http://example.com/{i}", f"<p>é {i % 5}</p>\r\n\r\n") for i in range(40)]
    pages += [(50, None, None), (51, "u", ""), (52, "a\r\nb", "x" * 300_000), (None, "no id", "lost"), (53, "u", "twice"), (53, "u", "twice")]
    frame = spark.createDataFrame([(*page, "extra") for page in pages], "page_id long, url string, html string, digest string")
    index = write_archives(frame, f"{scratch}/warc")
    got = read_archives(index).collect()
    assert len(got) == len(pages) - 1
    first: dict[str, int] = {}
    for page_id, _, html in pages:
        if page_id is not None:
            first[html or ""] = min(page_id, first.get(html or "", page_id))
    by_id = {page[0]: page for page in pages}
    for row in got:
        html = by_id[row.page_id][2] or ""
        response = first[html] == row.page_id
        assert (row.record_type, row.refers_to) == (("response", None) if response else ("revisit", first[html]))
        assert (row.payload_bytes, row.payload_digest) == (len(html.encode()), payload_digest(html.encode()))
        assert (row.payload or b"").decode() == (html if response else "")
    assert payload_digest(b"") == "3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ" and hashlib.sha1(b"").digest_size == 20

    some = read_archives(index.where(F.col("page_id").isin(3, 52)))
    assert sorted(row.page_id for row in some.collect()) == [3, 52]
    large_only = read_archives(write_archives(frame, f"{scratch}/warc-large", least_revisit_bytes=1000))
    assert {row.record_type for row in large_only.collect()} == {"response"}
