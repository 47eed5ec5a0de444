"""Removal of lines that many documents share."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spreadledger.llm.storage import stored

_BLANKS = b" \t\n\x0b\x0c\r"


def _key(line: bytes, least_length: int) -> bytes | None:
    """The 128-bit hash of a line's key (ASCII blanks stripped, A-Z lower-cased);
    None when the key has fewer than ``least_length`` code points."""
    line = line.strip(_BLANKS)
    if len(line) < least_length or (len(line) < 4 * least_length and len(line.decode()) < least_length):
        return None
    return xxhash.xxh3_128_digest(line.lower())


def remove_repeated_lines(documents: DataFrame, least_length: int = 40, least_documents: int = 5) -> DataFrame:
    """``documents`` without the lines that at least ``least_documents`` of them
    hold, except in the largest doc_id that holds them.

    Lines end at a line feed only and are compared by their keys: ASCII blanks
    stripped at both ends and A-Z lower-cased. Keys shorter than ``least_length``
    code points never count. The lines that stay are joined as they were.
    Returns all columns of ``documents`` with the new ``text``, then ``n_lines``
    (before) and ``n_dropped``, which replace columns of these names.

    A null or empty text is one empty line and comes back empty. Rows that share
    a doc_id count as documents of their own but lose or keep a line together.
    Rows without doc_id count too and keep all their lines.

    Only hashes of lines are grouped, with partial counts before the shuffle, so
    a line that a third of all documents hold costs one row per task. The texts
    move once, to meet the list of keys that their document loses.
    """

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, rows = [], []
            for row, text in enumerate(batch.column(1).cast(pa.binary()).to_pylist()):
                own = {key for line in (text or b"").split(b"\n") if (key := _key(line, least_length))}
                found.extend(own)
                rows.extend([row] * len(own))
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows, pa.int32())), pa.array(found, pa.binary())], names=["doc_id", "key"])

    def kept(texts: pa.Array, dropped: pa.Array) -> pa.Array:
        result, lines, gone = [], [], []
        for text, keys in zip(texts.cast(pa.binary()).to_pylist(), dropped.to_pylist()):
            text = text or b""
            n = text.count(b"\n") + 1
            lines.append(n)
            if keys:
                keys = set(keys)
                stay = [line for line in text.split(b"\n") if _key(line, least_length) not in keys]
                text, n = b"\n".join(stay), n - len(stay)
            else:
                n = 0
            gone.append(n)
            result.append(text)
        return pa.StructArray.from_arrays([pa.array(result, pa.binary()).cast(pa.string()), pa.array(lines, pa.int64()), pa.array(gone, pa.int64())], ["text", "n_lines", "n_dropped"])

    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    lines = stored(texts.mapInArrow(keys, "doc_id long, key binary"), "line-keys")
    common = stored(lines.groupBy("key").agg(F.count("*").alias("n"), F.max("doc_id").alias("keeper")).where(F.col("n") >= least_documents).select("key", "keeper"), "common-lines")
    losses = lines.join(common, "key").where("doc_id < keeper").groupBy(F.col("doc_id").alias("loser")).agg(F.collect_set("key").alias("keys"))

    clean = F.arrow_udf(kept, "text string, n_lines long, n_dropped long")
    rows = documents.select(F.struct("*").alias("row")).join(losses, F.col("row.doc_id") == F.col("loser"), "left")
    cleaned = rows.select("row", clean(F.col("row.text").cast("string"), "keys").alias("clean"))
    names = [name for name in documents.columns if name not in ("n_lines", "n_dropped")]
    columns = [F.col("clean.text") if name == "text" else F.col(f"row.`{name}`") for name in names]
    return cleaned.select(*columns, "clean.n_lines", "clean.n_dropped")
