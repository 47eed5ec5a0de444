"""File sinks.

Partitioned tables are replaced partition by partition with Spark's dynamic
partition overwrite: only the partitions present in the new rows are replaced.
A requested partition that came out empty gets no rows and so would keep its
old files; an overwrite of its own leaves it without data files.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from spreadledger.functions import utc_parts
from spreadledger.schemas import LANDING_PARTITIONS


def _writer(frame: DataFrame, fmt: str):
    writer = frame.write.format(fmt)
    if fmt == "csv":
        # Text is stored as found: no trimming, quotes doubled, '' kept apart from NULL.
        writer = (
            writer.option("header", True)
            .option("escape", '"')
            .option("emptyValue", '""')
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
        )
    return writer


def land_ndjson_hourly(
    records: DataFrame, root: str, arrival: Column | str | None = None, keep_arrival: bool = True
) -> DataFrame:
    """Appends ``records`` (any schema) as JSON lines under
    ``year=YYYY/month=MM/day=DD/hour=HH`` directories of their UTC arrival hour.

    ``arrival`` (a column or column name) defaults to the current time; with
    ``keep_arrival=False`` a named arrival column is not written. Existing files
    are never touched and every write gets fresh file names. NULL fields are
    written explicitly. Rows are rebalanced on the hour first, so each hour gets
    few files while a busy hour is still split across tasks. Returns the records
    with the hour columns written.
    """
    if arrival is None:
        arrival = F.current_timestamp()
    parts = utc_parts(arrival)
    landed = records.withColumns({name: parts[name] for name in LANDING_PARTITIONS})
    if not keep_arrival and isinstance(arrival, str):
        landed = landed.drop(arrival)
    (
        landed.hint("rebalance", *LANDING_PARTITIONS)
        .write.mode("append")
        .option("ignoreNullFields", False)
        .partitionBy(*LANDING_PARTITIONS)
        .json(root)
    )
    return landed


def _partition_path(root: str, values: dict[str, object]) -> str:
    return root.rstrip("/") + "/" + "/".join(f"{k}={v}" for k, v in values.items())


def stored_partitions(
    spark, root: str, partition_by: Sequence[str], fmt: str = "parquet", schema=None
) -> set[tuple[str, ...]]:
    """Partition values (as text) that currently hold files under ``root``, from
    the file listing alone; no data or footer is read when ``schema`` is given.
    Empty for a missing root."""
    try:
        reader = spark.read.format(fmt)
        if schema is not None:
            reader = reader.schema(schema)
        files = reader.load(root).inputFiles()
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return set()
        raise
    found = set()
    for path in files:
        values = dict(
            segment.split("=", 1) for segment in path.split("/") if "=" in segment and segment.split("=", 1)[0] in partition_by
        )
        if len(values) == len(partition_by):
            found.add(tuple(unquote(values[c]) for c in partition_by))
    return found


def _stored_among(spark, root: str, partition_by: Sequence[str], wanted: set[tuple[str, ...]]) -> set[tuple[str, ...]]:
    """Those of the ``wanted`` partitions that hold data files. Only their own
    directories are listed, however many the table has."""
    path = spark._jvm.org.apache.hadoop.fs.Path
    storage = path(root).getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    found = set()
    for values in wanted:
        folder = path(_partition_path(root, dict(zip(partition_by, values))))
        if storage.exists(folder) and any(file.getPath().getName()[0] not in "_." for file in storage.listStatus(folder)):
            found.add(values)
    return found


def replace_partitions(
    frame: DataFrame,
    root: str,
    partition_by: Sequence[str],
    requested: Iterable[tuple] | None = None,
    fmt: str = "parquet",
) -> list[tuple]:
    """Writes ``frame`` partitioned by ``partition_by``, replacing exactly the
    partitions it holds and leaving every other partition as it was.

    Rows are rebalanced on the partition columns first, so each partition is
    written by few tasks into few files; adaptive execution splits a hot
    partition across tasks and packs small ones together.

    ``requested`` lists the partition values the caller rebuilt; those that came
    out empty but held data files before the write are left without any, so a
    rerun has nothing to clear. Only the requested partitions are listed, and the
    set written is observed during the same write, bounded by the request.
    Returns the partitions that were cleared.
    """
    cols = list(partition_by)
    spark = frame.sparkSession
    wanted = set() if requested is None else {tuple(str(v) for v in r) for r in requested}
    existing = _stored_among(spark, root, cols, wanted)
    # Only requested partitions that already hold files can go stale; when
    # there are none, the write needs no observation at all.
    seen = Observation("partitions_written") if existing else None
    rows = frame.hint("rebalance", *cols)
    if seen is not None:
        rows = rows.observe(seen, F.collect_set(F.struct(*cols)).alias("parts"))
    (
        _writer(rows, fmt)
        .mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*cols)
        .save(root)
    )
    if seen is None:
        return []
    written = {tuple(str(v) for v in row) for row in seen.get["parts"]}
    stale = sorted(existing - written)
    if stale:
        # A partitioned write without rows makes no file, an unpartitioned one an empty file.
        nothing = _writer(spark.createDataFrame([], frame.schema), fmt).mode("overwrite").partitionBy(*cols)
        for values in stale:
            nothing.option("partitionOverwriteMode", "static").save(_partition_path(root, dict(zip(cols, values))))
    return stale


def _days(first: dt.date, last: dt.date) -> list[dt.date]:
    return [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]


def write_daily_partitions(
    frame: DataFrame, root: str, first: dt.date | str, last: dt.date | str | None = None, fmt: str = "parquet"
) -> list[tuple]:
    """Replaces the days ``first`` to ``last`` (inclusive) of a table partitioned
    by ``date`` with ``frame``'s rows, clearing requested days that came out empty."""
    first = dt.date.fromisoformat(str(first))
    last = first if last is None else dt.date.fromisoformat(str(last))
    frame = frame.where(F.col("date").between(F.lit(first), F.lit(last)))
    return replace_partitions(frame, root, ["date"], [(d,) for d in _days(first, last)], fmt)


def report_slots(start: dt.datetime, end: dt.datetime, minutes: int = 10) -> list[tuple[dt.date, str]]:
    """The ``(report_date, slot)`` partitions of the half-open range ``[start, end)``."""
    step = dt.timedelta(minutes=minutes)
    out, t = [], start
    while t < end:
        out.append((t.date(), t.strftime("%H%M")))
        t += step
    return out


def write_report_partitions(
    frame: DataFrame, root: str, start: dt.datetime, end: dt.datetime, minutes: int = 10, fmt: str = "parquet"
) -> list[tuple]:
    """Replaces the report slots of ``[start, end)`` under ``report_date``/``slot``
    directories, clearing requested slots that came out empty."""
    return replace_partitions(frame, root, ["report_date", "slot"], report_slots(start, end, minutes), fmt)


def write_table(frame: DataFrame, root: str, fmt: str = "parquet") -> None:
    """Replaces an unpartitioned table whole."""
    _writer(frame, fmt).mode("overwrite").save(root)
