"""File sources.

Schemas are always declared, never inferred; CSV columns are taken by header
name, and a missing stored table reads as a typed empty frame.
"""

from __future__ import annotations

import csv
import datetime as dt
import io
import sys
import zipfile
from collections.abc import Iterator

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spreadledger.schemas import LANDED_RECORDS, LANDING_PARTITIONS, PAYLOAD

# Spark reads an unquoted empty CSV field as this value and a quoted "" as ''.
# Making it a character that never occurs in text keeps NULL and '' apart.
_CSV_NULL_MARK = "\u0000"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A Parquet table stored as ``<root>/<name>.parquet`` (a file or a folder)."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def stream_table(spark: SparkSession, root: str, name: str, schema: T.StructType, files_per_trigger: int | None = None) -> DataFrame:
    """Table ``name`` under ``root`` as a stream. A folder of Parquet files is read
    from its own path, so files added later are picked up by later micro-batches;
    a table stored as one file is read from the folder around it."""
    reader = spark.readStream.schema(schema)
    root = root.rstrip("/")
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    path = f"{root}/{name}.parquet"
    files = spark.read.schema(schema).parquet(path).inputFiles()
    if len(files) == 1 and files[0].endswith(f"/{name}.parquet"):
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)
    return reader.parquet(path)


def scan_order_books(spark: SparkSession, root: str, schema: T.StructType = PAYLOAD) -> DataFrame:
    """Landed snapshots from every ``.json`` file at any depth under ``root``, one
    row per JSON line. Directory names add no columns; other files are ignored."""
    return (
        spark.read.schema(schema)
        .option("recursiveFileLookup", True)
        .option("pathGlobFilter", "*.json")
        .json(root)
    )


def scan_landing(
    spark: SparkSession,
    root: str,
    arrived_from: dt.datetime | None = None,
    arrived_to: dt.datetime | None = None,
) -> DataFrame:
    """A landing zone written by this package, with its ``year/month/day/hour``
    capture-hour directories as text columns. Optional bounds on the capture
    time prune whole hour directories before any file is opened."""
    frame = spark.read.schema(LANDED_RECORDS).json(root)
    hour_key = F.concat_ws("-", *[F.col(c) for c in LANDING_PARTITIONS])
    if arrived_from is not None:
        frame = frame.where(hour_key >= F.lit(arrived_from.strftime("%Y-%m-%d-%H")))
    if arrived_to is not None:
        frame = frame.where(hour_key <= F.lit(arrived_to.strftime("%Y-%m-%d-%H")))
    return frame


def _cast_by_name(frame: DataFrame, schema: T.StructType) -> DataFrame:
    """Columns of ``schema`` picked by name from text columns. Text stays as
    found; for other types an empty field is NULL and anything else must cast. A
    column that the header lacks is an error, not a column of NULLs."""
    missing = [field.name for field in schema.fields if field.name not in frame.columns]
    if missing:
        raise ValueError(f"the header has no column {', '.join(missing)}; it has {', '.join(frame.columns)}")

    def typed(field: T.StructField):
        text = F.col(f"`{field.name}`")
        if isinstance(field.dataType, T.StringType):
            return text
        return F.when(text != "", text).cast(field.dataType)

    return frame.select(*[typed(f).alias(f.name) for f in schema.fields])


def scan_csv(spark: SparkSession, path: str, schema: T.StructType, multi_line: bool = True) -> DataFrame:
    """Headed CSV files, columns picked by header name and cast to ``schema``.

    Quoted text may hold commas, doubled quotes and line breaks. An unquoted
    empty field is NULL, a quoted empty field is '', and text such as 'NA' stays
    text. Every file's header is checked against the first one, so files with
    another column order fail instead of being read out of place.

    Quoted line breaks need ``multi_line=True``, under which Spark reads each
    file in one task: large exports should arrive as many files. Exports known
    to hold no line breaks can pass ``multi_line=False`` so big files split.
    """
    raw = (
        spark.read.option("header", True)
        .option("multiLine", multi_line)
        .option("escape", '"')
        .option("nullValue", _CSV_NULL_MARK)
        .option("enforceSchema", False)
        .option("mode", "FAILFAST")
        .csv(path)
    )
    return _cast_by_name(raw, schema)


def _arrow_uri(path: str) -> str:
    """A Spark file path as a URI pyarrow understands ('file:/x' -> 'file:///x')."""
    if path.startswith("file:") and not path.startswith("file://"):
        return "file://" + path[len("file:"):]
    return path


def _storage_readable(path: str) -> bool:
    """Whether tasks can open files under ``path`` directly with pyarrow."""
    try:
        from pyarrow import fs

        fs.FileSystem.from_uri(_arrow_uri(path))
        return True
    except Exception:
        return False


def scan_zipped_csv(
    spark: SparkSession,
    path: str,
    member: str,
    schema: T.StructType,
    batch_rows: int = 50_000,
) -> DataFrame:
    """The CSV member ``member`` of every ``.zip`` archive under ``path``, columns
    by header name, cast to ``schema``.

    Spark lists the archives and spreads them over tasks (large ones one per
    task). Each task opens its archives straight from storage and streams the
    member in batches, so neither an archive nor a member is ever held whole
    and archive bytes never pass through Spark rows. Storage that pyarrow
    cannot open falls back to Spark's binary-file rows (an archive must then
    fit Spark's 2 GiB binary limit).
    """
    names = [f.name for f in schema.fields]
    text_schema = T.StructType([T.StructField(n, T.StringType()) for n in names])
    from_storage = _storage_readable(path)

    # Self-contained, so executors need only the standard library, pandas and pyarrow.
    def member_rows(handle) -> Iterator[pd.DataFrame]:
        with zipfile.ZipFile(handle) as archive:
            with archive.open(member) as raw:
                text = io.TextIOWrapper(raw, encoding="utf-8", newline="")
                # QUOTE_NOTNULL reads an unquoted empty field as None and "" as ''.
                csv.field_size_limit(sys.maxsize)  # by default a field over 131,072 characters fails
                reader = csv.reader(text, quoting=csv.QUOTE_NOTNULL)
                header = next(reader, None)
                if header is None:
                    return
                index = {name: i for i, name in enumerate(header)}
                if missing := [name for name in names if name not in index]:
                    raise ValueError(f"the header of {member} has no column {', '.join(missing)}; it has {', '.join(header)}")
                picks = [index[name] for name in names]
                batch: list[list[str | None]] = []
                for record in reader:
                    batch.append([record[i] if i < len(record) else None for i in picks])
                    if len(batch) >= batch_rows:
                        yield pd.DataFrame(batch, columns=names, dtype=object)
                        batch = []
                if batch:
                    yield pd.DataFrame(batch, columns=names, dtype=object)

    def unzip_paths(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyarrow import fs

        for archives in batches:
            for location in archives["path"]:
                uri = "file://" + location[len("file:"):] if location.startswith("file:") and not location.startswith("file://") else location
                filesystem, inner = fs.FileSystem.from_uri(uri)
                with filesystem.open_input_file(inner) as handle:
                    yield from member_rows(handle)

    def unzip_bytes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for archives in batches:
            for content in archives["content"]:
                yield from member_rows(io.BytesIO(bytes(content)))

    archives = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.zip")
        .option("recursiveFileLookup", True)
        .load(path)
    )
    if from_storage:
        rows = archives.select("path").mapInPandas(unzip_paths, text_schema)
    else:
        rows = archives.select("content").mapInPandas(unzip_bytes, text_schema)
    return _cast_by_name(rows, schema)


def scan_partitions(
    spark: SparkSession,
    root: str,
    schema: T.StructType,
    partition: str = "date",
    start: dt.date | str | None = None,
    end: dt.date | str | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """A stored table partitioned by ``partition``: one value, a range (inclusive),
    or all. The bounds become partition filters, so only matching directories
    are listed and read. A root that does not exist reads as zero typed rows."""
    try:
        reader = spark.read.schema(schema).format(fmt)
        if fmt == "csv":
            reader = reader.option("header", True).option("multiLine", True).option("escape", '"').option("nullValue", _CSV_NULL_MARK)
        frame = reader.load(root)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err) and "Path does not exist" not in str(err):
            raise
        return spark.createDataFrame([], schema)
    if start is not None:
        end = start if end is None else end
        lo, hi = (F.lit(dt.date.fromisoformat(str(v))) for v in (start, end))
        frame = frame.where(F.col(partition).between(lo, hi))
    return frame.select(*schema.fieldNames())
