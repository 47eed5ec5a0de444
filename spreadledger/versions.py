"""Tables that are replaced together, as numbered versions.

Every version has a folder of its own. A small marker file then makes it current, for
all of its tables in one step. A stop before that leaves the previous version current,
a reader that has begun keeps its files, and any version can be read by number or made
current again. Folders of old versions stay until a retention rule removes them.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from spreadledger import storage
from spreadledger.sinks import write_table
from spreadledger.sources import scan_partitions

_MARKER = re.compile(r"(\d+)\.current")


def _markers(spark: SparkSession, root: str) -> list[str]:
    return [name for name in storage.names(spark, root) if _MARKER.fullmatch(name)]


def _make_current(spark: SparkSession, root: str, folder: str) -> None:
    """Fails where another writer has made a version current in the meantime."""
    markers = _markers(spark, root)
    following = int(_MARKER.fullmatch(markers[-1])[1]) + 1 if markers else 1
    storage.write_new(spark, f"{root}/{following:08}.current", folder)


def _folder(spark: SparkSession, root: str, version: int | None) -> str | None:
    """The folder of a version, or of the current one; None where there is none."""
    markers = _markers(spark, root)
    for marker in reversed(markers):
        folder = storage.read_text(spark, f"{root}/{marker}")
        if version is None or _number(folder) == version:
            return folder
    return None


def _number(folder: str) -> int:
    return int(folder.split("-")[1])


def current_version(spark: SparkSession, root: str) -> int | None:
    """The number of the current version; None before the first."""
    folder = _folder(spark, root.rstrip("/"), None)
    return None if folder is None else _number(folder)


def publish(spark: SparkSession, root: str, tables: dict[str, DataFrame], fmt: str = "parquet") -> int:
    """Stores ``tables`` as the next version, makes it current and returns its number.
    The tables may be computed from the version that they replace. One writer at a time."""
    root = root.rstrip("/")
    number = 1 + max((_number(name) for name in storage.names(spark, root) if name.startswith("version-")), default=0)
    folder = f"version-{number}-{uuid.uuid4().hex}"
    for name, frame in tables.items():
        write_table(frame, f"{root}/{folder}/{name}", fmt)
    _make_current(spark, root, folder)
    return number


def read_version(spark: SparkSession, root: str, name: str, schema: T.StructType, version: int | None = None, fmt: str = "parquet") -> DataFrame:
    """Table ``name`` of the current or a numbered version. Before the first version
    there are no rows; an unknown number is an error."""
    root = root.rstrip("/")
    folder = _folder(spark, root, version)
    if folder is None:
        if version is not None:
            raise ValueError(f"{root} has no version {version}")
        return spark.createDataFrame([], schema)
    return scan_partitions(spark, f"{root}/{folder}/{name}", schema, fmt=fmt)


def restore(spark: SparkSession, root: str, version: int) -> None:
    """Makes an earlier version current again."""
    root = root.rstrip("/")
    folder = _folder(spark, root, version)
    if folder is None:
        raise ValueError(f"{root} has no version {version}")
    _make_current(spark, root, folder)
