"""Merging the many small files of a landing zone.

Every poll leaves a small file in the folder of its hour. A compaction copies the
records of an hour into few large files beside the landing folders and then adds a
manifest that names the small files they replace. The manifest appears in one step:
readers take either the small files or the large ones, never both. Files that land
later are in no manifest and are read as they are.

Nothing is deleted here. Replaced files can be removed by a retention rule of the
storage once no reader is older than their manifest (:func:`replaced_files`).
"""

from __future__ import annotations

import datetime as dt
import re
from dataclasses import dataclass, field
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spreadledger import storage
from spreadledger.schemas import LANDED_RECORDS, LANDING_PARTITIONS

TARGET_BYTES = 128 << 20

_COMPACTED = "_compacted"
_HOUR = re.compile(r"year=(\d+)/month=(\d+)/day=(\d+)/hour=(\d+)")
_GENERATION = re.compile(r"generation=(\d+)")


@dataclass
class HourFiles:
    """What one landing hour holds: its small files by name with their sizes, the
    generation of large files that is current, and the small files that it replaces."""

    small: dict[str, int] = field(default_factory=dict)
    large: dict[int, list[int]] = field(default_factory=dict)
    generation: int = 0
    replaced: set[str] = field(default_factory=set)

    @property
    def fresh(self) -> dict[str, int]:
        """Small files that no large file replaces."""
        return {name: size for name, size in self.small.items() if name not in self.replaced}

    @property
    def sizes(self) -> list[int]:
        """Sizes of all files that a reader takes."""
        return [*self.fresh.values(), *self.large.get(self.generation, [])]


def _folder(hour: tuple[str, ...]) -> str:
    return "/".join(f"{name}={value}" for name, value in zip(LANDING_PARTITIONS, hour))


def _files(spark: SparkSession, root: str, pattern: str) -> list[tuple[str, int]]:
    """Paths and sizes of the files at any depth, from Spark's listing; no file is opened."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", pattern)
    try:
        return [tuple(row) for row in reader.load(root).select("path", "length").toLocalIterator()]
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return []


def landing_hours(spark: SparkSession, root: str) -> dict[tuple[str, ...], HourFiles]:
    """The files of every landing hour. Manifests are read before the folders are
    listed, so a compaction that ends in between changes nothing for this reader."""
    root, hours = root.rstrip("/"), {}
    manifests = spark.read.option("recursiveFileLookup", True).option("pathGlobFilter", "*.manifest")
    try:
        found = manifests.text(f"{root}/{_COMPACTED}", wholetext=True).select("_metadata.file_path", "value").collect()
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        found = []
    for path, text in found:
        own = hours.setdefault(_HOUR.search(path).groups(), HourFiles())
        generation = int(_GENERATION.search(path)[1])
        if generation > own.generation:
            own.generation, own.replaced = generation, set(text.splitlines())
    if found:
        for path, size in _files(spark, f"{root}/{_COMPACTED}", "part-*"):
            own = hours.setdefault(_HOUR.search(path).groups(), HourFiles())
            own.large.setdefault(int(_GENERATION.search(path)[1]), []).append(size)
    for path, size in _files(spark, root, "*.json"):
        if hour := _HOUR.search(path):
            hours.setdefault(hour.groups(), HourFiles()).small[path.rsplit("/", 1)[1]] = size
    return hours


def _live_paths(root: str, hours: dict[tuple[str, ...], HourFiles], as_listed: bool = False) -> tuple[list[str], list[str]]:
    """Small and large files to read, as whole folders where all of their files count.
    ``as_listed`` names every small file, which leaves out any that land from now on."""
    small, large = [], []
    for hour, own in sorted(hours.items()):
        if own.generation:
            large.append(f"{root}/{_COMPACTED}/{_folder(hour)}/generation={own.generation}")
        if own.generation or as_listed:
            small.extend(f"{root}/{_folder(hour)}/{name}" for name in own.fresh)
        else:
            small.append(f"{root}/{_folder(hour)}")
    return small, large


def read_landing(
    spark: SparkSession, root: str, arrived_from: dt.datetime | None = None, arrived_to: dt.datetime | None = None
) -> DataFrame:
    """Every landed record once, with its hour as text columns, from large files where
    an hour has them. Optional bounds on the capture time leave out whole hours."""
    root = root.rstrip("/")
    low, high = (None if bound is None else tuple(bound.strftime("%Y-%m-%d-%H").split("-")) for bound in (arrived_from, arrived_to))
    hours = {hour: own for hour, own in landing_hours(spark, root).items() if (low is None or hour >= low) and (high is None or hour <= high)}
    frames = [
        spark.read.schema(LANDED_RECORDS).option("basePath", base).json(paths).select(*LANDED_RECORDS.fieldNames())
        for base, paths in zip((root, f"{root}/{_COMPACTED}"), _live_paths(root, hours))
        if paths
    ]
    return reduce(DataFrame.union, frames) if frames else spark.createDataFrame([], LANDED_RECORDS)


def compact_landing_zone(spark: SparkSession, root: str, now: dt.datetime, target_bytes: int = TARGET_BYTES) -> list[tuple[str, ...]]:
    """Merges the files of every hour that ended at or before ``now`` (UTC) and has more
    files than its size needs; returns these hours. Later hours are left alone.

    Lines are copied as text, so no value can change. A run that stops midway leaves
    files that no manifest names: readers pass over them, and the next run starts
    afresh. One compaction of a landing zone runs at a time.
    """
    root = root.rstrip("/")
    ended = tuple((now - dt.timedelta(hours=1)).strftime("%Y-%m-%d-%H").split("-"))
    wanted = {}
    for hour, own in landing_hours(spark, root).items():
        needed = max(1, -(-sum(own.sizes) // target_bytes))
        if hour <= ended and len(own.sizes) > needed:
            wanted[hour] = own, needed, max(own.large, default=0) + 1
    if not wanted:
        return []

    paths = [path for kind in _live_paths(root, {hour: own for hour, (own, _, _) in wanted.items()}, as_listed=True) for path in kind]
    lines = spark.read.option("recursiveFileLookup", True).option("lineSep", "\n").text(paths).select("value", F.col("_metadata.file_path").alias("path"))
    plan = spark.createDataFrame([(*hour, needed, generation) for hour, (_, needed, generation) in wanted.items()], [*LANDING_PARTITIONS, "needed", "generation"])
    of_hour = {name: F.regexp_extract("path", f"/{name}=([0-9]+)", 1) for name in LANDING_PARTITIONS}
    share = F.pmod(F.xxhash64("value", "path"), F.col("needed"))
    (
        lines.withColumns(of_hour)
        .join(plan, LANDING_PARTITIONS)
        .withColumn("share", share)
        .repartition(*LANDING_PARTITIONS, "share")
        .select("value", *LANDING_PARTITIONS, "generation")
        .write.mode("append")
        .option("lineSep", "\n")
        .partitionBy(*LANDING_PARTITIONS, "generation")
        .text(f"{root}/{_COMPACTED}")
    )
    for hour, (own, _, generation) in sorted(wanted.items()):
        storage.write_new(spark, f"{root}/{_COMPACTED}/{_folder(hour)}/generation={generation}.manifest", "\n".join(sorted(own.replaced | set(own.small))))
    return sorted(wanted)


def replaced_files(spark: SparkSession, root: str) -> list[str]:
    """Small files that no reader takes any more."""
    root = root.rstrip("/")
    return [f"{root}/{_folder(hour)}/{name}" for hour, own in sorted(landing_hours(spark, root).items()) for name in sorted(own.replaced & set(own.small))]
