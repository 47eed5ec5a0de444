"""Small files that say which stored data is current.

They are written under another name first and then renamed, so a reader finds the
whole file or none. Paths are resolved by Spark's own file systems.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import SparkSession


def _open(spark: SparkSession, path: str):
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    return location.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), location


def exists(spark: SparkSession, path: str) -> bool:
    storage, location = _open(spark, path)
    return storage.exists(location)


def names(spark: SparkSession, folder: str) -> list[str]:
    """The names in a folder, in order; none for a missing one."""
    storage, _ = _open(spark, folder)
    plain = re.sub(r"([\\*?^{}\[\]])", r"\\\1", folder.rstrip("/"))
    found = storage.globStatus(spark._jvm.org.apache.hadoop.fs.Path(f"{plain}/*"))
    if not found:
        return []
    # All paths come as one text, as a call to the JVM for each name adds up in a folder of many versions.
    parent = found[0].getPath().getParent().toString().rstrip("/")
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(found)
    listed = spark._jvm.org.apache.commons.lang3.ArrayUtils.toString(paths)
    return sorted(listed[len(parent) + 2 : -1].split(f",{parent}/"))


def move(spark: SparkSession, source: str, target: str) -> None:
    """Gives a file or folder a new name, in one step where the storage can. Fails
    where the new name is taken."""
    storage, old = _open(spark, source)
    new = spark._jvm.org.apache.hadoop.fs.Path(target)
    storage.mkdirs(new.getParent())
    if storage.exists(new) or not storage.rename(old, new):
        raise FileExistsError(f"{target} exists already, or {source} could not be moved there")


def write_new(spark: SparkSession, path: str, text: str) -> None:
    """Writes a text file that does not exist yet, whole or not at all."""
    folder, name = path.rsplit("/", 1)
    draft = f"{folder}/.{name}-{uuid.uuid4().hex}"
    storage, location = _open(spark, draft)
    out = storage.create(location, False)
    try:
        out.write(bytearray(text.encode()))
    finally:
        out.close()
    move(spark, draft, path)


def read_text(spark: SparkSession, path: str) -> str:
    storage, location = _open(spark, path)
    stream = storage.open(location)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()
