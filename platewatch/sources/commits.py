"""Tables that change together, and id ranges that parallel runs never share.

Both rest on one step: a small file is written aside and renamed to its final
name, which succeeds for one run only.
"""

from __future__ import annotations

import json
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COMMITS = "_commits"
ID_RANGES = "_id_ranges"


def _files(spark: SparkSession, path: str):
    """Hadoop's path class, and the file system that holds ``path``."""
    Path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    return Path, Path(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def publish(spark: SparkSession, folder: str, name: str, content: str) -> bool:
    """Write a small file as a whole; False if another run has published that name."""
    Path, files = _files(spark, folder)
    gateway, jvm = spark.sparkContext._gateway, spark.sparkContext._jvm
    aside, final = Path(f"{folder}/.{name}-{uuid.uuid4().hex}"), Path(f"{folder}/{name}")
    out = files.create(aside)
    out.write(content.encode())
    out.close()
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(files.getUri(), files.getConf())
    try:
        # Without the option to overwrite, renaming fails if the name exists.
        context.rename(files.makeQualified(aside), files.makeQualified(final),
                       gateway.new_array(getattr(jvm.org.apache.hadoop.fs, "Options$Rename"), 0))
    except Py4JJavaError as error:
        if "FileAlreadyExists" in error.java_exception.getClass().getName():
            return False
        raise
    return True


def published(spark: SparkSession, folder: str) -> list[str]:
    """Names in ``folder`` in order, hidden ones (those Spark doesn't read) left out."""
    Path, files = _files(spark, folder)
    if not files.exists(Path(folder)):
        return []
    return sorted(name for name in (status.getPath().getName() for status in files.listStatus(Path(folder)))
                  if not name.startswith((".", "_")))


def read_small(spark: SparkSession, path: str) -> str:
    return "\n".join(row[0] for row in spark.read.text(path, wholetext=True).collect())


def reserve_ids(spark: SparkSession, table: str, count: int, least: int = 0) -> int:
    """First of ``count`` ids that no other run gets for ``table``; all are ``least`` or greater.

    Every range is a file named by its first id, so two runs that want the same
    range can't both have it.
    """
    folder = f"{table.rstrip('/')}/{ID_RANGES}"
    while True:
        ranges = published(spark, folder)
        start = max(least, int(ranges[-1]) + int(read_small(spark, f"{folder}/{ranges[-1]}")) if ranges else 0)
        if count == 0 or publish(spark, folder, f"{start:020d}", str(count)):
            return start


class TableSet:
    """Tables under one folder whose changes become visible in one step.

    New rows go to folders of their own; a commit file then names the folders of
    every table.  Readers follow the newest commit, so a run that dies in between
    leaves the old state.  Folders that no commit names are never read.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self.commits = f"{self.root}/{COMMITS}"
        names = published(spark, self.commits)
        self.version = int(names[-1]) if names else 0
        self.folders: dict[str, list[str]] = json.loads(read_small(spark, f"{self.commits}/{names[-1]}")) if names else {}

    def read(self, table: str) -> DataFrame | None:
        """The table as of the commit that this object has read; None if it has no rows yet."""
        folders = self.folders.get(table)
        return self.spark.read.parquet(*folders) if folders else None

    def write(self, table: str, rows: DataFrame) -> str:
        """Write rows to a new folder, which nobody reads before it is committed."""
        folder = f"{self.root}/{table}/{uuid.uuid4().hex}"
        rows.write.parquet(folder)
        return folder

    def commit(self, added: dict[str, str], replaced: dict[str, str]) -> TableSet:
        """Add folders to tables and replace others, all at once; returns the new state.

        Raises RuntimeError if another run has committed since this state was read.
        """
        folders = {**self.folders, **{table: [*self.folders.get(table, []), folder] for table, folder in added.items()},
                   **{table: [folder] for table, folder in replaced.items()}}
        if not publish(self.spark, self.commits, f"{self.version + 1:020d}", json.dumps(folders)):
            raise RuntimeError(f"another run has changed the tables under {self.root}; start again from the new state")
        return TableSet(self.spark, self.root)
