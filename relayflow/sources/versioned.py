"""A keyed table kept as successive Parquet versions, for merge-style updates.

Without a table format that supports MERGE, an upsert writes the merged table
as a new version folder ``v=<n>`` and readers take the highest complete one.
A version is complete once its ``data`` carries Spark's ``_SUCCESS`` marker
and its ``applied.txt`` list (written last) exists, so a failed write is
simply ignored and redone.  The batches already applied are recorded
next to the data, which makes reapplying a batch a no-op.
"""

from __future__ import annotations

import functools
import itertools
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


class VersionedTable:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        jvm = spark.sparkContext._jvm
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.path).getFileSystem(conf)

    def _versions(self) -> list[int]:
        root = self._Path(self.path)
        if not self._fs.exists(root):
            return []
        out = []
        for status in self._fs.listStatus(root):
            name = status.getPath().getName()
            done = self._fs.exists(self._Path(f"{self.path}/{name}/data/_SUCCESS")) and self._fs.exists(
                self._Path(f"{self.path}/{name}/applied.txt")
            )
            if name.startswith("v=") and done:
                out.append(int(name[2:]))
        return sorted(out)

    def latest(self) -> int | None:
        v = self._versions()
        return v[-1] if v else None

    def read(self) -> DataFrame | None:
        v = self.latest()
        return None if v is None else self.spark.read.parquet(f"{self.path}/v={v}/data")

    def applied(self) -> set[str]:
        v = self.latest()
        if v is None:
            return set()
        stream = self._fs.open(self._Path(f"{self.path}/v={v}/applied.txt"))
        try:
            jvm = self.spark.sparkContext._jvm
            text = jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()
        return {line for line in text.split("\n") if line}

    def write(self, df: DataFrame, applied: set[str]) -> None:
        """Write ``df`` as the next version, recording the applied batch names."""
        v = (self.latest() or 0) + 1
        target = f"{self.path}/v={v}"
        df.write.mode("overwrite").parquet(f"{target}/data")
        out = self._fs.create(self._Path(f"{target}/applied.txt"), True)
        try:
            out.write(bytearray("\n".join(sorted(applied)).encode("utf-8")))
        finally:
            out.close()


class MergedTable:
    """A keyed table that takes many small batches, kept as parts that are merged when it is read.

    A new batch is written together with the parts before it that hold no more batches than
    it then does.  So each row is written again only as often as the number of batches
    doubles, and there are few parts.  ``merge`` makes one row for each key; it must give the
    same whether rows are merged at once or in steps.
    """

    def __init__(self, spark: SparkSession, path: str, merge: Callable[[DataFrame], DataFrame]):
        self.versions, self.merge = VersionedTable(spark, path), merge

    def _parts(self) -> list[tuple[int, int]]:
        """The versions whose rows make up the table, in order, each with its number of batches."""
        lines = (a.split(" ") for a in self.versions.applied() if a.startswith("part "))
        return sorted((int(version), int(batches)) for _, version, batches in lines)

    def applied(self) -> set[str]:
        return {a for a in self.versions.applied() if not a.startswith("part ")}

    def _rows(self, parts: list[tuple[int, int]]) -> list[DataFrame]:
        return [self.versions.spark.read.parquet(f"{self.versions.path}/v={version}/data") for version, _ in parts]

    def read(self) -> DataFrame | None:
        rows = self._rows(self._parts())
        return self.merge(functools.reduce(DataFrame.unionByName, rows)) if rows else None

    def add(self, rows: DataFrame, applied: set[str]) -> None:
        """Merge ``rows`` into the table."""
        kept, taken, batches = self._parts(), [], 1
        while kept and kept[-1][1] <= batches:
            taken.append(kept.pop())
            batches += taken[-1][1]
        self._write(functools.reduce(DataFrame.unionByName, self._rows(taken), rows), applied, kept, batches)

    def replace(self, rows: DataFrame, applied: set[str]) -> None:
        """Let ``rows`` be the whole table."""
        self._write(rows, applied, [], sum(batches for _, batches in self._parts()))

    def _write(self, rows: DataFrame, applied: set[str], kept: list[tuple[int, int]], batches: int) -> None:
        parts = [*kept, ((self.versions.latest() or 0) + 1, batches)]
        self.versions.write(self.merge(rows), applied | {f"part {version} {n}" for version, n in parts})


def _attempts(spark: SparkSession, folder: str):
    """The folders in which a table was or can be written, each with whether it is there and complete."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    files = path(folder).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    for n in itertools.count():
        yield f"{folder}/{n}", files.exists(path(f"{folder}/{n}")), files.exists(path(f"{folder}/{n}/_SUCCESS"))


def write_once(df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` under ``folder`` unless a complete copy is there; what an earlier failure left is passed over."""
    for attempt, there, complete in _attempts(df.sparkSession, folder):
        if not there:
            df.write.parquet(attempt)
        if not there or complete:
            return df.sparkSession.read.parquet(attempt)


def read_complete(spark: SparkSession, folder: str) -> DataFrame:
    """The table that ``write_once`` wrote under ``folder``."""
    return spark.read.parquet(next(attempt for attempt, _, complete in _attempts(spark, folder) if complete))
