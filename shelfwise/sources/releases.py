"""Tables that become visible together or not at all.

    ROOT/data/<run date>-<id>/<table>/    the tables of one attempt, as Parquet
    ROOT/commits/<number>.json            one line for each finished release

A release's tables are written first and then named in one new commit file.
Readers only follow commits, so an attempt that breaks off leaves them
with the release before it. A commit is never changed; publishing a date again
adds one that takes the place of that date's earlier release.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid

from pyspark.sql import DataFrame, SparkSession

from shelfwise.functions.columns import yyyymmdd


class Release:
    """One attempt to publish tables for a run date. Nothing is visible before ``commit``."""

    def __init__(self, spark: SparkSession, root: str, run_date: dt.date | str, tables: tuple[str, ...]) -> None:
        self.spark, self.root, self.run_date, self.tables = spark, root.rstrip("/"), yyyymmdd(run_date), tables
        self.folder = f"data/{self.run_date}-{uuid.uuid4().hex}"
        self.written: list[str] = []

    def write(self, name: str, df: DataFrame) -> None:
        df.write.parquet(f"{self.root}/{self.folder}/{name}")
        self.written.append(name)

    def commit(self) -> int:
        """Makes all tables visible and returns the commit's number; a missing table is an error."""
        if missing := sorted(set(self.tables) - set(self.written)):
            raise ValueError(f"release {self.run_date} lacks {', '.join(missing)}")
        entry = json.dumps({"run_date": self.run_date, "folder": self.folder, "tables": sorted(self.written)})
        number = max([0, *(n for n, _ in _commits(self.spark, self.root))])
        while True:  # another publisher may take the next number first
            number += 1
            if _create(self.spark, f"{self.root}/commits/{number:010d}.json", entry + "\n"):
                return number


def _file_system(spark: SparkSession, path: str):
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path


def _create(spark: SparkSession, path: str, text: str) -> bool:
    """Writes a new file; False if there is one already."""
    files, target = _file_system(spark, path)
    if files.exists(target):
        return False
    try:
        out = files.create(target, False)
    except Exception:
        if files.exists(target):
            return False
        raise
    out.write(bytearray(text.encode()))
    out.close()
    return True


def _commits(spark: SparkSession, root: str) -> list[tuple[int, dict]]:
    """All finished commits with their numbers. A line without its end was never finished."""
    files, folder = _file_system(spark, f"{root.rstrip('/')}/commits")
    if not files.exists(folder):
        return []
    lines = spark.read.text(f"{root.rstrip('/')}/commits", wholetext=True).selectExpr("value", "_metadata.file_name AS name").collect()
    return [(int(r["name"].split(".")[0]), json.loads(r["value"]) if r["value"].endswith("\n") else {}) for r in lines]


def current_release(spark: SparkSession, root: str, run_date: dt.date | str | None = None) -> dict | None:
    """The release of a run date, or of the latest one: its ``run_date``, ``folder`` and ``tables``."""
    day = run_date and yyyymmdd(run_date)
    known = [(c["run_date"], n, c) for n, c in _commits(spark, root) if c and day in (None, c["run_date"])]
    return max(known, key=lambda x: x[:2])[2] if known else None


def read_release(spark: SparkSession, root: str, run_date: dt.date | str | None = None) -> dict[str, DataFrame]:
    """All tables of one release, by name; none if nothing was published.

    The release is looked up once, so the tables belong together even while another one is being published.
    """
    found = current_release(spark, root, run_date)
    return {name: spark.read.parquet(f"{root.rstrip('/')}/{found['folder']}/{name}") for name in found["tables"]} if found else {}
