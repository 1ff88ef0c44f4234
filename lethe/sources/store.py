"""A small versioned Parquet table store with staged rewrites.

Layout: ``<root>/<table>/<entry>/part-*.parquet`` where each entry is either a version
``v<n>`` (the whole table) or an appended segment ``s<n>`` (rows added after the version
before it). Entry numbers rise per table. An entry counts once Spark's commit has written its
``_SUCCESS`` marker, so:

* a rewrite writes the next version beside the one being read, and never destroys its input;
* a failed write leaves no marker, and readers keep the previous version;
* an entry may carry a tag (a run or batch id); writing the same tag again is a no-op, which
  makes retries and replayed stream batches idempotent.

The store assumes one writer per table. Superseded entries stay on disk until ``purge``; a
verification scan (``scan_all_files``) reads every file under a table, current or not.
"""

from __future__ import annotations

import re
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from lethe.sources import fs

_ENTRY = re.compile(r"^([vs])(\d{8})(?:-(.+))?$")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and job scratch, read from the session."""
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return base.rstrip("/")


def new_run_root(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared folder for one job run."""
    return f"{shared_dir(spark)}/lethe/{name}-{uuid.uuid4().hex[:12]}"


class TableStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._written: set[str] = set()  # entry paths this instance wrote
        self._lock = threading.Lock()  # writes to different tables may run in parallel threads

    # ---------------------------------------------------------------- paths and listing
    def table_path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def _entries(self, table: str) -> list[tuple[int, str, str | None, str]]:
        """Committed entries as (number, kind, tag, path), in number order."""
        out = []
        base = self.table_path(table)
        for name in fs.list_dirs(self.spark, base):
            m = _ENTRY.match(name)
            if m and fs.exists(self.spark, f"{base}/{name}/_SUCCESS"):
                out.append((int(m.group(2)), m.group(1), m.group(3), f"{base}/{name}"))
        return sorted(out)

    def _next_number(self, table: str) -> int:
        nums = [
            int(m.group(2))
            for m in (_ENTRY.match(n) for n in fs.list_dirs(self.spark, self.table_path(table)))
            if m
        ]
        return max(nums, default=0) + 1

    def live_paths(self, table: str) -> list[str]:
        """Paths making up the table now: the latest version and the segments after it."""
        entries = self._entries(table)
        versions = [e for e in entries if e[1] == "v"]
        start = versions[-1][0] if versions else 0
        return [e[3] for e in entries if e[0] >= start]

    def exists(self, table: str) -> bool:
        return bool(self.live_paths(table))

    def find_tag(self, table: str, tag: str) -> str | None:
        for _, _, t, path in self._entries(table):
            if t == tag:
                return path
        return None

    def tables(self) -> list[str]:
        return [t for t in fs.list_dirs(self.spark, self.root) if not t.startswith(("_", "."))
                and self.exists(t)]

    # ---------------------------------------------------------------- read and write
    def read(self, table: str) -> DataFrame:
        paths = self.live_paths(table)
        if not paths:
            raise FileNotFoundError(f"table {table} does not exist under {self.root}")
        return self.spark.read.parquet(*paths)

    def _write(self, kind: str, table: str, df: DataFrame, tag: str | None) -> str:
        if tag is not None:
            done = self.find_tag(table, tag)
            if done is not None:
                return done
        name = f"{kind}{self._next_number(table):08d}" + (f"-{tag}" if tag else "")
        path = f"{self.table_path(table)}/{name}"
        with self._lock:
            self._written.add(path)
        df.write.mode("errorifexists").parquet(path)
        return path

    def overwrite(self, table: str, df: DataFrame, tag: str | None = None) -> str:
        """Replace the table's contents with ``df`` (a staged rewrite); returns the new path."""
        return self._write("v", table, df, tag)

    def append(self, table: str, df: DataFrame, tag: str | None = None) -> str:
        """Add ``df``'s rows to the table, creating it if absent."""
        return self._write("s", table, df, tag)

    # ---------------------------------------------------------------- housekeeping
    def purge(self, table: str) -> list[str]:
        """Delete entries this store wrote that no longer make up the table: superseded
        versions and segments, and uncommitted leftovers of failed writes."""
        live = set(self.live_paths(table))
        with self._lock:
            doomed = sorted(p for p in self._written
                            if p.startswith(self.table_path(table) + "/") and p not in live)
        for p in doomed:
            fs.delete_tree(self.spark, p)
            with self._lock:
                self._written.discard(p)
        return doomed

    def superseded(self, table: str) -> list[str]:
        """Entries on disk that no longer make up the table. ``purge`` deletes those of this run;
        what an earlier run left is for the store's owner to delete."""
        live = {p.rsplit("/", 1)[1] for p in self.live_paths(table)}
        base = self.table_path(table)
        return [f"{base}/{n}" for n in fs.list_dirs(self.spark, base) if _ENTRY.match(n) and n not in live]

    def scan_all_files(self, table: str) -> DataFrame:
        """Every data file under the table, whichever version it belongs to."""
        return (
            self.spark.read.option("recursiveFileLookup", "true")
            .parquet(self.table_path(table))
        )

    def staging_path(self, *parts: str) -> str:
        """A folder outside every table for staged inputs and counts (names starting with '_'
        are skipped by Spark's file listing, so table scans never see it)."""
        return "/".join([self.root, "_staging", *parts])

    @contextmanager
    def pinned(self, **frames: DataFrame) -> Iterator[list[DataFrame]]:
        """The frames written to a fresh staging folder and read back, in the given order. Table
        writes inside the block cannot change what they hold, and Spark can split hot keys when
        it joins them. They are deleted when the block ends, as they may hold personal data."""
        base = self.staging_path("pinned", uuid.uuid4().hex)
        try:
            for name, df in frames.items():
                df.write.parquet(f"{base}/{name}")
            yield [self.spark.read.parquet(f"{base}/{name}") for name in frames]
        finally:
            fs.delete_tree(self.spark, base)
