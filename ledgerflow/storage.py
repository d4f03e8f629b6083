"""Persisted warehouse state on plain Parquet folders.

A warehouse lives under one root folder.  Every write goes to a new folder that
no reader sees yet; a *commit* then records, in the log of commits, which
folders make up each table and where each workflow's cursor stands.  Rows and
cursor therefore take effect together: a task stopped after writing and before
committing leaves an unreferenced folder, and the rerun starts from the old
cursor.  Readers only ever see committed folders.

Several processes may write to one warehouse.  A commit never replaces what
another process committed to the same table or cursor since this one last read
them; it raises ``ConcurrentCommit`` instead, and the task is run again.
"""

from __future__ import annotations

import json
import threading
import uuid
from collections.abc import Iterable
from urllib.parse import unquote, urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.commits import ADD, SET, Change, CommitLog, apply_changes
from ledgerflow.schemas import TABLES

# Partition value standing for a null partition column.
NO_PART = "none"


def plain_path(path: str) -> str:
    """A path without its scheme and host, as listings and folders may name them differently."""
    return unquote(urlparse(path).path)


class ConcurrentCommit(RuntimeError):
    """Another process replaced a table while this one computed its new content."""


class Warehouse:
    """Tables and cursors of one warehouse under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._lock = threading.RLock()
        self._written: list[str] = []
        self._log = CommitLog(spark, f"{self.root}/_log")
        self.refresh()

    # -- state -------------------------------------------------------------
    def refresh(self) -> None:
        """See what other processes committed so far."""
        with self._lock:
            self._version, self._state = self._log.load()

    @property
    def version(self) -> int:
        return self._version

    def commit(self, tables: dict[str, list[str]] | None = None,
               cursors: dict[str, object] | None = None,
               appended: dict[str, list[str]] | None = None,
               partitions: dict[str, dict[str, list[str]]] | None = None,
               same_rows: bool = False) -> None:
        """Record new table folders and cursors as one unit.

        ``tables`` replaces a table's folders; ``appended`` adds folders to them;
        ``partitions`` replaces the folders of some partitions of a partitioned
        table, leaving its other partitions as they are.  Tasks running in
        parallel threads commit one at a time.  ``same_rows`` says that the new folders
        hold the rows of the old ones, so what was computed from them stays good.
        """
        written = {*(tables or {}), *(appended or {}), *(partitions or {})}
        revisions = {} if same_rows else {name: uuid.uuid4().hex for name in written}
        changes: list[Change] = [
            *((f"table:{name}", SET, folders) for name, folders in (tables or {}).items()),
            *((f"table:{name}", ADD, folders) for name, folders in (appended or {}).items()),
            *((f"table:{name}", ADD, parts) for name, parts in (partitions or {}).items()),
            *((f"cursor:{key}", SET, value) for key, value in (cursors or {}).items())]
        changes += [(f"revision:{name}", SET, value) for name, value in revisions.items()]
        changes = json.loads(json.dumps(changes, default=str))   # as other processes will read them
        computed = {key for key, how, value in changes if not key.startswith("revision:")
                    and (how == SET or isinstance(value, dict))}
        with self._lock:
            while not self._log.publish(self._version + 1, self._state, changes):
                # Another process took this version: go on from its state, unless it changed a
                # table or a cursor whose old value this commit was computed from.
                before = self._state
                self._version, self._state = self._log.load()
                changed = {k for k in computed if before.get(k) != self._state.get(k)}
                if changed:
                    raise ConcurrentCommit(f"changed by another process: {sorted(changed)}")
            self._version, self._state = self._version + 1, apply_changes(self._state, changes)

    def cursor(self, workflow_key: str, default=None):
        return self._state.get(f"cursor:{workflow_key}", default)

    def cursors(self) -> dict[str, object]:
        return {k[len("cursor:"):]: v for k, v in self._state.items() if k.startswith("cursor:")}

    def folders(self, name: str) -> list[str]:
        value = self._state.get(f"table:{name}", [])
        if isinstance(value, dict):
            return [f for _, fs in sorted(value.items()) for f in fs]
        return value

    def revision(self, name: str) -> str | None:
        """Changes whenever the rows of a table may have changed; None before its first write."""
        return self._state.get(f"revision:{name}")

    def parts(self, name: str) -> dict[str, list[str]]:
        """Folders per partition value of a partitioned table (empty if none)."""
        value = self._state.get(f"table:{name}")
        return value if isinstance(value, dict) else {}

    def read_parts(self, name: str, values, schema: T.StructType | None = None) -> DataFrame:
        """The committed rows of some partitions of a partitioned table."""
        parts = self.parts(name)
        folders = [f for v in values for f in parts.get(v, [])]
        if not folders:
            schema = schema or TABLES.get(name)
            return self.spark.createDataFrame([], schema)
        return self.spark.read.parquet(*folders)

    def _new_folder(self, name: str) -> str:
        path = f"{self.root}/{name}/{uuid.uuid4().hex}"
        self._written.append(path)
        return path

    def remove_unused(self) -> None:
        """Remove the folders that this object wrote and no current table uses.

        Call it while no task of this object runs.  Folders of other processes are left alone, as
        a task may be about to commit them.
        """
        used = set()
        for name in self.table_names():
            for path in map(plain_path, self.folders(name)):
                while path not in used and path != "/":      # a folder is used if anything in it is
                    used.add(path)
                    path = path.rpartition("/")[0] or "/"
        for path in self._written:
            if plain_path(path) not in used:
                self._log.delete(path)
            else:
                for part in self._log.subfolders(path):
                    if plain_path(part) not in used:
                        self._log.delete(part)
        self._written = [path for path in self._written if plain_path(path) in used]

    def write_partitions(self, name: str, df: DataFrame, part_col: str) -> dict[str, list[str]]:
        """Write rows as one folder per value of ``part_col`` (not yet committed).

        Returns the folder of every partition value written.  The values are
        read back from the written rows, one row per partition.
        """
        path = self._new_folder(name)
        tagged = df.withColumn("_part", F.coalesce(F.col(part_col).cast("string"), F.lit(NO_PART)))
        tagged.write.mode("errorifexists").partitionBy("_part").parquet(path)
        # Read back with the written schema, so partition values keep their text form.
        written = [r[0] for r in self.spark.read.schema(tagged.schema).parquet(path)
                   .select("_part").distinct().collect()]
        return {str(v): [f"{path}/_part={v}"] for v in written}

    # -- tables ------------------------------------------------------------
    def exists(self, name: str) -> bool:
        return f"table:{name}" in self._state

    def read(self, name: str, schema: T.StructType | None = None) -> DataFrame:
        """The committed rows of a table; an absent table reads as empty."""
        schema = schema or TABLES.get(name)
        folders = self.folders(name)
        if not folders:
            if schema is None:
                raise KeyError(f"table {name} has no rows and no declared schema")
            return self.spark.createDataFrame([], schema)
        return self.spark.read.parquet(*folders)

    def write_folder(self, name: str, df: DataFrame) -> str:
        """Write rows to a fresh folder of ``name``; nothing reads it before a commit."""
        path = self._new_folder(name)
        df.write.mode("errorifexists").parquet(path)
        return path

    def replace(self, name: str, df: DataFrame, cursors: dict | None = None) -> DataFrame:
        """Write ``df`` as the whole new content of ``name`` and commit it."""
        path = self.write_folder(name, df)
        self.commit({name: [path]}, cursors)
        return self.read(name, df.schema)

    def append(self, name: str, df: DataFrame, cursors: dict | None = None) -> DataFrame:
        """Add ``df`` to ``name`` as one more folder and commit it."""
        path = self.write_folder(name, df)
        self.commit(cursors=cursors, appended={name: [path]})
        return self.read(name, df.schema)

    def write_many(self, frames: dict[str, DataFrame], appends: Iterable[str] = (),
                   cursors: dict | None = None) -> None:
        """Write several tables and commit them, with cursors, at once."""
        appends = set(appends)
        tables, appended = {}, {}
        for name, df in frames.items():
            path = self.write_folder(name, df)
            if name in appends:
                appended[name] = [path]
            else:
                tables[name] = [path]
        self.commit(tables, cursors, appended)

    def table_names(self) -> list[str]:
        return sorted(k[len("table:"):] for k in self._state if k.startswith("table:"))
