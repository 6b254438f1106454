"""The raw table's change log: change rows stored by commit version.

Parquet has no change feed, so writes to the raw table are recorded as change
rows: every commit appends its rows, tagged ``insert`` or ``delete``, under
``_commit_version=<v>``.  The live raw table is the log replayed
(:func:`ledgerline.operators.changes.snapshot`).  A commit is visible once its
marker folder ``_commits/<v>-<flow>-<batch>-<micros>`` exists, written after
the data; a retried ``(flow, batch)`` finds its marker or, when it failed
before the marker, takes the same next version again and overwrites its own
data.  Versions therefore never repeat after a restart, and commit times
increase with version.

A log may continue a change feed produced elsewhere (``base``): its versions
then start after the base's greatest version.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.operators import changes
from ledgerline.schemas import CHANGE_COLUMNS, CHANGE_SCHEMA, RAW_COLUMNS
from ledgerline.sources import fs
from ledgerline.sources.tables import read_stream


@dataclass(frozen=True)
class Commit:
    version: int
    flow: str
    batch: int
    micros: int


class ChangeLog:
    """An append-only change log in ``path``, optionally continuing ``base``."""

    def __init__(self, spark: SparkSession, path: str, base: DataFrame | None = None, base_version: int | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.base = base
        self._base_version = base_version

    # -- commits ---------------------------------------------------------
    def commits(self) -> list[Commit]:
        out = []
        for name in fs.list_names(self.spark, f"{self.path}/_commits"):
            version, rest = name.split("-", 1)
            flow, batch, micros = rest.rsplit("-", 2)
            out.append(Commit(int(version), flow, int(batch), int(micros)))
        return sorted(out, key=lambda c: c.version)

    def base_version(self) -> int:
        if self._base_version is None:
            if self.base is None:
                self._base_version = 0
            else:
                v = self.base.agg(F.max("_commit_version")).first()[0]
                self._base_version = int(v) if v is not None else 0
        return self._base_version

    def _base_micros(self) -> int:
        if self.base is None:
            return 0
        ts = self.base.agg(F.unix_micros(F.max("_commit_timestamp"))).first()[0]
        return int(ts) if ts is not None else 0

    def commit(self, rows: DataFrame, change_type: str, flow: str, batch: int) -> int:
        """Append ``rows`` (the ten raw columns) as one commit; returns its version."""
        done = self.commits()
        for c in done:
            if c.flow == flow and c.batch == batch:
                return c.version
        last = done[-1] if done else None
        version = (last.version if last else self.base_version()) + 1
        last_micros = last.micros if last else self._base_micros()
        micros = max(int(time.time() * 1_000_000), last_micros + 1)
        commit_ts = F.timestamp_micros(F.lit(micros))
        (
            rows.select(*RAW_COLUMNS)
            .withColumn("_change_type", F.lit(change_type))
            .withColumn("_commit_timestamp", commit_ts)
            .write.mode("overwrite")
            .parquet(f"{self.path}/_commit_version={version}")
        )
        fs.make_dirs(self.spark, f"{self.path}/_commits/{version}-{flow}-{batch}-{micros}")
        return version

    # -- reads -----------------------------------------------------------
    def own_changes(self) -> DataFrame:
        """Change rows of this log's committed versions, thirteen columns."""
        done = self.commits()
        if not done:
            return self.spark.createDataFrame([], CHANGE_SCHEMA)
        # Versions are taken in order, so only the next one may be incomplete.
        rows = self.spark.read.schema(CHANGE_SCHEMA).parquet(self.path)
        return rows.where(F.col("_commit_version") <= F.lit(done[-1].version)).select(*CHANGE_COLUMNS)

    def stream(self) -> DataFrame:
        """The change rows of this log, without its base, as a stream."""
        fs.make_dirs(self.spark, self.path)
        # A file stream matches columns by position and puts the folders' column last.
        stored = T.StructType(sorted(CHANGE_SCHEMA.fields, key=lambda f: f.name == "_commit_version"))
        return read_stream(self.spark, self.path, stored).select(*CHANGE_COLUMNS)

    def changes(self) -> DataFrame:
        """The whole change feed: the base's rows, then this log's commits."""
        own = self.own_changes()
        if self.base is None:
            return own
        return self.base.select(*CHANGE_COLUMNS).unionByName(own)

    def positions(self) -> DataFrame:
        """The raw table at its newest version without keys and values (see :func:`changes.positions`).

        What earlier calls have replayed is kept beside the log, so that each
        call reads only the changes committed since.
        """
        folder = f"{self.path}-replayed"
        upto = [int(name.split("=")[1]) for name in fs.list_names(self.spark, folder) if fs.has_success_marker(self.spark, f"{folder}/{name}")]
        done = self.commits()
        version = done[-1].version if done else self.base_version()
        if version not in upto:
            later = self.changes().where(F.col("_commit_version") > F.lit(max(upto, default=-1)))
            changes.replayed(later).write.mode("overwrite").parquet(f"{folder}/upto={version}")
            upto.append(version)
        return changes.held_positions(self.spark.read.parquet(*[f"{folder}/upto={v}" for v in upto]))
