"""Versioned snapshots of a maintained table, one per applied batch.

A snapshot is written to a folder of its own and then recorded in a small commit log (a
Parquet table of batch id and folder). Rows that a series of batches leaves alone may lie in one
folder that all of its snapshots share. Readers take the latest logged batch, so a batch that
was interrupted before its log entry is invisible and is simply redone; a batch already in the
log is skipped, which makes replays harmless. Nothing is overwritten or deleted.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LOG_SCHEMA = "batch_id long, path string, shared string"


@dataclass(frozen=True)
class Snapshot:
    batch_id: int
    path: str
    shared: str | None = None


class SnapshotStore:
    """Snapshots of one table under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.log_path = f"{self.root}/_log"

    def latest(self) -> Snapshot | None:
        try:
            log = self.spark.read.schema(LOG_SCHEMA).parquet(self.log_path)
            row = log.orderBy(F.col("batch_id").desc()).first()
        except Exception as exc:  # the log folder does not exist before the first commit
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return None
            raise
        return Snapshot(int(row.batch_id), row.path, row.shared) if row else None

    def read(self, snap: Snapshot) -> DataFrame:
        return self.spark.read.parquet(*[path for path in (snap.path, snap.shared) if path])

    def read_own(self, snap: Snapshot) -> DataFrame:
        """The rows of a snapshot without those that it shares with others."""
        return self.spark.read.parquet(snap.path)

    def share(self, df: DataFrame) -> str:
        """Store rows that several snapshots will have; returns their folder for ``commit``."""
        path = f"{self.root}/shared-{uuid.uuid4().hex[:8]}"
        df.write.mode("errorifexists").parquet(path)
        return path

    def commit(self, batch_id: int, df: DataFrame, shared: str | None = None) -> Snapshot:
        path = f"{self.root}/batch={batch_id}-{uuid.uuid4().hex[:8]}"
        df.write.mode("errorifexists").parquet(path)
        entry = self.spark.createDataFrame([(batch_id, path, shared)], LOG_SCHEMA)
        entry.coalesce(1).write.mode("append").parquet(self.log_path)
        return Snapshot(batch_id, path, shared)

    def current(self) -> DataFrame:
        snap = self.latest()
        if snap is None:
            raise LookupError(f"no snapshot under {self.root}")
        return self.read(snap)
