"""Keyed "newest wins" state for streams: per-batch folders plus compacted snapshots.

A micro-batch writes only its own rows, into ``batch=<epoch>`` (replacing that
folder on a replay), so a batch costs time in proportion to its size, not to
the state. At the end of a run the state is compacted into
``snapshot/through=<epoch>-<attempt>``, a new folder each time, so one left half
written by a stopped run is never in the way; readers take the newest complete snapshot and the
batch folders after it, and resolve each key to the row greatest by ``order``.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession

from fuelstar.operators.merge import latest_per_key
from fuelstar.sources.tables import list_children, path_exists

_BATCH = re.compile(r"^batch=(\d+)$")
_SNAPSHOT = re.compile(r"^through=(\d+)-\w+$")


class NewestWins:
    def __init__(self, spark: SparkSession, root: str, keys: list[str], order: list[str]):
        self.spark, self.root, self.keys, self.order = spark, root.rstrip("/"), keys, order

    def add(self, rows: DataFrame, epoch: int) -> None:
        rows.write.mode("overwrite").parquet(f"{self.root}/batch={epoch:012d}")

    def _complete(self, folder: str) -> bool:
        return path_exists(self.spark, f"{folder}/_SUCCESS")

    def _snapshot(self) -> tuple[int, str | None]:
        best, folder = -1, None
        for name in list_children(self.spark, f"{self.root}/snapshot"):
            m = _SNAPSHOT.match(name)
            if m and self._complete(f"{self.root}/snapshot/{name}"):
                best, folder = max((best, folder or ""), (int(m.group(1)), f"{self.root}/snapshot/{name}"))
        return best, folder

    def _batches_after(self, epoch: int) -> list[tuple[int, str]]:
        out = []
        for name in list_children(self.spark, self.root):
            m = _BATCH.match(name)
            if m and int(m.group(1)) > epoch and self._complete(f"{self.root}/{name}"):
                out.append((int(m.group(1)), f"{self.root}/{name}"))
        return sorted(out)

    def through(self) -> int:
        """The last epoch folded into a snapshot, or -1."""
        return self._snapshot()[0]

    def read(self) -> DataFrame | None:
        through, snapshot = self._snapshot()
        paths = ([snapshot] if snapshot else []) + [p for _, p in self._batches_after(through)]
        if not paths:
            return None
        rows = self.spark.read.parquet(*paths)
        carry = [c for c in rows.columns if c not in self.keys]
        return latest_per_key(rows, self.keys, self.order, carry)

    def compact(self) -> None:
        """Fold the batch folders written since the last snapshot into a new snapshot."""
        through, _ = self._snapshot()
        newer = self._batches_after(through)
        if not newer:
            return
        current = self.read()
        current.write.mode("errorifexists").parquet(f"{self.root}/snapshot/through={newer[-1][0]:012d}-{uuid.uuid4().hex}")
