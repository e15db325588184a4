"""Counter tables that apply each batch exactly once.

The table is a stored snapshot plus a log of batch deltas.  Applying a batch
overwrites that batch's own partition of the log and then records the batch
in a ledger; readers see only batches in the ledger.  A batch that failed
half-way is simply written again, and a batch already in the ledger is
skipped, so replays never double-count.

A snapshot lists the batches it holds.  Readers take the newest snapshot and
every recorded batch that it does not list, so a batch that lands while a
snapshot is written is neither lost nor counted twice, whoever writes it.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetstream.operators import counters

LEDGER_SCHEMA = "batch string, seq long, kind string"
DELTA, SNAPSHOT = "delta", "snapshot"


class CounterStore:
    """A counter table at ``folder`` over the initial ``stored`` snapshot."""

    def __init__(self, spark: SparkSession, folder: str, stored: DataFrame, columns: list[str]):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.columns = columns
        self._initial = counters.stored_rows(stored, columns)
        self._last_commit: int | None = None

    @property
    def _deltas_path(self) -> str:
        return f"{self.folder}/deltas"

    @property
    def _ledger_path(self) -> str:
        return f"{self.folder}/ledger"

    def _entry_path(self, name: str) -> str:
        return f"{self._ledger_path}/entry={name}"

    def _snapshot_path(self, name: str) -> str:
        return f"{self.folder}/snapshots/{name}"

    def _read_ledger(self, path: str) -> DataFrame:
        try:
            return self.spark.read.schema(LEDGER_SCHEMA).json(path).select("batch", "seq", "kind")
        except AnalysisException:  # nothing recorded there yet
            return self.spark.createDataFrame([], LEDGER_SCHEMA)

    def ledger(self) -> DataFrame:
        """Every applied batch and snapshot: batch, seq (order of commits), kind."""
        return self._read_ledger(self._ledger_path)

    def applied(self, batch: str) -> bool:
        """Whether ``batch`` is in the ledger; looks only at that batch's entry."""
        return not self._read_ledger(self._entry_path(batch)).isEmpty()

    def _next_commit(self) -> int:
        """One more than this writer's last commit; the ledger is read for the first only.

        The number orders a row's first-seen attributes.  Two writers may use
        the same one: counts do not depend on it.
        """
        if self._last_commit is None:
            self._last_commit = self.ledger().agg(F.max("seq")).first()[0] or 0
        self._last_commit += 1
        return self._last_commit

    def apply(self, deltas: DataFrame, batch: str) -> bool:
        """Apply one batch of counts (counter columns, with or without ``_order``).

        Returns False, changing nothing, when ``batch`` was applied before.
        Batches are ordered by their commit, so a row's first-seen attributes
        come from the earliest applied batch whatever the batch names are.
        """
        if self.applied(batch):
            return False
        commit = self._next_commit()
        first = F.col("_order.first") if "_order" in deltas.columns else None
        rows = deltas.withColumn("_order", counters.counter_order(F.lit(commit), first))
        (rows.select(*self.columns, "_order").withColumn("batch", F.lit(batch))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch").parquet(self._deltas_path))
        self._record(batch, commit, DELTA)
        return True

    def _record(self, name: str, seq: int, kind: str) -> None:
        entry = self.spark.createDataFrame([(name, seq, kind)], LEDGER_SCHEMA)
        entry.coalesce(1).write.mode("overwrite").json(self._entry_path(name))

    def _newest_snapshot(self) -> str | None:
        newest = self.ledger().filter(F.col("kind") == SNAPSHOT).orderBy(F.desc("seq"), "batch").first()
        return newest["batch"] if newest else None

    def _recorded_batches(self) -> DataFrame:
        return self.ledger().filter(F.col("kind") == DELTA).select("batch")

    def _held_batches(self, snapshot: str) -> DataFrame:
        return self.spark.read.schema("batch string").parquet(f"{self._snapshot_path(snapshot)}/batches")

    def _merged(self, snapshot: str | None, batches: DataFrame) -> DataFrame:
        """The table that a snapshot and those of the batches that it does not hold make."""
        if snapshot is None:
            base = self._initial
        else:
            base = self.spark.read.schema(self._initial.schema).parquet(f"{self._snapshot_path(snapshot)}/rows")
            batches = batches.join(self._held_batches(snapshot), "batch", "left_anti")
        if batches.isEmpty():
            return base.select(*self.columns)
        schema = self._initial.withColumn("batch", F.lit("")).schema
        deltas = self.spark.read.schema(schema).parquet(self._deltas_path)
        # The ledger gains a row per batch; adaptive execution broadcasts it
        # only while its measured size allows.
        return counters.merge(base, deltas.join(batches, "batch", "left_semi"), self.columns)

    def table(self) -> DataFrame:
        """The current counter table."""
        return self._merged(self._newest_snapshot(), self._recorded_batches())

    def rewrite(self, change: Callable[[DataFrame], DataFrame]) -> bool:
        """Replace the table by ``change`` of it, in one commit.

        Batches that land meanwhile are added to the new table.  Returns False,
        changing nothing, if another snapshot was recorded meanwhile.
        """
        snapshot = self._newest_snapshot()
        name = f"snapshot-{uuid.uuid4().hex}"
        folder = self._snapshot_path(name)
        # Written down first: the new table holds these batches and no others.
        self._recorded_batches().write.parquet(f"{folder}/batches")
        table = change(self._merged(snapshot, self._held_batches(name)))
        counters.stored_rows(table, self.columns).write.parquet(f"{folder}/rows")
        if self._newest_snapshot() != snapshot:
            return False
        self._last_commit = None  # a snapshot comes after everything in the ledger
        self._record(name, self._next_commit(), SNAPSHOT)
        return True

    def compact(self) -> bool:
        """Fold the batches recorded so far into a new snapshot, if there are any new ones."""
        snapshot, batches = self._newest_snapshot(), self._recorded_batches()
        if snapshot is not None:
            batches = batches.join(self._held_batches(snapshot), "batch", "left_anti")
        return not batches.isEmpty() and self.rewrite(lambda table: table)
