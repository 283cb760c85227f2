"""Configuration versions on shared storage: a full copy now and then, and the changes in between."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from livegate.operators import config as C
from livegate.streaming import storage as S

VERSIONS_PER_COPY = 20  # reading a version reads at most this many tables of changes


@dataclass
class ConfigVersions:
    """Versions of the configuration by number; version 0 is the load at start.

    ``<root>/version=<n>`` holds full copies and ``<root>_changes/version=<n>`` the entries that
    differ from the version before, so a change of one customer writes one row.  What is known about
    a version (see :meth:`report`) is written before it, and a version exists once it is complete.
    """

    spark: SparkSession
    root: str

    def folder(self, n: int) -> str:
        return f"{self.root}/version={n}"

    def changes_folder(self, n: int) -> str:
        return f"{self.root}_changes/version={n}"

    def has(self, n: int) -> bool:
        return S.is_complete(self.spark, self.changes_folder(n)) or S.is_complete(self.spark, self.folder(n))

    def _numbers(self) -> list[int]:
        found = {n for root in (self.root, f"{self.root}_changes") for n in S.child_numbers(self.spark, root, "version=")}
        return sorted(found)

    def complete(self) -> list[int]:
        return [n for n in self._numbers() if self.has(n)]

    def latest(self, below: int | None = None) -> int:
        """The newest complete version, below ``below`` if given."""
        for n in reversed(self._numbers()):
            if (below is None or n < below) and self.has(n):
                return n
        raise RuntimeError(f"no complete configuration version under {self.root}")

    def _parts(self, n: int) -> tuple[int, list[int]]:
        """The last full copy up to version ``n`` and the versions whose changes follow it."""
        copies = (m for m in reversed(S.child_numbers(self.spark, self.root, "version=")) if m <= n)
        copy = next(m for m in copies if S.is_complete(self.spark, self.folder(m)))
        later = [m for m in S.child_numbers(self.spark, f"{self.root}_changes", "version=") if copy < m <= n]
        return copy, [m for m in later if S.is_complete(self.spark, self.changes_folder(m))]

    def read(self, n: int) -> DataFrame:
        """The configuration of version ``n``."""
        copy, later = self._parts(n)
        state = self.spark.read.parquet(self.folder(copy)).select(*C.STATE_COLUMNS)
        if not later:
            return state
        changes = self.spark.read.option("basePath", f"{self.root}_changes").parquet(*map(self.changes_folder, later))
        entries = state.withColumn("version", F.lit(copy)).unionByName(changes.select(*C.STATE_COLUMNS, "version"))
        last = entries.groupBy("customer_id").agg(F.max_by(F.struct("id", "settings_json"), "version").alias("last"))
        return last.select("customer_id", "last.id", "last.settings_json").where("id IS NOT NULL")

    def save(self, state: DataFrame, n: int) -> None:
        """Save a full copy as version ``n``."""
        S.write_batch_folder(state.select(*C.STATE_COLUMNS), self.folder(n))

    def save_changes(self, changes: DataFrame, n: int, batch_id: int, outcomes: dict[str, int]) -> None:
        """Save version ``n`` as ``changes`` to the one before, if there are any.

        ``changes`` comes from :func:`~livegate.operators.config.changed_entries`.  The batch that made
        the version and its notifications by outcome are saved with it.
        """
        changes = changes.persist()
        try:
            counted = {r["change"]: r["count"] for r in changes.groupBy("change").count().collect()}
            if counted:
                self._describe(n, counted.get(C.ADDED, 0) - counted.get(C.REMOVED, 0), batch_id, outcomes)
                S.write_batch_folder(changes, self.changes_folder(n))
        finally:
            changes.unpersist()
        if counted and len(self._parts(n)[1]) >= VERSIONS_PER_COPY:
            self.save(self.read(n), n)

    def _describe(self, n: int, growth: int, batch_id: int | None, outcomes: dict[str, int]) -> None:
        row = self.spark.createDataFrame([(batch_id, growth, outcomes)], "batch_id long, growth long, outcomes map<string,long>")
        S.write_batch_folder(row.coalesce(1), f"{self.root}_made/version={n}")

    def save_start(self, state: DataFrame) -> None:
        """Save the configuration at start as version 0."""
        state = state.persist()
        try:
            self._describe(0, state.count(), None, {})
            self.save(state, 0)
        finally:
            state.unpersist()

    def report(self) -> DataFrame:
        """``version, batch_id, growth, outcomes`` of every version saved by the sync job.

        ``growth`` is how many more customers the version has than the one before.
        """
        made = self.spark.read.parquet(f"{self.root}_made").where(F.col("version").isin(self.complete()))
        return made.select("version", "batch_id", "growth", "outcomes")
