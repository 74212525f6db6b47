"""A versioned Parquet table that supports upserts and stays readable if a write is interrupted.

Each write creates a numbered version folder holding either a full snapshot or a delta, and becomes
visible once committed. Reads merge the latest snapshot with later deltas (merge-on-read), so an
upsert's cost is proportional to the rows it changes. Concurrent writers are not supported.

Superseded versions are retained for in-flight readers. After the retention period, a writer
deletes the ones it created, so the number of versions stays bounded in a long-running job.
"""

import time
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kerbwatch.sources import files
from kerbwatch.sources.tables import empty_table

# A version is a full snapshot, one upsert's delta, or the compacted deltas since the last snapshot.
_FULL = "full"
_CHANGES = "changes"
_FOLDED = "folded"
_VERSION_GLOB = f"[0-9]*-{{{_FULL},{_CHANGES},{_FOLDED}}}"


def _parse_version_number(version: str) -> int:
    return int(version.partition("-")[0])


@dataclass(frozen=True)
class KeyedTable:
    """A table in which a newer row replaces all earlier rows with the same ``keys``.

    :param compact_after: number of accumulated deltas that triggers compaction.
    :param rewrite_share: ratio of total delta size to snapshot size at which compaction writes a
        new snapshot instead of a compacted delta.
    :param retention_seconds: how long a superseded version is retained.
    """

    spark: SparkSession
    folder: str
    schema: StructType
    keys: Sequence[str]
    compact_after: int = 24
    rewrite_share: float = 0.5
    retention_seconds: float = 3600
    _written: dict[str, files.OwnedFolder] = field(
        default_factory=dict, init=False, compare=False
    )
    _superseded_at: dict[str, float] = field(
        default_factory=dict, init=False, compare=False
    )

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return any(self._live_versions())

    def read(self) -> DataFrame:
        """Return the current rows (empty if nothing is stored), unaffected by later writes."""
        snapshot, deltas = self._live_versions()
        base_df = (
            self._read_version(snapshot)
            if snapshot
            else empty_table(self.spark, self.schema)
        )
        if not deltas:
            return base_df
        # Joining the raw deltas rather than their aggregate lets Spark split a skewed key.
        unchanged_df = base_df.join(
            self._read_changes(deltas), list(self.keys), "left_anti"
        )
        return self._latest_per_key(deltas).unionByName(unchanged_df)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the entire table with ``df``. Null and duplicate keys are allowed."""
        self._write_version(df, _FULL)
        self._expire()

    def upsert(self, df: DataFrame) -> None:
        """Insert or update rows idempotently. ``df`` must have one row per key."""
        self._write_version(df, _CHANGES)
        snapshot, deltas = self._live_versions()
        if len(deltas) >= self.compact_after:
            if snapshot and sum(
                map(self._size, deltas)
            ) < self.rewrite_share * self._size(snapshot):
                self._write_version(self._latest_per_key(deltas), _FOLDED)
            else:
                self._write_version(self.read(), _FULL)
            self._expire()

    def _live_versions(self) -> tuple[str | None, list[str]]:
        """Return the latest committed snapshot, if any, and the committed deltas to apply to it."""
        deltas: list[str] = []
        for version in files.iter_names_descending(
            self.spark, self.folder, _VERSION_GLOB
        ):
            already_compacted = (
                deltas and deltas[-1].endswith(_FOLDED) and not version.endswith(_FULL)
            )
            if already_compacted or not files.is_committed(
                self.spark, files.join(self.folder, version)
            ):
                continue
            if version.endswith(_FULL):
                return version, deltas
            deltas.append(version)
        return None, deltas

    def _size(self, version: str) -> int:
        return files.size(self.spark, files.join(self.folder, version))

    def _read_version(self, version: str) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(
            files.join(self.folder, version)
        )

    def _read_changes(self, versions: list[str]) -> DataFrame:
        versioned_dfs = [
            self._read_version(v).withColumn(
                "_version", F.lit(_parse_version_number(v))
            )
            for v in versions
        ]
        return reduce(DataFrame.union, versioned_dfs)

    def _latest_per_key(self, versions: list[str]) -> DataFrame:
        changes_df = self._read_changes(versions)
        if len(versions) > 1:
            value_columns = [
                name for name in self.schema.names if name not in self.keys
            ]
            latest_values = [
                F.max_by(name, "_version").alias(name) for name in value_columns
            ]
            changes_df = changes_df.groupBy(*self.keys).agg(*latest_values)
        return changes_df.select(self.schema.names)

    def _write_version(self, df: DataFrame, kind: str) -> None:
        """Write and commit a new version, discarding it if it is an empty upsert."""
        last_version = next(
            files.iter_names_descending(self.spark, self.folder, _VERSION_GLOB), None
        )
        version = f"{_parse_version_number(last_version) + 1 if last_version else 1:010d}-{kind}"
        target = files.OwnedFolder(self.spark, files.join(self.folder, version))
        writer = df.select(self.schema.names).write.options(
            **files.NO_SUCCESS_MARKER_OPTIONS
        )
        writer.mode("append").parquet(target.path)
        if kind == _CHANGES and self._read_version(version).isEmpty():
            target.remove()
        else:
            target.commit()
            self._written[version] = target

    def _expire(self) -> None:
        (snapshot, deltas), now = self._live_versions(), time.monotonic()
        for version in self._written.keys() - {snapshot, *deltas}:
            if (
                now - self._superseded_at.setdefault(version, now)
                >= self.retention_seconds
            ):
                self._written.pop(version).remove()
                del self._superseded_at[version]
