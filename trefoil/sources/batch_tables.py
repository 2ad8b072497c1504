"""Parquet tables that are updated in numbered batches, exactly once per batch.

Every write goes to a new directory and is committed only by Spark's success marker. An interrupted
job therefore exposes no partial data, nothing is overwritten, and a replayed batch is skipped.

Superseded directories are deleted if this process wrote them. Those left by earlier processes
are no longer read, and `superseded` lists them for their owner to clean up.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from trefoil.functions.literals import literal_table
from trefoil.runtime import folders
from trefoil.runtime.aggregates import aggregate, sum_by
from trefoil.runtime.joins import NO_HOT_KEYS, skew_join
from trefoil.runtime.staging import stage

_SUCCESS_MARKER_OPTION = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


class BatchLog:
    """An append-only table. Rows are read with an extra `batch` column."""

    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        self._spark = spark
        self._path = path.rstrip("/")
        self._schema = f"{schema}, batch bigint"

    def batches(self) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        return sorted(self._folders())

    def next_batch(self) -> int:
        """Return the ID after the latest committed batch, or 0 if there is none."""
        return max(self._folders(), default=-1) + 1

    def read(self, first: int = 0, last: int | None = None) -> DataFrame:
        """Read the batches from `first` to `last`, inclusive."""
        paths = self._folders(first if first == last else None)
        return self._read(
            [paths[n] for n in paths if first <= n and (last is None or n <= last)]
        )

    def latest(self, before: int | None = None) -> DataFrame:
        """Read the latest batch, or the latest one with an ID below `before`."""
        paths = before and self._folders(before - 1) or self._folders()
        latest_id = max((n for n in paths if before is None or n < before), default=-1)
        return self.read(latest_id, latest_id).drop("batch")

    def has(self, batch_id: int) -> bool:
        """Return whether the batch is committed."""
        return bool(self._folders(batch_id))

    def append(self, batch_id: int, rows: DataFrame) -> DataFrame:
        """Write a batch unless it is already committed, and return its stored rows."""
        if not self.has(batch_id):
            schema = StructType.fromDDL(self._schema)
            writer = rows.withColumn("batch", lit(batch_id)).to(schema).write
            batch_dir = folders.new_unique_dir(self._path, _label(batch_id))
            writer.option(_SUCCESS_MARKER_OPTION, "true").parquet(batch_dir)
        return self.read(batch_id, batch_id).drop("batch")

    def folders_before(self, batch_id: int) -> list[str]:
        """Return the directories of the batches before `batch_id`."""
        return [batch_dir for n, batch_dir in self._folders().items() if n < batch_id]

    def _folders(self, batch_id: int | None = None) -> dict[int, str]:
        """Map committed batch IDs to directories, checking only `batch_id` if given."""
        prefix = "" if batch_id is None else _label(batch_id)
        names = folders.list_completed_dirs(self._spark, self._path, prefix)
        return {int(name.split("-")[1]): f"{self._path}/{name}" for name in names}

    def _read(self, paths: Sequence[str]) -> DataFrame:
        if not paths:
            return literal_table(self._spark, self._schema).limit(0)
        return self._spark.read.schema(self._schema).parquet(*paths)


class SnapshotTable:
    """A small table that is fully replaced by each batch."""

    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        self._spark = spark
        self._versions = BatchLog(spark, path, schema)

    def has(self, batch_id: int) -> bool:
        """Return whether a snapshot exists for the batch."""
        return self._versions.has(batch_id)

    def read(self) -> DataFrame:
        """Read the latest snapshot."""
        return self._versions.latest()

    def replace(self, batch_id: int, rows: DataFrame) -> None:
        """Replace the table's contents with `rows`, unless the batch is already committed."""
        self._versions.append(batch_id, rows)
        _remove_owned_paths(self._spark, self.superseded())

    def superseded(self) -> list[str]:
        """Return the directories that are no longer read."""
        return self._versions.folders_before(self._versions.next_batch() - 1)


class KeyedTable:
    """A merge-on-read table with one row per key, updated by upserts.

    An upsert writes only its own rows; reads select the latest version of each key, ordered by
    the `newest` columns. A version that matches the SQL condition `deleted` is a tombstone. Every
    `compact_every` batches the versions are compacted into a snapshot, which bounds the number
    of directories that are read and retained.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        newest: Sequence[str] = ("batch",),
        deleted: str = "false",
        compact_every: int = 16,
    ) -> None:
        self._spark = spark
        self._changes = BatchLog(spark, f"{path}/changes", schema)
        self._snapshots = BatchLog(
            spark, f"{path}/snapshots", f"{schema}, written_in bigint"
        )
        self._key = list(key)
        self._newest = list(newest)
        self._deleted = deleted
        self._compact_every = compact_every

    def read(self) -> DataFrame:
        """Read the current rows, each with the `batch` that wrote it."""
        return self._newest_versions(self.versions()).where(f"NOT ({self._deleted})")

    def last_upsert(self) -> DataFrame:
        """Return the rows of the latest batch, including tombstones."""
        return self._changes.latest()

    def versions(self, batch_id: int | None = None) -> DataFrame:
        """Return the row versions needed to rebuild the state before and after `batch_id`.

        If `batch_id` is omitted, return those needed for the current state.
        """
        return self._versions(self._snapshot_before(batch_id), batch_id)

    def versions_before(self, batch_id: int) -> DataFrame:
        """Return the row versions needed to rebuild the state before `batch_id`."""
        return self._versions(self._snapshot_before(batch_id), batch_id - 1)

    def upsert(self, batch_id: int, rows: DataFrame) -> DataFrame:
        """Idempotently upsert a batch with at most one row per key, and return its stored rows."""
        applied_ids = self._changes.batches()
        if applied_ids and batch_id < applied_ids[-1] and batch_id not in applied_ids:
            raise ValueError(f"Batch {batch_id} cannot follow batch {applied_ids[-1]}")
        stored_df = self._changes.append(batch_id, rows)
        if batch_id not in applied_ids:
            snapshot_id = self._snapshot_before(batch_id)
            if sum(n > snapshot_id for n in applied_ids) + 1 >= self._compact_every:
                self._snapshots.append(
                    batch_id, self.read().withColumnRenamed("batch", "written_in")
                )
            _remove_owned_paths(self._spark, self.superseded())
        return stored_df

    def superseded(self) -> list[str]:
        """Return the directories that are no longer read, even if the latest batch is replayed."""
        cutoff = self._snapshot_before(self._changes.next_batch() - 1)
        return self._snapshots.folders_before(cutoff) + self._changes.folders_before(
            cutoff + 1
        )

    def combine(
        self,
        batch_id: int,
        rows: DataFrame,
        merge: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> DataFrame:
        """Upsert `merge(rows, existing)`, where `existing` holds prior rows for the same keys."""
        if not self._changes.batches():
            return self.upsert(batch_id, rows)
        updates = stage(rows)
        updated_keys = updates.select(*self._key)
        prior_versions = self.versions_before(batch_id)
        existing = skew_join(
            prior_versions, updated_keys, self._key, "left_semi", hot=NO_HOT_KEYS
        )
        return self.upsert(
            batch_id, merge(updates.frame, self._newest_versions(existing))
        )

    def increment(
        self, batch_id: int, deltas: DataFrame, counters: Sequence[str]
    ) -> DataFrame:
        """Upsert one delta row per key, adding the existing values to its `counters` columns."""

        def sum_counters(rows: DataFrame, existing: DataFrame) -> DataFrame:
            return sum_by(self._key, rows, existing.select(*self._key, *counters))

        return self.combine(batch_id, deltas, sum_counters)

    def _snapshot_before(self, batch_id: int | None) -> int:
        snapshot_ids = (
            n for n in self._snapshots.batches() if batch_id is None or n < batch_id
        )
        return max(snapshot_ids, default=-1)

    def _versions(self, snapshot_id: int, last_batch_id: int | None) -> DataFrame:
        changes = self._changes.read(snapshot_id + 1, last_batch_id)
        if snapshot_id < 0:
            return changes
        snapshot = self._snapshots.read(snapshot_id, snapshot_id).drop("batch")
        return changes.unionByName(snapshot.withColumnRenamed("written_in", "batch"))

    def _newest_versions(self, versions: DataFrame) -> DataFrame:
        value_cols = [
            name for name in versions.columns if name not in (*self._key, *self._newest)
        ]
        latest_expr = f"max(struct({', '.join([*self._newest, *value_cols])}))"
        return aggregate(versions, self._key, newest=latest_expr).select(
            *self._key, "newest.*"
        )


def _label(batch_id: int) -> str:
    return f"batch-{batch_id:010d}"


def _remove_owned_paths(spark: SparkSession, paths: Sequence[str]) -> None:
    for path in paths:
        folders.remove_if_owned(spark, path)
