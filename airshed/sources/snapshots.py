"""A partitioned Parquet table with atomic commits.

Overwriting partitions in place loses data if the job fails midway. Instead, each commit writes its
rows to a new folder and then publishes a versioned snapshot that lists the table's folders and the
superseded files within them. Files are immutable. Concurrent writers are not supported.
"""

import json
from bisect import bisect_left
from collections import Counter
from collections.abc import Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from functools import reduce
from operator import or_
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    first,
    isnotnull,
    lit,
    max_by,
    struct,
    substring_index,
    when,
)
from pyspark.sql.types import StringType, StructType

from airshed.filesystem import SharedPath
from airshed.functions.utc import SECONDS_PER_DAY
from airshed.operators import joins
from airshed.schema import TIME, InputError, build_schema
from airshed.workspace import materialize, measure_size

PERIOD_DAYS = 28
# Updating a row rewrites its whole file, so this limits write amplification.
ROWS_PER_FILE = 1_000_000
# A partition's small folders are compacted once their count reaches MAX_SMALL_FOLDERS.
SMALL_FOLDER_BYTES = 32 * 2**20
MAX_SMALL_FOLDERS = 8
# Stored bytes sorted per upsert task. Each row also carries its file name during the sort.
UPSERT_TASK_BYTES = 12 * 2**20

_PART = "part"
_FILE = "_file"
_IS_FRESH = "_is_fresh"


@dataclass(frozen=True)
class PartitionLayout:
    """SQL expressions that define a table's partitioning, clustering and sort order.

    `partition` maps a row to one of a bounded number of integers, such as its calendar period.
    Within a partition, rows with the same `cluster` value share files, sorted by `sort_by`.
    """

    partition: str = "0"
    cluster: str | None = None
    sort_by: tuple[str, ...] = ()


def partition_by_period(
    days: int = PERIOD_DAYS, time_col: str = TIME
) -> PartitionLayout:
    """Return a layout partitioned by periods of `days` UTC days since epoch, clustered by day."""
    day_expr = f"floor(unix_seconds({time_col}) / {SECONDS_PER_DAY})"
    return PartitionLayout(
        f"floor(unix_seconds({time_col}) / {days * SECONDS_PER_DAY})",
        day_expr,
        (time_col,),
    )


def partition_by_date_period(date_col: str, days: int = PERIOD_DAYS) -> PartitionLayout:
    """Return the same layout as `partition_by_period`, for a date column."""
    return PartitionLayout(
        f"floor(unix_date({date_col}) / {days})", date_col, (date_col,)
    )


@dataclass(frozen=True)
class UpsertPrecedence:
    """Conflict resolution rules for rows that share a key in an upsert.

    The row with the highest `version` is kept. Ties go to the stored row, then to the incoming row
    with the highest `tie_breakers`. Without a version, an incoming row always takes precedence.
    `on_update` maps column names to the values to set when an incoming row replaces a stored row.
    """

    version: str | None = None
    tie_breakers: tuple[str, ...] = ()
    on_update: Mapping[str, object] = field(default_factory=dict)

    def rank(self, is_stored: Column) -> Column:
        priority_cols = [self.version, is_stored] if self.version else [~is_stored]
        return struct(*priority_cols, *self.tie_breakers)


@dataclass
class _Snapshot:
    partitioning: str
    version: int = 0
    last_batch: int = -1
    folders: list[tuple[int, str]] = field(default_factory=list)
    small_folders: list[str] = field(default_factory=list)
    superseded_files: list[str] = field(default_factory=list)

    def has_applied(self, batch_id: int | None) -> bool:
        return batch_id is not None and batch_id <= self.last_batch

    def folders_of(self, partitions: Collection[int] | None) -> list[str]:
        return [
            name
            for part, name in self.folders
            if partitions is None or part in partitions
        ]


@dataclass(frozen=True)
class SnapshotTable:
    """A snapshot-versioned Parquet table stored at `path`.

    Writes with a `batch_id` are idempotent, so a stream can safely replay a micro-batch.
    """

    spark: SparkSession
    path: str
    schema: StructType
    layout: PartitionLayout = PartitionLayout()
    _own_folders: set[str] = field(default_factory=set, init=False, compare=False)

    @classmethod
    def like(
        cls, rows: DataFrame, path: str, layout: PartitionLayout = PartitionLayout()
    ) -> "SnapshotTable":
        """Open the table at `path` using the schema of `rows`."""
        return cls(rows.sparkSession, path, rows.schema, layout)

    def exists(self) -> bool:
        return self._snapshot_file(1).exists()

    def partitions(self) -> set[int]:
        return {partition for partition, _ in self._current().folders}

    def partitions_of(self, rows: DataFrame) -> set[int]:
        """Return the distinct partition values of `rows`."""
        return {
            row[0]
            for row in rows.select(expr(self.layout.partition)).distinct().collect()
        }

    def read(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Read the current snapshot, optionally limited to `partitions`.

        The result stays readable until `expire` is called.
        """
        return self._read_with_files(partitions).drop(_FILE)

    def read_spanned(self, rows: DataFrame, column: str) -> DataFrame:
        """Read stored rows whose `column` is within the per-partition min/max range of `rows`."""
        return self._read_spanned(rows, column).drop(_FILE)

    def read_matching(self, rows: DataFrame, key: Sequence[str]) -> DataFrame:
        """Read stored rows that match `rows` on `key`, pruning on the first key column."""
        return self._read_matching(rows, key).drop(_FILE)

    def append(self, rows: DataFrame, batch_id: int | None = None) -> None:
        self._commit(rows, (), (), batch_id)

    def replace(
        self, partitions: Collection[int], rows: DataFrame, batch_id: int | None = None
    ) -> None:
        """Atomically drop `partitions` and add `rows`."""
        self._commit(rows, self._current().folders_of(partitions), (), batch_id)

    def upsert(
        self,
        changes: DataFrame,
        key: Sequence[str],
        precedence: UpsertPrecedence = UpsertPrecedence(),
        batch_id: int | None = None,
    ) -> int:
        """Upsert `changes` on `key`, resolving conflicts according to `precedence`.

        Only files that contain a changed row are rewritten. Returns the number of rewritten files.
        """
        if self._current().has_applied(batch_id):
            return 0
        change_keys = measure_size(changes.select(*key))
        if not change_keys.n_rows and self.exists():
            return 0
        # Broadcast a small key set to avoid shuffling the table. Otherwise, shuffle the changes
        # once with all rows of the candidate files; that shuffle also lays out the new files.
        can_broadcast = change_keys.n_bytes <= joins.BROADCAST_BYTES
        is_empty = not self.partitions()
        if can_broadcast:
            stored = (
                self._scan([])
                if is_empty
                else self._read_spanned(change_keys.rows, key[0])
            )
            matched = stored.join(broadcast(change_keys.rows), list(key), "left_semi")
            resolved = self._resolve(
                joins.union_all([matched, changes]), key, precedence
            )
        else:
            candidate_files = (
                self._read_spanned(change_keys.rows, key[0])
                .select(_FILE)
                .distinct()
                .collect()
            )
            stored = self._scan([file for (file,) in candidate_files])
            candidates = joins.union_all(
                [stored, _deduplicate_hot_keys(changes, key, precedence)]
            )
            candidates = candidates.withColumn(_PART, expr(self.layout.partition))
            repartitioned = joins.repartition_by_key(
                candidates, key, [_PART, key[0]], UPSERT_TASK_BYTES
            )
            resolved = self._resolve(
                repartitioned, [*key, _PART, joins.KEY_HASH], precedence
            )
        if is_empty:
            self._commit(resolved, (), (), batch_id, not can_broadcast)
            return 0

        resolved = materialize(resolved).rows
        changed_rows = resolved.filter(_IS_FRESH)
        source_files = [
            row[0] for row in changed_rows.select(_FILE).distinct().collect()
        ]
        if not source_files:
            return 0
        files_to_rewrite = [file for file in source_files if file is not None]
        if can_broadcast:
            unchanged_rows = self._scan(files_to_rewrite).join(
                broadcast(changed_rows.select(*key)), list(key), "left_anti"
            )
            rows = joins.union_all([changed_rows, unchanged_rows])
        else:
            rows = resolved.filter(col(_IS_FRESH) | col(_FILE).isin(*files_to_rewrite))
        self._commit(rows, (), files_to_rewrite, batch_id, not can_broadcast)
        return len(files_to_rewrite)

    def compact(self, min_folders: int = 2) -> None:
        """Compact the small folders of each partition that has at least `min_folders` of them."""
        snapshot = self._current()
        small_folders = set(snapshot.small_folders)
        partition_by_folder = {
            name: part for part, name in snapshot.folders if name in small_folders
        }
        folder_counts = Counter(partition_by_folder.values())
        if to_compact := [
            name
            for name, part in partition_by_folder.items()
            if folder_counts[part] >= min_folders
        ]:
            self._commit(
                self._scan(to_compact, snapshot.superseded_files), to_compact, (), None
            )

    def expire(self) -> None:
        """Delete files and folders written by this instance that the table no longer uses.

        Data written by other runs is never deleted; `retired_paths` lists it for its owner.
        """
        snapshot = self._current()
        unused_folders = self._own_folders - set(snapshot.folders_of(None))
        unused_files = [
            file
            for file in snapshot.superseded_files
            if _get_parent_dir(file) in self._own_folders
        ]
        for name in [*unused_files, *unused_folders]:
            self._file(name).remove()
        self._own_folders.difference_update(unused_folders)

    def tidy(self) -> None:
        """Expire unused data and compact small folders between the steps of a long-running job.

        Folders replaced by this compaction are not deleted until the next call.
        """
        self.expire()
        self.compact(MAX_SMALL_FOLDERS)

    def retired_paths(self) -> list[str]:
        """List unused folders and files, which are safe to delete while no job is running."""
        snapshot = self._current()
        active_folders = set(snapshot.folders_of(None))
        unused_folders = [
            folder
            for commit_id in self._file("data").children()
            for _, folder in self._partition_folders(f"data/{commit_id}")
            if folder not in active_folders
        ]
        unused_files = [
            file for file in snapshot.superseded_files if self._file(file).exists()
        ]
        return [f"{self.path}/{name}" for name in unused_folders + unused_files]

    def _resolve(
        self, candidates: DataFrame, key: Sequence[str], precedence: UpsertPrecedence
    ) -> DataFrame:
        """Select the highest-precedence row for each key.

        `_FILE` is the file of the key's stored row, and `_IS_FRESH` flags new or changed rows.
        """
        value_cols = [name for name in self.schema.names if name not in key]
        row = struct(*value_cols)
        is_stored = isnotnull(_FILE)
        resolved = candidates.groupBy(*key).agg(
            max_by(row, precedence.rank(is_stored)).alias("_winner"),
            first(when(is_stored, row), ignorenulls=True).alias("_stored"),
            F.max(_FILE).alias(_FILE),
        )
        is_changed = ~col("_winner").eqNullSafe(col("_stored"))
        update_exprs = {
            name: when(is_changed & is_stored, lit(value)).otherwise(col(name))
            for name, value in precedence.on_update.items()
        }
        flattened = resolved.select("*", "_winner.*").withColumns(
            update_exprs | {_IS_FRESH: is_changed}
        )
        return flattened.select(*self.schema.names, _FILE, _IS_FRESH)

    def _read_with_files(self, partitions: Collection[int] | None) -> DataFrame:
        snapshot = self._current()
        return self._scan(snapshot.folders_of(partitions), snapshot.superseded_files)

    def _read_spanned(self, rows: DataFrame, column: str) -> DataFrame:
        by_partition = rows.withColumn(_PART, expr(self.layout.partition)).groupBy(
            _PART
        )
        bounds_df = by_partition.agg(
            F.min(column).alias("first"), F.max(column).alias("last")
        )
        ranges = bounds_df.toArrow().to_pylist()
        predicates = [
            col(column).between(bounds["first"], bounds["last"]) for bounds in ranges
        ]
        stored = self._read_with_files({bounds[_PART] for bounds in ranges})
        return stored.filter(reduce(or_, predicates, lit(False)))

    def _read_matching(self, rows: DataFrame, key: Sequence[str]) -> DataFrame:
        if not self.partitions():
            return self._scan([])
        keys = materialize(rows.select(*key).distinct())
        return joins.join_lookup(
            self._read_spanned(keys.rows, key[0]), keys, key, "left_semi"
        )

    def _scan(
        self, relative_paths: Sequence[str], skipped_files: Collection[str] = ()
    ) -> DataFrame:
        """Read the given folders or files, adding each row's source file as `_FILE`."""
        if not relative_paths:
            schema = build_schema(self.schema, **{_FILE: StringType()})
            return self.spark.createDataFrame([], schema).limit(0)
        paths = [f"{self.path}/{name}" for name in relative_paths]
        rows = self.spark.read.schema(self.schema).parquet(
            *paths, recursiveFileLookup=True
        )
        source_file = substring_index("_metadata.file_path", "/", -4)
        return rows.withColumn(_FILE, source_file).filter(
            ~col(_FILE).isin(*skipped_files)
        )

    def _commit(
        self,
        rows: DataFrame,
        dropped_folders: Collection[str],
        dropped_files: Collection[str],
        batch_id: int | None,
        is_repartitioned: bool = False,
    ) -> None:
        snapshot = self._current()
        if snapshot.has_applied(batch_id):
            return
        dropped = set(dropped_folders)
        added = self._write(rows, is_repartitioned)
        new_small_folders = [
            name for _, name in added if self._file(name).n_bytes() < SMALL_FOLDER_BYTES
        ]
        superseded = [
            file
            for file in [*snapshot.superseded_files, *dropped_files]
            if _get_parent_dir(file) not in dropped and self._file(file).exists()
        ]
        next_snapshot = _Snapshot(
            snapshot.partitioning,
            snapshot.version + 1,
            snapshot.last_batch if batch_id is None else batch_id,
            [entry for entry in snapshot.folders if entry[1] not in dropped] + added,
            [name for name in snapshot.small_folders if name not in dropped]
            + new_small_folders,
            superseded,
        )
        temp_file = self._file(f"snapshots/{uuid4().hex}.draft")
        temp_file.write_text(json.dumps(asdict(next_snapshot)))
        temp_file.rename(self._snapshot_file(next_snapshot.version))

    def _write(self, rows: DataFrame, is_repartitioned: bool) -> list[tuple[int, str]]:
        commit_dir = f"data/{uuid4().hex}"
        layout = self.layout
        rows = rows.select(*self.schema.names, expr(layout.partition).alias(_PART))
        if layout != PartitionLayout():
            if not is_repartitioned:
                # Rebalance to write few files per cluster while splitting large ones across tasks.
                clustered = rows.withColumn("_cluster", expr(layout.cluster or _PART))
                rows = clustered.hint("rebalance", "_cluster").drop("_cluster")
            rows = rows.sortWithinPartitions(_PART, *layout.sort_by)
        writer = rows.write.option("maxRecordsPerFile", ROWS_PER_FILE)
        writer.parquet(f"{self.path}/{commit_dir}", partitionBy=_PART)
        folders = self._partition_folders(commit_dir)
        self._own_folders.update(name for _, name in folders)
        return folders

    def _partition_folders(self, commit_dir: str) -> list[tuple[int, str]]:
        return [
            (int(name.removeprefix(f"{_PART}=")), f"{commit_dir}/{name}")
            for name in self._file(commit_dir).children()
            if name.startswith(f"{_PART}=")
        ]

    def _current(self) -> _Snapshot:
        version = self._latest_version()
        if version == 0:
            return _Snapshot(self.layout.partition)
        snapshot = _Snapshot(**json.loads(self._snapshot_file(version).read_text()))
        if snapshot.partitioning != self.layout.partition:
            raise InputError(
                f"The table at {self.path} is partitioned by {snapshot.partitioning}"
            )
        return snapshot

    def _latest_version(self) -> int:
        """Binary search the consecutive versions for the latest, without listing all snapshots."""
        upper_bound = 1
        while self._snapshot_file(upper_bound).exists():
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound),
            True,
            key=lambda v: not self._snapshot_file(v).exists(),
        )

    def _snapshot_file(self, version: int) -> SharedPath:
        return self._file(f"snapshots/{version:012d}.json")

    def _file(self, name: str) -> SharedPath:
        return SharedPath(self.spark, f"{self.path}/{name}")


def _deduplicate_hot_keys(
    changes: DataFrame, key: Sequence[str], precedence: UpsertPrecedence
) -> DataFrame:
    """Deduplicate the hot keys in `changes`, keeping the highest-precedence row for each."""
    top_row = max_by(struct(*changes.columns), precedence.rank(lit(False))).alias(
        "_best"
    )
    return joins.reduce_hot_keys(
        changes, key, lambda df: df.groupBy(*key).agg(top_row).select("_best.*")
    )


def _get_parent_dir(file: str) -> str:
    return file.rpartition("/")[0]
