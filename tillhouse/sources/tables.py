"""Parquet tables that append one ``run=<label>`` partition per run.

Each partition is staged under a hidden name, renamed when complete and immutable afterwards.
Writes are therefore atomic (readers see all of a run or none of it), idempotent (a rerun finds its
partition and skips the write) and incremental (a run writes only its changes). Compaction merges
runs into sorted partitions that supersede the originals.

Labels sort in run order. ``after`` (exclusive) and ``until`` (inclusive) select a range of runs
by label; None leaves that end unbounded.
"""

from collections.abc import Callable, Mapping, Sequence
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.operators.latest import latest_per_key
from tillhouse.operators.narrowing import narrowed, build_key_filter
from tillhouse.operators.upsert import (
    CHANGE_COLUMN,
    INSERT,
    UPDATE,
    apply_updates,
    compute_upsert_changes,
)
from tillhouse.sources import files
from tillhouse.sources.literals import empty_dataframe
from tillhouse.sources.partitions import (
    Partition,
    select_covering_partitions,
    select_partitions_to_merge,
)
from tillhouse.sources.runs import Run

RUN_COLUMN = "run"

# Each file is sorted by a single task, and its rows take roughly ten times their on-disk size in memory.
_MERGED_FILE_BYTES = 32 << 20
# Keep pages small, since a lookup in a sorted partition reads at least one page per key.
_MERGED_PAGE_ROWS = 2000


class Table:
    """An append-only table of immutable rows, partitioned by run.

    Args:
        order: Lookup columns, used as the sort key during compaction.

    Attributes:
        write_options: Parquet options applied to subsequent writes.
    """

    # Subpartition columns within each run's partition.
    _subfolders: tuple[str, ...] = ()

    def __init__(
        self, spark: SparkSession, path: str, schema_ddl: str, order: Sequence[str] = ()
    ):
        self.spark = spark
        self.path = path
        self.order = list(order)
        self.write_options: Mapping[str, str] = {}
        self._columns = schema_ddl

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    @cached_property
    def schema(self) -> StructType:
        return StructType.fromDDL(self._columns)

    def labels(self, after: str | None = None, until: str | None = None) -> list[str]:
        """Return the stored run labels in order. A compacted partition contributes only its last label."""
        labels = sorted({part.last for part in self._partitions()})
        return [
            label
            for label in labels
            if (after is None or label > after) and (until is None or label <= until)
        ]

    def label_before(self, label: str | None) -> str | None:
        """Return the latest stored run label before ``label``, if any."""
        return max(
            (
                candidate
                for candidate in self.labels()
                if label is not None and candidate < label
            ),
            default=None,
        )

    def run_count(self, until: str | None = None) -> int:
        """Count the runs that have written to this table, including compacted ones."""
        return sum(
            part.runs
            for part in select_covering_partitions(self._partitions(), until=until)
        )

    def has(self, label: str) -> bool:
        return any(part.holds(label) for part in self._partitions())

    def write(self, label: str, df: DataFrame) -> None:
        """Write a run's rows unless that run is already stored. Columns are matched by name."""
        if not self.has(label):
            self._store(label, self._typed(df, *self._subfolders))

    def written(self, labels: Sequence[str] | None = None) -> DataFrame:
        """Read the rows written by the given runs (all by default), with the run label in the ``run`` column."""
        labels = self._between(None, None) if labels is None else labels
        return self._scan(
            [self._folder(label) for label in labels], [RUN_COLUMN, *self._subfolders]
        )

    def written_since(self, after: str | None, until: str | None = None) -> DataFrame:
        """Like ``written``, for the runs in ``(after, until]``."""
        return self.written(self._between(after, until))

    def read(self, until: str | None = None) -> DataFrame:
        """Read the table's current state, or its state as of run ``until``."""
        return self.written_since(None, until).drop(RUN_COLUMN)

    def read_stream(self) -> DataFrame:
        """Stream each row once, with its run label in ``run``. Only valid for tables that are never compacted."""
        files.make_folder(self.spark, self.path)
        stream_df = self.spark.readStream.schema(self.schema).parquet(
            self.path, recursiveFileLookup=True
        )
        folder_expr = (
            "substring_index(substring_index(_metadata.file_path, '/', -2), '/', 1)"
        )
        return stream_df.selectExpr(
            "*", f"substring_index({folder_expr}, '=', -1) AS {RUN_COLUMN}"
        )

    def in_storage(self) -> DataFrame:
        """Read the rows of all data files, including replaced rows and superseded partitions."""
        return self.written([part.name for part in self._partitions()])

    def compact(
        self, until: str | None = None, after: str | None = None, thorough: bool = False
    ) -> None:
        """Compact the recent runs in ``(after, until]`` into one sorted partition, skipping larger, older partitions.

        Args:
            thorough: Also compact the older partitions if they may contain replaced rows.
        """
        to_merge = candidates = select_covering_partitions(
            self._partitions(), after, until
        )
        if not (thorough and self._replaces_rows([part.name for part in to_merge[1:]])):
            to_merge = select_partitions_to_merge(
                to_merge,
                [
                    files.folder_size_bytes(self.spark, self._folder(part.name))
                    for part in to_merge
                ],
            )
        if not to_merge:
            return
        partition_names = [part.name for part in to_merge]
        df = self.written(partition_names)
        num_tasks = self._merge_tasks(
            partition_names, leaves_older=len(to_merge) < len(candidates)
        )
        # Range partitioning colocates all changes for a key, so merging and sorting share one shuffle.
        df = (
            df.repartitionByRange(num_tasks, *self.order)
            if self.order
            else df.coalesce(num_tasks)
        )
        df = self._typed(self._merged(df, len(partition_names)), *self._subfolders)
        if self.order:
            df = df.sortWithinPartitions(*self._subfolders, *self.order)
        self._store(
            Partition.merging(to_merge).name,
            df,
            {"parquet.page.row.count.limit": str(_MERGED_PAGE_ROWS)},
        )

    def free_superseded(self) -> list[str]:
        """Delete the superseded partitions written by this application and return the paths of the rest.

        Readers no longer need those either, but a job only deletes data that it created.
        """
        # List stored partitions before active ones so that a concurrently published run cannot appear superseded.
        stored_names = {part.name for part in self._partitions()}
        unmanaged_paths = []
        for path in map(self._folder, sorted(stored_names - set(self._needed()))):
            if folder := files.get_managed_folder(path):
                folder.remove()
            else:
                unmanaged_paths.append(path)
        return unmanaged_paths

    def _merge_tasks(self, partition_names: Sequence[str], leaves_older: bool) -> int:
        """Return the number of compaction tasks, capped so that they write no more files than they read."""
        total_bytes = sum(
            files.folder_size_bytes(self.spark, self._folder(name))
            for name in partition_names
        )
        max_tasks = len(self.written(partition_names).inputFiles())
        if leaves_older and self._subfolders and self._replaces_rows(partition_names):
            # Updates to rows in older partitions remain updates and need a second file per task.
            max_tasks //= 2
        return max(min(total_bytes // _MERGED_FILE_BYTES + 1, max_tasks), 1)

    def _needed(self) -> list[str]:
        """Return the names of the active (not superseded) partitions."""
        return self._between(None, None)

    def _replaces_rows(self, partition_names: Sequence[str]) -> bool:
        """Return whether these partitions may replace rows in earlier partitions."""
        return False

    def _merged(self, df: DataFrame, num_partitions: int) -> DataFrame:
        """Merge rows from ``num_partitions`` partitions into the equivalent output of a single run."""
        return df

    def _typed(self, df: DataFrame, *extra_columns: str) -> DataFrame:
        cast_exprs = [
            f"CAST({field.name} AS {field.dataType.simpleString()}) AS {field.name}"
            for field in self.schema
        ]
        return df.selectExpr(*cast_exprs, *extra_columns)

    def _store(
        self,
        partition_name: str,
        df: DataFrame,
        options: dict[str, str] | None = None,
        below: str = "",
    ) -> None:
        staging_folder = files.ManagedFolder(
            self.spark, self.path, files.STAGING_PREFIX
        )
        partition_columns = None if below else list(self._subfolders) or None
        writer = df.write.options(**self.write_options).options(**options or {})
        writer.parquet(f"{staging_folder.path}/{below}", partitionBy=partition_columns)
        staging_folder.publish(self._folder(partition_name))

    def _scan(
        self, paths: Sequence[str], partition_columns: Sequence[str] = ()
    ) -> DataFrame:
        schema_ddl = ", ".join(
            [self._columns, *[f"{name} string" for name in partition_columns]]
        )
        if not paths:
            return empty_dataframe(self.spark, StructType.fromDDL(schema_ddl))
        reader = self.spark.read.schema(schema_ddl)
        return (
            reader.option("basePath", self.path) if partition_columns else reader
        ).parquet(*paths)

    def _folder(self, partition_name: str) -> str:
        return f"{self.path}/{RUN_COLUMN}={partition_name}"

    def _partitions(self) -> list[Partition]:
        names = files.list_names(self.spark, self.path)
        return [
            Partition.named(name.removeprefix(f"{RUN_COLUMN}="))
            for name in names
            if name.startswith(f"{RUN_COLUMN}=")
        ]

    def _between(self, after: str | None, until: str | None) -> list[str]:
        return [
            part.name
            for part in select_covering_partitions(self._partitions(), after, until)
        ]


class StateTable(Table):
    """A table to which each run writes a full snapshot."""

    def read(self, until: str | None = None) -> DataFrame:
        return self.written(self.labels(until=until)[-1:]).drop(RUN_COLUMN)

    def before(self, label: str) -> DataFrame:
        """Read the snapshot preceding run ``label``, so that a rerun starts from the same state."""
        return self.read(self.label_before(label) or "")

    def _needed(self) -> list[str]:
        return self.labels()[-2:]


class DatedTable(Table):
    """A table with one full snapshot per date. A later run for the same date supersedes the earlier one."""

    def publish(self, run_date: date, df: DataFrame) -> None:
        """Write ``df`` as the snapshot for ``run_date``, using the table's next run number."""
        last_run_number = max(
            (Run.from_label(label).number for label in self.labels()), default=0
        )
        self.write(Run(last_run_number + 1, run_date).label, df)
        self.free_superseded()

    def days(self) -> list[date]:
        """Return the snapshot dates in ascending order."""
        return sorted(self._newest())

    def read(self, until: str | None = None) -> DataFrame:
        """Read the latest snapshot for every date."""
        return self.written(list(self._newest(until).values())).drop(RUN_COLUMN)

    def on(self, run_date: date) -> DataFrame:
        """Read the snapshot for ``run_date``, or return an empty DataFrame if there is none."""
        label = self._newest().get(run_date)
        return self.written([label] if label else []).drop(RUN_COLUMN)

    def latest(self) -> DataFrame:
        """Read the snapshot for the most recent available date."""
        return self.on(max(self._newest(), default=date.min))

    def _needed(self) -> list[str]:
        return list(self._newest().values())

    def _newest(self, until: str | None = None) -> dict[date, str]:
        return {Run.from_label(label).day: label for label in self.labels(until=until)}


class LatestTable(Table):
    """A last-write-wins table with one row per key. Runs append full rows without reading the table."""

    def __init__(
        self, spark: SparkSession, path: str, schema_ddl: str, key: Sequence[str]
    ):
        super().__init__(spark, path, schema_ddl, order=key)
        self.key = list(key)

    def read(
        self, until: str | None = None, near: Sequence[DataFrame] = ()
    ) -> DataFrame:
        """Read the latest row per key. ``near`` prefilters by key column values; non-matching rows may remain."""
        partition_names = self._between(None, until)
        return self._merged(
            narrowed(self.written(partition_names), *near), len(partition_names)
        ).drop(RUN_COLUMN)

    def _replaces_rows(self, partition_names: Sequence[str]) -> bool:
        return bool(partition_names)

    def _merged(self, df: DataFrame, num_partitions: int) -> DataFrame:
        return latest_per_key(df, self.key, [RUN_COLUMN]) if num_partitions > 1 else df


class KeyedTable(Table):
    """A table with one row per key, whose ``updatable`` columns can be changed by later runs.

    Each run stores inserts and updates in separate subpartitions (see ``tillhouse.operators.upsert``).
    Keys and other immutable columns can therefore be read with a plain scan, and downstream stages can
    find new rows without a diff. Updates must include the ``order`` columns, which default to the key.
    """

    _subfolders = (CHANGE_COLUMN,)

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema_ddl: str,
        key: Sequence[str],
        updatable: Sequence[str],
        order: Sequence[str] = (),
    ):
        super().__init__(spark, path, schema_ddl, order or key)
        self.key = list(key)
        self.updatable = list(updatable)

    def read(
        self,
        until: str | None = None,
        after: str | None = None,
        near: Sequence[DataFrame] = (),
    ) -> DataFrame:
        """Read the table's current state, or its state as of run ``until``.

        Args:
            after: Only include keys inserted after this run.
            near: Values of key or ``order`` columns to prefilter by. Non-matching rows may remain.
        """
        partition_names = self._between(after, until)
        inserts_df = self._of_kind(INSERT, partition_names)
        key_filter = build_key_filter(inserts_df, *near)
        return self._with_updates(
            key_filter(inserts_df), partition_names[1:], key_filter
        )

    def inserted(self, until: str | None = None, after: str | None = None) -> DataFrame:
        """Read the inserted rows without applying updates. Only the ``updatable`` columns may be stale."""
        return self._of_kind(INSERT, self._between(after, until))

    def never_updated(
        self, until: str | None = None, after: str | None = None
    ) -> DataFrame:
        """Read the rows that have not been updated since they were inserted or compacted."""
        partition_names = self._between(after, until)
        inserts_df = self._of_kind(INSERT, partition_names)
        if len(partition_names) < 2:
            return inserts_df
        # Include the sort columns in the join so that filters on them are also pushed down to the updates scan.
        join_keys = list(dict.fromkeys([*self.key, *self.order]))
        return inserts_df.join(
            self._of_kind(UPDATE, partition_names[1:]), join_keys, "left_anti"
        ).select(*inserts_df.columns)

    def last_updates(
        self, until: str | None = None, after: str | None = None
    ) -> DataFrame:
        """Return the key and latest ``updatable`` values of each row updated in ``(after, until]``."""
        return self._last_updates(self._between(after, until))

    def has_folded_updates(self, until: str | None = None) -> bool:
        """Return whether compaction may have collapsed multiple updates into a single stored update."""
        return self._replaces_rows(
            [
                part.name
                for part in select_covering_partitions(self._partitions(), until=until)
                if part.runs > 1
            ]
        )

    def with_updates(self, df: DataFrame, until: str, after: str) -> DataFrame:
        """Apply the updates in ``(after, until]`` to ``df``, a subset of the table's rows."""
        return self._with_updates(df, self._between(after, until))

    def changes(self, until: str | None = None, after: str | None = None) -> DataFrame:
        """Return the net change per key in ``(after, until]``: the full row if inserted, otherwise its latest update."""
        if after is None:
            return self.read(until)
        partition_names = self._between(after, until)
        return self._merged(self.written(partition_names), len(partition_names)).drop(
            RUN_COLUMN, CHANGE_COLUMN
        )

    def insert(self, label: str, df: DataFrame) -> None:
        """Write a run's rows as inserts. All keys must be new."""
        if not self.has(label):
            self._store(label, self._typed(df), below=f"{CHANGE_COLUMN}={INSERT}")

    def upsert(
        self, label: str, source_df: DataFrame, origin: DataFrame | None = None
    ) -> None:
        """Insert new keys from ``source_df`` and update existing ones, reading only the table's key columns.

        Args:
            origin: A DataFrame that contains all keys of ``source_df`` and is cheaper to read.
        """
        if self.has(label):
            return
        if self.label_before(label) is None:
            self.insert(label, source_df)
            return
        source_keys_df = (source_df if origin is None else origin).select(*self.key)
        existing_keys_df = narrowed(
            self.inserted(label).select(*self.key), source_keys_df
        )
        self.write(
            label,
            compute_upsert_changes(
                source_df,
                existing_keys_df,
                self.key,
                self.updatable,
                keep_unchanged=True,
            ),
        )

    def _replaces_rows(self, partition_names: Sequence[str]) -> bool:
        return bool(self._folders_of(UPDATE, partition_names))

    def _merged(self, df: DataFrame, num_partitions: int) -> DataFrame:
        """Merge the changes for each key. Inserted keys remain inserts because 'insert' sorts before 'update'."""
        group_keys = list(dict.fromkeys([*self.order, *self.key]))
        immutable_aggs = [
            f"max({name}) AS {name}"
            for name in self.schema.names
            if name not in (*group_keys, *self.updatable)
        ]
        return (
            self._folded(
                df,
                group_keys,
                *immutable_aggs,
                f"min({CHANGE_COLUMN}) AS {CHANGE_COLUMN}",
            )
            if num_partitions > 1
            else df
        )

    def _folders_of(
        self, change_type: str, partition_names: Sequence[str]
    ) -> list[str]:
        paths = [
            f"{self._folder(name)}/{CHANGE_COLUMN}={change_type}"
            for name in partition_names
        ]
        return [path for path in paths if files.exists(self.spark, path)]

    def _of_kind(
        self, change_type: str, partition_names: Sequence[str], with_run: bool = False
    ) -> DataFrame:
        return self._scan(
            self._folders_of(change_type, partition_names),
            [RUN_COLUMN, CHANGE_COLUMN] if with_run else [],
        )

    def _last_updates(
        self,
        partition_names: Sequence[str],
        key_filter: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        updates_df = self._of_kind(
            UPDATE, partition_names, with_run=len(partition_names) > 1
        )
        updates_df = key_filter(updates_df) if key_filter else updates_df
        return (
            self._folded(updates_df, self.key)
            if len(partition_names) > 1
            else updates_df.select(*self.key, *self.updatable)
        )

    def _with_updates(
        self,
        df: DataFrame,
        partition_names: Sequence[str],
        key_filter: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        return (
            apply_updates(
                df,
                self._last_updates(partition_names, key_filter),
                self.key,
                self.updatable,
            )
            if partition_names
            else df
        )

    def _folded(
        self, changes_df: DataFrame, group_keys: Sequence[str], *extra_aggs: str
    ) -> DataFrame:
        """Aggregate to one row per key, with the latest run's ``updatable`` values and any ``extra_aggs``."""
        latest_value_aggs = [
            f"max_by({name}, {RUN_COLUMN}) AS {name}" for name in self.updatable
        ]
        return changes_df.groupBy(*group_keys).agg(
            *map(F.expr, [*latest_value_aggs, *extra_aggs])
        )
