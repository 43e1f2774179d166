"""A Parquet table that commits its rows, rejects and load cursors atomically.

Plain Parquet has no transactions, so every write goes to a new folder and then adds one small
numbered commit file, which lists the table's folders and stores its cursors. Readers use the latest
commit. A run that fails before committing leaves the table unchanged and is safe to retry.

Upserts are merge-on-read: only the incoming rows are written, as a patch that supersedes older rows
with the same key. Similarly, a reject with a null reason is a tombstone for older rejects with its key.
A table supports one writer at a time, and data files are never deleted; see `Table.unused_folders`.
"""

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import partial, reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, expr, regexp_extract, struct

from tillhouse.operators.constraints import Rule, enforce_rules
from tillhouse.operators.dedupe import keep_last
from tillhouse.operators.merge import build_key_filter, new_keys, upsert
from tillhouse.operators.sieve import Sieve
from tillhouse.session import create_empty_df, limit, struct_type, run_concurrently
from tillhouse.storage import files

# At this folder count, similarly sized folders are compacted before the next append or upsert.
MAX_FOLDERS = 32

Cursors = Mapping[str, Mapping]

# Takes (existing rows, new rows) and returns the existing rows that the write retains.
_RetainedRowsFn = Callable[[DataFrame, DataFrame], DataFrame]


class ConcurrentWriteError(RuntimeError):
    """Another writer committed after this table was opened."""


@dataclass(frozen=True)
class TableSpec:
    """A table's path relative to the warehouse root, and its schema, keys, constraints and partitioning."""

    name: str
    schema: str
    key: tuple[str, ...]
    rules: tuple[Rule, ...] = ()
    reject_schema: str | None = None
    partition_by: tuple[str, ...] = ()
    reject_key: tuple[str, ...] = ()


@dataclass(frozen=True)
class Commit:
    """Metadata for one table version. Folders map to their row counts and are listed oldest first."""

    version: int = -1
    base: dict[str, int] = field(default_factory=dict)
    patches: dict[str, int] = field(default_factory=dict)
    rejects: dict[str, int] = field(default_factory=dict)
    added: dict[str, int] = field(default_factory=dict)
    cursors: dict[str, Mapping] = field(default_factory=dict)
    last_id: int = 0
    has_retired: bool = False


@dataclass(frozen=True)
class WriteResult:
    rows: int = 0
    rejects: int = 0


@dataclass(frozen=True)
class _Output:
    folders: dict[str, int] = field(default_factory=dict)
    first_id: int = 0
    last_id: int = 0
    retired: int = 0


class Table:
    """A snapshot of a table taken when it was opened, plus any writes made through this instance.

    `before_commit` is called with the table's name after its data is written and before the commit.
    Raising from it aborts the write, which is how a lost lock or a recovery test stops a load.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        spec: TableSpec,
        before_commit: Callable[[str], None] | None = None,
    ):
        self.spark = spark
        self.spec = spec
        self.path = f"{root}/{spec.name}"
        self._before_commit = before_commit
        commit_count = self._count_commits()
        self._head = self._commit_at(commit_count - 1) if commit_count else Commit()

    @property
    def version(self) -> int:
        """The number of writes committed so far."""
        return max(self._head.version, 0)

    @property
    def columns(self) -> list[str]:
        return struct_type(self.spec.schema).fieldNames()

    @property
    def cursors(self) -> Cursors:
        """The last committed cursor of each load, by workflow key."""
        return self._head.cursors

    @property
    def last_id(self) -> int:
        """The highest value ever stored in the `id` column, but at least 0."""
        return self._head.last_id

    @property
    def is_large(self) -> bool:
        """Whether filtering the table by a small batch's keys is cheaper than shuffling it."""
        return self.dwarfs(0)

    def dwarfs(self, size: int) -> bool:
        """Return whether filtering the table by the keys of `size` rows is cheaper than shuffling it."""
        threshold = max(
            limit(self.spark, "rowsToShuffle"),
            size * limit(self.spark, "timesIncrement"),
        )
        return _total_row_count(self._head.base | self._head.patches) > threshold

    def read(self) -> DataFrame:
        head, key = self._head, self.spec.key
        base_df = self._scan(head.base, self.spec.schema)
        prefilter = Sieve()
        if not head.patches:
            return base_df
        if _total_row_count(head.base) > limit(self.spark, "rowsToSift"):
            prefilter = Sieve.of(
                self._scan(head.patches, self.spec.schema).select(*key),
                _total_row_count(head.patches),
            )
        return prefilter.apply(
            lambda df: upsert(df, self._latest(head.patches), key), base_df
        )

    def read_for(
        self, batch_df: DataFrame, join_keys: Sequence[str], size: int = 0
    ) -> DataFrame:
        """Return a superset of the rows that match `batch_df` on `join_keys`.

        `batch_df` is evaluated only if the table is large relative to its row count, `size`; see `dwarfs`.
        """
        head = self._head
        if not self.dwarfs(size):
            return self.read()
        key_filter = build_key_filter(batch_df, join_keys)
        patches_df = self._latest(head.patches)
        # A patch may have changed a non-key join column, and must still supersede the old row.
        patches_df = (
            key_filter(patches_df)
            if set(join_keys) <= set(self.spec.key)
            else patches_df
        )
        return upsert(
            key_filter(self._scan(head.base, self.spec.schema)),
            patches_df,
            self.spec.key,
        )

    def changes(self, since: int) -> DataFrame:
        """Return the latest state of each row written after version `since`, without scanning older files."""
        return self._latest(self._added(since))

    def count_changes(self, since: int) -> int:
        added_folders = self._added(since)
        return (
            _total_row_count(added_folders)
            if len(added_folders) <= 1
            else self._latest(added_folders).count()
        )

    def rejects(self) -> DataFrame:
        """Return the rejected rows that have no later tombstone."""
        return self._unretired(self._head.rejects)

    def rejects_for(self, batch_df: DataFrame, join_keys: Sequence[str]) -> DataFrame:
        """Return a superset of the active rejects that match `batch_df` on `join_keys`."""
        should_filter = _total_row_count(self._head.rejects) > limit(
            self.spark, "rowsToShuffle"
        )
        return (
            self._unretired(self._head.rejects, build_key_filter(batch_df, join_keys))
            if should_filter
            else self.rejects()
        )

    def count(self) -> int:
        return (
            self.read().count()
            if self._head.patches
            else _total_row_count(self._head.base)
        )

    def create(self) -> None:
        """Create an empty table if it doesn't exist."""
        if self._head.version < 0:
            self._publish(self._head)

    def save_cursors(self, cursors: Cursors) -> None:
        """Commit the cursors of a run that had no rows to write."""
        self._commit(self._head, _Output(), _Output(), cursors)

    def append(
        self,
        df: DataFrame,
        cursors: Cursors | None = None,
        rejects: DataFrame | None = None,
        forget_rejects: bool = False,
        retired: DataFrame | None = None,
    ) -> WriteResult:
        """Append rows whose keys are not yet in the table.

        `rejects` replace all existing rejects if `forget_rejects` is set, otherwise only those whose
        reject key is in `retired`.
        """
        self._compact_if_fragmented()
        if retired is not None:
            rejects = rejects.unionByName(
                retired.select(*self.spec.reject_key), allowMissingColumns=True
            )
        output, reject_output = self._write(
            df, rejects, staying=lambda existing_df, _: existing_df
        )
        head = replace(self._head, rejects={}) if forget_rejects else self._head
        return self._commit(
            replace(head, base=head.base | output.folders),
            output,
            reject_output,
            cursors,
        )

    def upsert(
        self,
        df: DataFrame,
        cursors: Cursors | None = None,
        rejects: DataFrame | None = None,
    ) -> WriteResult:
        """Insert or update rows by the table's key, which must be unique in `df`."""
        self._compact_if_fragmented()
        output, reject_output = self._write(
            df, rejects, staying=partial(new_keys, key=self.spec.key)
        )
        head = self._head
        # A key's id never changes, so if every incoming id exceeds the stored maximum, all rows are inserts.
        is_insert_only = (
            not (head.base or head.patches) or output.first_id > head.last_id
        )
        if is_insert_only:
            return self._commit(
                replace(head, base=head.base | output.folders),
                output,
                reject_output,
                cursors,
            )
        return self._commit(
            replace(head, patches=head.patches | output.folders),
            output,
            reject_output,
            cursors,
        )

    def overwrite(
        self,
        df: DataFrame,
        cursors: Cursors | None = None,
        rejects: DataFrame | None = None,
    ) -> WriteResult:
        """Replace all rows and rejects."""
        output, reject_output = self._write(df, rejects)
        return self._commit(
            replace(self._head, base=output.folders, patches={}, rejects={}),
            output,
            reject_output,
            cursors,
        )

    def compact(self) -> None:
        """Rewrite the whole table as one folder, and its rejects as another, without changing any row."""
        head = self._head
        data_folders = head.base | head.patches
        reject_folders = head.rejects
        if len(data_folders) > 1:
            data_folders = self._write_folder(
                self._sorted(self.read()), self.spec.schema
            ).folders
        if len(reject_folders) > 1:
            reject_folders = self._write_folder(
                self.rejects().hint("rebalance"), self.spec.reject_schema
            ).folders
        self._relayout(data_folders, {}, reject_folders)

    def rewrite(self, df: DataFrame, rejects: DataFrame | None = None) -> None:
        """Replace all rows and rejects, for a correction that downstream loads shouldn't see in `changes`."""
        output, reject_output = self._write(df, rejects)
        if self._before_commit:
            self._before_commit(self.spec.name)
        self._relayout(output.folders, {}, reject_output.folders)

    def unused_folders(self) -> list[str]:
        """List the folders that this version doesn't reference: aborted writes and superseded data.

        They can be removed once no load is running and every downstream load has caught up.
        """
        referenced_folders = self._head.base | self._head.patches | self._head.rejects
        names = files.list_names(self.spark, f"{self.path}/data")
        return [
            f"{self.path}/data/{name}"
            for name in names
            if name not in referenced_folders
        ]

    def _scan(
        self, folders: Mapping[str, int], schema: str, *extra_columns: Column
    ) -> DataFrame:
        if not folders:
            return create_empty_df(self.spark, schema)
        paths = [f"{self.path}/data/{folder}" for folder in folders]
        # Partition discovery supports only one root folder per scan.
        path_groups = (
            [[path] for path in paths] if self._partitions(schema) else [paths]
        )
        scans = [
            self.spark.read.schema(schema).parquet(*group).select("*", *extra_columns)
            for group in path_groups
        ]
        return reduce(DataFrame.unionByName, scans)

    def _partitions(self, schema: str) -> tuple[str, ...]:
        return self.spec.partition_by if schema == self.spec.schema else ()

    def _added(self, since: int) -> dict[str, int]:
        commits = [
            self._commit_at(version)
            for version in range(since + 1, self._head.version + 1)
        ]
        return {
            folder: row_count
            for commit in commits
            for folder, row_count in commit.added.items()
        }

    def _latest(self, folders: Mapping[str, int]) -> DataFrame:
        if len(folders) <= 1:
            return self._scan(folders, self.spec.schema)
        versioned_df = self._scan(folders, self.spec.schema, _folder_version_column())
        return keep_last(versioned_df, self.spec.key, ["_version"]).drop("_version")

    def _unretired(
        self, folders: Mapping[str, int], key_filter: Callable = lambda df: df
    ) -> DataFrame:
        if not (folders and self._head.has_retired):
            return key_filter(self._scan(folders, self.spec.reject_schema))
        entries_df = self._scan(
            folders, self.spec.reject_schema, _folder_version_column()
        )
        key = struct(*self.spec.reject_key)
        tombstones_df = entries_df.where("reason IS NULL").select(
            key.alias("_key"), col("_version").alias("_retired")
        )
        is_superseded = (key == col("_key")) & (col("_version") < col("_retired"))
        return (
            key_filter(entries_df.where("reason IS NOT NULL"))
            .join(tombstones_df, is_superseded, "left_anti")
            .drop("_version")
        )

    def _compact_if_fragmented(self) -> None:
        """Run a minor compaction once the table reaches `MAX_FOLDERS`.

        The oldest base folder holds most of the data, so only `compact` rewrites it.
        """
        head, schema = self._head, self.spec.schema
        if len(head.base | head.patches | head.rejects) < MAX_FOLDERS:
            return
        oldest_base = dict(list(head.base.items())[:1])
        recent_base = dict(list(head.base.items())[1:])
        self._relayout(
            oldest_base
            | self._merge_run(
                recent_base,
                schema,
                lambda folders: self._sorted(self._scan(folders, schema)),
            ),
            self._merge_run(
                head.patches,
                schema,
                lambda folders: self._sorted(self._latest(folders)),
            ),
            self._merge_run(
                head.rejects, self.spec.reject_schema, self._merged_rejects
            ),
        )

    def _merge_run(
        self,
        folders: dict[str, int],
        schema: str,
        merge_fn: Callable[[dict], DataFrame],
    ) -> dict[str, int]:
        """Merge the longest contiguous range of folders in which none holds more than half the rows.

        A row's folder at least doubles in size with each rewrite, so write amplification is logarithmic.
        """
        entries = list(folders.items())
        row_counts = list(folders.values())
        spans = [
            slice(*bounds) for bounds in combinations(range(len(row_counts) + 1), 2)
        ]
        balanced_spans = [
            span for span in spans if 2 * max(row_counts[span]) <= sum(row_counts[span])
        ]
        if not balanced_spans:
            return folders
        span = max(balanced_spans, key=lambda span: span.stop - span.start)
        latest_version = int(entries[span.stop - 1][0].partition("-")[0])
        entries[span] = self._write_folder(
            merge_fn(dict(entries[span])), schema, latest_version
        ).folders.items()
        return dict(entries)

    def _merged_rejects(self, folders: dict[str, int]) -> DataFrame:
        rejects_df = self._unretired(folders)
        if self._head.has_retired and next(iter(self._head.rejects)) not in folders:
            rejects_df = rejects_df.unionByName(
                self._scan(folders, self.spec.reject_schema).where("reason IS NULL")
            )
        return rejects_df.hint("rebalance")

    def _sorted(self, df: DataFrame) -> DataFrame:
        """Sort by partition columns and key, so that key range scans can skip files."""
        return df.orderBy(*self.spec.partition_by, *self.spec.key)

    def _relayout(
        self, base: dict[str, int], patches: dict[str, int], rejects: dict[str, int]
    ) -> None:
        if (base, patches, rejects) != (
            self._head.base,
            self._head.patches,
            self._head.rejects,
        ):
            self._publish(
                replace(
                    self._head, base=base, patches=patches, rejects=rejects, added={}
                )
            )

    def _write(
        self,
        df: DataFrame,
        rejects: DataFrame | None,
        staying: _RetainedRowsFn | None = None,
    ) -> list[_Output]:
        def write_rows() -> _Output:
            output = self._write_folder(df, self.spec.schema)
            if output.folders and self.spec.rules:
                self._enforce_rules(
                    self._scan(output.folders, self.spec.schema), staying
                )
            return output

        if rejects is None:
            return [write_rows(), _Output()]
        return run_concurrently(
            self.spark,
            write_rows,
            lambda: self._write_folder(rejects, self.spec.reject_schema),
        )

    def _enforce_rules(
        self, new_df: DataFrame, staying: _RetainedRowsFn | None
    ) -> None:
        """Validate new rows. Uniqueness checks also include the retained rows that may share their values."""
        unique_rules = [
            rule for rule in self.spec.rules if rule.kind == "unique" and staying
        ]
        other_rules = [rule for rule in self.spec.rules if rule not in unique_rules]
        for rule in unique_rules:
            enforce_rules(
                new_df.unionByName(
                    staying(self.read_for(new_df, [rule.column]), new_df)
                ),
                [rule, *other_rules],
                self.spec.name,
            )
        if not unique_rules:
            enforce_rules(new_df, other_rules, self.spec.name)

    def _write_folder(
        self, df: DataFrame, schema: str, version: int | None = None
    ) -> _Output:
        target_schema = struct_type(schema)
        metric_exprs = ["count(1) AS rows"]
        if "id" in target_schema.names:
            metric_exprs += ["min(id) AS first_id", "max(id) AS last_id"]
        if self.spec.reject_key and schema == self.spec.reject_schema:
            metric_exprs += ["count_if(reason IS NULL) AS retired"]
        observation = Observation()
        folder = f"{version or self.version + 1:08d}-{uuid.uuid4().hex[:12]}"
        writer = (
            df.select(target_schema.names)
            .to(target_schema)
            .observe(observation, *map(expr, metric_exprs))
            .write
        )
        writer.partitionBy(*self._partitions(schema)).parquet(
            f"{self.path}/data/{folder}", compression="zstd"
        )
        metrics = {name: value or 0 for name, value in observation.get.items()}
        row_count = metrics.pop("rows")
        return _Output({folder: row_count}, **metrics) if row_count else _Output()

    def _commit(
        self,
        layout: Commit,
        output: _Output,
        reject_output: _Output,
        cursors: Cursors | None,
    ) -> WriteResult:
        if self._before_commit:
            self._before_commit(self.spec.name)
        self.create()
        self._publish(
            replace(
                layout,
                added=output.folders,
                rejects=layout.rejects | reject_output.folders,
                cursors={**layout.cursors, **(cursors or {})},
                last_id=max(layout.last_id, output.last_id),
                has_retired=layout.has_retired or reject_output.retired > 0,
            )
        )
        return WriteResult(
            _total_row_count(output.folders),
            _total_row_count(reject_output.folders) - reject_output.retired,
        )

    def _publish(self, commit: Commit) -> None:
        commit = replace(commit, version=self._head.version + 1)
        commit_json = json.dumps(
            {"schema": self.spec.schema, "commit": asdict(commit)}, indent=1
        )
        try:
            files.write_text_atomically(
                self.spark,
                commit_json,
                f"{self.path}/.{uuid.uuid4().hex}",
                self._commit_path(commit.version),
            )
        except FileExistsError as exc:
            raise ConcurrentWriteError(
                f"{self.path} was changed by another writer"
            ) from exc
        self._head = commit

    def _count_commits(self) -> int:
        """Count commits by exponential search instead of listing them, which works because versions have no gaps."""

        def is_missing(version: int) -> bool:
            return not files.exists(self.spark, self._commit_path(version))

        existing_version, missing_version = -1, 0
        while not is_missing(missing_version):
            existing_version = missing_version
            missing_version = 2 * missing_version + 2
        return bisect_left(
            range(missing_version), True, existing_version + 1, key=is_missing
        )

    def _commit_at(self, version: int) -> Commit:
        metadata = json.loads(files.read_text(self.spark, self._commit_path(version)))
        if missing_columns := set(self.columns) - set(
            struct_type(metadata["schema"]).names
        ):
            raise ValueError(
                f"{self.path} was written without {', '.join(sorted(missing_columns))}; load it anew."
            )
        return Commit(**metadata["commit"])

    def _commit_path(self, version: int) -> str:
        return f"{self.path}/commits/{version:08d}.json"


def _folder_version_column() -> Column:
    return (
        regexp_extract("_metadata.file_path", r".*/data/(\d+)-", 1)
        .cast("int")
        .alias("_version")
    )


def _total_row_count(folders: Mapping[str, int]) -> int:
    return sum(folders.values())
