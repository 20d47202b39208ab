"""Versioned storage for job outputs, with atomic replace, append and upsert.

Spark's overwrite mode deletes a table before it writes the new one, so a job that fails midway
loses both. Here every write goes to a new numbered folder, which becomes visible to readers only
once it contains the commit marker::

    <root>/<table>/00000001-full/                all rows
    <root>/<table>/00000002-added/               rows with new keys
    <root>/<table>/00000003-changed/             rows upserted or deleted by key
    <root>/<table>/00000019.00000009-changed/    versions 9 onward, compacted into one

A table consists of its latest full version and all later versions. Each table has one writer at a
time. Versions from earlier runs are never deleted; ``superseded`` lists those safe to remove.
"""

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewright.plans.joins import split_join_candidates
from pricewright.plans.staging import create_scratch_dir
from pricewright.schemas import BOOLEAN, Table, columns
from pricewright.sources import csv_files
from pricewright.sources.filesystem import Folder

COMMIT_MARKER = "_COMMITTED"
# Beyond this many appends and upserts, the most recent are compacted to keep reads cheap.
MAX_CHANGE_SETS = 16

_FULL = "full"
_ADDED = "added"
_CHANGED = "changed"
_REMOVED = "_removed"
_VERSION_NAME = re.compile(
    rf"(\d{{8}})(?:\.(\d{{8}}))?-({_FULL}|{_ADDED}|{_CHANGED})(?:-(\w+))?"
)


@dataclass(frozen=True)
class _Version:
    path: str
    name: str
    number: int
    since: int
    kind: str
    tag: str | None


class Store:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._written_here: set[str] = set()

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Store":
        """Create an empty store in the shared checkpoint folder, removed on application exit."""
        return cls(spark, create_scratch_dir(spark))

    def has(self, name: str) -> bool:
        return any(self._finished(name))

    def last_tag(self, name: str) -> str | None:
        """Return the latest commit's tag, which lets a restarted job detect completed writes."""
        return next((version.tag for version in self._finished(name)), None)

    def location(self, name: str) -> str:
        """Return the path of the latest full version, which holds all of a CSV table or model."""
        return self._require(name)[0].path

    def read(self, table: Table, sparse_changes: bool = False) -> DataFrame:
        """Read the table's current snapshot. Later writes do not affect the returned DataFrame.

        Use ``sparse_changes`` for a large table where upserts affect a small fraction of the rows:
        the table is scanned twice, but only that fraction is shuffled.
        """
        versions = self._require(table.name)
        if table.file_format == "csv":
            path, schema = versions[0].path, table.schema
            if table.optional:
                schema = csv_files.read_header_schema(self.spark, path, table)
            return csv_files.read_written_csv(self.spark, path, schema)
        rows = self._scan(
            table, [version for version in versions if version.kind != _CHANGED]
        )
        change_versions = [version for version in versions if version.kind == _CHANGED]
        if not change_versions:
            return rows
        changes = self._changes(table, change_versions)
        if not sparse_changes:
            return _apply_changes(table, rows, changes)
        candidates, unchanged = split_join_candidates(
            rows, reduce(DataFrame.unionByName, changes), table.key
        )
        return _apply_changes(table, candidates, changes).unionByName(unchanged)

    def replace(
        self,
        table: Table,
        rows: DataFrame,
        tag: str | None = None,
        expected_rows: int = 0,
    ) -> DataFrame:
        """Replace the table's contents with ``rows`` and return a DataFrame over the new files.

        A CSV table is compressed if ``expected_rows``, which may be an upper bound, is large.
        """
        present_columns = [name for name in table.columns if name in rows.columns]
        rows = table.conform(rows)
        if table.file_format == "csv":
            rows = rows.selectExpr(*present_columns)
            write_fn = partial(csv_files.write_csv, rows, expected_rows=expected_rows)
            path = self.publish(table.name, write_fn, tag)
            return csv_files.read_written_csv(self.spark, path, rows.schema)
        path = self.publish(table.name, partial(_write, table, rows), tag)
        return self.spark.read.schema(table.schema).parquet(path)

    def append(self, table: Table, rows: DataFrame, tag: str) -> None:
        """Append rows with new keys to a Parquet table, unless its latest commit has this tag."""
        latest = next(self._finished(table.name), None)
        if latest is None or latest.tag != tag:
            kind = _ADDED if latest else _FULL
            self._commit(
                table.name, kind, partial(_write, table, table.conform(rows)), tag
            )
            self._fold(table)

    def upsert(
        self,
        table: Table,
        rows: DataFrame,
        remove: DataFrame | None = None,
        tag: str | None = None,
    ) -> None:
        """Atomically delete the keys in ``remove`` and then insert or replace ``rows`` by key.

        Upserts are idempotent. For a Parquet table only the changes are written; a CSV table is
        read by external tools, so it is always rewritten in full.
        """
        current = self._current(table.name)
        if not current:
            self.replace(table, rows, tag)
            return
        changes = table.conform(rows).withColumn(_REMOVED, F.lit(False))
        if remove is not None:
            tombstone_columns = dict.fromkeys((*table.key, *table.layout))
            tombstones = remove.select(*tombstone_columns, F.lit(True).alias(_REMOVED))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        if table.file_format == "csv":
            self.replace(table, _apply_changes(table, self.read(table), [changes]), tag)
            self._tidy(table.name, previous=current)
        else:
            self._commit(table.name, _CHANGED, partial(_write, table, changes), tag)
            self._fold(table)

    def compact(self, table: Table) -> None:
        """Compact a table's appends and upserts into one full version, keeping its tag."""
        self.replace(table, self.read(table), self.last_tag(table.name))

    def publish(
        self, name: str, write_fn: Callable[[str], None], tag: str | None = None
    ) -> str:
        """Call ``write_fn`` with a new path, then commit it as the full version of ``name``."""
        return self._commit(name, _FULL, write_fn, tag)

    def superseded(self, name: str) -> list[str]:
        """Return the paths of versions that were replaced or compacted and are no longer read."""
        current = self._require(name)
        older = (
            version
            for version in self._versions(name)
            if version.number < current[-1].number
        )
        return [version.path for version in older if version not in current]

    def _scan(self, table: Table, versions: list[_Version]) -> DataFrame:
        reader = self.spark.read.schema(table.schema)
        paths = [v.path for v in versions]
        # Spark's partition discovery supports only one root folder per read.
        path_groups = [[path] for path in paths] if table.layout else [paths]
        rows = reduce(
            DataFrame.union, (reader.parquet(*group) for group in path_groups)
        )
        return table.conform(rows)

    def _changes(self, table: Table, versions: list[_Version]) -> list[DataFrame]:
        reader = self.spark.read.schema(columns(*table.schema, **{_REMOVED: BOOLEAN}))
        return [reader.parquet(version.path) for version in versions]

    def _fold(self, table: Table) -> None:
        """Run size-tiered compaction once the table exceeds ``MAX_CHANGE_SETS``.

        The newer half of the versions is merged, along with any older ones not much larger, so a
        row is rewritten only a logarithmic number of times, however long a stream runs.
        """
        current = self._current(table.name)
        if len(current) <= MAX_CHANGE_SETS + 1:
            return
        sizes = [Folder(self.spark, version.path).size() for version in current]
        start_index = len(current) // 2
        while start_index and sizes[start_index - 1] <= 2 * sum(sizes[start_index:]):
            start_index -= 1
        to_compact = current[start_index:]
        latest = current[-1]
        if any(version.kind != latest.kind for version in to_compact):
            self.compact(table)
        else:
            if latest.kind == _ADDED:
                rows = self._scan(table, to_compact)
            else:
                rows = _get_latest_changes(table, self._changes(table, to_compact))
            write_fn = partial(_write, table, rows)
            self._commit(
                table.name, latest.kind, write_fn, latest.tag, to_compact[0].since
            )
        self._tidy(table.name, previous=current)

    def _commit(
        self,
        name: str,
        kind: str,
        write_fn: Callable[[str], None],
        tag: str | None,
        since: int = 0,
    ) -> str:
        number = (
            max((version.number for version in self._versions(name)), default=0) + 1
        )
        prefix = f"{number:08d}.{since:08d}" if since else f"{number:08d}"
        version_name = f"{prefix}-{kind}" + (f"-{tag}" if tag else "")
        if not _VERSION_NAME.fullmatch(version_name):
            raise ValueError(
                f"a tag holds only letters, digits and underscores, not {tag!r}"
            )
        path = f"{self.root}/{name}/{version_name}"
        write_fn(path)
        Folder(self.spark, path).touch(COMMIT_MARKER)
        self._written_here.add(path)
        return path

    def _tidy(self, name: str, previous: list[_Version]) -> None:
        """Delete obsolete versions written by this instance, so streams do not accumulate them.

        The ``previous`` versions are retained for now, as a reader may still have them open.
        """
        in_use = {*previous, *self._current(name)}
        for version in self._versions(name):
            if version not in in_use and version.path in self._written_here:
                self._folder(name).remove(version.name)
                self._written_here.remove(version.path)

    def _folder(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.root}/{name}")

    def _versions(self, name: str) -> list[_Version]:
        """List all versions, oldest first, including uncommitted ones."""
        folder = self._folder(name)
        matches = filter(None, map(_VERSION_NAME.fullmatch, folder.names()))
        return [
            _Version(
                f"{folder.path}/{m[0]}", m[0], int(m[1]), int(m[2] or m[1]), m[3], m[4]
            )
            for m in matches
        ]

    def _finished(self, name: str) -> Iterator[_Version]:
        """Yield committed versions that have not been compacted into a later one, newest first."""
        folder = self._folder(name)
        upper_bound = float("inf")
        for version in reversed(self._versions(name)):
            if version.number < upper_bound and folder.contains(
                f"{version.name}/{COMMIT_MARKER}"
            ):
                upper_bound = version.since
                yield version

    def _current(self, name: str) -> list[_Version]:
        """Return the latest full version, followed by the versions committed after it."""
        current = []
        for version in self._finished(name):
            current.insert(0, version)
            if version.kind == _FULL:
                return current
        return []

    def _require(self, name: str) -> list[_Version]:
        current = self._current(name)
        if not current:
            raise FileNotFoundError(f"{self.root} holds no finished {name}")
        return current


def _write(table: Table, rows: DataFrame, path: str) -> None:
    if table.layout:
        rows = rows.hint("rebalance", table.layout[0]).sortWithinPartitions(
            *table.layout
        )
    partition_column = table.layout[0] if table.layout else None
    rows.write.parquet(path, partitionBy=partition_column, compression="zstd")


def _get_latest_changes(table: Table, change_sets: list[DataFrame]) -> DataFrame:
    """Return the latest change per key. Within a change set, an upsert overrides a delete."""
    ranked = (
        changes.withColumn("_age", F.lit(-i)) for i, changes in enumerate(change_sets)
    )
    return (
        reduce(DataFrame.unionByName, ranked)
        .groupBy(*table.key)
        .agg(F.expr(f"min_by(struct(*), struct(_age, {_REMOVED})) AS latest"))
        .selectExpr(
            *(
                c if c in table.key else f"latest.{c}"
                for c in (*table.columns, _REMOVED)
            )
        )
    )


def _apply_changes(
    table: Table, rows: DataFrame, change_sets: list[DataFrame]
) -> DataFrame:
    changed_keys = reduce(
        DataFrame.union, (changes.select(*table.key) for changes in change_sets)
    )
    unchanged = rows.join(changed_keys, list(table.key), "left_anti")
    upserts = (
        _get_latest_changes(table, change_sets).filter(f"NOT {_REMOVED}").drop(_REMOVED)
    )
    return unchanged.selectExpr(*table.columns).unionByName(upserts)
