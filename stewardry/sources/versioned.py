"""Versioned Parquet tables with time travel.

Each write stores its rows in a new folder under ``data/`` and then publishes a small commit file under ``_history/``
that lists the new version's folders and any files in them that have been replaced. The write is invisible until that
file exists, so an interrupted job leaves the previous version current and is safe to rerun. Files are never modified
or deleted. A table supports one writer at a time; a concurrent writer fails when it tries to commit the same version.
"""

import dataclasses
import json
import time
from collections.abc import Callable, Collection, Iterator, Sequence
from datetime import UTC, datetime, timedelta
from typing import Any, NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count
from pyspark.sql.types import StringType, StructField, StructType

from stewardry.functions.text import is_in_sql
from stewardry.operators.dedup import keep_last
from stewardry.operators.joins import lookup
from stewardry.sources.files import HadoopFileSystem, join
from stewardry.sources.tables import SchemaMismatchError, create_small_dataframe

# Partition column, and therefore folder level, that identifies which write stored a row.
WRITE_COLUMN = "written_by"

# Relative path of a row's data file, starting at the folder of its write.
FILE_COLUMN = "stored_in"
_RELATIVE_PATH_SQL = f"substring_index(_metadata.file_path, '/{WRITE_COLUMN}=', -1)"

# Optional internal columns: the day used for data layout, and the tombstone flag for a deleted key.
DAY_COLUMN, REMOVED = "stored_day", "removed"

# Key in a commit's details that names the folder under ``changes/`` holding an edit's before and after images.
_EDITED_ROWS = "edited_rows"

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
_HISTORY_COLUMNS = (
    "version bigint, committed_at timestamp, operation string, details string"
)


class TableExistsError(RuntimeError):
    """Raised when creating a table that already exists."""


class UnknownVersionError(LookupError):
    """Raised when the requested version does not exist, or no version existed at the requested time."""


class Load(NamedTuple):
    """Idempotency key for a write. Loads with the same name must arrive in increasing sequence order."""

    name: str
    sequence: int = 0


@dataclasses.dataclass(frozen=True)
class Since:
    """Filter for days on or after ``first``. Signed years do not sort lexicographically, so they always match."""

    first: str

    def includes(self, day: Column) -> Column:
        return (day >= self.first) | (day < "0")


# Days are date strings, such as '2025-07-01'. None selects all days.
Days = Collection[str] | Since | None


@dataclasses.dataclass(frozen=True)
class Commit:
    """One entry in a table's commit history."""

    version: int
    committed_micros: int
    operation: str
    columns: dict[str, Any]
    partition_by: list[str]
    folders: list[str]
    loads: dict[str, int]
    details: dict[str, Any]
    keys: list[str] = dataclasses.field(default_factory=list)
    replaced_files: list[str] = dataclasses.field(default_factory=list)

    @property
    def committed_at(self) -> datetime:
        return _EPOCH + timedelta(microseconds=self.committed_micros)

    @property
    def schema(self) -> StructType:
        return StructType.fromJson(self.columns)


class VersionedTable:
    """A versioned table at ``path``. If created with ``partition_by``, filters on those columns prune partitions.

    If created with ``keys``, the latest row for each key supersedes earlier ones for all readers.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Sequence[str] = (),
        keys: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self._blank = Commit(-1, 0, "", {}, list(partition_by), [], {}, {}, list(keys))
        self._files = HadoopFileSystem(spark, path)

    def latest(self) -> Commit | None:
        """Return the latest commit, or None if nothing has been committed."""
        return next(self.commits(), None)

    def commits(self) -> Iterator[Commit]:
        """Iterate over the commits, newest first."""
        return map(self.commit, reversed(range(self._version_count())))

    def commit(self, version: int | None = None) -> Commit:
        """Return the commit for a version, defaulting to the latest."""
        path = self._entry_path(
            self._version_count() - 1 if version is None else version
        )
        if not self._files.exists(path):
            raise UnknownVersionError(
                f"{self.path} holds no {'table' if version is None else f'version {version}'}"
            )
        return Commit(**json.loads(self._files.read_text(path)))

    def commit_of(self, load: Load) -> Commit:
        """Return the commit that recorded a load."""
        commit = next(
            (c for c in self.commits() if c.details.get("load") == list(load)), None
        )
        if commit is None:
            raise UnknownVersionError(f"{self.path} has no load {load}")
        return commit

    def history(self) -> DataFrame:
        """Return the commit history, newest first: version, committed_at, operation and details (JSON)."""
        rows = [
            (c.version, c.committed_at, c.operation, json.dumps(c.details))
            for c in self.commits()
        ]
        return create_small_dataframe(self.spark, rows, _HISTORY_COLUMNS)

    def has(self, load: Load) -> bool:
        """Return whether the load has been committed."""
        return _is_load_committed(self.latest(), load)

    def commit_at(self, timestamp: datetime) -> Commit:
        """Return the latest commit as of ``timestamp``."""
        commit = next(
            (c for c in self.commits() if c.committed_at <= timestamp.astimezone(UTC)),
            None,
        )
        if commit is None:
            raise UnknownVersionError(f"{self.path} had no version at {timestamp}")
        return commit

    def read(
        self, version: int | None = None, as_of: datetime | None = None
    ) -> DataFrame:
        """Read the latest version, or time travel to a given ``version`` or ``as_of`` timestamp."""
        if version is not None and as_of is not None:
            raise ValueError("give a version or a time, not both")
        return self.read_part(self.commit_at(as_of) if as_of else self.commit(version))

    def read_part(
        self, commit: Commit, days: Days = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Read a version, optionally filtered to the given ``days`` and to the key values in ``matching``."""
        df = self.read_folders(commit, days=days).drop(FILE_COLUMN, DAY_COLUMN)
        if matching is not None:
            df = lookup(df, matching, matching.columns, "left_semi")
        if commit.keys:
            df = (
                keep_last(df, commit.keys, [WRITE_COLUMN])
                if len(commit.folders) > 1
                else df
            )
            df = df.filter(~col(REMOVED)).drop(REMOVED)
        return df.drop(WRITE_COLUMN)

    def read_load(self, load: Load) -> DataFrame:
        """Read the rows written by a committed load."""
        commit = self.commit_of(load)
        return self.read_folders(commit, commit.folders[-1:]).drop(
            WRITE_COLUMN, FILE_COLUMN, DAY_COLUMN
        )

    def read_files(self, commit: Commit, files: Collection[str]) -> DataFrame:
        """Read the given files of a version as stored, without opening any other file."""
        df = self.read_folders(commit, _get_parent_folders(files)).filter(
            is_in_sql(FILE_COLUMN, files)
        )
        return df.drop(WRITE_COLUMN, FILE_COLUMN)

    def read_unshared(self, version: int, other_version: int) -> DataFrame:
        """Read ``version``, skipping the files it shares with ``other_version``, since those cannot differ.

        If the two versions are a single ``edit`` apart, the rows that the edit only copied are skipped as well.
        """
        commit = self.commit(version)
        other_commit = self.commit(other_version)
        later_commit = commit if version > other_version else other_commit
        if abs(version - other_version) == 1 and _EDITED_ROWS in later_commit.details:
            path = self._edited_path(later_commit.details[_EDITED_ROWS], version)
            return self.spark.read.schema(commit.schema).parquet(path).drop(DAY_COLUMN)
        folders = set(commit.folders) - set(other_commit.folders)
        files = set(other_commit.replaced_files) - set(commit.replaced_files)
        df = self.read_folders(
            commit, folders | _get_parent_folders(files) & set(commit.folders)
        )
        folder_filter = is_in_sql(f"substring_index({FILE_COLUMN}, '/', 1)", folders)
        return df.filter(f"{folder_filter} OR {is_in_sql(FILE_COLUMN, files)}").drop(
            WRITE_COLUMN, FILE_COLUMN, DAY_COLUMN
        )

    def read_folders(
        self,
        commit: Commit,
        folders: Collection[str] | None = None,
        days: Days = None,
        also: Sequence[str] = (),
    ) -> DataFrame:
        """Read all or some folders of a version as stored, adding ``FILE_COLUMN`` and ``WRITE_COLUMN``.

        ``WRITE_COLUMN`` sorts in write order. ``also`` lists extra SQL expressions, which may use Spark's ``_metadata``.
        """
        if isinstance(days, Since):
            return self.read_folders(commit, folders, also=also).filter(
                days.includes(col(DAY_COLUMN))
            )
        schema = StructType([*commit.schema, StructField(WRITE_COLUMN, StringType())])
        paths = [
            self._folder_path(folder)
            for folder in (commit.folders if folders is None else folders)
        ]
        if days is not None and commit.partition_by == [DAY_COLUMN]:
            day_partitions = {f"{DAY_COLUMN}={day}" for day in days}
            paths = [
                join(path, name)
                for path in paths
                for name in self._files.names(path)
                if name in day_partitions
            ]
        df = (
            self.spark.read.schema(schema)
            .option("basePath", join(self.path, "data"))
            .parquet(*paths)
        )
        df = df.selectExpr(
            *(f"`{name}`" for name in schema.names),
            f"{_RELATIVE_PATH_SQL} AS {FILE_COLUMN}",
            *also,
        )
        if commit.replaced_files:
            df = df.filter(f"NOT {is_in_sql(FILE_COLUMN, commit.replaced_files)}")
        return df if days is None else df.filter(is_in_sql(DAY_COLUMN, days))

    def files(
        self,
        commit: Commit,
        folders: Collection[str] | None = None,
        days: Collection[str] | None = None,
    ) -> set[str]:
        """List a version's data files without reading them, optionally limited to some folders or day partitions."""
        paths = self.read_folders(commit, folders, days).inputFiles()
        return {path.rpartition(f"/{WRITE_COLUMN}=")[2] for path in paths}.difference(
            commit.replaced_files
        )

    def create(self, rows: DataFrame) -> Commit:
        """Write version 0. Raises ``TableExistsError`` if the table already has a version."""
        if self.latest():
            raise TableExistsError(f"{self.path} already holds a table")
        return self._write(rows, "CREATE", self._blank, rows.schema)

    def append(
        self,
        rows: DataFrame,
        merge_schema: bool = False,
        load: Load | None = None,
        **details: Any,
    ) -> Commit:
        """Append rows, matching columns by name. Added or missing columns require ``merge_schema``."""
        current = self.latest()
        if _is_load_committed(current, load):
            return current
        return self._write(
            rows,
            "APPEND",
            current or self._blank,
            _resolve_write_schema(current, rows, merge_schema),
            load,
            **details,
        )

    def overwrite(
        self, rows: DataFrame, merge_schema: bool = False, load: Load | None = None
    ) -> Commit:
        """Overwrite all rows. Added or missing columns require ``merge_schema``."""
        current = self.latest()
        if _is_load_committed(current, load):
            return current
        truncated_state = dataclasses.replace(
            current or self._blank, folders=[], replaced_files=[]
        )
        return self._write(
            rows,
            "OVERWRITE",
            truncated_state,
            _resolve_write_schema(current, rows, merge_schema),
            load,
        )

    def replace(self, rows: DataFrame, load: Load | None = None) -> Commit:
        """Replace the data and schema. Earlier loads no longer count as committed, because their rows are gone."""
        current = self.latest()
        if _is_load_committed(current, load):
            return current
        empty_state = dataclasses.replace(
            self._blank, **_get_commit_position(current or self._blank)
        )
        return self._write(rows, "REPLACE", empty_state, rows.schema, load)

    def rewrite(
        self,
        base: Commit,
        files: Collection[str],
        rows: DataFrame,
        operation: str,
        load: Load | None = None,
        **details: Any,
    ) -> Commit:
        """Replace the given files of ``base`` with ``rows``, which may add columns. Other files are left unchanged.

        Raises ``FileExistsError`` if ``base`` is no longer the latest commit. ``details`` are recorded in the commit.
        """
        emptied_folders = _get_parent_folders(files) - _get_parent_folders(
            self.files(base, _get_parent_folders(files)).difference(files)
        )
        retained_state = _exclude_folders(
            dataclasses.replace(
                base, replaced_files=[*base.replaced_files, *sorted(files)]
            ),
            emptied_folders,
        )
        return self._write(
            rows,
            operation,
            retained_state,
            _resolve_write_schema(base, rows, merge_schema=True),
            load,
            **details,
        )

    def edit(
        self,
        base: Commit,
        files: Collection[str],
        split_dfs: tuple[DataFrame, DataFrame],
        transform: Callable[[DataFrame], DataFrame],
        operation: str,
        load: Load | None = None,
        **details: Any,
    ) -> Commit:
        """Apply a copy-on-write update via ``rewrite``. ``split_dfs`` holds the files' rows to transform and to copy.

        Before and after images of the transformed rows are also stored separately, so that diffing the two versions
        reads only those rows.
        """
        (affected_df, unchanged_df), folder = split_dfs, _make_next_folder_name(base)

        def write_change_image(rows: DataFrame, version: int) -> DataFrame:
            path = self._edited_path(folder, version)
            rows.write.parquet(path)
            return self.spark.read.schema(rows.schema).parquet(path)

        before_df = write_change_image(affected_df, base.version)
        after_df = write_change_image(transform(before_df), base.version + 1)
        df = unchanged_df.unionByName(after_df, allowMissingColumns=True)
        return self.rewrite(
            base, files, df, operation, load, **details, **{_EDITED_ROWS: folder}
        )

    def confirm(self, load: Load) -> Commit:
        """Record a load that would only rewrite the current rows, using a metadata-only commit."""
        current = self.commit()
        if _is_load_committed(current, load):
            return current
        confirmed_state = dataclasses.replace(
            current, loads=current.loads | {load.name: load.sequence}
        )
        return self._publish(
            confirmed_state, "CONFIRM", {"load": list(load), "rows_written": 0}
        )

    def restore(self, version: int) -> Commit:
        """Restore an earlier version using a metadata-only commit.

        Loads made after that version no longer count as committed, because their rows are gone.
        """
        restored_state = dataclasses.replace(
            self.commit(version), **_get_commit_position(self.commit())
        )
        return self._publish(restored_state, "RESTORE", {"restored_version": version})

    def compact(self, num_folders: int | None = None) -> Commit:
        """Compact all folders, or the latest ``num_folders``, into one so that many small writes do not slow reads."""
        current = self.commit()
        folders = current.folders[-(num_folders or 0) :]
        df = self.read_folders(current, folders).drop(FILE_COLUMN)
        if current.keys:
            df = keep_last(df, current.keys, [WRITE_COLUMN])
            df = df.filter(~col(REMOVED)) if folders == current.folders else df
        df = df.drop(WRITE_COLUMN).hint("rebalance", *current.partition_by)
        return self._write(
            df, "COMPACT", _exclude_folders(current, folders), current.schema
        )

    def compact_if_due(self, fan_in: int = 8) -> None:
        """Run tiered compaction: merge the latest ``fan_in`` folders whenever each covers a similar number of writes.

        After n writes, the table has O(log n) folders and each row has been rewritten about log n times.
        """
        while (current := self.latest()) and len(current.folders) >= fan_in:
            versions = [-1, *map(_parse_folder_version, current.folders)][-fan_in - 1 :]
            if versions[1] - versions[0] > 2 * (versions[-1] - versions[-2]) + 2:
                return
            self.compact(fan_in)

    def _version_count(self) -> int:
        return self._files.count(join(self.path, "_history"))

    def _entry_path(self, version: int) -> str:
        return join(self.path, "_history", f"{version:012d}.json")

    def _folder_path(self, folder: str) -> str:
        return join(self.path, "data", f"{WRITE_COLUMN}={folder}")

    def _edited_path(self, folder: str, version: int) -> str:
        return join(self.path, "changes", folder, str(version))

    def _write(
        self,
        rows: DataFrame,
        operation: str,
        kept: Commit,
        schema: StructType,
        load: Load | None = None,
        **details: Any,
    ) -> Commit:
        """Write ``rows`` to a new folder and commit it with ``kept``, the state retained from the current version."""
        folder = _make_next_folder_name(kept)
        observation = Observation()
        writer = rows.observe(observation, count("*").alias("rows_written")).write
        writer.parquet(self._folder_path(folder), partitionBy=kept.partition_by or None)
        loads = dict(kept.loads)
        if load:
            loads[load.name], details["load"] = load.sequence, list(load)
        columns = schema.toNullable().jsonValue()
        state = dataclasses.replace(
            kept, columns=columns, folders=[*kept.folders, folder], loads=loads
        )
        return self._publish(state, operation, {**details, **observation.get})

    def _publish(
        self, state: Commit, operation: str, details: dict[str, Any]
    ) -> Commit:
        """Commit ``state`` as version ``state.version + 1``."""
        # Commit timestamps strictly increase even if the clock moves back, so a timestamp resolves to one version.
        micros = max(time.time_ns() // 1000, state.committed_micros + 1)
        commit = dataclasses.replace(
            state,
            version=state.version + 1,
            committed_micros=micros,
            operation=operation,
            details=details,
        )
        self._files.publish_text(
            self._entry_path(commit.version), json.dumps(dataclasses.asdict(commit))
        )
        return commit


def _make_next_folder_name(base: Commit) -> str:
    """Return a unique folder name for the version after ``base``."""
    return f"v{base.version + 1:012d}-{uuid4().hex[:12]}"


def _parse_folder_version(folder: str) -> int:
    """Return the version that wrote a folder, parsed from its name."""
    return int(folder[1:].partition("-")[0])


def _get_commit_position(commit: Commit) -> dict[str, int]:
    return {"version": commit.version, "committed_micros": commit.committed_micros}


def _get_parent_folders(files: Collection[str]) -> set[str]:
    return {file.partition("/")[0] for file in files}


def _exclude_folders(commit: Commit, folders: Collection[str]) -> Commit:
    return dataclasses.replace(
        commit,
        folders=[folder for folder in commit.folders if folder not in folders],
        replaced_files=[
            file
            for file in commit.replaced_files
            if file.partition("/")[0] not in folders
        ],
    )


def _is_load_committed(commit: Commit | None, load: Load | None) -> bool:
    return bool(commit and load and commit.loads.get(load.name, -1) >= load.sequence)


def _resolve_write_schema(
    current: Commit | None, rows: DataFrame, merge_schema: bool
) -> StructType:
    """Return the table schema after writing ``rows``, or raise ``SchemaMismatchError`` if they are incompatible."""
    if current is None:
        return rows.schema
    table_types = {
        field.name: field.dataType.simpleString() for field in current.schema
    }
    incoming_types = dict(rows.dtypes)
    type_mismatches = [
        name
        for name in incoming_types
        if table_types.get(name, incoming_types[name]) != incoming_types[name]
    ]
    if type_mismatches:
        raise SchemaMismatchError(f"the write changes the type of {type_mismatches}")
    added = [n for n in incoming_types if n not in table_types]
    missing = [n for n in table_types if n not in incoming_types]
    if {name.lower() for name in added} & {name.lower() for name in table_types}:
        raise SchemaMismatchError(f"the write spells a column in another case: {added}")
    if (added or missing) and not merge_schema:
        raise SchemaMismatchError(
            f"the write adds {added} and lacks {missing}; ask for merge_schema to allow that"
        )
    return StructType([*current.schema, *(rows.schema[name] for name in added)])
