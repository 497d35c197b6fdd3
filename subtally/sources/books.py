"""The books: a versioned directory of Parquet tables with atomic multi-table commits.

The directory may simply contain ``NAME.parquet`` for each table. Jobs never modify these files.
They write new folders under ``tables/`` and then add a numbered commit file to ``_commits/`` that
lists the folders making up each table. Writes are invisible to readers until the commit file
exists, so a job that fails partway leaves the books unchanged.
"""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import cached_property
from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by, struct

from subtally import schema
from subtally.operators.joins import skew_safe_join, union_by_name
from subtally.operators.sieve import apply_bloom_filter
from subtally.operators.writes import delete_by_key
from subtally.schema import SchemaError, Table
from subtally.session import run_concurrently, configure_session, new_scratch_path
from subtally.sources.files import FileSystemClient
from subtally.sources.parquet import append_rows, scan, verify_schema

log = logging.getLogger(__name__)

# Upserts are merged on read. Above this limit, pending upserts are compacted into one folder.
MAX_PENDING_UPSERTS = 8

_MANAGED_TABLES_DIR = "tables/"


class ConcurrentCommitError(Exception):
    """Another job committed to the same books first. Rerun to start from the latest version."""


@dataclass(frozen=True)
class TableChange:
    """Base class for table changes. Every change creates the table if it does not exist."""

    table: Table


class Truncate(TableChange):
    """Remove all rows from the table."""


@dataclass(frozen=True)
class _Write(TableChange):
    rows: DataFrame


class Append(_Write):
    """Append the rows to the table."""


class Overwrite(_Write):
    """Replace the table's contents with the rows."""


class Upsert(_Write):
    """Insert or update rows by the table's key. Keys must be unique within the input."""


@dataclass(frozen=True)
class TableFiles:
    """A table's file manifest: base data in ``linked`` and ``folders``, then ``upserts`` in order.

    ``linked`` is an external Parquet table that another process writes files to. After a job
    rewrites the table, ``absorbed`` lists the external files covered by the rewrite; the others are
    still read. ``key`` and ``column_types`` are recorded by the latest writer, so readers only need
    the table name.
    """

    linked: str | None = None
    absorbed: Sequence[str] | None = None
    folders: Sequence[str] = ()
    upserts: Sequence[str] = ()
    key: Sequence[str] = ()
    column_types: Mapping[str, str] = field(default_factory=dict)


@dataclass(frozen=True)
class Books:
    """A snapshot of the books at one version. ``progress`` holds checkpoints for resuming jobs."""

    spark: SparkSession
    root: str
    version: int = 0
    tables: Mapping[str, TableFiles] = field(default_factory=dict)
    progress: Mapping[str, object] = field(default_factory=dict)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> Books:
        """Open the latest version of the books at ``path``. Sets the session time zone to UTC."""
        fs = FileSystemClient(configure_session(spark))
        root = fs.absolute(str(path))
        version = _find_latest_version(fs, root)
        if version == 0:
            return cls(spark, root)
        manifest = json.loads(fs.read_bytes(_commit_path(root, version)))
        tables = {
            name: TableFiles(**entry) for name, entry in manifest["tables"].items()
        }
        return cls(spark, root, manifest["version"], tables, manifest["progress"])

    @classmethod
    def open_target(cls, spark: SparkSession, target: str | None) -> Books:
        """Open a job's output books, defaulting to empty books in a new scratch folder."""
        return cls.open(spark, target or new_scratch_path(spark, "books"))

    @cached_property
    def plans(self) -> DataFrame:
        return self.read(schema.PLANS)

    @cached_property
    def customers(self) -> DataFrame:
        return self.read(schema.CUSTOMERS)

    @cached_property
    def subscriptions(self) -> DataFrame:
        return self.read(schema.SUBSCRIPTIONS)

    @cached_property
    def invoices(self) -> DataFrame:
        return self.read(schema.INVOICES)

    @cached_property
    def payments(self) -> DataFrame:
        return self.read(schema.PAYMENTS)

    @cached_property
    def events(self) -> DataFrame:
        return self.read(schema.CUSTOMER_EVENTS)

    def stored_tables(
        self, names: Iterable[str] = schema.STORED_TABLES
    ) -> dict[str, DataFrame]:
        """Return the requested stored tables (all six by default), keyed by name."""
        return {name: self.read(schema.STORED_TABLES[name]) for name in names}

    def table_named(self, name: str) -> Table:
        """Return the definition of a stored table or of any table written here by a job."""
        if name in schema.STORED_TABLES:
            return schema.STORED_TABLES[name]
        if name not in self.tables:
            raise SchemaError(
                f"Table {name} is missing: jobs have written {sorted(self.tables)}"
            )
        return schema.define_table(
            name, self.tables[name].key, **self.tables[name].column_types
        )

    def present_tables(self) -> list[Table]:
        """List the stored tables that exist here and all tables written by jobs."""
        definitions = map(
            self.table_named, sorted({*schema.STORED_TABLES, *self.tables})
        )
        return [table for table in definitions if self.has(table)]

    def has(self, table: Table) -> bool:
        return table.name in self.tables or FileSystemClient(self.spark).exists(
            self.plain_path(table)
        )

    def plain_path(self, table: Table) -> str:
        """Return the table's default path, used when no job has written it."""
        return f"{self.root}/{table.name}.parquet"

    def read(self, table: Table) -> DataFrame:
        """Read a table with its declared schema; raise ``SchemaError`` if missing or mismatched."""
        return self._read(table, self._files(table))

    def read_or_empty(self, table: Table) -> DataFrame:
        """Like ``read``, but return an empty DataFrame if the table does not exist yet."""
        return self._read(table, self._files_or_none(table))

    def read_touched(self, table: Table, batch_df: DataFrame) -> DataFrame:
        """Return the rows of ``read_or_empty`` whose key appears in ``batch_df``.

        A Bloom filter is applied before merging pending upserts to avoid shuffling the whole table.
        """
        layers = self._layers(table, self._files_or_none(table))
        candidates_df = _get_latest_by_key(
            [apply_bloom_filter(df, batch_df, table.key) for df in layers], table
        )
        return skew_safe_join(
            candidates_df,
            batch_df.select(*table.key).distinct(),
            table.key,
            "left_semi",
        )

    def appended_since(self, previous: Books, table: Table) -> DataFrame:
        """Return the rows appended to a table since a previous version of the same books."""
        previous_folders = previous._files(table).folders
        return self._scan(
            table,
            [
                path
                for path in self._files(table).folders
                if path not in previous_folders
            ],
        )

    def clone_into(
        self,
        target: str | None,
        tables: Iterable[Table] = schema.STORED_TABLES.values(),
    ) -> Books:
        """Open ``target`` and shallow-clone any of the given tables that it does not have yet.

        No data is copied: the clone references the source files, which must stay in place until
        the clone is compacted.
        """
        if not FileSystemClient(self.spark).exists(self.root):
            raise SchemaError(f"There are no books at {self.root}")
        clone = Books.open_target(self.spark, target)
        missing = {
            table.name: self._resolved(self._files(table))
            for table in tables
            if not clone.has(table) and self.has(table)
        }
        return clone._publish(missing, {}) if missing else clone

    def commit(self, *changes: TableChange, **progress: object) -> Books:
        """Atomically commit changes to distinct tables and return the new version."""
        tables = [change.table for change in changes]
        if len({table.name for table in tables}) < len(tables):
            raise ValueError("A commit can change each table only once.")
        written = {
            table.name: replace(files, key=table.key, column_types=table.column_types)
            for table, files in zip(
                tables, run_concurrently(self.spark, self._write, changes)
            )
        }
        return self._publish(written, progress)

    def superseded_folders(self) -> list[str]:
        """List managed folders not referenced by this version, excluding in-progress writes."""
        fs = FileSystemClient(self.spark)
        in_use = {
            path
            for files in self.tables.values()
            for path in (*files.folders, *files.upserts)
        }
        folders = (
            f"{_MANAGED_TABLES_DIR}{table}/{name}"
            for table in fs.names(self._path(_MANAGED_TABLES_DIR))
            for name in fs.names(self._path(_MANAGED_TABLES_DIR + table))
            if int(name.partition("-")[0]) <= self.version
        )
        return [self._path(folder) for folder in folders if folder not in in_use]

    def _files(self, table: Table) -> TableFiles:
        return self.tables.get(table.name, TableFiles(linked=self.plain_path(table)))

    def _files_or_none(self, table: Table) -> TableFiles:
        return self._files(table) if self.has(table) else TableFiles()

    def _path(self, folder: str) -> str:
        # Managed folders are recorded relative to the root, so the whole directory can be moved.
        return (
            f"{self.root}/{folder}"
            if folder.startswith(_MANAGED_TABLES_DIR)
            else folder
        )

    def _resolved(self, files: TableFiles) -> TableFiles:
        folders = map(self._path, files.folders)
        upserts = map(self._path, files.upserts)
        return replace(files, folders=list(folders), upserts=list(upserts))

    def _scan(self, table: Table, folders: Sequence[str]) -> DataFrame:
        return scan(self.spark, table, [self._path(folder) for folder in folders])

    @cached_property
    def _linked_scans(self) -> dict[tuple[str, str], DataFrame]:
        return {}

    def _linked_rows(self, table: Table, path: str) -> DataFrame:
        """Scan a linked table once per version, so a rewrite covers exactly the files it read."""
        if (path, table.ddl) not in self._linked_scans:
            verify_schema(self.spark, table, path)
            self._linked_scans.setdefault((path, table.ddl), self._scan(table, [path]))
        return self._linked_scans[path, table.ddl]

    def _landed(self, table: Table, path: str) -> set[str]:
        """Return the file paths of a linked table with the ``path`` prefix removed."""
        if not FileSystemClient(self.spark).names(path):
            return set()
        base_path = FileSystemClient(self.spark).without_scheme(path)
        uris = self._linked_rows(table, path).inputFiles()
        return {unquote(urlsplit(uri).path).removeprefix(base_path) for uri in uris}

    def _layers(self, table: Table, files: TableFiles) -> list[DataFrame]:
        """Return the base data followed by each pending upsert, oldest first."""
        base_dfs = []
        if files.linked and files.absorbed is None:
            base_dfs.append(self._linked_rows(table, files.linked))
        elif files.linked and (
            new_files := self._landed(table, files.linked) - {*files.absorbed}
        ):
            base_dfs.append(
                self._scan(table, [files.linked + name for name in sorted(new_files)])
            )
        if files.folders or not base_dfs:
            base_dfs.append(self._scan(table, files.folders))
        return [
            union_by_name(base_dfs),
            *(self._scan(table, [folder]) for folder in files.upserts),
        ]

    def _read(self, table: Table, files: TableFiles) -> DataFrame:
        base_df, *upserts = self._layers(table, files)
        return (
            _apply_upserts(base_df, _get_latest_by_key(upserts, table), table)
            if upserts
            else base_df
        )

    def _write(self, change: TableChange) -> TableFiles:
        table = change.table
        files = self._files_or_none(change.table)
        if isinstance(change, Truncate):
            return self._rewritten(table, [])
        folder = self._new_folder(table, change.rows)
        if isinstance(change, Overwrite) or not self.has(table):
            return self._rewritten(table, [folder])
        if isinstance(change, Append):
            return replace(files, folders=[*files.folders, folder])
        upserts = [*files.upserts, folder]
        if len(upserts) > MAX_PENDING_UPSERTS:
            latest_df = _get_latest_by_key(
                [self._scan(table, [path]) for path in upserts], table
            )
            upserts = [self._new_folder(table, latest_df)]
        return replace(files, upserts=upserts)

    def _rewritten(self, table: Table, folders: Sequence[str]) -> TableFiles:
        """Build a manifest covering ``folders`` and any linked files that arrive later."""
        linked = self._files(table).linked or self.plain_path(table)
        return TableFiles(linked, sorted(self._landed(table, linked)), folders)

    def _new_folder(self, table: Table, df: DataFrame) -> str:
        folder = f"{_MANAGED_TABLES_DIR}{table.name}/{self.version + 1:010d}-{uuid.uuid4().hex}"
        append_rows(df, table, self._path(folder))
        return folder

    def _publish(
        self, tables: Mapping[str, TableFiles], progress: Mapping[str, object]
    ) -> Books:
        books = replace(
            self,
            version=self.version + 1,
            tables={**self.tables, **tables},
            progress={**self.progress, **progress},
        )
        manifest = {
            "version": books.version,
            "tables": {name: asdict(files) for name, files in books.tables.items()},
            "progress": books.progress,
        }
        path = _commit_path(self.root, books.version)
        try:
            FileSystemClient(self.spark).create(
                path, json.dumps(manifest, indent=2).encode()
            )
        except FileExistsError as error:
            raise ConcurrentCommitError(f"{path} was written by another job") from error
        log.info(
            "%s: version %d changes %s", self.root, books.version, ", ".join(tables)
        )
        return books


def _commit_path(root: str, version: int) -> str:
    return f"{root}/_commits/{version:010d}.json"


def _find_latest_version(fs: FileSystemClient, root: str) -> int:
    """Find the latest version by exponential search. Versions have no gaps, so no listing is needed."""
    low, high = 0, 1
    while fs.exists(_commit_path(root, high)):
        low, high = high, 2 * high
    while high - low > 1:
        mid = (low + high) // 2
        exists = fs.exists(_commit_path(root, mid))
        low, high = (mid, high) if exists else (low, mid)
    return low


def _get_latest_by_key(layers: Sequence[DataFrame], table: Table) -> DataFrame:
    """Return each key's row from the last layer that contains it."""
    if len(layers) == 1:
        return layers[0]
    indexed_df = union_by_name(
        df.withColumn("_turn", lit(index)) for index, df in enumerate(layers)
    )
    latest_row = max_by(struct(*table.columns), "_turn").alias("_row")
    return indexed_df.groupBy(*table.key).agg(latest_row).select("_row.*")


def _apply_upserts(base_df: DataFrame, upserts: DataFrame, table: Table) -> DataFrame:
    return delete_by_key(base_df, upserts.select(*table.key)).unionByName(upserts)
