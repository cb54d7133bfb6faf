"""Track which raw files a table has ingested, so that each load opens only new or changed files.

A ledger is a versioned output (see ``versions``) with three tables. ``seen`` holds the size and modification time
of each physical file or archive when last loaded, ``files`` holds the loader's per-file metadata, and
``unreadable`` lists rejected files. A load appends its rows before committing the next version. If it fails in
between, the next load starts from the same ledger version and is told that some rows may already exist.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.sources import folders
from fleetlens.sources.raw_files import CANNOT_READ, STORED_FILES_SCHEMA, FileTree
from fleetlens.sources.scratch import staged, store_and_count
from fleetlens.sources.versions import (
    COMPLETE_MARKER,
    iter_complete_versions,
    new_version,
    write_tables,
)

STARTED_MARKER = "_STARTED"
# ``generation`` counts how many times a file's content has been replaced.
FILE_IDENTITY_SCHEMA = "name STRING, size BIGINT, head BINARY, generation INT"


class Ledger:
    """A single-writer ingestion ledger at ``path``. ``metadata_schema`` defines extra columns for its ``files`` table.

    Only the last two versions written by this instance are retained; versions from other instances are untouched.
    """

    def __init__(self, spark: SparkSession, path: str, metadata_schema: str):
        self._spark = spark
        self._folder = path
        self._notes = metadata_schema
        self._written: list[str] = []

    def files(self) -> DataFrame:
        """Return every file ever loaded, as of the last completed load."""
        return self._table("files", f"{FILE_IDENTITY_SCHEMA}, {self._notes}")

    def unreadable(self) -> DataFrame:
        """Return the ``name``, ``stored_as`` and ``reason`` of currently rejected files and archives."""
        return self._table("unreadable", "name STRING, stored_as STRING, reason STRING")

    def load_number(self) -> int:
        """Return the version number of the last completed load, or 0 if there is none."""
        return next(
            (
                int(version.rpartition("/v")[2])
                for version in iter_complete_versions(self._spark, self._folder)
            ),
            0,
        )

    def is_in_step(self) -> bool:
        """Return whether a load has run and the latest one completed, so the ledger accounts for all appended rows."""
        names = folders.list_entry_names(self._spark, self._folder)
        return bool(names) and folders.exists(
            self._spark, f"{self._folder}/{names[-1]}/{COMPLETE_MARKER}"
        )

    def unseen(self, tree: FileTree) -> tuple[DataFrame, int]:
        """Return the physical files that are new or whose size or modification time changed, and their count."""
        seen_df = self._table("seen", STORED_FILES_SCHEMA)
        return store_and_count(
            staged, tree.stored_files().join(seen_df, seen_df.columns, "anti")
        )

    def with_history(self, files_df: DataFrame) -> DataFrame:
        """Add the previous ledger entry to each row of ``FileTree.files`` as the ``before`` struct."""
        return files_df.join(
            self.files().select("name", F.struct("*").alias("before")), "name", "left"
        )

    @contextmanager
    def loading(self, changed_df: DataFrame) -> Iterator[Callable[[DataFrame], None]]:
        """Wrap a load of the files in ``changed_df``. The caller passes their updated entries to the yielded callback.

        Entries with a ``reason`` are not recorded as loaded. After a read error, the physical file stays unseen so
        that it is retried. For any other reason, the entry stays rejected until its physical file changes.
        """

        def write_entries(entries_df: DataFrame) -> None:
            failed_df = entries_df.filter("reason IS NOT NULL").select(
                "name", "stored_as", "reason"
            )
            is_retryable = F.col("reason").startswith(CANNOT_READ)
            loaded_df = changed_df.join(
                failed_df.filter(is_retryable), "stored_as", "anti"
            )
            still_rejected_df = (
                self.unreadable()
                .filter(~is_retryable)
                .join(changed_df, "stored_as", "anti")
            )
            tables = {
                "unreadable": failed_df.unionByName(still_rejected_df),
                "seen": _upsert(
                    self._table("seen", STORED_FILES_SCHEMA), loaded_df, "stored_as"
                ),
                "files": _upsert(
                    self.files(), entries_df.filter("reason IS NULL"), "name"
                ),
            }
            write_tables(self._spark, version, tables)

        with new_version(self._spark, self._folder) as version:
            folders.create_file(self._spark, f"{version}/{STARTED_MARKER}")
            yield write_entries
        self._written.append(version)
        if len(self._written) > 2:
            folders.remove(self._spark, self._written.pop(0))

    def _table(self, name: str, schema: str) -> DataFrame:
        version = next(iter_complete_versions(self._spark, self._folder), None)
        reader = self._spark.read.schema(schema)
        return (
            reader.parquet(f"{version}/{name}.parquet")
            if version
            else reader.parquet().limit(0)
        )


def _upsert(target_df: DataFrame, updates_df: DataFrame, key: str) -> DataFrame:
    return target_df.join(updates_df, key, "anti").unionByName(
        updates_df.select(*target_df.columns).to(target_df.schema)
    )
