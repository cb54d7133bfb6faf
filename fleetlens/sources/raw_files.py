"""List and read every file in a directory tree on the executors, including zip archive members.

A tree is read in three steps: list the stored files, inspect them and expand archives, then read their content.
Each step returns a DataFrame, so a job can filter out processed or unwanted files before the next, costlier step.
"""

import os
import posixpath
import re
import sys
from collections import deque
from collections.abc import Callable, Iterator
from contextlib import suppress
from functools import partial
from itertools import accumulate, islice

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from fleetlens.operators.bundles import FOLDER_SUFFIX_PATTERN
from fleetlens.operators.ranking import top_n_per_key
from fleetlens.sources import folders
from fleetlens.sources.file_access import (
    READ_ERRORS,
    FileOpener,
    TextReader,
    detect_compression,
)
from fleetlens.sources.scratch import staged, store_and_count

SPLIT_BYTES = 16 << 20
BLOCK_BYTES = 1 << 20
HEAD_BYTES = 256
# Maximum subdirectories a task lists beyond its assigned directories. The rest are deferred to the next iteration.
FURTHER_FOLDERS = 1024
# For a local or mounted directory with more entries, one task lists only the names and all tasks fetch the metadata.
CROWDED_FOLDER = 20_000
ARCHIVE_PATTERN = r"(?i)\.zip\Z"
CANNOT_READ = "CANNOT_READ"

STORED_FILES_SCHEMA = "stored_as STRING, stored_size BIGINT, modified_at TIMESTAMP"
FILES_SCHEMA = """
    name STRING, stored_as STRING, modified_at TIMESTAMP, member INT, portion BIGINT, size BIGINT,
    is_compressed BOOLEAN, head BINARY, reason STRING
"""
BLOCKS_SCHEMA = "name STRING, start BIGINT, end BIGINT, rest BIGINT, n_lines INT, text STRING, unended STRING, reason STRING"
CONTENTS_SCHEMA = "name STRING, content BINARY, reason STRING"

# Pickle this module by value, so executors need PyArrow but not this library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class FileTree:
    """The files under ``root``, which may be a single file. Paths matching the ``archives`` regex are read as zips."""

    def __init__(self, spark: SparkSession, root: str, archives: str = ARCHIVE_PATTERN):
        self._spark, self._archives = spark, archives
        self._store, path = resolve_filesystem(spark, root)
        file_type = self._store.get_file_info(path).type
        if file_type == fs.FileType.NotFound:
            raise FileNotFoundError(root)
        base_dir, self._only_file = (
            posixpath.split(path) if file_type == fs.FileType.File else (path, "")
        )
        self._top = base_dir.rstrip("/") + "/"

    def stored_files(self) -> DataFrame:
        """List each file's ``stored_as`` (root-relative path), ``stored_size`` and ``modified_at`` without opening it.

        The tree is traversed breadth-first, so listing is distributed even when a large tree has few top-level entries.
        Metadata lookups for a single large directory are also distributed when each entry needs a separate call.
        """
        pending = self._spark.range(0, 1, 1, 1).select(
            F.lit(self._only_file).alias("stored_as")
        )
        all_entries = None
        is_pending = F.isnull("stored_size")
        while True:
            entries = self._mapped(
                pending,
                partial(_list_files, FURTHER_FOLDERS, CROWDED_FOLDER),
                STORED_FILES_SCHEMA,
            )
            entries, pending_count = store_and_count(staged, entries, is_pending)
            all_entries = entries if all_entries is None else all_entries.union(entries)
            if not pending_count:
                return all_entries.where(~is_pending)
            pending = self._dealt(entries.where(is_pending), "stored_as")

    def files(
        self, stored_df: DataFrame | None = None, name: Column | None = None
    ) -> DataFrame:
        """Expand archives in the stored files (default: all) and return each file's ``size`` and ``head`` bytes.

        An archive member's ``name`` is the path it would have once extracted. Files are deduplicated by name, after
        applying the optional ``name`` expression. Files that cannot be opened have an error in ``reason``.
        """
        stored_df = self._dealt(
            self.stored_files() if stored_df is None else stored_df, "stored_as"
        )
        files = self._mapped(
            stored_df,
            partial(_inspect_files, self._archives, SPLIT_BYTES),
            FILES_SCHEMA,
        )
        files = files if name is None else files.withColumn("name", name)
        priority = F.struct(
            F.isnull("reason"), "size", F.isnull("member"), "stored_as", "member"
        )
        return top_n_per_key(
            files.withColumn("merit", priority), per=["name"], by=["merit"]
        ).drop("merit")

    def blocks(self, files: DataFrame, may_grow: bool = False) -> DataFrame:
        """Read the files as ``file_access.TextBlock`` rows, starting at their byte ``offset`` if present.

        A plain file is read up to its listed size, in parallel splits. An archive member or compressed file is
        decompressed as a stream by one task. ``rest`` is the number of bytes remaining after a block, if known.
        A read failure produces a row with the error in ``reason``.
        """
        files = (
            files
            if "offset" in files.columns
            else files.withColumn("offset", F.lit(0).cast("long"))
        )
        max_offset = F.when(
            F.isnull("member") & ~F.col("is_compressed"), F.col("size") - 1
        ).otherwise(F.col("offset"))
        splits = files.where(
            "reason IS NULL AND (offset < size OR is_compressed)"
        ).select(
            *(
                "name",
                "stored_as",
                "member",
                "portion",
                "size",
                "is_compressed",
                "head",
                "offset",
            ),
            F.explode(
                F.sequence("offset", max_offset, F.lit(SPLIT_BYTES).cast("long"))
            ).alias("split"),
        )
        read_blocks = partial(_read_blocks, SPLIT_BYTES, BLOCK_BYTES, may_grow)
        return self._mapped(
            self._dealt(splits, "stored_as", "portion", "split"),
            read_blocks,
            BLOCKS_SCHEMA,
        )

    def contents(self, files: DataFrame) -> DataFrame:
        """Return the ``name`` and full ``content`` of small files, or the ``reason`` they could not be read."""
        locations = files.select("name", "stored_as", "member", "portion", "reason")
        return self._mapped(
            self._dealt(locations, "stored_as", "portion"),
            _read_contents,
            CONTENTS_SCHEMA,
        )

    def _dealt(self, rows: DataFrame, *keys: str) -> DataFrame:
        """Repartition and sort by ``keys``. The partition count is explicit because tiny rows represent whole files."""
        num_partitions = int(self._spark.conf.get("spark.sql.shuffle.partitions"))
        return rows.repartition(num_partitions, *keys).sortWithinPartitions(*keys)

    def _mapped(self, rows: DataFrame, step: Callable, columns: str) -> DataFrame:
        schema = to_arrow_schema(DataType.fromDDL(columns))
        return rows.mapInArrow(
            partial(_map_batches, step, self._store, self._top, schema), columns
        )


def resolve_filesystem(spark: SparkSession, path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark path to a PyArrow filesystem and a path within it, for use on executors."""
    return fs.FileSystem.from_uri(re.sub(r"\As3[an]:", "s3:", folders.uri(spark, path)))


def iter_batch_rows(batch: pa.RecordBatch) -> Iterator[dict]:
    """Iterate over a batch as dicts. Column-wise conversion is several times faster. Timestamps stay microseconds."""

    def to_list(column: pa.Array) -> list:
        column = (
            column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        )
        # NumPy would convert integer columns containing nulls to floats.
        is_numpy_safe = not (column.null_count and pa.types.is_primitive(column.type))
        return (
            column.to_numpy(zero_copy_only=False).tolist()
            if is_numpy_safe
            else column.to_pylist()
        )

    names = batch.schema.names
    return (
        dict(zip(names, row, strict=True))
        for row in zip(*map(to_list, batch.columns), strict=True)
    )


def _map_batches(
    step: Callable,
    store: fs.FileSystem,
    top: str,
    schema: pa.Schema,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Stream rows through ``step``, buffering its output into record batches of a few blocks each."""
    buffer, buffer_size = [], 0
    with FileOpener(store, top) as opener:
        for row in step(
            opener, (row for batch in batches for row in iter_batch_rows(batch))
        ):
            buffer.append(row)
            buffer_size += HEAD_BYTES + len(
                row.get("text") or row.get("unended") or row.get("content") or ""
            )
            if buffer_size > 4 * BLOCK_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, schema)
                buffer, buffer_size = [], 0
    yield pa.RecordBatch.from_pylist(buffer, schema)


def _list_files(
    further_folders: int, crowd: int, opener: FileOpener, rows: Iterator[dict]
) -> Iterator[dict]:
    pending = deque(
        opener.store.get_file_info([opener.top + row["stored_as"] for row in rows])
    )
    for _ in range(len(pending) + further_folders):
        if not pending:
            break
        file_info = pending.popleft()
        is_dir = file_info.type == fs.FileType.Directory
        if is_dir and _is_large_directory(opener.store, file_info.path, crowd):
            with suppress(FileNotFoundError), os.scandir(file_info.path) as entries:
                yield from (
                    {"stored_as": entry.path.removeprefix(opener.top)}
                    for entry in entries
                )
            continue
        selector = fs.FileSelector(file_info.path, allow_not_found=True)
        for entry in opener.store.get_file_info(selector) if is_dir else [file_info]:
            if entry.is_file:
                stored_as = entry.path.removeprefix(opener.top)
                yield {
                    "stored_as": stored_as,
                    "stored_size": entry.size,
                    "modified_at": entry.mtime,
                }
            elif entry.type == fs.FileType.Directory:
                pending.append(entry)
    yield from (
        {"stored_as": directory.path.removeprefix(opener.top)} for directory in pending
    )


def _is_large_directory(store: fs.FileSystem, directory: str, crowd: int) -> bool:
    """Check for a local directory with over ``crowd`` entries. Other filesystems list metadata at no extra cost."""
    if isinstance(store, fs.LocalFileSystem):
        with suppress(FileNotFoundError), os.scandir(directory) as entries:
            return next(islice(entries, crowd, None), None) is not None
    return False


def _inspect_files(
    archives: str, portion_bytes: int, opener: FileOpener, rows: Iterator[dict]
) -> Iterator[dict]:
    def with_head(file: dict) -> dict:
        file["is_compressed"] = detect_compression(file["name"]) is not None
        try:
            with opener.open(file["stored_as"], file.get("member")) as stream:
                head = stream.read(HEAD_BYTES)
        except READ_ERRORS as error:
            return file | _format_read_error(error)
        return file | {"head": head if file["is_compressed"] else head[: file["size"]]}

    for row in rows:
        source_file = row | {"name": row["stored_as"], "size": row["stored_size"]}
        try:
            is_archive = re.search(archives, row["stored_as"])
            files = (
                _list_archive_members(opener, row["stored_as"], portion_bytes)
                if is_archive
                else [source_file]
            )
        except READ_ERRORS as error:
            yield source_file | _format_read_error(error)
        else:
            yield from (with_head(row | file) for file in files)


def _list_archive_members(
    opener: FileOpener, stored_as: str, portion_bytes: int
) -> list[dict]:
    """List an archive's files. Small adjacent members share a ``portion``, and thus a task; large ones get their own.

    Members are named under the archive's parent directory if the archive includes their bundle directory,
    and otherwise under a directory named after the archive.
    """
    # Some Windows tools use backslashes as path separators.
    indexed = enumerate(opener.archive(stored_as).infolist())
    entries = {
        index: info
        for index, info in indexed
        if info.file_size or not info.filename.endswith(("/", "\\"))
    }
    names = [
        info.filename.replace("\\", "/") if info.create_system == 0 else info.filename
        for info in entries.values()
    ]
    parent, stem = posixpath.split(re.sub(ARCHIVE_PATTERN, "", stored_as))
    top_dirs = {name.partition("/")[0] if "/" in name else None for name in names}
    are_bundles = all(
        top_dir == stem or re.search(FOLDER_SUFFIX_PATTERN, top_dir or "")
        for top_dir in top_dirs
    )
    is_renamed = (
        len(top_dirs) == 1
        and None not in top_dirs
        and not re.search(FOLDER_SUFFIX_PATTERN, stem)
    )
    prefix = posixpath.join(parent, "" if are_bundles or is_renamed else f"{stem}/")
    end_offsets = accumulate(entry.file_size for entry in entries.values())
    return [
        {
            "name": prefix + name,
            "member": index,
            "size": entry.file_size,
            "portion": end // portion_bytes,
        }
        for name, (index, entry), end in zip(
            names, entries.items(), end_offsets, strict=True
        )
    ]


def _read_blocks(
    split_bytes: int,
    block_bytes: int,
    may_grow: bool,
    opener: FileOpener,
    rows: Iterator[dict],
) -> Iterator[dict]:
    for file in rows:
        reader = TextReader(file["head"], may_grow)
        split = file["split"]
        size = file["size"]
        start = max(file["offset"], len(reader.mark))
        end = sys.maxsize
        try:
            with opener.open(file["stored_as"], file["member"]) as stream:
                if file["member"] is None and not file["is_compressed"]:
                    start = (
                        start
                        if split == file["offset"]
                        else reader.line_start(stream, split, size)
                    )
                    end = reader.line_start(stream, split + split_bytes, size)
                for block in reader.blocks(stream, start, end, block_bytes):
                    remaining_bytes = (
                        None if file["is_compressed"] else size - block.end
                    )
                    yield {
                        "name": file["name"],
                        "rest": remaining_bytes,
                        **block._asdict(),
                    }
        except READ_ERRORS as error:
            yield {"name": file["name"], **_format_read_error(error)}


def _read_contents(opener: FileOpener, rows: Iterator[dict]) -> Iterator[dict]:
    for file in rows:
        try:
            with opener.open(file["stored_as"], file["member"]) as stream:
                yield file if file["reason"] else file | {"content": stream.read()}
        except READ_ERRORS as error:
            yield file | _format_read_error(error)


def _format_read_error(error: Exception) -> dict:
    return {"reason": f"{CANNOT_READ}: {str(error) or type(error).__name__}"}
