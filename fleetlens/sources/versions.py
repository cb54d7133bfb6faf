"""Versioned outputs with atomic, full-overwrite semantics.

Every run writes a new version directory and then commits it with a completion marker::

    <output>/v00000001/devices.parquet
    <output>/v00000001/device_collections.parquet
    <output>/v00000001/_COMPLETE

The highest-numbered complete version is the current one. A rerun therefore replaces the previous result, a
failed run has no visible effect, and tables written together are committed together. Nothing is
renamed or deleted, which keeps this safe on object stores. Concurrent writers to an output are not supported.

Reports consumed by downstream systems need a fixed path instead. ``replacement`` writes to a staging directory
and then renames it into place, archiving the previous report in the sibling directory ``_<name>.versions``.
"""

import posixpath
import re
import uuid
from collections.abc import Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from fleetlens.sources import folders

COMPLETE_MARKER = "_COMPLETE"
_VERSION_NAME_PATTERN = re.compile(r"v\d{8}")


@contextmanager
def new_version(spark: SparkSession, output: str) -> Iterator[str]:
    """Yield the next version directory and commit it if the block exits without an error."""
    version_dir = _next_version(spark, output)
    yield version_dir
    folders.create_file(spark, f"{version_dir}/{COMPLETE_MARKER}")


@contextmanager
def replacement(spark: SparkSession, output: str) -> Iterator[str]:
    """Yield a staging directory that is renamed to ``output`` if the block exits without an error.

    If ``output`` contains anything other than a previous result, raise ``FileExistsError`` without modifying it.
    """
    entry_names = folders.list_entry_names(spark, output)
    if COMPLETE_MARKER not in entry_names and entry_names != _list_version_names(
        spark, output
    ):
        raise FileExistsError(f"{output} holds something other than an earlier report")
    parent, name = posixpath.split(output.rstrip("/"))
    archive_dir = posixpath.join(parent, f"_{name}.versions")
    staging_dir = f"{archive_dir}/draft-{uuid.uuid4().hex}"
    yield staging_dir
    folders.create_file(spark, f"{staging_dir}/{COMPLETE_MARKER}")
    if folders.exists(spark, output):
        folders.rename(spark, output, _next_version(spark, archive_dir))
    folders.rename(spark, staging_dir, output)


def iter_complete_versions(spark: SparkSession, output: str) -> Iterator[str]:
    """Yield the directories of all complete versions, newest first."""
    for name in reversed(_list_version_names(spark, output)):
        if folders.exists(spark, f"{output}/{name}/{COMPLETE_MARKER}"):
            yield f"{output}/{name}"


def current_version(spark: SparkSession, output: str) -> str:
    """Return the directory containing the output of the latest successful run."""
    if folders.exists(spark, f"{output}/{COMPLETE_MARKER}"):
        return output
    version_dir = next(iter_complete_versions(spark, output), None)
    if version_dir is None:
        raise FileNotFoundError(f"{output} has no complete version")
    return version_dir


def write_tables(
    spark: SparkSession, directory: str, tables: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Write the tables concurrently to ``<directory>/<name>.parquet`` and return DataFrames that read them back."""

    def write_table(name: str) -> DataFrame:
        path = f"{directory}/{name}.parquet"
        tables[name].write.parquet(path)
        return spark.read.schema(tables[name].schema).parquet(path)

    with ThreadPoolExecutor(len(tables)) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(write_table), name)
            for name in tables
        }
    return {name: future.result() for name, future in futures.items()}


def publish_tables(
    spark: SparkSession, output: str, **tables: DataFrame
) -> dict[str, DataFrame]:
    """Atomically publish the tables as the next output version and return DataFrames that read them back."""
    with new_version(spark, output) as version_dir:
        return write_tables(spark, version_dir, tables)


def _next_version(spark: SparkSession, output: str) -> str:
    versions = _list_version_names(spark, output)
    return f"{output}/v{int(versions[-1][1:]) + 1 if versions else 1:08d}"


def _list_version_names(spark: SparkSession, output: str) -> list[str]:
    return [
        name
        for name in folders.list_entry_names(spark, output)
        if _VERSION_NAME_PATTERN.fullmatch(name)
    ]
