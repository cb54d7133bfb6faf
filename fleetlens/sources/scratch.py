"""Intermediate results in the shared folder named by ``spark.checkpoint.dir``.

Both kinds outlive the executors that made them and cut the lineage of iterative jobs. A *staged* table
is Parquet: it has a measured size, so Spark broadcasts it only if it is really small, and later steps
read just the columns they need. A *checkpoint* is quicker to take but inherits its size estimate, so it
suits loops that only ever narrow a table down.

A staged table is removed when its ``staging_scope`` ends, and at the latest when the application exits.
"""

import atexit
import logging
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from fleetlens.sources import folders
from fleetlens.sources.settings import changed_setting

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
OPEN_WRITERS_SETTING = "spark.sql.maxConcurrentOutputFileWriters"

_staging_scope: ContextVar[list[str] | None] = ContextVar(
    "staged_folders", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the scratch directory shared by all executors.

    It must be configured except in local mode, which falls back to a temporary directory deleted when Python exits.
    """
    shared_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if shared_dir:
        return shared_dir.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="fleetlens-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    spark.sparkContext.setCheckpointDir(temp_dir)
    return spark.sparkContext.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_folder(spark)}/fleetlens-{spark.sparkContext.applicationId}/{prefix}-{uuid.uuid4().hex}"


def output_folder(spark: SparkSession, output_dir: str | None, name: str) -> str:
    """Return the path for the output ``name``, under ``output_dir`` or a new scratch directory if that is None."""
    path = f"{(output_dir or new_scratch_path(spark, 'output')).rstrip('/')}/{name}"
    if not output_dir:
        logging.getLogger(__name__).warning(
            "No output_dir was given, so %s goes to scratch space: %s", name, path
        )
    return path


def resolve_output_root(
    spark: SparkSession, output_dir: str | None, job_name: str
) -> str:
    """Return the root directory for a job with several outputs: ``output_dir`` if given, else a scratch directory."""
    return (
        output_dir.rstrip("/") if output_dir else output_folder(spark, None, job_name)
    )


class StagedTable:
    """An appendable Parquet table in a new scratch directory, partitioned by the given columns."""

    def __init__(self, spark: SparkSession, *partition_columns: str):
        self._spark = spark
        self._divided_by = partition_columns
        self._folder = new_scratch_path(spark, "stage")
        if (staged_paths := _staging_scope.get()) is not None:
            staged_paths.append(self._folder)

    def add(self, rows: DataFrame) -> DataFrame:
        """Append the rows and return the full table."""
        rows.write.mode("append").parquet(
            self._folder, partitionBy=self._divided_by or None
        )
        folders.remove_at_exit(self._spark, self._folder)
        return self._spark.read.schema(rows.schema).parquet(self._folder)


def staged(rows: DataFrame) -> DataFrame:
    """Materialize the rows as a staged table and read them back."""
    return StagedTable(rows.sparkSession).add(rows)


def checkpointed(rows: DataFrame) -> DataFrame:
    """Materialize the rows as a reliable checkpoint."""
    spark = rows.sparkSession
    shared_dir = get_shared_folder(spark)
    if folders.absolute_path(spark, shared_dir) not in (
        spark.sparkContext.getCheckpointDir() or ""
    ):
        spark.sparkContext.setCheckpointDir(shared_dir)
    return rows.checkpoint()


def store_and_count(
    store: Callable[[DataFrame], DataFrame],
    rows: DataFrame,
    condition: Column | None = None,
) -> tuple[DataFrame, int]:
    """Materialize rows with ``staged`` or ``checkpointed``, counting those matching ``condition`` in the same pass."""
    observation = Observation()
    count_expr = F.count("*") if condition is None else F.count_if(condition)
    return (
        store(rows.observe(observation, count_expr.alias("rows"))),
        observation.get["rows"],
    )


def store_and_tally(
    rows: DataFrame, **conditions: Column
) -> tuple[DataFrame, dict[str, int]]:
    """Stage the rows, counting those matching each named condition in the same pass."""
    observation = Observation()
    count_exprs = [
        F.count_if(condition).alias(name) for name, condition in conditions.items()
    ]
    return staged(rows.observe(observation, *count_exprs)), observation.get


@contextmanager
def open_writers(spark: SparkSession, count: int) -> Iterator[None]:
    """Temporarily let each task write up to ``count`` table partitions concurrently instead of sorting its rows."""
    # Spark falls back to sorting as soon as it reaches the limit, so allow one extra writer.
    with changed_setting(spark, OPEN_WRITERS_SETTING, lambda _: count + 1):
        yield


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps concurrently in the caller's context and return their results."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
    return [future.result() for future in futures]


@contextmanager
def staging_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the tables staged in this context on exit. DataFrames that depend on them must be consumed inside it."""
    staged_paths: list[str] = []
    token = _staging_scope.set(staged_paths)
    try:
        yield
    finally:
        _staging_scope.reset(token)
        for path in staged_paths:
            folders.remove(spark, path)
