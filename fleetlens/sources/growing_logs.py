"""Incremental reads of raw logs that are new, appended to or replaced.

For each log, the ledger tracks the bytes and lines consumed, the unterminated text after them (``unended``), and
the one line needed to parse what follows: the active header or the incomplete record. A log that was truncated
or whose leading bytes changed starts a new ``generation`` and is read from the beginning.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.text import is_true
from fleetlens.operators.joins import spread_join
from fleetlens.operators.trace_logs import find_incomplete_records
from fleetlens.operators.web_logs import get_latest_headers
from fleetlens.sources.ledger import Ledger
from fleetlens.sources.raw_files import FileTree
from fleetlens.sources.scratch import StagedTable, staged, store_and_tally
from fleetlens.sources.text_files import (
    ReadResult,
    file_columns,
    infer_log_type,
    is_in_standard_folder,
    log_path,
    read_files,
    reject_binary_files,
)

LEDGER_METADATA_SCHEMA = """
    path STRING, log_type STRING, modified_at TIMESTAMP, end_offset BIGINT, line_count BIGINT, unended STRING,
    carried_no BIGINT, carried STRING, is_held_back BOOLEAN, is_provisional BOOLEAN
"""


@dataclass(frozen=True)
class LogBatch:
    """The input to one load: the ``lines`` to parse, in the ``log_lines`` schema, and their source ``files``.

    ``files`` holds the updated ledger entries, with the ``new_lines`` consumed and a ``reason`` for rejected
    files. ``may_repeat`` is true if the lines may produce duplicates of previously loaded rows.
    """

    lines: DataFrame
    files: DataFrame
    may_repeat: bool
    has_later_generations: bool

    def without_held_back(self, records_df: DataFrame) -> DataFrame:
        """Filter out deferred trace records, which later lines may still complete."""
        deferred_df = (
            self.files.filter("is_held_back")
            .selectExpr("path", "carried_no AS line_no")
            .dropna()
        )
        return records_df.join(deferred_df, deferred_df.columns, "anti")

    def with_generation(self, df: DataFrame) -> DataFrame:
        """Add the source file's ``generation`` to each parsed row."""
        if not self.has_later_generations:
            return df.withColumn("generation", F.lit(0))
        generations_df = self.files.filter("generation > 0").select(
            "path", "generation"
        )
        return spread_join(df, generations_df, "path", "left").fillna({"generation": 0})

    def replaced(self) -> DataFrame | None:
        """Return the ``path`` and previous ``generation`` of replaced files, or None if there are none."""
        replaced_df = self.files.filter("generation > 0 AND reason IS NULL")
        return (
            replaced_df.selectExpr("path", "generation - 1 AS generation")
            if self.has_later_generations
            else None
        )


class IncrementalLogSource:
    """Reads the logs under ``root`` incrementally (see ``text_files.read_log_files``), tracking progress in a ledger."""

    def __init__(
        self, spark: SparkSession, root: str, ledger_path: str, prefix: str = ""
    ):
        self.ledger = Ledger(spark, ledger_path, LEDGER_METADATA_SCHEMA)
        self._tree = FileTree(spark, root)
        self._prefix = prefix

    @contextmanager
    def next_load(self, final: bool) -> Iterator[LogBatch | None]:
        """Yield the next batch, or None if there is no new data, and commit it to the ledger if the block succeeds.

        Unterminated lines and invalid trailing records are deferred unless the load is ``final``.
        If their file later grows, they are emitted again in their more complete form.
        """
        changed_df, num_changed = self.ledger.unseen(self._tree)
        if not num_changed and not (
            final and self.ledger.files().filter("is_held_back").take(1)
        ):
            yield None
            return
        conditions = {
            "provisional": is_true("before.is_provisional"),
            "later": F.col("generation") > 0,
        }
        files_df, counts = store_and_tally(
            self._resumed(changed_df, final), **conditions
        )
        result = _resolve_log_types(
            reject_binary_files(read_files(self._tree, files_df, may_grow=True))
        )
        lines_df = _stage_lines(result)
        entries_df = staged(_build_ledger_entries(result.files, lines_df, final))
        lines_df = (
            lines_df.unionByName(result.last_lines(*file_columns(F.col("log_type"))))
            if final
            else lines_df
        )
        may_have_duplicates = counts["provisional"] > 0 or not self.ledger.is_in_step()
        with self.ledger.loading(changed_df) as write_entries:
            yield LogBatch(
                lines_df, entries_df, may_have_duplicates, counts["later"] > 0
            )
            write_entries(entries_df)

    def unreadable_files(self) -> DataFrame:
        """Return the ``path`` and ``reason`` of each rejected file."""
        return self.ledger.unreadable().select(
            log_path(self._prefix).alias("path"), "reason"
        )

    def _resumed(self, changed_df: DataFrame, final: bool) -> DataFrame:
        """Return the changed files with their resume offsets. A final load also includes files with deferred data."""
        files_df = self.ledger.with_history(self._tree.files(changed_df))
        if final and self.ledger.load_number():
            deferred_df = (
                self.ledger.files()
                .filter("is_held_back")
                .select("name", F.struct("*").alias("held"))
            )
            files_df = files_df.join(deferred_df, "name", "full").withColumn(
                "before", F.coalesce("before", "held")
            )
        is_replaced = is_true(
            F.expr("size < before.size OR NOT startswith(head, before.head)")
        )
        generation = F.coalesce(
            F.col("before.generation") + is_replaced.cast("int"), F.lit(0)
        )
        path = F.coalesce("before.path", log_path(self._prefix))
        identity_cols = {
            "path": path,
            "generation": generation,
            "before": F.when(~is_replaced, F.col("before")),
        }
        resume_cols = {
            "offset": F.zeroifnull("before.end_offset"),
            "line_count": F.zeroifnull("before.line_count"),
        }
        return files_df.withColumns(identity_cols).withColumns(resume_cols).drop("held")


def _resolve_log_types(result: ReadResult) -> ReadResult:
    """Reuse each log's known type, or infer it. Files that were not opened keep their ledger metadata."""
    known_type = F.expr(
        "CASE WHEN before.line_count > 0 AND before.log_type <> 'text' THEN before.log_type END"
    )
    metadata_cols = {
        name: F.when(F.isnull("stored_as"), F.col(f"before.{name}")).otherwise(
            F.col(name)
        )
        for name in ("size", "head", "modified_at", "unended")
    }
    files_df = result.files.withColumns(metadata_cols).withColumn(
        "log_type", F.coalesce(known_type, infer_log_type())
    )
    return ReadResult(result.blocks, files_df)


def _stage_lines(result: ReadResult) -> DataFrame:
    """Stage the new complete lines and those carried over from the previous load, partitioned by log type.

    The parsers scan these lines several times. Staging joins the text to its file metadata only once and lets
    each scan read only its own log type.
    """
    columns = file_columns(F.col("log_type"))
    carryover_df = result.files.filter("reason IS NULL AND before.carried IS NOT NULL")
    lines_df = result.whole_lines(*columns).union(
        carryover_df.select(*columns, "before.carried_no", "before.carried")
    )
    return StagedTable(lines_df.sparkSession, "log_type").add(lines_df)


def _build_ledger_entries(
    files_df: DataFrame, lines_df: DataFrame, final: bool
) -> DataFrame:
    """Build the ledger entries to commit once the complete lines in ``lines_df`` are loaded.

    A file outside the standard directories with no header or record yet may turn out to be a web log, in which
    case its first lines will be needed. Its offset is therefore not advanced.
    """
    carryover_df = (
        get_latest_headers(lines_df)
        .union(find_incomplete_records(lines_df))
        .toDF("path", "carried_no", "carried")
    )
    is_consumed = (
        is_in_standard_folder("path")
        | F.isnotnull("first_sign")
        | (F.col("line_count") > 0)
    )
    is_incomplete = F.expr(
        "unended IS NOT NULL OR log_type = 'trace' AND carried IS NOT NULL"
    )
    new_line_count = F.when(is_consumed, F.col("new_lines")).otherwise(0)
    metadata_cols = {
        "new_lines": new_line_count,
        "line_count": F.col("line_count") + new_line_count,
        "end_offset": F.coalesce(F.when(is_consumed, F.col("end_offset")), "offset"),
        "is_held_back": is_incomplete & F.lit(not final),
        "is_provisional": is_incomplete
        & (F.lit(final) | is_true("before.is_provisional")),
    }
    return (
        files_df.join(carryover_df, "path", "left")
        .withColumns(metadata_cols)
        .drop("before", "outline")
    )
