"""Read raw log files as numbered lines.

Lines are numbered within each block of a file, then offset by the cumulative line count of the preceding
blocks, so no file has to fit in one task.
"""

import logging
from collections.abc import Callable
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.operators.bundles import BUNDLES_FOLDER, FOLDER_SUFFIX_PATTERN
from fleetlens.operators.tails import (
    LOOKBACK_GROWTH_FACTOR,
    find_logs_with_too_few_entries,
)
from fleetlens.operators.trace_logs import OPENING
from fleetlens.operators.web_logs import FIELDS_DIRECTIVE
from fleetlens.sources import folders
from fleetlens.sources.raw_files import FileTree
from fleetlens.sources.scratch import staged, store_and_count

WEB_FOLDER = "web"
# Agents rotate a full log by renaming it from '.log' to '.lo_'.
TRACE_FILE_PATTERN = r"(?i)\.lo[g_](\.gz)?\z"
# Initial lookback per requested entry when reading a log's tail.
BYTES_PER_ENTRY = 2048


class LogFiles(NamedTuple):
    """A ``log_lines`` table, plus the ``path`` and ``reason`` of each rejected file."""

    lines: DataFrame
    unreadable: DataFrame


class ReadResult(NamedTuple):
    """Staged text ``blocks`` and their source ``files``, with per-file summary columns.

    These are the complete line count (``new_lines``), the byte offset after those lines (``end_offset``), the
    unterminated last line (``unended``), the first log format detected, 'web' or 'trace' (``first_sign``), and
    whether any line starts a trace record (``has_record``). Files with a rejection ``reason`` produce no lines.
    """

    blocks: DataFrame
    files: DataFrame

    def whole_lines(self, *columns: Column | str) -> DataFrame:
        """Return ``line_no`` and ``line`` for newline-terminated lines, with the given file-level columns."""
        metadata = F.struct(*columns).alias("of_file")
        block_index = self.files.filter("reason IS NULL").select(
            "name", "line_count", metadata, F.inline("outline")
        )
        lines = F.slice(
            F.split(F.replace("text", F.lit("\r\n"), F.lit("\n")), "\n"),
            1,
            F.col("n_lines"),
        )
        return (
            self.blocks.select("name", "start", "n_lines", "text")
            .join(block_index, ["name", "start"])
            .select("*", F.posexplode(lines).alias("place", "line"))
            .select(
                "of_file.*",
                F.expr("line_count + lines_before + place + 1 AS line_no"),
                "line",
            )
        )

    def last_lines(self, *columns: Column | str) -> DataFrame:
        """Return ``line_no`` and ``line`` for unterminated last lines, with the given file-level columns."""
        line_no = F.col("line_count") + F.col("new_lines") + 1
        unterminated = self.files.filter("reason IS NULL AND unended IS NOT NULL")
        return unterminated.select(
            *columns, line_no.alias("line_no"), F.col("unended").alias("line")
        )


def read_files(
    tree: FileTree,
    files: DataFrame,
    may_grow: bool = False,
    last_bytes: int | None = None,
) -> ReadResult:
    """Read the files in staged ``tree.files`` rows. Those with an ``offset`` resume there, after ``line_count`` lines.

    Blocks before a file's final ``last_bytes`` bytes keep only their line count and last field header. Such
    files are flagged with ``is_skimmed``.
    """
    files = (
        files
        if "line_count" in files.columns
        else files.withColumn("line_count", F.lit(0).cast("long"))
    )
    header_at, record_at = (
        _find_line_with_prefix(prefix) for prefix in (FIELDS_DIRECTIVE, OPENING)
    )
    is_before_tail = F.col("rest") >= F.lit(last_bytes)
    text = F.when(
        is_before_tail, F.when(header_at.isNotNull(), _last_header())
    ).otherwise(F.col("text"))
    block_columns = {
        "header_at": header_at,
        "record_at": record_at,
        "is_skimmed": is_before_tail,
        "text": text,
    }
    blocks = staged(tree.blocks(files, may_grow).withColumns(block_columns))
    log_format = F.expr(
        "CASE least(header_at, record_at) WHEN header_at THEN 'web' WHEN record_at THEN 'trace' END"
    )
    lines_before = F.sum("n_lines").over(
        Window.partitionBy("name").orderBy("start")
    ) - F.col("n_lines")
    file_stats = (
        blocks.withColumn("lines_before", lines_before)
        .groupBy("name")
        .agg(
            F.collect_list(F.struct("start", "lines_before")).alias("outline"),
            F.sum("n_lines").alias("new_lines"),
            F.max(F.when(F.col("n_lines") > 0, F.col("end"))).alias("end_offset"),
            F.max("unended").alias("unended"),
            F.min_by(log_format, F.when(log_format.isNotNull(), F.col("start"))).alias(
                "first_sign"
            ),
            F.bool_or(F.isnotnull("record_at")).alias("has_record"),
            F.bool_or("is_skimmed").alias("is_skimmed"),
            F.min("reason").alias("failure"),
        )
    )
    enriched_files = files.join(file_stats, "name", "left").fillna({"new_lines": 0})
    enriched_files = enriched_files.withColumn(
        "reason", F.coalesce("reason", "failure")
    ).drop("failure")
    enriched_files, failure_count = store_and_count(
        staged, enriched_files, F.isnotnull("reason")
    )
    if failure_count:
        logging.getLogger(__name__).warning(
            "%d files could not be read and were set aside", failure_count
        )
    return ReadResult(blocks, enriched_files)


def reject_binary_files(result: ReadResult) -> ReadResult:
    """Reject files as 'NOT_TEXT' if they begin with many control characters and have no detected log format."""
    head = F.decode("head", "ISO-8859-1")
    control_count = F.regexp_count(head, F.lit(r"[\x00-\x08\x0E-\x1A]"))
    is_binary = ~head.rlike(r"\A(?:\xFF\xFE|\xFE\xFF)") & (
        control_count > F.greatest(F.length(head) / 20, F.lit(1))
    )
    reason = F.when(
        is_binary & F.isnull("first_sign") & (F.col("line_count") == 0), "NOT_TEXT"
    )
    return ReadResult(
        result.blocks, result.files.withColumn("reason", F.coalesce("reason", reason))
    )


def read_log_files(
    spark: SparkSession, root: str, log_type: str | None = None, prefix: str = ""
) -> LogFiles:
    """Read all plain, compressed or zipped files under ``root``, regardless of file or directory name.

    Paths are built by ``log_path``. Unless ``log_type`` is given, each file's type comes from ``infer_log_type``.
    """
    tree = FileTree(spark, root)
    files = staged(tree.files().withColumn("path", log_path(prefix)))
    result = reject_binary_files(read_files(tree, files, may_grow=True))
    return LogFiles(
        _build_log_lines(result, F.lit(log_type) if log_type else infer_log_type()),
        unreadable(result.files),
    )


def read_log_tails(
    spark: SparkSession,
    root: str,
    log_type: str,
    last: Callable[[DataFrame, int], DataFrame],
    count: int,
    prefix: str,
) -> DataFrame:
    """Apply ``last(lines, count)`` to the trailing blocks of the logs of one type under ``root``.

    Lines in earlier blocks are counted as they are read, but not stored. Only logs whose trailing blocks contain
    too few entries are reread, with a larger lookback.
    """
    tree = FileTree(spark, root)
    lookback_bytes = BYTES_PER_ENTRY * max(count, 1)
    tails = []
    files = staged(tree.files().withColumn("path", log_path(prefix)))
    while True:
        result = read_files(tree, files, may_grow=True, last_bytes=lookback_bytes)
        entries = staged(last(_build_log_lines(result, infer_log_type()), count))
        truncated = result.files.filter(
            F.col("is_skimmed") & F.isnull("reason") & (infer_log_type() == log_type)
        )
        files, pending_count = store_and_count(
            staged,
            find_logs_with_too_few_entries(truncated, entries, count).select(
                *files.columns
            ),
        )
        if not pending_count:
            return reduce(DataFrame.unionByName, tails, entries)
        tails.append(entries.join(files, "path", "anti"))
        lookback_bytes *= LOOKBACK_GROWTH_FACTOR


def unreadable(files: DataFrame) -> DataFrame:
    """Return the ``path`` and ``reason`` of each rejected log file."""
    return files.dropna(subset="reason").select("path", "reason")


def is_in_standard_folder(path: str) -> Column:
    """Check whether a path is in a standard directory: ``web/<host>`` or ``bundles/<device>-yyyy-MM-dd-HH-mm``."""
    return F.col(path).rlike(rf"\A(?:{WEB_FOLDER}|{BUNDLES_FOLDER})/")


def root_prefix(spark: SparkSession, root: str, top_folder: str) -> str:
    """Return ``top_folder`` as a path prefix if ``root`` contains neither standard directory, else an empty string."""
    has_standard_dir = any(
        folders.exists(spark, f"{root}/{name}") for name in (WEB_FOLDER, BUNDLES_FOLDER)
    )
    return "" if has_standard_dir else f"{top_folder}/"


def log_path(prefix: str) -> Column:
    """Return a file's ``name``, prepending ``prefix`` unless it is already in a standard directory."""
    return F.when(is_in_standard_folder("name"), F.col("name")).otherwise(
        F.concat(F.lit(prefix), "name")
    )


def file_columns(log_type: Column) -> list[Column]:
    """Return the file-level ``log_lines`` columns. For non-standard paths, the top-level directory is the host."""
    host_dir = F.regexp_extract(
        "path", rf"\A(?:{WEB_FOLDER}/|{BUNDLES_FOLDER}/)?([^/]*)/", 1
    )
    host = F.regexp_replace(host_dir, f"{FOLDER_SUFFIX_PATTERN}(?!-[0-9]).*", "")
    return [
        F.col("path"),
        host.alias("host"),
        log_type.alias("log_type"),
        F.col("modified_at").alias("shipped_at"),
    ]


def infer_log_type() -> Column:
    """Infer the log type of a file that has been read.

    Web logs are files under ``web``, and files outside bundles in which a field header precedes any
    trace record. Of the rest, '.log' files and files containing a trace record are trace logs.
    """
    path = F.col("path")
    is_web = path.startswith(f"{WEB_FOLDER}/") | (
        F.col("first_sign") == "web"
    ) & ~path.startswith(f"{BUNDLES_FOLDER}/")
    return (
        F.when(is_web, "web")
        .when(path.rlike(TRACE_FILE_PATTERN) | F.col("has_record"), "trace")
        .otherwise("text")
    )


def _build_log_lines(result: ReadResult, log_type: Column) -> DataFrame:
    lines = result.whole_lines(*file_columns(log_type)).union(
        result.last_lines(*file_columns(log_type))
    )
    return lines.select("path", "line_no", "host", "log_type", "shipped_at", "line")


def _last_header() -> Column:
    after_directive = F.substring_index(
        F.concat(F.lit("\n"), "text"), f"\n{FIELDS_DIRECTIVE}", -1
    )
    return F.concat(
        F.lit(FIELDS_DIRECTIVE),
        F.substring_index(after_directive, "\n", 1),
        F.lit("\n"),
    )


def _find_line_with_prefix(start: str) -> Column:
    """Return the position in a block's text of the first line beginning with ``start``, or null if there is none."""
    return F.nullif(
        F.instr(F.concat_ws("", F.lit("\n"), "text", "unended"), f"\n{start}"), F.lit(0)
    )
