"""Read logs from any of the three supported sources and load them into tables."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from fleetlens.operators import tails, trace_logs, update_scans, web_logs
from fleetlens.sources import folders, ngram_index
from fleetlens.sources.growing_logs import IncrementalLogSource
from fleetlens.sources.log_tables import TRACE_TABLE, WEB_TABLE, LogTable
from fleetlens.sources.scratch import staged
from fleetlens.sources.tables import DataDir, read_table
from fleetlens.sources.text_files import (
    LogFiles,
    read_log_files,
    read_log_tails,
    root_prefix,
)
from fleetlens.sources.versions import publish_tables


@dataclass
class LogSource:
    """Log reader for tables under ``ingested``, raw files under ``log_root`` or, by default, the ``log_lines`` table.

    ``log_root`` usually contains ``web`` and ``bundles`` directories. If it has neither, it is treated as ``top_folder``.
    """

    spark: SparkSession
    data_dir: DataDir
    log_root: str | None = None
    ingested: str | None = None
    top_folder: str | None = None

    def __post_init__(self):
        if self.log_root and self.ingested:
            raise ValueError(
                "give either a folder of raw logs or one of ingested tables, not both"
            )
        if self.ingested and not folders.exists(self.spark, self.ingested):
            raise FileNotFoundError(self.ingested)

    def lines(self) -> DataFrame:
        """Return the unparsed log lines."""
        return (
            self._files.lines
            if self.log_root
            else read_table(self.spark, self.data_dir, "log_lines")
        )

    def unreadable_files(self) -> dict[str, DataFrame]:
        """Return the unreadable files report keyed by table name, or an empty dict when not reading raw files."""
        return {"unreadable_files": self._files.unreadable} if self.log_root else {}

    def web_entries(self) -> DataFrame:
        """Return web log entries as parsed by ``web_logs.parse_web_lines``."""
        return (
            WEB_TABLE.read(self.spark, self.ingested)
            if self.ingested
            else web_logs.parse_web_lines(self.lines())
        )

    def trace_entries(self, mentioning: Sequence[str] | None = None) -> DataFrame:
        """Return ``trace_logs.parse_trace_lines`` entries. Those with no phrase from ``mentioning`` may be pruned."""
        if self.ingested:
            candidate_files = ngram_index.find_candidate_files(
                self.spark, f"{self.ingested}/{TRACE_TABLE.name}", mentioning
            )
            return TRACE_TABLE.read(self.spark, self.ingested, files=candidate_files)
        return trace_logs.parse_trace_lines(self.lines(), mentioning)

    def requests(self, last: int | None = None) -> DataFrame:
        """Return valid web requests. With ``last=N``, all but the last N of each log may be pruned."""
        if last is None or self.ingested:
            return web_logs.filter_valid_requests(self.web_entries())
        return self._tails("web", tails.last_requests, last)

    def records(self, last: int | None = None) -> DataFrame:
        """Return valid trace records. With ``last=N``, all but the last N of each log may be pruned."""
        if last is None or self.ingested:
            return trace_logs.filter_valid_records(self.trace_entries())
        return self._tails("trace", tails.last_records, last)

    def search(self, phrases: Sequence[str]) -> DataFrame:
        """Search the trace logs for ``phrases`` using ``update_scans.find_phrase_matches``."""
        return update_scans.find_phrase_matches(
            trace_logs.filter_valid_records(self.trace_entries(mentioning=phrases)),
            phrases,
        )

    def matches(self, *phrases: str) -> DataFrame:
        """Return phrase match locations in the trace logs, staged so the logs are scanned only once."""
        return staged(self.search(phrases).drop("message"))

    def load_into(
        self,
        table: LogTable,
        output_dir: str,
        parse: Callable[[DataFrame], DataFrame],
        prefix: str | None = None,
    ) -> DataFrame:
        """Load parsed lines into ``table`` under ``output_dir`` and return the table. Raw files are read incrementally."""
        if not self.log_root:
            table.add(parse(self.lines()), output_dir)
            return table.read(self.spark, output_dir)
        source = IncrementalLogSource(
            self.spark,
            self.log_root,
            f"{output_dir}/{table.name}_ledger",
            prefix or self.prefix,
        )
        with source.next_load(final=True) as batch:
            if batch:
                table.add(
                    batch.with_generation(parse(batch.lines)),
                    output_dir,
                    retiring=batch.replaced(),
                )
        if batch:
            publish_tables(
                self.spark,
                f"{output_dir}/{table.name}_unreadable",
                unreadable_files=source.unreadable_files(),
            )
        return table.read(self.spark, output_dir)

    @cached_property
    def prefix(self) -> str:
        """The path prefix prepended to raw file names."""
        return (
            root_prefix(self.spark, self.log_root, self.top_folder)
            if self.top_folder
            else ""
        )

    def _tails(
        self, log_type: str, tail_fn: Callable[[DataFrame, int], DataFrame], count: int
    ) -> DataFrame:
        if self.log_root:
            return read_log_tails(
                self.spark, self.log_root, log_type, tail_fn, count, self.prefix
            )
        return tail_fn(self.lines(), count)

    @cached_property
    def _files(self) -> LogFiles:
        return read_log_files(self.spark, self.log_root, prefix=self.prefix)
