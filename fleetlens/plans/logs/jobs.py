"""Jobs that ingest and search logs.

Every job reads the ``log_lines`` table or, given ``log_root``, a directory tree of raw files, which may be
compressed or zipped: web logs in one directory per host, trace logs and other text in one directory per bundle.
The ingest jobs append to a table partitioned by day and return that table. Ingestion is idempotent, and files
that have grown or been replaced are reflected with their current content. Per-file offsets are tracked in
``<table>_ledger``, so unchanged files are skipped and appended files resume from the last complete line.
Unreadable files are recorded in ``<table>_unreadable``.

The search jobs also accept ``ingested``, the ``output_dir`` of the ingest jobs, in which case they skip parsing.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens import defaults
from fleetlens.operators import (
    bundles,
    log_index,
    message_templates,
    trace_logs,
    update_scans,
    web_logs,
)
from fleetlens.operators.bundles import BUNDLES_FOLDER
from fleetlens.operators.diagnostics import current_snapshots
from fleetlens.operators.lines import length_without_partial_char
from fleetlens.operators.update_scans import (
    SCAN_ERROR_CODES,
    SCAN_STARTED,
    SCAN_SUCCEEDED,
)
from fleetlens.plans.logs.archives import load_bundles
from fleetlens.plans.logs.inputs import LogSource
from fleetlens.sources import folders, ngram_index
from fleetlens.sources.daily_tables import DAY_COLUMN
from fleetlens.sources.log_tables import BUNDLE_TABLE, LINE_KEY, TRACE_TABLE, WEB_TABLE
from fleetlens.sources.scratch import output_folder, resolve_output_root, staged
from fleetlens.sources.tables import DataDir, read_table
from fleetlens.sources.text_files import WEB_FOLDER
from fleetlens.sources.trace_files import append_records
from fleetlens.sources.versions import publish_tables, replacement, write_tables
from fleetlens.streaming.log_follower import LogFollower

WEB_TAIL, TRACE_TAIL, CLIENT_TAIL = 100, 10, 1000


def web_log_ingest(
    spark: SparkSession,
    data_dir: DataDir,
    output_dir: str | None = None,
    *,
    log_root: str | None = None,
) -> DataFrame:
    """Ingest web server logs, parsing each file according to its own headers.

    Appends requests, with all their named fields, to ``web_log/section=accepted`` and malformed lines,
    with their raw text and error, to ``web_log/section=quarantine``.
    """
    source = _web_log_source(spark, data_dir, log_root)
    output_root = resolve_output_root(spark, output_dir, "web_log_ingest")
    return source.load_into(WEB_TABLE, output_root, web_logs.parse_web_lines).drop(
        "fields", "raw_text", "raw_length"
    )


def trace_log_ingest(
    spark: SparkSession,
    data_dir: DataDir,
    output_dir: str | None = None,
    *,
    log_root: str | None = None,
    indexed: bool = False,
) -> DataFrame:
    """Ingest management agent trace logs, one row per record.

    Appends valid records to ``trace_log/section=accepted`` and invalid ones, with their raw text, to
    ``trace_log/section=quarantine``. With ``indexed``, also builds an n-gram index on the messages of all
    unindexed data files, so that searches can skip files that cannot match.
    """
    source = _bundle_log_source(spark, data_dir, log_root)
    output_root = resolve_output_root(spark, output_dir, "trace_log_ingest")
    trace_df = source.load_into(TRACE_TABLE, output_root, trace_logs.parse_trace_lines)
    if indexed:
        ngram_index.index_new_files(
            spark, f"{output_root}/{TRACE_TABLE.name}", "message"
        )
    return trace_df.drop("raw_text", "raw_length")


def diagnostic_bundle_ingest(
    spark: SparkSession,
    data_dir: DataDir,
    output_dir: str | None = None,
    *,
    log_root: str | None = None,
) -> DataFrame:
    """Ingest every line of the diagnostic bundles, with its machine, collection time and source file.

    Appends to ``bundle_lines``. Directories whose names lack a machine and time go to ``badly_named_bundles``.
    """

    def parse_bundle_lines(lines_df: DataFrame) -> DataFrame:
        return staged(
            bundles.bundle_lines(lines_df).withColumn(
                "raw_length", length_without_partial_char("line")
            )
        )

    output_root = resolve_output_root(spark, output_dir, "diagnostic_bundle_ingest")
    bundle_df = _bundle_log_source(spark, data_dir, log_root).load_into(
        BUNDLE_TABLE, output_root, parse_bundle_lines, prefix=f"{BUNDLES_FOLDER}/"
    )
    invalid_folders_df = bundles.find_invalid_folders(
        BUNDLE_TABLE.read(spark, output_root, where=F.isnull(DAY_COLUMN))
    )
    publish_tables(
        spark, f"{output_root}/badly_named_bundles", folders=invalid_folders_df
    )
    return bundle_df.drop("raw_length")


def bundle_archive_run(
    spark: SparkSession,
    data_dir: DataDir,
    output_dir: str | None = None,
    *,
    bundle_root: str,
) -> DataFrame:
    """Ingest a directory of diagnostic bundles, zipped or extracted, and return an index of their contents.

    Each file is classified by content as a registry export, a trace log or other text. Its rows are appended, with
    machine, collection time and source file, to ``bundle_registry_values``, ``bundle_trace_records`` or
    ``bundle_text_lines``, and invalid rows to ``bundle_quarantine``. Writes ``bundle_report`` with the ``index``
    and the ``damaged`` archives and members. Bundles are deduplicated across deliveries and formats.
    """
    output_root = resolve_output_root(spark, output_dir, "bundle_archive_run")
    report_tables = load_bundles(spark, bundle_root, output_root)
    with replacement(spark, f"{output_root}/bundle_report") as staging_dir:
        write_tables(spark, staging_dir, report_tables)
    return report_tables["index"]


def log_troubleshooting_run(
    spark: SparkSession,
    data_dir: DataDir,
    output_dir: str | None = None,
    *,
    log_root: str | None = None,
    ingested: str | None = None,
    incremental: bool = False,
    web_tail: int = WEB_TAIL,
    trace_tail: int = TRACE_TAIL,
    client_tail: int = CLIENT_TAIL,
    client_ip: str = defaults.CLIENT_ADDRESS,
    codes: Sequence[str] = SCAN_ERROR_CODES,
) -> DataFrame:
    """Run all tail and search queries on the web and trace logs, and return an index of each file's contents.

    Overwrites ``log_troubleshooting`` with one table per section, the ``rejected_rows`` with their raw text, the
    ``unreadable_files`` of a raw log directory and the ``index``. Logs are parsed only once.

    An ``incremental`` run on a raw log directory persists the parsed logs in ``output_dir``, like ``log_follow_run``.
    Later runs skip unchanged files and resume appended files from the last complete line. Their results still
    include logs that have since been deleted from the directory.
    """
    if incremental and not (log_root and output_dir):
        raise ValueError(
            "an incremental run needs a folder of raw logs and an output folder"
        )
    source = LogSource(spark, data_dir, log_root, ingested)
    output_path = output_folder(spark, output_dir, "log_troubleshooting")
    if incremental:
        follower = LogFollower(spark, log_root, output_dir)
        follower.load(final=True)
        folders.create_folder(spark, output_dir)
        source = LogSource(spark, data_dir, ingested=output_dir)
        error_tables = {"unreadable_files": follower.unreadable_files()}
    else:
        error_tables = source.unreadable_files()
    web_df = source.web_entries().drop("fields")
    trace_df = source.trace_entries()
    if not source.ingested:
        web_df = staged(web_df)
        trace_df = staged(trace_df)
    requests_df = web_logs.filter_valid_requests(web_df)
    records_df = trace_logs.filter_valid_records(trace_df)
    matches_df = staged(
        update_scans.find_phrase_matches(
            records_df, [SCAN_STARTED, SCAN_SUCCEEDED, *codes]
        ).drop("message")
    )
    sections = {
        "web_log_tail": web_logs.get_latest_requests(requests_df, web_tail),
        "trace_log_tail": trace_logs.get_latest_records(records_df, trace_tail),
        "client_requests": web_logs.client_requests(
            requests_df, client_ip, client_tail
        ),
        "successful_scans": update_scans.successful_scans(matches_df),
        "errors_after_scan": update_scans.errors_after_scan(matches_df, codes),
        "rejected_rows": log_index.rejected_rows(web_df, trace_df),
    }
    with replacement(spark, output_path) as staging_dir:
        index_df = log_index.build_file_index(
            web_df, trace_df, write_tables(spark, staging_dir, sections | error_tables)
        )
        write_tables(spark, staging_dir, {"index": index_df})
    return spark.read.schema(index_df.schema).parquet(f"{output_path}/index.parquet")


def web_log_tail(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    count: int = WEB_TAIL,
    log_root: str | None = None,
    ingested: str | None = None,
) -> DataFrame:
    """Return the last ``count`` requests of each web log."""
    return web_logs.get_latest_requests(
        _web_log_source(spark, data_dir, log_root, ingested).requests(last=count), count
    )


def client_requests(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    client_ip: str = defaults.CLIENT_ADDRESS,
    count: int = CLIENT_TAIL,
    log_root: str | None = None,
    ingested: str | None = None,
) -> DataFrame:
    """Return the requests from ``client_ip`` among the last ``count`` requests of each web log."""
    return web_logs.client_requests(
        _web_log_source(spark, data_dir, log_root, ingested).requests(last=count),
        client_ip,
        count,
    )


def policy_storm_clients(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    at_least: int = web_logs.STORM_REQUEST_THRESHOLD,
    log_root: str | None = None,
    ingested: str | None = None,
) -> DataFrame:
    """Find clients that sent ``at_least`` or more requests to a single server within a minute."""
    return web_logs.find_storm_clients(
        _read_web_requests(spark, data_dir, log_root, ingested), at_least
    )


def refused_clients(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    log_root: str | None = None,
    ingested: str | None = None,
) -> DataFrame:
    """Find client IPs that received HTTP 403 responses and match them to devices."""
    requests_df = _read_web_requests(spark, data_dir, log_root, ingested)
    return web_logs.find_forbidden_clients(
        requests_df, read_table(spark, data_dir, "devices")
    )


def approx_distinct_web_clients(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    log_root: str | None = None,
    ingested: str | None = None,
) -> DataFrame:
    """Estimate the distinct client count for each server, per day and overall."""
    return web_logs.estimate_distinct_clients(
        _read_web_requests(spark, data_dir, log_root, ingested)
    )


def approx_request_latency(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    log_root: str | None = None,
    ingested: str | None = None,
) -> DataFrame:
    """Estimate typical and tail latency for each server and URI."""
    return web_logs.estimate_request_latency(
        _read_web_requests(spark, data_dir, log_root, ingested)
    )


def trace_log_tail(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    count: int = TRACE_TAIL,
    log_root: str | None = None,
    ingested: str | None = None,
) -> DataFrame:
    """Return the last ``count`` records of each trace log."""
    return trace_logs.get_latest_records(
        _bundle_log_source(spark, data_dir, log_root, ingested).records(last=count),
        count,
    )


def trace_log_write(
    spark: SparkSession,
    data_dir: DataDir,
    output_dir: str | None = None,
    *,
    log_root: str | None = None,
    ingested: str | None = None,
) -> DataFrame:
    """Export valid trace records in normalized trace format for log viewers.

    Appends text files to ``trace_text``, with records grouped by log and kept in order.
    """
    records_df = _read_trace_records(spark, data_dir, log_root, ingested)
    formatted_df = staged(
        records_df.select(*LINE_KEY, trace_logs.format_record().alias("record"))
    )
    append_records(formatted_df, output_folder(spark, output_dir, "trace_text"))
    return formatted_df


def trace_message_templates(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    log_root: str | None = None,
    ingested: str | None = None,
) -> DataFrame:
    """Extract trace message templates and rank the warning and error templates by affected device count."""
    return message_templates.rank_templates(
        _read_trace_records(spark, data_dir, log_root, ingested)
    )


def trace_log_search(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    phrases: Sequence[str] = SCAN_ERROR_CODES,
    log_root: str | None = None,
    ingested: str | None = None,
) -> DataFrame:
    """Search trace messages for ``phrases`` (case-insensitive), returning one row per record and matched phrase."""
    return _bundle_log_source(spark, data_dir, log_root, ingested).search(
        _validate_phrases(phrases)
    )


def indexed_search_run(
    spark: SparkSession,
    data_dir: DataDir,
    output_dir: str | None = None,
    *,
    phrases: Sequence[str] = SCAN_ERROR_CODES,
    log_root: str | None = None,
) -> DataFrame:
    """Refresh the trace log table and its index, and return a fleet-wide daily summary of matches per phrase.

    Incrementally loads and indexes ``trace_log``, then scans only the data files that may contain a phrase.
    Overwrites ``phrase_search`` with the ``matches`` and their daily summary, ``spread``.
    """
    phrases = _validate_phrases(phrases)
    output_root = resolve_output_root(spark, output_dir, "indexed_search_run")
    trace_log_ingest(spark, data_dir, output_root, log_root=log_root, indexed=True)
    matches_df = staged(
        trace_log_search(spark, data_dir, phrases=phrases, ingested=output_root)
    )
    daily_summary_df = update_scans.summarize_daily_matches(matches_df)
    with replacement(spark, f"{output_root}/phrase_search") as staging_dir:
        write_tables(
            spark, staging_dir, {"matches": matches_df, "spread": daily_summary_df}
        )
    return spark.read.schema(daily_summary_df.schema).parquet(
        f"{output_root}/phrase_search/spread.parquet"
    )


def successful_scans(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    log_root: str | None = None,
    ingested: str | None = None,
) -> DataFrame:
    """List successful update scans, flagging the latest one for each device."""
    return update_scans.successful_scans(
        _bundle_log_source(spark, data_dir, log_root, ingested).matches(SCAN_SUCCEEDED)
    )


def errors_after_scan(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    codes: Sequence[str] = SCAN_ERROR_CODES,
    log_root: str | None = None,
    ingested: str | None = None,
) -> DataFrame:
    """Find the update agent error codes that each device has logged since its latest scan started."""
    matches_df = _bundle_log_source(spark, data_dir, log_root, ingested).matches(
        SCAN_STARTED, *codes
    )
    return update_scans.errors_after_scan(matches_df, codes)


def update_scan_troubleshooting(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    log_root: str | None = None,
    ingested: str | None = None,
) -> DataFrame:
    """Build a per-device checklist of common causes of missing updates."""
    return update_scans.build_scan_checklist(
        current_snapshots(read_table(spark, data_dir, "device_snapshots")),
        _bundle_log_source(spark, data_dir, log_root, ingested).matches(
            SCAN_STARTED, SCAN_SUCCEEDED, *SCAN_ERROR_CODES
        ),
        read_table(spark, data_dir, "site_messages"),
    )


def _validate_phrases(phrases: Sequence[str]) -> Sequence[str]:
    if isinstance(phrases, str) or not phrases or not all(phrases):
        raise ValueError("give a list of one or more phrases, none of them empty")
    return phrases


def _bundle_log_source(
    spark: SparkSession,
    data_dir: DataDir,
    log_root: str | None,
    ingested: str | None = None,
) -> LogSource:
    return LogSource(spark, data_dir, log_root, ingested, BUNDLES_FOLDER)


def _web_log_source(
    spark: SparkSession,
    data_dir: DataDir,
    log_root: str | None,
    ingested: str | None = None,
) -> LogSource:
    return LogSource(spark, data_dir, log_root, ingested, WEB_FOLDER)


def _read_web_requests(
    spark: SparkSession, data_dir: DataDir, log_root: str | None, ingested: str | None
) -> DataFrame:
    return _web_log_source(spark, data_dir, log_root, ingested).requests()


def _read_trace_records(
    spark: SparkSession, data_dir: DataDir, log_root: str | None, ingested: str | None
) -> DataFrame:
    return _bundle_log_source(spark, data_dir, log_root, ingested).records()
