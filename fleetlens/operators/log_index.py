"""Per-file summaries of parsed web and trace logs."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Maps each section of a troubleshooting run to the log type it searches and its row count column.
COUNTED_SECTIONS = {
    "web_log_tail": ("web", "tail_rows"),
    "trace_log_tail": ("trace", "tail_rows"),
    "client_requests": ("web", "client_rows"),
    "successful_scans": ("trace", "scans"),
    "errors_after_scan": ("trace", "scan_errors"),
}


def rejected_rows(web_entries: DataFrame, trace_entries: DataFrame) -> DataFrame:
    """Return the entries that failed to parse, with the ``reason`` and full ``raw_text``."""
    return (
        _union_entries(web_entries, trace_entries)
        .filter(F.col("ts").isNull())
        .drop("ts")
    )


def build_file_index(
    web_entries: DataFrame, trace_entries: DataFrame, sections: Mapping[str, DataFrame]
) -> DataFrame:
    """Summarize each file's accepted and rejected entry counts, timestamp range and row count per section."""
    status = F.when(F.col("ts").isNull(), "rejected").otherwise("accepted")
    dfs = [
        _union_entries(web_entries, trace_entries).select(
            "path", "log_type", status.alias("counts_as"), "ts"
        )
    ]
    for section_name, (log_type, column) in COUNTED_SECTIONS.items():
        dfs.append(
            sections[section_name].selectExpr(
                "path", f"'{log_type}' AS log_type", f"'{column}' AS counts_as"
            )
        )

    def build_count_exprs(*columns: str) -> list:
        return [
            F.count_if(F.col("counts_as") == column).alias(column)
            for column in dict.fromkeys(columns)
        ]

    return (
        reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
        .groupBy("path", "log_type")
        .agg(
            *build_count_exprs("accepted", "rejected"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            *build_count_exprs(*(column for _, column in COUNTED_SECTIONS.values())),
        )
    )


def _union_entries(web_entries: DataFrame, trace_entries: DataFrame) -> DataFrame:
    web = web_entries.selectExpr(
        "path", "line_no", "'web' AS log_type", "ts", "error AS reason", "raw_text"
    )
    reason_expr = "if(valid, NULL, 'INVALID_RECORD')"
    return web.union(
        trace_entries.selectExpr(
            "path", "line_no", "'trace'", "local_ts", reason_expr, "raw_text"
        )
    )
