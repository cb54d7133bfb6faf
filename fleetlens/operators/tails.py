"""Find the last valid entries of each log by searching backwards from its end.

The end of each log is located from line numbers alone. Its last lines are then parsed, and the lookback
window grows only for logs that still have too few entries. The amount of text shuffled and parsed
therefore scales with the size of the tails rather than the size of the logs.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.operators.joins import spread_join
from fleetlens.operators.lines import tail
from fleetlens.operators.trace_logs import trace_records
from fleetlens.operators.web_logs import (
    is_header,
    parse_web_lines,
    filter_valid_requests,
)
from fleetlens.sources.scratch import staged, store_and_count

# Initial lookback in lines per requested entry, and the factor it grows by on each iteration.
LINES_PER_ENTRY = 3
LOOKBACK_GROWTH_FACTOR = 16
# The start line numbers of this many logs fit in a broadcast join.
LONGEST_LOGS = 50_000


def last_requests(lines: DataFrame, count: int) -> DataFrame:
    """Return the last ``count`` requests of each web log. Only headers are read from earlier lines."""
    web_lines = lines.filter(F.col("log_type") == "web")
    return parse_tail(
        web_lines,
        lambda df: filter_valid_requests(parse_web_lines(df)).drop("fields"),
        count,
        is_header(),
    )


def last_records(lines: DataFrame, count: int) -> DataFrame:
    """Return the last ``count`` valid records of each trace log."""
    return parse_tail(
        lines.filter(F.col("log_type") == "trace"), trace_records, count, F.lit(False)
    )


def parse_tail(
    lines: DataFrame,
    parse: Callable[[DataFrame], DataFrame],
    count: int,
    is_context: Column,
) -> DataFrame:
    """Compute ``tail(parse(lines), count)`` using a growing lookback window.

    The parser must not depend on earlier lines other than those matching ``is_context``.
    """
    bounds = lines.groupBy("path").agg(
        F.min("line_no").alias("first_no"), F.max("line_no").alias("last_no")
    )
    lookback = LINES_PER_ENTRY * max(count, 1)
    results = []
    while True:
        starts = bounds.withColumn("start_no", F.col("last_no") - lookback + 1).filter(
            "start_no > first_no"
        )
        starts, num_truncated = store_and_count(staged, starts)
        if not num_truncated:
            return reduce(DataFrame.unionByName, results, tail(parse(lines), count))
        entries = staged(
            tail(
                parse(_filter_tail_lines(lines, starts, num_truncated, is_context)),
                count,
            )
        )
        bounds, num_incomplete = store_and_count(
            staged, find_logs_with_too_few_entries(starts, entries, count)
        )
        if not num_incomplete:
            return reduce(DataFrame.unionByName, results, entries)
        results.append(entries.join(bounds, "path", "anti"))
        lines = spread_join(lines, bounds, "path", "semi")
        lookback = lookback * LOOKBACK_GROWTH_FACTOR


def find_logs_with_too_few_entries(
    logs: DataFrame, entries: DataFrame, count: int
) -> DataFrame:
    """Return the logs whose ``path`` has fewer than ``count`` rows in ``entries``."""
    return logs.join(
        entries.groupBy("path").count().filter(F.col("count") >= count), "path", "anti"
    )


def _filter_tail_lines(
    lines: DataFrame, starts: DataFrame, num_logs: int, is_context: Column
) -> DataFrame:
    """Drop the lines before each log's ``start_no``, except for context lines.

    With very many logs, joining to ``starts`` requires a shuffle, so the longest logs are trimmed first.
    """

    def trim_logs(df: DataFrame, log_starts: DataFrame) -> DataFrame:
        joined = spread_join(df, log_starts.select("path", "start_no"), "path", "left")
        return joined.filter(
            F.expr("start_no IS NULL OR line_no >= start_no") | is_context
        ).drop("start_no")

    if num_logs > LONGEST_LOGS:
        lines = trim_logs(
            lines,
            staged(
                starts.orderBy(F.expr("first_no - start_no"), "path").limit(
                    LONGEST_LOGS
                )
            ),
        )
    return trim_logs(lines, starts)
