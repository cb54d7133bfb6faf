"""Test helpers for building small tables and comparing results."""

import os
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from functools import cache
from io import BytesIO
from pathlib import Path
from zipfile import ZIP_DEFLATED, ZipFile

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from fleetlens.plans.definitions import load_sql_definition
from fleetlens.sources.schemas import TABLES
from fleetlens.sources.versions import current_version


@contextmanager
def configured(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in reversed(original_settings.items()):
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def at(text: str) -> datetime:
    """Parse an ISO 8601 string as a UTC datetime."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def arrow_table(table_name: str, records: list[dict]) -> pa.Table:
    """Build an Arrow table with the named input table's schema; omitted columns and fields are null."""
    return pa.Table.from_pylist(
        records, to_arrow_schema(DataType.fromDDL(TABLES[table_name]))
    )


def table(spark: SparkSession, table_name: str, records: list[dict]) -> DataFrame:
    """Return the result of ``arrow_table`` as a DataFrame."""
    return spark.createDataFrame(arrow_table(table_name, records), TABLES[table_name])


def make_snapshots(spark: SparkSession, *sections: dict) -> DataFrame:
    """Build one snapshot per section, with machine IDs numbered from 1 by default."""
    records = [
        {
            "snapshot_id": n,
            "machine_id": n,
            "machine_name": f"PC{n}",
            "collected_at": at("2025-02-01"),
            **section,
        }
        for n, section in enumerate(sections, start=1)
    ]
    return table(spark, "device_snapshots", records)


def write_fleet(data_dir: Path, **tables: list[dict]) -> str:
    """Append one Parquet file with the given rows to each named table in ``data_dir``."""
    for table_name, records in tables.items():
        table_dir = data_dir / f"{table_name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            arrow_table(table_name, records),
            table_dir / f"{len(list(table_dir.iterdir())):03d}.parquet",
        )
    return str(data_dir)


def write_files(root: Path, contents: dict[str, bytes]) -> str:
    """Write raw files under the root directory."""
    for name, content in contents.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(content)
    return str(root)


def make_zip(contents: dict[str, bytes], compression: int = ZIP_DEFLATED) -> bytes:
    """Build an in-memory ZIP archive of the given files."""
    with ZipFile(buffer := BytesIO(), "w", compression) as archive:
        for name, content in contents.items():
            archive.writestr(name, content)
    return buffer.getvalue()


def corrupt_file_bytes(path: Path, start: int = 0, end: int | None = None) -> None:
    """Overwrite a byte range, preserving file size and mtime, so tests can verify that it is not reread."""
    original_stat = path.stat()
    content = bytearray(path.read_bytes())
    content[start:end] = b"\n" * len(content[start:end])
    path.write_bytes(content)
    os.utime(path, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))


def read_stored_rows(data_dir: str, table_name: str) -> list[dict]:
    """Read a Parquet table as a list of dicts."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def read_published_table(
    spark: SparkSession, output_dir: Path, table_name: str
) -> DataFrame:
    """Read a table from the current version of a job's output."""
    return spark.read.parquet(
        f"{current_version(spark, str(output_dir))}/{table_name}.parquet"
    )


def read_files_text(directory: Path | str, pattern: str = "part-*") -> str:
    """Concatenate the text of all matching files under a directory, sorted by path."""
    return "".join(
        path.read_bytes().decode() for path in sorted(Path(directory).rglob(pattern))
    )


def log_lines(
    path: str, lines: list[str], log_type: str, host: str = "pc1"
) -> list[dict]:
    """Build one row per line of a shipped log file."""
    file_metadata = {
        "path": path,
        "host": host,
        "log_type": log_type,
        "shipped_at": at("2025-02-28"),
    }
    return [
        {**file_metadata, "line_no": line_no, "line": line}
        for line_no, line in enumerate(lines, start=1)
    ]


def trace_line(
    message: str,
    time: str = "10:00:00.0000",
    date: str = "02-25-2025",
    severity: str = "1",
) -> str:
    """Format a message as a trace log record."""
    tag = f'<time="{time}" date="{date}" component="Agent" context="" type="{severity}" thread="7" file="a.src">'
    return f"<![LOG[{message}]LOG]!>{tag}"


def collect_tuples(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples in their original order, with timestamps in UTC and floats to nine significant digits."""
    arrow = result.toArrow() if isinstance(result, DataFrame) else result
    return list(
        zip(
            *[map(_normalize_value, column.to_pylist()) for column in arrow.columns],
            strict=True,
        )
    )


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows sorted with nulls first, optionally selecting only the given columns."""
    collected_rows = collect_tuples(df.select(*columns) if columns else df)
    return sorted(
        collected_rows, key=lambda row: [(value is not None, value) for value in row]
    )


def collect_column(df: DataFrame, column: str, order: str = "machine_id") -> list:
    """Collect the values of ``column``, sorted by ``order``."""
    return [value for _, value in rows(df.selectExpr(f"{order} AS sort_key", column))]


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan, which is the final adaptive (AQE) plan once ``df`` has been collected."""
    return df._jdf.queryExecution().executedPlan().toString()


@cache
def database(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Return a cached DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for path in Path(data_dir).glob("*.parquet"):
        parquet_glob = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS FROM read_parquet('{parquet_glob}')"
        )
    return connection


def run_reference_query(query_name: str, data_dir: str) -> pa.Table:
    """Run a SQL definition in DuckDB. Each call uses its own cursor so threads can query concurrently."""
    with database(data_dir).cursor() as cursor:
        cursor.execute("SET TimeZone = 'UTC'")
        return cursor.sql(load_sql_definition(query_name)).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names and rows match, counting duplicates and ignoring row order."""
    assert actual.schema.names == expected.schema.names
    actual_counts = Counter(collect_tuples(actual))
    expected_counts = Counter(collect_tuples(expected))
    assert not (actual_counts - expected_counts) and not (
        expected_counts - actual_counts
    ), f"unexpected {list(actual_counts - expected_counts)[:3]}, missing {list(expected_counts - actual_counts)[:3]}"


def _normalize_value(value):
    if isinstance(value, datetime):
        return value.astimezone(UTC)
    if isinstance(value, float):
        return float(f"{value:.9g}")
    if isinstance(value, dict):
        return tuple(map(_normalize_value, value.values()))
    if isinstance(value, list):
        return tuple(map(_normalize_value, value))
    return value
