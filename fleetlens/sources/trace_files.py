"""Write text files in the trace format used by administrators' log viewers."""

import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators.trace_logs import ERROR, INFO, RECORD_FORMAT, format_record
from fleetlens.sources import folders
from fleetlens.sources.sizing import estimate_task_count

# A log of up to 2**20 lines is never split across files; a longer one may continue in the next file.
UNSPLIT_LINE_BITS = 20


def append_records(records: DataFrame, output_dir: str) -> str:
    """Write ``(path, line_no, record)`` rows to a new subdirectory of ``output_dir`` and return its path.

    When the output files are read in name order, each path's records are contiguous and sorted by line number.
    """
    run_dir = f"{output_dir}/{_generate_run_name()}"
    (
        records.repartitionByRange(
            estimate_task_count(records),
            "path",
            F.shiftright("line_no", UNSPLIT_LINE_BITS),
        )
        .sortWithinPartitions("path", "line_no")
        .select("record")
        .write.text(run_dir)
    )
    return run_dir


class RunLog:
    """The log of one job run, written to a directory of trace-format files with UTC timestamps.

    Each entry is written immediately to its own file, so a killed run's log is complete
    up to that point, even on storage that does not support appends.
    """

    def __init__(self, spark: SparkSession, log_dir: str):
        self._spark = spark
        self._paths = (
            f"{log_dir}/{run_name}/{index:04d}"
            for run_name in [_generate_run_name()]
            for index in count(1)
        )

    def write(self, component: str, message: str, severity: int = INFO) -> None:
        """Log one message."""
        now = datetime.now(UTC)
        record = RECORD_FORMAT.format(
            message=message,
            time=f"{now.time().isoformat('milliseconds')}0",
            date=f"{now:%m-%d-%Y}",
            component=component,
            context="",
            type=severity,
            thread="",
            file="",
        )
        folders.create_file(self._spark, f"{next(self._paths)}.log", record + "\n")

    def write_rows(self, component: str, entries: DataFrame) -> None:
        """Log the ``message`` and ``severity`` of every row, writing from the executors."""
        constants = {
            "component": component,
            "bias": 0,
            "context": "",
            "thread": "",
            "source_file": "",
        }
        columns = {
            "local_ts": F.current_timestamp(),
            **{name: F.lit(value) for name, value in constants.items()},
        }
        entries.withColumns(columns).select(format_record()).write.text(
            next(self._paths)
        )

    @contextmanager
    def step(self, name: str) -> Iterator[None]:
        """Log the start of a step, then its duration on success or failure."""
        self.write(name, f"Begin {name}")
        started = time.monotonic()
        try:
            yield
        except Exception as error:
            self.write(
                name,
                f"{name} failed after {time.monotonic() - started:.3f} s: {type(error).__name__}",
                ERROR,
            )
            raise
        self.write(name, f"End {name}, duration {time.monotonic() - started:.3f} s")


def _generate_run_name() -> str:
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
