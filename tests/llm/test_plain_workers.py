import os
import subprocess
import sys
from pathlib import Path

import corpus_pipeline

# Only the driver has the library on sys.path. Python workers start in a directory that does not contain it.
APPLICATION_SCRIPT = """
import sys
from concurrent.futures import ThreadPoolExecutor

sys.path.insert(0, sys.argv[1])
import corpus_pipeline
from fleetlens.llm.__main__ import JOBS
from fleetlens.session import build_session

settings = {
    "spark.sql.shuffle.partitions": "2",
    "spark.checkpoint.dir": "shared",
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
}
spark = build_session(master="local[4]", settings=settings)
with ThreadPoolExecutor(4) as pool:
    assert all(pool.map(lambda job: job(spark, sys.argv[2]).toArrow().num_rows, [corpus_pipeline.run, *JOBS]))
"""


def test_every_job_runs_on_workers_that_cannot_import_the_library(tiny_fleet, tmp_path):
    library_dir = Path(corpus_pipeline.__file__).parent
    other_paths = [
        path
        for path in os.environ.get("PYTHONPATH", "").split(os.pathsep)
        if path and Path(path) != library_dir
    ]
    command = [sys.executable, "-c", APPLICATION_SCRIPT, str(library_dir), tiny_fleet]
    environment = os.environ | {"PYTHONPATH": os.pathsep.join(other_paths)}
    result = subprocess.run(
        command,
        cwd=tmp_path,
        env=environment,
        capture_output=True,
        text=True,
        timeout=900,
    )
    assert result.returncode == 0, "\n".join(
        line for line in result.stderr.splitlines() if not line.startswith("\t")
    )
