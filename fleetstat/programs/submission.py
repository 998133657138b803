"""Start the metric jobs as programs of their own and report what they wrote."""

from __future__ import annotations

import os
import shlex
import subprocess
import sys
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from fleetstat.session import checkpoint_root
from fleetstat.sources import files

TABLES_OF = {
    "vehicle_location_job": ("vehicle_location_metrics",),
    "user_transaction_job": ("daily_metrics", "user_metrics"),
}
_PASSED_ON = ("spark.driver.memory", "spark.executor.memory", "spark.executor.cores", "spark.local.dir")


def _environment(spark: SparkSession) -> dict[str, str]:
    """Settings that let a new program reach the same cluster, files and package as this session."""
    settings = {k: v for k, v in spark.sparkContext.getConf().getAll()
                if k in _PASSED_ON or k.startswith("spark.hadoop.")}
    settings |= {"spark.checkpoint.dir": checkpoint_root(spark), "spark.ui.enabled": "false"}
    options = [part for k, v in settings.items() for part in ("--conf", f"{k}={v}")]
    # A program that inherits the gateway would join this session instead of starting its own.
    env = {k: v for k, v in os.environ.items() if not k.startswith("PYSPARK_GATEWAY")}
    env["PYSPARK_SUBMIT_ARGS"] = shlex.join(["--master", spark.sparkContext.master, *options, "pyspark-shell"])
    package = str(Path(__file__).resolve().parents[2])
    env["PYTHONPATH"] = os.pathsep.join(p for p in (package, env.get("PYTHONPATH")) if p)
    return env


def submit_metric_jobs(spark: SparkSession, input_root: str, output_root: str) -> DataFrame:
    """Run both jobs side by side; one row per metric table with exit status and rows found.

    The jobs share no output, and much of a program's time goes into starting it.
    """
    env = _environment(spark)

    def run(job: str) -> int:
        command = [sys.executable, "-m", f"fleetstat.programs.{job}", input_root, output_root]
        return subprocess.run(command, env=env, check=False).returncode

    with ThreadPoolExecutor(len(TABLES_OF)) as programs:
        statuses = dict(zip(TABLES_OF, programs.map(run, TABLES_OF)))
    rows = [(name, job, statuses[job]) for job, names in TABLES_OF.items() for name in names]
    counted = []
    for name, job, status in rows:
        path = f"{output_root.rstrip('/')}/{name}"
        written = files.exists(spark, f"{path}/_SUCCESS")
        counted.append((name, job, status, spark.read.parquet(path).count() if written else 0))
    return spark.createDataFrame(counted, "table_name string, job string, exit_status int, row_count bigint")
