"""The metric jobs as programs: ``python -m fleetstat.programs.<job> INPUT_ROOT OUTPUT_ROOT``."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession


def run_job(job: Callable[[SparkSession, str, str], DataFrame], arguments: Sequence[str]) -> int:
    """Run ``job`` on an input and an output root; returns the exit status, 0 or 1.

    The cause of a failure is logged. Without ``spark.checkpoint.dir``, work
    files go to ``_work`` under the output root, which all executors reach.
    """
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("py4j").setLevel(logging.WARNING)
    log = logging.getLogger(job.__name__)
    if len(arguments) != 2:
        log.error("expected two arguments, the input root and the output root, but got %d", len(arguments))
        return 1
    input_root, output_root = arguments
    try:
        spark = SparkSession.builder.appName(job.__name__).getOrCreate()
        if not spark.conf.get("spark.checkpoint.dir", None):
            spark.conf.set("spark.checkpoint.dir", f"{output_root.rstrip('/')}/_work")
        job(spark, input_root, output_root)
    except Exception:
        log.exception("the job failed")
        return 1
    log.info("wrote its tables under %s", output_root)
    return 0
