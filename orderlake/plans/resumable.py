"""Run jobs as a pipeline that can resume after a failure or interruption."""

import logging
import time
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import SparkSession

from orderlake.session import run_concurrently
from orderlake.settings import Settings
from orderlake.storage import files

log = logging.getLogger(__name__)

Job = Callable[[SparkSession, Settings], None]


def _run_once(spark: SparkSession, settings: Settings, markers: str, job: Job) -> None:
    marker_path = f"{markers}/{job.__name__}.done"
    if files.exists(spark, marker_path):
        log.info("skipping %s: %s exists", job.__name__, marker_path)
        return
    try:
        job(spark, settings)
    except Exception:
        log.exception(
            "%s failed; trying once more in %s s",
            job.__name__,
            settings.retry_delay_seconds,
        )
        time.sleep(settings.retry_delay_seconds)
        job(spark, settings)
    files.mark(spark, marker_path)


def run_resumably(
    spark: SparkSession, settings: Settings, name: str, stages: Sequence[Sequence[Job]]
) -> None:
    """Run stages sequentially and the jobs within each stage concurrently, retrying a failed job once.

    Each successful job writes a completion marker. A rerun resumes the latest run, regardless of its
    age, and skips completed jobs. If that run finished or `restart` is set, a new run starts instead.
    Run state is tracked separately for each `run_id`.
    """
    root = f"{settings.state_path(spark, name)}/{settings.run_id or 'runs'}"
    run = max(map(int, files.list_names(spark, root)), default=0)
    if not run or settings.restart or files.exists(spark, f"{root}/{run}/finished"):
        run += 1
        files.mark(spark, f"{root}/{run}/started")
    for jobs in stages:
        run_concurrently(
            spark,
            [partial(_run_once, spark, settings, f"{root}/{run}", job) for job in jobs],
        )
    files.mark(spark, f"{root}/{run}/finished")
