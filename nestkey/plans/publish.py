"""Publishing the three targets together: all new tables become visible, or none.

Spark has no multi-table transaction, so each run writes its tables into a new run folder and,
only after every write succeeded, a one-row commit record. Readers take the newest committed
run. A failed or interrupted run leaves no commit record, so the previous run stays the one
readers see. Nothing is overwritten in place, which also lets a merge read the current target
while writing the next one. Assumes a single writer per target root.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _commits(root: str) -> str:
    return f"{root.rstrip('/')}/commits"


def publish_tables(frames: dict[str, DataFrame], root: str) -> str:
    """Write every frame to a new run folder under ``root``, then commit the run.

    Returns the run folder. If any write raises, no commit is written.
    """
    if not frames:
        raise ValueError("nothing to publish")
    spark = next(iter(frames.values())).sparkSession
    run_id = f"{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:12]}"
    run_dir = f"{root.rstrip('/')}/runs/{run_id}"
    for name, frame in frames.items():
        frame.write.mode("errorifexists").parquet(f"{run_dir}/{name}")
    record = spark.createDataFrame([(run_id, run_dir, sorted(frames))],
                                   "run_id string, run_dir string, tables array<string>")
    record.coalesce(1).write.mode("errorifexists").json(f"{_commits(root)}/{run_id}")
    return run_dir


def latest_run(spark: SparkSession, root: str) -> str | None:
    """Folder of the newest committed run, or None when nothing was published yet."""
    try:
        commits = (spark.read.schema("run_id string, run_dir string")
                   .option("recursiveFileLookup", "true").json(_commits(root)))
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return None
        raise
    newest = commits.agg(F.max_by("run_dir", "run_id").alias("run_dir")).first()
    return None if newest is None else newest["run_dir"]


def read_published(spark: SparkSession, root: str, names: list[str]) -> dict[str, DataFrame]:
    """The tables of the newest committed run."""
    run_dir = latest_run(spark, root)
    if run_dir is None:
        raise FileNotFoundError(f"no committed run under {root}")
    return {name: spark.read.parquet(f"{run_dir}/{name}") for name in names}


def visible_tables(spark: SparkSession, root: str,
                   stored: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The tables readers see: those of the newest committed run, or ``stored`` before any."""
    run_dir = latest_run(spark, root)
    if run_dir is None:
        return stored
    return {name: spark.read.parquet(f"{run_dir}/{name}") for name in stored}
